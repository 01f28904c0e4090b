"""Read-only reports over a feed, its fact table and its load log.

They answer the questions a data team asks before and after a load: which
keys would be refused, which rows can never be loaded by the daily
catch-up, which stored prices the feed later corrected, how the log
disagrees with the stored facts.  None of them writes anything.

Every report aggregates before it joins: per-date counts, per-key
aggregates and the calendar-sized load log and manifest are what reach a
join, never a whole group of rows.  The SQL constant beside a report states
the same result in DuckDB's dialect over views named after the tables; the
tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedload.functions.calendar import days_between, parse_day, utc_day, year_month
from feedload.functions.conform import price_unstorable, rounded_price
from feedload.operators.audit import CONFLICT, NULL_KEY
from feedload.operators.loadlog import high_water_mark, pending_days
from feedload.operators.selection import (
    KEY,
    RAW,
    distinct_rows,
    earliest_file_keys,
    key_complete,
    new_rows,
    stored_keys,
    with_key_text,
)
from feedload.spec import DEFAULT_START, FEED_COLUMNS, PRICE, SOURCE_MONTH

FEED_KEY = ("date", "premise_code", "item_code")


def _null_part(cols=FEED_KEY):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


# ------------------------------------------------------------------ key_violations

KEY_VIOLATIONS_SQL = """
WITH r AS (SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed),
c AS (SELECT * FROM r WHERE date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL),
f AS (SELECT date, premise_code, item_code, MIN(source_month) AS first_month FROM c GROUP BY ALL)
SELECT c.date, c.premise_code, c.item_code, c.source_month, 'conflict' AS reason, COUNT(*) AS rows
FROM c JOIN f ON c.date = f.date AND c.premise_code = f.premise_code AND c.item_code = f.item_code
 AND c.source_month = f.first_month
GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL
SELECT date, premise_code, item_code, source_month, 'null_key' AS reason, COUNT(*) AS rows
FROM r WHERE date IS NULL OR premise_code IS NULL OR item_code IS NULL GROUP BY ALL
"""


def key_violations(feed: DataFrame) -> DataFrame:
    """Keys a bulk backfill into an empty keyed table would refuse, with the reason.

    ``conflict``: the earliest file holding a complete key has two or more
    distinct rows for it (identical rows count once; prices that round alike
    still differ).  ``null_key``: a key with a null part, per file, with its
    number of distinct rows there.  Codes stay as in the feed.
    """
    keys = earliest_file_keys(with_key_text(distinct_rows(feed, RAW)))
    flagged = keys.where(~key_complete() | (F.col("key_rows") > 1))
    return flagged.select(
        *FEED_KEY,
        SOURCE_MONTH,
        F.when(~key_complete(), F.lit(NULL_KEY)).otherwise(F.lit(CONFLICT)).alias("reason"),
        F.col("key_rows").cast("long").alias("rows"),
    )


# ------------------------------------------------------------------ conform_errors

CONFORM_ERRORS_SQL = """
SELECT date, premise_code, item_code, price, source_month, landed_at
FROM price_feed
WHERE price IS NOT NULL AND NOT isnan(price) AND abs(round(price, 2)) >= 100000000
"""


def conform_errors(feed: DataFrame) -> DataFrame:
    """Feed rows, repeats kept, whose price cannot be stored as DECIMAL(10,2)."""
    ptype = feed.schema["price"].dataType
    return feed.where(price_unstorable(F.col("price"), ptype)).select(
        *FEED_COLUMNS, SOURCE_MONTH, "landed_at"
    )


# ------------------------------------------------------------------ late_rows

LATE_ROWS_SQL = """
WITH m AS (SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') AS mark FROM processing_log),
g AS (
  SELECT date, premise_code, item_code, price, source_month, MIN(landed_at) AS first_landed
  FROM price_feed, m
  WHERE date < m.mark AND strftime(date, '%Y-%m') = source_month
  GROUP BY ALL)
SELECT g.date, g.premise_code, g.item_code, g.price, g.source_month, g.first_landed,
  CAST(datediff('day', g.date, CAST(timezone('UTC', g.first_landed) AS DATE)) AS INTEGER) AS days_late
FROM g
WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f
  WHERE f.date = g.date AND f.premise_code = CAST(g.premise_code AS VARCHAR)
    AND f.item_code = CAST(g.item_code AS VARCHAR))
"""


def late_rows(
    feed: DataFrame, facts: DataFrame, log: DataFrame | None, default: dt.date | str = DEFAULT_START
) -> DataFrame:
    """Rows the daily catch-up can never load.

    Dated before the high-water mark, carried in their own month's file and
    with a key that is not stored.  ``first_landed`` is when the row first
    landed and ``days_late`` the whole UTC days from its date to then.
    """
    mark = high_water_mark(log, default)
    own = feed.where((F.col("date") < F.lit(mark)) & (year_month("date") == F.col(SOURCE_MONTH)))
    grouped = own.groupBy(*RAW).agg(F.min("landed_at").alias("first_landed"))
    keyed = with_key_text(grouped)
    stored = stored_keys(facts.where(F.col("date") < F.lit(mark)).select(*PRICE.key), PRICE)
    kept = new_rows(keyed, stored)
    return kept.select(
        *RAW,
        "first_landed",
        F.datediff(utc_day("first_landed"), F.col("date")).cast("int").alias("days_late"),
    )


# ------------------------------------------------------------------ stray_rows

STRAY_ROWS_SQL = """
WITH d AS (SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed),
s AS (SELECT * FROM d WHERE date IS NOT NULL AND strftime(date, '%Y-%m') <> source_month),
o AS (SELECT DISTINCT date, premise_code, item_code, price FROM price_feed
      WHERE strftime(date, '%Y-%m') = source_month AND premise_code IS NOT NULL AND item_code IS NOT NULL),
k AS (SELECT DISTINCT date, premise_code, item_code FROM o)
SELECT s.date, s.premise_code, s.item_code, s.price, s.source_month,
  (k.date IS NOT NULL) AS own_month_has_key,
  CASE WHEN k.date IS NULL THEN NULL
       ELSE EXISTS (SELECT 1 FROM o WHERE o.date = s.date AND o.premise_code = s.premise_code
                    AND o.item_code = s.item_code AND o.price IS NOT DISTINCT FROM s.price) END AS same_price
FROM s LEFT JOIN k ON k.date = s.date AND k.premise_code = s.premise_code AND k.item_code = s.item_code
"""


def stray_rows(feed: DataFrame) -> DataFrame:
    """Rows carried in a file other than their own date's month.

    The catch-up never loads them; only a bulk backfill can.
    ``own_month_has_key`` says whether the own month's file holds the key;
    ``same_price`` whether it holds it with this price (null when it does not
    hold the key).
    """
    rows = distinct_rows(feed, RAW)
    strays = rows.where(F.col("date").isNotNull() & (year_month("date") != F.col(SOURCE_MONTH)))
    own = feed.where((year_month("date") == F.col(SOURCE_MONTH)) & ~_null_part()).select(*FEED_COLUMNS)
    own_keys = own.select(*FEED_KEY).distinct().withColumn("_has", F.lit(True))
    own_prices = own.distinct().withColumnRenamed("price", "_p").withColumn("_same", F.lit(True))
    flagged = strays.join(own_keys, list(FEED_KEY), "left")
    cond = [flagged[c] == own_prices[c] for c in FEED_KEY] + [flagged["price"].eqNullSafe(own_prices["_p"])]
    joined = flagged.join(own_prices, cond, "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    return joined.select(
        *[flagged[c] for c in RAW],
        has.alias("own_month_has_key"),
        F.when(has, F.coalesce(F.col("_same"), F.lit(False))).alias("same_price"),
    )


# ------------------------------------------------------------------ cross_file_keys

CROSS_FILE_KEYS_SQL = """
SELECT date, premise_code, item_code,
  CAST(COUNT(DISTINCT source_month) AS INTEGER) AS files,
  MIN(source_month) AS first_month,
  (COUNT(DISTINCT price) + MAX(CASE WHEN price IS NULL THEN 1 ELSE 0 END)) > 1 AS prices_differ
FROM price_feed
WHERE date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL
GROUP BY ALL
HAVING COUNT(DISTINCT source_month) >= 2
"""


def cross_file_keys(feed: DataFrame) -> DataFrame:
    """Keys found in two or more monthly files, the file a backfill keeps and whether they disagree.

    Two hash aggregations with map-side partial steps: per key and file, then
    per key.  Prices disagree unless the smallest and largest equal (NaN
    equals NaN) and the key's prices are either all null or none.
    """
    complete = feed.where(~_null_part())
    per_file = complete.groupBy(*FEED_KEY, SOURCE_MONTH).agg(
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.count("price").alias("priced"),
        F.count(F.lit(1)).alias("n"),
    )
    per_key = per_file.groupBy(*FEED_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("files"),
        F.min(SOURCE_MONTH).alias("first_month"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.sum("priced").alias("priced"),
        F.sum("n").alias("n"),
    )
    mixed_nulls = (F.col("priced") > 0) & (F.col("priced") < F.col("n"))
    differ = ~F.col("lo").eqNullSafe(F.col("hi")) | mixed_nulls
    return per_key.where(F.col("files") >= 2).select(*FEED_KEY, "files", "first_month", differ.alias("prices_differ"))


# ------------------------------------------------------------------ ignored_corrections

IGNORED_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed)
SELECT d.date, f.premise_code, f.item_code, f.price AS stored_price, d.price AS feed_price, d.source_month
FROM d JOIN price_facts f
  ON f.date = d.date AND f.premise_code = CAST(d.premise_code AS VARCHAR)
 AND f.item_code = CAST(d.item_code AS VARCHAR)
WHERE CASE WHEN d.price IS NULL OR isnan(d.price) THEN f.price IS NOT NULL
           WHEN abs(round(d.price, 2)) >= 100000000 THEN TRUE
           ELSE f.price IS DISTINCT FROM CAST(round(d.price, 2) AS DECIMAL(10, 2)) END
"""


def ignored_corrections(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct feed rows whose price disagrees with the stored price for their key.

    First-write-wins loading ignores them.  The feed price is compared after
    rounding to cents (NaN as null); null equals null and differs from any
    number; a price too large to store always differs.
    """
    ptype = feed.schema["price"].dataType
    rows = with_key_text(distinct_rows(feed, RAW))
    stored = facts.select(
        F.col("date"),
        F.col("premise_code").alias("premise_key"),
        F.col("item_code").alias("item_key"),
        F.col("price").alias("stored_price"),
    )
    matched = rows.join(stored, list(KEY), "inner")
    stype = facts.schema["price"].dataType
    fed = rounded_price(F.col("price"), ptype).try_cast(stype)
    differs = F.when(price_unstorable(F.col("price"), ptype), F.lit(True)).otherwise(
        ~fed.eqNullSafe(F.col("stored_price"))
    )
    return matched.where(differs).select(
        "date",
        F.col("premise_key").alias("premise_code"),
        F.col("item_key").alias("item_code"),
        "stored_price",
        F.col("price").alias("feed_price"),
        SOURCE_MONTH,
    )


# ------------------------------------------------------------------ duplicate_rows

DUPLICATE_ROWS_SQL = """
WITH g AS (SELECT source_month, date, premise_code, item_code, price, COUNT(*) AS n
           FROM price_feed GROUP BY ALL)
SELECT source_month, CAST(SUM(n) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS repeats
FROM g GROUP BY source_month
"""


def duplicate_rows(feed: DataFrame) -> DataFrame:
    """Per monthly file: all rows, distinct rows and the exact repeats deduplication removes."""
    per_row = feed.groupBy(SOURCE_MONTH, *FEED_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_row.groupBy(SOURCE_MONTH).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )
    return per_file.withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


# ------------------------------------------------------------------ log_gaps

LOG_GAPS_SQL = """
WITH m AS (SELECT MAX(processed_date) AS mark FROM processing_log),
days AS (SELECT CAST(d AS DATE) AS day FROM m, generate_series(DATE '2022-01-01', m.mark, INTERVAL 1 DAY) t(d)
         WHERE m.mark IS NOT NULL),
feed AS (SELECT date, COUNT(*) AS n FROM price_feed GROUP BY date),
facts AS (SELECT date, COUNT(*) AS n FROM price_facts GROUP BY date)
SELECT days.day, strftime(days.day, '%Y-%m') AS year_month, man.http_status,
  COALESCE(feed.n, 0) AS feed_rows, COALESCE(facts.n, 0) AS stored_rows
FROM days
LEFT JOIN feed_manifest man ON man.year_month = strftime(days.day, '%Y-%m')
LEFT JOIN feed ON feed.date = days.day
LEFT JOIN facts ON facts.date = days.day
WHERE days.day NOT IN (SELECT processed_date FROM processing_log)
"""


def log_gaps(
    spark: SparkSession,
    log: DataFrame,
    feed: DataFrame,
    facts: DataFrame,
    manifest: DataFrame,
    start: dt.date | str = DEFAULT_START,
) -> DataFrame:
    """Days from ``start`` through the high-water mark that the load log lacks.

    With the month's fetch status, the feed rows dated that day (any file,
    repeats counted) and the stored facts for it.  No rows for an empty log.
    """
    start = parse_day(start)
    mark = log.agg(F.max("processed_date").alias("mark"))
    days = mark.where(F.col("mark").isNotNull()).select(
        F.explode(days_between(F.lit(start), F.col("mark"))).alias("day")
    )
    missing = days.join(log.select(F.col("processed_date").alias("day")), "day", "left_anti")
    feed_n = feed.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("feed_rows"))
    facts_n = facts.groupBy(F.col("date").alias("day")).agg(F.count(F.lit(1)).alias("stored_rows"))
    man = manifest.select("year_month", F.col("http_status").cast("int").alias("http_status"))
    out = (
        missing.withColumn("year_month", year_month("day"))
        .join(man, "year_month", "left")
        .join(feed_n, "day", "left")
        .join(facts_n, "day", "left")
    )
    return out.select(
        "day",
        "year_month",
        "http_status",
        F.coalesce("feed_rows", F.lit(0)).cast("long").alias("feed_rows"),
        F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
    )


# ------------------------------------------------------------------ log_reconcile

LOG_RECONCILE_SQL = """
WITH facts AS (SELECT date, COUNT(*) AS n FROM price_facts GROUP BY date)
SELECT l.processed_date, l.records_loaded, COALESCE(facts.n, 0) AS stored_rows,
  CASE WHEN l.records_loaded IS NULL OR l.records_loaded < 0 THEN 'unknown'
       WHEN l.records_loaded = COALESCE(facts.n, 0) THEN 'match'
       WHEN l.records_loaded > COALESCE(facts.n, 0) THEN 'over'
       ELSE 'under' END AS status
FROM processing_log l LEFT JOIN facts ON facts.date = l.processed_date
"""


def log_reconcile(log: DataFrame, facts: DataFrame) -> DataFrame:
    """Each logged count beside the facts stored for its date, and how they compare."""
    facts_n = facts.groupBy(F.col("date").alias("processed_date")).agg(F.count(F.lit(1)).alias("_n"))
    joined = log.select("processed_date", "records_loaded").join(facts_n, "processed_date", "left")
    stored = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    rl = F.col("records_loaded")
    status = (
        F.when(rl.isNull() | (rl < 0), "unknown")
        .when(rl == stored, "match")
        .when(rl > stored, "over")
        .otherwise("under")
    )
    return joined.select("processed_date", "records_loaded", stored.alias("stored_rows"), status.alias("status"))


# ------------------------------------------------------------------ stored_key_audit

STORED_KEY_AUDIT_SQL = """
SELECT date, premise_code, item_code, COUNT(*) AS rows
FROM price_facts GROUP BY ALL
HAVING COUNT(*) > 1 OR date IS NULL OR premise_code IS NULL OR item_code IS NULL
"""


def stored_key_audit(facts: DataFrame, key: tuple[str, ...] = PRICE.key) -> DataFrame:
    """Keys of the fact table that are not unique or not complete; empty when clean."""
    counted = facts.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where((F.col("rows") > 1) | _null_part(key))


# ------------------------------------------------------------------ file_version_growth

FILE_VERSION_GROWTH_SQL = """
WITH v AS (SELECT source_month, file_version, MIN(landed_at) AS landed_first, COUNT(*) AS rows_added
           FROM price_feed GROUP BY ALL)
SELECT source_month, file_version, landed_first, rows_added,
  CAST(SUM(rows_added) OVER (PARTITION BY source_month ORDER BY file_version
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS rows_total
FROM v
"""


def file_version_growth(feed: DataFrame) -> DataFrame:
    """Per monthly file and version: rows added, running total and landing time.

    The running total is a window over the per-version counts, one row per
    version, so no window ever sees the feed's rows themselves.
    """
    per_version = feed.groupBy(SOURCE_MONTH, "file_version").agg(
        F.min("landed_at").alias("landed_first"), F.count(F.lit(1)).alias("rows_added")
    )
    w = Window.partitionBy(SOURCE_MONTH).orderBy("file_version").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_version.withColumn("rows_total", F.sum("rows_added").over(w).cast("long"))


# ------------------------------------------------------------------ approx_distinct_keys_by_month


def approx_distinct_keys_by_month(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct observation keys per monthly file, a null part counting as a value.

    HyperLogLog++ with relative standard deviation ``rsd`` keeps every
    estimate well within 5% of the exact count.  Null flags join the hashed
    key so that keys differing only in which part is null stay apart.
    """
    key = F.struct(
        *FEED_KEY, *[F.col(c).isNull().alias(f"{c}_null") for c in FEED_KEY]
    )
    return feed.groupBy(SOURCE_MONTH).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_keys")
    )


EXACT_DISTINCT_KEYS_BY_MONTH_SQL = """
SELECT source_month, CAST(COUNT(*) AS DOUBLE) AS approx_keys
FROM (SELECT DISTINCT source_month, date, premise_code, item_code FROM price_feed)
GROUP BY source_month
"""


# ------------------------------------------------------------------ pending_day_counts

PENDING_DAY_COUNTS_SQL = """
WITH m AS (SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') AS mark FROM processing_log),
c AS (
  SELECT DISTINCT p.date, p.premise_code, p.item_code, p.price, p.source_month
  FROM price_feed p, m
  JOIN feed_manifest man ON man.year_month = p.source_month AND man.http_status = 200
  WHERE p.date BETWEEN m.mark AND DATE '2026-12-31' AND strftime(p.date, '%Y-%m') = p.source_month)
SELECT c.date AS processed_date, man.url AS file_url, CAST(COUNT(*) AS INTEGER) AS records_loaded
FROM c JOIN feed_manifest man ON man.year_month = c.source_month
WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f
  WHERE f.date = c.date AND f.premise_code = CAST(c.premise_code AS VARCHAR)
    AND f.item_code = CAST(c.item_code AS VARCHAR))
GROUP BY ALL
"""


def pending_day_counts(
    spark: SparkSession,
    feed: DataFrame,
    facts: DataFrame,
    log: DataFrame | None,
    manifest: DataFrame,
    as_of: dt.date | str,
    default: dt.date | str = DEFAULT_START,
) -> DataFrame:
    """Read-only preview of the catch-up: new observations per pending day.

    For each day from the high-water mark through ``as_of`` whose month's
    file was found, the distinct rows of that file dated the day whose key is
    not stored (a conflicting key counts twice, null codes count).  Nothing
    is written and nothing fails.
    """
    as_of = parse_day(as_of)
    mark = high_water_mark(log, default)
    found = manifest.where(F.col("http_status") == 200).select(
        F.col("year_month").alias(SOURCE_MONTH), F.col("url").alias("file_url")
    )
    scan = feed.where(F.col("date").between(F.lit(mark), F.lit(as_of))).where(
        year_month("date") == F.col(SOURCE_MONTH)
    )
    rows = with_key_text(distinct_rows(scan, RAW))
    stored = stored_keys(
        facts.where(F.col("date").between(F.lit(mark), F.lit(as_of))).select(*PRICE.key), PRICE
    )
    fresh = new_rows(rows, stored)
    per_day = fresh.groupBy("date", SOURCE_MONTH).agg(F.count(F.lit(1)).cast("int").alias("records_loaded"))
    return per_day.join(found, SOURCE_MONTH, "inner").select(
        F.col("date").alias("processed_date"), "file_url", "records_loaded"
    )


# ------------------------------------------------------------------ pending_days

PENDING_DAYS_SQL = """
WITH m AS (SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') AS mark FROM processing_log),
days AS (SELECT CAST(d AS DATE) AS day FROM m, generate_series(m.mark, DATE '2026-12-31', INTERVAL 1 DAY) t(d))
SELECT days.day, strftime(days.day, '%Y-%m') AS year_month, man.url, man.http_status
FROM days LEFT JOIN feed_manifest man ON man.year_month = strftime(days.day, '%Y-%m')
"""


def pending_days_plan(
    spark: SparkSession,
    log: DataFrame | None,
    manifest: DataFrame,
    as_of: dt.date | str,
    default: dt.date | str = DEFAULT_START,
) -> DataFrame:
    """The catch-up's plan: each pending day with its month's URL and fetch status."""
    mark = high_water_mark(log, default)
    return pending_days(spark, mark, parse_day(as_of), manifest)


# ------------------------------------------------------------------ feed_scan_lineage

FEED_SCAN_LINEAGE_SQL = """
SELECT p.date, p.premise_code, p.item_code, p.price, p.source_month, man.url AS file_url
FROM price_feed p JOIN feed_manifest man ON man.year_month = p.source_month AND man.http_status = 200
"""


# ------------------------------------------------------------------ resolve_files

RESOLVE_FILES_SQL = """
WITH months AS (
  SELECT strftime(CAST(d AS DATE), '%Y-%m') AS year_month
  FROM generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d))
SELECT months.year_month,
  format('https://opendata.example.net/prices/price_{}.parquet', months.year_month) AS url,
  man.http_status,
  CASE WHEN man.http_status = 200 THEN 'load' WHEN man.http_status = 404 THEN 'skip' ELSE 'fail' END AS bulk_action,
  CASE WHEN man.http_status = 200 THEN 'load' ELSE 'fail' END AS append_action
FROM months LEFT JOIN feed_manifest man ON man.year_month = months.year_month
"""
