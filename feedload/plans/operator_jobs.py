"""Single operators of the loaders, each run over a folder of tables.

The loaders are chains of small DataFrame operators; these jobs run one
operator on its own over the given tables, so each can be inspected,
timed and checked.  They write nothing except where the operator itself is
a write (staging, appending, creating, publishing), and then only into a new
working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions import calendar as cal
from feedload.functions.conform import conform, price_unstorable
from feedload.operators.loadlog import (
    high_water_mark,
    high_water_mark_frame,
    log_entries,
    loggable,
    pending_days,
    rows_loaded,
    total_loaded,
    upsert,
)
from feedload.operators.selection import (
    RAW,
    candidates,
    distinct_rows,
    key_complete,
    new_rows,
    stored_keys,
    with_key_text,
)
from feedload.plans import jobs, pipelines, reports
from feedload.plans.jobs import AS_OF, FEED_URL_TEMPLATE, NOW, START, Workspace, open_tables, seeded
from feedload.plans.publish import LoadRun, journal_path
from feedload.sources import feed as feed_sources
from feedload.sources.tables import append_rows, ensure_table, read_table
from feedload.spec import LOAD_LOG, PRICE, PRICE_KEYLESS, SOURCE_MONTH

# ------------------------------------------------------------------ sources and sinks


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with its own columns and the file it was read from."""
    scan = feed_sources.read_feed(spark, f"{tables_dir.rstrip('/')}/price_feed.parquet")
    return scan.select(*scan.columns, F.col("_metadata.file_path").alias("file_path"))


def month_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from the start through the feed's latest date, each with its URL."""
    t = open_tables(spark, tables_dir)
    last = t.feed.agg(F.max("date").alias("d")).first()["d"] or START
    return feed_sources.month_manifest(spark, START, last, FEED_URL_TEMPLATE)


MONTH_MANIFEST_SQL = """
SELECT strftime(CAST(d AS DATE), '%Y-%m') AS year_month,
       format('https://opendata.example.net/prices/price_{}.parquet', strftime(CAST(d AS DATE), '%Y-%m')) AS url
FROM generate_series(DATE '2022-01-01', (SELECT date_trunc('month', MAX(date)) FROM price_feed), INTERVAL 1 MONTH) t(d)
"""


def missing_file_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months of the run whose file a loader would skip or fail on, with both actions."""
    return jobs.resolve_files(spark, tables_dir).where(
        (F.col("bulk_action") != "load") | (F.col("append_action") != "load")
    )


MISSING_FILE_POLICY_SQL = """
WITH months AS (
  SELECT strftime(CAST(d AS DATE), '%Y-%m') AS year_month
  FROM generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) t(d))
SELECT months.year_month,
  format('https://opendata.example.net/prices/price_{}.parquet', months.year_month) AS url,
  man.http_status,
  CASE WHEN man.http_status = 200 THEN 'load' WHEN man.http_status = 404 THEN 'skip' ELSE 'fail' END AS bulk_action,
  CASE WHEN man.http_status = 200 THEN 'load' ELSE 'fail' END AS append_action
FROM months LEFT JOIN feed_manifest man ON man.year_month = months.year_month
WHERE man.http_status IS DISTINCT FROM 200
"""


def stage_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the catch-up's candidate batch once, then read counts from the staged copy."""
    t = open_tables(spark, tables_dir)
    mark = high_water_mark(t.log, START)
    scan = t.feed.where(F.col("date").between(F.lit(mark), F.lit(AS_OF))).where(
        cal.year_month("date") == F.col(SOURCE_MONTH)
    )
    ws = Workspace(spark, "stage")
    run = LoadRun(spark, f"{ws.root}/runs", "stage_batch", {"kind": "stage_batch"})
    staged = run.stage("batch", with_key_text(distinct_rows(scan, RAW)))
    return staged.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


STAGE_BATCH_SQL = """
WITH m AS (SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') AS mark FROM processing_log)
SELECT date, COUNT(*) AS rows FROM (
  SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed
  WHERE date BETWEEN (SELECT mark FROM m) AND DATE '2026-12-31' AND strftime(date, '%Y-%m') = source_month)
GROUP BY date
"""


def ensure_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact table and the log if absent: which were created and the rows each holds."""
    t = open_tables(spark, tables_dir)
    ws = Workspace(spark, "ensure")
    ws.extend_facts(t.facts_location)
    made_facts = ensure_table(spark, ws.facts, PRICE)
    made_log = ensure_table(spark, ws.log, LOAD_LOG)
    n_facts = read_table(spark, ws.facts, PRICE).count()
    n_log = read_table(spark, ws.log, LOAD_LOG).count()
    return spark.createDataFrame(
        [("price_facts", made_facts, n_facts), ("processing_log", made_log, n_log)],
        "table_name string, created boolean, rows bigint",
    )


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored facts of the catch-up's pending range, read where they are with the dates pushed down."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t, log=False, label="scan")
    mark = high_water_mark(t.log, START)
    return read_table(spark, ws.facts, PRICE, mark, AS_OF)


TABLE_SCAN_SQL = """
SELECT date, premise_code, item_code, price FROM price_facts
WHERE date BETWEEN (SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') FROM processing_log) AND DATE '2026-12-31'
"""


def append_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every storable feed row, conformed, to a new table and read it back."""
    t = open_tables(spark, tables_dir)
    ws = Workspace(spark, "append")
    rows = t.feed.where(~price_unstorable(F.col("price"))).select(*RAW).drop(SOURCE_MONTH)
    append_rows(conform(rows, PRICE_KEYLESS), ws.facts, PRICE_KEYLESS)
    return read_table(spark, ws.facts, PRICE_KEYLESS)


APPEND_ROWS_SQL = """
SELECT date, CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code,
  CASE WHEN isnan(price) THEN NULL ELSE CAST(round(price, 2) AS DECIMAL(10, 2)) END AS price
FROM price_feed
WHERE price IS NULL OR isnan(price) OR abs(round(price, 2)) < 100000000
"""


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log with the catch-up's preview counts upserted over it, written nowhere."""
    t = open_tables(spark, tables_dir)
    counts = jobs.pending_day_counts(spark, tables_dir).select(
        F.col("processed_date").alias("date"), "records_loaded"
    )
    updates = log_entries(counts, t.manifest.select("year_month", "url"), NOW)
    return upsert(t.log, updates)


KEYED_UPSERT_SQL = """
WITH u AS (
  SELECT processed_date, file_url, records_loaded FROM (""" + reports.PENDING_DAY_COUNTS_SQL + """)
)
SELECT COALESCE(l.processed_date, u.processed_date) AS processed_date,
  CASE WHEN u.processed_date IS NOT NULL THEN TIMESTAMP '2027-01-02 00:00:00' ELSE l.processed_at END AS processed_at,
  CASE WHEN l.processed_date IS NOT NULL THEN l.file_url ELSE u.file_url END AS file_url,
  CASE WHEN u.processed_date IS NOT NULL THEN u.records_loaded ELSE l.records_loaded END AS records_loaded
FROM processing_log l FULL OUTER JOIN u ON l.processed_date = u.processed_date
"""


def write_audit_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run one catch-up and list its journal: each step the run recorded, in order."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t, label="publish")
    r = jobs.run_catch_up(spark, t, ws)
    root = pipelines.runs_root_for(ws.log)
    steps = spark.read.schema("run_id string, kind string, step string, params string, at string").json(
        journal_path(root)
    ).select("run_id", "kind", "step", "at")
    inserted = (r.inserted.count() if r is not None else 0)
    return steps.withColumn("rows_inserted", F.lit(inserted).cast("long")).orderBy("at")


# ------------------------------------------------------------------ projections and filters


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every storable feed row conformed by position to the stored price schema."""
    t = open_tables(spark, tables_dir)
    rows = t.feed.where(~price_unstorable(F.col("price"))).select("date", "premise_code", "item_code", "price")
    return conform(rows, PRICE)


CONFORM_SCHEMA_SQL = APPEND_ROWS_SQL


def date_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows dated from the high-water mark through the run date: the catch-up's scan."""
    t = open_tables(spark, tables_dir)
    mark = high_water_mark(t.log, START)
    return t.feed.where(F.col("date").between(F.lit(mark), F.lit(AS_OF))).select(*RAW)


DATE_FILTER_SQL = """
SELECT date, premise_code, item_code, price, source_month FROM price_feed
WHERE date BETWEEN (SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') FROM processing_log) AND DATE '2026-12-31'
"""


def late_data_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows within the catch-up's horizon: own month's file, dated from the mark through the run date."""
    t = open_tables(spark, tables_dir)
    mark = high_water_mark(t.log, START)
    return t.feed.where(F.col("date").between(F.lit(mark), F.lit(AS_OF))).where(
        cal.year_month("date") == F.col(SOURCE_MONTH)
    ).select(*RAW)


LATE_DATA_CUTOFF_SQL = DATE_FILTER_SQL.strip() + " AND strftime(date, '%Y-%m') = source_month"


def log_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending day with its new-row count and whether the catch-up would log it."""
    t = open_tables(spark, tables_dir)
    mark = high_water_mark(t.log, START)
    days = pending_days(spark, mark, AS_OF)
    counts = jobs.pending_day_counts(spark, tables_dir).select(F.col("processed_date").alias("day"), "records_loaded")
    joined = days.join(counts, "day", "left").select(
        "day", F.coalesce("records_loaded", F.lit(0)).alias("records_loaded")
    )
    gated = loggable(joined).select("day").withColumn("logged", F.lit(True))
    return joined.join(gated, "day", "left").select(
        "day", "records_loaded", F.coalesce("logged", F.lit(False)).alias("logged")
    )


def log_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log rows the catch-up would write for the days that gain rows."""
    t = open_tables(spark, tables_dir)
    counts = jobs.pending_day_counts(spark, tables_dir).select(F.col("processed_date").alias("date"), "records_loaded")
    return log_entries(counts, t.manifest.select("year_month", "url"), NOW)


# ------------------------------------------------------------------ joins and aggregations


def anti_join_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed rows of every file whose key is not stored, codes as digit text."""
    t = open_tables(spark, tables_dir)
    rows = with_key_text(distinct_rows(t.feed, RAW))
    fresh = new_rows(rows, stored_keys(t.facts.select(*PRICE.key), PRICE))
    return fresh.select("date", F.col("premise_key").alias("premise_code"), F.col("item_key").alias("item_code"),
                        "price", SOURCE_MONTH)


ANTI_JOIN_NEW_ROWS_SQL = """
WITH d AS (SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed)
SELECT d.date, CAST(d.premise_code AS VARCHAR) AS premise_code, CAST(d.item_code AS VARCHAR) AS item_code,
  d.price, d.source_month
FROM d WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f WHERE f.date = d.date AND f.premise_code = CAST(d.premise_code AS VARCHAR)
    AND f.item_code = CAST(d.item_code AS VARCHAR))
"""


def distinct_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical rows of one file counted once: the distinct rows of every file."""
    return distinct_rows(open_tables(spark, tables_dir).feed, RAW)


DISTINCT_ROWS_SQL = "SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed"


def distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dates each file covers, new rows or not."""
    feed = open_tables(spark, tables_dir).feed
    return feed.where(F.col("date").isNotNull()).select(SOURCE_MONTH, F.col("date").alias("processed_date")).distinct()


DISTINCT_DATES_SQL = """
SELECT DISTINCT source_month, date AS processed_date FROM price_feed WHERE date IS NOT NULL
"""


def sorted_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, its distinct dates ascending, as the month load reports them."""
    feed = open_tables(spark, tables_dir).feed
    per_file = feed.where(F.col("date").isNotNull()).select(SOURCE_MONTH, "date").distinct()
    return per_file.groupBy(SOURCE_MONTH).agg(F.array_sort(F.collect_list("date")).alias("dates"))


SORTED_DATES_SQL = """
SELECT source_month, list_sort(list(DISTINCT date)) AS dates FROM price_feed WHERE date IS NOT NULL GROUP BY source_month
"""


def high_water_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest logged date, or the start when the log is empty."""
    return high_water_mark_frame(spark, open_tables(spark, tables_dir).log, START)


HIGH_WATER_MARK_SQL = "SELECT COALESCE(MAX(processed_date), DATE '2022-01-01') AS mark FROM processing_log"


def _backfill_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = open_tables(spark, tables_dir)
    rows = with_key_text(distinct_rows(t.feed, RAW))
    fresh = new_rows(rows, stored_keys(t.facts.select(*PRICE.key), PRICE))
    return candidates(fresh, True).where(key_complete())


def rows_loaded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New keys a backfill would take from each file (earliest file per key), written nowhere."""
    return rows_loaded(_backfill_selection(spark, tables_dir), SOURCE_MONTH)


ROWS_LOADED_SQL = """
WITH d AS (SELECT DISTINCT date, premise_code, item_code, price, source_month FROM price_feed
           WHERE date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL),
n AS (SELECT * FROM d WHERE NOT EXISTS (
  SELECT 1 FROM price_facts f WHERE f.date = d.date AND f.premise_code = CAST(d.premise_code AS VARCHAR)
    AND f.item_code = CAST(d.item_code AS VARCHAR)))
SELECT source_month, CAST(COUNT(*) AS INTEGER) AS records_loaded FROM (
  SELECT date, premise_code, item_code, MIN(source_month) AS source_month FROM n GROUP BY ALL)
GROUP BY source_month
"""


def total_loaded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run total of those per-file counts."""
    return total_loaded(rows_loaded_job(spark, tables_dir))


TOTAL_LOADED_SQL = f"SELECT CAST(COALESCE(SUM(records_loaded), 0) AS BIGINT) AS total_loaded FROM ({ROWS_LOADED_SQL})"


# ------------------------------------------------------------------ scalar functions


def calendar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The calendar functions applied to every distinct feed date and landing time."""
    feed = open_tables(spark, tables_dir).feed
    days = feed.where(F.col("date").isNotNull()).groupBy("date").agg(F.min("landed_at").alias("first_landed"))
    return days.select(
        "date",
        cal.month_start("date").alias("month_start"),
        cal.next_month("date").alias("next_month"),
        cal.next_day("date").alias("next_day"),
        cal.year_month("date").alias("year_month"),
        cal.iso_day("date").alias("iso_day"),
        cal.fill_template(FEED_URL_TEMPLATE, cal.year_month("date")).alias("url"),
        cal.utc_day("first_landed").alias("first_landed_day"),
        cal.or_default(F.lit(None).cast("date"), START).alias("default_day"),
    )


CALENDAR_FUNCTIONS_SQL = """
SELECT date, CAST(date_trunc('month', date) AS DATE) AS month_start,
  CAST(date + INTERVAL 1 MONTH AS DATE) AS next_month, CAST(date + INTERVAL 1 DAY AS DATE) AS next_day,
  strftime(date, '%Y-%m') AS year_month, strftime(date, '%Y-%m-%d') AS iso_day,
  format('https://opendata.example.net/prices/price_{}.parquet', strftime(date, '%Y-%m')) AS url,
  CAST(timezone('UTC', MIN(landed_at)) AS DATE) AS first_landed_day, DATE '2022-01-01' AS default_day
FROM price_feed WHERE date IS NOT NULL GROUP BY date
"""
