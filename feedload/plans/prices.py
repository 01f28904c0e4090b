"""What the stored prices say: how long each held, and how they moved within a year; and how to give a table its key.

All of it is grouped by premise and item, which together have one price a day at
most, so no group outgrows the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.functions.calendar import year_month
from feedload.sources.tables import append_rows, ensure_table
from feedload.spec import PRICE

SERIES = ("premise_code", "item_code")
STORED_KEY = ("date", *SERIES)


def price_history(facts: DataFrame) -> DataFrame:
    """Spells during which a premise's price for an item stayed the same, with the price before.

    Days without a price neither end nor split a spell.
    """
    series = Window.partitionBy(*SERIES)
    in_order = series.orderBy("date")
    rows = facts.where(F.col("price").isNotNull()).select(
        *SERIES,
        "date",
        "price",
        F.lag("price").over(in_order).alias("previous_price"),
        F.lag("date").over(in_order).alias("date_before"),
        F.row_number().over(in_order).alias("place"),
        F.max("date").over(series).alias("end"),
        F.count(F.lit(1)).over(series).alias("rows"),
    )
    # A spell ends at the row before the next one's first, the last spell with the series.
    first = rows.where("previous_price is null or previous_price <> price")
    return first.select(
        *SERIES,
        F.col("date").alias("first_date"),
        F.coalesce(F.lead("date_before").over(in_order), "end").alias("last_date"),
        "price",
        (F.coalesce(F.lead("place").over(in_order), F.col("rows") + 1) - F.col("place")).alias("observations"),
        "previous_price",
    )


PRICE_HISTORY_SQL = """
WITH marked AS (
  SELECT *, lag(price) OVER series AS before FROM price_facts WHERE price IS NOT NULL
  WINDOW series AS (PARTITION BY premise_code, item_code ORDER BY date)),
numbered AS (
  SELECT *, SUM(CASE WHEN before IS DISTINCT FROM price THEN 1 ELSE 0 END)
    OVER (PARTITION BY premise_code, item_code ORDER BY date) AS spell FROM marked)
SELECT premise_code, item_code, MIN(date) AS first_date, MAX(date) AS last_date, MIN(price) AS price,
  COUNT(*) AS observations, arg_min(struct_pack(p := before), date).p AS previous_price
FROM numbered GROUP BY premise_code, item_code, spell
"""


def yearly_price_change(facts: DataFrame) -> DataFrame:
    """Per item and month, the geometric mean of its prices' ratios to those of a year earlier, premise by premise.

    A premise counts once, with its mean price of the month, and only if it has one in both months.
    """
    month = F.year("date") * 12 + F.month("date")
    monthly = facts.where("price > 0").groupBy(*SERIES, month.alias("month")).agg(
        F.avg(F.col("price").cast("double")).alias("mean"), F.min(year_month("date")).alias("year_month")
    )
    year_before = Window.partitionBy(*SERIES).orderBy("month").rangeBetween(-12, -12)
    ratio = F.col("mean") / F.first("mean").over(year_before)
    return monthly.withColumn("ratio", ratio).where("ratio is not null").groupBy("item_code", "year_month").agg(
        F.count(F.lit(1)).alias("premises"), F.exp(F.avg(F.log("ratio"))).alias("price_ratio")
    )


YEARLY_PRICE_CHANGE_SQL = """
WITH monthly AS (
  SELECT premise_code, item_code, date_trunc('month', date) AS month, AVG(price) AS mean
  FROM price_facts WHERE price > 0 GROUP BY ALL)
SELECT item_code, strftime(a.month, '%Y-%m') AS year_month, COUNT(*) AS premises, exp(AVG(ln(a.mean / b.mean))) AS price_ratio
FROM monthly a JOIN monthly b USING (premise_code, item_code)
WHERE b.month = a.month - INTERVAL 1 YEAR GROUP BY item_code, a.month
"""


def _nameless() -> Column:
    missing = F.lit(False)
    for part in STORED_KEY:
        missing = missing | F.col(part).isNull()
    return missing


def with_copies(rows: DataFrame) -> DataFrame:
    """Add the ``copies`` of each row's key, whether their prices ``conflict`` and the row's ``place`` among them."""
    by_price = Window.partitionBy(*STORED_KEY).orderBy("price")
    whole = by_price.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.withColumns({
        "copies": F.count(F.lit(1)).over(whole),
        "conflict": ~F.first("price").over(whole).eqNullSafe(F.last("price").over(whole)),
        "place": F.row_number().over(by_price),
    })


def add_key(rows: DataFrame, keyed: str, aside: str, summary: str) -> DataFrame:
    """Write the keyed form of a table that plain appends have filled; its rows with the ``copies`` each had.

    Nothing says which of several prices came first, so every row of a key with two
    prices, a missing one included, goes to ``aside`` with reason ``conflict``, and
    rows with a null in their key with ``null_key``.  ``summary`` keeps the rows that
    decide it: one of each unique key, with its ``copies``, and all of a refused one.
    ``rows`` stay as they are.  The loaders can extend the keyed table at once.
    """
    spark = rows.sparkSession
    nameless = _nameless()
    marked = with_copies(rows.where(~nameless))
    marked.where("conflict or place = 1").drop("place").write.parquet(summary)
    marked = spark.read.parquet(summary)
    refused = marked.where("conflict").select(*rows.columns, F.lit("conflict").alias("reason"))
    rows.where(nameless).withColumn("reason", F.lit("null_key")).unionByName(refused).write.parquet(aside)
    unique = marked.where(~F.col("conflict")).select(*STORED_KEY, "price", "copies")
    ensure_table(spark, keyed, PRICE)
    append_rows(unique, keyed, PRICE, load="keyed")
    return unique


ADD_KEY_SQL = """
SELECT date, CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code, MAX(cents) AS price, COUNT(*) AS copies
FROM (SELECT *, CASE WHEN isnan(price) THEN NULL ELSE CAST(round(price, 2) AS DECIMAL(10, 2)) END AS cents FROM price_feed
  WHERE price IS NULL OR isnan(price) OR abs(round(price, 2)) < 100000000)
WHERE date IS NOT NULL AND premise_code IS NOT NULL AND item_code IS NOT NULL
GROUP BY date, premise_code, item_code
HAVING COUNT(DISTINCT cents) + CASE WHEN COUNT(cents) < COUNT(*) THEN 1 ELSE 0 END = 1
"""
