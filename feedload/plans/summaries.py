"""A price comparison per item and day, kept up to date with the fact table.

The summary lies in folders by month.  A refresh asks the run journal which loads
it has not seen yet and works out anew only the months that these loads touched.
It notes the loads after the summary is written, so a refresh that stopped, or
never started, is made up for by the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.calendar import year_month
from feedload.plans.loader_sql import INCREMENTAL_CATCH_UP_SQL
from feedload.plans.publish import runs_with_facts
from feedload.sources.tables import path_exists, read_table
from feedload.spec import MONTH_PARTITION, PRICE, TableSpec

SUMMARY_SCHEMA = (
    "item_code string, date date, premises bigint, lowest_price decimal(10,2), median_price double, "
    "highest_price decimal(10,2), cheapest_premises array<string>"
)
_SEEN_DIR = "_loads"


def daily_summary(facts: DataFrame) -> DataFrame:
    """Per item and day with a positive price: number of premises, price range, median, and every premise at the lowest price.

    All rows of an item's day are brought together once; premises with equal prices are
    gathered first, and the day's figures come from those.
    """
    rows = facts.where("price > 0").repartition("item_code", "date")
    by_price = rows.groupBy("item_code", "date", "price").agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("premise_code")).alias("who"))
    return by_price.groupBy("item_code", "date").agg(
        F.sum("n").alias("premises"),
        F.min("price").alias("lowest_price"),
        F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"),
        F.max("price").alias("highest_price"),
        F.min_by("who", "price").alias("cheapest_premises"),
    )


def read_summary(spark: SparkSession, location: str) -> DataFrame:
    """The stored summary; no rows if there is none."""
    if not path_exists(spark, location):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(f"{SUMMARY_SCHEMA}, {MONTH_PARTITION} string").parquet(location).drop(MONTH_PARTITION)


def refresh_summary(spark: SparkSession, facts: str, summary: str, runs_root: str, spec: TableSpec = PRICE) -> list[str]:
    """Bring the summary at ``summary`` up to date with the table at ``facts``; the months worked out anew.

    ``runs_root`` holds the journal of the loads into ``facts``.  The first refresh covers the
    whole table.  What is taken out of a table later needs a new summary.
    """
    seen = f"{summary}/{_SEEN_DIR}"
    loads = runs_with_facts(spark, runs_root)
    first = not path_exists(spark, seen)
    if not first:
        loads = loads.join(spark.read.schema("run_id string").parquet(seen), "run_id", "left_anti")
    # A handful of names: the loads since the last refresh.
    new = [(r.run_id, r.kind) for r in loads.collect()]
    if first:
        rows, months = read_table(spark, facts, spec), None
    elif not new:
        return []
    else:
        changed = [f"{runs_root}/{run}/{'changes' if kind == 'corrections' else 'candidates'}" for run, kind in new]
        months = sorted(r[0] for r in spark.read.schema("date date").parquet(*changed).where("date is not null").select(year_month("date")).distinct().collect())
        if months:
            lo, last = (dt.date.fromisoformat(f"{m}-01") for m in (months[0], months[-1]))
            rows = read_table(spark, facts, spec, lo, last + dt.timedelta(days=30)).where(year_month("date").isin(months))
    if first or months:
        out = daily_summary(rows).withColumn(MONTH_PARTITION, year_month("date")).hint("rebalance", MONTH_PARTITION)
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_PARTITION).parquet(summary)
    spark.createDataFrame([(run,) for run, _ in new], "run_id string").coalesce(1).write.mode("append").parquet(seen)
    return months or []


#: The summary after a catch-up through 2026-12-31.
DAILY_SUMMARY_SQL = f"""
WITH held AS (
  SELECT date, premise_code, item_code, price FROM price_facts
  UNION ALL SELECT date, premise_code, item_code, price FROM ({INCREMENTAL_CATCH_UP_SQL})),
ranged AS (SELECT *, MIN(price) OVER (PARTITION BY item_code, date) AS lowest FROM held WHERE price > 0)
SELECT item_code, date, COUNT(*) AS premises, MIN(price) AS lowest_price, median(CAST(price AS DOUBLE)) AS median_price,
  MAX(price) AS highest_price, list_sort(list(premise_code) FILTER (price = lowest)) AS cheapest_premises
FROM ranged GROUP BY item_code, date
"""
