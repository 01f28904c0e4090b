"""Bringing stored prices up to date with what the publisher changed later.

The loaders keep the first price of a key.  This job lets the last one win: it
finds the keys whose latest published price differs from the stored one and
rewrites only the parts of the table that hold such keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.calendar import year_month
from feedload.functions.conform import cents, price_unstorable
from feedload.operators.selection import KEY, checked_side, with_key_text
from feedload.plans.publish import STAGED, LoadRun, StepHook, finish_unfinished, publish_parts, spec_to_json
from feedload.sources.tables import extends_another, read_parts
from feedload.spec import LOAD_PARTITION, MONTH_PARTITION, PRICE, TableSpec


def price_corrections(feed: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored keys whose latest price differs: ``date``, codes, ``old_price``, ``new_price`` and ``landed_at``.

    ``feed`` has ``landed_at``.  Prices that are missing or can't be stored take no part; a key
    keeps its price if its latest rows disagree.
    """
    kind = feed.schema["price"].dataType
    usable = feed.where(~price_unstorable(F.col("price"), kind)).withColumn("cents", cents(F.col("price"), kind))
    published = with_key_text(usable.where("cents is not null and landed_at is not null")).select(*KEY, "landed_at", "cents")
    stored = facts.select("date", F.col("premise_code").alias("premise_key"), F.col("item_code").alias("item_key"), F.col("price").alias("old_price"))
    # Joined first, the rows of a key are together, and the choice among them needs no shuffle of its own.
    latest = published.join(checked_side(stored), list(KEY)).groupBy(*KEY, "old_price").agg(
        F.max(F.struct("landed_at", "cents")).alias("high"), F.max(F.struct("landed_at", (-F.col("cents")).alias("minus"))).alias("low")
    )
    agreed = (F.col("high.cents") == -F.col("low.minus")) & ~F.col("high.cents").eqNullSafe(F.col("old_price"))
    return latest.where(agreed).select(
        "date",
        F.col("premise_key").alias("premise_code"),
        F.col("item_key").alias("item_code"),
        "old_price",
        F.col("high.cents").alias("new_price"),
        F.col("high.landed_at").alias("landed_at"),
    )


PRICE_CORRECTIONS_SQL = """
WITH published AS (
  SELECT date, CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code, landed_at,
    CAST(round(price, 2) AS DECIMAL(10, 2)) AS cents
  FROM price_feed WHERE price IS NOT NULL AND NOT isnan(price) AND abs(round(price, 2)) < 100000000),
latest AS (
  SELECT * FROM published QUALIFY rank() OVER (PARTITION BY date, premise_code, item_code ORDER BY landed_at DESC) = 1)
SELECT date, premise_code, item_code, f.price AS old_price, MIN(cents) AS new_price, MIN(landed_at) AS landed_at
FROM latest JOIN price_facts f USING (date, premise_code, item_code)
GROUP BY date, premise_code, item_code, f.price
HAVING COUNT(DISTINCT cents) = 1 AND MIN(cents) IS DISTINCT FROM f.price
"""


def corrected_parts(parts: DataFrame, changes: DataFrame) -> DataFrame:
    """The new form of every part that holds a changed price."""
    new = changes.select("date", "premise_code", "item_code", F.lit(True).alias("changed"), "new_price")
    # One value for each calendar month with a change.
    months = [r[0] for r in changes.select(year_month("date")).distinct().collect()]
    rows = parts.where(F.col(MONTH_PARTITION).isin(months)).join(new, ["date", "premise_code", "item_code"], "left")
    # One row for each load and month, however many rows those hold.
    touched = F.broadcast(rows.where("changed").select(MONTH_PARTITION, LOAD_PARTITION).distinct())
    rows = rows.withColumn("price", F.when(F.col("changed"), F.col("new_price")).otherwise(F.col("price")))
    return rows.join(touched, [MONTH_PARTITION, LOAD_PARTITION], "left_semi").select(parts.columns)


def apply_corrections(
    spark: SparkSession, feed: DataFrame, facts: str, *, spec: TableSpec = PRICE, runs_root: str | None = None, on_step: StepHook | None = None
) -> DataFrame:
    """Store the latest published prices in the table at ``facts``; what changed, as ``price_corrections`` gives it.

    The new form of every part with a changed price, that is of one load's rows in one month, is
    staged whole before the first is replaced, so a stopped run can be finished by the next run
    with the same ``runs_root``.  Other parts keep their files.
    """
    if extends_another(spark, facts):
        raise ValueError(f"{facts} starts from the rows of another table; correct that one")
    root = runs_root or f"{facts.rstrip('/')}_runs"
    finish_unfinished(spark, root, on_step)
    run = LoadRun(spark, root, "corrections", {"facts": facts, "spec": spec_to_json(spec), "parts": True}, on_step)
    parts = read_parts(spark, facts, spec)
    changes = run.stage("changes", price_corrections(feed, parts))
    if changes.isEmpty():
        return changes
    run.stage("parts", corrected_parts(parts, changes))
    run.mark(STAGED)
    publish_parts(run, facts)
    return changes
