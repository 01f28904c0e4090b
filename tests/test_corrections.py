"""Corrected prices against SQL, and what a correction leaves alone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedload.plans import corrections, jobs
from feedload.sources.tables import append_rows, read_parts, read_table
from feedload.spec import PRICE
from tests.helpers import assert_same_rows, duckdb_rows


def test_corrections_match_sql(spark, small_dir):
    t = jobs.open_tables(spark, small_dir)
    rows = corrections.price_corrections(t.feed, t.facts).collect()
    assert rows
    assert_same_rows(rows, duckdb_rows(small_dir, corrections.PRICE_CORRECTIONS_SQL))


def feed_rows(spark):
    """Made-up prices of two months, some of them changed later."""
    at = lambda day: dt.datetime(2024, 3, day)
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    rows = [(jan, 1, 1, 1.0, at(1)), (jan, 1, 1, 2.005, at(2)), (jan, 1, 2, 1.0, at(1)), (jan, 1, 2, 3.0, at(3)), (jan, 1, 2, 4.0, at(3)), (jan, 1, 3, -7.0, at(2)),
            (jan, 1, 4, float("nan"), at(9)), (jan, 1, 4, 1e9, at(9)), (jan, None, 1, 5.0, at(9)), (feb, 1, 1, 1.0, at(1)), (feb, 1, 1, 1.0, at(1)), (feb, 9, 9, 1.0, at(1))]
    return spark.createDataFrame(rows, "date date, premise_code long, item_code long, price double, landed_at timestamp")


def stored_rows(spark):
    rows = [("2024-01-05", "1", "1", 1.0), ("2024-01-05", "1", "2", 1.0), ("2024-01-05", "1", "3", None), ("2024-01-05", "1", "4", 4.0), ("2024-02-05", "1", "1", 1.0)]
    return spark.createDataFrame(rows, "date string, premise_code string, item_code string, price double").select(
        F.to_date("date").alias("date"), "premise_code", "item_code", F.col("price").cast("decimal(10,2)").alias("price"))


@pytest.mark.parametrize("stop", [None, "staged", "facts"])
def test_only_parts_with_changes_are_rewritten(spark, scratch, stop):
    facts = f"{scratch}/facts"
    append_rows(stored_rows(spark).where("item_code != '4'"), facts, PRICE, "first")
    append_rows(stored_rows(spark).where("item_code = '4'"), facts, PRICE, "second")
    files = lambda: {(r[0], r[1]): r[2] for r in read_parts(spark, facts, PRICE).select("data_month", "data_load", "_metadata.file_path").distinct().collect()}
    before = files()

    def hook(step: str) -> None:
        if step == stop:
            raise RuntimeError("stopped")

    if stop:
        with pytest.raises(RuntimeError):
            corrections.apply_corrections(spark, feed_rows(spark), facts, on_step=hook)
    else:
        changed = corrections.apply_corrections(spark, feed_rows(spark), facts).collect()
        assert sorted((r.item_code, str(r.old_price), str(r.new_price)) for r in changed) == [("1", "1.00", "2.01"), ("3", "None", "-7.00")]
    assert corrections.apply_corrections(spark, feed_rows(spark), facts).count() == 0
    after = files()
    assert {part for part in before if before[part] != after[part]} == {("2024-01", "first")}
    got = sorted((str(r.date), r.item_code, str(r.price)) for r in read_table(spark, facts, PRICE).collect())
    assert got == [("2024-01-05", "1", "2.01"), ("2024-01-05", "2", "1.00"), ("2024-01-05", "3", "-7.00"), ("2024-01-05", "4", "4.00"), ("2024-02-05", "1", "1.00")]


def test_corrected_parts_are_found_without_shuffling_the_table_by_part(spark, small_dir, scratch):
    append_rows(jobs.open_tables(spark, small_dir).facts, f"{scratch}/facts", PRICE)
    parts = read_parts(spark, f"{scratch}/facts", PRICE)
    changes = parts.limit(5).withColumn("new_price", F.col("price") + 1)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = corrections.corrected_parts(parts, changes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [data_month" in plan and "SortMergeJoin [data_month" not in plan
