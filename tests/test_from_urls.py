"""Loading from URLs: complete files are stored, anything else writes nothing, and no copy stays behind."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from feedload.errors import BadStatus, IncompleteFile, LoadRejected
from feedload.plans.from_urls import backfill_from_urls
from feedload.session import shared_dir
from feedload.sources.feed import read_monthly_files, fetch_files
from feedload.sources.tables import ensure_table, path_exists, read_table
from feedload.spec import LOAD_LOG, PRICE


@pytest.fixture()
def published(spark, scratch):
    """Made-up files of two months, one with text codes; a third month has none."""
    jan = [(dt.date(2024, 1, 5), 1, 1, 1.5)] * 2 + [(dt.date(2024, 1, 6), 1, 1, 2.5)]
    feb = [(dt.date(2024, 2, 5), "1", "1", 3.5), (dt.date(2024, 1, 5), "1", "1", 9.0)]
    spark.createDataFrame(jan, "date date, premise_code long, item_code long, price double").coalesce(1).write.parquet(f"{scratch}/jan")
    spark.createDataFrame(feb, "date date, premise_code string, item_code string, price double").coalesce(1).write.parquet(f"{scratch}/feb")
    return {"2024-01": url_of(f"{scratch}/jan"), "2024-02": url_of(f"{scratch}/feb"), "2024-03": "file:///nowhere/to/be/found"}


def url_of(folder: str) -> str:
    folder = folder.removeprefix("file:")
    return next(f"file://{folder}/{name}" for name in os.listdir(folder) if name.endswith(".parquet"))


def load(spark, scratch, urls, **options):
    ensure_table(spark, f"{scratch}/facts", PRICE)
    table = spark.createDataFrame(list(urls.items()), "year_month string, url string")
    return backfill_from_urls(spark, table, f"{scratch}/facts", f"{scratch}/log", start="2024-01-01", as_of="2024-03-31", now="2024-04-01 00:00:00", **options)


def left_behind(spark, scratch) -> list[str]:
    fetched = [f for f in os.listdir(shared_dir(spark).removeprefix("file:")) if f.startswith("fetched-")]
    runs = f"{scratch}/log_runs".removeprefix("file:")
    return fetched + [f for f in (os.listdir(runs) if os.path.exists(runs) else []) if f != "_journal"]


def test_new_rows_are_stored_and_logged(spark, scratch, published):
    got = [tuple(r) for r in load(spark, scratch, published).orderBy("year_month").collect()]
    assert got == [("2024-01", True, 3, 2), ("2024-02", True, 2, 1), ("2024-03", False, None, 0)]
    assert sorted(str(r.price) for r in read_table(spark, f"{scratch}/facts", PRICE).collect()) == ["1.50", "2.50", "3.50"]
    logged = {str(r.processed_date): (r.file_url, r.records_loaded) for r in read_table(spark, f"{scratch}/log", LOAD_LOG).collect()}
    assert logged["2024-01-06"] == (published["2024-01"], 2) and logged["2024-02-05"] == (published["2024-02"], 1)
    assert left_behind(spark, scratch) == []


def cut_short(urls, landing):
    """Fetches as usual, but reports one byte more than was stored."""
    return fetch_files(urls, landing).withColumn("bytes", F.when(F.col("year_month") == "2024-02", F.col("bytes") + 1).otherwise(F.col("bytes")))


@pytest.mark.parametrize("fault", ["short", "address", "rows"])
def test_a_failed_run_writes_nothing_and_leaves_nothing(spark, scratch, published, fault):
    options, error = {}, {"short": IncompleteFile, "address": BadStatus, "rows": LoadRejected}[fault]
    if fault == "short":
        options["fetch"] = cut_short
    elif fault == "address":
        published["2024-02"] = "nonsense"
    else:
        bad = spark.createDataFrame([(dt.date(2024, 2, 1), 1, 1, 1e12)], "date date, premise_code long, item_code long, price double")
        bad.coalesce(1).write.parquet(f"{scratch}/bad")
        published["2024-02"] = url_of(f"{scratch}/bad")
    with pytest.raises(error):
        load(spark, scratch, published, **options)
    assert read_table(spark, f"{scratch}/facts", PRICE, "2024-01-01", "2024-12-31").count() == 0
    assert not path_exists(spark, f"{scratch}/log")
    assert left_behind(spark, scratch) == []


def test_months_are_looked_up_by_whole_file_names(spark, published):
    files = [(month, path) for month, path in published.items() if "nowhere" not in path]
    feed = read_monthly_files(spark, files)
    assert {r.source_month for r in feed.collect()} == {month for month, _ in files}
    assert "regexp_replace" not in feed._jdf.queryExecution().toString()
