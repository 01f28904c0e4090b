"""Price reports, the catch-up's summary and the keyed table against their DuckDB statements."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from feedload.plans import jobs, loader_sql, pipelines, prices
from feedload.sources.tables import read_table
from feedload.spec import PRICE
from feedload.streaming import append_raw
from feedload.streaming.catch_up import FEED_SCHEMA
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (jobs.price_history, prices.PRICE_HISTORY_SQL),
    (jobs.add_key_to_table, prices.ADD_KEY_SQL),
    (jobs.catch_up_summary, loader_sql.CATCH_UP_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, sql):
    rows = job(spark, small_dir).collect()
    assert rows
    assert_same_rows(rows, duckdb_rows(small_dir, sql))


def test_diverted_rows_match_sql(spark, scratch):
    prices_given = [100000000.0, 100000000.0, 99999999.995, 99999999.99, float("-inf"), float("nan"), None, -5.0]
    rows = [(dt.date(2024, 1, 2), 1, n, price, "2024-01", 1, dt.datetime(2024, 1, 3)) for n, price in enumerate(prices_given)]
    spark.createDataFrame([*rows, rows[0]], FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/price_feed.parquet")
    rejects = jobs.stream_append_raw_rejects(spark, scratch)
    assert rejects.columns == FEED_SCHEMA.names
    got = sorted(r.item_code for r in rejects.collect())
    feed = duckdb.sql(f"SELECT * FROM read_parquet('{scratch}/price_feed.parquet/*.parquet')")
    feed.create_view("price_feed")
    assert got == sorted(r[2] for r in duckdb.sql(append_raw.STREAM_APPEND_RAW_REJECTS_SQL).fetchall()) == [0, 0, 1, 2, 4]


def test_yearly_change_matches_sql(spark, small_dir):
    got = {(r.item_code, r.year_month): (r.premises, r.price_ratio) for r in jobs.yearly_price_change(spark, small_dir).collect()}
    want = {(item, month): (n, ratio) for item, month, n, ratio in duckdb_rows(small_dir, prices.YEARLY_PRICE_CHANGE_SQL)}
    assert got.keys() == want.keys() and got
    for key, (n, ratio) in want.items():
        assert got[key] == (n, pytest.approx(ratio, rel=1e-9))


def test_rows_set_aside_and_kept_add_up(spark, scratch):
    rows = [("2024-01-01", "1", "1", 1.0), ("2024-01-01", "1", "1", 1.0), ("2024-01-01", "1", "2", 1.0), ("2024-01-01", "1", "2", None),
            ("2024-01-01", "1", "3", None), ("2024-01-01", None, "3", 2.0), ("2024-01-01", None, "3", 2.0)]
    table = spark.createDataFrame(rows, "date string, premise_code string, item_code string, price double")
    table = table.withColumns({"date": F.to_date("date"), "price": F.col("price").cast("decimal(10,2)")})
    kept = prices.add_key(table, f"{scratch}/keyed", f"{scratch}/aside", f"{scratch}/counts").collect()
    assert sorted((r.item_code, r.price, r.copies) for r in kept) == [("1", 1.0, 2), ("3", None, 1)]
    aside = spark.read.parquet(f"{scratch}/aside").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in aside} == {"conflict": 2, "null_key": 2}
    assert sorted(r.item_code for r in read_table(spark, f"{scratch}/keyed", PRICE).collect()) == ["1", "3"]


def test_loaders_extend_the_keyed_table(spark, scratch):
    day = dt.date(2024, 1, 5)
    feed = spark.createDataFrame([(day, 1, n, 1.5, "2024-01") for n in range(4)], "date date, premise_code long, item_code long, price double, source_month string")
    manifest = spark.createDataFrame([("2024-01", "u", 200)], "year_month string, url string, http_status int")
    stored = feed.where("item_code < 3").selectExpr("date", "string(premise_code) premise_code", "string(item_code) item_code", "cast(price as decimal(10, 2)) price")
    prices.add_key(stored.unionByName(stored), f"{scratch}/keyed", f"{scratch}/aside", f"{scratch}/counts")
    loaded = [pipelines.load_day(spark, feed, manifest, f"{scratch}/keyed", day).first().records_loaded for _ in range(2)]
    assert loaded == [1, 0]
    assert read_table(spark, f"{scratch}/keyed", PRICE).count() == 4
