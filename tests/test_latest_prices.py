"""The price board against its SQL, however rows fall into batches, and after a stop."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest

from feedload.plans import jobs
from feedload.streaming.catch_up import FEED_SCHEMA
from feedload.streaming.latest_prices import LATEST_PRICES_SQL, read_board, stream_latest_prices
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_board_matches_sql(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = jobs.stream_latest_prices(spark, folder).collect()
    assert rows
    assert_same_rows(rows, duckdb_rows(folder, LATEST_PRICES_SQL))


def test_batches_and_replays_change_nothing(spark, small_dir, scratch):
    feed = spark.read.parquet(f"{small_dir}/price_feed.parquet")
    feed.repartition(5).write.parquet(f"{scratch}/landing")  # rows land in no order at all
    board = f"{scratch}/board"
    assert read_board(spark, board) is None
    want = duckdb_rows(small_dir, LATEST_PRICES_SQL)
    stream_latest_prices(spark, f"{scratch}/landing", board, max_files_per_trigger=1)
    assert_same_rows(read_board(spark, board).collect(), want)
    # A stop after the last board was written but before its batch was committed.
    shutil.rmtree(f"{board}/_checkpoint/commits")
    stream_latest_prices(spark, f"{scratch}/landing", board, max_files_per_trigger=1)
    assert_same_rows(read_board(spark, board).collect(), want)


def test_late_rows_and_ties(spark, scratch):
    day, at = (lambda n: dt.date(2024, 1, n)), (lambda n: dt.datetime(2024, 2, n))
    # Made-up prices of one place: a late one for an older date, two that landed together, and some that don't count.
    landed = [[(day(5), 5.0, at(1))], [(day(3), 3.0, at(2)), (day(5), 6.0, at(3)), (day(5), 5.5, at(3))], [(day(4), 4.004, at(4)), (day(9), -1.0, at(5)), (day(9), float("nan"), at(5)), (day(9), 1e8, at(5))]]
    seen = []
    for batch in landed:
        rows = [(date, 1, 2, price, "2024-01", 1, time) for date, price, time in batch]
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream_latest_prices(spark, f"{scratch}/landing", f"{scratch}/board")
        (r,) = read_board(spark, f"{scratch}/board").collect()
        seen.append((r.date.day, float(r.price), r.previous_date and r.previous_date.day, r.previous_price and float(r.previous_price)))
    assert seen == [(5, 5.0, None, None), (5, 5.5, 3, 3.0), (5, 5.5, 4, 4.0)]
