"""Physical plans: filters reach the scans, only needed columns and months are read."""

from __future__ import annotations

import datetime as dt
import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from feedload.operators.selection import (
    RAW,
    candidates,
    checked_side,
    distinct_rows,
    earliest_file_rows,
    new_rows,
    rows_by_key,
    stored_keys,
    with_key_text,
)
from feedload.plans.jobs import Workspace, open_tables
from feedload.plans.prices import price_history, with_copies
from feedload.sources.tables import append_rows, read_keys
from feedload.spec import PRICE


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_catch_up_scan_pushes_date_range_and_files(spark, small_dir):
    t = open_tables(spark, small_dir)
    lo, hi = dt.date(2026, 10, 15), dt.date(2026, 12, 31)
    scan = t.feed.where(F.col("source_month").isin(["2026-10", "2026-11", "2026-12"])).where(
        F.col("date").between(F.lit(lo), F.lit(hi))
    )
    text = plan_text(distinct_rows(scan, RAW))
    assert "GreaterThanOrEqual(date,2026-10-15)" in text
    assert "LessThanOrEqual(date,2026-12-31)" in text
    assert "In(source_month, [2026-10,2026-11,2026-12])" in text
    assert "landed_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_stored_key_scan_reads_only_pending_months_and_keys(spark, small_dir):
    t = open_tables(spark, small_dir)
    ws = Workspace(spark)
    append_rows(t.facts, ws.facts, PRICE)
    keys = read_keys(spark, ws.facts, PRICE, dt.date(2026, 10, 15), dt.date(2026, 12, 31))
    scan = plan_text(keys)
    location = next(line for line in scan.splitlines() if line.startswith("Location:"))
    assert "data_month=2026-10" in location and "data_month=2022-01" not in location
    assert "PartitionFilters:" in scan
    assert "ReadSchema: struct<date:date,premise_code:string,item_code:string>" in scan
    assert "GreaterThanOrEqual(date,2026-10-15)" in scan


def test_broadcast_only_below_the_row_limit(spark, small_dir):
    t = open_tables(spark, small_dir)
    rows = with_key_text(distinct_rows(t.feed, RAW))
    stored = stored_keys(t.facts.select(*PRICE.key), PRICE)
    small = plan_text(new_rows(rows, stored, broadcast_limit=10**9))
    large = plan_text(new_rows(rows, stored, broadcast_limit=10))
    assert "BroadcastHashJoin" in small
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large
    assert checked_side(stored, 10**9) is not None


def test_distinct_runs_before_the_key_join(spark, small_dir):
    t = open_tables(spark, small_dir)
    rows = with_key_text(distinct_rows(t.feed, RAW))
    stored = stored_keys(t.facts.select(*PRICE.key), PRICE)
    text = plan_text(new_rows(rows, stored, broadcast_limit=10))
    tree = text.split("\n\n")[0]
    join_line = next(i for i, line in enumerate(tree.splitlines()) if "SortMergeJoin" in line)
    below = "\n".join(tree.splitlines()[join_line:])
    # The feed side of the join aggregates (per-file distinct) before its key exchange.
    assert "HashAggregate" in below and "LeftAnti" not in tree


def shuffles(df) -> int:
    return plan_text(df).count("Arguments: hashpartitioning(")


def unstored(spark, tables_dir, first_load: bool):
    """The feed's new rows, against no stored keys or against too many to broadcast."""
    t = open_tables(spark, tables_dir)
    stored = stored_keys((t.facts.where("false") if first_load else t.facts).select(*PRICE.key), PRICE)
    return new_rows(rows_by_key(t.feed), stored, broadcast_limit=10)


def test_quarantine_finds_all_rows_of_a_key_in_one_shuffle(spark, small_dir):
    assert shuffles(earliest_file_rows(unstored(spark, small_dir, first_load=True))) == 1


def test_copies_of_a_key_are_counted_in_one_shuffle(spark, small_dir):
    text = plan_text(with_copies(open_tables(spark, small_dir).facts))
    assert text.count("Arguments: hashpartitioning(") == 1 and "Aggregate" not in text


def test_first_load_without_a_key_shuffles_once(spark, small_dir):
    assert shuffles(candidates(unstored(spark, small_dir, first_load=True), keyed=False)) == 1


def test_rerun_shuffles_feed_and_stored_keys_once_each(spark, small_dir):
    text = plan_text(candidates(unstored(spark, small_dir, first_load=False), keyed=True))
    assert text.count("Arguments: hashpartitioning(") == 2 and "Aggregate" not in text


def test_first_load_with_a_key_shuffles_once(spark, small_dir):
    assert shuffles(candidates(unstored(spark, small_dir, first_load=True), keyed=True)) == 1


def test_first_load_with_a_key_sorts_the_feed_once(spark, small_dir):
    tree = plan_text(candidates(unstored(spark, small_dir, first_load=True), keyed=True)).split("\n\n")[0]
    assert tree.count(" Sort (") == 1


def test_keyless_backfill_shuffles_feed_and_stored_keys_once_each(spark, small_dir):
    assert shuffles(candidates(unstored(spark, small_dir, first_load=False), keyed=False)) == 2


def test_whole_number_codes_are_shuffled_as_numbers(spark, small_dir):
    fresh = unstored(spark, small_dir, first_load=False)
    chosen = candidates(fresh, keyed=True)
    for c in ("premise_key", "item_key"):
        assert fresh.schema[c].dataType.typeName() == "long"
        assert chosen.schema[c].dataType.typeName() == "string"


def test_stored_text_matches_only_the_digits_of_a_number(spark):
    day = dt.date(2022, 1, 1)
    ddl = "date date, premise_code bigint, item_code bigint, price double, source_month string"
    feed = spark.createDataFrame([(day, p, 1, 2.5, "2022-01") for p in (7, 8, -9, None)], ddl)
    held = [(day, p, "1") for p in ("07", " 7", "7.0", "seven", "8", "-9", None, "99999999999999999999")]
    stored = spark.createDataFrame(held, "date date, premise_key string, item_key string")
    for limit in (0, 100):
        left = candidates(new_rows(rows_by_key(feed), stored, broadcast_limit=limit), keyed=True).collect()
        assert {(r.premise_code, r.premise_key, r.item_key) for r in left} == {(7, "7", "1"), (None, None, "1")}


def test_price_history_holds_no_spells_in_memory(spark, small_dir):
    text = plan_text(price_history(open_tables(spark, small_dir).facts))
    assert text.count("Arguments: hashpartitioning(") == 1 and "Aggregate" not in text
