"""Taking plain appends back: finished, stopped halfway, and beside equal rows of other runs."""

from __future__ import annotations

import datetime as dt

import pytest

from feedload.errors import LoadRejected
from feedload.plans import pipelines
from feedload.plans.publish import take_back, unfinished_runs
from feedload.sources.tables import read_table
from feedload.spec import PRICE, PRICE_KEYLESS

MONTH = "2024-01"


@pytest.fixture()
def tables(spark):
    """A made-up file with a repeated row."""
    rows = [(dt.date(2024, 1, 5), 1, item, 1.5, MONTH) for item in (1, 1, 2)]
    feed = spark.createDataFrame(rows, "date date, premise_code long, item_code long, price double, source_month string")
    return feed, spark.createDataFrame([(MONTH, "u", 200)], "year_month string, url string, http_status int")


def items(spark, facts):
    return sorted(r.item_code for r in read_table(spark, facts, PRICE_KEYLESS).collect())


def test_equal_rows_of_other_runs_stay(spark, scratch, tables):
    facts, root = f"{scratch}/facts", f"{scratch}/runs"
    runs = [pipelines.append_file(spark, *tables, facts, MONTH, runs_root=root).run for _ in range(3)]
    assert items(spark, facts) == ["1"] * 6 + ["2"] * 3
    for _ in range(2):
        take_back(spark, root, runs[1].run_id)
        assert items(spark, facts) == ["1"] * 4 + ["2"] * 2
    pipelines.append_file(spark, *tables, facts, MONTH, runs_root=root)
    assert items(spark, facts) == ["1"] * 6 + ["2"] * 3


@pytest.mark.parametrize("stop", ["staged", "facts"])
def test_a_stopped_run_is_not_finished_later(spark, scratch, tables, stop):
    facts, root = f"{scratch}/facts", f"{scratch}/runs"

    def hook(step: str) -> None:
        if step == stop:
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        pipelines.append_file(spark, *tables, facts, MONTH, runs_root=root, on_step=hook)
    take_back(spark, root, unfinished_runs(spark, root)[0]["run_id"])
    assert items(spark, facts) == [] and unfinished_runs(spark, root) == []
    pipelines.append_file(spark, *tables, facts, MONTH, runs_root=root)
    assert items(spark, facts) == ["1", "1", "2"]


def test_keys_are_free_again(spark, scratch, tables):
    facts, root, feed = f"{scratch}/facts", f"{scratch}/runs", tables[0].distinct()
    run = pipelines.append_file(spark, feed, tables[1], facts, MONTH, spec=PRICE, runs_root=root).run
    with pytest.raises(LoadRejected):
        pipelines.append_file(spark, feed, tables[1], facts, MONTH, spec=PRICE, runs_root=root)
    take_back(spark, root, run.run_id)
    pipelines.append_file(spark, feed, tables[1], facts, MONTH, spec=PRICE, runs_root=root)
    assert items(spark, facts) == ["1", "2"]


def test_only_known_plain_appends(spark, scratch, tables):
    facts, root = f"{scratch}/facts", f"{scratch}/runs"
    pipelines.append_file(spark, *tables, facts, MONTH, runs_root=root)
    run = pipelines.backfill(spark, *tables, facts, f"{scratch}/log", start="2024-01-01", as_of="2024-01-31", spec=PRICE_KEYLESS, runs_root=root, create=True).run
    for name in ("unknown", run.run_id):
        with pytest.raises(ValueError):
            take_back(spark, root, name)
