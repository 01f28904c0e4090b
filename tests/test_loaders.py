"""The set-based loaders against loops that take one file or one day at a time."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from feedload.plans import jobs
from tests import brute
from tests.helpers import assert_same_rows


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def world(request):
    folder = request.getfixturevalue(request.param)
    feed = _table(folder, "price_feed")
    facts = _table(folder, "price_facts")
    log = _table(folder, "processing_log")
    man = _table(folder, "feed_manifest")
    return {
        "dir": folder,
        "feed": feed,
        "keys": {(r["date"], r["premise_code"], r["item_code"]) for r in facts},
        "log": {r["processed_date"]: (r["processed_at"], r["file_url"], r["records_loaded"]) for r in log},
        "status": {r["year_month"]: r["http_status"] for r in man},
        "urls": {r["year_month"]: r["url"] for r in man},
        "mark": max(r["processed_date"] for r in log),
    }


def _brute_backfill(world, stored, keyed=True):
    try:
        return brute.backfill(world["feed"], stored, world["status"], jobs.START, jobs.AS_OF, keyed)
    except brute.Refused:
        return None


def test_bulk_backfill(spark, world):
    want = _brute_backfill(world, world["keys"])
    got = jobs.bulk_backfill(spark, world["dir"]).collect()
    assert_same_rows(got, [] if want is None else want[0])


def test_backfill_log(spark, world):
    want = _brute_backfill(world, world["keys"])
    got = jobs.backfill_log(spark, world["dir"]).collect()
    expected = world["log"]
    if want is not None:
        expected = brute.backfill_log(world["log"], want[1], want[2], world["urls"], jobs.NOW)
    assert_same_rows(got, [(d, *v) for d, v in expected.items()])


def test_backfill_summary_and_daily_counts(spark, world):
    want = _brute_backfill(world, world["keys"])
    summary = jobs.backfill_summary(spark, world["dir"]).collect()
    daily = jobs.backfill_daily_counts(spark, world["dir"]).collect()
    if want is None:
        assert summary == [] and daily == []
        return
    rows, counts, dates = want
    assert len(summary) == 60
    by_month = {r.year_month: r for r in summary}
    for ym, r in by_month.items():
        assert r.found == (world["status"].get(ym) == 200)
        assert r.records_loaded == counts.get(ym, 0)
        assert r.dates == [d for d in dates.get(ym, []) if d is not None]
    assert sum(r.records_loaded for r in summary) == len(rows)
    per_date = {}
    for r in rows:
        per_date[r[0]] = per_date.get(r[0], 0) + 1
    assert {r.date: r.rows_inserted for r in daily} == per_date


def test_bulk_backfill_keyless(spark, world):
    want = _brute_backfill(world, world["keys"], keyed=False)
    got = jobs.bulk_backfill_keyless(spark, world["dir"]).collect()
    assert_same_rows(got, [] if want is None else want[0])


def test_initial_backfills(spark, world):
    keyed = _brute_backfill(world, set())
    assert_same_rows(jobs.initial_backfill(spark, world["dir"]).collect(), [] if keyed is None else keyed[0])
    keyless = _brute_backfill(world, set(), keyed=False)
    got = jobs.initial_backfill_keyless(spark, world["dir"]).collect()
    assert_same_rows(got, [] if keyless is None else keyless[0])


def test_repair_range_is_backfill_restricted(spark, world):
    feed = [r for r in world["feed"] if r["date"] is not None and jobs.REPAIR_LO <= r["date"] <= jobs.REPAIR_HI]
    try:
        want = brute.backfill(feed, world["keys"], world["status"], jobs.START, jobs.AS_OF)[0]
    except brute.Refused:
        want = []
    assert_same_rows(jobs.repair_backfill_range(spark, world["dir"]).collect(), want)


def _brute_catch_up(world, mark, keyed=True):
    try:
        return brute.catch_up_days(brute.by_day(world["feed"]), set(world["keys"]), world["status"],
                                   mark, jobs.AS_OF, keyed)
    except brute.Refused:
        return None


def test_incremental_catch_up_and_log(spark, world):
    want = _brute_catch_up(world, world["mark"])
    got = jobs.incremental_catch_up(spark, world["dir"]).collect()
    assert_same_rows(got, [] if want is None else want[0])
    log = dict(world["log"])
    if want is not None:
        for d, n in want[1].items():
            url = log[d][1] if d in log else world["urls"][brute.month_of(d)]
            log[d] = (jobs.NOW, url, n)
    assert_same_rows(jobs.catch_up_log(spark, world["dir"]).collect(), [(d, *v) for d, v in log.items()])


def test_catch_up_keyless(spark, world):
    want = _brute_catch_up(world, world["mark"], keyed=False)
    assert_same_rows(jobs.catch_up_keyless(spark, world["dir"]).collect(), [] if want is None else want[0])


def test_catch_up_without_log(spark, world):
    want = _brute_catch_up(world, jobs.START)
    assert_same_rows(jobs.catch_up_without_log(spark, world["dir"]).collect(), [] if want is None else want[0])


def test_catch_up_rerun_changes_nothing(spark, world):
    first = jobs.catch_up_log(spark, world["dir"]).collect()
    assert_same_rows(jobs.catch_up_rerun(spark, world["dir"]).collect(), first)


def test_backfill_rerun_logs_zero(spark, world):
    first = {r.processed_date: r for r in jobs.backfill_log(spark, world["dir"]).collect()}
    second = {r.processed_date: r for r in jobs.backfill_rerun(spark, world["dir"]).collect()}
    assert first.keys() == second.keys()
    want = _brute_backfill(world, world["keys"])
    touched = set() if want is None else {d for ds in want[2].values() for d in ds}
    for d, r in second.items():
        if d in touched:
            assert (r.processed_at, r.file_url, r.records_loaded) == (jobs.NEXT_DAY, first[d].file_url, 0)
        else:
            assert r == first[d]


def test_stream_catch_up(spark, world):
    want = brute.stream(world["feed"], world["keys"], world["status"], world["mark"])
    assert_same_rows(jobs.stream_catch_up(spark, world["dir"]).collect(), want)


def test_stream_append_raw(spark, world):
    rows = [r for r in world["feed"] if not brute.unstorable(r["price"])]
    want = [brute.conformed(r, with_month=False) + (r["source_month"], r["landed_at"]) for r in rows]
    assert_same_rows(jobs.stream_append_raw(spark, world["dir"]).collect(), want)


def test_load_month_and_day(spark, world):
    feed = [r for r in world["feed"] if r["source_month"] == jobs.LOAD_MONTH]
    status = {jobs.LOAD_MONTH: 200}
    try:
        rows, counts, dates = brute.backfill(feed, world["keys"], status, dt.date(2026, 11, 1), dt.date(2026, 11, 30))
        want = [(jobs.LOAD_MONTH, world["urls"][jobs.LOAD_MONTH], counts[jobs.LOAD_MONTH],
                 [d for d in dates[jobs.LOAD_MONTH] if d is not None])]
    except brute.Refused:
        want = []
    assert_same_rows(jobs.load_month(spark, world["dir"]).collect(), want)
    day = [r for r in brute.by_day(world["feed"]).get((jobs.LOAD_MONTH, jobs.LOAD_DAY), [])]
    try:
        got_rows, counts = brute.catch_up_days({(jobs.LOAD_MONTH, jobs.LOAD_DAY): day}, set(world["keys"]),
                                               status, jobs.LOAD_DAY, jobs.LOAD_DAY)
        want = [(jobs.LOAD_DAY, world["urls"][jobs.LOAD_MONTH], len(got_rows))]
    except brute.Refused:
        want = []
    assert_same_rows(jobs.load_day(spark, world["dir"]).collect(), want)


def test_append_file(spark, world):
    rows = [r for r in world["feed"] if r["source_month"] == jobs.APPEND_MONTH]
    if any(brute.unstorable(r["price"]) for r in rows):
        want = []
    else:
        want = [brute.conformed(r, with_month=False) for r in rows]
    assert_same_rows(jobs.append_file(spark, world["dir"]).collect(), want)


def test_append_file_keyed(spark, world):
    rows = [r for r in world["feed"] if r["source_month"] == jobs.APPEND_MONTH]
    counts = {}
    for r in rows:
        k = brute.raw_key(r)
        counts[k] = counts.get(k, 0) + 1
    offenders = [
        (*k, n, k in world["keys"]) for k, n in counts.items()
        if n > 1 or k in world["keys"] or not brute.complete(k)
    ]
    assert_same_rows(jobs.append_file_keyed(spark, world["dir"]).collect(), offenders)


def test_quarantine_covers_every_key(spark, world):
    got = jobs.backfill_with_quarantine(spark, world["dir"]).collect()
    keys = {brute.raw_key(r) for r in world["feed"]}
    inserted = {(r.date, r.premise_code, r.item_code) for r in got}
    assert len(inserted) == len(got)
    assert inserted <= keys
    bad_keys = {k for k in keys if not brute.complete(k)}
    assert not (inserted & bad_keys)
