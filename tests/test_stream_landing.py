"""The catch-up stream over a landing folder of many files, across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedload.plans import jobs
from feedload.sources.tables import append_rows
from feedload.spec import PRICE
from feedload.streaming.catch_up import stream_catch_up, streamed_rows
from tests import brute
from tests.helpers import assert_same_rows

UTC = dt.timezone.utc
D = dt.date


def landed(day: dt.date, hour: int = 6) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, tzinfo=UTC)


def rows():
    """Made-up observations around a high-water mark of 2025-03-03, with awkward cases."""
    out = []

    def add(date, premise, item, price, month, on, version=1):
        out.append(dict(date=date, premise_code=premise, item_code=item, price=price,
                        source_month=month, file_version=version, landed_at=landed(on)))

    for day in range(1, 9):
        d = D(2025, 3, day)
        add(d, 10, 1, 1.0 + day, "2025-03", d + dt.timedelta(days=1))
        add(d, 11, 1, 2.0 + day, "2025-03", d + dt.timedelta(days=1))
    add(D(2025, 3, 1), 12, 1, 9.99, "2025-03", D(2025, 3, 2))        # before the mark: never loaded
    add(D(2025, 3, 4), 12, 2, 5.5, "2025-03", D(2025, 3, 6))         # two days late: still loaded
    add(D(2025, 3, 4), 12, 3, 5.5, "2025-03", D(2025, 3, 10))        # six days late: never loaded
    add(D(2025, 3, 5), 10, 1, 7.77, "2025-03", D(2025, 3, 8), 2)     # later correction: ignored
    add(D(2025, 3, 6), 13, 1, 3.0, "2025-03", D(2025, 3, 7))         # exact repeat of the next row
    add(D(2025, 3, 6), 13, 1, 3.0, "2025-03", D(2025, 3, 7))
    add(D(2025, 3, 7), 13, 2, float("nan"), "2025-03", D(2025, 3, 8))  # NaN price stored as null
    add(D(2025, 3, 7), 13, 3, 1.005, "2025-03", D(2025, 3, 8))       # three decimals
    add(D(2025, 3, 9), 14, 1, 4.0, "2025-03", D(2025, 3, 6))         # landed before its date
    add(D(2025, 3, 8), 14, 2, 4.5, "2025-04", D(2025, 3, 9))         # carried in another month's file
    add(D(2025, 4, 1), 14, 3, 6.0, "2025-04", D(2025, 4, 2))
    return out


def write_landing(folder: str, feed: list[dict], days: list[dt.date]) -> None:
    """One file per landing day, modification times in landing order."""
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("date", pa.date32()), ("premise_code", pa.int64()), ("item_code", pa.int64()),
                        ("price", pa.float64()), ("source_month", pa.string()), ("file_version", pa.int32()),
                        ("landed_at", pa.timestamp("us", tz="UTC"))])
    for i, day in enumerate(days):
        part = [r for r in feed if r["landed_at"].date() == day]
        path = f"{folder}/landing-{day.isoformat()}.parquet"
        pq.write_table(pa.Table.from_pylist(part, schema=schema), path)
        stamp = 1_700_000_000 + i * 10
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def setting(spark, scratch):
    stored = spark.createDataFrame(
        [(D(2025, 3, 3), "10", "1", 4.0)], "date date, premise_code string, item_code string, price double"
    ).selectExpr("date", "premise_code", "item_code", "CAST(price AS DECIMAL(10,2)) AS price")
    log = spark.createDataFrame(
        [(D(2025, 3, 3), dt.datetime(2025, 3, 4, 1), "u", 1)],
        "processed_date date, processed_at timestamp_ntz, file_url string, records_loaded int",
    )
    manifest = spark.createDataFrame(
        [("2025-03", "u3", 200), ("2025-04", "u4", 200)], "year_month string, url string, http_status int"
    )
    return stored, log, manifest


def expected(feed, april=200):
    status = {"2025-03": 200, "2025-04": april}
    return brute.stream(feed, {(D(2025, 3, 3), "10", "1")}, status, D(2025, 3, 3))


def run(spark, scratch, setting, name, per_trigger, days_first=None, manifest=None):
    stored, log, default_manifest = setting
    manifest = manifest if manifest is not None else default_manifest
    feed = rows()
    days = sorted({r["landed_at"].date() for r in feed})
    ws = jobs.Workspace(spark, name)
    append_rows(stored, ws.facts, PRICE)
    ws.seed_log(log)
    landing = f"{scratch}/{name}-landing"
    checkpoint = f"{ws.root}/checkpoint"
    if days_first is not None:
        write_landing(landing, feed, days[:days_first])
        stream_catch_up(spark, landing, manifest, ws.facts, ws.log, checkpoint, max_files_per_trigger=per_trigger)
        write_landing(landing, feed, days[days_first:])
    else:
        write_landing(landing, feed, days)
    try:
        root = stream_catch_up(spark, landing, manifest, ws.facts, ws.log, checkpoint,
                               max_files_per_trigger=per_trigger)
    except Exception as err:
        if "was refused" not in str(err):
            raise
        root = f"{ws.log}_runs"
    return streamed_rows(spark, root).collect(), ws


def test_one_file_per_micro_batch(spark, scratch, setting):
    got, ws = run(spark, scratch, setting, "single", 1)
    assert_same_rows(got, expected(rows()))
    keys = ws.read_facts().groupBy("date", "premise_code", "item_code").count()
    assert keys.where("count > 1").count() == 0


def test_all_files_in_one_micro_batch(spark, scratch, setting):
    got, _ = run(spark, scratch, setting, "all", None)
    assert_same_rows(got, expected(rows()))


def test_restart_resumes_after_last_batch(spark, scratch, setting):
    got, ws = run(spark, scratch, setting, "restart", 2, days_first=4)
    assert_same_rows(got, expected(rows()))
    facts = ws.read_facts().collect()
    assert len(facts) == len(expected(rows())) + 1


def test_month_of_unknown_status_stops_the_stream(spark, scratch, setting):
    # April's file answers with a server error, so the first landing day with an April pending day fails.
    manifest = spark.createDataFrame(
        [("2025-03", "u3", 200), ("2025-04", "u4", 500)], "year_month string, url string, http_status int"
    )
    got, _ = run(spark, scratch, setting, "status", None, manifest=manifest)
    assert_same_rows(got, expected(rows(), april=500))


@pytest.mark.parametrize("step", ["staged", "facts", "log", "failed"])
def test_a_refused_batch_stays_refused_after_a_stop(spark, scratch, setting, step):
    stored, log, _ = setting
    manifest = spark.createDataFrame([("2025-03", "u3", 200), ("2025-04", "u4", 500)], "year_month string, url string, http_status int")
    ws = jobs.Workspace(spark, "refused")
    append_rows(stored, ws.facts, PRICE)
    ws.seed_log(log)
    write_landing(f"{scratch}/landing", rows(), sorted({r["landed_at"].date() for r in rows()}))

    def stop(done: str) -> None:
        if done == step:
            raise RuntimeError("stopped")

    for hook, reason in ((stop, "stopped"), (None, "was refused"), (None, "was refused")):
        with pytest.raises(Exception, match=reason):
            stream_catch_up(spark, f"{scratch}/landing", manifest, ws.facts, ws.log, f"{ws.root}/checkpoint", on_step=hook)
    want = expected(rows(), april=500)
    assert_same_rows(streamed_rows(spark, f"{ws.log}_runs").collect(), want)
    assert ws.read_facts().count() == len(want) + 1
