"""Hand-written cases for the loading rules, on a three-month feed whose February is missing."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from feedload.errors import BadStatus, LoadRejected, MissingFile, SchemaMismatch
from feedload.functions.conform import conform
from feedload.plans import pipelines
from feedload.plans.jobs import Workspace
from feedload.sources.feed import read_monthly_files
from feedload.spec import PRICE, PRICE_KEYLESS

D = dt.date
NOW = dt.datetime(2022, 3, 2, 12, 0, 0)
LATER = dt.datetime(2022, 3, 3, 12, 0, 0)
TEMPLATE = "https://files.example.org/feed_%s.parquet"
FEED_DDL = "date date, premise_code bigint, item_code bigint, price double, source_month string"

JANUARY = [
    (D(2022, 1, 1), 1, 10, 5.50, "2022-01"),
    (D(2022, 1, 1), 1, 10, 5.50, "2022-01"),
    (D(2022, 1, 1), 2, 10, 5.80, "2022-01"),
    (D(2022, 1, 2), 1, 10, 5.60, "2022-01"),
    (D(2022, 1, 31), 1, 11, 12.00, "2022-01"),
]
MARCH = [
    (D(2022, 3, 1), 1, 10, 6.00, "2022-03"),
    (D(2022, 3, 2), 2, 11, 12.50, "2022-03"),
]


def manifest(spark, template=TEMPLATE, february=404):
    rows = [(m, template % m, s) for m, s in (("2022-01", 200), ("2022-02", february), ("2022-03", 200))]
    return spark.createDataFrame(rows, "year_month string, url string, http_status int")


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def backfill(spark, ws, rows, spec=PRICE, man=None, now=NOW):
    return pipelines.backfill(spark, feed(spark, rows), man or manifest(spark), ws.facts, ws.log,
                              start=D(2022, 1, 1), as_of=D(2022, 3, 2), now=now, spec=spec, create=True)


def catch_up(spark, ws, rows, now=NOW, spec=PRICE):
    from feedload.sources.tables import ensure_table

    ensure_table(spark, ws.facts, spec)
    return pipelines.catch_up(spark, feed(spark, rows), manifest(spark), ws.facts, ws.log,
                              as_of=D(2022, 3, 2), now=now, default_start=D(2022, 1, 1), spec=spec)


def log_counts(ws):
    return [r.records_loaded for r in ws.read_log().orderBy("processed_date").collect()]


def facts(ws, spec=PRICE):
    return sorted(((r.date, r.premise_code, r.item_code, r.price) for r in ws.read_facts(spec).collect()), key=repr)


def test_backfill_skips_missing_month_and_logs_file_totals(spark):
    ws = Workspace(spark)
    r = backfill(spark, ws, JANUARY + MARCH)
    assert r.inserted.count() == 6 and len(facts(ws)) == 6
    assert log_counts(ws) == [4, 4, 4, 2, 2]
    assert {x.source_month: x.records_loaded for x in r.file_counts.collect()} == {"2022-01": 4, "2022-03": 2}


def test_backfill_rerun_inserts_nothing_and_logs_zero(spark):
    ws = Workspace(spark)
    backfill(spark, ws, JANUARY + MARCH)
    r = backfill(spark, ws, JANUARY + MARCH, now=LATER)
    assert r.inserted.count() == 0 and len(facts(ws)) == 6
    assert log_counts(ws) == [0, 0, 0, 0, 0]
    assert {x.processed_at for x in ws.read_log().collect()} == {LATER}


def test_catch_up_logs_per_day_and_rerun_changes_nothing(spark):
    ws = Workspace(spark)
    catch_up(spark, ws, JANUARY + MARCH)
    assert len(facts(ws)) == 6
    assert log_counts(ws) == [2, 1, 1, 1, 1]
    before = sorted(ws.read_log().collect())
    catch_up(spark, ws, JANUARY + MARCH, now=LATER)
    assert sorted(ws.read_log().collect()) == before


def test_late_rows_and_corrections_behind_the_mark(spark):
    ws = Workspace(spark)
    catch_up(spark, ws, JANUARY + MARCH)
    march = [
        (D(2022, 3, 1), 1, 10, 6.00, "2022-03"),
        (D(2022, 3, 2), 2, 11, 13.00, "2022-03"),
        (D(2022, 3, 2), 3, 10, 6.10, "2022-03"),
        (D(2022, 3, 1), 3, 10, 6.20, "2022-03"),
    ]
    catch_up(spark, ws, JANUARY + march)
    stored = facts(ws)
    assert len(stored) == 7
    assert (D(2022, 3, 2), "2", "11", Decimal("12.50")) in stored
    assert (D(2022, 3, 1), "3", "10", Decimal("6.20")) not in stored
    log = {r.processed_date: r.records_loaded for r in ws.read_log().collect()}
    assert log[D(2022, 3, 2)] == 1

    # A backfill from moved files repairs the late row and keeps every logged URL.
    urls = {r.processed_date: r.file_url for r in ws.read_log().collect()}
    backfill(spark, ws, JANUARY + march, man=manifest(spark, "https://mirror.example.org/m_%s.parquet"))
    assert len(facts(ws)) == 8
    assert log_counts(ws) == [0, 0, 0, 1, 1]
    assert {r.processed_date: r.file_url for r in ws.read_log().collect()} == urls


def test_conflicting_new_key_refuses_keyed_and_stores_keyless(spark):
    rows = JANUARY + [(D(2022, 1, 2), 1, 10, 9.99, "2022-01")] + MARCH
    ws = Workspace(spark)
    with pytest.raises(LoadRejected) as err:
        backfill(spark, ws, rows)
    assert {r.reason for r in err.value.violations.collect()} == {"conflict"}
    from feedload.sources.tables import path_exists

    assert not path_exists(spark, ws.facts) and ws.read_log().count() == 0
    free = Workspace(spark)
    backfill(spark, free, rows, spec=PRICE_KEYLESS)
    assert len(facts(free, PRICE_KEYLESS)) == 7


def test_null_code_refuses_keyed_and_repeats_keyless(spark):
    rows = JANUARY + [(D(2022, 1, 2), None, 10, 1.00, "2022-01")] + MARCH
    with pytest.raises(LoadRejected):
        backfill(spark, Workspace(spark), rows)
    free = Workspace(spark)
    backfill(spark, free, rows, spec=PRICE_KEYLESS)
    assert len(facts(free, PRICE_KEYLESS)) == 7
    backfill(spark, free, rows, spec=PRICE_KEYLESS)
    assert len(facts(free, PRICE_KEYLESS)) == 8


def test_rows_of_other_months_go_to_the_earliest_file(spark):
    march = MARCH + [(D(2022, 1, 2), 1, 10, 7.77, "2022-03"), (D(2022, 1, 15), 9, 10, 1.00, "2022-03")]
    ws = Workspace(spark)
    backfill(spark, ws, JANUARY + march)
    stored = facts(ws)
    assert len(stored) == 7 and (D(2022, 1, 2), "1", "10", Decimal("5.60")) in stored
    log = {r.processed_date: r for r in ws.read_log().collect()}
    assert log[D(2022, 1, 2)].file_url == TEMPLATE % "2022-01"
    assert log[D(2022, 1, 2)].records_loaded == 3
    daily = Workspace(spark)
    catch_up(spark, daily, JANUARY + march)
    assert len(facts(daily)) == 6


def test_plain_append_is_not_idempotent(spark):
    man = manifest(spark)
    ws = Workspace(spark)
    rows = feed(spark, JANUARY + MARCH)
    pipelines.append_file(spark, rows, man, ws.facts, "2022-01", spec=PRICE_KEYLESS)
    assert len(facts(ws, PRICE_KEYLESS)) == 5
    pipelines.append_file(spark, rows, man, ws.facts, "2022-01", spec=PRICE_KEYLESS)
    assert len(facts(ws, PRICE_KEYLESS)) == 10
    with pytest.raises(LoadRejected):
        pipelines.append_file(spark, rows, man, Workspace(spark).facts, "2022-01", spec=PRICE)
    with pytest.raises(MissingFile):
        pipelines.append_file(spark, rows, man, Workspace(spark).facts, "2022-02", spec=PRICE_KEYLESS)


def test_future_mark_means_no_pending_days(spark):
    ws = Workspace(spark)
    spark.createDataFrame(
        [(D(2022, 4, 1), dt.datetime(2022, 4, 2), "x", 3)],
        "processed_date date, processed_at timestamp_ntz, file_url string, records_loaded int",
    ).write.parquet(ws.log)
    r = catch_up(spark, ws, JANUARY + MARCH)
    assert r.inserted.count() == 0 and facts(ws) == []


def test_unreadable_log_fails(spark, scratch):
    import os

    ws = Workspace(spark)
    os.makedirs(ws.log, exist_ok=True)
    with open(f"{ws.log}/part-00000.parquet", "wb") as f:
        f.write(b"this is made up and not parquet")
    with pytest.raises(Exception):
        catch_up(spark, ws, JANUARY + MARCH)


def test_unstorable_price_or_extra_column_writes_nothing(spark):
    ws = Workspace(spark)
    with pytest.raises(LoadRejected):
        backfill(spark, ws, JANUARY + MARCH + [(D(2022, 3, 2), 5, 5, 100000000.0, "2022-03")])
    from feedload.sources.tables import path_exists

    assert not path_exists(spark, ws.facts) and ws.read_log().count() == 0
    five = spark.createDataFrame([(D(2022, 1, 1), 1, 1, 1.0, 7)], "a date, b bigint, c bigint, d double, e int")
    with pytest.raises(SchemaMismatch):
        conform(five, PRICE)


def test_empty_published_month_changes_nothing(spark):
    ws = Workspace(spark)
    pipelines.backfill(spark, feed(spark, JANUARY + MARCH), manifest(spark, february=200), ws.facts, ws.log,
                       start=D(2022, 1, 1), as_of=D(2022, 3, 2), now=NOW, create=True)
    assert log_counts(ws) == [4, 4, 4, 2, 2]


def test_other_status_fails_the_backfill(spark):
    with pytest.raises(BadStatus):
        pipelines.backfill(spark, feed(spark, JANUARY), manifest(spark, february=500), Workspace(spark).facts,
                           Workspace(spark).log, start=D(2022, 1, 1), as_of=D(2022, 3, 2), now=NOW, create=True)


def test_string_codes_in_one_file_load_alike(spark, scratch):
    typed = feed(spark, JANUARY)
    text = feed(spark, MARCH).select(
        "date", F.col("premise_code").cast("string"), F.col("item_code").cast("string"),
        F.col("price").cast("decimal(12,3)"), "source_month",
    )
    typed.drop("source_month").write.parquet(f"{scratch}/jan")
    text.drop("source_month").write.parquet(f"{scratch}/mar")
    mixed = read_monthly_files(spark, [("2022-01", f"{scratch}/jan"), ("2022-03", f"{scratch}/mar")])
    ws = Workspace(spark)
    pipelines.backfill(spark, mixed, manifest(spark), ws.facts, ws.log, start=D(2022, 1, 1),
                       as_of=D(2022, 3, 2), now=NOW, create=True)
    assert len(facts(ws)) == 6 and log_counts(ws) == [4, 4, 4, 2, 2]


def test_quarantine_sets_bad_keys_aside(spark):
    rows = JANUARY + [(D(2022, 1, 2), 1, 10, 9.99, "2022-01"), (D(2022, 1, 3), None, 1, 1.0, "2022-01"),
                      (D(2022, 3, 2), 7, 7, 1e9, "2022-03")] + MARCH
    ws = Workspace(spark)
    r = pipelines.backfill(spark, feed(spark, rows), manifest(spark), ws.facts, ws.log, start=D(2022, 1, 1),
                           as_of=D(2022, 3, 2), now=NOW, create=True, quarantine=ws.quarantine)
    assert r.inserted.count() == 5
    reasons = sorted(x.reason for x in spark.read.parquet(ws.quarantine).collect())
    assert reasons == ["bad_price", "conflict", "conflict", "null_key"]
