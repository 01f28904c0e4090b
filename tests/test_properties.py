"""Properties of the loaders over generated feeds."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedload.errors import LoadRejected
from feedload.plans import pipelines
from feedload.plans.jobs import Workspace
from feedload.spec import PRICE, PRICE_KEYLESS
from tests import brute
from tests.helpers import assert_same_rows

START, AS_OF = dt.date(2022, 1, 1), dt.date(2022, 3, 5)
FEED_DDL = "date date, premise_code bigint, item_code bigint, price double, source_month string"
MONTHS = ("2022-01", "2022-02", "2022-03")


def row(strays: bool):
    day = st.dates(dt.date(2022, 1, 28), dt.date(2022, 3, 3))
    price = st.sampled_from([1.0, 1.25, 2.5, 2.505, float("nan"), None])
    shift = st.sampled_from([0, 0, 0, 1]) if strays else st.just(0)

    def build(d, premise, item, p, s):
        month = MONTHS[min(MONTHS.index(d.strftime("%Y-%m")) + s, 2)]
        return (d, premise, item, p, month)

    return st.builds(build, day, st.integers(1, 3), st.integers(1, 2), price, shift)


def feeds(strays: bool):
    return st.lists(row(strays), min_size=1, max_size=25).flatmap(
        lambda rows: st.just(rows + rows[: len(rows) // 3])
    )


def as_dicts(rows):
    return [dict(zip(("date", "premise_code", "item_code", "price", "source_month"), r)) for r in rows]


def manifest(spark):
    return spark.createDataFrame([(m, f"u/{m}", 200) for m in MONTHS], "year_month string, url string, http_status int")


def run_backfill(spark, ws, rows, spec):
    try:
        return pipelines.backfill(spark, spark.createDataFrame(rows, FEED_DDL), manifest(spark), ws.facts, ws.log,
                                  start=START, as_of=AS_OF, now=dt.datetime(2022, 3, 6), spec=spec, create=True)
    except LoadRejected:
        return None


PROPERTY = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


@PROPERTY
@given(rows=feeds(strays=True), keyed=st.booleans())
def test_backfill_matches_file_loop_and_second_run_adds_nothing(spark, rows, keyed):
    spec = PRICE if keyed else PRICE_KEYLESS
    status = {m: 200 for m in MONTHS}
    try:
        want = brute.backfill(as_dicts(rows), set(), status, START, AS_OF, keyed)[0]
    except brute.Refused:
        want = None
    ws = Workspace(spark, "prop")
    got = run_backfill(spark, ws, rows, spec)
    if want is None:
        assert got is None
        assert ws.read_facts(spec).count() == 0 and ws.read_log().count() == 0
        return
    assert_same_rows(got.inserted.collect(), want)
    before = ws.read_facts(spec).collect()
    if keyed:
        again = run_backfill(spark, ws, rows, spec)
        assert again.inserted.count() == 0
        assert_same_rows(ws.read_facts(spec).collect(), before)
        keys = ws.read_facts(spec).groupBy("date", "premise_code", "item_code").count()
        assert keys.where("count > 1").count() == 0


@PROPERTY
@given(rows=feeds(strays=False))
def test_backfill_and_catch_up_agree_on_a_clean_feed(spark, rows):
    # One price per key, so neither loader refuses the feed.
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1], r[2]), r)
    clean = list(first.values())
    bulk = Workspace(spark, "prop-bulk")
    assert run_backfill(spark, bulk, clean, PRICE) is not None
    daily = Workspace(spark, "prop-daily")
    from feedload.sources.tables import ensure_table

    ensure_table(spark, daily.facts, PRICE)
    pipelines.catch_up(spark, spark.createDataFrame(clean, FEED_DDL), manifest(spark), daily.facts, daily.log,
                       as_of=AS_OF, now=dt.datetime(2022, 3, 6), default_start=START)
    assert_same_rows(bulk.read_facts().collect(), daily.read_facts().collect())
