"""The daily price summary and suspect prices against SQL, and what a refresh leaves alone."""

from __future__ import annotations

import datetime as dt

import pytest

from feedload.plans import jobs, pipelines, summaries, suspects
from feedload.spec import PRICE
from tests.helpers import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(jobs.refresh_daily_summary, summaries.DAILY_SUMMARY_SQL), (jobs.suspect_prices, suspects.SUSPECT_PRICES_SQL)], ids=["summary", "suspects"])
def test_job_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_prices_at_a_limit_are_not_suspect(spark):
    day = dt.date(2024, 1, 5)
    # Made-up prices around 0.07: the limits are 0.35 and 0.014.
    prices = [0.07, 0.07, 0.07, 0.07, 0.07, 0.35, 0.351, 0.014, 0.0139, 0.0, float("inf"), float("nan"), None]
    feed = spark.createDataFrame([(day, n, 1, price, "2024-01") for n, price in enumerate(prices)] + [(day, 1, 2, -1.0, "2024-01")] * 2,
                                 "date date, premise_code long, item_code long, price double, source_month string")
    facts = spark.createDataFrame([(day, "6", "1", None), (day, "8", "1", None)], PRICE.schema)
    found = suspects.suspect_prices(feed, facts).collect()
    assert sorted((r.item_code, r.price, r.typical_price) for r in found) == [
        (1, 0.0, 0.07), (1, 0.0139, 0.07), (1, 0.351, 0.07), (1, float("inf"), 0.07), (2, -1.0, None)]
    assert not any(r.stored for r in found)


def test_only_months_with_new_rows_are_written_again(spark, scratch):
    manifest = spark.createDataFrame([(m, m, 200) for m in ("2024-01", "2024-02")], "year_month string, url string, http_status int")
    schema = "date date, premise_code long, item_code long, price double, source_month string"
    jan, feb = dt.date(2024, 1, 5), dt.date(2024, 2, 5)
    facts, log, summary = f"{scratch}/facts", f"{scratch}/log", f"{scratch}/summary"

    def load(rows):
        pipelines.backfill(spark, spark.createDataFrame(rows, schema), manifest, facts, log, start="2024-01-01", as_of="2024-02-29", create=True)

    def refresh():
        return summaries.refresh_summary(spark, facts, summary, pipelines.runs_root_for(log))

    def files():
        rows = spark.read.parquet(summary).select("data_month", "_metadata.file_path").distinct().collect()
        return {r.data_month: r.file_path for r in rows}

    load([(jan, 1, 1, 2.0, "2024-01"), (feb, 1, 1, 2.0, "2024-02")])
    refresh()
    before = files()
    # Two loads went by without a refresh, as after a stop between load and summary.
    load([(feb, 2, 1, 1.0, "2024-02")])
    load([(feb, 10, 1, 1.0, "2024-02"), (feb, 3, 1, 0.0, "2024-02")])
    assert refresh() == ["2024-02"] and refresh() == []
    after = files()
    assert after["2024-01"] == before["2024-01"] and after["2024-02"] != before["2024-02"]
    got = {r.date: r for r in summaries.read_summary(spark, summary).collect()}
    assert got[feb].cheapest_premises == ["10", "2"] and got[feb].premises == 3 and got[feb].median_price == 1.0
    assert float(got[jan].highest_price) == 2.0
