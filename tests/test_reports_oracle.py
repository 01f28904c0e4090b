"""Each read-only report against its DuckDB statement, on clean and odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedload.plans import jobs, reports
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (jobs.key_violations, reports.KEY_VIOLATIONS_SQL),
    (jobs.conform_errors, reports.CONFORM_ERRORS_SQL),
    (jobs.late_rows, reports.LATE_ROWS_SQL),
    (jobs.stray_rows, reports.STRAY_ROWS_SQL),
    (jobs.cross_file_keys, reports.CROSS_FILE_KEYS_SQL),
    (jobs.ignored_corrections, reports.IGNORED_CORRECTIONS_SQL),
    (jobs.duplicate_rows, reports.DUPLICATE_ROWS_SQL),
    (jobs.log_gaps, reports.LOG_GAPS_SQL),
    (jobs.log_reconcile, reports.LOG_RECONCILE_SQL),
    (jobs.stored_key_audit, reports.STORED_KEY_AUDIT_SQL),
    (jobs.file_version_growth, reports.FILE_VERSION_GROWTH_SQL),
    (jobs.pending_days, reports.PENDING_DAYS_SQL),
    (jobs.pending_day_counts, reports.PENDING_DAY_COUNTS_SQL),
    (jobs.feed_scan_lineage, reports.FEED_SCAN_LINEAGE_SQL),
    (jobs.resolve_files, reports.RESOLVE_FILES_SQL),
]


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_approx_keys_within_five_percent(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    approx = {r.source_month: r.approx_keys for r in jobs.approx_distinct_keys_by_month(spark, folder).collect()}
    exact = dict(duckdb_rows(folder, reports.EXACT_DISTINCT_KEYS_BY_MONTH_SQL))
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n, (month, approx[month], n)


def test_approx_keys_keep_null_parts_apart(spark):
    # Keys that differ only in which part is null must count as different keys.
    df = spark.createDataFrame(
        [("2024-01", None, 1, 2), ("2024-01", None, 2, 1), ("2024-01", None, None, 1), ("2024-01", None, 1, None)],
        "source_month string, date date, premise_code bigint, item_code bigint",
    )
    row = reports.approx_distinct_keys_by_month(df).first()
    assert row.approx_keys == 4.0


def test_conform_errors_keep_repeats_and_infinities(spark):
    rows = [
        ("2024-01-02", 1, 1, 99999999.994, "2024-01"),
        ("2024-01-02", 1, 2, 99999999.995, "2024-01"),
        ("2024-01-02", 1, 2, 99999999.995, "2024-01"),
        ("2024-01-02", 1, 3, float("inf"), "2024-01"),
        ("2024-01-02", 1, 4, float("-inf"), "2024-01"),
        ("2024-01-02", 1, 5, float("nan"), "2024-01"),
        ("2024-01-02", 1, 6, None, "2024-01"),
        ("2024-01-02", 1, 7, -5.0, "2024-01"),
        ("2024-01-02", 1, 8, -100000000.0, "2024-01"),
    ]
    df = spark.createDataFrame(rows, "d string, premise_code bigint, item_code bigint, price double, source_month string")
    df = df.select(F.to_date("d").alias("date"), "premise_code", "item_code", "price", "source_month",
                   F.current_timestamp().alias("landed_at"))
    got = sorted(r.item_code for r in reports.conform_errors(df).collect())
    assert got == [2, 2, 3, 4, 8]
