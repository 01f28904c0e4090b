"""Single-operator jobs against DuckDB statements, plus the ones without a statement."""

from __future__ import annotations

import pytest

from feedload.plans import operator_jobs as ops
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (ops.month_manifest, ops.MONTH_MANIFEST_SQL),
    (ops.missing_file_policy, ops.MISSING_FILE_POLICY_SQL),
    (ops.stage_batch, ops.STAGE_BATCH_SQL),
    (ops.table_scan, ops.TABLE_SCAN_SQL),
    (ops.append_rows_job, ops.APPEND_ROWS_SQL),
    (ops.keyed_upsert, ops.KEYED_UPSERT_SQL),
    (ops.conform_schema, ops.CONFORM_SCHEMA_SQL),
    (ops.date_filter, ops.DATE_FILTER_SQL),
    (ops.late_data_cutoff, ops.LATE_DATA_CUTOFF_SQL),
    (ops.anti_join_new_rows, ops.ANTI_JOIN_NEW_ROWS_SQL),
    (ops.distinct_rows_job, ops.DISTINCT_ROWS_SQL),
    (ops.distinct_dates, ops.DISTINCT_DATES_SQL),
    (ops.sorted_dates, ops.SORTED_DATES_SQL),
    (ops.high_water_mark_job, ops.HIGH_WATER_MARK_SQL),
    (ops.rows_loaded_job, ops.ROWS_LOADED_SQL),
    (ops.total_loaded_job, ops.TOTAL_LOADED_SQL),
    (ops.calendar_functions, ops.CALENDAR_FUNCTIONS_SQL),
]


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operator_matches_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, sql))


def test_parquet_scan_keeps_every_row_and_names_its_file(spark, small_dir):
    df = ops.parquet_scan(spark, small_dir)
    rows = df.select("file_path").distinct().collect()
    assert len(rows) == 1 and rows[0].file_path.endswith("price_feed.parquet")
    assert df.count() == duckdb_rows(small_dir, "SELECT COUNT(*) FROM price_feed")[0][0]


def test_ensure_table_creates_only_the_missing_log(spark, small_dir):
    got = {r.table_name: (r.created, r.rows) for r in ops.ensure_table_job(spark, small_dir).collect()}
    n = duckdb_rows(small_dir, "SELECT COUNT(*) FROM price_facts")[0][0]
    assert got == {"price_facts": (False, n), "processing_log": (True, 0)}


def test_log_gate_and_entries_follow_the_preview(spark, small_dir):
    gate = ops.log_gate(spark, small_dir).collect()
    entries = {r.processed_date: r.records_loaded for r in ops.log_entries_job(spark, small_dir).collect()}
    assert {r.day for r in gate if r.logged} == set(entries)
    assert all((r.records_loaded > 0) == r.logged for r in gate)


def test_write_audit_publish_records_each_step(spark, small_dir):
    steps = [r.step for r in ops.write_audit_publish(spark, small_dir).collect()]
    assert steps in (["staged", "facts", "done"], ["rejected"])
