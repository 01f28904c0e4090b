"""Loading jobs against DuckDB statements of what they insert or report."""

from __future__ import annotations

import pytest

from feedload.plans import jobs
from feedload.plans import loader_sql as sql
from feedload.streaming import append_raw
from tests.helpers import assert_same_rows, duckdb_rows

CASES = [
    (jobs.bulk_backfill, sql.BULK_BACKFILL_SQL),
    (jobs.bulk_backfill_keyless, sql.BULK_BACKFILL_KEYLESS_SQL),
    (jobs.initial_backfill, sql.INITIAL_BACKFILL_SQL),
    (jobs.initial_backfill_keyless, sql.INITIAL_BACKFILL_KEYLESS_SQL),
    (jobs.repair_backfill_range, sql.REPAIR_BACKFILL_RANGE_SQL),
    (jobs.backfill_daily_counts, sql.BACKFILL_DAILY_COUNTS_SQL),
    (jobs.backfill_summary, sql.BACKFILL_SUMMARY_SQL),
    (jobs.incremental_catch_up, sql.INCREMENTAL_CATCH_UP_SQL),
    (jobs.catch_up_keyless, sql.CATCH_UP_KEYLESS_SQL),
    (jobs.catch_up_without_log, sql.CATCH_UP_WITHOUT_LOG_SQL),
    (jobs.load_day, sql.LOAD_DAY_SQL),
    (jobs.load_month, sql.LOAD_MONTH_SQL),
    (jobs.append_file, sql.APPEND_FILE_SQL),
    (jobs.append_file_keyed, sql.APPEND_FILE_KEYED_SQL),
    (jobs.backfill_log, sql.BACKFILL_LOG_SQL),
    (jobs.backfill_rerun, sql.BACKFILL_RERUN_SQL),
    (jobs.catch_up_log, sql.CATCH_UP_LOG_SQL),
    (jobs.catch_up_rerun, sql.CATCH_UP_RERUN_SQL),
    (jobs.stream_append_raw, append_raw.STREAM_APPEND_RAW_SQL),
]


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_loader_matches_sql(spark, request, folder_name, job, statement):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder).collect(), duckdb_rows(folder, statement))
