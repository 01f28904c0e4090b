"""The loaders: plain append, month and day loads, bulk backfill and catch-up.

Each loader takes the feed as one DataFrame over all monthly files (with a
``source_month`` column), the manifest of what fetching each month's URL
returned (``year_month``, ``url``, ``http_status``) and the locations of the
fact table and the load log.  Instead of looping over files and days on the
driver, each loader is one set-based plan:

* **bulk backfill** - every month from ``start`` through the run month in
  one scan: per-file distinct, anti-join on the stored key, the earliest
  file per key, audit, append, and a log row for every date of every file;
* **catch-up** - every day from the log's high-water mark through ``as_of``
  in one scan with a pushed-down date range, each day taking rows only from
  its own month's file, logging the days that gained rows;
* **month / day loads** - the same rules for one file or one day;
* **plain append** - a file's rows as they are, audited for the target.

Every loader stages, audits and publishes through ``publish.LoadRun``; a
refused batch raises ``LoadRejected`` having written nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.errors import BadStatus, LoadRejected, MissingFile
from feedload.functions.calendar import parse_day, run_date, run_time, year_month
from feedload.operators.audit import BAD_PRICE, CONFLICT, NULL_DATE, NULL_KEY, append_key_offenders, has_rows
from feedload.operators.loadlog import (
    backfill_log_entries,
    high_water_mark,
    log_entries,
    loggable,
    rows_loaded,
    upsert,
)
from feedload.operators.selection import (
    RAW,
    candidates,
    key_complete,
    new_rows,
    rows_by_key,
    stored_keys,
    with_key_text,
    with_price_checks,
)
from feedload.plans.publish import (
    REJECTED,
    STAGED,
    LoadRun,
    StepHook,
    finish_unfinished,
    publish,
    spec_to_json,
    stored_form,
)
from feedload.sources.feed import FOUND, MISSING
from feedload.sources.tables import (
    ensure_table,
    path_exists,
    read_keys,
    read_table,
)
from feedload.spec import DEFAULT_START, LOAD_LOG, PRICE, SOURCE_MONTH, TableSpec


@dataclass
class LoadResult:
    """What a load did, read back from its staged copy."""

    run: LoadRun | None
    inserted: DataFrame
    file_counts: DataFrame | None = None
    file_dates: DataFrame | None = None
    resumed: bool = False


def runs_root_for(log_location: str, runs_root: str | None = None) -> str:
    """Where a loader keeps its staging folders and journal, by default beside the log."""
    return runs_root or f"{log_location.rstrip('/')}_runs"


def read_log(spark: SparkSession, location: str) -> DataFrame | None:
    """The load log, or None when it does not exist.  A log that exists but is
    unreadable fails at the first action on it."""
    if not path_exists(spark, location):
        return None
    return read_table(spark, location, LOAD_LOG)


def months_in(start: dt.date, end: dt.date) -> list[str]:
    """``yyyy-MM`` of every month from ``start``'s month through ``end``."""
    out, y, m = [], start.year, start.month
    while dt.date(y, m, 1) <= end:
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _resolved(spark: SparkSession, months: list[str], manifest: DataFrame, action: str) -> list[tuple[str, str]]:
    """The files a run reads, by the same rules as ``resolve_files``.

    The manifest has one row per calendar month, so it is collected once and
    resolved on the driver.
    """
    fetched = {r.year_month: (r.url, r.http_status) for r in manifest.select("year_month", "url", "http_status").collect()}
    out, failing = [], []
    for ym in months:
        url, status = fetched.get(ym, (None, None))
        if status == FOUND:
            out.append((ym, url))
        elif status == MISSING and action == "bulk_action":
            continue
        else:
            failing.append(f"{ym} ({status})")
    if failing:
        if action == "append_action" and all(f.endswith("(404)") for f in failing):
            raise MissingFile(f"file not found for {', '.join(failing)}")
        raise BadStatus(f"cannot read monthly files: {', '.join(failing)}")
    return out


def _urls(manifest: DataFrame) -> DataFrame:
    return manifest.select("year_month", "url")


def classify(cand: DataFrame, keyed: bool) -> DataFrame:
    """Add ``reason``: why the target would refuse a candidate row, null if it would not."""
    if keyed:
        reason = (
            F.when(~key_complete(), F.lit(NULL_KEY))
            .when(F.col("key_rows") > 1, F.lit(CONFLICT))
            .when(F.col("unstorable"), F.lit(BAD_PRICE))
        )
    else:
        reason = F.when(F.col("date").isNull(), F.lit(NULL_DATE)).when(F.col("unstorable"), F.lit(BAD_PRICE))
    return cand.withColumn("reason", reason)


def _stage_dates(run: LoadRun, scan: DataFrame) -> DataFrame:
    """Stage the distinct dates of each file, from which later steps take bounds and null dates."""
    return run.stage("file_dates", scan.select("date", SOURCE_MONTH).distinct())


def _reject_null_dates(run: LoadRun, dates: DataFrame, scan: DataFrame) -> None:
    if has_rows(dates.where(F.col("date").isNull())):
        run.mark(REJECTED)
        raise LoadRejected(f"{run.kind}: a file row has a null date", scan.where(F.col("date").isNull()))


def _as_json(params: dict) -> dict:
    return json.loads(json.dumps(params, default=str))


def _resume(spark: SparkSession, root: str, params: dict, on_step: StepHook | None) -> LoadRun | None:
    """Finish stopped runs; return the one that was started with these parameters, if any."""
    match = None
    for run in finish_unfinished(spark, root, on_step):
        if _as_json(params).items() <= _as_json(run.params).items():
            match = run
    return match


def _audit(run: LoadRun, staged: DataFrame) -> None:
    bad = staged.where(F.col("reason").isNotNull())
    if has_rows(bad):
        run.mark(REJECTED)
        raise LoadRejected(f"{run.kind}: the batch holds rows the target cannot store", bad)


def _clean(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("reason").isNull())


def _result(run: LoadRun, spec: TableSpec, with_month: bool, resumed: bool = False) -> LoadResult:
    staged = _clean(run.staged("candidates"))
    extra = (SOURCE_MONTH,) if with_month else ()
    inserted = stored_form(staged, spec, extra)
    counts = rows_loaded(staged, SOURCE_MONTH)
    dates = run.staged("file_dates") if path_exists(run.spark, run.path("file_dates")) else None
    return LoadResult(run, inserted, counts, dates, resumed)


# ----------------------------------------------------------------- bulk backfill


def backfill(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    facts: str,
    log: str,
    *,
    start: dt.date | str = DEFAULT_START,
    as_of: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    spec: TableSpec = PRICE,
    lo: dt.date | str | None = None,
    hi: dt.date | str | None = None,
    quarantine: str | None = None,
    create: bool = False,
    runs_root: str | None = None,
    run_id: str = "",
    on_step: StepHook | None = None,
) -> LoadResult:
    """Idempotent backfill of every monthly file from ``start`` through ``as_of``.

    Files come from the months whose manifest status is 200; 404 months are
    skipped and any other status fails the run.  Within a file identical rows
    count once; a row is new if its key is not stored; a key new in several
    files takes its rows from the earliest month only.  A keyed target refuses
    the run if such a key has two distinct rows there, if a file row has a
    null date or if a new row has a null code or a price too large to store;
    a target without a key stores conflicting and null-coded rows instead.

    ``lo``/``hi`` restrict the backfill to a range of data dates (the repair
    path): rows outside it, null dates included, take no part, and the log is
    upserted per date that gained rows with that date's own count.  Without
    a range, every date of every file read is logged with that file's total.

    With ``quarantine``, bad keys are set aside in that table with their
    reason instead of failing the run.
    """
    as_of, now = run_date(as_of), run_time(now)
    start = parse_day(start)
    lo = parse_day(lo) if lo is not None else None
    hi = parse_day(hi) if hi is not None else None
    keyed = spec.enforce_key
    root = runs_root_for(log, runs_root)
    params = {
        "kind": "backfill",
        "start": start,
        "as_of": as_of,
        "now": now,
        "lo": lo,
        "hi": hi,
        "facts": facts,
        "log": log,
        "quarantine": quarantine,
        "spec": spec_to_json(spec),
    }
    done = _resume(spark, root, params, on_step)
    if done is not None:
        return _result(done, spec, True, resumed=True)
    files = _resolved(spark, months_in(start, as_of), manifest, "bulk_action")
    scan = feed.where(F.col(SOURCE_MONTH).isin([ym for ym, _ in files]))
    if lo is not None or hi is not None:
        if lo is not None:
            scan = scan.where(F.col("date") >= F.lit(lo))
        if hi is not None:
            scan = scan.where(F.col("date") <= F.lit(hi))
    run = LoadRun(spark, root, "backfill", params, on_step, run_id)
    file_dates = _stage_dates(run, scan)
    if lo is None and hi is None and quarantine is None:
        _reject_null_dates(run, file_dates, scan)

    rows = rows_by_key(scan)
    if create and not path_exists(spark, facts):
        stored = spark.createDataFrame([], "date date, premise_key string, item_key string")
    else:
        stored = stored_keys(read_keys(spark, facts, spec, lo, hi), spec)
    fresh = new_rows(rows, stored)
    # A quarantine takes every row of a refused key.
    cand = classify(with_price_checks(candidates(fresh, keyed and quarantine is None)), keyed)

    staged = run.stage("candidates", cand)
    if quarantine is None:
        _audit(run, staged)
    clean = _clean(staged)

    if lo is None and hi is None:
        updates = backfill_log_entries(file_dates, rows_loaded(clean, SOURCE_MONTH), _urls(manifest), now)
    else:
        per_day = clean.groupBy("date").agg(
            F.count(F.lit(1)).cast("int").alias("records_loaded"), F.min(SOURCE_MONTH).alias("_first")
        )
        urls = _urls(manifest).withColumnRenamed("year_month", "_first")
        updates = per_day.join(urls, "_first", "left").select(
            F.col("date").alias("processed_date"),
            F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz").alias("processed_at"),
            F.col("url").alias("file_url"),
            "records_loaded",
        )
    run.stage("log", upsert(read_log(spark, log), updates))
    if create:
        # Created only once the audit has passed: a refused first load leaves no table behind.
        ensure_table(spark, facts, spec)
    run.mark(STAGED)
    publish(run, facts, spec, log)
    return _result(run, spec, True)


# ----------------------------------------------------------------- catch-up


def catch_up(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    facts: str,
    log: str,
    *,
    as_of: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    default_start: dt.date | str = DEFAULT_START,
    spec: TableSpec = PRICE,
    runs_root: str | None = None,
    on_step: StepHook | None = None,
) -> LoadResult:
    """Daily catch-up from the log's high-water mark through ``as_of``.

    The mark is the latest logged date, or ``default_start`` when the log is
    empty or missing (a missing log is then created).  Each pending day takes
    only rows dated that day from its own month's file, identical rows once;
    rows are new if their key is not stored.  A keyed target refuses the run
    if a new key has two distinct rows, a new row has a null code or a price
    too large to store.  Each day that gained rows is upserted in the log with
    this run's count; its ``file_url`` is kept if the day was logged before.
    """
    as_of, now = run_date(as_of), run_time(now)
    keyed = spec.enforce_key
    root = runs_root_for(log, runs_root)
    ident = {"kind": "catch_up", "as_of": as_of, "now": now, "facts": facts, "log": log,
             "spec": spec_to_json(spec)}
    done = _resume(spark, root, ident, on_step)
    if done is not None:
        return _result(done, spec, False, resumed=True)
    existing = read_log(spark, log)
    mark = high_water_mark(existing, default_start)
    params = {**ident, "mark": mark, "lo": mark, "hi": as_of}

    if mark > as_of:
        empty = stored_form(_empty_candidates(spark), spec)
        return LoadResult(None, empty)
    files = _resolved(spark, months_in(mark, as_of), manifest, "bulk_action")
    scan = feed.where(F.col(SOURCE_MONTH).isin([ym for ym, _ in files])).where(
        F.col("date").between(F.lit(mark), F.lit(as_of))
    )
    scan = scan.where(year_month("date") == F.col(SOURCE_MONTH))
    rows = rows_by_key(scan)
    stored = stored_keys(read_keys(spark, facts, spec, mark, as_of), spec)
    fresh = new_rows(rows, stored)
    cand = classify(with_price_checks(candidates(fresh, keyed)), keyed)

    run = LoadRun(spark, root, "catch_up", params, on_step)
    staged = run.stage("candidates", cand)
    _audit(run, staged)
    day_counts = loggable(rows_loaded(_clean(staged), "date"))
    updates = log_entries(day_counts, _urls(manifest), now)
    run.stage("log", upsert(existing, updates))
    run.mark(STAGED)
    publish(run, facts, spec, log)
    return _result(run, spec, False)


def _empty_candidates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "date date, premise_code bigint, item_code bigint, price double, source_month string, "
        "premise_key string, item_key string, key_rows bigint, price_cents double, unstorable boolean, "
        "reason string",
    )


# ----------------------------------------------------------------- one file, one day


def _month_status(manifest: DataFrame, month: str) -> tuple[str | None, int | None]:
    row = manifest.where(F.col("year_month") == month).select("url", "http_status").first()
    return (row.url, row.http_status) if row is not None else (None, None)


def load_month(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    facts: str,
    month: str,
    *,
    spec: TableSpec = PRICE,
    runs_root: str | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Load one monthly file idempotently; return its count and its dates.

    One row: ``year_month``, ``url``, ``records_loaded`` (rows inserted) and
    ``dates`` (distinct non-null dates of all the file's rows, new or not,
    ascending).  A missing (404) file writes nothing and reports nulls.  Stopped
    runs are finished first; if one of them was this load, its count is returned.
    """
    url, status = _month_status(manifest, month)
    out_schema = "year_month string, url string, records_loaded int, dates array<date>"
    if status == MISSING:
        return spark.createDataFrame([(month, url, None, None)], out_schema)
    if status != FOUND:
        raise BadStatus(f"cannot read {month}: status {status}")
    root = runs_root or f"{facts.rstrip('/')}_runs"
    params = {"kind": "load_month", "month": month, "facts": facts, "spec": spec_to_json(spec)}
    done = _resume(spark, root, params, on_step)
    if done is not None:
        return _month_report(done, month, url)
    scan = feed.where(F.col(SOURCE_MONTH) == month)
    run = LoadRun(spark, root, "load_month", params, on_step)
    dates = _stage_dates(run, scan)
    _reject_null_dates(run, dates, scan)
    bounds = dates.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    run.params = {**params, "lo": bounds.lo, "hi": bounds.hi}
    rows = rows_by_key(scan)
    stored = stored_keys(read_keys(spark, facts, spec, bounds.lo, bounds.hi), spec)
    cand = classify(with_price_checks(candidates(new_rows(rows, stored), spec.enforce_key)), spec.enforce_key)
    _audit(run, run.stage("candidates", cand))
    run.mark(STAGED)
    publish(run, facts, spec, None)
    return _month_report(run, month, url)


def _month_report(run: LoadRun, month: str, url: str) -> DataFrame:
    n = _clean(run.staged("candidates")).count()
    days = run.staged("file_dates").agg(F.array_sort(F.collect_list("date")).alias("dates"))
    return days.select(
        F.lit(month).alias("year_month"),
        F.lit(url).alias("url"),
        F.lit(n).cast("int").alias("records_loaded"),
        "dates",
    )


def load_day(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    facts: str,
    day: dt.date | str,
    *,
    spec: TableSpec = PRICE,
    runs_root: str | None = None,
    on_step: StepHook | None = None,
) -> DataFrame:
    """Load one day's rows from its own month's file idempotently; return the count.

    Stopped runs are finished first; if one of them was this load, its count is returned.

    One row: ``processed_date``, ``file_url`` and ``records_loaded`` (0 when
    nothing was new or the file is missing).
    """
    day = parse_day(day)
    month = day.strftime("%Y-%m")
    url, status = _month_status(manifest, month)
    out_schema = "processed_date date, file_url string, records_loaded int"
    if status == MISSING:
        return spark.createDataFrame([(day, url, 0)], out_schema)
    if status != FOUND:
        raise BadStatus(f"cannot read {month}: status {status}")
    root = runs_root or f"{facts.rstrip('/')}_runs"
    params = {"kind": "load_day", "day": day, "facts": facts, "spec": spec_to_json(spec), "lo": day, "hi": day}
    done = _resume(spark, root, params, on_step)
    if done is not None:
        return spark.createDataFrame([(day, url, _clean(done.staged("candidates")).count())], out_schema)
    scan = feed.where((F.col(SOURCE_MONTH) == month) & (F.col("date") == F.lit(day)))
    rows = rows_by_key(scan)
    stored = stored_keys(read_keys(spark, facts, spec, day, day), spec)
    cand = classify(with_price_checks(candidates(new_rows(rows, stored), spec.enforce_key)), spec.enforce_key)
    run = LoadRun(spark, root, "load_day", params, on_step)
    staged = run.stage("candidates", cand)
    _audit(run, staged)
    run.mark(STAGED)
    publish(run, facts, spec, None)
    n = _clean(staged).count()
    return spark.createDataFrame([(day, url, n)], out_schema)


# ----------------------------------------------------------------- plain append


def append_file(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    target: str,
    month: str,
    *,
    spec: TableSpec = PRICE.keyless(),
    runs_root: str | None = None,
    on_step: StepHook | None = None,
) -> LoadResult:
    """Append every row of one monthly file, repeats kept, with no log.

    Not idempotent: running it twice appends everything twice, but a call after a
    stopped one finishes that append instead of repeating it.  The month's
    file must exist (status 200).  A keyed target refuses the append if any
    key occurs twice in the file, is stored already or has a null part;
    every target refuses a price too large to store.  Creates the table if
    it is absent.
    """
    files = _resolved(spark, [month], manifest, "append_action")
    assert [ym for ym, _ in files] == [month]
    root = runs_root or f"{target.rstrip('/')}_runs"
    params = {"kind": "append_file", "month": month, "facts": target, "spec": spec_to_json(spec)}
    done = _resume(spark, root, params, on_step)
    if done is not None:
        return _result(done, spec, False, resumed=True)
    scan = feed.where(F.col(SOURCE_MONTH) == month).select(*RAW)
    rows = with_price_checks(with_key_text(scan)).withColumn("key_rows", F.lit(1).cast("bigint"))
    run = LoadRun(spark, root, "append_file", params, on_step)
    cand = rows.withColumn("reason", F.when(F.col("unstorable"), F.lit(BAD_PRICE)))
    staged = run.stage("candidates", cand)
    if spec.enforce_key:
        there = path_exists(spark, target)
        bounds = staged.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
        held = read_keys(spark, target, spec, bounds.lo, bounds.hi) if there else spark.createDataFrame([], spec.schema).select(*spec.key)
        stored = stored_keys(held, spec)
        offenders = append_key_offenders(staged, stored)
        if has_rows(offenders):
            run.mark(REJECTED)
            raise LoadRejected("append_file: keys that the keyed table refuses", offenders)
    _audit(run, staged)
    ensure_table(spark, target, spec)  # a refused first load leaves no table behind
    run.mark(STAGED)
    publish(run, target, spec, None)
    return _result(run, spec, False)
