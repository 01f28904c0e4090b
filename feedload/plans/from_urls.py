"""From a list of URLs to stored rows in one job."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.errors import BadStatus, IncompleteFile
from feedload.functions.calendar import run_date, run_time
from feedload.plans import pipelines
from feedload.session import fresh_dir
from feedload.sources.feed import FETCH_SCHEMA, fetch_files, read_monthly_files
from feedload.sources.tables import remove_own
from feedload.spec import DEFAULT_START, PRICE, SOURCE_MONTH, TableSpec


def check_complete(spark: SparkSession, fetched: DataFrame) -> None:
    """Compare the fetched files with the sizes that arrived; raises ``IncompleteFile``.

    Only names and sizes are read.  There is one file for each calendar month.
    """
    sizes = {r.path: r.bytes for r in fetched.where("status = 'fetched'").select("path", "bytes").collect()}
    if sizes:
        held = spark.read.format("binaryFile").load(list(sizes)).select(F.substring_index("path", "/", -1).alias("name"), "length").collect()
        lengths = {r.name: r.length for r in held}
        short = sorted(p for p, size in sizes.items() if lengths.get(p.rsplit("/", 1)[-1]) != size)
        if short:
            raise IncompleteFile(f"not stored as they were fetched: {', '.join(short)}")


def backfill_from_urls(
    spark: SparkSession,
    urls: DataFrame,
    facts: str,
    log: str,
    *,
    start: dt.date | str = DEFAULT_START,
    as_of: dt.date | str | None = None,
    now: dt.datetime | str | None = None,
    spec: TableSpec = PRICE,
    runs_root: str | None = None,
    fetch=fetch_files,
    **options,
) -> DataFrame:
    """Fetch every monthly file, then load and log the new observations as ``backfill`` does.

    ``urls`` has ``year_month`` and ``url``, one for each month from ``start`` through ``as_of``.  Returns for
    each of them whether a file was ``fetched``, its ``file_rows`` and ``records_loaded``.  A file that is not
    there is skipped; one that can't be fetched or arrives incomplete fails the run before anything is
    written, as do the checks of ``backfill``.  Fetched and staged copies are gone when the run ends,
    failed or not; a run that is killed keeps what its successor needs to finish it.
    """
    as_of, now = run_date(as_of), run_time(now)
    root = pipelines.runs_root_for(log, runs_root)
    landing, run_id = fresh_dir(spark, "fetched"), uuid.uuid4().hex
    try:
        # Written down, so that no later step downloads again.
        fetch(urls, f"{landing}/files").write.parquet(f"{landing}/report")
        report = spark.read.schema(FETCH_SCHEMA).parquet(f"{landing}/report")
        failed = report.where("status = 'failed'").select("year_month", "error").collect()
        if failed:
            raise BadStatus("cannot fetch " + ", ".join(f"{r.year_month} ({r.error})" for r in failed))
        check_complete(spark, report)
        files = sorted((r.year_month, r.path) for r in report.where("status = 'fetched'").select("year_month", "path").collect())
        feed = read_monthly_files(spark, files)
        sizes = {r[0]: r[1] for r in feed.groupBy(SOURCE_MONTH).count().collect()}
        done = pipelines.backfill(
            spark, feed, report.select("year_month", "url", "http_status"), facts, log, start=start, as_of=as_of, now=now, spec=spec, runs_root=root, run_id=run_id, **options
        )
        loaded = {r[SOURCE_MONTH]: r.records_loaded for r in done.file_counts.collect()}
        found = dict(files)
        rows = [(m, m in found, sizes.get(m, 0) if m in found else None, loaded.get(m, 0)) for m in pipelines.months_in(run_date(start), as_of)]
        return spark.createDataFrame(rows, "year_month string, fetched boolean, file_rows bigint, records_loaded bigint")
    finally:
        remove_own(spark, landing)
        remove_own(spark, f"{root}/{run_id}")
