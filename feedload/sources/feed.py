"""Feed sources: the month manifest, file resolution, fetching and scanning.

A feed is published as one Parquet file per calendar month at a URL made
from a ``%s`` template.  In Spark a feed is one DataFrame over many files
with a ``source_month`` column naming the file each row came from; the
loaders never loop over files on the driver.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.errors import BadStatus, MissingFile, SchemaMismatch
from feedload.functions.calendar import fill_template, months_between, parse_day, year_month
from feedload.functions.conform import as_data_date, code_digits
from feedload.spec import FEED_COLUMNS, SOURCE_MONTH

FOUND, MISSING = 200, 404


def read_feed(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan feed files with their own schema, keeping every column."""
    return spark.read.parquet(*paths)


def month_manifest(
    spark: SparkSession, start: dt.date | str, end: dt.date | str, template: str
) -> DataFrame:
    """One row per month from ``start``'s month through ``end``, ascending.

    Columns ``year_month`` (``yyyy-MM``) and ``url`` (the template filled with
    it).  Empty when ``start``'s month begins after ``end``.
    """
    lo, hi = parse_day(start), parse_day(end)
    months = spark.range(1).select(
        F.explode(months_between(F.lit(lo), F.lit(hi))).alias("month_start")
    )
    return months.select(
        year_month("month_start").alias("year_month"),
        fill_template(template, year_month("month_start")).alias("url"),
    )


def resolve_files(months: DataFrame, fetched: DataFrame) -> DataFrame:
    """What each loader does with each month's file, from what its URL returned.

    ``months`` has ``year_month`` and ``url``; ``fetched`` has ``year_month``
    and ``http_status``.  ``bulk_action`` (backfill and catch-up): ``load`` for
    200, ``skip`` for 404, ``fail`` otherwise, a missing status included.
    ``append_action`` (single-file append): ``load`` for 200, ``fail`` otherwise.
    """
    status = fetched.select("year_month", F.col("http_status").cast("int").alias("http_status"))
    joined = months.join(status, "year_month", "left")
    code = F.col("http_status")
    return joined.select(
        "year_month",
        "url",
        "http_status",
        F.when(code == FOUND, "load").when(code == MISSING, "skip").otherwise("fail").alias("bulk_action"),
        F.when(code == FOUND, "load").otherwise("fail").alias("append_action"),
    )


def files_to_read(
    resolved: DataFrame, action_col: str = "bulk_action"
) -> list[tuple[str, str]]:
    """The ``(year_month, url)`` pairs a loader reads, ascending by month.

    Raises ``BadStatus`` if any month's action is ``fail``.  The manifest has
    one row per calendar month, so collecting it is bounded by the calendar.
    """
    rows = resolved.select("year_month", "url", "http_status", action_col).collect()
    failing = [r for r in rows if r[action_col] == "fail"]
    if failing:
        listed = ", ".join(f"{r.year_month} ({r.http_status})" for r in failing)
        if action_col == "append_action" and all(r.http_status == MISSING for r in failing):
            raise MissingFile(f"file not found for {listed}")
        raise BadStatus(f"cannot read monthly files: {listed}")
    return sorted((r.year_month, r.url) for r in rows if r[action_col] == "load")


def with_file_url(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Tag each row of a found (200) file with its URL; rows of other months drop out.

    The manifest holds one row per month, so Spark's size-checked broadcast
    keeps this join free of a shuffle on the feed.
    """
    found = manifest.where(F.col("http_status") == FOUND).select(
        F.col("year_month").alias(SOURCE_MONTH), F.col("url").alias("file_url")
    )
    return feed.join(found, SOURCE_MONTH, "inner")


def feed_with_lineage(feed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every row of every published file, values untouched, with its file's URL."""
    tagged = with_file_url(feed, manifest)
    return tagged.select(*FEED_COLUMNS, SOURCE_MONTH, "file_url")


# ---------------------------------------------------------------- mixed schemas

_CANONICAL = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("premise_code", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField(SOURCE_MONTH, T.StringType()),
    ]
)


def conform_feed_columns(df: DataFrame) -> DataFrame:
    """Bring one group of same-schema files to the canonical feed schema.

    Codes become decimal-digit strings, prices doubles (so that audits still
    see NaN and oversized values) and dates dates.  Columns are matched by
    position, as the loaders insert them.
    """
    fields = [f for f in df.schema.fields if f.name != SOURCE_MONTH]
    if len(fields) != len(FEED_COLUMNS):
        raise SchemaMismatch(f"feed file needs {len(FEED_COLUMNS)} columns, got {[f.name for f in fields]}")
    date_f, premise_f, item_f, price_f = fields

    def c(f: T.StructField):
        return F.col(f"`{f.name}`")

    return df.select(
        as_data_date(c(date_f), date_f.dataType).alias("date"),
        code_digits(c(premise_f), premise_f.dataType).alias("premise_code"),
        code_digits(c(item_f), item_f.dataType).alias("item_code"),
        c(price_f).cast("double").alias("price"),
        F.col(SOURCE_MONTH),
    )


def _place(path: str) -> str:
    """A path without scheme and host, which Spark adds, and without escapes."""
    return unquote(re.sub("^[A-Za-z0-9+.-]+:(//[^/]*)?", "", path)).rstrip("/")


def read_monthly_files(spark: SparkSession, files: list[tuple[str, str]]) -> DataFrame:
    """Read ``(year_month, path)`` files whose physical types may differ.

    One scan over files of different types fails on an integer/string
    mismatch, with or without schema merging.  So files are grouped by their
    footer schema (read on the driver, one footer per month, bounded by the
    calendar).  Each group is one scan, whose rows get their month by the name of
    their file, looked up whole, and is conformed once; the groups are unioned by name.
    """
    groups: dict[str, list[tuple[str, str]]] = {}
    for ym, path in files:
        schema = spark.read.parquet(path).schema
        groups.setdefault(schema.json(), []).append((ym, path))
    parts = []
    for members in groups.values():
        months = {_place(path): ym for ym, path in members}
        scan = spark.read.parquet(*(path for _, path in members))
        files = [r[0] for r in scan.select("_metadata.file_path").distinct().collect()]
        # A path may be a file or a folder of files.
        held = [(f, months.get(_place(f)) or months[_place(f).rsplit("/", 1)[0]]) for f in files]
        names = F.broadcast(spark.createDataFrame(held, f"_file string, {SOURCE_MONTH} string"))
        group = scan.withColumn("_file", F.col("_metadata.file_path")).join(names, "_file").drop("_file")
        parts.append(conform_feed_columns(group))
    if not parts:
        return spark.createDataFrame([], _CANONICAL)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- fetching

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)


def _default_opener(url: str):
    import urllib.request

    return urllib.request.urlopen(url, timeout=120)


def _fetch_partition(
    landing_dir: str, opener: Callable, chunk: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import urllib.error

        from pyarrow import fs as pafs

        filesystem, root = pafs.FileSystem.from_uri(landing_dir)
        filesystem.create_dir(root, recursive=True)
        for batch in batches:
            out = []
            for ym, url in zip(batch["year_month"], batch["url"]):
                final = f"{root.rstrip('/')}/{ym}.parquet"
                scratch = f"{root.rstrip('/')}/_fetch-{uuid.uuid4().hex}"
                status, code, size, error = "fetched", 200, 0, None
                try:
                    with opener(url) as resp, filesystem.open_output_stream(scratch) as sink:
                        code = int(getattr(resp, "status", 200) or 200)
                        while True:
                            block = resp.read(chunk)
                            if not block:
                                break
                            sink.write(block)
                            size += len(block)
                        declared = (getattr(resp, "headers", None) or {}).get("Content-Length")
                    if declared is not None and int(declared) != size:
                        raise OSError(f"got {size} of {declared} bytes")
                    filesystem.move(scratch, final)
                except urllib.error.HTTPError as err:
                    code, error = int(err.code), str(err)
                    status = "missing" if err.code == 404 else "failed"
                except (FileNotFoundError, urllib.error.URLError) as err:
                    reason = getattr(err, "reason", err)
                    missing = isinstance(err, FileNotFoundError) or isinstance(reason, FileNotFoundError)
                    status, code, error = ("missing", 404, str(err)) if missing else ("failed", None, str(err))
                except Exception as err:  # any other failure is recorded, not raised
                    status, code, error = "failed", None, f"{type(err).__name__}: {err}"
                if status != "fetched":
                    try:
                        filesystem.delete_file(scratch)
                    except Exception:
                        pass
                out.append(
                    (ym, url, f"{landing_dir.rstrip('/')}/{ym}.parquet" if status == "fetched" else None, status, code, size if status == "fetched" else None, error)
                )
            yield pd.DataFrame(out, columns=[f.name for f in FETCH_SCHEMA.fields])

    return run


def fetch_files(
    manifest: DataFrame,
    landing_dir: str,
    parallelism: int | None = None,
    opener: Callable | None = None,
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Copy each month's file from its URL into ``landing_dir``, in parallel.

    ``manifest`` has ``year_month`` and ``url``.  Each month becomes one task
    (up to ``parallelism`` at once) that streams the body in chunks into a
    scratch file and renames it to ``<year_month>.parquet``, so a half-written
    copy is never visible.  Returns per month ``status`` = fetched, missing
    (404 or no such file) or failed, with the HTTP status, size and error.
    """
    spark = manifest.sparkSession
    n = parallelism or max(1, spark.sparkContext.defaultParallelism)
    work = manifest.select("year_month", "url").repartition(n, "year_month")
    fn = _fetch_partition(landing_dir, opener or _default_opener, chunk_bytes)
    return work.mapInPandas(fn, FETCH_SCHEMA)
