"""The load log: high-water mark, pending days, counts and the upsert.

The log holds one row per data date: when it was last loaded, from which
file and how many rows that load reported.  Its size is bounded by the
calendar (one row per day), so its joins are small and Spark broadcasts
them after checking their size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.functions.calendar import days_between, ntz_literal, parse_day, year_month
from feedload.spec import LOG_SCHEMA, SOURCE_MONTH

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def high_water_mark_frame(
    spark: SparkSession, log: DataFrame | None, default: dt.date | str
) -> DataFrame:
    """One row, ``mark``: the latest logged date, or ``default`` for an empty or missing log."""
    fallback = F.lit(parse_day(default))
    if log is None:
        return spark.range(1).select(fallback.alias("mark"))
    return log.agg(F.coalesce(F.max("processed_date"), fallback).alias("mark"))


def high_water_mark(log: DataFrame | None, default: dt.date | str) -> dt.date:
    """The mark as a value: one aggregate row brought to the driver."""
    if log is None:
        return parse_day(default)
    value = log.agg(F.max("processed_date").alias("m")).first()["m"]
    return value if value is not None else parse_day(default)


def pending_days(
    spark: SparkSession, mark: dt.date, as_of: dt.date, manifest: DataFrame | None = None
) -> DataFrame:
    """Every day from ``mark`` through ``as_of``, both included; none if the mark is later.

    With a manifest, each day carries its month's ``url`` and ``http_status``
    (null where the manifest lacks the month).
    """
    days = spark.range(1).select(F.explode(days_between(F.lit(mark), F.lit(as_of))).alias("day"))
    days = days.withColumn("year_month", year_month("day"))
    if manifest is None:
        return days
    m = manifest.select("year_month", "url", F.col("http_status").cast("int").alias("http_status"))
    return days.join(m, "year_month", "left").select("day", "year_month", "url", "http_status")


def rows_loaded(delta: DataFrame, by: str) -> DataFrame:
    """Rows inserted per load unit: per file (``source_month``) or per day (``date``)."""
    return delta.groupBy(by).agg(F.count(F.lit(1)).cast("int").alias("records_loaded"))


def total_loaded(counts: DataFrame) -> DataFrame:
    """The run total: sum of the per-unit counts, 0 when there are none."""
    return counts.agg(F.coalesce(F.sum("records_loaded"), F.lit(0)).cast("long").alias("total_loaded"))


def loggable(counts: DataFrame) -> DataFrame:
    """Days a catch-up logs: only those that gained rows."""
    return counts.where(F.col("records_loaded") > 0)


def log_entries(counts: DataFrame, urls: DataFrame, now: dt.datetime, date_col: str = "date") -> DataFrame:
    """Log rows for per-day counts: data date, load time, source URL and count.

    ``urls`` maps ``year_month`` to ``url``; each day takes its own month's URL.
    """
    u = urls.select(F.col("year_month").alias("_ym"), F.col("url").alias("file_url"))
    keyed = counts.withColumn("_ym", year_month(date_col))
    return keyed.join(u, "_ym", "left").select(
        F.col(date_col).alias("processed_date"),
        ntz_literal(now).alias("processed_at"),
        "file_url",
        F.col("records_loaded").cast("int").alias("records_loaded"),
    )


def backfill_log_entries(
    file_dates: DataFrame, file_counts: DataFrame, urls: DataFrame, now: dt.datetime
) -> DataFrame:
    """Log rows of a bulk backfill: every date of every file read, with a file's total.

    ``file_dates`` holds the distinct ``(date, source_month)`` pairs of all
    rows read, new or not; ``file_counts`` the rows each file inserted.
    Files apply in ascending month order, so a date in several files ends with
    the latest file's count, while a date logged for the first time takes the
    URL of the earliest file holding it.
    """
    per_date = file_dates.where(F.col("date").isNotNull()).groupBy("date").agg(
        F.min(SOURCE_MONTH).alias("_first"), F.max(SOURCE_MONTH).alias("_last")
    )
    counts = file_counts.select(F.col(SOURCE_MONTH).alias("_last"), F.col("records_loaded").alias("_n"))
    u = urls.select(F.col("year_month").alias("_first"), F.col("url").alias("file_url"))
    return (
        per_date.join(counts, "_last", "left")
        .join(u, "_first", "left")
        .select(
            F.col("date").alias("processed_date"),
            ntz_literal(now).alias("processed_at"),
            "file_url",
            F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("records_loaded"),
        )
    )


def upsert(
    existing: DataFrame | None,
    updates: DataFrame,
    key: list[str] | tuple[str, ...] = ("processed_date",),
    update_cols: list[str] | tuple[str, ...] = ("processed_at", "records_loaded"),
    columns: list[str] | None = None,
) -> DataFrame:
    """Insert new keys; on a conflict replace only ``update_cols`` and keep the rest.

    This is ``INSERT ... ON CONFLICT DO UPDATE SET`` as a full outer join that
    picks each column by which side is present.  ``updates`` must be unique on
    the key.
    """
    columns = columns or LOG_COLUMNS
    key = list(key)
    if existing is None:
        return updates.select(*columns)
    e = existing.select(*columns).withColumn("_e", F.lit(True))
    u = updates.select(*[F.col(c).alias(c if c in key else f"_u_{c}") for c in columns]).withColumn(
        "_u", F.lit(True)
    )
    joined = e.join(u, key, "full_outer")
    picked = []
    for c in columns:
        if c in key:
            picked.append(F.col(c))
        elif c in update_cols:
            picked.append(F.when(F.col("_u"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            picked.append(F.when(F.col("_e"), F.col(c)).otherwise(F.col(f"_u_{c}")).alias(c))
    return joined.select(*picked)
