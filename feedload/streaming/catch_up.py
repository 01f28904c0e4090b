"""The daily catch-up as a Structured Streaming job over a landing folder.

Monthly files are republished about daily and only grow; each version's new
rows land with their ``landed_at``.  The stream treats every UTC landing day
as one catch-up batch: with the files as landed by the end of that day, it
loads every pending day from the high-water mark through the landing day,
takes each day's rows only from its own month's file, and logs the days that
gained rows, which advances the mark.  A row dated before the mark when it
lands is therefore never loaded.

Running one catch-up per landing day would serialise the stream on the
driver.  Instead each micro-batch, however many landing days it holds, is
evaluated in one set-based plan.  For a key not stored yet let ``b`` be the
first landing day on which it is both visible (landed) and pending (its date
has come).  The key is inserted at ``b`` if its date is not before the mark
at ``b``; and the mark at ``b`` is the running maximum, over the earlier
landing days, of the latest date whose key first became pending that day
(keys that were not inserted have dates below the mark and cannot raise
it).  So the marks are a running max over one small row per landing day,
and insertion is a per-key filter: an exact replay of the day-by-day
semantics with aggregations and joins only.

Exactly once: the stream's checkpoint records which files were read, and
every micro-batch is a write-audit-publish run keyed by its epoch id, so a
replayed epoch finishes or skips its run instead of loading twice.  A batch
whose new rows the keyed table refuses publishes the landing days before
the refused one and then stops the stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.errors import LoadRejected
from feedload.functions.calendar import ntz_literal, run_time, utc_day, year_month
from feedload.operators.loadlog import high_water_mark, upsert
from feedload.operators.selection import KEY, RAW, key_complete, new_rows, stored_keys, with_key_text, with_price_checks
from feedload.plans.pipelines import classify, read_log, runs_root_for
from feedload.plans.publish import (
    DONE,
    FACTS,
    FAILED,
    LOG,
    STAGED,
    LoadRun,
    StepHook,
    finish_unfinished,
    journal_path,
    spec_to_json,
    stored_form,
)
from feedload.sources.tables import append_rows, path_exists, read_keys, replace_table
from feedload.spec import DEFAULT_START, LOAD_LOG, PRICE, SOURCE_MONTH, TableSpec

FEED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("premise_code", T.LongType()),
        T.StructField("item_code", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField(SOURCE_MONTH, T.StringType()),
        T.StructField("file_version", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)


def _epoch_state(spark: SparkSession, runs_root: str, epoch_key: str) -> set[str]:
    if not path_exists(spark, journal_path(runs_root)):
        return set()
    j = spark.read.schema("run_id string, kind string, step string, params string, at string").json(
        journal_path(runs_root)
    )
    rows = j.where(F.get_json_object("params", "$.epoch_key") == epoch_key).select("step").collect()
    return {r.step for r in rows}


def _next_landing_lookup(spark: SparkSession, landing_days: list[dt.date]) -> DataFrame:
    """For every day from the first through the last landing day: the first landing day on or after it.

    One row per calendar day of the micro-batch's span, so it is bounded by
    the calendar and small enough for Spark's size-checked broadcast.
    """
    out, i = [], 0
    day, last = landing_days[0], landing_days[-1]
    while day <= last:
        while landing_days[i] < day:
            i += 1
        out.append((day, landing_days[i]))
        day += dt.timedelta(days=1)
    return spark.createDataFrame(out, "a date, b date")


def landed_batches(
    spark: SparkSession,
    landed: DataFrame,
    stored: DataFrame,
    manifest: DataFrame,
    mark: dt.date,
    keyed: bool = True,
) -> tuple[DataFrame, list[tuple[dt.date, dt.date]], dt.date | None, list[dt.date]]:
    """Evaluate every landing day of ``landed`` as one catch-up batch, in day order.

    ``landed`` holds raw feed rows with ``landed_at``; ``stored`` the keys
    stored before the first of them; ``mark`` the high-water mark before it.
    Returns the candidate rows with ``b`` (the landing day that inserts them)
    and ``reason``, the per-day marks, the first landing day whose batch is
    refused (or None) and the landing days.
    """
    found = [r.year_month for r in manifest.where(F.col("http_status") == 200).select("year_month").collect()]
    rows = landed.withColumn("_l", utc_day("landed_at"))
    days = sorted(r._l for r in rows.select("_l").distinct().collect())
    if not days:
        return None, [], None, []
    lookup = _next_landing_lookup(spark, days)
    first_day, last_day = days[0], days[-1]

    own = rows.where(
        (F.col("date") >= F.lit(mark))
        & (F.col("date") <= F.lit(last_day))
        & (year_month("date") == F.col(SOURCE_MONTH))
        & F.col(SOURCE_MONTH).isin(found)
    )
    distinct = own.groupBy(*RAW).agg(F.min("_l").alias("_l"))
    fresh = new_rows(with_key_text(distinct), stored)
    fresh = fresh.withColumn("_a", F.greatest(F.col("_l"), F.col("date")))
    fresh = fresh.join(lookup, F.col("_a") == F.col("a"), "left").withColumn(
        "b", F.when(F.col("_a") <= F.lit(first_day), F.lit(first_day)).otherwise(F.col("b"))
    ).drop("a")

    complete = fresh.where(key_complete())
    first_b = complete.groupBy(*KEY).agg(F.min("b").alias("_b"))
    visible = complete.join(first_b, list(KEY)).where(F.col("_l") <= F.col("_b"))
    if keyed:
        fields = ("premise_code", "item_code", "price", SOURCE_MONTH)
        per_key = visible.groupBy(*KEY, "_b").agg(
            F.count(F.lit(1)).alias("key_rows"), *[F.first(f).alias(f) for f in fields]
        )
        chosen = per_key.select(*RAW, "premise_key", "item_key", "key_rows", F.col("_b").alias("b"))
    else:
        counts = visible.groupBy(*KEY).agg(F.count(F.lit(1)).alias("key_rows"))
        chosen = visible.join(counts, list(KEY)).select(
            *RAW, "premise_key", "item_key", "key_rows", F.col("_b").alias("b")
        )
    partial = fresh.where(~key_complete()).select(
        *RAW, "premise_key", "item_key", F.lit(1).cast("bigint").alias("key_rows"), "b"
    )
    cand = chosen.unionByName(partial).where(F.col("b").isNotNull())
    cand = classify(with_price_checks(cand), keyed)

    per_day = {r.b: r.d for r in cand.groupBy("b").agg(F.max("date").alias("d")).collect()}
    marks, running = [], mark
    for day in days:
        marks.append((day, running))
        if day in per_day and per_day[day] is not None and per_day[day] > running:
            running = per_day[day]
    mark_df = spark.createDataFrame(marks, "b date, _m date")
    judged = cand.join(mark_df, "b").where(F.col("date") >= F.col("_m")).drop("_m")
    refused = judged.where(F.col("reason").isNotNull()).agg(F.min("b").alias("f")).first()["f"]
    unreadable = _first_unreadable_day(marks, manifest)
    if unreadable is not None and (refused is None or unreadable < refused):
        refused = unreadable
    return judged, marks, refused, days


def _first_unreadable_day(marks: list[tuple[dt.date, dt.date]], manifest: DataFrame) -> dt.date | None:
    """The first landing day whose pending days fall in a month that is neither found nor missing.

    Such a catch-up fails, as it cannot tell whether that month's file holds
    rows.  The manifest has one row per month, so it is read on the driver.
    """
    status = {r.year_month: r.http_status for r in manifest.select("year_month", "http_status").collect()}
    for day, mark in marks:
        month = dt.date(mark.year, mark.month, 1)
        while month <= day:
            if status.get(month.strftime("%Y-%m")) not in (200, 404):
                return day
            month = dt.date(month.year + (month.month == 12), month.month % 12 + 1, 1)
    return None


def catch_up_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch_key: str,
    manifest: DataFrame,
    facts: str,
    log: str,
    state: str,
    *,
    spec: TableSpec = PRICE,
    now: dt.datetime | str | None = None,
    default_start: dt.date | str = DEFAULT_START,
    runs_root: str | None = None,
    on_step: StepHook | None = None,
) -> LoadRun | None:
    """Run the landing days of one micro-batch as catch-up batches and publish them.

    ``state`` keeps rows that landed before their date came, the only rows a
    later micro-batch still needs.  Returns the run, or None if the epoch had
    already been published.
    """
    if not spec.enforce_key:
        raise ValueError("the catch-up stream loads a keyed fact table")
    root = runs_root_for(log, runs_root)
    steps = _epoch_state(spark, root, epoch_key)
    if FAILED in steps:
        raise LoadRejected(f"micro-batch {epoch_key} was refused before")
    if DONE in steps:
        return None
    finish_unfinished(spark, root, on_step)
    steps = _epoch_state(spark, root, epoch_key)
    if FAILED in steps:
        raise LoadRejected(f"micro-batch {epoch_key} was refused; its run was stopped and is finished now")
    if DONE in steps:
        return None

    now = run_time(now)
    existing = read_log(spark, log)
    mark = high_water_mark(existing, default_start)
    params = {"kind": "stream_catch_up", "epoch_key": epoch_key, "facts": facts, "log": log, "state": state,
              "spec": spec_to_json(spec), "lo": mark, "hi": None, "now": now}
    run = LoadRun(spark, root, "stream_catch_up", params, on_step)

    raw = batch.select(*RAW, "landed_at")
    if path_exists(spark, state):
        raw = raw.unionByName(spark.read.schema(raw.schema).parquet(state))
    landed = run.stage("landed", raw)
    last = landed.agg(F.max(utc_day("landed_at")).alias("d")).first()["d"]
    # Only keys dated from the mark through the last landing day can be pending.
    stored = stored_keys(read_keys(spark, facts, spec, mark, max(last or mark, mark)), spec)
    judged, marks, refused, days = landed_batches(spark, landed, stored, manifest, mark, spec.enforce_key)
    if judged is None:
        run.mark(DONE)
        return run
    kept = judged if refused is None else judged.where(F.col("b") < F.lit(refused))
    staged = run.stage("candidates", kept.where(F.col("reason").isNull()))

    per_day = staged.groupBy("date", "b").agg(F.count(F.lit(1)).alias("n"))
    last = per_day.groupBy("date").agg(F.max_by("n", "b").cast("int").alias("records_loaded"))
    urls = manifest.select(F.col("year_month").alias("_ym"), F.col("url").alias("file_url"))
    updates = last.withColumn("_ym", year_month("date")).join(urls, "_ym", "left").select(
        F.col("date").alias("processed_date"), ntz_literal(now).alias("processed_at"), "file_url", "records_loaded"
    )
    run.stage("log", upsert(existing, updates))
    cut = refused if refused is not None else days[-1] + dt.timedelta(days=1)
    carry_from = days[-1] if refused is None else refused - dt.timedelta(days=1)
    run.stage("carry", landed.where(F.col("date") > F.lit(carry_from)))
    run.params["refused"] = refused  # a run finished after a stop must fail its micro-batch, too
    run.mark(STAGED)

    append_rows(stored_form(staged, spec), facts, spec, run.run_id)
    run.mark(FACTS)
    replace_table(spark, run.path("log"), log, LOAD_LOG)
    run.mark(LOG)
    spark.read.parquet(run.path("carry")).write.mode("overwrite").parquet(state)
    if refused is not None:
        run.mark(FAILED)
        run.mark(DONE)
        raise LoadRejected(f"the catch-up for landing day {refused} was refused; the stream stopped before {cut}")
    run.mark(DONE)
    return run


def stream_catch_up(
    spark: SparkSession,
    landing: str,
    manifest: DataFrame,
    facts: str,
    log: str,
    checkpoint: str,
    *,
    spec: TableSpec = PRICE,
    now: dt.datetime | str | None = None,
    default_start: dt.date | str = DEFAULT_START,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
    schema: T.StructType = FEED_SCHEMA,
    on_step: StepHook | None = None,
) -> str:
    """Run the catch-up stream over ``landing`` until every landed file is processed.

    Uses ``trigger(availableNow=True)``: a scheduled run processes what has
    landed since the last run and stops; the checkpoint makes the next run
    resume after the last finished micro-batch.  Returns the runs folder,
    whose ``*/candidates`` hold every inserted row.
    """
    root = runs_root_for(log, None)
    state = f"{checkpoint.rstrip('/')}/_pending_rows"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    source = reader.parquet(landing)
    query_id = checkpoint.rstrip("/")

    def each(batch: DataFrame, epoch_id: int) -> None:
        catch_up_batch(
            spark, batch, f"{query_id}#{epoch_id}", manifest, facts, log, state,
            spec=spec, now=now, default_start=default_start, runs_root=root, on_step=on_step,
        )

    q = (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", f"{checkpoint.rstrip('/')}/query")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return root


def streamed_rows(spark: SparkSession, runs_root: str, spec: TableSpec = PRICE) -> DataFrame:
    """Every row the stream's runs inserted, in stored form."""
    try:
        staged = spark.read.parquet(f"{runs_root.rstrip('/')}/*/candidates")
    except Exception:
        empty = "date date, premise_key string, item_key string, price_cents double"
        staged = spark.createDataFrame([], empty)
    return stored_form(staged, spec)
