"""Ready-made jobs over a folder of tables.

Each job takes a Spark session and a folder holding ``price_feed``,
``price_facts``, ``processing_log`` and ``feed_manifest`` (one Parquet
table each) and returns a DataFrame.  The tables describe the situation at
2027-01-02 00:00 UTC, so loaders run as of that moment: data dates through
2026-12-31, load time 2027-01-02 00:00:00.

Loading jobs never write to the given folder.  Each run reads the stored facts
where they are and writes its new rows and its log to a new working folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``), so a run can
be repeated and compared.  A load that the audit refuses writes nothing and its
job returns no rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.errors import LoadRejected
from feedload.functions.calendar import year_month
from feedload.operators.audit import STORED
from feedload.operators.loadlog import LOG_COLUMNS, high_water_mark
from feedload.operators.loadlog import pending_days as pending_days_of
from feedload.operators.selection import RAW
from feedload.plans import corrections, levels, pipelines, prices, reports, summaries, suspects
from feedload.session import fresh_dir
from feedload.sources import feed as feed_sources
from feedload.sources.tables import append_rows, ensure_table, extend_table, path_exists, read_table, table_schema
from feedload.spec import LOAD_LOG, PRICE, PRICE_KEYLESS, SOURCE_MONTH, TableSpec

#: Where the feed publishes each month's file; ``%s`` is the ``yyyy-MM`` month.
FEED_URL_TEMPLATE = "https://opendata.example.net/prices/price_%s.parquet"
#: First month of the feed's history.
START = dt.date(2022, 1, 1)
#: Last data date a run at the tables' snapshot time loads.
AS_OF = dt.date(2026, 12, 31)
#: Wall-clock time of a run at the snapshot.
NOW = dt.datetime(2027, 1, 2, 0, 0, 0)
#: A later run, for checking that reruns change nothing.
NEXT_DAY = dt.datetime(2027, 1, 3, 0, 0, 0)
SAME_DAY_LATER = dt.datetime(2027, 1, 2, 6, 0, 0)
#: The month and day the single-file and single-day loads take.
APPEND_MONTH = "2026-12"
LOAD_MONTH = "2026-11"
LOAD_DAY = dt.date(2026, 11, 15)
#: The repair range of data dates: the whole logged history.
REPAIR_LO, REPAIR_HI = dt.date(2022, 1, 1), dt.date(2026, 10, 15)

BULK_SCHEMA = "date date, premise_code string, item_code string, price decimal(10,2), source_month string"
CATCH_UP_SCHEMA = "date date, premise_code string, item_code string, price decimal(10,2)"
LOG_DDL = "processed_date date, processed_at timestamp_ntz, file_url string, records_loaded int"


@dataclass
class Tables:
    """The four tables of a folder, and where the stored facts are."""

    feed: DataFrame
    facts: DataFrame
    log: DataFrame
    manifest: DataFrame
    facts_location: str


def open_tables(spark: SparkSession, tables_dir: str) -> Tables:
    """The feed, the stored facts, the load log and the manifest of a folder."""

    def location(name: str) -> str:
        return f"{tables_dir.rstrip('/')}/{name}.parquet"

    names = ("price_feed", "price_facts", "processing_log", "feed_manifest")
    return Tables(*(spark.read.parquet(location(n)) for n in names), location("price_facts"))


class Workspace:
    """A new working folder holding a fact table and a load log for one job run."""

    def __init__(self, spark: SparkSession, label: str = "load"):
        self.spark = spark
        self.root = fresh_dir(spark, f"feedload-{label}")
        self.facts = f"{self.root}/price_facts"
        self.log = f"{self.root}/processing_log"
        self.quarantine = f"{self.root}/quarantine"

    def extend_facts(self, stored: str) -> "Workspace":
        """Start the working fact table from the stored one, which is read where it is."""
        extend_table(self.spark, self.facts, stored, PRICE)
        return self

    def seed_log(self, log: DataFrame) -> "Workspace":
        log.select(*LOG_COLUMNS).coalesce(1).write.parquet(self.log)
        return self

    def read_facts(self, spec: TableSpec = PRICE) -> DataFrame:
        """The working fact table, or no rows when no load has created it."""
        if not path_exists(self.spark, self.facts):
            return self.spark.createDataFrame([], spec.schema)
        return read_table(self.spark, self.facts, spec)

    def read_log(self) -> DataFrame:
        log = pipelines.read_log(self.spark, self.log)
        return log if log is not None else self.spark.createDataFrame([], LOG_DDL)


def seeded(spark: SparkSession, t: Tables, facts: bool = True, log: bool = True, label: str = "load") -> Workspace:
    ws = Workspace(spark, label)
    if facts:
        ws.extend_facts(t.facts_location)
    if log:
        ws.seed_log(t.log)
    return ws


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# ------------------------------------------------------------------ read-only reports


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the whole feed a keyed bulk load would refuse, with the reason."""
    return reports.key_violations(open_tables(spark, tables_dir).feed)


def conform_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose price cannot be stored, which make any load inserting them fail."""
    return reports.conform_errors(open_tables(spark, tables_dir).feed)


def late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows behind the high-water mark that the catch-up can never load."""
    t = open_tables(spark, tables_dir)
    return reports.late_rows(t.feed, t.facts, t.log, START)


def stray_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows carried in another month's file, which only a backfill can load."""
    return reports.stray_rows(open_tables(spark, tables_dir).feed)


def cross_file_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in several monthly files, the file a backfill keeps and disagreement."""
    return reports.cross_file_keys(open_tables(spark, tables_dir).feed)


def ignored_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows disagreeing with the stored price, which first-write-wins ignores."""
    t = open_tables(spark, tables_dir)
    return reports.ignored_corrections(t.feed, t.facts)


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly file, how many rows are exact repeats."""
    return reports.duplicate_rows(open_tables(spark, tables_dir).feed)


def log_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days up to the high-water mark the load log lacks, with what feed and facts hold."""
    t = open_tables(spark, tables_dir)
    return reports.log_gaps(spark, t.log, t.feed, t.facts, t.manifest, START)


def log_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged counts against stored facts per date."""
    t = open_tables(spark, tables_dir)
    return reports.log_reconcile(t.log, t.facts)


def stored_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the fact table that are duplicated or incomplete."""
    return reports.stored_key_audit(open_tables(spark, tables_dir).facts)


def file_version_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added per monthly file version, with running totals."""
    return reports.file_version_growth(open_tables(spark, tables_dir).feed)


def approx_distinct_keys_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct keys per monthly file."""
    return reports.approx_distinct_keys_by_month(open_tables(spark, tables_dir).feed)


def feed_scan_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every published file, tagged with its file's URL."""
    t = open_tables(spark, tables_dir)
    return feed_sources.feed_with_lineage(t.feed, t.manifest)


def resolve_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month from the start through the run month: read, skip or fail."""
    t = open_tables(spark, tables_dir)
    months = feed_sources.month_manifest(spark, START, AS_OF, FEED_URL_TEMPLATE)
    return feed_sources.resolve_files(months, t.manifest)


def pending_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catch-up's plan: pending days with their month's URL and status."""
    t = open_tables(spark, tables_dir)
    return reports.pending_days_plan(spark, t.log, t.manifest, AS_OF, START)


def pending_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview of the catch-up: new observations per pending day."""
    t = open_tables(spark, tables_dir)
    return reports.pending_day_counts(spark, t.feed, t.facts, t.log, t.manifest, AS_OF, START)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each price of a premise and item held, and the price before it."""
    return prices.price_history(open_tables(spark, tables_dir).facts)


def yearly_price_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and month, prices against those of the same premises a year earlier."""
    return prices.yearly_price_change(open_tables(spark, tables_dir).facts)


def premise_price_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How dear each premise is, compared over the items it shares with others in the same month."""
    return levels.premise_price_levels(open_tables(spark, tables_dir).facts)


def suspect_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published prices that are probably typing errors, and whether they are stored."""
    t = open_tables(spark, tables_dir)
    return suspects.suspect_prices(t.feed, t.facts)


# ------------------------------------------------------------------ bulk backfill


def run_backfill(
    spark: SparkSession,
    t: Tables,
    ws: Workspace,
    spec: TableSpec = PRICE,
    now: dt.datetime = NOW,
    manifest: DataFrame | None = None,
    **kw,
) -> pipelines.LoadResult | None:
    """One backfill into the workspace; None if the audit refused it."""
    try:
        return pipelines.backfill(
            spark, t.feed, manifest if manifest is not None else t.manifest, ws.facts, ws.log,
            start=START, as_of=AS_OF, now=now, spec=spec, **kw,
        )
    except LoadRejected:
        return None


def bulk_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill every monthly file into the keyed fact table; the inserted rows."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, seeded(spark, t))
    return r.inserted if r is not None else _empty(spark, BULK_SCHEMA)


def backfill_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log after one bulk backfill."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t)
    run_backfill(spark, t, ws)
    return ws.read_log()


def backfill_summary_of(spark: SparkSession, r: pipelines.LoadResult, manifest: DataFrame) -> DataFrame:
    """Per month of the run: found, rows inserted and the sorted dates the file covers."""
    months = spark.createDataFrame([(m,) for m in pipelines.months_in(START, AS_OF)], "year_month string")
    man = manifest.select("year_month", "url", "http_status")
    counts = r.file_counts.withColumnRenamed(SOURCE_MONTH, "year_month")
    dates = r.file_dates.where(F.col("date").isNotNull()).groupBy(F.col(SOURCE_MONTH).alias("year_month")).agg(
        F.array_sort(F.collect_set("date")).alias("dates")
    )
    out = months.join(man, "year_month", "left").join(counts, "year_month", "left").join(dates, "year_month", "left")
    found = F.coalesce(F.col("http_status") == 200, F.lit(False))
    return out.select(
        "year_month",
        "url",
        found.alias("found"),
        F.coalesce("records_loaded", F.lit(0)).cast("int").alias("records_loaded"),
        F.coalesce(F.col("dates"), F.array().cast("array<date>")).alias("dates"),
    )


def backfill_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: whether the file was found, rows it inserted, dates it covers."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, seeded(spark, t))
    if r is None:
        return _empty(spark, "year_month string, url string, found boolean, records_loaded int, dates array<date>")
    return backfill_summary_of(spark, r, t.manifest)


def backfill_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True rows inserted per data date by one bulk backfill."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, seeded(spark, t))
    if r is None:
        return _empty(spark, "date date, rows_inserted bigint")
    return r.inserted.groupBy("date").agg(F.count(F.lit(1)).alias("rows_inserted"))


def bulk_backfill_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill into the fact table declared without a key; the inserted rows."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, seeded(spark, t), spec=PRICE_KEYLESS)
    return r.inserted if r is not None else _empty(spark, BULK_SCHEMA)


def initial_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-ever backfill into a new, empty keyed table and log."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, Workspace(spark), create=True)
    return r.inserted if r is not None else _empty(spark, BULK_SCHEMA)


def initial_backfill_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-ever backfill into a new, empty table declared without a key."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, Workspace(spark), spec=PRICE_KEYLESS, create=True)
    return r.inserted if r is not None else _empty(spark, BULK_SCHEMA)


def repair_backfill_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill restricted to the logged history's data dates: the repair path."""
    t = open_tables(spark, tables_dir)
    r = run_backfill(spark, t, seeded(spark, t), lo=REPAIR_LO, hi=REPAIR_HI)
    return r.inserted if r is not None else _empty(spark, BULK_SCHEMA)


def backfill_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First backfill into an empty keyed table, setting bad keys aside."""
    t = open_tables(spark, tables_dir)
    ws = Workspace(spark)
    r = run_backfill(spark, t, ws, create=True, quarantine=ws.quarantine)
    return r.inserted


def backfill_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after running the same backfill twice: the second inserts nothing."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t)
    if run_backfill(spark, t, ws, now=NOW) is not None:
        run_backfill(spark, t, ws, now=NEXT_DAY)
    return ws.read_log()


# ------------------------------------------------------------------ catch-up


def run_catch_up(
    spark: SparkSession, t: Tables, ws: Workspace, spec: TableSpec = PRICE, now: dt.datetime = NOW, **kw
) -> pipelines.LoadResult | None:
    """One catch-up into the workspace; None if the audit refused it."""
    try:
        return pipelines.catch_up(
            spark, t.feed, t.manifest, ws.facts, ws.log, as_of=AS_OF, now=now,
            default_start=START, spec=spec, **kw,
        )
    except LoadRejected:
        return None


def incremental_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily catch-up from the high-water mark; the inserted rows."""
    t = open_tables(spark, tables_dir)
    r = run_catch_up(spark, t, seeded(spark, t))
    return r.inserted if r is not None else _empty(spark, CATCH_UP_SCHEMA)


def catch_up_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load log after one catch-up."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t)
    run_catch_up(spark, t, ws)
    return ws.read_log()


def catch_up_keyless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up into the fact table declared without a key; the inserted rows."""
    t = open_tables(spark, tables_dir)
    r = run_catch_up(spark, t, seeded(spark, t), spec=PRICE_KEYLESS)
    return r.inserted if r is not None else _empty(spark, CATCH_UP_SCHEMA)


def catch_up_without_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch-up when no load log exists yet: from the default start, creating the log."""
    t = open_tables(spark, tables_dir)
    r = run_catch_up(spark, t, seeded(spark, t, log=False))
    return r.inserted if r is not None else _empty(spark, CATCH_UP_SCHEMA)


def catch_up_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log after running the catch-up twice: the second logs nothing."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t)
    if run_catch_up(spark, t, ws, now=NOW) is not None:
        run_catch_up(spark, t, ws, now=SAME_DAY_LATER)
    return ws.read_log()


def refresh_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price range, median and cheapest premises per item and day, brought up to date after one catch-up."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t)
    summary, runs = f"{ws.root}/daily_summary", pipelines.runs_root_for(ws.log)
    summaries.refresh_summary(spark, ws.facts, summary, runs)
    run_catch_up(spark, t, ws)
    summaries.refresh_summary(spark, ws.facts, summary, runs)
    return summaries.read_summary(spark, summary)


def catch_up_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pending day of one catch-up: whether its month's file was read, its distinct rows, and those inserted."""
    t = open_tables(spark, tables_dir)
    mark = high_water_mark(t.log, START)
    r = run_catch_up(spark, t, seeded(spark, t))
    if r is None:
        return _empty(spark, "processed_date date, file_read boolean, candidate_rows bigint, rows_inserted bigint")
    pending = t.feed.where(F.col("date").between(F.lit(mark), F.lit(AS_OF)) & (year_month("date") == F.col(SOURCE_MONTH)))
    candidates = pending.select(*RAW).distinct().groupBy("date").agg(F.count(F.lit(1)).alias("candidates"))
    inserted = r.inserted.groupBy("date").agg(F.count(F.lit(1)).alias("inserted"))
    days = pending_days_of(spark, mark, AS_OF, t.manifest).withColumnRenamed("day", "date")
    read = F.col("http_status") == feed_sources.FOUND
    return days.join(candidates, "date", "left").join(inserted, "date", "left").select(
        F.col("date").alias("processed_date"),
        read.alias("file_read"),
        F.when(read, F.coalesce("candidates", F.lit(0))).otherwise(0).cast("long").alias("candidate_rows"),
        F.coalesce("inserted", F.lit(0)).cast("long").alias("rows_inserted"),
    )


# ------------------------------------------------------------------ one file, one day, plain append


def load_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one monthly file idempotently; its count and dates."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t, log=False)
    try:
        return pipelines.load_month(spark, t.feed, t.manifest, ws.facts, LOAD_MONTH)
    except LoadRejected:
        return _empty(spark, "year_month string, url string, records_loaded int, dates array<date>")


def load_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load one day from its month's file idempotently; its count."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t, log=False)
    try:
        return pipelines.load_day(spark, t.feed, t.manifest, ws.facts, LOAD_DAY)
    except LoadRejected:
        return _empty(spark, "processed_date date, file_url string, records_loaded int")


def append_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain append of one monthly file into a new table without a key."""
    t = open_tables(spark, tables_dir)
    ws = Workspace(spark)
    try:
        r = pipelines.append_file(spark, t.feed, t.manifest, ws.facts, APPEND_MONTH, spec=PRICE_KEYLESS)
    except LoadRejected:
        return _empty(spark, CATCH_UP_SCHEMA)
    return r.inserted


def append_file_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain append into the keyed table: the offending keys, none if it was appended."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t, log=False)
    schema = "date date, premise_code string, item_code string, rows bigint, stored boolean"
    try:
        pipelines.append_file(spark, t.feed, t.manifest, ws.facts, APPEND_MONTH, spec=PRICE)
    except LoadRejected as err:
        v = err.violations
        if v is not None and STORED in v.columns:
            return v.select(
                "date",
                F.col("premise_key").alias("premise_code"),
                F.col("item_key").alias("item_code"),
                F.col("rows").cast("long").alias("rows"),
                STORED,
            )
    return _empty(spark, schema)


def ensure_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the fact table and the log if absent; list both tables' columns after."""
    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t)
    ensure_table(spark, ws.facts, PRICE)
    ensure_table(spark, ws.log, LOAD_LOG)
    rows = []
    for name, loc, spec in (("price_facts", ws.facts, PRICE), ("processing_log", ws.log, LOAD_LOG)):
        for i, f in enumerate(table_schema(spark, loc, spec).fields, start=1):
            rows.append((name, i, f.name, f.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def apply_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the prices that the publisher changed later in a copy of the fact table; what changed."""
    t = open_tables(spark, tables_dir)
    ws = Workspace(spark, "corrections")
    ensure_table(spark, ws.facts, PRICE)
    append_rows(t.facts, ws.facts, PRICE)
    return corrections.apply_corrections(spark, t.feed, ws.facts)


# ------------------------------------------------------------------ streams


def landed_feed(tables_dir: str) -> str:
    """The feed as a stream's source, whether it is one file or a folder of them.

    A plain path must be a folder; a pattern, here one that matches a single name, may be either.
    """
    return f"{tables_dir}/price_feed.parque[t]"


def stream_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catch-up as a stream over the landed feed; every row it inserted."""
    from feedload.streaming.catch_up import stream_catch_up as run_stream, streamed_rows

    t = open_tables(spark, tables_dir)
    ws = seeded(spark, t, label="stream")
    try:
        root = run_stream(spark, landed_feed(tables_dir), t.manifest, ws.facts, ws.log,
                          f"{ws.root}/checkpoint", now=NOW, default_start=START)
    except Exception as err:
        if not _refused(err):
            raise
        root = pipelines.runs_root_for(ws.log)
    return streamed_rows(spark, root)


def _refused(err: BaseException) -> bool:
    text = f"{type(err).__name__}: {err}"
    return isinstance(err, LoadRejected) or "LoadRejected" in text or "was refused" in text


def stream_append_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed feed row appended once, conformed; unstorable prices diverted."""
    from feedload.streaming.append_raw import appended_rows, stream_append_raw as run_stream

    ws = Workspace(spark, "append-stream")
    run_stream(spark, landed_feed(tables_dir), ws.facts, f"{ws.root}/rejects", f"{ws.root}/checkpoint")
    return appended_rows(spark, ws.facts)


def stream_append_raw_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed rows that the raw append diverted, as they came."""
    from feedload.streaming.append_raw import stream_append_raw as run_stream
    from feedload.streaming.catch_up import FEED_SCHEMA

    ws = Workspace(spark, "append-stream")
    run_stream(spark, landed_feed(tables_dir), ws.facts, f"{ws.root}/rejects", f"{ws.root}/checkpoint")
    return spark.read.schema(FEED_SCHEMA).parquet(f"{ws.root}/rejects").select(*FEED_SCHEMA.names)


def stream_latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest price of every item at every premise, and the one before, once the landed feed is read."""
    from feedload.streaming.latest_prices import read_board, stream_latest_prices as run_stream

    ws = Workspace(spark, "price-board")
    run_stream(spark, landed_feed(tables_dir), f"{ws.root}/board")
    return read_board(spark, f"{ws.root}/board")


def add_key_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Turn the table that the raw append fills into a keyed one; its rows, with the copies each had."""
    appended = stream_append_raw(spark, tables_dir).select("date", "premise_code", "item_code", "price")
    ws = Workspace(spark, "add-key")
    return prices.add_key(appended, ws.facts, ws.quarantine, f"{ws.root}/key_counts")
