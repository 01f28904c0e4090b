"""Write-audit-publish with a run journal.

A load never writes its target from a lazy plan over that target.  It

1. **stages** the batch it would insert, and the log it would publish, as
   Parquet under ``<runs_root>/<run_id>/``;
2. **audits** the staged batch, refusing the run before any write;
3. **publishes**: appends the staged rows to the fact table, then replaces
   the log from its staged copy.

Each step is recorded in a small journal table (``<runs_root>/_journal``).
A run that stopped after staging is finished by the next run on the same
``runs_root``: rows are appended only if the journal does not say they were,
and a run's rows always replace what the same run had written, so even a stop
in the middle of the append repeats none, key or not.  The staged log is
published with the counts of the stopped run.  No commit spans the two
tables; facts always go first, so the log never claims rows that are not
stored.  One writer per target is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.operators.selection import KEY, RAW, stored_keys
from feedload.sources.tables import append_rows, leave_out, path_exists, read_keys, replace_parts, replace_table
from feedload.spec import LOAD_LOG, SOURCE_MONTH, TableSpec

STAGED, FACTS, LOG, DONE, REJECTED, FAILED = "staged", "facts", "log", "done", "rejected", "failed"

_JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("step", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("at", T.StringType()),
    ]
)

StepHook = Callable[[str], None]


def spec_to_json(spec: TableSpec) -> dict:
    return {
        "schema": spec.schema.json(),
        "key": list(spec.key),
        "date_col": spec.date_col,
        "enforce_key": spec.enforce_key,
        "partitioned": spec.partitioned,
    }


def spec_from_json(d: dict) -> TableSpec:
    return TableSpec(
        T.StructType.fromJson(json.loads(d["schema"])),
        tuple(d["key"]),
        d["date_col"],
        d["enforce_key"],
        d["partitioned"],
    )


def stored_form(staged: DataFrame, spec: TableSpec, extra: tuple[str, ...] = ()) -> DataFrame:
    """Staged candidate rows in the target's stored form (plus ``extra`` columns).

    The fact tables this library loads have the shape *date, code, code,
    price*; codes are stored as their decimal-digit text and the price as
    the cent-rounded value in the target's decimal type.
    """
    date_name, premise_name, item_name, price_name = spec.names
    price_type = spec.schema[price_name].dataType
    return staged.select(
        F.col("date").alias(date_name),
        F.col("premise_key").alias(premise_name),
        F.col("item_key").alias(item_name),
        F.col("price_cents").cast(price_type).alias(price_name),
        *extra,
    )


@dataclass
class LoadRun:
    """One run of a loader: its staging folder and its journal entries."""

    spark: SparkSession
    runs_root: str
    kind: str
    params: dict
    on_step: StepHook | None = None
    run_id: str = ""

    def __post_init__(self):
        if not self.run_id:
            stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
            self.run_id = f"{stamp}-{uuid.uuid4().hex[:12]}"

    @property
    def dir(self) -> str:
        return f"{self.runs_root.rstrip('/')}/{self.run_id}"

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}"

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` once to the run's folder and return a scan of that copy."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def staged(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def mark(self, step: str) -> None:
        """Record a finished step as one small JSON file in the journal folder.

        Each step is its own file, written in one call to the cluster's file
        system (or by a one-row Spark write without a JVM gateway), so
        recording a step never rewrites earlier entries.
        """
        entry = {
            "run_id": self.run_id,
            "kind": self.kind,
            "step": step,
            "params": json.dumps(self.params, default=str, sort_keys=True),
            "at": dt.datetime.now(dt.timezone.utc).isoformat(),
        }
        folder = journal_path(self.runs_root)
        name = f"{self.run_id}-{step}-{uuid.uuid4().hex[:8]}.json"
        if not _write_small_file(self.spark, f"{folder}/{name}", json.dumps(entry) + "\n"):
            self.spark.createDataFrame([tuple(entry.values())], _JOURNAL_SCHEMA).coalesce(1).write.mode(
                "append"
            ).json(folder)
        if self.on_step is not None:
            self.on_step(step)


def _write_small_file(spark: SparkSession, location: str, text: str) -> bool:
    jvm = getattr(spark, "_jvm", None)
    jsc = getattr(spark.sparkContext, "_jsc", None) if jvm is not None else None
    if jvm is None or jsc is None:
        return False
    path = jvm.org.apache.hadoop.fs.Path(location)
    out = path.getFileSystem(jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def journal_path(runs_root: str) -> str:
    return f"{runs_root.rstrip('/')}/_journal"


def unfinished_runs(spark: SparkSession, runs_root: str) -> list[dict]:
    """Runs that staged a batch but neither finished nor were refused.

    The journal has a handful of rows per run; only the unfinished runs,
    normally none or one, reach the driver.
    """
    if not path_exists(spark, journal_path(runs_root)):
        return []
    j = spark.read.schema(_JOURNAL_SCHEMA).json(journal_path(runs_root))
    per_run = j.groupBy("run_id", "kind").agg(
        F.collect_set("step").alias("steps"), F.max("params").alias("params"), F.min("at").alias("started")
    )
    open_runs = per_run.where(
        F.array_contains("steps", STAGED)
        & ~F.array_contains("steps", DONE)
        & ~F.array_contains("steps", REJECTED)
    ).orderBy("started")
    return [
        {"run_id": r.run_id, "kind": r.kind, "steps": set(r.steps), "params": json.loads(r.params)}
        for r in open_runs.collect()
    ]


def runs_with_facts(spark: SparkSession, runs_root: str) -> DataFrame:
    """``run_id`` and ``kind`` of the runs whose rows are in the fact table."""
    if not path_exists(spark, journal_path(runs_root)):
        return spark.createDataFrame([], "run_id string, kind string")
    journal = spark.read.schema(_JOURNAL_SCHEMA).json(journal_path(runs_root))
    return journal.where(F.col("step") == FACTS).select("run_id", "kind").distinct()


def take_back(spark: SparkSession, runs_root: str, run_id: str) -> None:
    """Take a plain append back, finished or stopped halfway; doing it again changes nothing.

    Scans leave the run's rows out from then on, and no later run finishes it.  Loads that
    keep a log are refused, as their log would go on counting the rows.
    """
    journal = spark.read.schema(_JOURNAL_SCHEMA).json(journal_path(runs_root))
    entry = journal.where(F.col("run_id") == run_id).first()
    if entry is None:
        raise ValueError(f"no run {run_id} in {runs_root}")
    run = LoadRun(spark, runs_root, entry.kind, json.loads(entry.params), run_id=run_id)
    if entry.kind != "append_file":
        raise ValueError(f"{run_id} is a {entry.kind}; only plain appends can be taken back")
    leave_out(spark, run.params["facts"], run_id)
    run.mark(REJECTED)


def insertable(staged: DataFrame) -> DataFrame:
    """Staged candidates the audit let through (all of them, unless quarantining)."""
    if "reason" in staged.columns:
        return staged.where(F.col("reason").isNull())
    return staged


def publish(run: LoadRun, facts_location: str | None, spec: TableSpec | None, log_location: str | None) -> None:
    """Append the staged delta, then replace the log from its staged copy."""
    spark = run.spark
    if facts_location is not None and spec is not None:
        append_rows(stored_form(insertable(run.staged("candidates")), spec), facts_location, spec, run.run_id)
        run.mark(FACTS)
    if log_location is not None and path_exists(spark, run.path("log")):
        replace_table(spark, run.path("log"), log_location, LOAD_LOG)
    set_aside(run)
    run.mark(DONE)


def publish_parts(run: LoadRun, facts_location: str) -> None:
    """Replace the parts of a fact table whose new form is staged; doing it again changes nothing."""
    rows = run.staged("parts")
    replace_parts(rows, facts_location)
    run.mark(FACTS)
    run.mark(DONE)


def set_aside(run: LoadRun) -> None:
    """Write the rows that a quarantining run refused; writing them again replaces them."""
    if run.params.get("quarantine"):
        bad = run.staged("candidates").where(F.col("reason").isNotNull()).select(*RAW, "reason")
        bad.write.mode("overwrite").parquet(f"{run.params['quarantine']}/run_id={run.run_id}")


def finish_unfinished(spark: SparkSession, runs_root: str, on_step: StepHook | None = None) -> list[LoadRun]:
    """Complete every run that stopped after staging; return them, oldest first."""
    finished = []
    for rec in unfinished_runs(spark, runs_root):
        p = rec["params"]
        run = LoadRun(spark, runs_root, rec["kind"], p, on_step, rec["run_id"])
        facts_location = p.get("facts")
        if p.get("parts"):
            publish_parts(run, facts_location)
            finished.append(run)
            continue
        spec = spec_from_json(p["spec"]) if p.get("spec") else None
        if facts_location and spec is not None and FACTS not in rec["steps"]:
            delta = insertable(run.staged("candidates"))
            if spec.enforce_key:
                lo, hi = p.get("lo"), p.get("hi")
                stored = stored_keys(read_keys(spark, facts_location, spec, lo, hi, but=run.run_id), spec)
                delta = delta.join(stored, list(KEY), "left_anti")
            append_rows(stored_form(delta, spec), facts_location, spec, run.run_id)
            run.mark(FACTS)
        log_location = p.get("log")
        if log_location and LOG not in rec["steps"] and path_exists(spark, run.path("log")):
            replace_table(spark, run.path("log"), log_location, LOAD_LOG)
            run.mark(LOG)
        if p.get("state") and path_exists(spark, run.path("carry")):
            spark.read.parquet(run.path("carry")).write.mode("overwrite").parquet(p["state"])
        set_aside(run)
        if p.get("refused"):
            run.mark(FAILED)
        run.mark(DONE)
        finished.append(run)
    return finished


def inserted_rows(run: LoadRun, spec: TableSpec, with_month: bool = True) -> DataFrame:
    """What a run inserted, in stored form, read back from its staged copy."""
    extra = (SOURCE_MONTH,) if with_month else ()
    return stored_form(insertable(run.staged("candidates")), spec, extra)
