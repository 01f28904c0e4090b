"""A load stopped between its two writes is finished by the next run, not repeated."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from feedload.plans import jobs, pipelines
from feedload.plans.publish import FACTS, STAGED, unfinished_runs
from feedload.sources.tables import append_rows
from feedload.spec import PRICE, PRICE_KEYLESS
from tests.helpers import assert_same_rows


class Stop(Exception):
    """Stands in for a crash right after a step was recorded."""


def stop_after(last):
    def hook(step):
        if step == last:
            raise Stop()

    return hook


@pytest.mark.parametrize("step", [STAGED, FACTS])
@pytest.mark.parametrize("run", [jobs.run_backfill, jobs.run_catch_up], ids=["backfill", "catch_up"])
def test_restart_equals_one_run(spark, small_dir, run, step):
    t = jobs.open_tables(spark, small_dir)
    stopped = jobs.seeded(spark, t)
    with pytest.raises(Stop):
        run(spark, t, stopped, on_step=stop_after(step))
    before_log = stopped.read_log().collect()
    assert_same_rows(before_log, t.log.collect())
    run(spark, t, stopped)
    clean = jobs.seeded(spark, t)
    run(spark, t, clean)
    assert_same_rows(stopped.read_log().collect(), clean.read_log().collect())
    assert_same_rows(stopped.read_facts().collect(), clean.read_facts().collect())
    keys = stopped.read_facts().groupBy("date", "premise_code", "item_code").count()
    assert keys.where("count > 1").count() == 0


def one_file(load, unit, **options):
    def run(spark, t, ws, on_step=None):
        done = load(spark, t.feed, t.manifest, ws.facts, unit, on_step=on_step, **options)
        return done if isinstance(done, DataFrame) else done.inserted

    return run


@pytest.mark.parametrize("step", [STAGED, FACTS])
@pytest.mark.parametrize(
    "run",
    [
        one_file(pipelines.load_month, jobs.LOAD_MONTH),
        one_file(pipelines.load_day, jobs.LOAD_DAY),
        one_file(pipelines.append_file, jobs.APPEND_MONTH, spec=PRICE_KEYLESS),
    ],
    ids=["month", "day", "append"],
)
def test_stopped_file_load_is_finished_and_reported(spark, small_dir, run, step):
    t = jobs.open_tables(spark, small_dir)
    stopped, clean = jobs.seeded(spark, t, log=False), jobs.seeded(spark, t, log=False)
    with pytest.raises(Stop):
        run(spark, t, stopped, on_step=stop_after(step))
    want = run(spark, t, clean).collect()
    assert_same_rows(run(spark, t, stopped).collect(), want)
    assert clean.read_facts().count() > t.facts.count()
    assert_same_rows(stopped.read_facts().collect(), clean.read_facts().collect())


@pytest.mark.parametrize("spec", [PRICE, PRICE_KEYLESS], ids=["keyed", "keyless"])
def test_an_append_stopped_halfway_repeats_no_row(spark, small_dir, spec):
    t = jobs.open_tables(spark, small_dir)
    stopped, clean = jobs.Workspace(spark), jobs.Workspace(spark)
    append = lambda ws, **hook: pipelines.append_file(spark, t.feed, t.manifest, ws.facts, "2022-03", spec=PRICE_KEYLESS, **hook)
    with pytest.raises(Stop):
        append(stopped, on_step=stop_after(STAGED))
    # What a stop in the middle of the write can leave behind: some of the run's rows.
    run = unfinished_runs(spark, f"{stopped.facts}_runs")[0]
    some = append(clean).inserted.limit(20)
    append_rows(some, stopped.facts, spec, load=run["run_id"])
    append(stopped)
    assert_same_rows(stopped.read_facts().collect(), clean.read_facts().collect())


def test_a_load_writes_only_its_new_rows(spark, small_dir):
    t = jobs.open_tables(spark, small_dir)
    ws = jobs.seeded(spark, t, log=False)
    loaded = pipelines.load_day(spark, t.feed, t.manifest, ws.facts, jobs.LOAD_DAY).first().records_loaded
    assert loaded > 0
    assert spark.read.parquet(ws.facts).count() == loaded
    assert ws.read_facts().count() == t.facts.count() + loaded


def test_refused_run_writes_nothing(spark, small_dir):
    t = jobs.open_tables(spark, small_dir)
    ws = jobs.Workspace(spark)
    assert jobs.run_backfill(spark, t, ws, create=True) is None
    from feedload.sources.tables import path_exists

    assert not path_exists(spark, ws.facts) and not path_exists(spark, ws.log)
