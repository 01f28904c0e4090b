"""The raw append stream over a single file and a folder, beside other writers, and replayed."""

from __future__ import annotations

import shutil
import tempfile

from feedload.plans import jobs
from feedload.streaming.append_raw import appended_rows, stream_append_raw


def test_file_and_folder_give_the_same_rows(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="feedload-folder-")
    for name in ("price_facts", "processing_log", "feed_manifest"):
        shutil.copy(f"{small_dir}/{name}.parquet", folder)
    spark.read.parquet(f"{small_dir}/price_feed.parquet").repartition(3).write.parquet(f"{folder}/price_feed.parquet")
    for job in (jobs.stream_append_raw, jobs.stream_catch_up):
        one, many = job(spark, small_dir), job(spark, folder)
        assert one.count() > 0 and one.exceptAll(many).isEmpty() and many.exceptAll(one).isEmpty()


def test_other_rows_stay_readable_and_replays_add_nothing(spark, small_dir, scratch):
    source, target = jobs.landed_feed(small_dir), f"{scratch}/facts"
    stream_append_raw(spark, source, target, f"{scratch}/rejects", f"{scratch}/first")
    once = appended_rows(spark, target).count()
    stream_append_raw(spark, source, target, f"{scratch}/rejects", f"{scratch}/first")
    assert appended_rows(spark, target).count() == once
    # A stop after the files were moved but before the batch was committed.
    shutil.rmtree(f"{scratch}/first/stream/commits")
    stream_append_raw(spark, source, target, f"{scratch}/rejects", f"{scratch}/first")
    assert appended_rows(spark, target).count() == once
    stream_append_raw(spark, source, target, f"{scratch}/rejects", f"{scratch}/second")
    assert appended_rows(spark, target).count() == 2 * once
