"""Tables written once and read again, so that later jobs neither repeat nor lose the work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.session import fresh_dir

SMALL = 500_000  # rows of keys that may be sent to every executor


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written as Parquet under the shared checkpoint folder and read back."""
    spark = frame.sparkSession
    path = fresh_dir(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def chosen(documents: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``documents`` whose ``doc_id`` and text hash are in ``keys`` (or are not, with ``left_anti``).

    ``keys`` has ``doc_id`` and ``text_hash``; equal rows share their fate, and a null id equals a null id.
    """
    keys = stored(keys.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct(), "keys")
    packed = documents.select(F.struct("*").alias("document"), "doc_id", F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))
    return packed.join(F.broadcast(keys) if keys.count() <= SMALL else keys, same, how).select("document.*")
