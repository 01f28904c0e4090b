"""Continuous plain append of every landed feed row into a table without a key.

The landing folder is read as a stream.  Rows whose price can be stored are
conformed and appended to the target; the others go, unchanged, to a
rejects table.  Each micro-batch is a load of its own in both tables, so a batch
that is replayed after a stop replaces its own rows and adds nothing twice, and
other writers may append to the same tables.  There is no deduplication and no
key test: a row repeated in a file is appended as often as it occurs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.conform import cents, code_digits, price_unstorable
from feedload.sources.tables import write_load
from feedload.spec import LOAD_PARTITION, SOURCE_MONTH
from feedload.streaming.catch_up import FEED_SCHEMA

RAW_TARGET_COLUMNS = ("date", "premise_code", "item_code", "price", SOURCE_MONTH, "landed_at")
RAW_TARGET_SCHEMA = f"date date, premise_code string, item_code string, price decimal(10,2), {SOURCE_MONTH} string, landed_at timestamp"


def conform_landed(rows: DataFrame) -> DataFrame:
    """Landed rows in stored form, keeping their file and landing time."""
    types = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(
        "date",
        code_digits(F.col("premise_code"), types["premise_code"]).alias("premise_code"),
        code_digits(F.col("item_code"), types["item_code"]).alias("item_code"),
        cents(F.col("price"), types["price"]).alias("price"),
        SOURCE_MONTH,
        "landed_at",
    )


def stream_append_raw(
    spark: SparkSession,
    landing: str,
    target: str,
    rejects: str,
    checkpoint: str,
    *,
    schema: T.StructType = FEED_SCHEMA,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> None:
    """Append everything landed so far, then stop (``availableNow``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    src = reader.parquet(landing)
    bad = price_unstorable(F.col("price"), schema["price"].dataType)
    ck = checkpoint.rstrip("/")

    stream = hashlib.md5(ck.encode()).hexdigest()

    def append(rows: DataFrame, batch: int) -> None:
        load = f"{stream}-{batch}"
        rows = rows.persist()
        write_load(conform_landed(rows.where(~bad)), target, "date", load)
        rows.where(bad).write.mode("overwrite").parquet(f"{rejects}/{LOAD_PARTITION}={load}")
        rows.unpersist()

    src.writeStream.foreachBatch(append).option("checkpointLocation", f"{ck}/stream").trigger(availableNow=True).start().awaitTermination()


def appended_rows(spark: SparkSession, target: str) -> DataFrame:
    """The target's rows, whoever appended them."""
    return spark.read.schema(RAW_TARGET_SCHEMA).parquet(target).select(*RAW_TARGET_COLUMNS)


#: What the raw append stream has appended once every landed file is processed.
STREAM_APPEND_RAW_SQL = """
SELECT date, CAST(premise_code AS VARCHAR) AS premise_code, CAST(item_code AS VARCHAR) AS item_code,
  CASE WHEN isnan(price) THEN NULL ELSE CAST(round(price, 2) AS DECIMAL(10, 2)) END AS price,
  source_month, landed_at
FROM price_feed
WHERE price IS NULL OR isnan(price) OR abs(round(price, 2)) < 100000000
"""

#: What it has diverted by then.
STREAM_APPEND_RAW_REJECTS_SQL = """
SELECT date, premise_code, item_code, price, source_month, file_version, landed_at
FROM price_feed WHERE NOT isnan(price) AND abs(round(price, 2)) >= 100000000
"""
