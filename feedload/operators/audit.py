"""Audits that stand in for a primary key and for the stored types.

Parquet tables enforce no key, so every load audits its staged batch before
writing and refuses the whole batch if a row would break the key or could
not be stored.  The audits return the offending keys or rows, with a
``reason``, so a refused load can say exactly why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.operators.selection import KEY, key_complete

CONFLICT, NULL_KEY, BAD_PRICE, NULL_DATE, STORED, REPEATED = (
    "conflict",
    "null_key",
    "bad_price",
    "null_date",
    "stored",
    "repeated",
)


def batch_violations(staged: DataFrame, keyed: bool) -> DataFrame:
    """Rows of a staged batch that the target refuses, with ``reason``.

    ``staged`` carries ``key_rows`` and ``unstorable`` (see ``selection``).
    Keyed targets refuse a key with two distinct rows and a key with a null
    part; every target refuses a price too large for DECIMAL(10,2).
    """
    reason = F.when(F.col("unstorable"), F.lit(BAD_PRICE))
    if keyed:
        reason = (
            F.when(~key_complete(), F.lit(NULL_KEY))
            .when(F.col("key_rows") > 1, F.lit(CONFLICT))
            .when(F.col("unstorable"), F.lit(BAD_PRICE))
        )
    return staged.withColumn("reason", reason).where(F.col("reason").isNotNull())


def has_rows(df: DataFrame) -> bool:
    """True if the DataFrame has at least one row; stops at the first one."""
    return len(df.limit(1).collect()) > 0


def key_duplicates(df: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Keys with a null part or held by more than one row, null parts grouped as equal."""
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    null_part = F.lit(False)
    for c in key:
        null_part = null_part | F.col(c).isNull()
    return counted.where((F.col("rows") > 1) | null_part)


def append_key_offenders(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys of a plain append that a keyed table refuses.

    ``batch`` holds every row of the file with ``premise_key`` and
    ``item_key``; ``stored`` the table's keys under the same names.  A key
    offends if two rows of the file hold it (even identical ones), if it is
    stored already, or if a part is null.  Returns the key, ``rows`` (rows of
    the file with it) and ``stored``.
    """
    counted = batch.groupBy(*KEY).agg(F.count(F.lit(1)).alias("rows"))
    flagged = counted.join(stored.withColumn("_stored", F.lit(True)), list(KEY), "left")
    out = flagged.select(*KEY, "rows", F.coalesce(F.col("_stored"), F.lit(False)).alias("stored"))
    return out.where((F.col("rows") > 1) | F.col("stored") | ~key_complete())
