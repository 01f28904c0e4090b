"""Choosing the rows a load inserts.

The chain is *per-file distinct -> anti-join on the stored key -> earliest
file per key*.  ``rows_by_key`` brings the rows of a key together first, and
every later step joins or orders by the key, so a load shuffles its rows once
and sorts them once or twice.  Nearly all keys have a single row: combining rows before that
shuffle would fill the memory of the scanning tasks and save next to nothing.

Rows carry their raw feed columns (``date``, ``premise_code``, ``item_code``,
``price``, ``source_month``) plus the codes as decimal-digit text
(``premise_key``, ``item_key``), which is what stored keys are compared with.
Codes that are whole numbers stay numbers there until ``candidates`` has chosen the
rows to insert: numbers take less room in a shuffle and a sort than their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedload.functions.conform import code_digits, price_unstorable, rounded_price
from feedload.spec import FEED_COLUMNS, SOURCE_MONTH, TableSpec

RAW = (*FEED_COLUMNS, SOURCE_MONTH)
KEY = ("date", "premise_key", "item_key")
WHOLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def with_key_text(df: DataFrame) -> DataFrame:
    """Add ``premise_key`` and ``item_key``: the codes as decimal-digit text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumn("premise_key", code_digits(F.col("premise_code"), types["premise_code"])).withColumn(
        "item_key", code_digits(F.col("item_code"), types["item_code"])
    )


def distinct_rows(df: DataFrame, cols: tuple[str, ...] | list[str] = RAW) -> DataFrame:
    """Whole-row distinct, before any cast: identical rows of one file count once.

    ``source_month`` is part of the row, so the same row in two files stays
    twice.  Spark compares null with null and NaN with NaN as equal here.
    """
    return df.select(*cols).distinct()


def rows_by_key(df: DataFrame) -> DataFrame:
    """The distinct rows of each file with their keys, partitioned and sorted by key and file.

    Whole numbers and text are their own key; only other codes travel beside their key text.
    """
    kinds = {c: df.schema[c].dataType for c in ("premise_code", "item_code")}
    codes = {c: F.col(c.replace("_code", "_key")) for c, kind in kinds.items() if isinstance(kind, (*WHOLE, T.StringType))}
    others = [c for c in kinds if c not in codes]
    keyed = with_key_text(df.select(*RAW)).withColumns({c.replace("_code", "_key"): F.col(c) for c in codes})
    # What differs from row to row stands together, before what neighbours share: that compresses best.
    rows = keyed.select("price", "premise_key", "item_key", *others, "date", SOURCE_MONTH).repartition(*KEY)
    same = Window.partitionBy(*KEY, SOURCE_MONTH, "price", *others).orderBy("price")
    distinct = rows.withColumn("_copy", F.row_number().over(same)).where(F.col("_copy") == 1)
    return distinct.withColumns(codes).select(*RAW, "premise_key", "item_key")


def key_complete() -> Column:
    return F.col("date").isNotNull() & F.col("premise_key").isNotNull() & F.col("item_key").isNotNull()


def stored_keys(keys: DataFrame, spec: TableSpec) -> DataFrame:
    """A stored table's key columns renamed to the names rows are compared on."""
    d, p, i = spec.key
    return keys.select(F.col(d).alias("date"), F.col(p).alias("premise_key"), F.col(i).alias("item_key"))


def stored_as_in(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored keys in the types that ``rows`` hold theirs in.

    Stored text that is not exactly a number's digits, such as ``'007'``, equals no number's text and is left out.
    """
    for c in ("premise_key", "item_key"):
        kind = rows.schema[c].dataType
        if isinstance(kind, WHOLE):
            number = F.col(c).try_cast(kind)
            stored = stored.where(number.cast("string") == F.col(c)).withColumn(c, number)
    return stored.select("premise_key", "item_key", "date")


#: Stored-key sets up to this many rows are broadcast to the feed's tasks
#: (about 70 bytes a key in the hash relation, so some 35 MB); larger ones
#: are joined by a shuffle on the key.
BROADCAST_KEYS_LIMIT = 500_000


def checked_side(df: DataFrame, limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Hint ``df`` as a broadcast side if it has at most ``limit`` rows, else as sort-merge.

    Spark estimates a Parquet scan's size from its compressed files, which
    for text keys can be ten times too small, so the choice is made from a
    row count of the (already pruned) side instead.  The count stops early
    once the limit is passed.
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df.hint("merge")


def new_rows(rows: DataFrame, stored: DataFrame, broadcast_limit: int = BROADCAST_KEYS_LIMIT) -> DataFrame:
    """Rows whose key is not stored, compared with plain equality.

    Only the key is compared, never the price, so a corrected price for a
    stored key is not new (first write wins), and a null key part never
    matches anything.

    Written as a left outer join plus a null test rather than as
    ``left_anti``: Catalyst pushes an anti-join below the per-file distinct,
    which would shuffle raw rows by key once more.  A key that is stored
    twice changes nothing, as only rows without a match are kept.  The stored
    side is broadcast only when a row count proves it small (a catch-up's few
    days); otherwise it is shuffled on the key.
    """
    hits = checked_side(stored_as_in(rows, stored).withColumn("_stored", F.lit(True)), broadcast_limit)
    return rows.join(hits, list(KEY), "left").where(F.col("_stored").isNull()).drop("_stored")


def month_number(c: str = SOURCE_MONTH):
    """``yyyy-MM`` as the integer ``yyyyMM``: ordered alike, and fixed-width for hash aggregation."""
    return (F.substring(c, 1, 4).cast("int") * 100 + F.substring(c, 6, 2).cast("int")).cast("int")


def month_text(c: str):
    return F.format_string("%04d-%02d", (F.col(c) / 100).cast("int"), F.col(c) % 100)


def earliest_file_keys(rows: DataFrame, single_file: bool = False) -> DataFrame:
    """One row per complete key: the earliest file holding it and what it holds.

    ``source_month`` is the earliest month; ``key_rows`` the number of
    distinct rows of the key in that file (more than one is a conflict);
    ``files`` the number of files holding the key.  The raw codes and price
    are those of the earliest file's row and are meaningful when
    ``key_rows`` is 1.  Keys with a null part never match one another across
    files, so they come out once per file instead.  With ``single_file``
    (every key comes from one file, as in a day's load) the per-file level is
    the answer.

    Complete and partial keys go through the same two aggregations in one
    pass (the second groups partial keys by file as well), and every
    aggregation buffer is fixed-width (counts, integer months, numeric codes
    and prices), so Spark plans hash aggregation with a map-side partial step.
    """
    fields = ("premise_code", "item_code", "price")
    per_file = file_key_counts(rows)
    if single_file:
        per_key = per_file.withColumnRenamed("n", "key_rows").withColumn("files", F.lit(1))
    else:
        group = F.when(key_complete(), F.lit(0)).otherwise(F.col("_m")).alias("_g")
        per_key = per_file.groupBy(*KEY, group).agg(
            F.min("_m").alias("_first"),
            F.min_by("n", "_m").alias("key_rows"),
            *[F.min_by(f, "_m").alias(f) for f in fields],
            F.count(F.lit(1)).cast("int").alias("files"),
        ).withColumnRenamed("_first", "_m")
    return per_key.select(
        "date",
        "premise_code",
        "item_code",
        "price",
        month_text("_m").alias(SOURCE_MONTH),
        "premise_key",
        "item_key",
        "key_rows",
        F.col("files").cast("int").alias("files"),
    )


def file_key_counts(rows: DataFrame) -> DataFrame:
    """Per key and file (``_m``, the integer month): ``n`` distinct rows and one of them.

    Null key parts group as equal, so keys with a null part come out per
    file too.  The codes and price are those of the file's row, meaningful
    when ``n`` is 1.
    """
    fields = ("premise_code", "item_code", "price")
    return rows.withColumn("_m", month_number()).groupBy(*KEY, "_m").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(f).alias(f) for f in fields]
    )


def earliest_file_rows(rows: DataFrame) -> DataFrame:
    """Every distinct row of each key's earliest file, with ``key_rows``.

    For targets without a key, where all of them are stored, and for a
    quarantine, which needs every row of a refused key.  Keys with a null
    part never match one another across files, so each file's rows of such a
    key are kept.
    """
    rank = F.rank().over(Window.partitionBy(*KEY).orderBy(SOURCE_MONTH))
    first = rows.withColumn("_rank", rank).where((F.col("_rank") == 1) | ~key_complete())
    in_file = Window.partitionBy(*KEY, SOURCE_MONTH)
    return first.withColumn("key_rows", F.count(F.lit(1)).over(in_file)).select(*rows.columns, "key_rows")


def candidates(rows: DataFrame, keyed: bool) -> DataFrame:
    """The rows a load would insert, with ``key_rows`` for the audit.

    Keyed targets get one row per complete key (conflicts flagged by
    ``key_rows > 1``); targets without a key get every distinct row of the
    earliest file.  Rows with a null key part pass through for the audit
    (keyed) or for insertion (without a key).
    """
    found = earliest_file_rows(rows)
    if keyed:
        # The first row of each file, told without leaving the order the rows are in: no second sort of the feed.
        by_file = Window.partitionBy(*KEY).orderBy(SOURCE_MONTH)
        places = {"_place": F.row_number().over(by_file), "_rank": F.rank().over(by_file)}
        found = found.withColumns(places).where(F.col("_place") == F.col("_rank"))
    texts = (F.col(c).cast("string").alias(c) for c in ("premise_key", "item_key"))
    return found.select(*RAW, *texts, "key_rows")


def with_price_checks(df: DataFrame) -> DataFrame:
    """Add the cent-rounded price and whether it is too large to store."""
    ptype = {f.name: f.dataType for f in df.schema.fields}["price"]
    return df.withColumn("price_cents", rounded_price(F.col("price"), ptype).cast("double")).withColumn(
        "unstorable", price_unstorable(F.col("price"), ptype)
    )
