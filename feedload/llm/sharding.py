"""K-d tree sharding: leaves of near-equal bytes that keep similar rows together.

A node that must hold *k* shards is cut so that its parts hold their share of
its bytes, along the metadata dimension in which its rows spread widest.  The
weighted median is found on the cluster: a histogram of at most 4,096 bins for
each node is summed, then refined inside the bin that holds the cut.  Only those
sums reach the driver, and their number depends on the shards, not on the rows.

Rows are ordered within a dimension by a hash of their text and then of the row,
so a value that most rows share can still be cut, and equal texts stay in one
shard unless a cut runs through them.

Nulls in a dimension count as its lowest value, a null text weighs nothing, and
an empty table gives no rows.  Repeated rows are separate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.store import stored

DIGIT = 12  # bits of a position that one histogram resolves
VALUE_BITS = 20
TIE_BITS = 28  # 14 for the text, 14 for the row
ROWS_PER_BLOCK = 100_000  # rows numbered by one task


def category(column: Column) -> Column:
    """Position of a categorical value on its axis, null first."""
    return F.coalesce(F.pmod(F.xxhash64(column), F.lit((1 << VALUE_BITS) - 1)) + 1, F.lit(0))


def magnitude(column: Column) -> Column:
    """Position of a count on a logarithmic axis, null first."""
    top = (1 << VALUE_BITS) - 1
    return F.coalesce(F.least(F.floor(F.log2(F.greatest(column, F.lit(0)) + F.lit(1.0)) * (top / 64)), F.lit(top)), F.lit(0)).cast("long")


def kd_tree_shards(rows: DataFrame, shards: int, weight: str, dimensions: Sequence[str], text_hash: str, row_hash: str) -> DataFrame:
    """``rows`` with ``shard`` from 0 to ``shards - 1``.

    ``dimensions`` name integer columns in ``[0, 2**20)``, made with ``category``
    or ``magnitude``; the two hashes are integer columns.
    """
    tie = F.pmod(F.col(text_hash), F.lit(1 << 14)) * (1 << 14) + F.pmod(F.col(row_hash), F.lit(1 << 14))
    place = {d: F.col(d) * (1 << TIE_BITS) + tie for d in dimensions}
    shard = F.lit(0)
    holds = {0: shards}  # first shard of a node -> shards it holds
    spans = None
    while any(k > 1 for k in holds.values()):
        placed = rows.withColumn("shard", shard)
        open_nodes = [n for n, k in holds.items() if k > 1]
        found = placed.filter(F.col("shard").isin(open_nodes)).groupBy("shard").agg(
            F.sum(weight).alias("total"), *[f(d).alias(f"{side}_{d}") for d in dimensions for side, f in (("low", F.min), ("high", F.max))]
        ).collect()
        width = {r.shard: {d: r[f"high_{d}"] - r[f"low_{d}"] for d in dimensions} for r in found}
        spans = spans or {d: max(1, *(w[d] for w in width.values())) for d in dimensions} if width else spans
        axis = {n: max(dimensions, key=lambda d: w[d] / spans[d]) for n, w in width.items()}
        wanted = {r.shard: r.total * (holds[r.shard] // 2) / holds[r.shard] for r in found}
        position = F.coalesce(*[F.when(F.col("shard").isin([n for n, a in axis.items() if a == d] or [-1]), p) for d, p in place.items()])
        cuts = _weighted_quantiles(placed.select("shard", position.alias("position"), F.col(weight).alias("weight")), wanted)
        moves = F.lit(None).cast("int")
        for node in open_nodes:
            left = holds[node] // 2
            if node in cuts:
                moves = F.when((F.col("shard") == node) & (position >= cuts[node]), F.lit(node + left)).otherwise(moves)
            holds[node], holds[node + left] = left, holds[node] - left
        rows = stored(placed.withColumn("shard", F.coalesce(moves, F.col("shard"))), "kd-level")
        shard = F.col("shard")
    return rows.withColumn("shard", shard.cast("int"))


def _weighted_quantiles(rows: DataFrame, wanted: dict[int, float]) -> dict[int, int]:
    """For each node, the position below which the weights sum closest to ``wanted``."""
    prefix = dict.fromkeys(wanted, 0)
    below = dict.fromkeys(wanted, 0)
    cuts: dict[int, int] = {}
    for shift in range(VALUE_BITS + TIE_BITS - DIGIT, -1, -DIGIT):
        if not wanted:
            break
        inside = F.lit(False)
        for node, head in prefix.items():
            inside = inside | ((F.col("shard") == node) & (F.shiftright("position", shift + DIGIT) == head))
        bins = rows.filter(inside).groupBy("shard", F.shiftright("position", shift).alias("bin")).agg(F.sum("weight").alias("weight")).collect()
        for node, target in wanted.items():
            for _, at, weight in sorted(b for b in bins if b.shard == node):
                prefix[node] = at
                if below[node] + weight >= target:
                    break
                below[node] += weight
            last = weight
            if shift == 0:
                cuts[node] = prefix[node] + (target - below[node] > below[node] + last - target)
    return cuts


def slots(rows: DataFrame, shard: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``slot``, numbered from 0 without gaps inside each shard.

    Blocks of rows are numbered apart and shifted by the sizes of the blocks
    before them, so no task sorts a whole shard.
    """
    largest = rows.groupBy(shard).count().agg(F.max("count")).first()[0] or 0
    blocks = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(1 + largest // ROWS_PER_BLOCK)).cast("int"))
    before = Window.partitionBy(shard).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy(shard, "block").count().select(shard, "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(shard, "block").orderBy(*order)
    numbered = blocks.withColumn("slot", F.row_number().over(within) - 1)
    return numbered.join(starts, [shard, "block"]).withColumn("slot", F.col("slot") + F.col("start")).drop("block", "start")


def shard_documents(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Each document's shard and slot, with the size and checksum of its text."""
    raw = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(raw) + 16).cast("long").alias("size"),
        F.crc32(raw.cast("binary")).alias("text_crc32"),
        category(F.col("source")).alias("source_axis"),
        category(F.col("lang")).alias("lang_axis"),
        magnitude(F.octet_length(raw)).alias("size_axis"),
    ).withColumn("row_hash", F.xxhash64("doc_id", "text_crc32", "source_axis"))
    rows = stored(rows, "kd-rows")
    cut = kd_tree_shards(rows, shards, "size", ("source_axis", "lang_axis", "size_axis"), "text_crc32", "row_hash")
    return slots(cut, "shard", ("row_hash", "doc_id", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )
