"""Exact Jaccard join of documents on word shingles, by trees of signatures.

Two documents link if their sets of shingles (runs of five words, ASCII letters in
lower case) overlap in at least three quarters of their union.  No link is missed
and none is guessed; documents with equal sets are compared once.

1. Most documents share too few shingles with all others to have a link.  Bundles
   of documents send each of their shingles once, packed by ranges of hashes, and
   learn which occur in other bundles too.  Only documents with three quarters of
   their shingles shared go on.
2. Of those, a pair that links must share one of the rarest quarter of either set.
   Documents joined by such shingles form groups.
3. A group is searched by a tree: each node holds the OR of its sets' bitmaps and
   their range of sizes, which bound the overlap of any two sets below two nodes.
   Pairs of nodes descend together until the bound rules them out; pairs already
   joined by other links need no look.  What is left is counted exactly.  A group
   beyond ``group_bytes`` is dealt out as pairs of blocks.
4. The links give connected components.

Sets are compared as 64-bit hashes of shingles and named by 128-bit digests.
A text of one to four words is one shingle.  Null, empty and blank texts have an
empty set and link with nothing.  Repeated rows each get a row; a null ``doc_id`` is
passed over where the smallest of a component is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.llm.graph import components
from feedload.llm.store import chosen, stored
from feedload.llm.words import SPACED, portions, slices, splitmix, text_bytes, word_hashes

WORDS = 5
BUNDLE_BYTES = 8 << 20  # of text whose shingles are packed together
RANGE_BYTES = 12 << 20  # of text for each range of hashes
GROUP_BYTES = 24 << 20  # of shingle hashes compared in one task
FACTORS = splitmix(np.arange(101, 101 + WORDS, dtype=np.uint64)) | np.uint64(1)
MANY = np.uint16(65535)  # owner of a shingle that several documents of a bundle have
LEAF, FAN = 8, 8


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes."""
    sets = []
    for a, b in portions(texts):
        hashes, begins = word_hashes(texts[a:b], SPACED)
        sums = np.zeros(len(hashes), np.uint64)
        for k, factor in enumerate(FACTORS):
            sums[: len(hashes) - k] += hashes[k:] * factor
        sums = splitmix(sums)
        for start, end in zip(begins, begins[1:]):
            if end - start >= WORDS:
                sets.append(np.unique(sums[start : end - WORDS + 1]))
            elif end > start:
                sets.append(splitmix((hashes[start:end] * FACTORS[: end - start]).sum(keepdims=True) + np.uint64(end - start)))
            else:
                sets.append(np.empty(0, np.uint64))
    return sets


def needed(size: np.ndarray) -> np.ndarray:
    """Shingles that any partner must share with a set of this size: three quarters, rounded up."""
    return (3 * size + 3) // 4


def profiles(documents: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``digest`` of its set and ``n_shingles``, and whether it ``may_link``."""
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    names = ["range", "bundle", "hashes", "owners", "ids", "texts", "digests", "sizes", "places", "shared"]
    schema = f"range int, bundle binary, hashes binary, owners binary, ids array<{kind}>, texts binary, digests binary, sizes binary, places binary, shared binary"

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, BUNDLE_BYTES):
                for at in range(0, part.num_rows, int(MANY)):
                    rows = part.slice(at, int(MANY))
                    yield _bundle(rows, shingle_sets(text_bytes(rows.column("text"))), ranges, names)

    def meet(table: pa.Table) -> pa.Table:
        hashes = [np.frombuffer(h, np.uint64) for h in table.column("hashes").to_pylist() if h]
        seen, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
        seen = seen[counts > 1]
        out = []
        for row in table.to_pylist():
            if row["hashes"]:
                own, owners = np.frombuffer(row["hashes"], np.uint64), np.frombuffer(row["owners"], np.uint16)
                met = owners[np.isin(own, seen, assume_unique=True) & (owners != MANY)]
                row |= {"hashes": None, "owners": met.tobytes()}
            out.append(row)
        return pa.Table.from_pylist(out, table.schema)

    def decide(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        met = np.concatenate([np.frombuffer(r["owners"], np.uint16) for r in rows if r["owners"]] or [np.empty(0, np.uint16)])
        tables = [_decided(r, np.bincount(met, minlength=int(MANY)), table.schema.field("ids").type.value_type) for r in rows if r["ids"] is not None]
        return pa.concat_tables(tables) if tables else pa.table([[], [], [], [], []], names=["doc_id", "text_hash", "digest", "n_shingles", "may_link"])

    packed = rows.mapInArrow(bundles, schema)
    counted = packed.groupBy("range").applyInArrow(meet, schema)
    return counted.groupBy("bundle").applyInArrow(decide, f"doc_id {kind}, text_hash long, digest binary, n_shingles long, may_link boolean")


def _bundle(batch: pa.RecordBatch, sets: list[np.ndarray], ranges: int, names: list[str]) -> pa.RecordBatch:
    """One row with the documents, and one for each range with their shingles, equal sets taken once."""
    digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
    place: dict[bytes, int] = {}
    distinct = []
    for digest, own in zip(digests, sets):
        if digest not in place:
            place[digest] = len(distinct)
            distinct.append(own)
    hashes = np.concatenate(distinct)
    owners = np.repeat(np.arange(len(distinct), dtype=np.uint16), [len(s) for s in distinct])
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    fresh = np.diff(hashes, prepend=~hashes[:1]) != 0
    counts = np.diff(np.append(np.flatnonzero(fresh), len(hashes)))
    several = np.repeat(counts > 1, counts)
    shared = np.bincount(owners[several], minlength=len(distinct))
    hashes, owners = hashes[fresh], np.where(several, MANY, owners)[fresh]
    texts = batch.column("text_hash").to_numpy()
    name = xxhash.xxh3_128_digest(b"".join(digests) + texts.tobytes())
    bounds = np.searchsorted(hashes >> np.uint64(32), (np.arange(ranges + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(ranges))
    table = {"range": name[0] % ranges, "bundle": name, "ids": batch.column("doc_id").to_pylist(), "texts": texts.tobytes(), "digests": b"".join(digests)}
    table |= {"sizes": np.array([len(s) for s in sets], np.int64).tobytes(), "places": np.array([place[d] for d in digests], np.int64).tobytes(), "shared": shared.tobytes()}
    rows = [table, *({"range": r, "bundle": name, "hashes": hashes[a:b].tobytes(), "owners": owners[a:b].tobytes()} for r, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a)]
    binary = {"bundle", "hashes", "owners", "texts", "digests", "sizes", "places", "shared"}
    types = {"range": pa.int32(), "ids": pa.list_(batch.column("doc_id").type)} | dict.fromkeys(binary, pa.binary())
    return pa.RecordBatch.from_pylist([dict.fromkeys(names) | r for r in rows], pa.schema([(n, types[n]) for n in names]))


def _decided(row: dict, met: np.ndarray, kind: pa.DataType) -> pa.Table:
    sizes, places = np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["places"], np.int64)
    shared = np.frombuffer(row["shared"], np.int64)[places] + met[places]
    digests = [row["digests"][i : i + 16] for i in range(0, len(row["digests"]), 16)]
    columns = [pa.array(row["ids"], kind), pa.array(np.frombuffer(row["texts"], np.int64)), pa.array(digests, pa.binary()), pa.array(sizes), pa.array((sizes > 0) & (shared >= needed(sizes)))]
    return pa.table(columns, names=["doc_id", "text_hash", "digest", "n_shingles", "may_link"])


def candidate_sets(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``digest``, ``n`` and ``shingles`` of every set that may link, numbered by ``node``."""
    one = found.filter("may_link").groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("one")).select("one.*")
    rows = chosen(documents.select("doc_id", "text"), one)

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            sets = shingle_sets(text_bytes(batch.column("text")))
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            flat = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["digest", "shingles"])

    sets = rows.select("text").mapInArrow(shingled, "digest binary, shingles array<long>")
    return stored(sets.withColumn("n", F.size("shingles").cast("long")).withColumn("node", F.monotonically_increasing_id()), "shingle-sets")


def candidate_groups(sets: DataFrame) -> DataFrame:
    """``node`` and ``component``: sets joined by shingles among the rarest quarter of either."""
    postings = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1")
    rows = postings.join(shared, "shingle").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("common"))
    # Shingles that no other set has come first; the rest of the quarter is taken from the common ones.
    spare = (F.col("n") / 4).cast("long") + 1 - (F.col("n") - F.size("common"))
    rarest = stored(rows.filter(spare > 0).select("node", F.explode(F.slice("common", F.lit(1), spare.cast("int")))).select("node", "col.shingle"), "rarest")
    centres = rarest.groupBy("shingle").agg(F.min("node").alias("centre"), F.count("*").alias("sets")).filter("sets > 1")
    return components(rarest.join(centres, "shingle").select("node", "centre").distinct())


class Forest:
    """Union-find over the sets of one task."""

    def __init__(self, size: int):
        self.up = np.arange(size)

    def roots(self) -> np.ndarray:
        while True:
            higher = self.up[self.up]
            if (higher == self.up).all():
                return higher
            self.up = higher

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


class SignatureTree:
    """Bitmaps and size ranges over sorted hash sets, level by level from the sets up."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = np.array([len(s) for s in sets])
        width = 1 << int(np.clip(np.ceil(np.log2(4 * np.median(sizes) + 1)), 8, 12))
        marks = np.zeros((len(sets), width), bool)
        marks[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) & np.uint64(width - 1)).astype(np.int64)] = True
        bits = np.packbits(marks, axis=1).view(np.uint64)
        # Shingles of a set that fall on a taken bit: an overlap may exceed the common bits by so many.
        self.levels = [(bits, sizes, sizes, sizes - marks.sum(axis=1))]
        while len(self.levels[-1][0]) > 1:
            step = LEAF if len(self.levels) == 1 else FAN
            bits, low, high, extra = self.levels[-1]
            at = np.arange(0, len(bits), step)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def possible(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether sets below nodes ``i`` and ``j`` could link."""
        bits, low, high, extra = self.levels[level]
        most = np.minimum(high[i], high[j])
        fits = 4 * most >= 3 * np.maximum(low[i], low[j])
        i, j, most = i[fits], j[fits], most[fits]
        common = np.bitwise_count(bits[i] & bits[j]).sum(axis=1) + np.minimum(extra[i], extra[j])
        fits[fits] = 7 * np.minimum(common, most) >= 3 * (low[i] + low[j])
        return fits

    def pairs(self, forest: Forest) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may link and are not joined yet, in portions, near ones first."""
        top = len(self.levels) - 1
        waiting = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, i, j = waiting.pop()
            if len(i) > 4096:
                waiting += [(level, i[4096:], j[4096:]), (level, i[:4096], j[:4096])]
                continue
            keep = (i == j) | self.possible(level, i, j) if level else self.possible(level, i, j)
            i, j = i[keep], j[keep]
            if level == 0:
                yield i, j
                continue
            roots = forest.roots()
            if level == 1:
                firsts = np.arange(0, len(roots), LEAF)
                low, high = np.minimum.reduceat(roots, firsts), np.maximum.reduceat(roots, firsts)
                apart = (low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])
                i, j = i[apart], j[apart]
            step, below = (LEAF if level == 1 else FAN), len(self.levels[level - 1][0])
            x = (i[:, None, None] * step + np.arange(step)[:, None] + np.zeros(step, np.int64)).ravel()
            y = (j[:, None, None] * step + np.arange(step) + np.zeros((step, 1), np.int64)).ravel()
            keep = (x < below) & (y < below) & ((x < y) if level == 1 else (x <= y))
            if level == 1:
                keep &= roots[np.minimum(x, below - 1)] != roots[np.minimum(y, below - 1)]
            x, y = x[keep], y[keep]
            near = np.argsort(y - x, kind="stable")
            if len(near):
                waiting.append((level - 1, x[near], y[near]))


def links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join all sets which links join: a spanning forest of them."""
    order = sorted(range(len(sets)), key=lambda k: (sets[k][0], len(sets[k])))
    ranked = [sets[k] for k in order]
    forest, found = Forest(len(sets)), []
    for some, others in SignatureTree(ranked).pairs(forest):
        for i, j in zip(some.tolist(), others.tolist()):
            if forest.root(i) != forest.root(j):
                a, b = ranked[i], ranked[j]
                at = np.minimum(np.searchsorted(b, a), len(b) - 1)
                if 7 * int((b[at] == a).sum()) >= 3 * (len(a) + len(b)) and forest.join(i, j):
                    found.append((order[i], order[j]))
    return found


def linked_sets(sets: DataFrame, groups: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Links between sets of each group, as many as join its components."""
    grouped = sets.join(groups, "node")
    blocks = grouped.groupBy("component").agg((1 + F.floor(F.sum(8 * F.col("n")) / group_bytes)).cast("int").alias("blocks"))
    dealt = grouped.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("component", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "shingles")

    def joined(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        sets = [s for chunk in table.column("shingles").chunks for s in np.split(chunk.flatten().to_numpy().view(np.uint64), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]
        found = np.array(links(sets), np.int64).reshape(-1, 2)
        return pa.table([pa.array(nodes[found[:, 0]]), pa.array(nodes[found[:, 1]])], names=["a", "b"])

    return dealt.groupBy("component", "i", "j").applyInArrow(joined, "a long, b long")


def near_duplicates(documents: DataFrame, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """A row for each document: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``component``.

    ``component_id`` is the smallest ``doc_id`` that links reach; ``component`` names the
    documents linked to others, also those without an id, and is null for the rest.
    """
    found = stored(profiles(documents), "shingle-profiles")
    sets = candidate_sets(documents, found)
    joined = components(linked_sets(sets, candidate_groups(sets), group_bytes)).join(sets.select("node", "digest"), "node")
    smallest = found.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("smallest"), F.count("*").alias("copies"))
    classes = smallest.join(joined.select("digest", "component").distinct(), "digest", "left").filter("copies > 1 or component is not null")
    classes = stored(classes.withColumn("component", F.coalesce(F.col("component").cast("string"), F.hex("digest"))), "classes")
    least = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = classes.join(least, "component").select("digest", "component", "component_id")
    return found.join(named, "digest", "left").select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "component")


def keep_one(documents: DataFrame) -> DataFrame:
    """One document of each component, the one with the smallest ``doc_id``, and all that link with nothing."""
    linked = stored(near_duplicates(documents).filter("component is not null").groupBy("component", "doc_id", "text_hash").count(), "components")
    linked = linked.withColumn("order", F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"))
    first = linked.groupBy("component").agg(F.min("order").alias("first"))
    marked = linked.join(first, "component").withColumn("kept", F.col("order").eqNullSafe(F.col("first")))
    rest = chosen(documents, marked.filter("not kept"), "left_anti")
    repeated = stored(marked.filter("kept and count > 1"), "repeated")
    if repeated.isEmpty():
        return rest
    once = chosen(documents, repeated).dropDuplicates(["doc_id", "text"])
    return chosen(rest, repeated, "left_anti").unionByName(once)
