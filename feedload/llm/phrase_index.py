"""Positional inverted index over a corpus, and phrase and proximity search in it.

The index is cut by documents: each of its rows holds a block of documents with,
for every term in them, the sorted positions at which it stands.  Blocks are built
where the texts are read and searched where they are stored, so neither step
shuffles, and a term that stands in every document is spread like the documents.

A phrase is looked up from its rarest term in the block: the positions of the next
rarest, less their distance in the phrase, are intersected with those found so
far, until none is left.  With ``slop`` a term may stand that many words off its
place; such matches are reported as near ones, beside the exact ones.

Search items are read in parts of bounded size, each sent to all blocks in turn.

Words are compared by a hash of 64 bits, ASCII letters in lower case.  A null or
empty text has no words and matches nothing; an item without words has no
matches; repeated documents, and repeated items under one id, each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.store import chosen, stored
from feedload.llm.words import ALPHANUMERIC, slices, text_bytes, word_hashes

BLOCK_BYTES = 4 << 20  # of text in a block, or one longer document
ITEM_BYTES = 4 << 20  # of item text searched for at once
MATCHES = "array<struct<item:string,start:int,end:int,exact:boolean>>"


def build_index(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Blocks of documents with the postings of all their terms, stored on shared disk."""
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, BLOCK_BYTES):
                hashes, begins = word_hashes(text_bytes(part.column("text")), ALPHANUMERIC)
                order = np.argsort(hashes, kind="stable")
                terms, firsts = np.unique(hashes[order], return_index=True)
                steps = np.diff(order.astype(np.uint32), prepend=np.uint32(0))
                arrays = [
                    pa.array([part.column("key").to_pylist()], pa.list_(part.column("key").type)),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (begins.astype(np.int64), terms, firsts.astype(np.uint32), steps)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, ["keys", "begins", "terms", "firsts", "steps"])

    schema = f"keys array<{kind}>, begins binary, terms binary, firsts binary, steps binary"
    return stored(rows.mapInArrow(blocks, schema).withColumn("block", F.monotonically_increasing_id()), "phrase-index")


class Phrases:
    """The windows of a set of items: runs of ``window`` words, or all words of a shorter item."""

    def __init__(self, names: list[str], texts: list[bytes], window: int):
        hashes, begins = word_hashes(texts, ALPHANUMERIC)
        self.names = names
        found: dict[int, list[tuple[int, int]]] = {}
        for item, (a, b) in enumerate(zip(begins, begins[1:])):
            size = min(window, b - a)
            if size:
                found.setdefault(int(size), []).extend((item, start) for start in range(a, b - size + 1))
        self.longest = max(found, default=0)
        self.groups = []
        for size, windows in found.items():
            items, starts = np.array(windows).T
            self.groups.append((items, hashes[starts[:, None] + np.arange(size)]))

    def search(self, terms: np.ndarray, firsts: np.ndarray, positions: np.ndarray, slop: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Item, first words, ends and exactness of each window's matches."""
        ends = np.append(firsts[1:], len(positions))
        for items, windows in self.groups if len(terms) else ():
            at = np.minimum(np.searchsorted(terms, windows), len(terms) - 1)
            here = np.flatnonzero((terms[at] == windows).all(axis=1))
            counts = (ends - firsts)[at[here]]
            for i, ranked in zip(here, np.argsort(counts, axis=1, kind="stable")):
                lists = [positions[firsts[t] : ends[t]] for t in at[i]]
                match = _intersect(lists, ranked, slop)
                if match:
                    yield int(items[i]), *match


def _intersect(lists: list[np.ndarray], ranked: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Where all terms stand at their distances, give or take ``slop``, taking the rarest first."""
    starts = lists[ranked[0]] - ranked[0]
    low, high, exact = starts + ranked[0], starts + ranked[0], np.ones(len(starts), bool)
    for term in ranked[1:]:
        wanted = starts + term
        right = np.searchsorted(lists[term], wanted)
        after = lists[term][np.minimum(right, len(lists[term]) - 1)]
        before = lists[term][np.maximum(right - 1, 0)]
        nearest = np.where(np.abs(after - wanted) <= np.abs(before - wanted), after, before)
        keep = np.abs(nearest - wanted) <= slop
        if not keep.any():
            return None
        nearest = nearest[keep]
        exact = exact[keep] & (nearest == wanted[keep])
        starts, low, high = starts[keep], np.minimum(low[keep], nearest), np.maximum(high[keep], nearest)
    return low, high + 1, exact


def search(index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text", window: int = 10, slop: int = 0) -> DataFrame:
    """A row for each indexed document: ``key``, ``n_words`` and ``matches``.

    A match names an item and the words, from 0, that some of its windows cover;
    matches of an item that touch are one.
    """
    wanted = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("name"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    parts = 1 + (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES
    kind = index.schema["keys"].dataType.elementType.simpleString()
    found = None
    for part in range(parts):
        rows = wanted.filter(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        phrases = index.sparkSession.sparkContext.broadcast(Phrases([r.name for r in rows], [r.text.encode() for r in rows], window))

        def matched(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    yield _search_block(batch.slice(at, 1).to_pylist()[0], phrases.value, slop, batch.schema.field("keys").type.value_type)

        one = index.mapInArrow(matched, f"block long, row int, key {kind}, n_words long, matches {MATCHES}")
        found = one if found is None else found.union(one)
    if parts > 1:
        found = found.groupBy("block", "row").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return found.select("key", "n_words", "matches")


def _search_block(block: dict, phrases: Phrases, slop: int, kind: pa.DataType) -> pa.RecordBatch:
    begins = np.frombuffer(block["begins"], np.int64)
    terms, firsts = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["firsts"], np.uint32).astype(np.int64)
    positions = np.cumsum(np.frombuffer(block["steps"], np.uint32), dtype=np.uint32).astype(np.int64)
    sizes = np.diff(begins)
    if slop:  # documents stand so far apart that no term is sought in a neighbour
        gap = slop + phrases.longest
        positions = positions + gap * (np.searchsorted(begins, positions, side="right") - 1)
        begins = begins + gap * np.arange(len(begins))
    spans: dict[tuple[int, int, bool], list[tuple[int, int]]] = {}
    for item, lows, highs, exact in phrases.search(terms, firsts, positions, slop):
        rows = np.searchsorted(begins, lows, side="right") - 1
        inside = highs <= begins[rows + 1]
        for row, low, high, whole in zip(*(x[inside].tolist() for x in (rows, lows, highs, exact))):
            spans.setdefault((row, item, whole), []).append((low - int(begins[row]), high - int(begins[row])))
    matches: list[list[dict]] = [[] for _ in block["keys"]]
    for (row, item, whole), pieces in sorted(spans.items()):
        merged: list[list[int]] = []
        for start, end in sorted(pieces):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        matches[row] += [{"item": phrases.names[item], "start": s, "end": e, "exact": whole} for s, e in merged]
    n = len(matches)
    match = pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])
    arrays = [pa.array([block["block"]] * n, pa.int64()), pa.array(range(n), pa.int32()), pa.array(block["keys"], kind), pa.array(sizes), pa.array(matches, pa.list_(match))]
    return pa.RecordBatch.from_arrays(arrays, ["block", "row", "key", "n_words", "matches"])


def covered_words(matches: Column) -> Column:
    """Words inside any of the matches, each counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["total"] + fresh).alias("total"))

    return F.aggregate(spans, start, add, lambda seen: seen["total"])


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per document: the words that repeat a window of a test item, and the items they come from."""
    found = search(build_index(documents), items, window=window)
    exact = F.filter("matches", lambda m: m["exact"])
    return found.select("key", "n_words", exact.alias("matches")).select(
        F.col("key").alias("doc_id"),
        "n_words",
        covered_words(F.col("matches")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"]))).alias("items"),
    )


def drop_contaminated(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``documents`` without those that repeat a window of a test item."""
    keyed = documents.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key"), "text")
    hits = search(build_index(keyed, "key"), items, window=window).filter(F.exists("matches", lambda m: m["exact"]))
    return chosen(documents, hits.select("key.*"), "left_anti")
