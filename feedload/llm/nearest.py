"""Nearest neighbours by cosine through learned partitions.

1. A sample of about ``SAMPLE`` vectors gives a graph of nearest neighbours, which is cut into
   parts of nearly equal size with few edges between them.
2. A small network learns in which parts a vector's neighbours lie.  It gives every vector of the
   table its part, and every query the probability of each.
3. A query searches its likeliest parts, as many as hold the wanted share of neighbours
   for vectors that the network has not seen, and ranks what it finds by exact cosines.

Only the fit is on a sample; all vectors are indexed.  Vectors without any order among them
need many parts for the same recall.  Equal vectors are indexed once with the smallest of
their ids, as many as an answer can name, so copies of one vector cost nothing.  Large
parts are searched in blocks, and no task holds more than a block of vectors and one of queries.

Rows whose id or vector is null take no part, nor do zero vectors, those with a null, NaN or
infinite component, and those of another length than the most frequent one.  Repeated rows count
once.  Of an id with several vectors, the nearest counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.store import stored

SAMPLE = 8192  # vectors that the partitions are learnt from, about
PART_ROWS = 512  # vectors of the table that are worth a part of their own
DEGREE = 10  # neighbours of a vector in the graph
BLOCK, QUERY_BLOCK = 16384, 4096  # vectors and queries that meet in one task
RECALL = 0.96
HIDDEN, EPOCHS, STEP = 128, 30, 0.002
MARGIN = 1e-12  # above the rounding of a fast product


def usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors as rows of doubles, each times a power of two that keeps squares from overflowing."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) else column.flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1]) if rows.size else rows


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


# ---------------------------------------------------------------- learning the parts


def nearest_in(queries: np.ndarray, rows: np.ndarray, count: int, own: bool = False) -> np.ndarray:
    """Places of the ``count`` nearest rows of each query; ``own`` leaves out the row of the same place."""
    found = [np.empty((0, count), np.int64)]
    for a in range(0, len(queries), 1024):
        alike = queries[a : a + 1024] @ rows.T
        if own:
            alike[np.arange(len(alike)), a + np.arange(len(alike))] = -2
        found.append(np.argpartition(-alike, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(rows: np.ndarray, neighbours: np.ndarray, parts: int, draw: np.random.Generator) -> np.ndarray:
    """A part for each node of the neighbour graph, near equal in size, with few edges cut.

    Halving along the widest direction gives equal parts; then nodes move to where most
    of their neighbours are, those that gain most first, while there is room.
    """
    groups = [np.arange(len(rows))]
    while len(groups) < parts:
        halves = []
        for group in groups:
            spread = rows[group] - rows[group].mean(axis=0)
            order = group[np.argsort(spread @ np.linalg.eigh(spread.T @ spread)[1][:, -1], kind="stable")]
            halves += [order[: len(order) // 2], order[len(order) // 2 :]]
        groups = halves
    part = np.empty(len(rows), np.int64)
    for number, group in enumerate(groups):
        part[group] = number
    here, there = np.repeat(np.arange(len(rows)), neighbours.shape[1]), neighbours.ravel()
    room = int(np.ceil(1.05 * len(rows) / parts))
    sizes = np.bincount(part, minlength=parts)
    for _ in range(30):
        votes = np.zeros((len(rows), parts), np.int64)
        np.add.at(votes, (here, part[there]), 1)
        np.add.at(votes, (there, part[here]), 1)
        wanted = votes.argmax(axis=1)
        gain = votes[np.arange(len(rows)), wanted] - votes[np.arange(len(rows)), part]
        # Half of them wait, so that neighbours don't pass each other.
        willing = np.flatnonzero((gain > 0) & (draw.random(len(rows)) < 0.5))
        moves = 0
        for node in willing[np.argsort(-gain[willing], kind="stable")]:
            if sizes[wanted[node]] < room:
                sizes[part[node]] -= 1
                part[node] = wanted[node]
                sizes[part[node]] += 1
                moves += 1
        if moves <= len(rows) // 500:
            break
    return part


class Router:
    """A network with one hidden layer that tells how likely a vector's neighbours are in each part."""

    def __init__(self, weights: list[np.ndarray], mass: float = 1.0):
        self.weights = weights
        self.mass = mass  # of probability that a query searches

    def chances(self, rows: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.weights
        scores = np.maximum(rows @ first + bias, 0) @ second + last
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def homes(self, rows: np.ndarray) -> np.ndarray:
        return self.chances(rows).argmax(axis=1)

    def passed(self, rows: np.ndarray) -> np.ndarray:
        """For each part, the probability of all parts that are likelier."""
        chances = self.chances(rows)
        order = np.argsort(-chances, axis=1, kind="stable")
        sums = np.take_along_axis(chances, order, axis=1)
        before = np.empty_like(chances)
        np.put_along_axis(before, order, np.cumsum(sums, axis=1) - sums, axis=1)
        return before

    def routes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a part that it searches."""
        before = self.passed(rows)
        return np.nonzero((before <= self.mass) | (before == before.min(axis=1, keepdims=True)))

    def learn(self, rows: np.ndarray, wanted: np.ndarray, draw: np.random.Generator) -> None:
        first, bias, second, last = self.weights
        means = [np.zeros_like(w) for w in self.weights]
        squares = [np.zeros_like(w) for w in self.weights]
        step = 0
        for _ in range(EPOCHS):
            for some in np.array_split(draw.permutation(len(rows)), 1 + len(rows) // 256):
                step += 1
                x = rows[some]
                hidden = np.maximum(x @ first + bias, 0)
                error = (self.chances(x) - wanted[some]) / len(some)
                back = (error @ second.T) * (hidden > 0)
                for w, m, s, g in zip(self.weights, means, squares, (x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= STEP * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def fitted(rows: np.ndarray, total: int, recall: float) -> Router:
    """A router for a table of ``total`` vectors, learnt from some of them."""
    draw = np.random.default_rng(1)
    rows = unit(np.unique(rows, axis=0))
    rows = rows[draw.permutation(len(rows))]
    unseen, rows = rows[: len(rows) // 8], rows[len(rows) // 8 :]
    parts = 1 << int(np.log2(max(1, min(total // PART_ROWS, len(rows) // (4 * DEGREE)))))
    width = rows.shape[1]
    router = Router([draw.normal(0, np.sqrt(2 / max(width, 1)), (width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, parts)), np.zeros(parts)])
    if parts > 1:
        neighbours = nearest_in(rows, rows, DEGREE, own=True)
        part = balanced_parts(rows, neighbours, parts, draw)
        wanted = 0.3 * np.eye(parts)[part]
        np.add.at(wanted, (np.repeat(np.arange(len(rows)), DEGREE), part[neighbours.ravel()]), 0.7 / DEGREE)
        router.learn(rows, wanted, draw)
        homes = router.homes(rows)[nearest_in(unseen, rows, DEGREE // 2)]
        router.mass = float(np.quantile(np.take_along_axis(router.passed(unseen), homes, axis=1), recall))
    return router


# ---------------------------------------------------------------- index and search


def learn_router(vectors: DataFrame, recall: float = RECALL) -> Router:
    """A router for ``vectors`` (``vec_id``, ``vector``), fitted in one task on about ``SAMPLE`` of them."""
    total = vectors.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = vectors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector")

    def fit(table: pa.Table) -> pa.Table:
        router = fitted(matrix(table.column("vector")), total, recall)
        return pa.table({"weights": [[w.tobytes() for w in router.weights]], "mass": [router.mass]})

    row = sample.groupBy().applyInArrow(fit, "weights array<binary>, mass double").first()
    if row is None:
        return Router([])
    first, bias, second, last = (np.frombuffer(w) for w in row.weights)
    return Router([first.reshape(-1, HIDDEN), bias, second.reshape(HIDDEN, -1), last], row.mass)


def index(vectors: DataFrame, router: Router, names: int) -> DataFrame:
    """``part``, ``ids`` and ``vector`` of every distinct vector, with its ``names`` smallest ids."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.withColumn("rank", rank).filter(F.col("rank") <= names)
    distinct = few.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))

    def housed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = router.homes(unit(matrix(batch.column("vector")))) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(parts), batch.column("ids"), batch.column("vector")], ["part", "ids", "vector"])

    kind = distinct.schema["vector"].dataType.simpleString()
    return stored(distinct.select("ids", "vector").mapInArrow(housed, f"part long, ids array<long>, vector {kind}"), "vector-index")


def routed(queries: DataFrame, router: Router) -> DataFrame:
    """A row for every part that a query searches."""

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows, parts = router.routes(unit(matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([pa.array(parts), *(batch.column(c).take(pa.array(rows)) for c in ("query_id", "vector"))], ["part", "query_id", "vector"])

    kind = queries.schema["vector"].dataType.simpleString()
    return queries.select("query_id", "vector").mapInArrow(sent, f"part long, query_id long, vector {kind}")


def nearest_of(queries: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The ``count`` nearest ids of each query among some vectors, by exact cosine, ties to the smaller id."""
    wanted, known = matrix(queries.column("vector")), matrix(rows.column("vector"))
    asked, ids = queries.column("query_id").to_numpy(), rows.column("ids").combine_chunks()
    flat, ends = ids.flatten().to_numpy(), np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())])
    norms, known_units = np.sqrt((known * known).sum(axis=1)), unit(known)
    out = []
    for a in range(0, len(wanted), 256):
        some = wanted[a : a + 256]
        alike = unit(some) @ known_units.T
        least = np.partition(alike, -min(count + 1, len(known)), axis=1)[:, [-min(count + 1, len(known))]]
        q, v = np.nonzero(alike >= least - MARGIN)
        scores = (some[q] * known[v]).sum(axis=1) / (np.sqrt((some[q] * some[q]).sum(axis=1)) * norms[v])
        times = ends[v + 1] - ends[v]
        place = np.repeat(ends[v] - np.cumsum(times) + times, times) + np.arange(times.sum())
        q, scores, found = np.repeat(q, times), np.repeat(scores, times), flat[place]
        other = found != asked[a + q]
        q, scores, found = q[other], scores[other], found[other]
        order = np.lexsort((found, -scores, q))
        q, scores, found = q[order], scores[order], found[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < count
        out.append(pa.table({"query_id": asked[a + q[best]], "vec_id": found[best], "score": scores[best]}))
    return pa.concat_tables(out)


def search(indexed: DataFrame, queries: DataFrame, router: Router, count: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``count`` nearest vectors found for each query.

    ``indexed`` comes from ``index`` with at least ``count + 1`` names; no query finds its own id.
    """
    sent = stored(routed(queries, router), "routed-queries")
    blocks = lambda rows, size, name: rows.groupBy("part").agg((1 + F.floor(F.count("*") / size)).alias(name))
    # One row for each part, of which there are at most SAMPLE / DEGREE.
    sizes = F.broadcast(blocks(indexed, BLOCK, "n").join(blocks(sent, QUERY_BLOCK, "m"), "part"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    rows = indexed.join(sizes, "part").withColumn("i", F.pmod(F.xxhash64("ids"), F.col("n"))).withColumn("j", every("m"))
    asked = sent.join(sizes, "part").withColumn("j", F.pmod(F.xxhash64("query_id"), F.col("m"))).withColumn("i", every("n"))

    def met(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not queries.num_rows or not rows.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        return nearest_of(queries, rows, count)

    key = ["part", "i", "j"]
    pairs = asked.select(*key, "query_id", "vector").groupBy(*key).cogroup(rows.select(*key, "ids", "vector").groupBy(*key)).applyInArrow(met, "query_id long, vec_id long, score double")
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``count`` nearest other vectors of each row for which ``is_query`` holds.

    ``vectors`` has an integer ``vec_id`` and an array ``embedding``.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the cosine of the two vectors.
    """
    known = vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    width = known.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    known = known.filter(F.size("embedding") == (width.width if width else 0))
    rows = known.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    queries = known.filter(is_query).select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").alias("vector"))
    router = learn_router(rows, recall)
    return search(index(rows, router, count + 1), queries, router, count)
