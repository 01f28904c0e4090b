"""Stretches of text in which the same words come round again and again.

A run is a stretch of words with smallest period q, at least six words and at
least four periods long, that no neighbouring word extends.  Words are what
white space parts; they are equal if their bytes are (told by 64-bit hashes).

The words are passed once.  A diagonal stands for a lag q and holds how many words
in a row equalled the word q before them; each word lengthens the diagonals of its
earlier occurrences and ends all others, and a diagonal that ends long enough is
a run at once.  What keeps this from growing with the square of a text is that few
lags are ever followed.  Each power of two b has a checkpoint every b words, which
looks for earlier occurrences of its word b to 2b - 1 words back.  Every run of such
a period has a checkpoint at which its last three periods are equal, so only lags
that pass this test become diagonals, and of these only the smallest, as the other
ones are its multiples.  Finding them takes n log n steps for n words, whatever the words.

A null text has no words and no runs, like an empty one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.words import BASE, portions, powers, splitmix, text_bytes, word_hashes

LEAST_WORDS, LEAST_PERIODS = 6, 4
PORTION = 1 << 20  # bytes of text searched at once
SEPARATORS = bytes([32, *range(9, 14)])
#: A value for each byte, 0 for white space; upper and lower case differ.
EXACT = splitmix(np.arange(1, 257, dtype=np.uint64))
EXACT[np.frombuffer(SEPARATORS, np.uint8)] = 0

Run = tuple[int, int, int]  # first word, length, period


def openings(hashes: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words at which a lag starts to be followed, in order, with those lags.

    ``begins`` has the first word of each text and the total.
    """
    n = len(hashes)
    steps = powers(BASE, n + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * steps[:n], dtype=np.uint64)])
    longest = int(np.diff(begins).max(initial=0))
    words, lags = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    b = 1
    while LEAST_PERIODS * b <= longest:
        # Row r holds words r * b to r * b + b - 1; its checkpoint is word r * b + 2 * b - 1.
        rows = (n - b) // b
        row, column = np.nonzero(hashes[: rows * b].reshape(rows, b) == hashes[2 * b - 1 :: b][:rows, None])
        at, lag = row * b + 2 * b - 1, 2 * b - 1 - column
        first = begins[np.searchsorted(begins, at, side="right") - 1]
        inside = at - 3 * lag + 1 >= first
        at, lag = at[inside], lag[inside]
        end, middle = at + 1, at + 1 - lag
        same = (sums[middle] - sums[end - 3 * lag]) * steps[lag] == sums[end] - sums[middle - lag]
        at, lag = at[same], lag[same]
        order = np.lexsort((lag, at))
        at, lag = at[order], lag[order]
        smallest = np.diff(at, prepend=-1) != 0
        words.append(at[smallest])
        lags.append(lag[smallest])
        b *= 2
    at, lag = np.concatenate(words), np.concatenate(lags)
    order = np.lexsort((lag, at))
    return at[order], lag[order]


def follow(words: np.ndarray, opened: list[tuple[int, int]]) -> list[Run]:
    """The runs of one text, by start and period; ``opened`` has the words at which to take up lags."""
    active: dict[int, int] = {}  # lag: words in a row that equal the word so far back
    runs: list[Run] = []

    def end(lag: int, at: int) -> None:
        length = active.pop(lag) + lag
        if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
            runs.append((at - length, length, lag))

    known = memoryview(words)
    at = 0
    for opening, lag in [*opened, (len(words) - 1, 0)]:
        while active and at <= opening:
            word = known[at]
            for q in tuple(active):
                if known[at - q] == word:
                    active[q] += 1
                else:
                    end(q, at)
            at += 1
        at = opening + 1
        # A multiple of a shorter period that holds all along is no period of its own.
        if lag and not any(lag % q == 0 and matched + q >= 3 * lag for q, matched in active.items()):
            matched = 0
            while opening - matched - lag >= 0 and known[opening - matched] == known[opening - matched - lag]:
                matched += 1
            if matched:
                active[lag] = matched
    for q in tuple(active):
        end(q, len(words))
    return sorted(runs)


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, with one period left of each run."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)])


def periodic_runs(text: Column) -> Column:
    """``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and the ``collapsed`` text."""
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def found(texts: pa.Array) -> pa.Array:
        runs, collapsed = [], []
        all_texts = text_bytes(texts)
        for a, b in portions(all_texts, PORTION):
            hashes, begins = word_hashes(all_texts[a:b], EXACT)
            at, lags = openings(hashes, begins)
            bounds = np.searchsorted(at, begins)
            for i, whole in enumerate(all_texts[a:b]):
                first, opened = begins[i], slice(bounds[i], bounds[i + 1])
                own = follow(hashes[first : begins[i + 1]], list(zip((at[opened] - first).tolist(), lags[opened].tolist()))) if bounds[i + 1] > bounds[i] else []
                runs.append(own)
                collapsed.append(collapse(whole.split(), own))
        offsets = np.cumsum([0, *map(len, runs)]).astype(np.int32)
        flat = np.array([r for own in runs for r in own], np.int64).reshape(-1, 3)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], fields=list(run)))
        return pa.StructArray.from_arrays([lists, pa.array(collapsed, pa.binary()).cast(pa.string())], ["runs", "collapsed"])

    return F.arrow_udf(found, "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")(text)


def strongest(runs: Column) -> Column:
    """The run with the most repeats of its period; of equal ones the first, then that of the shorter period; null if there is none."""
    more = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(run, best), run).otherwise(best))


def run_digests(documents: DataFrame) -> DataFrame:
    """Each document's runs: how many, the strongest one, and digests of all of them and of the collapsed text."""
    rows = documents.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    rows = rows.withColumn("best", strongest(F.col("runs")))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
