"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Nobody confirms that a text is harmless, so there are no negative examples.  A
linear classifier is fitted to the non-negative positive-unlabelled risk instead:
the loss of calling unlabelled texts harmless, less the part that the toxic ones
among them account for at the known share of toxic texts, and never below zero.  Where
an overfitted model drives that part below zero, the step is taken back.

Several classifiers learn from samples of their own, each in one task, and their
scores are averaged.  A sample holds about ``SAMPLE`` texts of either kind at most,
whatever the size of the corpus; scoring reads every text whole.

Features are the distinct words of a text, in lower case, and their first four and
five letters, so that unseen endings of a known word still count.  Null and empty texts
have none and get the score of a text without evidence.  A document labelled twice is
toxic if any label says so; a null label says nothing.
"""

from __future__ import annotations

import re
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedload.llm.store import stored

SAMPLE = 4000
MEMBERS = 3
BUCKETS = 1 << 20
WORDS_KEPT = 500_000
WORD = re.compile(r"[^\W\d_]+")
SEEN = 3  # toxic texts that must hold a feature before it counts
STEPS, RATE, DECAY = 200, 0.1, 3e-4


def buckets(word: str) -> tuple[int, ...]:
    return tuple({crc32(f"{len(part)}{part}".encode()) % BUCKETS for part in (word, word[:4] + "*", word[:5] + "*")})


class Buckets(dict):
    """Each word's buckets, forgotten when there are too many."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found = buckets(word)
        return found


def scale(words: int) -> float:
    """A word's weight in a text of so many distinct words."""
    return 1 / np.sqrt(10 + words)


def fit(texts: list[str], toxic: np.ndarray, prior: float) -> np.ndarray:
    """Weights of all buckets and, last, the offset; ``toxic`` tells the confirmed texts from the unlabelled."""
    known = Buckets()
    rows, scales = [], []
    for text in texts:
        words = set(WORD.findall(text.lower()))
        rows.append(np.array([b for w in words for b in known[w]], np.int64))
        scales.append(scale(len(words)))
    seen = np.bincount(np.concatenate([np.unique(r) for r, t in zip(rows, toxic) if t] or [np.empty(0, np.int64)]), minlength=BUCKETS) >= SEEN
    rows = [np.append(r[seen[r]], BUCKETS) for r in rows]
    sizes = np.array([len(r) for r in rows])
    flat, value, starts = np.concatenate(rows), np.repeat(scales, sizes), np.cumsum(sizes) - sizes
    value[starts + sizes - 1] = 1
    used, flat = np.unique(flat, return_inverse=True)  # the offset is the last
    share = np.where(toxic, prior / max(1, toxic.sum()), 1 / max(1, (~toxic).sum()))
    weights, speed, square = np.zeros(len(used)), np.zeros(len(used)), np.zeros(len(used))
    for step in range(1, STEPS + 1):
        score = np.add.reduceat(weights[flat] * value, starts)
        harmless_loss = np.logaddexp(0, score)
        negative = (share * harmless_loss * np.where(toxic, -1, 1)).sum()
        chance = 1 / (1 + np.exp(-np.clip(score, -40, 40)))
        slope = share * chance * np.where(toxic, -1, 1)
        # Below zero the negative part is overfitted: only that part is undone.
        slope = slope + np.where(toxic, share * (chance - 1), 0) if negative >= 0 else -slope
        gradient = np.bincount(flat, np.repeat(slope, sizes) * value, len(used)) + DECAY * weights
        speed = 0.9 * speed + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= RATE * speed / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    whole = np.zeros(BUCKETS + 1)
    whole[used] = weights
    return whole


def draw(texts: DataFrame, sample: int = SAMPLE, members: int = MEMBERS) -> DataFrame:
    """About ``sample`` confirmed and ``sample`` unlabelled ids for each member, from columns ``doc_id`` and ``toxic``.

    Confirmed texts are part of the unlabelled corpus too, so an id may be drawn as either.
    """
    counts = texts.agg(F.count("*").alias("texts"), F.count_if("toxic").alias("toxic")).first()
    drawn = []
    for member in range(members):
        for toxic, among, total in ((True, F.col("toxic"), counts.toxic), (False, F.lit(True), counts.texts)):
            lot = F.pmod(F.xxhash64("doc_id", F.lit(2 * member + toxic)), F.lit(1 << 30)) / (1 << 30)
            drawn.append(F.when(among & (lot < sample / max(1, total)), F.struct(F.lit(member).alias("member"), F.lit(toxic).alias("confirmed"))))
    return texts.select("doc_id", F.explode(F.array_compact(F.array(*drawn))).alias("d")).select("doc_id", "d.*")


def train(rows: DataFrame, prior: float) -> np.ndarray:
    """Mean weights of one classifier for each ``member``, from columns ``member``, ``confirmed`` and ``text``."""

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["confirmed", "text"])
        weights = fit([t or "" for t in group.text], group.confirmed.to_numpy(bool), prior)
        return pd.DataFrame({"weights": [weights.astype(np.float32).tobytes()]})

    learnt = rows.groupBy("member").applyInPandas(learn, "weights binary").collect()
    return np.mean([np.frombuffer(r.weights, np.float32) for r in learnt] or [np.zeros(BUCKETS + 1)], axis=0)


class Scorer:
    """Scores texts; each word's weight is summed up once."""

    def __init__(self, weights: np.ndarray):
        self.offset = float(weights[-1])
        self.weights = {int(b): float(weights[b]) for b in np.flatnonzero(weights[:-1])}
        self.words: dict[str, float] = {}

    def __call__(self, text: str) -> float:
        words = set(WORD.findall(text.lower()))
        total = 0.0
        for word in words:
            weight = self.words.get(word)
            if weight is None:
                if len(self.words) >= WORDS_KEPT:
                    self.words.clear()
                weight = self.words[word] = sum(self.weights.get(b, 0.0) for b in buckets(word))
            total += weight
        return float(1 / (1 + np.exp(-np.clip(total * scale(len(words)) + self.offset, -40, 40))))


@lru_cache(maxsize=2)
def scorer(weights: bytes) -> Scorer:
    return Scorer(np.frombuffer(weights, np.float32))


def toxicity(text: Column, weights: np.ndarray) -> Column:
    """Score from 0 to 1 of a text, higher where it is likelier toxic."""
    packed = weights.astype(np.float32)
    used = np.flatnonzero(packed)
    places, values = used.astype(np.int32).tobytes(), packed[used].tobytes()

    def scores(texts: pa.Array) -> pa.Array:
        whole = np.zeros(BUCKETS + 1, np.float32)
        whole[np.frombuffer(places, np.int32)] = np.frombuffer(values, np.float32)
        score = scorer(whole.tobytes())
        return pa.array([score(t or "") for t in texts.to_pylist()], pa.float64())

    return F.arrow_udf(scores, "double")(text)


def learn_from_labels(documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learnt from ``documents`` (``doc_id``, ``text``) and those of their ``labels`` that say ``toxic``."""
    marks = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = marks.join(documents.select("doc_id").distinct(), "doc_id", "left_semi").agg(F.avg("toxic")).first()[0]
    ids = documents.select("doc_id").filter("doc_id is not null").distinct()
    drawn = draw(ids.join(marks, "doc_id", "left").select("doc_id", (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic")))
    # A few thousand ids, so the texts stay where they are until they are picked.
    return train(documents.join(F.broadcast(stored(drawn, "drawn")), "doc_id").select("member", "confirmed", "text"), prior or 0.0)
