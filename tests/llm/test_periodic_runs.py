"""Periodic runs against a search of every lag."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from feedload.llm.periodic_runs import periodic_runs, run_digests, strongest

SCHEMA = "doc_id long, text string, runs string, start long"


def every_lag(words: list[str]) -> list[tuple[int, int, int]]:
    shortest: dict[tuple[int, int], int] = {}
    for q in range(1, len(words)):
        i = q
        while i < len(words):
            end = i
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - i + q >= max(6, 4 * q):
                shortest.setdefault((i - q, end - i + q), q)
            i = end + 1
    return sorted((start, length, q) for (start, length), q in shortest.items())


def one_period_each(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive(seed: int) -> str:
    draw = random.Random(seed)
    words = [draw.choice("abcdefgh"[: draw.choice([1, 2, 8])]) for _ in range(draw.randrange(60))]
    for _ in range(draw.randrange(3)):
        period = [draw.choice("xyXé") for _ in range(draw.randrange(1, 12))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = (period * 9)[: draw.randrange(1, 9 * len(period))]
    return draw.choice([" ", "\n", " \t "]).join(words)


def test_runs_match_every_lag(spark):
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "A a " * 9, "\x1ca " * 7, "a " * 60_000, "b " + "w1 w2 w3 " * 9000 + "c", *map(repetitive, range(400))]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    found = spark.createDataFrame([*rows, rows[5]], SCHEMA).select("doc_id", periodic_runs(F.col("text")).alias("f")).collect()
    assert len(found) == len(texts) + 1
    for row in found:
        words = [w.decode() for w in (texts[row.doc_id] or "").encode().split()]
        if len(words) < 10_000:
            runs = every_lag(words)
            assert [tuple(r) for r in row.f.runs] == runs
            assert row.f.collapsed == one_period_each(words, runs)
    by_id = {r.doc_id: r.f for r in found}
    assert [tuple(r) for r in by_id[8].runs] == [(0, 60_000, 1)] and by_id[8].collapsed == "a"
    assert [tuple(r) for r in by_id[9].runs] == [(1, 27_000, 3)] and by_id[9].collapsed == "b w1 w2 w3 c"


def test_strongest_run_is_exact_and_first(spark):
    cases = {"a": [(0, 9, 2), (5, 6, 1), (20, 12, 2)], "b": [], "c": [(3, 3_000_000_001, 1_000_000_000), (1, 3, 1)]}
    rows = spark.createDataFrame(list(cases.items()), "name string, runs array<struct<start: long, length: long, period: long>>")
    best = {r.name: r.best and tuple(r.best) for r in rows.select("name", strongest(F.col("runs")).alias("best")).collect()}
    assert best == {"a": (5, 6, 1), "b": None, "c": (3, 3_000_000_001, 1_000_000_000)}


def test_digests_of_texts_without_runs(spark):
    rows = run_digests(spark.createDataFrame([(1, None, "", 2), (2, "a b", "", 2), (3, "a " * 7, "", 2)], SCHEMA)).orderBy("doc_id").collect()
    assert [tuple(r[1:6]) for r in rows] == [(0, None, None, None, None)] * 2 + [(1, 0, 7, 1, 7000)]
    assert rows[0].runs_sha256 == rows[0].collapsed_sha256 == rows[1].runs_sha256 != rows[1].collapsed_sha256
    assert run_digests(spark.createDataFrame([], SCHEMA)).count() == 0
