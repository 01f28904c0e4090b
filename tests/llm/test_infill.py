"""Fill-in-the-middle texts against cutting and joining strings one by one, and back."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from feedload.llm.infill import draws, infilled, restored


def cut_and_joined(text: str, numbers: list[int]) -> tuple:
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    low, high = sorted(number % (len(tokens) + 1) for number in numbers[:2])
    prefix, middle, suffix = "".join(tokens[:low]), "".join(tokens[low:high]), "".join(tokens[high:])
    if not text or re.search("<[PSM]>", text) or numbers[2] % 100 >= 90:
        return text, "plain", len(tokens), None, None
    if numbers[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(tokens), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(tokens), len(prefix), len(middle)


def test_outputs_match_joined_strings_and_can_be_restored(spark):
    draw = random.Random(4)
    texts = [None, "", "a", "<P>", "x<M", "<" * 9, "word " * 500_000]
    texts += ["".join(draw.choice("abC <PSM>é漢🙂\r\n\0") for _ in range(draw.randrange(40))) for _ in range(1500)]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, texts[2]])], "doc_id long, text string, form string")
    made = rows.select("doc_id", "text", draws(F.col("doc_id")).alias("numbers")).withColumn("made", infilled(F.col("text"), F.col("numbers")))
    back = made.withColumn("back", restored(F.col("made.output"), F.col("made.form"))).collect()
    assert len(back) == len(texts) + 1
    for row in back:
        assert tuple(row.made) == cut_and_joined(row.text or "", row.numbers)
        assert row.back == (row.text or "")
    assert {row.made.form for row in back} == {"plain", "psm", "spm"}
    assert rows.limit(0).select(infilled(F.col("text"), draws(F.col("doc_id")))).count() == 0


def test_draws_depend_on_key_and_epoch(spark):
    import hashlib

    row = spark.range(7, 8).select(draws(F.col("id"), 3).alias("a"), draws(F.lit(None)).alias("b")).first()
    read = lambda text: [int(hashlib.sha256(text).hexdigest()[8 * k : 8 * k + 8], 16) for k in range(4)]
    assert row.a == read(b"3:7") and row.b == read(b"1:")
