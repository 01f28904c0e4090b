"""The corpus jobs: each reads its tables from a folder and returns one row per document, page or conversation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedload.llm import bpe, credentials, infill, licenses, main_text, near_duplicates, nearest, phrase_index, quality_rules, sharding, toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    return sharding.shard_documents(table(spark, folder, "documents"), 40)


def tokenize_corpus(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``tokenizer`` is a vocabulary file, by default the word-level one in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    codec = bpe.Codec(spark, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoded = table(spark, folder, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def find_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats ten or more consecutive words of a benchmark item."""
    found = phrase_index.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def label_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document names or grants, and how closely the wording fits."""
    found = table(spark, folder, "documents").select("doc_id", licenses.license_mentions(F.col("text")).alias("found")).select("doc_id", "found.*")
    starts = F.transform("names", lambda m: m["start"])
    named = F.transform("names", lambda m: m["label"])
    granted = F.transform("notices", lambda m: m["label"])
    alike = F.transform("notices", lambda m: m["similarity"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, granted)), ",").alias("labels"),
        F.when(F.size("names") > 0, 1.0).otherwise(F.coalesce(F.array_max(alike), F.lit(0.0))).alias("score"),
        F.col("notices"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of documents that share three quarters of their word shingles, directly or through others."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the quality rules keep it."""
    rows, cutoffs = quality_rules.judged(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality_rules.with_verdict(rows, cutoffs).select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", F.col("s.lines.dup").alias("n_dup_lines"), "s.n_repeat_words", "base_failed", "kept", "severity"
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of them; the rest is held out to measure the scores."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    weights = toxicity.learn_from_labels(documents.filter(~F.coalesce(held_out, F.lit(False))), table(spark, folder, "labels"))
    scored = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    pages = table(spark, folder, "pages").select("page_id", "url", main_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts and digest of those that show by themselves, and all spans."""
    found = credentials.find_secrets(table(spark, folder, "documents"), ["doc_id"])
    ranks = {kind: rank for rank, kind in enumerate(credentials.KINDS)}
    count = lambda kind: F.size(F.filter("spans", lambda s: s["rank"] == ranks[kind])).cast("long").alias(f"n_{kind}")
    plain = F.filter("spans", lambda s: s["rank"] < len(credentials.BASE))
    return found.select("doc_id", *map(count, credentials.BASE), F.sha2(credentials.written(plain), 256).alias("base_sha256"), credentials.written(F.col("spans")).alias("spans"))


def rearrange_for_infill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in its fill-in-the-middle form: where it is cut, and digests of the output and of the text rebuilt from it."""
    documents = table(spark, folder, "documents").select("doc_id", infill.infilled(F.col("text"), infill.draws(F.col("doc_id"))).alias("made"))
    rows = documents.select("doc_id", "made.*").withColumn("restored", infill.restored(F.col("output"), F.col("form")))
    return rows.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256")
    )


def find_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5)
