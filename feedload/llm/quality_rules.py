"""Quality rules whose cutoffs keep a promise: few good documents are rejected.

Every text gets counts of its words, symbols, repeated lines and repeated runs of
words, and from them a severity: the largest of its shares, each in units of what
is tolerable.  Labelled documents decide how severe is too severe, apart for each
stratum.  For each possible cutoff, the good documents beyond it are counted, and
the exact binomial tail says how likely so few would be if more than ``risk`` of
all good ones were lost.  The lowest cutoff that passes at ``error`` shared among
all strata and cutoffs (Bonferroni) holds; a stratum in which none passes, as with
too few labels, rejects nothing beyond the fixed rules.

All of it is DataFrame functions.  A null text has no words and fails; a null stratum
is a stratum; labels of one document that disagree count as good.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.store import SMALL, stored

WINDOW = 5
SPACE = " \t\n\x0b\f\r"
#: What is tolerable: symbols and exclamation marks for each word, shares of repeated lines and words.
TOLERABLE = {"symbols": 0.1, "exclamations": 0.2, "dup_lines": 0.3, "repeat_words": 0.1}
#: Severities tried as cutoffs.
CUTOFFS = (0.5, 1.0, 1.5, 2.0, 3.0, 5.0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words inside runs of five that occur twice or more, the first time included."""

    def runs(hashes: Column) -> Column:
        firsts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
        return F.transform(firsts, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(runs(hashes), words_in_repeats))


def words_in_repeats(runs: Column) -> Column:
    """Words inside runs whose hash occurs twice or more; ``runs`` has the hash of the run that starts at each word."""
    # Sorted by hash and then place, equal runs are neighbours.
    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.cast("long").alias("at")))

    def places(order: Column) -> Column:
        same = lambda x, y: F.coalesce(x["run"] == y["run"], F.lit(False))
        twice = F.filter(order, lambda x, i: same(x, F.get(order, i - 1)) | same(x, F.get(order, i + 1)))
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    def add(seen: Column, at: Column) -> Column:
        return F.struct((at + WINDOW).alias("end"), (seen["total"] + at + WINDOW - F.greatest(at, seen["end"])).alias("total"))

    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))
    found = let(F.sort_array(placed), lambda order: F.aggregate(places(order), start, add, lambda seen: seen["total"]))
    return F.when(F.size(F.array_distinct(runs)) < F.size(runs), found).otherwise(F.lit(0).cast("long"))


def text_statistics(text: Column) -> Column:
    """Struct of the counts that the rules use."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
            repeated_words(w).alias("n_repeat_words"),
        )

    return let(words, counts)


def severity(s: Column) -> Column:
    """The largest of a text's shares in units of what is tolerable."""
    words, lines = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["lines"]["n"], F.lit(1))
    return F.greatest(
        s["n_symbols"] / words / TOLERABLE["symbols"],
        s["n_exclamations"] / words / TOLERABLE["exclamations"],
        s["lines"]["dup"] / lines / TOLERABLE["dup_lines"],
        s["n_repeat_words"] / words / TOLERABLE["repeat_words"],
    )


def base_failed(s: Column) -> Column:
    """The fixed rules: fewer than ten words, or more than a fifth of them repeated."""
    return (s["n_words"] < 10) | (100 * s["n_repeat_words"] > 20 * s["n_words"])


def log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series from 20 on."""
    x = F.greatest(n, F.lit(20)).cast("double")
    series = 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x)
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(x * F.log(x) - x + F.log(2 * F.pi() * x) / 2 + series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of ``k`` or fewer hits in ``n`` draws at rate ``p``; 1 where ``k`` is not below the mean.

    Terms are summed downwards from ``k`` and shrink at every step; those left out
    lie twelve standard deviations below and more.
    """
    first = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    reach = F.greatest(k - 50 - (12 * F.sqrt(n * p)).cast("long"), F.lit(1))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(seen: Column, i: Column) -> Column:
        term = seen["term"] * i / (n - i + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (seen["sum"] + term).alias("sum"))

    steps = F.when(k > 0, F.sequence(k, reach, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<long>"))
    return F.when(k >= n * p, 1.0).otherwise(first * F.aggregate(steps, start, add, lambda seen: seen["sum"]))


def certified_cutoffs(good: DataFrame, risk: float = 0.03, error: float = 0.05, cutoffs: Sequence[float] = CUTOFFS) -> DataFrame:
    """``stratum`` and its lowest ``cutoff`` that loses at most ``risk`` of good documents, from their ``stratum`` and ``severity``."""
    lost = [F.struct(F.lit(float(c)).alias("cutoff"), F.count_if(F.col("severity") > c).alias("k")) for c in cutoffs]
    counted = good.groupBy("stratum").agg(F.count("*").alias("n"), F.array(*lost).alias("tried"))
    tests = F.lit(len(cutoffs)) * F.count("*").over(Window.partitionBy())  # one row for each stratum
    tried = counted.withColumn("tests", tests).select("stratum", "n", "tests", F.explode("tried").alias("t")).select("stratum", "n", "tests", "t.*")
    passed = tried.filter(binomial_tail(F.col("k"), F.col("n"), risk) <= error / F.col("tests"))
    return passed.groupBy("stratum").agg(F.min("cutoff").alias("cutoff"))


def measured(documents: DataFrame, *keys: str | Column) -> DataFrame:
    """``keys`` of every document, its ``stratum``, statistics ``s``, ``severity`` and whether it ``base_failed``."""
    rows = documents.select(*keys, F.col("lang").alias("stratum"), text_statistics(F.col("text")).alias("s"))
    return rows.select("*", severity(F.col("s")).alias("severity"), base_failed(F.col("s")).alias("base_failed"))


def good_ids(labels: DataFrame) -> DataFrame:
    return labels.groupBy("doc_id").agg(F.max("quality").alias("quality")).filter("quality = 1").select("doc_id")


def judged(documents: DataFrame, labels: DataFrame, risk: float = 0.03, error: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """Statistics of every document, without texts, and the cutoffs that the labelled ones certify."""
    rows = stored(measured(documents, "doc_id"), "text-statistics")
    cutoffs = certified_cutoffs(rows.filter("not base_failed").join(good_ids(labels), "doc_id", "left_semi"), risk, error)
    return rows, stored(cutoffs, "cutoffs")


def with_verdict(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``rows`` with ``kept``, from ``stratum``, ``severity`` and ``base_failed``."""
    found = cutoffs.select(F.col("stratum").alias("of"), "cutoff")
    joined = rows.join(found, F.col("stratum").eqNullSafe(F.col("of")), "left").drop("of")
    return joined.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("severity") > F.col("cutoff"), F.lit(False))).drop("cutoff")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, all columns as they were.

    Cutoffs need the labelled documents only, so those are picked before anything is counted.
    """
    good = stored(good_ids(labels), "good-ids")
    labelled = documents.select("doc_id", "lang", "text").join(F.broadcast(good) if good.count() <= SMALL else good, "doc_id", "left_semi")
    cutoffs = stored(certified_cutoffs(measured(labelled, "doc_id").filter("not base_failed")), "cutoffs")
    return with_verdict(measured(documents, F.struct("*").alias("document")), cutoffs).filter("kept").select("document.*")
