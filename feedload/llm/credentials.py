"""Secrets in texts, and parts of credentials that give each other away.

Some secrets show by themselves: values assigned to a password, secret, token or key,
access key ids, long hexadecimal strings.  Others, such as user names, hosts or random
strings, are harmless alone.  They are reported only where the parts of one credential
stand together: an identifier, a secret and, for hosts and user names, an endpoint
with gaps of at most ``SCOPE`` characters.  An interval join over the parts of a text
finds them; it meets parts in all stretches, as long as the scope, that they cover, so
a text full of parts is compared only with what lies near.

All of it is DataFrame functions.  Positions are code points, ends exclusive.  A null
text is empty; repeated rows each get their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.store import stored

SCOPE = 200
#: Kinds in the order in which ties are listed: pattern, group that must be long enough, its length.
KINDS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "user": (r"""\b(?i:user|username|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, 3),
    "key": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{32,}={0,2}", 0, 32),
    "endpoint": (r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9.-]+(?::[0-9]+)?|\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b", 0, 7),
}
BASE = ("assign", "access", "hex")
#: What each kind is a part of a credential as.
PART = {"assign": "secret", "access": "identifier", "hex": "secret", "user": "identifier", "key": "secret", "endpoint": "endpoint"}
#: Parts that must stand near a weak candidate.
NEEDS = {"user": ("secret", "endpoint"), "key": ("identifier",), "endpoint": ("identifier", "secret")}
SPANS = "array<struct<start:int,rank:int,end:int>>"


def _pieces(text: Column, kind: str) -> Column:
    """For each match of a kind, the characters before it since the last one, its own, and whether it counts."""
    pattern, group, least = KINDS[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("match"), value.alias("value"))
    matched = F.filter(parts, lambda p: p["match"].isNotNull())
    sizes = F.transform(matched, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["match"]).alias("size"), (F.length(p["value"]) >= least).alias("counts")))
    return F.when(F.regexp_like(text, F.lit(pattern)), sizes)


def find_parts(documents: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """All rows by number with their ``keys``, and a row for each part found in them."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(*keys, F.map_from_entries(F.array(*[F.struct(F.lit(rank), _pieces(text, kind)) for rank, kind in enumerate(KINDS)])).alias("found"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "credential-parts")
    parts = rows.select("row", F.explode("found").alias("rank", "pieces")).select("row", "rank", F.posexplode("pieces").alias("at", "p"))
    so_far = Window.partitionBy("row", "rank").orderBy("at")
    ends = parts.withColumn("end", F.sum(F.col("p.gap") + F.col("p.size")).over(so_far).cast("int"))
    return rows.drop("found"), ends.filter("p.counts").select("row", "rank", (F.col("end") - F.col("p.size")).alias("start"), "end")


def linked_parts(parts: DataFrame) -> DataFrame:
    """Strong parts, and the weak ones whose complements stand within the scope."""
    ranks = {kind: rank for rank, kind in enumerate(KINDS)}
    strong = F.col("rank") < len(BASE)
    role = F.coalesce(*[F.when(F.col("rank") == ranks[kind], F.lit(part)) for kind, part in PART.items()])
    stretch = lambda place: F.floor(place / SCOPE)
    weak = parts.filter(~strong).withColumn("stretch", F.explode(F.sequence(stretch(F.col("start")) - 1, stretch(F.col("end")) + 1)))
    covered = F.explode(F.sequence(stretch(F.col("start")), stretch(F.col("end"))))
    near = parts.select("row", covered.alias("stretch"), F.col("start").alias("from"), F.col("end").alias("to"), role.alias("role"), strong.alias("strong"))
    gap = F.greatest(F.col("start"), F.col("from")) - F.least(F.col("end"), F.col("to"))
    met = weak.join(near, ["row", "stretch"]).filter(gap <= SCOPE)
    inside = F.col("strong") & (F.col("from") < F.col("end")) & (F.col("start") < F.col("to"))
    apart = (F.col("from") >= F.col("end")) | (F.col("start") >= F.col("to"))
    met = met.groupBy("row", "rank", "start", "end").agg(F.collect_set(F.when(apart, F.col("role"))).alias("roles"), F.max(inside).alias("known"))
    complete = F.lit(False)
    for kind, roles in NEEDS.items():
        together = (F.col("rank") == ranks[kind]) & ~F.col("known")
        for needed in roles:
            together = together & F.array_contains("roles", needed)
        complete = complete | together
    return parts.filter(strong).unionByName(met.filter(complete).select("row", "rank", "start", "end"))


def find_secrets(documents: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every row and its ``spans``, by start and then kind; ``rank`` is the kind's place in ``KINDS``."""
    rows, parts = find_parts(documents, keys)
    spans = linked_parts(parts).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end"))).alias("spans"))
    return rows.join(spans, "row", "left").select(*keys, F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``, spans that touch by one."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("out"))

    def add(seen: Column, span: Column) -> Column:
        gap = F.substring(text, seen["end"] + 1, span["start"] - seen["end"])
        joined = (span["start"] <= seen["end"]) & (seen["out"] != "")
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), F.when(joined, seen["out"]).otherwise(F.concat(seen["out"], gap, F.lit(mark))).alias("out"))

    return F.aggregate(spans, start, add, lambda seen: F.concat(seen["out"], F.substring(text, seen["end"] + 1, F.length(text))))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets replaced in ``text`` and ``n_chars`` counted anew where one was."""
    keyed = documents.select(F.struct("*").alias("document"), "text", F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    hits = find_secrets(documents.withColumns({"id": F.col("doc_id"), "hash": F.xxhash64("text")}).select("id", "hash", "text"), ["id", "hash"])
    hits = stored(hits.filter(F.size("spans") > 0).groupBy("id", "hash").agg(F.min("spans").alias("spans")), "secret-spans")
    small = hits.count() <= 200_000
    found = (F.broadcast(hits) if small else hits).select(F.col("id").alias("of"), F.col("hash").alias("text_hash"), "spans")
    joined = keyed.join(found, F.col("id").eqNullSafe(F.col("of")) & (F.col("hash") == F.col("text_hash")), "left")
    cleaned = joined.withColumn("cleaned", F.when(F.col("spans").isNotNull(), redacted(F.col("text"), F.col("spans"))))
    columns = {c: F.col(f"document.`{c}`") for c in documents.columns}
    columns["text"] = F.coalesce("cleaned", columns["text"])
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.length("cleaned").cast("long"), columns["n_chars"])
    return cleaned.select(*[value.alias(name) for name, value in columns.items()])
