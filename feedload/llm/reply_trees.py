"""Conversations out of reply trees: the best branches, each written as one training text.

Messages name the message they reply to.  Every leaf is the end of a branch.  Its
messages are found by self-joins that double their reach: a message's parent, its
parent's parent, then four, eight and more steps up, so a branch of a thousand turns
takes ten joins and no row carries more than one message.  Branches are ranked
by the sum of their messages' scores.

A turn is written as ``<|role|>text<|end|>``.  Strings that control this template or
others common in chat data get a tilde after their first character wherever
they stand in a role or text, one more if they had some, so that reading back
restores every character.  The loss mask covers the assistant's texts.

All of it is DataFrame functions.  Null roles and texts are empty.  A message whose
parent is missing starts a tree; a message in a circle of replies is on no branch.
Messages that share an id in a tree are not told apart: number them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedload.llm.store import stored

CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
END = "<|end|>"
SALTS = 64


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)" + CONTROL, "$1$2~$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(~*)~" + CONTROL, "$1$2$3")


def escape_role(role: Column) -> Column:
    """A role that also lacks the string that ends it."""
    return F.regexp_replace(escape(role), r"\|(~*)>", "|$1~>")


def unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"\|(~*)~>", "|$1>"))


def branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """Messages on the ``keep`` best branches of each tree: ``tree``, ``leaf``, ``rank`` from 1, ``above`` (steps from the leaf) and ``node``.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``.
    """
    nodes = stored(messages.select("tree", "node", "parent", "score"), "messages")
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    parents = nodes.select(F.col("tree").alias("of"), F.col("parent").alias("replied")).filter("replied is not null").distinct()
    leaves = nodes.join(parents, same("tree", "of") & (F.col("node") == F.col("replied")), "left_anti")
    paths = leaves.select("tree", F.col("node").alias("leaf"), F.lit(0).cast("long").alias("above"), "node")
    known = nodes.select(F.col("tree").alias("of"), F.col("node").alias("replied"))
    jumps = nodes.filter("parent is not null").join(known, same("tree", "of") & (F.col("parent") == F.col("replied")), "left_semi")
    jumps = stored(jumps.select(F.col("tree").alias("of"), F.col("node").alias("from"), F.col("parent").alias("to")), "replies")
    reach, total = 1, nodes.count()
    while reach <= total and not jumps.isEmpty():
        further = paths.join(jumps, same("tree", "of") & (F.col("node") == F.col("from")))
        paths = stored(paths.unionByName(further.select("tree", "leaf", (F.col("above") + reach).alias("above"), F.col("to").alias("node"))), "branches")
        second = jumps.select(F.col("of").alias("tree"), F.col("from").alias("via"), F.col("to").alias("end"))
        jumps = stored(jumps.join(second, same("of", "tree") & (F.col("to") == F.col("via"))).select("of", "from", F.col("end").alias("to")), "replies")
        reach *= 2
    scores = nodes.select(F.col("tree").alias("of"), F.col("node").alias("scored"), "score")
    valued = paths.join(scores, same("tree", "of") & (F.col("node") == F.col("scored")))
    sums = valued.groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("value")).withColumn("salt", F.pmod(F.xxhash64("leaf"), F.lit(SALTS)))
    best = Window.partitionBy("tree", "salt").orderBy(F.desc("value"), "leaf")
    of_all = Window.partitionBy("tree").orderBy(F.desc("value"), "leaf")
    some = sums.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= keep)
    chosen = some.withColumn("rank", F.row_number().over(of_all)).filter(F.col("rank") <= keep).select(F.col("tree").alias("of"), F.col("leaf").alias("last"), "rank")
    return paths.join(chosen, same("tree", "of") & (F.col("leaf") == F.col("last"))).select("tree", "leaf", "rank", "above", "node")


def format_branches(messages: DataFrame, keep: int = 1) -> DataFrame:
    """``tree``, ``leaf``, ``rank`` and ``formatted``, with ``loss``: spans of its characters that a model should learn.

    ``messages`` has ``role`` and ``text`` beside what ``branches`` needs.
    """
    on = branches(messages, keep)
    told = messages.select(F.col("tree").alias("of"), F.col("node").alias("said"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = on.join(told, F.col("tree").eqNullSafe(F.col("of")) & (F.col("node") == F.col("said")))
    turn = F.struct((-F.col("above")).alias("at"), F.concat(F.lit("<|"), escape_role(F.col("role")), F.lit("|>")).alias("head"), escape(F.col("text")).alias("text"), (F.col("role") == "assistant").alias("learn"))
    whole = turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    sized = whole.withColumn("sizes", F.transform("turns", lambda t: F.struct(F.length(t["head"]).alias("head"), F.length(t["text"]).alias("text"), t["learn"].alias("learn"))))
    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(seen: Column, turn: Column) -> Column:
        begin = seen["end"] + turn["head"]
        span = F.array(F.struct(begin.alias("start"), (begin + turn["text"]).alias("end")))
        return F.struct((begin + turn["text"] + len(END)).alias("end"), F.when(turn["learn"], F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    text = F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return sized.select("tree", "leaf", "rank", text.alias("formatted"), F.aggregate("sizes", start, add, lambda seen: seen["spans"]).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were."""
    turns = F.filter(F.split(formatted, r"<\|end\|>"), lambda turn: turn != "")

    def parts(turn: Column) -> Column:
        role = F.substring_index(F.substring(turn, F.lit(3), F.length(turn)), "|>", 1)
        return F.struct(unescape_role(role).alias("role"), unescape(F.substring(turn, F.length(role) + 5, F.length(turn))).alias("text"))

    return F.transform(turns, parts)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"])))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Each conversation written as one text and read back: counts and digests of its turns and of the text to learn.

    The turns, in order, form a tree with one branch; turns that share a number follow each other.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).cast("long").alias("node"), "role", "text")
    messages = stored(rows.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(1.0)}), "turns")
    texts = format_branches(messages).select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), F.array_join(read_loss(F.col("formatted"), F.col("loss")), "").alias("learnt"))
    return texts.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
