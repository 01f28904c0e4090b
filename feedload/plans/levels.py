"""How dear each premise is, compared only over items that it shares with others in the same month.

Premises report different items in different months, so their average prices can't be
compared.  The logarithm of a price is modelled as an effect of its premise plus an effect
of its basket, the item in that calendar month; the effects are those of least squares.
For given premise effects, the best effect of a basket is the mean of what they leave, so
only the premises' effects have to be solved for.  That is done by conjugate gradients:
each step is two joins and two sums over the stored counts, and nothing but a few numbers
comes to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedload.session import fresh_dir

#: Greatest error of a premise's effect, and so the relative error of its level.
TOLERANCE = 1e-6
BASKET = ["item_code", "month"]


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def shared_cells(rows: DataFrame) -> DataFrame:
    """Per premise and basket the number ``n`` of prices and the ``total`` of their logarithms.

    Baskets of a single premise compare nothing and are left out; ``size`` and ``mean`` are the basket's.
    """
    cells = rows.groupBy("premise_code", "item_code", F.trunc("date", "month").alias("month")).agg(
        F.count("*").alias("n"), F.sum(F.log(F.col("price").cast("double"))).alias("total"))
    baskets = cells.groupBy(*BASKET).agg(F.count("*").alias("premises"), F.sum("n").alias("size"), (F.sum("total") / F.sum("n")).alias("mean"))
    return cells.join(baskets.where("premises > 1").drop("premises"), BASKET)


def linked_premises(cells: DataFrame, folder: str) -> DataFrame:
    """``premise_code`` and ``group_code``, the smallest code that shared baskets reach from it.

    Each round takes the smallest group among the premises of each basket, then that
    group's own group, so that long chains shorten by more than one link at a time.
    """
    groups = cells.select("premise_code", F.col("premise_code").alias("group_code")).distinct()
    number = 0
    while True:
        least = cells.join(groups, "premise_code").groupBy(*BASKET).agg(F.min("group_code").alias("least"))
        near = _written(cells.join(least, BASKET).groupBy("premise_code").agg(F.min("least").alias("near")), f"{folder}/near-{number}")
        ahead = near.select(F.col("premise_code").alias("near"), F.col("near").alias("far"))
        found = near.join(ahead, "near").select("premise_code", F.least("near", "far").alias("group_code"))
        found = _written(found, f"{folder}/groups-{number}")
        if found.join(groups, ["premise_code", "group_code"], "left_anti").isEmpty():
            return found
        groups, number = found, number + 1


def premise_effects(cells: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """``premise_code`` and its ``effect``, right up to one constant for each group of premises.

    The steps' own coefficients show the smallest eigenvalue of the scaled equations, which
    bounds the error that a remainder can stand for; the search ends when that is small enough.
    """
    own = F.col("n") * (1 - F.col("n") / F.col("size"))
    state = cells.groupBy("premise_code").agg(F.sum(own).alias("weight"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("rest"))
    state = _written(state.select("*", F.lit(0.0).alias("effect"), (F.col("rest") / F.col("weight")).alias("way")), f"{folder}/state")
    left = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight"))).first()[0] or 0.0
    diagonal, beside, carried, number = [], [], 0.0, 0
    while left > 0:
        moved = cells.join(state.select("premise_code", "way"), "premise_code")
        means = moved.groupBy(*BASKET).agg((F.sum(F.col("n") * F.col("way")) / F.first("size")).alias("shift"))
        pull = moved.join(means, BASKET).groupBy("premise_code").agg(F.sum(F.col("n") * (F.col("way") - F.col("shift"))).alias("pull"))
        state = _written(state.join(pull, "premise_code"), f"{folder}/state-{number}")
        bend = state.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        if not bend > 0:  # only rounding errors are left
            break
        step = left / bend
        rest = F.col("rest") - step * F.col("pull")
        after = state.agg(F.sum(rest**2 / F.col("weight"))).first()[0]
        turn = after / left
        diagonal.append(1 / step + carried)
        smallest = np.linalg.eigvalsh(np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1))[0]
        beside.append(turn**0.5 / step)
        carried, left, number = turn / step, after, number + 1
        state = state.select("premise_code", "weight", rest.alias("rest"), (F.col("effect") + step * F.col("way")).alias("effect"),
                             (rest / F.col("weight") + turn * F.col("way")).alias("way"))
        # No weight is below a half, as every basket has prices of two premises.
        if (2 * left) ** 0.5 <= tolerance * smallest:
            break
    return state.select("premise_code", "effect")


def premise_price_levels(facts: DataFrame) -> DataFrame:
    """Each premise's ``price_level``; the geometric mean of its ``group_code``'s premises is 1.

    Premises that share an item in a month, directly or through others, form a group, and
    levels compare only within it.  ``observations`` counts the premise's prices above zero;
    rows without a price, a date or a code take no part.  A premise that shares nothing is a
    group of its own, with level 1.
    """
    folder = fresh_dir(facts.sparkSession, "price-levels")
    rows = facts.where("price > 0 and date is not null and premise_code is not null and item_code is not null")
    cells = _written(shared_cells(rows), f"{folder}/cells")
    found = linked_premises(cells, folder).join(premise_effects(cells, folder), "premise_code")
    centres = found.groupBy("group_code").agg(F.avg("effect").alias("centre"))
    levels = found.join(centres, "group_code").select("premise_code", "group_code", F.exp(F.col("effect") - F.col("centre")).alias("price_level"))
    counts = rows.groupBy("premise_code").agg(F.count("*").alias("observations"))
    return counts.join(levels, "premise_code", "left").select(
        "premise_code", F.coalesce("group_code", "premise_code").alias("group_code"), "observations",
        F.coalesce("price_level", F.lit(1.0)).alias("price_level"))
