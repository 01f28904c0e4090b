"""Price levels of premises against a dense least-squares solution."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from feedload.plans import jobs, levels
from feedload.spec import PRICE


def solved(rows) -> dict:
    """Group, count and level of each premise, by the pseudo-inverse of the whole system."""
    rows = [r for r in rows if r.price is not None and r.price > 0]
    baskets = defaultdict(list)
    for r in rows:
        baskets[r.item_code, r.date.year, r.date.month].append((r.premise_code, math.log(r.price)))
    names = sorted({r.premise_code for r in rows})
    place = {name: i for i, name in enumerate(names)}
    matrix, right, group = np.zeros((len(names), len(names))), np.zeros(len(names)), list(range(len(names)))
    for basket in baskets.values():
        members = [place[name] for name, _ in basket]
        counts, logs = np.bincount(members, minlength=len(names)), np.array([value for _, value in basket])
        matrix += np.diag(counts) - np.outer(counts, counts) / len(basket)
        np.add.at(right, members, logs - logs.mean())
        joined = {group[i] for i in members}
        group = [min(joined) if g in joined else g for g in group]
    # Each group's common constant is free: its eigenvalue is zero but for rounding, and must count as zero.
    effects = np.linalg.pinv(matrix, rcond=1e-10, hermitian=True) @ right
    found = {}
    for i, name in enumerate(names):
        centre = np.mean([effects[k] for k in range(len(names)) if group[k] == group[i]])
        found[name] = (names[group[i]], sum(r.premise_code == name for r in rows), math.exp(effects[i] - centre))
    return found


def check(got, want: dict) -> None:
    assert len(got) == len(want)
    for r in got:
        group, observations, level = want[r.premise_code]
        assert (r.group_code, r.observations) == (group, observations)
        assert r.price_level == pytest.approx(level, rel=1e-5)


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
def test_levels_are_those_of_least_squares(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    facts = spark.read.parquet(f"{folder}/price_facts.parquet").where("premise_code is not null and item_code is not null and date is not null")
    check(jobs.premise_price_levels(spark, folder).collect(), solved(facts.collect()))


def test_chains_groups_and_single_premises(spark):
    # Made-up prices: a chain in which only neighbours share an item, a pair, and a premise by itself.
    chance, day = random.Random(3), dt.date(2024, 1, 5)
    rows = [(day, str(k + side), f"chain {k}", round(chance.uniform(1, 9), 2)) for k in range(10, 20) for side in (0, 1)]
    rows += [(day, "a", "pair", 2.0), (dt.date(2024, 1, 31), "b", "pair", 8.0), (dt.date(2024, 2, 1), "a", "pair", 50.0)]
    rows += [(day, "alone", "x", 3.0), (day, "alone", "x", 5.0), (day, "no price", "x", None), (day, "free", "x", 0.0)]
    facts = spark.createDataFrame(rows, "date date, premise_code string, item_code string, price double")
    got = levels.premise_price_levels(facts).collect()
    check(got, solved(facts.collect()))
    level = {r.premise_code: r.price_level for r in got}
    assert level["alone"] == 1 and level["b"] / level["a"] == pytest.approx(4)


def test_equal_prices_and_an_empty_table(spark):
    day = dt.date(2024, 1, 5)
    same = spark.createDataFrame([(day, p, "x", 3.0) for p in "abc"], "date date, premise_code string, item_code string, price double")
    assert [r.price_level for r in levels.premise_price_levels(same).collect()] == pytest.approx([1, 1, 1])
    assert levels.premise_price_levels(spark.createDataFrame([], PRICE.schema)).count() == 0
