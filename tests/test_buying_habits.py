"""Purchase patterns, similar names and lasting changes in sales, against brute-force versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from shelfwise.operators import aliases, shifts
from shelfwise.schema import INVOICE_SCHEMA

START = dt.datetime(2021, 1, 1)


def line(buyer: int | None, title: str, at: dt.datetime, quantity: int = 1, price: float = 5.0) -> tuple:
    date = f"{at.month}/{at.day}/{at.year} {at.hour}:{at.minute:02d}"
    return ("1", title, None, quantity, date, price, buyer, None)


def catalog(spark, ids):
    return spark.createDataFrame([(title,) for title in ids], "id string")


def edits_between(one: str, other: str) -> int:
    row = list(range(len(other) + 1))
    for at, letter in enumerate(one, 1):
        before, row[0] = row[0], at
        for place, own in enumerate(other, 1):
            before, row[place] = row[place], min(row[place] + 1, row[place - 1] + 1, before + (letter != own))
    return row[-1]


def test_similar_names_match_brute_force(spark):
    letters = random.Random(8)
    names = {"", "ab", "studio 12", "studio 13", "studio 1 2", "é" * 9 + "🎮", "é" * 10}
    for size in [3, 4, 5, 6, 8, 9, 10, 11, 14, 20, 40, 56, 57, 58, 59, 60, 61, 62, 63, 64, 80, 300] * 2:
        name = "".join(letters.choices("abé 1", k=size))
        names.add(name)
        for _ in range(8):
            typed = list(name)
            for _ in range(letters.randrange(1, 4)):
                at = letters.randrange(len(typed) + 1)
                typed[at : at + letters.randrange(2)] = letters.choice(["", "a", "x", "é"])
            names.add("".join(typed))
    expected = set()
    for one, other in itertools.combinations(sorted(names), 2):
        longer = max(len(one), len(other))
        if abs(len(one) - len(other)) <= 2 and [c for c in one if c.isdigit()] == [c for c in other if c.isdigit()]:
            edits = edits_between(one, other)
            if edits <= 2 and 5 * edits <= longer:
                expected.add((one, other, edits))
    found = aliases.similar_names(spark.createDataFrame([(name,) for name in names], "name string")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == expected
    assert len(expected) > 100


def test_texts_of_names_are_not_sent_to_all_tasks(spark):
    pairs = aliases.similar_names(spark.createDataFrame([("Harbour Games",), ("Harbor Games",)], "name string"))
    assert [tuple(row) for row in pairs.collect()] == [("Harbor Games", "Harbour Games", 1)]
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_publishers_with_more_titles_come_first(spark):
    rows = [("1", "Old Stone Games"), ("2", " old stone games"), ("3", "Old Stome Games"), ("4", " "), ("4", None), ("5", "Other")]
    raw = spark.createDataFrame(rows, "id string, publisher string").selectExpr("id", "struct(publisher) data")
    assert [tuple(row) for row in aliases.publisher_aliases(raw).collect()] == [
        ("old stone games", "old stome games", 1, 2, 1)
    ]


def stretches_by_hand(lines: list[int], days: list[int]) -> tuple:
    """The cheapest of all divisions, with ties as rounded costs."""
    best = None
    months = len(lines)
    for borders in itertools.chain.from_iterable(itertools.combinations(range(1, months), n) for n in range(months // 3 + 1)):
        edges = [0, *borders, months]
        if len(edges) > 2 and min(np.diff(edges)) < 3:
            continue
        cost = 15 * (len(edges) - 1)
        for start, end in zip(edges, edges[1:]):
            rate = sum(lines[start:end]) / sum(days[start:end])
            cost += 2 * sum(n * math.log(n / (rate * day)) for n, day in zip(lines[start:end], days[start:end]) if n)
        key = (round(cost, 6), len(edges), edges)
        best = min(best or key, key)
    return best[2]


def test_stretches_match_every_division():
    numbers = np.random.default_rng(1)
    for months in (1, 2, 3, 5, 6, 9, 12):
        days = numbers.integers(28, 32, months)
        rates = np.repeat(numbers.integers(0, 60, (40, -(-months // 3))), 3, axis=1)[:, :months]
        counts = np.concatenate([numbers.poisson(rates), np.tile([[0], [7]], months), 30 * np.eye(months, dtype=int)])
        after = shifts.best_stretches(counts, days)
        for row, steps in zip(counts, after):
            edges = [0]
            while edges[-1] < months:
                edges.append(int(steps[edges[-1]]))
            assert edges == stretches_by_hand(row.tolist(), days.tolist())


def test_a_lasting_change_is_found(spark):
    sold = [line(None, "a", START + dt.timedelta(days=day)) for day in range(365) for _ in range(2 if day < 181 else 6)]
    sold += [line(None, "b", START + dt.timedelta(days=day)) for day in range(0, 365, 2)]
    rows = shifts.sales_level_shifts(spark.createDataFrame(sold, INVOICE_SCHEMA), catalog(spark, "ab")).collect()
    found = [(row.StockCode, row.first_month.month, row.last_month.month, row.lines, row.change) for row in sorted(rows)]
    assert found == [("a", 1, 6, 362, None), ("a", 7, 12, 1104, 3.0), ("b", 1, 12, 183, None)]
