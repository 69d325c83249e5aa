"""Shared buyers against brute force, with baskets cut into many parts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from shelfwise.operators.audiences import shared_buyers, title_audience_overlap
from shelfwise.schema import INVOICE_SCHEMA


@pytest.mark.parametrize("part_titles", [3, 500])
def test_shared_buyers_match_all_pairs(spark, part_titles):
    draw = random.Random(4)
    # Made-up buyers: one holds every title, the others a few.
    baskets = [range(40)] + [draw.sample(range(40), draw.randrange(1, 12)) for _ in range(30)]
    bought = [(str(title), buyer) for buyer, basket in enumerate(baskets) for title in basket]
    want = Counter(pair for basket in baskets for pair in combinations(sorted(map(str, basket)), 2))
    found = shared_buyers(spark.createDataFrame(bought, "StockCode string, CustomerID bigint"), part_titles).collect()
    assert {(row.one, row.other): row.shared for row in found} == want and len(found) == len(want)


@pytest.mark.parametrize("popular, list_titles", [(0, 500), (4, 3), (9, 500), (500, 7)])
def test_closest_titles_match_all_pairs(spark, popular, list_titles):
    draw = random.Random(6)
    # Made-up buyers: one holds every title, the others a few.
    baskets = [range(40)] + [{int(40 * draw.random() ** 2) for _ in range(draw.randrange(1, 12))} for _ in range(40)]
    owners = {str(title): {buyer for buyer, basket in enumerate(baskets) if title in basket} for title in range(40)}
    lines = [("1", title, None, 1, None, 5.0, buyer, None) for title, own in owners.items() for buyer in own]
    want = set()
    for title, own in owners.items():
        pairs = [(len(own & theirs), len(own | theirs), other) for other, theirs in owners.items() if other != title]
        best = sorted((-shared / either, -shared, other) for shared, either, other in pairs if shared)[:5]
        want |= {(title, rank, other, -shared, -overlap) for rank, (overlap, shared, other) in enumerate(best, 1)}
    catalog = spark.createDataFrame([(title,) for title in owners], "id string")
    bought = spark.createDataFrame(lines, INVOICE_SCHEMA)
    found = title_audience_overlap(bought, catalog, 5, popular, list_titles)
    assert {tuple(row) for row in found.collect()} == want


def _bought(spark, baskets):
    """Made-up lines in which each buyer buys the titles of one basket."""
    lines = [("1", title, None, 1, None, 5.0, buyer, None) for buyer, basket in enumerate(baskets) for title in basket]
    return spark.createDataFrame(lines, INVOICE_SCHEMA), spark.createDataFrame([("a",), ("b",), ("c",)], "id string")


def test_buyers_of_one_title_count_but_make_no_pairs(spark):
    assert title_audience_overlap(*_bought(spark, ["a", "a", "b"])).collect() == []
    found = title_audience_overlap(*_bought(spark, ["ab", "a", "a", "c"])).collect()
    assert sorted(map(tuple, found)) == [("a", 1, "b", 1, 1 / 3), ("b", 1, "a", 1, 1 / 3)]


def test_titles_are_shuffled_by_buyer_once(spark):
    plan = title_audience_overlap(*_bought(spark, ["abc", "ab"]))._jdf.queryExecution().executedPlan().toString()
    lists = plan.partition("MapInArrow")[2].partition("Generate inline")[0]
    # The titles themselves, and the number that each buyer has.
    assert lists.count("Exchange hashpartitioning(CustomerID") == 2
