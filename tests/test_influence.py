"""Scores of titles that lead to others, against the exact solution of their equations on made-up purchases."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.operators.influence import title_influence, title_links
from shelfwise.schema import INVOICE_SCHEMA

START = dt.datetime(2021, 1, 1)


def line(buyer: int | None, title: str, hour: int, quantity: int = 1, price: float | None = 5.0) -> tuple:
    at = START + dt.timedelta(hours=hour)
    return ("1", title, None, quantity, f"{at.month}/{at.day}/{at.year} {at.hour}:{at.minute:02d}", price, buyer, None)


def links_of(bought: list[tuple[int, str, int]]) -> Counter:
    """Buyers led from one title to another, found one buyer at a time."""
    firsts: dict = defaultdict(dict)
    for buyer, title, hour in bought:
        firsts[buyer][title] = min(hour, firsts[buyer].get(title, hour))
    links: Counter = Counter()
    for own in firsts.values():
        hours = sorted(set(own.values()))
        for now, later in zip(hours, hours[1:]):
            links.update((a, b) for a in own for b in own if own[a] == now and own[b] == later)
    return links


def exact_scores(titles: list[str], links: Counter) -> dict[str, float]:
    """Solve the equations directly."""
    n = len(titles)
    passes = np.zeros((n, n))
    for (leader, follower), buyers in links.items():
        passes[titles.index(leader), titles.index(follower)] = buyers
    led = passes.sum(axis=0)
    passes = np.where(led > 0, passes / np.maximum(led, 1), 1 / n)
    return dict(zip(titles, np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))))


@pytest.fixture(scope="module")
def bought() -> list[tuple[int, str, int]]:
    draw = random.Random(5)
    titles = [f"t{n}" for n in range(30)]
    rows = [(draw.randrange(25), titles[min(int(draw.expovariate(0.2)), 29)], draw.randrange(12)) for _ in range(400)]
    # One buyer holds every title, most of them bought at two moments; one title was only ever bought alone.
    return rows + [(99, title, n % 2) for n, title in enumerate(titles)] + [(100, "alone", 3)] + rows[:20]


@pytest.mark.parametrize("part_titles", [4, 500])
def test_links_match_brute_force(spark, bought, part_titles):
    firsts = spark.createDataFrame(bought, "CustomerID int, StockCode string, at int")
    firsts = firsts.groupBy("CustomerID", "StockCode").agg({"at": "min"}).withColumnRenamed("min(at)", "at")
    found = title_links(firsts, part_titles).collect()
    assert {(row.leader, row.follower): row.buyers for row in found} == links_of(bought)


@pytest.mark.parametrize("block_links", [0, 1000])
def test_scores_solve_the_equations(spark, bought, block_links):
    uncounted = [line(1, "unlisted", 0), line(None, "t1", 0), line(1, "returned", 1, -1), line(1, "free", 1, price=None)]
    lines = spark.createDataFrame([line(*row) for row in bought] + uncounted, INVOICE_SCHEMA)
    titles = sorted({title for _, title, _ in bought})
    catalog = spark.createDataFrame([(title,) for title in [*titles, "returned", "free", "unsold", None]], "id string")
    scores = {row.StockCode: row.score for row in title_influence(lines, catalog, block_links).collect()}
    assert scores == pytest.approx(exact_scores(titles, links_of(bought)), rel=0.0005)
    assert sum(scores.values()) == pytest.approx(1)


def test_without_purchases_there_are_no_scores(spark):
    catalog = spark.createDataFrame([("a",)], "id string")
    assert title_influence(spark.createDataFrame([], INVOICE_SCHEMA), catalog).collect() == []


def test_titles_that_lead_nowhere_score_alike(spark):
    lines = spark.createDataFrame([line(1, "a", 0), line(2, "b", 0)], INVOICE_SCHEMA)
    rows = title_influence(lines, spark.createDataFrame([("a",), ("b",)], "id string")).collect()
    assert sorted((row.StockCode, row.score) for row in rows) == [("a", 0.5), ("b", 0.5)]
