"""Prices at sale and matched refunds, against plain Python on made-up lines; one title and buyer hold most of them."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from shelfwise.operators import refunds
from shelfwise.operators.prices import list_price, price_at_sale, price_history
from shelfwise.operators.refunds import match_refunds
from shelfwise.schema import INVOICE_SCHEMA

START = dt.datetime(2021, 1, 1)


def text(at: dt.datetime) -> str:
    return f"{at.month}/{at.day}/{at.year} {at.hour}:{at.minute:02d}"


def made_up_lines(seed: int, count: int, cancelled: float) -> list[tuple]:
    """Invoice lines with repeated rows, equal moments, and odd quantities, prices, dates and buyers."""
    numbers = random.Random(seed)
    lines = []
    for _ in range(count):
        undoes = numbers.random() < cancelled
        at = START + dt.timedelta(minutes=numbers.randrange(40) * 30)
        date = numbers.choice([text(at)] * 20 + ["", "2021-01-05 09:07:00"])
        quantity = numbers.choice([0, *range(1, 9)]) * (-1 if undoes else 1)
        title, buyer = numbers.choice(["10"] * 4 + ["20", "30"]), numbers.choice([1] * 4 + [2, None])
        price = numbers.choice([9.99, 5.0, 5.0, 0.0, None])
        invoice = "C" * undoes + str(numbers.randrange(count // 2))
        lines += [(invoice, title, None, quantity, date, price, buyer, None)] * numbers.choice([1, 1, 1, 2])
    return lines


def moment(date: str) -> dt.datetime | None:
    return dt.datetime.strptime(date, "%m/%d/%Y %H:%M") if "/" in date else None


def refunds_by_hand(lines: list[tuple]) -> list[tuple]:
    events = defaultdict(int)
    for invoice, title, _, quantity, date, _, buyer, _ in lines:
        if quantity * (-1 if invoice.startswith("C") else 1) > 0:
            events[moment(date), invoice.startswith("C"), invoice, title, buyer] += abs(quantity)
    stock, found = defaultdict(list), []
    for (at, undoes, invoice, title, buyer), units in sorted(
        events.items(), key=lambda event: (event[0][0] or START, *event[0][1:3], event[0][3], event[0][4] or 0)
    ):
        known = at is not None and buyer is not None
        if not undoes:
            if known:
                stock[buyer, title].append([invoice, at, units])
            continue
        for purchase in stock[buyer, title] if known else []:
            taken = min(units, purchase[2])
            if taken:
                found.append((buyer, title, invoice, at, *purchase[:2], taken))
                units, purchase[2] = units - taken, purchase[2] - taken
        if units:
            found.append((buyer, title, invoice, at, None, None, units))
    return found


@pytest.mark.parametrize("seed,cancelled", [(1, 0.3), (2, 0.6), (3, 0.1)])
def test_refunds_match_brute_force(spark, seed, cancelled):
    lines = made_up_lines(seed, 300, cancelled)
    rows = match_refunds(spark.createDataFrame(lines, INVOICE_SCHEMA), partitions=5).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, refunds_by_hand(lines)))


def test_no_lines_no_refunds(spark):
    assert match_refunds(spark.createDataFrame([], INVOICE_SCHEMA)).collect() == []


def test_untitled_lines_are_matched_with_each_other(spark):
    # Made-up lines without a stock code; the purchase comes twice.
    bought = ("1", None, None, 1, "1/1/2021 8:00", 1.0, 7, None)
    undone = ("C2", None, None, -3, "1/2/2021 8:00", 1.0, 7, None)
    rows = match_refunds(spark.createDataFrame([bought, bought, undone], INVOICE_SCHEMA)).collect()
    assert sorted((r.CustomerID, r.StockCode, r.purchase_invoice or "", r.units) for r in rows) == [(7, None, "", 1), (7, None, "1", 2)]


def test_prices_at_sale_match_brute_force(spark):
    lines = made_up_lines(4, 400, 0.1)
    numbers = random.Random(5)
    changes = [("10", None, None, 7.0), ("30", None, None, 0.0)]
    for offset in range(60):
        at = START + dt.timedelta(minutes=numbers.randrange(40) * 30)
        changes.append((numbers.choice(["10", "20", "99"]), at, offset, float(numbers.randrange(1, 20))))
    history = spark.createDataFrame(changes, "id string, since timestamp, feed_offset bigint, price double")
    rows = price_at_sale(spark.createDataFrame(lines, INVOICE_SCHEMA), history, partitions=7).collect()
    expected = []
    for invoice, title, _, quantity, date, price, *_ in lines:
        if quantity > 0 and price and moment(date):
            at = moment(date)
            known = [(since or dt.datetime.min, offset or 0, value) for n, since, offset, value in changes if n == title]
            listed = max([change for change in known if change[0] <= at], default=(None,))[-1]
            expected.append((invoice, title, at, quantity, price, listed, price / listed if listed else None))
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, expected))


def test_price_history_reads_prices_and_skips_unequal_ones(spark):
    prices = {"999": 9.99, "9.99": 9.99, "0": 0.0, "9.": None, "-5": None, " 5": None, "": None, "free": None, None: None}
    rows = spark.createDataFrame([(price,) for price in prices], "price string")
    assert {row.price: row.read for row in rows.select("price", list_price("price").alias("read")).collect()} == prices
    raw = spark.sql(
        "select id, named_struct('price', price) data from values "
        "('1', '500'), ('1', '5.00'), ('1', ''), ('2', '500'), ('2', '600'), ('3', 'x') as t(id, price)"
    )
    records = spark.sql("select true ok, '2' id, timestamp'2021-01-01' fetched_at, 3L feed_offset, '1.50' price")
    assert sorted(tuple(row)[::3] for row in price_history(raw, records).collect()) == [("1", 5.0), ("2", 1.5)]
