"""Sales and history analyses on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfwise.operators import correlations, history, sales
from shelfwise.schema import CATALOG_SCHEMA, INVOICE_SCHEMA


def record(spark, rows: list[dict]):
    names = CATALOG_SCHEMA["data"].dataType.names
    return spark.createDataFrame([(row["id"], tuple(row.get(name) for name in names)) for row in rows], CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def raw(spark):
    return record(
        spark,
        [
            {"id": "1", "publisher": "A", "release_date": "2020/12/3"},
            {"id": "2", "publisher": "B", "release_date": "2021/2/1"},
            {"id": "3", "publisher": "B", "release_date": "soon"},
        ],
    )


@pytest.fixture(scope="module")
def lines(spark):
    sold = [
        ("1", "1", 2, "1/10/2021 9:00", 10.0),
        ("1", "2", 1, "2/10/2021 9:00", 30.0),
        ("2", "1", 8, "2/11/2021 9:00", 5.0),
        ("C3", "2", -1, "3/1/2021 9:00", 30.0),
        ("4", "3", 3, "3/2/2021 9:00", 20.0),
        ("5", "9", 1, "3/2/2021 9:00", 99.0),
        ("6", "1", 1, "", None),
    ]
    return spark.createDataFrame([(no, code, None, n, date, price, 7, None) for no, code, n, date, price in sold], INVOICE_SCHEMA)


def test_sales_after_release(lines, raw):
    # Title 1 turns one month old in January, title 2 is released in February; sales end in March.
    found = {row.age: tuple(row)[1:] for row in sales.sales_after_release(lines, raw).collect()}
    assert found == {0: (1, 1, 30.0, 1.0), 1: (2, 1, -10.0, 0.5), 2: (1, 8, 40.0, 8.0), 3: (1, 0, 0.0, 0.0)}


def test_price_elasticity_by_title(lines, raw):
    # Half the price and four times the units: the slope of the logarithms is -2.
    found = {row.StockCode: tuple(row)[1:] for row in sales.price_elasticity_by_title(lines, raw).collect()}
    assert found == {"1": (2, 5.0, 10.0, pytest.approx(-2.0)), "2": (1, 30.0, 30.0, None), "3": (1, 20.0, 20.0, None)}


def test_publishers_sales(lines, raw):
    ranking = [tuple(row) for row in sales.publisher_sales_ranking(lines, raw, k=5).orderBy("rank").collect()]
    assert ranking == [(1, "A", 1, 10, 60.0, 2), (2, "B", 2, 3, 60.0, 3)]
    months = {row.month.month: tuple(row)[1:] for row in sales.publisher_sales_concentration(lines, raw, k=1).collect()}
    assert months == {1: (1, 20.0, 20.0, 1.0), 2: (2, 70.0, 40.0, 40 / 70), 3: (1, 30.0, 30.0, 1.0)}


def test_sales_by_release_year(lines, raw):
    found = {row.release_year: tuple(row)[1:] for row in sales.sales_by_release_year(lines, raw).collect()}
    assert found == {2020: (1, 10, 60.0), 2021: (1, 0, 0.0), None: (1, 3, 60.0)}


def test_title_review_growth(spark):
    rows = [("1", 1, 1, 10), ("1", 3, 2, 40), ("1", 3, 3, 50), ("1", 2, 4, 99), ("2", 1, 5, 10), ("3", None, 6, 1)]
    records = spark.createDataFrame(
        [(True, id_, day and dt.datetime(2023, 1, day), offset, "n", reviews, 0) for id_, day, offset, reviews in rows],
        "ok boolean, id string, fetched_at timestamp, feed_offset bigint, name string, positive bigint, negative bigint",
    )
    (row,) = history.review_growth(records).collect()
    assert (row.id, row.versions, row.reviews_gained, row.gained_per_day) == ("1", 3, 40, 20.0)


def test_popularity_correlations(spark):
    # Dearer titles have more reviews and fewer players, without exception.
    rows = [{"id": str(n), "price": str(n * 100), "positive": n * n, "negative": 0, "ccu": 50 - n} for n in range(1, 9)]
    found = [row.asDict() for row in correlations.popularity_correlations(record(spark, rows)).collect()]
    price = [[value for value in row.values() if isinstance(value, float)] for row in found if "price" in row.values()]
    assert sorted(sum(price, [])) == [pytest.approx(-1.0), pytest.approx(1.0)]
