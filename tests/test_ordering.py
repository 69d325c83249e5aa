"""Queries whose row order is part of the result, compared in order with SQL."""

from __future__ import annotations

import pytest

from shelfwise.plans import catalog, sales
from tests.compare import assert_same
from tests.conftest import odd_dir

ORDERED = [
    (catalog.count_by_required_age, catalog.COUNT_BY_REQUIRED_AGE_SQL + " ORDER BY required_age DESC NULLS LAST"),
    (catalog.count_by_language_set, catalog.COUNT_BY_LANGUAGE_SET_SQL + " ORDER BY n DESC, languages ASC NULLS LAST"),
    (catalog.count_by_price, catalog.COUNT_BY_PRICE_SQL + " ORDER BY n ASC, price ASC NULLS LAST"),
    (catalog.top_publishers, catalog.TOP_PUBLISHERS_SQL),
    (catalog.top_genre_combinations, catalog.TOP_GENRE_COMBINATIONS_SQL),
    (catalog.top_titles_by_positive, catalog.TOP_TITLES_BY_POSITIVE_SQL),
    (catalog.review_share_ranking, catalog.REVIEW_SHARE_RANKING_SQL),
    (sales.title_sales_ranking, sales.TITLE_SALES_RANKING_SQL),
    (sales.publisher_sales_ranking, sales.PUBLISHER_SALES_RANKING_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_order_matches(spark, small_dir, job, sql, scale):
    folder = small_dir if scale == "small" else odd_dir()
    if folder is None:
        pytest.skip("no odd tables next to the test data")
    assert_same(job(spark, folder), folder, sql, ordered=True)
