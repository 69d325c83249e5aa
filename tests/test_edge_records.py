"""Hand-made catalog records with answers worked out by hand.

The six records below are made up for the test: they plant a blank publisher,
a NULL record, partial and impossible dates, a fractional discount, a token
contained in another ('Action RPG' holds 'RPG'), empty and repeated
categories, and a NULL platform flag.
"""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import filters, genres, insights, market, nested, profiling
from shelfwise.schema import CATALOG_SCHEMA

RECORDS = [
    {"id": "1", "data": {"appid": 1, "name": "Alpha", "type": "game", "publisher": "North", "genre": "Action, Indie",
                         "languages": "English, French", "categories": ["Single-player", "Co-op"],
                         "platforms": {"windows": True, "mac": True, "linux": True}, "price": "999", "discount": "0",
                         "required_age": "0", "release_date": "2020/2/3", "positive": 90, "negative": 10, "ccu": 7}},
    {"id": "2", "data": {"appid": 2, "name": "Beta", "type": "game", "publisher": "North", "genre": "Action RPG",
                         "languages": "English", "categories": ["Single-player"],
                         "platforms": {"windows": True, "mac": False, "linux": False}, "price": "1999",
                         "discount": "50", "required_age": "18", "release_date": "2021/11/05", "positive": 90,
                         "negative": 30, "ccu": 3}},
    {"id": "3", "data": {"appid": 3, "name": "Gamma", "type": "game", "publisher": "South", "genre": "RPG,Indie",
                         "languages": "French, English", "categories": [],
                         "platforms": {"windows": True, "mac": True, "linux": False}, "price": "0", "discount": "0",
                         "required_age": "7", "release_date": "2019/1", "positive": 20, "negative": 10, "ccu": 0}},
    {"id": "4", "data": {"appid": 4, "name": "Delta", "type": "game", "publisher": "", "genre": "Utilities",
                         "languages": "", "categories": None,
                         "platforms": {"windows": True, "mac": False, "linux": None}, "price": "", "discount": "",
                         "required_age": "7+", "release_date": "", "positive": 5, "negative": 0, "ccu": 0}},
    {"id": "5", "data": {"appid": 5, "name": "Epsilon", "type": "hardware", "publisher": None, "genre": "",
                         "languages": "German", "categories": ["Co-op", "Co-op"],
                         "platforms": {"windows": False, "mac": False, "linux": True}, "price": "499",
                         "discount": "0.5", "required_age": "180", "release_date": "2021/2/29", "positive": 0,
                         "negative": 0, "ccu": 0}},
    {"id": "6", "data": None},
]


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "records.json"
    path.write_text("\n".join(json.dumps(r) for r in RECORDS))
    return spark.read.schema(CATALOG_SCHEMA).json(str(path))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_release_dates_parse_only_real_days(raw):
    flat = nested.flatten_catalog(raw)
    parsed = as_dict(flat, "id", "release_date")
    assert {k for k, v in parsed.items() if v is not None} == {"1", "2"}


def test_discounted_rows(raw):
    ids = {r.id for r in filters.filter_discounted(nested.flatten_catalog(raw)).collect()}
    assert ids == {"2", "5"}
    share = market.discount_share(raw).first()
    assert (share.discounted, share.titles) == (2, 6)


def test_distinct_publishers_count_null_and_blank(raw):
    counts = profiling.distinct_count(raw, {"publishers": "data.publisher"}).first()
    assert counts.publishers == 4


def test_substring_genre_counts(raw):
    got = as_dict(genres.count_by_genre(raw, genres.SUBSTRING), "genre", "n")
    assert got == {"": 5, "Action": 2, "Action RPG": 1, "Indie": 2, "RPG": 2, "Utilities": 1}


def test_exact_genre_counts(raw):
    got = as_dict(genres.count_by_genre(raw, genres.EXACT), "genre", "n")
    assert got == {"Action": 1, "Action RPG": 1, "Indie": 2, "RPG": 1, "Utilities": 1}


def test_substring_review_ratio(raw):
    got = as_dict(genres.genre_review_ratio(raw, genres.SUBSTRING), "genre", "ratio")
    assert got["Utilities"] is None
    assert got[""] == pytest.approx(205 / 50)
    assert got["Action"] == pytest.approx(4.5)
    assert got["Action RPG"] == pytest.approx(3.0)
    assert got["Indie"] == pytest.approx(5.5)
    assert got["RPG"] == pytest.approx(2.75)


def test_adult_labels_are_text_exclusions(raw):
    ids = {r.id for r in filters.filter_adult(nested.flatten_catalog(raw)).collect()}
    assert ids == {"2", "3", "5"}


def test_age_gates(raw):
    row = insights.age_gate_counts(raw).first()
    assert (row.age_16_plus, row.age_18_plus, row.invalid, row.unknown) == (1, 1, 1, 1)


def test_top_title_tie_goes_to_lower_app_id(raw):
    assert [r.name for r in market.top_titles(raw, k=1).collect()] == ["Alpha"]


def test_flatten_leaves_shape(raw):
    flat = nested.flatten_leaves(raw)
    assert flat.count() == 6 and len(flat.columns) == 18
    assert dict(flat.dtypes)["data_categories"] == "array<string>"


def test_flatten_leaves_rejects_colliding_names(spark):
    df = spark.sql("SELECT named_struct('b_c', 1) AS a, named_struct('c', 2) AS a_b")
    with pytest.raises(ValueError):
        nested.flatten_leaves(df)


def test_categories(raw):
    assert market.category_assignment_count(raw).first().n == 5
    assert {r.category for r in market.distinct_categories(raw).collect()} == {"Single-player", "Co-op"}
    assert nested.explode_categories(raw).count() == 5


def test_platform_counts_skip_null_flags(raw):
    row = market.platform_counts(raw).first()
    assert (row.windows, row.mac, row.linux) == (4, 2, 2)


def test_count_by_required_age_order(raw):
    labels = [r.required_age for r in market.count_by_required_age(raw).collect()]
    assert labels == ["7+", "7", "180", "18", "0", None]


def test_profile_leaves_sum_to_rows(raw):
    rows = profiling.profile_leaves(raw).collect()
    assert len(rows) == 18
    assert all(r.non_null + r.nulls == 6 for r in rows)


def test_genre_plans_have_no_python_and_no_nested_loop(raw):
    plan = genres.genre_report(raw, genres.SUBSTRING)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_top_k_plans_use_take_ordered(raw):
    plan = market.top_publishers(raw, k=3)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_results_survive_ansi_off(spark, raw):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        ids = {r.id for r in filters.filter_discounted(nested.flatten_catalog(raw)).collect()}
        assert ids == {"2", "5"}
        assert as_dict(genres.count_by_genre(raw, genres.EXACT), "genre", "n")["Indie"] == 2
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_split_explode_keeps_spaces(spark):
    df = spark.createDataFrame([("a", "A, , B"), ("b", ""), ("c", None)], "id string, genre string")
    rows = genres.split_explode(df, "genre").orderBy("id", "position").collect()
    assert [(r.id, r.position, r.token) for r in rows] == [("a", 0, "A"), ("a", 1, " "), ("a", 2, " B"), ("b", 0, "")]


def test_unicode_white_space_is_stripped(spark):
    # Made-up genre text with a no-break space, a tab and an ideographic space around the pieces.
    df = spark.createDataFrame([("1", "\u00a0Indie\t, Action\u3000")], "id string, genre string")
    got = genres.token_vocabulary(df, F.col("genre")).collect()
    assert sorted(r.token for r in got) == ["Action", "Indie"]
