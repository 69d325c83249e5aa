"""Catalog-wide market figures: counts, shares, rankings and previews.

Several headline figures share one scan: they are conditional counts inside a
single ``agg``. Ranked results use ``orderBy(...).limit(k)``, which Spark plans
as a per-partition top-k (``TakeOrderedAndProject``) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ages import CHILD_AGE_LABELS, leading_age
from shelfwise.functions.numbers import decimal_text
from shelfwise.operators.profiling import distinct_with_null


def _data() -> Column:
    return F.col("data")


def _field(name: str) -> Column:
    return _data().getField(name)


def _platform(name: str) -> Column:
    return _data().getField("platforms").getField(name)


def _count_true(condition: Column) -> Column:
    return F.count_if(F.coalesce(condition, F.lit(False))).cast("bigint")


def category_assignment_count(raw: DataFrame) -> DataFrame:
    """Total category entries over all titles (repeats kept; NULL arrays count 0)."""
    return raw.agg(
        F.coalesce(F.sum(F.size(F.coalesce(_field("categories"), F.array()))), F.lit(0))
        .cast("bigint")
        .alias("n")
    )


def distinct_categories(raw: DataFrame) -> DataFrame:
    """Every distinct category value."""
    return raw.select(F.explode(_field("categories")).alias("category")).distinct()


def platform_counts(raw: DataFrame) -> DataFrame:
    """Titles per operating system; a title counts for each platform it supports."""
    return raw.agg(
        _count_true(_platform("windows")).alias("windows"),
        _count_true(_platform("mac")).alias("mac"),
        _count_true(_platform("linux")).alias("linux"),
    )


def is_adult_label(label: Column) -> Column:
    """Age label not NULL and not one of the child labels (exact text)."""
    return label.isNotNull() & ~label.isin(CHILD_AGE_LABELS)


def is_discounted(discount: Column) -> Column:
    """Discount text read as a number is above zero (NULL and words are not)."""
    return F.coalesce(decimal_text(discount) > 0, F.lit(False))


def catalog_summary(raw: DataFrame) -> DataFrame:
    """Distinct titles, titles per platform, adult titles and distinct age labels."""
    return raw.agg(
        F.count_distinct("id").cast("bigint").alias("titles"),
        _count_true(_platform("windows")).alias("windows"),
        _count_true(_platform("mac")).alias("mac"),
        _count_true(_platform("linux")).alias("linux"),
        _count_true(is_adult_label(_field("required_age"))).alias("adult"),
        distinct_with_null(_field("required_age")).alias("age_labels"),
    )


def market_overview(raw: DataFrame) -> DataFrame:
    """The headline figures plus discounted share and 16+/18+ counts, in one pass."""
    age = leading_age(_field("required_age"))
    return raw.agg(
        F.count_distinct("id").cast("bigint").alias("titles"),
        _count_true(_platform("windows")).alias("windows"),
        _count_true(_platform("mac")).alias("mac"),
        _count_true(_platform("linux")).alias("linux"),
        _count_true(is_adult_label(_field("required_age"))).alias("adult"),
        distinct_with_null(_field("required_age")).alias("age_labels"),
        _count_true(is_discounted(_field("discount"))).alias("discounted"),
        _count_true(age.between(16, 99)).alias("age_16_plus"),
        _count_true(age.between(18, 99)).alias("age_18_plus"),
    ).select(
        "titles",
        "windows",
        "mac",
        "linux",
        "adult",
        "age_labels",
        "discounted",
        F.try_divide(F.col("discounted") * 100.0, F.col("titles")).cast("double").alias("discount_pct"),
        "age_16_plus",
        "age_18_plus",
    )


def count_by_required_age(raw: DataFrame) -> DataFrame:
    """Titles per raw age label, label descending as text, NULL last."""
    return (
        raw.groupBy(_field("required_age").alias("required_age"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("required_age").desc_nulls_last())
    )


def count_by_language_set(raw: DataFrame) -> DataFrame:
    """Titles per whole language-list text, largest first, ties by text, NULL last."""
    return (
        raw.groupBy(_field("languages").alias("languages"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("languages").asc_nulls_last())
    )


def count_by_release_date(games: DataFrame) -> DataFrame:
    """Titles per parsed release day (NULL is a group); unordered."""
    return games.groupBy("release_date").agg(F.count(F.lit(1)).alias("n"))


def discount_share(raw: DataFrame) -> DataFrame:
    """Discounted rows, distinct titles and 100 x discounted / titles."""
    return raw.agg(
        _count_true(is_discounted(_field("discount"))).alias("discounted"),
        F.count_distinct("id").cast("bigint").alias("titles"),
    ).select(
        "discounted",
        "titles",
        F.try_divide(F.col("discounted") * 100.0, F.col("titles")).cast("double").alias("pct"),
    )


def cast_prices(games: DataFrame) -> DataFrame:
    """The flat catalog with price text read as a double in its own units."""
    return games.withColumn("price", decimal_text("price"))


def count_by_price(raw: DataFrame) -> DataFrame:
    """Titles per exact numeric price, rarest first, ties by price, NULL last."""
    return (
        raw.groupBy(decimal_text(_field("price")).alias("price"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").asc(), F.col("price").asc_nulls_last())
    )


def top_titles(raw: DataFrame, k: int = 15) -> DataFrame:
    """The k rows with the most positive reviews, ties by app_id (NULL last)."""
    return (
        raw.where(_field("positive").isNotNull())
        .select(
            _field("name").alias("name"),
            _field("appid").alias("app_id"),
            _field("positive").alias("positive"),
        )
        .orderBy(F.col("positive").desc(), F.col("app_id").asc_nulls_last())
        .limit(k)
    )


def _top_groups(raw: DataFrame, field: str, k: int) -> DataFrame:
    return (
        raw.groupBy(_field(field).alias(field))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(field).asc_nulls_last())
        .limit(k)
    )


def top_publishers(raw: DataFrame, k: int = 100) -> DataFrame:
    """The k publishers (exact text, NULL a group) with the most rows."""
    return _top_groups(raw, "publisher", k)


def top_genre_combinations(raw: DataFrame, k: int = 50) -> DataFrame:
    """The k most frequent whole genre strings."""
    return _top_groups(raw, "genre", k)


def first_rows(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """The first n rows in a stated order (any order if none is given)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def review_share_ranking(raw: DataFrame, min_reviews: int = 500, k: int = 100) -> DataFrame:
    """The k best-rated titles by share of positive reviews, among well-reviewed ones.

    Exact repeats of a record count once. Filtering on the review total comes
    first, so only well-reviewed records reach the de-duplicating shuffle.
    """
    pos, neg = _field("positive"), _field("negative")
    rated = raw.where(pos.isNotNull() & neg.isNotNull() & ((pos + neg) >= min_reviews))
    ranked = rated.dropDuplicates(["id", "data"]).select(
        "id",
        _field("appid").alias("app_id"),
        _field("name").alias("name"),
        pos.alias("positive"),
        neg.alias("negative"),
        (pos / (pos + neg)).cast("double").alias("share"),
    )
    order = [
        F.col("share").desc(),
        (F.col("positive") + F.col("negative")).desc(),
        F.col("app_id").asc_nulls_last(),
        F.col("id").asc(),
    ]
    top = ranked.orderBy(*order).limit(k)
    # k rows at most: numbering them in one window partition is bounded by k.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id",
        "app_id",
        "name",
        "positive",
        "negative",
        "share",
    )
