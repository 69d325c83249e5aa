"""Answers to the market questions: release trends, prices, languages, age
restrictions, publishers' genres and genre economics.

Per-token measures go through ``genres.token_rollup``, which aggregates by whole
genre text before expanding tokens. Results keyed by a bounded set (price
bands, periods, platforms) are combined with small equi-joins rather than
cross joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ages import leading_age
from shelfwise.functions.dates import parse_release_date
from shelfwise.functions.numbers import DECIMAL_SHAPE, decimal_text
from shelfwise.functions.tokens import exact_tokens, strip_space
from shelfwise.operators.genres import EXACT, token_rollup
from shelfwise.operators.sequences import running_total
from shelfwise.storage import ensure_checkpoint_dir


def _data() -> Column:
    return F.col("data")
PLATFORMS = ("windows", "mac", "linux")


def _field(name: str) -> Column:
    return _data().getField(name)


def _release_year(raw: DataFrame) -> Column:
    return F.year(parse_release_date(_field("release_date"))).cast("int")


def releases_per_year(raw: DataFrame) -> DataFrame:
    """Rows per release year; dates that do not parse form the NULL year."""
    return raw.groupBy(_release_year(raw).alias("release_year")).agg(F.count(F.lit(1)).alias("n"))


def releases_by_period(raw: DataFrame, start: int = 2020, end: int = 2021) -> DataFrame:
    """Releases before, during and after [start, end]; rows, distinct years, rows per year."""
    year = F.col("year")
    period = F.when(year < start, "before").when(year <= end, "during").otherwise("after")
    dated = raw.select(_release_year(raw).alias("year")).where(year.isNotNull())
    return (
        dated.groupBy(period.alias("period"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("year").cast("bigint").alias("years"))
        .select("period", "n", "years", (F.col("n") / F.col("years")).cast("double").alias("per_year"))
    )


def price_histogram(raw: DataFrame, width: float = 500) -> DataFrame:
    """Rows per fixed-width price band, free titles apart, with each band's share.

    Bands are few (price range / width), so the share's grand total is a
    window over the aggregated bands, not over the rows.
    """
    price = decimal_text(_field("price"))
    priced = raw.select(price.alias("price")).where(F.col("price").isNotNull())
    is_free = F.col("price") == 0
    band = F.when(is_free, F.lit(0.0)).otherwise(F.floor(F.col("price") / width) * width)
    bands = priced.groupBy(is_free.alias("is_free"), band.cast("double").alias("band_start")).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = F.sum("n").over(Window.partitionBy())
    return bands.select("is_free", "band_start", "n", (F.col("n") / total).cast("double").alias("share"))


def count_by_language(raw: DataFrame) -> DataFrame:
    """Rows per single language (exact, stripped, case and markup kept)."""
    out = token_rollup(raw, _field("languages"), {"n": F.count(F.lit(1))}, EXACT, token_name="language")
    return out.select("language", F.col("n").cast("bigint").alias("n"))


def age_gate_counts(raw: DataFrame) -> DataFrame:
    """16+ and 18+ titles from the leading number of the age label, invalid and unknown labels."""
    age = leading_age(_field("required_age"))

    def count(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")

    return raw.agg(
        count(age.between(16, 99)).alias("age_16_plus"),
        count(age.between(18, 99)).alias("age_18_plus"),
        count(age > 99).alias("invalid"),
        count(age.isNull()).alias("unknown"),
    )


def _named_publisher(raw: DataFrame) -> tuple[DataFrame, Column]:
    publisher = _field("publisher")
    named = raw.where(publisher.isNotNull() & (strip_space(publisher) != ""))
    return named, publisher


def publisher_favorite_genre(raw: DataFrame, min_titles: int = 1) -> DataFrame:
    """Each publisher's most frequent genre token and its share of the publisher's rows.

    Ties go to the first token by name. Rows are counted once per distinct
    (publisher, genre text), with map-side combining. That small aggregate
    is checkpointed, and both the publisher totals and the per-token counts
    come from it, so the catalog is read once and a publisher holding a
    large share of the catalog never gathers its rows in one task. The
    window then ranks at most one row per token of each publisher.
    """
    named, publisher = _named_publisher(raw)
    ensure_checkpoint_dir(raw.sparkSession)
    pairs = (
        named.groupBy(publisher.alias("publisher"), _field("genre").alias("g"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint(eager=True)
    )
    totals = pairs.groupBy("publisher").agg(F.sum("rows").alias("rows")).where(F.col("rows") >= min_titles)
    per_token = token_rollup(
        pairs, F.col("g"), {"n": F.sum("rows")}, EXACT, keys={"publisher": F.col("publisher")}
    )
    best = Window.partitionBy("publisher").orderBy(F.col("n").desc(), F.col("genre").asc())
    top = per_token.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") == 1)
    return top.join(totals, "publisher").select(
        "publisher",
        "genre",
        F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("rows")).cast("double").alias("share"),
    )


def _money(text: Column) -> Column:
    """Price text as an exact decimal (no binary rounding) in its own units, up to ten decimals."""
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("decimal(24,10)"))


def genre_revenue_proxy(raw: DataFrame) -> DataFrame:
    """Genre tokens ranked by sum of price x (positive + negative) reviews.

    The catalog has no sales, so reviews stand in for units sold. Sums are
    exact decimals until the final cast; a title counts fully in each token.
    """
    reviews = (_field("positive") + _field("negative")).cast("decimal(13,0)")
    out = token_rollup(
        raw,
        _field("genre"),
        {"titles": F.count(F.lit(1)), "revenue_proxy": F.sum(_money(_field("price")) * reviews)},
        EXACT,
    )
    return out.select(
        "genre",
        F.col("titles").cast("bigint").alias("titles"),
        F.col("revenue_proxy").cast("double").alias("revenue_proxy"),
    ).orderBy(F.col("revenue_proxy").desc_nulls_last(), "genre")


def _flag(name: str) -> Column:
    return F.coalesce(_field("platforms").getField(name), F.lit(False))


def genre_platform_lift(raw: DataFrame) -> DataFrame:
    """Per token and platform: token rows on it, their share, and lift over all titles.

    lift = (token share on the platform) / (share of all rows on it). Rows
    are first counted per distinct genre text (NULL included) and
    checkpointed. The per-token counts and the three base shares both come
    from that aggregate, so the catalog is read once. The base shares are a
    three-row table joined on the platform name.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    by_text = (
        raw.groupBy(_field("genre").alias("g"))
        .agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(_flag(p)).alias(p) for p in PLATFORMS])
        .checkpoint(eager=True)
    )
    per_token = token_rollup(
        by_text, F.col("g"), {"rows": F.sum("rows"), **{p: F.sum(p) for p in PLATFORMS}}, EXACT
    )
    long = per_token.unpivot(["genre", "rows"], list(PLATFORMS), "platform", "n")
    base = by_text.agg(F.sum("rows").alias("all_rows"), *[F.sum(p).alias(p) for p in PLATFORMS]).unpivot(
        ["all_rows"], list(PLATFORMS), "platform", "on_platform"
    )
    base = base.select("platform", (F.col("on_platform") / F.col("all_rows")).alias("base_share"))
    share = F.col("n") / F.col("rows")
    return long.join(F.broadcast(base), "platform").select(
        "genre",
        "platform",
        F.col("n").cast("bigint").alias("n"),
        share.cast("double").alias("share"),
        F.when(F.col("base_share") != 0, share / F.col("base_share")).cast("double").alias("lift"),
    )


def genre_year_trend(raw: DataFrame) -> DataFrame:
    """Rows per genre token and release year (undated rows dropped)."""
    year = _release_year(raw)
    dated = raw.where(year.isNotNull())
    out = token_rollup(dated, _field("genre"), {"n": F.count(F.lit(1))}, EXACT, keys={"release_year": year})
    return out.select("genre", F.col("release_year").cast("int"), F.col("n").cast("bigint").alias("n"))


def discount_share_by_genre(raw: DataFrame) -> DataFrame:
    """Per token: rows, discounted rows and the discounted percentage."""
    discounted = F.coalesce(decimal_text(_field("discount")) > 0, F.lit(False))
    out = token_rollup(
        raw,
        _field("genre"),
        {"titles": F.count(F.lit(1)), "discounted": F.count_if(discounted)},
        EXACT,
    )
    return out.select(
        "genre",
        F.col("titles").cast("bigint").alias("titles"),
        F.col("discounted").cast("bigint").alias("discounted"),
        (F.col("discounted") * 100.0 / F.col("titles")).cast("double").alias("pct"),
    )


def price_distribution(raw: DataFrame) -> DataFrame:
    """(genre token, price, rows): the exact price distribution of every token."""
    price = decimal_text(_field("price"))
    priced = raw.where(price.isNotNull())
    return token_rollup(priced, _field("genre"), {"n": F.count(F.lit(1))}, EXACT, keys={"price": price})


def genre_price_stats(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """Exact minimum, median and maximum price per genre token.

    Works on the (token, price, rows) distribution. A running count over each
    token's prices in order finds the one or two middle positions. The
    running count is computed with range partitioning (``running_total``),
    so a token carried by a large share of titles is spread over many tasks.
    """
    dist = price_distribution(raw)
    ranked = running_total(dist, "genre", ["price"], "n", partitions)
    before = F.col("running") - F.col("n")
    lo = F.floor((F.col("key_total") + 1) / 2)
    hi = F.floor(F.col("key_total") / 2) + 1

    def at(pos):
        return F.min(F.when((before < pos) & (F.col("running") >= pos), F.col("price")))

    return ranked.groupBy("genre").agg(
        F.max("key_total").cast("bigint").alias("n"),
        F.min("price").alias("min_price"),
        ((at(lo) + at(hi)) / 2).cast("double").alias("median_price"),
        F.max("price").alias("max_price"),
    )


def publisher_portfolio_summary(raw: DataFrame) -> DataFrame:
    """Per publisher: distinct titles, rows, review totals, release span and genre breadth."""
    named, publisher = _named_publisher(raw)
    released = parse_release_date(_field("release_date"))
    main = named.groupBy(publisher.alias("publisher")).agg(
        F.count_distinct("id").cast("bigint").alias("titles"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(_field("positive")).cast("bigint").alias("positive"),
        F.sum(_field("negative")).cast("bigint").alias("negative"),
        F.min(released).alias("first_release"),
        F.max(released).alias("last_release"),
    )
    pairs = named.select(
        publisher.alias("publisher"), F.explode(exact_tokens(_field("genre"))).alias("genre")
    ).distinct()
    breadth = pairs.groupBy("publisher").agg(F.count(F.lit(1)).alias("genres"))
    return main.join(breadth, "publisher", "left").select(
        "publisher",
        "titles",
        "rows",
        "positive",
        "negative",
        "first_release",
        "last_release",
        F.coalesce(F.col("genres"), F.lit(0)).cast("bigint").alias("genres"),
    )


def publisher_name_variants(raw: DataFrame) -> DataFrame:
    """Publishers written several ways that differ only in case or edge white space."""
    publisher = _field("publisher")
    key = F.lower(strip_space(publisher))
    keyed = raw.where(publisher.isNotNull()).select(key.alias("publisher_key"), publisher.alias("raw"))
    keyed = keyed.where(F.col("publisher_key") != "")
    return (
        keyed.groupBy("publisher_key")
        .agg(
            F.count_distinct("raw").cast("bigint").alias("spellings"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
        .where(F.col("spellings") >= 2)
    )


def platform_share_by_release_year(raw: DataFrame) -> DataFrame:
    """Per release year: titles released and the share available on each platform."""
    year = _release_year(raw)
    dated = raw.where(year.isNotNull())
    return dated.groupBy(year.alias("release_year")).agg(
        F.count(F.lit(1)).alias("titles"),
        *[(F.count_if(_flag(p)) / F.count(F.lit(1))).cast("double").alias(f"{p}_share") for p in PLATFORMS],
    )


def genre_language_coverage(raw: DataFrame, top_languages: int = 10) -> DataFrame:
    """Per genre token and each of the most listed languages: titles supporting it (0 if none) and their share.

    Rows are first counted per (genre text, language text) over the whole
    catalog and checkpointed. The token-by-language expansion then runs once
    per distinct pair of lists, not per title, and the catalog is read once.
    The top languages (rows listing them, ties by name) are at most
    ``top_languages`` values, held by the driver.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    pairs = (
        raw.groupBy(_field("genre").alias("g"), _field("languages").alias("l"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .checkpoint(eager=True)
    )
    top = (
        pairs.select(F.explode(exact_tokens("l")).alias("language"), "rows")
        .groupBy("language")
        .agg(F.sum("rows").alias("n"))
        .orderBy(F.col("n").desc(), F.col("language").asc())
        .limit(top_languages)
    )
    languages = F.array(*(F.lit(row.language) for row in top.collect())).cast("array<string>")
    genred = pairs.where(F.col("g").isNotNull())
    per_genre = genred.select(F.explode(exact_tokens("g")).alias("genre"), "rows").groupBy("genre").agg(
        F.sum("rows").alias("genre_titles")
    )
    per_pair = genred.select(F.explode(exact_tokens("g")).alias("genre"), "l", "rows").select(
        "genre", F.explode(exact_tokens("l")).alias("language"), "rows"
    )
    counted = per_pair.where(F.array_contains(languages, F.col("language")))
    counted = counted.groupBy("genre", "language").agg(F.sum("rows").alias("n"))
    every = per_genre.select("genre", "genre_titles", F.explode(languages).alias("language"))
    titles = F.coalesce("n", F.lit(0))
    return every.join(counted, ["genre", "language"], "left").select(
        "genre",
        "language",
        titles.cast("bigint").alias("n"),
        (titles / F.col("genre_titles")).cast("double").alias("share"),
    )
