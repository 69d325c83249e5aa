"""Catalog jobs: each reads the raw catalog of a data folder and returns one result.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``game_catalog.parquet``, and returns a lazy DataFrame. Jobs project and
filter on the nested record directly, so Spark prunes the Parquet scan to the
fields a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_release_date
from shelfwise.operators import filters, market, nested, profiling
from shelfwise.plans.duckdb_sql import CHILD_LABELS, FLAT, age, num, pieces, release
from shelfwise.operators import genres as genre_ops
from shelfwise.sources.json_files import scan_json_inferred, write_json_lines
from shelfwise.sources.tables import read_catalog
from shelfwise.storage import new_output_dir


def flat_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog of a data folder, flattened."""
    return nested.flatten_catalog(read_catalog(spark, data_dir))


def flatten_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records flattened to 13 scalar columns with a parsed release date."""
    return flat_catalog(spark, data_dir)


def parse_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, the release-date text as given, and its parsed timestamp."""
    raw = read_catalog(spark, data_dir)
    text = F.col("data").getField("release_date")
    return raw.select("id", text.alias("release_text"), parse_release_date(text).alias("release_date"))


def cast_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and the price read as a number in its own units."""
    return market.cast_prices(flat_catalog(spark, data_dir)).select("id", "price")


def select_nested_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nested fields selected by dotted path."""
    return nested.select_nested(
        read_catalog(spark, data_dir),
        "data.release_date",
        "data.price",
        "data.ccu",
        "data.discount",
        "data.platforms.windows",
    )


def platform_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and the three platform flags lifted out of the record."""
    return nested.platform_flags(read_catalog(spark, data_dir)).select("id", "linux", "mac", "windows")


def flatten_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw catalog with one column per leaf field."""
    return nested.flatten_leaves(read_catalog(spark, data_dir))


def explode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per title and store-category entry."""
    return nested.explode_categories(read_catalog(spark, data_dir))


def split_genre_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per comma piece of each title's genre text, spaces and empty pieces kept."""
    return genre_ops.split_genre_tokens(read_catalog(spark, data_dir))


def genre_token_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct genre tokens after stripping white space, the empty token included."""
    return genre_ops.token_vocabulary(read_catalog(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids, genre texts, age labels and publishers, NULL counted as a value."""
    return profiling.distinct_count(
        read_catalog(spark, data_dir),
        {"ids": "id", "genres": "data.genre", "age_labels": "data.required_age", "publishers": "data.publisher"},
    )


def distinct_age_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw age label."""
    return profiling.distinct_values(read_catalog(spark, data_dir), "data.required_age")


def category_assignment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total number of store-category entries over all titles."""
    return market.category_assignment_count(read_catalog(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct store-category value."""
    return market.distinct_categories(read_catalog(spark, data_dir))


def platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles available on Windows, Mac and Linux."""
    return market.platform_counts(read_catalog(spark, data_dir))


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures: distinct titles, titles per platform, adult titles and distinct age labels."""
    return market.catalog_summary(read_catalog(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures plus the discounted share and the 16+ and 18+ counts, in one pass."""
    return market.market_overview(read_catalog(spark, data_dir))


def count_by_required_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per raw age label, label descending as text."""
    return market.count_by_required_age(read_catalog(spark, data_dir))


def count_by_language_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per whole language-list text, largest first."""
    return market.count_by_language_set(read_catalog(spark, data_dir))


def count_by_release_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per parsed release day."""
    return market.count_by_release_date(flat_catalog(spark, data_dir))


def discount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounted rows, distinct titles and the discounted percentage."""
    return market.discount_share(read_catalog(spark, data_dir))


def count_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per exact numeric price, rarest first."""
    return market.count_by_price(read_catalog(spark, data_dir))


def top_titles_by_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 titles with the most positive reviews."""
    return market.top_titles(read_catalog(spark, data_dir), k=15)


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 publishers with the most titles."""
    return market.top_publishers(read_catalog(spark, data_dir), k=100)


def top_genre_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent whole genre texts."""
    return market.top_genre_combinations(read_catalog(spark, data_dir), k=50)


def first_rows_by_app_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25 rows of the flat catalog by app_id (NULL last), then id."""
    games = flat_catalog(spark, data_dir)
    rows = market.first_rows(games, 25, [F.col("app_id").asc_nulls_last(), F.col("id").asc_nulls_last()])
    return rows.select("id", "app_id", "name", "price")


def titles_on_platform(spark: SparkSession, data_dir: str, platform: str = "linux") -> DataFrame:
    """Flat catalog rows whose title is available on the platform (Linux by default)."""
    raw = read_catalog(spark, data_dir)
    flagged = nested.platform_flags(raw)
    return nested.flatten_catalog(filters.filter_flag(flagged, platform))


def adult_titles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat catalog rows whose age label is not one of the child labels."""
    return filters.filter_adult(flat_catalog(spark, data_dir))


def discounted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat catalog rows whose discount is above zero."""
    return filters.filter_discounted(flat_catalog(spark, data_dir))


def titles_with_genre_substring(spark: SparkSession, data_dir: str, text: str = "RPG") -> DataFrame:
    """Flat catalog rows whose genre text contains 'RPG' (case-sensitive)."""
    return filters.filter_contains(flat_catalog(spark, data_dir), "genre", text)


def genre_titles_on_platform(
    spark: SparkSession, data_dir: str, genre: str = "Strategy", platform: str = "mac"
) -> DataFrame:
    """Raw records whose genre contains 'Strategy' and which run on Mac, as id and app id."""
    raw = filters.filter_genre_on_platform(read_catalog(spark, data_dir), genre, platform)
    return raw.select("id", F.col("data").getField("appid").alias("app_id"))


def profile_catalog_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and fill count of every leaf field of the raw catalog."""
    return profiling.profile_leaves(read_catalog(spark, data_dir))


def review_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best-rated titles by share of positive reviews, among titles with 500+ reviews."""
    return market.review_share_ranking(read_catalog(spark, data_dir), min_reviews=500, k=100)


def exported_leaf_types(spark: SparkSession, path: str) -> DataFrame:
    """Infer the schema of a JSON Lines export of the catalog and list its leaf types.

    Inference reads every record, and the listing comes from a profile of
    the table, so every record is scanned again.
    """
    return profiling.profile_leaves(scan_json_inferred(spark, path)).select("path", "data_type")


# Reference SQL (DuckDB, over views named after the tables).

FLATTEN_CATALOG_SQL = f"SELECT {FLAT} FROM game_catalog"

PARSE_RELEASE_DATES_SQL = (
    f"SELECT id, data.release_date AS release_text, {release('data.release_date')} AS release_date FROM game_catalog"
)

CAST_PRICES_SQL = f"SELECT id, {num('data.price')} AS price FROM game_catalog"

SELECT_NESTED_FIELDS_SQL = """
SELECT data.release_date AS release_date, data.price AS price, data.ccu AS ccu,
       data.discount AS discount, data.platforms.windows AS windows
FROM game_catalog"""

PLATFORM_FLAGS_SQL = """
SELECT id, data.platforms.linux AS linux, data.platforms.mac AS mac, data.platforms.windows AS windows
FROM game_catalog"""

EXPLODE_CATEGORIES_SQL = "SELECT id, data.appid AS app_id, unnest(data.categories) AS category FROM game_catalog"

SPLIT_GENRE_TOKENS_SQL = """
SELECT id, genre, CAST(i - 1 AS INTEGER) AS position, parts[i] AS token
FROM (SELECT id, data.genre AS genre, string_split(data.genre, ',') AS parts
      FROM game_catalog WHERE data.genre IS NOT NULL) AS g,
     generate_series(1, len(g.parts)) AS s(i)"""

GENRE_TOKEN_VOCABULARY_SQL = f"""
SELECT DISTINCT unnest({pieces('data.genre')}) AS token FROM game_catalog WHERE data.genre IS NOT NULL"""

TITLES_ON_PLATFORM_SQL = f"SELECT {FLAT} FROM game_catalog WHERE data.platforms.linux"

ADULT_TITLES_BY_LABEL_SQL = f"SELECT {FLAT} FROM game_catalog WHERE data.required_age NOT IN {CHILD_LABELS}"

DISCOUNTED_TITLES_SQL = f"SELECT {FLAT} FROM game_catalog WHERE {num('data.discount')} > 0"

TITLES_WITH_GENRE_SUBSTRING_SQL = f"SELECT {FLAT} FROM game_catalog WHERE contains(data.genre, 'RPG')"

GENRE_TITLES_ON_PLATFORM_SQL = """
SELECT id, data.appid AS app_id FROM game_catalog
WHERE contains(data.genre, 'Strategy') AND data.platforms.mac"""

DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT id FROM game_catalog)) AS ids,
       (SELECT count(*) FROM (SELECT DISTINCT data.genre FROM game_catalog)) AS genres,
       (SELECT count(*) FROM (SELECT DISTINCT data.required_age FROM game_catalog)) AS age_labels,
       (SELECT count(*) FROM (SELECT DISTINCT data.publisher FROM game_catalog)) AS publishers"""

DISTINCT_AGE_LABELS_SQL = "SELECT DISTINCT data.required_age AS required_age FROM game_catalog"

CATEGORY_ASSIGNMENT_COUNT_SQL = (
    "SELECT CAST(coalesce(sum(len(data.categories)), 0) AS BIGINT) AS n FROM game_catalog"
)

DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT unnest(data.categories) AS category FROM game_catalog"

PLATFORM_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE data.platforms.windows) AS windows,
       count(*) FILTER (WHERE data.platforms.mac) AS mac,
       count(*) FILTER (WHERE data.platforms.linux) AS linux
FROM game_catalog"""

CATALOG_SUMMARY_SQL = f"""
SELECT count(DISTINCT id) AS titles,
       count(*) FILTER (WHERE data.platforms.windows) AS windows,
       count(*) FILTER (WHERE data.platforms.mac) AS mac,
       count(*) FILTER (WHERE data.platforms.linux) AS linux,
       count(*) FILTER (WHERE data.required_age NOT IN {CHILD_LABELS}) AS adult,
       (SELECT count(*) FROM (SELECT DISTINCT data.required_age FROM game_catalog)) AS age_labels
FROM game_catalog"""

MARKET_OVERVIEW_SQL = f"""
SELECT titles, windows, mac, linux, adult, age_labels, discounted,
       CAST(100.0 * discounted AS DOUBLE) / nullif(titles, 0) AS discount_pct, age_16_plus, age_18_plus
FROM (
  SELECT count(DISTINCT id) AS titles,
         count(*) FILTER (WHERE data.platforms.windows) AS windows,
         count(*) FILTER (WHERE data.platforms.mac) AS mac,
         count(*) FILTER (WHERE data.platforms.linux) AS linux,
         count(*) FILTER (WHERE data.required_age NOT IN {CHILD_LABELS}) AS adult,
         (SELECT count(*) FROM (SELECT DISTINCT data.required_age FROM game_catalog)) AS age_labels,
         count(*) FILTER (WHERE {num('data.discount')} > 0) AS discounted,
         count(*) FILTER (WHERE {age('data.required_age')} BETWEEN 16 AND 99) AS age_16_plus,
         count(*) FILTER (WHERE {age('data.required_age')} BETWEEN 18 AND 99) AS age_18_plus
  FROM game_catalog)"""

COUNT_BY_REQUIRED_AGE_SQL = "SELECT data.required_age AS required_age, count(*) AS n FROM game_catalog GROUP BY 1"

COUNT_BY_LANGUAGE_SET_SQL = "SELECT data.languages AS languages, count(*) AS n FROM game_catalog GROUP BY 1"

COUNT_BY_RELEASE_DATE_SQL = (
    f"SELECT {release('data.release_date')} AS release_date, count(*) AS n FROM game_catalog GROUP BY 1"
)

DISCOUNT_SHARE_SQL = f"""
SELECT discounted, titles, CAST(100.0 * discounted AS DOUBLE) / nullif(titles, 0) AS pct
FROM (SELECT count(*) FILTER (WHERE {num('data.discount')} > 0) AS discounted,
             count(DISTINCT id) AS titles FROM game_catalog)"""

COUNT_BY_PRICE_SQL = f"SELECT {num('data.price')} AS price, count(*) AS n FROM game_catalog GROUP BY 1"

TOP_TITLES_BY_POSITIVE_SQL = """
SELECT data.name AS name, data.appid AS app_id, data.positive AS positive FROM game_catalog
WHERE data.positive IS NOT NULL
ORDER BY data.positive DESC, data.appid ASC NULLS LAST LIMIT 15"""

TOP_PUBLISHERS_SQL = """
SELECT data.publisher AS publisher, count(*) AS n FROM game_catalog GROUP BY 1
ORDER BY n DESC, publisher ASC NULLS LAST LIMIT 100"""

TOP_GENRE_COMBINATIONS_SQL = """
SELECT data.genre AS genre, count(*) AS n FROM game_catalog GROUP BY 1
ORDER BY n DESC, genre ASC NULLS LAST LIMIT 50"""

FIRST_ROWS_BY_APP_ID_SQL = """
SELECT id, data.appid AS app_id, data.name AS name, data.price AS price FROM game_catalog
ORDER BY app_id ASC NULLS LAST, id ASC NULLS LAST LIMIT 25"""

REVIEW_SHARE_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY share DESC, positive + negative DESC, app_id ASC NULLS LAST, id) AS INTEGER)
         AS rank, id, app_id, name, positive, negative, share
FROM (SELECT DISTINCT id, data FROM game_catalog) AS d,
     LATERAL (SELECT d.data.appid AS app_id, d.data.name AS name, d.data.positive AS positive,
                     d.data.negative AS negative,
                     CAST(d.data.positive AS DOUBLE) / (d.data.positive + d.data.negative) AS share)
WHERE positive IS NOT NULL AND negative IS NOT NULL AND positive + negative >= 500
ORDER BY rank LIMIT 100"""


_LEAVES = [
    ("id", "id", "string"),
    ("data.appid", "data.appid", "bigint"),
    ("data.categories", "data.categories", "array<string>"),
    ("data.ccu", "data.ccu", "bigint"),
    ("data.discount", "data.discount", "string"),
    ("data.genre", "data.genre", "string"),
    ("data.languages", "data.languages", "string"),
    ("data.name", "data.name", "string"),
    ("data.negative", "data.negative", "bigint"),
    ("data.platforms.linux", "data.platforms.linux", "boolean"),
    ("data.platforms.mac", "data.platforms.mac", "boolean"),
    ("data.platforms.windows", "data.platforms.windows", "boolean"),
    ("data.positive", "data.positive", "bigint"),
    ("data.price", "data.price", "string"),
    ("data.publisher", "data.publisher", "string"),
    ("data.release_date", "data.release_date", "string"),
    ("data.required_age", "data.required_age", "string"),
    ("data.type", "data.type", "string"),
]

PROFILE_CATALOG_LEAVES_SQL = "\nUNION ALL ".join(
    f"SELECT '{path}' AS path, '{dtype}' AS data_type, count({expr}) AS non_null, "
    f"count(*) - count({expr}) AS nulls FROM game_catalog"
    for path, expr, dtype in _LEAVES
)

FLATTEN_LEAVES_SQL = "SELECT " + ", ".join(
    f"{expr} AS {path.replace('.', '_')}" for path, expr, _ in _LEAVES
) + " FROM game_catalog"
