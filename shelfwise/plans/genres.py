"""Genre, release, price, language and publisher jobs over the raw catalog.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import genres, insights
from shelfwise.plans.duckdb_sql import age, num, pieces, release, strip, tokens
from shelfwise.sources.tables import read_catalog


def count_named_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles whose genre text contains each of six named genres."""
    return genres.count_named_genres(read_catalog(spark, data_dir))


def count_by_genre_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per genre token, a title counting for every token its genre text contains."""
    return genres.count_by_genre(read_catalog(spark, data_dir), genres.SUBSTRING)


def count_by_genre_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per genre token, a title counting once for each of its own tokens."""
    return genres.count_by_genre(read_catalog(spark, data_dir), genres.EXACT)


def genre_review_ratio_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token (substring matching): review totals and their ratio."""
    return genres.genre_review_ratio(read_catalog(spark, data_dir), genres.SUBSTRING)


def genre_review_ratio_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token (exact matching): review totals and their ratio."""
    return genres.genre_review_ratio(read_catalog(spark, data_dir), genres.EXACT)


def genre_platform_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token (substring matching): titles on Windows, Linux and Mac."""
    return genres.genre_platform_counts(read_catalog(spark, data_dir), genres.SUBSTRING)


def genre_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles, review totals and ratio, and platform counts per genre token."""
    return genres.genre_report(read_catalog(spark, data_dir), genres.SUBSTRING)


def releases_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per release year; unparsed dates form the NULL year."""
    return insights.releases_per_year(read_catalog(spark, data_dir))


def releases_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases before, during and after 2020-2021, with releases per year."""
    return insights.releases_by_period(read_catalog(spark, data_dir), start=2020, end=2021)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per 500-unit price band, free titles apart, with each band's share."""
    return insights.price_histogram(read_catalog(spark, data_dir), width=500)


def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per single supported language."""
    return insights.count_by_language(read_catalog(spark, data_dir))


def age_gate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles restricted to 16+ and 18+ by the leading number of their age label."""
    return insights.age_gate_counts(read_catalog(spark, data_dir))


def publisher_favorite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's most frequent genre token and its share of the publisher's titles."""
    return insights.publisher_favorite_genre(read_catalog(spark, data_dir), min_titles=1)


def genre_revenue_proxy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre tokens ranked by price times review count, a stand-in for revenue."""
    return insights.genre_revenue_proxy(read_catalog(spark, data_dir))


def genre_platform_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more or less often each genre token is on each platform than titles overall."""
    return insights.genre_platform_lift(read_catalog(spark, data_dir))


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases per genre token and year."""
    return insights.genre_year_trend(read_catalog(spark, data_dir))


def discount_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: titles, discounted titles and the discounted percentage."""
    return insights.discount_share_by_genre(read_catalog(spark, data_dir))


def genre_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact minimum, median and maximum price per genre token."""
    return insights.genre_price_stats(read_catalog(spark, data_dir))


def publisher_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher: titles, review totals, release span and genre breadth."""
    return insights.publisher_portfolio_summary(read_catalog(spark, data_dir))


def publisher_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers written several ways that differ only in case or edge white space."""
    return insights.publisher_name_variants(read_catalog(spark, data_dir))


def platform_share_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per release year: titles and the share available on Windows, Mac and Linux."""
    return insights.platform_share_by_release_year(read_catalog(spark, data_dir))


def genre_language_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: titles supporting each of the ten most listed languages, and their share."""
    return insights.genre_language_coverage(read_catalog(spark, data_dir), top_languages=10)


# Reference SQL (DuckDB, over views named after the tables).

_SUBSTRING_ROWS = f"""
WITH r AS (SELECT data.genre AS g, data.positive AS pos, data.negative AS neg,
                  coalesce(data.platforms.windows, false) AS w, coalesce(data.platforms.mac, false) AS m,
                  coalesce(data.platforms.linux, false) AS l
           FROM game_catalog WHERE data.genre IS NOT NULL),
     v AS (SELECT DISTINCT unnest({pieces('g')}) AS genre FROM r),
     m AS (SELECT v.genre, r.* FROM v JOIN r ON contains(r.g, v.genre))"""

_EXACT_ROWS = f"""
WITH m AS (SELECT unnest({tokens('data.genre')}) AS genre, data.positive AS pos, data.negative AS neg
           FROM game_catalog WHERE data.genre IS NOT NULL)"""

COUNT_NAMED_GENRES_SQL = """
SELECT count(*) FILTER (WHERE contains(data.genre, 'Action')) AS action,
       count(*) FILTER (WHERE contains(data.genre, 'Simulation')) AS simulation,
       count(*) FILTER (WHERE contains(data.genre, 'Adventure')) AS adventure,
       count(*) FILTER (WHERE contains(data.genre, 'Strategy')) AS strategy,
       count(*) FILTER (WHERE contains(data.genre, 'Indie')) AS indie,
       count(*) FILTER (WHERE contains(data.genre, 'Casual')) AS casual
FROM game_catalog"""

COUNT_BY_GENRE_SUBSTRING_SQL = _SUBSTRING_ROWS + "\nSELECT genre, count(*) AS n FROM m GROUP BY genre"

COUNT_BY_GENRE_EXACT_SQL = _EXACT_ROWS + "\nSELECT genre, count(*) AS n FROM m GROUP BY genre"

_RATIO = """
SELECT genre, CAST(sum(pos) AS BIGINT) AS positive, CAST(sum(neg) AS BIGINT) AS negative,
       CAST(sum(pos) AS DOUBLE) / nullif(CAST(sum(neg) AS DOUBLE), 0) AS ratio
FROM m GROUP BY genre"""

GENRE_REVIEW_RATIO_SUBSTRING_SQL = _SUBSTRING_ROWS + _RATIO

GENRE_REVIEW_RATIO_EXACT_SQL = _EXACT_ROWS + _RATIO

GENRE_PLATFORM_COUNTS_SQL = _SUBSTRING_ROWS + """
SELECT genre, count(*) FILTER (WHERE w) AS windows, count(*) FILTER (WHERE l) AS linux,
       count(*) FILTER (WHERE m.m) AS mac
FROM m GROUP BY genre"""

GENRE_REPORT_SQL = _SUBSTRING_ROWS + """
SELECT genre, count(*) AS titles, CAST(sum(pos) AS BIGINT) AS positive, CAST(sum(neg) AS BIGINT) AS negative,
       CAST(sum(pos) AS DOUBLE) / nullif(CAST(sum(neg) AS DOUBLE), 0) AS ratio,
       count(*) FILTER (WHERE w) AS windows, count(*) FILTER (WHERE m.m) AS mac, count(*) FILTER (WHERE l) AS linux
FROM m GROUP BY genre"""

RELEASES_PER_YEAR_SQL = (
    f"SELECT CAST(year({release('data.release_date')}) AS INTEGER) AS release_year, count(*) AS n "
    "FROM game_catalog GROUP BY 1"
)

RELEASES_BY_PERIOD_SQL = f"""
SELECT period, count(*) AS n, count(DISTINCT y) AS years, CAST(count(*) AS DOUBLE) / count(DISTINCT y) AS per_year
FROM (SELECT y, CASE WHEN y < 2020 THEN 'before' WHEN y <= 2021 THEN 'during' ELSE 'after' END AS period
      FROM (SELECT year({release('data.release_date')}) AS y FROM game_catalog) WHERE y IS NOT NULL)
GROUP BY period"""

PRICE_HISTOGRAM_SQL = f"""
SELECT is_free, band_start, count(*) AS n, CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM (SELECT p = 0 AS is_free, CASE WHEN p = 0 THEN 0.0 ELSE floor(p / 500) * 500 END AS band_start
      FROM (SELECT {num('data.price')} AS p FROM game_catalog) WHERE p IS NOT NULL)
GROUP BY is_free, band_start"""

COUNT_BY_LANGUAGE_SQL = f"""
SELECT language, count(*) AS n
FROM (SELECT unnest({tokens('data.languages')}) AS language FROM game_catalog WHERE data.languages IS NOT NULL)
GROUP BY language"""

AGE_GATE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE a BETWEEN 16 AND 99) AS age_16_plus,
       count(*) FILTER (WHERE a BETWEEN 18 AND 99) AS age_18_plus,
       count(*) FILTER (WHERE a > 99) AS invalid,
       count(*) FILTER (WHERE a IS NULL) AS unknown
FROM (SELECT {age('data.required_age')} AS a FROM game_catalog)"""

_NAMED_PUBLISHER = f"data.publisher IS NOT NULL AND {strip('data.publisher')} <> ''"

PUBLISHER_FAVORITE_GENRE_SQL = f"""
WITH p AS (SELECT data.publisher AS publisher, data.genre AS genre FROM game_catalog WHERE {_NAMED_PUBLISHER}),
     totals AS (SELECT publisher, count(*) AS rows FROM p GROUP BY publisher),
     per AS (SELECT publisher, genre, count(*) AS n
             FROM (SELECT publisher, unnest({tokens('genre')}) AS genre FROM p WHERE genre IS NOT NULL)
             GROUP BY publisher, genre),
     best AS (SELECT *, row_number() OVER (PARTITION BY publisher ORDER BY n DESC, genre) AS r FROM per)
SELECT b.publisher, b.genre, b.n, CAST(b.n AS DOUBLE) / t.rows AS share
FROM best b JOIN totals t USING (publisher) WHERE r = 1 AND t.rows >= 1"""

GENRE_REVENUE_PROXY_SQL = f"""
SELECT genre, count(*) AS titles,
       CAST(sum(CAST({num('price')} AS DECIMAL(20, 4)) * CAST(pos + neg AS DECIMAL(20, 0))) AS DOUBLE) AS revenue_proxy
FROM (SELECT unnest({tokens('data.genre')}) AS genre, data.price AS price, data.positive AS pos,
             data.negative AS neg FROM game_catalog WHERE data.genre IS NOT NULL)
GROUP BY genre"""

GENRE_PLATFORM_LIFT_SQL = f"""
WITH t AS (SELECT unnest({tokens('data.genre')}) AS genre,
                  coalesce(data.platforms.windows, false) AS windows, coalesce(data.platforms.mac, false) AS mac,
                  coalesce(data.platforms.linux, false) AS linux
           FROM game_catalog WHERE data.genre IS NOT NULL),
     base AS (SELECT CAST(count(*) FILTER (WHERE data.platforms.windows) AS DOUBLE) / count(*) AS windows,
                     CAST(count(*) FILTER (WHERE data.platforms.mac) AS DOUBLE) / count(*) AS mac,
                     CAST(count(*) FILTER (WHERE data.platforms.linux) AS DOUBLE) / count(*) AS linux
              FROM game_catalog),
     per AS (SELECT genre, count(*) AS rows, count(*) FILTER (WHERE windows) AS w,
                    count(*) FILTER (WHERE mac) AS m, count(*) FILTER (WHERE linux) AS l FROM t GROUP BY genre)
SELECT genre, 'windows' AS platform, w AS n, CAST(w AS DOUBLE) / rows AS share,
       (CAST(w AS DOUBLE) / rows) / nullif((SELECT windows FROM base), 0) AS lift FROM per
UNION ALL
SELECT genre, 'mac', m, CAST(m AS DOUBLE) / rows,
       (CAST(m AS DOUBLE) / rows) / nullif((SELECT mac FROM base), 0) FROM per
UNION ALL
SELECT genre, 'linux', l, CAST(l AS DOUBLE) / rows,
       (CAST(l AS DOUBLE) / rows) / nullif((SELECT linux FROM base), 0) FROM per"""

GENRE_YEAR_TREND_SQL = f"""
SELECT genre, CAST(y AS INTEGER) AS release_year, count(*) AS n
FROM (SELECT unnest({tokens('data.genre')}) AS genre, year({release('data.release_date')}) AS y
      FROM game_catalog WHERE data.genre IS NOT NULL)
WHERE y IS NOT NULL GROUP BY genre, y"""

DISCOUNT_SHARE_BY_GENRE_SQL = f"""
SELECT genre, count(*) AS titles, count(*) FILTER (WHERE d > 0) AS discounted,
       100.0 * count(*) FILTER (WHERE d > 0) / count(*) AS pct
FROM (SELECT unnest({tokens('data.genre')}) AS genre, {num('data.discount')} AS d
      FROM game_catalog WHERE data.genre IS NOT NULL)
GROUP BY genre"""

GENRE_PRICE_STATS_SQL = f"""
SELECT genre, count(*) AS n, min(p) AS min_price, median(p) AS median_price, max(p) AS max_price
FROM (SELECT unnest({tokens('data.genre')}) AS genre, {num('data.price')} AS p
      FROM game_catalog WHERE data.genre IS NOT NULL)
WHERE p IS NOT NULL GROUP BY genre"""

PUBLISHER_PORTFOLIO_SUMMARY_SQL = f"""
WITH p AS (SELECT id, data FROM game_catalog WHERE {_NAMED_PUBLISHER}),
     main AS (SELECT data.publisher AS publisher, count(DISTINCT id) AS titles, count(*) AS rows,
                     CAST(sum(data.positive) AS BIGINT) AS positive, CAST(sum(data.negative) AS BIGINT) AS negative,
                     min({release('data.release_date')}) AS first_release,
                     max({release('data.release_date')}) AS last_release
              FROM p GROUP BY 1),
     g AS (SELECT publisher, count(DISTINCT genre) AS genres
           FROM (SELECT data.publisher AS publisher, unnest({tokens('data.genre')}) AS genre
                 FROM p WHERE data.genre IS NOT NULL) GROUP BY publisher)
SELECT main.*, coalesce(g.genres, 0) AS genres FROM main LEFT JOIN g USING (publisher)"""

PUBLISHER_NAME_VARIANTS_SQL = f"""
SELECT k AS publisher_key, count(DISTINCT raw) AS spellings, count(*) AS rows
FROM (SELECT lower({strip('data.publisher')}) AS k, data.publisher AS raw
      FROM game_catalog WHERE data.publisher IS NOT NULL)
WHERE k <> '' GROUP BY k HAVING count(DISTINCT raw) >= 2"""


PLATFORM_SHARE_BY_RELEASE_YEAR_SQL = f"""
SELECT CAST(y AS INTEGER) AS release_year, count(*) AS titles,
       CAST(count(*) FILTER (WHERE w) AS DOUBLE) / count(*) AS windows_share,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS mac_share,
       CAST(count(*) FILTER (WHERE l) AS DOUBLE) / count(*) AS linux_share
FROM (SELECT year({release('data.release_date')}) AS y, data.platforms.windows AS w,
             data.platforms.mac AS m, data.platforms.linux AS l FROM game_catalog)
WHERE y IS NOT NULL GROUP BY y"""

GENRE_LANGUAGE_COVERAGE_SQL = f"""
WITH g AS (SELECT row_number() OVER () AS rid, {tokens('data.genre')} AS gt, {tokens('data.languages')} AS lt
           FROM game_catalog WHERE data.genre IS NOT NULL),
     top AS (SELECT language FROM (SELECT unnest({tokens('data.languages')}) AS language FROM game_catalog)
             GROUP BY language ORDER BY count(*) DESC, language LIMIT 10),
     gl AS (SELECT rid, unnest(gt) AS genre FROM g),
     ll AS (SELECT rid, unnest(lt) AS language FROM g WHERE lt IS NOT NULL),
     totals AS (SELECT genre, count(*) AS genre_titles FROM gl GROUP BY genre),
     counts AS (SELECT genre, language, count(*) AS n FROM gl JOIN ll USING (rid) GROUP BY genre, language)
SELECT t.genre, top.language, coalesce(c.n, 0) AS n, CAST(coalesce(c.n, 0) AS DOUBLE) / t.genre_titles AS share
FROM totals t CROSS JOIN top LEFT JOIN counts c ON c.genre = t.genre AND c.language = top.language"""
