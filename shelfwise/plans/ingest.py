"""Catalog ingestion, validation and feed merging: jobs that publish tables.

``catalog_ingest`` writes flat tables once. ``catalog_feed_upsert`` keeps a table of
the latest version of each title and merges re-scraped versions into it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import history, nested, quality
from shelfwise.plans.duckdb_sql import FEED_DOCS, FLAT, json_bigint, json_text, num, release, strip
from shelfwise.published import PublishedTable
from shelfwise.schema import CATALOG_SCHEMA, FLAT_COLUMNS
from shelfwise.sources.feed import feed_records, parse_feed
from shelfwise.sources.json_files import broken_lines, scan_json_options
from shelfwise.sources.tables import read_catalog, read_feed, table_path
from shelfwise.storage import join, new_output_dir


def ingest_catalog(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write the flat catalog and its category and platform side tables; return the flat table.

    Writes ``flat/``, ``categories/`` (one row per id, app_id and category
    element) and ``platforms/`` (id and the three flags, NULL kept).
    """
    nested.flatten_catalog(raw).write.mode("overwrite").parquet(join(out_dir, "flat"))
    nested.explode_categories(raw).write.mode("overwrite").parquet(join(out_dir, "categories"))
    nested.platform_flags(raw).select("id", "linux", "mac", "windows").write.mode("overwrite").parquet(
        join(out_dir, "platforms")
    )
    return spark.read.parquet(join(out_dir, "flat"))


def catalog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the raw catalog with its declared schema and publish the flat tables."""
    return ingest_catalog(spark, read_catalog(spark, data_dir), out_dir or new_output_dir(spark, "catalog-ingest"))


def catalog_json_ingest(spark: SparkSession, json_path: str, out_dir: str | None = None) -> DataFrame:
    """Load a catalog delivered as JSON Lines; return it with one column per leaf field.

    Writes ``game_catalog.parquet``, the nested table, so that every catalog job can
    run on the output folder, and ``quarantine``, the text of broken lines.
    """
    out = out_dir or new_output_dir(spark, "catalog-json-ingest")
    records = scan_json_options(spark, json_path, schema=CATALOG_SCHEMA)
    records.write.parquet(table_path(out, "game_catalog"))
    broken_lines(spark, json_path).write.parquet(join(out, "quarantine"))
    return nested.flatten_leaves(read_catalog(spark, out))


def catalog_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every record against the field rules; publish quarantine and clean tables.

    One write publishes both as partitions of ``records/``:
    ``status=quarantine`` holds each distinct failing record with its copies
    and failed rules, and ``status=clean`` the records failing no rule (never
    repeated, since a repeat is itself a failure). Returns (id, rule, rows).
    """
    target = join(out_dir or new_output_dir(spark, "catalog-validation"), "records")
    tagged = quality.tag_catalog(read_catalog(spark, data_dir))
    status = F.when(F.size("failed_rules") > 0, "quarantine").otherwise("clean")
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(target)
    return quality.catalog_rule_failures(spark.read.parquet(target))


def scan_feed_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every feed payload with the declared record schema, one row per feed row."""
    return parse_feed(read_feed(spark, data_dir))


#: The merged catalog has one id bucket for so many titles, and never fewer than the minimum.
TITLES_PER_BUCKET = 20_000_000
MIN_BUCKETS = 16


def id_bucket(buckets: int):
    """Hash bucket of a title id; the merged catalog table is partitioned by it."""
    return F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")


def create_version_table(raw: DataFrame, table_path: str, buckets: int | None = None) -> None:
    """Publish the flat catalog as a version table: exact repeats collapsed, partitioned by id bucket.

    The number of buckets follows the catalog's size unless it is given, and is
    stored with the table.
    """
    buckets = buckets or max(MIN_BUCKETS, math.ceil(raw.count() / TITLES_PER_BUCKET))
    versions = history.base_versions(nested.flatten_catalog(raw)).withColumn("bucket", id_bucket(buckets))
    PublishedTable(table_path).publish(versions, "bucket", {"buckets": buckets})


def merge_feed(spark: SparkSession, table_path: str, records: DataFrame) -> DataFrame:
    """Merge parsed feed records into the version table at ``table_path``; return the merged table.

    Each id keeps its most recently fetched version (see
    ``history.latest_versions``). Only the id buckets that the feed touches are
    read and written anew, and readers switch to them at once (see
    ``PublishedTable``). Merging the same records again changes nothing.
    """
    table = PublishedTable(table_path)
    bucket = id_bucket(table.settings(spark)["buckets"])
    feed = history.feed_versions(records).withColumn("bucket", bucket).persist()
    try:
        # As many values as the table has buckets, at most.
        touched = [r.bucket for r in feed.select("bucket").distinct().collect()]
        if touched:
            base = table.read(spark, touched)
            merged = history.latest_versions(base.unionByName(feed).drop("bucket"))
            table.publish(merged.withColumn("bucket", bucket), "bucket")
    finally:
        feed.unpersist()
    return table.read(spark)


def catalog_feed_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the catalog as a version table unless it is there, then merge the parsed feed into it."""
    table = join(out_dir or new_output_dir(spark, "catalog-upsert"), "versions")
    if not PublishedTable(table).exists(spark):
        create_version_table(read_catalog(spark, data_dir), table)
    merged = merge_feed(spark, table, feed_records(read_feed(spark, data_dir)))
    return merged.select(*FLAT_COLUMNS, "fetched_at")


def feed_price_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price change across the base catalog and the fetched feed versions."""
    return history.price_change_log(read_catalog(spark, data_dir), feed_records(read_feed(spark, data_dir)))


def title_review_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews gained per title, in all and per day, between its first and last fetched version."""
    return history.review_growth(feed_records(read_feed(spark, data_dir)))


# Reference SQL (DuckDB, over views named after the tables).

CATALOG_INGEST_SQL = f"SELECT {FLAT} FROM game_catalog"

CATALOG_VALIDATION_SQL = f"""
WITH r AS (SELECT id, data, count(*) OVER (PARTITION BY id, data) AS copies FROM game_catalog),
     f AS (
  SELECT id, 'data_null' AS rule FROM r WHERE data IS NULL
  UNION ALL SELECT id, 'release_date_invalid' FROM r
   WHERE data IS NOT NULL AND data.release_date IS NOT NULL AND ({release('data.release_date')}) IS NULL
  UNION ALL SELECT id, 'price_invalid' FROM r
   WHERE data IS NOT NULL AND data.price IS NOT NULL AND NOT regexp_full_match(data.price, '[0-9]+')
  UNION ALL SELECT id, 'discount_invalid' FROM r
   WHERE data IS NOT NULL AND data.discount IS NOT NULL
     AND NOT coalesce(({num('data.discount')}) BETWEEN 0 AND 100, false)
  UNION ALL SELECT id, 'age_invalid' FROM r
   WHERE data IS NOT NULL AND data.required_age IS NOT NULL
     AND (NOT regexp_full_match(data.required_age, '[0-9]+[+]?')
          OR TRY_CAST(regexp_extract(data.required_age, '^[0-9]+') AS DOUBLE) > 99)
  UNION ALL SELECT id, 'publisher_blank' FROM r
   WHERE data IS NOT NULL AND (data.publisher IS NULL OR {strip('data.publisher')} = '')
  UNION ALL SELECT id, 'repeated_record' FROM r WHERE data IS NOT NULL AND copies > 1)
SELECT id, rule, count(*) AS rows FROM f GROUP BY id, rule"""

SCAN_FEED_WITH_SCHEMA_SQL = f"""
WITH f AS ({FEED_DOCS})
SELECT feed_offset, j IS NOT NULL AS parsed, {json_text('j', '$.id')} AS id,
       {json_text('j', '$.fetched_at')} AS fetched_at_text, {json_bigint('j', '$.data.appid')} AS app_id,
       {json_text('j', '$.data.publisher')} AS publisher, {json_text('j', '$.data.price')} AS price,
       {json_bigint('j', '$.data.positive')} AS positive
FROM f"""

_VERSION_FIELDS = [
    "app_id", "name", "genre", "price", "publisher", "type", "required_age",
    "positive", "negative", "languages", "discount", "release_date",
]


def _feed_sql() -> str:
    from shelfwise.plans.streams import CATALOG_FEED_INGEST_STREAM_SQL

    return CATALOG_FEED_INGEST_STREAM_SQL


CATALOG_FEED_UPSERT_SQL = f"""
WITH feed AS (SELECT * FROM ({_feed_sql()})),
     base AS (SELECT DISTINCT {FLAT} FROM game_catalog),
     v AS (SELECT id, {", ".join(_VERSION_FIELDS)}, CAST(NULL AS TIMESTAMPTZ) AS fetched_at,
                  CAST(NULL AS BIGINT) AS feed_offset FROM base
           UNION ALL
           SELECT id, {", ".join(_VERSION_FIELDS)}, fetched_at, feed_offset FROM feed),
     r AS (SELECT *, row_number() OVER (
              PARTITION BY id ORDER BY fetched_at DESC NULLS LAST, feed_offset DESC NULLS LAST,
              positive DESC NULLS LAST, negative DESC NULLS LAST,
              {", ".join(f"{c} DESC NULLS LAST" for c in _VERSION_FIELDS if c not in ("positive", "negative"))}) AS rn
           FROM v)
SELECT id, {", ".join(_VERSION_FIELDS)}, fetched_at FROM r WHERE rn = 1"""

FEED_PRICE_CHANGE_LOG_SQL = f"""
WITH feed AS (SELECT * FROM ({_feed_sql()})),
     variants AS (SELECT id, count(*) AS n, any_value(data.price) AS price
                  FROM (SELECT DISTINCT id, data FROM game_catalog) GROUP BY id),
     v AS (SELECT id, 0 AS stage, CAST(NULL AS TIMESTAMPTZ) AS fetched_at, CAST(NULL AS BIGINT) AS feed_offset, price
           FROM variants WHERE n = 1
           UNION ALL
           SELECT id, 1, fetched_at, feed_offset, price FROM feed WHERE fetched_at IS NOT NULL),
     o AS (SELECT *, lag(price) OVER w AS old_price, lag(stage) OVER w AS prev_stage
           FROM v WINDOW w AS (PARTITION BY id ORDER BY stage, fetched_at, feed_offset))
SELECT id, fetched_at AS changed_at, old_price, price AS new_price
FROM o WHERE prev_stage IS NOT NULL AND old_price IS DISTINCT FROM price"""

TITLE_REVIEW_GROWTH_SQL = f"""
WITH v AS (SELECT id, fetched_at, max_by(name, feed_offset) AS name, max_by(positive + negative, feed_offset) AS reviews
           FROM (SELECT * REPLACE (coalesce(name, chr(0)) AS name) FROM ({_feed_sql()}))
           WHERE fetched_at IS NOT NULL AND positive IS NOT NULL AND negative IS NOT NULL GROUP BY ALL)
SELECT id, nullif(max_by(name, fetched_at), chr(0)) AS name, count(*) AS versions, min(fetched_at) AS first_fetched,
       max(fetched_at) AS last_fetched, CAST(max_by(reviews, fetched_at) - min_by(reviews, fetched_at) AS BIGINT)
         AS reviews_gained,
       reviews_gained * 86400e6 / (epoch_us(last_fetched) - epoch_us(first_fetched)) AS gained_per_day
FROM v GROUP BY id HAVING count(*) > 1"""
