"""Versions of catalog titles: the base catalog plus re-scraped feed records.

The latest version of each id is picked with one aggregation: the maximum of
a struct whose leading fields are the precedence keys. The aggregate combines
map-side, so an id re-scraped millions of times never gathers in one task,
and the result does not depend on the order in which feed rows arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.sequences import previous_in_order
from shelfwise.schema import FLAT_COLUMNS

VERSION_COLUMNS = FLAT_COLUMNS + ["fetched_at", "feed_offset"]


def base_versions(flat: DataFrame) -> DataFrame:
    """The flat catalog as undated versions, exact repeats collapsed to one."""
    return (
        flat.select(*FLAT_COLUMNS)
        .distinct()
        .withColumn("fetched_at", F.lit(None).cast("timestamp"))
        .withColumn("feed_offset", F.lit(None).cast("bigint"))
    )


def feed_versions(records: DataFrame) -> DataFrame:
    """Parsed feed records (see ``sources.feed.feed_records``) as dated versions."""
    return records.where(F.col("ok")).select(*VERSION_COLUMNS)


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per id: the version with the latest fetch time.

    Precedence: later ``fetched_at`` (NULL loses to any time), then larger
    ``feed_offset`` (base rows have none and lose ties to feed rows), then
    larger ``positive``, then larger ``negative``; the remaining columns
    only make the choice deterministic. Applying the same versions twice
    gives the same result.
    """
    rest = [c for c in VERSION_COLUMNS if c not in ("id", "fetched_at", "feed_offset", "positive", "negative")]
    key = F.struct(
        F.col("fetched_at").alias("k_fetched"),
        F.col("feed_offset").alias("k_offset"),
        F.col("positive").alias("k_positive"),
        F.col("negative").alias("k_negative"),
        *[F.col(c).alias(c) for c in rest],
        F.col("fetched_at"),
        F.col("feed_offset"),
        F.col("positive"),
        F.col("negative"),
    )
    best = versions.groupBy("id").agg(F.max(key).alias("v"))
    return best.select("id", *[F.col("v").getField(c).alias(c) for c in VERSION_COLUMNS if c != "id"]).select(
        *VERSION_COLUMNS
    )


def price_change_log(raw: DataFrame, records: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every change of price text between consecutive versions of an id.

    The base version of an id is its raw catalog record, used only when all
    of the id's catalog rows are identical. Dated feed versions follow in fetch
    order (ties by feed offset), wherever they arrived in the feed. NULL
    differs from any text; two NULLs do not differ. Consecutive versions are
    paired by ``previous_in_order``, so an id fetched very often is spread
    over many tasks.
    """
    distinct_rows = raw.select("id", "data").distinct()
    single = distinct_rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("variants"), F.first(F.col("data").getField("price")).alias("price")
    )
    base = single.where(F.col("variants") == 1).select(
        "id",
        F.lit(0).alias("stage"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("feed_offset"),
        "price",
    )
    dated = records.where(F.col("ok") & F.col("fetched_at").isNotNull()).select(
        "id", F.lit(1).alias("stage"), "fetched_at", "feed_offset", "price"
    )
    versions = base.unionByName(dated)
    paired = previous_in_order(versions, "id", ["stage", "fetched_at", "feed_offset"], ["price"], partitions)
    changed = paired.where(F.col("has_prev") & ~F.col("prev_price").eqNullSafe(F.col("price")))
    return changed.select(
        "id",
        F.col("fetched_at").alias("changed_at"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
    )


def review_growth(records: DataFrame) -> DataFrame:
    """Reviews gained per title and day between its first and last fetched version.

    Takes parsed feed records. Versions without a fetch time or a review count are left
    out, and of versions fetched at the same time the one delivered last counts. Titles
    with a single version have no growth and give no row.
    """
    usable = records.where(F.col("ok") & F.col("fetched_at").isNotNull()).select(
        "id", "fetched_at", "feed_offset", "name", (F.col("positive") + F.col("negative")).alias("reviews")
    )
    versions = (
        usable.where(F.col("reviews").isNotNull())
        .groupBy("id", "fetched_at")
        .agg(F.max_by(F.struct("name", "reviews"), "feed_offset").alias("version"))
    )
    ends = versions.groupBy("id").agg(
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.min(F.struct("fetched_at", "version")).alias("first"),
        F.max(F.struct("fetched_at", "version")).alias("last"),
    )
    days = (F.unix_micros("last.fetched_at") - F.unix_micros("first.fetched_at")) / 86_400_000_000
    gained = F.col("last.version.reviews") - F.col("first.version.reviews")
    return ends.where(F.col("versions") > 1).select(
        "id",
        F.col("last.version.name").alias("name"),
        "versions",
        F.col("first.fetched_at").alias("first_fetched"),
        F.col("last.fetched_at").alias("last_fetched"),
        gained.alias("reviews_gained"),
        (gained / days).alias("gained_per_day"),
    )
