"""Titles and revenue by type, platform and release year, with all subtotals."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_release_date
from shelfwise.operators.tasks import task_count

PLATFORMS = ("windows", "mac", "linux")
#: Catalog rows of a task, about; each becomes up to 16 rows that are held in memory.
TASK_TITLES = 25_000


def market_cube(raw: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each combination of values in each of the eight subsets of the three dimensions.

    ``by_type``, ``by_platform`` and ``by_release_year`` tell which dimensions a row keeps; the others are
    NULL. A title counts once in every row that one of its catalog rows fits, so subtotals need not
    equal the sum of their parts. Lines are summed by title before they meet the catalog.
    """
    data = F.col("data")
    on = F.array(*(F.when(data[f"platforms"][name], F.lit(name)) for name in PLATFORMS))
    titles = raw.select(
        "id",
        data["type"].alias("type"),
        F.year(parse_release_date(data["release_date"])).alias("release_year"),
        F.array_compact(on).alias("platforms"),
    )
    # A row without a platform keeps one NULL, for the subsets that leave platforms out.
    platform = F.explode_outer("platforms").alias("platform")
    count = task_count(raw, TASK_TITLES)
    found = titles.repartition(count, "id").select("id", "type", "release_year", platform).distinct()
    value = F.col("Quantity") * F.col("UnitPrice")
    earned = lines.where(value.isNotNull()).groupBy(F.col("StockCode").alias("id")).agg(F.sum(value).alias("revenue"))
    # Dealt to as many tasks as the titles, so that these stay where they are.
    earned = earned.repartition(count, "id")
    subsets = [
        F.struct(*(F.lit(kept).alias(f"by_{name}") for name, kept in zip(("type", "platform", "release_year"), kept_all)))
        for kept_all in product((True, False), repeat=3)
    ]
    keys = [f"by_{name}" for name in ("type", "platform", "release_year")]
    kept = [F.when(F.col(f"by_{name}"), F.col(name)).alias(name) for name in ("type", "platform", "release_year")]
    return (
        found.join(earned, "id", "left")
        .select("*", F.inline(F.array(*subsets)))
        .where("not by_platform or platform is not null")
        .select("id", *keys, *kept, "revenue")
        .distinct()
        .groupBy(*keys, "type", "platform", "release_year")
        .agg(F.count("*").alias("titles"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
    )
