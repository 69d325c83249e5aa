"""Rank correlations between title attributes and popularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ages import leading_age
from shelfwise.functions.dates import parse_release_date
from shelfwise.functions.numbers import decimal_text
from shelfwise.functions.tokens import exact_tokens
from shelfwise.operators.sequences import running_total
from shelfwise.storage import ensure_checkpoint_dir


def title_attributes() -> dict[str, Column]:
    """Numeric attributes of a raw catalog record; NULL where the record does not tell."""
    data = F.col("data")
    platforms = data["platforms"]
    flags = [F.coalesce(platforms[name], F.lit(False)).cast("int") for name in ("linux", "mac", "windows")]
    age = leading_age(data["required_age"])
    return {
        "price": decimal_text(data["price"]),
        "discount": decimal_text(data["discount"]),
        "required_age": F.when(age <= 99, age),
        "release_year": F.year(parse_release_date(data["release_date"])),
        "genres": F.array_size(exact_tokens(data["genre"])),
        "languages": F.array_size(exact_tokens(data["languages"])),
        "categories": F.array_size(F.array_distinct(F.array_compact(data["categories"]))),
        "platforms": F.when(platforms.isNotNull(), sum(flags[1:], flags[0])),
    }


def popularity_measures() -> dict[str, Column]:
    """Measures of a title's popularity."""
    data = F.col("data")
    return {"reviews": data["positive"] + data["negative"], "ccu": data["ccu"]}


def _centred_ranks(cells: DataFrame, value: str) -> DataFrame:
    """Per pair and distinct ``value``: its rows ``n`` and their mean rank less the mean of all ranks."""
    counts = cells.groupBy("pair", value).agg(F.sum("n").alias("n"))
    ranked = running_total(counts, "pair", [value], "n")
    return ranked.select("pair", value, "n", (F.col("running") - (F.col("n") + F.col("key_total")) / 2).alias("rank"))


def rank_correlations(df: DataFrame, attributes: dict[str, Column], measures: dict[str, Column]) -> DataFrame:
    """Spearman correlation of every attribute with every measure, over the rows that have both.

    Equal values share their mean rank. Returns ``attribute``, ``measure``, ``n`` (rows) and
    ``rho``, NULL if either side has fewer than two values. Rows are first counted by pair
    of values; ranks then come from running totals over the distinct values, so no task
    has to sort a whole column.
    """
    ensure_checkpoint_dir(df.sparkSession)
    names = [(attribute, measure) for attribute in attributes for measure in measures]
    pairs = [
        F.struct(
            F.lit(number).alias("pair"),
            attributes[attribute].cast("double").alias("x"),
            measures[measure].cast("double").alias("y"),
        )
        for number, (attribute, measure) in enumerate(names)
    ]
    cells = (
        df.select(F.inline(F.array(*pairs)))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("pair", "x", "y")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    x_ranks, y_ranks = (_centred_ranks(cells, value).checkpoint() for value in ("x", "y"))
    y_spread = y_ranks.groupBy("pair").agg(F.sum(F.col("n") * F.col("rank") ** 2).alias("y_spread"))
    # Summed by x before the ranks of x are needed, so that no frequent x is a join key of many rows.
    y_sums = (
        cells.join(y_ranks.select("pair", "y", F.col("rank").alias("y_rank")), ["pair", "y"])
        .groupBy("pair", "x")
        .agg(F.sum(F.col("n") * F.col("y_rank")).alias("y_sum"))
    )
    sums = (
        x_ranks.join(y_sums, ["pair", "x"])
        .groupBy("pair")
        .agg(
            F.sum("n").alias("n"),
            F.sum(F.col("rank") * F.col("y_sum")).alias("shared"),
            F.sum(F.col("n") * F.col("rank") ** 2).alias("x_spread"),
        )
        .join(y_spread, "pair")
    )
    listed = df.sparkSession.createDataFrame(
        [(number, *name) for number, name in enumerate(names)], "pair int, attribute string, measure string"
    )
    spread = F.sqrt("x_spread") * F.sqrt("y_spread")
    return listed.join(F.broadcast(sums), "pair", "left").select(
        "attribute",
        "measure",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(spread > 0, F.col("shared") / spread).alias("rho"),
    )


def popularity_correlations(raw: DataFrame) -> DataFrame:
    """How strongly each title attribute goes with reviews and concurrent players; repeated records count once."""
    return rank_correlations(raw.distinct(), title_attributes(), popularity_measures())
