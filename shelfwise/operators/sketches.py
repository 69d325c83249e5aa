"""Bounded-error estimates computed in one pass with mergeable summaries.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): the
  relative standard deviation is chosen from the error the caller accepts.
* Quantiles use Spark's ``percentile_approx`` (a mergeable quantile summary
  whose rank error is 1 / accuracy).
* Heavy hitters use a Misra-Gries summary of k counters per partition. The
  summaries are merged by summing counters per item. Each estimate is a lower
  bound on the true count, and falls short of it by at most N / (k + 1).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.numbers import decimal_text
from shelfwise.functions.tokens import exact_tokens
from shelfwise.storage import ensure_checkpoint_dir


def hll_rsd(relative_error: float, confidence_sigmas: float = 2.0) -> float:
    """HLL++ relative standard deviation giving ``relative_error`` at about 95% confidence."""
    return max(relative_error / confidence_sigmas, 0.005)


def approx_distinct(column: Column, relative_error: float = 0.02) -> Column:
    """HyperLogLog++ distinct count sized for the given relative error."""
    return F.approx_count_distinct(column, rsd=hll_rsd(relative_error)).cast("bigint")


def approx_distinct_publishers(raw: DataFrame, relative_error: float = 0.02) -> DataFrame:
    """Estimated distinct non-NULL publisher texts ('' counts as a value)."""
    return raw.agg(approx_distinct(F.col("data").getField("publisher"), relative_error).alias("publishers"))


def approx_distinct_buyers_by_title(lines: DataFrame, relative_error: float = 0.05) -> DataFrame:
    """Per stock code: lines with a known buyer, and the estimated distinct buyers."""
    known = lines.where(F.col("CustomerID").isNotNull())
    return known.groupBy("StockCode").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        approx_distinct(F.col("CustomerID"), relative_error).alias("buyers"),
    )


def approx_price_quantiles_by_genre(
    raw: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Per genre token: priced rows and approximate price quantiles.

    Each quantile is a price present in the token's data, with rank error at
    most n / accuracy.
    """
    data = F.col("data")
    priced = raw.select(
        F.explode(exact_tokens(data.getField("genre"))).alias("genre"),
        decimal_text(data.getField("price")).alias("price"),
    ).where(F.col("price").isNotNull())
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = priced.groupBy("genre").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("price", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select("genre", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def misra_gries_counters(epsilon: float) -> int:
    """Counters needed so that every estimate is within epsilon * N of the truth."""
    return math.ceil(1.0 / epsilon)


def _summaries(column: str, k: int):
    """Per partition: at most k Misra-Gries counters, plus one row holding the row count.

    The returned function refers to nothing but pandas, so it is shipped to
    the Python workers whole and runs even where this package is not installed.
    """

    def summarize(batches):
        import pandas as pd

        def prune(counts):
            # Misra-Gries reduction: keep at most k counters, lowering all by the (k+1)-th largest.
            if len(counts) <= k:
                return counts
            cut = counts.nlargest(k + 1).iloc[-1]
            kept = counts - cut
            return kept[kept > 0]

        counts = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            vc = batch[column].value_counts(dropna=False)
            counts = prune(vc if counts is None else counts.add(vc, fill_value=0))
        items = counts if counts is not None else pd.Series(dtype="int64")
        yield pd.DataFrame(
            {
                "is_total": [False] * len(items) + [True],
                "item": list(items.index.astype(object)) + [None],
                "estimate": list(items.values.astype("int64")) + [0],
                "rows": [0] * len(items) + [rows],
            }
        )

    return summarize


def heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01, epsilon: float = 0.001
) -> DataFrame:
    """Items holding at least ``min_share`` of the rows, with lower-bound counts, in one pass.

    Every item with share >= min_share is reported. No item below
    min_share - epsilon is reported. Estimates lie in [true - epsilon*N, true].
    Each partition keeps at most k = ceil(1/epsilon) counters, so the shuffle
    carries at most k rows per partition whatever the data size.
    """
    k = misra_gries_counters(epsilon)
    schema = T.StructType(
        [
            T.StructField("is_total", T.BooleanType()),
            T.StructField("item", df.schema[column].dataType),
            T.StructField("estimate", T.LongType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    # The data is read once: the per-partition summaries (at most k + 1 rows
    # each) are checkpointed, and both the total and the merge read them.
    ensure_checkpoint_dir(df.sparkSession)
    partial = df.select(column).mapInPandas(_summaries(column, k), schema).checkpoint(eager=True)
    merged = partial.groupBy("is_total", "item").agg(
        F.sum("estimate").alias("estimate"), F.sum("rows").alias("rows")
    )
    total = partial.where(F.col("is_total")).agg(F.sum("rows")).scalar()
    threshold = (min_share - epsilon) * total
    return merged.where(~F.col("is_total") & (F.col("estimate") >= threshold)).select(
        F.col("item").alias(column), F.col("estimate").cast("bigint").alias("lines_estimate")
    )
