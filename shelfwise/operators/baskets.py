"""Genre baskets: which genre tokens occur together on the same title.

A title's basket is its set of exact genre tokens. Baskets repeat heavily
(most titles share a handful of combinations), so both analyses first count
rows per distinct sorted basket. Pairs are generated once per distinct basket,
not once per row, and weighted by the basket's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.tokens import exact_tokens
from shelfwise.storage import ensure_checkpoint_dir


def basket_counts(raw: DataFrame) -> DataFrame:
    """(tokens sorted by code point, rows) for every non-empty genre basket."""
    tokens = F.array_sort(exact_tokens(F.col("data").getField("genre")))
    return (
        raw.select(tokens.alias("tokens"))
        .where(F.size("tokens") > 0)
        .groupBy("tokens")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def genre_pair_cooccurrence(raw: DataFrame) -> DataFrame:
    """Per unordered token pair seen together: rows, support and lift.

    support = n / T and lift = n * T / (rows with a * rows with b), where T is
    the number of rows with at least one token.
    """
    # One pass over the catalog: the distinct baskets (one row per token set)
    # are checkpointed, then pairs, single-token counts and the total read them.
    ensure_checkpoint_dir(raw.sparkSession)
    baskets = basket_counts(raw).checkpoint(eager=True)
    n_tok = F.size("tokens")
    # Tokens are distinct and sorted, so i < j gives each unordered pair once with a < b.
    pairs = F.flatten(
        F.transform(
            F.sequence(F.lit(0), n_tok - 2),
            lambda i: F.transform(
                F.sequence(i + 1, n_tok - 1),
                lambda j: F.struct(F.col("tokens")[i].alias("a"), F.col("tokens")[j].alias("b")),
            ),
        )
    )
    pair_rows = (
        baskets.where(n_tok >= 2)
        .select(F.explode(pairs).alias("p"), "rows")
        .groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
        .agg(F.sum("rows").alias("n"))
    )
    singles = baskets.select(F.explode("tokens").alias("genre"), "rows").groupBy("genre").agg(
        F.sum("rows").alias("with_token")
    )
    total = baskets.agg(F.sum("rows")).scalar()
    a = singles.select(F.col("genre").alias("genre_a"), F.col("with_token").alias("n_a"))
    b = singles.select(F.col("genre").alias("genre_b"), F.col("with_token").alias("n_b"))
    return (
        pair_rows.join(a, "genre_a")
        .join(b, "genre_b")
        .select(
            "genre_a",
            "genre_b",
            F.col("n").cast("bigint").alias("n"),
            (F.col("n") / total).cast("double").alias("support"),
            (F.col("n") / F.col("n_a").cast("double") * total / F.col("n_b")).cast("double").alias("lift"),
        )
    )


def genre_frequent_sets(raw: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every token set found on at least ``min_support`` of the rows that have tokens.

    Uses Spark ML's parallel FP-Growth, which counts frequent single tokens,
    then mines conditional pattern trees partitioned by token across the
    cluster. Its input is one basket per row, because FP-Growth counts
    transactions.
    """
    from pyspark.ml.fpm import FPGrowth

    rows = raw.select(exact_tokens(F.col("data").getField("genre")).alias("items")).where(F.size("items") > 0)
    total = rows.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(rows)
    sets = model.freqItemsets
    return sets.select(
        F.array_sort("items").alias("tokens"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("n"),
        (F.col("freq") / F.lit(total)).cast("double").alias("support"),
    )
