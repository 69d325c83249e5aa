"""Mix sources to target shares of all words.

Every document has a place between 0 and 1, a hash of its id and text. A source
that needs a share of its words takes the documents whose place lies below a
threshold. The threshold comes from histograms: words are summed by source and
hash bucket, the running sum finds the bucket where the budget ends, and only
that bucket is split further, until it holds one place. Nothing is sorted, a
source of any size adds up in partial sums, and the same documents always give
the same mix.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.storage import ensure_checkpoint_dir

PLACE_BITS = 60
LEVEL_BITS = 10
MAX_COPIES = 3
WHITE_SPACE = " \t\n\x0b\x0c\r"


def word_count(text: str = "text") -> Column:
    """Number of words, split at ASCII white space; 0 for NULL."""
    spaced = F.translate(F.col(text), WHITE_SPACE, " " * len(WHITE_SPACE))
    words = F.size(F.array_remove(F.split(spaced, " "), ""))
    return F.when(F.col(text).isNull(), 0).otherwise(words).cast("bigint")


def place(id_column: str = "doc_id", text: str = "text") -> Column:
    """A document's fixed place in the order in which its source is taken."""
    return F.shiftrightunsigned(F.xxhash64(id_column, text), 64 - PLACE_BITS)


def rotating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, repeating, over sources in code point order, NULL last."""
    named = sorted((source for source in sources if source is not None), key=lambda source: source.encode())
    ordered = named + [None] * (None in sources)
    return {source: 1.0 + number % 3 for number, source in enumerate(ordered)}


def target_words(
    sizes: Mapping[str | None, int], weights: Mapping[str | None, float], max_copies: int = MAX_COPIES
) -> dict[str | None, float]:
    """Share the words of all sources out by weight.

    No source gets more than ``max_copies`` times its words; what it leaves is
    shared by weight among the others, until none is above its limit.
    """
    targets = {source: 0.0 for source in sizes}
    open_sources = {source for source in sizes if weights.get(source, 0) > 0}
    left = float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[source] for source in open_sources)
        full = {source for source in open_sources if left * weights[source] / total >= max_copies * sizes[source]}
        if not full:
            return targets | {source: left * weights[source] / total for source in open_sources}
        for source in full:
            targets[source] = float(max_copies * sizes[source])
        left -= sum(targets[source] for source in full)
        open_sources -= full
    return targets


def _thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the place below which documents add up to about its budget of words."""
    spark = sized.sparkSession
    found: dict[str | None, int] = {}
    open_ranges = {source: (0, budget) for source, budget in budgets.items()}
    for level in range(1, PLACE_BITS // LEVEL_BITS + 1):
        width = PLACE_BITS - level * LEVEL_BITS
        starts = _source_table(spark, open_ranges, "start bigint, budget double")
        same_source = sized["source"].eqNullSafe(starts["source"])
        inside = (F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + (1 << (width + LEVEL_BITS)))
        buckets = (
            sized.join(F.broadcast(starts), same_source & inside)
            .groupBy(starts["source"], "start", "budget", F.shiftright(F.col("place"), width).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last"))
        )
        order = Window.partitionBy("source").orderBy("bucket")
        before = F.sum("words").over(order) - F.col("words")
        boundary = buckets.withColumn("before", before).where("before <= budget and before + words > budget")
        ends = {row["source"]: row for row in boundary.collect()}
        for source in list(open_ranges):
            row = ends.get(source)
            if row is None:
                found[source] = open_ranges.pop(source)[0] + (1 << (width + LEVEL_BITS))
            elif row["first"] == row["last"]:
                left = row["budget"] - row["before"]
                found[source] = row["first"] + (1 if 2 * left >= row["words"] else 0)
                del open_ranges[source]
            else:
                open_ranges[source] = (row["bucket"] << width, row["budget"] - row["before"])
        if not open_ranges:
            break
    return found


def _source_table(spark: SparkSession, values: dict[str | None, tuple], columns: str) -> DataFrame:
    return spark.createDataFrame([(source, *value) for source, value in values.items()], f"source string, {columns}")


def _sized(docs: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    text_hash = F.xxhash64("text").alias("text_hash")
    return docs.select("doc_id", "source", text_hash, word_count().alias("size"), place().alias("place")).checkpoint()


def _plan(sized: DataFrame, weights: Mapping[str | None, float] | None, max_copies: int) -> DataFrame:
    """One row per source: its words and target, how often all of it is taken, and up to which place once more."""
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_words(sizes, rotating_weights(list(sizes)) if weights is None else weights, max_copies)
    whole = {source: int(targets[source] // size) if size else 0 for source, size in sizes.items()}
    budgets = {source: targets[source] - whole[source] * size for source, size in sizes.items()}
    ends = _thresholds(sized, budgets)
    return _source_table(
        sized.sparkSession,
        {source: (sizes[source], targets[source], whole[source], ends[source]) for source in sizes},
        "source_size bigint, target double, whole bigint, threshold bigint",
    ).withColumnRenamed("source", "of_source")


def _with_plan(rows: DataFrame, plan: DataFrame, max_copies: int) -> DataFrame:
    """Rows with a ``source`` and ``place``, joined with the plan of their source and given their ``copies``."""
    extra = (F.col("place") < F.col("threshold")).cast("bigint")
    joined = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of_source")))
    return joined.withColumn("copies", F.least(F.col("whole") + extra, F.lit(max_copies)))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Decide how many copies of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``weights`` maps sources to weights (a source without one is left out) and
    defaults to ``rotating_weights``. The driver holds one entry per source.

    Returns one row per document: ``doc_id``, ``text_hash``, ``size`` (words),
    ``source_size``, ``target`` and ``copies``. Rows of a source that repeat an id and its text
    are taken together. NULL is a source of its own; texts without words have size 0.
    """
    sized = _sized(docs)
    planned = _with_plan(sized, _plan(sized, weights, max_copies), max_copies)
    return planned.select("doc_id", "text_hash", "size", "source_size", "target", "copies")


def take_mix(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """The mix itself: every row as often as ``mix_sources`` takes it, with all its columns."""
    plan = _plan(_sized(docs), weights, max_copies)
    # A row's copies follow from its own source and place, so no text is shuffled.
    rows = _with_plan(docs.select(F.struct("*").alias("doc"), "source", place().alias("place")), plan, max_copies)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return rows.where("copies > 0").select("doc", copies).select("doc.*")
