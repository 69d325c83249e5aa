"""Titles that lead buyers on to other titles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.patterns import first_purchases
from shelfwise.operators.running import numbered
from shelfwise.storage import ensure_checkpoint_dir

#: Part of a title's score that it gets from the titles it leads to; the rest is the same for all titles.
PASSED_ON = 0.85
#: Largest relative error of a score.
MAX_ERROR = 0.00025
#: Links between two blocks of titles, about; a task holds them at once (some 50 MB).
BLOCK_LINKS = 4_000_000
#: A purchase of many titles is paired with the next one in parts of this many, which spreads it over tasks.
PART_TITLES = 500


def title_links(firsts: DataFrame, part_titles: int = PART_TITLES) -> DataFrame:
    """How many buyers (``buyers``) each title (``leader``) led to another (``follower``).

    ``firsts`` holds each buyer's first purchase of each title. A title leads a buyer to those that they first
    bought at the next moment at which they first bought any. Pairs are counted before they are shuffled, so what
    travels grows with the different links, not with the purchases.
    """
    partitions = int(firsts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = firsts.groupBy("CustomerID", "at").agg(F.collect_list("StockCode").alias("leaders"))
    followers = F.lead("leaders").over(Window.partitionBy("CustomerID").orderBy("at"))
    steps = moments.withColumn("followers", followers).where("followers is not null")
    part_starts = F.sequence(F.lit(1), F.size("leaders"), F.lit(part_titles))
    parts = (
        steps.withColumn("part", F.explode(part_starts))
        .withColumn("leaders", F.slice("leaders", F.col("part"), part_titles))
        # A fixed number of partitions: merged by size, the parts of one buyer would meet in one task again.
        .repartition(partitions, "CustomerID", "at", "part")
    )
    pairs = parts.select("followers", F.explode("leaders").alias("leader")).select(
        "leader", F.explode("followers").alias("follower")
    )
    return pairs.groupBy("leader", "follower").agg(F.count(F.lit(1)).alias("buyers"))


def _packed_links(links: pa.Table) -> pa.Table:
    """All links between two blocks as one row."""
    rows = {name: links[name].slice(0, 1) for name in ("leader_block", "follower_block")}
    lists = {name: pa.array([links[name].to_numpy()]) for name in ("leaders", "followers", "buyers")}
    return pa.table(rows | lists)


def _packed_titles(titles: pa.Table) -> pa.Table:
    """What each title of a block passes on for each buyer led to it, in order of their places."""
    order = np.argsort(titles["place"].to_numpy())
    return pa.table({"block": titles["block"].slice(0, 1), "passes": pa.array([titles["passes"].to_numpy()[order]])})


def _passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the titles of one block receive from those of another."""
    for batch in batches:
        for row in range(len(batch)):
            names = ("leaders", "followers", "buyers", "passing")
            leaders, followers, buyers, passing = (batch.column(name)[row].values.to_numpy() for name in names)
            received = np.bincount(leaders, weights=buyers * passing[followers])
            yield pa.RecordBatch.from_arrays(
                [batch.column("leader_block").slice(row, 1), pa.array([False]), pa.array([received])], names=["block", "old", "received"]
            )


def _summed(parts: pa.Table) -> pa.Table:
    """What the titles of a block receive from all blocks, and how much that changed since the ``old`` row."""
    old, values = parts["old"].to_pylist(), [part.values.to_numpy() for part in parts["received"]]
    before = values[old.index(True)]
    received = np.zeros(len(before))
    for was, part in zip(old, values):
        if not was:
            received[: len(part)] += part
    change = received - before
    numbers = {"total": [received.sum()], "lowest": [change.min()], "highest": [change.max()]}
    return pa.table({"block": parts["block"].slice(0, 1), "received": pa.array([received])} | numbers)


def title_influence(lines: DataFrame, raw: DataFrame, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Score every title bought by how much it leads buyers on to others, directly or through further titles.

    A title passes ``PASSED_ON`` of its score to the titles that lead to it, in proportion to the buyers led; a title
    that none leads to passes it to all titles alike. What remains is shared equally, and all scores add up to 1.
    Titles are dealt to blocks, and the links between two blocks are packed once into a single row, so that a round joins
    and sorts a few rows, not every link. Rounds end when no score moves by more than ``MAX_ERROR`` of the smallest possible score, which also bounds
    every score's distance from the exact one.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    firsts = first_purchases(lines, raw).checkpoint()
    titles = numbered(firsts, "StockCode", "title").checkpoint()
    total = titles.count()
    if not total:
        return spark.createDataFrame([], "StockCode string, score double")
    links = title_links(firsts.join(titles, "StockCode").select("CustomerID", "at", F.col("title").alias("StockCode"))).checkpoint()
    blocks = min(total, max(1, math.ceil(math.sqrt(links.count() / max(block_links, 1)))))

    def block(title: str):
        return F.pmod(F.col(title) - 1, F.lit(blocks))

    def place(title: str):
        return F.floor((F.col(title) - 1) / blocks).cast("int")

    keys = ["leader_block", "follower_block"]
    packed = (
        links.select(
            block("leader").alias("leader_block"), block("follower").alias("follower_block"),
            place("leader").alias("leaders"), place("follower").alias("followers"), F.col("buyers").cast("int").alias("buyers"),
        )
        .groupBy(*keys)
        .applyInArrow(_packed_links, "leader_block int, follower_block int, leaders array<int>, followers array<int>, buyers array<int>")
        .checkpoint()
    )
    led = links.groupBy(F.col("follower").alias("title")).agg((PASSED_ON / F.sum("buyers")).alias("passes"))
    passes = (
        titles.join(led, "title", "left")
        .select(block("title").alias("block"), place("title").alias("place"), F.coalesce("passes", F.lit(0.0)).alias("passes"))
        .groupBy("block")
        .applyInArrow(_packed_titles, "block int, passes array<double>")
        .checkpoint()
    )
    # A title's score is what it received and the equal part.
    scores = passes.select("block", F.transform("passes", lambda _: F.lit(0.0)).alias("received"))
    equal, moved = 1 / total, float("inf")
    while moved > MAX_ERROR * (1 - PASSED_ON) / total:
        passing = F.zip_with("passes", "received", lambda part, received: part * (received + F.lit(equal)))
        sent = scores.join(passes, "block").select(
            F.col("block").alias("follower_block"), passing.alias("passing"),
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("leader_block"),
        )
        parts = packed.join(sent, keys).mapInArrow(_passed, "block int, old boolean, received array<double>")
        summed = (
            parts.unionByName(scores.select("block", F.lit(True).alias("old"), "received"))
            .groupBy("block")
            .applyInArrow(_summed, "block int, received array<double>, total double, lowest double, highest double")
            .checkpoint()
        )
        received, lowest, highest = summed.agg(F.sum("total"), F.min("lowest"), F.max("highest")).first()
        # All that no leader received, from titles without one too, goes to all titles alike.
        before, equal = equal, (1 - received) / total
        moved = max(abs(equal - before + lowest), abs(equal - before + highest))
        scores = summed.select("block", "received")
    placed = scores.select("block", F.posexplode("received").alias("place", "received"))
    scored = placed.select((F.col("place") * blocks + F.col("block") + 1).alias("title"), (F.col("received") + equal).alias("score"))
    return scored.join(titles, "title").select("StockCode", "score")
