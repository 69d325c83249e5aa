"""Which titles share their buyers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.running import running_values
from shelfwise.operators.sales import catalog_ids
from shelfwise.storage import ensure_checkpoint_dir

#: A buyer's titles are paired in parts of about this many, so that one busy buyer is work for many tasks.
PART_TITLES = 500
#: Titles with more buyers than this are paired with each other apart, so that no task needs all their buyers.
POPULAR = 50_000
#: A task finds the closest titles for the buyers of its own titles, about this many.
BLOCK_BUYERS = 4_000_000
#: A busy buyer's titles reach a task in lists of about this many.
LIST_TITLES = 4_000
#: Pairs of titles that a task counts at a time.
_PAIRS = 1_000_000
#: Most pairs share no more buyers than this; few of them need to be ranked.
_FEW = 6

_CLOSEST = "title int, other int, shared bigint, overlap double"


def title_buyers(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Each catalog title and known buyer once, from lines with a positive quantity and price."""
    bought = lines.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0) & F.col("CustomerID").isNotNull())
    distinct = bought.select("StockCode", "CustomerID").distinct()
    return distinct.join(catalog_ids(raw).withColumnRenamed("id", "StockCode"), "StockCode", "left_semi")


def shared_buyers(buyers: DataFrame, part_titles: int = PART_TITLES) -> DataFrame:
    """Number of buyers (``shared``) of every two titles (``one`` < ``other``) that have any in common.

    Every such pair may matter, so the work grows with the square of a buyer's titles.
    Titles of a buyer are cut into parts by hash; two parts at a time are paired, which
    spreads a buyer over many tasks and bounds what a task holds. Pairs are counted
    before they are shuffled.
    """
    partitions = int(buyers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = buyers.groupBy("CustomerID").agg(F.ceil(F.count(F.lit(1)) / part_titles).alias("parts"))
    parts = (
        buyers.join(sizes, "CustomerID")
        .groupBy("CustomerID", F.pmod(F.xxhash64("StockCode"), F.col("parts")).alias("part"))
        .agg(F.collect_list("StockCode").alias("titles"))
    )
    left = parts.select("CustomerID", F.col("part").alias("left_part"), F.col("titles").alias("left_titles"))
    meeting = (
        left.join(parts, "CustomerID")
        .where("left_part <= part")
        # A fixed number of partitions: merged by size, the parts of one buyer would meet in one task again.
        .repartition(partitions, "CustomerID", "left_part", "part")
    )
    pairs = meeting.select("left_part", "part", "titles", F.explode("left_titles").alias("a")).select(
        "left_part", "part", "a", F.explode("titles").alias("b")
    )
    once = pairs.where("left_part < part or a < b")
    return once.groupBy(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")).agg(
        F.count(F.lit(1)).alias("shared")
    )


def _places(groups: np.ndarray) -> np.ndarray:
    """Place of each element among the equal ones next to it, from 0."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]][: len(groups)])
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


def _best(pairs: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best others of each title."""
    pairs = pairs[np.lexsort((pairs["other"], -pairs["shared"], -pairs["overlap"], pairs["title"]))]
    return pairs[_places(pairs["title"]) < k] if len(pairs) else pairs


def _with_all_lists(own: np.ndarray, rows: np.ndarray, buyers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each ``own`` title, found in the list at ``rows``, once for every list of the same buyer, with the place of that list."""
    order = np.argsort(buyers, kind="stable").astype(np.int32)
    ordered = buyers[order]
    first = np.searchsorted(ordered, buyers)
    lists = np.searchsorted(ordered, buyers, side="right") - first
    several = lists[rows] > 1
    busy = rows[several]
    ends = np.cumsum(lists[busy])
    places = np.arange(lists[busy].sum()) + np.repeat(first[busy] - ends + lists[busy], lists[busy])
    return np.r_[own[~several], np.repeat(own[several], lists[busy])], np.r_[rows[~several], order[places]]


def _closest(
    sizes: list[tuple[int, int]], popular: int, blocks: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pair a task's own titles with all ``titles`` of their buyers and keep the ``k`` closest of each title.

    Its own are the titles of one ``block`` of ``blocks``; all lists of their buyers are in the same task. Titles are
    numbered by their buyers, fewest first: ``sizes`` has the first number of each number of buyers. The other way
    round, pairs are kept for titles from ``popular`` on, which are no task's own; there they are the best of this task only.
    """
    firsts, buyers = (np.array(column, dtype=np.int64) for column in zip(*sizes))
    row = np.dtype([("title", np.int32), ("other", np.int32), ("shared", np.int64), ("overlap", np.float64)])

    def size(titles: np.ndarray) -> np.ndarray:
        return buyers[np.searchsorted(firsts, titles, side="right") - 1]

    def measured(title: np.ndarray, other: np.ndarray, shared: np.ndarray) -> np.ndarray:
        pairs = np.empty(len(title), dtype=row)
        pairs["title"], pairs["other"], pairs["shared"] = title, other, shared
        pairs["overlap"] = shared / (size(title) + size(other) - shared)
        return pairs

    def batch_of(pairs: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(pairs[name])) for name in row.names], names=list(row.names))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rows, titles, counts, buyers, seen = [], [], [], [], [], 0
        for batch in batches:
            values, lengths = batch.column("titles").flatten().to_numpy(), batch.column("titles").value_lengths().to_numpy()
            mine = (values < popular) & (values % blocks == np.repeat(batch.column("block").to_numpy(), lengths))
            own.append(values[mine])
            rows.append(np.repeat(np.arange(seen, seen + len(lengths), dtype=np.int32), lengths)[mine])
            titles.append(values)
            counts.append(lengths)
            buyers.append(batch.column("CustomerID").to_numpy())
            seen += len(lengths)
        if not sum(map(len, own)):
            return
        own, rows, titles, counts, buyers = map(np.concatenate, (own, rows, titles, counts, buyers))
        own, rows = _with_all_lists(own, rows, buyers)
        ends = np.cumsum(counts, dtype=np.int64)
        order = np.argsort(own, kind="stable")
        own, rows = own[order], rows[order]
        # Whole titles at a time, up to about _PAIRS pairs.
        last = np.flatnonzero(np.r_[own[1:] != own[:-1], True])
        upto = np.cumsum(counts[rows], dtype=np.int64)[last] // _PAIRS
        cuts = last[np.r_[upto[1:] != upto[:-1], True]] + 1
        reverse = np.empty(0, dtype=row)
        least = np.zeros(max(int(titles.max()) - popular + 1, 0))
        for start, end in zip(np.r_[0, cuts[:-1]], cuts):
            lists = rows[start:end]
            lengths = counts[lists]
            before = np.cumsum(lengths, dtype=np.int64) - lengths
            at = np.arange(lengths.sum()) + np.repeat(ends[lists] - lengths - before, lengths)
            met = np.repeat(own[start:end].astype(np.int64) << 32, lengths) | titles[at]
            met.sort()
            first = np.flatnonzero(np.r_[True, met[1:] != met[:-1]])
            shared = np.diff(np.r_[first, len(met)])
            met = met[first]
            title, other = met >> 32, met & 0xFFFFFFFF
            different = title != other
            title, other, shared = title[different], other[different], shared[different]
            # Of others that share as many buyers, the first have the fewest buyers, thus the largest overlap.
            kept = shared > _FEW
            for few in range(1, _FEW + 1):
                alike = np.flatnonzero(shared == few)
                if len(alike):
                    kept[alike[_places(title[alike]) < k]] = True
            yield batch_of(_best(measured(title[kept], other[kept], shared[kept]), k))
            much = np.flatnonzero(other >= popular)
            if len(much):
                pairs = measured(other[much], title[much], shared[much])
                # Pairs below the last of k found before can't be among the best.
                pairs = pairs[pairs["overlap"] >= least[pairs["title"] - popular]]
                reverse = _best(np.concatenate([reverse, pairs]), k)
                full = reverse[_places(reverse["title"]) == k - 1]
                least[full["title"] - popular] = full["overlap"]
        yield batch_of(reverse)

    return scan


def title_audience_overlap(
    lines: DataFrame, raw: DataFrame, k: int = 15, popular: int = POPULAR, list_titles: int = LIST_TITLES
) -> DataFrame:
    """For each title, the k others whose buyers overlap most with its own.

    ``overlap`` is the share of the buyers of either title who bought both. Ties go to
    more shared buyers, then to the smaller code.

    Every pair of titles that share a buyer is counted, but pairs never travel: each task has some of the titles as its
    own, gets all that their buyers bought, and passes on the closest titles only. Titles with more than ``popular``
    buyers are no task's own. They are paired with each other by ``shared_buyers``, with the rest by the tasks of those.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    buyers = title_buyers(lines, raw).checkpoint()
    counted = buyers.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n")).withColumns({"all": F.lit(0), "one": F.lit(1)})
    # Numbered by buyers and code: of others with equal overlap and shared buyers, the smaller number comes first.
    numbers = running_values(counted, ["all"], ["n", "StockCode"], {"title": ("sum", "one")})
    numbers = numbers.select("StockCode", "n", F.col("title").cast("int").alias("title")).checkpoint()
    # One row for each different number of buyers.
    sizes = sorted(map(tuple, numbers.groupBy("n").agg(F.min("title").alias("first")).select("first", "n").collect()))
    if not sizes:
        return spark.createDataFrame([], "StockCode string, rank int, other_code string, shared bigint, overlap double")
    first_popular = next((first for first, n in sizes if n > popular), 2**31 - 1)
    bought = buyers.join(numbers, "StockCode").select("CustomerID", "title").checkpoint()
    blocks = max(spark.sparkContext.defaultParallelism, bought.count() // BLOCK_BUYERS + 1)
    # Buyers of a single title make no pairs.
    several = bought.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = several.select("CustomerID", F.ceil(F.col("n") / list_titles).alias("parts"))
    block = F.when(F.col("title") < first_popular, F.pmod("title", F.lit(blocks)))
    lists = (
        bought.join(parts, "CustomerID")
        .groupBy("CustomerID", "parts", F.pmod(F.xxhash64("title"), F.col("parts")).alias("part"))
        .agg(F.collect_list("title").alias("titles"), F.collect_set(block).alias("own"))
    )
    # A buyer of several lists has titles in most blocks, so each list goes to all of them.
    wanted = F.when(F.col("parts") > 1, F.sequence(F.lit(0), F.lit(blocks - 1))).otherwise(F.col("own"))
    meeting = lists.select("CustomerID", "titles", F.explode(wanted).alias("block")).repartitionById(blocks, F.col("block"))
    closest = meeting.mapInArrow(_closest(sizes, first_popular, blocks, k), _CLOSEST)
    much = bought.where(F.col("title") >= first_popular).select("CustomerID", F.col("title").alias("StockCode"))
    popular_sizes = numbers.where(F.col("title") >= first_popular)
    n_one, n_other = (popular_sizes.select(F.col("title").alias(name), F.col("n").alias(f"n_{name}")) for name in ("one", "other"))
    sized = shared_buyers(much).join(n_one, "one").join(n_other, "other")
    overlap = F.col("shared") / (F.col("n_one") + F.col("n_other") - F.col("shared"))
    ends = [F.struct(F.col(a).alias("title"), F.col(b).alias("other")) for a, b in (("one", "other"), ("other", "one"))]
    both_ways = sized.select(F.inline(F.array(*ends)), "shared", overlap.alias("overlap"))
    order = Window.partitionBy("title").orderBy(F.desc("overlap"), F.desc("shared"), "other")
    ranked = closest.unionByName(both_ways).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    codes = numbers.select("title", "StockCode")
    return (
        ranked.join(codes, "title")
        .join(codes.toDF("other", "other_code"), "other")
        .select("StockCode", "rank", "other_code", "shared", "overlap")
    )
