"""Hard negatives for contrastive training, found by exact scores against all rows.

An anchor's positives are its nearest rows of the same label. Its hard negatives
are rows of other labels that score nearly as high as a positive. Scores are inner
products of components rounded down to whole steps.

Scoring needs no multiplication. For every eight dimensions of a block of anchors,
a table holds the sums of all 256 subsets of each anchor's components. Candidates are
kept as bit planes: plane ``p`` of eight dimensions is one byte, which picks the
sum of those anchor components where the candidate has bit ``p``. Adding the picked
sums plane by plane, doubling in between, gives the whole exact score.

Blocks of anchors meet blocks of candidates. A block pair reports a few rows for
each anchor, so no table ever holds all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.storage import ensure_checkpoint_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
MIN_PERCENT = 80
ANCHOR_BLOCK = 512
ROW_BLOCK = 4096
#: Candidates scored at once, so that their sums stay in the processor's cache.
_STRIP = 256


def whole_components(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled with zeros up to a multiple of eight dimensions."""
    sizes = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(sizes), -(-int(sizes.max(initial=1)) // 8) * 8), np.int64)
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    limit = float(1 << 62)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = np.clip(values, -limit, limit).astype(np.int64)
    return matrix


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """Two's complement bits of whole numbers by (plane, eight dimensions, row); the last plane is the sign."""
    planes = max(int(matrix.max(initial=0)).bit_length(), int(~matrix.min(initial=0)).bit_length()) + 1
    packed = [np.packbits((matrix >> plane & 1).astype(np.uint8), axis=1, bitorder="little") for plane in range(planes)]
    return np.ascontiguousarray(np.stack(packed).transpose(0, 2, 1))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions and every byte, the sum of each anchor's components at the byte's set bits."""
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0))
    kind = next((kind for kind in (np.int16, np.int32) if largest <= np.iinfo(kind).max), np.int64)
    sums = np.zeros((anchors.shape[1] // 8, 256, len(anchors)), kind)
    for bit in range(8):
        size = 1 << bit
        sums[:, size : 2 * size] = sums[:, :size] + anchors[:, bit::8].T[:, None].astype(kind)
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Scores by (anchor, candidate), from the anchors' subset sums and the candidates' bit planes."""
    rows = planes.shape[2]
    scores = np.empty((sums.shape[2], rows), np.int64)
    groups = min(len(sums), planes.shape[1])
    picked = np.empty((_STRIP, sums.shape[2]), sums.dtype)
    for start in range(0, rows, _STRIP):
        strip = planes[:, :groups, start : start + _STRIP]
        room = picked[: strip.shape[2]]
        total = np.zeros(room.shape, np.int64)
        for plane in reversed(range(len(strip))):
            part = np.zeros_like(room)
            for group in range(groups):
                np.take(sums[group], strip[plane, group], axis=0, out=room, mode="clip")
                part += room
            # The highest plane holds the signs and counts negatively.
            total = total * 2 + part if plane < len(strip) - 1 else -part.astype(np.int64)
        scores[:, start : start + len(room)] = total.T
    return scores


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group; of equal scores the smaller ids come first."""
    order = np.lexsort((ids, -scores, groups))
    ordered = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < count]


def _row_blocks(rows: DataFrame, scale: int) -> DataFrame:
    """Candidates in blocks: ``number``, ``ids``, ``labels`` and ``planes`` (count of bit planes, and their bytes)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, ROW_BLOCK):
                ids, labels, vectors = batch.slice(start, ROW_BLOCK).columns
                planes = bit_planes(whole_components(vectors, scale))
                columns = [number], [ids.to_numpy().tobytes()], [labels.to_numpy().tobytes()], [len(planes)]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, columns), pa.array([planes.tobytes()])],
                    ["number", "ids", "labels", "depth", "planes"],
                )
                number += 1

    return rows.select("vec_id", "label", "embedding").mapInArrow(
        pack, "number bigint, ids binary, labels binary, depth bigint, planes binary"
    )


def _scored(anchors: DataFrame, blocks: DataFrame, slices: int, scale: int, choose, schema: str) -> DataFrame:
    """Score every block of anchors against every block of candidates and keep what ``choose`` takes.

    ``anchors`` holds ``vec_id``, ``label``, ``embedding`` and further fields for ``choose``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                own = batch.column(0)[at].values
                ids, labels = (np.frombuffer(batch.column(part)[at].as_py(), np.int64) for part in (1, 2))
                depth = batch.column(3)[at].as_py()
                planes = np.frombuffer(batch.column(4)[at].as_py(), np.uint8).reshape(depth, -1, len(ids))
                sums = subset_sums(whole_components(own.field("embedding"), scale))
                yield choose(own, ids, labels, inner_products(sums, planes))

    parts = anchors.count() // ANCHOR_BLOCK + 1
    grouped = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors")
    )
    spread = grouped.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    dealt = blocks.withColumn("slice", F.pmod(F.xxhash64("number"), F.lit(slices)).cast("int"))
    # Anchors are repeated for every slice: small before that, they would be too large to send to every task after it.
    # A fixed number of partitions: merged by size, many slices would meet in one task.
    dealt, spread = (side.repartition(slices, "slice") for side in (dealt, spread))
    return dealt.join(spread.hint("merge"), "slice").select("anchors", "ids", "labels", "depth", "planes").mapInArrow(compare, schema)


def _nearest_alike(own: pa.StructArray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, count: int):
    anchor_ids, anchor_labels = (own.field(name).to_numpy() for name in ("vec_id", "label"))
    alike = (labels == anchor_labels[:, None]) & (ids != anchor_ids[:, None])
    if len(ids) > count:
        shown = np.where(alike, scores, np.iinfo(np.int64).min)
        alike &= scores >= np.partition(shown, len(ids) - count, axis=1)[:, [len(ids) - count]]
    anchor, row = np.nonzero(alike)
    kept = first_of_each(anchor, scores[anchor, row], ids[row], count)
    anchor, row = anchor[kept], row[kept]
    found = anchor_ids[anchor], ids[row], scores[anchor, row]
    return pa.RecordBatch.from_arrays([*map(pa.array, found)], ["anchor_id", "positive_id", "positive_score"])


def _nearly_as_near(
    own: pa.StructArray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, count: int, percent: int
):
    anchor_ids, anchor_labels = (own.field(name).to_numpy() for name in ("vec_id", "label"))
    positives = own.field("positives")
    owners = np.repeat(np.arange(len(own)), np.diff(positives.offsets.to_numpy()))
    listed = positives.flatten()
    places, positive_ids, highest = (listed.field(at).to_numpy() for at in range(3))
    lowest = -(-percent * highest // 100)
    least, most = (np.full((2, len(own)), np.iinfo(np.int64).max) * [[1], [-1]]).astype(np.int64)
    np.minimum.at(least, owners, lowest)
    np.maximum.at(most, owners, highest)
    near = (scores >= least[:, None]) & (scores <= most[:, None]) & (labels != anchor_labels[:, None])
    anchor, row = np.nonzero(near)
    score = scores[anchor, row]
    # Each anchor's rows stand together; a positive looks through those of its anchor.
    first, end = (np.searchsorted(anchor, owners, side=side) for side in ("left", "right"))
    size = end - first
    positive = np.repeat(np.arange(len(owners)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first, size)
    inside = (score[at] >= lowest[positive]) & (score[at] <= highest[positive])
    positive, at = positive[inside], at[inside]
    kept = first_of_each(positive, score[at], ids[row[at]], count)
    positive, at = positive[kept], at[kept]
    found = (
        anchor_ids[owners[positive]], places[positive], positive_ids[positive], ids[row[at]], highest[positive], score[at]
    )
    return pa.RecordBatch.from_arrays(
        [*map(pa.array, found)],
        ["anchor_id", "place", "positive_id", "negative_id", "positive_score", "negative_score"],
    )


def _ranked(rows: DataFrame, keys: list[str], score: str, row_id: str, count: int, rank: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    min_percent: int = MIN_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    ``vectors`` needs ``vec_id`` and ``label`` (whole numbers) and ``embedding``; other
    columns are ignored. ``is_anchor`` tells the anchors. A component ``x`` becomes
    ``floor(scale * x)``. Negatives score at least ``min_percent`` of the positive's score and
    no more than it, so a positive with a negative score has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Higher scores come first, then smaller ids.
    Rows with a NULL id, label, vector or component, or a component that is not finite, take
    no part. Of vectors of unlike length the shorter ones end in zeros. Rows that repeat an id count as
    rows of their own, never as positives of an anchor with that id; of anchors that repeat an id,
    the one with the smallest label and vector counts. Scores must fit 64 bits.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = rows.withColumns({name: F.col(name).cast("bigint") for name in ("vec_id", "label")})
    blocks = _row_blocks(rows, scale).checkpoint()
    anchors = (
        rows.where(is_anchor)
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "embedding")).alias("first"))
        .select("vec_id", "first.*")
        .checkpoint()
    )
    slices = max(1, min(blocks.count(), int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    alike = _scored(
        anchors, blocks, slices, scale, lambda *block: _nearest_alike(*block, positives),
        "anchor_id bigint, positive_id bigint, positive_score bigint",
    )
    nearest = _ranked(alike, ["anchor_id"], "positive_score", "positive_id", positives, "place")
    listed = nearest.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("place").cast("bigint"), "positive_id", "positive_score")).alias("positives")
    )
    near = _scored(
        anchors.join(listed, "vec_id").checkpoint(), blocks, slices, scale,
        lambda *block: _nearly_as_near(*block, negatives, min_percent),
        "anchor_id bigint, place bigint, positive_id bigint, negative_id bigint, "
        "positive_score bigint, negative_score bigint",
    )
    ranked = _ranked(near, ["anchor_id", "place"], "negative_score", "negative_id", negatives, "rank")
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
