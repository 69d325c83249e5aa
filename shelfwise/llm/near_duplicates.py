"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of one bit over the hashes of
a text's word shingles, so texts that share most shingles differ in few bits.

Finding the pairs within a bit distance is exact. Fingerprints are cut into two parts
more than bits may differ, so two that are near enough have at least two parts in common.
Only those that share two parts meet, which are few however many texts there are.

Where very many fingerprints share two parts, these are compared in tiles instead. They are
sorted by the population counts of their two halves and cut into tiles. Two
fingerprints whose counts differ by more than the distance, summed over the
halves, cannot be within it, so tile pairs with no counts that near are skipped.
The rest are compared in full with exclusive-or and bit counts. Range
partitioning gives tiles of even size however many texts are alike. Both ways
report a spanning forest of the links found, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, merge_labels
from shelfwise.llm.rows import join_rows, stored
from shelfwise.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
TILE_SIZE = 16384
#: Neighbouring tiles that travel together, as a power of two; each is sent once for all tiles of the other side.
BLOCK_BITS = 4
#: More fingerprints than this that share two parts are compared in tiles.
MAX_MEETING = 4096
#: Meetings of up to so many are compared together.
_SMALL = 32
_HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, words split at ASCII white space and A-Z lower-cased.

    A text with fewer words than a shingle counts as one shingle, a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        words = [b" ".join(words)]
        shingle_words = 1
    shingles = map(b" ".join, zip(*(words[place:] for place in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(shingle, _HASH_SEED) for shingle in shingles], "<u8")
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's ``doc_id``, ``text_hash`` (tells apart rows of one id) and ``fingerprint``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            marks = [fingerprint(text.as_py() or b"", shingle_words) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(marks, pa.int64())],
                ["doc_id", "text_hash", "fingerprint"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        scan, f"doc_id {id_type}, text_hash bigint, fingerprint bigint"
    )


def _tiles(marks: DataFrame) -> DataFrame:
    """Distinct fingerprints in tiles: ``tile``, ``counts`` (population counts that occur) and ``members``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        parts = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
        rows = np.concatenate(parts, axis=1) if parts else np.empty((3, 0), np.int64)
        for number, start in enumerate(range(0, rows.shape[1], TILE_SIZE)):
            upper, lower, members = rows[:, start : start + TILE_SIZE]
            counts = np.unique(upper * 64 + lower).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([first + number]),
                    pa.array([counts], pa.list_(pa.int64())),
                    pa.array([members.tobytes()], pa.binary()),
                ],
                ["tile", "counts", "members"],
            )

    low_half = F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))
    keyed = marks.select(
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).cast("bigint").alias("upper"),
        F.bit_count(low_half).cast("bigint").alias("lower"),
        "fingerprint",
    )
    order = ["upper", "lower", "fingerprint"]
    return (
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(pack, "tile bigint, counts array<bigint>, members binary")
    )


def _tile_pairs(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Pairs of tiles (``a`` <= ``b``) with population counts within the distance."""
    reach = [
        upper * 64 + lower
        for upper in range(-max_distance, max_distance + 1)
        for lower in range(-max_distance, max_distance + 1)
        if abs(upper) + abs(lower) <= max_distance
    ]
    own = tiles.select(F.col("tile").alias("b"), F.explode("counts").alias("count"))
    offsets = F.array(*(F.lit(step) for step in reach))
    counts = F.explode(F.transform(offsets, lambda step: step + F.col("count"))).alias("count")
    near = own.select(F.col("b").alias("a"), counts)
    return near.distinct().join(own, "count").where("a <= b").select("a", "b").distinct()


def tile_links(
    left: np.ndarray, right: np.ndarray, max_distance: int, strip: int = 64
) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between two tiles sorted by the upper half's population count."""
    nodes = np.concatenate([left, right])
    labels = np.arange(len(nodes))
    upper_left = np.bitwise_count(left >> np.uint64(32)).astype(np.int64)
    upper_right = np.bitwise_count(right >> np.uint64(32)).astype(np.int64)
    for start in range(0, len(left), strip):
        rows = left[start : start + strip]
        counts = upper_left[start : start + strip]
        first = np.searchsorted(upper_right, counts[0] - max_distance)
        last = np.searchsorted(upper_right, counts[-1] + max_distance, side="right")
        for at in range(first, last, 4096):
            distance = np.bitwise_count(rows[:, None] ^ right[None, at : min(at + 4096, last)])
            hits = np.flatnonzero(distance <= max_distance)
            if len(hits):
                row, column = np.divmod(hits, distance.shape[1])
                labels = merge_labels(labels, row + start, column + len(left) + at)
    linked = np.flatnonzero((labels != np.arange(len(nodes))) & (nodes != nodes[labels]))
    return nodes[linked], nodes[labels[linked]]


def shared_parts(mark: Column, max_distance: int) -> Column:
    """Keys of which two fingerprints within the distance share at least one: every two of their parts."""
    edges = [64 * at // (max_distance + 2) for at in range(max_distance + 3)]
    parts = [((1 << end) - (1 << start)) for start, end in zip(edges, edges[1:])]
    masks = [one | other for one, other in combinations(parts, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    return F.array(*(F.xxhash64(F.lit(place), mark.bitwiseAND(F.lit(mask))) for place, mask in enumerate(signed)))


def meeting_links(meetings: pa.ListArray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within each list of fingerprints."""
    sizes = np.diff(meetings.offsets.to_numpy())
    owners = np.repeat(np.arange(len(sizes)), sizes)
    members = meetings.flatten().to_numpy().view(np.uint64)
    small = sizes[owners] <= _SMALL
    marks, owner = members[small], owners[small]
    labels = np.arange(len(marks))
    for step in range(1, _SMALL):
        near = (owner[step:] == owner[:-step]) & (np.bitwise_count(marks[step:] ^ marks[:-step]) <= max_distance)
        left = np.flatnonzero(near)
        labels = merge_labels(labels, left, left + step)
    linked = np.flatnonzero(labels != np.arange(len(marks)))
    links = [(marks[linked], marks[labels[linked]])]
    for number in np.flatnonzero(sizes > _SMALL):
        own = members[slice(*np.searchsorted(owners, [number, number + 1]))]
        own = own[np.argsort(np.bitwise_count(own >> np.uint64(32)), kind="stable")]
        links.append(tile_links(own, own, max_distance))
    return tuple(map(np.concatenate, zip(*links)))


def fingerprint_links(
    marks: DataFrame, max_distance: int = MAX_DISTANCE, max_meeting: int = MAX_MEETING
) -> DataFrame:
    """Link distinct fingerprints (column ``fingerprint``) at most ``max_distance`` bits apart.

    Returns edges ``a``, ``b`` that connect exactly the fingerprints connected by all such pairs.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [pa.array(side.view(np.int64)) for side in meeting_links(batch.column(0), max_distance)]
            yield pa.RecordBatch.from_arrays(ends, ["a", "b"])

    ensure_checkpoint_dir(marks.sparkSession)
    keyed = marks.select("fingerprint", F.explode(shared_parts(F.col("fingerprint"), max_distance)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    met = keyed.join(shared.where(F.col("n") <= max_meeting), "key")
    few = met.groupBy("key").agg(F.collect_list("fingerprint").alias("met")).select("met")
    links = few.mapInArrow(compare, "a bigint, b bigint")
    crowded = shared.where(F.col("n") > max_meeting)
    if crowded.isEmpty():
        return links
    return links.unionByName(_links_by_tiles(keyed.join(crowded, "key").select("fingerprint").distinct(), max_distance))


def _links_by_tiles(marks: DataFrame, max_distance: int) -> DataFrame:
    """The same links, from comparing all tiles of fingerprints that may hold any."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.empty((2, 0), np.uint64)]
            for at in range(batch.num_rows):
                pairs, left, right = (column[at].values for column in batch.columns)
                left, right = (dict(zip(*(side.field(part) for part in (0, 1)))) for side in (left, right))
                for pair in zip(*(pairs.field(part) for part in (0, 1))):
                    members = [side[tile].as_buffer() for side, tile in zip((left, right), pair)]
                    links.append(np.stack(tile_links(*(np.frombuffer(own, np.uint64) for own in members), max_distance)))
            ends = np.concatenate(links, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], ["a", "b"])

    tiles = _tiles(marks).checkpoint()
    return tile_meetings(tiles, max_distance).mapInArrow(compare, "a bigint, b bigint")


def tile_meetings(tiles: DataFrame, max_distance: int) -> DataFrame:
    """Blocks of tiles to compare: ``pairs`` of tile numbers, and the tiles of both sides (``left``, ``right``)."""
    block = F.shiftright("tile", BLOCK_BITS)
    blocks = tiles.groupBy(block.alias("block")).agg(F.collect_list(F.struct("tile", "members")).alias("tiles"))
    pairs = _tile_pairs(tiles, max_distance).groupBy(
        F.shiftright("a", BLOCK_BITS).alias("left_block"), F.shiftright("b", BLOCK_BITS).alias("right_block")
    )
    return (
        pairs.agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
        .join(blocks.toDF("left_block", "left"), "left_block")
        .join(blocks.toDF("right_block", "right"), "right_block")
        .select("pairs", "left", "right")
    )


def _groups(marks: DataFrame, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """The ``root`` of each distinct fingerprint, and each root's ``first`` document: smallest id, then text hash."""
    # An id that is NULL comes after all others.
    place = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    distinct = marks.groupBy("fingerprint").agg(F.min(place).alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(distinct, max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    ).checkpoint()
    return rooted.select("fingerprint", "root"), rooted.groupBy("root").agg(F.min("first").alias("first")).checkpoint()


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``text_hash``, ``fingerprint`` (bigint),
    ``component_id``, the smallest ``doc_id`` of its group, NULL only if all of the
    group's ids are, and ``root``, a fingerprint of the group that no other group has,
    also where ids repeat. NULL and empty texts share fingerprint 0 and so one group.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, shingle_words).checkpoint()
    rooted, groups = _groups(marks, max_distance)
    named = rooted.join(groups, "root").select("fingerprint", F.col("first.doc_id").alias("component_id"), "root")
    return marks.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``doc_id``, then the smallest text hash.

    All columns of ``docs`` stay. Ids may repeat or be NULL. Of rows that repeat the
    id and text kept, one stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marks = fingerprints(docs, shingle_words).checkpoint()
    _, groups = _groups(marks, max_distance)
    document = F.struct("doc_id", "text_hash").alias("document")
    rows = marks.groupBy(document).agg(F.count("*").alias("n"))
    firsts = groups.select(F.struct("first.doc_id", "first.text_hash").alias("document"), F.lit(True).alias("is_first"))
    # Most documents stay. Only what goes, or stays once of several rows, is listed, so that texts needn't be shuffled.
    listed = stored(
        rows.join(firsts, "document", "left").where("is_first is null or n > 1").select("document.*", "is_first"),
        "near-duplicates",
    )
    once = join_rows(docs, listed.where("is_first"), "left_semi").dropDuplicates(["row_id", "row_hash"])
    return join_rows(docs, listed, "left_anti").unionByName(once).select("doc.*")
