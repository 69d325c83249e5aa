"""Delete passages that stand anywhere else in the corpus, byte by byte.

A byte goes if some string of ``length`` bytes over it also starts at another place.
Such strings come together by an anchor: of the short hashes within a string, the
smallest. Neighbouring strings mostly share their anchor, so they travel as one
stretch of text, and stretches whose anchor stands only once stay where they are. Equal
stretches travel once, with their number. The suffixes of all stretches of an anchor
are then sorted by their first ``length`` bytes; equal neighbours are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import stretch_hashes, text_blocks
from shelfwise.llm.rows import join_rows, stored
from shelfwise.llm.suffix_sort import sort_suffixes

MIN_BYTES = 200
#: Different stretches of one anchor that a task sorts together.
MAX_GROUP = 4096
_STRIP = 1 << 20
_PLACE_BITS = 24


def _lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - width + span], values[width - span :]) if span < width else values


def cut_stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Cut texts into stretches of neighbouring strings of ``length`` bytes with one anchor.

    Yields arrays (text, first byte in the block, strings, anchor, hash of the stretch). No string stands
    twice in a stretch, as its anchor is the leftmost of equal ones.
    """
    size = max(length // 4, 1)
    for begin in range(0, len(data) - length + 1, _STRIP):
        part = data[begin : begin + _STRIP + length - 1]
        places = np.arange(len(part) - size + 1)
        hashes = stretch_hashes(part, places, places + size)
        ranked = hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places.astype(np.uint64)
        anchors = _lowest_within(ranked, length - size + 1) & np.uint64((1 << _PLACE_BITS) - 1)
        ends = offsets[1:-1] - begin
        across = np.zeros(len(anchors) + 1, np.int64)
        np.add.at(across, np.clip(ends - length + 1, 0, len(anchors)), 1)
        np.add.at(across, np.clip(ends, 0, len(anchors)), -1)
        inside = np.cumsum(across[:-1]) == 0
        new = np.ones(len(anchors) + 1, bool)
        new[1:-1] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
        edges = np.flatnonzero(new)
        first, last = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
        marks = stretch_hashes(part, first, last + length - 1)
        texts = np.searchsorted(offsets, first + begin, side="right") - 1
        yield texts, first + begin, last - first, hashes[anchors[first].astype(np.int64)], marks


def _stretches(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                for texts, first, strings, anchors, marks in cut_stretches(data, offsets, length):
                    owner = pa.array(row + texts)
                    numbers = first - offsets[texts], strings, anchors.view(np.int64), marks.view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, numbers)],
                        ["doc_id", "text_hash", "start", "strings", "anchor", "mark"],
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        scan, f"doc_id {id_type}, text_hash bigint, start bigint, strings bigint, anchor bigint, mark bigint"
    )


def _with_text(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The bytes of each stretch of ``wanted``, cut out of the document it names."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                text, listed = batch.column(0)[at].as_py(), batch.column(1)[at].values
                ranges = zip(listed.field("start").to_pylist(), listed.field("strings").to_pylist())
                pieces = [text[start : start + strings + length - 1] for start, strings in ranges]
                columns = [listed.field(name) for name in ("anchor", "mark", "copies", "part")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(pieces, pa.binary())], ["anchor", "mark", "copies", "part", "piece"]
                )

    fields = "anchor", "mark", "copies", "part", "first.start", "first.strings"
    listed = wanted.groupBy("first.doc_id", "first.text_hash").agg(F.collect_list(F.struct(*fields)).alias("listed"))
    texts = join_rows(docs.select("doc_id", "text"), listed, "inner")
    return texts.select(F.col("doc.text").cast("binary").alias("text"), "listed").mapInArrow(
        cut, "anchor bigint, mark bigint, copies bigint, part bigint, piece binary"
    )


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First values and sizes of runs of consecutive numbers."""
    edges = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[edges], np.diff(np.append(edges, len(starts)))


def _repeats_among(pieces: pa.BinaryArray, copies: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that occur more than once: (piece, first string, strings)."""
    offsets = np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(pieces.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = (offsets - offsets[0]).astype(np.int64)
    counts = np.diff(offsets) - length + 1
    owner = np.repeat(np.arange(len(pieces)), counts)
    starts = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    suffixes, new = sort_suffixes(data, starts, length)
    piece = np.searchsorted(offsets, suffixes, side="right") - 1
    group = np.cumsum(new) - 1
    repeated = np.zeros(len(data), bool)
    repeated[suffixes[np.bincount(group, copies[piece])[group] > 1]] = True
    # Between two pieces lie starts that are no strings, so runs never cross them.
    first, strings = _runs(np.flatnonzero(repeated))
    piece = np.searchsorted(offsets, first, side="right") - 1
    return piece, first - offsets[piece], strings


def _sorted_repeats(groups: DataFrame, length: int) -> DataFrame:
    """Repeated strings of each anchor's stretches, as runs.

    The stretches of too frequent an anchor come in several parts. Their strings are listed one by one, with
    a hash as ``string``, to be counted together.
    """
    names = ["anchor", "mark", "first", "strings", "string", "copies"]

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for whole in (True, False):
                chosen = batch.filter(pc.equal(batch.column("whole"), whole))
                lists = chosen.column("stretches")
                anchors = np.repeat(chosen.column("anchor").to_numpy(), np.diff(lists.offsets.to_numpy()))
                every = lists.flatten()
                marks, copies, pieces = (every.field(name) for name in ("mark", "copies", "piece"))
                copies = copies.to_numpy()
                if not len(every):
                    continue
                if whole:
                    piece, first, strings = _repeats_among(pieces, copies, length)
                    string = pa.nulls(len(piece), pa.int64())
                else:
                    found = [_strings(piece.as_py(), length) for piece in pieces]
                    piece = np.repeat(np.arange(len(found)), [len(own) for own in found])
                    first = np.concatenate([np.arange(len(own)) for own in found])
                    strings, string = np.ones_like(first), pa.array(np.concatenate(found))
                columns = pa.array(anchors[piece]), marks.take(pa.array(piece)), pa.array(first), pa.array(strings)
                yield pa.RecordBatch.from_arrays([*columns, string, pa.array(copies[piece])], names)

    return groups.mapInArrow(
        sort, "anchor bigint, mark bigint, first bigint, strings bigint, string bigint, copies bigint"
    )


def _strings(piece: bytes, length: int) -> np.ndarray:
    starts = np.arange(len(piece) - length + 1)
    return stretch_hashes(np.frombuffer(piece, np.uint8), starts, starts + length).view(np.int64)


def repeated_spans(docs: DataFrame, length: int = MIN_BYTES, max_group: int = MAX_GROUP) -> DataFrame:
    """Bytes of each document to delete: ``doc_id``, ``text_hash`` and ``spans`` (``start``, ``end``), which may overlap.

    Documents without any are left out.
    """
    stretches = stored(_stretches(docs, length), "stretches")
    # Finished before the join, so that Spark can split an anchor with very many stretches.
    shared = stored(stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    found = stored(stretches.join(shared, "anchor"), "shared-stretches")
    place = F.struct("doc_id", "text_hash", "start", "strings")
    distinct = found.groupBy("anchor", "mark").agg(F.min(place).alias("first"), F.count("*").alias("copies"))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("n"))
    parts = F.ceil(F.col("n") / max_group)
    # Part 0 alone means that the anchor's stretches stand together.
    part = F.when(parts > 1, 1 + F.pmod(F.col("mark"), parts)).otherwise(0).cast("bigint").alias("part")
    wanted = distinct.join(sizes, "anchor").select("anchor", "mark", "copies", "first", part)
    groups = (
        _with_text(docs, wanted, length)
        .groupBy("anchor", "part")
        .agg(F.collect_list(F.struct("mark", "copies", "piece")).alias("stretches"))
        .select("anchor", (F.col("part") == 0).alias("whole"), "stretches")
    )
    repeats = stored(_sorted_repeats(groups, length), "repeated-strings")
    single = repeats.where("string is not null")
    counted = single.groupBy("anchor", "string").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "string")
    runs = repeats.where("string is null").unionByName(single.join(counted, ["anchor", "string"]))
    start = F.col("start") + F.col("first")
    span = F.struct(start.alias("start"), (start + F.col("runs.strings") + length - 1).alias("end"))
    return (
        found.drop("strings")
        .join(runs.select("anchor", "mark", "first", "strings").alias("runs"), ["anchor", "mark"])
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list(span).alias("spans"))
    )


def _delete(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the spans, the bytes deleted, and the runs they form."""
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
    first, last = starts[new], reach[np.append(new[1:], len(reach)) - 1]
    kept = b"".join(text[end:start] for end, start in zip([0, *last], [*first, len(text)]))
    return kept, len(text) - len(kept), len(new)


def drop_repeated_passages(docs: DataFrame, length: int = MIN_BYTES, max_group: int = MAX_GROUP) -> DataFrame:
    """Delete every byte that lies in a string of ``length`` bytes which starts anywhere else too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Texts count as UTF-8
    bytes, strings never cross documents, and all are judged on the texts as given, so no
    copy stays, not even the first. Returns one row per document: ``doc_id``, ``text_hash``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs deleted) and ``kept``, the bytes left, which may begin
    or end within a character. NULL counts as an empty text. Ids may be NULL; rows that repeat are documents
    of their own and so repeats of each other.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch.column(2), batch.column(3)):
                text = text.as_py() or b""
                if spans.is_valid:
                    found.append(_delete(text, *(spans.values.field(name).to_numpy() for name in ("start", "end"))))
                else:
                    found.append((text, 0, 0))
            kept, removed, runs = zip(*found) if found else ((), (), ())
            removed = pa.array(removed, pa.int64())
            kept = pa.array(kept, pa.binary())
            total = pc.add(removed, pc.binary_length(kept).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), total, removed, pa.array(runs, pa.int64()), kept],
                ["doc_id", "text_hash", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    joined = join_rows(docs.select("doc_id", "text"), repeated_spans(docs, length, max_group), "left")
    return joined.select("row_id", "row_hash", F.col("doc.text").cast("binary").alias("text"), "spans").mapInArrow(
        shorten,
        f"doc_id {id_type}, text_hash bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary",
    )
