"""Delete lines that repeat earlier ones, within a document or across the corpus.

Lines with a word are hashed. Winnowing selects the smallest hash of every
``WINDOW`` neighbouring lines, so any repeated run of that many lines has a selected
line at the same place in every copy. Each selected line is joined with its first
occurrence, the match is extended both ways, and the later run goes. Lines that no such
run covers are few; there every line is selected, as in windows of one line, so
lone and short repeats go as well. What stays is the first occurrence of every line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfwise.llm.blocks import byte_classes, stretch_hashes, stretches, text_blocks
from shelfwise.llm.rows import join_rows
from shelfwise.llm.source_mixing import WHITE_SPACE
from shelfwise.storage import ensure_checkpoint_dir

#: Neighbouring lines of which one is always selected.
WINDOW = 4
_IN_WORD = byte_classes(letters=1, digits=1, marks=1, other=1)
_IN_WORD[[*range(9), *range(14, 32), 127]] = 1
_NEWLINE = 10


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each line with a word: its text's row, and its hash without outer space."""
    starts, ends = stretches(_IN_WORD[data], offsets)
    breaks = np.flatnonzero(data == _NEWLINE)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    breaks_before = np.searchsorted(breaks, starts)
    new = np.ones(len(starts) + 1, bool)
    new[1:-1] = (rows[1:] != rows[:-1]) | (breaks_before[1:] != breaks_before[:-1])
    edges = np.flatnonzero(new)
    first, last = edges[:-1], edges[1:] - 1
    return rows[first], stretch_hashes(data, starts[first], ends[last])


def winnow(hashes: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` neighbours; ``ends`` tells each place where its text ends.

    A shorter text is one window. Of equal hashes the first counts.
    """
    places = np.arange(len(hashes))
    chosen = places
    for step in range(1, window):
        other = np.minimum(places + step, len(hashes) - 1)
        chosen = np.where((places + step < ends) & (hashes[other] < hashes[chosen]), other, chosen)
    whole = places + window <= ends
    whole[1:] |= ends[1:] != ends[:-1]
    whole[:1] = True
    return np.unique(chosen[whole])


def line_hashes(docs: DataFrame) -> DataFrame:
    """The hashes of each text's lines that have a word (``lines``); texts without any are left out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, data, offsets in text_blocks(batch.column(2)):
                rows, hashes = _lines(data, offsets)
                owners, firsts = np.unique(rows, return_index=True)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.append(firsts, len(rows)), pa.int32()), pa.array(hashes.view(np.int64))
                )
                owner = pa.array(first_row + owners)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), lists], ["doc_id", "text_hash", "lines"]
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        scan, f"doc_id {id_type}, text_hash bigint, lines array<bigint>"
    )


def _neighbours(lines: np.ndarray, places: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: range) -> pa.Array:
    """Hashes at some steps from each place, NULL beyond its text."""
    at = places[:, None] + np.array(steps, np.int64)
    outside = (at < starts[:, None]) | (at >= ends[:, None])
    values = pa.array(lines[np.where(outside, 0, at)].ravel(), pa.int64(), mask=outside.ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * len(steps), pa.int32()), values)


def _fingerprints(hashed: DataFrame, window: int) -> DataFrame:
    """Selected lines of each text that are not ``gone``: ``mark``, ``line`` (number) and the hashes around it."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column(2).offsets.to_numpy().astype(np.int64)
            offsets -= offsets[0]
            lines = batch.column(2).flatten().to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            places = winnow(lines, offsets[rows + 1], window)
            gone = batch.column(3)
            covered = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(gone), 0)) + gone.flatten().to_numpy()
            places = places[~np.isin(places, covered)]
            owner, starts, ends = rows[places], offsets[rows[places]], offsets[rows[places] + 1]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(at).take(pa.array(owner)) for at in (0, 1)),
                    pa.array(lines[places]),
                    pa.array(places - starts),
                    _neighbours(lines, places, starts, ends, range(-1, -window, -1)),
                    _neighbours(lines, places, starts, ends, range(1, window)),
                ],
                ["doc_id", "text_hash", "mark", "line", "above", "below"],
            )

    id_type = hashed.schema["doc_id"].dataType.simpleString()
    return hashed.select("doc_id", "text_hash", "lines", "gone").mapInArrow(
        select,
        f"doc_id {id_type}, text_hash bigint, mark bigint, line bigint, above array<bigint>, below array<bigint>",
    )


def _agreeing(one: str, other: str) -> Column:
    """How many leading elements two arrays have in common; NULL agrees with nothing."""
    equal = F.zip_with(one, other, lambda left, right: F.coalesce(left == right, F.lit(False)))
    first_difference = F.array_position(equal, F.lit(False))
    return F.when(first_difference > 0, first_difference - 1).otherwise(F.size(equal))


def _later_runs(found: DataFrame) -> DataFrame:
    """Lines (``line``) of the runs around fingerprints that stand at an earlier place too."""
    found = found.checkpoint()
    place = F.struct("doc_id", "text_hash", "line")
    firsts = (
        found.groupBy("mark")
        .agg(F.min(F.struct(place.alias("place"), "above", "below")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("mark", "first")
        .checkpoint()
    )
    later = found.join(firsts, "mark").where(place != F.col("first.place"))
    run = F.sequence(
        F.col("line") - _agreeing("above", "first.above"), F.col("line") + _agreeing("below", "first.below")
    )
    return later.select("doc_id", "text_hash", F.explode(run).alias("line"))


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Numbers of the lines to delete: ``doc_id``, ``text_hash``, ``repeats``; texts without any are left out.

    Lines are numbered from 0; lines without a word do not count. The first occurrence is the one with the
    smallest ``doc_id``, NULL before all others, then the smallest text hash and line number.
    Rows that repeat an id and its text count as one document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = line_hashes(docs).withColumn("gone", F.array().cast("array<bigint>")).checkpoint()
    document = ["doc_id", "text_hash"]
    in_runs = _later_runs(_fingerprints(hashed, window)).distinct().checkpoint()
    covered = in_runs.groupBy(*document).agg(F.collect_list("line").alias("lines_gone"))
    same = F.col("hashed.doc_id").eqNullSafe(F.col("covered.doc_id")) & (
        F.col("hashed.text_hash") == F.col("covered.text_hash")
    )
    rest = hashed.alias("hashed").join(covered.alias("covered"), same, "left").select(
        "hashed.doc_id", "hashed.text_hash", "lines", F.coalesce("lines_gone", "gone").alias("gone")
    )
    alone = _later_runs(_fingerprints(rest, 1))
    return in_runs.unionByName(alone).groupBy(*document).agg(F.collect_set("line").alias("repeats"))


def _without_lines(texts: pd.Series, repeats: pd.Series) -> pd.Series:
    def shorten(text: str, gone: set[int]) -> str:
        kept, number = [], 0
        for line in text.split("\n"):
            has_word = bool(line.strip(WHITE_SPACE))
            if not (has_word and number in gone):
                kept.append(line)
            number += has_word
        return "\n".join(kept)

    return pd.Series(
        [text if gone is None else shorten(text, set(gone)) for text, gone in zip(texts, repeats)], dtype=object
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Delete repeated lines from ``text``; all columns and rows of ``docs`` stay.

    Every line deleted still stands somewhere in the corpus, but no longer here: texts in which
    repeated lines carry meaning, such as program code, suffer from it.
    A text of which nothing was new becomes empty, NULL stays NULL, and texts
    without repeats are returned as they are.
    """
    # Declared non-deterministic so that filters on the new text do not compute it again.
    without_lines = F.pandas_udf(_without_lines, StringType()).asNondeterministic()
    joined = join_rows(docs, repeated_lines(docs), "left").withColumn("text", without_lines("doc.text", "repeats"))
    return joined.select(F.col("doc").withField("text", F.col("text")).alias("doc")).select("doc.*")
