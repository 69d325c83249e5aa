"""Find documents that hold passages of a benchmark.

A document is contaminated by a benchmark item if some window of it, as many
words long as the item, has a weighted similarity of at least 0.8 with it: over
five-word shingles, the sum of the smaller counts by the sum of the larger ones.
Case and punctuation are ignored.

Only windows that hold enough shingles of items of their length can get there,
wherever those stand, so only those are looked at. Each gets a SimHash
fingerprint. An index over blocks of the fingerprints' bits finds every item
within ``MAX_DISTANCE`` bits: if two fingerprints are that near, at least one
block differs in no more than its share of them. The items found are then
compared shingle by shingle. At a similarity of 0.8 fingerprints differ in about
10 of 64 bits; more than 23 are some four and a half standard deviations away.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import byte_classes, shingle_hashes, stretch_hashes, stretches, text_blocks
from shelfwise.llm.rows import join_rows, stored

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 23
INDEX_BYTES = 8
#: Benchmark text held by a task at once; a larger benchmark is searched part by part.
PART_CHARACTERS = 8_000_000
_IN_WORD = byte_classes(letters=1, digits=1, other=1)
_FILTER_BITS = 22


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a block, and where each text's words begin (with the end of the last)."""
    starts, ends = stretches(_IN_WORD[data], offsets)
    return stretch_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def weighted_shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a passage and their counts; a shorter passage is one shingle."""
    return np.unique(shingle_hashes(words, min(SHINGLE_WORDS, len(words))), return_counts=True)


def simhashes(shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit fingerprint of each range of shingles, as rows of eight bytes; repeats count again."""
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64), axis=0, out=votes[1:])
    return np.packbits(2 * (votes[ends] - votes[starts]) > (ends - starts)[:, None], axis=1, bitorder="little")


def similarity(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller by the sum of the larger weights."""
    _, at_one, at_other = np.intersect1d(one[0], other[0], assume_unique=True, return_indices=True)
    shared = np.minimum(one[1][at_one], other[1][at_other]).sum()
    return float(shared / (one[1].sum() + other[1].sum() - shared))


class HammingIndex:
    """Finds all fingerprints within ``MAX_DISTANCE`` bits by looking up each of their bytes."""

    def __init__(self, fingerprints: np.ndarray):
        """Index fingerprints given as rows of eight bytes."""
        self._fingerprints = fingerprints
        values = np.arange(256, dtype=np.uint8)
        near = np.bitwise_count(values[:, None] ^ values) <= MAX_DISTANCE // INDEX_BYTES
        self._found = [
            [np.flatnonzero(near[value][fingerprints[:, block]]).astype(np.int32) for value in values]
            for block in range(INDEX_BYTES)
        ]

    def search(self, fingerprint: np.ndarray) -> np.ndarray:
        """Numbers of the fingerprints within the distance."""
        candidates = np.unique(np.concatenate([self._found[b][value] for b, value in enumerate(fingerprint)]))
        distances = np.bitwise_count(self._fingerprints[candidates] ^ fingerprint).sum(axis=1)
        return candidates[distances <= MAX_DISTANCE]


class Benchmark:
    """Benchmark passages ready to be searched for in blocks of text."""

    def __init__(self, texts: list[str]):
        """From the passages' texts, each with different words; those without words are never found."""
        passages = []
        for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            hashes, edges = _words(data, offsets)
            passages += [hashes[edges[row] : edges[row + 1]] for row in range(len(offsets) - 1)]
        self.shingles = [weighted_shingles(words) if len(words) else None for words in passages]
        sizes = np.array([len(words) for words in passages], np.int64)
        self._indexes = {}
        for length in np.unique(sizes[sizes > 0]).tolist():
            numbers = np.flatnonzero(sizes == length)
            own = [shingle_hashes(passages[number], min(SHINGLE_WORDS, length)) for number in numbers]
            ends = np.cumsum([len(part) for part in own])
            prints = simhashes(np.concatenate(own), np.append(0, ends[:-1]), ends)
            self._indexes[length] = (numbers, HammingIndex(prints))
        passages = [words for words in passages if len(words)]
        self._lengths = {}
        for size in {min(SHINGLE_WORDS, len(words)) for words in passages}:
            found = [
                (shingle_hashes(words, size), len(words))
                for words in passages
                if min(SHINGLE_WORDS, len(words)) == size
            ]
            hashes = np.concatenate([own for own, _ in found])
            lengths = np.concatenate([np.full(len(own), length) for own, length in found])
            rows = np.unique(np.rec.fromarrays([hashes, lengths]))
            maybe = np.zeros(1 << _FILTER_BITS, bool)
            maybe[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
            self._lengths[size] = (rows.f0.copy(), rows.f1.copy(), maybe)

    def windows(self, words: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Windows (item length, text, first word, end) with enough shingles of items of that length to match one.

        A text shorter than the item is one window.
        """
        found = [np.empty((4, 0), np.int64)]
        for size, (hashes, lengths, maybe) in self._lengths.items():
            shingles = shingle_hashes(words, size)
            at = np.flatnonzero(maybe[(shingles >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
            text = np.searchsorted(edges, at, side="right") - 1
            at, text = (part[at + size <= edges[text + 1]] for part in (at, text))
            low, high = (np.searchsorted(hashes, shingles[at], side=side) for side in ("left", "right"))
            repeat = high - low
            match = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat - low, repeat)
            at, text, length = np.repeat(at, repeat), np.repeat(text, repeat), lengths[match]
            order = np.lexsort((at, length))
            at, text, length = at[order], text[order], length[order]
            width = np.minimum(length, edges[text + 1] - edges[text])
            # Two passages of a and b shingles that share s have similarity s / (a + b - s).
            share = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
            needed = np.ceil(share * (width + length - 2 * size + 2) - 1e-6).astype(np.int64)
            # Each window is found once, from the first shared shingle in it.
            here = np.arange(len(at))
            last = here + needed - 1
            inside = last < len(at)
            last = np.where(inside, last, here)
            inside &= (text[last] == text) & (length[last] == length)
            follows = np.zeros(len(at), bool)
            follows[1:] = (text[1:] == text[:-1]) & (length[1:] == length[:-1])
            lowest = np.maximum(edges[text], at[last] + size - width)
            lowest = np.where(follows, np.maximum(lowest, at[here - 1] + 1), lowest)
            count = np.where(inside, np.maximum(np.minimum(at, edges[text + 1] - width) - lowest + 1, 0), 0)
            start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - lowest, count)
            text, length, width = (np.repeat(part, count) for part in (text, length, width))
            found.append(np.stack([length, text, start, start + width]))
        return np.unique(np.concatenate(found, axis=1), axis=1)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """For each (text, item) that matches, the best window: similarity, first word, words."""
        words, edges = _words(data, offsets)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        windows = self.windows(words, edges)
        groups = np.flatnonzero(np.any(np.diff(windows[:2], axis=1, prepend=-1), axis=0))
        for group in np.split(windows, groups[1:], axis=1) if len(groups) else []:
            length, text = group[:2, 0].tolist()
            numbers, index = self._indexes[length]
            own = words[edges[text] : edges[text + 1]]
            starts, ends = group[2:] - edges[text]
            size = min(SHINGLE_WORDS, length, len(own))
            prints = simhashes(shingle_hashes(own, size), starts, ends - size + 1)
            for start, end, mark in zip(starts.tolist(), ends.tolist(), prints):
                near = numbers[index.search(mark)].tolist()
                shingles = weighted_shingles(own[start:end]) if near else None
                for item in near:
                    alike = similarity(shingles, self.shingles[item])
                    if alike >= MIN_SIMILARITY and alike > best.get((text, item), (0.0,))[0]:
                        best[text, item] = (alike, start, end - start)
        return best


def find_contamination(docs: DataFrame, benchmark: DataFrame, part_characters: int = PART_CHARACTERS) -> DataFrame:
    """List every document and benchmark item that match.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``text_hash``, ``item_id``, ``similarity``,
    and the best window's ``first_word`` (from 0) and ``n_words``. Items with the same
    words each give a row; rows that repeat an item and its words count once. NULL and empty texts
    match nothing. Repeated document rows each give their own rows. A benchmark of more than
    ``part_characters`` is searched part by part, with the same result.
    """
    # What separates words is the same for the search, so items with the same words are alike.
    words = F.trim(F.regexp_replace(F.lower("text"), r"[\x00-/:-@\[-`{-\x7F]+", " "))
    items = benchmark.select(F.struct("item_id").alias("item"), words.alias("text")).where("text <> ''")
    # One row for each passage, so that a task compares it once whatever its number of ids.
    passages = items.groupBy("text").agg(F.sort_array(F.collect_set("item")).alias("items"))
    parts = (passages.agg(F.sum(F.length("text")).alias("n")).first()["n"] or 0) // part_characters + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    return reduce(
        DataFrame.unionByName, (_search_part(docs, passages.where(part == number)) for number in range(parts))
    )


def _search_part(docs: DataFrame, passages: DataFrame) -> DataFrame:
    rows = passages.orderBy("text").collect()
    shared = docs.sparkSession.sparkContext.broadcast(
        ([row["text"] for row in rows], [[item["item_id"] for item in row["items"]] for row in rows])
    )
    item_type = passages.schema["items"].dataType.elementType["item_id"].dataType
    columns = ["doc_id", "text_hash", "item_id", "similarity", "first_word", "n_words"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids = shared.value
        benchmark = Benchmark(texts)
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(2)):
                best = benchmark.search(data, offsets)
                found = [(first + text, item, *match) for (text, number), match in best.items() for item in ids[number]]
                if found:
                    owner, *others = map(pa.array, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(owner), batch.column(1).take(owner), *others], columns
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text")).mapInArrow(
        scan,
        f"doc_id {id_type}, text_hash bigint, item_id {item_type.simpleString()}, "
        "similarity double, first_word bigint, n_words bigint",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that match no benchmark item, with all their columns."""
    # Stored first: Spark then knows how few they are and needn't shuffle the texts.
    found = stored(find_contamination(docs, benchmark).select("doc_id", "text_hash").distinct(), "contaminated")
    return join_rows(docs, found, "left_anti").select("doc.*")
