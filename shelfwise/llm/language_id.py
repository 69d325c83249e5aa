"""Tell the language of a text from its character sequences.

For each language a Bloom filter holds its common sequences of four bytes. The
filters are bit-sliced: each slot is a mask with one bit per language, so the
slots of a sequence, combined by AND, name at once all languages that have it.
A text goes to the language that has the largest share of its sequences, after
the share expected from false positives is taken out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.blocks import byte_classes, mix, text_blocks
from shelfwise.storage import ensure_checkpoint_dir

#: A sequence is common in a language if it makes up this share; so a filter holds 20,000 at most.
MIN_SHARE = 1 / 20_000
SLOTS = 1 << 20
HASHES = 2
MASK_BITS = 64
UNKNOWN = "und"
_SPACE = 32
_LETTERS = byte_classes(letters=1, other=1) > 0


def _padded(text: str = "text") -> Column:
    """Lower case, with room for a sequence at both ends."""
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit("  ")).alias("padded")


def sequences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each four-byte sequence of a block as a number, and the row it is from; other bytes than letters are spaces."""
    if len(data) < 4:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    letters = np.where(_LETTERS[data], data, np.uint8(_SPACE))
    spaces = letters == _SPACE
    gaps = spaces[:-1] & spaces[1:]
    usable = ~(gaps[:-2] | gaps[1:-1])
    for back in range(1, 4):
        cut = offsets[1:] - back
        usable[cut[(cut >= 0) & (cut < len(usable))]] = False
    at = np.flatnonzero(usable)
    codes = np.zeros(len(at), np.uint64)
    for place in range(4):
        codes = (codes << np.uint64(8)) | letters[at + place]
    return codes, np.searchsorted(offsets, at, side="right") - 1


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    hashes = mix(codes + np.uint64(1))
    return [((hashes >> np.uint64(24 * turn)) % np.uint64(SLOTS)).astype(np.int64) for turn in range(HASHES)]


@dataclass(frozen=True)
class LanguageFilters:
    """Learned languages, most frequent first; per 64 of them one table of masks; each filter's false positive rate."""

    languages: tuple[str, ...]
    masks: tuple[np.ndarray, ...]
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """From each language's common sequences."""
        masks = tuple(np.zeros(SLOTS, np.uint64) for _ in range(0, len(grams), MASK_BITS))
        filled = np.zeros(len(grams))
        for number, codes in enumerate(grams.values()):
            bit = np.uint64(1 << (number % MASK_BITS))
            for slots in _slots(codes.astype(np.uint64)):
                masks[number // MASK_BITS][slots] |= bit
            filled[number] = np.count_nonzero(masks[number // MASK_BITS] & bit) / SLOTS
        return cls(tuple(grams), masks, filled**HASHES)

    def shares(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For every text (row) and language (column), the share of sequences the language has, 0 to 1."""
        codes, rows = sequences(data, offsets)
        texts = len(offsets) - 1
        counts = np.maximum(np.bincount(rows, minlength=texts), 1)
        slots = _slots(codes)
        shares = np.zeros((texts, len(self.languages)))
        for number in range(len(self.languages)):
            if number % MASK_BITS == 0:
                table = self.masks[number // MASK_BITS]
                found = np.bitwise_and.reduce([table[slot] for slot in slots])
            has = rows[(found >> np.uint64(number % MASK_BITS)) & np.uint64(1) == 1]
            shares[:, number] = np.bincount(has, minlength=texts) / counts
        return np.clip((shares - self.false_positives) / (1 - self.false_positives), 0, 1)


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    merged, places = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(places, np.concatenate(counts), len(merged)).astype(np.int64)


def count_sequences(docs: DataFrame) -> DataFrame:
    """Count the sequences of each language: ``lang``, ``code``, ``n``; rows without a language are left out."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages: dict[str, int] = {}
        keys, counts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for batch in batches:
            own = np.array([languages.setdefault(lang, len(languages)) for lang in batch.column(0).to_pylist()])
            for first, data, offsets in text_blocks(batch.column(1)):
                codes, rows = sequences(data, offsets)
                found, often = np.unique(
                    codes | (own[first + rows].astype(np.uint64) << np.uint64(32)), return_counts=True
                )
                keys.append(found)
                counts.append(often)
                if len(keys) > 32:
                    keys, counts = ([part] for part in _merge(keys, counts))
        merged, total = _merge(keys, counts)
        names = pa.array(list(languages), pa.string())
        yield pa.RecordBatch.from_arrays(
            [
                names.take(pa.array((merged >> np.uint64(32)).astype(np.int64))),
                pa.array((merged & np.uint64(0xFFFFFFFF)).astype(np.int64)),
                pa.array(total),
            ],
            ["lang", "code", "n"],
        )

    known = docs.where(F.col("lang").isNotNull()).select("lang", _padded())
    partial = known.mapInArrow(scan, "lang string, code bigint, n bigint")
    return partial.groupBy("lang", "code").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> LanguageFilters:
    """Learn every language in ``lang`` from all rows of ``docs`` (``text`` and ``lang``) that have one.

    The driver gets the common sequences only, at most ``1 / MIN_SHARE`` for each language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counts = count_sequences(docs).checkpoint()
    totals = {
        row["lang"]: row["total"] for row in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()
    }
    if not totals:
        return LanguageFilters.build({})
    known = docs.sparkSession.createDataFrame(list(totals.items()), "lang string, total bigint")
    frequent = counts.join(F.broadcast(known), "lang").where(F.col("n") >= MIN_SHARE * F.col("total"))
    common = frequent.select("lang", "code").toPandas().groupby("lang")["code"]
    ordered = sorted(totals, key=lambda lang: (-totals[lang], lang))
    none = np.empty(0, np.uint64)
    codes = {lang: own.to_numpy(np.uint64) for lang, own in common}
    return LanguageFilters.build({lang: codes.get(lang, none) for lang in ordered})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``lang_pred`` and ``score`` (the share of the text's sequences the
    language has), one row per input row. Texts that are NULL or hold no letter
    get ``und`` and 0, and so do all texts if no language was learned. Among
    equal languages the one with more training text wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*shared.value.languages, UNKNOWN]
        for batch in batches:
            best, score = [np.empty(0, np.int64)], [np.empty(0)]
            for _, data, offsets in text_blocks(batch.column(2)):
                shares = shared.value.shares(data, offsets)
                best.append(shares.argmax(axis=1))
                score.append(shares.max(axis=1))
            known = batch.column(1).to_numpy(zero_copy_only=False)
            best, score = np.concatenate(best), np.where(known, np.concatenate(score), 0.0)
            languages = pa.array(names, pa.string()).take(pa.array(np.where(known, best, len(names) - 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), languages, pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not filters.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", has_letter.alias("has_letter"), _padded()).mapInArrow(
        scan, f"doc_id {id_type}, lang_pred string, score double"
    )
