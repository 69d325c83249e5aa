"""Suffix sorting and the deletion of repeated passages, against brute-force versions on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import repeated_passages
from shelfwise.llm.suffix_sort import sort_suffixes

SCHEMA = "doc_id bigint, text string, n_bytes string, anchor string"


def made_up(letters: random.Random, size: int, alphabet: str = "abcdefgh é") -> str:
    return "".join(letters.choices(alphabet, k=size))


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefgé"])
def test_suffixes_are_in_order(alphabet):
    letters = random.Random(4)
    for depth in (1, 3, 8, 9, 24, 25, 40, 100) * 6:
        data = made_up(letters, 100 + letters.randrange(300), alphabet).encode()
        data += data[: letters.randrange(len(data))] + data
        starts = np.array([at for at in range(len(data) - depth + 1) if letters.random() < 0.8])
        suffixes, new = sort_suffixes(np.frombuffer(data, np.uint8), starts, depth)
        prefixes = [data[at : at + depth] for at in suffixes]
        assert sorted(suffixes) == starts.tolist()
        assert prefixes == sorted(prefixes)
        assert new.tolist() == [not at or prefixes[at] != prefixes[at - 1] for at in range(len(prefixes))]


def kept_by_hand(texts: list[str | None], length: int) -> list[tuple[bytes, int]]:
    every = [(text or "").encode() for text in texts]
    counts = Counter(text[at : at + length] for text in every for at in range(len(text) - length + 1))
    found = []
    for text in every:
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if counts[text[at : at + length]] > 1:
                gone[at : at + length] = b"\1" * length
        spans = sum(gone[at] and not (at and gone[at - 1]) for at in range(len(gone)))
        found.append((bytes(byte for byte, out in zip(text, gone) if not out), spans))
    return found


def shared_texts(seed: int) -> list[str | None]:
    letters = random.Random(seed)
    passages = [made_up(letters, size) for size in (30, 39, 40, 41, 70, 200, 900)]
    texts: list[str | None] = [None, "", "short", "x" * 500, "xy" * 60, passages[6], passages[6], passages[5] * 3]
    for _ in range(80):
        parts = []
        for passage in letters.choices(passages, k=letters.randrange(4)):
            cut = letters.randrange(len(passage))
            parts += [made_up(letters, letters.randrange(60)), letters.choice([passage, passage[cut:], passage[:cut]])]
        texts.append("".join([*parts, made_up(letters, letters.randrange(90))]))
    return texts


@pytest.mark.parametrize("max_group", [1, 5, 4096])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, max_group):
    monkeypatch.setattr(repeated_passages, "_STRIP", 256 if max_group == 5 else 1 << 20)
    texts = shared_texts(max_group)
    table = spark.createDataFrame([(n, text, "mine", "mine") for n, text in enumerate(texts)], SCHEMA)
    rows = {row.doc_id: row for row in repeated_passages.drop_repeated_passages(table, 40, max_group).collect()}
    assert [(bytes(rows[n].kept), rows[n].n_spans) for n in range(len(texts))] == kept_by_hand(texts, 40)
    for n, text in enumerate(texts):
        assert rows[n].n_bytes == len((text or "").encode()) == rows[n].n_removed + len(rows[n].kept)


def test_empty_tables_null_ids_and_repeated_rows(spark):
    text = made_up(random.Random(1), 3000)
    table = spark.createDataFrame([(None, text, None, None), (5, text[:90] + "é" * 200, None, None)] * 2, SCHEMA)
    assert repeated_passages.drop_repeated_passages(table.where("false")).collect() == []
    rows = repeated_passages.drop_repeated_passages(table).collect()
    assert [(row.n_spans, bytes(row.kept)) for row in rows] == [(1, b"")] * 4
