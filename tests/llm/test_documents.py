"""Operators over documents, on small made-up tables and against brute-force versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, language_id, line_dedup, near_duplicates, quality_classifier, quality_rules
from shelfwise.llm import source_mixing, token_counts
from shelfwise.llm.components import connected_components, merge_labels

SCHEMA = "doc_id bigint, text string, lang string, source string, n_words string, row string"
WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("n", "r", "st", "la", "mi", "do")]


def sentence(seed: int, words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts, **columns):
    """A documents table whose last two columns clash with names that operators use."""
    rows = [(n, text, "aa", "s1", "mine", "mine") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """NULLs in every column, blank, very long and repeated texts, repeated rows."""
    texts = [None, "", " \n\t", "word", sentence(1), sentence(1), sentence(2) + "\n" + sentence(3), "x" * 300_000]
    docs = table(spark, [*texts, (sentence(4) + "\n") * 300])
    nulls = spark.createDataFrame([(None,) * 6, (None, sentence(5), None, None, None, None)], SCHEMA)
    return docs.unionByName(nulls).unionByName(docs.where("doc_id = 6")).checkpoint()


def operators(spark):
    bench = spark.createDataFrame([(1, sentence(3)), (2, None), (3, "")], "item_id bigint, text string")
    labels = spark.createDataFrame([(4, 1), (6, 0), (None, 1), (5, None)], "doc_id bigint, quality int")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return {
        "rules": (quality_rules.judge_quality, 1),
        "rules kept": (quality_rules.drop_low_quality, None),
        "lines": (line_dedup.drop_repeated_lines, 1),
        "near": (near_duplicates.near_duplicates, 1),
        "near kept": (near_duplicates.drop_near_duplicates, None),
        "leaks": (lambda docs: decontamination.find_contamination(docs, bench), None),
        "leaks dropped": (lambda docs: decontamination.drop_contaminated(docs, bench), None),
        "mix": (source_mixing.mix_sources, 1),
        "mix taken": (source_mixing.take_mix, None),
        "classifier": (lambda docs: quality_classifier.score_quality(docs, labels), 1),
        "languages": (lambda docs: language_id.identify_languages(docs, language_id.learn_languages(docs)), 1),
        "tokens": (lambda docs: token_counts.count_tokens(docs, vocabulary), 1),
    }


NAMES = ["rules", "rules kept", "lines", "near", "near kept", "leaks", "leaks dropped", "mix", "mix taken"]


@pytest.mark.parametrize("name", [*NAMES, "classifier", "languages", "tokens"])
def test_odd_and_empty_tables(spark, odd, name):
    operator, rows_each = operators(spark)[name]
    found = operator(odd).collect()
    assert len(found) == odd.count() if rows_each else len(found) <= 3 * odd.count()
    assert operator(odd.where("false")).collect() == []


def test_columns_with_clashing_names_stay(spark, odd):
    keeping = (quality_rules.drop_low_quality, line_dedup.drop_repeated_lines, near_duplicates.drop_near_duplicates)
    for operator in keeping:
        kept = operator(odd)
        assert kept.columns == odd.columns
        assert {row.row for row in kept.collect()} <= {"mine", None}


def test_measures_match_brute_force(spark):
    texts = [sentence(1) + "\n" + sentence(1) + "\n#a", "a b c a b c", "a a a a", "é*\x0bb\xa0c\n\n \nq\nq", "one two"]
    for row in quality_rules.judge_quality(table(spark, texts)).collect():
        text = texts[row.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {at + k for at in range(len(words) - 2) for k in range(3) if windows[tuple(words[at : at + 3])] > 1}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_rules_reject_junk_and_keep_prose(spark):
    prose = [sentence(seed, 80).capitalize() + "." for seed in range(60)]
    junk = [" ".join(word + "***" for word in sentence(seed, 80).split()) for seed in range(60, 70)]
    kept = {row.doc_id for row in quality_rules.judge_quality(table(spark, prose + junk)).where("kept").collect()}
    assert kept == set(range(60))


def test_fingerprint_is_a_majority_vote():
    text = "The cat  sat on the Mat and the cat sat"
    words = text.lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[at : at + 3]), 42) for at in range(len(words) - 2)]
    bits = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
    assert near_duplicates.fingerprint(text.encode()) % 2**64 == bits
    assert near_duplicates.fingerprint(b" \n") == 0


def test_links_connect_what_all_pairs_connect(spark):
    random_bits = np.random.default_rng(3)
    values = random_bits.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.uint64(1) << random_bits.integers(0, 64, (40, 12), dtype=np.uint64)
    chains = np.bitwise_xor.accumulate(np.concatenate([values[:, None], flips], axis=1), axis=1).ravel()
    marks = sorted(set(chains.view(np.int64).tolist()))
    group = {mark: mark for mark in marks}
    for one in marks:
        for other in marks:
            if (one ^ other).bit_count() <= 3 if (one ^ other) >= 0 else ((one ^ other) % 2**64).bit_count() <= 3:
                old, new = group[one], group[other]
                group = {mark: new if root == old else root for mark, root in group.items()}
    edges = near_duplicates.fingerprint_links(spark.createDataFrame([(mark,) for mark in marks], "fingerprint bigint"))
    for limit in (0, 100_000):
        roots = {row.node: row.root for row in connected_components(edges, limit).collect()}
        pairs = Counter((group[mark], roots.get(mark, mark)) for mark in marks)
        assert len(pairs) == len(set(group.values())) == len({root for _, root in pairs})


@pytest.mark.parametrize("max_meeting", [4096, 20])
def test_only_fingerprints_that_share_parts_are_compared(spark, monkeypatch, max_meeting):
    numbers = np.random.default_rng(5)
    marks = numbers.integers(-(2**63), 2**63, 3000)
    # One crowd of fingerprints that agree in their upper 40 bits.
    marks[:60] = (marks[0] >> 24 << 24) | numbers.integers(0, 1 << 24, 60)
    near = marks[100:200] ^ ((1 << 40) + 5)
    marks = np.unique(np.concatenate([marks, near]))
    distance = np.bitwise_count(marks.view(np.uint64)[:, None] ^ marks.view(np.uint64))
    one, other = np.nonzero(distance <= 3)
    wanted = merge_labels(np.arange(len(marks)), one, other)
    compared = []
    whole = near_duplicates._links_by_tiles
    monkeypatch.setattr(near_duplicates, "_links_by_tiles", lambda rows, bits: compared.append(rows.count()) or whole(rows, bits))
    table = spark.createDataFrame([(int(mark),) for mark in marks], "fingerprint bigint")
    edges = near_duplicates.fingerprint_links(table, 3, max_meeting).collect()
    ends = np.searchsorted(marks, np.array([tuple(edge) for edge in edges]).reshape(-1, 2).T)
    assert np.array_equal(merge_labels(np.arange(len(marks)), *ends), wanted)
    assert compared == ([60] if max_meeting == 20 else [])


def test_tiles_travel_once_for_many_others(spark):
    tiles = spark.range(64).select(F.col("id").alias("tile"), F.array(F.lit(5)).alias("counts"), F.lit(b"x").alias("members"))
    meetings = near_duplicates.tile_meetings(tiles, 3).collect()
    pairs = [tuple(pair) for row in meetings for pair in row.pairs]
    assert sorted(pairs) == [(a, b) for a in range(64) for b in range(a, 64)]
    assert sum(len(row.left) + len(row.right) for row in meetings) == 10 * 32


def test_copies_follow_the_source_of_each_row(spark):
    rows = [(n, sentence(n), source) for n in range(400) for source in ("a", "b")] + [(n, sentence(n), "b") for n in range(400, 4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = dict(source_mixing.take_mix(docs, {"a": 1.0, "b": 40.0}).groupBy("source").count().collect())
    assert 80 <= taken["a"] <= 130 and sum(taken.values()) == pytest.approx(len(rows), rel=0.02)


def test_every_group_keeps_a_document_when_ids_repeat_or_are_null(spark):
    texts = [sentence(seed) for seed in range(40, 46)]
    ids = [None, None, 1, 1, 1, 2]
    rows = [(doc_id, text) for doc_id, text in zip(ids, texts)] + [(7, texts[0]), (3, texts[2]), (None, texts[5])]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(row.text for row in kept) == sorted(texts)
    assert {row.text: row.doc_id for row in kept} == dict(zip(texts, [7, None, 1, 1, 1, 2]))


def test_contamination_matches_every_window(spark):
    items = [sentence(100 + n, 30) for n in range(6)] + ["short item here"]
    edits = random.Random(5)
    texts = []
    for number in range(60):
        words = items[number % 7].split()
        for _ in range(edits.randrange(3)):
            words[edits.randrange(len(words))] = "changed"
        texts.append(sentence(number, 20) + " " + " ".join(words).upper() + ", " + sentence(number + 500, 20))
    items.append(sentence(110, 59))
    words = items[-1].split()
    for moved in (2, 9, 30, 50, 57):
        texts.append(" ".join([sentence(moved, 20), *words[-moved:], *words[:-moved], sentence(moved + 500, 20)]))
        texts.append(" ".join([*words[-moved:], *words[:-moved - 3]]))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = decontamination.find_contamination(table(spark, texts), bench).collect()
    expected = set()
    for doc, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", text.lower())
        for item, passage in enumerate(items):
            own = passage.split()
            size = min(5, len(own))
            shingles = lambda part: Counter(tuple(part[at : at + size]) for at in range(len(part) - size + 1))
            wanted = shingles(own)
            for at in range(max(len(words) - len(own), 0) + 1):
                window = shingles(words[at : at + len(own)])
                if (window & wanted).total() >= 0.8 * (window | wanted).total():
                    expected.add((doc, item))
    assert {(row.doc_id, row.item_id) for row in rows} == expected
    assert {item for _, item in expected} == set(range(len(items)))


def test_items_found_do_not_depend_on_the_size_of_the_benchmark(spark):
    passage, other = sentence(200, 40), sentence(201, 25)
    spelled = [passage, passage.replace(" ", ", "), passage.upper() + "!", passage, "-" + other, other, None, "?!"]
    bench = spark.createDataFrame(list(zip([3, 1, None, 3, 2, 2, 9, 8], spelled)), "item_id bigint, text string")
    docs = table(spark, [sentence(1, 9) + " " + passage, other, sentence(2)])
    for part_characters in (8_000_000, 50, 1):
        rows = decontamination.find_contamination(docs, bench, part_characters).collect()
        assert sorted((row.doc_id, row.item_id or 0) for row in rows) == [(0, 0), (0, 1), (0, 3), (1, 2)]


def test_only_later_repeats_of_lines_go(spark):
    shared, other = sentence(7, 30), sentence(8, 10) + "\n\n" + sentence(9, 10)
    texts = [shared + "\nfirst", "second\n" + shared + "\nlast", other, "own\n" + other + "\nend", "first", "a\nb"]
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: "second\nlast", 2: other, 3: "own\n\nend", 4: "", 5: "a\nb"}


def test_repeated_lines_go_whatever_their_length_and_neighbours(spark):
    lines = [sentence(30 + words, words) for words in (1, 2, 7, 8, 12, 15, 16)]
    texts = ["\n".join(lines), *(f"before {n}\n {line}\nafter {n}" for n, line in enumerate(lines)), "x\ny\nx"]
    found = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 8: "x\ny"} | {n + 1: f"before {n}\nafter {n}" for n in range(len(lines))}


def test_first_occurrence_of_every_line_stays(spark):
    choices = random.Random(9)
    lines = [sentence(seed, choices.choice([1, 2, 9, 30])) for seed in range(60)] + ["", " "]
    passages = [choices.choices(lines, k=size) for size in (2, 3, 4, 5, 9, 20)]
    texts = []
    for number in range(150):
        parts = [choices.choices(lines, k=choices.randrange(4)) + [f"own {number} {n}"] for n in range(3)]
        texts.append("\n".join(sum(parts, []) + choices.choice(passages)))
    known, expected = set(), {}
    for number, text in enumerate(texts):
        kept = []
        for line in text.split("\n"):
            if not line.strip() or line not in known:
                kept.append(line)
            known.add(line)
        expected[number] = "\n".join(kept)
    found = line_dedup.drop_repeated_lines(table(spark, texts)).collect()
    assert {row.doc_id: row.text for row in found} == expected


def test_windows_select_the_same_lines_in_every_copy():
    hashes = np.random.default_rng(2).integers(0, 9, 300)
    run = hashes[100:140]
    copies = np.concatenate([hashes, run[::-1], run])
    alone = line_dedup.winnow(run, np.full(40, 40), 4)
    chosen = line_dedup.winnow(copies, np.repeat([300, 340, 380], [300, 40, 40]), 4)
    assert set(alone + 340) <= set(chosen) and set(alone[3:-3] + 100) <= set(chosen)
    assert np.diff(alone).max() <= 4 and len(chosen) < len(copies)


def test_mix_meets_targets(spark):
    rows = [(n, sentence(n, 5 + n % 20), f"s{n % 7 if n % 3 else 0}") for n in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = source_mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").checkpoint()
    taken = F.sum(F.col("size") * F.col("copies")).alias("taken")
    totals = mixed.groupBy("source").agg(taken, F.max("target").alias("t"))
    assert all(abs(row.taken - row.t) <= 25 for row in totals.collect())
    assert mixed.agg(F.max("copies")).first()[0] <= 3


def test_targets_stop_at_three_times_the_source():
    sizes = {"a": 900, "b": 50, None: 50}
    targets = source_mixing.target_words(sizes, source_mixing.rotating_weights(list(sizes)))
    assert targets == {"a": 700.0, "b": 150.0, None: 150.0}


def test_token_counts_match_greedy_cutting():
    vocabulary = {bytes([byte]) for byte in range(256)} | {b"ab", b"abcd", b"bc", b"cde", b"de", b"bcdex", b" a"}
    counter = token_counts.PieceCounter(vocabulary)
    letters = random.Random(1)
    for _ in range(2000):
        word = "".join(letters.choices(" abcdexé", k=letters.randrange(40)))
        rest, pieces = word.encode(), 0
        while rest:
            size = max(end for end in range(1, 7) if rest[:end] in vocabulary)
            rest, pieces = rest[size:], pieces + 1
        assert counter[word] == pieces


def test_held_out_languages_and_quality(spark, mid_dir):
    docs = spark.read.parquet(os.path.join(mid_dir, "documents.parquet"))
    held = F.col("doc_id") % 4 == 0
    filters = language_id.learn_languages(docs.where(~held))
    found = language_id.identify_languages(docs.where(held), filters).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    scores = quality_classifier.score_quality(docs, labels.where(~held)).join(labels.where(held), "doc_id")
    right = (F.col("score") >= 0.5) == (F.col("quality") == 1)
    assert scores.agg(F.avg(right.cast("int"))).first()[0] > 0.85
