"""Classifiers, URL rules and mixing against plain Python versions, on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import language_id, quality_classifier, source_mixing
from shelfwise.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls

ALPHABETS = {"aa": "abcde ", "bb": "cdefg ", "cc": "éèaüc ", "dd": "xyz,1 "}


def made_up(letters: random.Random, alphabet: str, size: int) -> str:
    return "".join(letters.choices(alphabet, k=size))


def test_document_vectors_match_plain_loops(spark):
    draw = random.Random(2)
    texts = [draw.choices(["sun", "moon", "12", "Tree", "!?", "élan", "rain"], k=draw.randrange(12)) for _ in range(40)]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(texts)], "doc_id bigint, text string")

    def word_hash(word: str) -> int:
        data = np.frombuffer(word.encode(), np.uint8)
        return int(quality_classifier._words(data, np.array([0, len(data)]))[0][0])

    def index_vector(word: str) -> np.ndarray:
        vector = np.zeros(quality_classifier.DIMENSIONS)
        for shift in (20, 28):
            part = word_hash(word) >> shift
            vector[part % quality_classifier.DIMENSIONS] += -1 if part >> 7 & 1 else 1
        return vector

    own: dict = defaultdict(lambda: np.zeros(quality_classifier.DIMENSIONS))
    for words in texts:
        for at, word in enumerate(words):
            for near in words[max(at - quality_classifier.REACH, 0) : at + quality_classifier.REACH + 1]:
                own[word] = own[word] + index_vector(near)
    unit = {word: vector / max(np.linalg.norm(vector), 1e-9) for word, vector in own.items()}
    found = quality_classifier.document_vectors(docs, quality_classifier.word_vectors(docs)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id]
        mean = np.mean([unit[word] for word in words], axis=0) if words else np.zeros(quality_classifier.DIMENSIONS)
        assert row.vector == pytest.approx(mean, abs=1e-5)


def plain_sequences(text: str) -> Counter:
    """Four-byte sequences, which may have two spaces in a row only at their end; everything but letters is a space."""
    data = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in f" {text.lower()}  ".encode())
    windows = (data[at : at + 4] for at in range(len(data) - 3))
    return Counter(window for window in windows if b"  " not in window[:3])


def test_languages_match_plain_sets_of_sequences(spark):
    letters = random.Random(6)
    known = [(n, made_up(letters, ALPHABETS[lang], 300), lang) for n, lang in enumerate(list(ALPHABETS) * 15)]
    mixed = [made_up(letters, letters.choice([*ALPHABETS.values(), "abcdefg ", "acéz "]), 80) for _ in range(150)]
    counts: dict = defaultdict(Counter)
    for _, text, lang in known:
        counts[lang] += plain_sequences(text)
    least = {lang: language_id.MIN_SHARE * own.total() for lang, own in counts.items()}
    common = {lang: {code for code, n in own.items() if n >= least[lang]} for lang, own in counts.items()}
    filters = language_id.learn_languages(spark.createDataFrame(known, "doc_id bigint, text string, lang string"))
    docs = spark.createDataFrame(list(enumerate(mixed)), "doc_id bigint, text string")
    for row in language_id.identify_languages(docs, filters).collect():
        own = plain_sequences(mixed[row.doc_id])
        shares = {lang: sum(n for code, n in own.items() if code in codes) / own.total() for lang, codes in common.items()}
        # The filters may take a few sequences for known ones.
        assert row.score == pytest.approx(max(shares.values()), abs=0.03)
        assert shares[row.lang_pred] >= max(shares.values()) - 0.03


def test_rules_match_a_plain_search(spark):
    draw = random.Random(8)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "org", "x.org"]
    paths = ["/", "/en/", "/en/us/", "/e"]
    chosen = {(draw.choice(hosts), draw.choice(paths)): draw.choice([ALLOW, BLOCK]) for _ in range(14)}
    rules = tuple(UrlRule(verdict, host, path) for (host, path), verdict in chosen.items())
    urls = [
        f"http{draw.choice(['', 's'])}://{draw.choice(['', 'www.', 'A.'])}{draw.choice([*hosts, 'net'])}"
        f"{draw.choice(['', '/', '/en', '/en/', '/en/us/x', '/EN/', '/e?/en/', '#/en/'])}"
        for _ in range(300)
    ]
    urls += ["http://a.com/" + "en/" * 20_000, "://", "a.com/en/", "", None, urls[0], urls[0]]
    rows = [(n % 300, url, "mine", "mine") for n, url in enumerate(urls)]
    # Two columns clash with names of the result; some ids repeat, and so do some rows.
    pages = spark.createDataFrame(rows + rows[:5], "page_id bigint, url string, host string, verdict string")

    def judge(url: str | None) -> tuple:
        _, mark, rest = (url or "").partition("://")
        rest = rest.split("?")[0].split("#")[0] if mark else ""
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fits = [rule for rule in rules if ("." + host).endswith("." + rule.host) and path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.name), default=None)
        return host, path, best and len(best.name), best and best.verdict

    found = Counter(
        (row.page_id, row.host, row.path, row.rule and len(row.rule), row.rule and row.verdict)
        for row in filter_urls(pages, rules).collect()
    )
    assert found == Counter((page, *judge(url)) for page, url, *_ in rows + rows[:5])


def test_targets_share_all_words_by_weight():
    draw = random.Random(3)
    for _ in range(300):
        sizes = {f"s{n}": draw.choice([0, 1, 7, 50, 1000, 90_000]) for n in range(draw.randrange(1, 9))}
        weights = source_mixing.rotating_weights(list(sizes))
        targets = source_mixing.target_words(sizes, weights)
        assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
        assert all(targets[source] <= 3 * size for source, size in sizes.items())
        # Sources below their limit get the same for each unit of weight; no source at its limit gets more than that.
        below = [targets[source] / weights[source] for source, size in sizes.items() if targets[source] < 3 * size]
        assert not below or max(below) == pytest.approx(min(below))
        assert all(targets[source] / weights[source] <= min(below, default=float("inf")) * (1 + 1e-9) for source in sizes)


def test_mix_takes_documents_in_the_order_of_their_places(spark):
    draw = random.Random(7)
    sources = ["big"] * 8 + ["small", None, "mid", "mid"]
    rows = [(n, "word " * draw.choice([0, 1, 5, 40, 3000]), draw.choice(sources)) for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    places = dict(docs.select("doc_id", source_mixing.place().alias("place")).collect())
    found = {row.doc_id: row for row in source_mixing.mix_sources(docs).collect()}
    for source in set(sources):
        own = sorted((places[n], n, len(text.split())) for n, text, of in rows if of == source)
        total, target = sum(size for *_, size in own), found[own[0][1]].target
        whole, left = divmod(target, total)
        for _, doc_id, size in own:
            # The document at which the budget ends is taken if at least half of it fits.
            taken = left > 0 and 2 * left >= size
            assert found[doc_id].source_size == total
            if size:
                assert found[doc_id].copies == whole + taken
            left = left - size if left >= size else 0
