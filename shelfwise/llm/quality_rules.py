"""Judge documents by rules that vote, weighted by how reliable each rule proves to be.

A rule looks at one measure of a text and votes good or bad, or abstains where
the measure says little. No document needs to pass all rules. The accuracy of
each rule is estimated from how the rules agree over the whole corpus, by
expectation-maximisation over the counts of each combination of votes, and a
document's votes then give the probability that it is good.

Measures, votes and probabilities are Spark column expressions.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import stored
from shelfwise.llm.source_mixing import WHITE_SPACE

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
GOOD, BAD, ABSTAIN = 1, -1, 0
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """Votes bad from ``bad`` on and, where ``good`` is given, good up to it; else abstains."""

    name: str
    measure: str
    bad: float
    good: float | None = None


#: Most rules look for one fault and say nothing of texts without it.
RULES = (
    Rule("punctuation per character", "try_divide(n_marks, word_chars)", bad=0.1, good=0.06),
    Rule("symbols per word", "try_divide(n_symbols, n_words)", bad=0.1),
    Rule("capitals per character", "try_divide(n_capitals, word_chars)", bad=0.4),
    Rule("exclamation marks per word", "try_divide(n_exclamations, n_words)", bad=0.1),
    Rule("distance of the mean word length from 6", "abs(try_divide(word_chars, n_words) - 6)", bad=5, good=2),
    Rule("repeated lines per line", "try_divide(n_dup_lines, n_lines)", bad=0.3),
    Rule("repeated words per word", "try_divide(n_repeat_words, n_words)", bad=0.3),
)


def _count_of(text: str, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(F.col(text), characters, ""))


def with_measures(rows: DataFrame) -> DataFrame:
    """Add the measures of column ``text`` (no NULLs) as columns, whole texts counted."""
    spaced = F.translate("text", WHITE_SPACE, " " * len(WHITE_SPACE))
    has_word = lambda line: F.length(F.translate(line, WHITE_SPACE, "")) > 0
    arrays = rows.withColumns(
        {
            "words": F.array_remove(F.split(spaced, " "), ""),
            "lines": F.filter(F.split("text", "\n"), has_word),
        }
    )
    words = F.col("words")
    triple = lambda at: F.struct(
        F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)).alias("hash"), at.alias("at")
    )
    windows = arrays.withColumn(
        "windows",
        F.when(F.size("words") > 2, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), triple))),
    )
    sorted_windows = F.col("windows")
    is_repeated = lambda window, at: F.coalesce(
        F.get(sorted_windows, at - 1)["hash"] == window["hash"], F.lit(False)
    ) | F.coalesce(F.get(sorted_windows, at + 1)["hash"] == window["hash"], F.lit(False))
    repeated = windows.withColumn(
        "repeated", F.sort_array(F.transform(F.filter("windows", is_repeated), lambda window: window["at"]))
    )
    steps = F.zip_with(
        F.col("repeated"),
        F.slice("repeated", F.lit(2), F.greatest(F.size("repeated"), F.lit(1))),
        lambda at, following: F.least(F.coalesce(following - at, F.lit(3)), F.lit(3)),
    )
    covered = F.aggregate(steps, F.lit(0), lambda total, step: total + step)
    return repeated.withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.length(F.translate("text", WHITE_SPACE, "")).cast("bigint"),
            "n_symbols": _count_of("text", SYMBOLS).cast("bigint"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("bigint"),
            "n_lines": F.size("lines"),
            "n_capitals": _count_of("text", _CAPITALS),
            "n_exclamations": _count_of("text", "!"),
            "n_marks": _count_of("text", string.punctuation),
        }
    ).drop("words", "lines", "windows", "repeated")


def _votes() -> Column:
    def vote(rule: Rule) -> Column:
        measure = F.expr(rule.measure)
        votes = F.when(measure >= rule.bad, BAD)
        return (votes if rule.good is None else votes.when(measure <= rule.good, GOOD)).otherwise(ABSTAIN)

    return F.array(*(vote(rule) for rule in RULES))


@dataclass(frozen=True)
class Reliability:
    """What the corpus says about the rules: log-odds of good before any vote, and each vote's weight."""

    prior: float
    good_votes: tuple[float, ...]
    bad_votes: tuple[float, ...]

    def probability(self, votes: Column) -> Column:
        """Probability that a document with these votes is good."""
        odds = F.lit(self.prior)
        for at, (good, bad) in enumerate(zip(self.good_votes, self.bad_votes)):
            odds += F.when(votes[at] == GOOD, good).when(votes[at] == BAD, bad).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate_reliability(votes: list[tuple[tuple[int, ...], int]], passes: int = 50) -> Reliability:
    """Estimate rule accuracies from (votes, number of documents) without labels.

    Each rule starts out right nine times in ten, which also counts as ten
    documents of evidence per class. A rule is never taken to be wrong more often
    than right, so that good cannot trade places with bad.
    """
    n_rules = len(RULES)
    share, right_good, right_bad = 0.8, [0.9] * n_rules, [0.9] * n_rules

    def weights() -> Reliability:
        return Reliability(
            math.log(share / (1 - share)),
            tuple(math.log(good / (1 - bad)) for good, bad in zip(right_good, right_bad)),
            tuple(math.log((1 - good) / bad) for good, bad in zip(right_good, right_bad)),
        )

    for _ in range(passes):
        now = weights()
        total, total_good = 10.0, 8.0
        counts = {kind: [[9.0, 10.0] for _ in range(n_rules)] for kind in (GOOD, BAD)}
        for pattern, documents in votes:
            odds = now.prior + sum(
                now.good_votes[at] if vote == GOOD else now.bad_votes[at]
                for at, vote in enumerate(pattern)
                if vote != ABSTAIN
            )
            good = documents / (1 + math.exp(-odds))
            total, total_good = total + documents, total_good + good
            for at, vote in enumerate(pattern):
                if vote != ABSTAIN:
                    for kind, amount in ((GOOD, good), (BAD, documents - good)):
                        counts[kind][at][0] += amount * (vote == kind)
                        counts[kind][at][1] += amount
        share = min(max(total_good / total, 0.01), 0.99)
        right_good, right_bad = (
            [min(max(right / voted, 0.55), 0.99) for right, voted in counts[kind]] for kind in (GOOD, BAD)
        )
    return weights()


def _judged(docs: DataFrame, keep: list[Column]) -> DataFrame:
    """The columns ``keep`` and the measures, with ``base_failed``, ``quality`` and ``kept``."""
    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("text"))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    names = [name for name in texts.columns if name != "text"]
    measured = stored(
        with_measures(texts).select(*names, *_MEASURES, base_failed.alias("base_failed"), _votes().alias("votes")),
        "measured-documents",
    )
    combinations = measured.where(~F.col("base_failed")).groupBy("votes").count().collect()
    reliability = estimate_reliability([(tuple(row["votes"]), row["count"]) for row in combinations])
    judged = measured.withColumn("quality", reliability.probability(F.col("votes"))).drop("votes")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per document: ``doc_id``, ``text_hash``, the measures, ``base_failed`` (fewer
    than 50 words, or more than half of them in repeated three-word windows),
    ``quality`` (probability that the document is good) and ``kept``. A NULL text
    counts as empty. Repeated rows are judged alike; an empty table gives no rows.
    """
    return _judged(docs, [F.col("doc_id"), F.xxhash64("text").alias("text_hash")])


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns."""
    # Whole rows are stored with their measures, so no text is shuffled to meet its verdict.
    return _judged(docs, [F.struct("*").alias("doc")]).where("kept").select("doc.*")
