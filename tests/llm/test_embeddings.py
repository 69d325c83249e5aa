"""Hard negatives and whitening, against brute-force versions on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import hard_negatives, whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string, anchors string"


def vectors(seed: int, rows: int, dims: int, hot: float = 0.0) -> list[tuple]:
    """Normal vectors; a share ``hot`` of them repeats one vector and label."""
    numbers = np.random.default_rng(seed)
    found = numbers.normal(scale=0.3, size=(rows, dims)).astype(np.float32)
    labels = numbers.integers(0, 3, rows)
    same = numbers.random(rows) < hot
    found[same], labels[same] = found[0], labels[0]
    return [(n, row.tolist(), int(label), "mine", None) for n, (row, label) in enumerate(zip(found, labels))]


ODD = [
    (None, [0.1] * 5, 1, None, None),
    (1000, None, 1, None, None),
    (1001, [0.1, None, 0.1], 1, None, None),
    (1002, [0.1, math.nan, 0.1], 1, None, None),
    (1003, [math.inf] * 5, 1, None, None),
    (1010, [0.5] * 5, None, None, None),
]


def mined_by_hand(rows, step: int) -> set[tuple]:
    finite = [row for row in rows if None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])]
    whole = [(row[0], row[2], [math.floor(256 * x) for x in row[1]]) for row in finite]
    found = set()
    for anchor, label, own in whole:
        if anchor % step:
            continue
        scores = sorted((-sum(map(int.__mul__, own, other)), n, kind) for n, kind, other in whole)
        alike = [(-s, n) for s, n, kind in scores if kind == label and n != anchor][:5]
        for highest, positive in alike:
            near = [(n, -s) for s, n, kind in scores if kind != label and 80 * highest <= -100 * s <= 100 * highest]
            found |= {(anchor, positive, at + 1, n, highest, s) for at, (n, s) in enumerate(near[:5])}
    return found


@pytest.mark.parametrize("rows", [vectors(1, 400, 13) + ODD, vectors(2, 300, 16, hot=0.4), vectors(3, 4, 3)])
def test_hard_negatives_match_brute_force(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert len(mined) == len(set(mined))
    assert set(map(tuple, mined)) == mined_by_hand(rows, 10)


def test_anchors_repeated_for_every_slice_are_not_sent_to_all_tasks(spark):
    table = spark.createDataFrame(vectors(4, 300, 8), SCHEMA)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert mined.collect()
    plan = mined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_scores_are_exact_for_large_and_unlike_vectors():
    numbers = np.random.default_rng(5)
    for largest, dims in ((1, 8), (300, 24), (2**20, 16), (2**28, 8)):
        anchors, rows = (numbers.integers(-largest, largest + 1, (size, dims)) for size in (7, 600))
        scores = hard_negatives.inner_products(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
        assert np.array_equal(scores, anchors @ rows.T)


def test_no_vectors_and_repeated_rows(spark):
    rows = spark.createDataFrame(vectors(1, 40, 8), SCHEMA)
    every = F.col("vec_id") % 10 == 0
    assert hard_negatives.mine_hard_negatives(rows.where("false"), every).collect() == []
    assert hard_negatives.mine_hard_negatives(rows.where("vec_id = 0"), every).collect() == []
    twice = hard_negatives.mine_hard_negatives(rows.unionByName(rows), every)
    assert twice.where("positive_id = anchor_id").count() == 0
    assert twice.groupBy("anchor_id", "positive_id", "rank").count().where("count > 2").count() == 0


def whole_vectors(spark, rows):
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    return spark.createDataFrame(rows, SCHEMA).select("vec_id", steps.alias("vector"))


@pytest.mark.parametrize("hot", [0.0, 0.5])
def test_whitening_matches_direct_eigenvectors(spark, hot):
    rows = vectors(4, 500, 12, hot)
    # The last dimensions repeat one another, and one is constant.
    rows = [(n, [*v[:10], v[0], 0.25], label, None, None) for n, v, label, *_ in rows]
    table = whole_vectors(spark, rows)
    distinct = whitening.distinct_vectors(table)
    fit = whitening.fit_whitening(distinct, 16)
    x = np.unique(np.floor(np.array([row[1] for row in rows], np.float32).astype(float) * 64).astype(int), axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.n == len(x) and len(fit.variances) == 10
    assert np.allclose(fit.variances, values[::-1][:10], rtol=1e-10)
    assert np.allclose(np.abs(np.diag(fit.components.T @ directions[:, ::-1][:, :10])), 1, atol=1e-10)
    assert whitening.identity_error(distinct, fit) < 1e-9
    assert math.isclose(fit.total_variance, np.trace(np.cov(x.T, bias=True)))
    found = {row.vec_id: row.whitened for row in whitening.whiten(table, fit).collect()}
    assert len(found) == 500 and found[0] == pytest.approx(fit.apply(np.array([table.first().vector]))[0])


def test_whitening_of_few_or_no_vectors(spark):
    rows = [*vectors(6, 1, 4), (7, None, 1, None, None)]
    for some, n, expected in ((rows, 1, [[], None]), (rows[1:], 0, [None]), ([], 0, [])):
        table = whole_vectors(spark, some)
        distinct = whitening.distinct_vectors(table)
        fit = whitening.fit_whitening(distinct, 3)
        assert (fit.n, len(fit.variances), whitening.identity_error(distinct, fit)) == (n, 0, 0.0)
        assert [row.whitened for row in whitening.whiten(table, fit).orderBy("vec_id").collect()] == expected
