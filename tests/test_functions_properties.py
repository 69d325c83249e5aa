"""Column functions against plain-Python statements of the same rules, on generated odd text.

Each example is a batch of made-up strings drawn from digits, separators,
Unicode spaces and letters, evaluated in one Spark query.
"""

from __future__ import annotations

import datetime as dt
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions import (
    exact_tokens,
    parse_invoice_time,
    parse_release_date,
    strip_space,
)

SPACES = " \t  　"
ODD = st.text(alphabet=st.sampled_from(list("0123456789/:.,+-eE aA") + list(SPACES)), max_size=18)
ZERO_YEARS = st.sampled_from(["0000/1/1", "0000/12/31", "1/1/0000 0:00", "12/31/0000 23:59"])
DATEISH = st.builds(
    lambda y, m, d, pad, tail: f"{y:04d}/{m:0{pad}d}/{d:0{pad}d}{tail}",
    st.integers(1, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.sampled_from([1, 2]),
    st.sampled_from(["", "", " ", "x"]),
)
TIMEISH = st.builds(
    lambda m, d, y, h, mi: f"{m}/{d}/{y:04d} {h}:{mi:02d}",
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(1, 9999),
    st.integers(0, 25),
    st.integers(0, 61),
)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.out for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def py_decimal(s):
    if s is None or not re.fullmatch(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)", s):
        return None
    return float(s)


def py_release(s):
    m = re.fullmatch(r"([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", s or "")
    if not m:
        return None
    try:
        return dt.datetime(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def py_invoice(s):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})", s or "")
    if not m:
        return None
    try:
        return dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]))
    except ValueError:
        return None


def py_strip(s):
    return regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", s)


def py_tokens(s):
    out = []
    for piece in s.split(","):
        t = py_strip(piece)
        if t and t not in out:
            out.append(t)
    return out


def py_age(s):
    m = re.match(r"[0-9]+", s or "")
    return float(m.group(0)) if m else None


@SETTINGS
@given(st.lists(st.one_of(ODD, DATEISH, ZERO_YEARS), min_size=30, max_size=30))
def test_release_dates(spark, values):
    assert evaluate(spark, values, parse_release_date) == [py_release(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(ODD, TIMEISH, ZERO_YEARS), min_size=30, max_size=30))
def test_invoice_times(spark, values):
    assert evaluate(spark, values, parse_invoice_time) == [py_invoice(v) for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab ,") + list(SPACES)), max_size=14), min_size=30, max_size=30))
def test_tokens_and_strip(spark, values):
    assert evaluate(spark, values, strip_space) == [py_strip(v) for v in values]
    got = evaluate(spark, values, exact_tokens)
    assert [list(g) for g in got] == [py_tokens(v) for v in values]


GENRE_WORDS = ["Action", "Action RPG", "RPG", "Indie", "indie", "Ac", "", " ", "RPGRPG", "Adventure"]
GENRE_TEXT = st.lists(
    st.tuples(st.sampled_from(GENRE_WORDS), st.sampled_from(["", " ", " ", "\t"])), max_size=4
).map(lambda parts: ",".join(pad + word + pad for word, pad in parts))


def py_genre_counts(texts, substring):
    counts = {}
    present = [t for t in texts if t is not None]
    if substring:
        vocab = {py_strip(piece) for t in present for piece in t.split(",")}
        for token in vocab:
            counts[token] = sum(1 for t in present if token in t)
    else:
        for t in present:
            for token in py_tokens(t):
                counts[token] = counts.get(token, 0) + 1
    return counts


@SETTINGS
@given(st.lists(st.one_of(st.none(), GENRE_TEXT), min_size=1, max_size=25))
def test_genre_matching_against_brute_force(spark, texts):
    from shelfwise.operators import genres

    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, genre string")
    for mode, substring in ((genres.SUBSTRING, True), (genres.EXACT, False)):
        got = {r.genre: r.n for r in genres.count_by_genre(df, mode).collect()}
        assert got == py_genre_counts(texts, substring)
