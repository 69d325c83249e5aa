"""Genre analyses: tokens, vocabulary and per-token measures.

A title's genre is comma-separated text such as ``"Action, Indie"``. Tokens
are the pieces stripped of Unicode white space. Two ways of assigning a
title to a token are supported:

* ``exact``: the title has the token as one of its non-empty pieces, counted
  once per title.
* ``substring``: the title's genre text contains the token anywhere, case
  sensitively. So ``'RPG'`` matches ``'Action RPG'``, and the empty token
  (present when some genre has an empty piece) matches every non-NULL genre.

Plan shape, in both modes: rows are first aggregated by whole genre text with
additive partial measures (map-side combined, so a hot genre costs no skew).
Only then are the distinct genre texts expanded into tokens. Substring mode
expands each distinct text into the substrings of its pieces and equi-joins
them with the token vocabulary. A token holds no comma, so this is exact
containment, with no nested-loop join, no driver-side loop, and a cost linear
in the number of distinct genre texts. Spark broadcasts the vocabulary when
its runtime size allows and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.tokens import exact_tokens, raw_pieces, stripped_pieces
from shelfwise.storage import ensure_checkpoint_dir

EXACT = "exact"
SUBSTRING = "substring"

# The six genres the store's market report names.
NAMED_GENRES = ["Action", "Simulation", "Adventure", "Strategy", "Indie", "Casual"]


def _data() -> Column:
    return F.col("data")


def _genre(raw: DataFrame) -> Column:
    return _data().getField("genre") if "data" in raw.columns else F.col("genre")


def split_explode(df: DataFrame, column: str = "genre", sep: str = ",") -> DataFrame:
    """One row per piece of a delimited text column, spaces and empty pieces kept.

    Keeps the input columns and adds ``position`` (0-based) and ``token``.
    NULL text gives no row.
    """
    return df.select("*", F.posexplode(raw_pieces(column, sep)).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def split_genre_tokens(raw: DataFrame) -> DataFrame:
    """id, whole genre text, piece position and the piece as written."""
    genres = raw.select("id", _data().getField("genre").alias("genre"))
    return split_explode(genres, "genre").select("id", "genre", "position", "token")


def token_vocabulary(df: DataFrame, column: Column | None = None) -> DataFrame:
    """Distinct stripped pieces over all non-NULL genre texts, ``''`` included."""
    genre = column if column is not None else _genre(df)
    texts = df.select(genre.alias("genre")).where(F.col("genre").isNotNull()).distinct()
    return texts.select(F.explode(stripped_pieces("genre")).alias("token")).distinct()


def count_named_genres(raw: DataFrame, genres=None) -> DataFrame:
    """Rows whose genre text contains each named genre (substring, case-sensitive)."""
    genre = _genre(raw)
    names = list(genres or NAMED_GENRES)
    return raw.agg(
        *[
            F.count_if(F.coalesce(genre.contains(g), F.lit(False))).cast("bigint").alias(g.lower())
            for g in names
        ]
    )


def token_rollup(
    df: DataFrame,
    genre: Column,
    partials: dict[str, Column],
    match: str = EXACT,
    keys: dict[str, Column] | None = None,
    token_name: str = "genre",
) -> DataFrame:
    """Additive measures per genre token (and optional extra grouping keys).

    ``partials`` maps an output name to an aggregate over rows (counts or
    sums). It is evaluated once per distinct genre text and key, and then
    summed per token, so every partial must be additive. A sum of NULL
    partials stays NULL. ``keys`` maps output names to extra grouping columns.
    """
    keys = keys or {}
    by_text = (
        df.where(genre.isNotNull())
        .groupBy(genre.alias("_text"), *[c.alias(n) for n, c in keys.items()])
        .agg(*[agg.alias(name) for name, agg in partials.items()])
    )
    carried = list(keys) + list(partials)
    if match == EXACT:
        expanded = by_text.select(F.explode(exact_tokens("_text")).alias(token_name), *carried)
    elif match == SUBSTRING:
        # The vocabulary and the candidates both come from the per-text
        # aggregate (one row per distinct genre text and key); checkpointing
        # it keeps the source data to a single pass.
        ensure_checkpoint_dir(df.sparkSession)
        by_text = by_text.checkpoint(eager=True)
        vocabulary = by_text.select(F.explode(stripped_pieces("_text")).alias(token_name)).distinct()
        # As many values as the longest token has characters, at most.
        lengths = [r.n for r in vocabulary.select(F.length(token_name).alias("n")).distinct().collect() if r.n]
        candidates = substring_candidates(by_text, "_text", token_name, lengths)
        # A text can hold the same substring twice; count it once per text.
        matched = candidates.join(vocabulary, token_name).dropDuplicates([token_name, "_text", *keys])
        expanded = matched.select(token_name, *carried)
    else:
        raise ValueError(f"match must be {EXACT!r} or {SUBSTRING!r}, not {match!r}")
    return expanded.groupBy(token_name, *keys).agg(*[F.sum(name).alias(name) for name in partials])


def substring_candidates(df: DataFrame, text: str, name: str, lengths: list[int]) -> DataFrame:
    """The substrings of the given lengths of every comma piece of ``text``, plus the empty string, one row each.

    Built with chained generators (explode of the lengths, then of a sequence of
    start positions), which Spark compiles to code, rather than nested array
    lambdas. A substring found in two places of a text gives two rows; callers
    that count texts remove such repeats after the vocabulary join.
    """
    others = [c for c in df.columns if c != text]
    empty = df.select(F.lit("").alias(name), text, *others)
    if not lengths:
        return empty
    pieces = df.select(text, *others, F.explode(raw_pieces(text)).alias("_piece"))
    sized = pieces.select("*", F.explode(F.array(*map(F.lit, sorted(lengths)))).alias("_n"))
    fitting = sized.where(F.col("_n") <= F.length("_piece"))
    last = F.greatest(F.length("_piece") - F.col("_n") + 1, F.lit(1))
    starts = fitting.select("*", F.explode(F.sequence(F.lit(1), last)).alias("_i"))
    return starts.select(F.substring("_piece", F.col("_i"), F.col("_n")).alias(name), text, *others).unionByName(empty)


def _flag(name: str) -> Column:
    return F.coalesce(_data().getField("platforms").getField(name), F.lit(False))


def count_by_genre(raw: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Rows per genre token."""
    out = token_rollup(raw, _genre(raw), {"n": F.count(F.lit(1))}, match)
    return out.select("genre", F.col("n").cast("bigint").alias("n"))


def genre_review_ratio(raw: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Per token: total positive and negative reviews and positive / negative.

    The ratio is NULL when the negative total is 0 or NULL, or the positive
    total is NULL.
    """
    out = token_rollup(
        raw,
        _genre(raw),
        {"positive": F.sum(_data().getField("positive")), "negative": F.sum(_data().getField("negative"))},
        match,
    )
    return out.select(
        "genre",
        F.col("positive").cast("bigint").alias("positive"),
        F.col("negative").cast("bigint").alias("negative"),
        _ratio(F.col("positive"), F.col("negative")).alias("ratio"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def genre_platform_counts(raw: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Per token: rows available on Windows, Linux and Mac (NULL flags are not true)."""
    out = token_rollup(
        raw,
        _genre(raw),
        {p: F.count_if(_flag(p)) for p in ("windows", "linux", "mac")},
        match,
    )
    return out.select("genre", *[F.col(p).cast("bigint").alias(p) for p in ("windows", "linux", "mac")])


def genre_report(raw: DataFrame, match: str = SUBSTRING) -> DataFrame:
    """Per token: titles, review totals and ratio, and titles per platform, in one pass."""
    out = token_rollup(
        raw,
        _genre(raw),
        {
            "titles": F.count(F.lit(1)),
            "positive": F.sum(_data().getField("positive")),
            "negative": F.sum(_data().getField("negative")),
            "windows": F.count_if(_flag("windows")),
            "mac": F.count_if(_flag("mac")),
            "linux": F.count_if(_flag("linux")),
        },
        match,
    )
    return out.select(
        "genre",
        F.col("titles").cast("bigint").alias("titles"),
        F.col("positive").cast("bigint").alias("positive"),
        F.col("negative").cast("bigint").alias("negative"),
        _ratio(F.col("positive"), F.col("negative")).alias("ratio"),
        *[F.col(p).cast("bigint").alias(p) for p in ("windows", "mac", "linux")],
    )


def title_tokens(raw: DataFrame) -> DataFrame:
    """(id, genre token) pairs: the union of exact tokens over all rows of an id.

    Built with explode and distinct rather than collecting lists, so an id
    repeated many times never gathers into one array.
    """
    return (
        raw.select("id", F.explode(exact_tokens(_data().getField("genre"))).alias("genre"))
        .distinct()
    )
