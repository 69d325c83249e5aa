"""Row filters. A row whose predicate is NULL is dropped in every case.

All predicates are built-in expressions, so Spark pushes the simple ones
(flags, IN lists, comparisons) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ages import CHILD_AGE_LABELS
from shelfwise.functions.numbers import decimal_text
from shelfwise.operators.nested import path_column


def filter_flag(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column (or dotted path) is true; false and NULL are dropped."""
    return df.where(path_column(flag))


def filter_excluding(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose value is not NULL and not exactly one of ``values``."""
    return df.where(~path_column(column).isin(list(values)))


def filter_adult(df: DataFrame, column: str = "required_age") -> DataFrame:
    """Titles whose age label is not one of the child labels, compared as text."""
    return filter_excluding(df, column, CHILD_AGE_LABELS)


def filter_discounted(df: DataFrame, column: str = "discount", above: float = 0.0) -> DataFrame:
    """Rows whose discount text, read as a decimal number, is above ``above``."""
    return df.where(decimal_text(path_column(column)) > above)


def filter_contains(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose text contains ``text`` literally, case-sensitively."""
    return df.where(path_column(column).contains(text))


def filter_genre_on_platform(raw: DataFrame, genre: str, platform: str) -> DataFrame:
    """Raw records whose genre contains ``genre`` and whose platform flag is true."""
    data = F.col("data")
    return raw.where(
        data.getField("genre").contains(genre) & data.getField("platforms").getField(platform)
    )


def filter_all_positive(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every given column is above zero (zero, negative and NULL are dropped)."""
    condition = None
    for name in columns:
        term = F.col(name) > 0
        condition = term if condition is None else condition & term
    return df if condition is None else df.where(condition)
