"""Table profiles: distinct counts, column statistics and leaf fill rates.

Every profile is one aggregation pass over the table, reshaped afterwards with
``inline`` on the single aggregated row. The reshape costs nothing, and a
profile never loops over columns with one job each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.nested import leaf_column, leaf_fields, path_column

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def distinct_with_null(column: Column) -> Column:
    """Exact count of distinct values, NULL counted as one value when present."""
    null_seen = F.coalesce(F.max(F.when(column.isNull(), 1).otherwise(0)), F.lit(0))
    return (F.count_distinct(column) + null_seen).cast("bigint")


def distinct_count(df: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One row with, for each output name, the distinct values of its dotted path (NULL included)."""
    return df.agg(*[distinct_with_null(path_column(p)).alias(name) for name, p in paths.items()])


def distinct_values(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """The distinct values of a dotted path, NULL as one row when present."""
    return df.select(path_column(path).alias(name or path.split(".")[-1])).distinct()


def plain_text(column: Column, data_type: T.DataType) -> Column:
    """A value as text; floating-point numbers never in exponent form."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        text = column.cast("string")
        plain = F.format_string("%.330f", column.cast("double"))
        plain = F.regexp_replace(plain, r"(\.[0-9]*?)0+$", "$1")
        plain = F.regexp_replace(plain, r"\.$", ".0")
        return F.when(text.contains("E"), plain).otherwise(text)
    return column.cast("string")


def describe_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per column, in one pass.

    Mean and deviation are given for numeric columns and NULL for the others;
    minimum and maximum are text, with numbers compared as numbers and text by
    code point. Columns of other types (structs, booleans, timestamps) are
    skipped.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    fields = [f for f in fields if isinstance(f.dataType, _NUMERIC + (T.StringType,))]
    aggs, rows = [], []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        numeric = isinstance(f.dataType, _NUMERIC)
        aggs += [
            F.count(c).alias(f"n{i}"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"mean{i}"),
            (F.stddev_samp(c) if numeric else F.lit(None).cast("double")).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").cast("bigint").alias("n"),
                F.col(f"mean{i}").cast("double").alias("mean"),
                F.col(f"sd{i}").cast("double").alias("stddev"),
                plain_text(F.col(f"min{i}"), f.dataType).alias("min"),
                plain_text(F.col(f"max{i}"), f.dataType).alias("max"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def profile_leaves(df: DataFrame) -> DataFrame:
    """For every leaf (dotted path): its type, and how many rows fill it or leave it NULL.

    A leaf under a NULL struct is NULL; an empty array or blank text is filled.
    """
    leaves = leaf_fields(df.schema)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count(leaf_column(parts)).alias(f"f{i}") for i, (parts, _) in enumerate(leaves)]
    rows = [
        F.struct(
            F.lit(".".join(parts)).alias("path"),
            F.lit(dtype.simpleString()).alias("data_type"),
            F.col(f"f{i}").cast("bigint").alias("non_null"),
            (F.col("rows") - F.col(f"f{i}")).cast("bigint").alias("nulls"),
        )
        for i, (parts, dtype) in enumerate(leaves)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def leaf_types(df: DataFrame) -> list[tuple[str, str]]:
    """(dotted path, simple type string) for every leaf of a DataFrame's schema."""
    return [(".".join(parts), dtype.simpleString()) for parts, dtype in leaf_fields(df.schema)]
