"""Flattening nested catalog records.

Each function is a single ``select`` of struct-field accesses, so Catalyst
collapses it into the scan's projection and, on Parquet, prunes the nested
fields that are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import parse_release_date
from shelfwise.schema import FLAT_FIELDS


def path_column(path: str) -> Column:
    """A column for a dotted path; a NULL struct anywhere on the path gives NULL."""
    head, *rest = path.split(".")
    column = F.col(f"`{head}`")
    for part in rest:
        column = column.getField(part)
    return column


def select_nested(df: DataFrame, *paths: str) -> DataFrame:
    """One column per dotted path, named after its last part."""
    return df.select(*[path_column(p).alias(p.split(".")[-1]) for p in paths])


def flatten_catalog(raw: DataFrame) -> DataFrame:
    """The flat catalog: id, 11 record fields as given, and the parsed release date.

    A row whose record is NULL keeps its id with every other column NULL.
    """
    data = F.col("data")
    return raw.select(
        "id",
        *[data.getField(src).alias(name) for name, src in FLAT_FIELDS],
        parse_release_date(data.getField("release_date")).alias("release_date"),
    )


def platform_flags(raw: DataFrame) -> DataFrame:
    """The raw rows with the three operating-system flags lifted to top level."""
    platforms = F.col("data").getField("platforms")
    return raw.select(
        "*",
        platforms.getField("linux").alias("linux"),
        platforms.getField("mac").alias("mac"),
        platforms.getField("windows").alias("windows"),
    )


def explode_categories(raw: DataFrame) -> DataFrame:
    """One row per title and category entry; NULL or empty arrays give no row."""
    data = F.col("data")
    return raw.select(
        "id",
        data.getField("appid").alias("app_id"),
        F.explode(data.getField("categories")).alias("category"),
    )


def leaf_fields(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], T.DataType]]:
    """Every leaf of a schema as (path parts, type), in schema order.

    Structs are walked into; arrays and maps are leaves, so flattening never
    changes the row count.
    """
    leaves = []
    for field in schema.fields:
        parts = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            leaves.extend(leaf_fields(field.dataType, parts))
        else:
            leaves.append((parts, field.dataType))
    return leaves


def leaf_column(parts: tuple[str, ...]) -> Column:
    """The column for a leaf given as path parts."""
    column = F.col(f"`{parts[0]}`")
    for part in parts[1:]:
        column = column.getField(part)
    return column


def flatten_leaves(df: DataFrame, sep: str = "_") -> DataFrame:
    """One column per leaf, named by its path joined with ``sep``.

    Field names with dots or spaces are handled. Raises ``ValueError`` when
    two leaves would get the same column name (``a.b_c`` and ``a_b.c``).
    """
    leaves = leaf_fields(df.schema)
    names = [sep.join(parts) for parts, _ in leaves]
    seen: dict[str, str] = {}
    for (parts, _), name in zip(leaves, names):
        dotted = ".".join(parts)
        if name in seen:
            raise ValueError(f"leaves {seen[name]!r} and {dotted!r} both flatten to {name!r}")
        seen[name] = dotted
    return df.select(*[leaf_column(parts).alias(name) for (parts, _), name in zip(leaves, names)])
