"""JSON Lines files: the format the store's scraper exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines and infer the nested schema from every record.

    Inference is an extra pass over the files; use it to discover a schema,
    then read with ``scan_json_options(..., schema=...)`` in production.
    ``samplingRatio`` stays at 1.0 so a rare field or type is not missed.
    """
    return spark.read.option("samplingRatio", 1.0).json(path)


def is_json_object(column: str) -> Column:
    """True when the text is one well-formed JSON object and nothing else."""
    text = F.col(column)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    strict = F.try_parse_json(text).isNotNull()
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & strict, F.lit(False))


def scan_json_options(
    spark: SparkSession, path: str, options: dict | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines with options of Spark's JSON parser and an optional declared schema.

    With a schema there is no inference pass, and a line that is not one whole JSON
    object gives no row (see ``broken_lines``). A field of another type reads as NULL.
    """
    if schema is None:
        return spark.read.format("json").options(**(options or {})).load(path)
    lines = spark.read.text(path).where(is_json_object("value"))
    return lines.select(F.from_json("value", schema, options or {}).alias("record")).select("record.*")


def broken_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON Lines files that are not one whole JSON object, as text in ``line``."""
    return spark.read.text(path).where(~is_json_object("value")).select(F.col("value").alias("line"))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one JSON object per row; NULL fields are omitted, as JSON exporters do."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)
