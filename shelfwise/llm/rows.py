"""Join per-document results back to whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.storage import new_output_dir


def join_rows(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join each row of ``docs``, as struct ``doc``, with ``found`` by ``doc_id`` and ``text_hash``.

    Rows that repeat an id and its text match alike. Packed into one struct, the
    columns of ``docs`` cannot clash with those of ``found``.
    """
    rows = docs.select(
        F.struct("*").alias("doc"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash")
    )
    same = F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_hash") == F.col("text_hash"))
    return rows.join(found, same, how)


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table that is read several times to the shared folder, and read it from there."""
    path = new_output_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
