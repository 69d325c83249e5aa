"""Ordered operations per key that stay parallel when one key holds most rows.

A window partitioned by key sends every row of a key to one task. These
operators range-partition on (key, order...) instead, so a hot key spans many
partitions. They checkpoint the partitioned rows (fixing each row's
partition) and stitch partition boundaries together through small tables
with at most one row per partition and key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.storage import ensure_checkpoint_dir


def previous_in_order(
    df: DataFrame, key: str, order: list[str], carry: list[str], partitions: int | None = None
) -> DataFrame:
    """Each row plus the ``carry`` columns of the row before it with the same ``key``.

    Rows are ordered by ``order`` within a key (ascending, NULLs first). The
    output adds ``has_prev`` and ``prev_<column>`` for each carried column.

    Unlike a window partitioned by key, this never puts all rows of one key
    in one task. The rows are range-partitioned on (key, order...), so a key
    with a huge number of rows spans several partitions. The data is then
    checkpointed to the shared folder, which fixes each row's partition.
    Within a partition the previous row comes from a window over that
    partition alone. The first row of a partition takes the last row of the
    nearest earlier non-empty partition, from a table of at most one row per
    partition.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("_part").orderBy(*sort_cols)
    tagged = ranged.select(
        "*",
        F.row_number().over(within).alias("_pos"),
        *[F.lag(c).over(within).alias(f"_lag_{c}") for c in [key, *carry]],
    )
    last = ranged.groupBy("_part").agg(F.max(F.struct(*sort_cols, *carry)).alias("_last"))
    # At most one row per partition: numbering them in one window is bounded by n.
    boundary = last.select("_part", F.lag("_last").over(Window.orderBy("_part")).alias("_before"))
    joined = tagged.join(F.broadcast(boundary), "_part", "left")
    first = F.col("_pos") == 1

    def prev(c: str):
        return F.when(first, F.col("_before").getField(c)).otherwise(F.col(f"_lag_{c}"))

    has_prev = F.coalesce(prev(key) == F.col(key), F.lit(False))
    return joined.select(
        *df.columns,
        has_prev.alias("has_prev"),
        *[F.when(has_prev, prev(c)).alias(f"prev_{c}") for c in carry],
    )


def running_total(
    df: DataFrame, key: str, order: list[str], weight: str, partitions: int | None = None
) -> DataFrame:
    """Each row plus ``running`` (sum of ``weight`` up to and including it within ``key``,
    in ``order``) and ``key_total`` (the key's whole sum).

    Like ``previous_in_order``, rows are range-partitioned on (key, order...)
    and checkpointed, so a key with very many rows spans several tasks. Sums
    run within each partition, and each partition's starting offset for a key
    comes from a table of one row per (partition, key), which holds at most
    partitions + keys rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    upto = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(upto))
    per_part = ranged.groupBy("_part", key).agg(F.sum(weight).alias("_in_part"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        key,
        F.coalesce(F.sum("_in_part").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_in_part").over(Window.partitionBy(key)).alias("key_total"),
    )
    return local.join(offsets, ["_part", key]).select(
        *df.columns, (F.col("_local") + F.col("_offset")).alias("running"), "key_total"
    )
