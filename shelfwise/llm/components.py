"""Connected components of a graph given as an edge table.

While the graph is large, every node follows whichever of itself and its
neighbours ranks lowest, and the edges are redrawn between the nodes followed.
Ranks are hashes drawn anew in each pass, so the graph shrinks by a constant
share per pass whatever its shape, long chains included. Nodes with very many
edges meet only aggregations and joins whose large partitions Spark can split.
Once ``MAX_TASK_EDGES`` or fewer are left, one task finishes the rest in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.storage import new_output_dir

MAX_TASK_EDGES = 100_000


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]``; a node's label is its group's smallest node."""
    while True:
        low = np.minimum(labels[left], labels[right])
        high = np.maximum(labels[left], labels[right])
        apart = low != high
        if not apart.any():
            return labels
        left, right = left[apart], right[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]


def connected_components(edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES) -> DataFrame:
    """Name a common root for all nodes linked by ``edges`` (bigint columns ``a`` and ``b``).

    Returns ``node`` and ``root``, one row for each node with an edge to another
    node. Repeated edges, edges in both directions and loops are allowed; an
    empty table gives an empty result.
    """
    edges = _written(edges.select("a", "b").where("a <> b").distinct())
    passes: list[DataFrame] = []
    while edges.count() > max_task_edges:
        followed = _written(_follow_lowest(edges, salt=len(passes)))
        passes.append(followed)
        at_a = followed.toDF("a", "root_a")
        at_b = followed.toDF("b", "root_b")
        redrawn = edges.join(at_a, "a").join(at_b, "b").where("root_a <> root_b")
        edges = _written(redrawn.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct())
    roots = edges.coalesce(1).mapInArrow(_solve, "node bigint, root bigint")
    while passes:
        later = roots.toDF("followed", "last")
        roots = (
            passes.pop()
            .join(later, F.col("root") == F.col("followed"), "left")
            .select("node", F.coalesce("last", "root").alias("root"))
        )
    return roots


def _written(table: DataFrame) -> DataFrame:
    """Cut the lineage with a table in the shared folder; unlike a checkpoint it carries no plan into the next pass."""
    path = new_output_dir(table.sparkSession, "components")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ends = [np.stack([column.to_numpy() for column in batch.columns]) for batch in batches]
    if ends:
        nodes, places = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), *places.reshape(2, -1))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[labels])], ["node", "root"])


def _follow_lowest(edges: DataFrame, salt: int) -> DataFrame:
    def ranked(node: str) -> Column:
        return F.struct(F.xxhash64(F.col(node), F.lit(salt)).alias("rank"), F.col(node).alias("node"))

    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ends.groupBy("a").agg(F.min(ranked("b")).alias("lowest"))
    return lowest.select(F.col("a").alias("node"), F.least("lowest", ranked("a")).getField("node").alias("root"))
