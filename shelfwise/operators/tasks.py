"""How many tasks to deal rows to, so that what a task sorts or gathers doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a task, about; wide ones take some hundred MB when sorted.
TASK_ROWS = 500_000


def task_count(rows: DataFrame, task_rows: int) -> int:
    """Tasks for about ``task_rows`` each, at least one for each core. Counting the rows is quick for stored tables."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // task_rows))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """The same rows in tasks of about ``TASK_ROWS``, those with equal ``keys`` together; without keys, in even parts."""
    count = task_count(rows, TASK_ROWS)
    if keys:
        return rows.repartition(count, *keys)
    # By number, as Spark sorts all rows of a task before it deals them in turn.
    return rows.withColumn("_row", F.monotonically_increasing_id()).repartition(count, "_row").drop("_row")
