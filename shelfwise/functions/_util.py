from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(column) -> Column:
    """Accept a column name or a Column."""
    return F.col(column) if isinstance(column, str) else column
