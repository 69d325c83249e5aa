"""Months in which a title's sales changed lastingly."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_invoice_time
from shelfwise.operators.sales import catalog_ids
from shelfwise.storage import ensure_checkpoint_dir

MIN_MONTHS = 3
#: How much better a division must fit to have one stretch more.
COST_PER_STRETCH = 15.0


def _surprise(lines: np.ndarray, days: np.ndarray | float) -> np.ndarray:
    return np.where(lines > 0, lines * np.log(np.maximum(lines, 1) / days), 0.0)


def best_stretches(lines: np.ndarray, days: np.ndarray) -> np.ndarray:
    """For every title (row) and month, the month after the stretch that would begin there.

    ``lines`` counts each title's lines by month. Following the result from month 0 gives the stretches, each with a
    steady rate, for which deviance and stretches cost least. Of equal divisions the one with fewer
    stretches counts, then the one with earlier borders.
    """
    titles, months = lines.shape
    least = min(MIN_MONTHS, months)
    single = np.pad(np.cumsum(_surprise(lines, days), axis=1), ((0, 0), (1, 0)))
    total = np.pad(np.cumsum(lines, axis=1), ((0, 0), (1, 0)))
    time = np.append(0, np.cumsum(days))
    cost = np.full((titles, months + 1), np.inf)
    count = np.zeros((titles, months + 1), np.int64)
    after = np.full((titles, months + 1), months)
    cost[:, months] = 0
    for start in range(months - least, -1, -1):
        for end in [*range(start + least, months - least + 1), months]:
            together = _surprise(total[:, end] - total[:, start], time[end] - time[start])
            own = 2 * (single[:, end] - single[:, start] - together) + COST_PER_STRETCH + cost[:, end]
            # Equal costs can differ in their last digits.
            margin = 1e-9 * (1 + np.abs(own))
            known = cost[:, start]
            better = own < known - margin
            better |= (own <= known + margin) & (count[:, end] + 1 < count[:, start])
            cost[better, start], after[better, start] = own[better], end
            count[better, start] = count[better, end] + 1
    return after


def sales_level_shifts(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Stretches of months in which each catalog title sold at a steady rate, one row each.

    ``change`` is the rate of lines per day by that of the stretch before, NULL if there is none or nothing was sold
    in it. The period runs from the first to the last month in which any title sold, and a stretch has at least
    ``MIN_MONTHS`` months. A title is one short list of monthly counts, however many lines it has.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    month = F.trunc(F.to_date(parse_invoice_time("InvoiceDate")), "month")
    monthly = (
        lines.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
        .groupBy("StockCode", month.alias("month"))
        .agg(F.count("*").alias("lines"))
        .where("month is not null")
        .join(catalog_ids(raw).withColumnRenamed("id", "StockCode"), "StockCode", "left_semi")
        .checkpoint()
    )
    schema = "StockCode string, first_month date, last_month date, lines bigint, lines_per_day double, change double"
    period = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last")).first()
    if period["first"] is None:
        return lines.sparkSession.createDataFrame([], schema)
    begin = period["first"].year * 12 + period["first"].month - 1
    size = period["last"].year * 12 + period["last"].month - begin
    starts = [dt.date(number // 12, number % 12 + 1, 1) for number in range(begin, begin + size + 1)]
    days = np.diff([day.toordinal() for day in starts])
    time = np.append(0, np.cumsum(days))

    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros((batch.num_rows, size), np.int64)
            sold = batch.column(1)
            owner = np.repeat(np.arange(batch.num_rows), np.diff(sold.offsets.to_numpy()))
            place, number = (sold.flatten().field(part).to_numpy() for part in (0, 1))
            counts[owner, place] = number
            after = best_stretches(counts, days)
            rows = []
            for title, code in enumerate(batch.column(0).to_pylist()):
                start, before = 0, None
                while start < size:
                    end = int(after[title, start])
                    total = int(counts[title, start:end].sum())
                    rate = total / int(time[end] - time[start])
                    rows.append((code, starts[start], starts[end - 1], total, rate, rate / before if before else None))
                    start, before = end, rate
            types = pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64(), pa.float64()
            names = ["StockCode", "first_month", "last_month", "lines", "lines_per_day", "change"]
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(part, kind) for part, kind in zip(columns, types)], names)

    place = (F.year("month") * 12 + F.month("month") - 1 - begin).cast("bigint").alias("place")
    titles = monthly.groupBy("StockCode").agg(F.collect_list(F.struct(place, "lines")).alias("sold"))
    return titles.mapInArrow(divide, schema)
