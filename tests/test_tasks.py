"""Tasks hold no more rows when a table grows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import market_cube, quality, tasks
from shelfwise.plans import sales, streams
from shelfwise.schema import INVOICE_SCHEMA


@pytest.fixture
def lines(spark):
    # Made-up lines, two thirds of them of one title; the first 300 come twice.
    rows = [(str(n), "1" if n % 3 else str(n), "a", 1, "1/5/2021 9:07", 5.0, n, "b") for n in range(3000)]
    return spark.createDataFrame(rows + rows[:300], INVOICE_SCHEMA)


def largest_task(rows) -> int:
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)


def test_distinct_lines_are_found_in_small_tasks(lines):
    found = quality.dedup_lines(lines)
    assert found.count() == 3000 and found.agg(F.sum("copies")).first()[0] == 3300
    assert largest_task(found) < 200


@pytest.mark.parametrize("broadcast_codes", [0, 1000])
def test_lines_of_one_title_are_checked_in_small_tasks(spark, lines, broadcast_codes):
    catalog = spark.createDataFrame([("1",), ("3",), (None,)], "id string")
    tagged = quality.tag_invoices(lines, catalog, broadcast_codes)
    unknown = tagged.where(F.array_contains("failed_rules", "unknown_stock_code"))
    assert tagged.count() == 3300
    assert unknown.count() == lines.where("StockCode not in ('1', '3')").count()
    assert broadcast_codes == 0 or largest_task(tagged) < 200


def test_written_lines_come_from_small_tasks(spark, lines, tmp_out):
    lines.write.parquet(f"{tmp_out}/data/invoice_lines.parquet")
    written = sales.invoice_line_dedup(spark, f"{tmp_out}/data", f"{tmp_out}/distinct")
    assert written.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 200


def test_the_stream_finds_distinct_lines_in_small_tasks(spark, lines, tmp_out, monkeypatch):
    lines.write.parquet(f"{tmp_out}/data/invoice_lines.parquet")
    largest = []

    def watched(rows, *keys):
        parts = tasks.dealt(rows, *keys)
        largest.append(largest_task(parts))
        return parts

    monkeypatch.setattr("shelfwise.streaming.jobs.dealt", watched)
    assert streams.invoice_dedup_stream(spark, f"{tmp_out}/data", f"{tmp_out}/stream").count() == 3000
    assert largest and max(largest) < 200


def test_cube_takes_more_tasks_for_more_titles(spark, lines, monkeypatch):
    monkeypatch.setattr(market_cube, "TASK_TITLES", 100)
    data = "struct<type: string, release_date: string, platforms: struct<windows: boolean, mac: boolean, linux: boolean>>"
    titles = [(str(n), ("game", "2020/1/5", (True, False, True))) for n in range(2000)]
    cube = market_cube.market_cube(spark.createDataFrame(titles, f"id string, data {data}"), lines)
    assert {row.titles for row in cube.collect()} == {2000}
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id" in plan and ", 20), REPARTITION_BY_NUM" in plan
