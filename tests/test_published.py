"""Published tables: jobs that stop half-way lose nothing, and replaced files do not pile up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfwise import published
from shelfwise.plans import ingest
from shelfwise.plans.ingest import CATALOG_FEED_UPSERT_SQL
from shelfwise.published import PublishedTable
from shelfwise.schema import INVOICE_SCHEMA
from shelfwise.streaming.jobs import write_new_lines, write_revenue_updates
from tests.compare import assert_same


def _stop(*args):
    raise KeyboardInterrupt("stopped before the switch")


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def _totals(spark, *rows):
    return spark.createDataFrame(rows, "day string, StockCode string, units bigint, revenue double, lines bigint").select(
        F.to_date("day").alias("day"), "StockCode", "units", "revenue", "lines"
    )


def test_publish_replaces_only_the_partitions_it_has(spark, tmp_out):
    table = PublishedTable(os.path.join(tmp_out, "t"))
    assert not table.exists(spark)
    table.publish(spark.createDataFrame([(1, 0), (2, 1)], "v int, part int"), "part", {"buckets": 2})
    reader = table.read(spark)
    table.publish(spark.createDataFrame([(3, 1), (4, None)], "v int, part int"), "part")
    assert _rows(reader) == [(1, 0), (2, 1)]
    assert _rows(table.read(spark)) == [(1, 0), (3, 1), (4, None)]
    assert table.settings(spark) == {"buckets": 2}


def test_an_empty_table_can_be_published(spark, tmp_out):
    table = PublishedTable(os.path.join(tmp_out, "t"))
    table.publish(spark.createDataFrame([], "v int, part int"), "part")
    assert table.exists(spark)
    assert table.read(spark).columns == ["v", "part"]
    assert table.read(spark).count() == 0


def test_a_merge_stopped_before_the_switch_loses_nothing(spark, small_dir, tmp_out, monkeypatch):
    ingest.create_version_table(ingest.read_catalog(spark, small_dir), os.path.join(tmp_out, "versions"))
    table = PublishedTable(os.path.join(tmp_out, "versions"))
    before = _rows(table.read(spark))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(published, "write_new_text", _stop)
        ingest.catalog_feed_upsert(spark, small_dir, tmp_out)
    assert _rows(table.read(spark)) == before
    assert_same(ingest.catalog_feed_upsert(spark, small_dir, tmp_out), small_dir, CATALOG_FEED_UPSERT_SQL)


def test_revenue_batch_stopped_before_the_switch_can_be_replayed(spark, tmp_out, monkeypatch):
    path = os.path.join(tmp_out, "revenue")
    first = _totals(spark, ("2020-01-01", "a", 1, 1.0, 1), ("2020-01-02", None, 2, 2.0, 1), ("2020-02-01", "a", 3, 3.0, 1))
    second = _totals(spark, ("2020-01-02", None, 5, 5.0, 2))
    write_revenue_updates(path)(first, 0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(published, "write_new_text", _stop)
        write_revenue_updates(path)(second, 1)
    for _ in range(2):
        write_revenue_updates(path)(second, 1)
        found = PublishedTable(path).read(spark).select("StockCode", "units")
        assert _rows(found) == [("a", 1), ("a", 3), (None, 5)]


def test_replaced_files_do_not_pile_up(spark, tmp_out):
    handle = write_revenue_updates(os.path.join(tmp_out, "revenue"))
    for batch in range(6):
        handle(_totals(spark, ("2020-01-01", "a", batch, 1.0, 1)), batch)
    files = [name for _, _, names in os.walk(tmp_out) for name in names if name.endswith(".parquet")]
    assert len(files) == 2


def test_lines_of_a_replayed_batch_are_kept_once(spark, tmp_out):
    # Made-up invoice lines; NULLs and unreadable dates count as equal to themselves.
    line = ("1", "a", None, 1, "12/1/2010 8:26", float("nan"), None, "France")
    undated = ("2", "b", "x", 1, "soon", 1.0, 7, None)
    path = os.path.join(tmp_out, "lines")
    handle = write_new_lines(path)
    batches = [[line, line], [line, undated], [undated, undated, line]]
    for number in (0, 1, 1, 2):
        handle(spark.createDataFrame(batches[number], INVOICE_SCHEMA), number)
    assert sorted(r.InvoiceNo for r in PublishedTable(path).read(spark).collect()) == ["1", "2"]


def test_small_batches_of_lines_are_merged(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(PublishedTable.append, "__defaults__", (3,))
    path = os.path.join(tmp_out, "lines")
    handle = write_new_lines(path)
    # Made-up invoice lines: one new line a batch in each of two months and one without a date, and an old copy.
    for number in range(9):
        dates = ("12/1/2010 8:26", "1/1/2011 8:26", "soon")
        rows = [(str(at), "a", None, 1, date, 1.0, None, None) for at in {number, 0} for date in dates]
        if number == 5:
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(published, "write_new_text", _stop)
                handle(spark.createDataFrame(rows, INVOICE_SCHEMA), number)
        handle(spark.createDataFrame(rows, INVOICE_SCHEMA), number)
    found = PublishedTable(path).read(spark)
    assert sorted(row.InvoiceNo for row in found.collect()) == sorted(str(n) for n in range(9) for _ in range(3))
    assert len(found.inputFiles()) <= 9
    january = PublishedTable(path).read(spark, [dt.date(2011, 1, 1)])
    assert january.count() == 9 and all("2011-01" in name for name in january.inputFiles())
    assert len(os.listdir(os.path.join(path, "versions"))) <= 6
