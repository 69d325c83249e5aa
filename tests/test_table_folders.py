"""Streams over tables stored as folders of part files, and strict parsing of feed payloads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.insights import genre_language_coverage
from shelfwise.operators.profiling import describe_columns, distinct_count
from shelfwise.plans import streams
from shelfwise.schema import FEED_SCHEMA, INVOICE_SCHEMA
from shelfwise.sources.feed import feed_records, parse_feed
from shelfwise.sources.tables import read_catalog


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streams.invoice_dedup_stream, "invoice_lines"),
        (streams.invoice_revenue_stream, "invoice_lines"),
        (streams.catalog_feed_ingest_stream, "catalog_feed"),
    ],
)
def test_stream_reads_a_table_in_part_files(spark, small_dir, tmp_out, job, table):
    source = spark.read.parquet(os.path.join(small_dir, f"{table}.parquet"))
    source.repartition(3).write.parquet(os.path.join(tmp_out, f"{table}.parquet"))
    count, rows = F.count("*"), F.count("*")
    from_file = job(spark, small_dir)
    from_folder = job(spark, tmp_out)
    assert from_folder.agg(count).first() == from_file.agg(rows).first()
    assert from_folder.count() > 0


def test_revenue_stream_without_a_counted_line_is_empty(spark, tmp_out):
    spark.createDataFrame([], INVOICE_SCHEMA).write.parquet(os.path.join(tmp_out, "invoice_lines.parquet"))
    result = streams.invoice_revenue_stream(spark, tmp_out)
    assert result.count() == 0
    assert result.columns == ["day", "StockCode", "units", "revenue", "lines"]


def _feed(spark, *payloads):
    return spark.createDataFrame([(n, None, text) for n, text in enumerate(payloads)], FEED_SCHEMA)


def test_only_one_whole_json_object_parses(spark):
    # Payloads broken on purpose for this test.
    record = '{"id": "10", "data": {"price": 10.0}}'
    rows = parse_feed(_feed(spark, record, record + " trailing", record + record, "{'id': '10'}", "[1]", "null"))
    found = {row.feed_offset: row for row in rows.collect()}
    assert [found[n].parsed for n in range(6)] == [True] + [False] * 5
    assert found[0].price == "10.0"
    assert found[1].id is None


def test_fetch_times_need_a_zone(spark):
    times = ['"2023-01-02T10:30:00Z"', '"2023-01-02T10:30:00+01:00"', '"2023-01-02T10:30:00"', '"10:30"', "2023"]
    rows = feed_records(_feed(spark, *(f'{{"id": "1", "fetched_at": {time}, "data": {{}}}}' for time in times)))
    known = [row.fetched_at is not None for row in rows.orderBy("feed_offset").collect()]
    assert known == [True, True, False, False, False]


def test_parses_do_not_grow_with_the_fields(spark):
    plan = feed_records(_feed(spark, "{}"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") <= 2


def test_every_genre_has_every_top_language(spark, small_dir):
    rows = genre_language_coverage(read_catalog(spark, small_dir)).groupBy("genre").count().collect()
    assert {row["count"] for row in rows} == {10}
