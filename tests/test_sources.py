"""Sources: JSON round trips of the catalog and the tables the ingest job publishes."""

from __future__ import annotations

import os

from shelfwise.operators.profiling import leaf_types
from shelfwise.plans import catalog, genres, ingest
from shelfwise.plans.catalog import EXPLODE_CATEGORIES_SQL, FLATTEN_CATALOG_SQL, PLATFORM_FLAGS_SQL
from shelfwise.schema import CATALOG_SCHEMA
from shelfwise.sources.json_files import scan_json_inferred, scan_json_options, write_json_lines
from shelfwise.sources.tables import read_catalog
from tests.compare import assert_same


def test_inferred_json_schema_matches_declared_leaves(spark, small_dir, tmp_out):
    target = os.path.join(tmp_out, "json")
    write_json_lines(read_catalog(spark, small_dir), target)
    listed = catalog.exported_leaf_types(spark, target).collect()
    got = {r.path: r.data_type for r in listed}
    declared = dict(leaf_types(spark.createDataFrame([], CATALOG_SCHEMA)))
    assert got == declared and len(got) == 18


def test_declared_json_scan_is_an_exact_round_trip(spark, small_dir, tmp_out):
    raw = read_catalog(spark, small_dir)
    target = os.path.join(tmp_out, "json")
    write_json_lines(raw, target)
    back = scan_json_options(spark, target, {"mode": "PERMISSIVE"}, schema=CATALOG_SCHEMA)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    assert scan_json_inferred(spark, target).count() == raw.count()


def test_jobs_read_an_exported_catalog(spark, small_dir, tmp_out):
    write_json_lines(read_catalog(spark, small_dir), os.path.join(tmp_out, "game_catalog.json"))
    assert_same(genres.genre_report(spark, tmp_out), small_dir, genres.GENRE_REPORT_SQL)


def test_ingest_publishes_flat_and_side_tables(spark, small_dir, tmp_out):
    flat = ingest.catalog_ingest(spark, small_dir, tmp_out)
    assert_same(flat, small_dir, FLATTEN_CATALOG_SQL)
    assert_same(spark.read.parquet(os.path.join(tmp_out, "categories")), small_dir, EXPLODE_CATEGORIES_SQL)
    assert_same(spark.read.parquet(os.path.join(tmp_out, "platforms")), small_dir, PLATFORM_FLAGS_SQL)


def test_validation_publishes_quarantine_and_clean(spark, small_dir, tmp_out):
    failures = ingest.catalog_validation(spark, small_dir, tmp_out)
    records = spark.read.parquet(os.path.join(tmp_out, "records"))
    quarantined = records.where("status = 'quarantine'")
    clean = records.where("status = 'clean'")
    assert clean.where("copies > 1").count() == 0
    assert quarantined.selectExpr("sum(copies)").first()[0] + clean.count() == read_catalog(spark, small_dir).count()
    assert failures.count() > 0


def test_command_line_runs_a_job(spark, small_dir, tmp_out):
    from shelfwise.__main__ import main

    target = os.path.join(tmp_out, "report")
    assert main(["genres.genre_report", small_dir, target]) == 0
    assert spark.read.parquet(target).count() == catalog_genre_report_rows(spark, small_dir)


def catalog_genre_report_rows(spark, small_dir) -> int:
    from shelfwise.plans import genres

    return genres.genre_report(spark, small_dir).count()


def test_feed_fields_of_the_wrong_json_type(spark):
    from shelfwise.schema import FEED_SCHEMA
    from shelfwise.sources.feed import feed_records, parse_feed

    # Made-up feed payloads: numbers, objects, arrays and booleans sent for text
    # fields, text sent for counts, truncated JSON, a bare null and a missing id.
    payloads = [
        '{"id": "1", "fetched_at": "2023-01-02T03:04:05+01:00", "data": {"name": {"a": 1}, "price": 999,'
        ' "genre": true, "publisher": ["x"], "discount": 9.5, "positive": "12", "negative": 3, "appid": 1}}',
        '{"id": 2, "data": {"name": "B", "price": "9.99", "positive": 7, "appid": "x"}}',
        '{"id": "3", "data": nul',
        "null",
        '{"data": {"name": "no id"}}',
        '{"id": "", "data": {}}',
        '{"id": "7", "data": null, "developer": "x"}',
    ]
    feed = spark.createDataFrame(
        [(i, None, p) for i, p in enumerate(payloads)], FEED_SCHEMA
    )
    parsed = {r.feed_offset: r for r in parse_feed(feed).collect()}
    assert [parsed[i].parsed for i in range(7)] == [True, True, False, False, True, True, True]
    first = parsed[0]
    assert (first.id, first.price, first.positive, first.publisher, first.app_id) == ("1", "999", None, None, 1)
    assert (parsed[1].id, parsed[1].price, parsed[1].positive, parsed[1].app_id) == ("2", "9.99", 7, None)
    records = {r.feed_offset: r for r in feed_records(feed).collect()}
    assert [i for i in range(7) if records[i].ok] == [0, 1]
    rec = records[0]
    assert (rec.name, rec.genre, rec.discount, rec.negative) == (None, None, "9.5", 3)
    assert rec.fetched_at.isoformat() in ("2023-01-02T02:04:05",)


def test_json_catalog_is_loaded_and_broken_lines_kept_apart(spark, tmp_out):
    # Made-up catalog lines: two records, truncated JSON, two objects in a line, text after one, an array.
    broken = ['{"id": ', '{"id": "3"}{"id": "4"}', '{"id": "5"} x', "[1]"]
    lines = ['{"id":"1","data":{"price":"0999","categories":[]}}', '{"id":"2"}', *broken]
    export = os.path.join(tmp_out, "export")
    spark.createDataFrame([(line,) for line in lines], "line string").write.text(export)
    loaded = {row.id: row for row in ingest.catalog_json_ingest(spark, export, os.path.join(tmp_out, "loaded")).collect()}
    assert set(loaded) == {"1", "2"} and loaded["2"].data_price is None
    assert (loaded["1"].data_price, loaded["1"].data_categories) == ("0999", [])
    quarantine = spark.read.parquet(os.path.join(tmp_out, "loaded", "quarantine")).collect()
    assert sorted(row.line for row in quarantine) == sorted(broken)
    assert catalog.platform_flags(spark, os.path.join(tmp_out, "loaded")).count() == 2
