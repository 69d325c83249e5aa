"""Parquet tables of one data folder: ``<folder>/<name>.parquet``.

The catalog, the invoice lines and the feed are read with their declared
schemas, so a reader never infers types and a schema drift in the files fails
loudly instead of changing results. Parquet lets Spark prune nested fields and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schema import CATALOG_SCHEMA, FEED_SCHEMA, INVOICE_SCHEMA
from shelfwise.sources.json_files import scan_json_options
from shelfwise.storage import join, path_exists


def table_path(data_dir: str, name: str) -> str:
    """The Parquet path of a named table in a data folder."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """A named table of a data folder, with an optional declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw nested catalog: ``id`` and the ``data`` record.

    A folder without ``game_catalog.parquet`` may hold the store's own export
    instead: ``game_catalog.json``, JSON Lines in a file or a folder of files. Broken
    lines of an export are left out.
    """
    exported = join(data_dir, "game_catalog.json")
    if not path_exists(spark, table_path(data_dir, "game_catalog")) and path_exists(spark, exported):
        return scan_json_options(spark, exported, schema=CATALOG_SCHEMA)
    return read_table(spark, data_dir, "game_catalog", CATALOG_SCHEMA)


def read_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store purchase lines, eight flat columns."""
    return read_table(spark, data_dir, "invoice_lines", INVOICE_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The re-scrape feed: ``feed_offset``, ``received_at`` and the JSON ``payload``."""
    return read_table(spark, data_dir, "catalog_feed", FEED_SCHEMA)
