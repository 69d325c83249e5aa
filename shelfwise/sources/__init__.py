"""Readers for the store's tables and JSON files."""

from shelfwise.sources.tables import read_catalog, read_feed, read_invoices, read_table, table_path
from shelfwise.sources.json_files import scan_json_inferred, scan_json_options, write_json_lines
from shelfwise.sources.feed import parse_feed, feed_records

__all__ = [
    "feed_records",
    "parse_feed",
    "read_catalog",
    "read_feed",
    "read_invoices",
    "read_table",
    "scan_json_inferred",
    "scan_json_options",
    "table_path",
    "write_json_lines",
]
