"""Streaming jobs run to completion over the files present in a data folder.

Each job starts its stream with an ``availableNow`` trigger (process what is
there, then stop), waits for it, and returns the table the stream wrote.
Pointing a job at the same ``out_dir`` again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.duckdb_sql import FEED_DOCS, invoice_time, json_bigint, json_text, release
from shelfwise.streaming import jobs, visits
from shelfwise.storage import new_output_dir


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.id} failed: {query.exception()}")


def catalog_feed_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse the feed as a stream; records appended, unparseable rows quarantined."""
    out_dir = out_dir or new_output_dir(spark, "feed-ingest")
    _run(jobs.start_feed_ingest(spark, data_dir, out_dir, file_name="catalog_feed.parquet"))
    return jobs.read_feed_records(spark, out_dir)


def invoice_dedup_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct invoice lines appended as the stream of lines arrives."""
    out_dir = out_dir or new_output_dir(spark, "invoice-dedup-stream")
    _run(jobs.start_invoice_dedup(spark, data_dir, out_dir, file_name="invoice_lines.parquet"))
    return jobs.read_dedup_lines(spark, out_dir)


def invoice_revenue_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily net revenue, units and lines per stock code, updated as lines arrive."""
    out_dir = out_dir or new_output_dir(spark, "invoice-revenue-stream")
    _run(jobs.start_invoice_revenue(spark, data_dir, out_dir, file_name="invoice_lines.parquet"))
    return jobs.read_invoice_revenue(spark, out_dir)


def buyer_visits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each buyer's visits, purchases without a pause of more than a day, merged as lines arrive."""
    out_dir = out_dir or new_output_dir(spark, "buyer-visits")
    _run(visits.start_buyer_visits(spark, data_dir, out_dir, file_name="invoice_lines.parquet"))
    return visits.read_buyer_visits(spark, out_dir)


# Reference SQL (DuckDB, over views named after the tables).

BUYER_VISITS_SQL = f"""
WITH l AS (SELECT *, {invoice_time('InvoiceDate')} AS sold FROM invoice_lines
           WHERE CustomerID IS NOT NULL AND Quantity > 0 AND UnitPrice > 0),
     b AS (SELECT *, coalesce(sold > lag(sold) OVER w + INTERVAL 24 HOURS, false) AS begins FROM l
           WHERE sold IS NOT NULL WINDOW w AS (PARTITION BY CustomerID ORDER BY sold)),
     v AS (SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY CustomerID ORDER BY sold) AS visit FROM b)
SELECT CustomerID, min(sold) AS first_at, max(sold) AS last_at, count(DISTINCT InvoiceNo) AS invoices,
       count(*) AS lines, sum(Quantity * UnitPrice) AS revenue
FROM v GROUP BY CustomerID, visit"""

INVOICE_DEDUP_STREAM_SQL = """
SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM invoice_lines"""

INVOICE_REVENUE_STREAM_SQL = f"""
SELECT CAST({invoice_time('InvoiceDate')} AS DATE) AS day, StockCode, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(Quantity * UnitPrice) AS revenue, count(*) AS lines
FROM invoice_lines
WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND ({invoice_time('InvoiceDate')}) IS NOT NULL
GROUP BY 1, 2"""


_TEXT_FIELDS = ["name", "genre", "price", "publisher", "type", "required_age"]

CATALOG_FEED_INGEST_STREAM_SQL = f"""
WITH f AS ({FEED_DOCS}),
     r AS (SELECT feed_offset, received_at, j, {json_text('j', '$.id')} AS id FROM f WHERE j IS NOT NULL)
SELECT feed_offset, received_at, id,
       TRY_CAST({json_text('j', '$.fetched_at')} AS TIMESTAMPTZ) AS fetched_at,
       {json_bigint('j', '$.data.appid')} AS app_id,
       {", ".join(f"{json_text('j', '$.data.' + c)} AS {c}" for c in _TEXT_FIELDS)},
       {json_bigint('j', '$.data.positive')} AS positive, {json_bigint('j', '$.data.negative')} AS negative,
       {json_text('j', '$.data.languages')} AS languages, {json_text('j', '$.data.discount')} AS discount,
       {release(json_text('j', '$.data.release_date'))} AS release_date
FROM r WHERE id IS NOT NULL AND id <> '' AND json_type(j, '$.data') = 'OBJECT'"""
