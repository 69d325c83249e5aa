"""Invoice-line jobs: cleaning, profiling, validation, de-duplication and sales.

Jobs that publish tables write them under the shared folder
(``spark.checkpoint.dir``) and return the table they wrote, read back, so
the returned DataFrame's lineage starts at durable files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_invoice_time
from shelfwise.operators import audiences, filters, profiling, quality, sales
from shelfwise.plans.duckdb_sql import invoice_time, release, strip, tokens
from shelfwise.schema import INVOICE_COLUMNS
from shelfwise.sources.tables import read_catalog, read_invoices
from shelfwise.storage import join, new_output_dir


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines plus ``InvoiceDateClean``, the parsed month/day/year hour:minute."""
    lines = read_invoices(spark, data_dir)
    return lines.withColumn("InvoiceDateClean", parse_invoice_time("InvoiceDate"))


def positive_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines whose quantity and unit price are both above zero."""
    return filters.filter_all_positive(read_invoices(spark, data_dir), "Quantity", "UnitPrice")


def describe_invoice_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every invoice column."""
    return profiling.describe_columns(read_invoices(spark, data_dir))


def clean_invoices(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """Profile, filter to positive lines, parse dates, write, profile again.

    Writes ``profile_before``, ``cleaned`` and ``profile_after`` under
    ``out_dir``. The second profile reads the written cleaned table, so the
    filter is not computed twice. Returns the cleaned table.
    """
    profiling.describe_columns(lines).write.mode("overwrite").parquet(join(out_dir, "profile_before"))
    kept = filters.filter_all_positive(lines, "Quantity", "UnitPrice")
    cleaned = kept.withColumn("InvoiceDateClean", parse_invoice_time("InvoiceDate"))
    cleaned.write.mode("overwrite").parquet(join(out_dir, "cleaned"))
    written = spark.read.parquet(join(out_dir, "cleaned"))
    profiling.describe_columns(written.select(*INVOICE_COLUMNS)).write.mode("overwrite").parquet(
        join(out_dir, "profile_after")
    )
    return written


def invoice_cleaning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile, keep positive lines, parse dates, publish the cleaned lines and both profiles."""
    return clean_invoices(spark, read_invoices(spark, data_dir), out_dir or new_output_dir(spark, "invoice-cleaning"))


def invoice_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag every line with the rules it fails, publish it, and count failures per rule.

    One write publishes both tables as partitions of ``lines/``:
    ``status=quarantine`` (lines failing a rule, with their rules) and
    ``status=clean`` (the rest). The counts read the published table.
    """
    target = join(out_dir or new_output_dir(spark, "invoice-validation"), "lines")
    tagged = quality.tag_invoices(read_invoices(spark, data_dir), read_catalog(spark, data_dir))
    status = F.when(F.size("failed_rules") > 0, "quarantine").otherwise("clean")
    tagged.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(target)
    return quality.invoice_rule_counts(spark.read.parquet(target))


def invoice_line_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct invoice lines with their number of copies, written as a table."""
    target = join(out_dir or new_output_dir(spark, "invoice-dedup"), "lines")
    quality.dedup_lines(read_invoices(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def genre_sales_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token: units, net revenue, lines and titles sold."""
    return sales.genre_sales_revenue(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def title_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 catalog titles with the highest net revenue, with units and distinct buyers."""
    return sales.title_sales_ranking(read_invoices(spark, data_dir), read_catalog(spark, data_dir), k=100)


def monthly_genre_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue and units per month and genre token."""
    return sales.monthly_genre_sales(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def cancellation_rate_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog title: units sold, units cancelled and the cancelled share."""
    return sales.cancellation_rate_by_title(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def country_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: invoices, buyers, lines and net revenue."""
    return sales.country_sales_summary(read_invoices(spark, data_dir))


def publisher_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 publishers with the highest net revenue, with titles sold, units and lines."""
    return sales.publisher_sales_ranking(read_invoices(spark, data_dir), read_catalog(spark, data_dir), k=100)


def publisher_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the share of net revenue held by its 100 highest-earning publishers."""
    return sales.publisher_sales_concentration(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def sales_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, units and titles sold per release year of the title."""
    return sales.sales_by_release_year(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def price_elasticity_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title: months with sales, price range, and how strongly monthly units react to the price."""
    return sales.price_elasticity_by_title(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def sales_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of months since release: titles that old, their units and revenue, and units per title."""
    return sales.sales_after_release(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


def title_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, the 15 other titles that share most of its buyers."""
    return audiences.title_audience_overlap(read_invoices(spark, data_dir), read_catalog(spark, data_dir))


# Reference SQL (DuckDB, over views named after the tables).

_LINES = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

PARSE_INVOICE_DATES_SQL = f"SELECT {_LINES}, {invoice_time('InvoiceDate')} AS InvoiceDateClean FROM invoice_lines"

POSITIVE_INVOICE_LINES_SQL = f"SELECT {_LINES} FROM invoice_lines WHERE Quantity > 0 AND UnitPrice > 0"

INVOICE_CLEANING_SQL = (
    f"SELECT {_LINES}, {invoice_time('InvoiceDate')} AS InvoiceDateClean FROM invoice_lines "
    "WHERE Quantity > 0 AND UnitPrice > 0"
)

INVOICE_VALIDATION_SQL = f"""
WITH ids AS (SELECT DISTINCT id FROM game_catalog WHERE id IS NOT NULL),
     t AS (SELECT l.*, ids.id IS NULL AS unknown FROM invoice_lines l LEFT JOIN ids ON l.StockCode = ids.id)
SELECT 'quantity_not_positive' AS rule, count(*) FILTER (WHERE Quantity IS NULL OR Quantity <= 0) AS lines FROM t
UNION ALL SELECT 'price_not_positive', count(*) FILTER (WHERE UnitPrice IS NULL OR UnitPrice <= 0) FROM t
UNION ALL SELECT 'date_unparsed', count(*) FILTER (WHERE ({invoice_time('InvoiceDate')}) IS NULL) FROM t
UNION ALL SELECT 'unknown_stock_code', count(*) FILTER (WHERE unknown) FROM t
UNION ALL SELECT 'customer_missing', count(*) FILTER (WHERE CustomerID IS NULL) FROM t
UNION ALL SELECT 'description_missing',
                 count(*) FILTER (WHERE Description IS NULL OR {strip('Description')} = '') FROM t"""

INVOICE_LINE_DEDUP_SQL = f"SELECT {_LINES}, count(*) AS copies FROM invoice_lines GROUP BY ALL"

_TITLE_TOKENS = f"""
title_tokens AS (SELECT DISTINCT id, unnest({tokens('data.genre')}) AS genre
                 FROM game_catalog WHERE data.genre IS NOT NULL)"""

GENRE_SALES_REVENUE_SQL = f"""
WITH {_TITLE_TOKENS},
     l AS (SELECT * FROM invoice_lines WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL)
SELECT t.genre, CAST(sum(l.Quantity) AS BIGINT) AS units, sum(l.Quantity * l.UnitPrice) AS revenue,
       count(*) AS lines, count(DISTINCT l.StockCode) AS titles
FROM l JOIN title_tokens t ON l.StockCode = t.id GROUP BY t.genre"""

MONTHLY_GENRE_SALES_SQL = f"""
WITH {_TITLE_TOKENS},
     l AS (SELECT *, CAST(date_trunc('month', {invoice_time('InvoiceDate')}) AS DATE) AS month
           FROM invoice_lines WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL)
SELECT l.month, t.genre, CAST(sum(l.Quantity) AS BIGINT) AS units, sum(l.Quantity * l.UnitPrice) AS revenue
FROM l JOIN title_tokens t ON l.StockCode = t.id WHERE l.month IS NOT NULL GROUP BY l.month, t.genre"""

TITLE_SALES_RANKING_SQL = """
WITH ids AS (SELECT DISTINCT id FROM game_catalog WHERE id IS NOT NULL),
     per AS (SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS units, sum(Quantity * UnitPrice) AS revenue,
                    count(DISTINCT CustomerID) AS customers
             FROM invoice_lines WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL
               AND StockCode IN (SELECT id FROM ids)
             GROUP BY StockCode)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, StockCode) AS INTEGER) AS rank,
       StockCode, units, revenue, customers
FROM per ORDER BY rank LIMIT 100"""

CANCELLATION_RATE_BY_TITLE_SQL = """
WITH ids AS (SELECT DISTINCT id FROM game_catalog WHERE id IS NOT NULL),
     per AS (SELECT StockCode,
                    CAST(coalesce(sum(Quantity) FILTER (WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0), 0)
                         AS BIGINT) AS sold,
                    CAST(coalesce(sum(-Quantity) FILTER (WHERE starts_with(InvoiceNo, 'C') AND Quantity < 0), 0)
                         AS BIGINT) AS cancelled
             FROM invoice_lines WHERE Quantity IS NOT NULL AND StockCode IN (SELECT id FROM ids)
             GROUP BY StockCode)
SELECT StockCode, sold, cancelled, CAST(cancelled AS DOUBLE) / nullif(sold, 0) AS rate FROM per"""

COUNTRY_SALES_SUMMARY_SQL = """
SELECT Country, count(DISTINCT InvoiceNo) AS invoices, count(DISTINCT CustomerID) AS customers,
       count(*) AS lines, sum(Quantity * UnitPrice) AS revenue
FROM invoice_lines GROUP BY Country"""

_PER_TITLE = """
per_title AS (SELECT StockCode AS id, sum(Quantity) AS units, sum(Quantity * UnitPrice) AS revenue, count(*) AS lines
              FROM invoice_lines WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL GROUP BY StockCode)"""

PUBLISHER_SALES_RANKING_SQL = f"""
WITH {_PER_TITLE},
     tp AS (SELECT DISTINCT id, data.publisher AS publisher FROM game_catalog
            WHERE data.publisher IS NOT NULL AND {strip('data.publisher')} <> ''),
     per AS (SELECT publisher, count(*) AS titles, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue,
                    CAST(sum(lines) AS BIGINT) AS lines
             FROM per_title JOIN tp USING (id) GROUP BY publisher)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, publisher) AS INTEGER) AS rank,
       publisher, titles, units, revenue, lines
FROM per ORDER BY rank LIMIT 100"""

PUBLISHER_SALES_CONCENTRATION_SQL = f"""
WITH owners AS (SELECT id, min(data.publisher) AS publisher FROM game_catalog
                WHERE {strip('data.publisher')} <> '' GROUP BY id),
     earned AS (SELECT CAST(date_trunc('month', {invoice_time('InvoiceDate')}) AS DATE) AS month, publisher,
                       sum(Quantity * UnitPrice) AS value
                FROM invoice_lines JOIN owners ON owners.id = StockCode
                WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND ({invoice_time('InvoiceDate')}) IS NOT NULL
                GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY value DESC, publisher) AS r FROM earned)
SELECT month, count(*) AS publishers, sum(value) AS revenue, sum(value) FILTER (r <= 100) AS top_revenue,
       CASE WHEN sum(value) > 0 THEN sum(value) FILTER (r <= 100) / sum(value) END AS share
FROM ranked GROUP BY month"""

SALES_BY_RELEASE_YEAR_SQL = f"""
WITH {_PER_TITLE},
     ty AS (SELECT DISTINCT id, CAST(year({release('data.release_date')}) AS INTEGER) AS release_year FROM game_catalog)
SELECT release_year, count(*) AS titles, CAST(sum(units) AS BIGINT) AS units, sum(revenue) AS revenue
FROM per_title JOIN ty USING (id) GROUP BY release_year"""

PRICE_ELASTICITY_BY_TITLE_SQL = f"""
WITH m AS (SELECT StockCode, date_trunc('month', {invoice_time('InvoiceDate')}) AS month, sum(Quantity) AS units,
                  avg(UnitPrice) AS price, min(UnitPrice) AS lowest, max(UnitPrice) AS highest
           FROM invoice_lines
           WHERE Quantity > 0 AND UnitPrice > 0 AND ({invoice_time('InvoiceDate')}) IS NOT NULL
             AND StockCode IN (SELECT id FROM game_catalog)
           GROUP BY 1, 2)
SELECT StockCode, count(*) AS months, min(lowest) AS min_price, max(highest) AS max_price,
       CASE WHEN max(price) > min(price) * (1 + 1e-9) THEN regr_slope(ln(units), ln(price)) END AS elasticity
FROM m GROUP BY StockCode"""

SALES_AFTER_RELEASE_SQL = f"""
WITH t AS (SELECT id, min(date_trunc('month', {release('data.release_date')})) AS released FROM game_catalog
           GROUP BY id HAVING min({release('data.release_date')}) IS NOT NULL),
     l AS (SELECT *, date_trunc('month', {invoice_time('InvoiceDate')}) AS month FROM invoice_lines),
     months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM l),
     reached AS (SELECT datediff('month', released, month) AS age, count(DISTINCT id) AS titles
                 FROM t JOIN months ON month >= released GROUP BY 1),
     sold AS (SELECT datediff('month', released, month) AS age, sum(Quantity) AS units,
                     sum(Quantity * UnitPrice) AS revenue
              FROM l JOIN t ON StockCode = id AND month >= released
              WHERE Quantity IS NOT NULL AND UnitPrice IS NOT NULL GROUP BY 1)
SELECT CAST(age AS INTEGER) AS age, titles, CAST(coalesce(units, 0) AS BIGINT) AS units,
       coalesce(revenue, 0) AS revenue, coalesce(units, 0) / titles AS units_per_title
FROM reached LEFT JOIN sold USING (age)"""

TITLE_AUDIENCE_OVERLAP_SQL = """
WITH b AS (SELECT DISTINCT StockCode, CustomerID FROM invoice_lines
           WHERE Quantity > 0 AND UnitPrice > 0 AND CustomerID IS NOT NULL
             AND StockCode IN (SELECT id FROM game_catalog)),
     n AS (SELECT StockCode, count(*) AS n FROM b GROUP BY 1),
     s AS (SELECT x.StockCode, y.StockCode AS other_code, count(*) AS shared
           FROM b x JOIN b y ON x.CustomerID = y.CustomerID AND x.StockCode <> y.StockCode GROUP BY ALL),
     o AS (SELECT s.*, shared / (n.n + m.n - shared) AS overlap
           FROM s JOIN n USING (StockCode) JOIN n m ON m.StockCode = other_code)
SELECT StockCode, CAST(row_number() OVER w AS INTEGER) AS rank, other_code, shared, overlap
FROM o WINDOW w AS (PARTITION BY StockCode ORDER BY overlap DESC, shared DESC, other_code)
QUALIFY rank <= 15"""


def _describe_sql() -> str:
    numeric = {"Quantity", "UnitPrice", "CustomerID"}
    parts = []
    for col in INVOICE_COLUMNS:
        mean = f"avg({col})" if col in numeric else "CAST(NULL AS DOUBLE)"
        sd = f"stddev_samp({col})" if col in numeric else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT '{col}' AS column_name, count({col}) AS n, {mean} AS mean, {sd} AS stddev, "
            f"CAST(min({col}) AS VARCHAR) AS min, CAST(max({col}) AS VARCHAR) AS max FROM invoice_lines"
        )
    return "\nUNION ALL ".join(parts)


DESCRIBE_INVOICE_COLUMNS_SQL = _describe_sql()
