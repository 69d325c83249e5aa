"""Sales analyses: invoice lines matched to catalog titles.

Invoice lines outnumber catalog records by an order of magnitude, and a few
titles hold a large share of them. Every job therefore aggregates lines per
stock code (and month, where asked) first. Partial aggregation runs before the
shuffle, so a title with a third of all lines costs one row per map task.
Only then does the aggregate meet the catalog, in an equi-join of one row per
stock code against (id, token) pairs. No join ever sees raw lines keyed by
a hot title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_invoice_time, parse_release_date
from shelfwise.functions.tokens import strip_space
from shelfwise.operators.genres import title_tokens
from shelfwise.storage import ensure_checkpoint_dir


def is_cancellation(invoice_no: Column | None = None) -> Column:
    """Invoice numbers starting with 'C' mark cancellations."""
    return (invoice_no if invoice_no is not None else F.col("InvoiceNo")).startswith("C")


def counted_lines(lines: DataFrame) -> DataFrame:
    """Lines with a quantity and a unit price; cancellations keep their negative quantity."""
    return lines.where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull())


def _sales_measures() -> list[Column]:
    return [
        F.sum("Quantity").alias("units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    ]


def _per_title(lines: DataFrame) -> DataFrame:
    """Counted lines aggregated per stock code (as ``id``): units, revenue and lines."""
    return counted_lines(lines).groupBy("StockCode").agg(*_sales_measures()).withColumnRenamed("StockCode", "id")


def catalog_ids(raw: DataFrame) -> DataFrame:
    """Distinct non-NULL catalog ids."""
    return raw.select("id").where(F.col("id").isNotNull()).distinct()


def genre_sales_revenue(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Per genre token: units, net revenue, counted lines and distinct titles sold."""
    joined = _per_title(lines).join(title_tokens(raw), "id")
    return joined.groupBy("genre").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("titles"),
    )


def monthly_genre_sales(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Net revenue and units per calendar month and genre token (undated lines dropped)."""
    month = F.trunc(F.to_date(parse_invoice_time("InvoiceDate")), "month")
    dated = counted_lines(lines).withColumn("month", month).where(F.col("month").isNotNull())
    per_title = dated.groupBy("StockCode", "month").agg(*_sales_measures()).withColumnRenamed("StockCode", "id")
    joined = per_title.join(title_tokens(raw), "id")
    return joined.groupBy("month", "genre").agg(
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def title_sales_ranking(lines: DataFrame, raw: DataFrame, k: int = 100) -> DataFrame:
    """The k catalog titles with the highest net revenue, with units and distinct buyers."""
    per_title = counted_lines(lines).groupBy("StockCode").agg(
        F.sum("Quantity").cast("bigint").alias("units"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("double").alias("revenue"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
    )
    known = per_title.join(catalog_ids(raw).withColumnRenamed("id", "StockCode"), "StockCode", "left_semi")
    order = [F.col("revenue").desc_nulls_last(), F.col("StockCode").asc()]
    top = known.orderBy(*order).limit(k)
    # At most k rows reach the numbering window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "StockCode",
        "units",
        "revenue",
        "customers",
    )


def cancellation_rate_by_title(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Per catalog title: units sold, units cancelled and cancelled / sold."""
    cancel = is_cancellation()
    qty = F.col("Quantity")
    per_title = (
        lines.where(qty.isNotNull())
        .groupBy("StockCode")
        .agg(
            F.coalesce(F.sum(F.when(~cancel & (qty > 0), qty)), F.lit(0)).cast("bigint").alias("sold"),
            F.coalesce(F.sum(F.when(cancel & (qty < 0), -qty)), F.lit(0)).cast("bigint").alias("cancelled"),
        )
    )
    known = per_title.join(catalog_ids(raw).withColumnRenamed("id", "StockCode"), "StockCode", "left_semi")
    return known.select(
        "StockCode",
        "sold",
        "cancelled",
        F.when(F.col("sold") != 0, F.col("cancelled") / F.col("sold")).cast("double").alias("rate"),
    )


def country_sales_summary(lines: DataFrame) -> DataFrame:
    """Per country: distinct invoices, distinct buyers, lines and net revenue."""
    return lines.groupBy("Country").agg(
        F.count_distinct("InvoiceNo").cast("bigint").alias("invoices"),
        F.count_distinct("CustomerID").cast("bigint").alias("customers"),
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("double").alias("revenue"),
    )


def publisher_sales_ranking(lines: DataFrame, raw: DataFrame, k: int = 100) -> DataFrame:
    """The k publishers with the highest net revenue, with titles sold, units and lines.

    A title belongs to every distinct named publisher among its catalog rows
    (like genre tokens), so its sales count fully for each of them.
    """
    publisher = F.col("data").getField("publisher")
    title_publishers = (
        raw.select("id", publisher.alias("publisher"))
        .where(F.col("publisher").isNotNull() & (strip_space(F.col("publisher")) != ""))
        .distinct()
    )
    per_publisher = _per_title(lines).join(title_publishers, "id").groupBy("publisher").agg(
        F.count(F.lit(1)).cast("bigint").alias("titles"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("publisher").asc()]
    top = per_publisher.orderBy(*order).limit(k)
    # At most k rows reach the numbering window.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "publisher",
        "titles",
        "units",
        "revenue",
        "lines",
    )


def publisher_sales_concentration(lines: DataFrame, raw: DataFrame, k: int = 100) -> DataFrame:
    """Share of each month's net revenue held by the k publishers with the highest revenue in it.

    Each title counts for one publisher, the first by code point among its catalog
    rows. Lines are summed by month and title before the join. ``share`` is NULL
    unless the month's revenue is above 0, and can exceed 1 when the cancellations
    of other publishers outweigh their sales.
    """
    publisher = F.col("data").getField("publisher")
    owners = raw.where(strip_space(publisher) != "").groupBy("id").agg(F.min(publisher).alias("publisher"))
    month = F.trunc(F.to_date(parse_invoice_time("InvoiceDate")), "month")
    counted = lines.select("StockCode", month.alias("month"), (F.col("Quantity") * F.col("UnitPrice")).alias("value"))
    monthly = (
        counted.where(F.col("month").isNotNull() & F.col("value").isNotNull())
        .groupBy("month", F.col("StockCode").alias("id"))
        .agg(F.sum("value").alias("value"))
    )
    earned = monthly.join(owners, "id").groupBy("month", "publisher").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("value").desc(), "publisher"))
    revenue, top = F.sum("value"), F.sum(F.when(F.col("rank") <= k, F.col("value")))
    return (
        earned.withColumn("rank", rank)
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("publishers"),
            revenue.cast("double").alias("revenue"),
            top.cast("double").alias("top_revenue"),
            F.when(revenue > 0, top / revenue).cast("double").alias("share"),
        )
    )


def sales_by_release_year(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Net revenue, units and titles sold per release year of the title.

    A title counts for each distinct release year among its catalog rows;
    titles whose date does not parse form the NULL year.
    """
    year = F.year(parse_release_date(F.col("data").getField("release_date"))).cast("int")
    title_years = raw.select("id", year.alias("release_year")).distinct()
    return (
        _per_title(lines)
        .join(title_years, "id")
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("titles"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def price_elasticity_by_title(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """How strongly each catalog title's sales react to its price.

    Lines with a positive quantity and price are summed by title and calendar month.
    ``elasticity`` is the slope of log units on log mean price over the title's months,
    all weighing the same: -2 means that a price 1% lower goes with 2% more units. It is
    NULL if the monthly prices are the same but for rounding error.
    """
    month = F.trunc(F.to_date(parse_invoice_time("InvoiceDate")), "month")
    monthly = (
        lines.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
        .withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("StockCode", "month")
        .agg(
            F.sum("Quantity").alias("units"),
            F.avg("UnitPrice").alias("price"),
            F.min("UnitPrice").alias("lowest"),
            F.max("UnitPrice").alias("highest"),
        )
    )
    known = monthly.join(catalog_ids(raw).withColumnRenamed("id", "StockCode"), "StockCode", "left_semi")
    price_moved = F.max("price") > F.min("price") * (1 + 1e-9)
    return known.groupBy("StockCode").agg(
        F.count(F.lit(1)).cast("bigint").alias("months"),
        F.min("lowest").alias("min_price"),
        F.max("highest").alias("max_price"),
        F.when(price_moved, F.regr_slope(F.ln("units"), F.ln("price"))).alias("elasticity"),
    )


def sales_after_release(lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Units and revenue by months since release, over all titles that reached that age.

    The sales period runs from the first to the last month in which any line is dated.
    ``titles`` counts every title that has the age in some month of the period, sold or
    not, so ``units_per_title`` is what a new title can expect. A title's release is its
    earliest date in the catalog; lines from before the release month are left out.
    Lines are summed by title and month before they meet the catalog.
    """
    ensure_checkpoint_dir(lines.sparkSession)

    def month_number(time: Column) -> Column:
        return F.year(time) * 12 + F.month(time)

    counts = F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()
    monthly = (
        lines.withColumn("month", month_number(parse_invoice_time("InvoiceDate")))
        .where(F.col("month").isNotNull())
        .groupBy("StockCode", "month")
        .agg(
            F.sum(F.when(counts, F.col("Quantity"))).alias("units"),
            F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"),
        )
        .checkpoint()
    )
    released = month_number(parse_release_date(F.col("data").getField("release_date")))
    titles = raw.groupBy("id").agg(F.min(released).alias("released")).where(F.col("released").isNotNull())
    period = monthly.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    ages = F.sequence(F.greatest(F.col("first") - F.col("released"), F.lit(0)), F.col("last") - F.col("released"))
    # One row per release month meets the single row of the period.
    reached = (
        titles.groupBy("released")
        .agg(F.count(F.lit(1)).alias("titles"))
        .join(F.broadcast(period), F.col("released") <= F.col("last"))
        .select(F.explode(ages).alias("age"), "titles")
        .groupBy("age")
        .agg(F.sum("titles").alias("titles"))
    )
    sold = (
        monthly.join(titles, monthly["StockCode"] == titles["id"])
        .where(F.col("month") >= F.col("released"))
        .groupBy((F.col("month") - F.col("released")).alias("age"))
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    return reached.join(sold, "age", "left").select(
        F.col("age").cast("int").alias("age"),
        F.col("titles").cast("bigint").alias("titles"),
        units.alias("units"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        (units / F.col("titles")).alias("units_per_title"),
    )
