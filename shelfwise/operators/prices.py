"""List prices over time, and what buyers paid of them.

Sales and price changes of a title form one timeline, along which the last price
is carried forward. The work grows with the rows of both, not with their
product, and a title with most of all sales is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions._util import as_col
from shelfwise.functions.dates import parse_invoice_time
from shelfwise.operators.running import running_values


def list_price(column) -> Column:
    """Price text in currency units: digits alone are cents, digits with a decimal point are units, else NULL."""
    text = as_col(column)
    number = text.try_cast("double")
    return F.when(text.rlike(r"^[0-9]+\z"), number / 100).when(text.rlike(r"^[0-9]+[.][0-9]+\z"), number)


def price_history(raw: DataFrame, records: DataFrame) -> DataFrame:
    """When each title's list price was set: ``id``, ``since``, ``feed_offset`` and ``price``.

    Takes the catalog and parsed feed records. A record sets the price from its fetch time on; of
    records fetched at the same time the one delivered last holds. The catalog's price holds before that
    (``since`` is NULL) if all readable prices among a title's rows are equal.
    """
    fetched = records.where("ok and fetched_at is not null").select(
        "id", F.col("fetched_at").alias("since"), "feed_offset", list_price("price").alias("price")
    )
    listed = raw.select("id", list_price(F.col("data").getField("price")).alias("price")).where("price is not null")
    base = listed.groupBy("id").agg(F.min("price").alias("price"), F.max("price").alias("highest"))
    start = base.where("price = highest").select(
        "id", F.lit(None).cast("timestamp").alias("since"), F.lit(None).cast("bigint").alias("feed_offset"), "price"
    )
    return fetched.where("price is not null").unionByName(start)


def price_at_sale(lines: DataFrame, history: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each sold invoice line with the list price in force at that moment and the share of it that was paid.

    ``history`` is as ``price_history`` returns it. Lines count if their quantity and unit price are above
    zero and their date parses. A price set at the very moment of a sale holds for it. Without a known price
    ``list_price`` and ``paid_share`` are NULL; ``paid_share`` also is for titles listed as free.
    """
    sold = (
        lines.where((F.col("Quantity") > 0) & (F.col("UnitPrice") > 0))
        .withColumn("at", parse_invoice_time("InvoiceDate"))
        .where("at is not null")
        .select(F.col("StockCode").alias("id"), "at", F.struct("InvoiceNo", "Quantity", "UnitPrice").alias("line"))
    )
    changes = history.select("id", F.col("since").alias("at"), "feed_offset", F.col("price").alias("set_price"))
    # Of rows at one moment, price changes come first, as they alone have no line.
    timeline = sold.unionByName(changes, allowMissingColumns=True)
    priced = running_values(
        timeline, ["id"], ["at", "line", "feed_offset"], {"list_price": ("last", "set_price")}, partitions
    )
    share = F.when(F.col("list_price") != 0, F.col("line.UnitPrice") / F.col("list_price"))
    return priced.where("line is not null").select(
        "line.InvoiceNo",
        F.col("id").alias("StockCode"),
        F.col("at").alias("sold_at"),
        "line.Quantity",
        "line.UnitPrice",
        "list_price",
        share.alias("paid_share"),
    )
