"""Which purchases each cancellation undoes.

Cancellations take the oldest units that are left, so the units undone are always the
first ones bought. Numbering the units of a buyer and title by running totals turns
purchases and cancellations into intervals on one line, and a cancellation undoes the purchases
that its interval overlaps. Every overlap begins where one of the two intervals
begins, so carrying the latest of each along that line finds all of them in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_invoice_time
from shelfwise.operators.running import running_values
from shelfwise.operators.sales import is_cancellation
from shelfwise.operators.sequences import previous_in_order
from shelfwise.storage import ensure_checkpoint_dir


def _summed(events: DataFrame) -> DataFrame:
    """Lines of an invoice with the same title, buyer and moment as one, with their units."""
    return events.groupBy("CustomerID", "StockCode", "at", "InvoiceNo", "undoes").agg(F.sum(F.abs("Quantity")).alias("units"))


def match_refunds(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row for each cancellation and purchase that it undoes, and for each cancellation with units left over.

    Lines of an invoice with the same title, buyer and moment count as one purchase or cancellation. Both
    are taken by date, then invoice number, and a cancellation undoes only what was bought at or
    before its date. ``units`` of a cancellation add up to its own; units that match no purchase
    have NULL in ``purchase_invoice`` and ``purchased_at``, as do those without a buyer or date.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    undoes = is_cancellation()
    counted = ((F.col("Quantity") > 0) & ~undoes) | ((F.col("Quantity") < 0) & undoes)
    has_owner = F.col("CustomerID").isNotNull() & F.col("at").isNotNull()
    owner = F.struct("CustomerID", "StockCode")
    events = lines.where(counted).select(
        "CustomerID", "StockCode", parse_invoice_time("InvoiceDate").alias("at"), "InvoiceNo", undoes.alias("undoes"), "Quantity"
    )
    cancelled = _summed(events.where("undoes")).withColumn("owner", F.when(has_owner, owner)).checkpoint()
    known = cancelled.where("owner is not null")
    # Most buyers cancel nothing; their purchases leave before the others are summed up.
    owners = known.select(F.col("owner").alias("cancelling")).distinct()
    bought = events.where(~F.col("undoes") & has_owner).join(owners, owner == F.col("cancelling"), "left_semi")
    # Stored, as dealing rows by range reads them twice.
    purchases = _summed(bought).withColumn("owner", owner).checkpoint()
    order = ["at", "undoes", "InvoiceNo"]
    totals = running_values(
        purchases.unionByName(known).select(
            "*",
            F.when(F.col("undoes"), 0).otherwise(F.col("units")).alias("buys"),
            F.when(F.col("undoes"), F.col("units")).otherwise(0).alias("wants"),
        ),
        ["owner"], order, {"bought": ("sum", "buys"), "wanted": ("sum", "wants")}, partitions,
    )
    # Units wanted when nothing was left stay unmatched for good, so the largest shortfall so far counts.
    short = F.when(F.col("undoes"), F.least(F.col("bought") - F.col("wanted"), F.lit(0)))
    reached = running_values(totals.withColumn("short", short), ["owner"], order, {"lost": ("min", "short")}, partitions)
    ends = F.when(F.col("undoes"), F.col("wanted") + F.col("lost")).otherwise(F.col("bought"))
    numbered = reached.select("owner", "at", "undoes", "InvoiceNo", "units", ends.alias("end")).checkpoint()
    undone = previous_in_order(numbered.where("undoes"), "owner", ["at", "InvoiceNo"], ["end"], partitions).withColumn(
        "start", F.coalesce("prev_end", F.lit(0))
    )
    interval = F.struct("InvoiceNo", "at", "end")
    starts = (
        numbered.where("not undoes")
        .select("owner", (F.col("end") - F.col("units")).alias("start"), interval.alias("purchase"))
        .unionByName(
            undone.where("end > start").select("owner", "start", interval.alias("refund")), allowMissingColumns=True
        )
    )
    latest = {"of": ("last", "purchase"), "by": ("last", "refund")}
    met = running_values(starts, ["owner"], ["start"], latest, partitions)
    matched = met.select(
        "owner.*",
        F.col("by.InvoiceNo").alias("cancel_invoice"),
        F.col("by.at").alias("cancelled_at"),
        F.col("of.InvoiceNo").alias("purchase_invoice"),
        F.col("of.at").alias("purchased_at"),
        (F.least("of.end", "by.end") - F.col("start")).alias("units"),
    ).where("purchase_invoice is not null and cancel_invoice is not null and units > 0")
    rest = undone.select("owner.*", "InvoiceNo", "at", (F.col("units") - F.col("end") + F.col("start")).alias("units"))
    nameless = cancelled.where("owner is null").select("CustomerID", "StockCode", "InvoiceNo", "at", "units")
    left_over = rest.where("units > 0").unionByName(nameless)
    return matched.unionByName(
        left_over.withColumnsRenamed({"InvoiceNo": "cancel_invoice", "at": "cancelled_at"}), allowMissingColumns=True
    )
