"""Buyers' visits, kept up to date as invoice lines arrive.

A visit is a series of purchases without a pause of more than ``PAUSE``. A late
line can extend a visit or join two into one, however late it is, so the
stored visits of the buyers in a micro-batch are merged with its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.buyers import bought_lines
from shelfwise.published import PublishedTable
from shelfwise.schema import INVOICE_SCHEMA
from shelfwise.storage import join
from shelfwise.streaming.jobs import read_stream

PAUSE = "interval 24 hours"
#: Buyers are stored in this many parts; only those of the buyers in a micro-batch are written anew.
PARTS = 32
_VISIT = "CustomerID bigint, first_at timestamp, last_at timestamp, invoices array<string>, lines bigint, revenue double"


def single_visits(lines: DataFrame) -> DataFrame:
    """Each buyer's moments with purchases, as visits of their own."""
    return (
        bought_lines(lines)
        .groupBy("CustomerID", F.col("at").alias("first_at"))
        .agg(
            F.first("at").alias("last_at"),
            F.collect_set("InvoiceNo").alias("invoices"),
            F.count("*").alias("lines"),
            F.sum(F.col("Quantity") * F.col("UnitPrice")).alias("revenue"),
        )
    )


def merge_visits(visits: DataFrame) -> DataFrame:
    """Join visits of a buyer that overlap or lie no more than ``PAUSE`` apart.

    A buyer has at most one visit for each minute with purchases, so a window over them is bounded.
    """
    earlier = Window.partitionBy("CustomerID").orderBy("first_at").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("CustomerID").orderBy("first_at").rowsBetween(Window.unboundedPreceding, 0)
    begins = F.col("first_at") > F.max("last_at").over(earlier) + F.expr(PAUSE)
    numbered = visits.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int")).withColumn(
        "visit", F.sum("begins").over(upto)
    )
    return (
        numbered.groupBy("CustomerID", "visit")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.array_distinct(F.flatten(F.collect_list("invoices"))).alias("invoices"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("visit")
    )


def write_visits(table_path: str):
    """foreachBatch handler: merge the lines of one micro-batch into the stored visits.

    The number of the micro-batch is published together with its visits, so a batch that is run again after
    a stop is not counted twice.
    """
    table = PublishedTable(table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = F.pmod(F.xxhash64("CustomerID"), F.lit(PARTS)).cast("int").alias("part")
        fresh = single_visits(batch).select("*", part).persist()
        try:
            # At most PARTS numbers.
            touched = [row["part"] for row in fresh.select("part").distinct().collect()]
            if not touched or table.exists(spark) and table.settings(spark)["batch"] >= batch_id:
                return
            visits = fresh
            if table.exists(spark):
                visits = visits.unionByName(table.read(spark, touched))
            table.publish(merge_visits(visits).select("*", part), "part", {"batch": batch_id})
        finally:
            fresh.unpersist()

    return handle


def start_buyer_visits(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_name: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Keep the visits of all buyers under ``out_dir/visits`` while invoice lines arrive in ``source_dir``."""
    stream = read_stream(spark, source_dir, INVOICE_SCHEMA, file_name, max_files)
    writer = stream.writeStream.foreachBatch(write_visits(join(out_dir, "visits"))).option(
        "checkpointLocation", join(out_dir, "checkpoint")
    )
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def read_buyer_visits(spark: SparkSession, out_dir: str) -> DataFrame:
    """The visits kept so far; no rows until a line counts."""
    table = PublishedTable(join(out_dir, "visits"))
    visits = table.read(spark) if table.exists(spark) else spark.createDataFrame([], _VISIT)
    invoices = F.size("invoices").cast("bigint").alias("invoices")
    return visits.select("CustomerID", "first_at", "last_at", invoices, "lines", "revenue")
