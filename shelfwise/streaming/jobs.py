"""Streaming jobs: feed ingestion, invoice de-duplication and daily revenue.

Every job reads a folder of Parquet files as a stream (new files are picked up
as they land), keeps its progress in a checkpoint folder, and writes its
output idempotently:

* Feed ingestion writes each micro-batch to its own ``batch=<id>`` folders with
  overwrite.
* De-duplication adds the new lines of a batch, and the revenue job replaces the rows
  that a batch changed; both publish the touched months as one new version of their table.

Either way, a micro-batch replayed after a failure leaves the same result
instead of counting twice.

A stopped job started again with the same checkpoint resumes after the last
committed batch, with no loss and no duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.dates import parse_invoice_time
from shelfwise.operators.tasks import dealt
from shelfwise.published import PublishedTable
from shelfwise.schema import FEED_SCHEMA, INVOICE_COLUMNS, INVOICE_SCHEMA, FLAT_FIELDS
from shelfwise.sources.feed import feed_records
from shelfwise.storage import is_folder, join, path_exists

FEED_RECORD_COLUMNS = (
    ["feed_offset", "received_at", "id", "fetched_at"] + [name for name, _ in FLAT_FIELDS] + ["release_date"]
)


def read_stream(spark: SparkSession, folder: str, schema, file_name: str | None = None, max_files: int | None = None):
    """A stream over the Parquet files of a folder, or over its table ``file_name``, a file or a folder of them."""
    reader = spark.readStream.schema(schema)
    if file_name and is_folder(spark, join(folder, file_name)):
        folder, file_name = join(folder, file_name), None
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


# --- feed ingestion ------------------------------------------------------------------


def write_feed_batch(records_path: str, quarantine_path: str):
    """foreachBatch handler: parsed records and quarantined rows of one micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_records(batch).persist()
        try:
            parsed.where(F.col("ok")).select(*FEED_RECORD_COLUMNS).write.mode("overwrite").parquet(
                join(records_path, f"batch={batch_id}")
            )
            parsed.where(~F.col("ok")).select("feed_offset", "received_at", "payload").write.mode(
                "overwrite"
            ).parquet(join(quarantine_path, f"batch={batch_id}"))
        finally:
            parsed.unpersist()

    return handle


def start_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_name: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Parse feed payloads as they arrive; append records and quarantine the rest.

    Outputs under ``out_dir``: ``records/``, ``quarantine/`` and the
    stream's ``checkpoint/``.
    """
    stream = read_stream(spark, source_dir, FEED_SCHEMA, file_name, max_files)
    writer = (
        stream.writeStream.foreachBatch(write_feed_batch(join(out_dir, "records"), join(out_dir, "quarantine")))
        .option("checkpointLocation", join(out_dir, "checkpoint"))
    )
    return _trigger(writer, available_now).start()


def read_feed_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records appended so far by ``start_feed_ingest``; no rows before the first batch."""
    if not path_exists(spark, join(out_dir, "records")):
        return feed_records(spark.createDataFrame([], FEED_SCHEMA)).select(*FEED_RECORD_COLUMNS)
    return spark.read.parquet(join(out_dir, "records")).select(*FEED_RECORD_COLUMNS)


def read_feed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """All feed rows quarantined so far by ``start_feed_ingest``."""
    return spark.read.parquet(join(out_dir, "quarantine")).select("feed_offset", "received_at", "payload")


# --- invoice de-duplication ---------------------------------------------------------------


def write_new_lines(lines_path: str):
    """foreachBatch handler: append the lines of one micro-batch that no earlier one held.

    Lines are stored by invoice month. Copies agree in their date text, so only the months that the batch
    touches are listed and read. A batch and its lines appear together (see ``PublishedTable``): stopped before, it
    leaves nothing; run again after, it finds all its lines stored.
    """
    table = PublishedTable(lines_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        month = F.trunc(F.to_date(parse_invoice_time("InvoiceDate")), "month")
        lines = dealt(batch, *INVOICE_COLUMNS).dropDuplicates(INVOICE_COLUMNS).withColumn("month", month).persist()
        try:
            # Months touched by one micro-batch: bounded by the span of dates it covers.
            months = [row["month"] for row in lines.select("month").distinct().collect()]
            fresh = lines.subtract(table.read(spark, months)) if table.exists(spark) else lines
            table.append(fresh, "month", months)
        finally:
            lines.unpersist()

    return handle


def start_invoice_dedup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_name: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append each distinct invoice line once, however far apart its copies arrive.

    The lines under ``out_dir/lines`` are themselves the memory of what has been
    seen, so the stream holds no state that grows with them.
    """
    stream = read_stream(spark, source_dir, INVOICE_SCHEMA, file_name, max_files)
    writer = stream.writeStream.foreachBatch(write_new_lines(join(out_dir, "lines"))).option(
        "checkpointLocation", join(out_dir, "checkpoint")
    )
    return _trigger(writer, available_now).start()


def read_dedup_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """All distinct lines appended so far by ``start_invoice_dedup``; no rows before the first batch."""
    table = PublishedTable(join(out_dir, "lines"))
    return table.read(spark).select(*INVOICE_COLUMNS) if table.exists(spark) else spark.createDataFrame([], INVOICE_SCHEMA)


# --- daily revenue per stock code ----------------------------------------------------------


def write_revenue_updates(table_path: str):
    """foreachBatch handler: fold the groups one micro-batch changed into the result table.

    The table is partitioned by month. In update mode a batch carries the
    full running totals of every (day, stock code) it changed, so those rows
    replace the stored ones, and only the touched months are read and written
    anew. They are published together (see ``PublishedTable``): a batch that
    stops half-way leaves the table as it was, and replaying one gives the same
    table.
    """
    table = PublishedTable(table_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed = batch.withColumn("month", F.trunc("day", "month")).persist()
        try:
            # Months touched by one micro-batch: bounded by the span of dates it covers.
            months = [r.month for r in changed.select("month").distinct().collect()]
            if not months:
                return
            merged = changed
            if table.exists(spark):
                stored = table.read(spark, months).alias("stored")
                same_group = F.expr("stored.day = changed.day AND stored.StockCode <=> changed.StockCode")
                kept = stored.join(changed.alias("changed"), same_group, "left_anti")
                merged = kept.unionByName(changed)
            table.publish(merged, "month")
        finally:
            changed.unpersist()

    return handle


def start_invoice_revenue(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    file_name: str | None = None,
    available_now: bool = True,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running daily units, revenue and lines per stock code, late lines included.

    The aggregation keeps one state row per (day, stock code) and has no
    watermark, so a line arriving days late still updates its day. Each
    micro-batch emits only the groups it changed (update mode), and those
    replace their rows in the result table under ``out_dir/revenue``.
    """
    stream = read_stream(spark, source_dir, INVOICE_SCHEMA, file_name, max_files)
    counted = stream.where(F.col("Quantity").isNotNull() & F.col("UnitPrice").isNotNull()).withColumn(
        "day", F.to_date(parse_invoice_time("InvoiceDate"))
    )
    daily = (
        counted.where(F.col("day").isNotNull())
        .groupBy("day", "StockCode")
        .agg(
            F.sum("Quantity").cast("bigint").alias("units"),
            F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("double").alias("revenue"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
    )
    writer = (
        daily.writeStream.outputMode("update")
        .foreachBatch(write_revenue_updates(join(out_dir, "revenue")))
        .option("checkpointLocation", join(out_dir, "checkpoint"))
    )
    return _trigger(writer, available_now).start()


def read_invoice_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current daily revenue table kept by ``start_invoice_revenue``; no rows until a line counts."""
    table = PublishedTable(join(out_dir, "revenue"))
    if not table.exists(spark):
        return spark.createDataFrame([], "day date, StockCode string, units bigint, revenue double, lines bigint")
    return table.read(spark).select("day", "StockCode", "units", "revenue", "lines")
