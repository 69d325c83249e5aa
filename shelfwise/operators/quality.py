"""Validation rules and de-duplication for the catalog and the invoice lines.

Each rule is a boolean expression. A row's failed rules are collected into an
array in one projection, so one pass tags every row. The quarantine, the
clean rows and the per-rule counts all derive from that tagged table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.dates import RELEASE_DATE_SHAPE, parse_invoice_time, parse_release_date
from shelfwise.functions.numbers import decimal_text
from shelfwise.functions.tokens import strip_space
from shelfwise.operators.tasks import dealt
from shelfwise.schema import INVOICE_COLUMNS
from shelfwise.storage import ensure_checkpoint_dir

#: Unknown stock codes are sent to every task up to this many (some 50 MB); beyond it they are joined by a shuffle.
BROADCAST_CODES = 1_000_000

CATALOG_RULES = [
    "data_null",
    "release_date_invalid",
    "price_invalid",
    "discount_invalid",
    "age_invalid",
    "publisher_blank",
    "repeated_record",
]

INVOICE_RULES = [
    "quantity_not_positive",
    "price_not_positive",
    "date_unparsed",
    "unknown_stock_code",
    "customer_missing",
    "description_missing",
]


def _failed(rules: list[tuple[str, Column]]) -> Column:
    """Array of the names of the rules whose condition is true."""
    tagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.filter(tagged, lambda r: r.isNotNull())


def tag_catalog(raw: DataFrame) -> DataFrame:
    """Distinct catalog records with ``copies`` and ``failed_rules``.

    Identical rows (same id and record) are aggregated first, with map-side
    combining, so a record repeated a huge number of times never gathers in
    one task. Each distinct record is then checked once. Field rules apply
    only when the record is present; a record is repeated when it has more
    than one copy.
    """
    records = raw.groupBy("id", "data").agg(F.count(F.lit(1)).alias("copies"))
    data = F.col("data")

    def field(name: str) -> Column:
        return data.getField(name)

    present = data.isNotNull()
    age_digits = F.regexp_extract(field("required_age"), r"^[0-9]+", 0)
    discount = decimal_text(field("discount"))
    rules = [
        ("data_null", data.isNull()),
        (
            "release_date_invalid",
            present
            & field("release_date").isNotNull()
            & (~field("release_date").rlike(RELEASE_DATE_SHAPE) | parse_release_date(field("release_date")).isNull()),
        ),
        ("price_invalid", present & field("price").isNotNull() & ~field("price").rlike(r"^[0-9]+\z")),
        (
            "discount_invalid",
            present & field("discount").isNotNull() & ~F.coalesce(discount.between(0, 100), F.lit(False)),
        ),
        (
            "age_invalid",
            present
            & field("required_age").isNotNull()
            & (~field("required_age").rlike(r"^[0-9]+\+?\z") | (age_digits.try_cast("double") > 99)),
        ),
        ("publisher_blank", present & (field("publisher").isNull() | (strip_space(field("publisher")) == ""))),
        ("repeated_record", present & (F.col("copies") > 1)),
    ]
    return records.withColumn("failed_rules", _failed(rules))


def catalog_rule_failures(tagged: DataFrame) -> DataFrame:
    """(id, rule, rows): how many rows of each id fail each rule."""
    return (
        tagged.select("id", "copies", F.explode("failed_rules").alias("rule"))
        .groupBy("id", "rule")
        .agg(F.sum("copies").cast("bigint").alias("rows"))
    )


def tag_invoices(lines: DataFrame, raw: DataFrame, broadcast_codes: int = BROADCAST_CODES) -> DataFrame:
    """Invoice lines plus ``failed_rules``, in even tasks.

    Stock codes without a catalog title are found first. They are few as a rule, so lines needn't be
    brought together by stock code, where one title may hold a large share of them.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    ids = raw.select(F.col("id").alias("StockCode"))
    unknown = lines.select("StockCode").distinct().join(ids, "StockCode", "left_anti").where("StockCode is not null")
    unknown = unknown.withColumn("unknown", F.lit(True)).checkpoint()
    few = unknown.count() <= broadcast_codes
    joined = dealt(lines).join(F.broadcast(unknown) if few else unknown, "StockCode", "left")
    qty, price = F.col("Quantity"), F.col("UnitPrice")
    rules = [
        ("quantity_not_positive", qty.isNull() | (qty <= 0)),
        ("price_not_positive", price.isNull() | (price <= 0)),
        ("date_unparsed", parse_invoice_time("InvoiceDate").isNull()),
        ("unknown_stock_code", F.col("StockCode").isNull() | F.col("unknown")),
        ("customer_missing", F.col("CustomerID").isNull()),
        ("description_missing", F.col("Description").isNull() | (strip_space(F.col("Description")) == "")),
    ]
    return joined.select(*INVOICE_COLUMNS, _failed(rules).alias("failed_rules"))


def invoice_rule_counts(tagged: DataFrame) -> DataFrame:
    """(rule, lines) for every rule, zero included, from one aggregation."""
    counts = tagged.agg(
        *[F.count_if(F.array_contains("failed_rules", rule)).cast("bigint").alias(rule) for rule in INVOICE_RULES]
    )
    rows = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("lines")) for rule in INVOICE_RULES]
    return counts.select(F.inline(F.array(*rows)))


def dedup_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per distinct line (NULLs equal), with ``copies``, the number of input rows equal to it.

    Copies are brought together first: most lines have none, so counting them before would only fill memory.
    """
    cols = columns or INVOICE_COLUMNS
    return dealt(lines, *cols).groupBy(*cols).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
