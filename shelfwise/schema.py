"""Declared schemas of the store's data.

Reading with a declared schema skips inference (a full extra pass over JSON) and
makes every job see the same types whatever subset of files it reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

PLATFORMS_TYPE = T.StructType(
    [
        T.StructField("linux", T.BooleanType()),
        T.StructField("mac", T.BooleanType()),
        T.StructField("windows", T.BooleanType()),
    ]
)

# One scraped catalog record; fields in the order the store exports them (by name).
RECORD_TYPE = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("ccu", T.LongType()),
        T.StructField("discount", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("languages", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("negative", T.LongType()),
        T.StructField("platforms", PLATFORMS_TYPE),
        T.StructField("positive", T.LongType()),
        T.StructField("price", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("required_age", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("data", RECORD_TYPE)]
)

# Text fields of a record. In feed payloads they are declared as VARIANT so
# the parser can tell a JSON string or number (kept as text) from any other
# JSON type (read as NULL); numeric fields keep their declared types.
TEXT_FIELDS = ["discount", "genre", "languages", "name", "price", "publisher", "release_date", "required_age", "type"]

FEED_RECORD_TYPE = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if f.name in TEXT_FIELDS else f.dataType)
        for f in RECORD_TYPE.fields
    ]
)

# One feed payload: a catalog record plus the time the scraper fetched it.
FEED_PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.VariantType()),
        T.StructField("fetched_at", T.VariantType()),
        T.StructField("data", FEED_RECORD_TYPE),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]
)

INVOICE_COLUMNS = [f.name for f in INVOICE_SCHEMA.fields]

# Columns of the flat catalog, in order, and the record field each one comes from.
FLAT_FIELDS = [
    ("app_id", "appid"),
    ("name", "name"),
    ("genre", "genre"),
    ("price", "price"),
    ("publisher", "publisher"),
    ("type", "type"),
    ("required_age", "required_age"),
    ("positive", "positive"),
    ("negative", "negative"),
    ("languages", "languages"),
    ("discount", "discount"),
]

FLAT_COLUMNS = ["id"] + [name for name, _ in FLAT_FIELDS] + ["release_date"]
