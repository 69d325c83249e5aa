"""Parsing the JSON text of the re-scrape feed with a declared schema.

Each payload is parsed into struct columns in a first step and its fields are
taken from them in a second, so the number of parses does not grow with the
fields. ``from_json`` keeps partial results: a field of the wrong JSON type (a
review count sent as a string) becomes NULL on its own. Text fields are parsed
twice, as VARIANT for their JSON type and as STRING for their text: a string is
kept, a number sent for a text field (a price of 10.0) is taken as written, and
an object, array or boolean gives NULL. The same expressions work on a batch
DataFrame and on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import parse_release_date
from shelfwise.schema import FEED_PAYLOAD_SCHEMA, FLAT_FIELDS, TEXT_FIELDS
from shelfwise.sources.json_files import is_json_object

# JSON value types that a text field accepts (numbers are taken as their text).
_TEXT_TYPES = ("STRING", "BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# ISO-8601 date and time with a zone.
_ZONED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def _text_schema(schema: T.StructType) -> T.StructType:
    """The text fields of a schema, declared as strings."""
    fields = []
    for field in schema.fields:
        if isinstance(field.dataType, T.VariantType):
            fields.append(T.StructField(field.name, T.StringType()))
        elif isinstance(field.dataType, T.StructType) and _text_schema(field.dataType).fields:
            fields.append(T.StructField(field.name, _text_schema(field.dataType)))
    return T.StructType(fields)


def _with_payload(feed: DataFrame) -> DataFrame:
    """Add ``parsed``, ``record`` (declared types) and ``texts`` (text fields as written)."""
    return feed.select(
        *(name for name in ("feed_offset", "received_at", "payload") if name in feed.columns),
        is_json_object("payload").alias("parsed"),
        F.from_json("payload", FEED_PAYLOAD_SCHEMA).alias("record"),
        F.from_json("payload", _text_schema(FEED_PAYLOAD_SCHEMA)).alias("texts"),
    )


def _text(path: str) -> Column:
    kind = F.schema_of_variant(F.col(f"record.{path}"))
    accepted = kind.isin(*_TEXT_TYPES) | kind.startswith("DECIMAL")
    return F.when(F.col("parsed") & accepted, F.col(f"texts.{path}"))


def _field(name: str) -> Column:
    return _text(f"data.{name}") if name in TEXT_FIELDS else F.when(F.col("parsed"), F.col(f"record.data.{name}"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """One row per feed row: whether it parsed, and the payload's declared fields.

    ``parsed`` is false for text that is not one JSON object (truncated JSON, text
    after the object, empty text, ``null``); then every field is NULL. Unknown
    fields are ignored.
    """
    return _with_payload(feed).select(
        "feed_offset",
        "parsed",
        _text("id").alias("id"),
        _text("fetched_at").alias("fetched_at_text"),
        _field("appid").alias("app_id"),
        _field("publisher").alias("publisher"),
        _field("price").alias("price"),
        _field("positive").alias("positive"),
    )


def feed_records(feed: DataFrame) -> DataFrame:
    """Split the feed into flat parsed records and a quarantine flag.

    Returns the feed columns plus ``ok`` (payload is an object with a
    non-empty id and a data object), ``id``, ``fetched_at`` (ISO-8601 text with a
    zone as a timestamp, NULL for other text) and the flat catalog fields.
    Callers keep ``ok`` rows as records and send the rest, with their
    ``feed_offset`` and ``payload``, to quarantine.
    """
    ok = F.coalesce(F.col("parsed") & (_text("id") != "") & F.col("record.data").isNotNull(), F.lit(False))
    fetched_at = _text("fetched_at")
    return _with_payload(feed).select(
        "feed_offset",
        "received_at",
        "payload",
        ok.alias("ok"),
        _text("id").alias("id"),
        F.when(fetched_at.rlike(_ZONED_TIME), F.try_to_timestamp(fetched_at)).alias("fetched_at"),
        *(_field(source).alias(name) for name, source in FLAT_FIELDS),
        parse_release_date(_field("release_date")).alias("release_date"),
    )
