"""Parse the raw text feed of invoice lines into typed lines, flagging bad lines.

Every field arrives as text. Empty text and the exact tokens listed in
``NULL_TOKENS`` mean null in any field. A non-null text that does not parse gives
a null typed value, and ``error`` names the first failing field in the order
quantity, invoice_date, price, customer_id (a missing invoice date also fails).
Parsing is pure column expressions, so it runs the same on a batch DataFrame and
on a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hash_key
from ..schema import FEED_TEXT_COLUMNS, LINE_COLUMNS

# Text values that mean "no value" in the feed (matched exactly, without trimming).
NULL_TOKENS = ["NA", "N/A", "NaN", "nan", "null", "NULL", "None"]

QUANTITY_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"
CUSTOMER_PATTERN = r"^-?[0-9]+(\.[0-9]*)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

FEED_KEY = ["batch_id", "line_no"]


def nullify(text: Column) -> Column:
    """Null for null, empty text or one of the null tokens; otherwise the text unchanged."""
    return F.when(text.isNull() | (text == "") | text.isin(*NULL_TOKENS), F.lit(None)).otherwise(text)


def parse_quantity(text: Column) -> Column:
    return F.when(text.rlike(QUANTITY_PATTERN), text.try_cast("long"))


def parse_price(text: Column) -> Column:
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast("double"))


def parse_customer(text: Column) -> Column:
    """A decimal such as '10007.0', truncated toward zero to an integer id."""
    return F.when(text.rlike(CUSTOMER_PATTERN), text.try_cast("decimal(38,10)").try_cast("long"))


def parse_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' to TIMESTAMP_NTZ; invalid calendar values give null."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("timestamp_ntz"))


def _typed_columns() -> tuple[dict, Column]:
    raw = {c: nullify(F.col(c)) for c in FEED_TEXT_COLUMNS}
    typed = dict(raw)
    typed["quantity"] = parse_quantity(raw["quantity"])
    typed["invoice_date"] = parse_timestamp(raw["invoice_date"])
    typed["price"] = parse_price(raw["price"])
    typed["customer_id"] = parse_customer(raw["customer_id"])
    error = (F.when(raw["quantity"].isNotNull() & typed["quantity"].isNull(), F.lit("quantity"))
             .when(typed["invoice_date"].isNull(), F.lit("invoice_date"))
             .when(raw["price"].isNotNull() & typed["price"].isNull(), F.lit("price"))
             .when(raw["customer_id"].isNotNull() & typed["customer_id"].isNull(), F.lit("customer_id")))
    return typed, error


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed feed lines with ``error``; the key and arrival columns are kept."""
    typed, error = _typed_columns()
    return feed.select("batch_id", "line_no", "received_at",
                       *[typed[c].alias(c) for c in LINE_COLUMNS], error.alias("error"))


def raw_key() -> Column:
    """Hash of the eight raw text fields (nulls distinct from any text): equal text, equal key."""
    return hash_key(*[F.col(c) for c in FEED_TEXT_COLUMNS])


def typed_key() -> Column:
    """Hash of the eight typed line columns, for duplicate detection across sources."""
    return hash_key(*[F.col(c) for c in LINE_COLUMNS])


def parse_with_raw(feed: DataFrame) -> DataFrame:
    """Key, arrival time, raw text fields, ``raw_key``, typed fields (``t_`` prefix) and error."""
    typed, error = _typed_columns()
    return feed.select("batch_id", "line_no", "received_at", *FEED_TEXT_COLUMNS,
                       raw_key().alias("raw_key"),
                       *[typed[c].alias(f"t_{c}") for c in LINE_COLUMNS], error.alias("error"))


def typed_lines(parsed_with_raw: DataFrame) -> DataFrame:
    """The eight typed line columns of a ``parse_with_raw`` frame, under their plain names."""
    return parsed_with_raw.select(*[F.col(f"t_{c}").alias(c) for c in LINE_COLUMNS])


def quarantine(feed: DataFrame) -> DataFrame:
    """Feed rows that fail parsing: key, arrival time, the eight raw fields unchanged, and error."""
    _, error = _typed_columns()
    return (feed.withColumn("error", error).filter(F.col("error").isNotNull())
            .select(*FEED_KEY, "received_at", *FEED_TEXT_COLUMNS, "error"))
