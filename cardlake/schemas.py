"""Declared schemas of every table the jobs read or write.

All fields are nullable. Column order is part of each layer's definition: readers
select columns in this order so that a partition column discovered from the
directory layout never moves to the end of a result.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven transaction fields, in the order CSV files and JSON messages use.
TRANSACTION_FIELDS = [
    ("transaction_id", T.StringType()),
    ("card_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("merchant", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("country", T.StringType()),
    ("channel", T.StringType()),
    ("event_time_utc", T.StringType()),
    ("is_high_risk", T.IntegerType()),
    ("risk_score", T.DoubleType()),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TRANSACTION = _struct(TRANSACTION_FIELDS)
TRANSACTION_COLUMNS = [name for name, _ in TRANSACTION_FIELDS]

# Raw zone: landed rows plus the file they came in and when it landed.
RAW_TXN = _struct(
    TRANSACTION_FIELDS
    + [("landing_file", T.StringType()), ("landed_at", T.TimestampType())]
)

# Raw rows that do not reach silver. ``line`` has the text of a CSV line that is no record.
QUARANTINE = _struct(
    TRANSACTION_FIELDS
    + [("landing_file", T.StringType()), ("landed_at", T.TimestampType()), ("line", T.StringType()),
       ("reason", T.StringType()), ("ingest_batch", T.StringType())]
)

# Landed files that reached the lakehouse, with how many of their rows each layer kept.
INGESTED = _struct(
    [("landing_file", T.StringType()), ("landed_at", T.TimestampType()), ("data_lines", T.LongType()),
     ("bronze_rows", T.LongType()), ("silver_rows", T.LongType()), ("ingest_batch", T.StringType())]
)

BRONZE = _struct(TRANSACTION_FIELDS + [("event_time_utc_ts", T.TimestampType())])
BRONZE_COLUMNS = BRONZE.fieldNames()

SILVER = _struct(
    list(zip(BRONZE.fieldNames(), [f.dataType for f in BRONZE.fields]))
    + [
        ("transaction_date", T.DateType()),
        ("transaction_hour", T.IntegerType()),
        ("risk_level", T.StringType()),
    ]
)
SILVER_COLUMNS = SILVER.fieldNames()

GOLD = _struct(
    [
        ("card_id", T.StringType()),
        ("transaction_date", T.DateType()),
        ("tx_count", T.LongType()),
        ("total_amount", T.DoubleType()),
        ("max_amount", T.DoubleType()),
        ("avg_amount", T.DoubleType()),
        ("avg_risk_score", T.DoubleType()),
        ("high_risk_tx_count", T.LongType()),
        ("max_risk_score", T.DoubleType()),
        ("high_risk_ratio", T.DoubleType()),
        ("is_card_high_risk_day", T.IntegerType()),
        ("has_extreme_risk", T.IntegerType()),
    ]
)
GOLD_COLUMNS = GOLD.fieldNames()

# Every version of a card-day that the card-day stream has stored.
CARD_DAY_VERSIONS = T.StructType([*GOLD.fields, T.StructField("batch_id", T.LongType())])

# Unscored transactions awaiting the scoring rules.
AUTH_REQUEST = _struct(
    [
        ("transaction_id", T.StringType()),
        ("card_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("merchant", T.StringType()),
        ("amount", T.DoubleType()),
        ("currency", T.StringType()),
        ("country", T.StringType()),
        ("channel", T.StringType()),
        ("event_time", T.TimestampType()),
        ("boost", T.BooleanType()),
    ]
)
AUTH_REQUEST_COLUMNS = AUTH_REQUEST.fieldNames()

# Spark's Kafka record envelope.
MESSAGE = _struct(
    [
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("topic", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("timestamp", T.TimestampType()),
        ("timestampType", T.IntegerType()),
    ]
)

# One physical line of a landed CSV file.
LANDING_LINE = _struct(
    [
        ("landing_file", T.StringType()),
        ("line_no", T.IntegerType()),
        ("line", T.StringType()),
    ]
)

# Decoded message: source position plus the eleven transaction fields.
DECODED_MESSAGE = _struct(
    [
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("kafka_timestamp", T.TimestampType()),
    ]
    + TRANSACTION_FIELDS
)

TABLE_SCHEMAS = {
    "card_txns": RAW_TXN,
    "auth_requests": AUTH_REQUEST,
    "txn_messages": MESSAGE,
    "landing_lines": LANDING_LINE,
    "card_day_features": GOLD,
    "card_day_versions": CARD_DAY_VERSIONS,
}
