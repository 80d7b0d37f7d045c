"""Transaction messages: decoding the topic envelope, the high-risk alert
filter, payload quarantine and arrival lag.

All of these are stateless per-message projections and filters, so the same
functions serve a batch read of the topic and a streaming one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.codec import decode_payload, decoded_fields, json_key_types, payload_fault, payload_text
from cardlake.functions.times import parse_event_time
from cardlake.schemas import TRANSACTION_COLUMNS

LATE_MESSAGE_SECONDS = 3600


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message as its source position plus the eleven decoded fields.

    Nothing is filtered, cleaned or deduplicated: junk and NULL payloads give
    rows whose fields are all NULL. Rows come out of a one-row generator so a
    later filter on a decoded field is not pushed below the decode, which would
    parse the payload again for each field it tests.
    """
    parsed = messages.select(
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
        decode_payload(payload_text("value")).alias("payload"),
    )
    row = F.struct("partition", "offset", "kafka_timestamp", *decoded_fields("payload"))
    return parsed.select(F.inline(F.array(row)))


def landed_messages(decoded: DataFrame, topic: str) -> DataFrame:
    """Decoded messages in the raw zone's layout. ``landing_file`` is the message's place in
    the topic, by which a rejected one can be looked up."""
    place = F.concat_ws("/", F.lit(topic), "partition", "offset")
    return decoded.select(*TRANSACTION_COLUMNS, place.alias("landing_file"), F.col("kafka_timestamp").alias("landed_at"))


def high_risk_alerts(decoded: DataFrame) -> DataFrame:
    """Decoded messages labelled exactly 1; nothing else is checked."""
    return decoded.where(F.col("is_high_risk") == 1)


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Messages whose payload breaks the declared schema, with the first reason
    and the raw payload kept for inspection.

    The reason becomes a zero-or-one element array that is exploded, so the
    payload is analysed once per message; a filter on the reason would be
    pushed below the projection and repeat the whole analysis.
    """
    typed = messages.select("partition", "offset", "value", json_key_types("value").alias("key_types"))
    reason = payload_fault("value", "key_types")
    return typed.select(
        "partition", "offset", F.explode(F.array_compact(F.array(reason))).alias("reason"), "value"
    )


def message_event_lag(decoded: DataFrame) -> DataFrame:
    """Per topic partition: how far message arrival trails the event time."""
    ts = parse_event_time("event_time_utc")
    lag = (F.unix_micros("kafka_timestamp") - F.unix_micros(ts)) / F.lit(1e6)
    return (
        decoded.select("partition", lag.alias("lag"))
        .groupBy("partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("lag").alias("timed"),
            F.max("lag").alias("max_lag_seconds"),
            F.avg("lag").alias("avg_lag_seconds"),
            F.count_if(F.col("lag") > F.lit(LATE_MESSAGE_SECONDS)).alias("late_over_hour"),
        )
    )


# Expected-result SQL (DuckDB) over a view named txn_messages holding the topic.
_TEXT = "decode(value)"


def _field_sql(name: str, kind: str) -> str:
    path = f"'$.\"{name}\"'"
    jt = f"json_type(j, {path})"
    if kind == "text":
        return (
            f"CASE WHEN {jt} = 'VARCHAR' THEN json_extract_string(j, {path}) "
            f"WHEN {jt} IS NOT NULL AND {jt} <> 'NULL' THEN CAST(json_extract(j, {path}) AS VARCHAR) END AS {name}"
        )
    if kind == "number":
        return (
            f"CASE WHEN {jt} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
            f"THEN CAST(json_extract(j, {path}) AS DOUBLE) END AS {name}"
        )
    return (
        f"CASE WHEN {jt} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(j, {path}) AS INTEGER) END AS {name}"
    )


_KINDS = {"amount": "number", "risk_score": "number", "is_high_risk": "int"}
_FIELDS_SQL = ",\n       ".join(_field_sql(n, _KINDS.get(n, "text")) for n in TRANSACTION_COLUMNS)

DECODE_MESSAGE_STREAM_SQL = f"""
SELECT partition, "offset", kafka_timestamp,
       {_FIELDS_SQL}
FROM (
  SELECT partition, "offset", "timestamp" AS kafka_timestamp,
         CASE WHEN json_valid({_TEXT}) AND json_type({_TEXT}) = 'OBJECT' THEN CAST({_TEXT} AS JSON) END AS j
  FROM txn_messages)
"""

HIGH_RISK_ALERT_STREAM_SQL = f"""
SELECT {", ".join(TRANSACTION_COLUMNS)} FROM ({DECODE_MESSAGE_STREAM_SQL}) WHERE is_high_risk = 1
"""

ALERT_STREAM_TO_TABLE_SQL = f"""
SELECT * FROM ({DECODE_MESSAGE_STREAM_SQL}) WHERE is_high_risk = 1
"""

MESSAGE_EVENT_LAG_SQL = f"""
WITH d AS ({DECODE_MESSAGE_STREAM_SQL}),
l AS (
  SELECT partition, (epoch_us(kafka_timestamp) - epoch_us(
           CASE WHEN regexp_full_match(event_time_utc, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?')
                AND CAST(substr(event_time_utc, 12, 2) AS INTEGER) < 24
                THEN TRY_CAST(CASE WHEN regexp_matches(event_time_utc, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN event_time_utc
                                   ELSE event_time_utc || '+00:00' END AS TIMESTAMPTZ) END)) / 1e6 AS lag
  FROM d)
SELECT partition, COUNT(*) AS messages, COUNT(lag) AS timed, MAX(lag) AS max_lag_seconds,
       AVG(lag) AS avg_lag_seconds, COUNT(*) FILTER (WHERE lag > 3600) AS late_over_hour
FROM l GROUP BY partition
"""


def _fault_sql() -> str:
    types = {"amount": "('DOUBLE', 'BIGINT', 'UBIGINT')", "risk_score": "('DOUBLE', 'BIGINT', 'UBIGINT')",
             "is_high_risk": "('BIGINT', 'UBIGINT')"}
    missing = " OR ".join(f"json_type(j, '$.\"{n}\"') IS NULL" for n in TRANSACTION_COLUMNS)
    wrong = " OR ".join(
        f"json_type(j, '$.\"{n}\"') NOT IN {types.get(n, chr(40) + chr(39) + 'VARCHAR' + chr(39) + chr(41))} "
        f"AND json_type(j, '$.\"{n}\"') <> 'NULL'"
        for n in TRANSACTION_COLUMNS
    )
    return missing, wrong


_MISSING_SQL, _WRONG_SQL = _fault_sql()

MESSAGE_QUARANTINE_SQL = f"""
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL THEN 'not_json_object'
              WHEN {_MISSING_SQL} THEN 'missing_field'
              WHEN {_WRONG_SQL} THEN 'wrong_type' END AS reason
  FROM (
    SELECT partition, "offset", value,
           CASE WHEN value IS NOT NULL AND json_valid({_TEXT}) AND json_type({_TEXT}) = 'OBJECT'
                THEN CAST({_TEXT} AS JSON) END AS j
    FROM txn_messages))
WHERE reason IS NOT NULL
"""
