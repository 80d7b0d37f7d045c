"""Streaming jobs over the transaction topic and the unscored request feed.

Each ``*_query`` function builds a streaming (or batch) DataFrame from a source
of messages or requests; :mod:`cardlake.plans.streams` starts them against
checkpointed sinks. The stateless jobs (decode, alert filter, silver, scoring)
are plain projections and filters. The stateful ones keep Spark-managed state
keyed by their group and write an update-mode keyed table (see
:mod:`cardlake.streaming.keyed`). No watermark is set on purpose: results must
include every message however late it arrives, so state per key is kept for the
life of the query; on a cluster use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.codec import encode_json
from cardlake.functions.measures import exact_sum
from cardlake.functions.scoring import DEFAULT_FRAUD_RATE, score_transactions
from cardlake.functions.times import MICROS_PER_HOUR, format_event_time, parse_event_time
from cardlake.operators.activity import above_largest, with_history
from cardlake.operators.layers import (
    enrich_silver,
    finish_gold,
    gold_measures,
    keep_valid_event_time,
    present_fields,
    silver_rule,
)
from cardlake.operators.messages import decode_messages, high_risk_alerts
from cardlake.schemas import AUTH_REQUEST_COLUMNS, DECODED_MESSAGE, SILVER_COLUMNS, TRANSACTION_COLUMNS


def alert_query(messages: DataFrame, with_position: bool = False) -> DataFrame:
    """Decoded messages labelled high risk, optionally with their position."""
    alerts = high_risk_alerts(decode_messages(messages))
    cols = DECODED_MESSAGE.fieldNames() if with_position else TRANSACTION_COLUMNS
    return alerts.select(*cols)


def json_messages(transactions: DataFrame) -> DataFrame:
    """Rows with the eleven transaction fields as unkeyed JSON messages."""
    return transactions.select(F.lit(None).cast("binary").alias("key"), encode_json().alias("value"))


def alert_messages_query(messages: DataFrame) -> DataFrame:
    """Alerts encoded as unkeyed JSON messages (NULL fields as JSON null)."""
    return json_messages(alert_query(messages))


def decoded_query(messages: DataFrame) -> DataFrame:
    """Every message decoded, with its source position."""
    return decode_messages(messages)


def silver_from_messages_query(messages: DataFrame) -> DataFrame:
    """Decoded messages passing the bronze and silver rules, enriched as silver."""
    present = decode_messages(messages).where(present_fields() & silver_rule())
    return enrich_silver(keep_valid_event_time(present)).select(*SILVER_COLUMNS)


def card_daily_features_query(messages: DataFrame) -> DataFrame:
    """Gold card-day features maintained from the message stream."""
    silver = silver_from_messages_query(messages)
    return finish_gold(silver.groupBy("card_id", "transaction_date").agg(*gold_measures()))


def alert_card_hours_query(messages: DataFrame) -> DataFrame:
    """Alerts per (event-time hour, card); the hourly report sums these.

    Keeping state per (hour, card) rather than a set of cards per hour keeps
    each state row small however many cards alert in one hour.
    """
    alerts = alert_query(messages).withColumn("ts", parse_event_time("event_time_utc")).where(F.col("ts").isNotNull())
    return alerts.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "card_id").agg(
        F.count(F.lit(1)).alias("alerts")
    )


def hourly_alert_counts(card_hours: DataFrame) -> DataFrame:
    """Alerts and distinct alerting cards per hour from the (hour, card) table."""
    return card_hours.groupBy("window_start").agg(
        F.sum("alerts").alias("alerts"), F.count("card_id").alias("distinct_cards")
    )


def alerts_per_card_query(messages: DataFrame) -> DataFrame:
    """Running tally of alerts per decoded card (NULL card is its own row)."""
    alerts = alert_query(messages, with_position=True)
    return alerts.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        exact_sum("amount").alias("total_amount"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )


#: An alert this long after the card's previous one opens a new case.
QUIET_HOURS = 6
CASE_PART_KEYS = ["card_id", "period", "transaction_id"]


def case_parts_query(messages: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """Alerts per card, transaction and period of ``quiet_hours``.

    Two alerts of a card in one period are never further apart than a case allows, so a period
    always belongs to one case and can be counted before the cases are known.
    """
    alerts = keep_valid_event_time(alert_query(messages).where("card_id IS NOT NULL"))
    period = F.floor(F.unix_micros("event_time_utc_ts") / (quiet_hours * MICROS_PER_HOUR))
    return alerts.groupBy("card_id", period.alias("period"), "transaction_id").agg(
        F.min("event_time_utc_ts").alias("first"), F.max("event_time_utc_ts").alias("last"),
        F.count(F.lit(1)).alias("alerts"), F.max("amount").alias("largest_amount"),
    )


def cases_by_card(parts: DataFrame, quiet_hours: int = QUIET_HOURS) -> DataFrame:
    """All cases of each card, in order, from its counted periods.

    A card's cases are one value, so new ones replace the old together and joined cases leave no trace.
    """
    in_order = Window.partitionBy("card_id").orderBy("period")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    periods = (
        parts.groupBy("card_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opened", F.when(F.coalesce(pause > quiet_hours * MICROS_PER_HOUR, F.lit(True)), F.col("first")))
        .select("card_id", "period", F.max("opened").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias("case_start"))
    )
    cases = parts.join(periods, ["card_id", "period"]).groupBy("card_id", "case_start").agg(
        F.max("last").alias("case_end"), F.sum("alerts").alias("alerts"),
        F.count_distinct("transaction_id").alias("transactions"), F.max("largest_amount").alias("largest_amount"),
    )
    case = F.struct(*[name for name in cases.columns if name != "card_id"])
    return cases.groupBy("card_id").agg(F.sort_array(F.collect_list(case)).alias("cases"))


DEDUP_COLUMNS = ["transaction_id", "partition", "offset", "kafka_timestamp"] + [
    c for c in TRANSACTION_COLUMNS if c != "transaction_id"
] + ["deliveries"]


def message_dedup_query(messages: DataFrame) -> DataFrame:
    """First delivery of each transaction id and the number of deliveries.

    The first delivery is the smallest (timestamp, partition, offset), found as
    the minimum of a struct led by those fields, so it does not depend on the
    order in which micro-batches see the copies.
    """
    decoded = decode_messages(messages).where(F.col("transaction_id").isNotNull())
    rest = [c for c in TRANSACTION_COLUMNS if c != "transaction_id"]
    first = F.min(F.struct("kafka_timestamp", "partition", "offset", *rest)).alias("first")
    agg = decoded.groupBy("transaction_id").agg(first, F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "transaction_id",
        *[F.col(f"first.{c}").alias(c) for c in ["partition", "offset", "kafka_timestamp", *rest]],
        "deliveries",
    )


def scored_requests_query(requests: DataFrame, fraud_rate: float = DEFAULT_FRAUD_RATE) -> DataFrame:
    """Arriving unscored requests with risk_score and is_high_risk appended."""
    return score_transactions(requests.select(*AUTH_REQUEST_COLUMNS), fraud_rate)


def scored_alerts_query(requests: DataFrame, fraud_rate: float = DEFAULT_FRAUD_RATE) -> DataFrame:
    """Scored requests labelled high risk, emitted as they arrive."""
    return scored_requests_query(requests, fraud_rate).where(F.col("is_high_risk") == 1)


def requests_with_history_query(requests: DataFrame, features: DataFrame,
                                fraud_rate: float = DEFAULT_FRAUD_RATE) -> DataFrame:
    """Scored requests and what the card-days stored before their date say about the card."""
    scored = scored_requests_query(requests, fraud_rate).select(
        "transaction_id", "card_id", "amount", "event_time", "risk_score", "is_high_risk"
    )
    return with_history(scored, features).withColumn("above_largest", above_largest())


def landed_layout(scored: DataFrame) -> DataFrame:
    """Scored requests in the declared transaction layout: event time as UTC
    ISO-8601 text and no boost column."""
    return scored.withColumn("event_time_utc", format_event_time("event_time")).select(*TRANSACTION_COLUMNS)


def scored_messages_query(requests: DataFrame, fraud_rate: float = DEFAULT_FRAUD_RATE) -> DataFrame:
    """Scored requests as unkeyed JSON transaction messages."""
    return json_messages(landed_layout(scored_requests_query(requests, fraud_rate)))


# Expected-result SQL (DuckDB) for the final state of each stream, over views named
# txn_messages and auth_requests.
from cardlake.functions.scoring import SCORE_TRANSACTIONS_SQL as _SCORED
from cardlake.operators.layers import EXACT_SUM_SQL as _SUM, EVENT_TIME_SQL as _TS
from cardlake.operators.layers import gold_sql_over, silver_sql_over
from cardlake.operators.messages import DECODE_MESSAGE_STREAM_SQL as _DECODED

STREAM_SILVER_FROM_MESSAGES_SQL = silver_sql_over(f"({_DECODED})")

STREAM_CARD_DAILY_FEATURES_SQL = gold_sql_over(f"({_DECODED})")

STREAM_ALERT_COUNTS_BY_HOUR_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, ts) AS window_start, COUNT(*) AS alerts, COUNT(DISTINCT card_id) AS distinct_cards
FROM (SELECT *, {_TS.format(c='event_time_utc')} AS ts FROM ({_DECODED}) WHERE is_high_risk = 1)
WHERE ts IS NOT NULL GROUP BY 1
"""

STREAM_ALERTS_PER_CARD_SQL = f"""
SELECT card_id, COUNT(*) AS alerts, {_SUM.format(c='amount')} AS total_amount,
       MIN(kafka_timestamp) AS first_seen, MAX(kafka_timestamp) AS last_seen
FROM ({_DECODED}) WHERE is_high_risk = 1 GROUP BY card_id
"""

ALERT_CASES_SQL = f"""
WITH a AS (SELECT * FROM (SELECT *, {_TS.format(c='event_time_utc')} AS ts FROM ({_DECODED}) WHERE is_high_risk = 1)
           WHERE ts IS NOT NULL AND card_id IS NOT NULL),
o AS (SELECT *, CASE WHEN ts - LAG(ts) OVER (PARTITION BY card_id ORDER BY ts) <= INTERVAL 6 HOUR THEN 0 ELSE 1 END AS opens FROM a),
c AS (SELECT *, SUM(opens) OVER (PARTITION BY card_id ORDER BY ts) AS n FROM o)
SELECT card_id, MIN(ts) AS case_start, MAX(ts) AS case_end, COUNT(*) AS alerts,
       COUNT(DISTINCT transaction_id) AS transactions, MAX(amount) AS largest_amount
FROM c GROUP BY card_id, n
"""

STREAM_MESSAGE_DEDUP_SQL = f"""
SELECT transaction_id, partition, "offset", kafka_timestamp, card_id, customer_id, merchant, amount, currency,
       country, channel, event_time_utc, is_high_risk, risk_score, deliveries FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY kafka_timestamp, partition, "offset") AS rn,
         COUNT(*) OVER (PARTITION BY transaction_id) AS deliveries
  FROM ({_DECODED}) WHERE transaction_id IS NOT NULL)
WHERE rn = 1
"""

SCORE_AND_ALERT_STREAM_SQL = f"SELECT * FROM ({_SCORED}) WHERE is_high_risk = 1"

SCORE_REQUESTS_WITH_HISTORY_SQL = f"""
SELECT r.transaction_id, r.card_id, r.amount, r.event_time, r.risk_score, r.is_high_risk,
       COUNT(h.card_id) AS history_days, {_SUM.format(c='h.total_amount')} / SUM(h.tx_count) AS usual_amount,
       SUM(h.high_risk_tx_count) / SUM(h.tx_count) AS usual_high_risk_ratio, MAX(h.max_amount) AS largest_amount,
       CASE WHEN NOT isnan(r.amount) THEN r.amount > MAX(h.max_amount) END AS above_largest
FROM (SELECT *, ROW_NUMBER() OVER () AS n FROM ({_SCORED})) r LEFT JOIN card_day_features h
     ON h.card_id = r.card_id AND h.transaction_date < CAST(r.event_time AT TIME ZONE 'UTC' AS DATE)
GROUP BY r.n, r.transaction_id, r.card_id, r.amount, r.event_time, r.risk_score, r.is_high_risk
"""
