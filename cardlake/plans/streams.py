"""Runnable streaming jobs over the transaction topic and the request feed.

By default a job streams the stored table of that name, processes what is there, writes a
checkpointed result under a fresh run folder and returns it. A :class:`StreamRun` makes it
read any stream or a Kafka topic, keep on running, resume an earlier run, or write to a topic
or another sink. A job with a sink of its own returns no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardlake.schemas import AUTH_REQUEST, GOLD_COLUMNS, MESSAGE, SILVER_COLUMNS
from cardlake.session import new_run_dir
from cardlake.sources.tables import read_table, table_path
from cardlake.streaming import jobs as sj
from cardlake.streaming.io import KafkaTopic, StreamRun, file_stream, kafka_stream, parquet_sink, run_to_completion
from cardlake.streaming.keyed import create_keyed, read_keyed, start_keyed_updates, write_versions

ALERT_TOPIC = "high_risk_alerts"
TRANSACTION_TOPIC = "transactions"


def _table_stream(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Stream a table stored as one file or as a folder of part files.

    A streaming source takes a folder or a pattern, not a file. The pattern's last
    letter class matches just the table's own name, whichever of the two it is.
    """
    return file_stream(spark, table_path(data_dir, name)[:-1] + "[t]", schema)


ONCE = StreamRun()


def _source(spark: SparkSession, data_dir: str, run: StreamRun, name: str, schema: StructType) -> DataFrame:
    if isinstance(run.source, KafkaTopic):
        return kafka_stream(spark, run.source)
    return run.source if run.source is not None else _table_stream(spark, data_dir, name, schema)


def message_stream(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Messages with Kafka's envelope."""
    return _source(spark, data_dir, run, "txn_messages", MESSAGE)


def request_stream(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Unscored requests. From a Kafka topic they come as JSON objects."""
    requests = _source(spark, data_dir, run, "auth_requests", AUTH_REQUEST)
    if not isinstance(run.source, KafkaTopic):
        return requests
    return requests.select(F.from_json(F.col("value").cast("string"), AUTH_REQUEST).alias("request")).select("request.*")


def _append(spark: SparkSession, stream: DataFrame, name: str, run: StreamRun, partition_by=None) -> DataFrame:
    """Append a stream to the run's sink, or to a table that is then returned. A Kafka topic
    gets rows without a ``value`` as JSON objects."""
    folder = run.folder or new_run_dir(spark, name)
    if isinstance(run.sink, KafkaTopic) and "value" not in stream.columns:
        stream = stream.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("value"))
    if run.sink is not None:
        run_to_completion(run.start_sink(stream, f"{folder}/checkpoint"))
        return spark.createDataFrame([], stream.schema)
    run_to_completion(parquet_sink(stream, f"{folder}/table", f"{folder}/checkpoint", run.trigger, partition_by))
    return spark.read.schema(stream.schema).parquet(f"{folder}/table").select(*stream.columns)


def _publish(spark: SparkSession, messages: DataFrame, topic: str, run: StreamRun) -> DataFrame:
    """Publish ``value`` rows to the run's Kafka topic or, without one, to a folder that
    stands for ``topic``; returns the values published there, as text."""
    rows = messages.select("key", F.col("value").cast("string").alias("value"), F.lit(topic).alias("topic"))
    return _append(spark, rows, topic, run).select("value")


def high_risk_alert_stream(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Alerts decoded from the topic, from the earliest offset."""
    return _append(spark, sj.alert_query(message_stream(spark, data_dir, run)), "alerts", run)


def alert_stream_to_table(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Alerts with their position appended to a checkpointed Parquet table."""
    return _append(spark, sj.alert_query(message_stream(spark, data_dir, run), with_position=True), "alert_table", run)


def alerts_to_topic(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Alerts published as unkeyed JSON messages to the alert topic."""
    return _publish(spark, sj.alert_messages_query(message_stream(spark, data_dir, run)), ALERT_TOPIC, run)


def decode_message_stream(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Every message decoded with its position, landed as a Parquet table."""
    return _append(spark, sj.decoded_query(message_stream(spark, data_dir, run)), "decoded", run)


def message_quarantine(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Messages breaking the schema, kept with their raw value in a side table."""
    from cardlake.operators.messages import message_quarantine as quarantine

    stored = _append(spark, quarantine(message_stream(spark, data_dir, run)), "message_quarantine", run)
    return stored.select("partition", "offset", "reason")


def stream_silver_from_messages(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Messages cleaned and enriched as silver, appended by date partition."""
    stream = sj.silver_from_messages_query(message_stream(spark, data_dir, run))
    return _append(spark, stream, "stream_silver", run, ["transaction_date"]).select(*SILVER_COLUMNS)


def _keyed(spark: SparkSession, aggregate: DataFrame, name: str, keys: list[str], run: StreamRun) -> DataFrame:
    folder = run.folder or new_run_dir(spark, name)
    run_to_completion(start_keyed_updates(aggregate, f"{folder}/table", f"{folder}/checkpoint", run.trigger))
    return read_keyed(spark, f"{folder}/table", keys, aggregate.columns, aggregate.schema)


def stream_card_daily_features(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Card-day features maintained from the message stream."""
    agg = sj.card_daily_features_query(message_stream(spark, data_dir, run))
    return _keyed(spark, agg, "stream_gold", ["card_id", "transaction_date"], run).select(*GOLD_COLUMNS)


def stream_alert_counts_by_hour(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """High-risk alerts and alerting cards per event-time hour."""
    agg = sj.alert_card_hours_query(message_stream(spark, data_dir, run))
    return sj.hourly_alert_counts(_keyed(spark, agg, "alert_hours", ["window_start", "card_id"], run))


def stream_alerts_per_card(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Running alert tally per card."""
    agg = sj.alerts_per_card_query(message_stream(spark, data_dir, run))
    return _keyed(spark, agg, "alerts_per_card", ["card_id"], run)


def alert_cases(spark: SparkSession, data_dir: str, run: StreamRun = ONCE, quiet_hours: int = sj.QUIET_HOURS) -> DataFrame:
    """Alerts of a card gathered into cases, which late alerts may extend or join.

    After each batch, the cases of the cards it touched are worked out again and stored. Runs on
    one folder must keep to the same ``quiet_hours``.
    """
    folder = run.folder or new_run_dir(spark, "alert_cases")
    parts = sj.case_parts_query(message_stream(spark, data_dir, run), quiet_hours)
    no_parts = spark.createDataFrame([], parts.schema)
    schema = sj.cases_by_card(no_parts, quiet_hours).schema
    create_keyed(spark, f"{folder}/cases", schema)

    def update_cases(batch: DataFrame, batch_id: int) -> None:
        stored = read_keyed(batch.sparkSession, f"{folder}/parts", sj.CASE_PART_KEYS, parts.columns, parts.schema)
        touched = stored.join(batch.select("card_id").distinct(), "card_id", "left_semi")
        write_versions(sj.cases_by_card(touched, quiet_hours), batch_id, f"{folder}/cases")

    run_to_completion(start_keyed_updates(parts, f"{folder}/parts", f"{folder}/checkpoint", run.trigger, update_cases))
    return read_keyed(spark, f"{folder}/cases", ["card_id"], schema.fieldNames(), schema).select("card_id", F.inline("cases"))


def stream_message_dedup(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """First delivery of every transaction id, with its delivery count."""
    agg = sj.message_dedup_query(message_stream(spark, data_dir, run))
    return _keyed(spark, agg, "message_dedup", ["transaction_id"], run).select(*sj.DEDUP_COLUMNS)


def score_and_alert_stream(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Arriving requests scored; those labelled high risk appended to a sink."""
    return _append(spark, sj.scored_alerts_query(request_stream(spark, data_dir, run)), "scored_alerts", run)


def score_requests_with_history(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Arriving requests scored, with the stored daily features of each card beside them."""
    features = read_table(spark, data_dir, "card_day_features")
    return _append(spark, sj.requests_with_history_query(request_stream(spark, data_dir, run), features), "scored_history", run)


def score_and_publish_stream(spark: SparkSession, data_dir: str, run: StreamRun = ONCE) -> DataFrame:
    """Arriving requests scored and published as JSON transaction messages."""
    return _publish(spark, sj.scored_messages_query(request_stream(spark, data_dir, run)), TRANSACTION_TOPIC, run)


def publish_transactions_json(spark: SparkSession, data_dir: str, kafka: KafkaTopic | None = None) -> DataFrame:
    """Raw-zone rows published as unkeyed JSON messages, one per row (batch)."""
    from cardlake.functions.codec import encode_json

    raw = read_table(spark, data_dir, "card_txns")
    values = raw.select(F.lit(None).cast("binary").alias("key"), encode_json().alias("value"))
    if kafka is not None:
        from cardlake.streaming.io import kafka_sink_options

        writer = values.write.format("kafka")
        for key, value in kafka_sink_options(kafka).items():
            writer = writer.option(key, value)
        writer.save()
        return values.select("value")
    run = new_run_dir(spark, "publish_transactions")
    values.withColumn("topic", F.lit(TRANSACTION_TOPIC)).write.mode("errorifexists").parquet(f"{run}/topic")
    return spark.read.parquet(f"{run}/topic").select("value")


def message_event_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition arrival lag of the stored topic extract (batch)."""
    from cardlake.operators.messages import decode_messages, message_event_lag as lag

    return lag(decode_messages(read_table(spark, data_dir, "txn_messages")))
