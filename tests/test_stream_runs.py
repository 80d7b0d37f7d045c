"""Streaming jobs with given sources, sinks and run folders."""

import json

import pytest

from cardlake.plans import streams
from cardlake.schemas import MESSAGE
from cardlake.streaming import io
from cardlake.streaming.io import KafkaTopic, StreamRun, file_stream, kafka_source_options, parquet_sink
from tests.helpers import T0, raw_row

TOPIC = KafkaTopic("broker:9092", "transactions", {"kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000"})
JOBS = [
    streams.high_risk_alert_stream, streams.alerts_to_topic, streams.stream_alerts_per_card, streams.alert_cases,
    streams.stream_silver_from_messages, streams.score_and_alert_stream, streams.score_and_publish_stream,
]


@pytest.mark.parametrize("job", JOBS, ids=[job.__name__ for job in JOBS])
def test_second_run_on_a_folder_repeats_nothing(spark, tables, workdir, job):
    run = StreamRun(folder=workdir)
    first = sorted(map(str, job(spark, tables, run).collect()))
    assert first and sorted(map(str, job(spark, tables, run).collect())) == first


def test_jobs_take_any_stream_sink_and_trigger(spark, tables, workdir):
    source = streams.message_stream(spark, tables)
    sink = lambda rows, checkpoint, trigger: parquet_sink(rows, f"{workdir}/mine", checkpoint, trigger)
    run = StreamRun(source.where("partition = 0"), workdir, {"once": True}, sink)
    assert streams.alert_stream_to_table(spark, "/nowhere", run).count() == 0
    stored = spark.read.parquet(f"{workdir}/mine")
    want = streams.alert_stream_to_table(spark, tables).where("partition = 0").count()
    assert stored.count() == want > 0


def test_topics_are_subscribed_to_and_published_to(spark, tables, workdir, monkeypatch):
    """There is no broker here, so the calls are caught."""
    assert kafka_source_options(TOPIC) == {
        "kafka.bootstrap.servers": "broker:9092", "subscribe": "transactions", "startingOffsets": "earliest",
        "kafka.security.protocol": "SSL", "maxOffsetsPerTrigger": "1000",
    }
    asked, sent = [], []
    monkeypatch.setattr(streams, "kafka_stream", lambda _, topic: asked.append(topic) or streams.message_stream(spark, tables))

    def publish(rows, topic, checkpoint, trigger):
        sent.append((topic, rows.columns, checkpoint, trigger))
        return parquet_sink(rows, f"{workdir}/topic-{len(sent)}", checkpoint)

    monkeypatch.setattr(io, "kafka_sink", publish)
    alerts = KafkaTopic("broker:9092", "alerts")
    streams.alerts_to_topic(spark, "/nowhere", StreamRun(TOPIC, f"{workdir}/a", None, alerts))
    streams.high_risk_alert_stream(spark, "/nowhere", StreamRun(TOPIC, f"{workdir}/b", {"once": True}, alerts))
    assert asked == [TOPIC, TOPIC]
    assert [s[0] for s in sent] == [alerts, alerts] and all("value" in s[1] for s in sent)
    assert [s[2:] for s in sent] == [(f"{workdir}/a/checkpoint", None), (f"{workdir}/b/checkpoint", {"once": True})]
    assert spark.read.parquet(f"{workdir}/topic-1").count() == spark.read.parquet(f"{workdir}/topic-2").count() > 0


def test_late_alert_joins_two_cases(spark, workdir):
    """The messages are made up for the test."""
    offsets = iter(range(100))

    def arrive(*alerts):
        rows = []
        for name, card, time, amount in alerts:
            payload = raw_row(transaction_id=name, card_id=card, event_time_utc=f"2024-01-{time}:00+00:00", amount=amount, is_high_risk=1)
            payload = {key: value for key, value in payload.items() if not key.startswith("land")}
            message = {"value": json.dumps(payload).encode(), "partition": 0, "offset": next(offsets), "timestamp": T0}
            rows.append(tuple(message.get(field) for field in MESSAGE.fieldNames()))
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(f"{workdir}/topic")
        run = StreamRun(file_stream(spark, f"{workdir}/topic", MESSAGE), f"{workdir}/run")
        found = streams.alert_cases(spark, "/nowhere", run).collect()
        return sorted((c.card_id, c.case_start.day, c.case_end.day, c.alerts, c.transactions, c.largest_amount) for c in found)

    apart = arrive(("a", "C1", "01T20:00", 5.0), ("a", "C1", "01T20:00", 5.0), ("b", "C1", "02T08:00", None), ("c", "C2", "05T00:00", 1.0))
    assert apart == [("C1", 1, 1, 2, 1, 5.0), ("C1", 2, 2, 1, 1, None), ("C2", 5, 5, 1, 1, 1.0)]
    joined = arrive(("d", "C1", "02T02:00", 9.0))
    assert joined == [("C1", 1, 2, 4, 3, 9.0), ("C2", 5, 5, 1, 1, 1.0)]
