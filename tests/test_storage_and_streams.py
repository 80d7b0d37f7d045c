import datetime as dt
import glob
import os
from cardlake.schemas import MESSAGE
from cardlake.sources.tables import store
from cardlake.streaming import jobs as sj
from cardlake.streaming.io import file_stream, parquet_sink, run_to_completion
from cardlake.streaming.keyed import read_keyed, start_keyed_updates


def _dates(df):
    return sorted({r.transaction_date for r in df.select("transaction_date").collect()})


def _write_messages(spark, folder, offsets):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    payload = ('{"transaction_id":"t%d","card_id":"C1","amount":5.0,'
               '"event_time_utc":"2024-01-01T00:00:00Z","is_high_risk":1,"risk_score":1.0}')
    rows = [(None, (payload % o).encode(), "transactions", 0, o, t + dt.timedelta(seconds=o), 0) for o in offsets]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def test_alert_table_restart_neither_loses_nor_repeats(spark, workdir):
    src = f"{workdir}/topic"
    _write_messages(spark, src, [0, 1, 2])

    def run():
        stream = sj.alert_query(file_stream(spark, src, MESSAGE, "*.parquet", None), with_position=True)
        run_to_completion(parquet_sink(stream, f"{workdir}/alerts", f"{workdir}/ck"))
        return spark.read.parquet(f"{workdir}/alerts")

    assert run().count() == 3
    assert run().count() == 3
    _write_messages(spark, src, [3, 4])
    table = run()
    assert table.count() == 5
    assert table.select("partition", "offset").distinct().count() == 5


def test_stream_aggregate_equals_batch_after_restart(spark, workdir):
    src = f"{workdir}/topic"
    _write_messages(spark, src, [0, 1])

    def run():
        agg = sj.alerts_per_card_query(file_stream(spark, src, MESSAGE, "*.parquet"))
        run_to_completion(start_keyed_updates(agg, f"{workdir}/table", f"{workdir}/ck"))
        return read_keyed(spark, f"{workdir}/table", ["card_id"], agg.columns)

    assert run().first().alerts == 2
    _write_messages(spark, src, [2, 3, 4])
    row = run().first()
    assert row.alerts == 5 and row.total_amount == 25.0
    assert row.first_seen < row.last_seen


def test_console_sink_runs_over_a_file_stream(spark, workdir):
    from cardlake.streaming.io import console_sink

    src = f"{workdir}/topic"
    _write_messages(spark, src, [0, 1])
    stream = sj.alert_query(file_stream(spark, src, MESSAGE, "*.parquet"))
    query = console_sink(stream, f"{workdir}/ck", {"availableNow": True})
    run_to_completion(query)
    progress = query.recentProgress
    assert "Console" in progress[-1]["sink"]["description"]
    assert sum(p["numInputRows"] for p in progress) == 2


def test_kafka_options_pass_through():
    from cardlake.streaming.io import KafkaTopic, kafka_sink_options

    topic = KafkaTopic("broker:9092", "high_risk_alerts", {"kafka.acks": "all"})
    opts = kafka_sink_options(topic)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "high_risk_alerts",
        "kafka.linger.ms": "50",
        "kafka.acks": "all",
    }


def test_dedup_keeps_earliest_delivery_whatever_the_arrival_order(spark, workdir):
    src = f"{workdir}/topic"
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    payload = b'{"transaction_id":"dup","card_id":"C1","amount":5.0,"is_high_risk":0}'

    def land(partition, offset, seconds):
        row = [(None, payload, "transactions", partition, offset, t + dt.timedelta(seconds=seconds), 0)]
        spark.createDataFrame(row, MESSAGE).coalesce(1).write.mode("append").parquet(src)

    def run():
        agg = sj.message_dedup_query(file_stream(spark, src, MESSAGE, "*.parquet", max_files_per_trigger=1))
        run_to_completion(start_keyed_updates(agg, f"{workdir}/table", f"{workdir}/ck"))
        return read_keyed(spark, f"{workdir}/table", ["transaction_id"], agg.columns).collect()

    land(3, 7, 60)
    assert [(r.partition, r.offset, r.deliveries) for r in run()] == [(3, 7, 1)]
    land(1, 2, 5)
    assert [(r.partition, r.offset, r.deliveries) for r in run()] == [(1, 2, 2)]


def test_scored_alert_stream_restart_repeats_nothing(spark, workdir):
    from cardlake.schemas import AUTH_REQUEST
    from tests.helpers import request_frame

    src = f"{workdir}/requests"
    rows = [{"transaction_id": "hot", "amount": 2000.0, "country": "DE", "boost": True},
            {"transaction_id": "cold", "amount": 10.0}]
    request_frame(spark, rows).coalesce(1).write.mode("append").parquet(src)

    def run():
        stream = sj.scored_alerts_query(file_stream(spark, src, AUTH_REQUEST, "*.parquet"))
        run_to_completion(parquet_sink(stream, f"{workdir}/alerts", f"{workdir}/ck"))
        return [r.transaction_id for r in spark.read.parquet(f"{workdir}/alerts").collect()]

    assert run() == ["hot"]
    assert run() == ["hot"]


def test_hourly_alert_counts_align_hours_and_skip_null_cards(spark, workdir):
    src = f"{workdir}/topic"
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up alert payloads for the test.
    payloads = [
        '{"transaction_id":"a","card_id":"C1","event_time_utc":"2024-01-01T10:15:00Z","is_high_risk":1}',
        '{"transaction_id":"a","card_id":"C1","event_time_utc":"2024-01-01T10:15:00Z","is_high_risk":1}',
        '{"transaction_id":"b","card_id":null,"event_time_utc":"2024-01-01T10:59:59+00:00","is_high_risk":1}',
        '{"transaction_id":"c","card_id":"C2","event_time_utc":"2024-01-01T12:30:00+02:00","is_high_risk":1}',
        '{"transaction_id":"d","card_id":"C3","event_time_utc":"not-a-time","is_high_risk":1}',
    ]
    rows = [(None, p.encode(), "transactions", 0, i, t, 0) for i, p in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.mode("append").parquet(src)
    agg = sj.alert_card_hours_query(file_stream(spark, src, MESSAGE, "*.parquet"))
    run_to_completion(start_keyed_updates(agg, f"{workdir}/table", f"{workdir}/ck"))
    hours = sj.hourly_alert_counts(read_keyed(spark, f"{workdir}/table", ["window_start", "card_id"], agg.columns))
    got = sorted((r.window_start.hour, r.alerts, r.distinct_cards) for r in hours.collect())
    # 12:30+02:00 is 10:30 UTC; the invalid time is left out; NULL card counts as an alert only.
    assert got == [(10, 4, 2)]


def test_stored_tables_leave_no_shuffle_files(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {path for path in blocks.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in path}
    before = shuffled()
    stored = store(spark.range(1000).selectExpr("id % 100 AS k").groupBy("k").count(), "counts")
    assert not shuffled() - before
    assert stored.where("count = 10").count() == 100
