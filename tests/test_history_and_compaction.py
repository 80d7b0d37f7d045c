"""Card histories and compacted stream tables beyond what the expected SQL covers."""

import datetime as dt

import pytest

from cardlake.operators import activity
from cardlake.plans import streams
from cardlake.streaming import keyed
from cardlake.streaming.io import StreamRun
from tests.helpers import gold_frame, raw_frame, raw_row, request_frame


def test_busy_and_other_cards_get_the_same_history(spark, monkeypatch):
    days = [{"card_id": card, "transaction_date": dt.date(2023, 12, d), "tx_count": d, "total_amount": 2.0 * d, "max_amount": d / 2}
            for card in ("C1", "C2") for d in (1, 5, 20)]
    features = gold_frame(spark, days + [{"card_id": "C3", "total_amount": float("inf"), "transaction_date": dt.date(2023, 12, 1)}])
    at = lambda day: dt.datetime(2023, 12, day, 23, 59, tzinfo=dt.timezone.utc)
    requests = request_frame(spark, [
        {"card_id": "C1", "event_time": at(20)}, {"card_id": "C2", "event_time": at(20)}, {"card_id": "C1", "event_time": at(1)},
        {"card_id": "C3", "event_time": at(2)}, {"card_id": "new", "event_time": at(2)}, {"card_id": "C1", "event_time": None},
    ])
    found = []
    for share in (0.0, 0.5, 2.0):
        monkeypatch.setattr(activity, "BUSY_SHARE", share)
        rows = activity.with_history(requests, features).select("card_id", *activity.HISTORY_COLUMNS).collect()
        found.append(sorted(map(tuple, rows), key=repr))
    assert found[0] == found[1] == found[2]
    assert found[0] == sorted([
        ("C1", 2, 2.0, 0.0, 2.5), ("C2", 2, 2.0, 0.0, 2.5), ("C1", 0, None, None, None), ("C3", 1, float("inf"), 0.0, 1.0),
        ("new", 0, None, None, None), ("C1", 0, None, None, None),
    ], key=repr)


def test_recent_activity_at_the_edges_of_a_day(spark):
    """Made-up transactions exactly 24 hours apart, at the same instant, and of huge amounts."""
    times = ["01T00:00:00", "01T23:59:59.999999", "02T00:00:00", "02T00:00:00", "03T00:00:00", "09T12:00:00"]
    amounts = [1.0, 2e15, float("inf"), 4.0, 5.0, 6.0]
    rows = [raw_row(transaction_id=str(i), amount=a, event_time_utc=f"2024-01-{t}Z", country="US" if i % 2 else None)
            for i, (t, a) in enumerate(zip(times, amounts, strict=True))]
    from cardlake.operators.layers import to_bronze, to_silver

    found = activity.card_recent_activity(to_silver(to_bronze(raw_frame(spark, rows + rows[:2])))).collect()
    assert sorted((r.transaction_id, r.tx_24h, r.amount_24h, r.countries_24h, r.seconds_since_previous) for r in found) == [
        ("0", 0, 0.0, 0, None), ("1", 1, 1.0, 0, 86399.999999), ("2", 2, 2e15 + 1, 1, 0.000001), ("3", 2, 2e15 + 1, 1, 0.000001),
        ("4", 2, float("inf"), 1, 86400.0), ("5", 0, 0.0, 0, 561600.0),
    ]


def test_stream_goes_on_after_compaction(spark, tables, workdir, monkeypatch):
    path, keys = f"{workdir}/table", ["card_id"]
    first = sorted(map(str, streams.stream_alerts_per_card(spark, tables, StreamRun(folder=workdir)).collect()))
    schema = spark.read.parquet(path).drop(keyed.BATCH_COLUMN).schema
    read = lambda: sorted(map(str, keyed.read_keyed(spark, path, keys, schema.fieldNames(), schema).collect()))

    with monkeypatch.context() as broken:
        broken.setattr(keyed, "latest_versions", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            keyed.compact_keyed(spark, path, keys, schema)
    assert read() == first
    for _ in range(2):
        keyed.compact_keyed(spark, path, keys, schema)
        assert read() == first
    assert sorted(map(str, streams.stream_alerts_per_card(spark, tables, StreamRun(folder=workdir)).collect())) == first

    row = keyed.read_keyed(spark, path, keys, schema.fieldNames(), schema).first().asDict()
    newer = spark.createDataFrame([tuple((row | {"alerts": -1}).values())], schema)
    newer.write.parquet(f"{path}/{keyed.BATCH_COLUMN}=99")
    for _ in range(2):
        latest = keyed.read_keyed(spark, path, keys, schema.fieldNames(), schema)
        assert latest.count() == len(first) and latest.where("alerts = -1").count() == 1
        keyed.compact_keyed(spark, path, keys, schema)
