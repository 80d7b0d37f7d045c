import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from cardlake.functions.scoring import score_transactions
from cardlake.functions.times import format_event_time, parse_event_time, utc_date, utc_hour
from tests.helpers import request_frame

# Rules that fire -> expected score, from the additive weights 40/30/20/30 capped at 100.
EXPECTED_POINTS = {"A": 40, "F": 30, "O": 20, "B": 30}


def test_all_sixteen_rule_combinations(spark):
    rows, expected = [], {}
    for i, fired in enumerate(itertools.product([False, True], repeat=4)):
        a, f, o, b = fired
        rows.append({
            "transaction_id": f"t{i}",
            "amount": 1500.0 if a else 100.0,
            "country": "DE" if f else "US",
            "channel": "ONLINE" if o else "POS",
            "boost": b,
        })
        pts = sum(w for k, w in EXPECTED_POINTS.items() if dict(zip("AFOB", fired))[k])
        expected[f"t{i}"] = (min(pts, 100) / 100.0, 1 if min(pts, 100) == 100 else 0)
    got = {r.transaction_id: (r.risk_score, r.is_high_risk)
           for r in score_transactions(request_frame(spark, rows)).collect()}
    assert got == expected
    # The grid values are exact doubles: 0.4 + 0.3 + 0.2 is 0.9, not 0.8999999999999999.
    assert got["t14"] == (0.9, 0)


def test_amount_threshold_nulls_and_exact_country(spark):
    rows = [
        {"transaction_id": "eq", "amount": 1000.00},
        {"transaction_id": "above", "amount": 1000.01},
        {"transaction_id": "nan", "amount": float("nan")},
        {"transaction_id": "inf", "amount": float("inf")},
        {"transaction_id": "nulls", "amount": None, "country": None, "channel": None, "boost": None},
        {"transaction_id": "lower", "country": "us"},
        {"transaction_id": "space", "country": " US"},
        {"transaction_id": "online_lower", "channel": "online"},
    ]
    got = {r.transaction_id: (r.risk_score, r.is_high_risk)
           for r in score_transactions(request_frame(spark, rows)).collect()}
    assert got["eq"] == (0.0, 0)
    assert got["above"] == (0.4, 0)
    assert got["nan"] == (0.0, 0)
    assert got["inf"] == (0.4, 0)
    assert got["nulls"] == (0.0, 0)
    assert got["lower"] == (0.3, 0) and got["space"] == (0.3, 0)
    assert got["online_lower"] == (0.0, 0)


@pytest.mark.parametrize("rate,labelled_09", [(0.03, 0), (0.1, 0), (0.2, 1)])
def test_label_threshold_compares_exact_decimals(spark, rate, labelled_09):
    df = request_frame(spark, [{"transaction_id": "x", "amount": 2000.0, "country": "DE", "channel": "ONLINE"}])
    row = score_transactions(df, fraud_rate=rate).first()
    assert row.risk_score == 0.9
    assert row.is_high_risk == labelled_09


def test_scoring_keeps_inputs_and_never_nulls(spark):
    df = request_frame(spark, [{"transaction_id": "x", "amount": None, "boost": None}])
    out = score_transactions(df)
    assert out.columns == df.columns + ["risk_score", "is_high_risk"]
    assert out.where(F.col("risk_score").isNull() | F.col("is_high_risk").isNull()).count() == 0


# Made-up event-time texts for the test, some deliberately invalid.
TIME_CASES = [
    ("2024-01-01T00:35:01.682793+00:00", dt.datetime(2024, 1, 1, 0, 35, 1, 682793)),
    ("2024-01-01T00:35:01+00:00", dt.datetime(2024, 1, 1, 0, 35, 1)),
    ("2024-01-01T00:35:01.5Z", dt.datetime(2024, 1, 1, 0, 35, 1, 500000)),
    ("2024-01-01T05:36:19.617904", dt.datetime(2024, 1, 1, 5, 36, 19, 617904)),
    ("2024-01-01 08:15:33", dt.datetime(2024, 1, 1, 8, 15, 33)),
    ("2023-12-31T16:58:33.025525-08:00", dt.datetime(2024, 1, 1, 0, 58, 33, 25525)),
    ("2024-01-01T23:30:00+09:00", dt.datetime(2024, 1, 1, 14, 30)),
    ("not-a-time", None),
    ("", None),
    ("01/02/2024 05:20:57", None),
    ("2024-02-30T01:00:00Z", None),
    ("2024-01-01T24:00:00Z", None),
    ("2024-01-01T00:00:00.1234567Z", None),
    ("2024-01-01T00:00:00+0000", None),
    ("2024-01-01", None),
    (None, None),
]


def test_parse_event_time(spark):
    df = spark.createDataFrame([(s,) for s, _ in TIME_CASES], "s string")
    micros = df.select("s", F.unix_micros(parse_event_time("s")).alias("us")).collect()
    epoch = dt.datetime(1970, 1, 1)
    expected = {s: (None if e is None else (e - epoch) // dt.timedelta(microseconds=1)) for s, e in TIME_CASES}
    assert {r.s: r.us for r in micros} == expected


def test_days_and_hours_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("2024-01-01T23:30:00+00:00",)], "s string")
    expr = df.select(
        utc_date(parse_event_time("s")).alias("d"),
        utc_hour(parse_event_time("s")).alias("h"),
        format_event_time(parse_event_time("s")).alias("text"),
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        tokyo = expr.first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tokyo.d == dt.date(2024, 1, 1)
    assert tokyo.h == 23
    assert tokyo.text == "2024-01-01T23:30:00.000000+00:00"
