import datetime as dt

import pytest

from cardlake.functions.codec import json_key_types, payload_fault
from cardlake.operators import messages, quality
from cardlake.schemas import LANDING_LINE, MESSAGE
from tests.helpers import gold_frame, raw_frame, raw_row


def test_quarantine_reasons_in_order(spark):
    rows = [
        raw_row(transaction_id=None, card_id=None),
        raw_row(transaction_id="a", card_id=None, amount=None),
        raw_row(transaction_id="b", amount=float("nan"), event_time_utc="bad"),
        raw_row(transaction_id="c", event_time_utc="2024-02-30T00:00:00Z", amount=-1.0),
        raw_row(transaction_id="d", amount=0.0),
        raw_row(transaction_id="ok"),
    ]
    got = [r.reason for r in quality.quarantine_rejected_rows(raw_frame(spark, rows)).orderBy("transaction_id").collect()]
    assert got == ["missing_transaction_id", "missing_card_id", "missing_amount", "bad_event_time", "non_positive_amount"]


def test_duplicate_report_identical_with_nulls_and_nan(spark):
    rows = [
        raw_row(transaction_id="same", merchant=None, amount=float("nan"), landing_file="f1"),
        raw_row(transaction_id="same", merchant=None, amount=float("nan"), landing_file="f2"),
        raw_row(transaction_id="diff", amount=1.0),
        raw_row(transaction_id="diff", amount=2.0),
        raw_row(transaction_id="once"),
        raw_row(transaction_id=None),
        raw_row(transaction_id=None),
    ]
    got = {r.transaction_id: (r.copies, r.files, r.identical)
           for r in quality.duplicate_transaction_report(raw_frame(spark, rows)).collect()}
    assert got == {"same": (2, 2, True), "diff": (2, 1, False)}


def test_score_consistency_allows_hidden_boost(spark):
    rows = [
        raw_row(transaction_id="base", amount=2000.0, country="DE", risk_score=0.7, is_high_risk=0),
        raw_row(transaction_id="boosted", amount=2000.0, country="DE", risk_score=1.0, is_high_risk=1),
        raw_row(transaction_id="bad_score", risk_score=0.5),
        raw_row(transaction_id="bad_label", amount=2000.0, country="DE", risk_score=1.0, is_high_risk=0),
        raw_row(transaction_id="unrounded", amount=2000.0, country="DE", channel="ONLINE",
                risk_score=0.8999999999999999, is_high_risk=0),
        raw_row(transaction_id="skip", risk_score=None),
    ]
    got = {r.transaction_id: r.issue for r in quality.score_consistency_check(raw_frame(spark, rows)).collect()}
    assert got == {"bad_score": "score", "bad_label": "label"}


def test_domain_violations_has_every_column(spark):
    rows = [raw_row(currency="usd", country=" US", amount=float("nan"), card_id="c1", risk_score=0.8999999999999999),
            raw_row(currency=None, amount=1.005, event_time_utc="")]
    got = {r.column_name: (r.null_count, r.bad_count) for r in quality.domain_value_violations(raw_frame(spark, rows)).collect()}
    assert set(got) == {"currency", "country", "channel", "is_high_risk", "risk_score", "amount", "card_id", "event_time_utc"}
    assert got["currency"] == (1, 1) and got["country"] == (0, 1) and got["amount"] == (0, 2)
    assert got["card_id"] == (0, 1) and got["risk_score"] == (0, 0) and got["event_time_utc"] == (0, 1)


def test_gold_consistency_rules(spark):
    gold = gold_frame(spark, [
        {"card_id": "ok"},
        {"card_id": "count", "high_risk_tx_count": 2, "high_risk_ratio": 2.0, "is_card_high_risk_day": 1},
        {"card_id": "scores", "avg_risk_score": 0.5, "max_risk_score": None},
        {"card_id": "extreme", "max_risk_score": 0.95, "avg_risk_score": 0.95},
    ])
    got = sorted((r.card_id, r.rule) for r in quality.gold_consistency_check(gold).collect())
    assert ("count", "count") in got and ("scores", "scores") in got and ("extreme", "extreme_flag") in got
    assert not [g for g in got if g[0] == "ok"]


def test_threshold_sweep_is_monotone(spark, tables):
    from cardlake.plans.jobs import score_threshold_sweep

    rows = score_threshold_sweep(spark, tables).orderBy("fraud_rate").collect()
    counts = [r.labelled_rows for r in rows]
    assert counts == sorted(counts) and len(rows) == 7


def _messages(spark, payloads):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(None, None if p is None else p.encode(), "transactions", 0, i, t, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE)


FULL = '{"transaction_id":"t","card_id":"C1","customer_id":"U","merchant":"M","amount":5,"currency":"USD",' \
       '"country":"US","channel":"POS","event_time_utc":"2024-01-01T00:00:00Z","is_high_risk":%s,"risk_score":0.2%s}'


def test_decoding_and_alert_filter(spark):
    # Made-up payloads for the test, including deliberately broken JSON.
    payloads = [FULL % ("1", ""), FULL % ('"1"', ""), FULL % ("true", ""), FULL % ("1.0", ""), "junk",
                '{"is_high_risk": 1', None, "[1]", "null", FULL % ("1", ', "device": {"os": "x"}'),
                FULL.replace('"amount":5', '"amount":"oops"') % ("1", "")]
    decoded = messages.decode_messages(_messages(spark, payloads))
    alerts = messages.high_risk_alerts(decoded).orderBy("offset").collect()
    assert [a.offset for a in alerts] == [0, 9, 10]
    assert alerts[0].amount == 5.0 and alerts[2].amount is None and alerts[2].card_id == "C1"
    assert decoded.count() == len(payloads)


def test_payload_faults(spark):
    # Made-up payloads for the test, including deliberately broken JSON.
    payloads = [None, "junk", "[1]", "", "null", FULL % ("1", ""), FULL % ("1.0", ""), FULL % ('"1"', ""),
                FULL.replace('"amount":5', '"Amount":5') % ("1", ""), FULL.replace('"card_id":"C1"', '"card_id":null') % ("1", ""),
                FULL % ("1", ', "device": {"os": "x"}'), FULL.replace('"amount":5', '"amount":-5.5') % ("1", ""),
                FULL % ("1", "") + " trailing", FULL % ("1", "") + "\n"]
    typed = _messages(spark, payloads).select("offset", "value", json_key_types("value").alias("types"))
    df = typed.select("offset", payload_fault("value", "types").alias("reason"))
    got = [r.reason for r in df.orderBy("offset").collect()]
    assert got == ["null_value", "not_json_object", "not_json_object", "not_json_object", "not_json_object", None,
                   "wrong_type", "wrong_type", "missing_field", None, None, None, "not_json_object", None]


def _landing(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LANDING_LINE)
