"""Test helpers: small frames under declared schemas and result comparison."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from cardlake.schemas import AUTH_REQUEST, GOLD, RAW_TXN

INPUT_TABLES = ["card_txns", "auth_requests", "txn_messages", "landing_lines", "card_day_features", "card_day_versions"]

T0 = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def raw_row(**kw) -> dict:
    """A clean raw-zone row; keyword arguments override fields.

    All rows built here are made up for the tests; none is a real transaction.
    """
    row = {
        "transaction_id": "t-1",
        "card_id": "C1",
        "customer_id": "U1",
        "merchant": "Shop",
        "amount": 10.0,
        "currency": "USD",
        "country": "US",
        "channel": "POS",
        "event_time_utc": "2024-01-01T10:00:00.000000+00:00",
        "is_high_risk": 0,
        "risk_score": 0.0,
        "landing_file": "raw/f1.csv",
        "landed_at": T0,
    }
    row.update(kw)
    return row


def raw_frame(spark, rows):
    return spark.createDataFrame([tuple(r[f] for f in RAW_TXN.fieldNames()) for r in rows], RAW_TXN)


def request_frame(spark, rows):
    base = {
        "transaction_id": "t", "card_id": "C1", "customer_id": "U1", "merchant": "M", "amount": 1.0,
        "currency": "USD", "country": "US", "channel": "POS", "event_time": T0, "boost": False,
    }
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in AUTH_REQUEST.fieldNames()) for r in full], AUTH_REQUEST)


def gold_frame(spark, rows):
    base = {
        "card_id": "C1", "transaction_date": dt.date(2024, 1, 1), "tx_count": 1, "total_amount": 1.0,
        "max_amount": 1.0, "avg_amount": 1.0, "avg_risk_score": 0.0, "high_risk_tx_count": 0,
        "max_risk_score": 0.0, "high_risk_ratio": 0.0, "is_card_high_risk_day": 0, "has_extreme_risk": 0,
    }
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[f] for f in GOLD.fieldNames()) for r in full], GOLD)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, float) and isinstance(b, (int,)) or isinstance(b, float) and isinstance(a, int):
        return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(a)))
    return a == b


def _sort_key(row):
    return repr(tuple(round(x, 4) if isinstance(x, float) and math.isfinite(x) else x for x in row))


def rows_equal(got, expected) -> tuple[bool, str]:
    """Compare two row multisets, doubles within a relative 1e-9."""
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_sort_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    left, right = [], []
    for x, y in zip(a, b):
        if not (len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))):
            left.append(x)
            right.append(y)
    # Rows whose rounded doubles sort differently are matched pairwise.
    for row in left:
        for i, cand in enumerate(right):
            if len(cand) == len(row) and all(_close(p, q) for p, q in zip(row, cand)):
                right.pop(i)
                break
        else:
            return False, f"no match for {row}"
    return True, ""


def duck_rows(tables_dir: str, sql: str):
    """Run expected-result SQL over views named after the input tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
