"""Approximate jobs checked against brute-force exact values."""

import math

from pyspark.sql import functions as F

from cardlake.plans.jobs import amount_percentiles_by_risk_level, approx_distinct_cards_per_day, silver_of_raw


def test_distinct_cards_within_five_percent_and_exact_when_small(spark, tables_sf001):
    exact = silver_of_raw(spark, tables_sf001).groupBy("transaction_date").agg(
        F.count_distinct("card_id").alias("exact")
    )
    got = {r.transaction_date: r.approx_cards for r in approx_distinct_cards_per_day(spark, tables_sf001).collect()}
    truth = {r.transaction_date: r.exact for r in exact.collect()}
    assert set(got) == set(truth)
    for day, n in truth.items():
        assert abs(got[day] - n) <= 0.05 * n
        if n <= 2:
            assert got[day] == n


def test_percentiles_are_band_amounts_near_the_exact_rank(spark, tables_sf001):
    silver = silver_of_raw(spark, tables_sf001)
    for row in amount_percentiles_by_risk_level(spark, tables_sf001).collect():
        amounts = sorted(r.amount for r in silver.where(F.col("risk_level") == row.risk_level).collect())
        n = len(amounts)
        assert row.tx_count == n
        assert row.p50 <= row.p90 <= row.p99
        for q, value in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n
