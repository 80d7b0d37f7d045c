import datetime as dt

from pyspark.sql import functions as F

from cardlake.functions.measures import ratio_half_up
from cardlake.operators import layers, reports
from tests.helpers import gold_frame, raw_frame, raw_row


def test_bronze_drops_missing_required_fields(spark):
    rows = [
        raw_row(transaction_id=None),
        raw_row(card_id=None),
        raw_row(amount=None),
        raw_row(amount=float("nan")),
        raw_row(event_time_utc="not-a-time"),
        raw_row(event_time_utc=None),
        raw_row(transaction_id="keep-empty-merchant", merchant=None),
        raw_row(transaction_id="dup"),
        raw_row(transaction_id="dup"),
        raw_row(transaction_id="", card_id=""),
        raw_row(transaction_id="inf", amount=float("inf")),
        raw_row(transaction_id="neg", amount=-5.0),
    ]
    bronze = layers.to_bronze(raw_frame(spark, rows))
    ids = sorted(r.transaction_id for r in bronze.collect())
    assert ids == ["", "dup", "dup", "inf", "keep-empty-merchant", "neg"]
    assert bronze.columns[-1] == "event_time_utc_ts"


def test_silver_keeps_positive_amounts_and_bands(spark):
    rows = [raw_row(transaction_id=f"a{v}", amount=v) for v in (-5.0, 0.0, 0.01)]
    rows += [raw_row(transaction_id=f"s{s}", risk_score=s) for s in (0.39, 0.4, 0.79, 0.8, 0.8999999999999999, None)]
    silver = layers.to_silver(layers.to_bronze(raw_frame(spark, rows)))
    got = {r.transaction_id: r.risk_level for r in silver.collect()}
    assert "a-5.0" not in got and "a0.0" not in got and "a0.01" in got
    assert got["s0.39"] == "LOW" and got["s0.4"] == "MEDIUM" and got["s0.79"] == "MEDIUM"
    assert got["s0.8"] == "HIGH" and got["s0.8999999999999999"] == "HIGH" and got["sNone"] == "LOW"


def test_ratio_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(3, 10), (2, 7), (62, 207), (1, 16), (201, 400), (0, 5)], "h long, n long")
    got = [r.r for r in df.select(ratio_half_up("h", "n").alias("r")).collect()]
    assert got == [0.3, 0.286, 0.3, 0.063, 0.503, 0.0]


def _silver_rows(card, day, labels, scores, amounts=None):
    amounts = amounts or [10.0] * len(labels)
    out = []
    for i, (lab, sc, am) in enumerate(zip(labels, scores, amounts)):
        out.append(raw_row(transaction_id=f"{card}-{day}-{i}", card_id=card, is_high_risk=lab, risk_score=sc,
                           amount=am, event_time_utc=f"2024-01-{day:02d}T10:00:00+00:00"))
    return out


def test_gold_features_flags_and_exact_sums(spark):
    rows = (
        _silver_rows("C62", 1, [1] * 62 + [0] * 145, [0.5] * 207)
        + _silver_rows("C1of16", 1, [1] + [0] * 15, [0.89] * 16)
        + _silver_rows("Cext", 1, [0, None], [0.9, None])
        + _silver_rows("Cnull", 1, [None, None], [None, None])
        + _silver_rows("Cinf", 1, [0, 0], [0.1, 0.1], [float("inf"), 2.0])
        + _silver_rows("Ccents", 1, [0, 0, 0], [0.0] * 3, [0.1, 0.2, 0.3])
    )
    gold = {r.card_id: r for r in layers.card_daily_features(layers.to_silver(layers.to_bronze(raw_frame(spark, rows)))).collect()}
    assert gold["C62"].high_risk_ratio == 0.3 and gold["C62"].is_card_high_risk_day == 1
    assert gold["C1of16"].high_risk_ratio == 0.063 and gold["C1of16"].is_card_high_risk_day == 0
    assert gold["C1of16"].has_extreme_risk == 0
    assert gold["Cext"].has_extreme_risk == 1 and gold["Cext"].high_risk_tx_count == 0
    assert gold["Cext"].avg_risk_score == 0.9
    assert gold["Cnull"].avg_risk_score is None and gold["Cnull"].max_risk_score is None
    assert gold["Cnull"].has_extreme_risk == 0 and gold["Cnull"].tx_count == 2
    assert gold["Cinf"].total_amount == float("inf") and gold["Cinf"].avg_amount == float("inf")
    assert gold["Ccents"].total_amount == 0.6  # exact: a plain double sum gives 0.6000000000000001


def test_gold_counts_sum_to_silver_rows(spark, tables):
    from cardlake.plans.jobs import silver_of_raw

    silver = silver_of_raw(spark, tables)
    gold = layers.card_daily_features(silver)
    assert gold.agg(F.sum("tx_count")).first()[0] == silver.count()


def test_report_four_weights_each_day_equally(spark):
    gold = gold_frame(spark, [
        {"card_id": "C1", "transaction_date": dt.date(2024, 1, 1), "high_risk_ratio": 1.0},
        {"card_id": "C1", "transaction_date": dt.date(2024, 1, 2), "high_risk_ratio": 0.0, "tx_count": 9},
    ])
    assert reports.top_cards_by_risk_ratio(gold).first().avg_high_risk_ratio == 0.5


def test_report_five_takes_latest_dates_present(spark):
    days = [1, 2, 5, 6, 9, 10, 11, 20, 21]
    gold = gold_frame(spark, [{"transaction_date": dt.date(2024, 1, d), "total_amount": float(d)} for d in days])
    got = [r.transaction_date.day for r in reports.recent_daily_spend(gold).collect()]
    assert got == [21, 20, 11, 10, 9, 6, 5]


def test_top_k_ties_break_by_key(spark):
    gold = gold_frame(spark, [{"card_id": c, "high_risk_tx_count": 3} for c in ["C3", "C1", "C2"]])
    assert [r.card_id for r in reports.top_high_risk_card_days(gold, k=2).collect()] == ["C1", "C2"]
    spend = gold_frame(spark, [{"card_id": c, "total_amount": 5.0} for c in ["Cb", "Ca"]])
    assert [r.card_id for r in reports.top_cards_by_spend(spend, k=1).collect()] == ["Ca"]


def test_streaks_break_on_gaps_and_unflagged_days(spark):
    flags = {1: 1, 2: 1, 3: 0, 4: 1, 6: 1, 7: 1, 8: 1}
    gold = gold_frame(spark, [
        {"card_id": "C1", "transaction_date": dt.date(2024, 1, d), "is_card_high_risk_day": f, "tx_count": 2,
         "high_risk_tx_count": 1}
        for d, f in flags.items()
    ])
    runs = sorted((r.start_date.day, r.end_date.day, r.days, r.tx_count) for r in reports.high_risk_day_streaks(gold).collect())
    assert runs == [(1, 2, 2, 4), (4, 4, 1, 2), (6, 8, 3, 6)]


def test_top_cards_per_day_ranks_without_gaps(spark):
    gold = gold_frame(spark, [
        {"card_id": c, "total_amount": a} for c, a in [("C1", 5.0), ("C2", 9.0), ("C3", 5.0), ("C4", 1.0)]
    ])
    got = [(r.spend_rank, r.card_id) for r in reports.top_cards_per_day(gold).orderBy("spend_rank").collect()]
    assert got == [(1, "C2"), (2, "C1"), (3, "C3")]


def test_one_pass_layer_counts_equal_counting_each_layer(spark, tables):
    from cardlake.operators import profiles
    from cardlake.plans.jobs import _raw

    bronze = layers.to_bronze(_raw(spark, tables))
    silver = layers.to_silver(bronze)
    by_layer = profiles.layer_counts_by_date(bronze, silver, layers.card_daily_features(silver))
    one_pass = profiles.layer_counts_from_bronze(bronze)
    assert sorted(map(tuple, by_layer.collect())) == sorted(map(tuple, one_pass.collect()))
