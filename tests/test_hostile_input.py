"""Input that the tables allow but seldom hold: folder tables, huge amounts, junk payloads.

All rows here are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cardlake.functions.codec import decode_payload, json_key_types
from cardlake.functions.measures import exact_sum
from cardlake.operators import quality
from cardlake.plans import streams
from cardlake.schemas import AUTH_REQUEST
from cardlake.sources.tables import read_table


@pytest.mark.parametrize("job", [streams.high_risk_alert_stream, streams.score_and_alert_stream, streams.stream_alerts_per_card])
def test_streams_read_tables_of_several_files(spark, tables, workdir, job):
    for name in ("txn_messages", "auth_requests"):
        read_table(spark, tables, name).repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    rows = lambda df: sorted(map(repr, df.collect()))
    assert rows(job(spark, workdir)) == rows(job(spark, tables)) != []


def test_streams_without_alerts_are_empty(spark, tables, workdir):
    read_table(spark, tables, "txn_messages").limit(0).write.parquet(f"{workdir}/txn_messages.parquet")
    assert streams.stream_alerts_per_card(spark, workdir).collect() == []


def test_huge_amounts_are_summed_beside_exact_cents(spark):
    rows = [("a", 1e21), ("a", 0.1), ("b", 0.1), ("b", 0.2), ("c", float("inf")), ("d", None)]
    got = spark.createDataFrame(rows, "card string, amount double").groupBy("card").agg(exact_sum("amount").alias("s"))
    assert {r["card"]: r["s"] for r in got.collect()} == {"a": 1e21, "b": 0.3, "c": float("inf"), "d": None}


@pytest.mark.parametrize("junk", ["{'card_id': 'C1'}", '{"card_id":"C1"} x', '{"card_id":"C1"}{"card_id":"C2"}', '{"card_id":"C1"}}', '{"card_id":"C1"} junk}', ""])
def test_junk_payloads_decode_to_nothing(spark, junk):
    frame = spark.createDataFrame([(junk,)], "v string")
    row = frame.select(decode_payload("v").alias("p"), json_key_types(F.col("v").cast("binary")).alias("k")).first()
    assert (row["p"] is None or set(row["p"]) == {None}) and row["k"] is None


@pytest.mark.parametrize("number", ['"Infinity"', '"NaN"', "NaN"])
def test_numbers_that_are_no_numbers_are_null(spark, number):
    frame = spark.createDataFrame([(f'{{"card_id":"C1","amount":{number}}}',)], "v string")
    assert frame.select(decode_payload("v").alias("p")).select("p.amount").first()[0] is None


def test_gold_check_reports_zero_counts_and_missing_ratios(spark, tables):
    gold = read_table(spark, tables, "card_day_features").limit(1)
    rules = lambda df: {r["rule"] for r in quality.gold_consistency_check(df).collect()}
    assert "count" in rules(gold.withColumn("tx_count", F.lit(0).cast("long")))
    assert "day_flag" in rules(gold.withColumn("high_risk_ratio", F.lit(None).cast("double")))


def test_threshold_sweep_of_no_requests(spark):
    got = quality.score_threshold_sweep(spark.createDataFrame([], AUTH_REQUEST)).collect()
    assert got and all(r["scored_rows"] == 0 and r["labelled_share"] is None for r in got)
