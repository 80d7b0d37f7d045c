"""Runnable jobs: each takes a session and the folder holding the input tables
and returns its result as a DataFrame.

Jobs that store tables write them under a fresh folder inside the shared folder
named by ``spark.checkpoint.dir`` (see :mod:`cardlake.session`) and return what
they stored, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions.scoring import DEFAULT_FRAUD_RATE, score_transactions as _score
from cardlake.operators import activity, layers, profiles, quality, reports, training
from cardlake.plans import refresh
from cardlake.schemas import GOLD, RAW_TXN
from cardlake.session import new_run_dir
from cardlake.sources.lakehouse import (
    LakehousePaths,
    read_bronze,
    read_quarantine,
    read_silver,
    write_bronze,
    write_silver,
)
from cardlake.sources.tables import read_table, store
from cardlake.streaming.keyed import read_keyed, write_compacted


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def _gold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_day_features")


def silver_of_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the raw zone, computed without storing the layers."""
    return layers.to_silver(layers.to_bronze(_raw(spark, data_dir)))


# Scoring ------------------------------------------------------------------


def score_transactions(spark: SparkSession, data_dir: str, fraud_rate: float = DEFAULT_FRAUD_RATE) -> DataFrame:
    """Unscored transactions with the rule risk score and the high-risk label."""
    return _score(read_table(spark, data_dir, "auth_requests"), fraud_rate)


# Layers -------------------------------------------------------------------


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw zone to the stored bronze table, returned as read back."""
    paths = LakehousePaths(new_run_dir(spark, "bronze_ingest"))
    write_bronze(layers.to_bronze(_raw(spark, data_dir)), paths.bronze)
    return read_bronze(spark, paths.bronze)


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored bronze to the stored, date-partitioned silver table."""
    paths = LakehousePaths(new_run_dir(spark, "silver_transform"))
    write_bronze(layers.to_bronze(_raw(spark, data_dir)), paths.bronze)
    write_silver(layers.to_silver(read_bronze(spark, paths.bronze)), paths.silver)
    return read_silver(spark, paths.silver)


def gold_card_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored silver to the stored, date-partitioned gold card-day table."""
    return lakehouse_refresh(spark, data_dir)


def lakehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full rebuild of bronze, silver and gold from the whole raw zone."""
    root = new_run_dir(spark, "lakehouse")
    return refresh.lakehouse_refresh(spark, _raw(spark, data_dir), root)


def raw_to_top_cards(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """From the raw zone to the k cards with the highest total silver spend.

    The per-card sum is taken straight from silver amounts: it equals summing the
    card-day totals of gold, but is exact and skips a second aggregation.
    """
    silver = silver_of_raw(spark, data_dir)
    return reports.top_cards_by_spend(silver.withColumnRenamed("amount", "total_amount"), k)


# Reports over the stored gold table ---------------------------------------


def top_cards_by_spend(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k cards with the largest total spend in the stored gold table."""
    return reports.top_cards_by_spend(_gold_table(spark, data_dir), k)


def top_high_risk_card_days(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k card-days with the most high-risk transactions, all gold columns."""
    return reports.top_high_risk_card_days(_gold_table(spark, data_dir), k)


def risk_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-days flagged and not flagged as high-risk days."""
    return reports.risk_day_counts(_gold_table(spark, data_dir))


def top_cards_by_risk_ratio(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k cards with the highest plain mean of their daily high-risk ratios."""
    return reports.top_cards_by_risk_ratio(_gold_table(spark, data_dir), k)


def recent_daily_spend(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Total spend per day on the k latest dates present in gold."""
    return reports.recent_daily_spend(_gold_table(spark, data_dir), k)


def card_lifetime_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card summarising all its stored card-days."""
    return reports.card_lifetime_summary(_gold_table(spark, data_dir))


def flagged_card_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-days flagged as a high-risk day or as extreme, with the reason."""
    return reports.flagged_card_days(_gold_table(spark, data_dir))


def top_cards_per_day(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every date, the k cards with the largest spend that day."""
    return reports.top_cards_per_day(_gold_table(spark, data_dir), k)


def high_risk_day_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive flagged calendar days per card."""
    return reports.high_risk_day_streaks(_gold_table(spark, data_dir))


# Profiles of the cleaned transactions -------------------------------------


def risk_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions, labelled rows and share per risk band."""
    return profiles.risk_level_distribution(silver_of_raw(spark, data_dir))


def risk_notion_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per combination of stored label, risk band and extreme score."""
    return profiles.risk_notion_crosstab(silver_of_raw(spark, data_dir))


def hourly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and risk per UTC hour of day."""
    return profiles.hourly_risk_profile(silver_of_raw(spark, data_dir))


def risk_by_country_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and risk per (country, channel) as stored."""
    return profiles.risk_by_country_channel(silver_of_raw(spark, data_dir))


def merchant_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend, distinct cards and risk per normalised merchant name."""
    return profiles.merchant_risk_summary(silver_of_raw(spark, data_dir))


def approx_distinct_cards_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct active cards per date (HLL sketches)."""
    return profiles.approx_distinct_cards_per_day(silver_of_raw(spark, data_dir))


def amount_percentiles_by_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per risk band."""
    return profiles.amount_percentiles_by_risk_level(silver_of_raw(spark, data_dir))


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily spend, distinct cards and risk over the cleaned transactions."""
    return profiles.daily_totals(silver_of_raw(spark, data_dir))


def layer_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-date bronze, silver and gold counts of the raw zone, in one pass."""
    return profiles.layer_counts_from_bronze(layers.to_bronze(_raw(spark, data_dir)))


def card_velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards with five or more cleaned transactions within one hour of event time."""
    return profiles.card_velocity_windows(silver_of_raw(spark, data_dir))


def merchant_day_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and high-risk share per merchant and date against the merchant's previous week."""
    return profiles.merchant_day_risk_trend(silver_of_raw(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants and dates whose cards turn high-risk afterwards, against all cards of the date."""
    return profiles.common_purchase_points(silver_of_raw(spark, data_dir))


def card_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned transaction, what its card did in the 24 hours before."""
    return activity.card_recent_activity(silver_of_raw(spark, data_dir))


def card_transaction_history(spark: SparkSession, data_dir: str, card: str = "C99000001",
                             start: dt.date = dt.date(2024, 2, 1), end: dt.date = dt.date(2024, 2, 29)) -> DataFrame:
    """All silver rows of one card within an inclusive UTC date range."""
    silver = silver_of_raw(spark, data_dir)
    return silver.where((F.col("card_id") == F.lit(card)) & F.col("transaction_date").between(F.lit(start), F.lit(end)))


# Data-quality checks ------------------------------------------------------


def high_risk_alerts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert filter as a batch over the raw zone."""
    return quality.high_risk_alerts_batch(_raw(spark, data_dir))


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of a lakehouse built from the whole raw zone."""
    root = new_run_dir(spark, "lakehouse")
    refresh.lakehouse_refresh(spark, _raw(spark, data_dir), root)
    stored = read_quarantine(spark, LakehousePaths(root).quarantine)
    return stored.select(*RAW_TXN.fieldNames(), "reason")


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows received, kept by bronze and silver, time range."""
    return quality.landing_file_audit(_raw(spark, data_dir))


def duplicate_transaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids landed more than once and whether their copies agree."""
    return quality.duplicate_transaction_report(_raw(spark, data_dir))


def score_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose stored score or label cannot come from the rules."""
    return quality.score_consistency_check(_raw(spark, data_dir))


def domain_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and out-of-domain value counts per checked raw column."""
    return quality.domain_value_violations(_raw(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows landed a day or more after their event."""
    return quality.late_arrival_report(_raw(spark, data_dir))


def gold_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored gold rows that break a rule tying their features together."""
    return quality.gold_consistency_check(_gold_table(spark, data_dir))


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows labelled high risk at several fraud-rate settings."""
    return quality.score_threshold_sweep(read_table(spark, data_dir, "auth_requests"))


# Incremental and partial refreshes ----------------------------------------

DEFAULT_CUTOFF = "2024-03-01T00:00:00Z"


def incremental_refresh(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the lakehouse from rows landed up to ``cutoff``, then ingest the rows
    landed after it, rewriting only the date partitions they touch."""
    raw = _raw(spark, data_dir)
    root = new_run_dir(spark, "lakehouse")
    refresh.lakehouse_refresh(spark, raw.where(F.col("landed_at") <= refresh.instant_literal(cutoff)), root)
    return refresh.incremental_refresh(spark, raw, root, cutoff)


def erase_customer(spark: SparkSession, data_dir: str, customer: str = "U1000000") -> DataFrame:
    """Build the lakehouse, then remove one customer's transactions from every table."""
    root = new_run_dir(spark, "lakehouse")
    refresh.lakehouse_refresh(spark, _raw(spark, data_dir), root)
    return refresh.erase_customer(spark, root, customer)


def gold_backfill_dates(spark: SparkSession, data_dir: str, start: dt.date = dt.date(2024, 2, 1),
                        end: dt.date = dt.date(2024, 2, 7)) -> DataFrame:
    """Store bronze, then build silver and gold for an inclusive date range only."""
    root = new_run_dir(spark, "lakehouse")
    write_bronze(layers.to_bronze(_raw(spark, data_dir)), LakehousePaths(root).bronze)
    return refresh.backfill_dates(spark, root, start, end)


def gold_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the versions that the card-day stream has stored; returns the latest of each card-day."""
    versions = read_table(spark, data_dir, "card_day_versions")
    keys, path = ["card_id", "transaction_date"], f"{new_run_dir(spark, 'stream_gold')}/table"
    write_compacted(versions, path, keys)
    return read_keyed(spark, path, keys, versions.columns, GOLD)


# Model training and upkeep ------------------------------------------------


def point_in_time_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the labelled transactions with what was known of card and merchant at their moment."""
    transactions = store(training.first_landed_transactions(_raw(spark, data_dir)), "first-landed")
    return store(training.point_in_time_rows(transactions), "training-table")


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features of the raw zone's card-days against those of the stored gold table."""
    current = layers.card_daily_features(silver_of_raw(spark, data_dir))
    return training.feature_drift_report(_gold_table(spark, data_dir), current)


# Graph and model ----------------------------------------------------------


def card_customer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards grouped into connected clusters through shared customers."""
    from cardlake.operators.components import card_customer_components as components

    return components(layers.to_bronze(_raw(spark, data_dir)))


def high_risk_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the label model on silver, store it, reload it and score every silver row."""
    from cardlake.operators import model

    silver = silver_of_raw(spark, data_dir)
    path = f"{LakehousePaths(new_run_dir(spark, 'lakehouse')).models}/high_risk_label"
    model.save_model(model.fit_label_model(silver), path)
    return model.score_with_model(model.load_model(path), silver)
