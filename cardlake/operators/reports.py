"""Reports over the gold card-day table.

Every top-k report ends in ``orderBy(...).limit(k)``, which Spark plans as a
per-task top-k merged at the end (TakeOrderedAndProject): no global sort, and
only k rows per task leave a task. Ties are broken by key so results are unique.
Per-group rankings (top cards per day) use a window over a date partition whose
size is the number of card-days on that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import exact_mean, exact_sum
from cardlake.operators.layers import EXACT_SUM_SQL
from cardlake.schemas import GOLD_COLUMNS


def top_cards_by_spend(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k cards with the largest total spend over all their card-days."""
    return (
        gold.groupBy("card_id")
        .agg(exact_sum("total_amount").alias("total_amount_sum"))
        .orderBy(F.desc_nulls_last("total_amount_sum"), F.asc("card_id"))
        .limit(k)
    )


def top_high_risk_card_days(gold: DataFrame, k: int = 10) -> DataFrame:
    """The k card-days with the most high-risk transactions, all gold columns."""
    return gold.select(*GOLD_COLUMNS).orderBy(
        F.desc_nulls_last("high_risk_tx_count"), F.asc("card_id"), F.asc("transaction_date")
    ).limit(k)


def risk_day_counts(gold: DataFrame) -> DataFrame:
    """Card-days per value of the high-risk-day flag (card-days, not cards)."""
    return gold.groupBy("is_card_high_risk_day").agg(F.count(F.lit(1)).alias("count"))


def top_cards_by_risk_ratio(gold: DataFrame, k: int = 5) -> DataFrame:
    """The k cards with the highest plain mean of their daily ratios."""
    return (
        gold.groupBy("card_id")
        .agg(exact_mean("high_risk_ratio").alias("avg_high_risk_ratio"))
        .orderBy(F.desc_nulls_last("avg_high_risk_ratio"), F.asc("card_id"))
        .limit(k)
    )


def recent_daily_spend(gold: DataFrame, k: int = 7) -> DataFrame:
    """Spend per day on the k latest dates that have data (gaps skipped)."""
    return (
        gold.groupBy("transaction_date")
        .agg(exact_sum("total_amount").alias("daily_total_amount"))
        .orderBy(F.desc_nulls_last("transaction_date"))
        .limit(k)
    )


def card_lifetime_summary(gold: DataFrame) -> DataFrame:
    """One row per card summarising all its card-days."""
    return gold.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("tx_count").alias("tx_count"),
        exact_sum("total_amount").alias("total_amount"),
        F.sum("high_risk_tx_count").alias("high_risk_tx_count"),
        F.count_if(F.col("is_card_high_risk_day") == 1).alias("high_risk_days"),
        F.count_if(F.col("has_extreme_risk") == 1).alias("extreme_days"),
        exact_mean("high_risk_ratio").alias("avg_high_risk_ratio"),
        F.max("max_risk_score").alias("max_risk_score"),
    )


def flagged_card_days(gold: DataFrame) -> DataFrame:
    """Card-days flagged as a high-risk day or as extreme, with the reason."""
    day = F.col("is_card_high_risk_day") == 1
    extreme = F.col("has_extreme_risk") == 1
    reason = (
        F.when(day & extreme, F.lit("both"))
        .when(day, F.lit("high_risk_day"))
        .otherwise(F.lit("extreme"))
    )
    return gold.where(day | extreme).select(*GOLD_COLUMNS, reason.alias("flag_reason"))


def top_cards_per_day(gold: DataFrame, k: int = 3) -> DataFrame:
    """For each date, the k cards with the largest spend that day.

    Each date's card-days are ranked inside one window partition; a date holds
    one row per active card, which is the natural bound of this ranking.
    """
    w = Window.partitionBy("transaction_date").orderBy(F.desc_nulls_last("total_amount"), F.asc("card_id"))
    return (
        gold.select("transaction_date", "card_id", "total_amount")
        .withColumn("spend_rank", F.row_number().over(w))
        .where(F.col("spend_rank") <= k)
        .select("transaction_date", "spend_rank", "card_id", "total_amount")
    )


def high_risk_day_streaks(gold: DataFrame) -> DataFrame:
    """Maximal runs of consecutive flagged calendar days per card.

    Gaps-and-islands: within a card, date minus the row's rank among its flagged
    dates is constant along a run, so a grouped aggregate closes the runs.
    """
    flagged = gold.where(F.col("is_card_high_risk_day") == 1).select(
        "card_id", "transaction_date", "tx_count", "high_risk_tx_count"
    )
    w = Window.partitionBy("card_id").orderBy("transaction_date")
    islands = flagged.withColumn(
        "run_key", F.date_sub(F.col("transaction_date"), F.row_number().over(w))
    )
    return (
        islands.groupBy("card_id", "run_key")
        .agg(
            F.min("transaction_date").alias("start_date"),
            F.max("transaction_date").alias("end_date"),
            F.sum("high_risk_tx_count").alias("high_risk_tx_count"),
            F.sum("tx_count").alias("tx_count"),
        )
        .select(
            "card_id",
            "start_date",
            "end_date",
            (F.datediff("end_date", "start_date") + F.lit(1)).alias("days"),
            "high_risk_tx_count",
            "tx_count",
        )
    )


# Expected-result SQL (DuckDB) stating what each report returns, over a view named
# card_day_features holding the gold table.

TOP_CARDS_BY_SPEND_SQL = f"""
SELECT card_id, {EXACT_SUM_SQL.format(c='total_amount')} AS total_amount_sum
FROM card_day_features GROUP BY card_id
ORDER BY total_amount_sum DESC NULLS LAST, card_id LIMIT 10
"""

TOP_HIGH_RISK_CARD_DAYS_SQL = """
SELECT * FROM card_day_features
ORDER BY high_risk_tx_count DESC NULLS LAST, card_id, transaction_date LIMIT 10
"""

RISK_DAY_COUNTS_SQL = """
SELECT is_card_high_risk_day, COUNT(*) AS count FROM card_day_features GROUP BY 1
"""

TOP_CARDS_BY_RISK_RATIO_SQL = f"""
SELECT card_id, {EXACT_SUM_SQL.format(c='high_risk_ratio')} / COUNT(high_risk_ratio) AS avg_high_risk_ratio
FROM card_day_features GROUP BY card_id
ORDER BY avg_high_risk_ratio DESC NULLS LAST, card_id LIMIT 5
"""

RECENT_DAILY_SPEND_SQL = f"""
SELECT transaction_date, {EXACT_SUM_SQL.format(c='total_amount')} AS daily_total_amount
FROM card_day_features GROUP BY transaction_date
ORDER BY transaction_date DESC LIMIT 7
"""

CARD_LIFETIME_SUMMARY_SQL = f"""
SELECT card_id, COUNT(*) AS active_days, MIN(transaction_date) AS first_date,
       MAX(transaction_date) AS last_date, CAST(SUM(tx_count) AS BIGINT) AS tx_count,
       {EXACT_SUM_SQL.format(c='total_amount')} AS total_amount,
       CAST(SUM(high_risk_tx_count) AS BIGINT) AS high_risk_tx_count,
       COUNT(*) FILTER (WHERE is_card_high_risk_day = 1) AS high_risk_days,
       COUNT(*) FILTER (WHERE has_extreme_risk = 1) AS extreme_days,
       {EXACT_SUM_SQL.format(c='high_risk_ratio')} / COUNT(high_risk_ratio) AS avg_high_risk_ratio,
       MAX(max_risk_score) AS max_risk_score
FROM card_day_features GROUP BY card_id
"""

FLAGGED_CARD_DAYS_SQL = """
SELECT *, CASE WHEN is_card_high_risk_day = 1 AND has_extreme_risk = 1 THEN 'both'
               WHEN is_card_high_risk_day = 1 THEN 'high_risk_day' ELSE 'extreme' END AS flag_reason
FROM card_day_features WHERE is_card_high_risk_day = 1 OR has_extreme_risk = 1
"""

TOP_CARDS_PER_DAY_SQL = """
SELECT transaction_date, CAST(spend_rank AS INTEGER) AS spend_rank, card_id, total_amount FROM (
  SELECT transaction_date, card_id, total_amount,
         ROW_NUMBER() OVER (PARTITION BY transaction_date
                            ORDER BY total_amount DESC NULLS LAST, card_id) AS spend_rank
  FROM card_day_features) WHERE spend_rank <= 3
"""

HIGH_RISK_DAY_STREAKS_SQL = """
WITH f AS (
  SELECT card_id, transaction_date, tx_count, high_risk_tx_count,
         transaction_date - CAST(ROW_NUMBER() OVER (PARTITION BY card_id ORDER BY transaction_date) AS INTEGER) AS k
  FROM card_day_features WHERE is_card_high_risk_day = 1)
SELECT card_id, MIN(transaction_date) AS start_date, MAX(transaction_date) AS end_date,
       CAST(MAX(transaction_date) - MIN(transaction_date) + 1 AS INTEGER) AS days,
       CAST(SUM(high_risk_tx_count) AS BIGINT) AS high_risk_tx_count, CAST(SUM(tx_count) AS BIGINT) AS tx_count
FROM f GROUP BY card_id, k
"""

GOLD_COMPACTION_SQL = """
SELECT DISTINCT * FROM card_day_versions
WHERE (card_id, transaction_date, batch_id) IN (
  SELECT (card_id, transaction_date, MAX(batch_id)) FROM card_day_versions GROUP BY card_id, transaction_date)
"""
