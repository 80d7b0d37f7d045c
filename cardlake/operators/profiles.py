"""Profiles of the cleaned (silver) transactions: risk bands, hours, countries,
merchants and days.

All of them are single grouped aggregates, planned with a partial aggregate
before the shuffle, so a hot card or merchant costs one partial row per task.
Exact distinct counts shuffle (group, card) pairs, which spreads a hot group over
many tasks; the approximate variant uses mergeable HLL sketches instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import EXTREME_SCORE, count_label, exact_mean, exact_sum
from cardlake.functions.times import utc_date
from cardlake.operators.layers import EXACT_SUM_SQL, SILVER_SQL, BRONZE_SQL, GOLD_SQL


def risk_level_distribution(silver: DataFrame) -> DataFrame:
    """Rows, labelled rows and share of all rows per risk band."""
    per_band = silver.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("tx_count"), count_label("is_high_risk").alias("labelled")
    )
    # At most three rows remain, so a window over all of them is a tiny step.
    total = F.sum("tx_count").over(Window.partitionBy())
    return per_band.withColumn("share", F.col("tx_count") / total)


def risk_notion_crosstab(silver: DataFrame) -> DataFrame:
    """Rows per combination of stored label, risk band and extreme score."""
    extreme = F.coalesce(F.col("risk_score") >= F.lit(EXTREME_SCORE), F.lit(False))
    return silver.groupBy("is_high_risk", "risk_level", extreme.alias("extreme")).agg(
        F.count(F.lit(1)).alias("tx_count")
    )


def hourly_risk_profile(silver: DataFrame) -> DataFrame:
    """Spend and risk per UTC hour of day."""
    return silver.groupBy("transaction_hour").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("amount").alias("total_amount"),
        count_label("is_high_risk").alias("high_risk_tx_count"),
        exact_mean("risk_score").alias("avg_risk_score"),
    ).withColumn("high_risk_ratio", F.col("high_risk_tx_count") / F.col("tx_count"))


def risk_by_country_channel(silver: DataFrame) -> DataFrame:
    """Spend and risk per (country, channel) as stored; NULL is its own group."""
    return silver.groupBy("country", "channel").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("amount").alias("total_amount"),
        count_label("is_high_risk").alias("high_risk_tx_count"),
        exact_mean("risk_score").alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )


def merchant_key(merchant) -> "F.Column":
    """Merchant name without surrounding white space, lower-cased (Unicode)."""
    col = F.col(merchant) if isinstance(merchant, str) else merchant
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def merchant_risk_summary(silver: DataFrame) -> DataFrame:
    """Spend, distinct cards and risk per normalised merchant name."""
    return (
        silver.withColumn("merchant_key", merchant_key("merchant"))
        .groupBy("merchant_key")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count_distinct("card_id").alias("distinct_cards"),
            exact_sum("amount").alias("total_amount"),
            count_label("is_high_risk").alias("high_risk_tx_count"),
        )
        .withColumn("avg_amount", F.col("total_amount") / F.col("tx_count"))
    )


TREND_DAYS = 7


def merchant_day_risk_trend(silver: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Spend and high-risk share per merchant and date, against the ``days`` calendar dates before.

    Dates without rows count as dates but add nothing. Rows are counted per merchant and date
    first, so the window sees one row per date however busy a merchant is.
    """
    daily = (
        silver.groupBy(merchant_key("merchant").alias("merchant_key"), "transaction_date")
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            exact_sum("amount").alias("total_amount"),
            count_label("is_high_risk").alias("high_risk_tx_count"),
        )
    )
    before = Window.partitionBy("merchant_key").orderBy(F.unix_date("transaction_date")).rangeBetween(-days, -1)
    return daily.withColumns({
        "high_risk_share": F.col("high_risk_tx_count") / F.col("tx_count"),
        "previous_share": F.sum("high_risk_tx_count").over(before) / F.sum("tx_count").over(before),
    }).withColumn("rising", F.col("high_risk_share") > F.col("previous_share"))


EXPOSURE_DAYS = 30


def common_purchase_points(silver: DataFrame, days: int = EXPOSURE_DAYS) -> DataFrame:
    """Per merchant and date, how many of the cards seen there turn high-risk in the ``days`` dates after,
    and the same share for all cards of that date.

    A card's next high-risk date is found on one row per card and date, so neither a busy card nor
    a busy merchant gathers its transactions in one task.
    """
    visits = silver.groupBy("card_id", "transaction_date", merchant_key("merchant").alias("merchant_key")).agg(
        F.max(F.coalesce(F.col("is_high_risk") == 1, F.lit(False))).alias("risky")
    )
    later = Window.partitionBy("card_id").orderBy(F.desc("transaction_date")).rowsBetween(Window.unboundedPreceding, -1)
    next_risky = F.min(F.when(F.col("risky"), F.col("transaction_date"))).over(later)
    card_days = visits.groupBy("card_id", "transaction_date").agg(F.max("risky").alias("risky")).select(
        "card_id", "transaction_date",
        F.coalesce(F.date_diff(next_risky, "transaction_date") <= days, F.lit(False)).alias("hit"),
    )
    share = F.count_if("hit") / F.count(F.lit(1))
    usual = card_days.groupBy("transaction_date").agg(share.alias("usual_share"))
    at_merchants = visits.join(card_days, ["card_id", "transaction_date"]).groupBy("merchant_key", "transaction_date").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("hit").alias("hit_cards"), share.alias("hit_share")
    )
    # One row per calendar date.
    return at_merchants.join(F.broadcast(usual), "transaction_date").select(
        "merchant_key", "transaction_date", "cards", "hit_cards", "hit_share", "usual_share"
    )


# lg of the HLL sketch size: 2^16 buckets give about 0.4% relative standard
# error, and small sets are kept as exact hash lists.
HLL_LG_K = 16


def approx_distinct_cards_per_day(silver: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct cards per date from mergeable HLL sketches."""
    return silver.groupBy("transaction_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("card_id", lg_k)).alias("approx_cards")
    )


def amount_percentiles_by_risk_level(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of amount per band (rank error 1/accuracy)."""
    pct = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy("risk_level")
        .agg(F.count(F.lit(1)).alias("tx_count"), pct.alias("p"))
        .select(
            "risk_level",
            "tx_count",
            F.col("p")[0].alias("p50"),
            F.col("p")[1].alias("p90"),
            F.col("p")[2].alias("p99"),
        )
    )


def daily_totals(silver: DataFrame) -> DataFrame:
    """Daily spend, cards and risk over the cleaned transactions."""
    return silver.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("amount").alias("total_amount"),
        F.count_distinct("card_id").alias("distinct_cards"),
        count_label("is_high_risk").alias("high_risk_tx_count"),
        F.count_if(F.col("risk_level") == "HIGH").alias("high_band_count"),
    ).withColumn("avg_amount", F.col("total_amount") / F.col("tx_count"))


def card_velocity_windows(silver: DataFrame, window: str = "1 hour", slide: str = "15 minutes",
                          min_count: int = 5) -> DataFrame:
    """Bursts of activity: per card and sliding event-time window, the windows
    holding at least ``min_count`` cleaned transactions.

    A transaction that was landed again counts once: the same id, card, time and amount are
    one transaction, labelled if any of its rows is. Each transaction falls into window/slide windows; the aggregate is partial before
    the shuffle, so a card with a third of all rows costs one row per window and
    task.
    """
    w = F.window("event_time_utc_ts", window, slide)
    transactions = silver.groupBy("transaction_id", "card_id", "event_time_utc_ts", "amount").agg(
        F.bool_or(F.col("is_high_risk") == 1).cast("int").alias("labelled"),
        F.max(merchant_key("merchant")).alias("merchant_key"),
    )
    return (
        transactions.groupBy("card_id", w.alias("w"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            exact_sum("amount").alias("total_amount"),
            count_label("labelled").alias("high_risk_tx_count"),
            F.count_distinct("merchant_key").alias("distinct_merchants"),
        )
        .where(F.col("tx_count") >= F.lit(min_count))
        .select(
            "card_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "tx_count",
            "total_amount",
            "high_risk_tx_count",
            "distinct_merchants",
        )
    )


def layer_counts_by_date(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per UTC date: bronze rows, silver rows, gold card-days and gold tx count.

    Each layer is reduced to one row per date before the (tiny) joins.
    """
    b = bronze.groupBy(utc_date("event_time_utc_ts").alias("transaction_date")).agg(
        F.count(F.lit(1)).alias("bronze_rows")
    )
    s = silver.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("gold_card_days"), F.sum("tx_count").alias("gold_tx_count")
    )
    return (
        b.join(s, "transaction_date", "left")
        .join(g, "transaction_date", "left")
        .select(
            "transaction_date",
            "bronze_rows",
            F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
            F.coalesce("gold_card_days", F.lit(0)).cast("long").alias("gold_card_days"),
            F.coalesce("gold_tx_count", F.lit(0)).cast("long").alias("gold_tx_count"),
        )
    )


def layer_counts_from_bronze(bronze: DataFrame) -> DataFrame:
    """The same per-date reconciliation computed from bronze in one pass.

    Gold is silver grouped by (card, date), so counting bronze and silver rows
    per (date, card) and then per date gives all four figures without building
    or scanning the other layers.
    """
    from cardlake.operators.layers import silver_rule

    per_card_day = bronze.groupBy(utc_date("event_time_utc_ts").alias("transaction_date"), "card_id").agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(silver_rule()).alias("silver_rows")
    )
    return per_card_day.groupBy("transaction_date").agg(
        F.sum("bronze_rows").alias("bronze_rows"),
        F.sum("silver_rows").alias("silver_rows"),
        F.count_if(F.col("silver_rows") > 0).alias("gold_card_days"),
        F.sum("silver_rows").alias("gold_tx_count"),
    )


# Expected-result SQL (DuckDB) over a view named card_txns holding the raw zone.
_SILVER = f"silver AS ({SILVER_SQL})"

RISK_LEVEL_DISTRIBUTION_SQL = f"""
WITH {_SILVER}
SELECT risk_level, COUNT(*) AS tx_count, COUNT(*) FILTER (WHERE is_high_risk = 1) AS labelled,
       COUNT(*) / (SELECT COUNT(*) FROM silver)::DOUBLE AS share
FROM silver GROUP BY risk_level
"""

RISK_NOTION_CROSSTAB_SQL = f"""
WITH {_SILVER}
SELECT is_high_risk, risk_level, COALESCE(risk_score >= 0.9, false) AS extreme, COUNT(*) AS tx_count
FROM silver GROUP BY ALL
"""

HOURLY_RISK_PROFILE_SQL = f"""
WITH {_SILVER}
SELECT transaction_hour, COUNT(*) AS tx_count, {EXACT_SUM_SQL.format(c='amount')} AS total_amount,
       COUNT(*) FILTER (WHERE is_high_risk = 1) AS high_risk_tx_count,
       {EXACT_SUM_SQL.format(c='risk_score')} / COUNT(risk_score) AS avg_risk_score,
       (COUNT(*) FILTER (WHERE is_high_risk = 1)) / COUNT(*)::DOUBLE AS high_risk_ratio
FROM silver GROUP BY transaction_hour
"""

RISK_BY_COUNTRY_CHANNEL_SQL = f"""
WITH {_SILVER}
SELECT country, channel, COUNT(*) AS tx_count, {EXACT_SUM_SQL.format(c='amount')} AS total_amount,
       COUNT(*) FILTER (WHERE is_high_risk = 1) AS high_risk_tx_count,
       {EXACT_SUM_SQL.format(c='risk_score')} / COUNT(risk_score) AS avg_risk_score,
       MAX(risk_score) AS max_risk_score
FROM silver GROUP BY country, channel
"""

MERCHANT_RISK_SUMMARY_SQL = f"""
WITH {_SILVER}
SELECT lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g')) AS merchant_key, COUNT(*) AS tx_count,
       COUNT(DISTINCT card_id) AS distinct_cards, {EXACT_SUM_SQL.format(c='amount')} AS total_amount,
       COUNT(*) FILTER (WHERE is_high_risk = 1) AS high_risk_tx_count,
       {EXACT_SUM_SQL.format(c='amount')} / COUNT(*) AS avg_amount
FROM silver GROUP BY 1
"""

MERCHANT_DAY_RISK_TREND_SQL = f"""
WITH {_SILVER},
d AS (SELECT lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g')) AS merchant_key, transaction_date, COUNT(*) AS tx_count,
             {EXACT_SUM_SQL.format(c='amount')} AS total_amount,
             COUNT(*) FILTER (WHERE is_high_risk = 1) AS high_risk_tx_count
      FROM silver GROUP BY 1, 2)
SELECT d.*, high_risk_tx_count / tx_count AS high_risk_share, previous_share,
       high_risk_tx_count / tx_count > previous_share AS rising
FROM d LEFT JOIN (
  SELECT d.merchant_key AS k, d.transaction_date AS t, SUM(p.high_risk_tx_count) / SUM(p.tx_count) AS previous_share
  FROM d JOIN d p ON p.merchant_key IS NOT DISTINCT FROM d.merchant_key
       AND p.transaction_date BETWEEN d.transaction_date - 7 AND d.transaction_date - 1 GROUP BY ALL)
  ON k IS NOT DISTINCT FROM merchant_key AND t = transaction_date
"""

COMMON_PURCHASE_POINTS_SQL = f"""
WITH {_SILVER},
v AS (SELECT DISTINCT card_id, transaction_date, lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g')) AS merchant_key FROM silver),
r AS (SELECT DISTINCT card_id, transaction_date FROM silver WHERE is_high_risk = 1),
h AS (SELECT card_id, transaction_date, EXISTS (
        SELECT 1 FROM r WHERE r.card_id = d.card_id AND r.transaction_date > d.transaction_date
                          AND r.transaction_date <= d.transaction_date + 30) AS hit
      FROM (SELECT DISTINCT card_id, transaction_date FROM v) d),
u AS (SELECT transaction_date, COUNT(*) FILTER (WHERE hit) / COUNT(*) AS usual_share FROM h GROUP BY 1)
SELECT merchant_key, transaction_date, COUNT(*) AS cards, COUNT(*) FILTER (WHERE hit) AS hit_cards,
       COUNT(*) FILTER (WHERE hit) / COUNT(*) AS hit_share, ANY_VALUE(usual_share) AS usual_share
FROM v JOIN h USING (card_id, transaction_date) JOIN u USING (transaction_date) GROUP BY 1, 2
"""

DAILY_TOTALS_SQL = f"""
WITH {_SILVER}
SELECT transaction_date, COUNT(*) AS tx_count, {EXACT_SUM_SQL.format(c='amount')} AS total_amount,
       COUNT(DISTINCT card_id) AS distinct_cards,
       COUNT(*) FILTER (WHERE is_high_risk = 1) AS high_risk_tx_count,
       COUNT(*) FILTER (WHERE risk_level = 'HIGH') AS high_band_count,
       {EXACT_SUM_SQL.format(c='amount')} / COUNT(*) AS avg_amount
FROM silver GROUP BY transaction_date
"""

LAYER_COUNTS_BY_DATE_SQL = f"""
WITH bronze AS ({BRONZE_SQL}), {_SILVER}, gold AS ({GOLD_SQL}),
b AS (SELECT CAST(event_time_utc_ts AT TIME ZONE 'UTC' AS DATE) AS transaction_date, COUNT(*) AS bronze_rows FROM bronze GROUP BY 1),
s AS (SELECT transaction_date, COUNT(*) AS silver_rows FROM silver GROUP BY 1),
g AS (SELECT transaction_date, COUNT(*) AS gold_card_days, SUM(tx_count) AS gold_tx_count FROM gold GROUP BY 1)
SELECT b.transaction_date, bronze_rows, COALESCE(silver_rows, 0) AS silver_rows,
       COALESCE(gold_card_days, 0) AS gold_card_days, CAST(COALESCE(gold_tx_count, 0) AS BIGINT) AS gold_tx_count
FROM b LEFT JOIN s USING (transaction_date) LEFT JOIN g USING (transaction_date)
"""

CARD_TRANSACTION_HISTORY_SQL = f"""
WITH {_SILVER}
SELECT * FROM silver
WHERE card_id = 'C99000001' AND transaction_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
"""

CARD_VELOCITY_WINDOWS_SQL = f"""
WITH {_SILVER},
t AS (
  SELECT transaction_id, card_id, event_time_utc_ts, amount, bool_or(is_high_risk = 1) AS labelled,
         MAX(lower(regexp_replace(merchant, '^\\s+|\\s+$', '', 'g'))) AS merchant_key
  FROM silver GROUP BY ALL),
w AS (
  SELECT card_id, amount, labelled, merchant_key,
         time_bucket(INTERVAL 15 MINUTE, event_time_utc_ts) - k * INTERVAL 15 MINUTE AS window_start
  FROM t, range(4) AS r(k))
SELECT card_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, COUNT(*) AS tx_count,
       {EXACT_SUM_SQL.format(c='amount')} AS total_amount, COUNT(*) FILTER (WHERE labelled) AS high_risk_tx_count,
       COUNT(DISTINCT merchant_key) AS distinct_merchants
FROM w GROUP BY card_id, window_start HAVING COUNT(*) >= 5
"""
