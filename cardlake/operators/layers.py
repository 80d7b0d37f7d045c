"""The three lakehouse layers as pure DataFrame transforms.

bronze  raw rows with a parsed event time, rows missing a required field dropped
silver  bronze rows with a positive amount, plus UTC date, hour and risk band
gold    one row of spend and risk features per (card_id, UTC date)

Each transform is stateless except gold, which is one grouped aggregate with a
partial (map-side) and a final phase, so a busy card shrinks to one partial row
per task before the shuffle. Bronze and silver accept streaming frames too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.measures import (
    EXTREME_SCORE,
    HIGH_RISK_DAY_RATIO,
    count_label,
    exact_sum,
    exact_mean,
    flag,
    ratio_half_up,
    risk_level,
)
from cardlake.functions.times import parse_event_time, utc_date, utc_hour
from cardlake.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS, TRANSACTION_COLUMNS

#: Rows that agree in these columns are copies of one transaction.
TRANSACTION_KEY = ["transaction_id", "card_id", "event_time_utc_ts", "amount"]


def bronze_rule(event_time_ts: Column | str = "event_time_utc_ts") -> Column:
    """True for rows bronze keeps: id, card, a non-NaN amount and a valid time.

    Written as explicit null checks (not ``dropna``) so the conditions reach the
    Parquet scan as pushed filters.
    """
    ts = F.col(event_time_ts) if isinstance(event_time_ts, str) else event_time_ts
    return (
        F.col("transaction_id").isNotNull()
        & F.col("card_id").isNotNull()
        & F.col("amount").isNotNull()
        & ~F.isnan(F.col("amount"))
        & ts.isNotNull()
    )


def silver_rule() -> Column:
    """True for bronze rows silver keeps: a positive amount (+Infinity stays)."""
    return F.col("amount") > F.lit(0.0)


def keep_valid_event_time(df: DataFrame, source: str = "event_time_utc") -> DataFrame:
    """Append event_time_utc_ts and keep the rows whose time is valid.

    The parsed time comes out of a zero-or-one row generator, so the parse runs
    once per row: a plain filter on it would be pushed below the projection and
    parse every time a second time.
    """
    ts = parse_event_time(source)
    return df.select("*", F.explode(F.array_compact(F.array(ts))).alias("event_time_utc_ts"))


def present_fields() -> Column:
    """The bronze rule's checks on raw columns: id, card and a non-NaN amount."""
    return (
        F.col("transaction_id").isNotNull()
        & F.col("card_id").isNotNull()
        & F.col("amount").isNotNull()
        & ~F.isnan(F.col("amount"))
    )


def to_bronze(raw: DataFrame) -> DataFrame:
    """Raw transactions to bronze rows: the eleven fields plus event_time_utc_ts.

    The checks on raw columns run first (and reach the Parquet scan); the event
    time is parsed only for the rows that pass them.
    """
    present = raw.select(*TRANSACTION_COLUMNS).where(present_fields())
    return keep_valid_event_time(present).select(*BRONZE_COLUMNS)


def enrich_silver(df: DataFrame) -> DataFrame:
    """Append the UTC date, the UTC hour and the risk band."""
    return df.withColumns(
        {
            "transaction_date": utc_date("event_time_utc_ts"),
            "transaction_hour": utc_hour("event_time_utc_ts"),
            "risk_level": risk_level("risk_score"),
        }
    )


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a positive amount, enriched; repeats stay."""
    return enrich_silver(bronze.select(*BRONZE_COLUMNS).where(silver_rule())).select(*SILVER_COLUMNS)


def one_row_per_transaction(bronze: DataFrame) -> DataFrame:
    """Bronze rows with the copies of each transaction made one.

    Label and score take their largest value among the copies. The other fields come from one
    copy, the last in order of those fields, whatever order the rows are in.
    """
    scored = ["is_high_risk", "risk_score"]
    rest = [name for name in BRONZE_COLUMNS if name not in TRANSACTION_KEY + scored]
    return (
        bronze.groupBy(*TRANSACTION_KEY)
        .agg(*[F.max(name).alias(name) for name in scored], F.max(F.struct(*rest)).alias("copy"))
        .select(*TRANSACTION_KEY, *scored, "copy.*")
        .select(*BRONZE_COLUMNS)
    )


def gold_measures() -> list[Column]:
    """The card-day aggregate measures, before the derived ratio and flags."""
    return [
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
        exact_mean("risk_score").alias("avg_risk_score"),
        count_label("is_high_risk").alias("high_risk_tx_count"),
        F.max("risk_score").alias("max_risk_score"),
    ]


def finish_gold(agg: DataFrame) -> DataFrame:
    """Derive average, rounded ratio and the two flags from the raw measures."""
    ratio = ratio_half_up("high_risk_tx_count", "tx_count")
    return agg.withColumns(
        {
            "avg_amount": F.col("total_amount") / F.col("tx_count"),
            "high_risk_ratio": ratio,
        }
    ).withColumns(
        {
            "is_card_high_risk_day": flag(F.col("high_risk_ratio") >= F.lit(HIGH_RISK_DAY_RATIO)),
            "has_extreme_risk": flag(F.col("max_risk_score") >= F.lit(EXTREME_SCORE)),
        }
    ).select(*GOLD_COLUMNS)


def card_daily_features(silver: DataFrame) -> DataFrame:
    """Silver rows to one gold row per (card_id, transaction_date)."""
    agg = silver.groupBy("card_id", "transaction_date").agg(*gold_measures())
    return finish_gold(agg)


# Expected-result SQL (DuckDB, session time zone UTC) stating what each layer holds,
# over a view named card_txns holding the raw zone. The layers are CTE bodies
# so that reports over silver and gold can build on them.
EVENT_TIME_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}"
    "(\\.\\d{{1,6}})?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "AND CAST(substr({c}, 12, 2) AS INTEGER) < 24 "
    "THEN TRY_CAST(CASE WHEN regexp_matches({c}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {c} "
    "ELSE {c} || '+00:00' END AS TIMESTAMPTZ) END"
)

_BRONZE_SQL_TEMPLATE = """
SELECT * FROM (
  SELECT transaction_id, card_id, customer_id, merchant, amount, currency, country, channel,
         event_time_utc, is_high_risk, risk_score, {ts} AS event_time_utc_ts
  FROM {source})
WHERE transaction_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
  AND NOT isnan(amount) AND event_time_utc_ts IS NOT NULL
"""

_SILVER_SQL_TEMPLATE = """
SELECT *, CAST(event_time_utc_ts AT TIME ZONE 'UTC' AS DATE) AS transaction_date,
       CAST(hour(event_time_utc_ts AT TIME ZONE 'UTC') AS INTEGER) AS transaction_hour,
       CASE WHEN risk_score >= 0.8 THEN 'HIGH' WHEN risk_score >= 0.4 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM ({bronze}) WHERE amount > 0
"""


def bronze_sql_over(source: str) -> str:
    """Bronze rows of any relation holding the eleven transaction fields."""
    return _BRONZE_SQL_TEMPLATE.format(ts=EVENT_TIME_SQL.format(c="event_time_utc"), source=source)


def silver_sql_over(source: str) -> str:
    return _SILVER_SQL_TEMPLATE.format(bronze=bronze_sql_over(source))


BRONZE_SQL = bronze_sql_over("card_txns")
SILVER_SQL = silver_sql_over("card_txns")

# Exact sum of a double column: decimal sum of the finite values plus the plain
# sum of the infinite ones.
EXACT_SUM_SQL = (
    "CASE WHEN COUNT({c}) > 0 THEN COALESCE(CAST(SUM(CASE WHEN NOT isinf({c}) THEN CAST({c} AS DECIMAL(38,18)) END) AS DOUBLE), 0) "
    "+ COALESCE(SUM(CASE WHEN isinf({c}) THEN {c} END), 0) END"
)

_GOLD_SQL_TEMPLATE = """
SELECT card_id, transaction_date, tx_count, total_amount, max_amount, total_amount / tx_count AS avg_amount,
       avg_risk_score, high_risk_tx_count, max_risk_score, high_risk_ratio,
       CASE WHEN high_risk_ratio >= 0.3 THEN 1 ELSE 0 END AS is_card_high_risk_day,
       CASE WHEN max_risk_score >= 0.9 THEN 1 ELSE 0 END AS has_extreme_risk
FROM (
  SELECT *, ((2000 * high_risk_tx_count + tx_count) // (2 * tx_count)) / 1000.0 AS high_risk_ratio FROM (
    SELECT card_id, transaction_date, COUNT(*) AS tx_count, {amount_sum} AS total_amount,
           MAX(amount) AS max_amount, {score_sum} / COUNT(risk_score) AS avg_risk_score,
           COUNT(*) FILTER (WHERE is_high_risk = 1) AS high_risk_tx_count, MAX(risk_score) AS max_risk_score
    FROM ({silver}) GROUP BY card_id, transaction_date))
"""


def gold_sql_over(source: str) -> str:
    return _GOLD_SQL_TEMPLATE.format(
        amount_sum=EXACT_SUM_SQL.format(c="amount"),
        score_sum=EXACT_SUM_SQL.format(c="risk_score"),
        silver=silver_sql_over(source),
    )


GOLD_SQL = gold_sql_over("card_txns")

BRONZE_INGEST_SQL = BRONZE_SQL
SILVER_TRANSFORM_SQL = SILVER_SQL
GOLD_CARD_DAILY_FEATURES_SQL = GOLD_SQL

RAW_TO_TOP_CARDS_SQL = f"""
SELECT card_id, {EXACT_SUM_SQL.format(c='amount')} AS total_amount_sum
FROM ({SILVER_SQL}) GROUP BY card_id
ORDER BY total_amount_sum DESC NULLS LAST, card_id LIMIT 10
"""

INCREMENTAL_REFRESH_SQL = GOLD_SQL
GOLD_BACKFILL_DATES_SQL = f"""
SELECT * FROM ({GOLD_SQL}) WHERE transaction_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-07'
"""
ERASE_CUSTOMER_SQL = gold_sql_over("(SELECT * FROM card_txns WHERE customer_id IS DISTINCT FROM 'U1000000')")
