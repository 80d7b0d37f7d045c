"""Data-quality checks over the raw zone, the landing feed and the stored gold
table. Each check is one scan with row-level expressions, plus at most one
grouped aggregate; none collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions.measures import EXTREME_SCORE, HIGH_RISK_DAY_RATIO, is_finite, ratio_half_up
from cardlake.functions.scoring import DEFAULT_FRAUD_RATE, label_threshold_points, risk_points
from cardlake.functions.times import parse_event_time, utc_date
from cardlake.operators.layers import EVENT_TIME_SQL as _TS, bronze_rule, silver_rule
from cardlake.schemas import RAW_TXN, TRANSACTION_COLUMNS

HOME_COUNTRIES = ["US", "CA", "IN", "GB", "DE", "FR"]
CHANNELS = ["POS", "ONLINE", "MOBILE"]
CURRENCY = "USD"


def high_risk_alerts_batch(raw: DataFrame) -> DataFrame:
    """Every raw row labelled exactly 1, uncleaned, in declared column order."""
    return raw.where(F.col("is_high_risk") == 1).select(*TRANSACTION_COLUMNS)


def rejection_reason() -> Column:
    """First reason a raw row does not reach silver, or NULL if it does."""
    ts = parse_event_time("event_time_utc")
    amount = F.col("amount")
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_transaction_id"))
        .when(F.col("card_id").isNull(), F.lit("missing_card_id"))
        .when(amount.isNull() | F.isnan(amount), F.lit("missing_amount"))
        .when(ts.isNull(), F.lit("bad_event_time"))
        .when(amount <= F.lit(0.0), F.lit("non_positive_amount"))
    )


def quarantine_rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that bronze or silver reject, all raw columns plus the reason."""
    return (
        raw.select(*RAW_TXN.fieldNames())
        .withColumn("reason", rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """What ``quarantine_rejected_rows`` finds, with the text of CSV lines that are no
    record, whose reason is 'malformed_line'. Only rows parsed from lines have a ``line``."""
    line = F.col("line") if "line" in raw.columns else F.lit(None).cast("string")
    return (
        raw.select(*RAW_TXN.fieldNames(), line.alias("line"))
        .withColumn("reason", F.when(F.col("line").isNotNull(), F.lit("malformed_line")).otherwise(rejection_reason()))
        .where(F.col("reason").isNotNull())
    )


def ingest_counts(raw: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per landed file: its data rows and how many reach bronze and silver.

    Counts the rows that were set aside instead of judging all rows again.
    """
    file = ["landing_file", "landed_at"]
    lost = rejected.groupBy(*file).agg(
        F.count_if(F.col("reason") != "non_positive_amount").alias("before_bronze"), F.count(F.lit(1)).alias("lost")
    )
    rows = raw.groupBy(*file).agg(F.count(F.lit(1)).alias("data_lines"))
    missed = lambda name: F.coalesce(F.col(name), F.lit(0))
    return rows.join(lost, file, "left").select(
        *file, "data_lines", (F.col("data_lines") - missed("before_bronze")).alias("bronze_rows"),
        (F.col("data_lines") - missed("lost")).alias("silver_rows"),
    )


def landing_file_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: rows received, kept by bronze and by silver, time range."""
    ts = parse_event_time("event_time_utc")
    in_bronze = bronze_rule(ts)
    in_silver = in_bronze & silver_rule()
    return raw.groupBy("landing_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(in_bronze).alias("bronze_rows"),
        F.count_if(in_silver).alias("silver_rows"),
        F.min(F.when(in_bronze, ts)).alias("min_event_time"),
        F.max(F.when(in_bronze, ts)).alias("max_event_time"),
    )


def duplicate_transaction_report(raw: DataFrame) -> DataFrame:
    """Transaction ids landed on more than one row, and whether the copies agree.

    Copies agree when the smallest and the largest struct of the eleven fields
    are equal under Spark's ordering, which treats NULL as equal to NULL and NaN
    as equal to NaN; this avoids a distinct count over the fields.
    """
    fields = F.struct(*TRANSACTION_COLUMNS)
    agg = (
        raw.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("landing_file").alias("files"),
            F.min(fields).alias("lo"),
            F.max(fields).alias("hi"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") > 1)
    )
    return agg.select(
        "transaction_id",
        "copies",
        "files",
        F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        "first_landed_at",
        "last_landed_at",
    )


SCORE_TOLERANCE = 1e-9
BOOST_SCORE = 0.3
# A stored score at or above this labels the row: 1 - fraud_rate at the default
# rate, moved half a grid step so unrounded scores near 1.0 still count.
LABEL_SCORE = 0.995


def score_consistency_check(raw: DataFrame) -> DataFrame:
    """Raw rows whose stored score or label cannot come from the scoring rules.

    The unrecorded boost can add 0.3, so a score is consistent if it equals the
    rule score without boost, or that plus 0.3 capped at 1.0.
    """
    base = F.least(risk_points("amount", "country", "channel", F.lit(False)), F.lit(100)).cast("double") / 100.0
    score = F.col("risk_score")
    boosted = F.least(base + F.lit(BOOST_SCORE), F.lit(1.0))
    score_ok = (F.abs(score - base) <= SCORE_TOLERANCE) | (F.abs(score - boosted) <= SCORE_TOLERANCE)
    expected_label = F.when(score >= F.lit(LABEL_SCORE), F.lit(1)).otherwise(F.lit(0))
    label_ok = F.col("is_high_risk").isNull() | (F.col("is_high_risk") == expected_label)
    issue = F.when(~score_ok, F.lit("score")).when(~label_ok, F.lit("label"))
    return (
        raw.where(score.isNotNull())
        .select(
            "transaction_id",
            "landing_file",
            "risk_score",
            "is_high_risk",
            base.alias("base_score"),
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


def _on_cent_grid(c: Column) -> Column:
    return F.abs(c * F.lit(100.0) - F.round(c * F.lit(100.0))) <= F.lit(1e-6)


def domain_checks() -> list[tuple[str, Column, Column]]:
    """(column, is-null condition, is-bad condition) for every checked column."""
    amount = F.col("amount")
    score = F.col("risk_score")
    return [
        ("currency", F.col("currency").isNull(), F.col("currency") != F.lit(CURRENCY)),
        ("country", F.col("country").isNull(), ~F.col("country").isin(HOME_COUNTRIES)),
        ("channel", F.col("channel").isNull(), ~F.col("channel").isin(CHANNELS)),
        ("is_high_risk", F.col("is_high_risk").isNull(), ~F.col("is_high_risk").isin(0, 1)),
        (
            "risk_score",
            score.isNull(),
            ~(is_finite(score) & (score >= 0.0) & (score <= 1.0) & _on_cent_grid(score)),
        ),
        (
            "amount",
            amount.isNull(),
            ~(is_finite(amount) & (amount > 0.0) & _on_cent_grid(amount)),
        ),
        ("card_id", F.col("card_id").isNull(), ~F.col("card_id").rlike(r"\AC[0-9]+\z")),
        (
            "event_time_utc",
            F.col("event_time_utc").isNull(),
            parse_event_time("event_time_utc").isNull(),
        ),
    ]


def domain_value_violations(raw: DataFrame) -> DataFrame:
    """NULL and out-of-domain counts per checked column, in one scan."""
    checks = domain_checks()
    counts = []
    for name, is_null, is_bad in checks:
        counts.append(F.count_if(is_null).alias(f"{name}__null"))
        counts.append(F.count_if(~is_null & F.coalesce(is_bad, F.lit(False))).alias(f"{name}__bad"))
    one_row = raw.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"{name}__null").alias("null_count"),
                F.col(f"{name}__bad").alias("bad_count"),
            )
            for name, _, _ in checks
        ]
    )
    return one_row.select(F.inline(rows))


def late_arrival_report(raw: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, rows with a valid time, rows a day or more late."""
    ts = parse_event_time("event_time_utc")
    landing_date = utc_date("landed_at")
    lag_days = F.datediff(landing_date, utc_date(ts))
    return (
        raw.select(landing_date.alias("landing_date"), ts.alias("ts"), lag_days.alias("lag_days"))
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("landed_rows"),
            F.count("ts").alias("timed_rows"),
            F.count_if(F.col("lag_days") >= 1).alias("late_rows"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def gold_rule_breaks() -> list[tuple[str, Column]]:
    """(rule, holds) for every rule tying a gold row's features together.

    A NULL result means a needed column is NULL, which breaks the rule.
    """
    n, h = F.col("tx_count"), F.col("high_risk_tx_count")
    total, mx, avg = F.col("total_amount"), F.col("max_amount"), F.col("avg_amount")
    ratio = F.col("high_risk_ratio")
    avg_score, max_score = F.col("avg_risk_score"), F.col("max_risk_score")
    expected_avg = F.try_divide(total, n)
    avg_ok = (avg == expected_avg) | (F.abs(avg - expected_avg) <= F.lit(1e-9) * F.abs(expected_avg))
    expected_day = (ratio >= F.lit(HIGH_RISK_DAY_RATIO)).cast("int")
    expected_extreme = F.when(max_score >= F.lit(EXTREME_SCORE), F.lit(1)).otherwise(F.lit(0))
    scores_ok = (avg_score.isNull() & max_score.isNull()) | (
        avg_score.between(0.0, 1.0) & max_score.between(0.0, 1.0) & (avg_score <= max_score + F.lit(1e-9))
    )
    return [
        ("count", (n >= 1) & (h >= 0) & (h <= n)),
        ("amounts", (mx <= total) & avg_ok),
        ("ratio", F.abs(ratio - ratio_half_up(h, n)) <= F.lit(1e-9)),
        ("day_flag", F.col("is_card_high_risk_day") == expected_day),
        ("extreme_flag", F.col("has_extreme_risk") == expected_extreme),
        ("scores", F.coalesce(scores_ok, F.lit(False))),
    ]


def gold_consistency_check(gold: DataFrame) -> DataFrame:
    """One row per (gold row, broken rule)."""
    broken = F.filter(
        F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(rule)) for rule, ok in gold_rule_breaks()]),
        lambda r: r.isNotNull(),
    )
    return gold.select("card_id", "transaction_date", F.explode(broken).alias("rule"))


SWEEP_FRAUD_RATES = [0.01, 0.03, 0.05, 0.1, 0.2, 0.3, 0.5]


def score_threshold_sweep(requests: DataFrame, fraud_rates=None) -> DataFrame:
    """Rows labelled at each fraud-rate setting, counted in one scan."""
    rates = list(fraud_rates or SWEEP_FRAUD_RATES)
    pts = F.least(risk_points("amount", "country", "channel", "boost"), F.lit(100))
    aggs = [F.count(F.lit(1)).alias("scored_rows")]
    for i, rate in enumerate(rates):
        aggs.append(F.count_if(pts > F.lit(label_threshold_points(rate))).alias(f"labelled_{i}"))
    one_row = requests.agg(*aggs)
    rows = F.array(
        *[
            F.struct(F.lit(float(rate)).alias("fraud_rate"), F.col(f"labelled_{i}").alias("labelled_rows"))
            for i, rate in enumerate(rates)
        ]
    )
    return one_row.select("scored_rows", F.inline(rows)).select(
        "fraud_rate",
        "scored_rows",
        "labelled_rows",
        F.try_divide("labelled_rows", "scored_rows").alias("labelled_share"),
    )


__all__ = [
    "DEFAULT_FRAUD_RATE",
    "domain_value_violations",
    "duplicate_transaction_report",
    "gold_consistency_check",
    "high_risk_alerts_batch",
    "landing_file_audit",
    "late_arrival_report",
    "quarantine_rejected_rows",
    "score_consistency_check",
    "score_threshold_sweep",
]


# Expected-result SQL (DuckDB) over views named after the input tables.


_TS_RAW = _TS.format(c="event_time_utc")
_BASE_POINTS_SQL = (
    "LEAST(CASE WHEN amount > 1000 AND NOT isnan(amount) THEN 40 ELSE 0 END"
    " + CASE WHEN country IS NOT NULL AND country <> 'US' THEN 30 ELSE 0 END"
    " + CASE WHEN channel = 'ONLINE' THEN 20 ELSE 0 END, 100)"
)

HIGH_RISK_ALERTS_BATCH_SQL = """
SELECT transaction_id, card_id, customer_id, merchant, amount, currency, country, channel,
       event_time_utc, is_high_risk, risk_score
FROM card_txns WHERE is_high_risk = 1
"""

QUARANTINE_REJECTED_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, CASE WHEN transaction_id IS NULL THEN 'missing_transaction_id'
                 WHEN card_id IS NULL THEN 'missing_card_id'
                 WHEN amount IS NULL OR isnan(amount) THEN 'missing_amount'
                 WHEN ({_TS_RAW}) IS NULL THEN 'bad_event_time'
                 WHEN amount <= 0 THEN 'non_positive_amount' END AS reason
  FROM card_txns) WHERE reason IS NOT NULL
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH t AS (
  SELECT *, {_TS_RAW} AS ts FROM card_txns),
k AS (
  SELECT *, transaction_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
            AND NOT isnan(amount) AND ts IS NOT NULL AS in_bronze FROM t)
SELECT landing_file, MAX(landed_at) AS landed_at, COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE in_bronze) AS bronze_rows,
       COUNT(*) FILTER (WHERE in_bronze AND amount > 0) AS silver_rows,
       MIN(ts) FILTER (WHERE in_bronze) AS min_event_time, MAX(ts) FILTER (WHERE in_bronze) AS max_event_time
FROM k GROUP BY landing_file
"""

DUPLICATE_TRANSACTION_REPORT_SQL = """
SELECT transaction_id, COUNT(*) AS copies, COUNT(DISTINCT landing_file) AS files,
       COUNT(DISTINCT (card_id, customer_id, merchant, CASE WHEN isnan(amount) THEN 'NaN' ELSE CAST(amount AS VARCHAR) END,
                       currency, country, channel, event_time_utc, is_high_risk, risk_score)) = 1 AS identical,
       MIN(landed_at) AS first_landed_at, MAX(landed_at) AS last_landed_at
FROM card_txns WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING COUNT(*) > 1
"""

SCORE_CONSISTENCY_CHECK_SQL = f"""
SELECT transaction_id, landing_file, risk_score, is_high_risk, base_score, issue FROM (
  SELECT *, CASE WHEN NOT (abs(risk_score - base_score) <= 1e-9 OR abs(risk_score - LEAST(base_score + 0.3, 1.0)) <= 1e-9) THEN 'score'
                 WHEN is_high_risk IS NOT NULL AND is_high_risk <> CASE WHEN risk_score >= 0.995 THEN 1 ELSE 0 END THEN 'label'
            END AS issue
  FROM (SELECT *, {_BASE_POINTS_SQL} / 100.0 AS base_score FROM card_txns WHERE risk_score IS NOT NULL))
WHERE issue IS NOT NULL
"""

_GRID = "abs({c} * 100 - round({c} * 100)) <= 1e-6"
DOMAIN_VALUE_VIOLATIONS_SQL = f"""
SELECT 'currency' AS column_name, COUNT(*) FILTER (WHERE currency IS NULL) AS null_count,
       COUNT(*) FILTER (WHERE currency <> 'USD') AS bad_count FROM card_txns
UNION ALL SELECT 'country', COUNT(*) FILTER (WHERE country IS NULL),
       COUNT(*) FILTER (WHERE country NOT IN ('US','CA','IN','GB','DE','FR')) FROM card_txns
UNION ALL SELECT 'channel', COUNT(*) FILTER (WHERE channel IS NULL),
       COUNT(*) FILTER (WHERE channel NOT IN ('POS','ONLINE','MOBILE')) FROM card_txns
UNION ALL SELECT 'is_high_risk', COUNT(*) FILTER (WHERE is_high_risk IS NULL),
       COUNT(*) FILTER (WHERE is_high_risk NOT IN (0, 1)) FROM card_txns
UNION ALL SELECT 'risk_score', COUNT(*) FILTER (WHERE risk_score IS NULL),
       COUNT(*) FILTER (WHERE risk_score IS NOT NULL AND NOT (NOT isnan(risk_score) AND NOT isinf(risk_score)
                        AND risk_score BETWEEN 0 AND 1 AND {_GRID.format(c='risk_score')})) FROM card_txns
UNION ALL SELECT 'amount', COUNT(*) FILTER (WHERE amount IS NULL),
       COUNT(*) FILTER (WHERE amount IS NOT NULL AND (isnan(amount) OR isinf(amount) OR amount <= 0
                        OR NOT {_GRID.format(c='amount')})) FROM card_txns
UNION ALL SELECT 'card_id', COUNT(*) FILTER (WHERE card_id IS NULL),
       COUNT(*) FILTER (WHERE NOT regexp_full_match(card_id, 'C[0-9]+')) FROM card_txns
UNION ALL SELECT 'event_time_utc', COUNT(*) FILTER (WHERE event_time_utc IS NULL),
       COUNT(*) FILTER (WHERE event_time_utc IS NOT NULL AND ({_TS_RAW}) IS NULL) FROM card_txns
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landing_date,
         CAST(({_TS_RAW}) AT TIME ZONE 'UTC' AS DATE) AS event_date FROM card_txns)
SELECT landing_date, COUNT(*) AS landed_rows, COUNT(event_date) AS timed_rows,
       COUNT(*) FILTER (WHERE landing_date - event_date >= 1) AS late_rows,
       CAST(MAX(landing_date - event_date) AS INTEGER) AS max_lag_days
FROM t GROUP BY landing_date
"""

GOLD_CONSISTENCY_CHECK_SQL = """
WITH r AS (
  SELECT card_id, transaction_date,
    COALESCE(tx_count >= 1 AND high_risk_tx_count >= 0 AND high_risk_tx_count <= tx_count, false) AS c_count,
    COALESCE(max_amount <= total_amount AND (avg_amount = total_amount / tx_count
             OR abs(avg_amount - total_amount / tx_count) <= 1e-9 * abs(total_amount / tx_count)), false) AS c_amounts,
    COALESCE(abs(high_risk_ratio - ((2000 * high_risk_tx_count + tx_count) // (2 * tx_count)) / 1000.0) <= 1e-9, false) AS c_ratio,
    COALESCE(is_card_high_risk_day = CAST(high_risk_ratio >= 0.3 AS INT), false) AS c_day,
    COALESCE(has_extreme_risk = CASE WHEN max_risk_score >= 0.9 THEN 1 ELSE 0 END, false) AS c_extreme,
    COALESCE((avg_risk_score IS NULL AND max_risk_score IS NULL) OR (avg_risk_score BETWEEN 0 AND 1
             AND max_risk_score BETWEEN 0 AND 1 AND avg_risk_score <= max_risk_score + 1e-9), false) AS c_scores
  FROM card_day_features)
SELECT card_id, transaction_date, 'count' AS rule FROM r WHERE NOT c_count
UNION ALL SELECT card_id, transaction_date, 'amounts' FROM r WHERE NOT c_amounts
UNION ALL SELECT card_id, transaction_date, 'ratio' FROM r WHERE NOT c_ratio
UNION ALL SELECT card_id, transaction_date, 'day_flag' FROM r WHERE NOT c_day
UNION ALL SELECT card_id, transaction_date, 'extreme_flag' FROM r WHERE NOT c_extreme
UNION ALL SELECT card_id, transaction_date, 'scores' FROM r WHERE NOT c_scores
"""

SCORE_THRESHOLD_SWEEP_SQL = """
WITH p AS (
  SELECT LEAST(CASE WHEN amount > 1000 AND NOT isnan(amount) THEN 40 ELSE 0 END
       + CASE WHEN country IS NOT NULL AND country <> 'US' THEN 30 ELSE 0 END
       + CASE WHEN channel = 'ONLINE' THEN 20 ELSE 0 END
       + CASE WHEN boost THEN 30 ELSE 0 END, 100) AS pts FROM auth_requests),
r AS (SELECT * FROM (VALUES (0.01), (0.03), (0.05), (0.1), (0.2), (0.3), (0.5)) v(fraud_rate))
SELECT CAST(r.fraud_rate AS DOUBLE) AS fraud_rate, (SELECT COUNT(*) FROM p) AS scored_rows,
       (SELECT COUNT(*) FROM p WHERE pts > (1 - r.fraud_rate) * 100) AS labelled_rows,
       (SELECT COUNT(*) FROM p WHERE pts > (1 - r.fraud_rate) * 100) / (SELECT COUNT(*) FROM p)::DOUBLE AS labelled_share
FROM r
"""


def csv_malformed_lines(lines: DataFrame, fields: int = len(TRANSACTION_COLUMNS)) -> DataFrame:
    """Data lines of the landing feed that are not a well-shaped CSV record."""
    from cardlake.functions.csvline import field_count, is_well_formed, strip_carriage_return

    text = strip_carriage_return("line")
    n = field_count(text)
    reason = (
        F.when(text == F.lit(""), F.lit("blank"))
        .when(~is_well_formed(text), F.lit("bad_quoting"))
        .when(n < fields, F.lit("too_few_fields"))
        .when(n > fields, F.lit("too_many_fields"))
    )
    return (
        lines.where(F.col("line_no") > 1)
        .select("landing_file", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


CSV_MALFORMED_LINES_SQL = """
WITH t AS (SELECT landing_file, line_no, regexp_replace(line, '\\r$', '') AS l FROM landing_lines WHERE line_no > 1),
c AS (SELECT *, regexp_full_match(l, '(?:"[^"]*(?:""[^"]*)*"|[^",]*)(?:,(?:"[^"]*(?:""[^"]*)*"|[^",]*))*') AS ok,
             length(regexp_replace(l, '"[^"]*(?:""[^"]*)*"', '', 'g')) - length(replace(regexp_replace(l, '"[^"]*(?:""[^"]*)*"', '', 'g'), ',', '')) + 1 AS n
      FROM t)
SELECT landing_file, line_no, CASE WHEN l = '' THEN 'blank' WHEN NOT ok THEN 'bad_quoting'
       WHEN n < 11 THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM c WHERE l = '' OR NOT ok OR n <> 11
"""
