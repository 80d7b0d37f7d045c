"""The additive rule risk score and the high-risk label.

Scores are kept in integer points and divided by 100 only at the end, so every
score sits exactly on the 0.1 grid and the label threshold compares exact
decimals. A NULL input fires no rule, so neither output is ever NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions._cols import as_col

DEFAULT_FRAUD_RATE = 0.03


@dataclass(frozen=True)
class ScoringRules:
    """Rule weights in points; 100 points is a score of 1.0."""

    amount_threshold: float = 1000.0
    large_amount_points: int = 40
    home_country: str = "US"
    foreign_points: int = 30
    online_channel: str = "ONLINE"
    online_points: int = 20
    boost_points: int = 30
    cap_points: int = 100


DEFAULT_RULES = ScoringRules()


def risk_points(amount, country, channel, boost, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Points before the cap. NULL or NaN amounts, NULL country or channel and a
    NULL boost add nothing; country and channel are compared exactly."""
    amount, country, channel, boost = map(as_col, (amount, country, channel, boost))
    large = amount.isNotNull() & ~F.isnan(amount) & (amount > F.lit(rules.amount_threshold))
    foreign = country.isNotNull() & (country != F.lit(rules.home_country))
    online = channel.isNotNull() & (channel == F.lit(rules.online_channel))
    boosted = F.coalesce(boost, F.lit(False))

    def points(flag: Column, weight: int) -> Column:
        return F.when(flag, F.lit(weight)).otherwise(F.lit(0))

    return (
        points(large, rules.large_amount_points)
        + points(foreign, rules.foreign_points)
        + points(online, rules.online_points)
        + points(boosted, rules.boost_points)
    )


def score_from_points(points, rules: ScoringRules = DEFAULT_RULES) -> Column:
    """Capped points as a score in 0.0 .. 1.0."""
    return F.least(as_col(points), F.lit(rules.cap_points)).cast("double") / F.lit(100.0)


def label_threshold_points(fraud_rate: float, rules: ScoringRules = DEFAULT_RULES) -> Decimal:
    """(1 - fraud_rate) in points, as an exact decimal."""
    return (Decimal(1) - Decimal(str(fraud_rate))) * Decimal(rules.cap_points)


def label_from_points(points, fraud_rate: float = DEFAULT_FRAUD_RATE,
                      rules: ScoringRules = DEFAULT_RULES) -> Column:
    """1 when the capped score exceeds 1 - fraud_rate, compared as exact decimals."""
    capped = F.least(as_col(points), F.lit(rules.cap_points))
    threshold = F.lit(label_threshold_points(fraud_rate, rules))
    return F.when(capped > threshold, F.lit(1)).otherwise(F.lit(0))


def score_transactions(df: DataFrame, fraud_rate: float = DEFAULT_FRAUD_RATE,
                       rules: ScoringRules = DEFAULT_RULES, boost="boost") -> DataFrame:
    """Append risk_score and is_high_risk to unscored transactions.

    Works on batch and streaming frames alike; every input column is kept.
    """
    pts = risk_points("amount", "country", "channel", boost, rules)
    return df.withColumns(
        {
            "risk_score": score_from_points(pts, rules),
            "is_high_risk": label_from_points(pts, fraud_rate, rules),
        }
    )


# Expected-result SQL (DuckDB) for scoring the auth_requests table at the default
# fraud rate: points are summed per rule, capped at 100 and divided by 100.
SCORE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (pts), LEAST(pts, 100) / 100.0 AS risk_score,
       CASE WHEN LEAST(pts, 100) > 97 THEN 1 ELSE 0 END AS is_high_risk
FROM (
  SELECT *,
         CASE WHEN amount > 1000 AND NOT isnan(amount) THEN 40 ELSE 0 END
       + CASE WHEN country IS NOT NULL AND country <> 'US' THEN 30 ELSE 0 END
       + CASE WHEN channel = 'ONLINE' THEN 20 ELSE 0 END
       + CASE WHEN boost THEN 30 ELSE 0 END AS pts
  FROM auth_requests)
"""
