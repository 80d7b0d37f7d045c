"""What a card did before: recent activity of each transaction, and the stored history of
a card as of a date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.measures import EXACT_SUM_LIMIT, EXACT_SUM_TYPE
from cardlake.functions.times import MICROS_PER_DAY, utc_date
from cardlake.operators.layers import EXACT_SUM_SQL, SILVER_SQL, TRANSACTION_KEY

#: Exact sums of amounts from EXACT_SUM_LIMIT on. Amounts that don't fit either type count as infinite.
LARGE_SUM_TYPE = "decimal(38,8)"
LARGE_SUM_LIMIT = 1.0e28


def card_recent_activity(silver: DataFrame) -> DataFrame:
    """Per distinct transaction, what its card did in the 24 hours before.

    Every transaction adds to the running totals of its card at its own time and takes
    itself out 24 hours later, so totals cost one pass however many transactions a day has. Work is split
    by card and day: a day's part also holds what the card did the day before, so a busy card
    spreads over as many tasks as it has days. A country counts from each time it occurs
    until it occurs again or 24 hours have passed, hence once at any moment.
    """
    transactions = silver.select(*TRANSACTION_KEY).distinct().withColumn("at", F.unix_micros("event_time_utc_ts"))
    day = F.floor(F.col("at") / MICROS_PER_DAY)
    of_day_and_next = F.explode(F.array(day, day + 1)).alias("day")
    ended = (F.col("day") + 1) * MICROS_PER_DAY

    amount = F.col("amount")
    small = F.when(amount < EXACT_SUM_LIMIT, amount.cast(EXACT_SUM_TYPE))
    large = F.when((amount >= EXACT_SUM_LIMIT) & (amount < LARGE_SUM_LIMIT), amount.cast(LARGE_SUM_TYPE))
    added = transactions.select(
        "*", of_day_and_next, small.alias("small"), large.alias("large"),
        F.when(amount >= LARGE_SUM_LIMIT, 1).alias("infinite"), F.lit(1).alias("transactions"), F.col("at").alias("last"),
    ).withColumn("asked", day == F.col("day"))
    totals = ["small", "large", "infinite", "transactions"]
    gone = added.where(~F.col("asked")).select(
        "card_id", "day", (F.col("at") + MICROS_PER_DAY).alias("at"), *[(-F.col(c)).alias(c) for c in totals]
    )

    seen = silver.where("country IS NOT NULL").select(
        "card_id", "country", F.unix_micros("event_time_utc_ts").alias("at")
    ).distinct()
    again = F.lead("at").over(Window.partitionBy("card_id", "day", "country").orderBy("at"))
    spans = seen.select("*", of_day_and_next).repartition("card_id", "day").withColumn(
        "until", F.least(again, F.col("at") + MICROS_PER_DAY)
    )
    ends = F.array(
        F.struct("at", F.lit(1).alias("countries")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("countries"))
    )
    countries = spans.select("card_id", "day", F.inline(ends))

    days = transactions.groupBy("card_id", day.alias("day")).agg(F.max("at").alias("last"))
    earlier = days.select("card_id", "day", F.lag("last").over(Window.partitionBy("card_id").orderBy("day")).alias("last"))

    changes = added
    for more in (gone, countries, earlier.where("last IS NOT NULL").withColumn("at", F.col("last"))):
        changes = changes.unionByName(more, allowMissingColumns=True)
    before = Window.partitionBy("card_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    total = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    found = changes.where(F.col("at") < ended).select(
        *TRANSACTION_KEY, "asked", total("transactions").alias("tx_24h"),
        F.when(total("infinite") > 0, F.lit(float("inf")))
        .otherwise(total("small").cast("double") + total("large").cast("double")).alias("amount_24h"),
        total("countries").alias("countries_24h"),
        ((F.col("at") - F.max("last").over(before)) / F.lit(1e6)).alias("seconds_since_previous"),
    )
    return found.where("asked").drop("asked")


#: Cards with at least this share of all transactions, of which there can't be more than its inverse.
BUSY_SHARE = 0.001
HISTORY_COLUMNS = ["history_days", "usual_amount", "usual_high_risk_ratio", "largest_amount"]


def card_histories(features: DataFrame) -> DataFrame:
    """One row per card: its running totals after each stored day, as an array in order of date.

    The array has at most one element per calendar day.
    """
    so_far = Window.partitionBy("card_id").orderBy("transaction_date").rowsBetween(Window.unboundedPreceding, 0)
    amount = F.col("total_amount")
    finite = F.abs(amount) < EXACT_SUM_LIMIT
    spent = F.coalesce(F.sum(F.when(finite, amount.cast(EXACT_SUM_TYPE))).over(so_far).cast("double"), F.lit(0.0)) + F.coalesce(
        F.sum(F.when(~finite, amount)).over(so_far), F.lit(0.0)
    )
    totals = features.select(
        "card_id", "transaction_date", F.count(F.lit(1)).over(so_far).alias("days"), spent.alias("spent"),
        F.sum("tx_count").over(so_far).alias("transactions"), F.sum("high_risk_tx_count").over(so_far).alias("high_risk"),
        F.max("max_amount").over(so_far).alias("largest"),
    )
    day = F.struct("transaction_date", "days", "spent", "transactions", "high_risk", "largest")
    return totals.groupBy("card_id").agg(F.sort_array(F.collect_list(day)).alias("history"))


def with_history(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Add what the stored card-days before each request's UTC date say about its card.

    ``requests`` may be a stream. Busy cards, a bounded number, have their histories sent to
    every task, so their requests need not meet in one; all others are joined by card.
    """
    histories = card_histories(features)
    transactions = F.element_at("history", -1)["transactions"]
    all_transactions = features.agg(F.sum("tx_count")).first()[0] or 0
    is_busy = transactions >= max(1, all_transactions * BUSY_SHARE)
    busy = histories.where(is_busy).select(F.col("card_id").alias("busy_card"), F.col("history").alias("busy_history"))
    others = histories.where(~is_busy).select(F.col("card_id").alias("other_card"), "history")
    joined = requests.join(F.broadcast(busy), F.col("card_id") == F.col("busy_card"), "left")
    # Requests already served get keys that match no card and lie apart.
    key = F.when(F.col("busy_card").isNull(), F.col("card_id")).otherwise(F.concat(F.lit("\0"), F.col("transaction_id")))
    joined = joined.withColumn("join_card", key).join(others, F.col("join_card") == F.col("other_card"), "left")
    date = utc_date("event_time")
    known = F.filter(F.coalesce("busy_history", "history"), lambda day: day["transaction_date"] < date)
    last = F.try_element_at(known, F.lit(-1))
    return joined.withColumn("as_of", last).select(
        *requests.columns, F.coalesce("as_of.days", F.lit(0)).cast("long").alias("history_days"),
        F.try_divide("as_of.spent", "as_of.transactions").alias("usual_amount"),
        F.try_divide(F.col("as_of.high_risk").cast("double"), "as_of.transactions").alias("usual_high_risk_ratio"),
        F.col("as_of.largest").alias("largest_amount"),
    )


def above_largest() -> Column:
    """Whether a request's amount exceeds every earlier one; NULL without either."""
    return F.when(~F.isnan("amount"), F.col("amount") > F.col("largest_amount"))


CARD_RECENT_ACTIVITY_SQL = f"""
WITH s AS (SELECT *, epoch_us(event_time_utc_ts) AS micros FROM ({SILVER_SQL})),
t AS (SELECT DISTINCT transaction_id, card_id, event_time_utc_ts, amount, micros FROM s),
recent AS (
  SELECT t.transaction_id, t.card_id, t.micros, t.amount, COUNT(*) AS n, {EXACT_SUM_SQL.format(c="p.amount")} AS spent
  FROM t JOIN t p ON p.card_id = t.card_id AND p.micros < t.micros AND p.micros >= t.micros - 86400000000 GROUP BY ALL),
places AS (
  SELECT t.card_id, t.micros, COUNT(DISTINCT p.country) AS n
  FROM (SELECT DISTINCT card_id, micros FROM t) t
  JOIN s p ON p.card_id = t.card_id AND p.micros < t.micros AND p.micros >= t.micros - 86400000000 GROUP BY ALL),
times AS (SELECT card_id, micros, LAG(micros) OVER (PARTITION BY card_id ORDER BY micros) AS previous FROM (SELECT DISTINCT card_id, micros FROM t))
SELECT t.transaction_id, t.card_id, t.event_time_utc_ts, t.amount, COALESCE(recent.n, 0) AS tx_24h,
       COALESCE(recent.spent, 0) AS amount_24h, COALESCE(places.n, 0) AS countries_24h,
       (t.micros - times.previous) / 1e6 AS seconds_since_previous
FROM t LEFT JOIN recent ON recent.transaction_id = t.transaction_id AND recent.card_id = t.card_id AND recent.micros = t.micros
            AND recent.amount = t.amount
       LEFT JOIN places ON places.card_id = t.card_id AND places.micros = t.micros
       LEFT JOIN times ON times.card_id = t.card_id AND times.micros = t.micros
"""
