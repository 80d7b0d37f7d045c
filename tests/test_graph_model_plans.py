from pyspark.sql import functions as F

from cardlake.operators import components, layers
from cardlake.operators.model import fit_label_model, score_with_model
from tests.helpers import raw_frame, raw_row


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for card, cust in pairs:
        a, b = find(("c", card)), find(("u", cust))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        cards = sorted(m[1] for m in members if m[0] == "c")
        custs = [m for m in members if m[0] == "u"]
        for c in cards:
            out[c] = (cards[0], len(cards), len(custs))
    return out


def test_components_match_union_find(spark):
    # A long chain (C0-U0-C1-U1-...), a star, an isolated pair, a customer id
    # equal to a card id, and repeated rows.
    pairs = [(f"C{i:02d}", f"U{i:02d}") for i in range(12)] + [(f"C{i + 1:02d}", f"U{i:02d}") for i in range(11)]
    pairs += [("C90", f"U9{i}") for i in range(5)] + [("C99", "C99"), ("C50", "U50"), ("C50", "U50")]
    rows = [raw_row(transaction_id=f"t{i}", card_id=c, customer_id=u) for i, (c, u) in enumerate(pairs)]
    rows.append(raw_row(transaction_id="nocust", card_id="C77", customer_id=None))
    got = {r.card_id: (r.component_id, r.component_cards, r.component_customers)
           for r in components.card_customer_components(raw_frame(spark, rows)).collect()}
    assert got == _union_find(pairs)
    assert got["C11"] == ("C00", 12, 12)


def test_components_on_table_match_union_find(spark, tables):
    bronze = layers.to_bronze(spark.read.parquet(f"{tables}/card_txns.parquet"))
    pairs = [(r.card_id, r.customer_id) for r in
             bronze.where(F.col("customer_id").isNotNull()).select("card_id", "customer_id").distinct().collect()]
    got = {r.card_id: (r.component_id, r.component_cards, r.component_customers)
           for r in components.card_customer_components(bronze).collect()}
    assert got == _union_find(pairs)


def _auc(rows):
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    wins = 0.0
    negs = sorted(neg)
    import bisect

    for p in pos:
        lo = bisect.bisect_left(negs, p)
        hi = bisect.bisect_right(negs, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_label_model_separates_held_out_rows(spark, tables_sf001):
    from cardlake.plans.jobs import silver_of_raw

    silver = silver_of_raw(spark, tables_sf001).withColumn("fold", F.abs(F.xxhash64("transaction_id")) % 4)
    model = fit_label_model(silver.where("fold != 0"))
    held_out = score_with_model(model, silver.where("fold = 0")).where(F.col("is_high_risk").isNotNull())
    rows = [(r.is_high_risk, r.p_high_risk) for r in held_out.collect()]
    assert _auc(rows) >= 0.85
    assert all(0.0 <= p <= 1.0 for _, p in rows)


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_core_plans_stay_in_the_jvm_and_push_filters(spark, tables):
    from cardlake.plans.jobs import silver_of_raw

    silver = silver_of_raw(spark, tables)
    gold = layers.card_daily_features(silver)
    plan = _plan(gold)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(card_id), IsNotNull(amount)" in plan
    # Gold reads only the columns it needs from the raw zone.
    assert "ReadSchema: struct<transaction_id:string,card_id:string,amount:double,event_time_utc:string,is_high_risk:int,risk_score:double>" in plan


def test_top_k_report_has_no_global_sort(spark, tables):
    from cardlake.plans.jobs import top_cards_by_spend

    plan = _plan(top_cards_by_spend(spark, tables))
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_hub_edges_are_spread_over_tasks(spark):
    """One node with most of the edges: no partition of the join holds most rows."""
    from pyspark.sql import functions as F

    edges = spark.range(1, 20001).select(F.lit(0).cast("long").alias("u"), F.col("id").alias("v"))
    mins = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = components._with_minimum(edges, mins)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 20000 and max(sizes) < 10000


def test_minimums_are_copied_only_to_tasks_with_edges_of_their_node(spark):
    """A long chain: each node has at most two edges, so the join gets no more copies than edges."""
    chain = spark.range(2000).select("id", (F.col("id") + 1).alias("next"))
    edges = chain.toDF("u", "v").union(chain.select("next", "id"))
    larger = F.col("v") > F.col("u")
    mins = components._neighbour_minimum(edges, larger)
    assert mins.agg(F.sum(F.bit_count("salts"))).first()[0] == 2000
    joined = components._with_minimum(edges.where(larger), mins).collect()
    assert sorted(tuple(r[c] for c in ("u", "v", "m")) for r in joined) == [
        (u, u + 1, max(u - 1, 0)) for u in range(2000)
    ]
