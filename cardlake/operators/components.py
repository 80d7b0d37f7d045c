"""Connected components of the card-customer graph.

Cards and customers are nodes; every bronze row with a customer joins its card
and its customer. Components are found with the alternating large-star /
small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014), written as DataFrame joins and grouped minimums. It needs
O(log^2 n) rounds whatever the graph's diameter, so a long chain of shared
customers does not turn into a long loop, and no component is ever gathered into
one task: a hub node's edges are dealt over ``SALTS`` tasks in every join.

Node ids are strings tagged so every card sorts before every customer: the
smallest node of a component is then its smallest card, which is the component
id the job reports. Each round's edge list is checkpointed to the shared
checkpoint folder so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.session import ensure_checkpoint_dir

CARD_TAG = "0"
CUSTOMER_TAG = "1"
MAX_ROUNDS = 64
#: Tasks that share the edges of one node in a join.
SALTS = 16


def card_customer_edges(bronze: DataFrame) -> DataFrame:
    """Distinct undirected edges (card node, customer node)."""
    return (
        bronze.where(F.col("customer_id").isNotNull())
        .select(
            F.concat(F.lit(CARD_TAG), "card_id").alias("u"),
            F.concat(F.lit(CUSTOMER_TAG), "customer_id").alias("v"),
        )
        .distinct()
    )


def _salt() -> Column:
    """The task, of those that share a node's edges, that an edge goes to."""
    return F.pmod(F.xxhash64("v"), F.lit(SALTS)).cast("int")


def _neighbour_minimum(edges: DataFrame, joined: Column) -> DataFrame:
    """For each node u, the smallest of u and its neighbours in ``edges``, and as bits
    of ``salts`` the salts of those edges that are to be ``joined`` with it."""
    bit = F.when(joined, F.call_function("shiftleft", F.lit(1), _salt()))
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"), F.bit_or(bit).alias("salts"))


def _with_minimum(edges: DataFrame, mins: DataFrame) -> DataFrame:
    """Add to each edge the minimum ``m`` of its ``u``.

    The minimums come from an aggregate, whose partitions adaptive execution
    cannot split, so the edges of a node are dealt out by a salt from ``v``. A minimum
    is copied to the salts that ``mins`` names, or to all if it has no such column:
    most nodes have few edges, and so need few copies.
    """
    copies = F.sequence(F.lit(0), F.lit(SALTS - 1))
    if "salts" in mins.columns:
        copies = F.filter(copies, lambda salt: F.getbit("salts", salt) == 1)
    dealt = mins.select("u", "m", F.explode(copies).alias("salt"))
    return edges.withColumn("salt", _salt()).join(dealt, ["u", "salt"]).drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the minimum of u's neighbourhood.

    Each input edge yields at most one output edge, so duplicates are left for
    the small-star step to remove (its minimum ignores them).
    """
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    larger = F.col("v") > F.col("u")
    return _with_minimum(both.where(larger), _neighbour_minimum(both, larger)).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the minimum of that set."""
    oriented = edges.select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    ).where(F.col("u") != F.col("v"))
    mins = _neighbour_minimum(oriented, F.lit(True))
    to_min = _with_minimum(oriented, mins).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_to_min = mins.select("u", F.col("m").alias("v"))
    return to_min.union(self_to_min).where(F.col("u") != F.col("v")).distinct()


def _edge_digest(edges: DataFrame) -> tuple:
    """Count and checksum of a set of distinct edges, to tell when it stops changing."""
    pair = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.bit_xor(pair), F.bit_xor(F.xxhash64(pair))).first())


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(u, root) for every node u, root being the smallest node of its component.

    Rounds repeat until a large-star/small-star pair leaves the edge set
    unchanged, which one aggregate per round tells.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.select("u", "v").where(F.col("u") != F.col("v")).checkpoint()
    before = None
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint()
        digest = _edge_digest(current)
        if digest == before:
            break
        before = digest
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    # At the fixed point every edge joins a node to its component's root.
    roots = current.groupBy("u").agg(F.min("v").alias("root"))
    root_nodes = roots.select(F.col("root").alias("u")).distinct().select("u", F.col("u").alias("root"))
    return roots.select("u", "root").union(root_nodes)


def card_customer_components(bronze: DataFrame) -> DataFrame:
    """One row per card: its component id (smallest card) and component sizes."""
    labels = connected_components(card_customer_edges(bronze))
    tagged = labels.select(
        F.substring("u", 1, 1).alias("tag"),
        F.expr("substring(u, 2)").alias("node"),
        F.expr("substring(root, 2)").alias("component_id"),
    )
    sizes = tagged.groupBy("component_id").agg(
        F.count_if(F.col("tag") == CARD_TAG).alias("component_cards"),
        F.count_if(F.col("tag") == CUSTOMER_TAG).alias("component_customers"),
    )
    cards = tagged.where(F.col("tag") == CARD_TAG).select(F.col("node").alias("card_id"), "component_id")
    return cards.join(sizes, "component_id").select(
        "card_id", "component_id", "component_cards", "component_customers"
    )
