"""Nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards and queries to blocks, both of bounded size. Each task
builds the tree of one shard and searches it for one block of queries at once. A
further coordinate gives all vectors the same length, which turns the largest inner
product into the smallest distance, so the triangle inequality can rule out branches.
``relaxation`` above one rules out more of them at the price of missed neighbours; at
one the search is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.llm.tables import store
from cardlake.sources.tables import read_table

NEIGHBOURS = 20
SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
LEAF_VECTORS = 1_024
RELAXATION = 1.0
QUERY_SHARE = 20


class VantageTree:
    """A vantage-point tree over the rows of ``points``, searched by many queries at once.

    All points have the same length, so the nearest has the largest inner product.
    """

    def __init__(self, points: np.ndarray, relaxation: float):
        self.points, self.relaxation = points, relaxation
        self.root = self._build(np.arange(len(points)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_VECTORS:
            return rows
        vantage = self.points[rows[0]]
        distance = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        radius = distance[order[half]]
        return vantage, radius, self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Rows of the ``count`` points with the largest inner product, ties to the first."""
        self.best = np.full((len(queries), count), len(self.points))
        self.score = np.full((len(queries), count), -np.inf)
        self.queries = queries
        self.norms = (queries**2).sum(axis=1) + (self.points[0] ** 2).sum()
        self._visit(self.root, np.arange(len(queries)))
        return self.best

    def _visit(self, node, who: np.ndarray) -> None:
        if not len(who):
            return
        if isinstance(node, np.ndarray):
            count = self.best.shape[1]
            product = self.queries[who] @ self.points[node].T
            rows = np.concatenate([self.best[who], np.broadcast_to(node, product.shape)], axis=1)
            score = np.concatenate([self.score[who], product], axis=1)
            chosen = np.argpartition(-score, count - 1, axis=1)[:, :count]
            least = np.take_along_axis(score, chosen, axis=1).min(axis=1, keepdims=True)
            for tied in np.flatnonzero((score >= least).sum(axis=1) > count):
                chosen[tied] = np.lexsort((rows[tied], -score[tied]))[:count]
            self.best[who] = np.take_along_axis(rows, chosen, axis=1)
            self.score[who] = np.take_along_axis(score, chosen, axis=1)
            return
        vantage, radius, inner, outer = node
        distance = np.sqrt(np.maximum(0, ((self.queries[who] - vantage) ** 2).sum(axis=1)))
        inside = distance < radius
        self._visit(inner, who[inside])
        self._visit(outer, who[~inside])
        reach = np.sqrt(np.maximum(0, self.norms[who] - 2 * self.score[who].min(axis=1))) / self.relaxation + 1e-6
        crosses = np.abs(distance - radius) <= reach
        self._visit(outer, who[inside & crosses])
        self._visit(inner, who[~inside & crosses])


def _search_shard(queries: pd.DataFrame, vectors: pd.DataFrame, count: int, relaxation: float) -> pd.DataFrame:
    """The nearest ``count`` vectors of a shard for each query but itself, by inner product."""
    columns = ["query_id", "vec_id", "score"]
    if queries.empty or vectors.empty:
        return pd.DataFrame(columns=columns)
    vectors = vectors.sort_values("id", kind="stable")
    ids, asked = vectors["id"].to_numpy(), queries["id"].to_numpy()
    given = np.stack(vectors["vector"].to_numpy()).astype(np.float64)
    wanted = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    # Equal vectors are one point of the tree, with their ids in order; points are numbered by their first id.
    points, first, owner = np.unique(given, axis=0, return_index=True, return_inverse=True)
    points, owner = points[np.argsort(first)], np.argsort(np.argsort(first))[owner.ravel()]
    order = np.argsort(owner, kind="stable")
    starts = np.searchsorted(owner[order], np.arange(len(points) + 1))
    squares = (points**2).sum(axis=1)
    lifted = np.column_stack([points, np.sqrt(squares.max() - squares)])
    tree = VantageTree(lifted, relaxation)
    best = tree.search(np.column_stack([wanted, np.zeros(len(wanted))]), min(count + 1, len(points)))
    query, place = np.nonzero(best < len(points))
    point = best[query, place]
    sizes = np.minimum(starts[point + 1] - starts[point], count + 1)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    row = order[np.repeat(starts[point], sizes) + within]
    query = np.repeat(query, sizes)
    found = pd.DataFrame({
        "query_id": asked[query], "vec_id": ids[row], "score": (wanted[query] * given[row]).sum(axis=1),
    })
    found = found[found["query_id"] != found["vec_id"]].sort_values(["score", "vec_id"], ascending=[False, True])
    return found.groupby("query_id").head(count)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = NEIGHBOURS,
    relaxation: float = RELAXATION,
) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of each query's nearest vectors.

    Queries are the rows where ``is_query`` holds; candidates are all rows with another
    id. Rows take no part if their id is NULL or their vector is NULL, empty, zero or
    has a NULL or non-finite component. Only vectors of equal length are compared.
    Rows with equal ids are one, with the smallest of their vectors. Equal scores are ranked by id.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.forall(vector_col, finite) & F.exists(vector_col, lambda x: x != 0)
    points = vectors.where(F.col(id_col).isNotNull() & usable).select(
        F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query")
    ).groupBy("id").agg(F.min(F.struct("vector", "query")).alias("row")).select("id", "row.*")
    points = store(points.withColumn("width", F.size("vector")), "vectors")
    total, asked = points.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = (max(1, -(-n // most)) for n, most in ((total, SHARD_VECTORS), (asked, BLOCK_QUERIES)))
    deal = lambda parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    data = points.select("id", "vector", "width", deal(shards).alias("shard"), every(blocks).alias("block"))
    queries = points.where("query").select("id", "vector", "width", deal(blocks).alias("block"), every(shards).alias("shard"))

    def search(asking: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        return _search_shard(asking, shard, count, relaxation)

    key = ["width", "shard", "block"]
    kind = points.schema["id"].dataType.simpleString()
    found = queries.groupBy(*key).cogroup(data.groupBy(*key)).applyInPandas(
        search, f"query_id {kind}, vec_id {kind}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_SHARE == 0)
