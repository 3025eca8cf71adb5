"""Exact top-k search by inner product with ball trees.

Vectors are split into shards by hashed id. A task builds a ball tree over its shard and searches a block of queries:
a node can hold no score above query . centre + |query| * radius, so each query enters its waiting node of the highest
bound next and stops once that bound falls below the k-th best score so far. Each query first searches one shard; the k-th score
found there is shared with all other shards, which start from it.

Components are turned into integers, so scores are exact and equal on every run. Ties go to the smaller id.

Defined results: vectors that are null, empty, or hold a null or non-finite component take no part, neither as query nor
as candidate; vectors of different lengths are not compared; a query with fewer than k candidates gets all of them.
Components so large that a score may exceed 64 bits raise an error.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table

SCALE, LEAF = 256, 1_024
#: Most vectors of a shard and queries of a block that meet in one task.
SHARD, QUERIES = 131_072, 16_384
#: Queries that search a tree together: a task holds two numbers for each of them and each node.
TOGETHER = 4_096


@dataclass
class BallTree:
    """Nodes of a ball tree over ``vectors``, each with its rows, centre, radius, smallest id and children."""

    vectors: np.ndarray
    ids: np.ndarray

    def __post_init__(self) -> None:
        order = np.arange(len(self.ids))
        points = self.vectors.astype(np.float64)
        spans, children, todo = [(0, len(order))], [], 0
        centres, radii, first_ids = [], [], []
        while todo < len(spans):
            low, high = spans[todo]
            rows = order[low:high]
            centre = points[rows].mean(axis=0)
            away = np.linalg.norm(points[rows] - centre, axis=1)
            centres.append(centre)
            radii.append(away.max())
            first_ids.append(self.ids[rows].min())
            if high - low <= LEAF or not away.max():
                children.append((-1, -1))
            else:
                far = points[rows[away.argmax()]]
                opposite = points[rows[np.linalg.norm(points[rows] - far, axis=1).argmax()]]
                middle = (high - low) // 2
                order[low:high] = rows[np.argpartition(points[rows] @ (opposite - far), middle)]
                children.append((len(spans), len(spans) + 1))
                spans += [(low, low + middle), (low + middle, high)]
            todo += 1
        self.vectors, self.ids = self.vectors[order], self.ids[order]
        self.spans, self.children = spans, np.array(children)
        self.centres, self.radii, self.first_ids = np.array(centres), np.array(radii), np.array(first_ids)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each query can have in each node, with room for rounding."""
        lengths = np.linalg.norm(queries, axis=1)[:, None]
        reach = np.linalg.norm(self.centres, axis=1) + self.radii
        return queries @ self.centres.T + lengths * (self.radii + 1e-9 * reach) + 1e-3

    def search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> pd.DataFrame:
        """Best ``k`` rows per query (``query`` is its row number) with a score of its floor or more.

        ``own`` holds the queries' ids, which are no candidates of their own. Memory is bounded by ``TOGETHER`` queries.
        """
        found = []
        for low in range(0, max(len(queries), 1), TOGETHER):
            some = slice(low, low + TOGETHER)
            best = self._search(queries[some], own[some], floors[some], k)
            found.append(best.assign(query=best["query"] + low))
        return pd.concat(found)

    def _search(self, queries: np.ndarray, own: np.ndarray, floors: np.ndarray, k: int) -> pd.DataFrame:
        best = pd.DataFrame({"query": np.empty(0, int), "vec_id": np.empty(0, int), "score": np.empty(0, int)})
        kth, kth_id = floors.copy(), np.full(len(queries), np.iinfo(np.int64).max)
        bound = self.bounds(queries.astype(np.float64))
        asked, held = exact_factors(queries, self.vectors)
        # waiting: the bounds of the nodes that a query has reached but not entered.
        waiting = np.full_like(bound, -np.inf)
        waiting[:, 0] = bound[:, 0]
        query = np.arange(len(queries))
        while len(query):
            node = waiting[query].argmax(axis=1)
            top = waiting[query, node]
            stays = (top >= kth[query]) & (top > -np.inf)
            query, node = query[stays], node[stays]
            waiting[query, node] = -np.inf
            # From the best node down to a leaf by way of the better child; the other child waits.
            inner = np.flatnonzero(self.children[node, 0] >= 0)
            while len(inner):
                rows, (left, right) = query[inner], self.children[node[inner]].T
                left_first = bound[rows, left] >= bound[rows, right]
                node[inner], other = np.where(left_first, left, right), np.where(left_first, right, left)
                waiting[rows, other] = bound[rows, other]
                inner = inner[self.children[node[inner], 0] >= 0]
            top = bound[query, node]
            due = (top > kth[query] + 2e-3) | ((top >= kth[query]) & (self.first_ids[node] < kth_id[query]))
            hits = []
            by_leaf = np.flatnonzero(due)[np.argsort(node[due], kind="stable")]
            leaves, starts = np.unique(node[by_leaf], return_index=True)
            for leaf, rows in zip(leaves, np.split(query[by_leaf], starts[1:]), strict=False):
                low, high = self.spans[leaf]
                scores = asked[rows] @ held[low:high].T
                i, j = np.nonzero((scores >= kth[rows, None]) & (own[rows, None] != self.ids[None, low:high]))
                if len(i):
                    hits.append((rows[i], self.ids[low + j], scores[i, j].astype(np.int64)))
            if hits:
                found = pd.DataFrame(dict(zip(best.columns, map(np.concatenate, zip(*hits, strict=True)), strict=True)))
                best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
                place = best.groupby("query").cumcount()
                last = best[place == k - 1]
                kth[last["query"]], kth_id[last["query"]] = last["score"], last["vec_id"]
                best = best[place < k]
        return best


def exact_factors(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both arrays in the fastest type that gives exact inner products: floating point where every sum stays below 2^53."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest >= 2**63:
        raise OverflowError("inner products of these vectors may exceed 64 bits")
    return (left.astype(np.float64), right.astype(np.float64)) if largest < 2**53 else (left, right)


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id and the embedding as integers floor(256 * component), for the vectors that take part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return embeddings.where(F.col("vec_id").isNotNull() & finite & (F.size("embedding") > 0)).select(
        "vec_id", whole.alias("vector"), F.size("embedding").alias("length")
    )


def top_k(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` best candidates of each query."""
    vectors = keep_table(usable_vectors(embeddings), "vectors")
    n, n_queries = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n // SHARD), min(2 * cores, -(-n // 4096)), 1)
    blocks = max(-(-n_queries // QUERIES), 1)
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    candidates = vectors.withColumn("shard", home).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    queries = vectors.where(is_query).withColumn("home", home)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).cast("int"))
    keys = ["length", "shard", "block"]

    def search(asked: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        if len(asked) and len(shard):
            tree = BallTree(np.stack(shard["vector"].to_numpy()), shard["vec_id"].to_numpy())
            own = asked["vec_id"].to_numpy()
            best = tree.search(np.stack(asked["vector"].to_numpy()), own, asked["floor"].to_numpy(np.float64), k)
            found = pd.DataFrame({"query_id": own[best["query"]], "vec_id": best["vec_id"], "score": best["score"]})
        return found

    def searched(asked: DataFrame) -> DataFrame:
        return (
            asked.toDF(*asked.columns)  # columns of its own, as both sides come from one table
            .groupBy(keys)
            .cogroup(candidates.groupBy(keys))
            .applyInPandas(search, "query_id long, vec_id long, score long")
        )

    none = F.lit(float("-inf"))
    at_home = keep_table(searched(queries.withColumn("shard", F.col("home")).withColumn("floor", none)), "home-scores")
    floors = at_home.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score").cast("double")).alias("floor"))
    elsewhere = (
        queries.join(floors, F.col("vec_id") == F.col("query_id"), "left")
        .withColumn("floor", F.coalesce("floor", none))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("shard <> home")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = at_home.union(searched(elsewhere)).withColumn("rank", F.row_number().over(by_score))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def find_nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth embedding with all others."""
    return top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
