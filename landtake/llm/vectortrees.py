"""Nearest neighbours by vantage-point trees, one for each shard of the vectors.

A tree splits its vectors at the median distance to a vantage point, so the distance of a query to
that point bounds its distances to both halves. Halves that cannot hold a nearer vector are skipped.
``factor`` scales the distance that a half must beat: 1 keeps the search exact, less skips more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landtake.session import save_work, ship_package

NEIGHBOURS = 10
QUERY_STEP = 100
SHARD_ROWS = 8192
QUERY_BLOCK = 2048
LEAF = 64


class Tree:
    """A balanced tree over vectors in double precision; ties in distance go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        far = np.linalg.norm(self.vectors[rows] - self.vectors[rows[0]], axis=1)
        point = rows[far.argmax()]  # points at the rim separate best
        distance = np.linalg.norm(self.vectors[rows] - self.vectors[point], axis=1)
        order = np.argsort(distance, kind="stable")
        half = len(rows) // 2
        inner, outer = order[:half], order[half:]
        return point, distance[inner[-1]], distance[outer[0]], self._build(rows[inner]), self._build(rows[outer])

    def nearest(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and rows of the k nearest vectors for each query, without the row with its own id."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), -1)

        def visit(node: tuple, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if len(node) == 1:
                rows = node[0]
                for part in np.array_split(asked, len(asked) // 256 + 1):
                    distance = np.sqrt(((queries[part][:, None] - self.vectors[rows][None]) ** 2).sum(-1))
                    distance[self.ids[rows][None] == own[part][:, None]] = np.inf
                    d = np.concatenate([best[part], distance], 1)
                    r = np.concatenate([found[part], np.broadcast_to(rows, distance.shape)], 1)
                    order = np.lexsort([r, d], axis=1)[:, :k]
                    best[part], found[part] = np.take_along_axis(d, order, 1), np.take_along_axis(r, order, 1)
                return
            point, inner_most, outer_least, inner, outer = node
            distance = np.linalg.norm(queries[asked] - self.vectors[point], axis=1)
            near_inner = distance < (inner_most + outer_least) / 2
            visit(inner, asked[near_inner])
            visit(outer, asked[~near_inner])
            # The k-th distance so far, a hair longer against rounding.
            reach = best[asked, -1] * factor * (1 + 1e-9) + 1e-12
            visit(inner, asked[~near_inner & (distance - reach <= inner_most)])
            visit(outer, asked[near_inner & (distance + reach >= outer_least)])

        visit(self.root, np.arange(len(queries)))
        return best, found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, factor: float = 1.0) -> DataFrame:
    """The k nearest other rows of ``vectors`` for each row of ``queries``, both with vec_id and embedding.

    Returns query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision;
    ties go to the smaller vec_id, and a query with fewer candidates gets them all. Rows whose id or
    vector is null, and vectors that are zero or hold a null or non-finite component, take no part. Only vectors of a
    query's length are its candidates. Repeated ids count as different vectors, but never as their
    own neighbours. An empty table gives no rows.

    Shards hold about ``SHARD_ROWS`` vectors; every block of queries meets every shard, in a task of
    its own.
    """
    ship_package(vectors.sparkSession)

    def usable(df: DataFrame) -> DataFrame:
        parts = F.col("embedding").cast("array<double>")
        finite = F.forall(parts, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("embedding")).filter(
            F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    def search(candidates: pa.Table, asked: pa.Table) -> pa.Table:
        own = asked["vec_id"].to_numpy()

        def rows(t):
            return t["embedding"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)

        ids, values = candidates["vec_id"].to_numpy(), rows(candidates) if len(candidates) else None
        if not len(own) or not len(ids):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        tree = Tree(ids, values)
        distance, found = tree.nearest(rows(asked), own, k, factor)
        query, place = np.nonzero(np.isfinite(distance))
        return pa.table({"query_id": own[query], "vec_id": tree.ids[found[query, place]], "score": distance[query, place]})

    vectors, queries = usable(vectors), save_work(usable(queries).dropDuplicates(["vec_id"]))
    shards = vectors.count() // SHARD_ROWS + 1
    blocks = queries.count() // QUERY_BLOCK + 1
    shard, block = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(n):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    left = vectors.select("*", F.size("embedding").alias("length"), shard.alias("shard"), every(blocks).alias("block"))
    right = queries.select("*", F.size("embedding").alias("length"), every(shards).alias("shard"), block.alias("block"))
    key = ["length", "shard", "block"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.filter(F.col("vec_id") % QUERY_STEP == 0))
