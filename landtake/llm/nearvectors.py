"""Finds near-duplicate vectors by Euclidean p-stable hashing.

On unit vectors a cosine is a distance. Normalised vectors are projected on random Gaussian directions, and
each projection is cut into steps of fixed width: the nearer two vectors, the likelier they fall on the same
steps. A table names each vector by its steps on several directions, and vectors with one name are compared
exactly. The number of tables follows from the recall wanted for pairs that are just similar enough; the
number of directions grows with the logarithm of the number of vectors, so that buckets stay small.

Equal vectors are one node, so copies are never compared. A pair is counted in the first table in which it
shares a bucket. Large buckets are compared in pairs of blocks by many tasks. Tasks return counts and a
spanning forest of the links, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.llm.wordarrays import mixed
from landtake.operators.graph import connected_components
from landtake.session import save_work, ship_package

SIMILARITY = 0.93
RECALL = 0.999
#: Width of a step along a direction.
STEP = 2.0
#: Unrelated vectors that a bucket may hold by chance.
STRANGERS = 512
#: Members of a block of a large bucket.
BLOCK = 1024
#: Members of the buckets that one call compares.
LOT = 16384
SEED = 20
#: What tells apart the parts of buckets that are compared by themselves.
PART = ("label", "length", "table", "name", "i", "j")


def same_step(distance: float, step: float = STEP) -> float:
    """Chance that two vectors at this distance fall on one step along a random direction."""
    t = step / distance
    return math.erf(t / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * t) * (1 - math.exp(-t * t / 2))


def plan(count: int, similarity: float, recall: float) -> tuple[int, int]:
    """Tables, and directions of each, for so many vectors."""
    directions = max(1, math.ceil(math.log(max(1, count / STRANGERS)) / -math.log(same_step(math.sqrt(2)))))
    found = same_step(math.sqrt(2 - 2 * similarity)) ** directions
    return math.ceil(math.log(1 - recall) / math.log(1 - found)), directions


def _rows(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)  # keeps very large and very small numbers in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _named(tables: int, directions: int):
    """Adds to each vector the names of its buckets, one for each table."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            for n in np.unique(length):
                part = batch.filter(pa.array(length == n))
                random = np.random.default_rng([SEED, int(n)])
                axes, shift = random.standard_normal((n, tables * directions)), random.uniform(0, 1, tables * directions)
                steps = np.floor(_unit(_rows(part.column("embedding"))) @ axes / STEP + shift).astype(np.int64).astype(np.uint64)
                names = np.zeros((len(part), tables), dtype=np.uint64)
                for d in range(directions):
                    names = mixed(names * np.uint64(3) + steps[:, d::directions])
                names = pa.array(names.astype(np.uint32).view(np.int32).ravel())
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * tables)
                yield pa.record_batch([*part.columns, pa.ListArray.from_arrays(ends, names)], [*part.schema.names, "names"])

    return named


def _compared(similarity: float, vectors: np.ndarray, names: np.ndarray, table: int, apart: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Which members of a bucket are linked here, and the first member that each hangs together with."""
    near = vectors @ vectors.T >= similarity
    np.fill_diagonal(near, False)
    if apart is not None:
        near &= apart[:, None] != apart[None]
    for earlier in names.T[:table] if near.any() else ():
        near &= earlier[:, None] != earlier[None]
    root, before = np.arange(len(near)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(near, root[None], len(near)).min(1))
        root = root[root]
    return near, root


def _linked(similarity: float):
    """Links of the members of some buckets, and the smallest member of the bucket that each hangs together with."""

    def linked(members: pa.Table) -> pa.Table:
        members = members.sort_by([(c, "ascending") for c in (*PART, "node")]).combine_chunks()
        node, copies, block, table, i, j = (members[c].to_numpy() for c in ("node", "copies", "block", "table", "i", "j"))
        new = np.ones(len(node), dtype=bool)
        new[1:] = np.any([np.diff(members[c].combine_chunks().dictionary_encode().indices.to_numpy()) != 0 for c in PART], axis=0)
        embedding, names = (members[c].combine_chunks() for c in ("embedding", "names"))
        values, first = embedding.flatten().to_numpy().astype(np.float64), np.concatenate([[0], np.cumsum(pc.list_value_length(embedding).to_numpy())])
        names = names.flatten().to_numpy().reshape(len(node), -1)
        links, root = np.zeros(len(node), dtype=np.int64), node.copy()
        starts = np.flatnonzero(new)
        for a, b in zip(starts, np.append(starts[1:], len(node)), strict=True):
            vectors = _unit(values[first[a] : first[b]].reshape(b - a, -1))
            near, head = _compared(similarity, vectors, names[a:b], table[a], block[a:b] if i[a] != j[a] else None)
            links[a:b], root[a:b] = near @ copies[a:b], node[a:b][head]
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": root[some]})

    return linked


def near_duplicates(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Links and component of each vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Two vectors of one label are linked if their cosine in
    double precision is ``similarity`` or more. n_links counts the other vectors linked directly, copies among
    them; component_id is the smallest vec_id that links reach, and kept tells whether it is the vector's own.
    Each pair just similar enough is found with a chance of ``recall``, nearer ones more surely; copies always.

    Vectors that are null, empty, zero or hold a null or non-finite component, and those without label or vec_id,
    are linked with none, as are vectors of different lengths. Repeated rows are copies of each other. An
    empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))) & ~F.isnan(x))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Two hashes stand for a label and vector, so that vectors needn't be shuffled to find their copies' node.
    key = {"k1": F.when(usable, F.xxhash64("label", "embedding")), "k2": F.when(usable, F.xxhash64("embedding", "label"))}
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumns(key)
    nodes = save_work(
        keyed.filter("k1 is not null").groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )
    tables, directions = plan(nodes.count(), similarity, recall)
    fields = nodes.select("node", "copies", "label", "length", "embedding")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields.schema)
    named = save_work(fields.mapInArrow(_named(tables, directions), f"{schema}, names array<int>"))
    bucket = ["label", "length", "table", "name"]
    buckets = named.select("node", "label", "length", F.posexplode("names").alias("table", "name"))
    shared = save_work(
        buckets.groupBy(*bucket).agg(F.count("*").alias("members")).filter("members > 1").withColumn("blocks", F.ceil(F.col("members") / BLOCK)))
    lots = (shared.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0) // LOT + 1
    placed = (
        buckets.join(shared, bucket)
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("node", *bucket, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
    )
    found = save_work(
        placed.join(named.select("node", "copies", "embedding", "names"), "node").withColumn("lot", F.pmod(F.xxhash64(*PART), F.lit(lots))).groupBy("lot")
        .applyInArrow(_linked(similarity), "node long, links long, root long")
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("node").alias("id")), found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    classes = nodes.select("k1", "k2", "node", "copies").join(links, "node", "left").join(joined.withColumnRenamed("id", "node"), "node", "left").select(
        "k1", "k2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "k1", "k2").join(classes, ["k1", "k2"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component and number of links of every vector."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
