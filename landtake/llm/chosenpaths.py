"""Joins near-duplicate documents by chosen paths.

A document is its set of five-word runs. In every run of the join, documents are split by a token
sampled from each set; where a bucket stays large, its members are split again by another sampled
token, up to three times. Similar sets often sample the same tokens and so follow the same path to a
small bucket, in which all pairs are compared. The number of runs follows from the target recall.

Documents with equal sets are one node, so copies are never compared. A pair belongs to the first run
in which both are in one bucket, and is counted there only. Short sketches sort out most pairs; the
rest are compared by their whole sets. Buckets that no token can split, as large groups of near
copies, are compared in pairs of blocks by many tasks. Tasks return counts and a spanning forest of
the links, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.llm.wordarrays import Words, buffers, five, from_five, mixed, slices
from landtake.operators.graph import connected_components
from landtake.session import save_work, ship_package

WORDS_IN_RUN = 5
SIMILARITY = 0.8
RECALL = 0.99999
DEPTH = 3
#: Members up to which a bucket is compared at once.
SMALL = 256
#: Members of a block of a large bucket.
BLOCK = 512
SEED = 0x2545F4914F6CDD1D


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which a pair of this similarity was in one bucket, even if always split to the end."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**DEPTH))


def _sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every distinct run of five words; a shorter text is one run of all its words."""
    runs, whole = words.runs(WORDS_IN_RUN)
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < WORDS_IN_RUN))
    rows, hashes = words.rows[whole], runs[whole]
    if len(short):
        place = np.arange(len(words.starts)) - words.bounds[words.rows]
        own = mixed(words.hashes + place.astype(np.uint64) * np.uint64(SEED))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own, dtype=np.uint64)])
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, mixed(sums[words.bounds[short + 1]] - sums[words.bounds[short]])])
    order = np.lexsort([hashes, rows])
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


def _keys(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Texts with a word, where their sets begin, and a 128-bit name of each set."""
    texts, first = np.unique(rows, return_index=True)
    if not len(texts):
        return texts, first, []
    a = np.add.reduceat(mixed(hashes), first)
    b = np.add.reduceat(mixed(hashes ^ np.uint64(SEED)), first)
    return texts, first, [f"{i:016x}{j:016x}" for i, j in zip(a.tolist(), b.tolist(), strict=True)]


def _marked(runs: int):
    steps = mixed(np.arange(1, runs * DEPTH + 1, dtype=np.uint64) * np.uint64(SEED))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            for i, j in slices(offsets):
                texts, first, keys = _keys(*(found := _sets(Words(data, offsets[i : j + 1]))))
                names, paths, sketches = [None] * (j - i), [None] * (j - i), [None] * (j - i)
                if len(texts):
                    # The token that a step samples is the one whose hash under that step is the smallest.
                    token = np.stack([np.minimum.reduceat((found[1] ^ s) * (s | np.uint64(1)), first) for s in steps], 1)
                    path = mixed(token + steps).reshape(len(texts), runs, DEPTH)
                    for d in range(1, DEPTH):
                        path[:, :, d] = mixed(path[:, :, d - 1] * np.uint64(3) + path[:, :, d])
                    sketch = (mixed(token) >> np.uint64(48)).astype("<u2")
                    path = path.reshape(len(texts), -1).view(np.int64)
                    for t, key, p, s in zip(texts.tolist(), keys, path, sketch, strict=True):
                        names[t], paths[t], sketches[t] = key, p, s.tobytes()
                yield pa.record_batch({
                    "doc_id": batch.column(0)[i:j], "key": pa.array(names, pa.string()),
                    "paths": pa.array(paths, pa.list_(pa.int64())), "sketch": pa.array(sketches, pa.binary()),
                })

    return mark


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = buffers(batch.column(0))
        for i, j in slices(offsets):
            rows, hashes = _sets(Words(data, offsets[i : j + 1]))
            _, first, keys = _keys(rows, hashes)
            tokens = [five(h >> np.uint64(24)) for h in np.split(hashes, first[1:])] if keys else []
            yield pa.record_batch({"key": pa.array(keys, pa.string()), "tokens": pa.array(tokens, pa.binary())})


def _first_here(members: pa.Table, run: int) -> np.ndarray:
    """Pairs of members that were not in one bucket in an earlier run and are to be compared here."""
    n = len(members)
    pairs = np.triu(np.ones((n, n), dtype=bool), 1)
    if members["i"][0].as_py() != members["j"][0].as_py():
        block = members["block"].to_numpy()
        pairs &= block[:, None] != block[None]
    leaves = members["leaves"].combine_chunks().flatten().to_numpy().reshape(n, -1)
    for r in range(run):
        pairs &= leaves[:, None, r] != leaves[None, :, r]
    return pairs


def _alike(similarity: float):
    """Members of a bucket with a partner that is probably similar."""

    def alike(members: pa.Table) -> pa.Table:
        if len(members) > 1:
            pairs = _first_here(members, members["run"][0].as_py())
            sketch = np.stack([np.frombuffer(s, dtype="<u2") for s in members["sketch"].to_pylist()])
            count = sketch.shape[1]
            # Below this, a pair that is similar enough is found once in some hundred thousand times.
            least = count * similarity - 4.5 * math.sqrt(count * similarity * (1 - similarity))
            same = np.zeros(pairs.shape, dtype=np.int16)
            for column in sketch.T:
                same += column[:, None] == column[None]
            pairs &= same >= least
            members = members.filter(pa.array(pairs.any(0) | pairs.any(1)))
        else:
            members = members.slice(0, 0)
        return members.drop_columns(["sketch"])

    return alike


def _linked(similarity: float):
    """Links of each member of a bucket, and the smallest member it hangs together with."""

    def linked(members: pa.Table) -> pa.Table:
        members = members.sort_by("key")
        n, keys = len(members), members["key"].to_pylist()
        copies = members["copies"].to_numpy()
        links, root = np.zeros(n, dtype=np.int64), np.arange(n)
        if n > 1:
            pairs = _first_here(members, members["run"][0].as_py())
            tokens = [from_five(t) for t in members["tokens"].to_pylist()]
            size = np.array([len(t) for t in tokens])
            _, token = np.unique(np.concatenate(tokens), return_inverse=True)
            first = np.concatenate([[0], np.cumsum(size)])
            has = np.zeros(token.max() + 1, dtype=bool)
            for a in np.flatnonzero(pairs.any(1)):
                own = token[first[a] : first[a + 1]]
                has[own] = True
                shared = np.add.reduceat(has[token], first[:-1], dtype=np.int64)
                has[own] = False
                near = np.flatnonzero(pairs[a] & (shared >= similarity * (size[a] + size - shared) - 1e-9))
                if len(near):
                    links[a] += copies[near].sum()
                    links[near] += copies[a]
                    joined = np.unique(root[np.append(near, a)])
                    root[np.isin(root, joined)] = joined[0]
        told = np.flatnonzero(links)
        return pa.table({"key": pa.array([keys[i] for i in told], pa.string()), "links": links[told],
                         "root": pa.array([keys[root[i]] for i in told], pa.string())})

    return linked


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of each document: ``doc_id, class_id, links``.

    Two documents are linked if their sets of five-word runs have a Jaccard similarity of
    ``similarity`` or more; a class is what links hold together, and class_id its smallest doc_id.
    links counts all linked documents, copies among them. Words are compared as written. A text of
    fewer than five words is one run of all its words. Documents without a word are linked to
    none and are a class of their own. Repeated rows are copies of each other. An empty table gives
    no rows.
    """
    ship_package(docs.sparkSession)
    runs = runs_needed(similarity, recall)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    marked = save_work(docs.mapInArrow(_marked(runs), "doc_id long, key string, paths array<long>, sketch binary"))
    nodes = save_work(
        marked.filter("key is not null").groupBy("key")
        .agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "paths", "sketch")).alias("one")).select("key", "copies", "one.*")
    )
    # Each node's bucket in each run: its path down to the first step that leaves few members.
    large = []
    steps = nodes.select("key", F.posexplode(F.expr(f"transform(sequence(0, {runs - 1}), r -> slice(paths, {DEPTH} * r + 1, {DEPTH}))")).alias("run", "path"))
    for depth in range(1, DEPTH):
        inside = steps
        for d, above in enumerate(large):
            inside = inside.join(above, F.col("path")[d] == above["full"], "left_semi")
        large.append(save_work(inside.groupBy(F.col("path")[depth - 1].alias("full")).count().filter(F.col("count") > SMALL).select("full")))
    leaf = F.col("path")[DEPTH - 1]
    for depth in reversed(range(1, DEPTH)):
        full = large[depth - 1].withColumnRenamed("full", f"full{depth}")
        steps = steps.join(full, F.col("path")[depth - 1] == F.col(f"full{depth}"), "left")
        leaf = F.when(F.col(f"full{depth}").isNull(), F.col("path")[depth - 1]).otherwise(leaf)
    buckets = save_work(steps.select("key", "run", leaf.alias("leaf")))
    shared = buckets.groupBy("leaf").agg(F.count("*").alias("members")).filter("members > 1")
    leaves = buckets.groupBy("key").agg(F.expr("transform(sort_array(collect_list(struct(run, leaf))), x -> x.leaf)").alias("leaves"))
    blocks = F.ceil(F.col("members") / BLOCK)
    placed = (
        buckets.join(shared, "leaf").join(leaves, "key").join(nodes.select("key", "copies", "sketch"), "key")
        .withColumn("blocks", F.when(F.col("members") <= BLOCK, F.lit(1)).otherwise(blocks))
        .withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    )
    columns = "leaf long, i long, j long, run int, block long, key string, copies long, leaves array<long>"
    names = [c.split()[0] for c in columns.split(", ")]
    candidates = save_work(placed.select(*names, "sketch").groupBy("leaf", "i", "j").applyInArrow(_alike(similarity), columns))
    wanted = candidates.select("key").distinct().join(nodes, "key").select("doc_id").distinct()
    texts = docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi").select("text")
    tokens = texts.mapInArrow(_whole_sets, "key string, tokens binary").groupBy("key").agg(F.min("tokens").alias("tokens"))
    found = save_work(
        candidates.join(tokens, "key").groupBy("leaf", "i", "j").applyInArrow(_linked(similarity), "key string, links long, root string")
    )
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    edges = found.select(F.col("key").alias("u"), F.col("root").alias("v"))
    joined = connected_components(found.select(F.col("key").alias("id")), edges).withColumnRenamed("id", "key")
    classes = nodes.select("key", "copies", "doc_id").join(joined, "key", "left").join(links, "key", "left").select(
        "key", F.coalesce("component", "key").alias("component"), "doc_id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
    )
    first = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = classes.join(first, "component").select("key", "class_id", "links")
    return marked.select("doc_id", "key").join(classes, "key", "left").select(
        "doc_id", F.when(F.col("key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"),
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
