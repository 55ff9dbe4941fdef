"""Quality classifier: histogram gradient-boosted trees over statistics of a text.

Tasks turn texts into a few numbers each. Trees are fitted on the driver from a bounded sample of
those rows, with values put into quantile bins so that a split search is a histogram. A model is a
few flat arrays; tasks walk all documents of a batch through a tree level by level in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from landtake.llm.labelled import part, sample
from landtake.llm.wordarrays import Words, buffers, slices
from landtake.session import ship_package

#: Labelled documents that a model is fitted on, at most about so many.
TRAINING_DOCUMENTS = 40_000
THRESHOLD = 0.3
TREES, DEPTH, BINS, RATE, LEAST_HESSIAN = 80, 4, 64, 0.15, 3.0
GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
    "stop": b".,;:", "loud": b"!?", "quote": b"\"'()[]", "bar": b"|/\\<>{}=_~", "symbol": b"#$%&*+@^`", "line": b"\n",
    "high": bytes(range(128, 256)),
}
_TABLE = np.full(256, len(GROUPS), dtype=np.uint8)
for _i, _bytes in enumerate(GROUPS.values()):
    _TABLE[np.frombuffer(_bytes, dtype=np.uint8)] = _i
STATISTICS = [*(f"{g}_share" for g in GROUPS), "loud_count", "bar_count", "symbol_count", "digit_count", "words",
              "word_length", "distinct_words", "repeated_runs", "shouted_words", "long_words"]


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text, in the order of STATISTICS; an empty text has zeros."""
    words = Words(data, offsets)
    n, kinds = len(offsets) - 1, len(GROUPS) + 1
    group = _TABLE[words.data]
    text = np.repeat(np.arange(n), np.diff(words.offsets))
    counts = np.bincount(text * kinds + group, minlength=n * kinds).reshape(n, kinds)[:, : len(GROUPS)]
    size = np.maximum(np.diff(words.offsets), 1)
    n_words = np.maximum(np.diff(words.bounds), 1)
    rows = words.rows

    def per_word(mask):
        return np.bincount(rows[mask], minlength=n) / n_words

    def distinct(h, ok):
        return np.bincount(

        (np.unique(rows[ok].astype(np.uint64) << np.uint64(44) | h[ok] >> np.uint64(20)) >> np.uint64(44)).astype(np.int64), minlength=n)
    runs, whole = words.runs(4)
    length = words.ends - words.starts
    upper = np.concatenate([[0], np.cumsum(group == 0)])
    shouted = upper[words.ends] - upper[words.starts] >= np.maximum(2, 0.6 * length)
    named = dict(zip(GROUPS, counts.T, strict=True))
    return np.column_stack([
        counts / size[:, None],
        *(np.log1p(named[g]) for g in ("loud", "bar", "symbol", "digit")),
        np.log1p(np.diff(words.bounds)),
        np.bincount(rows, length, minlength=n) / n_words,
        distinct(words.hashes, np.ones(len(rows), bool)) / n_words,
        1 - (distinct(runs, whole) + 1) / (np.bincount(rows[whole], minlength=n) + 1),
        per_word(shouted), per_word(length > 25),
    ]).astype(np.float32)


@dataclass
class Trees:
    """Complete binary trees in arrays: children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  # tree, inner node
    limit: np.ndarray  # a value above it goes right
    leaf: np.ndarray  # tree, leaf

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node.size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > limit[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Boosts logistic trees. Without both labels, every score is the smoothed share of label 1."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(y)) < 2:
        trees = 0
    feature = np.zeros((trees, inner), dtype=np.int64)
    limit = np.full((trees, inner), np.inf, dtype=np.float32)
    leaf = np.zeros((trees, inner + 1))
    if not trees:
        return Trees(base, feature, limit, leaf)
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1], method="lower")).astype(np.float32) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
    total = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian, node = y - p, p * (1 - p), np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, wide = 2**level - 1, 2**level
            best = np.zeros(wide)
            for f, c in enumerate(cuts):
                if not len(c):
                    continue
                at = (node - first) * BINS + binned[:, f]
                g = np.bincount(at, gradient, minlength=wide * BINS).reshape(wide, BINS).cumsum(1)
                h = np.bincount(at, hessian, minlength=wide * BINS).reshape(wide, BINS).cumsum(1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain = np.where((h >= LEAST_HESSIAN) & (all_h - h >= LEAST_HESSIAN), gain, 0)[:, : len(c)]
                cut = gain.argmax(1)
                better = gain[np.arange(wide), cut] > best
                best = np.where(better, gain[np.arange(wide), cut], best)
                nodes = first + np.flatnonzero(better)
                feature[t, nodes], limit[t, nodes] = f, c[cut[better]]
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > limit[t, node])
        g = np.bincount(node - inner, gradient, minlength=inner + 1)
        leaf[t] = RATE * g / (np.bincount(node - inner, hessian, minlength=inner + 1) + 1)
        total += leaf[t, node - inner]
    return Trees(base, feature, limit, leaf)


def train(training: DataFrame) -> Trees:
    """Fits trees on rows of ``text`` and ``y``; there must be few enough for the driver."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            for i, j in slices(offsets):
                values = statistics(data, offsets[i : j + 1])
                yield pa.record_batch({"y": batch.column(1)[i:j], "x": pa.array(list(values), pa.list_(pa.float32()))})

    ship_package(training.sparkSession)
    rows = training.mapInArrow(measured, "y int, x array<float>").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(rows), len(STATISTICS))
    y = rows["y"].to_numpy().astype(float)
    order = np.lexsort([*x.T, y])  # sums of doubles must not depend on the order of arrival
    return fit(x[order], y[order])


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability that a text is good.

    A null text scores as an empty one; an existing column named score is replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("score")
    text = docs.columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(text))
            parts = [model.score(statistics(data, offsets[i : j + 1])) for i, j in slices(offsets)]
            yield batch.append_column("score", pa.array(np.concatenate([*parts, np.zeros(0)]), pa.float64()))

    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("score", DoubleType())]))


def quality_model(spark: SparkSession, folder: str) -> Trees:
    """Fits the classifier on labelled documents of four of the five parts."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return train(sample(docs, labels, "quality", part(5) != 0, TRAINING_DOCUMENTS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; those in part 0 took no part in the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score(docs, quality_model(spark, folder)).select(
        "doc_id", (part(5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
