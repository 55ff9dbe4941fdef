"""Bounded training samples of labelled documents, and the split that keeps others for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def part(n: int) -> Column:
    """Fixed part of 0 to n - 1 that a document belongs to, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n


def sample(docs: DataFrame, labels: DataFrame, label: str, training: Column, most: int) -> DataFrame:
    """Texts and labels (``y``, 0 or 1) of about ``most`` labelled training documents, or of all if fewer.

    Documents are chosen by a hash of their id, so reruns agree. Labels that are null, or neither 0
    nor 1, and ids with several labels are left out. The chosen ids are broadcast: there are never
    more than a few times ``most``.
    """
    known = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & training)
        .groupBy("doc_id").agg(F.min(label).alias("y"), F.max(label).alias("_y")).filter("y = _y").drop("_y")
    )
    share = min(1.0, most / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("y").cast("int").alias("y"))
