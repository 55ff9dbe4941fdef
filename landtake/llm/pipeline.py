"""Stages that turn a raw corpus into packed training sequences.

Each takes the session, the documents kept so far and the folder of the other tables. Further columns of the
documents, whatever their names, are kept by all stages but the last. An empty table stays empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.llm import quality
from landtake.llm.chosenpaths import near_duplicates
from landtake.llm.mixing import mix
from landtake.llm.packing import pack
from landtake.llm.repeats import drop_repeats


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality.score(docs, quality.quality_model(spark, folder))
    return scored.filter(F.col("score") >= quality.THRESHOLD).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class.

    Rows that share an id, or have none, can't be told apart by it: of those only one stays for each
    id and text.
    """
    classes = near_duplicates(docs)
    same = F.col("doc_id").eqNullSafe(F.col("class_id"))
    stay = classes.filter(same).groupBy("doc_id").count()
    alone = stay.filter("count = 1 and doc_id is not null").select("doc_id")
    repeated = stay.filter("count > 1 or doc_id is null").select(F.col("doc_id").alias("id"))
    rest = docs.join(repeated, docs["doc_id"].eqNullSafe(repeated["id"]), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(alone, "doc_id", "left_semi").unionByName(rest)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred earlier; those left without a word go."""
    kept = drop_repeats(docs).filter("n_removed < n_words or n_words = 0").withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    A row is known by its id and text together, so rows without an id, or with one that others share, are
    taken each by itself. Rows that repeat in both are taken together.
    """
    row = F.xxhash64("doc_id", "text").alias("row")
    taken = mix(docs.select(row.alias("doc_id"), "text", "source")).filter("copies > 0")
    taken = taken.groupBy(F.col("doc_id").alias("row")).agg(F.max("copies").cast("int").alias("copies"))
    whole = docs.select(row, F.struct("*").alias("doc")).join(taken, "row")
    return whole.select(F.explode(F.array_repeat("doc", F.col("copies")))).select("col.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the training sequences with their token ids."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
