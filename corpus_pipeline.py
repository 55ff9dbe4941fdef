"""Cleans, deduplicates, mixes and packs a corpus of documents for training.

Stages run in order; each reads what the one before wrote. All but the last keep the columns of
documents. ``sf_dir`` is the folder with the tables, of which the first stage needs the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landtake.llm import pipeline
from landtake.session import save_work

STAGES = [
    ("quality classifier", pipeline.good_documents),
    ("near duplicates", pipeline.one_of_each_group),
    ("repeated passages", pipeline.without_repeats),
    ("source mix", pipeline.mixed_sources),
    ("packing", pipeline.packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table and returns the packed sequences' pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = save_work(stage(spark, docs, sf_dir))
    return docs
