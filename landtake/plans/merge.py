"""Keeping a stored ledger current: merge a fresh run into it by asset number.

The stored table is the one that a ledger run replaces (see ``sources.catalogue``). A merge compares its
current version with the freshly computed ledger in one full outer join on ``num``, publishes the fresh
ledger as the next version and with it which numbers were inserted, updated or deleted. Nothing is
rewritten in place, so a stopped merge leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.sources.catalogue import Publication


def ledger_changes(old: DataFrame, new: DataFrame, key: str = "num") -> DataFrame:
    """Numbers whose row differs between two ledgers: ``num, change`` (insert, update, delete)."""
    cols = [c for c in new.columns if c != key]
    o = old.select(key, F.struct(*cols).alias("_old"))
    n = new.select(key, F.struct(*cols).alias("_new"))
    j = o.join(n, key, "full")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit("update"))
    )
    return j.select(key, change.alias("change")).filter(F.col("change").isNotNull())


def merge_ledger(spark: SparkSession, fresh: DataFrame, home: str, name: str = "field_ledger") -> DataFrame:
    """Merges ``fresh`` into the stored table and returns the changes relative to before the merge."""
    with Publication(spark, home) as new:
        before = new.before.get(name)
        rows = new.write(name, fresh)
        old = spark.read.parquet(before.path) if before else spark.createDataFrame([], rows.schema)
        return new.write(f"{name}_changes", ledger_changes(old, rows))
