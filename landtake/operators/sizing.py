"""Size checks that gate broadcasting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def within_bytes(df: DataFrame, payload: Column, limit_bytes: int, row_overhead: int = 64) -> bool:
    """True when the summed payload bytes of ``df`` (plus a per-row overhead) fit the limit.

    Runs one small aggregate job; only the single result row reaches the driver.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length(payload)), F.lit(0)).alias("b"),
    ).first()
    return (row["b"] + row["n"] * row_overhead) <= limit_bytes
