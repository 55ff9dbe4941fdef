"""Relational database transfer through Spark's JDBC source and sink.

Reads split a numeric column into ranges so executors read in parallel; writes replace a table
whole. Geometry travels as WKB bytes. Credentials and the driver jar are the caller's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landtake import schemas


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int = 0, upper: int = 0,
              partitions: int = 1, predicates: list[str] | None = None) -> DataFrame:
    """Reads ``table`` in parallel ranges (or predicates) and applies its fixed schema."""
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    elif partition_column:
        df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                             numPartitions=partitions, properties=properties)
    else:
        df = spark.read.jdbc(url, table, properties=properties)
    if table in schemas.TABLES:
        fields = schemas.TABLES[table].fields
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in fields])
    return df


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replaces ``table`` whole with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties)
