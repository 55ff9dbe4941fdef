"""Connected components of a graph given as DataFrames, without collecting any group.

Alternates the large-star and small-star rounds of Kiveris et al., "Connected Components in
MapReduce and Beyond" (SoCC 2014): every round is two aggregations and joins over the edge
list, and the number of rounds grows with the logarithm of the graph size. Node ids must be of
one orderable type. Edges are materialised every round so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.session import cut_lineage


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    # The minima are stored first: a join of two plain shuffles can split the many neighbours of one node.
    nb = _both_ways(edges)
    m = cut_lineage(nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")))
    return nb.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
    m = cut_lineage(oriented.groupBy("u").agg(F.min("v").alias("m")))
    j = oriented.join(m, "u")
    out = j.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(j.select("u", F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _signature(edges: DataFrame) -> tuple:
    r = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("h")).first()
    return (r["n"], r["h"])


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels every node with the smallest node id of its component.

    ``nodes`` has column ``id``; ``edges`` has ``u, v`` (either direction, repeats allowed). Rounds go
    on until the edges no longer change.
    Returns ``id, component``.
    """
    e = edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct()
    e = cut_lineage(e)
    previous = _signature(e)
    while previous[0]:
        e = cut_lineage(_small_star(_large_star(e)))
        current = _signature(e)
        if current == previous:
            break
        previous = current
    # After convergence every non-minimal node points at its component's minimum.
    label = e.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.select("id").distinct().join(label, nodes["id"] == label["u"], "left").select(
        "id", F.least(F.coalesce(F.col("component"), F.col("id")), F.col("id")).alias("component")
    )
