"""Cleaning of geometry layers: decoded facts, usable outlines, one outline per number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landtake.functions import geometry as G

POLYGONAL = ("POLYGON", "MULTIPOLYGON")


def decoded(layer: DataFrame, geom: str = "geom") -> DataFrame:
    """Adds the decoded facts of each row's geometry and a ``usable`` flag.

    Usable means a non-empty, valid POLYGON or MULTIPOLYGON. Bounding-box columns
    ``xmin, ymin, xmax, ymax`` are lifted out for the grid join.
    """
    info = G.info(F.col(geom))
    return (
        layer.withColumn("_info", info)
        .withColumn("geom_type", F.col("_info.geom_type"))
        .withColumn("points", F.when(F.col("_info.decodable"), F.col("_info.points")))
        .withColumn(
            "usable",
            F.coalesce(
                F.col("_info.decodable")
                & F.col("_info.geom_type").isin(*POLYGONAL)
                & ~F.col("_info.empty")
                & F.col("_info.valid"),
                F.lit(False),
            ),
        )
        .withColumn("xmin", F.col("_info.xmin"))
        .withColumn("ymin", F.col("_info.ymin"))
        .withColumn("xmax", F.col("_info.xmax"))
        .withColumn("ymax", F.col("_info.ymax"))
    )


def present(layer: DataFrame) -> DataFrame:
    """Rows with both a number and a geometry."""
    return layer.filter(F.col("num").isNotNull() & F.col("geom").isNotNull())


def usable_outlines(layer: DataFrame) -> DataFrame:
    """Numbered rows whose geometry is a usable polygon, with bounding box and decoded facts."""
    return decoded(present(layer)).filter(F.col("usable"))


def boxed_outlines(layer: DataFrame) -> DataFrame:
    """Numbered polygonal rows with their bounding box; each geometry is decoded once.

    The box comes from a generator, so the planner doesn't repeat the call for each of its columns.
    Validity is left to be checked on the few rows that a join keeps. Boxed layers need no decoding.
    """
    if is_boxed(layer):
        return present(layer).filter("usable").select("num", "geom", "xmin", "ymin", "xmax", "ymax")
    box = F.inline(F.array(G.outline_box(F.col("geom"))))
    return present(layer).select("num", "geom", box).filter(F.col("xmin").isNotNull())


def _digest(geom: str = "geom") -> Column:
    """Stands for a geometry's bytes where only their equality counts, so these needn't be shuffled."""
    return F.sha2(F.col(geom), 256)


def with_conflicts(rows: DataFrame) -> DataFrame:
    """Adds ``conflict``: whether the row's number has several different outlines."""
    numbered = rows.filter(F.col("num").isNotNull())
    held = numbered.filter(F.col("geom").isNotNull()).groupBy("num").agg(F.min(_digest()).alias("_lo"), F.max(_digest()).alias("_hi"))
    conflicts = held.filter("_lo != _hi").select("num", F.lit(True).alias("_conflict"))
    # Rows without a number stay out of the join, where they would all meet in one task.
    marked = numbered.join(conflicts, "num", "left").withColumn("conflict", F.col("_conflict").isNotNull()).drop("_conflict")
    return marked.unionByName(rows.filter(F.col("num").isNull()).withColumn("conflict", F.lit(False)))


def boxed(layer: DataFrame, cell_size: float) -> DataFrame:
    """A layer to store for many spatial joins: every row, decoded once, with neighbours side by side.

    Columns: ``num, geom, geom_type, points, usable, xmin, ymin, xmax, ymax, conflict``. Rows follow a Z-order curve
    over squares of ``cell_size``, so each row group covers little ground and scans skip those away from the roads.
    """
    rows = with_conflicts(decoded(layer).drop("_info"))
    order = [z_order(F.col("xmin") + F.col("xmax"), F.col("ymin") + F.col("ymax"), 2 * cell_size), F.col("num")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def is_boxed(layer: DataFrame) -> bool:
    return {"usable", "conflict", "xmin"} <= set(layer.columns)


CURVE_CELLS = 2 ** 30  # squares along each axis; ground further out counts to those at the edge


def z_order(x: Column, y: Column, size: float) -> Column:
    """Place of a point's square along a Z-order curve: the bits of its two numbers in turn."""
    def spread(at: Column) -> Column:
        cell = F.greatest(F.lit(0.0), F.least(F.lit(CURVE_CELLS - 1.0), at / size + CURVE_CELLS // 2)).cast("long")
        return F.conv(F.bin(cell), 4, 10).cast("long")  # binary digits read in base four lie two bits apart

    return F.when(x.isNotNull() & y.isNotNull(), spread(x) + 2 * spread(y))


def quarantined(layer: DataFrame, srid: int) -> DataFrame:
    """Layer rows that no ledger may price, unaltered, with all reasons: ``num, geom, reasons``.

    Reasons, sorted: ``conflict`` (the number has several different outlines), ``null_num``,
    ``other_srid`` (the bytes declare another coordinate system than ``srid``) and ``unusable`` (not a
    valid, non-empty polygon). Rows without geometry hold nothing to pay and are left out.
    """
    rows = layer.filter(F.col("geom").isNotNull()).select("num", "geom")
    declared = G.declared_srid(F.col("geom"))
    reasons = F.array_compact(F.array(
        F.when(F.col("conflict"), F.lit("conflict")),
        F.when(F.col("num").isNull(), F.lit("null_num")),
        F.when((declared != 0) & (declared != srid), F.lit("other_srid")),
        F.when(~F.coalesce(G.is_usable_polygon(F.col("geom")), F.lit(False)), F.lit("unusable"))))
    return with_conflicts(rows).select("num", "geom", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def outline_areas(layer: DataFrame) -> DataFrame:
    """Area of each number's one usable outline: ``num, area``; NULL if it conflicts or is unusable."""
    area = F.when(G.is_usable_polygon(F.col("geom")), G.area(F.col("geom")))
    measured = present(layer).select("num", _digest().alias("_d"), area.alias("_a"))
    return measured.groupBy("num").agg(F.when(F.min("_d") == F.max("_d"), F.max("_a")).alias("area"))


def single_outline(rows: DataFrame) -> DataFrame:
    """Per number, its outline when all its rows carry byte-identical geometry, else NULL.

    Returns ``num, geom, conflict``: ``conflict`` is true when the number has two or more
    different outlines. Only the min and max of the bytes travel per number, so the partial
    aggregate collapses repeats before the shuffle.
    """
    agg = rows.groupBy("num").agg(F.min("geom").alias("_lo"), F.max("geom").alias("_hi"))
    return agg.select(
        "num",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("geom"),
        (F.col("_lo") != F.col("_hi")).alias("conflict"),
    )
