"""Road buffers: the corridor each road takes, and the pieces the spatial joins run against."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.functions import geometry as G


def radius(width, extra_width: float = 0.0, integer_width: bool = False):
    """Half the (possibly widened) road width; integer division when widths are whole numbers."""
    w = F.col(width) if isinstance(width, str) else width
    w = w + F.lit(float(extra_width)) if extra_width else w
    if integer_width:
        return F.floor(w.cast("long") / F.lit(2)).cast("double")
    return w / F.lit(2.0)


def usable_roads(roads: DataFrame) -> DataFrame:
    """Roads that add to the corridor: a geometry and a positive width."""
    return roads.filter(
        F.col("geom").isNotNull() & F.col("width").isNotNull() & (F.col("width") > 0)
    )


def road_buffers(roads: DataFrame, extra_width: float = 0.0, integer_width: bool = False) -> DataFrame:
    """Every road row with its own buffer polygon (``buffer``); NULL width or geometry gives NULL.

    The buffer reaches width/2 to each side with round caps and joins (8 segments per quarter
    circle). A zero or negative width gives an empty polygon.
    """
    return roads.withColumn(
        "buffer",
        G.buffer(F.col("geom"), radius("width", extra_width, integer_width)),
    )


def corridor_pieces(
    roads: DataFrame, extra_width: float = 0.0, integer_width: bool = False
) -> DataFrame:
    """Distinct road buffers as the right side of a grid join.

    Road rows digitised twice (same geometry and width) count once. Columns: ``r_key`` (a hash
    of geometry and width), ``r_geom`` (the buffer), ``r_xmin .. r_ymax`` (its box).
    """
    distinct = usable_roads(roads).select("geom", "width").dropDuplicates(["geom", "width"])
    buf = distinct.select(
        F.xxhash64("geom", "width").alias("r_key"),
        G.buffer(F.col("geom"), radius("width", extra_width, integer_width)).alias("r_geom"),
    )
    info = G.info(F.col("r_geom"))
    return (
        buf.withColumn("_i", info)
        .filter(~F.col("_i.empty"))
        .select(
            "r_key",
            "r_geom",
            F.col("_i.xmin").alias("r_xmin"),
            F.col("_i.ymin").alias("r_ymin"),
            F.col("_i.xmax").alias("r_xmax"),
            F.col("_i.ymax").alias("r_ymax"),
        )
    )


def stored_pieces(buffers: DataFrame) -> DataFrame:
    """``corridor_pieces`` from a stored table of road buffers with their boxes."""
    distinct = usable_roads(buffers).filter(F.col("xmin").isNotNull()).dropDuplicates(["geom", "width"])
    return distinct.select(F.xxhash64("geom", "width").alias("r_key"), F.col("buffer").alias("r_geom"),
                           *(F.col(side).alias(f"r_{side}") for side in ("xmin", "ymin", "xmax", "ymax")))
