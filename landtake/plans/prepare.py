"""Stored, decoded inputs for repeated spatial work.

``prepare_inputs`` decodes every layer row once and stores it with its bounding box and usability in the
order of a space-filling curve, stores each road's buffer polygon with its box, and sets aside rows whose
geometry bytes cannot be decoded. ``corridor_tiles`` stores the dissolved corridor as a polygon
layer cut along the grid: one polygon set per cell, so no tile grows with the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake import schemas
from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.operators.corridor import corridor_pieces, radius
from landtake.operators.layers import boxed
from landtake.plans.registers import undecodable_geometries
from landtake.sources.catalogue import Publication
from landtake.sources.tables import Inputs, files_digest


def stored_road_buffers(inputs: Inputs) -> DataFrame:
    """Every road row with the buffer polygon of its own width, and the buffer's box."""
    buf = inputs.roads.withColumn("buffer", G.buffer(F.col("geom"), radius("width")))
    i = G.info(F.col("buffer"))
    return buf.select(
        "road_id", "code", "width", "geom", "buffer",
        i["xmin"].alias("xmin"), i["ymin"].alias("ymin"), i["xmax"].alias("xmax"), i["ymax"].alias("ymax"),
    )


def prepare_inputs(inputs: Inputs, home: str, cfg: AssessmentConfig = AssessmentConfig()) -> dict[str, DataFrame]:
    """Stores the boxed layers, the road buffers and the quarantine together, and returns them by name.

    Each records the files it was made from, so the ledgers stop reading it once these change.
    """
    spark = inputs.spark
    with Publication(spark, home) as new:
        made = {f"{name}_boxed": new.write(f"{name}_boxed", boxed(inputs.table(name), cfg.cell_size),
                                           files_digest(spark, inputs.path(name))) for name in schemas.LAYERS}
        made["road_buffers"] = new.write("road_buffers", stored_road_buffers(inputs), files_digest(spark, inputs.path("roads")))
        made["undecodable"] = new.write("undecodable", undecodable_geometries(inputs))
        return made


def corridor_tiles(inputs: Inputs, cell: float, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """The dissolved corridor as polygons cut along a square grid: ``cx, cy, geom`` per cell."""
    pieces = corridor_pieces(inputs.roads, cfg.extra_width, cfg.integer_width)
    exploded = pieces.withColumn("_c", F.explode(G.cells(F.col("r_geom"), cell)))
    grouped = exploded.groupBy(F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy")).agg(
        F.collect_list("r_geom").alias("_g"))
    c = F.lit(float(cell))
    tile = G.clip_box(G.union_all(F.col("_g")), F.col("cx") * c, F.col("cy") * c,
                      (F.col("cx") + 1) * c, (F.col("cy") + 1) * c)
    return grouped.select("cx", "cy", tile.alias("geom")).filter(~G.info(F.col("geom"))["empty"])
