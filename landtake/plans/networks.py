"""Joins of a layer with itself and the connected groups they form: road junctions and networks,
house clusters, overlapping parcels, and the pieces of the dissolved corridor.

Pairs come from the grid join, groups from the distributed connected-components operator, and
the corridor union is measured cell by cell, so no group, component or corridor is ever
assembled as one value in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake import schemas
from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.functions.codes import compound_code
from landtake.operators import layers
from landtake.operators.corridor import corridor_pieces, usable_roads
from landtake.operators.graph import connected_components
from landtake.operators.grid import box_pairs
from landtake.sources.tables import Inputs

# Corridor cells are this many times the join cell size: an irrational factor keeps grid lines
# off whole-metre coordinates, where buffer edges of whole-metre roads could lie exactly.
CORRIDOR_CELL_FACTOR = 1.6180339887498949


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _with_box(df: DataFrame, geom: str, prefix: str = "") -> DataFrame:
    i = G.info(F.col(geom))
    return (df.withColumn("_bi", i)
            .withColumn(f"{prefix}xmin", F.col("_bi.xmin")).withColumn(f"{prefix}ymin", F.col("_bi.ymin"))
            .withColumn(f"{prefix}xmax", F.col("_bi.xmax")).withColumn(f"{prefix}ymax", F.col("_bi.ymax"))
            .drop("_bi"))


def _road_pairs(inputs: Inputs, cfg: AssessmentConfig) -> DataFrame:
    roads = inputs.roads.filter(F.col("geom").isNotNull()).select("road_id", "geom")
    left = _with_box(roads, "geom")
    right = _with_box(roads.select(F.col("road_id").alias("r_road_id"), F.col("geom").alias("r_geom")), "r_geom", "r_")
    pairs = box_pairs(left, right, cfg.cell_size)
    return pairs.filter(F.col("road_id") < F.col("r_road_id"))


def road_intersections(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Pairs of road rows whose centre lines cross, touch or overlap."""
    pairs = _road_pairs(inputs, cfg).withColumn("_c", G.line_contact(F.col("geom"), F.col("r_geom")))
    return pairs.filter(F.col("_c").isNotNull()).select(
        F.col("road_id").alias("road_id_a"), F.col("r_road_id").alias("road_id_b"),
        F.col("_c.kind").alias("kind"), F.col("_c.points").alias("points"),
    )


def road_network_components(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Each road row with its connected network (smallest road_id), segment count and length."""
    pairs = _road_pairs(inputs, cfg).filter(G.intersects(F.col("geom"), F.col("r_geom")))
    edges = pairs.select(F.col("road_id").alias("u"), F.col("r_road_id").alias("v"))
    roads = inputs.roads.filter(F.col("geom").isNotNull()).select("road_id", G.length(F.col("geom")).alias("length"))
    comp = connected_components(roads.select(F.col("road_id").alias("id")), edges)
    labelled = roads.join(comp, roads["road_id"] == comp["id"]).select("road_id", "component", "length")
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("segments"), F.sum("length").alias("total"))
    return labelled.join(sizes, "component").select(
        "road_id", "component", "segments", F.col("total").alias("length")
    )


def _items(layer: DataFrame) -> DataFrame:
    """Distinct non-NULL numbers with a usable outline; several outlines are united."""
    rows = layers.usable_outlines(layer).select("num", "geom")
    grouped = rows.groupBy("num").agg(F.collect_set("geom").alias("_g"))
    return grouped.select(
        "num", F.when(F.size("_g") == 1, F.col("_g")[0]).otherwise(G.union_all(F.col("_g"))).alias("geom")
    )


def adjacent_house_clusters(inputs: Inputs, d: float = 5.0, cfg: AssessmentConfig = AssessmentConfig(),
                            prefix_len: int = 6) -> DataFrame:
    """Clusters of footprints standing within ``d`` of each other, against the number prefix."""
    items = _items(inputs.house_footprints)
    left = _with_box(items, "geom")
    right = _with_box(items.select(F.col("num").alias("r_num"), F.col("geom").alias("r_geom")), "r_geom", "r_")
    pairs = box_pairs(left, right, cfg.cell_size, margin=d).filter(F.col("num") < F.col("r_num"))
    near = pairs.filter(G.distance(F.col("geom"), F.col("r_geom")) <= F.lit(float(d)))
    comp = connected_components(items.select(F.col("num").alias("id")), near.select(F.col("num").alias("u"), F.col("r_num").alias("v")))
    per = comp.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"),
        F.countDistinct(compound_code(F.col("id"), prefix_len)).alias("prefixes"),
    )
    return comp.join(per, "component").select(
        F.col("id").alias("num"), F.col("component").alias("cluster"), "size", "prefixes"
    )


def overlapping_parcels(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Pairs of parcels or footprints, within or across layers, that share positive area."""
    items = _union([_items(inputs.table(n)).withColumn("layer", F.lit(n)) for n in schemas.LAYERS])
    left = _with_box(items, "geom")
    right = _with_box(items.select(F.col("layer").alias("r_layer"), F.col("num").alias("r_num"),
                                   F.col("geom").alias("r_geom")), "r_geom", "r_")
    pairs = box_pairs(left, right, cfg.cell_size).filter(
        F.struct("layer", "num") < F.struct("r_layer", "r_num")
    )
    shared = pairs.withColumn("overlap_area", G.intersection_area(F.col("geom"), F.col("r_geom")))
    return shared.filter(F.col("overlap_area") > 0).select(
        F.col("layer").alias("layer_a"), F.col("num").alias("num_a"),
        F.col("r_layer").alias("layer_b"), F.col("r_num").alias("num_b"), "overlap_area",
    )


def _corridor_parts(inputs: Inputs, cfg: AssessmentConfig) -> DataFrame:
    """Polygons of each distinct road buffer, with a part id and its box."""
    pieces = corridor_pieces(inputs.roads, cfg.extra_width, cfg.integer_width)
    parts = pieces.select("r_key", F.posexplode(G.polygon_parts(F.col("r_geom"))).alias("_i", "geom"))
    parts = parts.withColumn("part", F.concat_ws("#", F.col("r_key").cast("string"), F.col("_i").cast("string")))
    return _with_box(parts.select("r_key", "part", "geom"), "geom")


def _cell_shares(parts: DataFrame, cell: float, by: list[str]) -> DataFrame:
    """Per group and grid cell: the union's area and Euler-characteristic terms in that cell."""
    exploded = parts.withColumn("_c", F.explode(G.cells(F.col("geom"), cell)))
    grouped = exploded.groupBy(*by, F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy")).agg(
        F.collect_list("geom").alias("_g")
    )
    c = F.lit(float(cell))
    share = G.cell_share(F.col("_g"), F.col("cx") * c, F.col("cy") * c, (F.col("cx") + 1) * c, (F.col("cy") + 1) * c)
    return grouped.select(*by, "cx", "cy", share.alias("s"))


def _part_components(parts: DataFrame, cfg: AssessmentConfig) -> DataFrame:
    left = parts.select("part", "geom", "xmin", "ymin", "xmax", "ymax")
    right = parts.select(F.col("part").alias("r_part"), F.col("geom").alias("r_geom"),
                         F.col("xmin").alias("r_xmin"), F.col("ymin").alias("r_ymin"),
                         F.col("xmax").alias("r_xmax"), F.col("ymax").alias("r_ymax"))
    pairs = box_pairs(left, right, cfg.cell_size).filter(F.col("part") < F.col("r_part"))
    edges = pairs.filter(G.merges(F.col("geom"), F.col("r_geom"))).select(
        F.col("part").alias("u"), F.col("r_part").alias("v"))
    return connected_components(parts.select(F.col("part").alias("id")), edges)


def corridor_area(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Roads used, area of the dissolved corridor (overlaps once) and its number of polygons."""
    parts = _corridor_parts(inputs, cfg).persist()
    cell = cfg.cell_size * CORRIDOR_CELL_FACTOR
    area = _cell_shares(parts, cell, []).agg(F.coalesce(F.sum("s.area"), F.lit(0.0)).alias("corridor_area"))
    comps = _part_components(parts, cfg).agg(F.countDistinct("component").alias("parts"))
    used = usable_roads(inputs.roads).agg(F.count(F.lit(1)).alias("roads_used"))
    out = used.withColumn("_k", F.lit(1)).join(area.withColumn("_k", F.lit(1)), "_k").join(
        comps.withColumn("_k", F.lit(1)), "_k")
    return out.select("roads_used", "corridor_area", "parts")


def approx_corridor_area(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Corridor area summed over grid cells, each cell's buffers united independently."""
    parts = _corridor_parts(inputs, cfg)
    cell = cfg.cell_size * CORRIDOR_CELL_FACTOR * 4
    return _cell_shares(parts, cell, []).agg(F.coalesce(F.sum("s.area"), F.lit(0.0)).alias("corridor_area"))


def corridor_parts(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Each polygon of the dissolved corridor: area, holes, box and contributing road rows.

    Holes come from the Euler characteristic χ = polygons − holes, summed cell by cell as
    Σ χ(cell) − Σ χ(edge) + Σ χ(corner) over the closed grid, so a polygon of any size is
    measured without ever being assembled.
    """
    parts = _corridor_parts(inputs, cfg).persist()
    comp = _part_components(parts, cfg)
    labelled = parts.join(comp.withColumnRenamed("id", "part"), "part")
    cell = cfg.cell_size * CORRIDOR_CELL_FACTOR
    shares = _cell_shares(labelled, cell, ["component"]).groupBy("component").agg(
        F.sum("s.area").alias("area"),
        F.sum(F.col("s.chi") - F.col("s.left") - F.col("s.bottom") + F.col("s.corner")).alias("_chi"),
    )
    boxes = labelled.groupBy("component").agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )
    key_comp = labelled.groupBy("r_key").agg(F.min("component").alias("component"),
                                             F.countDistinct("component").alias("_n")).filter("_n = 1")
    road_rows = usable_roads(inputs.roads).select(F.xxhash64("geom", "width").alias("r_key"))
    roads = road_rows.join(key_comp, "r_key").groupBy("component").agg(F.count(F.lit(1)).alias("roads"))
    return shares.join(boxes, "component").join(roads, "component", "left").select(
        "area", (F.lit(1) - F.col("_chi")).cast("int").alias("holes"),
        "xmin", "ymin", "xmax", "ymax", F.coalesce("roads", F.lit(0)).cast("long").alias("roads"),
    )
