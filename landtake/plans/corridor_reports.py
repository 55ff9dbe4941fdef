"""Spatial reviews around the corridor: what it touches, how much, and what it leaves behind."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake import schemas
from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.operators import layers
from landtake.operators.corridor import radius, usable_roads
from landtake.operators.grid import candidate_pairs
from landtake.plans import ledgers as L
from landtake.plans.totals import LedgerSet
from landtake.sources.tables import Inputs


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def measured_buffers(roads: DataFrame) -> DataFrame:
    """Centre-line length and buffer area of every road row, from roads with their ``buffer``."""
    return roads.select("road_id", "code", "width", G.length(F.col("geom")).alias("length"), G.area(F.col("buffer")).alias("buffer_area"))


def _outline_hits(layer: DataFrame, pieces: DataFrame, cfg: AssessmentConfig) -> DataFrame:
    """Per (num, usable outline) meeting the corridor: the clipped area inside it."""
    hits = L.hit_pairs(layer, pieces, cfg)
    grouped = hits.groupBy("num", "geom").agg(F.collect_list("r_geom").alias("_cover"))
    return grouped.select("num", "geom", G.area(G.clip(F.col("geom"), F.col("_cover"))).alias("inside"))


def corridor_hits(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                  pieces: DataFrame | None = None) -> DataFrame:
    """Numbers in all three layers with an outline meeting the corridor, and whether only by contact."""
    pieces = pieces if pieces is not None else L.pieces_for(inputs, cfg)
    parts = []
    for name in schemas.LAYERS:
        parts.append(
            _outline_hits(inputs.table(name), pieces, cfg)
            .groupBy("num")
            .agg((F.max("inside") <= 0).alias("contact_only"))
            .select(F.lit(name).alias("layer"), "num", "contact_only")
        )
    return _union(parts)


def house_clip_area(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                    pieces: DataFrame | None = None) -> DataFrame:
    """Touched footprints with one outline: whole area and the part inside the corridor."""
    pieces = pieces if pieces is not None else L.pieces_for(inputs, cfg)
    fp = inputs.house_footprints
    hits = _outline_hits(fp, pieces, cfg)
    single = layers.single_outline(layers.present(fp).join(hits.select("num"), "num", "left_semi")).filter(
        ~F.col("conflict")
    )
    return hits.join(single.select("num", F.col("geom").alias("_g")), "num").filter(
        F.col("geom") == F.col("_g")
    ).select("num", G.area(F.col("geom")).alias("area"), F.col("inside").alias("inside_area"))


def near_miss_parcels(inputs: Inputs, d: float = 5.0, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Numbers whose usable outlines all miss the corridor but lie within distance ``d`` of it."""
    base = L.pieces_for(inputs, cfg)
    # The buffer's arcs are polygons that lie up to half a percent inside the true distance.
    reach = G.buffer(F.col("r_geom"), F.lit(1.01 * d))
    widened = base.withColumn("r_reach", reach)
    parts = []
    for name in schemas.LAYERS:
        outlines = layers.usable_outlines(inputs.table(name)).select("num", "geom", "xmin", "ymin", "xmax", "ymax")
        pairs = candidate_pairs(outlines, widened, cfg.cell_size, right_geom="r_reach",
                                broadcast_limit_bytes=cfg.broadcast_limit_bytes, margin=1.01 * d)
        dist = pairs.select("num", G.distance(F.col("geom"), F.col("r_geom")).alias("distance"))
        parts.append(
            dist.groupBy("num").agg(F.min("distance").alias("distance"))
            .filter((F.col("distance") > 0) & (F.col("distance") <= d))
            .select(F.lit(name).alias("layer"), "num", "distance")
        )
    return _union(parts)


def _land_rows(ls: LedgerSet, columns: list[str]) -> DataFrame:
    return ls.get("field").select(F.lit("field").alias("class"), *columns).unionByName(
        ls.get("pond").select(F.lit("pond").alias("class"), *columns)
    )


def clipped_parts(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                  pieces: DataFrame | None = None, with_cover: bool = False) -> DataFrame:
    """Touched land parcels of both classes with outline and clipped part; ``with_cover`` adds the buffers meeting them."""
    pieces = pieces if pieces is not None else L.pieces_for(inputs, cfg)
    parts = []
    for c in L.LAND_CLASSES:
        parts.append(L.clip_parcels(inputs.table(c.layer), pieces, cfg, with_cover=with_cover).select(
            F.lit(c.name).alias("class"), "num", "outline", "geom", "area", *(["cover"] if with_cover else [])))
    return _union(parts)


def clipped_parcel_layer(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """The taken part of each touched land parcel as a multipolygon layer (empty on contact)."""
    return clipped_parts(inputs, cfg).select("class", "num", "geom", "area")


def parcel_remnants(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Whole, taken and remaining area of each touched land parcel, and the share taken."""
    c = clipped_parts(inputs, cfg).withColumn("parcel_area", G.area(F.col("outline")))
    return c.select(
        "class", "num", "parcel_area",
        F.col("area").alias("taken_area"),
        (F.col("parcel_area") - F.col("area")).alias("remnant_area"),
        F.when(F.col("parcel_area") != 0, F.col("area") / F.col("parcel_area")).alias("taken_share"),
    )


def severed_parcels(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Land parcels the corridor cuts into two or more remaining pieces."""
    rest = clipped_parts(inputs, cfg, with_cover=True).select(
        "class", "num", G.remainder(F.col("outline"), F.col("cover.r_geom")).alias("r"))
    return rest.filter(F.col("r.pieces") >= 2).select(
        "class", "num", F.col("r.pieces").alias("pieces"), F.col("r.area").alias("remnant_area"),
        F.col("r.smallest").alias("smallest_piece"),
    )


def crossing_overlap_area(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Per land ledger row: distinct roads meeting it, summed per-road clipped area, ledger area."""
    pieces = L.pieces_for(inputs, cfg)
    parts = []
    for c in L.LAND_CLASSES:
        layer = inputs.table(c.layer)
        hits = L.hit_pairs(layer, pieces, cfg).persist(StorageLevel.MEMORY_AND_DISK)
        # A pair found in several grid cells counts once.
        shares = hits.select("num", "r_key", G.intersection_area(F.col("geom"), F.col("r_geom")).alias("share"))
        per_road = shares.groupBy("num", "r_key").agg(F.max("share").alias("share"))
        summed = per_road.groupBy("num").agg(F.count(F.lit(1)).alias("roads"), F.sum("share").alias("per_road_area"))
        parts.append(L.clip_parcels(layer, pieces, cfg, hits=hits).join(summed, "num").select(
            F.lit(c.name).alias("class"), "num", "roads", "per_road_area", "area"))
    return _union(parts)


def road_impact_by_code(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Per road code: segments, length, and what that code's own corridor touches and takes."""
    roads = inputs.roads
    summary = roads.groupBy("code").agg(
        F.count(F.lit(1)).alias("segments"),
        F.coalesce(F.sum(G.length(F.col("geom"))), F.lit(0.0)).alias("length"),
    )
    pieces = (
        usable_roads(roads).select("code", "geom", "width").dropDuplicates(["code", "geom", "width"])
        .select(
            "code",
            F.xxhash64("code", "geom", "width").alias("r_key"),
            G.buffer(F.col("geom"), radius("width", cfg.extra_width, cfg.integer_width)).alias("r_geom"),
        )
        .withColumn("_i", G.info(F.col("r_geom")))
        .filter(~F.col("_i.empty"))
        .select("code", "r_key", "r_geom", F.col("_i.xmin").alias("r_xmin"), F.col("_i.ymin").alias("r_ymin"),
                F.col("_i.xmax").alias("r_xmax"), F.col("_i.ymax").alias("r_ymax"))
    )
    parts = []
    for name, label in (("field_parcels", "fields"), ("pond_parcels", "ponds"), ("house_footprints", "buildings")):
        outlines = layers.usable_outlines(inputs.table(name)).select("num", "geom", "xmin", "ymin", "xmax", "ymax")
        pairs = candidate_pairs(outlines, pieces, cfg.cell_size, broadcast_limit_bytes=cfg.broadcast_limit_bytes)
        hits = pairs.filter(G.intersects(F.col("geom"), F.col("r_geom")))
        per_outline = hits.groupBy("code", "num", "geom").agg(F.collect_list("r_geom").alias("_cover"))
        if label != "buildings":
            per_outline = per_outline.withColumn("_a", G.area(G.clip(F.col("geom"), F.col("_cover"))))
        else:
            per_outline = per_outline.withColumn("_a", F.lit(0.0))
        parts.append(per_outline.select("code", F.lit(label).alias("_layer"), "num", "_a"))
    touched = _union(parts)
    per_code = touched.groupBy("code").agg(
        *[F.countDistinct(F.when(F.col("_layer") == lbl, F.col("num"))).alias(lbl) for lbl in ("fields", "ponds", "buildings")],
        F.coalesce(F.sum(F.when(F.col("_layer") != "buildings", F.col("_a"))), F.lit(0.0)).alias("land_area"),
    )
    # NULL codes form one group on both sides, so join null-safely.
    joined = summary.join(per_code, summary["code"].eqNullSafe(per_code["code"]), "left")
    return joined.select(
        summary["code"], "segments", "length",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("fields", "ponds", "buildings")],
        F.coalesce(F.col("land_area"), F.lit(0.0)).alias("land_area"),
    )


def placed_assets(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Ledger rows at the centroid of their whole outline: ``id, area, sum_money, x, y``."""
    pieces = L.pieces_for(inputs, cfg).persist()
    land = [
        L.land_ledger(inputs, c, cfg, pieces, with_geometry=False, with_outline=True)
        .select("id", "area", "sum_money", F.col("outline").alias("_shape"))
        for c in L.LAND_CLASSES
    ]
    house = L.house_ledger(inputs, cfg, pieces, with_geometry=True).select(
        "id", "area", "sum_money", F.when(G.is_usable_polygon(F.col("geom")), F.col("geom")).alias("_shape")
    )
    rows = _union(land + [house]).filter(F.col("_shape").isNotNull())
    placed = rows.withColumn("_c", G.centroid(F.col("_shape"))).filter(F.col("_c").isNotNull())
    return placed.select("id", "area", "sum_money", F.col("_c.x").alias("x"), F.col("_c.y").alias("y"))


def compensation_grid_cells(inputs: Inputs, cell: float = 1000.0,
                            cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Ledger rows, area and money per square cell, placed by the centroid of the whole outline."""
    return placed_assets(inputs, cfg).groupBy(
        F.floor(F.col("x") / F.lit(float(cell))).alias("cell_x"),
        F.floor(F.col("y") / F.lit(float(cell))).alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("assets"), F.sum("area").alias("area"), F.sum("sum_money").alias("sum_money"))


def widened_corridor_cost(inputs: Inputs, extras: tuple[float, ...] = (0.0, 2.0, 4.0, 6.0),
                          cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Ledger totals per class if every road were ``e`` metres wider, for each ``e``."""
    from dataclasses import replace

    parts = []
    for e in extras:
        ls = LedgerSet(inputs, replace(cfg, extra_width=float(e)))
        rows = ls.all_rows(["area", "sum_money"])
        parts.append(
            rows.groupBy("class").agg(
                F.count(F.lit(1)).alias("assets"), F.sum("area").alias("area"), F.sum("sum_money").alias("sum_money")
            ).withColumn("extra", F.lit(float(e)))
        )
    got = _union(parts)
    grid = inputs.spark.createDataFrame(
        [(c, float(e)) for e in extras for c in ("field", "pond", "house")], "class string, extra double"
    )
    return grid.join(got, ["class", "extra"], "left").select(
        "class", "extra", F.coalesce("assets", F.lit(0)).cast("long").alias("assets"), "area", "sum_money"
    )
