"""Studies of the planned routes: what dropping one would save, and what ground the corridor takes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.functions import money
from landtake.functions.codes import compound_code
from landtake.operators.corridor import corridor_pieces, usable_roads
from landtake.operators.lookups import register_side
from landtake.plans import ledgers as L
from landtake.plans.networks import CORRIDOR_CELL_FACTOR
from landtake.plans.prepare import corridor_tiles
from landtake.session import save_work
from landtake.sources.tables import Inputs

#: Areas that differ by less, in square metres, are the same.
SAME_AREA = 1e-6


def _only(code: Column) -> Column:
    """Aggregate: the one code that all rows carry; NULL if they carry several or one has none."""
    return F.when((F.min(code) == F.max(code)) & (F.count_if(code.isNull()) == 0), F.min(code))


def _pieces_by_route(inputs: Inputs, cfg: AssessmentConfig) -> DataFrame:
    """Road buffers whose ``r_key`` is the route that alone accounts for them, else NULL."""
    roads = usable_roads(inputs.roads)
    # The pieces are keyed by a hash of line and width; the route is looked up by the same one.
    routes = roads.groupBy(F.xxhash64("geom", "width").alias("r_key")).agg(_only(F.col("code")).alias("route"))
    pieces = corridor_pieces(inputs.roads, cfg.extra_width, cfg.integer_width)
    return pieces.join(routes, "r_key").drop("r_key").withColumnRenamed("route", "r_key")


def _land_savings(inputs: Inputs, asset: L.AssetClass, cfg: AssessmentConfig, pieces: DataFrame) -> DataFrame:
    """Per land parcel and route whose removal changes it: ``code, gone, area, sum_money`` saved."""
    full = L.land_ledger(inputs, asset, cfg, pieces, with_geometry=False, with_outline=True, with_cover=True)
    each = full.withColumn("code", F.explode(F.array_distinct(F.array_compact(F.col("cover.r_key")))))
    others = F.filter("cover", lambda road: ~road["r_key"].eqNullSafe(F.col("code")))
    each = each.withColumn("_others", others).withColumn("gone", F.size("_others") == 0)
    each = each.withColumn("_left", F.when(~F.col("gone"), G.area(G.clip(F.col("outline"), F.col("_others.r_geom")))))
    land_money = money.land_value(F.col("_left"), F.col("price"))
    owed = money.total(land_money, money.allowance(F.col("members"), land_money, cfg.allowance_rate))
    changed = F.col("gone") | (F.abs(F.col("area") - F.col("_left")) >= SAME_AREA)
    return each.filter(changed).select(
        "code", F.lit(asset.name).alias("class"), "gone",
        F.when(F.col("gone"), F.col("area")).otherwise(F.col("area") - F.col("_left")).alias("area"),
        F.when(F.col("gone"), F.col("sum_money")).otherwise(F.col("sum_money") - owed).alias("sum_money"))


def _house_savings(inputs: Inputs, cfg: AssessmentConfig, pieces: DataFrame) -> DataFrame:
    """Buildings of compounds that one route alone touches; they are saved whole or not at all."""
    footprints = inputs.house_footprints
    compounds = (
        L.hit_pairs(footprints, pieces, cfg)
        .groupBy(compound_code(F.col("num"), cfg.compound_prefix).alias("compound"))
        .agg(_only(F.col("r_key")).alias("code"))
        .filter(F.col("code").isNotNull())
    )
    compounds = save_work(compounds)
    houses = register_side(L.expand_compounds(compounds, inputs.house_register, cfg.compound_prefix), with_floor=True)
    priced = L.price_houses(houses, L.footprint_areas(footprints, houses.select("num")), inputs, cfg, with_geometry=False)
    return priced.withColumn("compound", compound_code(F.col("num"), cfg.compound_prefix)).join(compounds, "compound").select(
        "code", F.lit("house").alias("class"), F.lit(True).alias("gone"), "area", "sum_money")


def route_removal_savings(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """What dropping each road route would save in each asset class.

    The ledgers are not computed again for every route: only assets that a route's own buffers meet
    can change, and those are clipped again by the buffers that would stay. Ground that another
    route also covers saves nothing.
    """
    pieces = save_work(_pieces_by_route(inputs, cfg))
    saved = [_land_savings(inputs, c, cfg, pieces) for c in L.LAND_CLASSES] + [_house_savings(inputs, cfg, pieces)]
    sums = reduce(DataFrame.unionByName, saved).groupBy("code", "class").agg(
        F.count_if("gone").alias("assets"), F.sum("area").alias("area"), F.sum("sum_money").alias("sum_money"))
    codes = inputs.roads.filter(F.col("code").isNotNull()).select("code").distinct()
    every = codes.withColumn("class", F.explode(F.array(*map(F.lit, L.CLASSES))))
    return every.join(sums, ["code", "class"], "left").select(
        "code", "class", F.coalesce("assets", F.lit(0)).alias("assets"),
        F.coalesce("area", F.lit(0.0)).alias("area"), F.coalesce("sum_money", F.lit(0.0)).alias("sum_money"))


def corridor_land_balance(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Corridor ground covered by fields, ponds and buildings, and by no outline (``none``).

    Outlines need no number. The corridor is cut into tiles along a grid and every tile is balanced
    by itself, so ground under several outlines of a class counts once and no task sees the whole.
    """
    tiles = save_work(corridor_tiles(inputs, cfg.cell_size * CORRIDOR_CELL_FACTOR, cfg).select(
        F.struct("cx", "cy").alias("r_key"), F.col("geom").alias("r_geom"), F.inline(F.array(G.outline_box(F.col("geom"))))))
    tiles = tiles.withColumnsRenamed({side: f"r_{side}" for side in ("xmin", "ymin", "xmax", "ymax")})
    found = [
        L.hit_pairs(inputs.table(c.layer).select(F.lit(c.name).alias("num"), "geom"), tiles, cfg)
        for c in L.CLASSES.values()
    ]
    part = G.clip(F.col("geom"), F.array("r_geom"))
    covered = reduce(DataFrame.unionByName, found).select("r_key", F.col("num").alias("class"), part.alias("part")).groupBy("r_key", "class").agg(
        G.union_all(F.collect_set("part")).alias("ground"))
    covered = save_work(covered)
    by_class = covered.groupBy("class").agg(F.sum(G.area(F.col("ground"))).alias("area"))
    used = covered.groupBy("r_key").agg(G.area(G.union_all(F.collect_list("ground"))).alias("used"))
    whole = G.area(F.col("r_geom"))
    rest = tiles.join(used, "r_key", "left").agg(
        F.coalesce(F.sum(F.greatest(whole - F.coalesce("used", F.lit(0.0)), F.lit(0.0))), F.lit(0.0)).alias("area"),
        F.coalesce(F.sum(whole), F.lit(0.0)).alias("corridor"))
    areas = rest.select("corridor", F.explode(F.array(*map(F.lit, [*L.CLASSES, "none"]))).alias("class"),
                        F.col("area").alias("unused")).join(by_class, "class", "left")
    area = F.when(F.col("class") == "none", F.col("unused")).otherwise(F.coalesce("area", F.lit(0.0)))
    return areas.select("class", area.alias("area"), F.when(F.col("corridor") != 0, area / F.col("corridor")).alias("share"))
