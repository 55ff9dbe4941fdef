"""Compensation ledgers: which assets the road corridor takes, and what each is owed.

Land (fields and ponds) is paid on the part of the parcel inside the corridor. Houses are paid
on the whole footprint times storeys, for every registered building of a compound in which at
least one footprint touches the corridor. Every ledger row carries a household allowance of
1% of the asset value per household member.

The corridor is the union of all road buffers, but it is never built as one geometry: for a
parcel, ``P ∩ ⋃ buffers = P ∩ ⋃ (buffers that meet P)``, so each parcel is clipped against only
the few buffers the grid join finds for it, and a very large one tile by tile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.functions import money
from landtake.functions.codes import compound_code
from landtake.operators import layers
from landtake.operators.corridor import corridor_pieces, stored_pieces
from landtake.operators.grid import candidate_pairs, occupied_windows, within_windows
from landtake.operators.lookups import enrich, register_side
from landtake.sources.tables import Inputs

LAND_COLUMNS = [
    "num", "type", "price", "type_name", "area_money", "members_price", "sum_money", "area",
    "id", "owner_name", "members", "phone", "address",
]

HOUSE_COLUMNS = [
    "num", "type", "floor", "price", "type_name", "area_money", "members_price", "sum_money",
    "area", "id", "owner_name", "members", "phone", "address",
]

# Outlines whose box is larger than a tile of so many grid cells squared are clipped tile by tile.
TILE_CELLS = 16


@dataclass(frozen=True)
class AssetClass:
    """Table names of one asset class."""

    name: str
    layer: str
    register: str
    tariffs: str


FIELD = AssetClass("field", "field_parcels", "field_register", "field_types")
POND = AssetClass("pond", "pond_parcels", "pond_register", "pond_types")
HOUSE = AssetClass("house", "house_footprints", "house_register", "house_types")
LAND_CLASSES = (FIELD, POND)
CLASSES = {"field": FIELD, "pond": POND, "house": HOUSE}


def hit_pairs(layer: DataFrame, pieces: DataFrame, cfg: AssessmentConfig) -> DataFrame:
    """(layer row, road buffer) pairs whose geometries meet, for usable outlines only.

    Columns: ``num, geom, r_key, r_geom`` and the outline's box, ``xmin .. ymax``. A pair whose boxes share several grid cells appears
    once per cell; aggregate by key downstream. Of a boxed layer only the ground near the pieces is read.
    """
    if layers.is_boxed(layer):
        layer = within_windows(layer, occupied_windows(pieces))
    pairs = candidate_pairs(layers.boxed_outlines(layer), pieces, cfg.cell_size,
                            broadcast_limit_bytes=cfg.broadcast_limit_bytes)
    return pairs.filter(G.outline_meets(F.col("geom"), F.col("r_geom"))).select(
        "num", "geom", "r_key", "r_geom", "xmin", "ymin", "xmax", "ymax"
    )


def pieces_for(inputs: Inputs, cfg: AssessmentConfig) -> DataFrame:
    """The distinct road buffers, as stored if they are up to date and of the same width."""
    if (cfg.extra_width, cfg.integer_width) == (0.0, False):
        stored = inputs.derived("road_buffers", "roads")
        if stored is not None:
            return stored_pieces(stored)
    return corridor_pieces(inputs.roads, cfg.extra_width, cfg.integer_width)


def _tiles(cfg: AssessmentConfig, size: float) -> Column:
    """Tiles in which a buffer and a very large outline may meet; one NULL for all other outlines."""
    span = (F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin"))
    inside = F.filter(G.cells(F.col("r_geom"), size), lambda t: (
        t["cx"].between(F.floor(F.col("xmin") / size), F.floor(F.col("xmax") / size))
        & t["cy"].between(F.floor(F.col("ymin") / size), F.floor(F.col("ymax") / size))))
    return F.when(span > size * size, inside).otherwise(F.array(F.lit(None).cast("struct<cx: bigint, cy: bigint>")))


def covered_parts(hits: DataFrame, cfg: AssessmentConfig) -> DataFrame:
    """The part of each outline, or of each tile of a very large one, with the buffers that meet it.

    ``hits`` are ``hit_pairs``. Returns ``num, outline, part, cover``: no row gathers the buffers of more than
    ``TILE_CELLS`` by ``TILE_CELLS`` grid cells, unless a small outline touches them all.
    """
    size = cfg.cell_size * TILE_CELLS
    covered = hits.withColumn("tile", F.explode(_tiles(cfg, size))).groupBy("num", "tile").agg(
        F.first("geom").alias("outline"), F.collect_set("r_geom").alias("cover"))
    x, y = F.col("tile.cx") * size, F.col("tile.cy") * size
    part = F.when(F.col("tile").isNull(), F.col("outline")).otherwise(G.clip_box(F.col("outline"), x, y, x + size, y + size))
    return covered.select("num", "outline", part.alias("part"), "cover")


def clip_parcels(layer: DataFrame, pieces: DataFrame, cfg: AssessmentConfig,
                 kept: list[DataFrame] | None = None, with_cover: bool = False,
                 hits: DataFrame | None = None, known: DataFrame | None = None) -> DataFrame:
    """One row per touched parcel number: ``num, outline, geom`` (clipped), ``area``.

    ``with_cover`` adds ``cover``, the road buffers that meet the outline as structs of ``r_key`` and ``r_geom``;
    they are then gathered in one row. Without it, very large outlines are clipped tile by tile. Outlines that
    declare another coordinate system than ``cfg.srid`` are left out.

    A number is dropped when its rows carry two different outlines. Boxed layers tell so themselves; of others only
    numbers that touch the corridor are checked, so the whole layer is never shuffled by number. The cached
    table of touched parcels is added to ``kept``, for callers that release it. ``hits`` are the layer's
    ``hit_pairs``, where the caller has them already. ``known`` are all rows to check for different outlines, where
    ``layer`` is only some of them.
    """
    checked = layers.is_boxed(layer)
    if checked:
        layer = layer.filter(~F.col("conflict"))
    # Touched parcels are a small share of the layer; keeping them once spares a second spatial
    # join for the conflict check.
    declared = G.declared_srid(F.col("geom"))
    hits = hits if hits is not None else hit_pairs(layer, pieces, cfg)
    hits = hits.filter((declared == 0) | (declared == cfg.srid))
    if with_cover:
        grouped = hits.groupBy("num").agg(F.first("geom").alias("outline"), F.collect_set(F.struct("r_key", "r_geom")).alias("cover"))
        clipped = grouped.withColumn("geom", G.clip(F.col("outline"), F.col("cover.r_geom")))
    else:
        parts = covered_parts(hits, cfg).select("num", "outline", G.clip(F.col("part"), F.col("cover")).alias("part"))
        parts = parts.groupBy("num").agg(F.first("outline").alias("outline"), F.collect_list("part").alias("parts"))
        whole = F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(G.as_multipolygon(G.union_all(F.col("parts"))))
        clipped = parts.select("num", "outline", whole.alias("geom"))
    if checked:
        return clipped.withColumn("area", G.area(F.col("geom")))
    clipped = clipped.persist(StorageLevel.MEMORY_AND_DISK)
    if kept is not None:
        kept.append(clipped)
    single = (
        layers.single_outline(layers.present(layer if known is None else known).join(clipped.select("num"), "num", "left_semi"))
        .filter(~F.col("conflict"))
        .select("num")
    )
    return clipped.join(single, "num", "left_semi").withColumn("area", G.area(F.col("geom")))


def land_ledger(inputs: Inputs, asset: AssetClass = FIELD,
                cfg: AssessmentConfig = AssessmentConfig(), pieces: DataFrame | None = None,
                with_geometry: bool = True, with_outline: bool = False, with_cover: bool = False,
                kept: list[DataFrame] | None = None, layer: DataFrame | None = None,
                known: DataFrame | None = None) -> DataFrame:
    """Ledger of every parcel of a land class the corridor touches (fields or ponds).

    Columns are ``LAND_COLUMNS`` and, with ``with_geometry``, ``geom``: the clipped part as a
    multipolygon, empty when the parcel only touches the corridor. ``with_outline`` adds the whole
    outline, ``with_cover`` the buffers that meet it. ``kept`` collects cached tables. ``layer`` takes the
    place of the class's whole layer, and ``known`` tells which other rows its numbers have (see ``clip_parcels``).
    """
    pieces = pieces if pieces is not None else pieces_for(inputs, cfg)
    layer = inputs.outlines(asset.layer) if layer is None else layer
    clipped = clip_parcels(layer, pieces, cfg, kept, with_cover, known=known)
    joined = enrich(
        clipped.join(register_side(inputs.table(asset.register)), "num", "left"),
        inputs.table(asset.tariffs),
        inputs.owners,
    )
    area_money = money.land_value(F.col("area"), F.col("price"))
    priced = (
        joined.withColumn("area_money", area_money)
        .withColumn("members_price", money.allowance(F.col("members"), F.col("area_money"),
                                                     cfg.allowance_rate))
        .withColumn("sum_money", money.total(F.col("area_money"), F.col("members_price")))
        .withColumnRenamed("t_type", "type")
        .withColumnRenamed("o_id", "id")
    )
    cols = LAND_COLUMNS + (["geom"] if with_geometry else []) + (["outline"] if with_outline else [])
    cols += ["cover"] if with_cover else []
    return priced.select(*cols)


def touched_footprints(footprints: DataFrame, pieces: DataFrame, cfg: AssessmentConfig) -> DataFrame:
    """Distinct numbers of footprint rows whose usable outline meets the corridor."""
    return hit_pairs(footprints, pieces, cfg).select("num").distinct()


def touched_compound_codes(footprints: DataFrame, pieces: DataFrame,
                           cfg: AssessmentConfig) -> DataFrame:
    """Distinct compound codes of touched footprints, with the touched building count."""
    return (
        touched_footprints(footprints, pieces, cfg)
        .groupBy(compound_code(F.col("num"), cfg.compound_prefix).alias("compound"))
        .agg(F.count(F.lit(1)).alias("touched_buildings"))
    )


def expand_compounds(compounds: DataFrame, register: DataFrame, prefix_len: int = 6) -> DataFrame:
    """Register rows whose compound code is one of ``compounds.compound`` (a semi-join)."""
    return register.join(
        compounds.select("compound"),
        compound_code(register["num"], prefix_len) == F.col("compound"),
        "left_semi",
    )


def footprint_areas(footprints: DataFrame, nums: DataFrame) -> DataFrame:
    """Whole-footprint area per requested number: NULL when missing, conflicting or unusable."""
    rows = layers.present(footprints).join(nums, "num", "left_semi")
    single = layers.single_outline(rows)
    usable = G.is_usable_polygon(F.col("geom"))
    return single.select(
        "num",
        F.col("geom"),
        F.when(F.col("geom").isNotNull() & usable, G.area(F.col("geom"))).alias("area"),
    )


def price_houses(houses: DataFrame, areas: DataFrame, inputs: Inputs,
                 cfg: AssessmentConfig = AssessmentConfig(), with_geometry: bool = True) -> DataFrame:
    """Prices register rows (``register_side`` form with floor) given ``num, geom, area``."""
    joined = enrich(houses.join(areas, "num", "left"), inputs.house_types, inputs.owners)
    priced = (
        joined.withColumn("area_money",
                          money.building_value(F.col("area"), F.col("floor"), F.col("price")))
        .withColumn("members_price", money.allowance(F.col("members"), F.col("area_money"),
                                                     cfg.allowance_rate))
        .withColumn("sum_money", money.total(F.col("area_money"), F.col("members_price")))
        .withColumnRenamed("t_type", "type")
        .withColumnRenamed("o_id", "id")
    )
    cols = HOUSE_COLUMNS + (["geom"] if with_geometry else [])
    return priced.select(*cols)


def house_ledger(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                 pieces: DataFrame | None = None, with_geometry: bool = True) -> DataFrame:
    """Ledger of every registered building in a compound the corridor touches.

    Columns are ``HOUSE_COLUMNS`` and, with ``with_geometry``, ``geom``: the whole footprint.
    """
    pieces = pieces if pieces is not None else pieces_for(inputs, cfg)
    footprints = inputs.house_footprints
    compounds = touched_compound_codes(inputs.outlines("house_footprints"), pieces, cfg)
    houses = register_side(expand_compounds(compounds, inputs.house_register, cfg.compound_prefix),
                           with_floor=True)
    areas = footprint_areas(footprints, houses.select("num"))
    return price_houses(houses, areas, inputs, cfg, with_geometry)


def ledger(inputs: Inputs, asset: str, cfg: AssessmentConfig = AssessmentConfig(),
           pieces: DataFrame | None = None, with_geometry: bool = False,
           kept: list[DataFrame] | None = None) -> DataFrame:
    """The ledger of one asset class by name: 'field', 'pond' or 'house'."""
    if asset == "house":
        return house_ledger(inputs, cfg, pieces, with_geometry)
    return land_ledger(inputs, CLASSES[asset], cfg, pieces, with_geometry, kept=kept)
