"""The cadastral layers as they are once the road is built."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.plans import ledgers as L
from landtake.sources.tables import Inputs

#: Square metres; less than this is what rounding leaves of a parcel that is taken whole.
NOTHING_LEFT = 1e-6


def _by_outline(layer: DataFrame) -> DataFrame:
    """The layer with each outline's digest for a number, so that rows without a number are found too."""
    return layer.select(F.sha2("geom", 256).alias("num"), "geom")


def remaining_land(layer: DataFrame, pieces: DataFrame, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Rows of a parcel layer without the ground that the corridor takes: ``num, geom``.

    Every usable outline that shares area with the corridor is reduced, whatever its number. Rows that are taken
    whole are left out; all others keep their stored bytes, unusable and missing outlines included. Repeated rows
    stay repeated. An outline is cut against its buffers in one row, since what remains has all their edges.
    """
    hits = L.hit_pairs(_by_outline(layer), pieces, cfg)
    met = hits.groupBy("num").agg(F.first("geom").alias("outline"), F.collect_set("r_geom").alias("cover"))
    reduced = met.filter(G.area(G.clip(F.col("outline"), F.col("cover"))) > 0).select(
        F.col("num").alias("digest"), G.without(F.col("outline"), F.col("cover")).alias("rest"))
    drawn = layer.filter(F.col("geom").isNotNull()).withColumn("digest", F.sha2("geom", 256)).join(reduced, "digest", "left")
    kept = drawn.filter(F.col("rest").isNull() | (G.area(F.col("rest")) >= NOTHING_LEFT)).select("num", F.coalesce("rest", "geom").alias("geom"))
    return kept.unionByName(layer.filter(F.col("geom").isNull()).select("num", "geom"))


def remaining_buildings(inputs: Inputs, pieces: DataFrame, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Footprint rows that stand after the road is built: ``num, geom``, as stored.

    Footprints that meet the corridor go, and so do all buildings of their compounds, which are bought whole.
    """
    footprints = inputs.house_footprints
    met = L.hit_pairs(_by_outline(footprints), pieces, cfg).select(F.col("num").alias("digest")).distinct()
    compounds = L.touched_compound_codes(footprints, pieces, cfg)
    bought = L.expand_compounds(compounds, inputs.house_register, cfg.compound_prefix).select("num").distinct()
    standing = footprints.withColumn("digest", F.sha2("geom", 256)).join(met, "digest", "left_anti")
    return standing.join(bought, "num", "left_anti").select("num", "geom")


def remaining_layers(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> dict[str, DataFrame]:
    """The three layers after the acquisition, by name."""
    pieces = L.pieces_for(inputs, cfg)
    land = {c.layer: remaining_land(inputs.table(c.layer), pieces, cfg) for c in L.LAND_CLASSES}
    return land | {L.HOUSE.layer: remaining_buildings(inputs, pieces, cfg)}


def measured(layer: DataFrame, name: str) -> DataFrame:
    """Rows of a layer with its name and each usable outline's area: ``layer, num, geom, area``."""
    area = F.when(G.is_usable_polygon(F.col("geom")), G.area(F.col("geom")))
    return layer.select(F.lit(name).alias("layer"), "num", "geom", area.alias("area"))
