"""Strip lists: which parcels and buildings lie in a road's way, and from which to which metre of it."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.operators import layers
from landtake.operators.corridor import radius, road_buffers, usable_roads
from landtake.plans import ledgers as L
from landtake.sources.tables import Inputs

COLUMNS = ["road_id", "code", "class", "num", "from_m", "to_m", "distance"]
CONTACT = 1e-6  # metres by which an outline may miss the corridor and still touch it


def _own_buffers(roads: DataFrame, cfg: AssessmentConfig) -> DataFrame:
    """Every road's own buffer as the right side of a grid join; its key holds the road itself."""
    reach = radius("width", cfg.extra_width, cfg.integer_width) + CONTACT
    road = F.struct("road_id", "code", F.col("geom").alias("line"), reach.alias("reach"))
    rows = road_buffers(usable_roads(roads), cfg.extra_width, cfg.integer_width).select(road.alias("r_key"), F.col("buffer").alias("r_geom"))
    box = F.inline(F.array(G.outline_box(F.col("r_geom")))).alias("r_xmin", "r_ymin", "r_xmax", "r_ymax")
    return rows.select("r_key", "r_geom", box).filter(F.col("r_xmin").isNotNull())


def road_chainage_list(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """One row per road and asset whose outline meets that road's own buffer: ``COLUMNS``.

    ``from_m`` and ``to_m`` bound the points of the centre line within half the road's width of the outline, as
    distances along it from its first point. Numbers with several different outlines, or one that isn't a valid
    polygon, are left out; a road digitised twice lists its assets under both ids.
    """
    pieces = _own_buffers(inputs.roads, cfg)
    parts = []
    for asset in L.CLASSES.values():
        layer = inputs.outlines(asset.layer)
        boxed = layers.is_boxed(layer)
        met = L.hit_pairs(layer.filter(~F.col("conflict")) if boxed else layer, pieces, cfg)
        # Pairs that share several grid cells, and repeated outlines, count once.
        met = met.select("num", "geom", "r_key").dropDuplicates()
        if not boxed:
            met = met.persist(StorageLevel.MEMORY_AND_DISK)
            rows = layers.present(layer).join(met.select("num"), "num", "left_semi")
            met = met.join(layers.single_outline(rows).filter(~F.col("conflict")).select("num"), "num", "left_semi")
        stretch = F.inline(F.array(G.chainage(F.col("r_key.line"), F.col("geom"), F.col("r_key.reach"))))
        parts.append(met.select("r_key.road_id", "r_key.code", F.lit(asset.name).alias("class"), "num", stretch))
    return reduce(DataFrame.unionByName, parts).select(*COLUMNS)


def in_road_order(strips: DataFrame) -> DataFrame:
    """Each road's assets side by side, by ``from_m``; a road with very many may go on in the next file."""
    order = ["road_id", "from_m", "class", "num"]
    return strips.repartitionByRange(*order).sortWithinPartitions(*order)
