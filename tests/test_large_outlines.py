"""Outlines that span many grid tiles are clipped tile by tile, with the same result."""

import pytest
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.plans import ledgers

import village
from wkb import box, linestring, multipolygon

CFG = AssessmentConfig(cell_size=50.0)
SIDE = 3900.0


def test_outline_over_a_whole_network(spark):
    # A made-up network of crossing and slanting roads, and one outline with a hole that holds most of it.
    lines = [linestring((i * 190.0, -50), (i * 190.0 + 60, SIDE + 50)) for i in range(22)] + [linestring((-50, i * 210.0), (SIDE + 50, i * 210.0)) for i in range(19)]
    roads = [(i, "X1", line, 6.0 + i % 3) for i, line in enumerate(lines)]
    hole = [(1000, 1000), (1000, 1500), (1700, 1500), (1700, 1000), (1000, 1000)]
    large = multipolygon([[(0, 0), (SIDE, 0), (SIDE, SIDE), (0, SIDE), (0, 0)], hole])
    inputs = village.inputs(spark, roads=roads, field_parcels=[("F001", large), ("F002", box(10, 10, 400, 60))])
    pieces = ledgers.pieces_for(inputs, CFG)
    layer = inputs.field_parcels

    parts = ledgers.covered_parts(ledgers.hit_pairs(layer, pieces, CFG), CFG).withColumn("buffers", F.size("cover")).cache()
    assert parts.filter("num = 'F001'").count() == 25  # five tiles of 800 m each way
    assert parts.agg(F.max("buffers")).first()[0] <= 12 < len(roads)

    tiled = {r["num"]: r for r in ledgers.clip_parcels(layer, pieces, CFG).collect()}
    whole = {r["num"]: r for r in ledgers.clip_parcels(layer, pieces, CFG, with_cover=True).collect()}
    assert tiled["F002"]["area"] == whole["F002"]["area"]
    assert tiled["F001"]["area"] == pytest.approx(whole["F001"]["area"], rel=1e-12)
    both = spark.createDataFrame([(tiled["F001"]["geom"], whole["F001"]["geom"])], "a binary, b binary")
    shape = both.select(G.info(F.col("a")).alias("a"), G.info(F.col("b")).alias("b"), G.intersection_area(F.col("a"), F.col("b")).alias("shared")).first()
    assert shape["a"]["valid"] and (shape["a"]["parts"], shape["a"]["holes"]) == (shape["b"]["parts"], shape["b"]["holes"])
    assert shape["shared"] == pytest.approx(whole["F001"]["area"], rel=1e-12)
