"""Strip lists: worked distances along the village's roads, and made-up outlines against a walk in small steps."""

import math
import random

import pytest
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.plans.chainage import COLUMNS, in_road_order, road_chainage_list

import village
from wkb import box, box_ring, linestring, multipolygon

CFG = AssessmentConfig(cell_size=50.0)


def test_village_strips(spark):
    # A second outline of F007 and a copy of road 1 are made up for the test.
    inputs = village.inputs(spark, roads=[*village.ROADS, (3, *village.ROADS[0][1:])],
                            field_parcels=[*village.FIELD_PARCELS, ("F007", box(500, 500, 510, 510)), village.FIELD_PARCELS[0]])
    strips = in_road_order(road_chainage_list(inputs, CFG))
    assert strips.columns == COLUMNS
    rows = strips.collect()
    found = {(r["road_id"], r["class"], r["num"]): (r["from_m"], r["to_m"], r["distance"]) for r in rows}
    assert len(found) == len(rows)
    assert found[1, "field", "F001"] == pytest.approx((5, 25, 0), abs=1e-4)
    assert found[1, "field", "F003"] == pytest.approx((27, 38, 4), abs=1e-4)  # 4 m aside, so 3 m before and after
    assert found[2, "field", "F002"] == pytest.approx((86, 114, 0), abs=1e-4)  # counted from the southern end
    assert found[2, "pond", "P001"] == pytest.approx((120 - 4, 130 + 4, 0), abs=1e-4)
    assert found[1, "house", "H0000101"] == pytest.approx((6, 24, 3), abs=1e-4)
    assert not any(num == "F007" for _, _, num in found)
    assert {k[1:]: v for k, v in found.items() if k[0] == 1} == {k[1:]: v for k, v in found.items() if k[0] == 3}


def test_against_a_walk_along_the_line(spark):
    rng = random.Random(5)
    rows, steps = [], []
    for case in range(40):
        points = [(rng.uniform(0, 60), rng.uniform(0, 60)) for _ in range(rng.randint(2, 5))]
        x, y = rng.uniform(0, 50), rng.uniform(0, 50)
        outline = multipolygon([box_ring(x, y, x + 20, y + 15), box_ring(x + 4, y + 4, x + 16, y + 11)[::-1]], [box_ring(x + 25, y, x + 30, y + 5)])
        rows.append((case, linestring(*points), outline, rng.uniform(0.5, 4)))
        walked = 0.0
        for (ax, ay), (bx, by) in zip(points, points[1:]):
            length = math.dist((ax, ay), (bx, by))
            for k in range(int(length / 0.05) + 1):
                t = k * 0.05 / length
                at = (ax + (bx - ax) * t, ay + (by - ay) * t)
                steps.append((case, walked + k * 0.05, linestring(at, at)))
            walked += length
    cases = spark.createDataFrame(rows, "case int, line binary, outline binary, reach double")
    village.inputs(spark)  # registers the geometry functions
    got = {r["case"]: r["c"] for r in cases.select("case", G.chainage("line", "outline", "reach").alias("c")).collect()}
    near = spark.createDataFrame(steps, "case int, at double, point binary").join(cases, "case").filter(
        G.distance(F.col("point"), F.col("outline")) <= F.col("reach"))
    walk = {r["case"]: (r["lo"], r["hi"]) for r in near.groupBy("case").agg(F.min("at").alias("lo"), F.max("at").alias("hi")).collect()}
    assert len(walk) > 15
    for case, (low, high) in walk.items():
        assert low - 0.051 <= got[case]["from_m"] <= low + 1e-9 and high - 1e-9 <= got[case]["to_m"] <= high + 0.051


def test_no_roads_or_layers(spark):
    assert road_chainage_list(village.inputs(spark, roads=[]), CFG).count() == 0
    nothing = [(9, None, None, 5.0), (10, "X", linestring((0, 0), (5, 0)), 0.0)]
    assert road_chainage_list(village.inputs(spark, roads=nothing), CFG).count() == 0
