"""What remains of parcels and buildings, on the made-up village with some odd rows."""

import pytest
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.plans import cadastre
from landtake.plans import ledgers as L

import village
from wkb import box, linestring

CFG = AssessmentConfig(cell_size=50.0)
ODD = [
    (None, box(22, 0, 28, 10)), ("twice", box(22, 0, 28, 10)), ("twice", box(22, 0, 28, 10)), ("gone", box(1, -4, 5, 4)),
    ("contact", box(30, -15, 40, -5)), ("none", None), (None, None), ("line", linestring((0, 0), (9, 9))),
]


def test_remaining_layers(spark):
    fields = village.FIELD_PARCELS + ODD
    inputs = village.inputs(spark, field_parcels=fields)
    left = cadastre.remaining_layers(inputs, CFG)
    rows = cadastre.measured(left["field_parcels"], "field_parcels").collect()
    assert len(rows) == len(fields) - 1 and "gone" not in {r.num for r in rows}
    area = {r.num: r.area for r in rows if r.num}
    assert area["F001"] == pytest.approx(150) and area["F002"] == pytest.approx(400 - 280) and area["F009"] == pytest.approx(100)
    assert [r.area for r in rows if r.num == "twice"] == pytest.approx([30, 30])
    assert sorted((r.area or 0) for r in rows if r.num is None) == pytest.approx([0, 30])
    stored = {num: geom for num, geom in fields}
    for num in ("contact", "none", "line", "F009"):
        assert [r.geom and bytes(r.geom) for r in rows if r.num == num] == [stored[num] and bytes(stored[num])]
    assert area["none"] is None and area["line"] is None
    # Buildings of a touched compound go with it.
    assert {r.num for r in left["house_footprints"].collect()} == {"H0000301", "H0000401"}
    again = L.hit_pairs(left["field_parcels"], L.pieces_for(inputs, CFG), CFG)
    assert again.filter(G.intersection_area(F.col("geom"), F.col("r_geom")) > 1e-6).count() == 0


def test_without_roads_all_stays(spark):
    inputs = village.inputs(spark, roads=[])
    left = cadastre.remaining_layers(inputs, CFG)
    for name, layer in left.items():
        assert sorted(map(tuple, layer.collect())) == sorted(map(tuple, inputs.table(name).select("num", "geom").collect()))
