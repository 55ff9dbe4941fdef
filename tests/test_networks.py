"""Cell-by-cell corridor measures and graph components against direct computation."""

import pytest
from pyspark.sql import functions as F

from landtake import load_inputs
from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.operators.corridor import road_buffers, usable_roads
from landtake.operators.graph import connected_components
from landtake.plans import networks

import village


def whole_corridor(inp):
    roads = road_buffers(usable_roads(inp.roads))
    u = roads.agg(G.union_all(F.collect_list("buffer")).alias("c"))
    return u.select(G.info(F.col("c")).alias("i")).first()["i"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_corridor_area_matches_whole_union(spark, data_dir, folder):
    inp = load_inputs(spark, str(data_dir / folder))
    whole = whole_corridor(inp)
    got = networks.corridor_area(inp).first()
    assert got["corridor_area"] == pytest.approx(whole["area"], rel=1e-9)
    assert got["parts"] == whole["parts"]
    parts = networks.corridor_parts(inp).collect()
    assert sum(p["area"] for p in parts) == pytest.approx(whole["area"], rel=1e-9)
    assert sum(p["holes"] for p in parts) == whole["holes"]
    approx = networks.approx_corridor_area(inp).first()["corridor_area"]
    assert approx == pytest.approx(whole["area"], rel=0.005)


def test_corridor_with_hole(spark):
    from wkb import linestring

    # A square ring of four roads encloses one hole.
    roads = [(1, "A", linestring((0, 0), (100, 0)), 10.0), (2, "A", linestring((100, 0), (100, 100)), 10.0),
             (3, "A", linestring((100, 100), (0, 100)), 10.0), (4, "A", linestring((0, 100), (0, 0)), 10.0),
             (5, "B", linestring((300, 0), (400, 0)), 6.0)]
    inp = village.inputs(spark, roads=roads)
    cfg = AssessmentConfig(cell_size=17.0)
    parts = sorted(networks.corridor_parts(inp, cfg).collect(), key=lambda r: r["xmin"])
    assert [p["holes"] for p in parts] == [1, 0]
    assert [p["roads"] for p in parts] == [4, 1]
    whole = whole_corridor(inp)
    assert sum(p["area"] for p in parts) == pytest.approx(whole["area"], rel=1e-9)


def test_corridor_pieces_that_touch_at_a_point(spark):
    from wkb import linestring

    # Round caps of radius 5 meet at (10, 0): first of two separate roads, then of a ring that closes there.
    apart = [(1, "A", linestring((-50, 0), (5, 0)), 10.0), (2, "A", linestring((15, 0), (60, 0)), 10.0)]
    sides = [(3, "B", linestring((-50, 0), (-50, 60)), 10.0), (4, "B", linestring((-50, 60), (60, 60)), 10.0),
             (5, "B", linestring((60, 60), (60, 0)), 10.0)]
    for roads, parts, holes in ((apart, 2, [0, 0]), (apart + sides, 1, [1])):
        inp = village.inputs(spark, roads=roads)
        assert whole_corridor(inp)["parts"] == parts
        assert [p["holes"] for p in networks.corridor_parts(inp, AssessmentConfig(cell_size=60.0)).collect()] == holes


def test_connected_components_chain(spark):
    n = 40
    nodes = spark.range(n).withColumnRenamed("id", "id")
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, n - 1) if i != 19], "u long, v long")
    comp = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert {comp[i] for i in range(20)} == {0}
    assert {comp[i] for i in range(20, n)} == {20}


def test_corridor_tiles_add_up(spark, data_dir):
    from landtake.plans.prepare import corridor_tiles

    inp = load_inputs(spark, str(data_dir / "sf0.01"))
    whole = whole_corridor(inp)
    tiles = corridor_tiles(inp, 300.0)
    total = tiles.agg(F.sum(G.area(F.col("geom")))).first()[0]
    assert total == pytest.approx(whole["area"], rel=1e-9)
