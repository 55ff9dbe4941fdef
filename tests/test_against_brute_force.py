"""The grid-partitioned ledgers against a plain brute force over the whole corridor."""

import pytest
from pyspark.sql import functions as F

from landtake import load_inputs
from landtake.config import AssessmentConfig
from landtake.functions import geometry as G
from landtake.operators import layers
from landtake.operators.corridor import road_buffers, usable_roads
from landtake.plans import corridor_reports, ledgers


def brute_land(inp, layer):
    roads = road_buffers(usable_roads(inp.roads))
    corridor = roads.agg(G.union_all(F.collect_list("buffer")).alias("c"))
    decoded = layers.decoded(layers.present(inp.table(layer))).filter("usable").select("num", "geom")
    single = layers.single_outline(layers.present(inp.table(layer))).filter(~F.col("conflict"))
    rows = decoded.join(single.select("num", "geom"), ["num", "geom"], "left_semi").dropDuplicates(["num"])
    hit = rows.crossJoin(corridor).filter(G.intersects("geom", "c"))
    return {r["num"]: r["a"] for r in hit.select("num", G.intersection_area("geom", "c").alias("a")).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("asset", ["field", "pond"])
def test_land_ledger_matches_brute_force(spark, data_dir, folder, asset):
    inp = load_inputs(spark, str(data_dir / folder))
    cls = ledgers.CLASSES[asset]
    expected = brute_land(inp, cls.layer)
    got = {r["num"]: r["area"] for r in ledgers.land_ledger(inp, cls, with_geometry=False).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-6), k


@pytest.mark.parametrize("cell", [40.0, 3000.0])
def test_cell_size_independent(spark, data_dir, cell):
    inp = load_inputs(spark, str(data_dir / "odd"))
    base = {r["num"]: r["area"] for r in ledgers.land_ledger(inp, ledgers.FIELD, with_geometry=False).collect()}
    other = {r["num"]: r["area"] for r in
             ledgers.land_ledger(inp, ledgers.FIELD, AssessmentConfig(cell_size=cell), with_geometry=False).collect()}
    assert set(base) == set(other)
    for k in base:
        assert other[k] == pytest.approx(base[k], abs=1e-6)


def test_house_ledger_rules(spark, data_dir):
    inp = load_inputs(spark, str(data_dir / "odd"))
    roads = road_buffers(usable_roads(inp.roads))
    corridor = roads.agg(G.union_all(F.collect_list("buffer")).alias("c"))
    fp = layers.decoded(layers.present(inp.house_footprints)).filter("usable")
    touched = fp.crossJoin(corridor).filter(G.intersects("geom", "c")).select("num").distinct()
    codes = {r[0][:6] for r in touched.collect()}
    reg = [r["num"] for r in inp.house_register.collect() if r["num"][:6] in codes]
    got = {r["num"]: r for r in ledgers.house_ledger(inp, with_geometry=False).collect()}
    assert set(got) == set(reg)
    for r in got.values():
        if r["area_money"] is not None:
            assert r["area_money"] == pytest.approx(r["area"] * r["floor"] * r["price"])


def test_per_road_area_is_at_least_ledger_area(spark, data_dir):
    inp = load_inputs(spark, str(data_dir / "sf0.001"))
    for r in corridor_reports.crossing_overlap_area(inp).collect():
        assert r["per_road_area"] >= r["area"] - 1e-6
        assert r["roads"] >= 1
