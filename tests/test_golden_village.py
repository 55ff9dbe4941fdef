import math

import pytest

from landtake.config import AssessmentConfig
from landtake.plans import faults, ledgers, totals

import village

CFG = AssessmentConfig(cell_size=50.0)


def by_num(df):
    return {r["num"]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def inp(spark):
    return village.inputs(spark)


def test_field_ledger(inp):
    rows = by_num(ledgers.land_ledger(inp, ledgers.FIELD, CFG, with_geometry=False))
    expected = {
        "F001": (50, 500, 15, 515), "F002": (280, 7000, 210, 7210), "F003": (5, 50, 2, 52),
        "F004": (7, 70, 4, 74), "F005": (50, 500, None, None), "F006": (50, None, None, None),
        "F007": (50, 500, None, None), "F010": (50, None, None, None),
        "F011": (160, 1600, 80, 1680), "F012": (50, 500, 25, 525),
    }
    assert set(rows) == set(expected)
    for num, (area, money, allowance, total) in expected.items():
        r = rows[num]
        assert r["area"] == pytest.approx(area, abs=1e-9), num
        assert r["area_money"] == (pytest.approx(money) if money is not None else None), num
        assert r["members_price"] == allowance, num
        assert r["sum_money"] == (pytest.approx(total) if total is not None else None), num
    assert rows["F005"]["id"] is None and rows["F005"]["type"] == "F1"
    assert rows["F006"]["type"] is None and rows["F006"]["id"] == "O2"
    assert rows["F010"]["id"] is None and rows["F010"]["type"] is None
    assert rows["F001"]["owner_name"] == "张三" and rows["F001"]["type_name"] == "水稻田"


def test_pond_ledger(inp):
    rows = by_num(ledgers.land_ledger(inp, ledgers.POND, CFG, with_geometry=False))
    assert set(rows) == {"P001", "P002"}
    assert rows["P001"]["area"] == pytest.approx(60)
    assert rows["P001"]["sum_money"] == pytest.approx(1236)
    assert rows["P002"]["members_price"] == 80


def test_house_ledger(inp):
    rows = by_num(ledgers.house_ledger(inp, CFG, with_geometry=True))
    assert set(rows) == {"H0000101", "H0000102", "H0000103", "H0000201"}
    assert rows["H0000101"]["area"] == pytest.approx(120)
    assert rows["H0000101"]["sum_money"] == pytest.approx(24720)
    assert rows["H0000102"]["sum_money"] == pytest.approx(15450)
    assert rows["H0000103"]["area"] is None and rows["H0000103"]["sum_money"] is None
    assert rows["H0000201"]["area_money"] == pytest.approx(30000)
    assert rows["H0000201"]["members_price"] == 1500
    assert rows["H0000102"]["geom"] is not None


def test_faults(inp):
    f = {r["num"]: (r["id"], r["type"], r["has_geom"]) for r in faults.fault_report(inp, "field").collect()}
    assert f == {"F005": (None, "F1", True), "F006": ("O2", None, True), "F008": ("O1", "F1", False)}
    p = {r["num"]: (r["id"], r["type"], r["has_geom"]) for r in faults.fault_report(inp, "pond").collect()}
    assert p == {"P003": (None, "P1", True)}
    h = {r["num"]: (r["id"], r["type"], r["has_geom"]) for r in faults.fault_report(inp, "house").collect()}
    assert h == {"H0000103": ("O2", "H1", False), "H0000401": (None, None, True)}


def _totals(df):
    return {r["id"]: (r["house_money"], r["field_money"], r["pond_money"]) for r in df.collect()}


def test_owner_totals(inp):
    t = _totals(totals.owner_totals(inp, totals.LedgerSet(inp, CFG)))
    assert t["O1"] == pytest.approx((40170, 7725, 1236))
    assert t["O2"] == pytest.approx((31500, 2331, 1680))
    assert t["O3"] == (None, None, None)
    assert t["O4"] == (None, None, None)


def test_owner_totals_fanout(inp):
    t = _totals(totals.owner_totals(inp, totals.LedgerSet(inp, CFG), fanout=True))
    assert t["O1"] == pytest.approx((80340, 15450, 4944))
    assert t["O2"] == pytest.approx((157500, 4662, 16800))
    assert t["O3"] == (None, None, None)


def test_no_roads_gives_empty_ledgers(spark):
    inp = village.inputs(spark, roads=[])
    assert ledgers.land_ledger(inp, ledgers.FIELD, CFG).count() == 0
    assert ledgers.house_ledger(inp, CFG).count() == 0
    assert faults.fault_report(inp, "field").count() == 3


def test_land_contact_gives_zero_area_row(spark):
    from wkb import box

    inp = village.inputs(spark, field_parcels=[("F100", box(30, -15, 40, -5))],
                         field_register=[("F100", "O1", "F1")])
    rows = ledgers.land_ledger(inp, ledgers.FIELD, CFG).collect()
    assert len(rows) == 1 and rows[0]["area"] == 0 and rows[0]["sum_money"] == 0
    from landtake.functions import geometry as G
    from pyspark.sql import functions as F
    info = ledgers.land_ledger(inp, ledgers.FIELD, CFG).select(G.info(F.col("geom")).alias("i")).first()["i"]
    assert info["geom_type"] == "MULTIPOLYGON" and info["empty"]


def test_conflicting_outlines_drop_the_parcel(spark):
    from wkb import box

    parcels = village.FIELD_PARCELS + [("F001", box(10, 0, 21, 20)), ("F002", box(90, -10, 110, 10))]
    inp = village.inputs(spark, field_parcels=parcels)
    rows = by_num(ledgers.land_ledger(inp, ledgers.FIELD, CFG, with_geometry=False))
    assert "F001" not in rows  # two different outlines
    assert rows["F002"]["area"] == pytest.approx(280)  # exact repeat counts once


def test_null_and_nonpositive_width_add_nothing(spark):
    from wkb import linestring

    roads = village.ROADS + [(3, None, linestring((10, 55), (20, 55)), None),
                             (4, None, linestring((10, 55), (20, 55)), 0.0),
                             (5, None, None, 10.0)]
    inp = village.inputs(spark, roads=roads)
    rows = by_num(ledgers.land_ledger(inp, ledgers.FIELD, CFG, with_geometry=False))
    assert "F009" not in rows


def test_cell_size_does_not_change_results(inp):
    a = by_num(ledgers.land_ledger(inp, ledgers.FIELD, AssessmentConfig(cell_size=7.0), with_geometry=False))
    b = by_num(ledgers.land_ledger(inp, ledgers.FIELD, AssessmentConfig(cell_size=5000.0), with_geometry=False))
    assert set(a) == set(b)
    for k in a:
        assert math.isclose(a[k]["area"], b[k]["area"], abs_tol=1e-9)
