"""Hand-worked statements, losses, route savings, land balance, repairs and quarantine of the village."""

from dataclasses import replace

import pytest

from landtake.config import AssessmentConfig
from landtake.operators.layers import quarantined
from landtake.plans import faults, households, ledgers, routes

import village
from wkb import box, linestring

CFG = AssessmentConfig(cell_size=50.0)


def test_statements_number_each_owners_lines(spark):
    rows = households.settlement_statements(village.inputs(spark), CFG).orderBy("id", "line").collect()
    assert [(r["id"], r["line"], r["class"], r["num"]) for r in rows if r["id"] == "O1"] == [
        ("O1", 1, "field", "F001"), ("O1", 2, "field", "F002"), ("O1", 3, "house", "H0000101"),
        ("O1", 4, "house", "H0000102"), ("O1", 5, "pond", "P001")]
    assert [r["total"] for r in rows if r["id"] == "O1"] == pytest.approx([7725 + 40170 + 1236] * 5)
    assert {r["id"]: (r["total"], r["open_lines"]) for r in rows}["O3"] == (None, 1)
    assert {r["open_lines"] for r in rows if r["id"] == "O2"} == {2}  # F006 and H0000103


def test_household_losses(spark):
    rows = {r["id"]: r for r in households.household_losses(village.inputs(spark), CFG).collect()}
    assert set(rows) == {"O1", "O2", "O3"}
    one = rows["O1"]
    assert (one["buildings"], one["buildings_taken"], one["unmeasured"]) == (2, 2, 1)  # F008 has no outline
    assert one["land_area"] == pytest.approx(200 + 400 + 100 + 220)
    assert one["land_taken"] == pytest.approx(50 + 280 + 60)
    assert one["taken_share"] == pytest.approx(390 / 920)


def _ledger_rows(inp):
    return {(a, r["num"]): r for a in ledgers.CLASSES for r in ledgers.ledger(inp, a, CFG).collect()}


def test_route_savings_equal_ledgers_without_the_route(spark):
    # A copy of X001 under another code for a part of the road, and a road without a code.
    roads = village.ROADS + [(3, "X003", linestring((0, 0), (60, 0)), 10.0), (4, None, linestring((120, 0), (150, 0)), 10.0),
                             (5, "X001", linestring((0, 55), (30, 55)), 4.0), (6, "X009", None, 4.0), (7, "X002", linestring((0, 55), (30, 55)), 4.0)]
    full = _ledger_rows(village.inputs(spark, roads=roads))
    got = {(r["code"], r["class"]): r for r in routes.route_removal_savings(village.inputs(spark, roads=roads), CFG).collect()}
    assert len(got) == 4 * 3
    for code in ("X001", "X003"):
        left = _ledger_rows(village.inputs(spark, roads=[r for r in roads if r[1] != code]))
        assert got["X009", "field"]["assets"] == 0
        for asset in ledgers.CLASSES:
            mine = {k: r for k, r in full.items() if k[0] == asset}
            assert got[code, asset]["assets"] == len([k for k in mine if k not in left])
            for value in ("area", "sum_money"):
                saved = sum(r[value] - (left[k][value] if k in left else 0) for k, r in mine.items() if r[value] is not None)
                assert got[code, asset][value] == pytest.approx(saved, abs=1e-5)


def test_land_balance_counts_shared_ground_once(spark):
    roads = [(1, "X001", linestring((0, 0), (1000, 0)), 10.0)]
    layers = {"field_parcels": [("F1", box(100, -50, 200, 50)), (None, box(150, -50, 250, 50)), ("F1", box(100, -50, 200, 50))],
              "pond_parcels": [("P1", box(240, -50, 260, 50))], "house_footprints": []}
    for cell in (50.0, 3000.0):
        rows = {r["class"]: r for r in routes.corridor_land_balance(village.inputs(spark, roads=roads, **layers), replace(CFG, cell_size=cell)).collect()}
        whole = rows["field"]["area"] / rows["field"]["share"]
        assert rows["field"]["area"] == pytest.approx(1500) and rows["pond"]["area"] == pytest.approx(200)
        assert rows["house"]["area"] == 0 and rows["none"]["area"] == pytest.approx(whole - 1600)
        assert whole == pytest.approx(10000 + 3.14159 * 25, abs=1)
    nothing = routes.corridor_land_balance(village.inputs(spark, roads=[], **layers), CFG).collect()
    assert sorted((r["class"], r["area"], r["share"]) for r in nothing) == [(c, 0, None) for c in ("field", "house", "none", "pond")]


def test_repairs_ignore_blanks_and_case_only(spark):
    register = [("F001", "O1　", "f1"), ("f002 ", "o2", "F1"), ("f003", None, " "), ("F003", "O9", "F2"), ("F004", "O1", "F1")]
    inp = village.inputs(spark, field_register=register, pond_register=[], house_register=[])
    got = sorted(map(tuple, faults.fault_repairs(inp).collect()))
    assert got == [("field", "F001", "owner", "O1　", "O1"), ("field", "F001", "tariff", "f1", "F1"),
                   ("field", "f002 ", "geometry", "f002 ", "F002"), ("field", "f002 ", "owner", "o2", "O2")]


def test_quarantine_gives_all_reasons(spark):
    def declaring(wkb, srid):  # made-up header that names a coordinate system
        return bytes(wkb[:4]) + b"\x20" + srid.to_bytes(4, "little") + bytes(wkb[5:])

    line = linestring((0, 0), (5, 5))
    rows = [(None, line), ("A", box(0, 0, 1, 1)), ("A", box(0, 0, 1, 2)), ("B", box(0, 0, 1, 1)), ("B", box(0, 0, 1, 1)),
            ("C", declaring(box(0, 0, 1, 1), 4326)), ("D", declaring(box(0, 0, 1, 1), 32618)), ("E", b"no geometry"), ("F", None), ("A", None)]
    layer = spark.createDataFrame([(n, None if g is None else bytearray(g)) for n, g in rows], "num string, geom binary")
    got = sorted((r["num"] or "", r["reasons"]) for r in quarantined(layer, 32618).collect())
    assert got == [("", ["null_num", "unusable"]), ("A", ["conflict"]), ("A", ["conflict"]), ("C", ["other_srid"]), ("E", ["unusable"])]
