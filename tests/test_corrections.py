"""Corrections applied to the village, whose misspelt keys are made up for the test."""

from landtake.config import AssessmentConfig
from landtake.plans import ledgers as L
from landtake.plans.corrections import corrected_assessment, corrected_tables
from landtake.sources.catalogue import read_table
from landtake.sources.tables import from_frames

import village
from wkb import box

CFG = AssessmentConfig(cell_size=50.0)


def test_corrections_reach_the_stored_assessment(spark, scratch_dir):
    changed = {"F001": ("F001", "O1 ", "F1"), "F002": ("F002", "O1", "f2"), "F003": ("f003", "O2", "F1")}
    register = [changed.get(row[0], row) for row in village.FIELD_REGISTER]
    # Two register rows may have meant the outline F004, so it stays as it is.
    register = [r for r in register if r[0] != "F004"] + [("f004", "O2", "F1"), (" F004", "O2", "F1")]
    inputs = village.inputs(spark, field_register=register)
    rows = {r["num"]: r for r in corrected_assessment(inputs, scratch_dir, CFG, ("csv",)).collect()}
    assert {num: r["change"] for num, r in rows.items()} == {"F001": "update", "F002": "update", "F003": "delete", "f003": "insert"}
    assert all(r["class"] == "field" for r in rows.values())
    ledger = {r["num"]: r["sum_money"] for r in read_table(spark, scratch_dir, "field_ledger").collect()}
    right = {r["num"]: r["sum_money"] for r in L.ledger(village.inputs(spark), "field", CFG).collect()}
    assert [ledger["F001"], ledger["F002"], ledger["f003"]] == [right["F001"], right["F002"], right["F003"]]
    assert rows["F001"]["money_before"] is None and rows["F001"]["money_after"] == right["F001"]
    assert read_table(spark, scratch_dir, "owner_totals").filter("id = 'O1'").first()["field_money"] == right["F001"] + right["F002"]

    tables = {name: read_table(spark, scratch_dir, f"{name}_corrected") for c in L.CLASSES.values() for name in (c.register, c.layer)}
    again = corrected_tables(from_frames(spark, village.frames(spark) | tables))
    for name in ("field_register", "field_parcels"):
        assert again[name].exceptAll(tables[name]).count() == 0


def test_only_what_corrections_name_is_assessed_twice(spark, scratch_dir, monkeypatch):
    footprints = [row for row in village.HOUSE_FOOTPRINTS if row[0] != "H0000401"] + [("h0000401", box(70, -15, 80, -3))]
    # H0000402 has no footprint: only its compound, which the corrected number joins to the road, brings it in.
    register = village.HOUSE_REGISTER + [("H0000402", "O2", 1, "H1")]
    inputs = village.inputs(spark, house_footprints=footprints, house_register=register)
    assessed, ledger = [], L.ledger

    def counted(tables, asset, *args, **kwargs):
        assessed.append((asset, tables.table(L.CLASSES[asset].layer).count()))
        return ledger(tables, asset, *args, **kwargs)

    monkeypatch.setattr(L, "ledger", counted)
    rows = {r["num"]: r["change"] for r in corrected_assessment(inputs, scratch_dir, CFG, ("csv",)).collect()}
    assert rows == {"H0000401": "insert", "H0000402": "insert"}
    assert assessed[-3:] == [("field", 0), ("pond", 0), ("house", 1)]
