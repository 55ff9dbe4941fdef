from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.plans import ledgers
from landtake.plans.merge import merge_ledger
from landtake.sources.catalogue import read_table

import village
from wkb import box

CFG = AssessmentConfig(cell_size=50.0)


def test_merge_inserts_then_nothing_then_changes(spark, scratch_dir):
    inp = village.inputs(spark)
    led = ledgers.land_ledger(inp, ledgers.FIELD, CFG)
    first = {r["num"]: r["change"] for r in merge_ledger(spark, led, scratch_dir).collect()}
    assert set(first.values()) == {"insert"} and len(first) == 10
    assert merge_ledger(spark, ledgers.land_ledger(inp, ledgers.FIELD, CFG), scratch_dir).count() == 0
    parcels = [p for p in village.FIELD_PARCELS if p[0] != "F003"] + [("F001", box(10, 0, 20, 20)),
                                                                     ("F009", box(10, 0, 20, 60))]
    parcels = [p for p in parcels if p[0] != "F009" or p[1] == box(10, 0, 20, 60)]
    changed = village.inputs(spark, field_parcels=parcels, field_register=village.FIELD_REGISTER)
    got = {r["num"]: r["change"] for r in merge_ledger(spark, ledgers.land_ledger(changed, ledgers.FIELD, CFG), scratch_dir).collect()}
    assert got == {"F003": "delete", "F009": "insert"}
    stored = read_table(spark, scratch_dir, "field_ledger")
    assert stored.count() == 10
    assert stored.filter(F.col("num") == "F009").first()["area"] == 50


def test_merge_reports_rows_whose_tariff_changed(spark, scratch_dir):
    before = ledgers.land_ledger(village.inputs(spark), ledgers.FIELD, CFG)
    merge_ledger(spark, before, scratch_dir)
    dearer = village.inputs(spark, field_types=[("F1", 10, "水稻田"), ("F2", 30, "菜地")])
    changes = merge_ledger(spark, ledgers.land_ledger(dearer, ledgers.FIELD, CFG), scratch_dir).collect()
    assert [(r["num"], r["change"]) for r in changes] == [("F002", "update")]
