import pytest
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.functions.codes import compound_code, is_clean_phone
from landtake.plans import audits, corridor_reports, registers, totals

import village

CFG = AssessmentConfig(cell_size=50.0)


def test_phone_check(spark):
    # Made-up phone numbers.
    df = spark.createDataFrame([("13800000001",), ("1380000000",), ("+86 13800000001",), ("13800000001\n",),
                                (None,), ("138-0000-0001",)], "phone string")
    assert [r[0] for r in df.select(is_clean_phone(F.col("phone"))).collect()] == [True, False, False, False, False, False]


def test_compound_code_counts_characters(spark):
    df = spark.createDataFrame([("住宅AB0101",), ("H01",), (None,)], "num string")
    assert [r[0] for r in df.select(compound_code(F.col("num"))).collect()] == ["住宅AB01", "H01", None]


def test_payment_blockers_and_grand_totals(spark):
    inp = village.inputs(spark)
    ls = totals.LedgerSet(inp, CFG)
    blockers = {(r["class"], r["num"]): r["reasons"] for r in audits.payment_blockers(inp, ls).collect()}
    assert blockers[("field", "F005")] == ["no_owner"]
    assert blockers[("field", "F006")] == ["no_tariff"]
    assert blockers[("field", "F007")] == ["no_members"]
    assert blockers[("field", "F010")] == ["no_owner", "no_register", "no_tariff"]
    assert blockers[("house", "H0000103")] == ["no_footprint"]
    grand = {r["id"]: r for r in audits.owner_grand_totals(inp, ls).collect()}
    assert grand["O1"]["total"] == pytest.approx(40170 + 7725 + 1236)
    assert grand["O2"]["unpriced_rows"] == 2
    rec = {r["class"]: r for r in audits.ledger_reconciliation(inp, ls).collect()}
    for r in rec.values():
        assert r["ledger_total"] == pytest.approx(r["owner_total"] + r["unowned_total"])


def test_top_ranked_keeps_ties(spark):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate([9, 7, 7, 5, 5, 5, 1])], "id string, total double")
    got = sorted((r["rank"], r["id"]) for r in audits.top_ranked(df, "total", 4).collect())
    assert [g[0] for g in got] == [1, 2, 2, 4, 4, 4]


def test_contact_only_and_remnants(spark):
    from wkb import box

    inp = village.inputs(spark, field_parcels=village.FIELD_PARCELS + [("F100", box(30, -15, 40, -5))],
                         field_register=village.FIELD_REGISTER + [("F100", "O1", "F1")])
    ls = totals.LedgerSet(inp, CFG)
    assert {(r["class"], r["num"]) for r in audits.contact_only_parcels(inp, ls).collect()} == {("field", "F100")}
    rem = {r["num"]: r for r in corridor_reports.parcel_remnants(inp, CFG).collect()}
    assert rem["F001"]["parcel_area"] == pytest.approx(200) and rem["F001"]["taken_share"] == pytest.approx(0.25)
    sev = {r["num"]: r for r in corridor_reports.severed_parcels(inp, CFG).collect()}
    assert sev["F002"]["pieces"] == 4
    assert sev["F011"]["pieces"] == 2


def test_constraint_violations_layers(spark):
    from wkb import box, linestring

    parcels = village.FIELD_PARCELS + [("F001", box(10, 0, 20, 20)), (None, box(0, 0, 1, 1)),
                                       ("F0000000001", linestring((0, 0), (1, 1)))]
    inp = village.inputs(spark, field_parcels=parcels)
    got = {(r["table"], r["key"], r["column"], r["rule"]): r["rows"] for r in registers.constraint_violations(inp).collect()}
    assert got[("field_parcels", "F001", "num", "repeated_key")] == 2
    assert got[("field_parcels", None, "num", "null_key")] == 1
    assert got[("field_parcels", "F0000000001", "geom", "not_multipolygon")] == 1
