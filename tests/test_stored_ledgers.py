"""What an assessment of one class stores, and which attempt of a streamed batch counts."""

import glob

from landtake import queries
from landtake.config import AssessmentConfig
from landtake.plans.assessment import assess_class
from landtake.plans.reports import TOTALS_REPORT, read_csv_report
from landtake.sources.catalogue import current, read_table
from landtake.streaming.ledgers import BatchLog, latest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import village
from wkb import box

CFG = AssessmentConfig(cell_size=50.0)


def test_class_run_stores_ledger_faults_and_quarantine(spark, scratch_dir):
    # The bow-tie, the missing number and the second outline of F003 are made up for the test.
    bow_tie = village.multipolygon([[(10, 0), (20, 10), (20, 0), (10, 10), (10, 0)]])
    parcels = [("F001", bow_tie), (None, box(0, 0, 5, 5)), ("F003", box(30, 4, 35, 10)), ("F003", box(30, 4, 36, 10)),
               ("F002", box(90, -10, 110, 10)), ("F002", box(90, -10, 110, 10)), ("F004", None)]
    assess_class(village.inputs(spark, field_parcels=parcels), "field", scratch_dir, CFG)
    assert [r["num"] for r in read_table(spark, scratch_dir, "field_ledger").collect()] == ["F002"]
    aside = sorted((r["num"] or "", *r["reasons"]) for r in read_table(spark, scratch_dir, "field_quarantine").collect())
    assert aside == [("", "null_num"), ("F001", "unusable"), ("F003", "conflict"), ("F003", "conflict")]
    faults = {r["num"]: r["has_geom"] for r in read_table(spark, scratch_dir, "field_faults").collect()}
    assert "F002" not in faults and faults["F004"] is False


def test_jobs_share_their_stored_tables(spark, data_dir, scratch_dir):
    """A ledger run, a fault query, a report and a merge replace the same tables."""
    spark.conf.set("landtake.output.dir", scratch_dir)
    try:
        base = str(data_dir / "sf0.001")
        ledger = queries.field_ledger(spark, base)
        assert queries.field_ledger_merge(spark, base).count() == 0
        (home,) = glob.glob(f"{scratch_dir}/stored/*")
        first = current(spark, home)
        assert set(first) == {"field_ledger", "field_faults", "field_quarantine", "field_report", "field_ledger_changes"}
        assert queries.field_faults(spark, base).count() == first["field_faults"].rows
        assert queries.field_report(spark, base).count() == ledger.count()
        last = current(spark, home)
        assert {name for name in last if last[name] != first[name]} == {"field_faults", "field_ledger", "field_report"}
        totals = queries.owner_totals(spark, base)
        report = current(spark, home)["owner_totals_report"].path
        assert read_csv_report(spark, f"{report}/csv", TOTALS_REPORT).count() == totals.count()
    finally:
        spark.conf.unset("landtake.output.dir")


def test_outlines_in_another_coordinate_system_are_not_paid(spark, scratch_dir):
    plain, declared = box(90, -10, 110, 10), []
    for srid in (32618, 4326):  # extended WKB: a flag in the type, and the number behind it
        declared.append(plain[:1] + (6 | 0x20000000).to_bytes(4, "little") + srid.to_bytes(4, "little") + plain[5:])
    inputs = village.inputs(spark, field_parcels=[("F001", plain), ("F002", declared[0]), ("F003", declared[1])])
    ledger = assess_class(inputs, "field", scratch_dir, CFG)
    assert sorted(r["num"] for r in ledger.collect()) == ["F001", "F002"]


def test_last_attempt_of_a_batch_counts(spark, scratch_dir):
    schema = T.StructType([T.StructField("num", T.StringType()), T.StructField("price", T.IntegerType()), T.StructField("deleted", T.BooleanType())])
    log = BatchLog(spark, f"{scratch_dir}/changes", schema)
    assert log.read().count() == 0
    for batch, rows in ((0, [("F1", 10), ("F2", 10)]), (0, [("F1", 12), ("F2", 12)]), (1, [("F2", 15)])):
        log.append(spark.createDataFrame(rows, "num string, price int").withColumn("deleted", F.lit(False)), batch)
    assert sorted(map(tuple, latest(log.read(), ["num"]).collect())) == [("F1", 12), ("F2", 15)]
