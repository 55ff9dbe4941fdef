"""A stream of parcels that stops and goes on; the parcels are made up for the test."""

from pathlib import Path

from pyspark.sql import types as T

from landtake import schemas
from landtake.config import AssessmentConfig
from landtake.plans import ledgers as L
from landtake.streaming import ledgers as S

import village
from wkb import box

CFG = AssessmentConfig(cell_size=50.0)


def test_stream_goes_on_and_writes_few_files(spark, scratch_dir):
    far = [(f"F9{n:03d}", box(10, 1000 + 20 * n, 20, 1010 + 20 * n)) for n in range(100)]
    # F001 comes again as it was; F002 comes again with an outline away from the roads, so it can't be paid.
    batches = [village.FIELD_PARCELS + far, [village.FIELD_PARCELS[0], ("F002", box(90, 500, 110, 520)), ("F008", box(100, 60, 110, 70))]]
    inputs, arrived = village.inputs(spark), []
    for batch in batches:
        arrived += batch
        rows = spark.createDataFrame(batch, schemas.TABLES["field_parcels"])
        rows.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        current = S.stream_land_ledger(inputs, "field", f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint", CFG)
        whole = L.ledger(village.inputs(spark, field_parcels=arrived), "field", CFG)
        assert sorted(map(tuple, current.collect())) == sorted(map(tuple, whole.collect()))
    nums = {r["num"] for r in current.collect()}
    assert {"F001", "F008"} <= nums and "F002" not in nums
    assert len(list(Path(scratch_dir, "out").rglob("*.parquet"))) <= 10 * len(batches)


def test_logged_changes_have_the_ledgers_types(spark):
    inputs = village.inputs(spark)
    for asset, logged in (("field", S.LAND_CHANGES), ("pond", S.LAND_CHANGES), ("house", S.HOUSE_CHANGES)):
        ledger = L.ledger(inputs, asset, CFG, with_geometry=True).schema
        assert {f.name: f.dataType for f in T.StructType.fromDDL(logged) if f.name != "deleted"} == {f.name: f.dataType for f in ledger}
