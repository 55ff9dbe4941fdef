"""Layers stored with boxes: ledgers read them, only near the roads, and only while they match the inputs."""

import shutil

import pytest
from pyspark.sql import functions as F

from landtake import load_inputs, schemas
from landtake.config import AssessmentConfig
from landtake.operators.grid import occupied_windows, within_windows
from landtake.operators.layers import boxed, is_boxed, z_order
from landtake.plans import ledgers as L
from landtake.plans.prepare import prepare_inputs
from landtake.sources.tables import from_frames

from wkb import box, linestring

CFG = AssessmentConfig()


def _rows(ledger):
    """Rows by number, with amounts that don't depend on the order in which buffers were united."""
    return {r["num"]: tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in ledger.collect()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_ledgers_are_the_same_from_boxed_layers(spark, data_dir, scratch_dir, folder):
    base = str(data_dir / folder)
    prepare_inputs(load_inputs(spark, base), scratch_dir, CFG)
    stored = load_inputs(spark, base, home=scratch_dir)
    for asset, c in L.CLASSES.items():
        assert is_boxed(stored.outlines(c.layer))
        plain = _rows(L.ledger(load_inputs(spark, base), asset, CFG))
        assert plain and _rows(L.ledger(stored, asset, CFG)) == plain
    assert stored.derived("road_buffers", "roads") is not None


def test_short_road_reads_little_ground(spark, scratch_dir):
    """10,000 parcels in a square: a road along one corner needs few of the stored files."""
    at = [(f"F{x:03}{y:03}", box(x * 50, y * 50, x * 50 + 40, y * 50 + 40)) for x in range(100) for y in range(100)]
    inputs = from_frames(spark, {"field_parcels": spark.createDataFrame(at, schemas.TABLES["field_parcels"]),
                                 "roads": spark.createDataFrame([(1, "X1", linestring((10, 10), (300, 60)), 8.0)], schemas.TABLES["roads"])})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        boxed(inputs.field_parcels, CFG.cell_size).write.parquet(f"{scratch_dir}/boxed")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{scratch_dir}/boxed")
    windows = occupied_windows(L.pieces_for(inputs, CFG))
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        assert "LessThanOrEqual(xmin" in within_windows(stored, windows)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    # A file is read if the range of its boxes meets a window.
    ground = stored.groupBy(F.input_file_name().alias("num")).agg(*(f(c).alias(c) for f, c in (
        (F.min, "xmin"), (F.min, "ymin"), (F.max, "xmax"), (F.max, "ymax"))))
    assert ground.count() == 8 and within_windows(ground, windows).count() <= 2
    assert {r["num"] for r in L.hit_pairs(stored, L.pieces_for(inputs, CFG), CFG).collect()} == {
        r["num"] for r in L.hit_pairs(inputs.field_parcels, L.pieces_for(inputs, CFG), CFG).collect()}


def test_windows_hold_all_pieces(spark):
    roads = [(1, "X1", linestring((0, 0), (100, 0)), 10.0), (2, "X2", linestring((9000, 9000), (9100, 9300)), 10.0)]
    pieces = L.pieces_for(from_frames(spark, {"roads": spark.createDataFrame(roads, schemas.TABLES["roads"])}), CFG)
    windows = occupied_windows(pieces)
    assert 2 <= len(windows) <= 16
    assert sum((x1 - x0) * (y1 - y0) for x0, y0, x1, y1 in windows) < 100_000  # the two roads lie in 82 million
    for x, y in ((-4.9, 0), (50, 4.9), (9050, 9150), (9100, 9304.9)):
        assert any(x0 <= x <= x1 and y0 <= y <= y1 for x0, y0, x1, y1 in windows)
    assert occupied_windows(pieces.limit(0)) == []


def test_z_order_takes_bits_in_turn(spark):
    cells = spark.createDataFrame([(float(x), float(y)) for x in range(4) for y in range(4)], "x double, y double")
    got = {(r["x"], r["y"]): r["z"] for r in cells.select("x", "y", z_order(F.col("x"), F.col("y"), 1.0).alias("z")).collect()}
    first = got[0, 0]
    assert [got[x, y] - first for x, y in ((1, 0), (0, 1), (1, 1), (2, 0), (3, 3))] == [1, 2, 3, 4, 15]
    far = spark.range(1).select(z_order(F.lit(1e300), F.lit(-1e300), 1.0), z_order(F.lit(None).cast("double"), F.lit(0.0), 1.0)).first()
    assert far[0] is not None and far[1] is None
