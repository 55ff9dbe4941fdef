"""Results that must not depend on how the work is split or written."""

import random
import struct

from landtake.config import AssessmentConfig
from landtake.operators.grid import box_pairs
from landtake.plans import corridor_reports, ledgers, registers
from landtake.plans.audits import top_ranked
from landtake.plans.reports import TOTALS_REPORT, read_csv_report, write_report

import village
from wkb import box, linestring

CFG = AssessmentConfig(cell_size=50.0)


def test_box_pairs_equal_all_overlapping_pairs(spark):
    rng = random.Random(7)
    boxes = []
    for i in range(150):
        size = rng.choice([1, 5, 40, 900, 20000])
        x, y = rng.uniform(-500, 500), rng.uniform(-500, 500)
        boxes.append((i, x, y, x + rng.uniform(0, size), y + rng.uniform(0, size)))
    left = spark.createDataFrame(boxes, "a int, xmin double, ymin double, xmax double, ymax double")
    right = left.toDF("b", "r_xmin", "r_ymin", "r_xmax", "r_ymax")
    found = [(r.a, r.b) for r in box_pairs(left, right, 20.0, max_cells=16).collect()]
    expected = {(p[0], q[0]) for p in boxes for q in boxes if p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4]}
    assert len(found) == len(set(found)) and set(found) == expected


def test_open_ring_is_invalid_and_not_paid(spark):
    # A square whose ring lacks the closing point, made up for the test.
    corners = [(10.0, 0.0), (20.0, 0.0), (20.0, 10.0), (10.0, 10.0)]
    ring = b"\x01" + struct.pack("<III", 3, 1, len(corners)) + b"".join(struct.pack("<dd", *c) for c in corners)
    inp = village.inputs(spark, field_parcels=[("F001", ring), ("F002", village.FIELD_PARCELS[1][1])])
    paid = {r["num"] for r in ledgers.land_ledger(inp, ledgers.FIELD, CFG, with_geometry=False).collect()}
    assert paid == {"F002"}
    assert "F001" in {r["num"] for r in registers.invalid_geometries(inp).collect()}


def test_near_misses_do_not_depend_on_the_grid(spark):
    road = [(1, "X1", linestring((0, 0), (1000, 0)), 10.0)]
    parcels = [(f"F{i:03d}", box(20 * i, 5 + d, 20 * i + 10, 30)) for i, d in enumerate((0.5, 4.99, 5.01, 4.999, 2.0))]
    inp = village.inputs(spark, roads=road, field_parcels=parcels, pond_parcels=[], house_footprints=[])
    for size in (25.0, 250.0, 3000.0):
        rows = corridor_reports.near_miss_parcels(inp, 5.0, AssessmentConfig(cell_size=size)).collect()
        assert {r["num"] for r in rows} == {"F000", "F001", "F003", "F004"}


def test_csv_report_keeps_blanks_quotes_and_line_breaks(spark, scratch_dir):
    names = [" 张三 ", 'said "yes", then\nleft', "a\\b"]  # made-up owner names
    rows = [(str(i), n, 1.0, None, None) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "id string, name string, house_money double, field_money double, pond_money double")
    write_report(df, f"{scratch_dir}/r", TOTALS_REPORT, "csv")
    assert {r["id"]: r["name"] for r in read_csv_report(spark, f"{scratch_dir}/r", TOTALS_REPORT).collect()} == dict(zip("012", names))


def test_ties_at_the_last_rank_all_stay(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate((9, 8, 7, 7, 7, 1))], "id int, money double")
    assert sorted((r["rank"], r["id"]) for r in top_ranked(df, "money", 3).collect()) == [(1, 0), (2, 1), (3, 2), (3, 3), (3, 4)]


def test_coverage_of_empty_tables_is_zero(spark):
    inp = village.inputs(spark, field_register=[], field_parcels=[])
    row = next(r for r in registers.register_geometry_coverage(inp).collect() if r["class"] == "field")
    assert (row["both"], row["register_only"], row["layer_only"], row["null_num_rows"]) == (0, 0, 0, 0)
