import math

import pytest
from pyspark.sql import functions as F

from landtake.functions import geometry as G
from landtake.jvm import register_geometry_functions

from wkb import box, linestring


@pytest.fixture(scope="module")
def geo(spark):
    register_geometry_functions(spark)
    return spark


def one(spark, col, **cols):
    df = spark.createDataFrame([tuple(cols.values())], ", ".join(f"{k} binary" for k in cols))
    return df.select(col.alias("v")).first()["v"]


def test_round_cap_buffer_area(geo):
    v = one(geo, G.area(G.buffer(F.col("g"), F.lit(5.0))), g=linestring((0, 0), (200, 0)))
    assert v == pytest.approx(2000 + 400 * math.sin(math.pi / 16), abs=1e-9)


def test_dissolve_area(geo):
    a = linestring((0, 0), (200, 0))
    b = linestring((100, -100), (100, 100))
    u = G.union_all(F.array(G.buffer(F.col("a"), F.lit(5.0)), G.buffer(F.col("b"), F.lit(4.0))))
    assert one(geo, G.area(u), a=a, b=b) == pytest.approx(3647.979251242, abs=1e-6)


def test_clip_on_cap(geo):
    cover = F.array(G.buffer(F.col("r"), F.lit(5.0)))
    v = one(geo, G.area(G.clip(F.col("p"), cover)), p=box(200, -10, 210, 10), r=linestring((0, 0), (200, 0)))
    assert v == pytest.approx(39.018064403, abs=1e-6)


def test_info_of_hole_and_parts(geo):
    from wkb import box_ring, multipolygon

    g = multipolygon([box_ring(0, 0, 10, 10), box_ring(2, 2, 4, 4)[::-1]], [box_ring(20, 0, 30, 10)])
    i = one(geo, G.info(F.col("g")), g=g)
    assert i["geom_type"] == "MULTIPOLYGON" and i["parts"] == 2 and i["holes"] == 1
    assert i["area"] == pytest.approx(196) and i["valid"]


def test_bow_tie_is_invalid(geo):
    from wkb import polygon

    g = polygon([(0, 0), (10, 10), (10, 0), (0, 10), (0, 0)])
    i = one(geo, G.info(F.col("g")), g=g)
    assert i["geom_type"] == "POLYGON" and not i["valid"]


def test_undecodable_bytes(geo):
    i = one(geo, G.info(F.col("g")), g=b"\x01\x02garbage")
    assert i["decodable"] is False


def test_cells_skip_missed_cells(geo):
    line = linestring((0, 0), (1000, 1000))
    cells = one(geo, G.cells(G.buffer(F.col("g"), F.lit(1.0)), 100.0), g=line)
    pairs = {(c["cx"], c["cy"]) for c in cells}
    assert (0, 0) in pairs and (9, 9) in pairs
    assert (0, 9) not in pairs and len(pairs) < 40


def test_cells_equal_a_check_of_every_cell(geo):
    line = linestring((-730, -15), (260, 940), (300, -999), (1000, 1000))
    cells = one(geo, G.cells(G.buffer(F.col("g"), F.lit(7.0)), 50.0), g=line)
    boxes = [(x, y, box(x * 50.0, y * 50.0, (x + 1) * 50.0, (y + 1) * 50.0)) for x in range(-20, 25) for y in range(-25, 25)]
    met = geo.createDataFrame(boxes, "cx long, cy long, b binary").withColumn("g", F.lit(line)).filter(
        G.intersects(G.buffer(F.col("g"), F.lit(7.0)), F.col("b")))
    assert sorted((c["cx"], c["cy"]) for c in cells) == sorted((r.cx, r.cy) for r in met.collect())


def test_cells_of_a_long_diagonal(geo):
    """A bounding box of 16 million cells, of which the line meets some eight thousand."""
    line = linestring((0, 0), (1_000_000, 1_000_000.5))
    cells = one(geo, G.cells(G.buffer(F.col("g"), F.lit(5.0)), 250.0), g=line)
    assert 8_000 < len(cells) < 13_000
