"""A small hand-made village with known answers: two crossing roads, fields, ponds and houses.

All names, ids and phone numbers are made up for the tests.
"""

from pyspark.sql import SparkSession

from landtake import schemas
from landtake.sources.tables import from_frames

from wkb import box, box_ring, linestring, multipolygon

ROADS = [
    (1, "X001", linestring((0, 0), (200, 0)), 10.0),
    (2, "X002", linestring((100, -100), (100, 100)), 8.0),
]

OWNERS = [
    ("O1", "张三", 3, "13800000001", "青石村1组1号"),
    ("O2", "李四", 5, "13800000002", "青石村1组2号"),
    ("O3", "王五", None, None, None),
    ("O4", "赵六", 2, "0123", "青石村2组9号"),
]

FIELD_TYPES = [("F1", 10, "水稻田"), ("F2", 25, "菜地")]
POND_TYPES = [("P1", 20, "鱼塘")]
HOUSE_TYPES = [("H1", 100, "砖混"), ("H2", 150, "钢混")]

FIELD_REGISTER = [
    ("F001", "O1", "F1"), ("F002", "O1", "F2"), ("F003", "O2", "F1"), ("F004", "O2", "F1"),
    ("F005", "O9", "F1"), ("F006", "O2", "FX"), ("F007", "O3", "F1"), ("F008", "O1", "F1"),
    ("F009", "O1", "F1"), ("F011", "O2", "F1"), ("F012", "O2", "F1"),
]

FIELD_PARCELS = [
    ("F001", box(10, 0, 20, 20)),
    ("F002", box(90, -10, 110, 10)),
    ("F003", box(30, 4, 35, 10)),
    ("F004", box(40, 4, 47, 10)),
    ("F005", box(50, 0, 60, 10)),
    ("F006", box(62, 0, 72, 10)),
    ("F007", box(74, 0, 84, 10)),
    ("F009", box(10, 50, 20, 60)),
    ("F010", box(120, 0, 130, 10)),
    ("F011", multipolygon([box_ring(140, -10, 160, 10), box_ring(145, -2, 155, 2)[::-1]])),
    ("F012", multipolygon([box_ring(165, 0, 170, 10)], [box_ring(175, 0, 180, 10)])),
]

POND_REGISTER = [("P001", "O1", "P1"), ("P002", "O2", "P1"), ("P003", "O9", "P1")]
POND_PARCELS = [
    ("P001", box(98, 20, 120, 30)),
    ("P002", box(90, 40, 110, 50)),
    ("P003", box(150, 50, 160, 60)),
]

HOUSE_REGISTER = [
    ("H0000101", "O1", 2, "H1"), ("H0000102", "O1", 1, "H2"), ("H0000103", "O2", 1, "H1"),
    ("H0000201", "O2", 3, "H1"), ("H0000301", "O2", 1, "H1"), ("H0000401", "O9", 1, "HX"),
]
HOUSE_FOOTPRINTS = [
    ("H0000101", box(10, -15, 20, -3)),
    ("H0000102", box(10, -30, 20, -20)),
    ("H0000201", box(30, -15, 40, -5)),
    ("H0000301", box(50, -40, 60, -30)),
    ("H0000401", box(70, -40, 80, -30)),
]


def frames(spark: SparkSession, **overrides):
    rows = {
        "roads": ROADS, "owners": OWNERS, "field_types": FIELD_TYPES, "pond_types": POND_TYPES,
        "house_types": HOUSE_TYPES, "field_register": FIELD_REGISTER, "field_parcels": FIELD_PARCELS,
        "pond_register": POND_REGISTER, "pond_parcels": POND_PARCELS,
        "house_register": HOUSE_REGISTER, "house_footprints": HOUSE_FOOTPRINTS,
    }
    rows.update(overrides)
    return {name: spark.createDataFrame(r, schemas.TABLES[name]) for name, r in rows.items()}


def inputs(spark: SparkSession, **overrides):
    return from_frames(spark, frames(spark, **overrides))
