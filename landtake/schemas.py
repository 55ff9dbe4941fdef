"""Fixed schemas of the input registers, tariffs, layers and roads.

Identifiers, codes and phone numbers are strings so leading zeros and letters survive. Member
counts, storeys and unit prices are whole numbers; widths and all measured values are doubles.
Geometry is 2-D WKB in planar metres.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

OWNERS = T.StructType(
    [
        T.StructField("id", S),
        T.StructField("name", S),
        T.StructField("members", T.IntegerType()),
        T.StructField("phone", S),
        T.StructField("address", S),
    ]
)

LAND_REGISTER = T.StructType(
    [T.StructField("num", S), T.StructField("id", S), T.StructField("type", S)]
)

HOUSE_REGISTER = T.StructType(
    [
        T.StructField("num", S),
        T.StructField("id", S),
        T.StructField("floor", T.IntegerType()),
        T.StructField("type", S),
    ]
)

TARIFF = T.StructType(
    [T.StructField("type", S), T.StructField("price", T.IntegerType()), T.StructField("name", S)]
)

LAYER = T.StructType([T.StructField("num", S), T.StructField("geom", T.BinaryType())])

ROADS = T.StructType(
    [
        T.StructField("road_id", T.LongType()),
        T.StructField("code", S),
        T.StructField("geom", T.BinaryType()),
        T.StructField("width", T.DoubleType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "owners": OWNERS,
    "field_register": LAND_REGISTER,
    "pond_register": LAND_REGISTER,
    "house_register": HOUSE_REGISTER,
    "field_types": TARIFF,
    "pond_types": TARIFF,
    "house_types": TARIFF,
    "field_parcels": LAYER,
    "pond_parcels": LAYER,
    "house_footprints": LAYER,
    "roads": ROADS,
}

# Declared key and maximum string lengths (characters) of each register and tariff table.
KEYS: dict[str, str] = {
    "owners": "id",
    "field_register": "num",
    "pond_register": "num",
    "house_register": "num",
    "field_types": "type",
    "pond_types": "type",
    "house_types": "type",
    "field_parcels": "num",
    "pond_parcels": "num",
    "house_footprints": "num",
    "roads": "road_id",
}

MAX_LENGTHS: dict[str, dict[str, int]] = {
    "owners": {"id": 18, "name": 10, "phone": 11, "address": 30},
    "field_register": {"num": 10, "id": 20, "type": 20},
    "pond_register": {"num": 10, "id": 20, "type": 20},
    "house_register": {"num": 10, "id": 20, "type": 20},
    "field_types": {"type": 20, "name": 20},
    "pond_types": {"type": 20, "name": 20},
    "house_types": {"type": 20, "name": 20},
}

# Ledgers store tariff codes and names in 10 characters.
LEDGER_TARIFF_LENGTHS: dict[str, int] = {"type": 10, "name": 10}

LAYERS = ("field_parcels", "pond_parcels", "house_footprints")
