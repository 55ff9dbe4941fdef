"""Register and layer quality checks: keys, lengths, geometry types, coverage and usage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake import schemas
from landtake.operators import layers
from landtake.operators.lookups import small_lookup
from landtake.plans.ledgers import CLASSES
from landtake.sources.tables import Inputs

LAYER_OF = {"field": "field_parcels", "pond": "pond_parcels", "house": "house_footprints"}

# Declared coordinate ranges of planar metres in a UTM zone: easting and northing.
UTM_EASTING = (166000.0, 834000.0)
UTM_NORTHING = (0.0, 9330000.0)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def owner_asset_counts(inputs: Inputs) -> DataFrame:
    """Registered assets per owner and class, touched or not (0 when none)."""
    out = inputs.owners.select("id")
    for asset, col in (("field", "fields"), ("pond", "ponds"), ("house", "houses")):
        counts = (
            inputs.table(CLASSES[asset].register)
            .filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias(col))
        )
        out = out.join(counts, "id", "left").withColumn(col, F.coalesce(F.col(col), F.lit(0)).cast("long"))
    return out.select("id", "fields", "ponds", "houses")


def type_usage(inputs: Inputs) -> DataFrame:
    """Per class and register type value: row count, whether it is a known and a priced tariff."""
    parts = []
    for asset in ("field", "pond", "house"):
        c = CLASSES[asset]
        used = inputs.table(c.register).groupBy("type").agg(F.count(F.lit(1)).alias("assets"))
        tariffs = inputs.table(c.tariffs).select(
            F.col("type").alias("t_type"), F.col("price").isNotNull().alias("_priced")
        )
        parts.append(
            used.join(small_lookup(tariffs), F.col("type") == F.col("t_type"), "left").select(
                F.lit(asset).alias("class"),
                "type",
                "assets",
                F.col("t_type").isNotNull().alias("known"),
                F.coalesce(F.col("_priced"), F.lit(False)).alias("priced"),
            )
        )
    return _union(parts)


def register_geometry_coverage(inputs: Inputs) -> DataFrame:
    """Per class: numbers registered with geometry, registered only, in the layer only.

    One full outer join of distinct register numbers with per-number layer facts; the NULL-number
    group of the layer never matches and supplies the NULL-number row count.
    """
    parts = []
    for asset in ("field", "pond", "house"):
        c = CLASSES[asset]
        reg = inputs.table(c.register).select("num").distinct().withColumn("_reg", F.lit(True))
        lay = inputs.table(c.layer).groupBy("num").agg(
            F.max(F.col("geom").isNotNull()).alias("_with_geom"), F.count(F.lit(1)).alias("_rows")
        ).withColumnRenamed("num", "l_num")
        j = reg.join(lay, F.col("num") == F.col("l_num"), "full")
        with_geom = F.coalesce(F.col("_with_geom"), F.lit(False))
        parts.append(
            j.agg(
                F.count_if(F.col("_reg") & with_geom).alias("both"),
                F.count_if(F.col("_reg") & ~with_geom).alias("register_only"),
                F.count_if(F.col("_reg").isNull() & F.col("l_num").isNotNull()).alias("layer_only"),
                F.coalesce(F.sum(F.when(F.col("_reg").isNull() & F.col("l_num").isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias("null_num_rows"),
            ).select(F.lit(asset).alias("class"), "both", "register_only", "layer_only", "null_num_rows")
        )
    return _union(parts)


def unregistered_geometries(inputs: Inputs) -> DataFrame:
    """Layer numbers with no register row of the matching class, and their row counts."""
    parts = []
    for asset in ("field", "pond", "house"):
        c = CLASSES[asset]
        rows = inputs.table(c.layer).filter(F.col("num").isNotNull())
        parts.append(
            rows.join(inputs.table(c.register).select("num"), "num", "left_anti")
            .groupBy("num")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(c.layer).alias("layer"), "num", "rows")
        )
    return _union(parts)


def duplicate_geometry_nums(inputs: Inputs) -> DataFrame:
    """Layer numbers on two or more rows, with the number of byte-distinct outlines."""
    parts = []
    for name in schemas.LAYERS:
        parts.append(
            inputs.table(name)
            .filter(F.col("num").isNotNull())
            .groupBy("num")
            .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("geom").alias("outlines"))
            .filter(F.col("rows") >= 2)
            .select(F.lit(name).alias("layer"), "num", "rows", "outlines")
        )
    return _union(parts)


def _catalog_rows(inputs: Inputs) -> DataFrame:
    parts = []
    for name in schemas.LAYERS:
        parts.append(inputs.table(name).select(F.lit(name).alias("table"), F.col("num").alias("key"), "geom"))
    parts.append(
        inputs.roads.select(F.lit("roads").alias("table"), F.col("road_id").cast("string").alias("key"), "geom")
    )
    return _union(parts).withColumn("_i", F.call_function("geom_info", F.col("geom")))


def layer_catalog(inputs: Inputs) -> DataFrame:
    """Every row of the three layers and the roads with its geometry type, size and box."""
    rows = _catalog_rows(inputs)
    return rows.select(
        "table",
        "key",
        F.col("_i.geom_type").alias("geom_type"),
        F.when(F.col("_i.decodable"), F.col("_i.points")).alias("points"),
        F.col("_i.xmin").alias("xmin"),
        F.col("_i.ymin").alias("ymin"),
        F.col("_i.xmax").alias("xmax"),
        F.col("_i.ymax").alias("ymax"),
    )


def undecodable_geometries(inputs: Inputs) -> DataFrame:
    """Quarantine: rows whose geometry bytes cannot be decoded as WKB."""
    return _catalog_rows(inputs).filter(F.col("geom").isNotNull() & ~F.col("_i.decodable")).select(
        "table", "key", "geom"
    )


def invalid_geometries(inputs: Inputs) -> DataFrame:
    """Rows with geometry unusable for pricing: not polygonal, empty or invalid."""
    parts = []
    for name in schemas.LAYERS:
        d = layers.decoded(inputs.table(name).filter(F.col("geom").isNotNull()))
        polygonal = F.col("geom_type").isin(*layers.POLYGONAL)
        problem = (
            F.when(~F.coalesce(F.col("_info.decodable"), F.lit(False)) | ~polygonal, F.lit("not_polygonal"))
            .when(F.col("_info.empty"), F.lit("empty"))
            .when(~F.col("_info.valid"), F.lit("invalid"))
        )
        parts.append(
            d.withColumn("problem", problem)
            .filter(F.col("problem").isNotNull())
            .groupBy("num", "problem")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("layer"), "num", "problem", "rows")
        )
    return _union(parts)


def misprojected_geometries(inputs: Inputs, easting=UTM_EASTING, northing=UTM_NORTHING) -> DataFrame:
    """Rows with a coordinate outside the zone's planar-metre ranges (e.g. stored in degrees)."""
    rows = _catalog_rows(inputs).filter(F.col("_i.xmin").isNotNull())
    outside = (
        (F.col("_i.xmin") < easting[0]) | (F.col("_i.xmax") > easting[1])
        | (F.col("_i.ymin") < northing[0]) | (F.col("_i.ymax") > northing[1])
    )
    return rows.filter(outside).select(
        "table", "key",
        F.col("_i.xmin").alias("xmin"), F.col("_i.ymin").alias("ymin"),
        F.col("_i.xmax").alias("xmax"), F.col("_i.ymax").alias("ymax"),
    )


def layer_areas(inputs: Inputs) -> DataFrame:
    """Area, polygon count and hole count of every usable outline, row by row."""
    parts = []
    for name in schemas.LAYERS:
        d = layers.decoded(inputs.table(name).filter(F.col("geom").isNotNull())).filter(F.col("usable"))
        parts.append(
            d.select(
                F.lit(name).alias("layer"), "num",
                F.col("_info.area").alias("area"),
                F.col("_info.parts").alias("parts"),
                F.col("_info.holes").alias("holes"),
            )
        )
    return _union(parts)


def constraint_violations(inputs: Inputs) -> DataFrame:
    """One row per table, key, column and violated rule, with the number of rows violating it.

    Registers and tariffs: strings longer than declared ('too_long'), and tariff codes or names
    longer than the ledgers hold ('too_long_for_ledger'). Layers: NULL and repeated numbers, and
    geometries that are not multipolygons, not valid or empty. Values are never altered.
    """
    parts = []
    for table, limits in schemas.MAX_LENGTHS.items():
        df = inputs.table(table)
        key = schemas.KEYS[table]
        for column, limit in limits.items():
            parts.append(
                df.filter(F.char_length(F.col(column)) > limit).select(
                    F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                    F.lit(column).alias("column"), F.lit("too_long").alias("rule"),
                )
            )
        if table.endswith("_types"):
            for column, limit in schemas.LEDGER_TARIFF_LENGTHS.items():
                parts.append(
                    df.filter(F.char_length(F.col(column)) > limit).select(
                        F.lit(table).alias("table"), F.col(key).cast("string").alias("key"),
                        F.lit(column).alias("column"), F.lit("too_long_for_ledger").alias("rule"),
                    )
                )
    per_row = _union(parts).groupBy("table", "key", "column", "rule").agg(F.count(F.lit(1)).alias("rows"))
    layer_parts = []
    for name in schemas.LAYERS:
        df = inputs.table(name)
        nulls = df.filter(F.col("num").isNull()).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 0").select(
            F.lit(name).alias("table"), F.lit(None).cast("string").alias("key"),
            F.lit("num").alias("column"), F.lit("null_key").alias("rule"), "rows",
        )
        repeats = (
            df.filter(F.col("num").isNotNull()).groupBy("num").agg(F.count(F.lit(1)).alias("rows"))
            .filter("rows > 1")
            .select(F.lit(name).alias("table"), F.col("num").alias("key"), F.lit("num").alias("column"),
                    F.lit("repeated_key").alias("rule"), "rows")
        )
        d = layers.decoded(df.filter(F.col("geom").isNotNull()))
        polygonal = F.col("geom_type").isin(*layers.POLYGONAL)
        rules = F.filter(
            F.array(
                F.when(F.coalesce(F.col("geom_type"), F.lit("")) != "MULTIPOLYGON", F.lit("not_multipolygon")),
                F.when(polygonal & ~F.col("_info.empty") & ~F.col("_info.valid"), F.lit("invalid")),
                F.when(F.coalesce(F.col("_info.empty"), F.lit(False)), F.lit("empty")),
            ),
            lambda r: r.isNotNull(),
        )
        geo = (
            d.select("num", F.explode(rules).alias("rule"))
            .groupBy("num", "rule").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table"), F.col("num").alias("key"), F.lit("geom").alias("column"), "rule", "rows")
        )
        layer_parts += [nulls, repeats, geo]
    return per_row.unionByName(_union(layer_parts))


# Reference SQL of the register checks, over the input tables as views of the same names.
TYPE_USAGE_SQL = """
SELECT 'field' AS class, r.type, count(*) AS assets, bool_or(t.type IS NOT NULL) AS known,
       bool_or(t.price IS NOT NULL) AS priced
FROM field_register r LEFT JOIN field_types t ON r.type = t.type GROUP BY r.type
UNION ALL
SELECT 'pond', r.type, count(*), bool_or(t.type IS NOT NULL), bool_or(t.price IS NOT NULL)
FROM pond_register r LEFT JOIN pond_types t ON r.type = t.type GROUP BY r.type
UNION ALL
SELECT 'house', r.type, count(*), bool_or(t.type IS NOT NULL), bool_or(t.price IS NOT NULL)
FROM house_register r LEFT JOIN house_types t ON r.type = t.type GROUP BY r.type
"""

OWNER_ASSET_COUNTS_SQL = """
SELECT o.id,
  (SELECT count(*) FROM field_register r WHERE r.id = o.id) AS fields,
  (SELECT count(*) FROM pond_register r WHERE r.id = o.id) AS ponds,
  (SELECT count(*) FROM house_register r WHERE r.id = o.id) AS houses
FROM owners o
"""


def _coverage(cls: str, register: str, layer: str) -> str:
    return f"""
SELECT '{cls}' AS class,
  (SELECT count(DISTINCT num) FROM {register} WHERE num IN (SELECT num FROM {layer} WHERE geom IS NOT NULL)) AS both,
  (SELECT count(DISTINCT num) FROM {register} WHERE num NOT IN (SELECT num FROM {layer} WHERE geom IS NOT NULL AND num IS NOT NULL)) AS register_only,
  (SELECT count(DISTINCT num) FROM {layer} WHERE num IS NOT NULL AND num NOT IN (SELECT num FROM {register})) AS layer_only,
  (SELECT count(*) FROM {layer} WHERE num IS NULL) AS null_num_rows
"""


REGISTER_GEOMETRY_COVERAGE_SQL = " UNION ALL ".join([
    _coverage("field", "field_register", "field_parcels"),
    _coverage("pond", "pond_register", "pond_parcels"),
    _coverage("house", "house_register", "house_footprints"),
])


def _unregistered(layer: str, register: str) -> str:
    return f"""
SELECT '{layer}' AS layer, num, count(*) AS rows FROM {layer}
WHERE num IS NOT NULL AND num NOT IN (SELECT num FROM {register}) GROUP BY num
"""


UNREGISTERED_GEOMETRIES_SQL = " UNION ALL ".join([
    _unregistered("field_parcels", "field_register"),
    _unregistered("pond_parcels", "pond_register"),
    _unregistered("house_footprints", "house_register"),
])


def _duplicates(layer: str) -> str:
    return f"""
SELECT '{layer}' AS layer, num, count(*) AS rows, count(DISTINCT geom) AS outlines FROM {layer}
WHERE num IS NOT NULL GROUP BY num HAVING count(*) >= 2
"""


DUPLICATE_GEOMETRY_NUMS_SQL = " UNION ALL ".join(
    _duplicates(x) for x in ("field_parcels", "pond_parcels", "house_footprints")
)
