"""Fault reports: register rows whose owner, tariff or geometry cannot be found."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landtake.operators import layers
from landtake.operators.lookups import find_faults, small_lookup
from landtake.plans.ledgers import CLASSES
from landtake.sources.tables import Inputs

FAULT_COLUMNS = ["num", "id", "type", "has_geom"]


def fault_report(inputs: Inputs, asset: str) -> DataFrame:
    """Fault rows of one asset class over its whole register, hit by the road or not."""
    c = CLASSES[asset]
    return find_faults(
        inputs.table(c.register), inputs.table(c.tariffs), inputs.owners, inputs.table(c.layer)
    )


def stored_fault_table(inputs: Inputs, asset: str) -> DataFrame:
    """Fault rows with the outlines that were found for them (``outlines``, byte-distinct)."""
    c = CLASSES[asset]
    faults = fault_report(inputs, asset)
    found = (
        layers.present(inputs.table(c.layer))
        .join(faults.filter("has_geom").select("num"), "num", "left_semi")
        .groupBy("num")
        .agg(F.array_sort(F.collect_set("geom")).alias("outlines"))
    )
    return faults.join(found, "num", "left")


def fault_summary(inputs: Inputs) -> DataFrame:
    """Fault counts per class and failed lookup; a row failing two lookups counts under both."""
    parts = []
    for asset in ("field", "pond", "house"):
        f = fault_report(inputs, asset)
        reasons = F.filter(
            F.array(
                F.when(F.col("id").isNull(), F.lit("no_owner")),
                F.when(F.col("type").isNull(), F.lit("no_tariff")),
                F.when(~F.col("has_geom"), F.lit("no_geometry")),
            ),
            lambda r: r.isNotNull(),
        )
        parts.append(f.select(F.lit(asset).alias("class"), F.explode(reasons).alias("reason")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("class", "reason").agg(F.count(F.lit(1)).alias("faults"))


#: Characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def _loose(value: Column) -> Column:
    """A key without white space at its ends and with a to z as capitals; NULL if nothing is left."""
    bare = F.translate(F.btrim(value, F.lit(WHITE_SPACE)), ascii_lowercase, ascii_uppercase)
    return F.when(bare != "", bare)


def _proposals(stored: DataFrame, keys: DataFrame, taken: DataFrame | None = None) -> DataFrame:
    """Keys that equal an unmatched ``stored`` value but for blanks and case: ``num, stored, proposed``.

    Keys that are also in ``taken`` belong to another row and are not proposed.
    """
    failed = stored.join(keys.select(F.col("key").alias("stored")), "stored", "left_anti")
    free = keys if taken is None else keys.join(taken, "key", "left_anti")
    near = free.select(F.col("key").alias("proposed"), _loose(F.col("key")).alias("_loose"))
    return failed.withColumn("_loose", _loose(F.col("stored"))).join(near, "_loose").select("num", "stored", "proposed").distinct()


def fault_repairs(inputs: Inputs) -> DataFrame:
    """Corrections for register rows whose lookups fail only for blanks at the ends or letter case.

    One row per failed lookup (``owner``, ``tariff`` or ``geometry``) and key it may have meant. The
    registers are not changed. Layer numbers that another register row has are no proposals.
    """
    parts = []
    for asset, c in CLASSES.items():
        register = inputs.table(c.register)
        nums = register.select("num", F.col("num").alias("stored"))
        outlines = layers.present(inputs.table(c.layer)).select(F.col("num").alias("key"))
        found = {
            "owner": _proposals(register.select("num", F.col("id").alias("stored")), inputs.owners.select(F.col("id").alias("key"))),
            "tariff": _proposals(register.select("num", F.col("type").alias("stored")),
                                 small_lookup(inputs.table(c.tariffs).select(F.col("type").alias("key")))),
            "geometry": _proposals(nums, outlines, taken=register.select(F.col("num").alias("key"))),
        }
        parts += [rows.select(F.lit(asset).alias("class"), "num", F.lit(lookup).alias("lookup"), "stored", "proposed")
                  for lookup, rows in found.items()]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL of the fault reports, over the input tables as views of the same names.
def _faults(register: str, tariffs: str, layer: str) -> str:
    return f"""
SELECT r.num, o.id AS id, t.type AS type, (g.num IS NOT NULL) AS has_geom
FROM {register} r
LEFT JOIN {tariffs} t ON r.type = t.type
LEFT JOIN owners o ON r.id = o.id
LEFT JOIN (SELECT DISTINCT num FROM {layer} WHERE geom IS NOT NULL AND num IS NOT NULL) g ON g.num = r.num
WHERE o.id IS NULL OR t.type IS NULL OR g.num IS NULL
"""


FIELD_FAULTS_SQL = _faults("field_register", "field_types", "field_parcels")
POND_FAULTS_SQL = _faults("pond_register", "pond_types", "pond_parcels")
HOUSE_FAULTS_SQL = _faults("house_register", "house_types", "house_footprints")

FAULT_SUMMARY_SQL = f"""
WITH f AS (
  SELECT 'field' AS class, * FROM ({FIELD_FAULTS_SQL})
  UNION ALL SELECT 'pond', * FROM ({POND_FAULTS_SQL})
  UNION ALL SELECT 'house', * FROM ({HOUSE_FAULTS_SQL})
), r AS (
  SELECT class, 'no_owner' AS reason FROM f WHERE id IS NULL
  UNION ALL SELECT class, 'no_tariff' FROM f WHERE type IS NULL
  UNION ALL SELECT class, 'no_geometry' FROM f WHERE NOT has_geom
)
SELECT class, reason, count(*) AS faults FROM r GROUP BY class, reason
"""
