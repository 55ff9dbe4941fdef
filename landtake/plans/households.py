"""What the road means for each affected household: its settlement statement and its losses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.operators import layers
from landtake.plans import ledgers as L
from landtake.plans.totals import LedgerSet
from landtake.session import save_work
from landtake.sources.tables import Inputs

STATEMENT_COLUMNS = [
    "id", "line", "owner_name", "class", "num", "type_name", "area", "area_money", "members_price",
    "sum_money", "total", "open_lines",
]


def settlement_statements(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                          ledgers: LedgerSet | None = None) -> DataFrame:
    """Every ledger row that has an owner, as a numbered line of that owner's statement.

    Lines are ordered by class and number. ``total`` is what the owner is owed over all lines, NULL
    if no line is priced; ``open_lines`` counts the lines without a price.

    One owner can hold a large share of all assets. So lines are sorted into ranges that may cut
    through an owner, numbered within each range, and moved on by the lines of the ranges before.
    """
    ledgers = ledgers or LedgerSet(inputs, cfg)
    rows = ledgers.all_rows(["id", "owner_name", "num", "type_name", "area", "area_money", "members_price", "sum_money"])
    order = ["class", "num"]
    ranged = rows.filter(F.col("id").isNotNull()).repartitionByRange("id", *order).withColumn("_range", F.spark_partition_id())
    # Stored, because a range that is computed again could be cut elsewhere.
    ranged = save_work(ranged)
    blocks = ranged.groupBy("id", "_range").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sum_money").alias("_money"),
        F.count_if(F.col("sum_money").isNull()).alias("_open"))
    whole = Window.partitionBy("id")
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "id", "_range", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_before"),
        F.sum("_money").over(whole).alias("total"), F.sum("_open").over(whole).alias("open_lines"))
    within = F.row_number().over(Window.partitionBy("id", "_range").orderBy(*order))
    lines = ranged.withColumn("_within", within).join(blocks, ["id", "_range"])
    return lines.withColumn("line", F.col("_before") + F.col("_within")).select(*STATEMENT_COLUMNS)


def in_statement_order(statements: DataFrame) -> DataFrame:
    """Statements sorted for writing: each household's lines together and in order."""
    return statements.repartitionByRange("id", "line").sortWithinPartitions("id", "line")


def household_losses(inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                     ledgers: LedgerSet | None = None) -> DataFrame:
    """Buildings and land that each affected owner holds, against what the road takes.

    Register rows are summed for all owners before the join, so an owner with very many assets is
    never gathered in one task. ``unmeasured`` counts parcels without a single usable outline.
    """
    ledgers = ledgers or LedgerSet(inputs, cfg)
    is_house = F.col("class") == "house"
    taken = ledgers.all_rows(["id", "area"]).filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.count_if(is_house).alias("buildings_taken"),
        F.coalesce(F.sum(F.when(~is_house, F.col("area"))), F.lit(0.0)).alias("land_taken"))
    buildings = inputs.house_register.groupBy("id").agg(F.count(F.lit(1)).alias("buildings"))
    parcels = [
        inputs.table(c.register).select("num", "id").join(layers.outline_areas(inputs.table(c.layer)), "num", "left").select("id", "area")
        for c in L.LAND_CLASSES
    ]
    land = parcels[0].unionByName(parcels[1]).groupBy("id").agg(
        F.coalesce(F.sum("area"), F.lit(0.0)).alias("land_area"), F.count_if(F.col("area").isNull()).alias("unmeasured"))
    joined = taken.join(buildings, "id", "left").join(land, "id", "left")
    land_area = F.coalesce("land_area", F.lit(0.0))
    return joined.select(
        "id", F.coalesce("buildings", F.lit(0)).alias("buildings"), "buildings_taken",
        land_area.alias("land_area"), "land_taken",
        F.when(land_area != 0, F.col("land_taken") / land_area).alias("taken_share"),
        F.coalesce("unmeasured", F.lit(0)).alias("unmeasured"))
