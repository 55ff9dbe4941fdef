"""Applying the proposed register corrections, and what they change in the assessment."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landtake import schemas
from landtake.config import AssessmentConfig
from landtake.functions.codes import compound_code
from landtake.operators.lookups import TARIFF_BROADCAST_BYTES, small_lookup
from landtake.operators.sizing import within_bytes
from landtake.plans import ledgers as L
from landtake.plans.assessment import store_class, store_totals_of
from landtake.plans.faults import fault_repairs
from landtake.plans.totals import LedgerSet, owner_totals
from landtake.session import save_work
from landtake.sources.catalogue import Publication
from landtake.sources.tables import Inputs, from_frames


def _replaced(rows: DataFrame, column: str, repairs: DataFrame, by: list[str]) -> DataFrame:
    """Rows whose ``column`` takes the value ``_new`` that ``repairs`` hold for the columns ``by``."""
    known = rows.filter(F.col(column).isNotNull()).join(repairs, by, "left")
    changed = known.withColumn(column, F.coalesce("_new", column)).select(*rows.columns)
    return changed.unionByName(rows.filter(F.col(column).isNull()))


def corrected_tables(inputs: Inputs, repairs: DataFrame | None = None) -> dict[str, DataFrame]:
    """The registers and layers with every unambiguous proposal of ``fault_repairs`` applied, all at once.

    A proposal counts if it is the only one for its register row and lookup. Owners and tariffs change in the
    register; for geometry the outline takes the register's number, unless several register rows may have meant it.
    ``repairs`` are the proposals, where the caller has stored them already.
    """
    repairs = save_work(fault_repairs(inputs)) if repairs is None else repairs
    # Where the proposals are few, the layers stay where they are instead of being shuffled to meet them.
    few = within_bytes(repairs, F.concat("num", "stored", "proposed"), TARIFF_BROADCAST_BYTES)
    side = F.broadcast if few else (lambda rows: rows)
    only = repairs.groupBy("class", "num", "lookup").agg(
        F.count(F.lit(1)).alias("n"), F.first("stored").alias("stored"), F.first("proposed").alias("proposed")).filter("n = 1")
    wanted = repairs.filter("lookup = 'geometry'").groupBy("class", "proposed").agg(F.countDistinct("num").alias("n")).filter("n = 1").drop("n")
    tables = {}
    for asset, c in L.CLASSES.items():
        mine = only.filter(F.col("class") == asset)
        register = inputs.table(c.register)
        for column, lookup in (("id", "owner"), ("type", "tariff")):
            new = mine.filter(F.col("lookup") == lookup).select("num", F.col("stored").alias(column), F.col("proposed").alias("_new"))
            register = _replaced(register, column, side(new), ["num", column])
        outlines = mine.filter("lookup = 'geometry'").join(wanted, ["class", "proposed"], "left_semi")
        tables[c.register] = register
        renamed = outlines.select(F.col("proposed").alias("num"), F.col("num").alias("_new"))
        tables[c.layer] = _replaced(inputs.table(c.layer), "num", side(renamed), ["num"])
    return tables


def _changes(before: DataFrame, after: DataFrame, asset: str) -> DataFrame:
    """Numbers whose ledger row differs: ``class, num, change, money_before, money_after``."""
    columns = [c for c in before.columns if c != "num"]
    old, new = (rows.select("num", F.struct(*columns).alias(side)) for rows, side in ((before, "_old"), (after, "_new")))
    change = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").otherwise("update")
    return old.join(new, "num", "full").filter(~F.col("_old").eqNullSafe(F.col("_new"))).select(
        F.lit(asset).alias("class"), "num", change.alias("change"),
        F.col("_old.sum_money").alias("money_before"), F.col("_new.sum_money").alias("money_after"))


def _group(asset: str, cfg: AssessmentConfig) -> Column:
    """What decides over a number's ledger row: the number itself, for buildings the whole compound."""
    return compound_code(F.col("num"), cfg.compound_prefix) if asset == "house" else F.col("num")


def _ledger_changes(inputs: Inputs, ledger: DataFrame, asset: str, repairs: DataFrame, pieces: DataFrame,
                    cfg: AssessmentConfig) -> DataFrame:
    """``_changes`` from the uncorrected inputs to the new ledger.

    Only numbers that a proposal names can change, in houses their compounds, so only these are assessed once more.
    """
    nums = F.array("num", F.when(F.col("lookup") == "geometry", F.col("proposed")))
    named = repairs.filter(F.col("class") == asset).select(F.explode(nums).alias("num")).filter("num IS NOT NULL")
    groups = small_lookup(named.select(_group(asset, cfg).alias("_group")).distinct())

    def among(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_group", _group(asset, cfg)).join(groups, "_group", "left_semi").drop("_group")

    layer = L.CLASSES[asset].layer
    tables = {name: inputs.table(name) for name in schemas.TABLES} | {layer: among(inputs.table(layer))}
    before = L.ledger(from_frames(inputs.spark, tables), asset, cfg, pieces)
    return _changes(before, among(ledger), asset)


def corrected_assessment(inputs: Inputs, home: str, cfg: AssessmentConfig = AssessmentConfig(),
                         report_formats: tuple[str, ...] = ("csv", "xlsx")) -> DataFrame:
    """Corrects the registers and layers, assesses them anew and returns the ledger rows that this changes.

    The corrected tables (``<table>_corrected``), ledgers, faults, quarantines, owner totals and reports become
    current together; the inputs stay as they are.
    """
    with Publication(inputs.spark, home) as new:
        repairs = save_work(fault_repairs(inputs))
        frames = {name: new.write(f"{name}_corrected", rows) for name, rows in corrected_tables(inputs, repairs).items()}
        corrected = from_frames(inputs.spark, {name: frames.get(name, inputs.table(name)) for name in schemas.TABLES})
        pieces = L.pieces_for(inputs, cfg).persist()
        ledgers = {asset: store_class(new, corrected, asset, cfg, report_formats, pieces) for asset in L.CLASSES}
        store_totals_of(new, owner_totals(corrected, LedgerSet(corrected, cfg, frames=ledgers)), report_formats=report_formats)
        changes = [_ledger_changes(inputs, ledger.drop("geom"), asset, repairs, pieces, cfg) for asset, ledger in ledgers.items()]
        changed = new.write("corrected_assessment", reduce(DataFrame.unionByName, changes))
        pieces.unpersist()
        return changed
