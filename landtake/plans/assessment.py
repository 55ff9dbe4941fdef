"""The whole assessment in one run, written as one consistent set of outputs.

Inputs are read once under fixed schemas. The road buffers are computed once and shared by the
three ledgers. Each ledger is written first and read back, so the fault tables, owner totals and
reports all derive from the stored ledgers rather than recomputing them, and the written lineage
is cut at every stored table. Everything goes into a new run folder that is marked complete only
after every output is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from landtake.config import AssessmentConfig
from landtake.operators.layers import quarantined
from landtake.plans import ledgers as L
from landtake.plans.faults import stored_fault_table
from landtake.plans.reports import LAYOUTS, read_csv_report, write_report
from landtake.plans.totals import LedgerSet, owner_totals
from landtake.sources import store
from landtake.sources.catalogue import Publication
from landtake.sources.tables import Inputs

LOG = logging.getLogger(__name__)

OUTPUTS = (
    "field_ledger", "pond_ledger", "house_ledger", "field_faults", "pond_faults", "house_faults",
    "owner_totals", "field_report", "pond_report", "house_report", "owner_totals_report",
)


def assess(inputs: Inputs, out_root: str, cfg: AssessmentConfig = AssessmentConfig(),
           report_formats: tuple[str, ...] = ("csv", "xlsx")) -> store.Run:
    """Runs the assessment into a new run folder under ``out_root`` and returns the run.

    Outputs: ``<asset>_ledger`` (with geometry), ``<asset>_faults`` (with the found outlines),
    ``owner_totals``, and the reports ``reports/<name>/<format>``. The ``_COMPLETE`` marker holds
    the row count of every output.
    """
    spark = inputs.spark
    run = store.new_run(spark, out_root, label="assessment")
    ls = LedgerSet(inputs, cfg)
    stored: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    for asset in ("field", "pond", "house"):
        name = f"{asset}_ledger"
        led = L.ledger(inputs, asset, cfg, ls.pieces, with_geometry=True)
        store.write_table(led, run.path(name))
        stored[asset] = spark.read.parquet(run.path(name))
        counts[name] = stored[asset].count()
    for asset in ("field", "pond", "house"):
        name = f"{asset}_faults"
        store.write_table(stored_fault_table(inputs, asset), run.path(name))
        counts[name] = store.count_rows(spark, run.path(name))
    totals = owner_totals(inputs, LedgerSet(inputs, cfg, frames=stored))
    store.write_table(totals, run.path("owner_totals"))
    stored["owner_totals"] = spark.read.parquet(run.path("owner_totals"))
    counts["owner_totals"] = stored["owner_totals"].count()
    for name, source in (("field_report", "field"), ("pond_report", "pond"),
                         ("house_report", "house"), ("owner_totals_report", "owner_totals")):
        for fmt in report_formats:
            write_report(stored[source], run.path(f"reports/{name}/{fmt}"), LAYOUTS[source], fmt)
        counts[name] = read_csv_report(spark, run.path(f"reports/{name}/csv"), LAYOUTS[source]).count() \
            if "csv" in report_formats else counts.get(f"{source}_ledger", counts.get(source, 0))
    ls.pieces.unpersist()
    store.mark_complete(spark, run, counts)
    return run


def store_ledger(new: Publication, inputs: Inputs, asset: str, cfg: AssessmentConfig = AssessmentConfig(),
                 report_formats: tuple[str, ...] = ("csv", "xlsx"), pieces: DataFrame | None = None) -> DataFrame:
    """Writes a class's ledger (with geometry) and the report of the same rows; returns the stored ledger."""
    kept: list[DataFrame] = []
    ledger = new.write(f"{asset}_ledger", L.ledger(inputs, asset, cfg, pieces, with_geometry=True, kept=kept))
    for cached in kept:
        cached.unpersist()
    _store_report(new, ledger, f"{asset}_report", LAYOUTS[asset], report_formats)
    return ledger


def _store_report(new: Publication, rows: DataFrame, name: str, layout: list[tuple[str, str]], formats: tuple[str, ...]) -> None:
    folder = new.folder(name)
    for fmt in formats:
        write_report(rows, f"{folder}/{fmt}", layout, fmt)


def assess_class(inputs: Inputs, asset: str, home: str, cfg: AssessmentConfig = AssessmentConfig(),
                 report_formats: tuple[str, ...] = ("csv", "xlsx")) -> DataFrame:
    """Assesses one asset class, replaces its stored tables together and returns the stored ledger.

    Tables: ``<asset>_ledger`` (with geometry), ``<asset>_faults`` (with the found outlines),
    ``<asset>_quarantine`` (layer rows that can't enter the ledger, with the reasons) and ``<asset>_report``
    (a folder for each format).
    """
    with Publication(inputs.spark, home) as new:
        return store_class(new, inputs, asset, cfg, report_formats)


def store_class(new: Publication, inputs: Inputs, asset: str, cfg: AssessmentConfig = AssessmentConfig(),
                report_formats: tuple[str, ...] = ("csv", "xlsx"), pieces: DataFrame | None = None) -> DataFrame:
    """Writes a class's ledger, report, faults and quarantine; returns the stored ledger.

    ``pieces`` are the road buffers, where the caller has them already.
    """
    ledger = store_ledger(new, inputs, asset, cfg, report_formats, pieces)
    new.write(f"{asset}_faults", stored_fault_table(inputs, asset))
    new.write(f"{asset}_quarantine", quarantined(inputs.table(L.CLASSES[asset].layer), cfg.srid))
    return ledger


def store_totals(inputs: Inputs, home: str, fanout: bool = False, report_formats: tuple[str, ...] = ("csv", "xlsx")) -> DataFrame:
    """Replaces the stored owner totals and their report together; returns the stored totals.

    With ``fanout`` both hold the amounts of joining before summing, under names of their own.
    """
    with Publication(inputs.spark, home) as new:
        return store_totals_of(new, owner_totals(inputs, fanout=fanout), "owner_totals_fanout" if fanout else "owner_totals", report_formats)


def store_totals_of(new: Publication, totals: DataFrame, name: str = "owner_totals",
                    report_formats: tuple[str, ...] = ("csv", "xlsx")) -> DataFrame:
    """Writes owner totals and their report; returns the stored totals."""
    rows = new.write(name, totals)
    _store_report(new, rows, f"{name}_report", LAYOUTS["owner_totals"], report_formats)
    return rows


def full_assessment(inputs: Inputs, out_root: str, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Runs the assessment and returns its manifest: one row per output with its row count."""
    run = assess(inputs, out_root, cfg)
    return store.manifest(inputs.spark, run)


def resume_assessment(inputs: Inputs, out_root: str, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Reruns after a stopped run: partial runs are reported and left untouched, a new run is made.

    Returns the manifest of the new complete run, identical in rows to an uninterrupted run.
    """
    for stopped in store.incomplete_runs(inputs.spark, out_root):
        LOG.warning("run %s under %s was not completed; its outputs are ignored", stopped, out_root)
    return full_assessment(inputs, out_root, cfg)
