"""Named jobs over an input folder: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the eleven input tables as ``<name>.parquet``. Jobs that store
results replace the stored tables of that folder, under ``landtake.session.output_root``.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.plans import (
    assessment, audits, cadastre, chainage, corrections, corridor_reports, faults, households, public_map, registers, routes,
)
from landtake.operators.layers import quarantined
from landtake.plans import ledgers as L
from landtake.plans.reports import LAYOUTS, to_report
from landtake.session import output_root
from landtake.sources.catalogue import Publication, replace_table
from landtake.sources.tables import Inputs, files_digest, load_inputs

CFG = AssessmentConfig()


def _in(spark: SparkSession, base: str) -> Inputs:
    return load_inputs(spark, base, home=_home(spark, base))


def _home(spark: SparkSession, base: str) -> str:
    """Folder of the stored tables that belong to one folder of inputs."""
    return f"{output_root(spark)}/stored/{hashlib.sha256(base.rstrip('/').encode()).hexdigest()[:16]}"


def _stored(spark: SparkSession, base: str, df: DataFrame, name: str, made_from: str | None = None) -> DataFrame:
    """Replaces a stored table and returns it as read back."""
    return replace_table(spark, df, _home(spark, base), name, made_from)


# Ledgers -----------------------------------------------------------------------------------

def _stored_ledger(spark: SparkSession, base: str, asset: str) -> DataFrame:
    """Replaces a class's stored ledger, faults, quarantine and report; returns the ledger's rows."""
    return assessment.assess_class(_in(spark, base), asset, _home(spark, base), CFG).drop("geom")


def field_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Compensation ledger of every field parcel the corridor touches."""
    return _stored_ledger(spark, base, "field")


def pond_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Compensation ledger of every pond the corridor touches."""
    return _stored_ledger(spark, base, "pond")


def house_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Compensation ledger of every registered building in a touched compound."""
    return _stored_ledger(spark, base, "house")


def touched_compounds(spark: SparkSession, base: str) -> DataFrame:
    return audits.touched_compounds(_in(spark, base), CFG)


def untouched_sibling_houses(spark: SparkSession, base: str) -> DataFrame:
    return audits.untouched_sibling_houses(_in(spark, base), CFG)


# Faults and register checks ------------------------------------------------------------------

def _stored_faults(spark: SparkSession, base: str, asset: str) -> DataFrame:
    """Replaces a class's stored fault table, which keeps the found outlines; returns its rows."""
    found = faults.stored_fault_table(_in(spark, base), asset)
    return _stored(spark, base, found, f"{asset}_faults").select(*faults.FAULT_COLUMNS)


def field_faults(spark: SparkSession, base: str) -> DataFrame:
    """Field register rows whose owner, tariff or geometry is missing."""
    return _stored_faults(spark, base, "field")


def pond_faults(spark: SparkSession, base: str) -> DataFrame:
    """Pond register rows whose owner, tariff or geometry is missing."""
    return _stored_faults(spark, base, "pond")


def house_faults(spark: SparkSession, base: str) -> DataFrame:
    """House register rows whose owner, tariff or geometry is missing."""
    return _stored_faults(spark, base, "house")


def fault_repairs(spark: SparkSession, base: str) -> DataFrame:
    """Proposed corrections for lookups that fail only for blanks or letter case."""
    return faults.fault_repairs(_in(spark, base))


def corrected_assessment(spark: SparkSession, base: str) -> DataFrame:
    """Applies the unambiguous corrections, brings the stored assessment up to date and returns what changed."""
    return corrections.corrected_assessment(_in(spark, base), _home(spark, base), CFG)


def layer_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Replaces the stored quarantines of all layers together; returns their rows."""
    inputs = _in(spark, base)
    with Publication(spark, _home(spark, base)) as new:
        aside = [new.write(f"{c.name}_quarantine", quarantined(inputs.table(c.layer), CFG.srid))
                 .select(F.lit(c.layer).alias("layer"), "num", "geom", "reasons") for c in L.CLASSES.values()]
    return aside[0].unionByName(aside[1]).unionByName(aside[2])


def fault_summary(spark: SparkSession, base: str) -> DataFrame:
    return faults.fault_summary(_in(spark, base))


def constraint_violations(spark: SparkSession, base: str) -> DataFrame:
    return registers.constraint_violations(_in(spark, base))


def duplicate_geometry_nums(spark: SparkSession, base: str) -> DataFrame:
    return registers.duplicate_geometry_nums(_in(spark, base))


def invalid_geometries(spark: SparkSession, base: str) -> DataFrame:
    return registers.invalid_geometries(_in(spark, base))


def unregistered_geometries(spark: SparkSession, base: str) -> DataFrame:
    return registers.unregistered_geometries(_in(spark, base))


def misprojected_geometries(spark: SparkSession, base: str) -> DataFrame:
    return registers.misprojected_geometries(_in(spark, base))


def type_usage(spark: SparkSession, base: str) -> DataFrame:
    return registers.type_usage(_in(spark, base))


def register_geometry_coverage(spark: SparkSession, base: str) -> DataFrame:
    return registers.register_geometry_coverage(_in(spark, base))


def owner_asset_counts(spark: SparkSession, base: str) -> DataFrame:
    return registers.owner_asset_counts(_in(spark, base))


def layer_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Stores the boxed layers, road buffers and quarantine, which the ledgers then read; returns the catalog."""
    from landtake.plans.prepare import prepare_inputs

    inputs = _in(spark, base)
    prepare_inputs(inputs, _home(spark, base), CFG)
    return registers.layer_catalog(inputs)


def quarantined_geometries(spark: SparkSession, base: str) -> DataFrame:
    """Layer and road rows whose geometry bytes cannot be decoded as WKB."""
    return registers.undecodable_geometries(_in(spark, base))


def layer_areas(spark: SparkSession, base: str) -> DataFrame:
    return registers.layer_areas(_in(spark, base))


# Owner totals and reviews --------------------------------------------------------------------

def owner_totals(spark: SparkSession, base: str) -> DataFrame:
    """What each household is owed by class; stored, and exported as the totals report."""
    return assessment.store_totals(_in(spark, base), _home(spark, base))


def owner_totals_fanout(spark: SparkSession, base: str) -> DataFrame:
    """The inflated figures of joining before summing; stored and exported like the true ones."""
    return assessment.store_totals(_in(spark, base), _home(spark, base), fanout=True)


def owner_grand_totals(spark: SparkSession, base: str) -> DataFrame:
    return audits.owner_grand_totals(_in(spark, base))


def top_owners(spark: SparkSession, base: str) -> DataFrame:
    return audits.top_owners(_in(spark, base))


def largest_takings(spark: SparkSession, base: str) -> DataFrame:
    return audits.largest_takings(_in(spark, base))


def allowance_gaps(spark: SparkSession, base: str) -> DataFrame:
    return audits.allowance_gaps(_in(spark, base))


def approx_affected_owners(spark: SparkSession, base: str) -> DataFrame:
    return audits.approx_affected_owners(_in(spark, base))


def compensation_by_address(spark: SparkSession, base: str) -> DataFrame:
    return audits.compensation_by_address(_in(spark, base))


def compensation_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return audits.compensation_quantiles(_in(spark, base))


def compound_totals(spark: SparkSession, base: str) -> DataFrame:
    return audits.compound_totals(_in(spark, base))


def contact_only_parcels(spark: SparkSession, base: str) -> DataFrame:
    return audits.contact_only_parcels(_in(spark, base))


def ledger_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return audits.ledger_reconciliation(_in(spark, base))


def ledger_summary_by_type(spark: SparkSession, base: str) -> DataFrame:
    return audits.ledger_summary_by_type(_in(spark, base))


def owner_contact_gaps(spark: SparkSession, base: str) -> DataFrame:
    return audits.owner_contact_gaps(_in(spark, base))


def owners_multi_class(spark: SparkSession, base: str) -> DataFrame:
    return audits.owners_multi_class(_in(spark, base))


def payment_blockers(spark: SparkSession, base: str) -> DataFrame:
    return audits.payment_blockers(_in(spark, base))


def settlement_statements(spark: SparkSession, base: str) -> DataFrame:
    """Writes every affected household's statement, its lines together and in order."""
    statements = households.settlement_statements(_in(spark, base), CFG)
    return _stored(spark, base, households.in_statement_order(statements), "settlement_statements")


def household_losses(spark: SparkSession, base: str) -> DataFrame:
    """Buildings and land each affected household holds, against what is taken."""
    return households.household_losses(_in(spark, base), CFG)


# Corridor geometry ----------------------------------------------------------------------------

def road_buffers(spark: SparkSession, base: str) -> DataFrame:
    """Stores every road's buffer polygon and returns length and buffer area per road row."""
    from landtake.plans.prepare import stored_road_buffers

    inputs = _in(spark, base)
    stored = _stored(spark, base, stored_road_buffers(inputs), "road_buffers", files_digest(spark, inputs.path("roads")))
    return corridor_reports.measured_buffers(stored)


def corridor_hits(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.corridor_hits(_in(spark, base), CFG)


def house_clip_area(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.house_clip_area(_in(spark, base), CFG)


def near_miss_parcels(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.near_miss_parcels(_in(spark, base), 5.0, CFG)


def clipped_parcel_layer(spark: SparkSession, base: str) -> DataFrame:
    """Writes the taken part of each touched land parcel as a Parquet layer with WKB geometry."""
    return _stored(spark, base, corridor_reports.clipped_parcel_layer(_in(spark, base), CFG), "clipped_parcel_layer")


def parcel_remnants(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.parcel_remnants(_in(spark, base), CFG)


def road_chainage_list(spark: SparkSession, base: str) -> DataFrame:
    """Writes every road's strip list: the assets in its way, in the order in which it reaches them."""
    strips = chainage.road_chainage_list(_in(spark, base), CFG)
    return _stored(spark, base, chainage.in_road_order(strips), "road_chainage_list")


def severed_parcels(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.severed_parcels(_in(spark, base), CFG)


def crossing_overlap_area(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.crossing_overlap_area(_in(spark, base), CFG)


def road_impact_by_code(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.road_impact_by_code(_in(spark, base), CFG)


def compensation_grid_cells(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.compensation_grid_cells(_in(spark, base), 1000.0, CFG)


def cadastre_after_acquisition(spark: SparkSession, base: str) -> DataFrame:
    """Stores the three layers as they are once the road is built; returns their rows with areas."""
    with Publication(spark, _home(spark, base)) as new:
        left = [cadastre.measured(new.write(f"{name}_after_acquisition", layer), name)
                for name, layer in cadastre.remaining_layers(_in(spark, base), CFG).items()]
    return left[0].unionByName(left[1]).unionByName(left[2])


def publishable_compensation_map(spark: SparkSession, base: str) -> DataFrame:
    """Compensation in squares as small as they can be with at least ten households in each."""
    return public_map.publishable_compensation_map(_in(spark, base), 10, CFG)


def widened_corridor_cost(spark: SparkSession, base: str) -> DataFrame:
    return corridor_reports.widened_corridor_cost(_in(spark, base), (0.0, 2.0, 4.0, 6.0), CFG)


def route_removal_savings(spark: SparkSession, base: str) -> DataFrame:
    """Assets, land and compensation saved by dropping each road route."""
    return routes.route_removal_savings(_in(spark, base), CFG)


def corridor_land_balance(spark: SparkSession, base: str) -> DataFrame:
    """Corridor ground covered by each asset class and by no outline."""
    return routes.corridor_land_balance(_in(spark, base), CFG)


# Reports and stored outputs -------------------------------------------------------------------

def _report(spark: SparkSession, base: str, asset: str) -> DataFrame:
    """Replaces a class's stored ledger and its report; returns the report's rows."""
    with Publication(spark, _home(spark, base)) as new:
        ledger = assessment.store_ledger(new, _in(spark, base), asset, CFG)
    return to_report(ledger, LAYOUTS[asset])


def field_report(spark: SparkSession, base: str) -> DataFrame:
    return _report(spark, base, "field")


def pond_report(spark: SparkSession, base: str) -> DataFrame:
    return _report(spark, base, "pond")


def house_report(spark: SparkSession, base: str) -> DataFrame:
    return _report(spark, base, "house")


def owner_totals_report(spark: SparkSession, base: str) -> DataFrame:
    return to_report(owner_totals(spark, base), LAYOUTS["owner_totals"])


def full_assessment(spark: SparkSession, base: str) -> DataFrame:
    return assessment.full_assessment(_in(spark, base), f"{output_root(spark)}/assessments", CFG)


# Networks, clusters and the dissolved corridor ---------------------------------------------------

def road_intersections(spark: SparkSession, base: str) -> DataFrame:
    from landtake.plans import networks
    return networks.road_intersections(_in(spark, base), CFG)


def road_network_components(spark: SparkSession, base: str) -> DataFrame:
    from landtake.plans import networks
    return networks.road_network_components(_in(spark, base), CFG)


def adjacent_house_clusters(spark: SparkSession, base: str) -> DataFrame:
    from landtake.plans import networks
    return networks.adjacent_house_clusters(_in(spark, base), 5.0, CFG)


def overlapping_parcels(spark: SparkSession, base: str) -> DataFrame:
    from landtake.plans import networks
    return networks.overlapping_parcels(_in(spark, base), CFG)


def corridor_area(spark: SparkSession, base: str) -> DataFrame:
    """Stores the dissolved corridor as a grid-tiled polygon layer and returns its measures."""
    from landtake.plans import networks
    from landtake.plans.prepare import corridor_tiles

    inputs = _in(spark, base)
    tiles = corridor_tiles(inputs, CFG.cell_size * networks.CORRIDOR_CELL_FACTOR, CFG)
    _stored(spark, base, tiles, "corridor")
    return networks.corridor_area(inputs, CFG)


def approx_corridor_area(spark: SparkSession, base: str) -> DataFrame:
    from landtake.plans import networks
    return networks.approx_corridor_area(_in(spark, base), CFG)


def corridor_parts(spark: SparkSession, base: str) -> DataFrame:
    from landtake.plans import networks
    return networks.corridor_parts(_in(spark, base), CFG)


def field_ledger_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merges the current field ledger into the stored one; returns the numbers that changed."""
    from landtake.plans.merge import merge_ledger

    led = L.land_ledger(_in(spark, base), L.FIELD, CFG, with_geometry=True)
    return merge_ledger(spark, led, _home(spark, base))
