"""Reference SQL of the checks that need no geometry, by query name.

The statements live beside their queries; each reads the input tables as views named after them
and returns exactly the rows of the query of the same name.
"""

from __future__ import annotations

from landtake.plans import faults, registers

STATEMENTS = {
    "field_faults": faults.FIELD_FAULTS_SQL,
    "pond_faults": faults.POND_FAULTS_SQL,
    "house_faults": faults.HOUSE_FAULTS_SQL,
    "fault_summary": faults.FAULT_SUMMARY_SQL,
    "type_usage": registers.TYPE_USAGE_SQL,
    "owner_asset_counts": registers.OWNER_ASSET_COUNTS_SQL,
    "register_geometry_coverage": registers.REGISTER_GEOMETRY_COVERAGE_SQL,
    "unregistered_geometries": registers.UNREGISTERED_GEOMETRIES_SQL,
    "duplicate_geometry_nums": registers.DUPLICATE_GEOMETRY_NUMS_SQL,
}
