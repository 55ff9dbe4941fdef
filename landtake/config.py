"""Parameters of an assessment; defaults are the compensation rules' own constants."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AssessmentConfig:
    # Household allowance: this share of an asset's value per household member.
    allowance_rate: float = 0.01
    # Buildings whose numbers share this many leading characters form one compound.
    compound_prefix: int = 6
    # Side of the square grid cells used to partition spatial joins, in metres.
    cell_size: float = 250.0
    # Extra width added to every road (what-if studies); 0 reproduces the plain corridor.
    extra_width: float = 0.0
    # Integer road widths halve with integer division when set.
    integer_width: bool = False
    # Largest road-buffer side, in bytes, that is broadcast to the parcel scan.
    broadcast_limit_bytes: int = 64 * 1024 * 1024
    # Declared spatial reference of all coordinates (UTM zone 18N, planar metres).
    srid: int = 32618
