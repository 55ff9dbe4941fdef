"""Valuation arithmetic: land and building value, household allowance, totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_whole_money(amount: Column) -> Column:
    """Stores a double amount as an int the way an integer column does: round half to even.

    A bare cast would truncate (3.5 -> 3) and ``round`` rounds half up (2.5 -> 3). Values out of
    int range raise under ANSI mode rather than wrap.
    """
    return F.rint(amount).cast("int")


def land_value(area: Column, price: Column) -> Column:
    """Clipped area times the unit price; NULL if either is NULL."""
    return area * price


def building_value(area: Column, floor: Column, price: Column) -> Column:
    """Whole footprint times storeys times unit price, multiplied in that order."""
    return (area * floor) * price


def allowance(members: Column, value: Column, rate: float = 0.01) -> Column:
    """Household allowance ``(members × value) × rate`` as an int.

    The multiplication order matters for ties: (5 × 610) × 0.01 rounds to 30, while
    5 × (610 × 0.01) rounds to 31.
    """
    return to_whole_money((members * value) * F.lit(float(rate)))


def total(value: Column, allowance_col: Column) -> Column:
    """Value plus allowance; NULL if either is NULL."""
    return value + allowance_col
