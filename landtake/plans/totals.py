"""Per-owner totals over the three ledgers.

The true totals sum each ledger per owner first and then join the three sums to the owners, so
no class is multiplied by another's row count. ``owner_totals_fanout`` reproduces the figures of
joining all three ledgers to the owners before summing, where each class is multiplied by the
owner's row counts in the other two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.plans import ledgers as L
from landtake.sources.tables import Inputs

TOTAL_COLUMNS = ["id", "name", "house_money", "field_money", "pond_money"]


class LedgerSet:
    """The three ledgers of one assessment, sharing one set of road buffers."""

    def __init__(self, inputs: Inputs, cfg: AssessmentConfig = AssessmentConfig(),
                 frames: dict[str, DataFrame] | None = None):
        self.inputs = inputs
        self.cfg = cfg
        self._frames = dict(frames or {})
        self._pieces = None

    @property
    def pieces(self) -> DataFrame:
        if self._pieces is None:
            self._pieces = L.pieces_for(self.inputs, self.cfg).persist()
        return self._pieces

    def get(self, asset: str) -> DataFrame:
        if asset not in self._frames:
            self._frames[asset] = L.ledger(self.inputs, asset, self.cfg, self.pieces)
        return self._frames[asset]

    def all_rows(self, columns: list[str]) -> DataFrame:
        """Rows of all three ledgers with a ``class`` column and the requested columns."""
        parts = [self.get(a).select(F.lit(a).alias("class"), *columns) for a in ("field", "pond", "house")]
        return parts[0].unionByName(parts[1]).unionByName(parts[2])


def per_owner(ledger: DataFrame, label: str) -> DataFrame:
    """Sum of non-NULL sum_money and row count per owner id; NULL ids belong to no owner."""
    return (
        ledger.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.sum("sum_money").alias(f"{label}_money"), F.count(F.lit(1)).alias(f"{label}_rows"))
    )


def owner_totals(inputs: Inputs, ledgers: LedgerSet | None = None, fanout: bool = False) -> DataFrame:
    """One row per owner: id, name and the house, field and pond money owed.

    With ``fanout`` the amounts are those of joining before summing: house × max(1, fields) ×
    max(1, ponds), and likewise for the other two classes.
    """
    ledgers = ledgers or LedgerSet(inputs)
    out = inputs.owners.select("id", "name")
    for label in ("house", "field", "pond"):
        out = out.join(per_owner(ledgers.get(label), label), "id", "left")
    if fanout:
        n = {c: F.greatest(F.lit(1), F.coalesce(F.col(f"{c}_rows"), F.lit(0))) for c in ("house", "field", "pond")}
        out = out.select(
            "id",
            "name",
            (F.col("house_money") * n["field"] * n["pond"]).alias("house_money"),
            (F.col("field_money") * n["house"] * n["pond"]).alias("field_money"),
            (F.col("pond_money") * n["house"] * n["field"]).alias("pond_money"),
        )
    return out.select(*TOTAL_COLUMNS)
