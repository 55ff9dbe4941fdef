"""A compensation map fit for the public: no square shows fewer households than can hide a single one.

Squares start large and are split into quarters for as long as every quarter that holds something
still holds enough households. Dense places thus get small squares and scattered ones large squares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landtake.config import AssessmentConfig
from landtake.plans.corridor_reports import placed_assets
from landtake.session import cut_lineage
from landtake.sources.tables import Inputs

SQUARE = ["level", "cell_x", "cell_y"]


def hiding_squares(assets: DataFrame, k: int = 10, smallest: int = 100, halvings: int = 7) -> DataFrame:
    """Squares that hold at least ``k`` distinct ids and can't be split without showing fewer.

    assets: id, x, y, sum_money; rows without an id are left out. Sides run from ``smallest`` times two to
    the power of ``halvings`` down to ``smallest``. Returns side, cell_x, cell_y (the corner, in sides), owners,
    assets and sum_money (null if nothing there is priced). Assets in squares of too few ids are withheld.

    All sizes are counted together, from sums for each owner in the smallest squares, so neither a crowded
    square nor an owner of very many assets meets in one task.
    """
    at = [F.floor(F.col(c) / F.lit(float(smallest))).alias(f"cell_{c}") for c in ("x", "y")]
    owned = assets.filter(F.col("id").isNotNull()).groupBy("id", *at).agg(
        F.count(F.lit(1)).alias("assets"), F.sum("sum_money").alias("sum_money"))
    # A square twice as large has the halves of its quarters' numbers, rounded down.
    levels = owned.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(halvings)))).select(
        "id", "level", F.expr("shiftright(cell_x, level)").alias("cell_x"), F.expr("shiftright(cell_y, level)").alias("cell_y"),
        "assets", "sum_money")
    squares = cut_lineage(
        levels.groupBy(*SQUARE, "id").agg(F.sum("assets").alias("assets"), F.sum("sum_money").alias("sum_money"))
        .groupBy(*SQUARE).agg(F.count(F.lit(1)).alias("owners"), F.sum("assets").alias("assets"), F.sum("sum_money").alias("sum_money")))
    divisible = squares.filter(F.col("level") < halvings).groupBy(
        (F.col("level") + 1).alias("level"), F.shiftright("cell_x", 1).alias("cell_x"), F.shiftright("cell_y", 1).alias("cell_y")
    ).agg(F.min("owners").alias("fewest")).filter(F.col("fewest") >= k)
    whole = cut_lineage(squares.join(divisible, SQUARE, "left_anti"))
    # A square inside one that stays whole isn't reached by splitting.
    around = whole.filter(F.col("level") < halvings).select(
        *[F.col(c).alias(f"inner_{c}") for c in SQUARE], F.explode(F.sequence(F.col("level") + 1, F.lit(halvings))).alias("level"))
    around = around.select(
        *[f"inner_{c}" for c in SQUARE], "level",
        *[F.expr(f"shiftright(inner_{c}, level - inner_level)").alias(c) for c in ("cell_x", "cell_y")])
    hidden = around.join(whole.select(*SQUARE), SQUARE, "left_semi").select(*[F.col(f"inner_{c}").alias(c) for c in SQUARE]).distinct()
    return whole.filter(F.col("owners") >= k).join(hidden, SQUARE, "left_anti").select(
        F.expr(f"shiftleft({int(smallest)}L, level)").alias("side"), "cell_x", "cell_y", "owners", "assets", "sum_money")


def publishable_compensation_map(inputs: Inputs, k: int = 10, cfg: AssessmentConfig = AssessmentConfig()) -> DataFrame:
    """Owners, assets and money of the three ledgers in squares of 12800 to 100 metres with at least ``k`` owners each."""
    return hiding_squares(placed_assets(inputs, cfg).filter(F.col("area").isNotNull()), k)
