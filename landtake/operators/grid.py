"""Grid-partitioned spatial join (partition-based spatial merge join).

Both sides are replicated to the square grid cells they cover, equi-joined on the cell, filtered
by bounding-box overlap and finally tested with the exact predicate. This turns a theta join that
Catalyst would plan as a nested loop into a hash or sort-merge equi-join that partitions like any
other key.

Rows of the left side pick a grid *level*: level k has cells ``cell_size * 64**k`` wide, and a row
uses the finest level at which its bounding box spans at most ``max_cells`` cells. Very large or
misplaced geometries therefore replicate to a handful of coarse cells instead of millions of fine
ones; the right side is replicated at every level, which costs little because coarse cells are
few. No candidate is ever dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landtake.functions import geometry as G
from landtake.operators.sizing import within_bytes

LEVEL_FACTOR = 64
LEVELS = 4


def _span(lo: Column, hi: Column, size: float) -> Column:
    return F.floor(hi / F.lit(size)) - F.floor(lo / F.lit(size)) + 1


def with_level(df: DataFrame, cell_size: float, max_cells: int = 64) -> DataFrame:
    """Adds ``_level``: the finest grid level at which the row's box covers few cells."""
    level = F.lit(LEVELS - 1)
    for k in reversed(range(LEVELS - 1)):
        size = cell_size * LEVEL_FACTOR**k
        ncells = _span(F.col("xmin"), F.col("xmax"), size) * _span(F.col("ymin"), F.col("ymax"), size)
        level = F.when(ncells <= max_cells, F.lit(k)).otherwise(level)
    return df.withColumn("_level", level)


def explode_box_cells(df: DataFrame, cell_size: float, max_cells: int = 64) -> DataFrame:
    """Replicates each row to every cell of its bounding box at its own level."""
    leveled = with_level(df, cell_size, max_cells)
    size = F.lit(cell_size) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_level"))
    return (
        leveled.withColumn("_cx", F.explode(F.sequence(F.floor(F.col("xmin") / size),
                                                       F.floor(F.col("xmax") / size))))
        .withColumn("_cy", F.explode(F.sequence(F.floor(F.col("ymin") / size),
                                                F.floor(F.col("ymax") / size))))
    )


def _tag_level(k: int):
    def tag(c):
        return F.struct(F.lit(k).alias("level"), c["cx"].alias("cx"), c["cy"].alias("cy"))

    return tag


def explode_geometry_cells(df: DataFrame, geom: str, cell_size: float) -> DataFrame:
    """Replicates each row to the cells its geometry actually meets, at every grid level."""
    levels = [
        F.transform(G.cells(F.col(geom), cell_size * LEVEL_FACTOR**k), _tag_level(k))
        for k in range(LEVELS)
    ]
    return (
        df.withColumn("_cell", F.explode(F.concat(*levels)))
        .withColumn("_level", F.col("_cell.level"))
        .withColumn("_cx", F.col("_cell.cx"))
        .withColumn("_cy", F.col("_cell.cy"))
        .drop("_cell")
    )


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    cell_size: float,
    right_geom: str = "r_geom",
    broadcast_limit_bytes: int | None = 64 * 1024 * 1024,
    max_cells: int = 64,
    margin: float = 0.0,
) -> DataFrame:
    """Left x right rows whose bounding boxes overlap (expanded by ``margin``), once per shared cell.

    ``left`` must carry ``xmin, ymin, xmax, ymax``; ``right`` its geometry in ``right_geom`` and its
    box in ``r_xmin, r_ymin, r_xmax, r_ymax``. When ``margin`` is positive the right geometry's
    cells must already account for it (pass a buffered geometry). A pair sharing several cells
    appears once per shared cell; callers aggregate by key. The right side is broadcast only
    after a size check against ``broadcast_limit_bytes``; otherwise both sides shuffle on the
    cell key and adaptive execution splits hot cells.
    """
    lcells = explode_box_cells(left.filter(F.col("xmin").isNotNull()), cell_size, max_cells)
    rcells = explode_geometry_cells(right, right_geom, cell_size)
    # The broadcast side is the cell-replicated one, so its replicated bytes are what is checked.
    if broadcast_limit_bytes is not None and within_bytes(rcells, F.col(right_geom), broadcast_limit_bytes):
        rcells = F.broadcast(rcells)
    m = F.lit(float(margin))
    joined = lcells.join(rcells, ["_level", "_cx", "_cy"], "inner").filter(
        (F.col("xmin") <= F.col("r_xmax") + m)
        & (F.col("xmax") >= F.col("r_xmin") - m)
        & (F.col("ymin") <= F.col("r_ymax") + m)
        & (F.col("ymax") >= F.col("r_ymin") - m)
    )
    return joined.drop("_level", "_cx", "_cy")


def occupied_windows(pieces: DataFrame, parts: int = 4, most: int = 16) -> list[tuple[float, float, float, float]]:
    """At most ``most`` boxes that hold all pieces (``r_geom`` with its box), to narrow a scan by.

    They are the occupied ones of about ``parts`` by ``parts`` squares, each cut to what lies in it, or a
    single box if more are occupied.
    """
    sides = ("xmin", "ymin", "xmax", "ymax")
    whole = pieces.agg(*(getattr(F, side[1:])(f"r_{side}").alias(side) for side in sides)).first()
    if whole["xmin"] is None:
        return []
    size = max(whole["xmax"] - whole["xmin"], whole["ymax"] - whole["ymin"], 1.0) / parts
    met = pieces.select(*(f"r_{side}" for side in sides), F.explode(G.cells(F.col("r_geom"), size)).alias("c"))
    windows = met.groupBy("c").agg(
        F.min(F.greatest("r_xmin", F.col("c.cx") * size)), F.min(F.greatest("r_ymin", F.col("c.cy") * size)),
        F.max(F.least("r_xmax", (F.col("c.cx") + 1) * size)), F.max(F.least("r_ymax", (F.col("c.cy") + 1) * size)))
    found = [tuple(row)[1:] for row in windows.limit(most + 1).collect()]
    return found if len(found) <= most else [tuple(whole)]


def within_windows(boxed: DataFrame, windows: list[tuple[float, float, float, float]]) -> DataFrame:
    """Rows whose box meets one of the windows: plain comparisons, which reach the scan."""
    meets = [(F.col("xmin") <= x1) & (F.col("xmax") >= x0) & (F.col("ymin") <= y1) & (F.col("ymax") >= y0)
             for x0, y0, x1, y1 in windows]
    return boxed.filter(reduce(lambda a, b: a | b, meets) if meets else F.lit(False))


def _own_level(xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell_size: float,
               max_cells: int) -> Column:
    level = F.lit(LEVELS - 1)
    for k in reversed(range(LEVELS - 1)):
        size = cell_size * LEVEL_FACTOR**k
        level = F.when(_span(xmin, xmax, size) * _span(ymin, ymax, size) <= max_cells, F.lit(k)).otherwise(level)
    return level


def _in_cells(df: DataFrame, x0: Column, y0: Column, x1: Column, y1: Column, levels: Column,
              cell_size: float) -> DataFrame:
    """Replicates rows to the cells of their box at each of the given levels."""
    out = df.withColumn("_level", F.explode(levels))
    size = F.lit(cell_size) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_level"))
    return (
        out.withColumn("_cx", F.explode(F.sequence(F.floor(x0 / size), F.floor(x1 / size))))
        .withColumn("_cy", F.explode(F.sequence(F.floor(y0 / size), F.floor(y1 / size))))
    )


def box_pairs(left: DataFrame, right: DataFrame, cell_size: float, margin: float = 0.0,
              max_cells: int = 64) -> DataFrame:
    """Every left x right pair whose boxes overlap (right box grown by ``margin``), exactly once.

    Left rows carry ``xmin..ymax``, right rows ``r_xmin..r_ymax``. Each side picks its own grid
    level from its box, and a pair meets at the coarser of the two: left rows at their own level
    meet right rows of that and all finer levels, then right rows at their own level meet left rows
    of finer ones. So small boxes never meet each other in a large cell. A pair is kept only in the
    cell holding the lower-left corner of the boxes' overlap, so none is emitted twice and no
    de-duplication shuffle is needed.
    """
    m = F.lit(float(margin))
    lhs = left.filter(F.col("xmin").isNotNull()).withColumn(
        "_la", _own_level(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"), cell_size, max_cells))
    rx0, ry0 = F.col("r_xmin") - m, F.col("r_ymin") - m
    rx1, ry1 = F.col("r_xmax") + m, F.col("r_ymax") + m
    rhs = right.filter(F.col("r_xmin").isNotNull()).withColumn("_lb", _own_level(rx0, ry0, rx1, ry1, cell_size, max_cells))
    box = (F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    coarsest = F.lit(LEVELS - 1)
    cell = ["_level", "_cx", "_cy"]
    joined = _in_cells(lhs, *box, F.array("_la"), cell_size).join(
        _in_cells(rhs, rx0, ry0, rx1, ry1, F.sequence(F.col("_lb"), coarsest), cell_size), cell
    ).unionByName(
        _in_cells(lhs.filter(F.col("_la") < coarsest), *box, F.sequence(F.col("_la") + 1, coarsest), cell_size).join(
            _in_cells(rhs, rx0, ry0, rx1, ry1, F.array("_lb"), cell_size), cell)
    )
    size = F.lit(cell_size) * F.pow(F.lit(float(LEVEL_FACTOR)), F.col("_level"))
    keep = (
        (F.col("xmin") <= rx1) & (F.col("xmax") >= rx0)
        & (F.col("ymin") <= ry1) & (F.col("ymax") >= ry0)
        & (F.col("_cx") == F.floor(F.greatest(F.col("xmin"), rx0) / size))
        & (F.col("_cy") == F.floor(F.greatest(F.col("ymin"), ry0) / size))
    )
    return joined.filter(keep).drop("_level", "_cx", "_cy", "_la", "_lb")
