"""Column functions over WKB geometry, backed by the JTS SQL functions of ``landtake.jvm``.

Each function returns a Column; the session must have the functions registered
(``register_geometry_functions``), which every plan in this package does on entry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _call(name: str, *cols: ColumnOrName) -> Column:
    return F.call_function(name, *[_c(c) for c in cols])


def info(geom: ColumnOrName) -> Column:
    """Struct of decodable, geom_type, points, xmin..ymax, area, length, parts, holes, valid, empty."""
    return _call("geom_info", geom)


def area(geom: ColumnOrName) -> Column:
    """Planar area, holes subtracted and parts added (ST_Area)."""
    return _call("geom_area", geom)


def length(geom: ColumnOrName) -> Column:
    """Planar length, parts added (ST_Length)."""
    return _call("geom_length", geom)


def buffer(geom: ColumnOrName, radius: ColumnOrName) -> Column:
    """Buffer with round caps and joins, 8 segments per quarter circle (ST_Buffer)."""
    return _call("geom_buffer", geom, radius)


def intersects(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whether two geometries share a point, boundary contact included (ST_Intersects)."""
    return _call("geom_intersects", a, b)


def outline_box(geom: ColumnOrName) -> Column:
    """Struct of xmin, ymin, xmax, ymax of a polygonal geometry; NULL for any other or an empty one."""
    return _call("geom_outline_box", geom)


def outline_meets(outline: ColumnOrName, other: ColumnOrName) -> Column:
    """Whether ``outline`` is a usable polygon that shares a point with ``other``."""
    return _call("geom_outline_meets", outline, other)


def merges(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Whether two polygons unite to one: they share area or boundary, not just single points."""
    return _call("geom_merges", a, b)


def union_all(geoms: ColumnOrName) -> Column:
    """Union of an array of geometries (ST_Union as an aggregate over a collected list)."""
    return _call("geom_union_all", geoms)


def clip(geom: ColumnOrName, cover: ColumnOrName) -> Column:
    """Polygonal part of ``geom`` inside the union of the ``cover`` array, as a multipolygon."""
    return _call("geom_clip", geom, cover)


def without(geom: ColumnOrName, cover: ColumnOrName) -> Column:
    """Polygonal part of ``geom`` outside the union of the ``cover`` array, as a multipolygon."""
    return _call("geom_without", geom, cover)


def intersection_area(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Planar area of the intersection of two geometries."""
    return _call("geom_intersection_area", a, b)


def remainder(geom: ColumnOrName, cover: ColumnOrName) -> Column:
    """Struct(pieces, area, smallest) of ``geom`` minus the union of the ``cover`` array."""
    return _call("geom_remainder", geom, cover)


def distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Smallest planar distance between two geometries."""
    return _call("geom_distance", a, b)


def distance_to_all(geom: ColumnOrName, others: ColumnOrName) -> Column:
    """Smallest planar distance from ``geom`` to any geometry of an array."""
    return _call("geom_distance_to_all", geom, others)


def chainage(line: ColumnOrName, outline: ColumnOrName, reach: ColumnOrName) -> Column:
    """Struct of from_m, to_m (the stretch of a line within reach of an outline) and distance; NULL if there is none."""
    return _call("geom_chainage", line, outline, reach)


def centroid(geom: ColumnOrName) -> Column:
    """Area-weighted centroid as struct(x, y)."""
    return _call("geom_centroid", geom)


def line_contact(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Struct(kind, points) describing how two lines meet; NULL when they do not."""
    return _call("geom_line_contact", a, b)


def polygon_parts(geom: ColumnOrName) -> Column:
    """Array of the polygons of a polygonal geometry."""
    return _call("geom_polygon_parts", geom)


def clip_box(geom: ColumnOrName, xmin, ymin, xmax, ymax) -> Column:
    """Polygonal part of ``geom`` inside an axis-aligned box."""
    return _call("geom_clip_box", geom, _lit(xmin), _lit(ymin), _lit(xmax), _lit(ymax))


def as_multipolygon(geom: ColumnOrName) -> Column:
    """Polygonal parts of a geometry as a multipolygon."""
    return _call("geom_as_multipolygon", geom)


def cells(geom: ColumnOrName, size) -> Column:
    """Array of struct(cx, cy): the grid cells of side ``size`` the geometry meets."""
    return _call("geom_cells", geom, _lit(size))


def is_usable_polygon(geom: ColumnOrName) -> Column:
    """True for a non-empty, valid polygon or multipolygon."""
    return _call("geom_is_usable_polygon", geom)


def declared_srid(geom: ColumnOrName) -> Column:
    """Coordinate system that the header of extended WKB declares; 0 if none."""
    head = F.hex(F.substring(_c(geom), 1, 9))
    little = F.substring(head, 1, 2) == "01"
    flags = F.conv(F.substring(head, F.when(little, F.lit(9)).otherwise(F.lit(3)), F.lit(2)), 16, 10).cast("int")
    swapped = F.concat(*(F.substring(head, at, 2) for at in (17, 15, 13, 11)))
    number = F.conv(F.when(little, swapped).otherwise(F.substring(head, 11, 8)), 16, 10).cast("long")
    declared = (F.length(head) == 18) & F.substring(head, 1, 2).isin("00", "01") & (flags.bitwiseAND(0x20) != 0)
    return F.when(declared, number).otherwise(F.lit(0))


def outside_range(geom: ColumnOrName, xmin, ymin, xmax, ymax) -> Column:
    """Whether any coordinate lies outside the given ranges."""
    return _call("geom_outside_range", geom, _lit(xmin), _lit(ymin), _lit(xmax), _lit(ymax))


def cell_share(geoms: ColumnOrName, xmin, ymin, xmax, ymax) -> Column:
    """Struct(area, chi, left, bottom, corner) of the union of ``geoms`` within one grid cell."""
    return _call("geom_cell_share", geoms, _lit(xmin), _lit(ymin), _lit(xmax), _lit(ymax))


def _lit(v) -> Column:
    if isinstance(v, Column):
        return v
    return F.lit(float(v))
