"""Little-endian WKB encoding of simple shapes, for building test geometries by hand."""

import struct


def _ring(coords):
    pts = list(coords)
    if pts[0] != pts[-1]:
        pts.append(pts[0])
    return struct.pack("<I", len(pts)) + b"".join(struct.pack("<dd", x, y) for x, y in pts)


def box_ring(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def polygon(shell, *holes):
    rings = [shell, *holes]
    return b"\x01" + struct.pack("<II", 3, len(rings)) + b"".join(_ring(r) for r in rings)


def multipolygon(*polys):
    """Each argument is a list of rings (shell first)."""
    body = b"".join(polygon(*rings) for rings in polys)
    return b"\x01" + struct.pack("<II", 6, len(polys)) + body


def box(x0, y0, x1, y1):
    return multipolygon([box_ring(x0, y0, x1, y1)])


def linestring(*pts):
    return b"\x01" + struct.pack("<II", 2, len(pts)) + b"".join(struct.pack("<dd", x, y) for x, y in pts)
