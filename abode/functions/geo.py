"""Geometry as Spark column expressions.

Everything here stays inside the JVM: the projection is column trigonometry,
and per-feature geometry is an array of edges consumed with higher-order
functions (``transform``, ``aggregate``, ``exists``). No geometry library and no
Python UDF is involved.

A feature's ``coordinates`` is a list of vertex lists of structs (x = longitude,
y = latitude). Its edges are struct(ax, ay, bx, by): consecutive vertices of a
line; consecutive vertices plus the closing edge of a ring; a single vertex
becomes a zero-length edge, so points and one-vertex lists need no special case.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# An edge as a struct column, or as its fields by name.
Edge = Column | Mapping[str, Column]

# EPSG:3035, Lambert azimuthal equal-area on the GRS80 ellipsoid, centred on
# 52°N 10°E with false easting 4321000 m and false northing 3210000 m.
# Constants follow Snyder, Map Projections: A Working Manual (1987), eqs. 3-12, 24-13.
GRS80_A = 6378137.0
GRS80_F = 1 / 298.257222101
E2 = 2 * GRS80_F - GRS80_F**2
E = math.sqrt(E2)
LAT0 = math.radians(52.0)
LON0 = math.radians(10.0)
FALSE_EASTING = 4321000.0
FALSE_NORTHING = 3210000.0


def _q(sin_phi: float) -> float:
    return (1 - E2) * (
        sin_phi / (1 - E2 * sin_phi**2) - math.log((1 - E * sin_phi) / (1 + E * sin_phi)) / (2 * E)
    )


QP = _q(1.0)
BETA0 = math.asin(_q(math.sin(LAT0)) / QP)
RQ = GRS80_A * math.sqrt(QP / 2)
D = GRS80_A * math.cos(LAT0) / (math.sqrt(1 - E2 * math.sin(LAT0) ** 2) * RQ * math.cos(BETA0))


def project_xy(lon_deg: Column, lat_deg: Column) -> tuple[Column, Column]:
    """Planar (x, y) in metres of EPSG:3035 for longitude and latitude in degrees."""
    phi = F.radians(lat_deg.cast("double"))
    lam = F.radians(lon_deg.cast("double")) - F.lit(LON0)
    s = F.sin(phi)
    q = F.lit(1 - E2) * (
        s / (F.lit(1.0) - F.lit(E2) * s * s)
        - F.log((F.lit(1.0) - F.lit(E) * s) / (F.lit(1.0) + F.lit(E) * s)) / F.lit(2 * E)
    )
    beta = F.asin(q / F.lit(QP))
    sb, cb, cl = F.sin(beta), F.cos(beta), F.cos(lam)
    big_b = F.lit(RQ) * F.sqrt(
        F.lit(2.0) / (F.lit(1.0) + F.lit(math.sin(BETA0)) * sb + F.lit(math.cos(BETA0)) * cb * cl)
    )
    x = F.lit(FALSE_EASTING) + big_b * F.lit(D) * cb * F.sin(lam)
    y = F.lit(FALSE_NORTHING) + (big_b / F.lit(D)) * (
        F.lit(math.cos(BETA0)) * sb - F.lit(math.sin(BETA0)) * cb * cl
    )
    return x, y


def project_vertex_lists(coords: Column) -> Column:
    """The same nested vertex lists with every vertex projected to EPSG:3035."""

    def one(v: Column) -> Column:
        x, y = project_xy(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(coords, lambda ring: F.transform(ring, one))


def is_area(geom_type: Column) -> Column:
    return geom_type.isin("Polygon", "MultiPolygon")


def edges(coords: Column, closed: Column) -> Column:
    """Flat array of edges struct(ax, ay, bx, by) over all non-empty vertex lists.

    ``closed`` (a boolean column) adds the closing edge of each list, so a ring
    that does not repeat its first vertex still counts as closed.
    """

    def list_edges(ring: Column) -> Column:
        n = F.size(ring)
        last_start = F.when(closed, n - 1).otherwise(F.greatest(n - 2, F.lit(0)))
        idx = F.sequence(F.lit(0), last_start)

        def edge(i: Column) -> Column:
            j = F.when(closed, (i + 1) % n).otherwise(F.least(i + 1, n - 1))
            a, b = ring[i], ring[j]
            return F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by"))

        return F.transform(idx, edge)

    non_empty = F.filter(coords, lambda ring: F.size(ring) > 0)
    return F.flatten(F.transform(non_empty, list_edges))


def with_edge_vectors(edge_array: Column) -> Column:
    """Edges with their direction (dx, dy) and inverse squared length (0 for a point).

    Computed once per feature, so each distance test does only a few products.
    """

    def extend(e: Column) -> Column:
        dx = e["bx"] - e["ax"]
        dy = e["by"] - e["ay"]
        len2 = dx * dx + dy * dy
        inv = F.when(len2 == 0, F.lit(0.0)).otherwise(F.lit(1.0) / len2)
        return F.struct(
            e["ax"].alias("ax"),
            e["ay"].alias("ay"),
            e["bx"].alias("bx"),
            e["by"].alias("by"),
            dx.alias("dx"),
            dy.alias("dy"),
            inv.alias("inv"),
        )

    return F.transform(edge_array, extend)


def segment_distance(px: Column, py: Column, e: Edge) -> Column:
    """Euclidean distance from point (px, py) to the segment of edge ``e`` (with vectors)."""
    t = F.greatest(
        F.lit(0.0), F.least(F.lit(1.0), ((px - e["ax"]) * e["dx"] + (py - e["ay"]) * e["dy"]) * e["inv"])
    )
    return F.hypot(e["ax"] + t * e["dx"] - px, e["ay"] + t * e["dy"] - py)


def min_edge_distance(px: Column, py: Column, edge_array: Column) -> Column:
    """Least distance from (px, py) to any edge; null for an empty edge array."""
    return F.array_min(F.transform(edge_array, lambda e: segment_distance(px, py, e)))


def inside_even_odd(px: Column, py: Column, edge_array: Column) -> Column:
    """True when (px, py) is inside the rings by the even-odd rule (a ray cast to +x)."""

    def crosses(e: Column) -> Column:
        straddles = (e["ay"] > py) != (e["by"] > py)
        x_at = e["ax"] + (py - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])
        # a straddling edge is never horizontal, so the division is safe in that branch
        return F.when(straddles, px < x_at).otherwise(F.lit(False))

    return F.aggregate(edge_array, F.lit(False), lambda acc, e: acc != crosses(e))


def crosses_rightward(e: Edge, y: Column, x_from: Column, x_to: Column) -> Column:
    """True when edge ``e`` cuts the way at height ``y`` from ``x_from`` right to ``x_to``."""
    x_at = e["ax"] + (y - e["ay"]) * (e["bx"] - e["ax"]) / (e["by"] - e["ay"])
    return F.when((e["ay"] > y) != (e["by"] > y), (x_at > x_from) & (x_at <= x_to)).otherwise(F.lit(False))


def crosses_upward(e: Edge, x: Column, y_from: Column, y_to: Column) -> Column:
    """True when edge ``e`` cuts the way at ``x`` from ``y_from`` up to ``y_to``."""
    y_at = e["ay"] + (x - e["ax"]) * (e["by"] - e["ay"]) / (e["bx"] - e["ax"])
    return F.when((e["ax"] > x) != (e["bx"] > x), (y_at > y_from) & (y_at <= y_to)).otherwise(F.lit(False))


def feature_distance(px: Column, py: Column, edge_array: Column, area: Column) -> Column:
    """Distance from a point to a feature: 0 inside an area, else to its nearest edge."""
    return F.when(area & inside_even_odd(px, py, edge_array), F.lit(0.0)).otherwise(
        min_edge_distance(px, py, edge_array)
    )


def segment_touches_box(e: Column, west: Column, east: Column, south: Column, north: Column) -> Column:
    """True when the closed segment of ``e`` meets the closed box (Liang-Barsky clipping)."""

    def slab(a: Column, d: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
        t1 = (lo - a) / d
        t2 = (hi - a) / d
        inside = (a >= lo) & (a <= hi)
        t_enter = F.when(d == 0, F.when(inside, F.lit(0.0)).otherwise(F.lit(2.0))).otherwise(
            F.least(t1, t2)
        )
        t_exit = F.when(d == 0, F.when(inside, F.lit(1.0)).otherwise(F.lit(-1.0))).otherwise(
            F.greatest(t1, t2)
        )
        return t_enter, t_exit

    xin, xout = slab(e["ax"], e["bx"] - e["ax"], west, east)
    yin, yout = slab(e["ay"], e["by"] - e["ay"], south, north)
    return F.greatest(F.lit(0.0), xin, yin) <= F.least(F.lit(1.0), xout, yout)


def feature_touches_box(
    edge_array: Column, area: Column, west: Column, east: Column, south: Column, north: Column
) -> Column:
    """True when a feature intersects the closed box.

    A vertex or edge inside or crossing the box, or, for an area, the box lying
    inside it (tested with one corner by the even-odd rule).
    """
    touches = F.exists(edge_array, lambda e: segment_touches_box(e, west, east, south, north))
    return touches | (area & inside_even_odd(west, south, edge_array))


def envelope(edge_array: Column) -> tuple[Column, Column, Column, Column]:
    """(min x, max x, min y, max y) over all edge ends."""
    xs = F.transform(edge_array, lambda e: F.least(e["ax"], e["bx"]))
    xe = F.transform(edge_array, lambda e: F.greatest(e["ax"], e["bx"]))
    ys = F.transform(edge_array, lambda e: F.least(e["ay"], e["by"]))
    ye = F.transform(edge_array, lambda e: F.greatest(e["ay"], e["by"]))
    return F.array_min(xs), F.array_max(xe), F.array_min(ys), F.array_max(ye)


def cell_range(lo: Column, hi: Column, size: float) -> Column:
    """Grid cell indices covering [lo, hi] for square cells of side ``size``."""
    return F.sequence(F.floor(lo / F.lit(size)).cast("long"), F.floor(hi / F.lit(size)).cast("long"))
