"""Counting features near many places without making a row for each pair.

Places and feature edges meet in grid cells as wide as the radius. In a cell, the
features in range of each place and the features that touch each box are two
tables of zeros and ones; their matrix product holds the count for every place
and box. So what is sent grows with places and features, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ..functions import geo
from .boxes import CENTRE

CELL = ("_cy", "_cx")
ENVELOPE = ("deg_minx", "deg_maxx", "deg_miny", "deg_maxy")
ENDS = ("ax", "ay", "bx", "by")
# Rows of a cell counted by one task at a time; more are dealt over several.
MOST_ROWS = 200_000
# Entries of the largest tables that a task holds.
ENTRIES = 1 << 22


def _numbers(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [table.column(n).to_numpy() for n in names]


def _in_range(x: np.ndarray, y: np.ndarray, cell: tuple[float, float], radius: float, edges: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each place is within the radius of each feature, or inside it; edges are in order of ``feature``."""
    n = edges["feature"][-1] + 1
    found = np.zeros((len(x), n), bool)
    x0, y0 = cell
    ax, ay, bx, by = (edges[c] for c in ENDS)
    dx, dy = bx - ax, by - ay
    length2 = dx * dx + dy * dy
    inverse = np.divide(1.0, length2, out=np.zeros_like(length2), where=length2 > 0)
    of_area = np.flatnonzero(edges["area"])
    cax, cay, cbx, cby, corner = (edges[c][of_area] for c in (*ENDS, "corner"))
    at_x0 = np.where((cax > x0) != (cbx > x0), cay + (x0 - cax) * (cby - cay) / (cbx - cax), np.nan)
    step = max(1, ENTRIES // len(ax))
    for i in range(0, len(x), step):
        px, py = x[i : i + step, None], y[i : i + step, None]
        off_x, off_y = px - ax, py - ay
        t = np.minimum(np.maximum((off_x * dx + off_y * dy) * inverse, 0.0), 1.0)
        off_x -= t * dx
        off_y -= t * dy
        place, edge = np.nonzero(off_x * off_x + off_y * off_y <= radius * radius)
        found[i + place, edges["feature"][edge]] = True
        if len(of_area):
            # From the cell's corner up to the place's height, then across to the place.
            up = (at_x0 > y0) & (at_x0 <= py)
            at_y = cax + (py - cay) * (cbx - cax) / (cby - cay)
            across = ((cay > py) != (cby > py)) & (at_y > x0) & (at_y <= px)
            place, edge = np.nonzero(up ^ across ^ (corner == 1))
            turns = np.bincount(place * n + edges["feature"][of_area[edge]], minlength=len(px) * n)
            found[i : i + step] |= turns.reshape(-1, n) % 2 == 1
    return found


def _counts(places: pa.Table, features: pa.Table, radius: float, half: float | None) -> np.ndarray:
    """The count of each row of ``places``, all of one cell; ``features`` has that cell's edges and missed boxes."""
    counts = np.zeros(len(places), np.int64)
    if not len(places) or not len(features):
        return counts
    names = pc.dictionary_encode(features.column("feature").combine_chunks())
    feature, is_miss = names.indices.to_numpy(), pc.is_valid(features.column("_rlat")).to_numpy()
    rows = np.flatnonzero(~is_miss)
    rows = rows[np.argsort(feature[rows], kind="stable")]
    numbers, dense = np.unique(feature[rows], return_inverse=True)
    edges = dict(zip((*ENDS, "corner", "area"), (c[rows] for c in _numbers(features, *ENDS, "corner", "area"))), feature=dense)
    minx, maxx, miny, maxy = (c[rows][np.unique(dense, return_index=True)[1], None] for c in _numbers(features, *ENVELOPE))

    x, y = _numbers(places, "_px", "_py")
    spots, spot = np.unique(x + 1j * y, return_inverse=True)
    cell = tuple(places.column(c)[0].as_py() * radius for c in reversed(CELL))
    if half is not None:
        lat, lon = _numbers(places, *CENTRE)
        boxes, box = np.unique(lat + 1j * lon, return_inverse=True)
        missed = np.flatnonzero(is_miss)
        miss_lat, miss_lon = (c[missed] for c in _numbers(features, *CENTRE))
        at = np.searchsorted(boxes, miss_lat + 1j * miss_lon)
        known = (at < len(boxes)) & np.isin(feature[missed], numbers)
        known[known] = boxes[at[known]] == (miss_lat + 1j * miss_lon)[known]
        miss_box, miss_feature = at[known], np.searchsorted(numbers, feature[missed[known]])
    step = min(4096, max(1, 4 * ENTRIES // len(numbers)))
    order = np.argsort(spot, kind="stable")
    for i in range(0, len(spots), step):
        own = order[slice(*np.searchsorted(spot[order], (i, i + step)))]
        near = _in_range(spots.real[i : i + step], spots.imag[i : i + step], cell, radius, edges)
        if half is None:
            counts[own] = near.sum(axis=1)[spot[own] - i]
            continue
        near = near.astype(np.float32)
        for j in range(0, len(boxes), step):
            south, west = boxes.real[j : j + step] - half, boxes.imag[j : j + step] - half
            north, east = boxes.real[j : j + step] + half, boxes.imag[j : j + step] + half
            meets = (minx <= east) & (maxx >= west) & (miny <= north) & (maxy >= south)
            here = (miss_box >= j) & (miss_box < j + step)
            meets[miss_feature[here], miss_box[here] - j] = False
            asked = own[(box[own] >= j) & (box[own] < j + step)]
            counts[asked] = (near @ meets.astype(np.float32))[spot[asked] - i, box[asked] - j]
    return counts


def count_nearby(
    rows: DataFrame, edges: DataFrame, name: str, radius: float, missed: DataFrame | None = None, half: float | None = None
) -> DataFrame:
    """``rows`` with, as ``name``, the number of features within ``radius`` metres of latitude and longitude.

    With ``half``, only features count that touch the box reaching ``half`` degrees
    from (_rlat, _rlon). ``edges`` is an ``edge_grid`` of cells as wide as the radius
    that carries ENVELOPE. ``missed`` has, for each cell, the boxes that a feature's
    envelope meets but the feature does not. ``rows`` are read twice.
    """
    x, y = geo.project_xy(F.col("longitude"), F.col("latitude"))
    placed = rows.withColumns({"_px": x, "_py": y})
    placed = placed.withColumns({"_cy": F.floor(F.col("_py") / radius), "_cx": F.floor(F.col("_px") / radius)})
    cells = placed.groupBy(*CELL).agg(F.ceil(F.count(F.lit(1)) / MOST_ROWS).alias("_parts"))
    part = F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_parts"), F.lit(0))
    # At most one row for every MOST_ROWS rows.
    placed = placed.join(F.broadcast(cells.where("_parts > 1")), list(CELL), "left").withColumn("_part", part).drop("_parts")

    columns = [*CELL, "feature", "area", *ENVELOPE, *ENDS, "corner", *CENTRE]
    key = F.concat_ws(":", "osm_type", "feature_id").alias("feature")
    none = [F.lit(None).cast("double").alias(c) for c in CENTRE]
    met = edges.select(F.col("cy").alias("_cy"), F.col("cx").alias("_cx"), key, "area", *ENVELOPE, *ENDS, "corner", *none)
    if missed is not None:
        met = met.unionByName(missed.select(F.col("cy").alias("_cy"), F.col("cx").alias("_cx"), key, *CENTRE), allowMissingColumns=True)
    met = met.withColumns({"area": F.coalesce("area", F.lit(False)), "corner": F.coalesce("corner", F.lit(0))}).select(*columns)
    met = met.join(cells, list(CELL)).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1))).drop("_parts")
    return _counted(placed, met, rows.schema, rows.columns, name, radius, half)


def _counted(placed: DataFrame, met: DataFrame, schema: StructType, kept: Sequence[str], name: str, radius: float, half: float | None) -> DataFrame:
    def count(places: pa.Table, features: pa.Table) -> pa.Table:
        with np.errstate(divide="ignore", invalid="ignore"):
            found = _counts(places, features, radius, half)
        return places.select(kept).append_column(name, pa.array(found, pa.int64()))

    groups = [*CELL, "_part"]
    out = StructType([*schema.fields]).add(name, LongType())
    return placed.groupBy(*groups).cogroup(met.groupBy(*groups)).applyInArrow(count, out)
