"""Pairs of places and map features against plain geometry. All features are made up and span many grid cells."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from abode.functions import geo
from abode.operators import nearby
from abode.operators.pois import box_pois, counts_within, pois_within, poi_geometry, request_point_poi_counts, sales_poi_counts
from abode.schemas import RAW_FEATURE_SCHEMA

LAT, LON = 52.0, -1.0


def ring(rng, x, y, size, n=9):
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(n))
    return [(x + size * math.cos(a) * rng.uniform(0.4, 1), y + size * 0.7 * math.sin(a) * rng.uniform(0.4, 1)) for a in turns]


def made_up_features():
    rng = random.Random(21)
    rows = []
    for i in range(60):
        x, y = LON + rng.uniform(-0.12, 0.12), LAT + rng.uniform(-0.1, 0.1)
        size = rng.choice([0.001, 0.01, 0.06])
        outer = ring(rng, x, y, size)
        if i % 4 == 0:
            rows.append(("Point", [[(x, y)]]))
        elif i % 4 == 1:
            rows.append(("LineString", [outer]))
        else:
            # Not closed, with a hole around its middle.
            hole = [(x + (a - x) / 3, y + (b - y) / 3) for a, b in outer]
            rows.append(("Polygon", [outer, hole] if i % 4 == 2 else [outer]))
    rows.append(("Polygon", [[(LON - 1, LAT - 1), (LON + 1, LAT - 1), (LON + 1, LAT + 1), (LON - 1, LAT + 1)]]))
    rows.append(("LineString", [[(LON - 0.5, LAT - 0.4), (LON + 0.5, LAT + 0.4)]]))
    return [(i, "way", {"shop": "yes"}, kind, [[{"x": x, "y": y} for x, y in part] for part in parts]) for i, (kind, parts) in enumerate(rows)]


def edges_of(kind, parts):
    for part in parts:
        last = [*part[1:], part[0]] if kind == "Polygon" else part[1:] or part
        yield from zip(part, last)


def inside(x, y, edges):
    return sum((ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay) for (ax, ay), (bx, by) in edges) % 2 == 1


def distance(x, y, kind, parts):
    edges = list(edges_of(kind, parts))
    if kind == "Polygon" and inside(x, y, edges):
        return 0.0
    best = math.inf
    for (ax, ay), (bx, by) in edges:
        dx, dy = bx - ax, by - ay
        t = max(0.0, min(1.0, ((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
        best = min(best, math.hypot(ax + t * dx - x, ay + t * dy - y))
    return best


def touches(west, east, south, north, kind, parts):
    """Clips every edge to the box side by side."""
    edges = list(edges_of(kind, parts))
    for (ax, ay), (bx, by) in edges:
        low, high = 0.0, 1.0
        for a, d, lo, hi in ((ax, bx - ax, west, east), (ay, by - ay, south, north)):
            if d:
                low, high = max(low, min((lo - a) / d, (hi - a) / d)), min(high, max((lo - a) / d, (hi - a) / d))
            elif not lo <= a <= hi:
                low = 2.0
        if low <= high:
            return True
    return kind == "Polygon" and inside(west, south, edges)


@pytest.fixture(scope="module")
def geometry(spark):
    return poi_geometry(spark.createDataFrame(made_up_features(), RAW_FEATURE_SCHEMA)).cache()


@pytest.fixture(scope="module")
def points():
    rng = random.Random(22)
    return [(i, LAT + rng.uniform(-0.12, 0.12), LON + rng.uniform(-0.14, 0.14)) for i in range(150)]


@pytest.fixture(scope="module")
def planar(spark, points):
    """Distance in metres of every point and feature."""
    features = made_up_features()
    spots = [(lon, lat) for _, lat, lon in points] + [(v["x"], v["y"]) for f in features for part in f[4] for v in part]
    x, y = geo.project_xy(F.col("lon"), F.col("lat"))
    flat = {(r.lon, r.lat): (r.x, r.y) for r in spark.createDataFrame(spots, "lon double, lat double").select("lon", "lat", x.alias("x"), y.alias("y")).collect()}
    shapes = {f[0]: (f[3], [[flat[v["x"], v["y"]] for v in part] for part in f[4]]) for f in features}
    return {(i, k): distance(*flat[lon, lat], *shape) for i, lat, lon in points for k, shape in shapes.items()}


def test_distances_over_many_cells(spark, geometry, points, planar):
    table = spark.createDataFrame(points, "point long, latitude double, longitude double")
    rows = pois_within(table, ["point"], geometry).collect()
    got = {(r.point, r.feature_id): r.distance_m for r in rows}
    want = {pair: d for pair, d in planar.items() if d <= 1000}
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[pair] == pytest.approx(want[pair], abs=1e-5) for pair in want)
    assert sum(d == 0 for d in want.values()) > 150 and len({k for _, k in want}) > 40


def test_pairs_with_points_are_not_grouped(spark, geometry, points):
    table = spark.createDataFrame(points, "point long, latitude double, longitude double")
    plan = pois_within(table, ["point"], geometry)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Join") < plan.index("HashAggregate")


def test_points_of_interest_in_boxes_are_not_shuffled(spark, geometry, points):
    requests = spark.createDataFrame(points, "request_id long, latitude double, longitude double")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = box_pois(requests, geometry)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("Union") < plan.index("Exchange")


def test_boxes_and_counts(spark, geometry, points, planar):
    shapes = {f[0]: (f[3], [[(v["x"], v["y"]) for v in part] for part in f[4]]) for f in made_up_features()}
    requests = spark.createDataFrame(points, "request_id long, latitude double, longitude double")
    in_box = {
        (i, k) for i, lat, lon in points for k, shape in shapes.items() if touches(lon - 0.05, lon + 0.05, lat - 0.05, lat + 0.05, *shape)
    }
    found = [(r.request_id, r.feature_id) for r in box_pois(requests, geometry).collect()]
    assert len(found) == len(set(found)) and set(found) == in_box

    sales = [(i, j, points[j][1], points[j][2]) for i in range(0, 150, 5) for j in range(0, 150, 3)]
    comparables = spark.createDataFrame(sales, "request_id long, sale long, latitude double, longitude double")
    for r in sales_poi_counts(comparables, requests, geometry).collect():
        assert r.poi_count == max(1, sum(planar[r.sale, k] <= 1000 and (r.request_id, k) in in_box for k in shapes))
    for r in request_point_poi_counts(requests, geometry).collect():
        assert r.poi_count == max(1, sum(planar[r.request_id, k] <= 1000 for k in shapes))


def test_crowded_cells_are_shared_out(spark, geometry, monkeypatch):
    monkeypatch.setattr(nearby, "MOST_ROWS", 7)
    places = [(i, LAT + i % 10 * 0.0001, LON + i // 10 * 0.0001) for i in range(60)]
    table = spark.createDataFrame(places, "place long, latitude double, longitude double")
    pairs = {r.place: r["count"] for r in pois_within(table, ["place"], geometry).groupBy("place").count().collect()}
    counted = counts_within(table, geometry)
    assert {r.place: r.poi_count for r in counted.collect()} == {i: pairs.get(i, 0) for i, _, _ in places}
    assert max(pairs.values()) > 1


def test_counts_do_not_depend_on_the_block_size(monkeypatch):
    """Made-up places, boxes, edges and missed boxes of one cell, counted in one block and in many."""
    rng = np.random.default_rng(23)
    n, m = 300, 80
    centres = rng.uniform(0, 1, (2, 20))[:, rng.integers(0, 20, n)]
    places = pa.table({"_cy": [0] * n, "_cx": [0] * n, "_px": rng.uniform(0, 1000, n), "_py": rng.uniform(0, 1000, n), "_rlat": centres[0], "_rlon": centres[1]})
    ends = rng.uniform(-1000, 2000, (4, m))
    low, high = np.sort(rng.uniform(0, 1, (2, 2, m)), axis=0)
    edges = pa.table(
        {"feature": [f"way:{i // 4}" for i in range(m)], "area": [i // 4 % 2 == 0 for i in range(m)], "corner": [0] * m}
        | dict(zip(nearby.ENDS, ends)) | dict(zip(nearby.ENVELOPE, (low[0], high[0], low[1], high[1])))
    )
    missed = pa.table({"feature": [f"way:{i}" for i in range(15)], "_rlat": centres[0, :15], "_rlon": centres[1, :15]})
    features = pa.concat_tables([edges, missed], promote_options="default")
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = nearby._counts(places, features, 1000.0, 0.05)
        monkeypatch.setattr(nearby, "ENTRIES", 30)
        assert (nearby._counts(places, features, 1000.0, 0.05) == whole).all() and len(set(whole)) > 3
