"""Feature loading, geometry audit and price percentiles on made-up rows."""

import math

from made_up import raw_sales

from abode.plans.audits import feature_geometry_audit, price_quantiles
from abode.schemas import RAW_FEATURE_SCHEMA
from abode.sources.extracts import features_table
from abode.sources.sales import conform_sales

SQUARE = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 0.0)]


def _features(spark, rows):
    return spark.createDataFrame([(n, o, tags, kind, coordinates) for n, o, tags, kind, coordinates in rows], RAW_FEATURE_SCHEMA)


def test_features_load_once_as_given(spark):
    rows = [
        (1, "node", {"Shop": "x"}, "Point", [[(0.5, 1.5)]]),
        (1, "node", {"Shop": "x"}, "Point", [[(0.5, 1.5)]]),
        (1, "way", {}, "LineString", []),
        (2, "way", None, "Polygon", [SQUARE[:3]]),
    ]
    got = {(r.osm_type, r.feature_id): (r.tags, r.geom_type, r.coordinates) for r in features_table(_features(spark, rows)).collect()}
    assert len(got) == 3
    assert got["node", 1] == ({"Shop": "x"}, "Point", [[(0.5, 1.5)]])
    assert got["way", 1] == ({}, "LineString", [])
    assert got["way", 2] == (None, "Polygon", [SQUARE[:3]])


def test_geometry_problems(spark):
    cases = {
        1: ("Point", [[(0.0, 0.0)]], None),
        2: ("Point", [], ["no_coordinates"]),
        3: ("Polygon", [SQUARE], None),
        4: ("Polygon", [SQUARE, [(0.1, 0.1), (0.2, 0.1), (0.2, 0.2), (0.1, 0.2)]], ["unclosed_ring"]),
        5: ("Polygon", [SQUARE[:3]], ["too_few_vertices", "unclosed_ring"]),
        6: ("LineString", [[(0.0, 0.0), (0.0, 0.0), (1.0, 0.0)]], ["repeated_vertex"]),
        7: ("LineString", [[(0.0, 0.0)]], ["too_few_vertices"]),
        8: ("LineString", [SQUARE[:3]], None),
        9: ("MultiPolygon", [SQUARE, [*SQUARE, (0.0, 0.0)]], ["repeated_vertex"]),
    }
    rows = [(n, "way", {}, kind, coordinates) for n, (kind, coordinates, _) in cases.items()]
    got = {r.feature_id: r.problems for r in feature_geometry_audit(_features(spark, rows)).collect()}
    assert got == {n: problems for n, (_, _, problems) in cases.items() if problems}


def test_price_percentiles_have_the_right_ranks(spark):
    prices = [(7 * n) % 501 + 1 for n in range(501)]
    rows = [dict(key=str(n), price=p, kind="D") for n, p in enumerate(prices)]
    rows += [dict(key="s", price=5, kind="S"), dict(key="low", price=5, kind="s"), dict(key="none", price="", kind="S")]
    got = {r.property_type: r for r in price_quantiles(conform_sales(raw_sales(spark, rows))).collect()}
    assert set(got) == {"D", "S"}
    assert tuple(got["S"]) == ("S", 2019, 1, 5, 5, 5)
    assert got["D"].n == 501
    for q, price in ((0.05, got["D"].p05), (0.5, got["D"].p50), (0.95, got["D"].p95)):
        assert abs(price - math.ceil(q * 501)) <= 0.01 * 501
