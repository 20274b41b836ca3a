"""Small hand-built cases for the operators, including odd rows."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from abode.functions import geo
from abode.functions.conform import parse_iso_date, parse_price, parse_transfer_date
from abode.functions.numbering import number_rows
from abode.operators import boxes, comparables, model, pois, streets


def test_projection_reference_points(spark):
    df = spark.createDataFrame([(10.0, 52.0), (5.0, 50.0)], "lon double, lat double")
    x, y = geo.project_xy(F.col("lon"), F.col("lat"))
    rows = df.select(x.alias("x"), y.alias("y")).collect()
    assert rows[0].x == pytest.approx(4321000.0, abs=1e-6)
    assert rows[0].y == pytest.approx(3210000.0, abs=1e-6)
    assert rows[1].x == pytest.approx(3962799.45, abs=0.01)
    assert rows[1].y == pytest.approx(2999718.85, abs=0.01)


def test_price_and_date_parsing(spark):
    rows = [(" 180000", "2019-02-28 00:00"), ("1e5", "2019-02-30 00:00"), ("4294967296", "31/12/2018"),
            ("4294967295", "0000-00-00 00:00"), ("", ""), ("250000.00", None)]
    df = spark.createDataFrame(rows, "p string, d string")
    got = df.select(parse_price(F.col("p")).alias("p"), parse_transfer_date(F.col("d")).alias("d")).collect()
    assert [r.p for r in got] == [180000, None, None, 4294967295, None, None]
    assert [r.d for r in got] == [dt.date(2019, 2, 28), None, None, None, None, None]
    iso = spark.createDataFrame([("2001-02-03",), ("2001-2-3",), ("2001-02-29",), (None,)], "s string")
    assert [r.d for r in iso.select(parse_iso_date(F.col("s")).alias("d")).collect()] == [
        dt.date(2001, 2, 3), None, None, None]


def test_number_rows_is_dense_and_ordered_across_blocks(spark):
    # positions are sparse and span several blocks; two groups restart numbering
    data = [(g, p) for g in ("a", "b") for p in range(0, 5000, 7)]
    df = spark.createDataFrame(data, "g string, pos long").repartition(5)
    out = number_rows(df, [], F.floor(F.col("pos") / 64), [F.col("pos")], partition_keys=["g"], start=0, name="n")
    rows = sorted((r.g, r.pos, r.n) for r in out.collect())
    for g in ("a", "b"):
        ours = [n for gg, _, n in rows if gg == g]
        assert ours == list(range(len(ours)))


def test_segment_distance_and_containment(spark):
    # a 1 km square with a 200 m square hole, in metres
    outer = [(0.0, 0.0), (1000.0, 0.0), (1000.0, 1000.0), (0.0, 1000.0), (0.0, 0.0)]
    hole = [(400.0, 400.0), (600.0, 400.0), (600.0, 600.0), (400.0, 600.0)]
    coords = [[{"x": x, "y": y} for x, y in outer], [{"x": x, "y": y} for x, y in hole]]
    schema = T.StructType([T.StructField("coordinates", T.ArrayType(T.ArrayType(geo_vertex()))),
                           T.StructField("px", T.DoubleType()), T.StructField("py", T.DoubleType())])
    pts = [(100.0, 100.0), (500.0, 500.0), (1500.0, 500.0), (450.0, 500.0)]
    df = spark.createDataFrame([(coords, px, py) for px, py in pts], schema)
    e = geo.with_edge_vectors(geo.edges(F.col("coordinates"), F.lit(True)))
    d = df.select(geo.feature_distance(F.col("px"), F.col("py"), e, F.lit(True)).alias("d")).collect()
    assert [round(r.d, 6) for r in d] == [0.0, 100.0, 500.0, 50.0]


def geo_vertex():
    return T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])


def test_feature_touches_box(spark):
    box = (0.0, 1.0, 0.0, 1.0)  # west, east, south, north
    cases = [
        ("LineString", [[(-1.0, 0.5), (2.0, 0.5)]], True),  # crosses with no vertex inside
        ("LineString", [[(2.0, 2.0), (3.0, 3.0)]], False),
        ("Polygon", [[(-5.0, -5.0), (5.0, -5.0), (5.0, 5.0), (-5.0, 5.0)]], True),  # box inside, ring unclosed
        ("Polygon", [[(-5.0, -5.0), (5.0, -5.0), (5.0, 5.0), (-5.0, 5.0)],
                     [(-2.0, -2.0), (2.0, -2.0), (2.0, 2.0), (-2.0, 2.0)]], False),  # box inside the hole
        ("Point", [[(1.0, 1.0)]], True),  # on the corner
    ]
    rows = [(t, [[{"x": x, "y": y} for x, y in ring] for ring in c]) for t, c, _ in cases]
    df = spark.createDataFrame(rows, T.StructType([T.StructField("geom_type", T.StringType()),
                                                   T.StructField("coordinates", T.ArrayType(T.ArrayType(geo_vertex())))]))
    area = geo.is_area(F.col("geom_type"))
    e = geo.edges(F.col("coordinates"), area)
    w, ea, s, n = (F.lit(v) for v in box)
    got = [r.t for r in df.select(geo.feature_touches_box(e, area, w, ea, s, n).alias("t")).collect()]
    assert got == [c[2] for c in cases]


def test_shuffle_keys_are_not_sent(spark):
    pairs = spark.sql(
        "SELECT 1L AS request_id, id AS db_id, id AS price, DATE'2019-05-01' AS date_of_transfer, "
        "52.0BD AS latitude, -1.0BD AS longitude, 1L AS poi_count FROM range(20)"
    )
    requests = spark.sql("SELECT 1L AS request_id, 52.0D AS latitude, -1.0D AS longitude, DATE'2019-05-01' AS query_date")
    rows = model.training_rows(pairs, requests)
    order = [r.db_id for r in rows.orderBy("position").collect()]
    assert order == sorted(range(20), key=lambda i: hashlib.md5(f"42:1:{i}".encode()).hexdigest())
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # Plans are read from the result down: the ordering key is made above the exchange.
    assert plan.index("AS _w0") < plan.index("RepartitionByExpression")


def test_ridge_matches_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for rid, m in ((1, 3), (2, 40)):
        for k in range(m):
            rows.append((rid, k, float(rng.normal(0, 0.03)), float(rng.normal(0, 0.03)), int(rng.integers(1, 9)),
                         int(rng.integers(-182, 183)), 1.0, int(rng.integers(50000, 900000)), True))
    schema = "request_id long, position int, d_lat double, d_lon double, poi_count long, days int, one double, price long, in_train boolean"
    df = spark.createDataFrame(rows, schema)
    got = {r.request_id: r for r in model.ridge_coefficients(df).collect()}
    for rid in (1, 2):
        sub = [r for r in rows if r[0] == rid]
        x = np.array([r[2:7] for r in sub], dtype=float)
        y = np.array([r[7] for r in sub], dtype=float)
        b = np.linalg.solve(x.T @ x + 0.01 * len(sub) * np.eye(5), x.T @ y)
        ours = [getattr(got[rid], c) for c in model.COEFFICIENTS]
        assert np.allclose(ours, b, rtol=1e-6, atol=1e-6)


def test_split_sizes_round_up(spark):
    df = spark.range(0, 12).select(F.col("id").alias("n"))
    got = [r.k for r in df.select(model.n_train(F.col("n")).alias("k")).orderBy("n").collect()]
    assert got == [math.ceil(0.8 * n - 1e-12) for n in range(12)]


def test_status_rules(spark):
    rows = [(0, None, None, None), (49, 0.1, 100.0, 10), (50, 0.1, 100.0, 10), (60, 0.6, 100.0, 10),
            (60, None, 5.0, 0), (60, None, None, None)]
    df = spark.createDataFrame(rows, "n long, nrmse double, rmse double, price_range long")
    got = [r.s for r in df.select(model.status_column().alias("s")).collect()]
    assert got == ["no_data", "inaccurate", "ok", "inaccurate", "inaccurate", "ok"]


def test_street_segments_skip_repeated_nodes(spark):
    rows = [(1, 0, 10, 0.0, 0.0, "residential", None), (1, 1, 10, 0.0, 0.0, "residential", None),
            (1, 2, 11, 0.01, 0.01, "residential", None), (2, 0, 11, 0.01, 0.01, "primary", "HIGH ST"),
            (2, 1, 12, 0.5, 0.5, "primary", "HIGH ST")]
    v = spark.createDataFrame(rows, "way_id long, seq int, node_id long, latitude double, longitude double, highway string, name string")
    req = spark.createDataFrame([(7, 0.0, 0.0)], "request_id long, latitude double, longitude double")
    got = sorted((r.way_id, r.seq) for r in streets.street_edges(req, v).collect())
    assert got == [(1, 1)]


def test_crowded_cells_are_dealt_to_parts(spark):
    crowd = spark.range(50).selectExpr("id as box", "id div 40 as cy", "0L as cx")
    located = spark.range(6).selectExpr("id as place", "id % 3 as cy", "0L as cx")
    met = boxes.meet_in_cells(crowd, located, most=4)
    found = sorted((r.box, r.place) for r in met.collect())
    assert found == [(b, p) for b in range(50) for p in range(6) if b // 40 == p % 3]
    assert set(met.columns) == {"box", "place", "cy", "cx"}


def test_boxes_of_a_crowded_cell_meet_segments_and_postcodes_in_parts(spark):
    requests = spark.range(3).selectExpr("id as request_id", "52.0D as latitude", "-1.0D as longitude")
    vertices = spark.createDataFrame(
        [(1, i, 10 + i, 52.0, -1.0 + i / 1000, "residential", "A") for i in range(2)],
        "way_id long, seq long, node_id long, latitude double, longitude double, highway string, name string",
    )
    places = spark.sql("SELECT 1L AS db_id, 'AB1 2CD' AS postcode, 'England' AS country, 52.0BD AS latitude, -1.0BD AS longitude")
    for found in (streets.street_edges(requests, vertices), comparables.box_postcodes(requests, places)):
        assert sorted(r.request_id for r in found.collect()) == [0, 1, 2]
        assert "_part" in found._jdf.queryExecution().optimizedPlan().toString()


def test_relevant_pois_keys_are_case_sensitive(spark):
    rows = [(1, {"Shop": "x"}), (2, {"building": "yes"}), (3, {"shop": "a", "amenity": "b"}), (4, None), (5, {})]
    df = spark.createDataFrame(rows, "feature_id long, tags map<string,string>").withColumns(
        {"osm_type": F.lit("node"), "geom_type": F.lit("Point")})
    got = {r.feature_id: r.matched_keys for r in pois.relevant_pois(df).collect()}
    assert got == {3: ["amenity", "shop"]}
