"""Comparing ridge settings gives what fitting each setting by itself gives."""

import math

import numpy as np
import pytest

from abode.operators import model

SCHEMA = (
    "request_id long, position int, db_id long, d_lat double, d_lon double, poi_count long, "
    "days int, one double, price long, n long, in_train boolean"
)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    made = []
    for request, n in ((1, 60), (2, 55), (3, 7), (4, 1)):
        for i in range(n):
            lat, lon = rng.uniform(-0.06, 0.06, 2)
            poi, days = int(rng.integers(1, 40)), int(rng.integers(-182, 183))
            price = int(150_000 + 2_000 * poi + 90 * days + rng.normal(0, 9_000)) if request != 2 else int(rng.integers(1, 900_000))
            made.append((request, i, i, float(lat), float(lon), poi, days, 1.0, price, n, i < math.ceil(0.8 * n)))
    return made


def brute_force(rows, alpha, gone):
    use = [3 + i for i, f in enumerate(model.FEATURES) if f not in gone]
    squares, ok = [], 0
    for request in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == request]
        x, y = np.array([[r[c] for c in use] for r in own], float), np.array([r[8] for r in own], float)
        train = np.array([r[10] for r in own])
        a = x[train].T @ x[train] + train.sum() * alpha * np.eye(len(use))
        error = y[~train] - x[~train] @ np.linalg.solve(a, x[train].T @ y[train])
        squares += list(error**2)
        ok += len(own) >= 50 and math.sqrt(np.mean(error**2)) / np.ptp(y[~train]) <= 0.5
    return len(squares), math.sqrt(np.mean(squares)), ok


def test_every_setting(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    sizes = model.sample_sizes(df.select("request_id").distinct(), df)
    found = model.compare_settings(df, sizes).collect()
    assert len(found) == 16
    for r in found:
        n, rmse, ok = brute_force(rows, r.alpha, model.DROPPED[r.dropped])
        assert (r.n_test, r.ok_requests) == (n, ok)
        assert r.rmse == pytest.approx(rmse, rel=1e-6)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    found = model.compare_settings(none, model.sample_sizes(none.select("request_id"), none)).collect()
    assert len(found) == 16
    assert {(r.n_test, r.rmse, r.ok_requests) for r in found} == {(0, None, 0)}
