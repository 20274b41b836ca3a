"""Valuation of small made-up sales: which sales count, which years are read, back-test and request stream."""

import datetime as dt
import os
import random

import pytest
from made_up import raw_postcodes, raw_sales
from pyspark.sql import functions as F

from abode.operators.comparables import comparable_sales
from abode.operators.pois import poi_geometry
from abode.plans.valuation import value_requests
from abode.schemas import RAW_FEATURE_SCHEMA, RAW_REQUEST_SCHEMA
from abode.sources.extracts import valid_requests
from abode.sources.postcodes import conform_postcodes
from abode.sources.sales import conform_sales, write_sales
from abode.sources.writes import materialize
from abode.streaming.requests import start_request_stream, streamed_predictions

PLACES = [("AB1 2CD", "52.0", "-1.0"), ("AB1 2XX", "52.0", "-1.0"), ("AB1 2XX", "52.001", "-1.0"), ("AB1 2NG", None, None)]


@pytest.fixture(scope="module")
def postcodes(spark):
    return conform_postcodes(raw_postcodes(spark, PLACES)).drop("violations")


@pytest.fixture(scope="module")
def no_pois(spark):
    return poi_geometry(spark.createDataFrame([], RAW_FEATURE_SCHEMA))


def _requests(spark, rows):
    at = dt.datetime(2021, 1, 1)
    return spark.createDataFrame([(n, lat, -1.0, day, kind, at) for n, lat, day, kind in rows], RAW_REQUEST_SCHEMA)


def test_window_edges_and_years_read(spark, postcodes, tmp_path):
    day = dt.date(2019, 7, 1)
    around = [day + dt.timedelta(d) for d in (-183, -182, 0, 182, 183)]
    days = [str(d) for d in around] + ["2005-07-01", "not a date"]
    raw = raw_sales(spark, [dict(key=str(n), price=n, day=d) for n, d in enumerate(days)])
    sales = write_sales(conform_sales(raw), f"{tmp_path}/sales")
    assert sales.count() == len(days)
    found = comparable_sales(valid_requests(_requests(spark, [(1, 52.0, str(day), "F")])), sales, postcodes)
    assert sorted(r.price for r in found.collect()) == [1, 2, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    pruned = [line for line in plan.splitlines() if "PartitionFilters: [" in line and "array_contains" in line.split("PartitionFilters")[1]]
    assert pruned


def test_pairs_of_request_and_sale_are_not_shuffled(spark, postcodes):
    sales = materialize(conform_sales(raw_sales(spark, [dict(key=str(n), price=n % 2, day="2019-07-01") for n in range(4)])))
    requests = valid_requests(_requests(spark, [(n, 52.0, "2019-07-01", "F") for n in range(3)]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = comparable_sales(requests, sales, postcodes)
        assert sorted((r.request_id, r.price) for r in found.collect()) == [(n, price) for n in range(3) for price in (0, 1)]
        plan = comparable_sales(requests, sales, postcodes)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin") < min(plan.index("Exchange"), plan.index("HashAggregate"))


def test_empty_sales_can_be_written_and_searched(spark, postcodes, tmp_path):
    sales = write_sales(conform_sales(raw_sales(spark, [])), f"{tmp_path}/sales")
    requests = valid_requests(_requests(spark, [(1, 52.0, "2019-05-01", "F")]))
    assert comparable_sales(requests, sales, postcodes).isEmpty()


def test_request_stream_goes_on_after_a_stop(spark, postcodes, no_pois, tmp_path):
    sales = conform_sales(raw_sales(spark, [dict(key=str(n), price=1000 + n) for n in range(8)])).drop("violations")
    first = [(1, 52.0, "2019-05-01", "F"), (2, None, "2019-05-01", "F"), (3, 60.0, "2019-05-01", "F")]
    later = [(1, 52.0, "2019-05-01", "F"), (4, 52.0, "2019-06-01", "F"), (5, 52.0, "2019-02-30", "F")]
    os.makedirs(f"{tmp_path}/state/predictions/_temporary/0")
    os.makedirs(f"{tmp_path}/state/quarantine/_temporary/0")
    for rows in (first, later, []):
        if rows:
            _requests(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        start_request_stream(
            spark, sales, postcodes, no_pois, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    got = sorted(tuple(r) for r in streamed_predictions(spark, f"{tmp_path}/state").collect())
    requests = valid_requests(_requests(spark, first + later))
    assert got == sorted(tuple(r) for r in value_requests(requests, sales, postcodes, no_pois).collect())
    assert [r[0] for r in got] == [1, 3, 4]
    refused = spark.read.parquet(f"{tmp_path}/state/quarantine").collect()
    assert sorted((r.request_id, r.problem) for r in refused) == [(2, "coordinates"), (5, "query_date")]
