"""Change records take effect by publication, in one batch or as a stream that was stopped half-way."""

import datetime as dt
import os

import pytest
from made_up import raw_sales, raw_updates
from abode.sources.current_sales import current_sales_table, merge_updates, quarantined_updates, start_current_sales
from abode.sources.sales import conform_sales
from abode.streaming.updates import start_update_stream

UPDATES = [
    (1, 2, dict(key="changed", price=110, status="C")),
    (1, 2, dict(key="changed", price=110, status="C")),
    (2, 3, dict(key="deleted", price=200, status="D")),
    (3, 1, dict(key="changed", price=105, status="C")),
    (4, 4, dict(key="deleted", price=220, status="C")),
    (5, 4, dict(key="added", price=500, status="A")),
    (6, 5, dict(key="added", price=550, status="C")),
    (7, 5, dict(key="unknown", price=1, status="D")),
    (8, 1, dict(key="returned", price=300, status="D")),
    (9, 6, dict(key="returned", price=330, status="A")),
]
EXPECTED = {
    ("changed", 110, "C", 2),
    ("returned", 330, "A", 6),
    ("untouched", 400, "A", None),
    ("added", 550, "C", 5),
}


@pytest.fixture(scope="module")
def sales(spark):
    rows = [dict(key="changed", price=100), dict(key="deleted", price=200), dict(key="returned", price=300), dict(key="untouched", price=400)]
    return conform_sales(raw_sales(spark, rows)).drop("violations")


def _state(df):
    return {(r[0], r.price, r.record_status, r.last_published_at and r.last_published_at.month) for r in df.collect()}


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    many = conform_sales(raw_sales(spark, [dict(key=f"k{n}", price=n + 1) for n in range(200)])).drop("violations")
    table = f"{tmp_path}/table"
    start_current_sales(many, table, buckets=16)
    before = set(current_sales_table(spark, table).inputFiles())
    one = raw_updates(spark, [(1, 2, dict(key="k7", price=70, status="C"))])
    merge_updates(one, table)
    after = set(current_sales_table(spark, table).inputFiles())
    assert len(before) == len(after) == 16 and len(before & after) == 15
    merge_updates(one, table)
    assert set(current_sales_table(spark, table).inputFiles()) == after
    # A merge that stopped before its end.
    half_written = spark.range(1).selectExpr("id as row_pos", "0 as bucket").write.partitionBy("bucket")
    half_written.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/version-000000009-16-stopped")
    # All sales go, and one comes back with a record that was published before.
    merge_updates(raw_updates(spark, [(2 + n, 5, dict(key=f"k{n}", status="D", price=1)) for n in range(200)]), table)
    assert current_sales_table(spark, table).isEmpty() and quarantined_updates(spark, table).isEmpty()
    merge_updates(raw_updates(spark, [(300, 6, dict(key="k3", price=33)), (301, 4, dict(key="k3", price=32, status="C"))]), table)
    assert _state(current_sales_table(spark, table)) == {("k3", 33, "A", 6)}


def test_no_sales_yet(spark, sales, tmp_path):
    start_current_sales(sales.limit(0), f"{tmp_path}/table")
    assert current_sales_table(spark, f"{tmp_path}/table").isEmpty()
    merge_updates(raw_updates(spark, []), f"{tmp_path}/table")
    merge_updates(raw_updates(spark, UPDATES), f"{tmp_path}/table")
    assert _state(current_sales_table(spark, f"{tmp_path}/table")) == {("added", 550, "C", 5), ("returned", 330, "A", 6)}


def test_update_stream_goes_on_after_a_stop(spark, sales, tmp_path):
    parts = [UPDATES[:4], UPDATES[4:7], UPDATES[7:]]
    raw_updates(spark, parts[0]).coalesce(1).write.parquet(f"{tmp_path}/landing")
    # The table was begun, then the process stopped while it wrote the first batch.
    start_current_sales(sales, f"{tmp_path}/state", buckets=3)
    os.makedirs(f"{tmp_path}/state/version-000000002-3-stopped/_temporary/0")
    for part in parts:
        if part is not parts[0]:
            raw_updates(spark, part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        start_update_stream(spark, sales, f"{tmp_path}/landing", f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    current = current_sales_table(spark, f"{tmp_path}/state")
    assert current.count() == len(EXPECTED)
    assert _state(current) == EXPECTED
    refused = quarantined_updates(spark, f"{tmp_path}/state").collect()
    assert sorted((r.row_pos, r.published_at) for r in refused) == [(4, dt.datetime(2021, 4, 1)), (7, dt.datetime(2021, 5, 1))]
