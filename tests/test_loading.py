"""Loaded tables follow their input, replaced tables stay readable, streams survive a stopped write."""

import os

import pytest
from pyspark.sql import functions as F

from abode.operators.comparables import dedup_located, dedup_located_sales, located_sales
from abode.plans import jobs
from abode.plans.inputs import Inputs
from abode.sources.postcodes import conform_postcode_lines
from abode.sources.sales import conform_sales_lines
from abode.sources.writes import current_table, materialize, overwrite, stage_tables
from abode.streaming.sales_files import ingested_sales, start_sales_file_ingest


@pytest.fixture
def growing(spark, folder, tmp_path):
    for name in ("price_paid", "valuation_requests"):
        rows = spark.read.parquet(f"{folder}/{name}.parquet")
        rows.limit(500).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_new_input_files_are_loaded(spark, folder, growing):
    first = jobs.load_price_paid(spark, growing).count()
    again = jobs.load_price_paid(spark, growing)
    assert again.count() == first
    assert again.inputFiles() == jobs.load_price_paid(spark, growing).inputFiles()
    more = spark.read.parquet(f"{folder}/price_paid.parquet")
    more.write.mode("append").parquet(f"{growing}/price_paid.parquet")
    assert jobs.load_price_paid(spark, growing).count() == more.dropDuplicates(["source_file", "row_pos"]).count() > first


def test_overwrite_keeps_earlier_results_readable(spark, tmp_path):
    path = f"{tmp_path}/table"
    old = overwrite(spark.range(3), path)
    new = overwrite(spark.range(5), path)
    assert (old.count(), new.count(), current_table(spark, path).count()) == (3, 5, 5)
    with pytest.raises(Exception, match="made to fail"):
        overwrite(spark.range(1).select(F.raise_error(F.lit("made to fail")).alias("id")), path)
    # A write that stopped before its end.
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/version-000000007-stopped")
    assert current_table(spark, path).count() == 5
    overwrite(spark.range(6), path)
    assert current_table(spark, path).count() == 6


def test_stage_tables_go_with_their_block(spark):
    with stage_tables(spark):
        path = materialize(spark.range(2)).inputFiles()[0].removeprefix("file://")
        assert os.path.exists(path)
    assert not os.path.exists(path)


def test_sales_stream_starts_on_a_half_written_folder(spark, folder, tmp_path):
    raw = Inputs(spark, folder).raw("price_paid").limit(200)
    raw.write.partitionBy("source_file").parquet(f"{tmp_path}/landing")
    os.makedirs(f"{tmp_path}/sales/_temporary/0")
    start_sales_file_ingest(spark, f"{tmp_path}/landing", f"{tmp_path}/sales", f"{tmp_path}/state").awaitTermination()
    expected = spark.read.parquet(f"{tmp_path}/landing").dropDuplicates(["source_file", "row_pos"]).count()
    assert ingested_sales(spark, f"{tmp_path}/sales").count() == expected


def test_repeats_removed_before_the_join_are_those_removed_after(spark, folder):
    i = Inputs(spark, folder)
    after = dedup_located(located_sales(i.sales, i.postcodes))
    before = dedup_located_sales(i.sales, i.postcodes).select(*after.columns)
    assert before.exceptAll(after).isEmpty()
    assert after.exceptAll(before).isEmpty()


def test_sales_lines(spark):
    # Addresses and prices are made up for the test.
    good = '"{A}","250000","2019-05-01 00:00","AB1 2CD","F","N","L","FLAT 3, TOP ""X""","",,"","TOWN","D","C","A","A"'
    lines = [
        ("pp-2019-1.csv", 1, good),
        ("pp-2019-1.csv", 9, good),
        ("pp-2019-2.csv", 1, good.replace('"250000"', '"1,250,000"')),
        ("pp-2019-2.csv", 2, good[:60]),
        ("pp-2019-2.csv", 3, good.replace('"TOWN"', 'TO"WN')),
        ("pp-2019-2.csv", 4, None),
        ("pp-2019-2.csv", 5, "," * 15),
    ]
    rows = conform_sales_lines(spark.createDataFrame(lines, "source_file string, row_pos long, line string")).orderBy("db_id").collect()
    assert [r.db_id for r in rows] == [1, 2, 3, 4, 5, 6]
    assert (rows[0].price, rows[0].primary_addressable_object_name, rows[0].street, rows[0].violations) == (250000, 'FLAT 3, TOP "X"', "", [])
    assert (rows[1].price, rows[1].violations) == (None, ["price"])
    assert all(r.violations == ["line"] and r.postcode is None for r in rows[2:5])
    assert rows[5].town_city == "" and "price" in rows[5].violations


def test_postcode_lines(spark):
    # Postcodes and places are made up for the test.
    good = "AB1 2CD ,live,small,397980,510813,1,England,54.39363920,-2.02927239,AB12CD,AB12CD,AB1 2CD,AB,AB1,AB1 2,AB1,2CD"
    lines = [
        (1, good),
        (7, good),
        (2, good.replace("397980,510813", r"\N,\N").replace("live", '"live"')),
        (3, good.replace("397980", "3.9e5").replace("54.39363920", "54.393639201").replace("small", "")),
        (4, good.replace("54.39363920", "54.3936392000").replace(",1,", ",9999999999,")),
        (5, good[:50]),
        (6, None),
        (8, good + ","),
        (9, good.replace("England", r"\N")),
    ]
    rows = conform_postcode_lines(spark.createDataFrame(lines, "row_pos long, line string")).orderBy("db_id").collect()
    assert [r.db_id for r in rows] == list(range(1, 9))
    assert (rows[0].postcode, rows[0].easting, str(rows[0].longitude), rows[0].violations) == ("AB1 2CD", 397980, "-2.02927239", [])
    assert (rows[1].easting, rows[1].status, rows[1].violations) == (None, '"live"', ["status"])
    assert (rows[2].usertype, rows[2].violations) == ("", ["easting", "latitude", "usertype"])
    assert (str(rows[3].latitude), rows[3].violations) == ("54.39363920", ["positional_quality_indicator"])
    assert all(rows[i].violations == ["line"] and rows[i].postcode is None for i in (4, 5, 6))
    assert (rows[7].country, rows[7].violations) == (None, ["country"])
