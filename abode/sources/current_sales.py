"""The current sales table, kept in key buckets so that updates rewrite only what they touch.

The table is a folder of versions. The first holds the sales as loaded, dealt to
buckets by a hash of their key. Each merge adds a version with the buckets whose
keys have new change records: the bucket's sales, and with them all change records
merged so far and whether each applied. Of every bucket, the newest folder counts.

A bucket thus follows from its loaded sales and its change records, in any order
of arrival: a record that comes late is placed by its time of publication, and one
that comes again changes nothing. Spark's marker commits a version as a whole, so
a merge that stops at any point leaves the table before it. The table takes one
writer at a time. Earlier versions stay, for results that still read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.updates import CURRENT_COLUMNS, KEY, changed_sales, conform_updates, decide_updates, first_sales, last_applied
from .writes import committed_versions, materialize, stage_tables, subfolders

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
_TYPES = {"price": "long", "date_of_transfer": "date", "last_published_at": "timestamp", "row_pos": "long", "applied": "boolean"}
# Sales have neither row_pos nor applied.
_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in (*CURRENT_COLUMNS, "row_pos", "applied"))


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")


def _bucket_count(version: str) -> int:
    return int(version.split("-")[2])


def _folders(spark: SparkSession, path: str, versions: list[str]) -> dict[int, str]:
    """The newest folder of every bucket in ``versions``, which are given oldest first."""
    found: dict[int, str] = {}
    for version in reversed(versions):
        for name in subfolders(spark, f"{path}/{version}", "bucket="):
            found.setdefault(int(name.removeprefix("bucket=")), f"{path}/{version}/{name}")
        if len(found) == _bucket_count(version):
            break
    return found


def _read(spark: SparkSession, folders: dict[int, str], buckets: Iterable[int] | None = None) -> DataFrame:
    paths = [folder for bucket, folder in folders.items() if buckets is None or bucket in buckets]
    return spark.read.schema(_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], _SCHEMA)


def _write(dealt: DataFrame, path: str, number: int, buckets: int) -> None:
    version = f"version-{number:09d}-{buckets}-{uuid.uuid4().hex}"
    dealt.sortWithinPartitions("bucket", "row_pos", KEY).write.partitionBy("bucket").parquet(f"{path}/{version}")


def start_current_sales(sales: DataFrame, path: str, buckets: int | None = None) -> None:
    """Begin the table at ``path`` with the loaded ``sales``, unless there is one.

    Of sales that share a key, the one with the least db_id counts. ``buckets``
    defaults to one for each million sales, and at least eight.
    """
    if committed_versions(sales.sparkSession, path):
        return
    buckets = buckets or max(MIN_BUCKETS, sales.count() // ROWS_PER_BUCKET)
    # Sales of a key are in one bucket, so this shuffle serves the grouping and the write.
    dealt = sales.withColumn("bucket", _bucket(buckets)).repartition("bucket")
    none = {c: F.lit(None).cast(_TYPES[c]) for c in ("row_pos", "applied")}
    _write(first_sales(dealt, "bucket").withColumns(none), path, 1, buckets)


def _merged(loaded: DataFrame, decided: DataFrame, buckets: int) -> DataFrame:
    """The sales after the ``decided`` change records, and those records, dealt to buckets.

    Everything is dealt once. In its bucket, a loaded sale goes if a mark says that its key has an applied record.
    """
    last = last_applied(decided)
    rows = loaded.withColumn("_mark", F.lit(False))
    marks = last.select(KEY, F.lit(True).alias("_mark"))
    for more in (marks, changed_sales(last), decided.withColumnRenamed("published_at", "last_published_at")):
        rows = rows.unionByName(more, allowMissingColumns=True)
    dealt = rows.withColumn("bucket", _bucket(buckets)).repartition("bucket")
    replaced = F.col(KEY).isNotNull() & F.coalesce(F.max("_mark").over(Window.partitionBy("bucket", KEY)), F.lit(False))
    kept = F.col("_mark").isNull() | ~(F.col("_mark") | F.col("_replaced"))
    return dealt.withColumn("_replaced", replaced).where(kept).drop("_mark", "_replaced")


def merge_updates(raw_updates: DataFrame, path: str) -> None:
    """Merge those change records into the table at ``path`` that it does not have yet, by row_pos.

    Only buckets with new records are read as a whole and written anew.
    """
    spark = raw_updates.sparkSession
    versions = committed_versions(spark, path)
    buckets = _bucket_count(versions[-1])
    folders = _folders(spark, path, versions)
    with stage_tables(spark):
        given = materialize(conform_updates(raw_updates).withColumn("bucket", _bucket(buckets)))
        # At most one row for each bucket.
        named = {r.bucket for r in given.select("bucket").distinct().collect()}
        merged = _read(spark, folders, named).where("row_pos is not null")
        new = given.join(merged.select("row_pos"), "row_pos", "left_anti")
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}
        if not touched:
            return
        loaded = _read(spark, _folders(spark, path, versions[:1]), touched).drop("row_pos", "applied")
        earlier = _read(spark, folders, touched).where("row_pos is not null").drop("applied")
        records = earlier.withColumnRenamed("last_published_at", "published_at").unionByName(new.drop("bucket"))
        decided = materialize(decide_updates(loaded, records))
        _write(_merged(loaded, decided, buckets), path, int(versions[-1].split("-")[1]) + 1, buckets)


def current_sales_table(spark: SparkSession, path: str) -> DataFrame:
    """One row per surviving sale after all merged change records."""
    table = _read(spark, _folders(spark, path, committed_versions(spark, path)))
    return table.where("row_pos is null").select(*CURRENT_COLUMNS)


def quarantined_updates(spark: SparkSession, path: str) -> DataFrame:
    """Merged change and delete records whose key named no current sale when they applied."""
    table = _read(spark, _folders(spark, path, committed_versions(spark, path)))
    refused = table.where(F.col("row_pos").isNotNull() & F.col("record_status").isin("C", "D") & ~F.col("applied"))
    return refused.select("row_pos", KEY, "record_status", F.col("last_published_at").alias("published_at"))
