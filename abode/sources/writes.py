"""Committed, idempotent table writes.

A table folder counts as loaded only when Spark's committer has written its
``_SUCCESS`` marker. A rerun after success therefore changes nothing, and a
rerun after a stopped job overwrites the partial folder and completes it once.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ..config import scratch_root


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a table whose write job committed."""
    fs, hpath = _fs_path(spark, path)
    marker = _fs_path(spark, path.rstrip("/") + "/_SUCCESS")[1]
    return bool(fs.exists(hpath) and fs.exists(marker))


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def write_once(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: dict[str, str] | None = None,
    configure: Callable[[DataFrameWriter], DataFrameWriter] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` unless a committed table is already there.

    Returns the table as read back from ``path``.
    """
    spark = df.sparkSession
    if not is_committed(spark, path):
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if configure is not None:
            writer = configure(writer)
        writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def subfolders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Sorted names below ``path`` that begin with ``prefix``."""
    fs, folder = _fs_path(spark, path)
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(n for n in names if n.startswith(prefix))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the committed versions of the table at ``path``, oldest first."""
    return [n for n in subfolders(spark, path, "version-") if is_committed(spark, f"{path}/{n}")]


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Make ``df`` the current table at ``path`` and return it as read back.

    Every run writes a folder of its own below ``path``, numbered after those
    there. The marker that Spark writes last makes it the current one, in a single
    step: a write that fails or stops at any point leaves the table before it in
    place, and results held from earlier runs stay readable.
    """
    spark = df.sparkSession
    last = committed_versions(spark, path)
    number = int(last[-1].split("-")[1]) + 1 if last else 1
    version = f"version-{number:09d}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    return spark.read.parquet(f"{path}/{version}")


def current_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``overwrite`` last put at ``path``."""
    return spark.read.parquet(f"{path}/{committed_versions(spark, path)[-1]}")


_stages = threading.local()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it back, which cuts the lineage.

    The table goes at the end of the surrounding ``stage_tables`` block, or else
    when the session's driver ends.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    fs, folder = _fs_path(spark, path)
    fs.deleteOnExit(folder)
    for made in getattr(_stages, "open", []):
        made.append(path)
    return spark.read.parquet(path)


@contextmanager
def stage_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` writes inside this block when it ends."""
    made: list[str] = []
    _stages.open = [*getattr(_stages, "open", []), made]
    try:
        yield
    finally:
        _stages.open = [x for x in _stages.open if x is not made]
        for path in made:
            fs, folder = _fs_path(spark, path)
            fs.delete(folder, True)
