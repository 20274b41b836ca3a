"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame

from abode.config import scratch_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet and return it as read back.

    This cuts the lineage, so a lost executor costs at most one step. The table
    lies in a new folder under ``spark.checkpoint.dir``, which goes when the
    session's driver ends.
    """
    spark = df.sparkSession
    path = f"{scratch_root(spark)}/abode-{uuid4().hex}/{name}"
    df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getParent()
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
