"""Readers for the raw input tables.

Each table is a folder or file of Parquet named after the table inside a data
folder. Reads always use the declared schema; Parquet column pruning and
filter pushdown then work from the first operator on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..schemas import RAW_SCHEMAS, SALES_FILE_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Path of raw table ``name`` inside ``folder`` (``name.parquet`` or a ``name`` folder)."""
    single = os.path.join(folder, f"{name}.parquet")
    if os.path.exists(single) or "://" in folder:
        return single
    return os.path.join(folder, name)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_csv_lines(
    spark: SparkSession,
    paths: str | list[str],
    schema=SALES_FILE_SCHEMA,
    quote: str | None = '"',
) -> DataFrame:
    """Read headerless comma-separated files by column position.

    ``quote=None`` turns quoting off (the postcode directory is unquoted). The
    literal ``\\N`` reads as null. Every line is kept: the reader is permissive,
    and type checks happen later, in the conform step, where bad values are
    recorded instead of dropped. ``source_file`` carries the file name.
    """
    from pyspark.sql import functions as F

    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("nullValue", "\\N")
        .option("quote", "" if quote is None else quote)
        .option("escape", "" if quote is None else quote)
    )
    df = reader.csv(paths)
    return df.withColumn("source_file", F.col("_metadata.file_name"))
