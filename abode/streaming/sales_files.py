"""Continuous ingest of sales files landing in a folder.

Each micro-batch holds the lines of newly arrived files. Lines are conformed
like the batch load and appended to the sales table, which is partitioned by
source file. A line is appended only if its (source_file, row_pos) is not in
the table yet; the check reads only the partitions of the files in the batch.
With the stream checkpoint this makes a restarted or replayed batch a no-op
for lines already written, so the table never loses or repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..schemas import RAW_SALES_SCHEMA
from ..sources.sales import conform_sales_columns
from ..sources.writes import path_exists

STREAM_SALES_COLUMNS = (
    "transaction_unique_identifier",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "new_build_flag",
    "tenure_type",
    "primary_addressable_object_name",
    "secondary_addressable_object_name",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
    "source_file",
)


def _append_new_lines(target: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["source_file", "row_pos"])
        rows = lines.select(*conform_sales_columns(lines), "source_file", "row_pos")
        if path_exists(spark, target):
            files = [r[0] for r in lines.select("source_file").distinct().collect()]
            existing = (
                spark.read.schema("source_file string, row_pos long").parquet(target)
                .where(F.col("source_file").isin(files))
                .select("source_file", "row_pos")
            )
            rows = rows.join(existing, ["source_file", "row_pos"], "left_anti")
        rows.write.mode("append").partitionBy("source_file").parquet(target)

    return handle


def start_sales_file_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = 4,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream from ``source`` (staged lines with source_file and row_pos).

    ``available_now`` processes what has landed and stops; otherwise the stream
    keeps running and picks up files as they arrive.
    """
    stream = (
        spark.readStream.schema(RAW_SALES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", source)
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(_append_new_lines(target)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_sales(spark: SparkSession, target: str) -> DataFrame:
    """The sales table the stream has built, one row per file line."""
    return spark.read.parquet(target).select(*STREAM_SALES_COLUMNS)
