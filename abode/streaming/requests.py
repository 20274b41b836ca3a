"""Continuous valuation of requests as they arrive on the request feed.

Each micro-batch checks its requests like the batch job, quarantines invalid
ones, drops requests already valued (a resubmission, or a batch replayed after
a restart) and values the rest against the current sales, postcodes and
point-of-interest geometry. Predictions are appended, so the table grows by exactly one row per
new valid request, whatever order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.valuation import value_requests
from ..schemas import RAW_REQUEST_SCHEMA
from ..sources.extracts import request_table
from ..sources.writes import path_exists, stage_tables


def _value_batch(sales: DataFrame, postcodes: DataFrame, poi_geometry: DataFrame, root: str):
    predictions_path, quarantine_path = f"{root}/predictions", f"{root}/quarantine"

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        checked = request_table(batch)
        if path_exists(spark, predictions_path):
            done = spark.read.schema("request_id long").parquet(predictions_path)
            checked = checked.join(done, "request_id", "left_anti")
        if path_exists(spark, quarantine_path):
            refused = spark.read.schema("request_id long").parquet(quarantine_path)
            checked = checked.join(refused, "request_id", "left_anti")
        checked.where(F.col("problem").isNotNull()).write.mode("append").parquet(quarantine_path)
        valid = checked.where(F.col("problem").isNull()).select(
            "request_id", "latitude", "longitude", "query_date", "property_type"
        )
        with stage_tables(spark):
            value_requests(valid, sales, postcodes, poi_geometry).write.mode("append").parquet(predictions_path)

    return handle


def start_request_stream(
    spark: SparkSession,
    sales: DataFrame,
    postcodes: DataFrame,
    poi_geometry: DataFrame,
    source: str,
    root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start valuing request files from ``source``; outputs live under ``root``."""
    stream = spark.readStream.schema(RAW_REQUEST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    handler = _value_batch(sales, postcodes, poi_geometry, root)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_predictions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/predictions")
