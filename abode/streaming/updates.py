"""Continuous application of monthly change records to the current sales table.

Every micro-batch merges its records into the key buckets that they touch, so its
work grows with those buckets and not with the sales table, and a reader opens one
folder a bucket however many batches there were. A batch that is repeated after a
stop finds its records merged, or merges them then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schemas import RAW_UPDATES_SCHEMA
from ..sources.current_sales import merge_updates, start_current_sales


def start_update_stream(
    spark: SparkSession,
    sales: DataFrame,
    source: str,
    table: str,
    checkpoint: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying update files from ``source`` to the current sales at ``table``, begun with ``sales`` if new."""
    start_current_sales(sales, table)
    stream = spark.readStream.schema(RAW_UPDATES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_updates(batch, table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
