"""Shared pieces of the landing-stream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def landing_stream(spark: SparkSession, landing_dir: str, schema: StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of the Parquet files landing in ``landing_dir``.

    The schema defaults to that of the files already there; ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    schema = schema or spark.read.parquet(landing_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def run(writer, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream writer; with ``available_now`` it processes what has landed and stops."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "5 seconds").start()
