"""Continuous cleaning: landed flight and ticket files are cleaned and appended to a table.

The cleaning is the batch cleaning applied to a stream. The Parquet file sink records committed
files per micro-batch in the table's ``_spark_metadata`` log, and the checkpoint records source
offsets, so a restart after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import cleaning
from .common import landing_stream, run


def _clean_to_table(spark: SparkSession, cleaned: DataFrame, table_dir: str, checkpoint_dir: str,
                    available_now: bool) -> DataFrame:
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", table_dir))
    query = run(writer, available_now)
    return spark.read.parquet(table_dir) if available_now else query


def flights_stream_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          year: int = 2019, quarter: int = 1, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Clean landed flight files into ``table_dir``; returns the table once caught up."""
    raw = landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    return _clean_to_table(spark, cleaning.ingest_flights(raw, year, quarter), table_dir, checkpoint_dir,
                           available_now)


def tickets_stream_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          year: int = 2019, quarter: int = 1, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Clean landed ticket files into ``table_dir``; returns the table once caught up."""
    raw = landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger)
    return _clean_to_table(spark, cleaning.ingest_tickets(raw, year, quarter), table_dir, checkpoint_dir,
                           available_now)
