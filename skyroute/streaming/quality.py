"""The data-quality log maintained while flights land, against a static airport list.

The log is partitioned by where its rows come from. The airport checks are written once. Each
micro-batch adds its occupancy findings as a partition of its own and replaces the null counts, which
it gets by adding its counts to the totals saved by the batch before. So the work of a batch does not
grow with the stream, and a replayed batch writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, quality
from ..sources import sinks, tables
from .common import landing_stream, run


def _log(found: DataFrame) -> DataFrame:
    """``found`` with the columns of the issue log; those it lacks are NULL."""
    return found.select([(F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in quality.ISSUE_LOG_SCHEMA])


def issue_log_stream(spark: SparkSession, flights_landing: str, airports_raw: DataFrame, table_dir: str,
                     checkpoint_dir: str, findings_dir: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Keep ``table_dir`` equal to the issue log of all flights landed so far."""
    airports = cleaning.ingest_airports(airports_raw)
    static = _log(quality.check_duplicates(airports, ["IATA_CODE"])).union(_log(quality.check_iata_format(airports)))
    sinks.write_parquet(static, f"{table_dir}/part=airports")
    legs = cleaning.ingest_flights(landing_stream(spark, flights_landing, max_files_per_trigger=max_files_per_trigger))

    def record(batch: DataFrame, batch_id: int) -> None:
        # The batch is read once; its profile is small, so the checks read that as often as they need.
        profile = quality.leg_profile(batch)
        sinks.write_parquet(profile, f"{findings_dir}/profile-{batch_id}")
        profile = spark.read.schema(profile.schema).parquet(f"{findings_dir}/profile-{batch_id}")
        totals = quality.profiled_nulls(profile, batch.columns)
        before = tables.read_if_there(spark, f"{findings_dir}/nulls-{batch_id - 1}", totals.schema)
        if before is not None:
            totals = totals.union(before.select(*totals.columns)).groupBy("column").agg(F.sum("null_count").alias("null_count"))
        sinks.write_parquet(totals, f"{findings_dir}/nulls-{batch_id}")
        totals = spark.read.parquet(f"{findings_dir}/nulls-{batch_id}").where(F.col("null_count") > 0)
        nulls = totals.select("column", F.lit("nulls").alias("issue"), F.col("null_count").alias("count"))
        sinks.write_parquet(_log(nulls), f"{table_dir}/part=nulls")
        occupancy = quality.profiled_occupancy(profile).withColumn("value", quality.value_text(F.col("value")))
        sinks.write_parquet(_log(occupancy), f"{table_dir}/part=occupancy-{batch_id}")

    writer = legs.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint_dir)
    query = run(writer, available_now)
    return spark.read.schema(quality.ISSUE_LOG_SCHEMA).parquet(table_dir).select(*quality.ISSUE_LOG_SCHEMA.names) if available_now else query
