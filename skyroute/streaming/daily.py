"""Daily flown legs per route from the landing stream, each day closing a week after it ends.

A leg counts for its flight day when it lands (LOAD_TS) before midnight of the flight day plus
eight days; later rows are counted per day in a side table of late rows. The landing clock is
the greatest LOAD_TS seen so far.

Each micro-batch writes its counts into folders by flight day and, below, its batch id (a replayed
batch overwrites the same folders, so nothing is counted twice), records the clock so far, and then
emits into the daily table only the days that can have changed: days the clock has just closed, and
closed days this batch added rows to. Only the folders of those days are opened, so the work of a
batch does not grow with the stream. The rule depends only on each row's own dates, so the result
does not depend on batch boundaries; when the input is exhausted (``available_now``) the remaining
open days are emitted as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators import cleaning, features
from ..sources import sinks, tables
from .common import landing_stream, run

COUNTS = StructType().add("fl_date", "date").add("round_trip_id", "string").add("legs", "long")
CLOCK = StructType().add("clock", "timestamp_ntz").add("first_day", "date")

CLOSE_AFTER = dt.timedelta(hours=192)


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=n) for n in range((last - first).days + 1)]


def _emit(spark: SparkSession, work_dir: str, table_dir: str, days: list[dt.date] | None = None) -> None:
    """(Re)write the daily table's partitions for the given flight days, or for all."""
    # A path pattern names the days: those without a folder are skipped, the others are not listed.
    chosen = f"/fl_date={{{','.join(map(str, days))}}}" if days else ""
    counts = tables.read_if_there(spark, f"{work_dir}/counts{chosen}", COUNTS, base=f"{work_dir}/counts")
    if counts is None:
        return
    daily = counts.groupBy("fl_date", "round_trip_id").agg(F.sum("legs").alias("legs"))
    # A day holds at most one row per route, so one task (and one file) per day is enough.
    (daily.repartition("fl_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("fl_date").parquet(table_dir))


def daily_route_legs_stream(spark: SparkSession, flights_landing: str, table_dir: str, late_dir: str,
                            checkpoint_dir: str, work_dir: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True):
    legs = features.engineer_flights(
        cleaning.ingest_flights(landing_stream(spark, flights_landing, max_files_per_trigger=max_files_per_trigger))
    ).where(F.col("CANCELLED") == 0)
    legs = legs.select(
        F.to_date("FL_DATE").alias("fl_date"), "round_trip_id", "LOAD_TS",
        (F.col("LOAD_TS") < F.to_date("FL_DATE").cast("timestamp_ntz") + F.expr("INTERVAL 192 HOURS")).alias("on_time_landing"),
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counted = batch.where("on_time_landing").groupBy("fl_date", "round_trip_id").agg(
            F.count(F.lit(1)).alias("legs"))
        late = batch.where(~F.col("on_time_landing")).groupBy("fl_date").agg(F.count(F.lit(1)).alias("late_rows"))
        before = tables.read_or_empty(spark, f"{work_dir}/clock/{batch_id - 1}", CLOCK).collect()
        prev = before[0]["clock"] if before else None
        summary = batch.agg(F.greatest(F.max("LOAD_TS"), F.lit(prev).cast("timestamp_ntz")).alias("clock"),
                            F.min(F.when(F.col("on_time_landing"), F.col("fl_date"))).alias("first_day"))
        (counted.withColumn("batch_id", F.lit(batch_id)).repartition("fl_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("fl_date", "batch_id").parquet(f"{work_dir}/counts"))
        sinks.write_parquet(late, f"{late_dir}/batch_id={batch_id}")
        sinks.write_parquet(summary, f"{work_dir}/clock/{batch_id}")
        batch.unpersist()
        row = spark.read.schema(CLOCK).parquet(f"{work_dir}/clock/{batch_id}").collect()[0]
        if row["clock"] is None:
            return
        # Day d is closed once the clock reaches d + 192 hours.
        last_closed = (row["clock"] - CLOSE_AFTER).date()
        starts = [d for d in ((prev - CLOSE_AFTER).date() if prev is not None else None, row["first_day"])
                  if d is not None]
        if starts and min(starts) <= last_closed:
            _emit(spark, work_dir, table_dir, _days(min(starts), last_closed))

    writer = legs.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint_dir)
    query = run(writer, available_now)
    if not available_now:
        return query
    _emit(spark, work_dir, table_dir)
    return tables.read_or_empty(spark, table_dir, COUNTS).select("fl_date", "round_trip_id", "legs")


def late_rows_per_day(spark: SparkSession, late_dir: str) -> DataFrame:
    """Rows too late to count, per flight day, summed over micro-batches."""
    return spark.read.parquet(late_dir).groupBy("fl_date").agg(F.sum("late_rows").alias("late_rows"))
