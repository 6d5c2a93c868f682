"""Merging landed rows into tables that keep the latest version of each key.

Plain Parquet has no MERGE. For legs, whose corrections replace earlier versions, each micro-batch
rewrites only the partitions it touches
(copy-on-write): the batch is reduced to the latest row per key, unioned with the current rows of
those partitions, reduced again to the greatest (version, row) per key (a hash aggregation with
partial aggregation, not a window over a hot key), and written back with dynamic
partition overwrite. Reducing is idempotent, so a replayed batch changes nothing, and keeping the
greatest version makes the result independent of batch boundaries and order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..operators import cleaning
from ..sources import tables
from .common import landing_stream, run


def latest_per_key(df: DataFrame, key: list[str], version_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``version_col``.

    Rows are compared as (version, other columns...), so among differing rows with the same
    greatest version the choice is still fixed, and the result never depends on batch order.
    """
    others = [c for c in df.columns if c not in key and c != version_col]
    packed = F.struct(F.col(version_col).alias(version_col), *[F.col(c) for c in others])
    reduced = df.groupBy(*key).agg(F.max(packed).alias("_row"))
    return reduced.select(*key, *[F.col(f"_row.{c}").alias(c) for c in [version_col, *others]]).select(*df.columns)


#: Most rows in a written file.
ROWS_PER_FILE = 1_000_000


def write_days(df: DataFrame, path: str, day: str, mode: str) -> None:
    """Write ``df`` partitioned by ``day``; Spark joins small days in one task and splits large ones."""
    writer = df.hint("rebalance", day).write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(day).parquet(path)


def current_days(spark: SparkSession, batch: DataFrame, target_dir: str, day: str) -> DataFrame | None:
    """The target's rows of the days in ``batch``, or None if there is no target yet.

    A batch covers few days, so they go into the filter as literals and the scan opens only those
    partitions.
    """
    current = tables.read_if_there(spark, target_dir, batch.schema)
    if current is None:
        return None
    days = [r[0] for r in batch.select(day).distinct().collect()]
    return current.where(F.col(day).isin(days))


def merge_batch(spark: SparkSession, batch: DataFrame, target_dir: str, key: list[str], version_col: str,
                partition_col: str) -> None:
    """Merge one batch (already carrying ``partition_col``) into the partitioned target table."""
    # The batch is reduced and saved once, since each use of a micro-batch cleans its rows again.
    path = config.scratch_path(spark, "merge")
    latest_per_key(batch, key, version_col).write.parquet(path)
    merged = spark.read.schema(batch.schema).parquet(path)
    current = current_days(spark, merged, target_dir, partition_col)
    if current is not None:
        merged = latest_per_key(merged.unionByName(current), key, version_col)
    # Days are replaced when the whole write commits, so their current rows can be read until then.
    write_days(merged, target_dir, partition_col, "overwrite")
    config.remove_scratch(spark, path)


FLIGHT_KEY = ["FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN"]


def flights_upsert_latest(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``target_dir`` at the latest version (greatest LOAD_TS) of each cleaned leg.

    The table is partitioned by flight day (part of the leg key), so a batch rewrites only the days
    it carries: mostly the last few, plus the days of late corrections.
    """
    legs = cleaning.ingest_flights(landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger))
    legs = legs.withColumn("fl_day", F.date_format("FL_DATE", "yyyy-MM-dd"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, target_dir, FLIGHT_KEY, "LOAD_TS", "fl_day")

    query = run(legs.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir), available_now)
    return tables.read_or_empty(spark, target_dir, legs.schema).drop("fl_day") if available_now else query


def insert_absent(spark: SparkSession, batch: DataFrame, target_dir: str, key: str, partition_col: str) -> None:
    """Append the batch rows whose key the target does not hold yet (one row per new key).

    For tables whose rows with equal keys are copies, the first landed copy is already the final
    version, so existing files are never rewritten. Copies share ``partition_col``, so only the days
    of the batch are compared. Re-running a batch appends nothing.
    """
    path = config.scratch_path(spark, "insert")
    batch.dropDuplicates([key]).write.parquet(path)
    incoming = spark.read.schema(batch.schema).parquet(path)
    current = current_days(spark, incoming, target_dir, partition_col)
    if current is not None:
        incoming = incoming.join(current.select(key), key, "left_anti").select(*batch.columns)
    write_days(incoming, target_dir, partition_col, "append")
    config.remove_scratch(spark, path)


def tickets_upsert(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep ``target_dir`` at one row per ITIN_ID, partitioned by landing day.

    Rows with equal ITIN_ID are copies of one itinerary, their landing time included, so each key's
    first landed row is final and a copy is found within its day (see :func:`insert_absent`).
    """
    tix = cleaning.ingest_tickets(landing_stream(spark, landing_dir, max_files_per_trigger=max_files_per_trigger))
    tix = tix.withColumn("load_day", F.date_format("LOAD_TS", "yyyy-MM-dd"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        insert_absent(spark, batch, target_dir, "ITIN_ID", "load_day")

    query = run(tix.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir), available_now)
    return tables.read_or_empty(spark, target_dir, tix.schema).drop("load_day") if available_now else query
