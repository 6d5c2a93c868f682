"""Positions in a sorted table, without bringing the table into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config


def ranked(df: DataFrame, *order: Column, name: str = "rank") -> DataFrame:
    """``df`` with the position of each row in ``order`` (from 1) as its first column.

    Rows are dealt into ranges of the order and stored, then numbered within their range; the ranges
    before it add their row counts. ``order`` must leave no ties, so that positions are fixed.
    """
    config.ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range, however long the table is.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) + F.col("_before")
    return ranges.join(F.broadcast(before), "_range").select(place.cast("int").alias(name), *df.columns)
