"""Per-group values attached to every row, also where one group holds much of the table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 64


def with_group_values(rows: DataFrame, key: str, salt: Column, *, salts: int = SALTS, **values: tuple) -> DataFrame:
    """``rows`` with values of their group of equal ``key`` (not NULL).

    Each of ``values`` is (aggregate of the rows, function that merges such aggregates), for example
    ``n=(F.count("*"), F.sum)``. Groups are first reduced within up to ``salts`` parts, dealt by
    ``salt``; the parts of a group are merged and joined back to the rows of that part. So no task
    gets a whole large group.
    """
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64(salt), F.lit(salts)))
    parts = rows.groupBy(key, "_salt").agg(*[first.alias(name) for name, (first, _) in values.items()])
    group = Window.partitionBy(key)
    merged = parts.select(F.col(key).alias("_key"), F.col("_salt").alias("_part"), *[merge(name).over(group).alias(name) for name, (_, merge) in values.items()])
    joined = rows.join(merged, (F.col(key) == F.col("_key")) & (F.col("_salt") == F.col("_part")))
    return joined.drop("_salt", "_part", "_key")
