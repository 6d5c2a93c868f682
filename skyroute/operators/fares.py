"""Exact quartiles of fares per route, and the itineraries far outside them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .features import itinerary_revenue, round_trip_id
from .filters import filter_round_trip_tickets


def magnitude(value: Column, steps: int) -> Column:
    """A whole number that rises with ``value``, with ``steps`` of them for each factor of e."""
    # Natural logarithms of doubles lie within 750 of 0, so the sign stays that of the value.
    size = F.rint(F.ln(F.abs(value)) * steps) + 1000 * steps
    return F.when(value == 0, F.lit(0.0)).otherwise(F.signum(value) * size)


def exact_quantiles(rows: DataFrame, group: str, value: str, fractions: dict[str, float]) -> DataFrame:
    """One row per ``group`` with the exact quantile of ``value`` for each named fraction.

    The quantile of n sorted values is the one at position 1 + fraction * (n - 1), linear between
    neighbours. Values are counted by magnitude first. Only the magnitudes that hold a wanted position
    are sorted, as distinct values with their number, so a group's rows never meet in one task.
    ``rows`` is read twice and must give the same rows both times; ``value`` may not be NULL.
    """
    rows = rows.select(F.col(group).alias("_group"), F.col(value).alias("_value")).withColumn("_bin", magnitude(F.col("_value"), 100))
    at = {name: F.lit(f) * (F.col("_n") - 1) for name, f in fractions.items()}
    wanted = [side(p) for p in at.values() for side in (F.floor, F.ceil)]

    def holds(position: Column) -> Column:
        return (position >= F.col("_before")) & (position < F.col("_before") + F.col("count"))

    whole = Window.partitionBy("_group")
    earlier = lambda *keys: Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)
    bins = rows.groupBy("_group", "_bin").count()
    bins = bins.withColumns({"_n": F.sum("count").over(whole), "_before": F.coalesce(F.sum("count").over(earlier("_group", "_bin")), F.lit(0))})
    holding = F.lit(False)
    for position in wanted:
        holding = holding | holds(position)
    bins = bins.where(holding).drop("count").withColumnRenamed("_before", "_bin_before")
    values = rows.join(bins.select("_group", "_bin"), ["_group", "_bin"], "left_semi").groupBy("_group", "_bin", "_value").count()
    values = values.join(bins, ["_group", "_bin"])
    within = F.coalesce(F.sum("count").over(earlier("_group", "_bin", "_value")), F.lit(0))
    values = values.withColumn("_before", F.col("_bin_before") + within)
    ends = {}
    for name, p in at.items():
        ends[f"{name}_low"] = F.max(F.when(holds(F.floor(p)), F.col("_value")))
        ends[f"{name}_high"] = F.max(F.when(holds(F.ceil(p)), F.col("_value")))
    found = values.groupBy("_group", "_n").agg(*[e.alias(n) for n, e in ends.items()])
    between = [(F.col(f"{n}_low") + (p - F.floor(p)) * (F.col(f"{n}_high") - F.col(f"{n}_low"))).alias(n) for n, p in at.items()]
    return found.select(F.col("_group").alias(group), *between)


def fare_outliers(tickets: DataFrame, k: float = 3.0) -> DataFrame:
    """Round-trip itineraries whose fare is over ``k`` interquartile ranges outside their route's quartiles.

    ``tickets`` are cleaned itineraries; one landed again counts once, and one without a fare not at
    all. ``revenue`` is NULL without passengers.
    """
    sold = filter_round_trip_tickets(tickets).where(F.col("ITIN_FARE").isNotNull()).dropDuplicates(["ITIN_ID"])
    sold = sold.select(
        F.col("ITIN_ID").alias("itin_id"), round_trip_id(F.col("ORIGIN"), F.col("DEST")).alias("round_trip_id"),
        F.col("ITIN_FARE").alias("fare"), itinerary_revenue(sold).alias("revenue"))
    sold = config.save_scratch(sold, "fares")  # three passes below; four narrow columns
    limits = exact_quantiles(sold, "round_trip_id", "fare", {"q1": 0.25, "q3": 0.75})
    spread = F.lit(float(k)) * (F.col("q3") - F.col("q1"))
    limits = limits.select("round_trip_id", (F.col("q1") - spread).alias("lower_limit"), (F.col("q3") + spread).alias("upper_limit"))
    return sold.join(limits, "round_trip_id").where("fare < lower_limit or fare > upper_limit").select(
        "itin_id", "round_trip_id", "fare", "lower_limit", "upper_limit", "revenue")
