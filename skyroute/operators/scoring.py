"""Scoring and ranking of routes: z-scores, weighted score, top-k tables and breakeven.

Global statistics are one-row aggregates joined back with an explicit broadcast; the broadcast
side is a single row whatever the data size. Top-k uses ``orderBy().limit()``, which Spark plans
as a per-partition top-k followed by a merge of k rows per partition; the rank column is numbered
only over those k rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORED_METRICS = ["operating_profit", "completed_round_trips", "on_time_arr_rate"]
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)


def metric_moments(summary: DataFrame, metrics: list[str] = SCORED_METRICS) -> DataFrame:
    """One row: mean and population standard deviation of each metric over all routes."""
    aggs = []
    for m in metrics:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.stddev_pop(m).alias(f"{m}_std")]
    return summary.agg(*aggs)


def z_score(value: Column, mean: Column, deviation: Column) -> Column:
    """Distance from the mean in standard deviations; 0.0 when the deviation is 0 or undefined."""
    # NaN counts as greater than infinity.
    defined = (deviation > 0) & (deviation < F.lit(float("inf")))
    return F.when(defined, (value - mean) / deviation).otherwise(F.lit(0.0))


def weighted_score(weights: tuple[float, float, float]) -> Column:
    """Sum of the metrics' z-scores, each by its weight."""
    terms = [F.lit(float(w)) * F.col(f"{m}_z") for w, m in zip(weights, SCORED_METRICS)]
    return terms[0] + terms[1] + terms[2]


def route_scores(summary: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Summary plus one z-score per metric (0.0 when the deviation is 0 or undefined) and score."""
    moments = F.broadcast(metric_moments(summary))
    joined = summary.crossJoin(moments)
    z = {f"{m}_z": z_score(F.col(m), F.col(f"{m}_mean"), F.col(f"{m}_std")) for m in SCORED_METRICS}
    return joined.withColumns(z).select(*summary.columns, *z, weighted_score(weights).alias("score"))


def top_k(df: DataFrame, by: str, k: int, tie: str = "round_trip_id") -> DataFrame:
    """First k rows by ``by`` descending, ties by ``tie`` ascending, with a 1-based rank first."""
    order = [F.col(by).desc_nulls_last(), F.col(tie).asc()]
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *df.columns)


def busiest_routes(trips: DataFrame, k: int = 10) -> DataFrame:
    return top_k(trips.select("round_trip_id", "completed_round_trips"), "completed_round_trips", k)


def top_revenue_routes(revenue: DataFrame, k: int = 10) -> DataFrame:
    return top_k(revenue.select("round_trip_id", "total_revenue"), "total_revenue", k)


def most_profitable_routes(summary: DataFrame, k: int = 10) -> DataFrame:
    return top_k(summary, "operating_profit", k)


def recommended_routes(scored: DataFrame, k: int = 5) -> DataFrame:
    return top_k(scored, "score", k)


def add_breakeven(df: DataFrame, aircraft_cost: float = 0.0) -> DataFrame:
    """profit_per_round_trip (0.0 for zero trips or NULLs) and round_trips_to_breakeven.

    Breakeven is ``aircraft_cost / profit_per_round_trip``, 0.0 when per-trip profit is 0.
    """
    per_trip = F.coalesce(
        F.try_divide(F.col("operating_profit"), F.nullif(F.col("completed_round_trips").cast("double"), F.lit(0.0))),
        F.lit(0.0),
    )
    out = df.withColumn("profit_per_round_trip", per_trip)
    breakeven = F.coalesce(
        F.try_divide(F.lit(float(aircraft_cost)), F.nullif(F.col("profit_per_round_trip"), F.lit(0.0))),
        F.lit(0.0),
    )
    return out.withColumn("round_trips_to_breakeven", breakeven)


def route_breakeven(summary: DataFrame, aircraft_cost: float = 0.0) -> DataFrame:
    return add_breakeven(summary, aircraft_cost).select(
        "round_trip_id", "completed_round_trips", "operating_profit",
        "profit_per_round_trip", "round_trips_to_breakeven",
    )


def breakeven_top5(recommended: DataFrame, aircraft_cost: float = 0.0) -> DataFrame:
    return add_breakeven(recommended, aircraft_cost)
