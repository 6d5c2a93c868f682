"""Sketch-based and bounded-error aggregates.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (Greenwald-Khanna) keep a
small, mergeable state per group, so each runs as one partial-then-final aggregation however
many legs a carrier or route holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .filters import flown


def approx_distinct_tails(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per carrier: exact flown legs and an HLL++ estimate of distinct TAIL_NUM texts."""
    return flown(flights).groupBy(F.col("OP_CARRIER").alias("op_carrier")).agg(
        F.count(F.lit(1)).alias("flown_legs"),
        F.approx_count_distinct("TAIL_NUM", rsd).alias("est_distinct_tails"),
    )


def approx_route_delay_quantiles(engineered: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route: legs with a known arrival delay and approximate median and 90th percentile.

    The rank error is at most n / ``accuracy`` positions.
    """
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9], accuracy)
    return (
        flown(engineered)
        .where(F.col("ARR_DELAY").isNotNull())
        .groupBy("round_trip_id")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("round_trip_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def heavy_routes(engineered: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least ``share`` of all flown legs, with their leg counts.

    Per-route counts come from one partial aggregation. The total is summed from those counts
    (not a second scan of the legs) and joined back as a single broadcast row; the counts are
    exact, which is within any error bound.
    """
    per_route = flown(engineered).groupBy("round_trip_id").agg(F.count(F.lit(1)).alias("est_legs"))
    total = F.broadcast(per_route.agg(F.sum("est_legs").alias("_total")))
    return (per_route.crossJoin(total).where(F.col("est_legs") >= F.lit(share) * F.col("_total"))
            .select("round_trip_id", "est_legs"))
