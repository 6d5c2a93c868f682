"""How sure a recommendation is: the ranking redone on many random redraws of legs and tickets.

Drawing n rows from n with replacement gives each row a random weight, and equal rows together a
random total. Legs are therefore reduced to counts per route, direction and punctuality, and tickets to
counts per route and revenue. Each redraw then needs one random number per count, however many rows
stand behind it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from . import scoring
from .fares import magnitude
from .routes import add_operating_profit, direction_counts, route_traffic, ticket_routes

#: Revenues within about 5 % of each other are drawn together at their mean, which keeps the expected
#: revenue and changes its variance by less than a thousandth.
REVENUE_STEPS = 20


def counts(engineered: DataFrame, tickets: DataFrame) -> DataFrame:
    """(round_trip_id, leg_dir, legs, on_time_legs, tickets, revenue): legs by direction, tickets by revenue."""
    legs = direction_counts(engineered).select("*", F.lit(None).cast("long").alias("tickets"), F.lit(None).cast("double").alias("revenue"))
    sold = ticket_routes(tickets).where("itinerary_revenue is not null")
    sold = sold.groupBy("round_trip_id", magnitude(F.col("itinerary_revenue"), REVENUE_STEPS)).agg(
        F.count(F.lit(1)).alias("tickets"), F.sum("itinerary_revenue").alias("revenue"))
    return legs.unionByName(sold.select("round_trip_id", "tickets", "revenue"), allowMissingColumns=True)


def redraw(rows: pd.DataFrame, draws: int, seed: int) -> pd.DataFrame:
    """One route's metrics in every redraw in which it has a flown leg, from its ``counts``.

    Counts are drawn independently from Poisson distributions. That lets the number of all rows vary a
    little, which scales every route alike and so leaves standardised metrics as they are. The random
    numbers depend only on the route and ``seed``, so a repeated task gives the same rows.
    """
    route = rows.round_trip_id.iloc[0]
    legs = rows[rows.leg_dir.notna()].sort_values("leg_dir")
    sold = rows[rows.leg_dir.isna()].sort_values("revenue")
    random = np.random.default_rng([seed, zlib.crc32(route.encode())])
    on_time = random.poisson(legs.on_time_legs.to_numpy()[:, None], (len(legs), draws))
    flown = on_time + random.poisson((legs.legs - legs.on_time_legs).to_numpy()[:, None], (len(legs), draws))
    profit = np.zeros(draws)
    for n, revenue in zip(sold.tickets, sold.revenue):
        drawn = random.poisson(n, draws)
        profit += np.where(drawn > 0, drawn * (revenue / n), 0.0)
    most = np.iinfo(np.int64).max
    trips = np.where(flown > 0, flown, most).min(0, initial=most)
    there = trips < most
    return pd.DataFrame({
        "round_trip_id": route,
        "draw": np.flatnonzero(there),
        "operating_profit": profit[there],
        "completed_round_trips": trips[there],
        "on_time_arr_rate": on_time.sum(0)[there] / flown.sum(0)[there],
    })


def recommendation_confidence(engineered: DataFrame, tickets: DataFrame, k: int = 5, draws: int = 2000, seed: int = 0) -> DataFrame:
    """(round_trip_id, recommended, top5_share) of every flown route.

    ``recommended`` tells whether the data put the route among the best ``k``, ``top5_share`` in what
    share of ``draws`` redraws it is among them. The standard error of a share is at most
    0.5 / sqrt(draws).
    """
    rows = config.save_scratch(counts(engineered, tickets), "route-counts")
    revenue = rows.where("leg_dir is null").groupBy("round_trip_id").agg(F.sum("revenue").alias("total_revenue"))
    summary = add_operating_profit(route_traffic(rows.where("leg_dir is not null")).join(revenue, "round_trip_id", "left"))
    best = scoring.recommended_routes(scoring.route_scores(summary), k).select("round_trip_id", F.lit(True).alias("recommended"))

    metrics = "round_trip_id string, draw long, operating_profit double, completed_round_trips long, on_time_arr_rate double"
    drawn = rows.groupBy("round_trip_id").applyInPandas(lambda group: redraw(group, draws, seed), metrics)
    draw = Window.partitionBy("draw")
    z = {f"{m}_z": scoring.z_score(F.col(m), F.avg(m).over(draw), F.stddev_pop(m).over(draw)) for m in scoring.SCORED_METRICS}
    scored = drawn.withColumns(z).select("round_trip_id", "draw", scoring.weighted_score(scoring.DEFAULT_WEIGHTS).alias("score"))
    place = F.row_number().over(draw.orderBy(F.desc("score"), "round_trip_id"))
    shares = scored.withColumn("place", place).where(F.col("place") <= k).groupBy("round_trip_id").agg(
        (F.count(F.lit(1)) / F.lit(draws)).alias("top5_share"))
    return (
        summary.select("round_trip_id").join(best, "round_trip_id", "left").join(shares, "round_trip_id", "left")
        .select("round_trip_id", F.coalesce("recommended", F.lit(False)).alias("recommended"), F.coalesce("top5_share", F.lit(0.0)).alias("top5_share"))
    )
