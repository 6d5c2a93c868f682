"""Route metrics: traffic, revenue, punctuality, completion, load and the route summary.

All metrics aggregate before any join. The leg table is grouped once by (route, direction) with
partial (map-side) aggregation, so a hot hub only adds rows to a few small partial aggregates;
the route-level results are small and are joined to each other, never to the leg table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import save_scratch
from .features import itinerary_revenue, round_trip_id
from .filters import filter_round_trip_tickets, flown


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def direction_counts(engineered: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Flown legs and on-time arrivals per (keys, round_trip_id, leg_dir), one aggregation."""
    return (
        flown(engineered)
        .groupBy(*keys, "round_trip_id", "leg_dir")
        .agg(F.count(F.lit(1)).alias("legs"), _count_if(F.col("on_time_arr")).alias("on_time_legs"))
    )


def legs_by_direction(engineered: DataFrame) -> DataFrame:
    """Flown legs per route and direction."""
    return direction_counts(engineered).select("round_trip_id", "leg_dir", "legs")


def completed_round_trips(by_direction: DataFrame, require_both_directions: bool = False) -> DataFrame:
    """Smallest directional leg count among the directions flown.

    A route flown one way counts its legs; with ``require_both_directions`` such a route gets 0
    (a self-loop still counts its legs).
    """
    trips = F.min("legs")
    if require_both_directions:
        ends = F.split(F.col("leg_dir"), ">")
        self_loop = F.max((ends.getItem(0) == ends.getItem(1)).cast("int")) == 1
        trips = F.when((F.count(F.lit(1)) > 1) | self_loop, trips).otherwise(F.lit(0).cast("long"))
    return by_direction.groupBy("round_trip_id").agg(trips.alias("completed_round_trips"))


def ticket_routes(tickets: DataFrame) -> DataFrame:
    """Round-trip tickets with their route key and revenue."""
    rt = filter_round_trip_tickets(tickets)
    return rt.withColumns(
        {
            "round_trip_id": round_trip_id(F.col("ORIGIN"), F.col("DEST")),
            "itinerary_revenue": itinerary_revenue(rt),
        }
    )


def route_revenue(tickets: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of PASSENGERS x ITIN_FARE per route over round-trip tickets; all-NULL products give 0.0."""
    return ticket_routes(tickets).groupBy(*keys, "round_trip_id").agg(
        F.coalesce(F.sum("itinerary_revenue"), F.lit(0.0)).alias("total_revenue")
    )


def on_time_arrival_rate(by_direction_counts: DataFrame) -> DataFrame:
    """On-time legs over flown legs per route, both directions pooled, unknown delays as late."""
    return by_direction_counts.groupBy("round_trip_id").agg(
        (F.sum("on_time_legs") / F.sum("legs")).alias("on_time_arr_rate")
    )


def route_traffic(by_direction_counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """completed_round_trips and on_time_arr_rate from one pass over the direction counts."""
    return by_direction_counts.groupBy(*keys, "round_trip_id").agg(
        F.min("legs").alias("completed_round_trips"),
        (F.sum("on_time_legs") / F.sum("legs")).alias("on_time_arr_rate"),
    )


def join_route_revenue(trips: DataFrame, revenue: DataFrame) -> DataFrame:
    """Flown routes with their revenue; NULL where no round-trip ticket was sold."""
    return trips.join(revenue, "round_trip_id", "left").select(
        "round_trip_id", "completed_round_trips", "total_revenue"
    )


def join_route_punctuality(with_revenue: DataFrame, rate: DataFrame) -> DataFrame:
    """Adds on_time_arr_rate to the flown routes."""
    return with_revenue.join(rate, "round_trip_id", "left").select(
        "round_trip_id", "completed_round_trips", "total_revenue", "on_time_arr_rate"
    )


def add_operating_profit(df: DataFrame, operating_cost: float | Column = 0.0) -> DataFrame:
    """operating_cost (a number or a Column) and profit = revenue (NULL as 0) - cost."""
    cost = operating_cost if isinstance(operating_cost, Column) else F.lit(float(operating_cost))
    return df.withColumn("operating_cost", cost.cast("double")).withColumn(
        "operating_profit", F.coalesce(F.col("total_revenue"), F.lit(0.0)) - F.col("operating_cost")
    )


SUMMARY_COLUMNS = [
    "round_trip_id", "completed_round_trips", "total_revenue", "on_time_arr_rate",
    "operating_cost", "operating_profit",
]


def route_summary(engineered: DataFrame, tickets: DataFrame, operating_cost: float | Column = 0.0,
                  keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per flown route (per ``keys`` group): round trips, revenue, punctuality, cost, profit.

    Legs are aggregated twice (direction, then route) and tickets once; only the two route-level
    results are joined. ``keys`` (such as year and quarter) must exist on both inputs.
    """
    traffic = route_traffic(direction_counts(engineered, keys), keys)
    joined = traffic.join(route_revenue(tickets, keys), [*keys, "round_trip_id"], "left")
    return add_operating_profit(joined, operating_cost).select(*keys, *SUMMARY_COLUMNS)


def completion_factor(engineered: DataFrame) -> DataFrame:
    """All legs, flown legs and their ratio per route; cancelled legs included in the denominator."""
    return (
        engineered.groupBy("round_trip_id")
        .agg(F.count(F.lit(1)).alias("legs"), _count_if(F.col("CANCELLED") == 0).alias("flown_legs"))
        .withColumn("completion_factor", F.col("flown_legs") / F.col("legs"))
    )


def load_factor(engineered: DataFrame) -> DataFrame:
    """Mean OCCUPANCY_RATE of flown legs per route over legs with a value."""
    return flown(engineered).groupBy("round_trip_id").agg(
        F.count("OCCUPANCY_RATE").alias("occupancy_legs"),
        F.avg("OCCUPANCY_RATE").alias("load_factor"),
    )


def operating_margin(summary: DataFrame) -> DataFrame:
    """Profit as a share of revenue; NULL without revenue or with zero revenue."""
    return summary.select(
        "round_trip_id",
        "total_revenue",
        "operating_profit",
        F.try_divide(F.col("operating_profit"), F.nullif(F.col("total_revenue"), F.lit(0.0))).alias(
            "operating_margin"
        ),
    )


def route_kpi_report(engineered: DataFrame, tickets: DataFrame, operating_cost: float = 0.0) -> DataFrame:
    """Route summary plus completion factor, load factor and operating margin."""
    is_flown = F.col("CANCELLED") == 0
    occupancy = F.when(is_flown, F.col("OCCUPANCY_RATE"))
    by_direction = engineered.groupBy("round_trip_id", "leg_dir").agg(
        F.count(F.lit(1)).alias("legs"), _count_if(is_flown).alias("flown"),
        _count_if(is_flown & F.col("on_time_arr")).alias("on_time"),
        F.sum(occupancy).alias("occupancy"), F.count(occupancy).alias("occupied"),
    )
    traffic = by_direction.groupBy("round_trip_id").agg(
        F.min(F.when(F.col("flown") > 0, F.col("flown"))).alias("completed_round_trips"),
        F.try_divide(F.sum("on_time"), F.sum("flown")).alias("on_time_arr_rate"),
        (F.sum("flown") / F.sum("legs")).alias("completion_factor"),
        F.try_divide(F.sum("occupancy"), F.sum("occupied")).alias("load_factor"),
    ).where(F.col("completed_round_trips").isNotNull())
    report = add_operating_profit(traffic.join(route_revenue(tickets), "round_trip_id", "left"), operating_cost)
    margin = F.try_divide(F.col("operating_profit"), F.nullif(F.col("total_revenue"), F.lit(0.0)))
    return report.select(*SUMMARY_COLUMNS, "completion_factor", "load_factor", margin.alias("operating_margin"))


def ticket_only_routes(engineered: DataFrame, tickets: DataFrame) -> DataFrame:
    """Routes with round-trip tickets but no flown leg, with ticket count and revenue."""
    sold = ticket_routes(tickets).groupBy("round_trip_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.coalesce(F.sum("itinerary_revenue"), F.lit(0.0)).alias("total_revenue"),
    )
    flown_routes = flown(engineered).select("round_trip_id").distinct()
    return sold.join(flown_routes, "round_trip_id", "left_anti")


def route_fare_summary(tickets: DataFrame) -> DataFrame:
    """Ticket rows, passengers and passenger-weighted mean fare per route (round trips only)."""
    both = F.col("PASSENGERS").isNotNull() & F.col("ITIN_FARE").isNotNull()
    return (
        ticket_routes(tickets)
        .groupBy("round_trip_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.coalesce(F.sum("PASSENGERS"), F.lit(0.0)).alias("passengers"),
            F.sum(F.when(both, F.col("itinerary_revenue"))).alias("_rev"),
            F.sum(F.when(both, F.col("PASSENGERS"))).alias("_pax"),
        )
        .select(
            "round_trip_id", "tickets", "passengers",
            F.try_divide(F.col("_rev"), F.nullif(F.col("_pax"), F.lit(0.0))).alias("avg_fare"),
        )
    )


def monthly_route_traffic(engineered: DataFrame) -> DataFrame:
    """Flown legs and completed round trips per route and calendar month."""
    by_dir = (
        flown(engineered)
        .withColumn("fl_month", F.month("FL_DATE"))
        .groupBy("round_trip_id", "fl_month", "leg_dir")
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    return by_dir.groupBy("round_trip_id", "fl_month").agg(
        F.sum("legs").alias("legs"), F.min("legs").alias("completed_round_trips")
    )


def carrier_route_share(engineered: DataFrame) -> DataFrame:
    """Each carrier's share of the flown legs on every route."""
    per = flown(engineered).groupBy("round_trip_id", F.col("OP_CARRIER").alias("op_carrier")).agg(
        F.count(F.lit(1)).alias("legs")
    )
    totals = per.groupBy("round_trip_id").agg(F.sum("legs").alias("_route_legs"))
    return per.join(totals, "round_trip_id").select(
        "round_trip_id", "op_carrier", "legs", (F.col("legs") / F.col("_route_legs")).alias("share")
    )


def delay_cause_breakdown(engineered: DataFrame) -> DataFrame:
    """Delayed legs (ARR_DELAY >= 15) and minutes per reported delay cause, per route."""
    causes = {
        "carrier_min": "CARRIER_DELAY",
        "weather_min": "WEATHER_DELAY",
        "nas_min": "NAS_DELAY",
        "security_min": "SECURITY_DELAY",
        "late_aircraft_min": "LATE_AIRCRAFT_DELAY",
    }
    return flown(engineered).groupBy("round_trip_id").agg(
        _count_if(F.col("ARR_DELAY") >= 15).alias("delayed_legs"),
        *[F.coalesce(F.sum(src), F.lit(0.0)).alias(name) for name, src in causes.items()],
    )


def carrier_scorecard(flights: DataFrame) -> DataFrame:
    """Per-carrier legs, completion factor, punctuality and load factor over cleaned legs."""
    is_flown = F.col("CANCELLED") == 0
    return (
        flights.groupBy(F.col("OP_CARRIER").alias("op_carrier"))
        .agg(
            F.count(F.lit(1)).alias("legs"),
            _count_if(is_flown).alias("flown_legs"),
            _count_if(is_flown & (F.col("DEP_DELAY") <= 0)).alias("_dep_ok"),
            _count_if(is_flown & (F.col("ARR_DELAY") <= 0)).alias("_arr_ok"),
            F.avg(F.when(is_flown, F.col("OCCUPANCY_RATE"))).alias("load_factor"),
        )
        .select(
            "op_carrier",
            "legs",
            "flown_legs",
            (F.col("flown_legs") / F.col("legs")).alias("completion_factor"),
            F.try_divide(F.col("_dep_ok"), F.nullif(F.col("flown_legs"), F.lit(0))).alias("on_time_dep_rate"),
            F.try_divide(F.col("_arr_ok"), F.nullif(F.col("flown_legs"), F.lit(0))).alias("on_time_arr_rate"),
            "load_factor",
        )
    )


def airport_departure_punctuality(flights: DataFrame) -> DataFrame:
    """Flown departures, on-time departure share and mean departure delay per origin."""
    return (
        flown(flights)
        .groupBy(F.col("ORIGIN").alias("origin"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            _count_if(F.col("DEP_DELAY") <= 0).alias("_ok"),
            F.avg("DEP_DELAY").alias("avg_dep_delay"),
        )
        .select("origin", "departures", (F.col("_ok") / F.col("departures")).alias("on_time_dep_rate"),
                "avg_dep_delay")
    )


def airport_lookup(airports: DataFrame) -> DataFrame:
    """One row per code with exactly one open listing: (code, airport, city).

    Closed listings and the 'NAN' code are left out; codes listed more than once are dropped.
    """
    return (
        airports.where((F.col("TYPE") != "closed") & (F.col("IATA_CODE") != "NAN"))
        .groupBy(F.col("IATA_CODE").alias("code"))
        .agg(F.count(F.lit(1)).alias("_n"), F.first("AIRPORT").alias("airport"), F.first("CITY").alias("city"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def route_summary_with_airports(summary: DataFrame, airports: DataFrame) -> DataFrame:
    """Route summary with the name and city of both endpoints from the open airport listings.

    ``summary`` carries the two codes of each route as ``code_a`` and ``code_b``.
    """
    lookup = airport_lookup(airports)
    a = lookup.select(F.col("code").alias("code_a"), F.col("airport").alias("airport_a"), F.col("city").alias("city_a"))
    b = lookup.select(F.col("code").alias("code_b"), F.col("airport").alias("airport_b"), F.col("city").alias("city_b"))
    return summary.join(a, "code_a", "left").join(b, "code_b", "left").select(
        *SUMMARY_COLUMNS, "code_a", "code_b", "airport_a", "city_a", "airport_b", "city_b"
    )


def carrier_entry_exit(engineered: DataFrame, tickets: DataFrame, keys: tuple[str, str] = ("fl_year", "fl_quarter")) -> DataFrame:
    """Routes that a carrier flies in one quarter but not in the one before or after it.

    Quarters without flown legs are passed over. Both tables carry ``keys``. The row has the carrier's
    legs in the quarter it flew, and the route's round trips and revenue of all carriers.
    """
    by_carrier = flown(engineered).groupBy(*keys, "OP_CARRIER", "round_trip_id", "leg_dir").agg(F.count(F.lit(1)).alias("legs"))
    by_carrier = save_scratch(by_carrier, "carrier-routes")
    # One row per quarter.
    in_order = Window.orderBy(*keys)
    quarters = by_carrier.select(*keys).distinct().select(
        *keys, F.row_number().over(in_order).alias("_n"), F.struct(*keys).alias("_this"),
        F.lag(F.struct(*keys)).over(in_order).alias("_previous"), F.lead(F.struct(*keys)).over(in_order).alias("_next"))
    flew = by_carrier.groupBy(*keys, "OP_CARRIER", "round_trip_id").agg(F.sum("legs").alias("legs"))
    flew = flew.join(F.broadcast(quarters), list(keys))
    history = Window.partitionBy("OP_CARRIER", "round_trip_id").orderBy("_n")
    change = lambda name, start, end: F.struct(F.lit(name).alias("change"), F.col(start).alias("from"), F.col(end).alias("to"))
    started = F.coalesce(F.lag("_n").over(history) != F.col("_n") - 1, F.lit(True)) & F.col("_previous").isNotNull()
    stopped = F.coalesce(F.lead("_n").over(history) != F.col("_n") + 1, F.lit(True)) & F.col("_next").isNotNull()
    changes = F.array(F.when(started, change("started", "_previous", "_this")), F.when(stopped, change("stopped", "_this", "_next")))
    flew = flew.withColumn("_changes", changes).select("*", F.explode(F.filter("_changes", lambda c: c.isNotNull())).alias("_change"))
    by_direction = by_carrier.groupBy(*keys, "round_trip_id", "leg_dir").agg(F.sum("legs").alias("legs"))
    trips = by_direction.groupBy(*keys, "round_trip_id").agg(F.min("legs").alias("completed_round_trips"))
    route = [*keys, "round_trip_id"]
    found = flew.join(trips, route).join(route_revenue(tickets, keys), route, "left")
    year, quarter = keys
    return found.select(
        F.col(f"_change.from.{year}").alias("from_year"), F.col(f"_change.from.{quarter}").alias("from_quarter"),
        F.col(f"_change.to.{year}").alias("to_year"), F.col(f"_change.to.{quarter}").alias("to_quarter"),
        F.col("OP_CARRIER").alias("op_carrier"), "round_trip_id", "_change.change", "legs", "completed_round_trips", "total_revenue")


def resolve_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """The airport behind each code in use: the id most often used with it, and that id's listing.

    Ties go to the smallest id. Legs are counted per pair of codes and ids before they are split into
    their two ends. ``status`` tells whether the listing has the same code, another, none, or is missing.
    """
    ends = flights.groupBy("ORIGIN", "ORIGIN_AIRPORT_ID", "DEST", "DEST_AIRPORT_ID").agg(F.count(F.lit(1)).alias("uses"))
    end = lambda code, airport: F.struct(F.col(code).alias("code"), F.col(airport).alias("airport_id"))
    uses = ends.select(F.explode(F.array(end("ORIGIN", "ORIGIN_AIRPORT_ID"), end("DEST", "DEST_AIRPORT_ID"))).alias("end"), "uses")
    uses = uses.select("end.*", "uses").where("code != 'NAN'").groupBy("code", "airport_id").agg(F.sum("uses").alias("uses"))
    order = F.when(F.col("airport_id").isNotNull(), F.struct(F.col("uses"), -F.col("airport_id")))
    codes = uses.groupBy("code").agg(F.sum("uses").alias("uses"), F.max_by("airport_id", order).alias("airport_id"))
    listed = airports.select(
        F.col("AIRPORT_ID").alias("airport_id"), F.col("AIRPORT").alias("airport"), F.col("CITY").alias("city"), F.col("TYPE").alias("type"),
        F.nullif("IATA_CODE", F.lit("NAN")).alias("listed_code"), F.lit(True).alias("_listed"))
    status = (F.when(F.col("_listed").isNull(), "unlisted").when(F.col("listed_code").isNull(), "no code")
              .when(F.col("listed_code") == F.col("code"), "same").otherwise("different"))
    return codes.join(listed, "airport_id", "left").select(
        "code", "uses", "airport_id", "airport", "city", "type", "listed_code", status.alias("status"))
