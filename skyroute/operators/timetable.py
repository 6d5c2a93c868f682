"""Connections in the timetable: what each airport reaches, how soon, and which connections break.

Scheduled legs are first reduced to departures, then to those worth taking: a leg adds nothing to what
can be reached when another one of its route leaves no earlier that day and arrives no later. What is
left is bounded by routes and departure times, however many legs are flown.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from .movements import minutes_between


def scheduled_legs(movements: DataFrame) -> DataFrame:
    """Legs between two different known airports that are not due to arrive before they leave."""
    known = (F.col("ORIGIN") != "NAN") & (F.col("DEST") != "NAN") & (F.col("ORIGIN") != F.col("DEST"))
    return movements.where(known & (F.col("SCHED_ARR") >= F.col("SCHED_DEP")))


def departures(legs: DataFrame) -> DataFrame:
    """(origin, dest, dep, arr, legs): earliest arrival and number of legs per route and departure time."""
    route = F.col("ORIGIN").alias("origin"), F.col("DEST").alias("dest"), F.col("SCHED_DEP").alias("dep")
    return legs.groupBy(*route).agg(F.min("SCHED_ARR").alias("arr"), F.count(F.lit(1)).alias("legs"))


def worth_taking(timetable: DataFrame) -> DataFrame:
    """``departures`` without those that a later one of the same route and day makes useless.

    A window holds the different departure times of one route on one day.
    """
    later = Window.partitionBy("origin", "dest", F.to_date("dep")).orderBy(F.col("dep").desc())
    by_then = F.min("arr").over(later.rowsBetween(Window.unboundedPreceding, -1))
    return timetable.withColumn("_later", by_then).where("_later is null or arr < _later").drop("_later")


def hub_connectivity(legs: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per airport: how many others it reaches directly, with one connection, and only with one.

    A connection ends within ``within_hours`` of its start and doesn't lead back. Legs meet by
    connecting airport and day, so a busy hub is spread over as many tasks as there are days.
    """
    timetable = config.save_scratch(worth_taking(departures(legs)), "timetable")
    first = timetable.withColumn("limit", F.col("dep") + F.make_dt_interval(hours=F.lit(within_hours))).where("arr <= limit")
    first = first.select(
        F.col("origin").alias("code"), F.col("dest").alias("via"), F.col("arr").alias("ready"), "limit",
        F.explode(F.sequence(F.to_date("arr"), F.to_date("limit"))).alias("day"))
    second = timetable.select(F.col("origin").alias("via"), F.col("dest").alias("reached"), "dep", "arr", F.to_date("dep").alias("day"))
    one_stop = first.join(second, ["via", "day"]).where("reached != code and dep >= ready and arr <= limit")
    pairs = one_stop.select("code", "reached", F.lit(False).alias("direct"), F.lit(True).alias("one_stop")).union(
        timetable.select("origin", "dest", F.lit(True), F.lit(False)))
    pairs = pairs.groupBy("code", "reached").agg(F.bool_or("direct").alias("direct"), F.bool_or("one_stop").alias("one_stop"))
    # An airport that legs only arrive at reaches nothing, yet has a row.
    pairs = pairs.union(timetable.select("dest", F.lit(None), F.lit(False), F.lit(False)).distinct())
    return pairs.groupBy("code").agg(
        F.count_if(F.col("direct")).alias("direct_destinations"),
        F.count_if(F.col("one_stop")).alias("one_stop_destinations"),
        F.count_if(F.col("one_stop") & ~F.col("direct")).alias("new_destinations"),
    )


def earliest_arrival(legs: DataFrame, start: str = "2019-01-01 00:00:00", hub: str | None = None) -> DataFrame:
    """(code, earliest_arrival, legs): how soon each airport is reached from ``hub`` after ``start``.

    ``hub`` is by default the airport with the most departures, the first in code order among equals.
    Round n finds the earliest arrivals with at most n legs from those that round n - 1 improved, so
    ``legs`` is the fewest with which the earliest arrival can be had. It ends when nothing improves.
    """
    spark = legs.sparkSession
    config.ensure_checkpoint_dir(spark)
    timetable = config.save_scratch(departures(legs), "departures")
    if hub is None:
        busiest = timetable.groupBy("origin").agg(F.sum("legs").alias("n")).orderBy(F.desc("n"), "origin").first()
        if busiest is None:
            return spark.createDataFrame([], "code string, earliest_arrival timestamp_ntz, legs int")
        hub = busiest["origin"]
    begin = F.lit(start).cast("timestamp_ntz")
    timetable = worth_taking(timetable.where(F.col("dep") >= begin)).drop("legs").checkpoint()
    reached = spark.range(1).select(F.lit(hub).alias("code"), begin.alias("earliest_arrival"), F.lit(0).alias("legs"))
    improved = reached
    for n in count(1):
        boarding = timetable.join(improved, F.col("origin") == F.col("code")).where("dep >= earliest_arrival")
        offers = boarding.groupBy(F.col("dest").alias("code")).agg(F.min("arr").alias("earliest_arrival"), F.lit(n).alias("legs"))
        known = reached.select("code", F.col("earliest_arrival").alias("_known"))
        improved = offers.join(known, "code", "left").where("_known is null or earliest_arrival < _known").drop("_known").checkpoint()
        if improved.isEmpty():
            return reached
        reached = reached.join(improved, "code", "left_anti").union(improved).checkpoint()


def missed_connections(legs: DataFrame, min_minutes: int = 30, max_minutes: int = 180) -> DataFrame:
    """Per connecting airport: planned connections, and those that a late arrival breaks.

    A connection is planned when the next leg is due to leave ``min_minutes`` to ``max_minutes`` after
    the first is due to arrive, and doesn't lead back. Legs with equal times count as one row with
    their number. Rows meet by airport and period of ``max_minutes``, so one task gets a few hours of
    a hub at most.
    """
    flown = legs.where(F.col("ACTUAL_DEP").isNotNull() & F.col("ACTUAL_ARR").isNotNull())
    origin = F.lit("1970-01-01").cast("timestamp_ntz")
    period = lambda c: F.floor(minutes_between(origin, F.col(c)) / max(max_minutes, 1))
    arriving = flown.groupBy(F.col("DEST").alias("code"), F.col("ORIGIN").alias("origin"), F.col("SCHED_ARR").alias("due_in"), F.col("ACTUAL_ARR").alias("came_in")).agg(F.count(F.lit(1)).alias("n_in"))
    leaving = flown.groupBy(F.col("ORIGIN").alias("code"), F.col("DEST").alias("dest"), F.col("SCHED_DEP").alias("due_out"), F.col("ACTUAL_DEP").alias("went_out")).agg(F.count(F.lit(1)).alias("n_out"))
    arriving = arriving.withColumn("period", F.explode(F.array(period("due_in"), period("due_in") + 1)))
    soonest, latest = (F.col("due_in") + F.make_dt_interval(mins=F.lit(m)) for m in (min_minutes, max_minutes))
    meet = arriving.join(leaving.withColumn("period", period("due_out")), ["code", "period"]).where(
        (F.col("dest") != F.col("origin")) & F.col("due_out").between(soonest, latest))
    n = F.col("n_in") * F.col("n_out")
    return meet.groupBy("code").agg(
        F.sum(n).alias("connections"), F.coalesce(F.sum(F.when(F.col("came_in") > F.col("went_out"), n)), F.lit(0)).alias("missed")
    ).withColumn("missed_share", F.col("missed") / F.col("connections"))
