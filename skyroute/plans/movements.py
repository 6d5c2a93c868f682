"""Jobs on the aircraft movement feed, each ``job(spark, source_dir, ...) -> DataFrame``.

``source_dir`` holds the feed as ``leg_times.parquet``, one row per leg with scheduled and actual times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models, movements, ranking, timetable
from ..sources import tables


def _movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return movements.flown_movements(tables.read_table(spark, source_dir, "leg_times"))


def _scheduled(spark: SparkSession, source_dir: str) -> DataFrame:
    return timetable.scheduled_legs(_movements(spark, source_dir))


def route_delay_propagation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes ranked by the minutes of late arrival that their aircraft carry into the next departure."""
    routes = movements.delay_propagation(movements.handovers(_movements(spark, source_dir)))
    return ranking.ranked(routes, F.desc("carried_min"), F.asc("round_trip_id"))


def departure_delay_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure delays of March, forecast from January and February by how late the aircraft came in."""
    return models.departure_delay_forecast(movements.handovers(_movements(spark, source_dir)))


def aircraft_rotation_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unbroken runs of legs per aircraft; a new run shows a lost leg or an unseen move."""
    return movements.rotation_runs(_movements(spark, source_dir))


def hub_connectivity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Destinations that each airport reaches directly and with one connection within a day."""
    return timetable.hub_connectivity(_scheduled(spark, source_dir))


def earliest_arrival_from_hub(spark: SparkSession, source_dir: str, start: str = "2019-01-01 00:00:00",
                              hub: str | None = None) -> DataFrame:
    """How soon each airport can be reached from the busiest one, and with how few legs."""
    return timetable.earliest_arrival(_scheduled(spark, source_dir), start, hub)


def missed_connections(spark: SparkSession, source_dir: str, min_minutes: int = 30, max_minutes: int = 180) -> DataFrame:
    """Planned connections at each airport, and the share that late arrivals break."""
    return timetable.missed_connections(_scheduled(spark, source_dir), min_minutes, max_minutes)
