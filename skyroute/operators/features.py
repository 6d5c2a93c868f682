"""Derived columns on cleaned legs and itineraries: route keys, on-time flags, revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import to_code


def round_trip_id(origin: Column, dest: Column) -> Column:
    """Direction-free route key: the two codes in code point order joined by '-'.

    Both inputs must be non-NULL codes (cleaned codes always are), since ``least`` skips NULLs.
    """
    return F.concat(F.least(origin, dest), F.lit("-"), F.greatest(origin, dest))


def leg_direction(origin: Column, dest: Column) -> Column:
    """Directed route key ``ORIGIN>DEST``."""
    return F.concat(origin, F.lit(">"), dest)


def raw_round_trip_id(origin: Column, dest: Column) -> Column:
    """Route key straight from raw code text (normalised, missing as 'NAN')."""
    return round_trip_id(to_code(origin), to_code(dest))


def on_time(delay: Column, threshold_min: float = 0) -> Column:
    """Delay at or under the threshold; an unknown delay is not on time."""
    return F.coalesce(delay <= F.lit(threshold_min), F.lit(False))


def on_time_flags(
    df: DataFrame,
    dep_delay_col: str = "DEP_DELAY",
    arr_delay_col: str = "ARR_DELAY",
    threshold_min: float = 0,
) -> DataFrame:
    """Append on_time_dep, on_time_arr and on_time_both; an absent column counts as late."""
    dep = on_time(F.col(dep_delay_col), threshold_min) if dep_delay_col in df.columns else F.lit(False)
    arr = on_time(F.col(arr_delay_col), threshold_min) if arr_delay_col in df.columns else F.lit(False)
    return df.withColumns({"on_time_dep": dep, "on_time_arr": arr}).withColumn(
        "on_time_both", F.col("on_time_dep") & F.col("on_time_arr")
    )


def engineer_flights(flights: DataFrame, threshold_min: float = 0) -> DataFrame:
    """Cleaned legs plus round_trip_id, leg_dir and the three on-time flags; one projection."""
    keyed = flights.withColumns(
        {
            "round_trip_id": round_trip_id(F.col("ORIGIN"), F.col("DEST")),
            "leg_dir": leg_direction(F.col("ORIGIN"), F.col("DEST")),
        }
    )
    return on_time_flags(keyed, threshold_min=threshold_min)


def itinerary_revenue(tickets: DataFrame) -> Column:
    """PASSENGERS x ITIN_FARE; NULL when either is NULL, 0 when a column is absent."""
    pax = F.col("PASSENGERS") if "PASSENGERS" in tickets.columns else F.lit(0.0)
    fare = F.col("ITIN_FARE") if "ITIN_FARE" in tickets.columns else F.lit(0.0)
    return pax * fare


def with_itinerary_revenue(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("itinerary_revenue", itinerary_revenue(tickets))
