"""Aircraft movements: the typed leg feed, handovers from leg to leg, and unbroken runs.

The feed lands with scheduled and actual times as text. Legs are filtered on the landed text first,
so that the quarter reaches the Parquet scan, then typed in projections. Sequences are windows per
aircraft, and per day where the question allows it; no aircraft flies enough legs for a large group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parse import apply_steps, clamp_flag, landed_code, strip_edges, to_timestamp_iso, upper_unicode
from .cleaning import alias_dest, in_quarter, normalize_headers, quarter_bounds, scan_null_tokens
from .features import round_trip_id

SCHEDULED = ("SCHED_DEP", "SCHED_ARR")
TIMES = (*SCHEDULED, "ACTUAL_DEP", "ACTUAL_ARR")


def tail_number(c: Column) -> Column:
    """Aircraft registration in upper case without edge white space; blank text is missing."""
    return F.nullif(upper_unicode(strip_edges(c)), F.lit(""))


def type_movements(df: DataFrame) -> DataFrame:
    """Codes, tail number, the 0/1 cancellation flag and zone-less times from text."""
    steps = {c: (landed_code,) for c in ("OP_CARRIER", "ORIGIN", "DEST")} | {c: (to_timestamp_iso,) for c in TIMES}
    steps |= {"TAIL_NUM": (tail_number,), "CANCELLED": (clamp_flag,)}
    return apply_steps(df, {c: s for c, s in steps.items() if c in df.columns})


def flown_movements(raw: DataFrame, year: int = 2019, quarter: int = 1) -> DataFrame:
    """Typed legs that flew and were due to leave in the quarter; a leg landed again counts once."""
    start, end = quarter_bounds(year, quarter)
    df = normalize_headers(raw)
    df = df.where((F.col("SCHED_DEP") >= start) & (F.col("SCHED_DEP") < end))
    legs = type_movements(alias_dest(scan_null_tokens(df)))
    return legs.where(in_quarter(F.col("SCHED_DEP"), year, quarter) & (F.col("CANCELLED") == 0)).dropDuplicates(["LEG_ID"])


def on_the_minute(ts: Column) -> Column:
    """The time without its seconds."""
    return ts - F.make_dt_interval(secs=F.second(ts))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, negative when ``end`` is earlier; no time zone plays a part."""
    return (end - start).cast("interval minute").cast("long")


def handovers(movements: DataFrame) -> DataFrame:
    """Each leg that follows another of its aircraft on the same day, with that leg as ``inbound``.

    Only flown legs with a tail number and all four times take part. Times are on the minute. The
    day is that of the scheduled departure, and legs follow each other in the order of it.
    """
    complete = F.col("TAIL_NUM").isNotNull()
    for c in TIMES:
        complete = complete & F.col(c).isNotNull()
    legs = movements.where(complete).withColumns({c: on_the_minute(F.col(c)) for c in TIMES})
    day = Window.partitionBy("TAIL_NUM", F.to_date("SCHED_DEP")).orderBy("SCHED_DEP", "LEG_ID")
    inbound = F.struct("LEG_ID", "OP_CARRIER", "ORIGIN", "DEST", *TIMES)
    return legs.withColumn("inbound", F.lag(inbound).over(day)).where(F.col("inbound").isNotNull())


def arrival_delay(leg: str = "") -> Column:
    return minutes_between(F.col(f"{leg}SCHED_ARR"), F.col(f"{leg}ACTUAL_ARR"))


def departure_delay(leg: str = "") -> Column:
    return minutes_between(F.col(f"{leg}SCHED_DEP"), F.col(f"{leg}ACTUAL_DEP"))


def delay_propagation(pairs: DataFrame) -> DataFrame:
    """Per route of the inbound leg: how much of its late arrivals shows in the next departures.

    A handover carries the smaller of the late arrival and the late departure after it.
    """
    late_in, late_out = (F.greatest(d, F.lit(0)) for d in (arrival_delay("inbound."), departure_delay()))
    route = round_trip_id(F.col("inbound.ORIGIN"), F.col("inbound.DEST"))
    return (
        pairs.select(route.alias("round_trip_id"), late_in.alias("late_in"), F.least(late_in, late_out).alias("carried"))
        .groupBy("round_trip_id")
        .agg(F.count(F.lit(1)).alias("handovers"), F.sum("late_in").alias("arr_delay_min"), F.sum("carried").alias("carried_min"))
        .withColumn("carried_share", F.try_divide("carried_min", "arr_delay_min"))
    )


def rotation_runs(movements: DataFrame) -> DataFrame:
    """Runs of legs per aircraft in which each leg leaves from where the one before ended.

    A missing code equals no other, so it always breaks a run.
    """
    order = Window.partitionBy("TAIL_NUM").orderBy("SCHED_DEP", "LEG_ID")
    continues = (F.col("ORIGIN") == F.lag("DEST").over(order)) & (F.col("ORIGIN") != "NAN")
    legs = movements.where(F.col("TAIL_NUM").isNotNull()).select("TAIL_NUM", "LEG_ID", "SCHED_DEP", "ORIGIN", "DEST")
    legs = legs.withColumn("_starts", (~F.coalesce(continues, F.lit(False))).cast("int"))
    legs = legs.withColumn("run", F.sum("_starts").over(order).cast("int"))
    place = F.struct("SCHED_DEP", "LEG_ID")
    return legs.groupBy(F.col("TAIL_NUM").alias("tail_num"), "run").agg(
        F.count(F.lit(1)).alias("legs"),
        F.min("SCHED_DEP").alias("first_dep"),
        F.max("SCHED_DEP").alias("last_dep"),
        F.min_by("ORIGIN", place).alias("from_code"),
        F.max_by("DEST", place).alias("to_code"),
    )
