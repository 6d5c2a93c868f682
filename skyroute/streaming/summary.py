"""The route summary kept current while flights and tickets land.

Flown legs and round-trip tickets are mapped to one row shape and unioned into a single stream,
grouped by (route, kind, direction) in Spark's state store: legs, on-time legs and ticket revenue. The
state holds one row per route direction, so it stays small however many legs arrive, and no
watermark is set: late rows always count. After every micro-batch the complete state (a small
table) is turned into the summary and written over the summary table; the checkpoint makes a
restart resume from the last committed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features, routes
from ..sources import sinks
from .common import landing_stream, run


def _legs(raw_flights: DataFrame) -> DataFrame:
    legs = features.engineer_flights(cleaning.ingest_flights(raw_flights)).where(F.col("CANCELLED") == 0)
    return legs.select(
        "round_trip_id", F.lit("leg").alias("kind"), "leg_dir", F.lit(1).cast("long").alias("legs"),
        F.col("on_time_arr").cast("long").alias("on_time_legs"),
        F.lit(None).cast("double").alias("revenue"), F.lit(0).cast("long").alias("ticket_rows"),
    )


def _tickets(raw_tickets: DataFrame) -> DataFrame:
    t = routes.ticket_routes(cleaning.ingest_tickets(raw_tickets))
    return t.select(
        "round_trip_id", F.lit("ticket").alias("kind"), F.lit("").alias("leg_dir"), F.lit(0).cast("long").alias("legs"),
        F.lit(0).cast("long").alias("on_time_legs"), F.col("itinerary_revenue").alias("revenue"),
        F.lit(1).cast("long").alias("ticket_rows"),
    )


def summary_from_state(state: DataFrame, operating_cost: float = 0.0) -> DataFrame:
    """Route summary from the (route, direction) state rows."""
    traffic = state.where((F.col("kind") == "leg") & (F.col("legs") > 0)).groupBy("round_trip_id").agg(
        F.min("legs").alias("completed_round_trips"),
        (F.sum("on_time_legs") / F.sum("legs")).alias("on_time_arr_rate"),
    )
    revenue = state.where((F.col("kind") == "ticket") & (F.col("ticket_rows") > 0)).select(
        "round_trip_id", F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_revenue"))
    joined = traffic.join(revenue, "round_trip_id", "left")
    return routes.add_operating_profit(joined, operating_cost).select(*routes.SUMMARY_COLUMNS)


def route_summary_stream(spark: SparkSession, flights_landing: str, tickets_landing: str, table_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True):
    """Keep ``table_dir`` equal to the route summary of everything landed so far."""
    legs = _legs(landing_stream(spark, flights_landing, max_files_per_trigger=max_files_per_trigger))
    tix = _tickets(landing_stream(spark, tickets_landing, max_files_per_trigger=max_files_per_trigger))
    state = legs.unionByName(tix).groupBy("round_trip_id", "kind", "leg_dir").agg(
        F.sum("legs").alias("legs"), F.sum("on_time_legs").alias("on_time_legs"),
        F.sum("revenue").alias("revenue"), F.sum("ticket_rows").alias("ticket_rows"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The summary uses the state twice; unsaved, each use would clean the batch and update the state again.
        batch.persist()
        sinks.write_parquet(summary_from_state(batch), table_dir)
        batch.unpersist()

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    query = run(writer, available_now)
    return spark.read.parquet(table_dir) if available_now else query
