"""The quarterly batch run, the interactive review, chart data and the partitioned archive.

The batch run writes each stage's table and reads it back before the next stage uses it, so every
stage starts from columnar storage instead of recomputing its parents, and a rerun overwrites
every output.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.parse import null_tokens, to_timestamp_iso
from ..operators import cleaning, features, quality, routes, scoring
from ..sources import sinks, tables

log = logging.getLogger(__name__)

BATCH_TABLES = [
    "airports", "flights", "tickets", "issue_log", "flights_engineered", "busiest_routes",
    "route_revenue", "route_summary", "recommended_routes", "breakeven_top5",
]


def _save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet(df, path)
    return spark.read.parquet(path)


def run_quarter(spark: SparkSession, source_dir: str, output_dir: str, year: int = 2019, quarter: int = 1,
                operating_cost: float = 0.0, aircraft_cost: float = 0.0,
                weights: tuple[float, float, float] = scoring.DEFAULT_WEIGHTS,
                busiest_k: int = 10, recommended_k: int = 5, read: Callable = tables.read_table,
                save: Callable = _save) -> dict[str, DataFrame]:
    """Clean, check, aggregate, score and size breakeven; writes and returns every stage's table.

    ``read`` (spark, source_dir, name) scans an extract and ``save`` (spark, table, path) writes a
    stage's table and returns it; both default to Parquet.
    """
    out = output_dir.rstrip("/")
    t: dict[str, DataFrame] = {}
    t["airports"] = save(spark, cleaning.ingest_airports(read(spark, source_dir, "airports")),
                          f"{out}/airports")
    t["flights"] = save(spark, cleaning.ingest_flights(read(spark, source_dir, "flights"), year,
                                                        quarter), f"{out}/flights")
    t["tickets"] = save(spark, cleaning.ingest_tickets(read(spark, source_dir, "tickets"), year,
                                                        quarter), f"{out}/tickets")
    t["issue_log"] = save(spark, quality.issue_log(t["flights"], t["airports"]), f"{out}/issue_log")
    t["flights_engineered"] = save(spark, features.engineer_flights(t["flights"]), f"{out}/flights_engineered")

    counts = routes.direction_counts(t["flights_engineered"])
    traffic = routes.route_traffic(counts)
    t["busiest_routes"] = save(spark, scoring.busiest_routes(traffic, busiest_k), f"{out}/busiest_routes")
    t["route_revenue"] = save(spark, routes.route_revenue(t["tickets"]), f"{out}/route_revenue")
    summary = routes.add_operating_profit(
        traffic.join(t["route_revenue"], "round_trip_id", "left"), operating_cost
    ).select(*routes.SUMMARY_COLUMNS)
    t["route_summary"] = save(spark, summary, f"{out}/route_summary")
    scored = scoring.route_scores(t["route_summary"], weights)
    t["recommended_routes"] = save(spark, scoring.recommended_routes(scored, recommended_k),
                                    f"{out}/recommended_routes")
    t["breakeven_top5"] = save(spark, scoring.breakeven_top5(t["recommended_routes"], aircraft_cost),
                                f"{out}/breakeven_top5")
    return t


def _save_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV; later stages go on from a typed copy, which needs no parsing."""
    kept = config.save_scratch(df, "stage")
    sinks.write_csv(kept, path)
    return kept


def route_analysis_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The quarterly run from ``<source_dir>/<name>.csv`` to CSV tables; returns the saved summary read back.

    Raises FileNotFoundError naming the extract that is missing.
    """
    out = (output_dir or config.new_output_dir(spark, "route_analysis_csv")).rstrip("/")
    run_quarter(spark, source_dir, out, read=tables.read_csv_table, save=_save_csv)
    return sinks.read_route_summary_csv(spark, f"{out}/route_summary")


def route_analysis_batch(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The whole quarterly run with default parameters; returns the breakeven rows in rank order."""
    out = output_dir or config.new_output_dir(spark, "route_analysis_batch")
    return run_quarter(spark, source_dir, out)["breakeven_top5"]


def _show(title: str, df: DataFrame) -> None:
    log.info("%s", title)
    df.show(20, truncate=False)


def quarter_review(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   display: Callable[[str, DataFrame], None] = _show, top_k: int = 10) -> DataFrame:
    """The interactive review: batch stages, row counts, an issue preview and top revenue routes.

    ``display`` receives each titled table; the returned rows are the top revenue routes
    (routes without flights included).
    """
    out = output_dir or config.new_output_dir(spark, "quarter_review")
    t = run_quarter(spark, source_dir, out)
    display("row counts", quality.table_row_counts(
        {"airports": t["airports"], "flights": t["flights"], "tickets": t["tickets"]}))
    display("first issues", t["issue_log"].orderBy("issue", "column", "IATA_CODE", "value").limit(5))
    display("first engineered legs", t["flights_engineered"].orderBy(
        "FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "LOAD_TS").limit(3))
    display("busiest routes", t["busiest_routes"])
    display("recommended routes", t["recommended_routes"])
    display("breakeven", t["breakeven_top5"])
    top = scoring.top_revenue_routes(t["route_revenue"], top_k)
    display("top revenue routes", top)
    return top


def route_charts_report(spark: SparkSession, summary_path: str, output_dir: str, k: int = 10) -> DataFrame:
    """Chart data from a saved route summary: busiest, most profitable, profit against punctuality.

    Raises FileNotFoundError naming ``summary_path`` when the summary has not been written.
    """
    summary = sinks.read_route_summary(spark, summary_path)
    out = output_dir.rstrip("/")
    busiest = _save(spark, scoring.busiest_routes(summary, k), f"{out}/chart_busiest")
    profitable = _save(spark, scoring.most_profitable_routes(summary, k).select(
        "rank", "round_trip_id", "operating_profit"), f"{out}/chart_profitable")
    scatter = _save(spark, summary.select("round_trip_id", "on_time_arr_rate", "operating_profit",
                                          "completed_round_trips"), f"{out}/chart_profit_vs_on_time")
    flags_busy = busiest.select("round_trip_id", F.lit(True).alias("in_busiest_top10"))
    flags_profit = profitable.select("round_trip_id", F.lit(True).alias("in_profit_top10"))
    return (
        scatter.join(flags_busy, "round_trip_id", "left")
        .join(flags_profit, "round_trip_id", "left")
        .select(
            "round_trip_id", "on_time_arr_rate", "operating_profit", "completed_round_trips",
            F.coalesce("in_busiest_top10", F.lit(False)).alias("in_busiest_top10"),
            F.coalesce("in_profit_top10", F.lit(False)).alias("in_profit_top10"),
        )
    )


def write_flights_by_quarter(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaned flights of every date stored by calendar year and quarter; undated rows quarantined.

    Partitions present in this run replace their earlier versions (dynamic partition overwrite);
    rows whose date is missing or unreadable go, as landed, to ``rejected``. Returns the legs per
    partition written by this run.
    """
    out = (output_dir or config.new_output_dir(spark, "write_flights_by_quarter")).rstrip("/")
    raw = tables.read_table(spark, source_dir, "flights")
    dated = cleaning.clean_flights_all_dates(raw).where(F.col("FL_DATE").isNotNull()).withColumns(
        {"fl_year": F.year("FL_DATE"), "fl_quarter": F.quarter("FL_DATE")}
    )
    # Spark sorts a task's rows by quarter, so large inputs are first dealt by leg into tasks of moderate size.
    leg = [c for c in ("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN") if c in dated.columns]
    (dated.hint("rebalance", *leg).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("fl_year", "fl_quarter")
     .parquet(f"{out}/flights_by_quarter"))
    undated = cleaning.normalize_headers(raw).where(to_timestamp_iso(null_tokens("FL_DATE")).isNull())
    sinks.write_parquet(undated, f"{out}/rejected")
    return dated.groupBy("fl_year", "fl_quarter").agg(F.count(F.lit(1)).alias("legs"))
