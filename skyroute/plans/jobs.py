"""One job per analysis, each ``job(spark, source_dir, ...) -> DataFrame``.

``source_dir`` holds the landed tables as ``flights.parquet``, ``tickets.parquet``,
``airports.parquet`` and ``column_types.parquet``. Jobs that save a table write it under
``output_dir`` (default: a new folder for each call) with overwrite semantics and return
the table read back from storage, which also cuts the lineage for later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.parse import (
    clamp_flag,
    null_tokens,
    to_code,
    to_double,
    to_timestamp_iso,
    to_whole,
    truncate_flag,
)
from ..operators import cleaning, fares, features, filters, quality, routes, scoring
from ..sources import sinks, tables


# ---------------------------------------------------------------- helpers

def _raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, source_dir, name)


def _flights(spark: SparkSession, source_dir: str, year: int = 2019, quarter: int = 1) -> DataFrame:
    return cleaning.ingest_flights(_raw(spark, source_dir, "flights"), year, quarter)


def _tickets(spark: SparkSession, source_dir: str, year: int = 2019, quarter: int = 1) -> DataFrame:
    return cleaning.ingest_tickets(_raw(spark, source_dir, "tickets"), year, quarter)


def _airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.ingest_airports(_raw(spark, source_dir, "airports"))


def _engineered(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.engineer_flights(_flights(spark, source_dir))


def _summary(spark: SparkSession, source_dir: str, operating_cost: float = 0.0) -> DataFrame:
    return routes.route_summary(_engineered(spark, source_dir), _tickets(spark, source_dir), operating_cost)


def _route_table(spark: SparkSession, source_dir: str, operating_cost: float = 0.0) -> DataFrame:
    """The route summary materialised in the checkpoint folder, for jobs that read it twice.

    It has one row per route, so storing it is cheap, and the leg table is scanned once.
    """
    config.ensure_checkpoint_dir(spark)
    return _summary(spark, source_dir, operating_cost).checkpoint(eager=True)


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    return (output_dir or config.new_output_dir(spark, job)).rstrip("/")


def _save(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    sinks.write_parquet(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- column-level parsing

def scan_null_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flights extract with null tokens turned into NULL in every text column."""
    return cleaning.scan_null_tokens(_raw(spark, source_dir, "flights"))


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw carrier, origin and destination text beside their normalised codes."""
    raw = _raw(spark, source_dir, "flights")
    return raw.select(
        "OP_CARRIER", "ORIGIN", "DESTINATION",
        to_code(null_tokens("OP_CARRIER")).alias("op_carrier_code"),
        to_code(null_tokens("ORIGIN")).alias("origin_code"),
        to_code(null_tokens("DESTINATION")).alias("dest_code"),
    )


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw flight measure text beside the parsed doubles."""
    raw = _raw(spark, source_dir, "flights")
    cols = {"DEP_DELAY": "dep_delay_num", "ARR_DELAY": "arr_delay_num", "DISTANCE": "distance_num",
            "OCCUPANCY_RATE": "occupancy_rate_num"}
    return raw.select(*cols, *[to_double(null_tokens(c)).alias(n) for c, n in cols.items()])


def coerce_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw FL_DATE beside its ISO-parsed timestamp."""
    raw = _raw(spark, source_dir, "flights")
    return raw.select("FL_DATE", to_timestamp_iso(null_tokens("FL_DATE")).alias("fl_date_ts"))


def coerce_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ticket YEAR and QUARTER beside their whole-number values."""
    raw = _raw(spark, source_dir, "tickets")
    return raw.select("YEAR", "QUARTER", to_whole(null_tokens("YEAR")).alias("year_num"),
                      to_whole(null_tokens("QUARTER")).alias("quarter_num"))


def clamp_cancelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw CANCELLED beside the strict 0/1 flag."""
    raw = _raw(spark, source_dir, "flights")
    return raw.select("CANCELLED", clamp_flag(null_tokens("CANCELLED")).alias("cancelled_flag"))


def default_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw ROUNDTRIP beside the truncated, unclamped integer indicator."""
    raw = _raw(spark, source_dir, "tickets")
    return raw.select("ROUNDTRIP", truncate_flag(null_tokens("ROUNDTRIP")).alias("roundtrip_flag"))


# ---------------------------------------------------------------- filters

def filter_quarter(spark: SparkSession, source_dir: str, year: int = 2019, quarter: int = 1) -> DataFrame:
    """Flight rows dated in the quarter, text unchanged, with the parsed date."""
    # No null token reads as an ISO date, so the quarter filter can run on the landed text, where
    # its text range pushes into the Parquet scan; null tokens are applied to the kept rows.
    df = cleaning.scan_null_tokens(filters.filter_quarter(_raw(spark, source_dir, "flights"), year=year,
                                                          quarter=quarter))
    return df.select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DESTINATION", "LOAD_TS",
                     "fl_date_ts")


def filter_year_quarter(spark: SparkSession, source_dir: str, year: int = 2019, quarter: int = 1) -> DataFrame:
    """Ticket rows whose YEAR and QUARTER read as the given numbers."""
    df = filters.filter_year_quarter(cleaning.scan_null_tokens(_raw(spark, source_dir, "tickets")), year, quarter)
    return df.select("ITIN_ID", "YEAR", "QUARTER", "ORIGIN", "DESTINATION", "year_num", "quarter_num")


def filter_not_cancelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flight rows of any date that flew, judged on the raw cancellation text."""
    df = filters.filter_not_cancelled(cleaning.scan_null_tokens(_raw(spark, source_dir, "flights")))
    return df.select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DESTINATION", "CANCELLED",
                     "LOAD_TS")


def filter_round_trip_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned 2019 Q1 round-trip tickets."""
    return filters.filter_round_trip_tickets(_tickets(spark, source_dir))


# ---------------------------------------------------------------- derived columns

def round_trip_id(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir, "flights")
    return raw.select("ORIGIN", "DESTINATION", features.raw_round_trip_id(
        null_tokens("ORIGIN"), null_tokens("DESTINATION")).alias("round_trip_id"))


def leg_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir, "flights")
    return raw.select("ORIGIN", "DESTINATION", features.leg_direction(
        to_code(null_tokens("ORIGIN")), to_code(null_tokens("DESTINATION"))).alias("leg_dir"))


def on_time_flags(spark: SparkSession, source_dir: str, threshold_min: float = 0) -> DataFrame:
    df = features.on_time_flags(_flights(spark, source_dir), threshold_min=threshold_min)
    return df.select("FL_DATE", "OP_CARRIER", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY",
                     "on_time_dep", "on_time_arr", "on_time_both")


def itinerary_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tickets(spark, source_dir)
    return features.with_itinerary_revenue(t).select("ITIN_ID", "ROUNDTRIP", "PASSENGERS", "ITIN_FARE",
                                                     "itinerary_revenue")


def engineer_flights(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaned 2019 Q1 legs with route key, direction and on-time flags, saved as a table."""
    out = _out(spark, output_dir, "engineer_flights")
    return _save(spark, _engineered(spark, source_dir), f"{out}/flights_engineered")


# ---------------------------------------------------------------- ingestion and I/O

def ingest_flights(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   year: int = 2019, quarter: int = 1) -> DataFrame:
    out = _out(spark, output_dir, "ingest_flights")
    return _save(spark, _flights(spark, source_dir, year, quarter), f"{out}/flights")


def ingest_tickets(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   year: int = 2019, quarter: int = 1) -> DataFrame:
    out = _out(spark, output_dir, "ingest_tickets")
    return _save(spark, _tickets(spark, source_dir, year, quarter), f"{out}/tickets")


def ingest_airports(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, output_dir, "ingest_airports")
    return _save(spark, _airports(spark, source_dir), f"{out}/airports")


def apply_metadata_schema(spark: SparkSession, source_dir: str, table: str = "flights") -> DataFrame:
    """The table typed from column_types entries instead of fixed rules."""
    df = cleaning.scan_null_tokens(_raw(spark, source_dir, table))
    return cleaning.apply_metadata_schema(df, _raw(spark, source_dir, "column_types"), table)


def write_parquet(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaned flights written as Parquet (overwriting) and read back."""
    out = _out(spark, output_dir, "write_parquet")
    return _save(spark, _flights(spark, source_dir), f"{out}/flights.parquet")


def write_csv(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Cleaned airports written as CSV with a header (overwriting) and read back as text."""
    path = f"{_out(spark, output_dir, 'write_csv')}/airports.csv"
    sinks.write_csv(_airports(spark, source_dir), path)
    return sinks.read_csv_text(spark, path)


# ---------------------------------------------------------------- route metrics

def legs_by_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.legs_by_direction(_engineered(spark, source_dir))


def completed_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.completed_round_trips(routes.legs_by_direction(_engineered(spark, source_dir)))


def route_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_revenue(_tickets(spark, source_dir))


def on_time_arrival_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.on_time_arrival_rate(routes.direction_counts(_engineered(spark, source_dir)))


def join_route_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    trips = routes.completed_round_trips(routes.legs_by_direction(_engineered(spark, source_dir)))
    return routes.join_route_revenue(trips, routes.route_revenue(_tickets(spark, source_dir)))


def join_route_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trips, revenue and punctuality per flown route; the rate comes from the same aggregation as the trips."""
    return _summary(spark, source_dir).select(
        "round_trip_id", "completed_round_trips", "total_revenue", "on_time_arr_rate")


def route_summary(spark: SparkSession, source_dir: str, operating_cost: float = 0.0) -> DataFrame:
    return _summary(spark, source_dir, operating_cost)


def completion_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.completion_factor(_engineered(spark, source_dir))


def load_factor(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.load_factor(_engineered(spark, source_dir))


def operating_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.operating_margin(_summary(spark, source_dir))


def route_kpi_report(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """All route KPIs in one table, saved."""
    out = _out(spark, output_dir, "route_kpi_report")
    report = routes.route_kpi_report(_engineered(spark, source_dir), _tickets(spark, source_dir))
    return _save(spark, report, f"{out}/route_kpis")


def ticket_only_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.ticket_only_routes(_engineered(spark, source_dir), _tickets(spark, source_dir))


def route_fare_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.route_fare_summary(_tickets(spark, source_dir))


def monthly_route_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.monthly_route_traffic(_engineered(spark, source_dir))


def carrier_route_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.carrier_route_share(_engineered(spark, source_dir))


def delay_cause_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.delay_cause_breakdown(_engineered(spark, source_dir))


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.carrier_scorecard(_flights(spark, source_dir))


def airport_departure_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    return routes.airport_departure_punctuality(_flights(spark, source_dir))


def route_summary_with_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    ends = {"code_a": F.least("ORIGIN", "DEST"), "code_b": F.greatest("ORIGIN", "DEST")}
    summary = routes.route_summary(_engineered(spark, source_dir).withColumns(ends),
                                   _tickets(spark, source_dir).withColumns(ends), keys=tuple(ends))
    return routes.route_summary_with_airports(summary, _airports(spark, source_dir))


def _all_quarters(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Engineered legs and cleaned tickets of every readable date, with fl_year and fl_quarter."""
    legs = cleaning.clean_flights_all_dates(_raw(spark, source_dir, "flights")).where(F.col("FL_DATE").isNotNull())
    legs = features.engineer_flights(legs).withColumns(
        {"fl_year": F.year("FL_DATE").cast("long"), "fl_quarter": F.quarter("FL_DATE").cast("long")}
    )
    tix = cleaning.clean_tickets_all_periods(_raw(spark, source_dir, "tickets"))
    tix = tix.where(F.col("YEAR").isNotNull() & F.col("QUARTER").isNotNull()).withColumns(
        {"fl_year": F.col("YEAR"), "fl_quarter": F.col("QUARTER")}
    )
    return legs, tix


def route_summary_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route summary of every calendar quarter that has flown legs."""
    return routes.route_summary(*_all_quarters(spark, source_dir), 0.0, keys=("fl_year", "fl_quarter"))


def carrier_route_entry_exit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes that a carrier started or stopped flying from one quarter to the next."""
    return routes.carrier_entry_exit(*_all_quarters(spark, source_dir))


def fare_outliers(spark: SparkSession, source_dir: str, k: float = 3.0) -> DataFrame:
    """Round-trip itineraries whose fare lies far outside what their route costs."""
    return fares.fare_outliers(_tickets(spark, source_dir), k)


def airport_code_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """The airport behind every code that the flights use, found through airport ids."""
    return routes.resolve_airport_codes(_flights(spark, source_dir), _airports(spark, source_dir))


# ---------------------------------------------------------------- scoring and ranking

def metric_moments(spark: SparkSession, source_dir: str) -> DataFrame:
    return scoring.metric_moments(_summary(spark, source_dir))


def route_scores(spark: SparkSession, source_dir: str, weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    return scoring.route_scores(_route_table(spark, source_dir), weights)


def route_breakeven(spark: SparkSession, source_dir: str, aircraft_cost: float = 0.0) -> DataFrame:
    return scoring.route_breakeven(_summary(spark, source_dir), aircraft_cost)


def busiest_routes(spark: SparkSession, source_dir: str, k: int = 10, output_dir: str | None = None) -> DataFrame:
    trips = routes.completed_round_trips(routes.legs_by_direction(_engineered(spark, source_dir)))
    out = _out(spark, output_dir, "busiest_routes")
    return _save(spark, scoring.busiest_routes(trips, k), f"{out}/busiest_routes")


def top_revenue_routes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return scoring.top_revenue_routes(routes.route_revenue(_tickets(spark, source_dir)), k)


def most_profitable_routes(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return scoring.most_profitable_routes(_summary(spark, source_dir), k)


def recommended_routes(spark: SparkSession, source_dir: str, k: int = 5, output_dir: str | None = None) -> DataFrame:
    scored = scoring.route_scores(_route_table(spark, source_dir))
    out = _out(spark, output_dir, "recommended_routes")
    return _save(spark, scoring.recommended_routes(scored, k), f"{out}/recommended_routes")


def recommendation_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each route would be recommended if the quarter's legs and tickets were drawn again."""
    from ..operators import resampling
    return resampling.recommendation_confidence(_engineered(spark, source_dir), _tickets(spark, source_dir))


def breakeven_top5(spark: SparkSession, source_dir: str, aircraft_cost: float = 0.0,
                   output_dir: str | None = None) -> DataFrame:
    top = scoring.recommended_routes(scoring.route_scores(_route_table(spark, source_dir)), 5)
    out = _out(spark, output_dir, "breakeven_top5")
    return _save(spark, scoring.breakeven_top5(top, aircraft_cost), f"{out}/breakeven_top5")


# ---------------------------------------------------------------- data quality

def check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_nulls(_flights(spark, source_dir))


def check_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_duplicates(_airports(spark, source_dir), ["IATA_CODE"])


def check_iata_format(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.check_iata_format(_airports(spark, source_dir))


def check_cancelled_binary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw cancellation values (all rows) that are not exactly 0 or 1."""
    return quality.check_cancelled_binary(cleaning.scan_null_tokens(_raw(spark, source_dir, "flights")))


def check_occupancy_bounds(spark: SparkSession, source_dir: str, lower: float = 0.0, upper: float = 1.2) -> DataFrame:
    return quality.check_occupancy_bounds(_flights(spark, source_dir), lower=lower, upper=upper)


def join_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.join_cardinality(_flights(spark, source_dir), _airports(spark, source_dir), "ORIGIN", "IATA_CODE")


def issue_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The data-quality log over cleaned flights and airports, saved even when empty."""
    out = _out(spark, output_dir, "issue_log")
    log = quality.issue_log(_flights(spark, source_dir), _airports(spark, source_dir))
    return _save(spark, log, f"{out}/issue_log")


def data_dictionary(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    out = _out(spark, output_dir, "data_dictionary")
    tbls = {"flights": _flights(spark, source_dir), "tickets": _tickets(spark, source_dir),
            "airports": _airports(spark, source_dir)}
    return _save(spark, quality.data_dictionary(tbls), f"{out}/data_dictionary")


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_row_counts({"airports": _airports(spark, source_dir),
                                     "flights": _flights(spark, source_dir),
                                     "tickets": _tickets(spark, source_dir)})


def unknown_airport_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes used by 2019 Q1 flights or tickets that no airport listing carries."""
    def slots(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source_table"),
                         F.explode(F.array(to_code("ORIGIN", None), to_code("DEST", None))).alias("code"))

    legs = cleaning.flights_in_quarter(_raw(spark, source_dir, "flights"))
    tix = cleaning.tickets_in_quarter(_raw(spark, source_dir, "tickets"))
    known = cleaning.scan_null_tokens(_raw(spark, source_dir, "airports")).select(
        to_code("IATA_CODE", None).alias("code")).where(F.col("code").isNotNull())
    return quality.unknown_codes(slots(legs, "flights").unionByName(slots(tix, "tickets")), known)


# ---------------------------------------------------------------- sketches, graphs and models

def approx_distinct_tails_per_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import approx
    return approx.approx_distinct_tails(_flights(spark, source_dir))


def approx_route_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import approx
    return approx.approx_route_delay_quantiles(_engineered(spark, source_dir))


def approx_heavy_routes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    from ..operators import approx
    return approx.heavy_routes(_engineered(spark, source_dir), share)


def airport_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import graph
    return graph.connected_components(_flights(spark, source_dir))


def min_hops_from_hub(spark: SparkSession, source_dir: str, hub: str | None = None) -> DataFrame:
    from ..operators import graph
    return graph.min_hops(_flights(spark, source_dir), hub)


def airport_hub_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import graph
    return graph.hub_rank(_flights(spark, source_dir))


def airport_core_number(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import graph
    return graph.core_numbers(_flights(spark, source_dir))


def cancellation_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import models
    return models.cancellation_risk_scores(_flights(spark, source_dir))


def arrival_delay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from ..operators import models
    return models.arrival_delay_model(_engineered(spark, source_dir))


# ---------------------------------------------------------------- corrections and landing

def route_summary_latest(spark: SparkSession, source_dir: str, operating_cost: float = 0.0) -> DataFrame:
    """Route summary over corrected legs: the latest landed version of each leg key only.

    Resent corrections replace their earlier versions and exact repeats collapse, so a leg counts
    once with its final cancellation flag and delay. Tickets are used as landed.
    """
    from ..streaming.upsert import FLIGHT_KEY, latest_per_key

    legs = latest_per_key(_flights(spark, source_dir), FLIGHT_KEY, "LOAD_TS")
    return routes.route_summary(features.engineer_flights(legs), _tickets(spark, source_dir), operating_cost)


def landing_latency(spark: SparkSession, source_dir: str, close_hours: int = 192) -> DataFrame:
    """Per carrier: landed 2019 Q1 legs, approximate median and 95th percentile hours from the
    flight day's midnight to landing, and the share landing at or after ``close_hours``."""
    legs = _flights(spark, source_dir)
    hours = (F.unix_micros(F.col("LOAD_TS").cast("timestamp")) - F.unix_micros(F.col("FL_DATE").cast("timestamp"))) / 3.6e9
    q = F.percentile_approx(hours, [0.5, 0.95], 10000)
    return (
        legs.groupBy(F.col("OP_CARRIER").alias("op_carrier"))
        .agg(F.count(F.lit(1)).alias("legs"), q.alias("_q"),
             F.avg((hours >= close_hours).cast("double")).alias("late_share"))
        .select("op_carrier", "legs", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"),
                "late_share")
    )
