"""Route, carrier and airport metrics on the made-up legs and tickets, worked out by hand."""

import pytest
from pyspark.sql import functions as F

from skyroute.operators import features, filters, quality, routes, scoring
from tests.test_operators import legs, tickets


@pytest.fixture(scope="module")
def eng(legs):
    return features.engineer_flights(legs)


def rows(df, *cols):
    """Rows by their first column, floats rounded."""
    cut = lambda v: round(v, 6) if isinstance(v, float) else v
    return {r[0]: tuple(map(cut, r[1:])) for r in (df.select(*cols) if cols else df).collect()}


def test_completion_load_and_punctuality(eng):
    assert rows(routes.completion_factor(eng)) == {"JFK-LAX": (6, 5, 0.833333), "ORD-SFO": (3, 2, 0.666667), "ATL-BOS": (1, 1, 1.0)}
    assert rows(routes.load_factor(eng)) == {"JFK-LAX": (5, 0.98), "ORD-SFO": (2, 0.25), "ATL-BOS": (1, 0.6)}
    rate = routes.on_time_arrival_rate(routes.direction_counts(eng))
    assert rows(rate) == {"JFK-LAX": (0.6,), "ORD-SFO": (0.5,), "ATL-BOS": (1.0,)}


def test_joined_route_tables(eng, tickets):
    trips = routes.completed_round_trips(routes.legs_by_direction(eng))
    joined = routes.join_route_revenue(trips, routes.route_revenue(tickets))
    assert rows(joined) == {"JFK-LAX": (2, 1000.0), "ORD-SFO": (1, 500.0), "ATL-BOS": (1, None)}
    full = routes.join_route_punctuality(joined, routes.on_time_arrival_rate(routes.direction_counts(eng)))
    assert rows(full) == {"JFK-LAX": (2, 1000.0, 0.6), "ORD-SFO": (1, 500.0, 0.5), "ATL-BOS": (1, None, 1.0)}


def test_margin_and_kpi_report(eng, tickets):
    summary = routes.route_summary(eng, tickets, operating_cost=100)
    assert rows(routes.operating_margin(summary), "round_trip_id", "operating_margin") == {"JFK-LAX": (0.9,), "ORD-SFO": (0.8,), "ATL-BOS": (None,)}
    assert rows(routes.route_kpi_report(eng, tickets, 100)) == {
        "JFK-LAX": (2, 1000.0, 0.6, 100.0, 900.0, 0.833333, 0.98, 0.9),
        "ORD-SFO": (1, 500.0, 0.5, 100.0, 400.0, 0.666667, 0.25, 0.8),
        "ATL-BOS": (1, None, 1.0, 100.0, -100.0, 1.0, 0.6, None),
    }


def test_top_routes(eng, tickets):
    top = scoring.top_revenue_routes(routes.route_revenue(tickets), 2)
    assert rows(top) == {1: ("JFK-LAX", 1000.0), 2: ("ORD-SFO", 500.0)}
    best = scoring.most_profitable_routes(routes.route_summary(eng, tickets), 2)
    assert rows(best, "rank", "round_trip_id", "operating_profit") == {1: ("JFK-LAX", 1000.0), 2: ("ORD-SFO", 500.0)}


def test_carriers_and_airports(eng, legs):
    assert rows(routes.carrier_scorecard(legs)) == {
        "AA": (6, 5, 0.833333, 0.8, 0.6, 0.98), "UA": (3, 2, 0.666667, 0.5, 0.5, 0.25), "DL": (1, 1, 1.0, 1.0, 1.0, 0.6),
    }
    assert rows(routes.airport_departure_punctuality(legs)) == {
        "JFK": (3, 0.666667, 1.666667), "LAX": (2, 1.0, -0.5), "ORD": (1, 0.0, 20.0), "SFO": (1, 1.0, -2.0), "ATL": (1, 1.0, -4.0),
    }
    other = legs.where("ORIGIN = 'JFK'").withColumn("OP_CARRIER", F.lit("B6"))
    share = routes.carrier_route_share(features.engineer_flights(legs.union(other))).where("round_trip_id = 'JFK-LAX'")
    assert rows(share, "op_carrier", "legs", "share") == {"AA": (5, 0.625), "B6": (3, 0.375)}


def test_months_and_delay_causes(eng):
    monthly = {(r[0], r[1]): (r[2], r[3]) for r in routes.monthly_route_traffic(eng).collect()}
    assert monthly == {("JFK-LAX", 1): (3, 3), ("JFK-LAX", 2): (1, 1), ("JFK-LAX", 3): (1, 1), ("ORD-SFO", 1): (2, 1), ("ATL-BOS", 3): (1, 1)}
    causes = eng.withColumns({c: F.lit(None).cast("double") for c in ("WEATHER_DELAY", "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY")})
    causes = causes.withColumn("CARRIER_DELAY", F.when(F.col("ARR_DELAY") > 0, F.col("ARR_DELAY")))
    assert rows(routes.delay_cause_breakdown(causes)) == {
        "JFK-LAX": (1, 15.0, 0.0, 0.0, 0.0, 0.0), "ORD-SFO": (1, 30.0, 0.0, 0.0, 0.0, 0.0), "ATL-BOS": (0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }


def test_fares_and_routes_without_flights(eng, tickets):
    assert rows(routes.route_fare_summary(tickets)) == {"JFK-LAX": (3, 4.0, 333.333333), "ORD-SFO": (1, 2.0, 250.0), "DEN-SEA": (1, 0.0, None)}
    assert rows(routes.ticket_only_routes(eng, tickets)) == {"DEN-SEA": (1, 0.0)}


def test_quarter_filters(spark):
    dates = spark.createDataFrame([("2018-12-31",), ("2019-01-01",), ("2019-03-31",), ("2019-04-01",), (None,)], "FL_DATE string")
    dates = dates.withColumn("FL_DATE", F.col("FL_DATE").cast("timestamp_ntz"))
    assert [r[0].month for r in filters.filter_quarter(dates).collect()] == [1, 3]
    years = spark.createDataFrame([(2019, 1), (2019, 2), (2018, 1), (None, 1)], "YEAR long, QUARTER long")
    assert [tuple(r) for r in filters.filter_year_quarter(years).select("YEAR", "QUARTER").collect()] == [(2019, 1)]


def test_table_profiles_and_unknown_codes(spark):
    small = spark.createDataFrame([(1, None), (2, "x"), (None, None)], "a long, b string")
    assert rows(quality.table_row_counts({"t": small, "none": small.where("false")})) == {"t": (3,), "none": (0,)}
    assert sorted(map(tuple, quality.data_dictionary({"t": small}).collect())) == [("t", "a", 1, "bigint", 1), ("t", "b", 2, "string", 2)]
    slots = spark.createDataFrame([("flights", "QQQ"), ("flights", "QQQ"), ("tickets", "QQQ"), ("flights", "JFK"), ("flights", None)], "source_table string, code string")
    known = spark.createDataFrame([("JFK",), ("LAX",)], "code string")
    assert sorted(map(tuple, quality.unknown_codes(slots, known).collect())) == [("flights", "QQQ", 2), ("tickets", "QQQ", 1)]
