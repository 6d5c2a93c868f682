import pytest
from pyspark.sql import functions as F

from skyroute.operators import cleaning, features, filters, quality, routes, scoring

RAW_FLIGHT_COLS = ("FL_DATE string, OP_CARRIER string, ORIGIN string, DESTINATION string, DEP_DELAY string, "
                   "ARR_DELAY string, CANCELLED string, DISTANCE string, OCCUPANCY_RATE string")

# Made-up legs for the tests; the odd rows carry padding, case, junk and out-of-quarter dates.
RAW_FLIGHTS = [
    ("2019-01-01", "aa", "jfk", "LAX", "-5", "-10", "0", "2475", "0.9"),
    ("2019-01-02", "AA", "JFK", "LAX", "10", "0", "0.0", "2475", "1.2"),
    ("2019-01-03", "AA", "JFK", "LAX", "0", "15", None, "2475", "1.3"),
    ("2019-02-01", "AA", " LAX ", "JFK", "0", None, "0", "2475", "0.8"),
    ("2019-03-31", "AA", "LAX", "JFK", "-1", "-1", "0.5", "unknown", "0.7"),
    ("2019-02-02", "AA", "LAX", "JFK", None, None, "1", "2475", "NA"),
    ("2019-01-05", "UA", "ORD", "SFO", "20", "30", "0", "1846", "0.5"),
    ("2019-01-06", "UA", "SFO", "ORD", "-2", "-3", "0", "1846", "0"),
    ("2019-01-07", "UA", "SFO", "ORD", None, None, "2", "1846", "-0.1"),
    ("2019-03-01", "DL", "ATL", "BOS", "-4", "-6", "-1", "946", "0.6"),
    ("2019-04-01", "DL", "BOS", "ATL", "0", "0", "0", "946", "0.6"),
    ("2018-03-01", "DL", "BOS", "ATL", "0", "0", "0", "946", "0.6"),
    ("3/2/19", "DL", "BOS", "ATL", "0", "0", "0", "946", "0.6"),
]
RAW_TICKET_COLS = "YEAR string, QUARTER string, ORIGIN string, DESTINATION string, ROUNDTRIP string, PASSENGERS string, ITIN_FARE string"
RAW_TICKETS = [
    ("2019", "1", "JFK", "LAX", "1.0", "2", "300"),
    ("2019", "1", "lax", "jfk", "1", "1", "400"),
    ("2019", "1", "JFK", "LAX", "0", "1", "150"),
    ("2019", "1", "JFK", "LAX", "1", "1", "$200"),
    ("2019", "1", "ORD", "SFO", "1.7", "2", "250"),
    ("2019", "1", "ORD", "SFO", "2", "1", "999"),
    ("2019", "1", "DEN", "SEA", "1", None, "120"),
    ("2019", "2", "ORD", "SFO", "1", "1", "500"),
    (None, "1", "ORD", "SFO", "1", "1", "500"),
    ("2019.0", "1.0", "ATL", "BOS", None, "1", "100"),
]


@pytest.fixture(scope="module")
def legs(spark):
    return cleaning.ingest_flights(spark.createDataFrame(RAW_FLIGHTS, RAW_FLIGHT_COLS))


@pytest.fixture(scope="module")
def tickets(spark):
    return cleaning.ingest_tickets(spark.createDataFrame(RAW_TICKETS, RAW_TICKET_COLS))


def test_ingest_counts(legs, tickets):
    assert legs.count() == 10
    assert legs.where("CANCELLED = 0").count() == 8
    assert tickets.count() == 8
    assert "DEST" in legs.columns and "DESTINATION" not in legs.columns


def test_alias_dest_keeps_existing(spark):
    df = spark.createDataFrame([("A", "B")], "DEST string, DESTINATION string")
    assert cleaning.alias_dest(df).columns == ["DEST", "DESTINATION"]


def test_header_whitespace_is_stripped(spark):
    df = spark.createDataFrame([("2019-01-01", " aa ")], "FL_DATE string, ` OP_CARRIER ` string")
    assert cleaning.ingest_flights(df).columns == ["FL_DATE", "OP_CARRIER"]


def test_filter_quarter_without_date_keeps_all(spark):
    df = spark.createDataFrame([("x",)], "a string")
    assert filters.filter_quarter(df).count() == 1


def test_filter_not_cancelled_on_raw_text(spark):
    df = spark.createDataFrame([(None,), ("x",), ("0.5",), ("-1",), ("1",), ("0.00",)], "CANCELLED string")
    kept = [r[0] for r in filters.filter_not_cancelled(df).collect()]
    assert kept == [None, "x", "0.5", "0.00"]


def test_round_trip_id_symmetric_and_total(spark):
    df = spark.createDataFrame([("lax", "JFK"), ("JFK", "JFK"), (None, "JFK"), ("JFK", "lax")], "o string, d string")
    got = [r[0] for r in df.select(features.raw_round_trip_id(F.col("o"), F.col("d"))).collect()]
    assert got == ["JFK-LAX", "JFK-JFK", "JFK-NAN", "JFK-LAX"]


def test_on_time_flags(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,)], "DEP_DELAY double")
    got = features.on_time_flags(df, arr_delay_col="ARR_DELAY").collect()
    assert [r.on_time_dep for r in got] == [True, True, False, False]
    assert all(r.on_time_arr is False and r.on_time_both is False for r in got)


def test_legs_and_round_trips(legs):
    eng = features.engineer_flights(legs)
    by_dir = {(r.round_trip_id, r.leg_dir): r.legs for r in routes.legs_by_direction(eng).collect()}
    assert by_dir == {("JFK-LAX", "JFK>LAX"): 3, ("JFK-LAX", "LAX>JFK"): 2, ("ORD-SFO", "ORD>SFO"): 1,
                      ("ORD-SFO", "SFO>ORD"): 1, ("ATL-BOS", "ATL>BOS"): 1}
    trips = {r.round_trip_id: r.completed_round_trips
             for r in routes.completed_round_trips(routes.legs_by_direction(eng)).collect()}
    assert trips == {"JFK-LAX": 2, "ORD-SFO": 1, "ATL-BOS": 1}
    both = {r.round_trip_id: r.completed_round_trips
            for r in routes.completed_round_trips(routes.legs_by_direction(eng), True).collect()}
    assert both["ATL-BOS"] == 0 and both["JFK-LAX"] == 2


def test_route_revenue_all_missing_is_zero(tickets):
    rev = {r.round_trip_id: r.total_revenue for r in routes.route_revenue(tickets).collect()}
    assert rev == {"JFK-LAX": 1000.0, "ORD-SFO": 500.0, "DEN-SEA": 0.0}


def test_summary_scores_and_breakeven(legs, tickets):
    summary = routes.route_summary(features.engineer_flights(legs), tickets)
    rows = {r.round_trip_id: r for r in summary.collect()}
    assert set(rows) == {"JFK-LAX", "ORD-SFO", "ATL-BOS"}
    assert rows["ATL-BOS"].total_revenue is None and rows["ATL-BOS"].operating_profit == 0.0
    assert rows["JFK-LAX"].on_time_arr_rate == pytest.approx(0.6)
    scored = {r.round_trip_id: r.score for r in scoring.route_scores(summary).collect()}
    assert scored["JFK-LAX"] == pytest.approx(0.944054, abs=1e-6)
    assert scored["ORD-SFO"] == pytest.approx(-0.397296, abs=1e-6)
    assert scored["ATL-BOS"] == pytest.approx(-0.546758, abs=1e-6)
    top = scoring.recommended_routes(scoring.route_scores(summary))
    be = {r.round_trip_id: r for r in scoring.breakeven_top5(top, aircraft_cost=10000).collect()}
    assert be["JFK-LAX"].profit_per_round_trip == 500.0 and be["JFK-LAX"].round_trips_to_breakeven == 20.0
    assert be["ATL-BOS"].round_trips_to_breakeven == 0.0
    assert [r["rank"] for r in top.collect()] == [1, 2, 3]


def test_zscore_constant_metric_is_zero(spark):
    df = spark.createDataFrame([("A-B", 3, 5.0, 0.5, 0.0, 5.0), ("B-C", 3, 5.0, 0.5, 0.0, 5.0)],
                               "round_trip_id string, completed_round_trips long, total_revenue double, "
                               "on_time_arr_rate double, operating_cost double, operating_profit double")
    assert all(r.score == 0.0 for r in scoring.route_scores(df).collect())


def test_top_k_ties_by_route(spark):
    df = spark.createDataFrame([("B-C", 5), ("A-B", 5), ("C-D", 7)], "round_trip_id string, completed_round_trips long")
    got = [(r["rank"], r.round_trip_id) for r in scoring.busiest_routes(df, 2).collect()]
    assert got == [(1, "C-D"), (2, "A-B")]


def test_check_duplicates_null_keys_equal(spark):
    df = spark.createDataFrame([("A",), ("A",), ("B",), (None,), (None,)], "k string")
    assert quality.check_duplicates(df, ["k"]).count() == 4
    assert quality.check_duplicates(df, []).count() == 0


def test_check_iata_and_cancelled_and_occupancy(spark):
    codes = spark.createDataFrame([("jfk",), (" JFK",), ("JF",), (None,), ("NAN",)], "IATA_CODE string")
    assert [r.value for r in quality.check_iata_format(codes).collect()] == [" JFK", "JF", None]
    canc = spark.createDataFrame([("0",), ("1",), ("2",), (None,), ("yes",)], "CANCELLED string")
    assert [r.value for r in quality.check_cancelled_binary(canc).collect()] == [2.0, None, None]
    occ = spark.createDataFrame([(0.0,), (1.2,), (1.21,), (None,), (float("nan"),), (-0.1,)], "OCCUPANCY_RATE double")
    assert [r.value for r in quality.check_occupancy_bounds(occ).collect()] == [1.21, -0.1]


def test_join_cardinality_cases(spark):
    def jc(left, right):
        l = spark.createDataFrame([(x,) for x in left], "k string")
        r = spark.createDataFrame([(x,) for x in right], "c string")
        row = quality.join_cardinality(l, r, "k", "c").collect()[0]
        return row.one_to_one, row.max_matches

    assert jc(["A", "B"], ["A", "C", "C"]) == (True, 1.0)
    assert jc(["A", None], ["A", "A", None]) == (False, 2.0)
    assert jc([], ["A"]) == (False, None)


def test_issue_log_schema_and_value_text(legs, spark):
    airports = cleaning.ingest_airports(spark.createDataFrame(
        [("JFK",), (" jfk ",), ("LAX",), (None,), (None,), ("K1",), ("ABCD",)], "IATA_CODE string"))
    log = quality.issue_log(legs, airports)
    assert [f.name for f in log.schema] == ["column", "issue", "count", "IATA_CODE", "value"]
    rows = log.collect()
    nulls = {r.column: r["count"] for r in rows if r.issue == "nulls"}
    assert nulls == {"DEP_DELAY": 2, "ARR_DELAY": 3, "DISTANCE": 1, "OCCUPANCY_RATE": 1}
    assert sorted(r.IATA_CODE for r in rows if r.issue == "duplicate_key") == ["JFK", "JFK", "NAN", "NAN"]
    assert sorted(r.value for r in rows if r.issue == "bad_iata") == ["ABCD", "K1"]
    assert sorted(r.value for r in rows if r.issue == "occupancy_out_of_bounds") == ["-0.1", "1.3"]
    empty = quality.issue_log(legs.limit(0).drop("OCCUPANCY_RATE"), airports.limit(0))
    assert empty.count() == 0 and len(empty.columns) == 5


def test_metadata_schema_conflict_raises(spark):
    df = spark.createDataFrame([("1.5", "7")], "a string, b string")
    types = spark.createDataFrame([("flights", "a", "float64"), ("flights", "a", "float64"), ("flights", "b", "Int64"),
                                   ("flights ", "a", "int64"), ("flights", None, "bool"), ("flights", "b", "decimal")],
                                  "table string, column string, dtype string")
    out = cleaning.apply_metadata_schema(df, types, "flights")
    assert out.schema["a"].dataType.simpleString() == "double" and out.collect()[0].b == 7
    bad = spark.createDataFrame([("flights", "a", "float64"), ("flights", "a", "object")], "table string, column string, dtype string")
    with pytest.raises(ValueError):
        cleaning.apply_metadata_schema(df, bad, "flights")


def test_value_text_is_shortest_round_trip(spark):
    vals = [1.3, -0.1, 2.0, 87.0, 1.25, 1e-05, 12345678.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = [r[0] for r in df.select(quality.value_text(F.col("v"))).collect()]
    assert got[:5] == ["1.3", "-0.1", "2.0", "87.0", "1.25"]
    assert [float(x) for x in got] == vals and all("E" not in x for x in got)


def test_invariants_partition_independent(legs):
    eng = features.engineer_flights(legs)
    a = sorted(routes.legs_by_direction(eng).collect())
    b = sorted(routes.legs_by_direction(eng.repartition(5)).collect())
    assert a == b
    assert sum(r.legs for r in a) == legs.where("CANCELLED = 0").count()
    assert sorted(routes.completion_factor(eng).collect()) == sorted(routes.completion_factor(eng.repartition(3)).collect())
