"""Cases at the edge of what the jobs promise, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyroute import config
from skyroute.functions import parse
from skyroute.operators import cleaning, graph, quality, routes
from skyroute.plans import batch, jobs
from skyroute.sources import sinks, tables
from skyroute.streaming import daily, upsert


def legs(spark, pairs):
    return spark.createDataFrame([(a, b, 0) for a, b in pairs], "ORIGIN string, DEST string, CANCELLED long")


def test_graph_analyses_follow_a_long_chain_to_its_end(spark):
    names = [f"N{i:02}" for i in range(14)]
    chain = legs(spark, list(zip(names, names[1:])))
    assert {r.component for r in graph.connected_components(chain).collect()} == {names[0]}
    assert dict(graph.min_hops(chain, names[0]).collect()) == {n: i for i, n in enumerate(names)}


@pytest.mark.parametrize("number, text", [
    (1e25, "10000000000000000000000000.0"), (-1e-20, "-0.00000000000000000001"), (1.3, "1.3"), (2.0, "2.0"),
    (1.2345e-5, "0.000012345"), (12345678.5, "12345678.5"), (1.5e7, "15000000.0"), (-0.1, "-0.1"),
])
def test_value_text_is_shortest_decimal(spark, number, text):
    got = spark.createDataFrame([(number,)], "x double").select(quality.value_text(F.col("x"))).first()[0]
    assert got == text and float(got) == number


def test_dates_with_a_line_break_are_unreadable(spark):
    df = spark.createDataFrame([("2019-01-05\n",), ("2019-01-05",)], "d string")
    assert [r[0] for r in df.select(parse.to_timestamp_iso("d")).collect()] == [None, dt.datetime(2019, 1, 5)]


def test_whole_numbers_up_to_the_bigint_range(spark):
    df = spark.createDataFrame([("9.22e18",), ("9223372036854775808",), ("-9223372036854775808",), ("1.5",)], "x string")
    assert [r[0] for r in df.select(parse.to_whole("x")).collect()] == [9220000000000000000, None, -(2**63), None]
    assert [r[0] for r in df.select(parse.truncate_flag("x")).collect()] == [9220000000000000000, 2**63 - 1024, -(2**63), 1]


def test_headers_with_a_dot(spark):
    df = spark.createDataFrame([("2019-01-05", "jfk", "x.y")], "FL_DATE string, ORIGIN string, `a.b` string")
    assert cleaning.ingest_flights(df).first().asDict() == {"FL_DATE": dt.datetime(2019, 1, 5), "ORIGIN": "JFK", "a.b": "x.y"}


def flights(spark, path, rows):
    df = spark.createDataFrame(rows, "FL_DATE string, ORIGIN string, DESTINATION string, LOAD_TS timestamp_ntz")
    df = df.withColumns({"OP_CARRIER": F.lit("AA"), "OP_CARRIER_FL_NUM": F.monotonically_increasing_id().cast("string"), "CANCELLED": F.lit("0"), "ARR_DELAY": F.lit("1")})
    df.write.parquet(f"{path}/flights.parquet")
    return str(path)


def test_only_the_partitions_of_this_run_are_reported(spark, tmp_path):
    now = dt.datetime(2019, 2, 1)
    first = flights(spark, tmp_path / "a", [("2019-01-05", "A", "B", now), ("2018-12-30", "A", "B", now)])
    second = flights(spark, tmp_path / "b", [("2019-01-06", "A", "B", now)])
    none = flights(spark, tmp_path / "c", [("not a date", "A", "B", now)])
    out = str(tmp_path / "out")
    assert batch.write_flights_by_quarter(spark, first, out).count() == 2
    assert [tuple(r) for r in batch.write_flights_by_quarter(spark, second, out).collect()] == [(2019, 1, 1)]
    assert batch.write_flights_by_quarter(spark, none, out).count() == 0


def test_results_of_two_sources_stay_readable(spark, tmp_path):
    now = dt.datetime(2019, 2, 1)
    sources = [flights(spark, tmp_path / str(n), [("2019-01-05", "A", "B", now)] * n) for n in (1, 3)]
    results = [jobs.ingest_flights(spark, s) for s in sources]
    assert [r.count() for r in results] == [1, 3]


def test_a_leg_with_a_time_closes_with_its_day(spark, tmp_path):
    closed = dt.datetime(2019, 1, 13, 5)
    source = flights(spark, tmp_path / "in", [("2019-01-05 10:00:00", "A", "B", closed), ("2019-01-05 10:00:00", "A", "B", dt.datetime(2019, 1, 12, 23))])
    got = daily.daily_route_legs_stream(spark, f"{source}/flights.parquet", *(str(tmp_path / d) for d in ("table", "late", "ckpt", "work")))
    assert [r.legs for r in got.collect()] == [1]


def test_airport_names_of_codes_with_a_hyphen(spark):
    engineered = legs(spark, [("A-B", "C")]).withColumns({"round_trip_id": F.lit("A-B-C"), "leg_dir": F.lit("A-B>C"), "on_time_arr": F.lit(True), "code_a": F.lit("A-B"), "code_b": F.lit("C")})
    tickets = spark.createDataFrame([], "ORIGIN string, DEST string, ROUNDTRIP long, PASSENGERS double, ITIN_FARE double, code_a string, code_b string")
    airports = spark.createDataFrame([("open", "A-B", "First", "X"), ("open", "C", "Second", "Y")], "TYPE string, IATA_CODE string, AIRPORT string, CITY string")
    row = routes.route_summary_with_airports(routes.route_summary(engineered, tickets, keys=("code_a", "code_b")), airports).first()
    assert (row.code_a, row.airport_a, row.code_b, row.airport_b) == ("A-B", "First", "C", "Second")


def test_upsert_reads_only_days_of_the_batch_and_splits_a_large_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "ROWS_PER_FILE", 100)
    target = str(tmp_path / "legs")
    rows = spark.range(1200).selectExpr("id", "id AS version", "if(id < 1000, '2019-01-01', concat('2019-02-', lpad(id % 28 + 1, 2, '0'))) AS day")
    upsert.merge_batch(spark, rows, target, ["id", "day"], "version", "day")
    assert len(spark.read.parquet(target).where("day = '2019-01-01'").inputFiles()) >= 10
    current = upsert.current_days(spark, rows.where("day = '2019-02-03'"), target, "day")
    assert "PartitionFilters: [" in (plan := current._jdf.queryExecution().toString()) and "2019-02-03" in plan.split("PartitionFilters: [")[1].split("]")[0]
    newer = rows.where("id = 5").withColumn("version", F.lit(9999).cast("long"))
    upsert.merge_batch(spark, newer, target, ["id", "day"], "version", "day")
    table = spark.read.parquet(target)
    assert table.count() == 1200 and table.where("version = 9999").count() == 1


def test_upserts_without_rows_in_the_quarter_return_none(spark, tmp_path):
    source = flights(spark, tmp_path / "in", [("2018-01-05", "A", "B", dt.datetime(2019, 2, 1))])
    got = upsert.flights_upsert_latest(spark, f"{source}/flights.parquet", str(tmp_path / "t"), str(tmp_path / "c"))
    assert got.count() == 0


def scans(df, name):
    return df._jdf.queryExecution().executedPlan().toString().count(f"{name}.parquet")


@pytest.mark.parametrize("job", [jobs.join_route_punctuality, jobs.route_summary])
def test_flights_are_scanned_once(spark, sf001, job):
    assert scans(job(spark, sf001), "flights") == 1


def test_kpi_report_scans_flights_once(spark, sf001):
    assert scans(routes.route_kpi_report(jobs._engineered(spark, sf001), jobs._tickets(spark, sf001)), "flights") == 1


def test_csv_extracts_give_the_same_summary(spark, sf001, tmp_path):
    for name in ("flights", "tickets", "airports"):
        sinks.write_csv(tables.read_table(spark, sf001, name), str(tmp_path / f"in/{name}.csv"))
    got = batch.route_analysis_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    key = lambda df: sorted(map(tuple, df.select("round_trip_id", "completed_round_trips", F.round("total_revenue", 4)).collect()), key=str)
    assert key(got) == key(jobs.route_summary(spark, sf001))
    with pytest.raises(FileNotFoundError, match="airports.csv"):
        batch.route_analysis_csv(spark, str(tmp_path / "nothing"))


def test_a_cluster_needs_a_shared_checkpoint_folder(spark, monkeypatch):
    class Cluster:
        class sparkContext:
            master = "spark://host:7077"
            getCheckpointDir = staticmethod(lambda: None)

        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        config.checkpoint_dir(Cluster)
