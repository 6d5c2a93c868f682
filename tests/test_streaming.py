"""Stream jobs over landing folders the tests cut from the tables, stopped and restarted."""

import time

from pyspark.sql import functions as F

from skyroute.operators import cleaning, features, quality, routes
from tests import compare
from skyroute.sources import tables
from skyroute.streaming import daily, ingest, summary, upsert
from skyroute.streaming import quality as live_quality


def _land(spark, source, name, path, files=6):
    df = tables.read_table(spark, source, name)
    df.repartitionByRange(files, "LOAD_TS").sortWithinPartitions("LOAD_TS").write.parquet(path)
    return path


def _rows(df, cols):
    return compare.normalize_rows([tuple(r[c] for c in cols) for r in df.select(*cols).collect()])


def _stopped_and_resumed(job, *args):
    """Result of a stream job that was stopped after its first batch and then started again."""
    query = job(*args, max_files_per_trigger=1, available_now=False)
    deadline = time.time() + 60
    while query.lastProgress is None and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    return job(*args, max_files_per_trigger=3)


def test_ingest_survives_restart(spark, tmp_path, sf001):
    for name, job, clean in (("flights", ingest.flights_stream_ingest, cleaning.ingest_flights),
                             ("tickets", ingest.tickets_stream_ingest, cleaning.ingest_tickets)):
        landing = _land(spark, sf001, name, str(tmp_path / name))
        result = _stopped_and_resumed(job, spark, landing, str(tmp_path / f"{name}-table"), str(tmp_path / f"{name}-ckpt"))
        expected = clean(tables.read_table(spark, sf001, name))
        assert _rows(result, expected.columns) == _rows(expected, expected.columns)


def test_issue_log_survives_restart(spark, tmp_path, sf001):
    landing = _land(spark, sf001, "flights", str(tmp_path / "landing"))
    airports = tables.read_table(spark, sf001, "airports")
    got = _stopped_and_resumed(live_quality.issue_log_stream, spark, landing, airports,
                               *(str(tmp_path / d) for d in ("log", "ckpt", "findings")))
    expected = quality.issue_log(cleaning.ingest_flights(tables.read_table(spark, sf001, "flights")),
                                 cleaning.ingest_airports(airports))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_profile_reads_each_leg_once(spark):
    read = spark.sparkContext.accumulator(0)

    def rate(i):
        read.add(1)
        return [0.5, 1.5, None, -0.25][i % 4]

    legs = spark.range(20).select("id", F.udf(rate, "double").asNondeterministic()(F.col("id").cast("int")).alias("OCCUPANCY_RATE"))
    profile = quality.leg_profile(legs).localCheckpoint()
    assert {r["column"]: r.null_count for r in quality.profiled_nulls(profile, legs.columns).collect()} == {"id": 0, "OCCUPANCY_RATE": 5}
    assert sorted(r["value"] for r in quality.profiled_occupancy(profile).collect()) == [-0.25] * 5 + [1.5] * 5
    assert read.value == 20


def test_daily_counts_survive_restart(spark, tmp_path, sf001):
    landing = _land(spark, sf001, "flights", str(tmp_path / "landing"))
    got = _stopped_and_resumed(daily.daily_route_legs_stream, spark, landing,
                               *(str(tmp_path / d) for d in ("table", "late", "ckpt", "work")))
    legs = features.engineer_flights(cleaning.ingest_flights(tables.read_table(spark, sf001, "flights")))
    in_time = legs.where("CANCELLED = 0 AND LOAD_TS < date_add(to_date(FL_DATE), 8)")
    expected = in_time.groupBy(F.to_date("FL_DATE").alias("fl_date"), "round_trip_id").agg(F.count("*").alias("legs"))
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)


def test_route_summary_survives_restart(spark, tmp_path, sf001):
    fl = _land(spark, sf001, "flights", str(tmp_path / "fl"))
    tk = _land(spark, sf001, "tickets", str(tmp_path / "tk"), files=3)
    got = _stopped_and_resumed(summary.route_summary_stream, spark, fl, tk, str(tmp_path / "sum"), str(tmp_path / "ck"))
    legs = features.engineer_flights(cleaning.ingest_flights(tables.read_table(spark, sf001, "flights")))
    expected = routes.route_summary(legs, cleaning.ingest_tickets(tables.read_table(spark, sf001, "tickets")))
    assert _rows(got, routes.SUMMARY_COLUMNS) == _rows(expected, routes.SUMMARY_COLUMNS)


def test_daily_counts_do_not_depend_on_batches(spark, tmp_path, sf001):
    landing = _land(spark, sf001, "flights", str(tmp_path / "landing"))
    results = []
    for i, per_trigger in enumerate((1, 6)):
        base = tmp_path / f"run{i}"
        results.append(daily.daily_route_legs_stream(
            spark, landing, str(base / "t"), str(base / "late"), str(base / "ck"), str(base / "w"),
            max_files_per_trigger=per_trigger))
    cols = ["fl_date", "round_trip_id", "legs"]
    assert _rows(results[0], cols) == _rows(results[1], cols)
    late = daily.late_rows_per_day(spark, str(tmp_path / "run0" / "late")).agg(F.sum("late_rows")).collect()[0][0]
    legs = features.engineer_flights(cleaning.ingest_flights(tables.read_table(spark, sf001, "flights")))
    assert results[0].agg(F.sum("legs")).collect()[0][0] + (late or 0) == legs.where("CANCELLED = 0").count()


def test_upsert_keeps_latest_and_rerun_changes_nothing(spark, tmp_path, sf001):
    landing = _land(spark, sf001, "flights", str(tmp_path / "landing"))
    target = str(tmp_path / "latest")
    got = upsert.flights_upsert_latest(spark, landing, target, str(tmp_path / "ck"), max_files_per_trigger=2)
    key = upsert.FLIGHT_KEY
    assert got.count() == got.select(*key).distinct().count()
    legs = cleaning.ingest_flights(tables.read_table(spark, sf001, "flights"))
    newest = legs.groupBy(*key).agg(F.max("LOAD_TS").alias("LOAD_TS"))
    assert _rows(got.select(*key, "LOAD_TS"), key + ["LOAD_TS"]) == _rows(newest, key + ["LOAD_TS"])
    # Merging a landed batch again leaves the table as it was.
    before = _rows(got, got.columns)
    batch = legs.withColumn("fl_day", F.date_format("FL_DATE", "yyyy-MM-dd"))
    upsert.merge_batch(spark, batch, target, key, "LOAD_TS", "fl_day")
    after = spark.read.parquet(target).drop("fl_day")
    assert _rows(after, got.columns) == before


def test_ticket_upsert_one_row_per_itinerary_and_rerun(spark, tmp_path, sf001):
    landing = _land(spark, sf001, "tickets", str(tmp_path / "landing"), files=4)
    target = str(tmp_path / "itins")
    got = upsert.tickets_upsert(spark, landing, target, str(tmp_path / "ck"), max_files_per_trigger=1)
    expected = cleaning.ingest_tickets(tables.read_table(spark, sf001, "tickets")).distinct()
    assert _rows(got, expected.columns) == _rows(expected, expected.columns)
    batch = cleaning.ingest_tickets(tables.read_table(spark, sf001, "tickets")).withColumn(
        "load_day", F.date_format("LOAD_TS", "yyyy-MM-dd"))
    upsert.insert_absent(spark, batch, target, "ITIN_ID", "load_day")
    assert spark.read.parquet(target).count() == expected.count()


def test_upserts_clean_a_batch_once(spark, tmp_path):
    cleaned = spark.sparkContext.accumulator(0)

    def clean(code):
        cleaned.add(1)
        return code

    day = F.udf(clean, "string").asNondeterministic()
    for i in range(2):
        batch = spark.range(10).select("id", F.lit(i).alias("version"), day(F.lit("2019-01-01")).alias("day"))
        upsert.merge_batch(spark, batch, str(tmp_path / "latest"), ["id"], "version", "day")
        upsert.insert_absent(spark, batch, str(tmp_path / "first"), "id", "day")
    assert cleaned.value == 40
    assert {(r.id, r.version) for r in spark.read.parquet(str(tmp_path / "latest")).collect()} == {(i, 1) for i in range(10)}
    assert {(r.id, r.version) for r in spark.read.parquet(str(tmp_path / "first")).collect()} == {(i, 0) for i in range(10)}
