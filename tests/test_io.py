from collections import Counter

import pytest

from skyroute.operators import cleaning
from skyroute.plans import batch
from skyroute.sources import sinks, tables


def test_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up airport names with commas, doubled quotes, padding and Unicode.
    rows = [(1, 'Kennedy, "old" record', " jfk ", "Nørrevik  "), (2, "Line\nbreak", None, "東京"), (3, "plain", "LAX", None)]
    df = cleaning.ingest_airports(spark.createDataFrame(rows, "AIRPORT_ID long, AIRPORT string, IATA_CODE string, CITY string"))
    path = str(tmp_path / "airports.csv")
    sinks.write_csv(df, path)
    sinks.write_csv(df, path)
    back = sinks.read_csv_text(spark, path)
    assert sorted(back.collect()) == sorted(
        (str(r.AIRPORT_ID), r.AIRPORT, r.IATA_CODE, r.CITY) for r in df.collect())
    assert back.count() == 3


def test_parquet_overwrite_leaves_one_copy(spark, tmp_path, sf001):
    df = cleaning.ingest_flights(tables.read_table(spark, sf001, "flights"))
    path = str(tmp_path / "flights")
    sinks.write_parquet(df, path)
    sinks.write_parquet(df, path)
    back = spark.read.parquet(path)
    assert back.count() == df.count()
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]


def test_csv_extract_scan_applies_null_tokens(spark, tmp_path):
    # A small made-up extract with padded headers and quoted commas.
    p = tmp_path / "Flights.csv"
    p.write_text('FL_DATE, OP_CARRIER ,ORIGIN,DESTINATION,CANCELLED\n2019-01-01,aa,jfk,"L,AX",NA\n2019-05-01,AA,JFK,LAX,1\n')
    legs = cleaning.ingest_flights(tables.read_csv_extract(spark, str(p)))
    rows = legs.collect()
    assert len(rows) == 1 and rows[0].OP_CARRIER == "AA" and rows[0].DEST == "L,AX" and rows[0].CANCELLED == 0


def test_read_route_summary_missing_names_path(spark, tmp_path):
    missing = str(tmp_path / "nowhere" / "route_summary")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        sinks.read_route_summary(spark, missing)


def test_batch_run_writes_every_table_and_charts(spark, tmp_path, sf001):
    out = str(tmp_path / "run")
    first = batch.route_analysis_batch(spark, sf001, out).collect()
    again = batch.route_analysis_batch(spark, sf001, out).collect()
    assert first == again and [r["rank"] for r in first] == [1, 2, 3, 4, 5]
    for name in batch.BATCH_TABLES:
        spark.read.parquet(f"{out}/{name}")
    summary = sinks.read_route_summary(spark, f"{out}/route_summary")
    charts = batch.route_charts_report(spark, f"{out}/route_summary", str(tmp_path / "charts"))
    assert charts.count() == summary.count()
    assert charts.where("in_busiest_top10").count() == min(10, summary.count())
    assert charts.where("in_profit_top10").count() == min(10, summary.count())


def test_flights_by_quarter_partition_matches_ingest(spark, tmp_path, sf001):
    out = str(tmp_path / "archive")
    counts = {(r.fl_year, r.fl_quarter): r.legs for r in batch.write_flights_by_quarter(spark, sf001, out).collect()}
    q1 = spark.read.parquet(f"{out}/flights_by_quarter").where("fl_year = 2019 AND fl_quarter = 1").drop("fl_year", "fl_quarter")
    ingested = cleaning.ingest_flights(tables.read_table(spark, sf001, "flights"))
    assert counts[(2019, 1)] == ingested.count()
    assert Counter(q1.collect()) == Counter(ingested.select(*q1.columns).collect())
    rejected = spark.read.parquet(f"{out}/rejected").count()
    total = tables.read_table(spark, sf001, "flights").count()
    assert rejected + sum(counts.values()) == total


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    path = tmp_path / "rows.csv"
    sinks.write_csv(spark.range(100).selectExpr("id", "'a\\nb' AS text").coalesce(1), str(path), rows_per_file=30)
    assert len(list(path.glob("part-*.csv"))) == 4
    assert Counter(sinks.read_csv_text(spark, str(path)).collect()) == Counter((str(i), "a\nb") for i in range(100))
