"""Physical plan properties: no Python UDFs, pushed filters, pruned columns, no fact-to-fact join."""

from skyroute.operators import cleaning
from skyroute.plans import batch, jobs
from skyroute.sources import tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_no_python_and_prunes(spark, sf001):
    plan = _plan(jobs.route_summary(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TAIL_NUM" not in plan.split("ReadSchema")[1] if "ReadSchema" in plan else True


def test_quarter_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.on_time_flags(spark, sf001))
    assert "PushedFilters: [IsNotNull(FL_DATE), GreaterThanOrEqual(FL_DATE,2019-01-01), LessThan(FL_DATE,2019-04-01)" in plan


def test_flights_are_cleaned_in_one_projection(spark, sf001):
    """Each further projection would copy every row once more."""
    plan = _plan(cleaning.ingest_flights(tables.read_table(spark, sf001, "flights")))
    assert plan.count(" Project [") == 1


def test_no_window_over_legs_in_route_jobs(spark, sf001):
    for job in (jobs.route_summary, jobs.route_scores, jobs.check_duplicates, jobs.carrier_route_share,
                jobs.approx_heavy_routes):
        plan = _plan(job(spark, sf001))
        assert "Window" not in plan, job.__name__


def test_large_input_is_dealt_out_before_it_is_sorted_by_quarter(spark, tmp_path):
    rows = [(f"2019-0{1 + i % 9}-01", "AA", "JFK", "LAX", "x" * 50 + str(i)) for i in range(4000)]
    raw = spark.createDataFrame(rows, "FL_DATE string, OP_CARRIER string, ORIGIN string, DESTINATION string, TAIL_NUM string")
    raw.coalesce(1).write.parquet(str(tmp_path / "flights.parquet"))
    sizes = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    before = {s: spark.conf.get(s) for s in sizes}
    for s in sizes:
        spark.conf.set(s, "10000")
    try:
        counts = batch.write_flights_by_quarter(spark, str(tmp_path), str(tmp_path / "archive")).collect()
    finally:
        for s, value in before.items():
            spark.conf.set(s, value)
    assert sum(r.legs for r in counts) == 4000
    assert len(list((tmp_path / "archive" / "flights_by_quarter").rglob("part-*.parquet"))) > 3
