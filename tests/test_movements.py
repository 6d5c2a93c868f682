"""Movement feed, timetable and network jobs against plain Python."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from skyroute.operators import fares, features, graph, models, movements, ranking, resampling, routes, scoring, timetable
from skyroute.plans import jobs
from skyroute.plans import movements as movement_jobs

FEED = ("LEG_ID long, OP_CARRIER string, TAIL_NUM string, ORIGIN string, DESTINATION string, SCHED_DEP string, "
        "SCHED_ARR string, ACTUAL_DEP string, ACTUAL_ARR string, CANCELLED string")


def feed(spark, rows):
    """A feed of (id, tail, origin, destination, planned departure and arrival[, actual ones]) on 2 January 2019."""
    at = lambda t: None if t is None else f"2019-01-02 {t}:00"
    full = [(i, "AA", tail, a, b, *map(at, (times * 2)[:4]), "0.00") for i, tail, a, b, *times in rows]
    return movements.flown_movements(spark.createDataFrame(full, FEED))


@pytest.fixture(scope="module")
def scheduled(spark, odd):
    legs = timetable.scheduled_legs(movement_jobs._movements(spark, odd))
    return legs, [(r.ORIGIN, r.DEST, r.SCHED_DEP, r.SCHED_ARR) for r in legs.collect()]


def test_earliest_arrival_against_label_setting(spark, scheduled):
    legs, rows = scheduled
    start = datetime(2019, 1, 1)
    deps = Counter(r[0] for r in rows)
    hub = min(deps, key=lambda c: (-deps[c], c))
    # Legs in the order of departure settle arrivals in one pass; legs that take no time need repeats.
    best = defaultdict(dict, {hub: {0: start}})
    for n in range(1, 40):
        before = {c: min(t for k, t in by.items() if k < n) for c, by in best.items() if any(k < n for k in by)}
        for a, b, dep, arr in rows:
            if dep >= start and a in before and dep >= before[a] and arr < before.get(b, datetime.max):
                best[b][n] = min(arr, best[b].get(n, datetime.max))
    want = {c: min((t, n) for n, t in by.items()) for c, by in best.items()}
    got = {r.code: (r.earliest_arrival, r.legs) for r in timetable.earliest_arrival(legs).collect()}
    assert got == want


def test_fewest_legs_may_pass_places_later(spark):
    # B is reached first over C, but D no sooner than by way of the direct, later leg to B.
    legs = timetable.scheduled_legs(feed(spark, [
        (1, "N1", "A", "C", "06:00", "07:00"), (2, "N1", "C", "B", "07:00", "08:00"), (3, "N2", "A", "B", "06:00", "09:00"),
        (4, "N3", "B", "D", "10:00", "11:00"), (5, "N1", "A", "A", "01:00", "02:00"), (6, "N1", "E", "F", "01:00", "02:00")]))
    got = {r.code: (r.earliest_arrival.hour, r.legs) for r in timetable.earliest_arrival(legs, hub="A").collect()}
    assert got == {"A": (0, 0), "B": (8, 2), "C": (7, 1), "D": (11, 2)}
    assert timetable.earliest_arrival(legs.where("false")).count() == 0
    assert [r.code for r in timetable.earliest_arrival(legs, hub="Z").collect()] == ["Z"]


def test_connections_of_hand_made_legs(spark):
    legs = timetable.scheduled_legs(feed(spark, [
        (1, None, "A", "B", "06:00", "07:00", "06:00", "09:00"), (2, None, "B", "C", "07:30", "08:00"),
        (3, None, "B", "A", "07:30", "08:00"), (4, None, "B", "D", "10:00", "11:00"), (5, None, "B", "E", "10:01", "11:00"),
        (1, None, "A", "B", "06:00", "07:00", "06:00", "09:00")]))
    got = {r.code: tuple(r)[1:] for r in timetable.hub_connectivity(legs).collect()}
    assert got == {"A": (1, 3, 3), "B": (4, 0, 0), "C": (0, 0, 0), "D": (0, 0, 0), "E": (0, 0, 0)}
    assert [tuple(r) for r in timetable.missed_connections(legs).collect()] == [("B", 2, 1, 0.5)]
    assert timetable.hub_connectivity(legs.where("false")).count() == timetable.missed_connections(legs.where("false")).count() == 0


def test_useless_legs_change_nothing(scheduled):
    legs, _ = scheduled
    kept = timetable.worth_taking(timetable.departures(legs)).count()
    assert 0 < kept < legs.count()


def test_core_numbers_against_peeling(spark, odd):
    flights = jobs._flights(spark, odd)
    near = defaultdict(set)
    for r in flights.where("CANCELLED = 0 and ORIGIN != 'NAN' and DEST != 'NAN'").select("ORIGIN", "DEST").distinct().collect():
        near[r.ORIGIN] |= {r.DEST} - {r.ORIGIN}
        near[r.DEST] |= {r.ORIGIN} - {r.DEST}
    want, left, k = {}, {c: set(n) for c, n in near.items()}, 0
    while left:
        code = min(left, key=lambda c: len(left[c]))
        k = max(k, len(left[code]))
        want[code] = (len(near[code]), k)
        for other in left.pop(code):
            left[other].discard(code)
    got = {r.code: (r.neighbours, r.core_number) for r in graph.core_numbers(flights).collect()}
    assert got == want and len({k for _, k in want.values()}) > 2
    assert graph.core_numbers(flights.where("false")).count() == 0


def test_forecast_beats_the_mean(spark, odd, sf001):
    for source in (odd, sf001):
        pairs = movements.handovers(movement_jobs._movements(spark, source))
        rows = models.departure_delay_forecast(pairs).collect()
        earlier = [r.dep_delay_min for r in models.turnaround_features(pairs).where("SCHED_DEP < '2019-03-01'").collect()]
        mean = statistics.fmean(earlier)
        error = lambda guess: math.sqrt(statistics.fmean((r.dep_delay_min - guess(r)) ** 2 for r in rows))
        assert len(rows) > 100 and error(lambda r: r.predicted_min) <= 0.95 * error(lambda r: mean)
    assert {r.predicted_min for r in models.departure_delay_forecast(pairs.where("SCHED_DEP >= '2019-03-01'")).collect()} == {0.0}


def test_models_without_legs_give_no_rows(spark, sf001):
    none = features.engineer_flights(jobs._flights(spark, sf001)).where("false")
    assert models.cancellation_risk_scores(none).count() == models.arrival_delay_model(none).count() == 0


def test_quantiles_against_numpy(spark):
    random = np.random.default_rng(5)
    groups = {"many": random.normal(0, 50, 3000).round(2), "same": np.full(40, 7.0), "one": [-3.5], "two": [1.0, 2.0],
              "ends": [-1e300, -1e-300, 0.0, 0.0, 1e-300, 1e300], "repeats": random.integers(-3, 3, 999).astype(float)}
    rows = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, v double").repartition(4)
    got = {r.g: (r.q1, r.q3) for r in fares.exact_quantiles(rows, "g", "v", {"q1": 0.25, "q3": 0.75}).collect()}
    for g, vs in groups.items():
        assert got[g] == pytest.approx(tuple(np.quantile(vs, [0.25, 0.75])), rel=1e-12), g


def test_ranked_numbers_all_rows(spark):
    df = spark.range(1000).selectExpr("id", "id % 7 as v").repartition(5)
    got = [r.id for r in sorted(ranking.ranked(df, df.v.desc(), df.id.asc()).collect(), key=lambda r: r.rank)]
    assert got == sorted(range(1000), key=lambda i: (-(i % 7), i))
    assert ranking.ranked(df.where("false"), df.v.desc()).count() == 0


def test_confidence_against_redrawn_rows(spark, odd):
    """Shares agree with a plain bootstrap that draws the rows themselves."""
    flights, tickets = features.engineer_flights(jobs._flights(spark, odd)), jobs._tickets(spark, odd)
    got = {r.round_trip_id: r for r in resampling.recommendation_confidence(flights, tickets).collect()}
    best = scoring.recommended_routes(scoring.route_scores(routes.route_summary(flights, tickets))).collect()
    assert {k for k, r in got.items() if r.recommended} == {r.round_trip_id for r in best}
    assert sum(r.top5_share for r in got.values()) == pytest.approx(5)

    keys = sorted(got)
    index = {k: i for i, k in enumerate(keys)}
    legs = [(index.get(r.round_trip_id, -1), r.leg_dir.split(">") == sorted(r.leg_dir.split(">")), bool(r.on_time_arr), r.CANCELLED == 0)
            for r in flights.select("round_trip_id", "leg_dir", "on_time_arr", "CANCELLED").collect()]
    route, forth, on_time, flown = map(np.array, zip(*legs))
    sold = [(index.get(r.round_trip_id, -1), r.itinerary_revenue or 0.0) for r in routes.ticket_routes(tickets).collect()]
    sold += [(-1, 0.0)] * (tickets.count() - len(sold))
    sold_route, revenue = map(np.array, zip(*sold))
    random, n, draws, hits = np.random.default_rng(1), len(keys), 600, Counter()
    for _ in range(draws):
        w = np.bincount(random.integers(0, len(route), len(route)), minlength=len(route)) * flown * (route >= 0)
        t = np.bincount(random.integers(0, len(revenue), len(revenue)), minlength=len(revenue)) * (sold_route >= 0)
        there_and_back = np.array([np.bincount(np.maximum(route, 0), w * (forth == side), n) for side in (True, False)])
        trips = np.where(there_and_back > 0, there_and_back, np.inf).min(0)
        there = np.isfinite(trips)
        rate = np.bincount(np.maximum(route, 0), w * on_time, n)[there] / there_and_back.sum(0)[there]
        profit = np.bincount(np.maximum(sold_route, 0), t * revenue, n)[there]
        score = sum(c * (x - x.mean()) / x.std() for c, x in ((0.5, profit), (0.3, trips[there]), (0.2, rate)))
        hits.update(np.array(keys)[there][np.argsort(-score, kind="stable")[:5]].tolist())
    assert max(abs(got[k].top5_share - hits[k] / draws) for k in keys) <= 0.08


def test_undefined_deviation_scores_zero(spark):
    """One infinite revenue leaves its metric without a deviation; the other two still rank the routes."""
    rows = [("a", 1, 1.0, 0.5, 0.0, float("inf")), ("b", 2, 1.0, 0.6, 0.0, 1.0), ("c", 3, 1.0, 0.7, 0.0, 2.0)]
    summary = spark.createDataFrame(rows, "round_trip_id string, completed_round_trips long, total_revenue double, on_time_arr_rate double, operating_cost double, operating_profit double")
    got = scoring.recommended_routes(scoring.route_scores(summary)).collect()
    assert [r.round_trip_id for r in got] == ["c", "b", "a"] and {r.operating_profit_z for r in got} == {0.0}
