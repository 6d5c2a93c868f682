"""Bounded-error, iterative and learned jobs checked against brute force or quality laws."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyroute.operators import approx, features, graph, models
from skyroute.plans import jobs


@pytest.fixture(scope="module")
def legs_rows(spark, odd):
    eng = features.engineer_flights(jobs._flights(spark, odd))
    return eng, eng.where("CANCELLED = 0").collect()


def test_distinct_tails_within_five_percent(spark, legs_rows):
    eng, rows = legs_rows
    exact = defaultdict(set)
    for r in rows:
        exact[r.OP_CARRIER]
        if r.TAIL_NUM is not None:
            exact[r.OP_CARRIER].add(r.TAIL_NUM)
    got = {r.op_carrier: r for r in approx.approx_distinct_tails(eng).collect()}
    assert set(got) == set(exact)
    for k, tails in exact.items():
        est = got[k].est_distinct_tails
        assert (est == 0) == (len(tails) == 0)
        assert abs(est - len(tails)) <= 0.05 * len(tails)


def test_delay_quantiles_rank_bound(spark, legs_rows):
    eng, rows = legs_rows
    delays = defaultdict(list)
    for r in rows:
        if r.ARR_DELAY is not None:
            delays[r.round_trip_id].append(r.ARR_DELAY)
    got = {r.round_trip_id: r for r in approx.approx_route_delay_quantiles(eng).collect()}
    assert set(got) == set(delays)
    for k, vals in delays.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90)):
            target = math.ceil(q * n)
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            slack = max(1, 0.01 * n)
            assert first - slack <= target <= last + slack


def test_heavy_routes_bounds(spark, legs_rows):
    eng, rows = legs_rows
    counts = defaultdict(int)
    for r in rows:
        counts[r.round_trip_id] += 1
    n = len(rows)
    got = {r.round_trip_id: r.est_legs for r in approx.heavy_routes(eng).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def _edges(rows):
    return [(r.ORIGIN, r.DEST) for r in rows if r.ORIGIN != "NAN" and r.DEST != "NAN"]


def test_components_match_union_find(spark, legs_rows):
    eng, rows = legs_rows
    edges = _edges(rows)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    expected = {node: (min(m), len(m)) for m in members.values() for node in m}
    got = {r.code: (r.component, r.component_size) for r in graph.connected_components(eng).collect()}
    assert got == expected


def test_min_hops_match_bfs(spark, legs_rows):
    eng, rows = legs_rows
    edges = _edges(rows)
    deps = defaultdict(int)
    for a, _ in edges:
        deps[a] += 1
    hub = sorted(deps.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    dist, frontier = {hub: 0}, [hub]
    while frontier:
        nxt = []
        for u in frontier:
            for v in adj[u]:
                if v not in dist:
                    dist[v] = dist[u] + 1
                    nxt.append(v)
        frontier = nxt
    got = {r.code: r.hops for r in graph.min_hops(eng).collect()}
    assert got == dist


def test_hub_rank_matches_dense_power_iteration(spark, legs_rows):
    eng, rows = legs_rows
    edges = _edges(rows)
    nodes = sorted({x for e in edges for x in e})
    ix = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in edges:
        w[ix[a], ix[b]] += 1
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * ((r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(0) + r[out == 0].sum() / n)
    got = {x.code: x.rank for x in graph.hub_rank(eng).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[c] - r[ix[c]]) / r[ix[c]] for c in nodes) < 1e-6


def _auc(scores, labels):
    order = sorted(zip(scores, labels))
    pos = sum(labels)
    neg = len(labels) - pos
    rank_sum, i = 0.0, 0
    while i < len(order):
        j = i
        while j < len(order) and order[j][0] == order[i][0]:
            j += 1
        avg_rank = (i + j + 1) / 2
        rank_sum += avg_rank * sum(l for _, l in order[i:j])
        i = j
    return (rank_sum - pos * (pos + 1) / 2) / (pos * neg)


def test_cancellation_risk_quality_laws(spark, odd):
    flights = jobs._flights(spark, odd)
    scores = models.cancellation_risk_scores(flights)
    rows = (flights.select(F.col("OP_CARRIER").alias("op_carrier"), F.month("FL_DATE").alias("fl_month"),
                           F.col("ORIGIN").alias("origin"), "CANCELLED")
            .join(scores, ["op_carrier", "fl_month", "origin"]).collect())
    assert len(rows) == flights.count()
    p = [r.p_cancel for r in rows]
    y = [r.CANCELLED for r in rows]
    assert all(0.0 <= x <= 1.0 for x in p)
    assert abs(sum(p) / len(p) - sum(y) / len(y)) <= 0.1 * (sum(y) / len(y))
    assert _auc(p, y) >= 0.60


def test_arrival_delay_model_held_out_error(spark, odd):
    legs = features.engineer_flights(jobs._flights(spark, odd))
    out = models.arrival_delay_model(legs)
    assert out.count() == legs.where("CANCELLED = 0 AND ARR_DELAY IS NOT NULL").count()
    train_mean = out.where("split = 'train'").agg(F.avg("arr_delay")).collect()[0][0]
    test = out.where("split = 'test'").select("arr_delay", "predicted_arr_delay").collect()
    assert len(test) > 100
    rmse_model = math.sqrt(sum((r.arr_delay - r.predicted_arr_delay) ** 2 for r in test) / len(test))
    rmse_mean = math.sqrt(sum((r.arr_delay - train_mean) ** 2 for r in test) / len(test))
    # The features explain little of these delays; the tuned ridge must not do worse than the mean.
    assert rmse_model <= 1.01 * rmse_mean


def test_arrival_delay_model_finds_planted_effects(spark):
    # Made-up delays: the carrier adds 40 minutes, the origin 25, and up to 4 are noise.
    legs = spark.range(3000).select(
        F.expr("timestamp_ntz'2019-01-01' + make_interval(0, 0, 0, cast(id % 80 as int))").alias("FL_DATE"),
        F.when(F.col("id") % 3 == 0, "AA").otherwise("UA").alias("OP_CARRIER"), F.col("id").cast("string").alias("OP_CARRIER_FL_NUM"),
        F.when(F.col("id") % 7 < 3, "JFK").otherwise("LAX").alias("ORIGIN"), F.lit("ORD").alias("DEST"), F.lit(0).alias("CANCELLED"),
        F.lit(None).cast("double").alias("DISTANCE"), F.lit("r").alias("round_trip_id"), F.lit(None).cast("timestamp_ntz").alias("LOAD_TS"),
        F.expr("40D * int(id % 3 = 0) + 25 * int(id % 7 < 3) + pmod(hash(id), 5)").alias("ARR_DELAY"))
    test = models.arrival_delay_model(legs).where("split = 'test'")
    error, spread = test.select(F.sqrt(F.avg((F.col("arr_delay") - F.col("predicted_arr_delay")) ** 2)), F.stddev("arr_delay")).first()
    assert error < 2.5 and spread > 15


def test_landing_latency_against_brute_force(spark, odd):
    legs = jobs._flights(spark, odd).select("OP_CARRIER", "FL_DATE", "LOAD_TS").collect()
    hours = defaultdict(list)
    for r in legs:
        hours[r.OP_CARRIER].append((r.LOAD_TS - r.FL_DATE).total_seconds() / 3600)
    got = {r.op_carrier: r for r in jobs.landing_latency(spark, odd).collect()}
    assert set(got) == set(hours)
    for k, hs in hours.items():
        hs.sort()
        n = len(hs)
        assert got[k].legs == n
        assert got[k].late_share == pytest.approx(sum(h >= 192 for h in hs) / n)
        rank = sum(h <= got[k].p50_hours + 1e-9 for h in hs)
        assert abs(rank - math.ceil(0.5 * n)) <= max(1, 0.01 * n) + hs.count(got[k].p50_hours)
