"""Approximate reports within their stated error bounds; reachability by brute force."""

import math
from collections import defaultdict, deque

from helpers import duckdb_rows

from tarmac.plans import gold, network
from tarmac.plans.reference_sql import DIM_FLIGHTS_SQL, FACT_BOOKINGS_SQL

JOINED = f"""
SELECT d.airline, d.origin, d.destination, f.passenger_id, f.amount
FROM ({FACT_BOOKINGS_SQL}) AS f LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d ON f.flight_id = d.flight_id
"""


def test_percentiles_within_rank_bound(spark, sf_mid):
    rows = duckdb_rows(sf_mid, f"SELECT airline, list_sort(list(amount)) FROM ({JOINED}) j "
                               "WHERE amount IS NOT NULL GROUP BY airline")
    amounts = {a: v for a, v in rows}
    got = gold.amount_percentiles_by_airline_approx(spark, sf_mid).collect()
    assert {r.airline for r in got} == set(amounts)
    for r in got:
        values = amounts[r.airline]
        n = len(values)
        assert r.n_amounts == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (r.airline, q)


def test_distinct_passengers_within_five_percent(spark, sf_mid):
    exact = dict(duckdb_rows(sf_mid, f"SELECT airline, count(DISTINCT passenger_id) FROM ({JOINED}) j GROUP BY 1"))
    counts = dict(duckdb_rows(sf_mid, f"SELECT airline, count(*) FROM ({JOINED}) j GROUP BY 1"))
    for r in gold.distinct_passengers_by_airline_approx(spark, sf_mid).collect():
        assert r.n_bookings == counts[r.airline]
        assert abs(r.n_passengers_est - exact[r.airline]) <= 0.05 * exact[r.airline] + 1e-9


def test_top_routes_bounds(spark, sf_mid):
    rows = duckdb_rows(sf_mid, f"SELECT origin, destination, count(*) FROM ({JOINED}) j GROUP BY 1, 2")
    n = sum(c for _, _, c in rows)
    exact = {(o, d): c for o, d, c in rows if o is not None and d is not None}
    got = {(r.origin, r.destination): r.est_bookings for r in gold.top_routes_approx(spark, sf_mid).collect()}
    for route, c in exact.items():
        if c >= 0.01 * n:
            assert route in got
        if c < 0.005 * n:
            assert route not in got
    for route, est in got.items():
        assert abs(est - exact[route]) <= 0.001 * n


def test_reachability_matches_bfs(spark, sf_small):
    edges = defaultdict(set)
    for o, d in duckdb_rows(sf_small, f"SELECT origin, destination FROM ({DIM_FLIGHTS_SQL}) d "
                                      "WHERE origin IS NOT NULL AND destination IS NOT NULL AND origin != destination"):
        edges[o].add(d)
    expected = {}
    for start in list(edges):
        dist = {start: 0}
        queue = deque([start])
        while queue:
            city = queue.popleft()
            for nxt in edges.get(city, ()):
                if nxt not in dist:
                    dist[nxt] = dist[city] + 1
                    queue.append(nxt)
        for city, k in dist.items():
            if city != start:
                expected[(start, city)] = k
    got = {(r.from_city, r.to_city): r.min_flights for r in network.route_reachability(spark, sf_small).collect()}
    assert got == expected
