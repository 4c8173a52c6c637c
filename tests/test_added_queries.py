"""Repair turnaround against a brute-force computation over the same rows."""

from __future__ import annotations

import numpy as np

from fleetpulse.plans import catalog


def test_repair_turnaround_matches_brute_force(spark, sf001, duck001):
    got = {(r.city, r.issue_type): r for r in catalog.repair_turnaround(spark, sf001).collect()}
    rows = duck001.execute("""
        SELECT m.city, x.issue_type, x.started_at, x.ended_at
        FROM maintenance x JOIN markets m ON m.market_id = x.market_id
        WHERE m.country_code = 'PT' AND x.event_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
    """).fetchall()
    groups: dict = {}
    for city, issue, start, end in rows:
        groups.setdefault((city, issue), []).append(None if end is None else (end - start).total_seconds() / 3600)
    assert set(groups) == set(got)
    for key, values in groups.items():
        closed = np.array([v for v in values if v is not None])
        r = got[key]
        assert r.closed_repairs == len(closed)
        assert r.open_repairs == len(values) - len(closed)
        if len(closed):
            assert abs(r.mean_hours - closed.mean()) <= 0.005 + 1e-9
            # Nearest-rank 90th percentile: the value at rank ceil(0.9 n); the
            # sketch may land one rank off.
            ordered = np.sort(closed)
            rank = int(np.ceil(0.9 * len(ordered)))
            near = ordered[max(rank - 2, 0): min(rank + 1, len(ordered))]
            assert any(abs(r.p90_hours - v) <= 0.005 + 1e-9 for v in near)


def test_approx_daily_riders_within_five_percent(spark, sf001, duck001):
    got = {(r.market_id, r.ride_date): r.approx_active_users
           for r in catalog.approx_daily_active_users(spark, sf001).collect()}
    exact = dict(((m, d), n) for m, d, n in duck001.execute(
        "SELECT market_id, ride_date, count(DISTINCT user_id) FROM rides GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n
