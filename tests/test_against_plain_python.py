"""Queries on whole tables against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from fleetpulse.plans import catalog
from fleetpulse.sources.tables import FleetTables


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return FleetTables.load(spark, sf0001)


@pytest.fixture(scope="module")
def scores(spark, sf0001):
    return catalog.rebalancing_score(spark, sf0001).collect()


def test_rebalancing_scores(tables, scores):
    rides = Counter((r.ride_date, r.market_id, r.start_zone_id) for r in
                    tables.rides.select("ride_date", "market_id", "start_zone_id").collect())
    peak: dict = defaultdict(int)
    for (day, market, _), n in rides.items():
        peak[day, market] = max(peak[day, market], n)
    seen: dict = defaultdict(list)
    for s in tables.scooter_status.select("snapshot_date", "market_id", "zone_id", "status").collect():
        seen[s.snapshot_date, s.market_id, s.zone_id].append(s.status == "available")
    city = {m.market_id: m.city for m in tables.markets.collect()}
    zone = {z.zone_id: z for z in tables.zones.collect()}
    assert len(scores) == len(seen)
    for r in scores:
        idle = seen[r.snapshot_date, r.market_id, r.zone_id]
        own = rides[r.snapshot_date, r.market_id, r.zone_id]
        gap = peak[r.snapshot_date, r.market_id] - own
        assert (r.daily_rides, r.demand_gap, r.city) == (own, max(gap, 0), city[r.market_id])
        assert (r.zone_name, r.center_lat) == (zone[r.zone_id].zone_name, zone[r.zone_id].center_lat)
        want = sum(idle) / len(idle) * max(gap, 0.1) / math.sqrt(len(idle) + 1)
        assert r.rebalancing_score == pytest.approx(want)


def test_rebalancing_lists_and_actions(spark, sf0001, tables, scores):
    markets = sorted(m.market_id for m in tables.markets.collect() if m.country_code == "PT")
    tier = lambda s: "urgent" if s > 0.5 else "medium" if s > 0.2 else "low"

    def ranked(day, own, limit):
        rows = [r for r in scores if r.snapshot_date == day and r.market_id in own]
        rows.sort(key=lambda r: (-r.rebalancing_score, r.zone_name))
        return [(r.zone_name, r.daily_rides, tier(r.rebalancing_score)) for r in rows[:limit]]

    day = catalog.TARGET_DATE
    for query, own in ((catalog.rebalancing_priorities, markets[:1]),
                       (catalog.rebalancing_priorities_all_cities, markets)):
        got = [(r.zone_name, r.daily_rides, r.recommended_action) for r in query(spark, sf0001).collect()]
        assert got == ranked(day, own, catalog.TOP_K)
    sheet = catalog.report_rebalancing_sheet(spark, sf0001).collect()
    want = ranked(catalog.REPORT_AS_OF, markets[:1], 20)
    assert [(r.zone_name, r.daily_rides, r.action) for r in sheet] == want
    for r in catalog.rebalancing_action(spark, sf0001).collect():
        assert r.recommended_action == tier(r.rebalancing_score)
        assert r.deadline_hours == {"urgent": 24, "medium": 72, "low": None}[r.recommended_action]


def test_revenue_effects(spark, sf0001, tables):
    own = {m.market_id for m in tables.markets.collect() if m.country_code == "PT"}
    fares: dict = defaultdict(list)
    for r in tables.rides.select("market_id", "ride_date", "fare_usd").collect():
        if r.market_id in own:
            fares[r.ride_date - dt.timedelta(days=r.ride_date.weekday())].append(r.fare_usd)
    now = fares[catalog.CURRENT_WEEK_START]
    before = fares[catalog.CURRENT_WEEK_START - dt.timedelta(days=7)]
    total = lambda week: float(sum(f for f in week if f is not None))
    mean = lambda week: total(week) / sum(f is not None for f in week)
    row = catalog.revenue_decomposition(spark, sf0001).first()
    assert (row.current_rides, row.prev_rides) == (len(now), len(before))
    assert row.revenue_delta == pytest.approx(total(now) - total(before), abs=0.0051)
    assert row.volume_effect_usd == pytest.approx((len(now) - len(before)) * mean(before), abs=0.0051)
    assert row.price_effect_usd == pytest.approx((mean(now) - mean(before)) * len(now), abs=0.0051)


def test_scooters_with_most_downtime(spark, sf0001, tables):
    own = {m.market_id for m in tables.markets.collect() if m.country_code == "PT"}
    within = lambda day: catalog.RANGE_FROM <= day <= catalog.RANGE_TO
    hours: Counter = Counter()
    for m in tables.maintenance.collect():
        if within(m.event_date):
            hours[m.scooter_id] += m.downtime_hours
    rides = Counter(r.scooter_id for r in tables.rides.collect() if within(r.ride_date))
    idle: dict = defaultdict(list)
    for s in tables.scooter_status.collect():
        if within(s.snapshot_date):
            idle[s.scooter_id].append(s.status == "available")
    share = lambda s: sum(idle[s]) / len(idle[s]) if idle[s] else 0.0
    fleet = [s.scooter_id for s in tables.scooters.collect() if s.market_id in own]
    fleet.sort(key=lambda s: (-hours[s], -share(s), s))
    rows = catalog.high_downtime_scooters_idle_share(spark, sf0001).collect()
    assert [r.scooter_id for r in rows] == fleet[: catalog.TOP_K]
    for r in rows:
        assert r.maintenance_downtime_hours == pytest.approx(float(hours[r.scooter_id]))
        assert r.avg_idle_pct == pytest.approx(share(r.scooter_id)) and r.ride_count == rides[r.scooter_id]
