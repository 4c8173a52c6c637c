"""Operations planning on small made-up tables and against whole tables."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest

from fleetpulse.operators import planning as P
from fleetpulse.operators import queries as Q
from fleetpulse.plans import catalog, clean_rides
from fleetpulse.sources import schemas as S
from fleetpulse.sources.tables import FleetTables
from tests.test_small_cases import D1, MARKETS, ZONES, day, ride


def status(spark, rows):
    """Snapshots from (scooter, zone, status, hour, battery) on the first day."""
    made = [
        (dt.datetime(2024, 1, 1, hour), scooter, 1, zone, battery, state, D1, 1.0, 1.0, dt.datetime(2024, 1, 2))
        for scooter, zone, state, hour, battery in rows
    ]
    return spark.createDataFrame(made, S.SCOOTER_STATUS)


def rides(spark, rows):
    return spark.createDataFrame(rows, S.RIDES)


def test_battery_example(spark):
    snapshots = status(spark, [("a", 1, "ride", 0, 10), ("a", 1, "ride", 3, 20), ("b", 1, "ride", 0, 60),
                               ("b", 1, "ride", 3, None), ("unknown", 1, "ride", 0, 5), ("c", 1, "ride", 0, None)])
    scooters = spark.createDataFrame([("a", 1, "M1", 1, D1), ("b", 1, "M1", 1, D1), ("c", 1, "M2", 1, D1)], S.SCOOTERS)
    out = {r.model: r for r in P.battery_health_by_model(snapshots, scooters).collect()}
    assert (out["M1"].readings, out["M1"].avg_battery_pct) == (3, 30.0)
    assert out["M1"].low_battery_share == pytest.approx(1 / 3)
    assert out["M2"].readings == 0 and out["M2"].avg_battery_pct is None and out["M2"].low_battery_share is None


def test_moves_follow_demand_and_sum_to_zero(spark):
    snapshots = status(spark, [
        ("a", 1, "available", 3, 50), ("a", 2, "available", 0, 50), ("a", 1, "available", 3, 50),
        ("b", 1, "available", 3, 50), ("c", 1, "available", 3, 50), ("d", 1, "available", 0, 50), ("d", 1, "ride", 3, 50),
    ])
    demand = rides(spark, [ride(f"r{i}", "u", "s", 1, z, D1) for i, z in enumerate([2, 3])])
    out = {r.zone_id: r for r in P.rebalancing_move_plan(demand, snapshots).collect()}
    # Three idle scooters for two equal zones: the odd one goes to the lower id.
    assert [(z, out[z].idle_scooters, out[z].target_scooters) for z in (1, 2, 3)] == [(1, 3, 0), (2, 0, 2), (3, 0, 1)]
    assert sum(r.scooters_to_move for r in out.values()) == 0
    still = P.rebalancing_move_plan(demand.limit(0), snapshots).collect()
    assert [(r.zone_id, r.scooters_to_move) for r in still] == [(1, 0)]


def test_forecast_beats_last_week(spark, sf001):
    rows = catalog.zone_demand_forecast(spark, sf001).collect()
    t = FleetTables.load(spark, sf001)
    assert len(rows) == 7 * t.zones.count()
    counts = Counter((r.start_zone_id, r.ride_date) for r in t.rides.select("start_zone_id", "ride_date").collect())
    assert all(r.actual_rides == counts[r.zone_id, r.forecast_date] for r in rows)
    error = sum((r.predicted_rides - r.actual_rides) ** 2 for r in rows)
    naive = sum((counts[r.zone_id, r.forecast_date - dt.timedelta(days=7)] - r.actual_rides) ** 2 for r in rows)
    assert error <= 0.8 * naive


def test_clean_rides_and_quarantine_hold_every_row(spark, sf0001):
    out = tempfile.mkdtemp(prefix="fleetpulse-clean-")
    for _ in range(2):  # a rerun replaces both tables
        clean = clean_rides.publish_clean_rides(spark, sf0001, out)
    bad = spark.read.parquet(f"{out}/quarantined_rides")
    all_rides = FleetTables.load(spark, sf0001).rides
    assert clean.count() + bad.count() == all_rides.count()
    assert clean.count() == clean.select("ride_id").distinct().count()
    assert clean.filter("fare_usd is null or fare_usd = 0").isEmpty()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"duplicate_rides", "null_or_zero_fares"}


def test_latest_row_of_a_ride_is_judged(spark):
    first = ride("r", "u", "s", 1, 1, D1)
    later = (*ride("r", "u", "s", 1, 1, D1, fare=None)[:-1], dt.datetime(2024, 1, 5))
    reasons = [r.reason for r in P.judge_rides(rides(spark, [first, later, ride("q", "u", "s", 1, 1, D1)])).collect()]
    assert Counter(reasons) == {"duplicate_rides": 1, "null_or_zero_fares": 1, None: 1}


def test_top_zones_break_ties_by_name_and_skip_null_fares(spark):
    rows = [ride("1", "u", "s", 1, 2, D1), ride("2", "u", "s", 1, 1, D1), ride("3", "u", "s", 2, 3, D1, fare=None),
            ride("4", "u", "s", 2, 3, D1, fare="3.0000"), ride("4", "u", "s", 2, 3, D1, fare="3.0000"),
            ride("5", "u", "s", 1, 1, day(9), fare="90.0000")]
    out = Q.top_zones_by_revenue(
        rides(spark, rows), spark.createDataFrame(ZONES, S.ZONES), spark.createDataFrame(MARKETS, S.MARKETS),
        "PT", D1, day(1), limit=3,
    ).collect()
    assert [r.zone_name for r in out] == ["Zone C", "Zone A", "Zone B"]


def test_history_tasks_follow_the_number_of_snapshots(spark, monkeypatch):
    """However small the snapshots are on disk, no task gets more than its share of them."""
    monkeypatch.setattr(P, "_SNAPSHOTS_PER_TASK", 10)
    status = spark.range(500).selectExpr(
        "concat('S-', id % 100) scooter_id", "timestamp_seconds(id) snapshot_at", "1 market_id", "2 zone_id",
        "'available' status",
    )
    history = P.scooter_status_history(status)
    assert history.rdd.getNumPartitions() == 51
    assert {(r.snapshots, r.valid_to) for r in history.collect()} == {(5, None)}
