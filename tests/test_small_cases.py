"""Hand-computed cases on tiny tables the tests build themselves.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import rnd, week_start
from fleetpulse.operators import enrich as E
from fleetpulse.operators import marts as M
from fleetpulse.operators import quality as D
from fleetpulse.operators import queries as Q
from fleetpulse.operators import reports as R
from fleetpulse.sources import schemas as S

D1 = dt.date(2024, 1, 1)
T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def day(n: int) -> dt.date:
    return D1 + dt.timedelta(days=n)


MARKETS = [
    (1, "PT", "Velmora", "EUR", "Europe/Lisbon", 10, Decimal("1.0000"), Decimal("0.2000")),
    (2, "PT", "Castrelo", "EUR", "Europe/Lisbon", 10, Decimal("1.0000"), Decimal("0.1800")),
    (3, "CO", "Sabanilla", "COP", "America/Bogota", 10, Decimal("3500"), Decimal("500")),
]
ZONES = [
    (1, "G1", 1, "Zone A", "downtown", 1.0, 1.0),
    (2, "G2", 1, "Zone B", "suburb", 2.0, 2.0),
    (3, "G3", 2, "Zone C", "university", 3.0, 3.0),
]


def ride(rid, user, scooter, market, zone, d, fare="2.0000", duration=600, distance=1000):
    start = dt.datetime.combine(d, dt.time(8, 0))
    return (
        rid, user, scooter, market, zone, zone, start, start + dt.timedelta(seconds=duration),
        distance, duration, Decimal("1.0000"), None if fare is None else Decimal(fare), d,
        start + dt.timedelta(minutes=30),
    )


@pytest.fixture(scope="module")
def markets(spark):
    return spark.createDataFrame(MARKETS, S.MARKETS)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(ZONES, S.ZONES)


def rides_df(spark, rows):
    return spark.createDataFrame(rows, S.RIDES)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- rounding


def test_half_to_even_rounding(spark):
    row = spark.range(1).select(
        rnd(F.lit(2.5), 0).alias("a"), rnd(F.lit(0.125), 2).alias("b"),
        rnd(F.lit(1.015), 2).alias("c"), rnd(F.lit(-2.5), 0).alias("d"),
        rnd(F.lit(3.5), 0).alias("e"),
    ).first()
    assert (row.a, row.b, row.c, row.d, row.e) == (2.0, 0.12, 1.01, -2.0, 4.0)


def test_week_start_is_monday(spark):
    row = spark.createDataFrame([(dt.date(2024, 3, 17),)], "d date").select(week_start("d")).first()
    assert row[0] == dt.date(2024, 3, 11)


# ------------------------------------------------------------------- marts


def test_zone_kpi_utilization_and_distinct_riders(spark):
    rows = [ride("r1", "u1", "s1", 1, 1, D1), ride("r2", "u1", "s2", 1, 1, D1),
            ride("r3", "u2", "s2", 1, 1, D1, fare=None, distance=None)]
    out = M.daily_zone_kpi(rides_df(spark, rows)).first()
    assert out.ride_count == 3 and out.unique_users == 2
    assert out.utilization_rate == 1.5
    assert out.revenue_usd == Decimal("4.0000")
    assert out.avg_distance_m == 1000.0


def test_summary_has_no_row_for_repair_only_day(spark):
    rides = rides_df(spark, [ride("r1", "u1", "s1", 1, 1, D1)])
    repairs = spark.createDataFrame(
        [("M1", "s1", 1, 1, T0, None, Decimal("2.5"), "brake", day(1), None),
         ("M2", "s1", 1, 1, T0, None, Decimal("1.5"), "tire", D1, "note")],
        S.MAINTENANCE,
    )
    out = M.market_daily_summary(rides, repairs).collect()
    assert len(out) == 1
    assert out[0].summary_date == D1 and out[0].maintenance_events == 1
    assert out[0].maintenance_downtime_hours == Decimal("1.5000")


def _score_case(spark, zones, markets, idle_rows, kpi_rows):
    idle = spark.createDataFrame(idle_rows, S.FLEET_IDLE_HOURS)
    kpi = spark.createDataFrame(kpi_rows, S.DAILY_ZONE_KPI)
    return {r.zone_id: r for r in M.rebalancing_score(idle, kpi, zones, markets).collect()}


def test_rebalancing_score_gap_and_peak_zone(spark, zones, markets):
    idle_rows = [(D1, 1, 1, 3, 3, 1.0, 50.0), (D1, 1, 2, 3, 3, 1.0, 50.0)]
    kpi_rows = [(D1, 1, 1, 6, Decimal(0), 1.0, 1.0, 1, 1.0), (D1, 1, 2, 10, Decimal(0), 1.0, 1.0, 1, 1.0)]
    out = _score_case(spark, zones, markets, idle_rows, kpi_rows)
    assert out[1].demand_gap == 4.0 and out[1].rebalancing_score == pytest.approx(2.0)
    assert out[2].demand_gap == 0.0 and out[2].rebalancing_score == pytest.approx(0.05)
    assert out[1].city == "Velmora" and out[1].zone_name == "Zone A"


def test_peak_comes_from_a_zone_without_snapshots(spark, zones, markets):
    idle_rows = [(D1, 1, 1, 3, 3, 1.0, 50.0)]
    kpi_rows = [(D1, 1, 1, 6, Decimal(0), 1.0, 1.0, 1, 1.0), (D1, 1, 2, 10, Decimal(0), 1.0, 1.0, 1, 1.0)]
    out = _score_case(spark, zones, markets, idle_rows, kpi_rows)
    assert out[1].demand_gap == 4.0


def test_action_tiers_are_strict(spark):
    score = spark.createDataFrame(
        [(D1, 1, 1, 0.5), (D1, 1, 2, 0.2), (D1, 1, 3, 0.51), (D1, 1, 4, 0.0)],
        "snapshot_date date, market_id int, zone_id int, rebalancing_score double",
    )
    out = {r.zone_id: (r.recommended_action, r.deadline_hours) for r in M.rebalancing_action(score).collect()}
    assert out == {1: ("medium", 72), 2: ("low", None), 3: ("urgent", 24), 4: ("low", None)}


# ----------------------------------------------------------------- queries


def test_revenue_per_scooter_example(spark, markets):
    rows = [ride("r1", "u1", "s1", 1, 1, D1, fare="60"), ride("r2", "u1", "s2", 1, 1, day(2), fare="60")]
    out = Q.revenue_per_scooter(rides_df(spark, rows), markets, D1, day(2)).first()
    assert out.revenue_per_scooter_per_day == 20.0 and out.active_scooters == 2


def test_churn_counts_fourteen_days_not_thirteen(spark, markets):
    as_of = day(30)
    rows = [ride("r1", "u1", "s1", 1, 1, as_of - dt.timedelta(days=13)),
            ride("r2", "u2", "s1", 1, 1, as_of - dt.timedelta(days=14))]
    riders = spark.createDataFrame(
        [("u1", 1, "returning", D1, D1), ("u2", 1, "returning", D1, D1)], S.RIDERS
    )
    out = Q.churn_proxy(rides_df(spark, rows), riders, markets, as_of, "PT").collect()
    assert [(r.segment, r.user_count, r.pct_of_base, r.avg_days_since_last_ride) for r in out] == [
        ("returning", 1, 100.0, 14.0)
    ]


def test_wow_needs_the_previous_week(spark, markets):
    rows = [ride("r1", "u1", "s1", 1, 1, D1), ride("r2", "u1", "s1", 1, 1, day(14))]
    assert Q.wow_revenue_change(rides_df(spark, rows), markets, day(14)).count() == 0


def test_revenue_decomposition_example(spark, markets):
    prev = [ride(f"p{i}", "u1", "s1", 1, 1, D1, fare="2") for i in range(10)]
    cur = [ride(f"c{i}", "u1", "s1", 1, 1, day(7), fare="3") for i in range(8)]
    out = Q.revenue_decomposition(rides_df(spark, prev + cur), markets, "PT", day(7)).first()
    assert (out.revenue_delta, out.volume_effect_usd, out.price_effect_usd) == (4.0, -4.0, 8.0)
    assert Q.revenue_decomposition(rides_df(spark, prev + cur), markets, "PT", day(8)).count() == 0


def test_high_downtime_idle_flag_and_share(spark, markets):
    scooters = spark.createDataFrame(
        [("s1", 1, "m", 300, D1), ("s2", 1, "m", 300, D1), ("s3", 1, "m", 300, D1)], S.SCOOTERS
    )

    def snap(scooter, status):
        return (T0, scooter, 1, 1, 50, status, D1, 0.0, 0.0, T0)

    status = spark.createDataFrame(
        [snap("s1", "available")] + [snap("s1", "ride")] * 3 + [snap("s2", "ride")] * 4,
        S.SCOOTER_STATUS,
    )
    args = (scooters, empty(spark, S.MAINTENANCE), status, empty(spark, S.RIDES), markets, D1, D1, "PT", 5)
    flag = {r.scooter_id: r.avg_idle_pct for r in Q.high_downtime_scooters(*args).collect()}
    share = {r.scooter_id: r.avg_idle_pct for r in Q.high_downtime_scooters(*args, idle_share=True).collect()}
    assert flag == {"s1": 1.0, "s2": None, "s3": 0.0}
    assert share == {"s1": 0.25, "s2": 0.0, "s3": 0.0}


def test_first_city_only_unless_all_cities(spark, markets):
    score = spark.createDataFrame(
        [(D1, 1, "Velmora", 1, "Zone A", "downtown", 1.0, 1.0, 0.5, 1, 0.0, 0.1),
         (D1, 2, "Castrelo", 3, "Zone C", "university", 3.0, 3.0, 0.5, 1, 0.0, 0.9)],
        S._struct(*[(f, t) for f, t in zip(M.REBALANCING_COLUMNS, [
            S.DATE, S.I, S.S, S.I, S.S, S.S, S.D, S.D, S.D, S.L, S.D, S.D])]),
    )
    first = Q.rebalancing_priorities(score, markets, D1, "PT", 5).collect()
    every = Q.rebalancing_priorities(score, markets, D1, "PT", 5, all_cities=True).collect()
    assert [r.city for r in first] == ["Velmora"]
    assert [r.city for r in every] == ["Castrelo", "Velmora"]


# --------------------------------------------------------------- anomalies


def _summary(spark, values):
    rows = [(d, 1, v, Decimal(v), v, v, 60.0, 0, Decimal(0)) for d, v in values]
    return spark.createDataFrame(rows, S.MARKET_DAILY_SUMMARY)


# ------------------------------------------------------------- data quality


def test_duplicate_and_bad_fare_counts(spark):
    rows = [ride("a", "u", "s", 1, 1, D1, fare=None), ride("a", "u", "s", 1, 1, D1, fare="0"),
            ride("a", "u", "s", 1, 1, D1, fare="-1")]
    df = rides_df(spark, rows)
    assert D.dq_duplicate_rides(df).first()[0] == 2
    assert D.dq_null_or_zero_fares(df).first()[0] == 2
    report = {(r.check, r.table_name): (r.value, r.passed) for r in D.dq_report(
        {"rides": df, "scooter_status": empty(spark, S.SCOOTER_STATUS), "maintenance": empty(spark, S.MAINTENANCE)}
    ).collect()}
    assert report[("duplicate_rides", "rides")] == (2, False)
    assert report[("row_count", "scooter_status")] == (0, False)
    assert report[("row_count", "rides")] == (3, True)


# ---------------------------------------------------------------- enrichment


def test_price_rides_example(spark, markets):
    rates = spark.createDataFrame([("EUR", 1.08417), ("COP", 0.000254)], S.USD_RATES)
    rows = [ride("r1", "u", "s", 1, 1, D1, duration=600), ride("r2", "u", "s", 2, 3, D1, duration=1175),
            ride("r3", "u", "s", 9, 3, D1, duration=60)]
    out = {r.ride_id: r for r in E.price_rides(rides_df(spark, rows), markets, rates).collect()}
    assert out["r1"].fare_local == Decimal("3.0000") and out["r1"].fare_usd == Decimal("3.2525")
    assert out["r2"].fare_local == Decimal("4.5200")  # 4.525 exactly, half to even
    assert out["r3"].fare_local is None and out["r3"].fare_usd is None
    unrated = E.price_rides(rides_df(spark, rows[:1]), markets, rates.filter("currency = 'COP'")).first()
    assert unrated.fare_local is None and unrated.fare_usd is None


def test_pseudonym_is_sha256_prefix(spark):
    import hashlib

    out = E.pseudonymize_ids(spark.createDataFrame([("abc",)], "user_id string")).first()
    assert out.pseudonym == hashlib.sha256(b"user-abc").hexdigest()[:16]


def test_demand_tags(spark):
    rows = [ride("r1", "u", "s", 1, 1, dt.date(2024, 1, 6)), ride("r2", "u", "s", 1, 1, dt.date(2023, 12, 31))]
    out = {r.ride_id: r for r in E.tag_demand_periods(rides_df(spark, rows), D1).collect()}
    assert out["r1"].hour_weight == 2.5 and out["r1"].is_weekend and out["r1"].period_week == 1
    assert out["r2"].period_week == 0


def test_heat_scale_anchors(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0), ("d", 5.0)], "zone_name string, revenue_usd double")
    heat = {r.zone_name: r.heat for r in R.report_heat_scale(df, "revenue_usd").collect()}
    assert heat["a"] == 0.0 and heat["d"] == 1.0
    assert heat["b"] == pytest.approx(0.5 * 1.0 / 1.5)
    flat = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "zone_name string, revenue_usd double")
    assert {r.heat for r in R.report_heat_scale(flat, "revenue_usd").collect()} == {0.5}
