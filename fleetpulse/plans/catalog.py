"""The query catalogue: every business query, mart and check as a function of
``(spark, source_dir, **params)``, plus ``run_query`` to pick one by name.

``source_dir`` holds the fleet tables as ``<name>.parquet``; a ``FleetTables`` in its
place, such as that of a warehouse with saved marts, works as well. Parameters are
typed keyword arguments; their defaults are the catalogue's documented
example parameters for the 2024-01-01..2024-03-31 history (February 2024,
the ``PT`` country, target day 2024-03-13, report week ending 2024-03-31).

Beside each function that has one, ``*_SQL`` states the same result as a
DuckDB statement over the tables registered as views under their names, at
the default parameters; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.exprs import DateLike, as_date, monday_on_or_before
from fleetpulse.operators import anomalies as A
from fleetpulse.operators import enrich as E
from fleetpulse.operators import marts as M
from fleetpulse.operators import planning as P
from fleetpulse.operators import quality as D
from fleetpulse.operators import queries as Q
from fleetpulse.operators import reports as R
from fleetpulse.sources.tables import FleetTables

# Documented default parameters.
RANGE_FROM = dt.date(2024, 2, 1)
RANGE_TO = dt.date(2024, 2, 29)
MARKET_CODE = "PT"
TARGET_DATE = dt.date(2024, 3, 13)
CHURN_AS_OF = dt.date(2024, 4, 10)
KPI_AS_OF = dt.date(2024, 3, 1)
WEEK_END = dt.date(2024, 3, 17)
CURRENT_WEEK_START = dt.date(2024, 3, 11)
REPORT_AS_OF = dt.date(2024, 3, 31)
SCORING_FROM = dt.date(2024, 1, 15)
SCORING_TO = dt.date(2024, 3, 31)
PERIOD_START = dt.date(2024, 1, 1)
FORECAST_AFTER = dt.date(2024, 3, 24)
BENCHMARK_COUNTRIES = ("PT", "CO")
TOP_K = 5


def _t(spark: SparkSession, source_dir: str | FleetTables) -> FleetTables:
    return source_dir if isinstance(source_dir, FleetTables) else FleetTables.load(spark, source_dir)


def _r(expr: str, digits: int) -> str:
    """DuckDB text of half-to-even rounding, matching ``functions.exprs.rnd``."""
    scale = f"CAST({10**digits} AS DOUBLE)"
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"


def _between(col: str, lo: dt.date, hi: dt.date) -> str:
    return f"{col} BETWEEN DATE '{lo}' AND DATE '{hi}'"


FEB = _between("ride_date", RANGE_FROM, RANGE_TO)


# ---------------------------------------------------------------- marts


def daily_zone_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily ride mart per market and start zone, over all rides."""
    return _t(spark, source_dir).daily_zone_kpi


def fleet_idle_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily idle-fleet mart per market and zone, over all snapshots."""
    return _t(spark, source_dir).fleet_idle_hours


def market_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily market mart, over all rides and repairs."""
    return _t(spark, source_dir).market_daily_summary


def rebalancing_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebalancing score of every zone-day with snapshots."""
    return _t(spark, source_dir).rebalancing_score


def rebalancing_action(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebalancing tier and deadline of every scored zone-day."""
    return M.rebalancing_action(_t(spark, source_dir).rebalancing_score)


DAILY_ZONE_KPI_SQL = M.DAILY_ZONE_KPI_SQL
FLEET_IDLE_HOURS_SQL = M.FLEET_IDLE_HOURS_SQL
MARKET_DAILY_SUMMARY_SQL = M.MARKET_DAILY_SUMMARY_SQL


# ------------------------------------------------------- business queries


def daily_active_users(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.daily_active_users(t.rides, t.markets, date_from, date_to)


DAILY_ACTIVE_USERS_SQL = f"""
SELECT m.country_code, m.city, r.ride_date AS activity_date,
       count(DISTINCT r.user_id) AS daily_active_users
FROM rides r JOIN markets m ON m.market_id = r.market_id
WHERE {FEB}
GROUP BY r.market_id, m.country_code, m.city, r.ride_date
ORDER BY activity_date, country_code, city
"""


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.approx_daily_active_users(t.rides, t.markets)


def avg_ride_duration_by_zone(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    date_from: DateLike = RANGE_FROM, date_to: DateLike = RANGE_TO, limit: int = 30,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.avg_ride_duration_by_zone(
        t.rides, t.zones, t.markets, market_code, date_from, date_to, limit
    )


AVG_RIDE_DURATION_BY_ZONE_SQL = f"""
SELECT z.zone_name, z.zone_type, count(*) AS ride_count,
       {_r("avg(r.duration_sec) / 60.0", 2)} AS avg_duration_min,
       {_r("avg(r.distance_m)", 0)} AS avg_distance_m
FROM rides r JOIN markets m ON m.market_id = r.market_id
JOIN zones z ON z.zone_id = r.start_zone_id
WHERE m.country_code = '{MARKET_CODE}' AND {FEB}
GROUP BY z.zone_id, z.zone_name, z.zone_type
ORDER BY avg_duration_min ASC, zone_name ASC
LIMIT 30
"""


def revenue_per_scooter(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.revenue_per_scooter(t.rides, t.markets, date_from, date_to)


REVENUE_PER_SCOOTER_SQL = f"""
WITH a AS (
  SELECT market_id, CAST(coalesce(sum(fare_usd), 0) AS DOUBLE) AS rev,
         count(DISTINCT scooter_id) AS sc, count(*) AS n
  FROM rides WHERE {FEB} GROUP BY market_id)
SELECT m.country_code, m.city,
       {_r(f"rev / sc / CAST({(RANGE_TO - RANGE_FROM).days + 1} AS DOUBLE)", 4)}
         AS revenue_per_scooter_per_day,
       sc AS active_scooters, n AS total_rides, {_r("rev", 2)} AS total_revenue_usd
FROM a JOIN markets m ON m.market_id = a.market_id
ORDER BY revenue_per_scooter_per_day DESC, city
"""


def churn_proxy(
    spark: SparkSession, source_dir: str, as_of_date: DateLike = CHURN_AS_OF,
    market_code: str = MARKET_CODE, inactive_days: int = 14,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.churn_proxy(t.rides, t.riders, t.markets, as_of_date, market_code, inactive_days)


CHURN_PROXY_SQL = f"""
WITH last AS (
  SELECT user_id, market_id, max(ride_date) AS last_ride
  FROM rides WHERE user_id IS NOT NULL GROUP BY user_id, market_id),
p AS (
  SELECT u.segment, date_diff('day', l.last_ride, DATE '{CHURN_AS_OF}') AS d
  FROM last l JOIN riders u ON u.user_id = l.user_id
  JOIN markets m ON m.market_id = u.market_id
  WHERE m.country_code = '{MARKET_CODE}'),
k AS (SELECT * FROM p WHERE d >= 14)
SELECT segment, count(*) AS user_count,
       {_r("CAST(count(*) AS DOUBLE) * 100 / CAST(sum(count(*)) OVER () AS DOUBLE)", 2)}
         AS pct_of_base,
       {_r("avg(d)", 1)} AS avg_days_since_last_ride
FROM k GROUP BY segment
ORDER BY user_count DESC, segment
"""


def peak_hours(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.peak_hours(t.rides, t.markets, date_from, date_to)


PEAK_HOURS_SQL = f"""
SELECT m.city, CAST(hour(r.started_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day,
       count(*) AS ride_count, {_r("coalesce(sum(r.fare_usd), 0)", 2)} AS revenue_usd
FROM rides r JOIN markets m ON m.market_id = r.market_id
WHERE {FEB}
GROUP BY r.market_id, m.city, hour_of_day
ORDER BY city, ride_count DESC, hour_of_day
"""


def maintenance_downtime(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO, market_code: str = MARKET_CODE,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.maintenance_downtime(t.maintenance, t.markets, date_from, date_to, market_code)


MAINTENANCE_DOWNTIME_SQL = f"""
SELECT m.city, x.issue_type, count(*) AS maintenance_events,
       {_r("sum(x.downtime_hours)", 2)} AS total_downtime_hours,
       {_r("CAST(sum(x.downtime_hours) AS DOUBLE) / count(x.downtime_hours)", 2)}
         AS avg_downtime_hours
FROM maintenance x JOIN markets m ON m.market_id = x.market_id
WHERE m.country_code = '{MARKET_CODE}' AND {_between("x.event_date", RANGE_FROM, RANGE_TO)}
GROUP BY x.market_id, m.city, x.issue_type
ORDER BY total_downtime_hours DESC, city, issue_type
"""


def cross_market_benchmark(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO, countries: tuple[str, ...] = BENCHMARK_COUNTRIES,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.cross_market_benchmark(t.rides, t.markets, date_from, date_to, countries)


CROSS_MARKET_BENCHMARK_SQL = f"""
SELECT m.country_code, m.city, count(*) AS total_rides,
       {_r("coalesce(sum(r.fare_usd), 0)", 2)} AS revenue_usd,
       {_r("avg(r.duration_sec) / 60.0", 2)} AS avg_duration_min,
       {_r("avg(r.distance_m)", 0)} AS avg_distance_m,
       count(DISTINCT r.user_id) AS unique_users,
       {_r("CAST(count(*) AS DOUBLE) / count(DISTINCT r.scooter_id)", 2)} AS rides_per_scooter
FROM rides r JOIN markets m ON m.market_id = r.market_id
WHERE m.country_code IN ('PT', 'CO') AND {FEB}
GROUP BY r.market_id, m.country_code, m.city
ORDER BY country_code, revenue_usd DESC, city
"""


def top_zones_by_revenue(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    date_from: DateLike = RANGE_FROM, date_to: DateLike = RANGE_TO, limit: int = TOP_K,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.top_zones_by_revenue(t.rides, t.zones, t.markets, market_code, date_from, date_to, limit)


TOP_ZONES_BY_REVENUE_SQL = f"""
SELECT zone_name, zone_type, rides, revenue_usd, avg_fare_usd FROM (
  SELECT z.zone_name, z.zone_type, count(*) AS rides,
         CAST(coalesce(sum(r.fare_usd), 0) AS DOUBLE) AS raw_revenue,
         {_r("coalesce(sum(r.fare_usd), 0)", 2)} AS revenue_usd,
         {_r("CAST(sum(r.fare_usd) AS DOUBLE) / count(r.fare_usd)", 4)} AS avg_fare_usd
  FROM rides r JOIN markets m ON m.market_id = r.market_id
  JOIN zones z ON z.zone_id = r.start_zone_id
  WHERE m.country_code = '{MARKET_CODE}' AND {FEB}
  GROUP BY z.zone_id, z.zone_name, z.zone_type)
ORDER BY raw_revenue DESC, zone_name
LIMIT {TOP_K}
"""


def utilization_by_market(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.utilization_by_market(t.daily_zone_kpi, t.markets, date_from, date_to)


UTILIZATION_BY_MARKET_SQL = f"""
WITH k AS ({M.DAILY_ZONE_KPI_SQL})
SELECT m.country_code, m.city, k.kpi_date, CAST(sum(k.ride_count) AS BIGINT) AS rides,
       {_r("avg(k.utilization_rate)", 4)} AS avg_utilization_rate,
       {_r("sum(k.revenue_usd)", 2)} AS revenue_usd
FROM k JOIN markets m ON m.market_id = k.market_id
WHERE {_between("k.kpi_date", RANGE_FROM, RANGE_TO)}
GROUP BY k.market_id, m.country_code, m.city, k.kpi_date
ORDER BY kpi_date, country_code, city
"""


def rebalancing_priorities(
    spark: SparkSession, source_dir: str, target_date: DateLike = TARGET_DATE,
    market_code: str = MARKET_CODE, limit: int = TOP_K,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.rebalancing_priorities(t.rebalancing_score, t.markets, target_date, market_code, limit)


def rebalancing_priorities_all_cities(
    spark: SparkSession, source_dir: str, target_date: DateLike = TARGET_DATE,
    market_code: str = MARKET_CODE, limit: int = TOP_K,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.rebalancing_priorities(
        t.rebalancing_score, t.markets, target_date, market_code, limit, all_cities=True
    )


def wow_revenue_change(
    spark: SparkSession, source_dir: str, week_end_date: DateLike = WEEK_END
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.wow_revenue_change(t.rides, t.markets, week_end_date)


_WEEKLY_SQL = """
  SELECT market_id, CAST(date_trunc('week', ride_date) AS DATE) AS wk, count(*) AS n,
         CAST(coalesce(sum(fare_usd), 0) AS DOUBLE) AS rev
  FROM rides GROUP BY market_id, wk"""

WOW_REVENUE_CHANGE_SQL = f"""
WITH w AS ({_WEEKLY_SQL}),
c AS (SELECT * FROM w WHERE wk = DATE '2024-03-11'),
p AS (SELECT * FROM w WHERE wk = DATE '2024-03-04')
SELECT m.country_code, m.city, {_r("c.rev", 2)} AS current_week_revenue,
       {_r("p.rev", 2)} AS prev_week_revenue,
       {_r("(c.rev - p.rev) / greatest(p.rev, 0.01) * 100", 2)} AS wow_pct
FROM c JOIN p ON p.market_id = c.market_id JOIN markets m ON m.market_id = c.market_id
ORDER BY wow_pct, city
"""


def user_segment_breakdown(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO, market_code: str = MARKET_CODE,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.user_segment_breakdown(t.rides, t.riders, t.markets, date_from, date_to, market_code)


USER_SEGMENT_BREAKDOWN_SQL = f"""
SELECT u.segment, count(DISTINCT r.user_id) AS riders, count(*) AS rides,
       {_r("coalesce(sum(r.fare_usd), 0)", 2)} AS revenue_usd,
       {_r("avg(r.duration_sec) / 60.0", 2)} AS avg_duration_min
FROM rides r JOIN riders u ON u.user_id = r.user_id
JOIN markets m ON m.market_id = r.market_id
WHERE m.country_code = '{MARKET_CODE}' AND {_between("r.ride_date", RANGE_FROM, RANGE_TO)}
GROUP BY u.segment
ORDER BY revenue_usd DESC, segment
"""


def idle_fleet_by_zone(
    spark: SparkSession, source_dir: str, target_date: DateLike = TARGET_DATE,
    market_code: str = MARKET_CODE, limit: int = 25,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.idle_fleet_by_zone(t.fleet_idle_hours, t.zones, t.markets, target_date, market_code, limit)


IDLE_FLEET_BY_ZONE_SQL = f"""
WITH f AS ({M.FLEET_IDLE_HOURS_SQL})
SELECT z.zone_name, z.zone_type, f.total_snapshots, f.idle_snapshots,
       {_r("f.idle_hours_pct * 100", 2)} AS idle_pct,
       {_r("f.avg_battery_pct", 1)} AS avg_battery_pct
FROM f JOIN markets m ON m.market_id = f.market_id JOIN zones z ON z.zone_id = f.zone_id
WHERE m.country_code = '{MARKET_CODE}' AND f.snapshot_date = DATE '{TARGET_DATE}'
ORDER BY idle_pct DESC, zone_name
LIMIT 25
"""


def revenue_decomposition(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    current_week_start: DateLike = CURRENT_WEEK_START,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.revenue_decomposition(t.rides, t.markets, market_code, current_week_start)


def high_downtime_scooters(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO, market_code: str = MARKET_CODE, limit: int = TOP_K,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.high_downtime_scooters(
        t.scooters, t.maintenance, t.scooter_status, t.rides, t.markets,
        date_from, date_to, market_code, limit,
    )


def high_downtime_scooters_idle_share(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO, market_code: str = MARKET_CODE, limit: int = TOP_K,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.high_downtime_scooters(
        t.scooters, t.maintenance, t.scooter_status, t.rides, t.markets,
        date_from, date_to, market_code, limit, idle_share=True,
    )


def market_utilization_kpi(
    spark: SparkSession, source_dir: str, as_of_date: DateLike = KPI_AS_OF, days: int = 30
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.market_utilization_kpi(t.market_daily_summary, t.markets, as_of_date, days)


MARKET_UTILIZATION_KPI_SQL = f"""
WITH s AS ({M.MARKET_DAILY_SUMMARY_SQL})
SELECT m.country_code, m.city, {_r("avg(s.total_rides)", 0)} AS avg_daily_rides,
       {_r("CAST(sum(s.total_revenue_usd) AS DOUBLE) / count(s.total_revenue_usd)", 2)}
         AS avg_daily_revenue_usd,
       {_r("avg(s.active_users)", 0)} AS avg_dau
FROM s JOIN markets m ON m.market_id = s.market_id
WHERE s.summary_date >= DATE '{KPI_AS_OF - dt.timedelta(days=30)}'
GROUP BY s.market_id, m.country_code, m.city
ORDER BY avg_daily_revenue_usd DESC, city
"""


def zone_flow_matrix(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    date_from: DateLike = RANGE_FROM, date_to: DateLike = RANGE_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.zone_flow_matrix(t.rides, t.zones, t.markets, market_code, date_from, date_to)


ZONE_FLOW_MATRIX_SQL = f"""
WITH f AS (
  SELECT CAST(date_trunc('week', r.ride_date) AS DATE) AS week_start, r.market_id,
         r.start_zone_id, r.end_zone_id, count(*) AS rides
  FROM rides r JOIN markets m ON m.market_id = r.market_id
  WHERE m.country_code = '{MARKET_CODE}' AND {_between("r.ride_date", RANGE_FROM, RANGE_TO)}
  GROUP BY ALL)
SELECT f.week_start, m.city, s.zone_name AS start_zone_name, e.zone_name AS end_zone_name, f.rides,
       {_r("CAST(f.rides AS DOUBLE) / sum(f.rides) OVER (PARTITION BY f.week_start, f.start_zone_id)", 4)}
         AS share_of_start
FROM f JOIN markets m ON m.market_id = f.market_id
JOIN zones s ON s.zone_id = f.start_zone_id LEFT JOIN zones e ON e.zone_id = f.end_zone_id
ORDER BY week_start, start_zone_name, rides DESC, end_zone_name NULLS LAST
"""


def repair_turnaround(
    spark: SparkSession, source_dir: str, date_from: DateLike = RANGE_FROM,
    date_to: DateLike = RANGE_TO, market_code: str = MARKET_CODE,
) -> DataFrame:
    t = _t(spark, source_dir)
    return Q.repair_turnaround(t.maintenance, t.markets, date_from, date_to, market_code)


# ---------------------------------------------------- operations planning


def battery_health_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return P.battery_health_by_model(t.scooter_status, t.scooters)


BATTERY_HEALTH_BY_MODEL_SQL = """
SELECT c.model, CAST(date_trunc('week', s.snapshot_date) AS DATE) AS week_start,
       count(s.battery_pct) AS readings, CAST(avg(s.battery_pct) AS DOUBLE) AS avg_battery_pct,
       count(*) FILTER (WHERE s.battery_pct < 20) / CAST(nullif(count(s.battery_pct), 0) AS DOUBLE)
         AS low_battery_share
FROM scooter_status s JOIN scooters c ON c.scooter_id = s.scooter_id
GROUP BY 1, 2
"""


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return P.late_arrival_profile(t.rides, t.scooter_status)


LATE_ARRIVAL_PROFILE_SQL = """
WITH a AS (
  SELECT 'rides' AS table_name, market_id, ride_date AS d, ingested_at FROM rides UNION ALL
  SELECT 'scooter_status', market_id, snapshot_date, ingested_at FROM scooter_status),
l AS (SELECT *, date_diff('day', d, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE)) AS late FROM a)
SELECT table_name, market_id, count(*) AS records,
       avg(CAST(late = 1 AS INTEGER)) AS share_1_day,
       avg(CAST(late BETWEEN 2 AND 3 AS INTEGER)) AS share_2_3_days,
       avg(CAST(late BETWEEN 4 AND 7 AS INTEGER)) AS share_4_7_days,
       avg(CAST(late >= 8 AS INTEGER)) AS share_8_plus_days
FROM l GROUP BY ALL
"""


def rider_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return P.rider_cohort_retention(t.rides, t.markets)


RIDER_COHORT_RETENTION_SQL = """
WITH w AS (
  SELECT DISTINCT market_id, user_id, CAST(date_trunc('week', ride_date) AS DATE) AS week
  FROM rides WHERE user_id IS NOT NULL),
c AS (SELECT market_id, user_id, min(week) AS cohort_week FROM w GROUP BY ALL),
n AS (SELECT market_id, cohort_week, count(*) AS cohort_riders FROM c GROUP BY ALL),
a AS (SELECT market_id, cohort_week, week, count(*) AS active_riders
      FROM w JOIN c USING (market_id, user_id) GROUP BY ALL)
SELECT n.market_id, m.city, n.cohort_week,
       CAST(date_diff('day', n.cohort_week, a.week) // 7 AS INTEGER) AS weeks_since_first,
       n.cohort_riders, a.active_riders,
       a.active_riders / CAST(n.cohort_riders AS DOUBLE) AS retention
FROM a JOIN n USING (market_id, cohort_week) JOIN markets m ON m.market_id = n.market_id
"""


def rebalancing_move_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return P.rebalancing_move_plan(t.rides, t.scooter_status)


def zone_demand_forecast(
    spark: SparkSession, source_dir: str, last_day: DateLike = FORECAST_AFTER, days: int = 7
) -> DataFrame:
    t = _t(spark, source_dir)
    return P.zone_demand_forecast(t.rides, t.zones, last_day, days)


# ------------------------------------------------------ anomaly detection


def rolling_zscore(
    spark: SparkSession, source_dir: str, lookback: int = A.LOOKBACK_DAYS
) -> DataFrame:
    """Each market-day's ride count against its previous ``lookback`` days."""
    summary = _t(spark, source_dir).market_daily_summary
    return A.rolling_zscore(summary, ["market_id"], "summary_date", "total_rides", lookback)


ROLLING_ZSCORE_SQL = f"""
WITH s AS ({M.MARKET_DAILY_SUMMARY_SQL}),
b AS (
  SELECT t.market_id, t.summary_date, CAST(t.total_rides AS DOUBLE) AS metric_value,
         avg(CAST(h.total_rides AS DOUBLE)) AS baseline_value,
         stddev_pop(CAST(h.total_rides AS DOUBLE)) AS baseline_std
  FROM s t JOIN s h ON h.market_id = t.market_id
   AND h.summary_date BETWEEN t.summary_date - 14 AND t.summary_date - 1
  GROUP BY t.market_id, t.summary_date, t.total_rides)
SELECT market_id, summary_date, metric_value, baseline_value, baseline_std,
       CASE WHEN baseline_std = 0 THEN 0.0
            ELSE (metric_value - baseline_value) / baseline_std END AS z_score
FROM b
"""


def _detect_args(t: FleetTables):
    return t.market_daily_summary, t.fleet_idle_hours, t.maintenance, t.markets, t.zones


def revenue_drop_anomalies(
    spark: SparkSession, source_dir: str, date_from: DateLike = SCORING_FROM,
    date_to: DateLike = SCORING_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return A.revenue_drop_anomalies(t.market_daily_summary, t.markets, date_from, date_to)


def ride_volume_drop_anomalies(
    spark: SparkSession, source_dir: str, date_from: DateLike = SCORING_FROM,
    date_to: DateLike = SCORING_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return A.ride_volume_drop_anomalies(t.market_daily_summary, t.markets, date_from, date_to)


def idle_fleet_anomalies(
    spark: SparkSession, source_dir: str, date_from: DateLike = SCORING_FROM,
    date_to: DateLike = SCORING_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return A.idle_fleet_anomalies(t.fleet_idle_hours, t.markets, t.zones, date_from, date_to)


def maintenance_spike_anomalies(
    spark: SparkSession, source_dir: str, date_from: DateLike = SCORING_FROM,
    date_to: DateLike = SCORING_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return A.maintenance_spike_anomalies(t.maintenance, t.markets, date_from, date_to)


def detect_anomalies(
    spark: SparkSession, source_dir: str, date_from: DateLike = SCORING_FROM,
    date_to: DateLike = SCORING_TO,
) -> DataFrame:
    t = _t(spark, source_dir)
    return A.detect_anomalies(*_detect_args(t), date_from, date_to)


def high_severity_digest(
    spark: SparkSession, source_dir: str, date_from: DateLike = SCORING_FROM,
    date_to: DateLike = SCORING_TO,
) -> DataFrame:
    """The digest lines of a range, without logging anything."""
    return A.high_severity_digest(detect_anomalies(spark, source_dir, date_from, date_to))


def _baseline_sql(src: str, keys: list[str], date_col: str, metric: str) -> str:
    on = " AND ".join(f"h.{k} = t.{k}" for k in keys)
    key_list = ", ".join(f"t.{k}" for k in keys)
    return f"""
  SELECT {key_list}, t.{date_col} AS d, CAST(t.{metric} AS DOUBLE) AS v,
         avg(CAST(h.{metric} AS DOUBLE)) AS mean, stddev_pop(CAST(h.{metric} AS DOUBLE)) AS sd
  FROM {src} t JOIN {src} h ON {on}
   AND h.{date_col} BETWEEN t.{date_col} - 14 AND t.{date_col} - 1
  WHERE {_between(f"t.{date_col}", SCORING_FROM, SCORING_TO)}
  GROUP BY {key_list}, t.{date_col}, t.{metric}"""


def _z(alias: str = "b") -> str:
    return f"CASE WHEN {alias}.sd = 0 THEN 0.0 ELSE ({alias}.v - {alias}.mean) / {alias}.sd END"


def _drop_sql(anomaly_type: str, metric: str, what: str) -> str:
    z = _z()
    return f"""
SELECT b.d AS anomaly_date, b.market_id, CAST(NULL AS INTEGER) AS zone_id,
       '{anomaly_type}' AS anomaly_type, '{metric}' AS metric_name, b.v AS metric_value,
       b.mean AS baseline_value, {_r(z, 3)} AS z_score,
       CASE WHEN {z} <= -2.999999999 THEN 'high' ELSE 'medium' END AS severity,
       printf('%s: {what} %.2f vs %d-day mean %.2f (z=%.2f)', m.city, {_r("b.v", 2)}, 14,
              {_r("b.mean", 2)}, {_r(z, 2)}) AS details
FROM ({_baseline_sql("s", ["market_id"], "summary_date", metric)}) b
LEFT JOIN markets m ON m.market_id = b.market_id
WHERE {z} <= -1.999999999"""


_SUMMARY_CTE = f"WITH s AS ({M.MARKET_DAILY_SUMMARY_SQL})"
REVENUE_DROP_ANOMALIES_SQL = (
    _SUMMARY_CTE + _drop_sql("revenue_drop", "total_revenue_usd", "revenue USD")
)
RIDE_VOLUME_DROP_ANOMALIES_SQL = _SUMMARY_CTE + _drop_sql("ride_volume_drop", "total_rides", "rides")

_IDLE_BODY = f"""
SELECT b.d AS anomaly_date, b.market_id, b.zone_id, 'idle_fleet' AS anomaly_type,
       'idle_hours_pct' AS metric_name, b.v AS metric_value, b.mean AS baseline_value,
       {_r(_z(), 3)} AS z_score,
       CASE WHEN {_z()} >= 2.999999999 THEN 'high' ELSE 'medium' END AS severity,
       printf('%s / %s: idle share %.1f%% (+%.1f pp over %d-day mean)', m.city, z.zone_name,
              {_r("b.v * 100", 1)}, {_r("(b.v - b.mean) * 100", 1)}, 14) AS details
FROM ({_baseline_sql("f", ["market_id", "zone_id"], "snapshot_date", "idle_hours_pct")}) b
LEFT JOIN markets m ON m.market_id = b.market_id LEFT JOIN zones z ON z.zone_id = b.zone_id
WHERE b.sd > 0 AND {_z()} >= 1.999999999"""
IDLE_FLEET_ANOMALIES_SQL = f"WITH f AS ({M.FLEET_IDLE_HOURS_SQL})" + _IDLE_BODY

_REPAIR_CTE = """WITH c AS (SELECT market_id, event_date, count(*) AS maintenance_events
           FROM maintenance GROUP BY market_id, event_date)"""
_SPIKE_BODY = f"""
SELECT b.d AS anomaly_date, b.market_id, CAST(NULL AS INTEGER) AS zone_id,
       'maintenance_spike' AS anomaly_type, 'maintenance_events' AS metric_name,
       b.v AS metric_value, b.mean AS baseline_value, {_r(_z(), 3)} AS z_score,
       CASE WHEN {_z()} >= 2.999999999 THEN 'high' ELSE 'medium' END AS severity,
       printf('%s: %d repairs vs %d-day mean %.1f', m.city, CAST(b.v AS BIGINT), 14,
              {_r("b.mean", 1)}) AS details
FROM ({_baseline_sql("c", ["market_id"], "event_date", "maintenance_events")}) b
LEFT JOIN markets m ON m.market_id = b.market_id
WHERE b.sd > 0 AND {_z()} >= 1.999999999"""
MAINTENANCE_SPIKE_ANOMALIES_SQL = _REPAIR_CTE + _SPIKE_BODY

DETECT_ANOMALIES_SQL = f"""
WITH s AS ({M.MARKET_DAILY_SUMMARY_SQL}),
f AS ({M.FLEET_IDLE_HOURS_SQL}),
c AS (SELECT market_id, event_date, count(*) AS maintenance_events
      FROM maintenance GROUP BY market_id, event_date)
{_drop_sql("revenue_drop", "total_revenue_usd", "revenue USD")}
UNION ALL {_drop_sql("ride_volume_drop", "total_rides", "rides")}
UNION ALL {_IDLE_BODY}
UNION ALL {_SPIKE_BODY}
"""

HIGH_SEVERITY_DIGEST_SQL = f"""
SELECT anomaly_date, anomaly_type, market_id, zone_id, z_score,
       '- **' || strftime(anomaly_date, '%Y-%m-%d') || '** | ' || anomaly_type || ' | market='
         || CAST(market_id AS VARCHAR) || ' | z=' || CAST(z_score AS VARCHAR) || ' | '
         || coalesce(details, '') AS line
FROM ({DETECT_ANOMALIES_SQL}) a
WHERE severity = 'high'
"""


# ---------------------------------------------------------- data quality


def dq_duplicate_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dq_duplicate_rides(_t(spark, source_dir).rides)


def dq_null_or_zero_fares(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dq_null_or_zero_fares(_t(spark, source_dir).rides)


def _facts(t: FleetTables) -> dict[str, DataFrame]:
    return {"rides": t.rides, "scooter_status": t.scooter_status, "maintenance": t.maintenance}


def dq_empty_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dq_empty_tables(_facts(_t(spark, source_dir)))


def dq_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return D.dq_report(_facts(_t(spark, source_dir)))


DQ_DUPLICATE_RIDES_SQL = (
    "SELECT CAST(count(*) - count(DISTINCT ride_id) AS BIGINT) AS duplicate_rides FROM rides"
)
DQ_NULL_OR_ZERO_FARES_SQL = """
SELECT CAST(count(*) FILTER (WHERE fare_usd IS NULL OR fare_usd = 0) AS BIGINT)
       AS null_or_zero_fares FROM rides"""
DQ_EMPTY_TABLES_SQL = """
SELECT 'rides' AS table_name, count(*) AS row_count, count(*) = 0 AS is_empty FROM rides
UNION ALL SELECT 'scooter_status', count(*), count(*) = 0 FROM scooter_status
UNION ALL SELECT 'maintenance', count(*), count(*) = 0 FROM maintenance"""
DQ_REPORT_SQL = """
WITH r AS (SELECT count(*) AS n, count(DISTINCT ride_id) AS ids,
                  count(*) FILTER (WHERE fare_usd IS NULL OR fare_usd = 0) AS bad FROM rides)
SELECT 'duplicate_rides' AS "check", 'rides' AS table_name, CAST(n - ids AS BIGINT) AS value,
       n - ids = 0 AS passed FROM r
UNION ALL SELECT 'null_or_zero_fares', 'rides', CAST(bad AS BIGINT), bad = 0 FROM r
UNION ALL SELECT 'row_count', 'rides', CAST(n AS BIGINT), n > 0 FROM r
UNION ALL SELECT 'row_count', 'scooter_status', count(*), count(*) > 0 FROM scooter_status
UNION ALL SELECT 'row_count', 'maintenance', count(*), count(*) > 0 FROM maintenance"""


# --------------------------------------------------------------- reports


def report_market_summary(
    spark: SparkSession, source_dir: str, as_of_date: DateLike = REPORT_AS_OF, days: int = 7
) -> DataFrame:
    t = _t(spark, source_dir)
    return R.report_market_summary(t.market_daily_summary, t.markets, as_of_date, days)


REPORT_MARKET_SUMMARY_SQL = f"""
WITH s AS ({M.MARKET_DAILY_SUMMARY_SQL})
SELECT m.country_code, m.city, CAST(sum(s.total_rides) AS BIGINT) AS total_rides,
       {_r("sum(s.total_revenue_usd)", 2)} AS revenue_usd,
       {_r("avg(s.active_users)", 0)} AS avg_dau,
       {_r("avg(s.avg_ride_duration_sec / 60.0)", 2)} AS avg_duration_min,
       CAST(sum(s.maintenance_events) AS BIGINT) AS maintenance_events
FROM s JOIN markets m ON m.market_id = s.market_id
WHERE {_between("s.summary_date", REPORT_AS_OF - dt.timedelta(days=7), REPORT_AS_OF)}
GROUP BY s.market_id, m.country_code, m.city
ORDER BY revenue_usd DESC, city
"""


def report_zone_heatmap(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    as_of_date: DateLike = REPORT_AS_OF, days: int = 7, limit: int = 30,
) -> DataFrame:
    t = _t(spark, source_dir)
    return R.report_zone_heatmap(t.daily_zone_kpi, t.zones, t.markets, market_code, as_of_date, days, limit)


REPORT_ZONE_HEATMAP_SQL = f"""
WITH k AS ({M.DAILY_ZONE_KPI_SQL})
SELECT zone_name, zone_type, rides, revenue_usd, utilization FROM (
  SELECT z.zone_name, z.zone_type, CAST(sum(k.ride_count) AS BIGINT) AS rides,
         CAST(sum(k.revenue_usd) AS DOUBLE) AS raw_revenue,
         {_r("sum(k.revenue_usd)", 2)} AS revenue_usd,
         {_r("avg(k.utilization_rate)", 4)} AS utilization
  FROM k JOIN markets m ON m.market_id = k.market_id JOIN zones z ON z.zone_id = k.zone_id
  WHERE m.country_code = '{MARKET_CODE}'
    AND {_between("k.kpi_date", REPORT_AS_OF - dt.timedelta(days=7), REPORT_AS_OF)}
  GROUP BY z.zone_id, z.zone_name, z.zone_type)
ORDER BY raw_revenue DESC, zone_name
LIMIT 30
"""


def report_rebalancing_sheet(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    target_date: DateLike = REPORT_AS_OF, limit: int = 20,
) -> DataFrame:
    t = _t(spark, source_dir)
    return R.report_rebalancing_sheet(t.rebalancing_score, t.markets, market_code, target_date, limit)


def report_heat_scale(
    spark: SparkSession, source_dir: str, market_code: str = MARKET_CODE,
    as_of_date: DateLike = REPORT_AS_OF,
) -> DataFrame:
    heatmap = report_zone_heatmap(spark, source_dir, market_code, as_of_date)
    return R.zone_revenue_heat(heatmap)


REPORT_HEAT_SCALE_SQL = f"""
WITH h AS ({REPORT_ZONE_HEATMAP_SQL}),
s AS (SELECT min(revenue_usd) AS lo, median(revenue_usd) AS med, max(revenue_usd) AS hi FROM h)
SELECT h.zone_name, h.revenue_usd,
       CASE WHEN h.revenue_usd <= s.med THEN
              CASE WHEN s.med = s.lo THEN 0.5 ELSE 0.5 * (h.revenue_usd - s.lo) / (s.med - s.lo) END
            ELSE
              CASE WHEN s.hi = s.med THEN 0.5
                   ELSE 0.5 + 0.5 * (h.revenue_usd - s.med) / (s.hi - s.med) END
       END AS heat
FROM h JOIN s ON TRUE
"""


# ------------------------------------------------------------ enrichment


def price_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _t(spark, source_dir)
    return E.price_rides(t.rides, t.markets, t.usd_rates)


PRICE_RIDES_SQL = f"""
WITH p AS (
  SELECT r.ride_id, r.market_id, r.duration_sec, u.usd_per_unit,
         CAST((m.base_fare_local * 60 + CAST(r.duration_sec AS DECIMAL(20,0)) * m.per_minute_local)
              * 10000 AS HUGEINT) AS n4
  FROM rides r LEFT JOIN markets m ON m.market_id = r.market_id
  LEFT JOIN usd_rates u ON u.currency = m.currency),
c AS (SELECT *, n4 // 6000 AS q, n4 % 6000 AS rem FROM p),
f AS (
  SELECT ride_id, market_id, duration_sec, usd_per_unit,
         CAST(CAST(q + CASE WHEN 2 * rem > 6000 THEN 1 WHEN 2 * rem = 6000 THEN q % 2 ELSE 0 END
                   AS DOUBLE) / 100 AS DECIMAL(18,4)) AS fare_local
  FROM c)
SELECT ride_id, market_id, duration_sec, fare_local,
       CAST({_r("CAST(fare_local AS DOUBLE) * usd_per_unit", 4)} AS DECIMAL(18,4)) AS fare_usd
FROM f
"""


def pseudonymize_ids(spark: SparkSession, source_dir: str, prefix: str = "user") -> DataFrame:
    riders = _t(spark, source_dir).riders
    return E.pseudonymize_ids(riders.select("user_id"), "user_id", prefix)


PSEUDONYMIZE_IDS_SQL = """
SELECT user_id, substr(sha256('user-' || user_id), 1, 16) AS pseudonym FROM riders
"""


def tag_demand_periods(
    spark: SparkSession, source_dir: str, period_start: DateLike = PERIOD_START
) -> DataFrame:
    return E.tag_demand_periods(_t(spark, source_dir).rides, period_start)


TAG_DEMAND_PERIODS_SQL = f"""
SELECT ride_id, started_at, ride_date,
       CASE WHEN hour(started_at AT TIME ZONE 'UTC') IN (7, 8, 9, 17, 18, 19, 20) THEN 2.5
            WHEN hour(started_at AT TIME ZONE 'UTC') IN (12, 13, 14) THEN 1.5
            WHEN hour(started_at AT TIME ZONE 'UTC') IN (22, 23, 0, 1, 2, 3, 4, 5) THEN 0.3
            ELSE 1.0 END AS hour_weight,
       dayofweek(ride_date) IN (0, 6) AS is_weekend,
       CAST(floor(date_diff('day', DATE '{PERIOD_START}', ride_date) / 7.0) + 1 AS INTEGER)
         AS period_week
FROM rides
"""


def scooter_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each scooter stood, in which status and for how long."""
    return P.scooter_status_history(_t(spark, source_dir).scooter_status)


SCOOTER_STATUS_HISTORY_SQL = """
WITH s AS (SELECT DISTINCT scooter_id, snapshot_at, market_id, zone_id, status FROM scooter_status),
n AS (
  SELECT *, row_number() OVER (PARTITION BY scooter_id ORDER BY snapshot_at)
          - row_number() OVER (PARTITION BY scooter_id, market_id, zone_id, status ORDER BY snapshot_at) AS g
  FROM s),
g AS (
  SELECT scooter_id, market_id, zone_id, status, min(snapshot_at) AS valid_from, count(*) AS snapshots
  FROM n GROUP BY scooter_id, market_id, zone_id, status, g)
SELECT scooter_id, market_id, zone_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY scooter_id ORDER BY valid_from) AS valid_to, snapshots
FROM g
"""


def overlapping_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rides that cannot all be real, because their scooter was on another ride at the same time."""
    return P.overlapping_rides(_t(spark, source_dir).rides)


OVERLAPPING_RIDES_SQL = """
WITH r AS (
  SELECT * FROM rides
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY ingested_at DESC) = 1)
SELECT a.ride_id, a.scooter_id, a.market_id, a.started_at, a.ended_at, a.fare_usd, count(*) AS overlapping_rides
FROM r a JOIN r b
  ON a.scooter_id = b.scooter_id AND a.ride_id <> b.ride_id
 AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
"""


# -------------------------------------------------------------- catalogue

CATALOG: dict[str, Callable[..., DataFrame]] = {
    name: fn
    for name, fn in sorted(globals().items())
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and fn.__module__ == __name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
}


def defaults_on(run_date: DateLike) -> dict[str, object]:
    """Parameter defaults relative to a run date: the last 30 days, yesterday, this week."""
    day = as_date(run_date)
    return {
        "date_from": day - dt.timedelta(days=30), "date_to": day, "as_of_date": day, "week_end_date": day,
        "target_date": day - dt.timedelta(days=1), "current_week_start": monday_on_or_before(day),
    }


REPORT_ROWS = 20  # of ranked lists without a length of their own


def run_query(
    spark: SparkSession, source_dir: str | FleetTables, name: str, run_date: DateLike | None = None, **params
) -> DataFrame:
    """Run a catalogue query by full name or name prefix.

    An exact name wins; otherwise the first name, in sorted order, that
    starts with ``name``. Parameters are passed as typed keyword arguments
    (dates as ``datetime.date`` or ISO strings); unknown ones raise
    ``TypeError``. Dates left out follow from ``run_date``, which is today in UTC unless
    given; ranked lists then hold ``REPORT_ROWS`` rows.
    """
    if name in CATALOG:
        fn = CATALOG[name]
    else:
        matches = sorted(n for n in CATALOG if n.startswith(name))
        if not matches:
            raise KeyError(f"no catalogue query matches {name!r}")
        fn = CATALOG[matches[0]]
    accepted = inspect.signature(fn).parameters
    unknown = set(params) - (set(accepted) - {"spark", "source_dir"})
    if unknown:
        raise TypeError(f"{fn.__name__} does not take {sorted(unknown)}")
    defaults = defaults_on(run_date or dt.datetime.now(dt.timezone.utc).date())
    if "limit" in accepted and accepted["limit"].default == TOP_K:
        defaults["limit"] = REPORT_ROWS
    return fn(spark, source_dir, **{k: v for k, v in defaults.items() if k in accepted} | params)


def run_catalog_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue example: the revenue-per-scooter query chosen by prefix."""
    return run_query(
        spark, source_dir, "revenue_per", date_from="2024-03-01", date_to="2024-03-31"
    )


def run_sql(spark: SparkSession, source_dir: str, text: str, **args) -> DataFrame:
    """Run a user's SQL over the fleet tables and the three marts.

    The tables are registered as temporary views under their names
    (``rides``, ``markets``, ..., ``daily_zone_kpi``, ``fleet_idle_hours``,
    ``market_daily_summary``); parameters are bound as named literals
    (``:name`` markers), never pasted into the text.
    """
    t = _t(spark, source_dir)
    for name in ("markets", "usd_rates", "zones", "scooters", "riders", "rides",
                 "scooter_status", "maintenance"):
        t.table(name).createOrReplaceTempView(name)
    t.daily_zone_kpi.createOrReplaceTempView("daily_zone_kpi")
    t.fleet_idle_hours.createOrReplaceTempView("fleet_idle_hours")
    t.market_daily_summary.createOrReplaceTempView("market_daily_summary")
    return spark.sql(text, args=args or None)
