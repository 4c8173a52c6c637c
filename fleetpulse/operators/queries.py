"""Business queries over the facts and marts.

Each function takes the DataFrames it needs and explicit parameters (dates
are always passed in). Design rules applied throughout:

- date filters are DATE literals on the facts' date columns, so they prune
  partitions and push down into the Parquet scan;
- facts are aggregated on their own keys before they meet a dimension, so
  joins run between small aggregates, and the fixed-size markets and zones
  tables are broadcast by Spark from their measured size;
- every limited sort ends in a unique tie-breaker (zone name or scooter id),
  so top-k results are deterministic;
- ``market_code`` selects every city of a country (``country_code``), except
  where a function says it takes the country's first city only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import (
    DateLike,
    as_date,
    exact_mean,
    lit_date,
    money_sum,
    monday_on_or_before,
    rnd,
    safe_ratio,
    utc_hour,
    week_start,
)
from fleetpulse.operators.marts import action_tier


def markets_of_country(markets: DataFrame, market_code: str) -> DataFrame:
    """Market ids whose ``country_code`` equals ``market_code`` exactly."""
    return markets.filter(F.col("country_code") == F.lit(market_code)).select("market_id")


def first_market_of_country(markets: DataFrame, market_code: str) -> DataFrame:
    """The lowest market id of a country, as a one-row DataFrame (empty if none)."""
    return (
        markets.filter(F.col("country_code") == F.lit(market_code))
        .groupBy()
        .agg(F.min("market_id").alias("market_id"))
        .filter(F.col("market_id").isNotNull())
    )


def _in_range(col: str, date_from: DateLike, date_to: DateLike):
    return F.col(col).between(lit_date(date_from), lit_date(date_to))


def _rides_of_country(rides: DataFrame, markets: DataFrame, market_code: str) -> DataFrame:
    return rides.join(markets_of_country(markets, market_code), "market_id", "left_semi")


def daily_active_users(
    rides: DataFrame, markets: DataFrame, date_from: DateLike, date_to: DateLike
) -> DataFrame:
    """Exact distinct riders per city and day."""
    per_day = (
        rides.filter(_in_range("ride_date", date_from, date_to))
        .groupBy("market_id", "ride_date")
        .agg(F.count_distinct("user_id").alias("daily_active_users"))
    )
    return (
        per_day.join(markets.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city", F.col("ride_date").alias("activity_date"),
            "daily_active_users",
        )
        .orderBy("activity_date", "country_code", "city")
    )


def approx_daily_active_users(
    rides: DataFrame, markets: DataFrame, lg_config_k: int = 14
) -> DataFrame:
    """HyperLogLog sketch estimate of distinct riders per market and day.

    Each (market, day) keeps a DataSketches HLL sketch of at most
    2^lg_config_k registers instead of its rider set, so memory per group is
    bounded however many riders a day has. Small sets stay in the sketch's
    exact coupon list, large ones have a relative standard error of about
    1.04 / 2^(lg_config_k / 2) (0.8% at the default 14). Repeats and input
    order do not move the estimate, and partial sketches merge map-side.
    """
    per_day = rides.groupBy("market_id", "ride_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias(
            "approx_active_users"
        )
    )
    return per_day.join(markets.select("market_id", "country_code", "city"), "market_id").select(
        "market_id", "ride_date", "country_code", "city", "approx_active_users"
    )


def _zone_ride_stats(rides: DataFrame) -> DataFrame:
    return rides.groupBy(F.col("start_zone_id").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("ride_count"),
        F.avg("duration_sec").alias("_avg_duration_sec"),
        F.avg("distance_m").alias("_avg_distance_m"),
        F.sum("fare_usd").alias("_revenue"),
        F.count("fare_usd").alias("_fares"),
    )


def avg_ride_duration_by_zone(
    rides: DataFrame,
    zones: DataFrame,
    markets: DataFrame,
    market_code: str,
    date_from: DateLike,
    date_to: DateLike,
    limit: int = 30,
) -> DataFrame:
    """Mean ride minutes and metres per start zone; the ``limit`` shortest."""
    stats = _zone_ride_stats(
        _rides_of_country(rides, markets, market_code).filter(
            _in_range("ride_date", date_from, date_to)
        )
    )
    return (
        stats.join(zones.select("zone_id", "zone_name", "zone_type"), "zone_id")
        .select(
            "zone_name", "zone_type", "ride_count",
            rnd(F.col("_avg_duration_sec") / 60.0, 2).alias("avg_duration_min"),
            rnd("_avg_distance_m", 0).alias("avg_distance_m"),
        )
        .orderBy(F.col("avg_duration_min").asc(), F.col("zone_name").asc())
        .limit(limit)
    )


def revenue_per_scooter(
    rides: DataFrame, markets: DataFrame, date_from: DateLike, date_to: DateLike
) -> DataFrame:
    """Revenue per active scooter per calendar day of the range, per city."""
    days = max((as_date(date_to) - as_date(date_from)).days + 1, 1)
    per_market = (
        rides.filter(_in_range("ride_date", date_from, date_to))
        .groupBy("market_id")
        .agg(
            money_sum("fare_usd").cast("double").alias("_revenue"),
            F.count_distinct("scooter_id").alias("active_scooters"),
            F.count(F.lit(1)).alias("total_rides"),
        )
    )
    return (
        per_market.join(markets.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city",
            rnd(safe_ratio(F.col("_revenue"), F.col("active_scooters")) / F.lit(float(days)), 4)
            .alias("revenue_per_scooter_per_day"),
            "active_scooters", "total_rides",
            rnd("_revenue", 2).alias("total_revenue_usd"),
        )
        .orderBy(F.col("revenue_per_scooter_per_day").desc(), F.col("city").asc())
    )


def churn_proxy(
    rides: DataFrame,
    riders: DataFrame,
    markets: DataFrame,
    as_of_date: DateLike,
    market_code: str,
    inactive_days: int = 14,
) -> DataFrame:
    """Riders of a country whose last ride is ``inactive_days`` or more old.

    The last ride is taken per (rider, ride market) over all rides, not capped
    at the as-of date, and joined to the CRM on the rider alone: a rider with
    rides in two markets counts once per market. ``pct_of_base`` is a share of
    the churned pairs, so the shares sum to about 100.
    """
    last_ride = (
        rides.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "market_id")
        .agg(F.max("ride_date").alias("_last_ride"))
        .select("user_id", "_last_ride")
    )
    home = riders.join(markets_of_country(markets, market_code), "market_id", "left_semi").select(
        "user_id", "segment"
    )
    idle_days = F.datediff(lit_date(as_of_date), F.col("_last_ride"))
    per_segment = (
        last_ride.join(home, "user_id")
        .withColumn("_days", idle_days)
        .filter(F.col("_days") >= F.lit(inactive_days))
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("user_count"), F.avg("_days").alias("_avg_days"))
    )
    # The window runs over one row per segment, so a global partition is tiny.
    everyone = Window.partitionBy()
    return per_segment.select(
        "segment", "user_count",
        rnd(F.col("user_count") * 100.0 / F.sum("user_count").over(everyone), 2).alias(
            "pct_of_base"
        ),
        rnd("_avg_days", 1).alias("avg_days_since_last_ride"),
    ).orderBy(F.col("user_count").desc(), F.col("segment").asc())


def peak_hours(
    rides: DataFrame, markets: DataFrame, date_from: DateLike, date_to: DateLike
) -> DataFrame:
    """Rides and revenue per city and UTC start hour."""
    per_hour = (
        rides.filter(_in_range("ride_date", date_from, date_to))
        .groupBy("market_id", utc_hour("started_at").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("ride_count"), money_sum("fare_usd").alias("_revenue"))
    )
    return (
        per_hour.join(markets.select("market_id", "city"), "market_id")
        .select("city", "hour_of_day", "ride_count", rnd("_revenue", 2).alias("revenue_usd"))
        .orderBy(F.col("city").asc(), F.col("ride_count").desc(), F.col("hour_of_day").asc())
    )


def maintenance_downtime(
    maintenance: DataFrame,
    markets: DataFrame,
    date_from: DateLike,
    date_to: DateLike,
    market_code: str,
) -> DataFrame:
    """Repair count and downtime per city and issue type in one country."""
    per_issue = (
        maintenance.filter(_in_range("event_date", date_from, date_to))
        .join(markets_of_country(markets, market_code), "market_id", "left_semi")
        .groupBy("market_id", "issue_type")
        .agg(
            F.count(F.lit(1)).alias("maintenance_events"),
            F.sum("downtime_hours").cast("double").alias("_total"),
            exact_mean("downtime_hours").alias("_mean"),
        )
    )
    return (
        per_issue.join(markets.select("market_id", "city"), "market_id")
        .select(
            "city", "issue_type", "maintenance_events",
            rnd("_total", 2).alias("total_downtime_hours"),
            rnd("_mean", 2).alias("avg_downtime_hours"),
        )
        .orderBy(
            F.col("total_downtime_hours").desc(), F.col("city").asc(), F.col("issue_type").asc()
        )
    )


def cross_market_benchmark(
    rides: DataFrame,
    markets: DataFrame,
    date_from: DateLike,
    date_to: DateLike,
    countries: Sequence[str] = ("PT", "CO"),
) -> DataFrame:
    """Side-by-side figures for every city of the chosen countries."""
    chosen = markets.filter(F.col("country_code").isin(list(countries)))
    per_market = (
        rides.filter(_in_range("ride_date", date_from, date_to))
        .join(chosen.select("market_id"), "market_id", "left_semi")
        .groupBy("market_id")
        .agg(
            F.count(F.lit(1)).alias("total_rides"),
            money_sum("fare_usd").cast("double").alias("_revenue"),
            F.avg("duration_sec").alias("_duration"),
            F.avg("distance_m").alias("_distance"),
            F.count_distinct("user_id").alias("unique_users"),
            F.count_distinct("scooter_id").alias("_scooters"),
        )
    )
    return (
        per_market.join(chosen.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city", "total_rides",
            rnd("_revenue", 2).alias("revenue_usd"),
            rnd(F.col("_duration") / 60.0, 2).alias("avg_duration_min"),
            rnd("_distance", 0).alias("avg_distance_m"),
            "unique_users",
            rnd(safe_ratio(F.col("total_rides"), F.col("_scooters")), 2).alias("rides_per_scooter"),
        )
        .orderBy(F.col("country_code").asc(), F.col("revenue_usd").desc(), F.col("city").asc())
    )


def top_zones_by_revenue(
    rides: DataFrame,
    zones: DataFrame,
    markets: DataFrame,
    market_code: str,
    date_from: DateLike,
    date_to: DateLike,
    limit: int = 20,
) -> DataFrame:
    """The ``limit`` start zones of a country with the most ride revenue."""
    stats = _zone_ride_stats(
        _rides_of_country(rides, markets, market_code).filter(
            _in_range("ride_date", date_from, date_to)
        )
    )
    revenue = F.coalesce(F.col("_revenue"), F.lit(0)).cast("double")
    return (
        stats.join(zones.select("zone_id", "zone_name", "zone_type"), "zone_id")
        .select(
            "zone_name", "zone_type", F.col("ride_count").alias("rides"),
            revenue.alias("_revenue_raw"),
            rnd(revenue, 2).alias("revenue_usd"),
            rnd(safe_ratio(F.col("_revenue").cast("double"), F.col("_fares")), 4).alias(
                "avg_fare_usd"
            ),
        )
        .orderBy(F.col("_revenue_raw").desc(), F.col("zone_name").asc())
        .limit(limit)
        .drop("_revenue_raw")
    )


def utilization_by_market(
    kpi: DataFrame, markets: DataFrame, date_from: DateLike, date_to: DateLike
) -> DataFrame:
    """Daily rides, unweighted mean zone utilization and revenue per city."""
    per_day = (
        kpi.filter(_in_range("kpi_date", date_from, date_to))
        .groupBy("market_id", "kpi_date")
        .agg(
            F.sum("ride_count").alias("rides"),
            F.avg("utilization_rate").alias("_util"),
            F.sum("revenue_usd").cast("double").alias("_revenue"),
        )
    )
    return (
        per_day.join(markets.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city", "kpi_date", F.col("rides").cast("bigint").alias("rides"),
            rnd("_util", 4).alias("avg_utilization_rate"),
            rnd("_revenue", 2).alias("revenue_usd"),
        )
        .orderBy("kpi_date", "country_code", "city")
    )


def _score_rows(
    score: DataFrame,
    markets: DataFrame,
    target_date: DateLike,
    market_code: str,
    all_cities: bool,
) -> DataFrame:
    chosen = (
        markets_of_country(markets, market_code)
        if all_cities
        else first_market_of_country(markets, market_code)
    )
    return score.filter(F.col("snapshot_date") == lit_date(target_date)).join(
        chosen, "market_id", "left_semi"
    )


def rebalancing_priorities(
    score: DataFrame,
    markets: DataFrame,
    target_date: DateLike,
    market_code: str,
    limit: int = 20,
    all_cities: bool = False,
) -> DataFrame:
    """Zones most in need of rebalancing on one day.

    By default only the country's first city (lowest market id) is scored;
    ``all_cities=True`` ranks every city of the country together.
    """
    rows = _score_rows(score, markets, target_date, market_code, all_cities)
    return (
        rows.select(
            "city", "zone_name", "zone_type", "center_lat", "center_lon",
            rnd("idle_hours_pct", 4).alias("idle_hours_pct"),
            "daily_rides",
            rnd("demand_gap", 2).alias("demand_gap"),
            rnd("rebalancing_score", 4).alias("rebalancing_score"),
            action_tier().alias("recommended_action"),
            F.col("rebalancing_score").alias("_raw"),
        )
        .orderBy(F.col("_raw").desc(), F.col("zone_name").asc())
        .limit(limit)
        .drop("_raw")
    )


def _weekly_revenue(rides: DataFrame, first_week: dt.date, last_week: dt.date) -> DataFrame:
    """Per market and Monday week: ride rows and revenue, over two weeks only."""
    return (
        rides.filter(
            F.col("ride_date").between(F.lit(first_week), F.lit(last_week + dt.timedelta(days=6)))
        )
        .withColumn("_week", week_start("ride_date"))
    )


def wow_revenue_change(rides: DataFrame, markets: DataFrame, week_end_date: DateLike) -> DataFrame:
    """Revenue of the Monday week holding the date against the week before.

    Only the two weeks are read (a pruned date range); a market needs ride
    rows in both weeks to get a row. The current week includes days after the
    given date.
    """
    cur = monday_on_or_before(week_end_date)
    prev = cur - dt.timedelta(days=7)
    is_cur = F.col("_week") == F.lit(cur)
    is_prev = F.col("_week") == F.lit(prev)
    fare = F.col("fare_usd")
    per_market = (
        _weekly_revenue(rides, prev, cur)
        .groupBy("market_id")
        .agg(
            F.count_if(is_cur).alias("_cur_rows"),
            F.count_if(is_prev).alias("_prev_rows"),
            F.coalesce(F.sum(F.when(is_cur, fare)), F.lit(0)).cast("double").alias("_cur"),
            F.coalesce(F.sum(F.when(is_prev, fare)), F.lit(0)).cast("double").alias("_prev"),
        )
        .filter((F.col("_cur_rows") > 0) & (F.col("_prev_rows") > 0))
    )
    wow = (F.col("_cur") - F.col("_prev")) / F.greatest(F.col("_prev"), F.lit(0.01)) * 100.0
    return (
        per_market.join(markets.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city",
            rnd("_cur", 2).alias("current_week_revenue"),
            rnd("_prev", 2).alias("prev_week_revenue"),
            rnd(wow, 2).alias("wow_pct"),
        )
        .orderBy(F.col("wow_pct").asc(), F.col("city").asc())
    )


def user_segment_breakdown(
    rides: DataFrame,
    riders: DataFrame,
    markets: DataFrame,
    date_from: DateLike,
    date_to: DateLike,
    market_code: str,
) -> DataFrame:
    """Riders, rides, revenue and mean minutes per CRM segment.

    The country filter applies to the ride's market. Rides are first reduced
    to one row per rider, so the join with the rider table moves one row per
    rider instead of one per ride, and the distinct count becomes a count.
    """
    per_rider = (
        _rides_of_country(rides, markets, market_code)
        .filter(_in_range("ride_date", date_from, date_to))
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("_rides"),
            F.sum("fare_usd").alias("_revenue"),
            F.sum("duration_sec").alias("_duration"),
        )
    )
    per_segment = (
        per_rider.join(riders.select("user_id", "segment"), "user_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("riders"),
            F.sum("_rides").alias("rides"),
            money_sum("_revenue").cast("double").alias("_revenue"),
            F.sum("_duration").alias("_duration"),
        )
    )
    return per_segment.select(
        "segment", "riders", F.col("rides").cast("bigint").alias("rides"),
        rnd("_revenue", 2).alias("revenue_usd"),
        rnd(safe_ratio(F.col("_duration"), F.col("rides")) / 60.0, 2).alias("avg_duration_min"),
    ).orderBy(F.col("revenue_usd").desc(), F.col("segment").asc())


def idle_fleet_by_zone(
    idle: DataFrame,
    zones: DataFrame,
    markets: DataFrame,
    target_date: DateLike,
    market_code: str,
    limit: int = 25,
) -> DataFrame:
    """Idle share (0-100) and mean battery per zone of a country on one day."""
    rows = idle.filter(F.col("snapshot_date") == lit_date(target_date)).join(
        markets_of_country(markets, market_code), "market_id", "left_semi"
    )
    return (
        rows.join(zones.select("zone_id", "zone_name", "zone_type"), "zone_id")
        .select(
            "zone_name", "zone_type", "total_snapshots", "idle_snapshots",
            rnd(F.col("idle_hours_pct") * 100.0, 2).alias("idle_pct"),
            rnd("avg_battery_pct", 1).alias("avg_battery_pct"),
        )
        .orderBy(F.col("idle_pct").desc(), F.col("zone_name").asc())
        .limit(limit)
    )


def revenue_decomposition(
    rides: DataFrame, markets: DataFrame, market_code: str, current_week_start: DateLike
) -> DataFrame:
    """Split a country's week-over-week revenue change into volume and price.

    volume = (current rides - previous rides) x previous mean fare;
    price = (current mean fare - previous mean fare) x current rides. Before
    rounding the two add up to the revenue delta. At most one row: the date
    must be a Monday and both weeks must have rides.
    """
    cur = as_date(current_week_start)
    prev = cur - dt.timedelta(days=7)
    is_cur = F.col("_week") == F.lit(cur)
    is_prev = F.col("_week") == F.lit(prev)
    fare = F.col("fare_usd")
    totals = (
        _weekly_revenue(_rides_of_country(rides, markets, market_code), prev, cur)
        .groupBy()
        .agg(
            F.count_if(is_cur).alias("current_rides"),
            F.count_if(is_prev).alias("prev_rides"),
            F.coalesce(F.sum(F.when(is_cur, fare)), F.lit(0)).cast("double").alias("_cur"),
            F.coalesce(F.sum(F.when(is_prev, fare)), F.lit(0)).cast("double").alias("_prev"),
            exact_mean(F.when(is_cur, fare)).alias("_cur_ticket"),
            exact_mean(F.when(is_prev, fare)).alias("_prev_ticket"),
        )
        .filter(
            (F.col("current_rides") > 0)
            & (F.col("prev_rides") > 0)
            & F.lit(cur.weekday() == 0)
        )
    )
    volume = (F.col("current_rides") - F.col("prev_rides")) * F.col("_prev_ticket")
    price = (F.col("_cur_ticket") - F.col("_prev_ticket")) * F.col("current_rides")
    return totals.select(
        F.lit(cur).alias("current_week"),
        rnd("_cur", 2).alias("current_revenue"),
        rnd("_prev", 2).alias("prev_revenue"),
        rnd(F.col("_cur") - F.col("_prev"), 2).alias("revenue_delta"),
        rnd(volume, 2).alias("volume_effect_usd"),
        rnd(price, 2).alias("price_effect_usd"),
        "current_rides", "prev_rides",
    )


def high_downtime_scooters(
    scooters: DataFrame,
    maintenance: DataFrame,
    status: DataFrame,
    rides: DataFrame,
    markets: DataFrame,
    date_from: DateLike,
    date_to: DateLike,
    market_code: str,
    limit: int = 20,
    idle_share: bool = False,
) -> DataFrame:
    """A country's scooters with the most repair downtime in a date range.

    Every scooter of the country appears, with 0 for a fact that has no rows.
    By default ``avg_idle_pct`` is an ever-idle flag: 1 if the scooter had an
    idle snapshot in range, null if it had snapshots but none idle, 0 if it
    had none. ``idle_share=True`` gives the true idle share instead. Each fact
    is reduced to one row per scooter (map-side partial aggregation) before
    the three left joins, so the joins move one row per scooter, not per
    record.
    """
    fleet = scooters.join(
        markets_of_country(markets, market_code), "market_id", "left_semi"
    ).select("scooter_id", "model")
    downtime = (
        maintenance.filter(_in_range("event_date", date_from, date_to))
        .groupBy("scooter_id")
        .agg(F.sum("downtime_hours").alias("_downtime"))
    )
    snaps = (
        status.filter(_in_range("snapshot_date", date_from, date_to))
        .groupBy("scooter_id")
        .agg(
            F.count(F.lit(1)).alias("_snaps"),
            F.count_if(F.col("status") == F.lit("available")).alias("_idle"),
        )
    )
    trips = (
        rides.filter(_in_range("ride_date", date_from, date_to))
        .groupBy("scooter_id")
        .agg(F.count(F.lit(1)).alias("_rides"))
    )
    if idle_share:
        idle = F.when(F.col("_snaps").isNull(), F.lit(0.0)).otherwise(
            F.col("_idle") / F.col("_snaps")
        )
        idle_order = F.col("avg_idle_pct").desc()
    else:
        idle = (
            F.when(F.col("_snaps").isNull(), F.lit(0.0))
            .when(F.col("_idle") > 0, F.lit(1.0))
            .otherwise(F.lit(None).cast("double"))
        )
        idle_order = F.col("avg_idle_pct").desc_nulls_last()
    return (
        fleet.join(downtime, "scooter_id", "left")
        .join(snaps, "scooter_id", "left")
        .join(trips, "scooter_id", "left")
        .select(
            "scooter_id", "model",
            F.coalesce(F.col("_downtime"), F.lit(0)).cast("double").alias(
                "maintenance_downtime_hours"
            ),
            idle.alias("avg_idle_pct"),
            F.coalesce(F.col("_rides"), F.lit(0)).cast("bigint").alias("ride_count"),
        )
        .orderBy(F.col("maintenance_downtime_hours").desc(), idle_order, F.col("scooter_id").asc())
        .limit(limit)
    )


def market_utilization_kpi(
    summary: DataFrame, markets: DataFrame, as_of_date: DateLike, days: int = 30
) -> DataFrame:
    """Mean daily rides, revenue and riders per city since ``as_of - days``.

    There is no upper bound on the date, and days without rides have no mart
    row, so they do not lower the means.
    """
    since = as_date(as_of_date) - dt.timedelta(days=days)
    per_market = (
        summary.filter(F.col("summary_date") >= F.lit(since))
        .groupBy("market_id")
        .agg(
            F.avg("total_rides").alias("_rides"),
            exact_mean("total_revenue_usd").alias("_revenue"),
            F.avg("active_users").alias("_dau"),
        )
    )
    return (
        per_market.join(markets.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city",
            rnd("_rides", 0).alias("avg_daily_rides"),
            rnd("_revenue", 2).alias("avg_daily_revenue_usd"),
            rnd("_dau", 0).alias("avg_dau"),
        )
        .orderBy(F.col("avg_daily_revenue_usd").desc(), F.col("city").asc())
    )


def zone_flow_matrix(
    rides: DataFrame,
    zones: DataFrame,
    markets: DataFrame,
    market_code: str,
    date_from: DateLike,
    date_to: DateLike,
) -> DataFrame:
    """Rides from each start zone to each end zone per Monday week, with the
    share of the start zone's rides that week. Rides that ended outside any
    zone keep a null end zone as their own destination.

    Rides are reduced to (week, start, end) counts before anything else, so
    the window that computes shares runs over at most zones x zones rows per
    week.
    """
    flows = (
        _rides_of_country(rides, markets, market_code)
        .filter(_in_range("ride_date", date_from, date_to))
        .groupBy(week_start("ride_date").alias("week_start"), "market_id", "start_zone_id", "end_zone_id")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    per_start = Window.partitionBy("week_start", "start_zone_id")
    names = zones.select("zone_id", "zone_name")
    return (
        flows.withColumn("share_of_start", F.col("rides") / F.sum("rides").over(per_start))
        .join(markets.select("market_id", "city"), "market_id")
        .join(names.withColumnRenamed("zone_id", "start_zone_id")
              .withColumnRenamed("zone_name", "start_zone_name"), "start_zone_id")
        .join(names.withColumnRenamed("zone_id", "end_zone_id")
              .withColumnRenamed("zone_name", "end_zone_name"), "end_zone_id", "left")
        .select("week_start", "city", "start_zone_name", "end_zone_name", "rides",
                rnd("share_of_start", 4).alias("share_of_start"))
        .orderBy("week_start", "start_zone_name", F.col("rides").desc(),
                 F.col("end_zone_name").asc_nulls_last())
    )


def repair_turnaround(
    maintenance: DataFrame,
    markets: DataFrame,
    date_from: DateLike,
    date_to: DateLike,
    market_code: str,
    accuracy: int = 10000,
) -> DataFrame:
    """Hours from repair start to end per city and issue type: closed repairs,
    their mean and 90th percentile, and the repairs still open.

    The percentile is approximate (a bounded sketch per group, relative rank
    error about 1 / ``accuracy``), so a group's memory does not grow with its
    number of repairs; the mean is exact.
    """
    hours = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(3.6e9)
    per_issue = (
        maintenance.filter(_in_range("event_date", date_from, date_to))
        .join(markets_of_country(markets, market_code), "market_id", "left_semi")
        .withColumn("_hours", hours)
        .groupBy("market_id", "issue_type")
        .agg(
            F.count("_hours").alias("closed_repairs"),
            F.count_if(F.col("ended_at").isNull()).alias("open_repairs"),
            F.avg("_hours").alias("_mean"),
            F.percentile_approx("_hours", 0.9, accuracy).alias("_p90"),
        )
    )
    return (
        per_issue.join(markets.select("market_id", "city"), "market_id")
        .select("city", "issue_type", "closed_repairs", "open_repairs",
                rnd("_mean", 2).alias("mean_hours"), rnd("_p90", 2).alias("p90_hours"))
        .orderBy(F.col("mean_hours").desc_nulls_last(), "city", "issue_type")
    )
