"""Daily marts and the rebalancing score.

The three marts are grouped aggregates of the facts. Their grouping keys
(date x market x zone) are bounded by the calendar and the zone list, not by
the number of rides, so marts stay small however large the facts grow.
Partial aggregation runs map-side before the shuffle, which also absorbs hot
zones: a zone holding a tenth of all rides still sends one partial row per
task. The exact distinct counts expand to one partial aggregate per distinct
column, shuffled by (key, id), so a hot key is spread over its riders.

Each mart has a DuckDB statement beside it (``*_SQL``) stating the same result
over tables registered under their own names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import money_sum
from fleetpulse.sources.schemas import MONEY

DAILY_ZONE_KPI_COLUMNS = [
    "kpi_date", "market_id", "zone_id", "ride_count", "revenue_usd",
    "avg_duration_sec", "avg_distance_m", "unique_users", "utilization_rate",
]


def daily_zone_kpi(rides: DataFrame) -> DataFrame:
    """Rides per (day, market, start zone).

    ``ride_count`` counts rows, repeats included; ``revenue_usd`` is the exact
    sum of non-null USD fares; ``utilization_rate`` is rides per distinct
    scooter. The end zone is never used.
    """
    scooters = F.count_distinct("scooter_id")
    return (
        rides.groupBy(
            F.col("ride_date").alias("kpi_date"),
            "market_id",
            F.col("start_zone_id").alias("zone_id"),
        )
        .agg(
            F.count(F.lit(1)).alias("ride_count"),
            money_sum("fare_usd").cast(MONEY).alias("revenue_usd"),
            F.avg("duration_sec").alias("avg_duration_sec"),
            F.avg("distance_m").alias("avg_distance_m"),
            F.count_distinct("user_id").alias("unique_users"),
            scooters.alias("_scooters"),
        )
        .withColumn(
            "utilization_rate",
            F.col("ride_count").cast("double") / F.greatest(F.col("_scooters"), F.lit(1)),
        )
        .select(*DAILY_ZONE_KPI_COLUMNS)
    )


DAILY_ZONE_KPI_SQL = """
SELECT ride_date AS kpi_date, market_id, start_zone_id AS zone_id,
       count(*) AS ride_count,
       CAST(coalesce(sum(fare_usd), 0) AS DECIMAL(18,4)) AS revenue_usd,
       CAST(avg(duration_sec) AS DOUBLE) AS avg_duration_sec,
       CAST(avg(distance_m) AS DOUBLE) AS avg_distance_m,
       count(DISTINCT user_id) AS unique_users,
       CAST(count(*) AS DOUBLE) / greatest(count(DISTINCT scooter_id), 1) AS utilization_rate
FROM rides
GROUP BY ride_date, market_id, start_zone_id
"""


def fleet_idle_hours(status: DataFrame) -> DataFrame:
    """Snapshots per (day, market, zone): total, idle (status 'available'),
    idle share from 0 to 1 and mean battery of non-null readings."""
    return (
        status.groupBy("snapshot_date", "market_id", "zone_id")
        .agg(
            F.count(F.lit(1)).alias("total_snapshots"),
            F.count_if(F.col("status") == F.lit("available")).alias("idle_snapshots"),
            F.avg("battery_pct").alias("avg_battery_pct"),
        )
        .select(
            "snapshot_date", "market_id", "zone_id", "total_snapshots", "idle_snapshots",
            (F.col("idle_snapshots") / F.col("total_snapshots")).alias("idle_hours_pct"),
            "avg_battery_pct",
        )
    )


FLEET_IDLE_HOURS_SQL = """
SELECT snapshot_date, market_id, zone_id,
       count(*) AS total_snapshots,
       count(*) FILTER (WHERE status = 'available') AS idle_snapshots,
       CAST(count(*) FILTER (WHERE status = 'available') AS DOUBLE) / count(*) AS idle_hours_pct,
       CAST(avg(battery_pct) AS DOUBLE) AS avg_battery_pct
FROM scooter_status
GROUP BY snapshot_date, market_id, zone_id
"""


def market_daily_summary(rides: DataFrame, maintenance: DataFrame) -> DataFrame:
    """Rides, revenue, riders, scooters, mean duration and repairs per (day, market).

    Both facts are aggregated before they meet, so the join is between two
    day x market tables. Only days with rides get a row; repairs on other
    days are not reported here.
    """
    ride_side = rides.groupBy(F.col("ride_date").alias("summary_date"), "market_id").agg(
        F.count(F.lit(1)).alias("total_rides"),
        money_sum("fare_usd").cast(MONEY).alias("total_revenue_usd"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct("scooter_id").alias("active_scooters"),
        F.avg("duration_sec").alias("avg_ride_duration_sec"),
    )
    repair_side = maintenance.groupBy(F.col("event_date").alias("summary_date"), "market_id").agg(
        F.count(F.lit(1)).alias("maintenance_events"),
        F.sum("downtime_hours").alias("maintenance_downtime_hours"),
    )
    return ride_side.join(repair_side, ["summary_date", "market_id"], "left").select(
        "summary_date", "market_id", "total_rides", "total_revenue_usd", "active_users",
        "active_scooters", "avg_ride_duration_sec",
        F.coalesce("maintenance_events", F.lit(0)).cast("bigint").alias("maintenance_events"),
        F.coalesce("maintenance_downtime_hours", F.lit(0)).cast(MONEY).alias(
            "maintenance_downtime_hours"
        ),
    )


MARKET_DAILY_SUMMARY_SQL = """
WITH r AS (
  SELECT ride_date AS summary_date, market_id, count(*) AS total_rides,
         CAST(coalesce(sum(fare_usd), 0) AS DECIMAL(18,4)) AS total_revenue_usd,
         count(DISTINCT user_id) AS active_users, count(DISTINCT scooter_id) AS active_scooters,
         CAST(avg(duration_sec) AS DOUBLE) AS avg_ride_duration_sec
  FROM rides GROUP BY ride_date, market_id),
m AS (
  SELECT event_date AS summary_date, market_id, count(*) AS maintenance_events,
         sum(downtime_hours) AS maintenance_downtime_hours
  FROM maintenance GROUP BY event_date, market_id)
SELECT r.summary_date, r.market_id, r.total_rides, r.total_revenue_usd, r.active_users,
       r.active_scooters, r.avg_ride_duration_sec,
       CAST(coalesce(m.maintenance_events, 0) AS BIGINT) AS maintenance_events,
       CAST(coalesce(m.maintenance_downtime_hours, 0) AS DECIMAL(18,4)) AS maintenance_downtime_hours
FROM r LEFT JOIN m ON r.summary_date = m.summary_date AND r.market_id = m.market_id
"""

REBALANCING_COLUMNS = [
    "snapshot_date", "market_id", "city", "zone_id", "zone_name", "zone_type",
    "center_lat", "center_lon", "idle_hours_pct", "daily_rides", "demand_gap",
    "rebalancing_score",
]


def rebalancing_score(
    idle: DataFrame, kpi: DataFrame, zones: DataFrame, markets: DataFrame
) -> DataFrame:
    """Score every idle-mart row for moving idle scooters towards peak demand.

    ``daily_rides`` is the zone's ride count that day (0 if none); the peak is
    the busiest zone of the market that day, also if it has no snapshots.
    ``demand_gap`` floors the shortfall at 0, the score floors it at 0.1 and
    divides by sqrt(snapshots + 1). All inputs are mart-sized or fixed
    dimension tables; Spark broadcasts them by their measured size.
    """
    # Both marts in one table: a single scan of each gives a zone's rides and the
    # peak, and date filters still reach the facts.
    key = ["snapshot_date", "market_id", "zone_id"]
    rides_by_zone = kpi.select(
        F.col("kpi_date").alias("snapshot_date"), "market_id", "zone_id",
        F.col("ride_count").alias("_rides"),
    )
    both = idle.select(*key, "idle_hours_pct", "total_snapshots").unionByName(
        rides_by_zone, allowMissingColumns=True
    )
    both = both.groupBy(*key).agg(
        *[F.max(c).alias(c) for c in ("idle_hours_pct", "total_snapshots", "_rides")]
    )
    peak = F.max("_rides").over(Window.partitionBy("snapshot_date", "market_id"))
    rides = F.coalesce(F.col("_rides"), F.lit(0))
    shortfall = (F.coalesce(F.col("_peak"), F.lit(0)) - rides).cast("double")
    return (
        both.withColumn("_peak", peak)
        .filter(F.col("total_snapshots").isNotNull())
        .join(markets.select("market_id", "city"), "market_id", "left")
        .join(
            zones.select("zone_id", "zone_name", "zone_type", "center_lat", "center_lon"),
            "zone_id",
            "left",
        )
        .select(
            "snapshot_date", "market_id", "city", "zone_id", "zone_name", "zone_type",
            "center_lat", "center_lon", "idle_hours_pct",
            rides.cast("bigint").alias("daily_rides"),
            F.greatest(shortfall, F.lit(0.0)).alias("demand_gap"),
            (
                F.col("idle_hours_pct")
                * F.greatest(shortfall, F.lit(0.1))
                / F.sqrt(F.col("total_snapshots") + F.lit(1))
            ).alias("rebalancing_score"),
        )
    )


# Tier bounds are strict: a score of exactly 0.5 is medium, exactly 0.2 is low.
URGENT_ABOVE = 0.5
MEDIUM_ABOVE = 0.2
# Playbook deadlines in hours for the two actionable tiers.
URGENT_DEADLINE_HOURS = 24
MEDIUM_DEADLINE_HOURS = 72


def action_tier(score: str | object = "rebalancing_score", labels=("urgent", "medium", "low")):
    """The rebalancing tier of an unrounded score, with replaceable labels."""
    s = F.col(score) if isinstance(score, str) else score
    urgent, medium, low = labels
    return (
        F.when(s > F.lit(URGENT_ABOVE), F.lit(urgent))
        .when(s > F.lit(MEDIUM_ABOVE), F.lit(medium))
        .otherwise(F.lit(low))
    )


def rebalancing_action(score: DataFrame) -> DataFrame:
    """Tier each scored zone-day and attach the playbook deadline."""
    s = F.col("rebalancing_score")
    return score.select(
        "snapshot_date", "market_id", "zone_id", "rebalancing_score",
        action_tier().alias("recommended_action"),
        F.when(s > F.lit(URGENT_ABOVE), F.lit(URGENT_DEADLINE_HOURS))
        .when(s > F.lit(MEDIUM_ABOVE), F.lit(MEDIUM_DEADLINE_HOURS))
        .cast("int")
        .alias("deadline_hours"),
    )


