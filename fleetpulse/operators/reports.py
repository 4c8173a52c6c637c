"""Tables behind the weekly report: market summary, zone heat table,
rebalancing sheet and the colour-scale position of each value.

All of them read the marts, which are days x zones in size. A report window
of ``days`` covers days + 1 dates (as_of - days through as_of).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import DateLike, as_date, lit_date, rnd
from fleetpulse.operators.marts import action_tier
from fleetpulse.operators.queries import first_market_of_country, markets_of_country


def _window(col: str, as_of_date: DateLike, days: int) -> Column:
    end = as_date(as_of_date)
    return F.col(col).between(F.lit(end - dt.timedelta(days=days)), F.lit(end))


def report_market_summary(
    summary: DataFrame, markets: DataFrame, as_of_date: DateLike, days: int = 7
) -> DataFrame:
    """Rides, revenue, mean daily riders, mean ride minutes (a mean of daily
    means) and repairs per city over the report window."""
    per_market = (
        summary.filter(_window("summary_date", as_of_date, days))
        .groupBy("market_id")
        .agg(
            F.sum("total_rides").alias("total_rides"),
            F.sum("total_revenue_usd").cast("double").alias("_revenue"),
            F.avg("active_users").alias("_dau"),
            F.avg(F.col("avg_ride_duration_sec") / 60.0).alias("_minutes"),
            F.sum("maintenance_events").alias("maintenance_events"),
        )
    )
    return (
        per_market.join(markets.select("market_id", "country_code", "city"), "market_id")
        .select(
            "country_code", "city", F.col("total_rides").cast("bigint").alias("total_rides"),
            rnd("_revenue", 2).alias("revenue_usd"),
            rnd("_dau", 0).alias("avg_dau"),
            rnd("_minutes", 2).alias("avg_duration_min"),
            F.col("maintenance_events").cast("bigint").alias("maintenance_events"),
        )
        .orderBy(F.col("revenue_usd").desc(), F.col("city").asc())
    )


def report_zone_heatmap(
    kpi: DataFrame,
    zones: DataFrame,
    markets: DataFrame,
    market_code: str,
    as_of_date: DateLike,
    days: int = 7,
    limit: int = 30,
) -> DataFrame:
    """Rides, revenue and unweighted mean utilization per zone of a country,
    the ``limit`` zones with the most revenue."""
    per_zone = (
        kpi.filter(_window("kpi_date", as_of_date, days))
        .join(markets_of_country(markets, market_code), "market_id", "left_semi")
        .groupBy("zone_id")
        .agg(
            F.sum("ride_count").alias("rides"),
            F.sum("revenue_usd").cast("double").alias("_revenue"),
            F.avg("utilization_rate").alias("_util"),
        )
    )
    return (
        per_zone.join(zones.select("zone_id", "zone_name", "zone_type"), "zone_id")
        .select(
            "zone_name", "zone_type", F.col("rides").cast("bigint").alias("rides"),
            rnd("_revenue", 2).alias("revenue_usd"),
            rnd("_util", 4).alias("utilization"),
            "_revenue",
        )
        .orderBy(F.col("_revenue").desc(), F.col("zone_name").asc())
        .limit(limit)
        .drop("_revenue")
    )


def report_rebalancing_sheet(
    score: DataFrame,
    markets: DataFrame,
    market_code: str,
    target_date: DateLike,
    limit: int = 20,
) -> DataFrame:
    """The rebalancing sheet of a country's first city on one day."""
    rows = score.filter(F.col("snapshot_date") == lit_date(target_date)).join(
        first_market_of_country(markets, market_code), "market_id", "left_semi"
    )
    return (
        rows.select(
            "zone_name", "zone_type", "center_lat", "center_lon",
            rnd("idle_hours_pct", 4).alias("idle_pct"),
            "daily_rides",
            rnd("rebalancing_score", 4).alias("rebalancing_score"),
            action_tier().alias("action"),
            F.col("rebalancing_score").alias("_raw"),
        )
        .orderBy(F.col("_raw").desc(), F.col("zone_name").asc())
        .limit(limit)
        .drop("_raw")
    )


def rebalancing_sheets(
    score: DataFrame,
    markets: DataFrame,
    countries: list[str],
    target_date: DateLike,
    limit: int = 20,
) -> DataFrame:
    """The rebalancing sheets of several countries in one pass: the first city
    of each country, ranked within the country and cut at ``limit``."""
    firsts = (
        markets.filter(F.col("country_code").isin(list(countries)))
        .groupBy("country_code")
        .agg(F.min("market_id").alias("market_id"))
    )
    rank = Window.partitionBy("country_code").orderBy(
        F.col("rebalancing_score").desc(), F.col("zone_name").asc()
    )
    return (
        score.filter(F.col("snapshot_date") == lit_date(target_date))
        .join(firsts, "market_id")
        .withColumn("_rank", F.row_number().over(rank))
        .filter(F.col("_rank") <= limit)
        .select(
            "country_code", "zone_name", "zone_type", "center_lat", "center_lon",
            rnd("idle_hours_pct", 4).alias("idle_pct"),
            "daily_rides",
            rnd("rebalancing_score", 4).alias("rebalancing_score"),
            action_tier().alias("action"),
            "_rank",
        )
        .orderBy("country_code", "_rank")
        .drop("_rank")
    )


def report_heat_scale(
    df: DataFrame, column: str, midpoint: bool = True, out_col: str = "heat"
) -> DataFrame:
    """Each value's 0-1 position on a colour scale.

    With ``midpoint`` the scale is anchored at the minimum (0), the median
    (0.5; the mean of the two middle values for an even count) and the
    maximum (1); without it, at the minimum and maximum only. A zero-width
    segment maps to 0.5. ``df`` is a report table already cut to its top-k,
    so the whole-table window holds a bounded number of rows.
    """
    everything = Window.partitionBy()
    v = F.col(column).cast("double")
    lo = F.min(v).over(everything)
    hi = F.max(v).over(everything)
    if midpoint:
        med = F.median(v).over(everything)
        lower = F.when(med == lo, F.lit(0.5)).otherwise(0.5 * (v - lo) / (med - lo))
        upper = F.when(hi == med, F.lit(0.5)).otherwise(0.5 + 0.5 * (v - med) / (hi - med))
        heat = F.when(v <= med, lower).otherwise(upper)
    else:
        heat = F.when(hi == lo, F.lit(0.5)).otherwise((v - lo) / (hi - lo))
    return df.withColumn(out_col, heat)


def zone_revenue_heat(heatmap: DataFrame) -> DataFrame:
    """Zone name, revenue and its heat on the min / median / max scale."""
    return report_heat_scale(heatmap.select("zone_name", "revenue_usd"), "revenue_usd")

