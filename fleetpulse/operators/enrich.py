"""Row enrichment: fares from tariffs, rider pseudonyms and demand tags.

All three are row-wise column expressions (plus a broadcast of the fixed
tariff tables), so they run inside the scan's code-generated stage with no
shuffle of the rides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import DateLike, lit_date, rnd, utc_hour
from fleetpulse.sources.schemas import MONEY


def price_rides(rides: DataFrame, markets: DataFrame, usd_rates: DataFrame) -> DataFrame:
    """Price each ride from its market's tariff.

    ``fare_local`` = base + seconds / 60 x per-minute, computed exactly as
    (base x 60 + seconds x per-minute) / 60 in decimal arithmetic and rounded
    half to even to 2 decimals. ``fare_usd`` = fare_local x USD rate in double
    precision, rounded half to even to 4 decimals. Unknown markets or
    currencies give null fares.
    """
    tariffs = markets.select("market_id", "currency", "base_fare_local", "per_minute_local").join(
        usd_rates.select("currency", "usd_per_unit"), "currency", "left"
    )
    numerator = F.col("base_fare_local") * F.lit(60) + F.col("duration_sec").cast(
        "decimal(20,0)"
    ) * F.col("per_minute_local")
    fare_local = F.when(
        F.col("usd_per_unit").isNotNull(), F.bround(numerator / F.lit(60), 2).cast(MONEY)
    )
    priced = rides.select("ride_id", "market_id", "duration_sec").join(
        tariffs, "market_id", "left"
    )
    return priced.select(
        "ride_id", "market_id", "duration_sec",
        fare_local.alias("fare_local"),
        rnd(fare_local.cast("double") * F.col("usd_per_unit"), 4).cast(MONEY).alias("fare_usd"),
    )


def pseudonymize_ids(df: DataFrame, column: str = "user_id", prefix: str = "user",
                     out_col: str = "pseudonym") -> DataFrame:
    """Add the first 16 lower-case hex digits of SHA-256(prefix + '-' + id)."""
    digest = F.sha2(F.concat(F.lit(f"{prefix}-"), F.col(column).cast("string")), 256)
    return df.withColumn(out_col, F.substring(digest, 1, 16))


# Demand weight of each UTC start hour: morning and evening peaks, lunch,
# and the night hours 22:00 to 05:59.
PEAK_HOURS = (7, 8, 9, 17, 18, 19, 20)
LUNCH_HOURS = (12, 13, 14)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
PEAK_WEIGHT, LUNCH_WEIGHT, NIGHT_WEIGHT, BASE_WEIGHT = 2.5, 1.5, 0.3, 1.0


def tag_demand_periods(rides: DataFrame, period_start: DateLike) -> DataFrame:
    """Hour demand weight, weekend flag and period week of each ride.

    ``period_week`` = floor(days since ``period_start`` / 7) + 1, so the first
    seven days are week 1 and earlier dates give week 0 or less.
    """
    hour = utc_hour("started_at")
    weight = (
        F.when(hour.isin(*PEAK_HOURS), F.lit(PEAK_WEIGHT))
        .when(hour.isin(*LUNCH_HOURS), F.lit(LUNCH_WEIGHT))
        .when(hour.isin(*NIGHT_HOURS), F.lit(NIGHT_WEIGHT))
        .otherwise(F.lit(BASE_WEIGHT))
    )
    days = F.datediff(F.col("ride_date"), lit_date(period_start))
    return rides.select(
        "ride_id", "started_at", "ride_date",
        weight.alias("hour_weight"),
        F.dayofweek("ride_date").isin(1, 7).alias("is_weekend"),
        (F.floor(days / F.lit(7)) + 1).cast("int").alias("period_week"),
    )
