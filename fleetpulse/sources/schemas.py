"""Declared schemas of every table the jobs read or write.

Schemas are fixed and never inferred. Money is ``DECIMAL(18,4)`` so that sums
are exact and independent of row order; USD rates are doubles because they
need more than four decimals.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
DATE, TS, B = T.DateType(), T.TimestampType(), T.BooleanType()

MARKETS = _struct(
    ("market_id", I), ("country_code", S), ("city", S), ("currency", S),
    ("timezone", S), ("fleet_size_target", I), ("base_fare_local", MONEY),
    ("per_minute_local", MONEY),
)
USD_RATES = _struct(("currency", S), ("usd_per_unit", D))
ZONES = _struct(
    ("zone_id", I), ("geofence_id", S), ("market_id", I), ("zone_name", S),
    ("zone_type", S), ("center_lat", D), ("center_lon", D),
)
SCOOTERS = _struct(
    ("scooter_id", S), ("market_id", I), ("model", S), ("battery_capacity", I),
    ("deploy_date", DATE),
)
RIDERS = _struct(
    ("user_id", S), ("market_id", I), ("segment", S), ("first_ride_date", DATE),
    ("last_ride_date", DATE),
)
RIDES = _struct(
    ("ride_id", S), ("user_id", S), ("scooter_id", S), ("market_id", I),
    ("start_zone_id", I), ("end_zone_id", I), ("started_at", TS), ("ended_at", TS),
    ("distance_m", L), ("duration_sec", L), ("fare_local", MONEY), ("fare_usd", MONEY),
    ("ride_date", DATE), ("ingested_at", TS),
)
SCOOTER_STATUS = _struct(
    ("snapshot_at", TS), ("scooter_id", S), ("market_id", I), ("zone_id", I),
    ("battery_pct", I), ("status", S), ("snapshot_date", DATE), ("lat", D),
    ("lon", D), ("ingested_at", TS),
)
MAINTENANCE = _struct(
    ("event_id", S), ("scooter_id", S), ("market_id", I), ("zone_id", I),
    ("started_at", TS), ("ended_at", TS), ("downtime_hours", MONEY),
    ("issue_type", S), ("event_date", DATE), ("notes", S),
)

DAILY_ZONE_KPI = _struct(
    ("kpi_date", DATE), ("market_id", I), ("zone_id", I), ("ride_count", L),
    ("revenue_usd", MONEY), ("avg_duration_sec", D), ("avg_distance_m", D),
    ("unique_users", L), ("utilization_rate", D),
)
FLEET_IDLE_HOURS = _struct(
    ("snapshot_date", DATE), ("market_id", I), ("zone_id", I), ("total_snapshots", L),
    ("idle_snapshots", L), ("idle_hours_pct", D), ("avg_battery_pct", D),
)
MARKET_DAILY_SUMMARY = _struct(
    ("summary_date", DATE), ("market_id", I), ("total_rides", L),
    ("total_revenue_usd", MONEY), ("active_users", L), ("active_scooters", L),
    ("avg_ride_duration_sec", D), ("maintenance_events", L),
    ("maintenance_downtime_hours", MONEY),
)
ANOMALIES = _struct(
    ("anomaly_date", DATE), ("market_id", I), ("zone_id", I), ("anomaly_type", S),
    ("metric_name", S), ("metric_value", D), ("baseline_value", D), ("z_score", D),
    ("severity", S), ("details", S),
)
ANOMALY_LOG = T.StructType(ANOMALIES.fields + [T.StructField("detected_at", TS, True)])

# Running results that streams add to, so that no batch reads old fact rows again.
# ``level`` is "zone" or "market"; market rows have no zone.
RIDE_DAY_IDS = _struct(
    ("ride_date", DATE), ("level", S), ("market_id", I), ("zone_id", I), ("kind", S), ("id", S),
)
RIDE_DAY_SUMS = _struct(
    ("ride_date", DATE), ("level", S), ("market_id", I), ("zone_id", I), ("rides", L),
    ("revenue_usd", MONEY), ("duration_sec", L), ("durations", L), ("distance_m", L),
    ("distances", L), ("riders", L), ("scooters", L),
)
STATUS_DAY_SUMS = _struct(
    ("snapshot_date", DATE), ("market_id", I), ("zone_id", I), ("snapshots", L), ("idle", L),
    ("battery_pct", L), ("batteries", L),
)
# The anomaly log while data still arrives: the deliveries that logged and ended an entry.
ANOMALY_HISTORY = T.StructType(
    ANOMALIES.fields + [T.StructField("logged_on", DATE), T.StructField("withdrawn_on", DATE)]
)

# The input tables by name, as delivered in a source folder.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "markets": MARKETS,
    "usd_rates": USD_RATES,
    "zones": ZONES,
    "scooters": SCOOTERS,
    "riders": RIDERS,
    "rides": RIDES,
    "scooter_status": SCOOTER_STATUS,
    "maintenance": MAINTENANCE,
}

# Date column of each fact, used for partitioning and incremental refreshes.
FACT_DATE_COLUMN = {
    "rides": "ride_date",
    "scooter_status": "snapshot_date",
    "maintenance": "event_date",
}

# Columns a raw fact file must carry. Arrival stamps and technician notes are
# optional in raw files.
OPTIONAL_RAW_COLUMNS = ("ingested_at", "notes")


def required_raw_columns(table: str) -> list[str]:
    return [f.name for f in SOURCE_SCHEMAS[table].fields if f.name not in OPTIONAL_RAW_COLUMNS]
