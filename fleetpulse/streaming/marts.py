"""Incremental marts kept current by Structured Streaming.

Each micro-batch is handled in ``foreachBatch``. Its rows are added to the fact and,
for the dates they touch, to running results: sums per zone and market, and the riders
and scooters seen so far. The marts of those dates follow from the running results, so
no batch reads old fact rows again, and a rider seen in two batches counts once.

A batch changes the warehouse in one step, together with the number of the last batch
applied. A batch delivered again after a failure is recognised by its number; one that
stopped half-way left nothing behind.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.functions.exprs import money_sum
from fleetpulse.session import run_together
from fleetpulse.sources.schemas import FACT_DATE_COLUMN
from fleetpulse.sources.warehouse import FACT_OF_SOURCE, Warehouse
from fleetpulse.streaming.ingest import landing_stream

_RIDE_KEY = ["ride_date", "level", "market_id", "zone_id"]
_STATUS_KEY = ["snapshot_date", "market_id", "zone_id"]


def _add_rides(wh: Warehouse, rides: DataFrame, dates: list[dt.date]) -> None:
    """Add rides to the running results of their dates and renew both ride marts."""
    places = F.array(
        F.struct(F.lit("zone").alias("level"), F.col("start_zone_id").alias("zone_id")),
        F.struct(F.lit("market").alias("level"), F.lit(None).cast("int").alias("zone_id")),
    )
    placed = rides.select("*", F.inline(places))
    ids = F.array(
        F.struct(F.lit("rider").alias("kind"), F.col("user_id").alias("id")),
        F.struct(F.lit("scooter").alias("kind"), F.col("scooter_id").alias("id")),
    )
    seen = placed.select(*_RIDE_KEY, F.inline(ids)).filter("id is not null").distinct()
    before = wh.read_dates("ride_day_ids", dates).alias("before")
    same = [seen[c].eqNullSafe(F.col(f"before.{c}")) for c in seen.columns]
    new_ids = wh.append(seen.join(before, same, "left_anti"), "ride_day_ids")

    none = F.lit(0).cast("long")
    sums = placed.groupBy(*_RIDE_KEY).agg(
        F.count(F.lit(1)).alias("rides"),
        money_sum("fare_usd").alias("revenue_usd"),
        F.coalesce(F.sum("duration_sec"), none).alias("duration_sec"),
        F.count("duration_sec").alias("durations"),
        F.coalesce(F.sum("distance_m"), none).alias("distance_m"),
        F.count("distance_m").alias("distances"),
        none.alias("riders"), none.alias("scooters"),
    )
    counted = new_ids.groupBy(*_RIDE_KEY).agg(
        F.count_if(F.col("kind") == "rider").alias("riders"),
        F.count_if(F.col("kind") == "scooter").alias("scooters"),
    )
    parts = wh.read_dates("ride_day_sums", dates).unionByName(sums)
    parts = parts.unionByName(counted, allowMissingColumns=True)
    measures = [c for c in parts.columns if c not in _RIDE_KEY]
    totals = parts.groupBy(*_RIDE_KEY).agg(*[F.sum(c).alias(c) for c in measures])
    wh.overwrite_dates(totals, "ride_day_sums", dates)

    totals = wh.read_dates("ride_day_sums", dates)
    zones = totals.filter("level = 'zone'").select(
        F.col("ride_date").alias("kpi_date"), "market_id", "zone_id",
        F.col("rides").alias("ride_count"), "revenue_usd",
        F.try_divide("duration_sec", "durations").alias("avg_duration_sec"),
        F.try_divide("distance_m", "distances").alias("avg_distance_m"),
        F.col("riders").alias("unique_users"),
        (F.col("rides") / F.greatest("scooters", F.lit(1))).alias("utilization_rate"),
    )
    # Repair columns stay 0 until the batch refresh rebuilds the mart.
    markets = totals.filter("level = 'market'").select(
        F.col("ride_date").alias("summary_date"), "market_id",
        F.col("rides").alias("total_rides"), F.col("revenue_usd").alias("total_revenue_usd"),
        F.col("riders").alias("active_users"), F.col("scooters").alias("active_scooters"),
        F.try_divide("duration_sec", "durations").alias("avg_ride_duration_sec"),
        F.lit(0).alias("maintenance_events"), F.lit(0).alias("maintenance_downtime_hours"),
    )
    run_together(
        wh.spark,
        partial(wh.overwrite_dates, zones, "mv_daily_zone_kpi", dates),
        partial(wh.overwrite_dates, markets, "mv_market_daily_summary", dates),
    )


def _add_snapshots(wh: Warehouse, status: DataFrame, dates: list[dt.date]) -> None:
    """Add snapshots to the running results of their dates and renew the idle mart."""
    sums = status.groupBy(*_STATUS_KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("status") == "available").alias("idle"),
        F.sum("battery_pct").alias("battery_pct"),
        F.count("battery_pct").alias("batteries"),
    )
    parts = wh.read_dates("status_day_sums", dates).unionByName(sums)
    measures = [c for c in parts.columns if c not in _STATUS_KEY]
    totals = parts.groupBy(*_STATUS_KEY).agg(*[F.sum(c).alias(c) for c in measures])
    wh.overwrite_dates(totals, "status_day_sums", dates)
    idle = wh.read_dates("status_day_sums", dates).select(
        *_STATUS_KEY,
        F.col("snapshots").alias("total_snapshots"), F.col("idle").alias("idle_snapshots"),
        (F.col("idle") / F.col("snapshots")).alias("idle_hours_pct"),
        F.try_divide("battery_pct", "batteries").alias("avg_battery_pct"),
    )
    wh.overwrite_dates(idle, "mv_fleet_idle_hours", dates)


# How each source's rows reach its marts, and the table of running sums.
_ADD = {"rides": (_add_rides, "ride_day_sums"), "scooter_status": (_add_snapshots, "status_day_sums")}


def _batch_handler(spark: SparkSession, warehouse_dir: str, source: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch's own session has adaptive planning off; the steps after the
        # append read stored rows in the user's session, which has it on.
        wh = Warehouse(spark, warehouse_dir)
        if wh.version()["marks"].get(source, -1) >= batch_id:
            return
        fact, (add, sums) = FACT_OF_SOURCE[source], _ADD[source]
        with wh.all_at_once():
            known, summed = set(wh.days(fact)), set(wh.days(sums))
            rows = wh.append(batch, fact, "stream")
            date = FACT_DATE_COLUMN[source]
            dates = sorted(r[0] for r in rows.select(date).distinct().collect())
            # Dates that other loads wrote to have no running results yet.
            unsummed = [d for d in dates if d in known and d not in summed]
            if unsummed:
                rows = rows.filter(~F.col(date).isin(unsummed)).unionByName(wh.stored(fact, unsummed))
            if dates:
                add(wh, rows, dates)
            wh.change(lambda version: version["marks"].update({source: batch_id}))

    return handle


def stream_checkpoint(warehouse_dir: str, source: str) -> str:
    """Where the stream into a fact keeps its progress: in the warehouse itself,
    so that a fact has one stream, whichever of its marts is asked for."""
    return f"{warehouse_dir.rstrip('/')}/_streams/{source}"


def start_fact_stream(
    spark: SparkSession,
    source: str,
    landing_dir: str,
    warehouse_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start landing the records of ``source`` and keeping all its marts current."""
    stream = landing_stream(spark, source, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_batch_handler(spark, warehouse_dir, source)).option(
        "checkpointLocation", stream_checkpoint(warehouse_dir, source)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def _mart_after_arrivals(spark, mart, source, landing_dir, warehouse_dir, max_files_per_trigger):
    query = start_fact_stream(spark, source, landing_dir, warehouse_dir, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return Warehouse(spark, warehouse_dir).read(mart)


def stream_daily_zone_kpi(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all rides that have arrived and return the daily zone ride mart."""
    return _mart_after_arrivals(
        spark, "mv_daily_zone_kpi", "rides", landing_dir, warehouse_dir, max_files_per_trigger
    )


def stream_fleet_idle_hours(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all snapshots that have arrived and return the daily idle-fleet mart."""
    return _mart_after_arrivals(
        spark, "mv_fleet_idle_hours", "scooter_status", landing_dir, warehouse_dir, max_files_per_trigger
    )


def stream_market_daily_summary(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process all rides that have arrived and return the daily market mart."""
    return _mart_after_arrivals(
        spark, "mv_market_daily_summary", "rides", landing_dir, warehouse_dir, max_files_per_trigger
    )
