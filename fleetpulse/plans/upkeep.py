"""Upkeep of a warehouse: find and refresh stale marts, merge small fact files."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators import marts as M
from fleetpulse.plans.incremental import refresh_idle_hours, refresh_market_summary, refresh_zone_kpi
from fleetpulse.session import fresh_dir
from fleetpulse.sources.warehouse import MARTS, TABLES, Warehouse

# Column of each mart that counts fact rows, and the function that refreshes some dates.
_COUNT = {"mv_daily_zone_kpi": "ride_count", "mv_fleet_idle_hours": "total_snapshots",
          "mv_market_daily_summary": "total_rides"}
_REFRESH = {"mv_daily_zone_kpi": refresh_zone_kpi, "mv_fleet_idle_hours": refresh_idle_hours,
            "mv_market_daily_summary": refresh_market_summary}

TARGET_FILE_BYTES = 128 * 2**20
_DATES_AT_ONCE = 31  # progress is kept after so many dates


def _differs(field: T.StructField) -> Column:
    """Whether a column differs between mart and facts, rounding noise aside."""
    saved, now = F.col(f"saved.{field.name}"), F.col(f"now.{field.name}")
    if isinstance(field.dataType, T.DoubleType):
        near = F.abs(saved - now) <= 1e-9 * F.greatest(F.abs(saved), F.abs(now))
        return ~F.coalesce(near, saved.isNull() & now.isNull())
    return ~saved.eqNullSafe(now)


def stale_marts(wh: Warehouse) -> DataFrame:
    """``mart_name, mart_date, market_id, saved_count, fact_count`` where a saved mart
    differs from its definition over the facts as they are now."""
    rides, status, repairs = (wh.read(f"fact_{t}") for t in ("rides", "scooter_status", "maintenance"))
    now = {
        "mv_daily_zone_kpi": M.daily_zone_kpi(rides),
        "mv_fleet_idle_hours": M.fleet_idle_hours(status),
        "mv_market_daily_summary": M.market_daily_summary(rides, repairs),
    }
    found = []
    for mart in MARTS:
        schema, date = TABLES[mart]
        keys = [c for c in (date, "market_id", "zone_id") if c in schema.names]
        values = [f for f in schema.fields if f.name not in keys]
        both = wh.read(mart).alias("saved").join(now[mart].alias("now"), keys, "full")
        differs = reduce(Column.__or__, map(_differs, values))
        counts = [
            F.coalesce(F.sum(f"{side}.{_COUNT[mart]}"), F.lit(0)).alias(name)
            for side, name in (("saved", "saved_count"), ("now", "fact_count"))
        ]
        found.append(
            both.groupBy(F.lit(mart.removeprefix("mv_")).alias("mart_name"), F.col(date).alias("mart_date"), "market_id")
            .agg(*counts, F.bool_or(differs).alias("stale")).filter("stale").drop("stale")
        )
    return reduce(DataFrame.unionByName, found)


def reconcile_marts(wh: Warehouse) -> DataFrame:
    """List stale mart dates as found, then refresh only those dates."""
    path = fresh_dir(wh.spark, "stale-marts")
    stale_marts(wh).write.parquet(path)
    stale = wh.spark.read.parquet(path)
    dates = stale.select("mart_name", "mart_date").distinct().collect()  # at most one row per mart and day
    with wh.all_at_once():
        for mart in MARTS:
            _REFRESH[mart](wh, sorted(d for name, d in dates if f"mv_{name}" == mart))
    return stale


def _files_per_date(wh: Warehouse, table: str) -> dict[dt.date, tuple[int, int, int]]:
    """Files, bytes and rows of each date."""
    per_date = wh.files(table).groupBy("day").agg(F.count(F.lit(1)), F.sum("bytes"), F.sum("row_count"))
    return {day: tuple(counts) for day, *counts in per_date.collect()}


def compact_facts(
    wh: Warehouse, tables: tuple[str, ...] = ("fact_rides", "fact_scooter_status"),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Merge the small files of each date towards ``target_bytes``, without changing a row.

    Rows keep their load id, so a drop delivered again still replaces itself. Readers switch
    from the old files to the merged ones at once. Returns ``table_name, partition_date,
    row_count, files_before, files_after``.
    """
    rows = []
    for table in tables:
        before = _files_per_date(wh, table)
        wanted = {day: math.ceil(size / target_bytes) for day, (_, size, _) in before.items()}
        crowded = sorted(day for day, n in wanted.items() if n < before[day][0])
        for at in range(0, len(crowded), _DATES_AT_ONCE):
            wh.merge_files(table, {day: wanted[day] for day in crowded[at : at + _DATES_AT_ONCE]})
        after = _files_per_date(wh, table)
        rows += [(table, day, after[day][2], before[day][0], after[day][0]) for day in sorted(after)]
    return wh.spark.createDataFrame(
        rows, "table_name string, partition_date date, row_count bigint, files_before bigint, files_after bigint"
    )
