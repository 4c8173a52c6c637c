"""Nightly export: every business query for the run date, saved as CSV with control totals.

Queries on marts read saved marts. Rows are counted and summed while they are written, so each
query runs once. A rerun for the same date replaces its files.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.functions.exprs import DateLike, as_date
from fleetpulse.plans import catalog
from fleetpulse.session import fresh_dir, run_together
from fleetpulse.sources.raw import export_csv
from fleetpulse.sources.tables import MART_NAMES, FleetTables
from fleetpulse.sources.warehouse import Warehouse

BUSINESS_QUERIES = (
    "daily_active_users", "avg_ride_duration_by_zone", "revenue_per_scooter", "churn_proxy",
    "peak_hours", "maintenance_downtime", "cross_market_benchmark", "top_zones_by_revenue",
    "utilization_by_market", "rebalancing_priorities", "wow_revenue_change",
    "user_segment_breakdown", "idle_fleet_by_zone", "revenue_decomposition", "high_downtime_scooters",
)


def _export(result: DataFrame, path: str, name: str) -> list[tuple]:
    """Write one result as a single CSV file; return its control totals."""
    numeric = [f.name for f in result.schema.fields if isinstance(f.dataType, T.NumericType)]
    seen = Observation()
    totals = [F.sum(F.col(c)).cast("double").alias(c) for c in numeric]
    # One file each: the results are reports, bounded by days, zones and cities.
    export_csv(result.observe(seen, F.count(F.lit(1)).alias("_rows"), *totals).coalesce(1), path)
    found = seen.get
    return [(name, c, found["_rows"], found[c]) for c in numeric]


def export_catalog(tables: FleetTables, spark: SparkSession, out_dir: str, run_date: DateLike) -> DataFrame:
    """Run all business queries for ``run_date``; return ``query, column_name, row_count, control_total``.

    The files are in ``<out_dir>/run_date=<date>/<query>``.
    """
    folder = f"{out_dir.rstrip('/')}/run_date={as_date(run_date)}"
    jobs = [
        partial(_export, catalog.run_query(spark, tables, name, run_date=run_date), f"{folder}/{name}", name)
        for name in BUSINESS_QUERIES
    ]
    rows = [row for found in run_together(spark, *jobs) for row in found]
    return spark.createDataFrame(
        rows, "query string, column_name string, row_count bigint, control_total double"
    )


def catalog_nightly_export(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, run_date: DateLike = "2024-03-28"
) -> DataFrame:
    """The nightly export over a source folder, whose marts are saved first."""
    tables = FleetTables.load(spark, source_dir)
    wh = Warehouse(spark, fresh_dir(spark, "nightly-marts"))
    run_together(spark, *[partial(wh.replace, getattr(tables, m), f"mv_{m}") for m in MART_NAMES])
    saved = FleetTables(spark, source_dir, **{m: wh.read(f"mv_{m}") for m in MART_NAMES})
    return export_catalog(saved, spark, out_dir or fresh_dir(spark, "nightly-export"), run_date)
