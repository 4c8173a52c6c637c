"""The weekly report job: market summary, one country's zone heat table and
rebalancing sheets for several countries, written under the report week.

Outputs live under ``<reports_dir>/week=<run_date>/``; a rerun overwrites
that week's folders and leaves other weeks alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.exprs import DateLike, as_date
from fleetpulse.operators import reports as R
from fleetpulse.session import fresh_dir
from fleetpulse.sources.tables import FleetTables

REPORT_COUNTRIES = ("PT", "CO", "VN")


def write_weekly_report(
    tables: FleetTables,
    reports_dir: str,
    run_date: DateLike,
    heatmap_country: str = "PT",
    countries: Sequence[str] = REPORT_COUNTRIES,
    days: int = 7,
    limit: int = 20,
) -> DataFrame:
    """Write the week's three report tables and return the rebalancing rows."""
    run = as_date(run_date)
    week_dir = f"{reports_dir.rstrip('/')}/week={run.isoformat()}"
    summary = R.report_market_summary(tables.market_daily_summary, tables.markets, run, days)
    summary.coalesce(1).write.mode("overwrite").parquet(f"{week_dir}/market_summary")
    heatmap = R.report_zone_heatmap(
        tables.daily_zone_kpi, tables.zones, tables.markets, heatmap_country, run, days
    )
    heat = R.report_heat_scale(heatmap, "revenue_usd")
    heat.coalesce(1).write.mode("overwrite").parquet(f"{week_dir}/zone_heatmap")
    sheets = R.rebalancing_sheets(
        tables.rebalancing_score, tables.markets, list(countries), run - dt.timedelta(days=1), limit
    )
    (
        sheets.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("country_code")
        .parquet(f"{week_dir}/rebalancing")
    )
    return tables.markets.sparkSession.read.parquet(f"{week_dir}/rebalancing").select(
        "country_code", "zone_name", "zone_type", "center_lat", "center_lon", "idle_pct",
        "daily_rides", "rebalancing_score", "action",
    )


def weekly_market_report(
    spark: SparkSession,
    source_dir: str,
    reports_dir: str | None = None,
    run_date: DateLike = dt.date(2024, 4, 1),
    countries: Sequence[str] = REPORT_COUNTRIES,
) -> DataFrame:
    """The weekly report over a source folder; writes into ``reports_dir`` (a
    fresh folder under the shared scratch folder when none is given)."""
    out = reports_dir or fresh_dir(spark, "weekly-report")
    return write_weekly_report(FleetTables.load(spark, source_dir), out, run_date, countries=countries)
