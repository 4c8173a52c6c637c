"""The daily batch: raw files -> dimensions -> staging -> facts -> marts -> checks.

Everything runs as Spark jobs inside one application; rows never pass
through the Spark driver. Readers see the result of a run all at once, when its
last table is written: a run that stops before leaves every table as it was.
With ``strict=True`` the quality checks run on the staged rows first and a
failure publishes nothing. A run can be published as a named release, to which
readers can be sent back after a bad load.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators import marts as M
from fleetpulse.operators.quality import DataQualityError, dq_report, failed_checks
from fleetpulse.session import fresh_dir, run_together
from fleetpulse.sources import raw
from fleetpulse.sources.schemas import FACT_DATE_COLUMN
from fleetpulse.sources.warehouse import (
    DIMENSION_OF_SOURCE,
    FACT_OF_SOURCE,
    MARTS,
    STAGING_OF_SOURCE,
    TABLES,
    Warehouse,
)

log = logging.getLogger(__name__)

_COUNT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


def _warehouse(spark: SparkSession, warehouse_dir: str | None, purpose: str) -> Warehouse:
    return Warehouse(spark, warehouse_dir or fresh_dir(spark, purpose))


def init_warehouse(
    spark: SparkSession, markets: DataFrame, wh: Warehouse, tables=tuple(TABLES)
) -> DataFrame:
    """Create every missing table (of ``tables``), empty, with its schema;
    seed the market dimension from ``markets`` only when it is missing or
    empty. Returns the market dimension."""
    for name in tables:
        if name != "dim_market":
            wh.create_if_missing(name)
    if not wh.exists("dim_market") or wh.read("dim_market").isEmpty():
        wh.replace(markets, "dim_market")
    return wh.read("dim_market")


def load_dimensions(spark: SparkSession, raw_dir: str, wh: Warehouse) -> DataFrame:
    """Replace the zone, scooter and rider tables from their raw files.

    A missing file is skipped with a warning and its table keeps its rows; a
    file with only a header empties its table. Returns ``table_name,
    row_count`` as held after the load.
    """
    rows = []
    for source in raw.RAW_DIMENSIONS:
        table = DIMENSION_OF_SOURCE[source]
        df = raw.read_raw_table(spark, raw_dir, source)
        if df is None:
            log.warning("no raw %s file in %s; %s keeps its rows", source, raw_dir, table)
            wh.create_if_missing(table)
            rows.append((source, wh.read(table).count()))
        else:
            seen = Observation(f"loaded_{source}")
            wh.replace(df.observe(seen, F.count(F.lit(1)).alias("rows")), table)
            rows.append((source, int(seen.get["rows"])))
    return spark.createDataFrame(rows, _COUNT_SCHEMA)


def load_staging(spark: SparkSession, raw_dir: str, wh: Warehouse) -> DataFrame:
    """Validate the raw fact files, then replace the three staging tables.

    Nothing is filtered or deduplicated. Row counts are observed while the
    rows are written, so the files are read once.
    """
    raw.validate_raw_files(spark, raw_dir)
    rows = []
    for source in raw.RAW_FACTS:
        df = raw.read_raw_table(spark, raw_dir, source)
        seen = Observation(f"staged_{source}")
        wh.replace(df.observe(seen, F.count(F.lit(1)).alias("rows")), STAGING_OF_SOURCE[source])
        rows.append((STAGING_OF_SOURCE[source], int(seen.get["rows"])))
    return spark.createDataFrame(rows, _COUNT_SCHEMA)


def promote_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Full refresh of the three facts from staging, partitioned by date.

    Returns ``table_name, partition_date, row_count`` for each date that holds
    rows, read back from the written facts.
    """
    run_together(wh.spark, *[
        partial(wh.replace_in_order, wh.read(STAGING_OF_SOURCE[source]), fact)
        for source, fact in FACT_OF_SOURCE.items()
    ])
    return fact_partition_counts(wh)


def fact_partition_counts(wh: Warehouse) -> DataFrame:
    parts = [
        wh.read(fact)
        .groupBy(F.col(FACT_DATE_COLUMN[source]).alias("partition_date"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(fact).alias("table_name"), "partition_date", "row_count")
        for source, fact in FACT_OF_SOURCE.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_marts(wh: Warehouse) -> None:
    """Rebuild the three daily marts from the facts."""
    rides, status, repairs = (wh.read(FACT_OF_SOURCE[s]) for s in raw.RAW_FACTS)
    run_together(
        wh.spark,
        partial(wh.replace, M.daily_zone_kpi(rides), "mv_daily_zone_kpi"),
        partial(wh.replace, M.fleet_idle_hours(status), "mv_fleet_idle_hours"),
        partial(wh.replace, M.market_daily_summary(rides, repairs), "mv_market_daily_summary"),
    )


def _facts(wh: Warehouse, names: dict[str, str]) -> dict[str, DataFrame]:
    return {source: wh.read(table) for source, table in names.items()}


def run_full_etl(
    spark: SparkSession, raw_dir: str, wh: Warehouse, strict: bool = False
) -> DataFrame:
    """Validate, load dimensions and facts, rebuild marts and return the
    quality report over the loaded facts.

    In strict mode the raw facts are first staged into a scratch folder and
    checked there; on failure ``DataQualityError`` is raised before any table
    of ``wh`` is touched.
    """
    raw.validate_raw_files(spark, raw_dir)
    checked = None
    if strict:
        checked = Warehouse(spark, fresh_dir(spark, "staged-check"))
        load_staging(spark, raw_dir, checked)
        staged = dq_report(_facts(checked, STAGING_OF_SOURCE)).collect()  # five rows
        failures = failed_checks(staged)
        if failures:
            raise DataQualityError(f"quality checks failed, nothing published: {failures}")
    markets = raw.read_raw_table(spark, raw_dir, "markets")
    with wh.all_at_once():
        if markets is not None:
            # Every other table this run needs is written below in full.
            init_warehouse(spark, markets, wh, tables=("anomaly_log",))
        load_dimensions(spark, raw_dir, wh)
        if checked is None:
            load_staging(spark, raw_dir, wh)
        else:
            for table in STAGING_OF_SOURCE.values():
                wh.replace(checked.read(table), table)
        promote_facts(spark, wh)
        refresh_marts(wh)
    return dq_report(_facts(wh, FACT_OF_SOURCE))


def publish_release(
    spark: SparkSession, raw_dir: str, wh: Warehouse, release: str, strict: bool = False
) -> DataFrame:
    """Run the daily batch and publish its tables as a named release.

    Publishing a name again replaces that release. Returns the quality report.
    """
    report = run_full_etl(spark, raw_dir, wh, strict)
    wh.publish(release)
    return report


def release_contents(wh: Warehouse) -> DataFrame:
    """Rows per table that a reader of each release gets, and which release is current."""
    tables = {**{t: t for t in (*DIMENSION_OF_SOURCE.values(), *FACT_OF_SOURCE.values())},
              **{m: m.removeprefix("mv_") for m in MARTS}}
    parts = []
    for release in wh.version()["releases"]:
        then = wh.snapshot(release)
        for table, label in tables.items():
            rows = then.read(table).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(rows.select(
                F.lit(release).alias("release"), F.lit(label).alias("table_name"), "row_count",
                F.lit(release == wh.version()["release"]).alias("is_current"),
            ))
    return reduce(DataFrame.unionByName, parts)


def daily_fleet_etl(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """The daily batch over a folder of raw files. Without a warehouse folder
    it writes into a fresh one under the session's shared scratch folder."""
    return run_full_etl(spark, raw_dir, _warehouse(spark, warehouse_dir, "etl"), strict)


def validate_raw_files(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw-file check of the daily batch, as a report table."""
    return raw.validate_raw_files(spark, raw_dir)


def load_dimensions_job(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return load_dimensions(spark, raw_dir, _warehouse(spark, warehouse_dir, "dimensions"))


def load_staging_job(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    return load_staging(spark, raw_dir, _warehouse(spark, warehouse_dir, "staging"))


def promote_facts_job(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the raw fact files, then promote them to the partitioned facts."""
    wh = _warehouse(spark, warehouse_dir, "facts")
    load_staging(spark, raw_dir, wh)
    return promote_facts(spark, wh)


def init_warehouse_job(
    spark: SparkSession, raw_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialise a warehouse, seeding markets from the raw markets file."""
    wh = _warehouse(spark, warehouse_dir, "init")
    return init_warehouse(spark, raw.read_raw_table(spark, raw_dir, "markets"), wh)


def export_table_csv(
    spark: SparkSession, source_dir: str, table: str = "rides", out_dir: str | None = None
) -> DataFrame:
    """Export a source table as CSV and return the files read back as text."""
    from fleetpulse.sources.tables import read_source_table

    path = out_dir or fresh_dir(spark, f"export-{table}")
    raw.export_csv(read_source_table(spark, source_dir, table), path)
    return raw.read_exported_csv(spark, path)


# Cross-check statements (DuckDB, over the raw tables registered under their
# names) for what the jobs above return when run on a folder of raw files.

VALIDATE_RAW_FILES_SQL = """
SELECT 'rides' AS table_name, true AS present, CAST([] AS VARCHAR[]) AS missing_columns, true AS ok
UNION ALL SELECT 'scooter_status', true, CAST([] AS VARCHAR[]), true
UNION ALL SELECT 'maintenance', true, CAST([] AS VARCHAR[]), true
"""
LOAD_DIMENSIONS_SQL = """
SELECT 'zones' AS table_name, count(*) AS row_count FROM zones
UNION ALL SELECT 'scooters', count(*) FROM scooters
UNION ALL SELECT 'riders', count(*) FROM riders
"""
LOAD_STAGING_SQL = """
SELECT 'stg_rides' AS table_name, count(*) AS row_count FROM rides
UNION ALL SELECT 'stg_scooter_status', count(*) FROM scooter_status
UNION ALL SELECT 'stg_maintenance', count(*) FROM maintenance
"""
PROMOTE_FACTS_SQL = """
SELECT 'fact_rides' AS table_name, ride_date AS partition_date, count(*) AS row_count
FROM rides GROUP BY ride_date
UNION ALL SELECT 'fact_scooter_status', snapshot_date, count(*) FROM scooter_status
GROUP BY snapshot_date
UNION ALL SELECT 'fact_maintenance', event_date, count(*) FROM maintenance GROUP BY event_date
"""
INIT_WAREHOUSE_SQL = "SELECT * FROM markets"
