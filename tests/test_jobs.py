"""Jobs that write: raw-file checks, the daily batch, incremental refreshes,
streams and the anomaly log. Run on the smallest table set."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F
from fleetpulse.operators import marts as M
from fleetpulse.operators.quality import DataQualityError
from fleetpulse.plans import catalog, etl, weekly
from fleetpulse.sources import raw
from fleetpulse.sources.schemas import SCOOTER_STATUS
from fleetpulse.sources.tables import FleetTables, read_source_table
from fleetpulse.sources.warehouse import Warehouse
from fleetpulse.streaming import ingest
from fleetpulse.streaming import marts as stream_marts
from tests.conftest import rows_match


def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetpulse-job-")


def same_rows(a, b):
    problems = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return FleetTables.load(spark, sf0001)


# ---------------------------------------------------------------- raw files


def test_status_csv_binds_by_header_name(spark, sf0001):
    path = scratch() + "/scooter_status.csv"
    status = read_source_table(spark, sf0001, "scooter_status")
    cols = [f.name for f in SCOOTER_STATUS.fields if f.name not in ("lat", "lon")]
    raw.export_csv(status.select(*cols, "lat", "lon"), path)
    back = raw.read_raw_csv(spark, path, "scooter_status")
    same_rows(back, status)


def test_unparsable_date_fails_the_load(spark):
    path = scratch() + "/bad.csv"
    with open(path, "w") as fh:  # a made-up row with a broken date
        fh.write("snapshot_at,scooter_id,market_id,zone_id,battery_pct,status,snapshot_date,lat,lon\n")
        fh.write("2024-01-01T00:00:00Z,S-1,1,1,50,available,2024-13-45,1.0,2.0\n")
    with pytest.raises(Exception, match="unparsable"):
        raw.read_raw_csv(spark, path, "scooter_status").collect()


def test_validation_names_missing_file_and_columns(spark, sf0001):
    folder = scratch()
    with pytest.raises(FileNotFoundError, match="rides"):
        raw.validate_raw_files(spark, folder)
    rides = read_source_table(spark, sf0001, "rides")
    for table in raw.RAW_FACTS:
        df = read_source_table(spark, sf0001, table)
        if table == "rides":
            df = rides.drop("fare_usd")
        raw.export_csv(df.limit(5), f"{folder}/{table}.csv")
    with pytest.raises(ValueError, match="fare_usd"):
        raw.validate_raw_files(spark, folder)
    report = {r.table_name: (r.present, list(r.missing_columns), r.ok)
              for r in raw.raw_file_report(spark, folder).collect()}
    assert report["rides"] == (True, ["fare_usd"], False)
    assert report["maintenance"] == (True, [], True)


# ------------------------------------------------------------ daily batch


def test_daily_etl_loads_as_given_and_is_idempotent(spark, sf0001, tables):
    wh_dir = scratch()
    report = {(r.check, r.table_name): r.value for r in etl.daily_fleet_etl(spark, sf0001, wh_dir).collect()}
    wh = Warehouse(spark, wh_dir)
    assert report[("row_count", "rides")] == tables.rides.count()
    same_rows(wh.read("mv_daily_zone_kpi"), M.daily_zone_kpi(tables.rides))
    same_rows(wh.read("mv_market_daily_summary"), tables.market_daily_summary)
    first = wh.read("fact_rides").count()
    etl.daily_fleet_etl(spark, sf0001, wh_dir)
    assert wh.read("fact_rides").count() == first
    same_rows(wh.read("mv_fleet_idle_hours"), tables.fleet_idle_hours)


def test_strict_mode_publishes_nothing_on_failure(spark, sf0001, tables):
    wh_dir = scratch()
    dup = tables.rides.filter(F.col("ride_id").isNotNull()).limit(3)
    folder = scratch()
    for name in ("markets", "zones", "scooters", "riders", "scooter_status", "maintenance"):
        read_source_table(spark, sf0001, name).write.parquet(f"{folder}/{name}.parquet")
    tables.rides.unionByName(dup).unionByName(dup).write.parquet(f"{folder}/rides.parquet")
    with pytest.raises(DataQualityError):
        etl.daily_fleet_etl(spark, folder, wh_dir, strict=True)
    assert not Warehouse(spark, wh_dir).exists("fact_rides")


def test_init_seeds_markets_only_when_empty(spark, tables):
    wh = Warehouse(spark, scratch())
    etl.init_warehouse(spark, tables.markets, wh)
    assert wh.read("dim_market").count() == tables.markets.count()
    etl.init_warehouse(spark, tables.markets.limit(2), wh)
    assert wh.read("dim_market").count() == tables.markets.count()
    assert wh.exists("anomaly_log") and wh.read("anomaly_log").isEmpty()


def test_missing_dimension_file_keeps_old_rows(spark, sf0001, tables):
    wh = Warehouse(spark, scratch())
    etl.load_dimensions(spark, sf0001, wh)
    folder = scratch()
    tables.zones.limit(0).write.parquet(f"{folder}/zones.parquet")
    counts = {r.table_name: r.row_count for r in etl.load_dimensions(spark, folder, wh).collect()}
    assert counts == {"zones": 0, "scooters": tables.scooters.count(), "riders": tables.riders.count()}


# ------------------------------------------------------------ incremental


def _by_arrival(df, col="ingested_at"):
    days = [r[0] for r in df.select(F.to_date(col).alias("d")).distinct().orderBy("d").collect()]
    return days


# --------------------------------------------------------------- streaming


def _landing(df, folder, lo, hi):
    d = F.to_date("ingested_at")
    df.filter((d >= F.lit(lo)) & (d < F.lit(hi))).coalesce(1).write.parquet(f"{folder}/{lo}")


def test_ingest_survives_restart_and_replay(spark, tables):
    root = scratch()
    _landing(tables.rides, f"{root}/in", dt.date(2000, 1, 1), dt.date(2024, 2, 1))
    ingest.ingest_available(spark, "rides", f"{root}/in/*", f"{root}/fact", f"{root}/ck", 1)
    commits = f"{root}/ck/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")  # forget the last commit: the batch runs again
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    ingest.ingest_available(spark, "rides", f"{root}/in/*", f"{root}/fact", f"{root}/ck", 1)
    _landing(tables.rides, f"{root}/in", dt.date(2024, 2, 1), dt.date(2100, 1, 1))
    ingest.ingest_available(spark, "rides", f"{root}/in/*", f"{root}/fact", f"{root}/ck", 1)
    same_rows(ingest.read_fact(spark, "rides", f"{root}/fact"), tables.rides)


def test_stream_mart_counts_a_rider_once_across_batches(spark, tables):
    root = scratch()
    _landing(tables.rides, f"{root}/in", dt.date(2000, 1, 1), dt.date(2024, 2, 1))
    _landing(tables.rides, f"{root}/in", dt.date(2024, 2, 1), dt.date(2100, 1, 1))
    out = stream_marts.stream_daily_zone_kpi(spark, f"{root}/in/*", f"{root}/wh", 1)
    same_rows(out, M.daily_zone_kpi(tables.rides))
    # The other ride mart of the same warehouse shares the stream, whatever its batch size.
    summary = stream_marts.stream_market_daily_summary(spark, f"{root}/in/*", f"{root}/wh", 2)
    assert summary.filter(F.col("maintenance_events") != 0).isEmpty()
    batch = tables.market_daily_summary.select("summary_date", "market_id", "total_rides", "active_users")
    same_rows(summary.select(batch.columns), batch)
    assert Warehouse(spark, f"{root}/wh").read("fact_rides").count() == tables.rides.count()


def test_idle_stream_equals_batch(spark, tables):
    root = scratch()
    _landing(tables.scooter_status, f"{root}/in", dt.date(2000, 1, 1), dt.date(2100, 1, 1))
    out = stream_marts.stream_fleet_idle_hours(spark, f"{root}/in/*", f"{root}/wh")
    same_rows(out, tables.fleet_idle_hours)


# ------------------------------------------------------------- anomaly log


# --------------------------------------------------------------- catalogue


def test_run_query_by_prefix_with_typed_parameters(spark, sf0001):
    from fleetpulse.plans import catalog

    by_prefix = catalog.run_query(spark, sf0001, "revenue_per", date_from="2024-03-01",
                                  date_to=dt.date(2024, 3, 31))
    direct = catalog.revenue_per_scooter(spark, sf0001, "2024-03-01", "2024-03-31")
    same_rows(by_prefix, direct)
    # "rebalancing_priorities" sorts before "rebalancing_priorities_all_cities".
    assert catalog.run_query(spark, sf0001, "rebalancing_pri").columns[0] == "city"
    with pytest.raises(TypeError):
        catalog.run_query(spark, sf0001, "peak_hours", market_code="PT")
    with pytest.raises(KeyError):
        catalog.run_query(spark, sf0001, "no_such_query")


def test_user_sql_binds_named_parameters(spark, sf0001, tables):
    from fleetpulse.plans import catalog

    df = catalog.run_sql(
        spark, sf0001,
        "SELECT market_id, sum(ride_count) AS rides FROM daily_zone_kpi "
        "WHERE kpi_date BETWEEN :lo AND :hi GROUP BY market_id",
        lo=dt.date(2024, 2, 1), hi=dt.date(2024, 2, 29),
    )
    want = (tables.rides.filter(F.col("ride_date").between(F.lit(dt.date(2024, 2, 1)), F.lit(dt.date(2024, 2, 29))))
            .groupBy("market_id").agg(F.count(F.lit(1)).alias("rides")))
    same_rows(df, want)


# ------------------------------------------------- saved marts and exports


def test_saved_marts_are_read_not_rebuilt(spark, sf0001, tables):
    wh = Warehouse(spark, scratch())
    for name in ("daily_zone_kpi", "market_daily_summary"):
        wh.replace(getattr(tables, name), f"mv_{name}")
    wh.replace(tables.markets, "dim_market")
    saved = FleetTables.from_warehouse(wh)
    for query in (catalog.utilization_by_market, catalog.market_utilization_kpi, catalog.report_market_summary):
        got = query(spark, saved)
        assert "fact_rides" not in got._jdf.queryExecution().toString()
        same_rows(got, query(spark, sf0001))


def test_exported_text_reads_back_unchanged(spark):
    values = [" a ", "", None, 'say "x", y', "two\nlines", "é"]
    df = spark.createDataFrame(list(enumerate(values)), "id int, t string")
    path = scratch()
    raw.export_csv(df, path)
    back = {int(r.id): r.t for r in raw.read_exported_csv(spark, path).collect()}
    assert back == dict(enumerate(values))


def test_weekly_heat_table_keeps_all_columns(spark, tables):
    out = scratch()
    weekly.write_weekly_report(tables, out, "2024-04-01")
    heat = spark.read.parquet(f"{out}/week=2024-04-01/zone_heatmap")
    assert heat.columns == ["zone_name", "zone_type", "rides", "revenue_usd", "utilization", "heat"]
