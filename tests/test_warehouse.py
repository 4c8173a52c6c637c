"""Versions of the warehouse, corrected and merged loads, stale marts and the nightly export."""

from __future__ import annotations

import datetime as dt
import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions.exprs import utc_date
from fleetpulse.operators import marts as M
from fleetpulse.plans import etl, nightly, upkeep
from fleetpulse.sources.tables import FleetTables
from fleetpulse.sources.warehouse import TABLES, Warehouse
from fleetpulse.streaming import marts as stream_marts
from tests.conftest import rows_match


def scratch() -> str:
    return tempfile.mkdtemp(prefix="fleetpulse-warehouse-")


def same_rows(a, b):
    problems = rows_match([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()])
    assert not problems, "\n".join(problems)


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return FleetTables.load(spark, sf0001)


@pytest.fixture
def loaded(spark, tables):
    """A warehouse with rides in three loads and the marts built."""
    wh = Warehouse(spark, scratch())
    day = F.dayofmonth(utc_date("ingested_at"))
    for i in range(3):
        wh.write_load(tables.rides.filter(day % 3 == i), "fact_rides", f"load-{i}")
    wh.replace(tables.maintenance, "fact_maintenance")
    wh.replace(tables.scooter_status, "fact_scooter_status")
    etl.refresh_marts(wh)
    return wh


class Stopped(Exception):
    """Raised by the tests in the middle of a job."""


def stop(*_args, **_kwargs):
    raise Stopped


def test_writers_do_not_undo_each_other(spark, tables):
    root = scratch()
    one, two = Warehouse(spark, root), Warehouse(spark, root)
    one.replace(tables.markets, "dim_market")
    two.replace(tables.zones, "dim_zone")
    with one.all_at_once():
        one.replace(tables.markets.limit(3), "dim_market")
        two.replace(tables.zones.limit(4), "dim_zone")
        assert two.read("dim_market").count() == tables.markets.count()
        assert one.read("dim_market").count() == 3
    assert two.read("dim_market").count() == 3 and one.read("dim_zone").count() == 4


def test_a_stopped_load_leaves_the_old_tables(spark, sf0001, monkeypatch):
    wh = Warehouse(spark, scratch())
    etl.run_full_etl(spark, sf0001, wh)
    before = wh.version()
    smaller = scratch()
    for name in ("markets", "zones", "scooters", "riders", "rides", "scooter_status", "maintenance"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(5).write.parquet(f"{smaller}/{name}.parquet")
    for step in ("load_dimensions", "promote_facts", "refresh_marts"):
        with monkeypatch.context() as patched:
            patched.setattr(etl, step, stop)
            with pytest.raises(Stopped):
                etl.run_full_etl(spark, smaller, wh)
        assert Warehouse(spark, wh.root).version() == wh.version() == before
    etl.publish_release(spark, smaller, wh, "small")
    assert wh.read("fact_rides").count() == 5


def test_readers_can_go_back_to_a_release(spark, tables):
    wh = Warehouse(spark, scratch())
    for name, n in (("a", 2), ("b", 3), ("b", 4)):
        with wh.all_at_once():
            wh.replace(tables.markets.limit(n), "dim_market")
            wh.replace(tables.rides.limit(n), "fact_rides")
        wh.publish(name)
    reader = wh.snapshot()
    wh.go_back("a")
    assert wh.read("dim_market").count() == wh.read("fact_rides").count() == 2
    assert reader.read("fact_rides").count() == wh.snapshot("b").read("fact_rides").count() == 4
    counts = {(r.release, r.table_name): (r.row_count, r.is_current) for r in etl.release_contents(wh).collect()}
    assert counts["a", "fact_rides"] == (2, True) and counts["b", "dim_market"] == (4, False)
    assert counts["a", "daily_zone_kpi"] == (0, True)
    assert len(wh.unused_folders()) == 2  # of the replaced release
    with pytest.raises(RuntimeError):
        reader.replace(tables.markets, "dim_market")


def test_merged_files_keep_rows_and_loads(spark, tables, loaded, monkeypatch):
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "change", stop)
        with pytest.raises(Stopped):
            upkeep.compact_facts(loaded)
    same_rows(loaded.read("fact_rides"), tables.rides)
    report = upkeep.compact_facts(loaded)
    rides = report.filter("table_name = 'fact_rides'")
    counts = tables.rides.groupBy("ride_date").count()
    same_rows(rides.select("partition_date", "row_count"), counts)
    assert {r.files_after for r in rides.collect()} == {1} and rides.agg(F.max("files_before")).first()[0] > 1
    same_rows(loaded.read("fact_rides"), tables.rides)
    again = upkeep.compact_facts(loaded)
    assert again.filter("files_before != files_after").isEmpty()
    # A load delivered again replaces its rows in the merged files.
    day = F.dayofmonth(utc_date("ingested_at"))
    loaded.write_load(tables.rides.filter(day % 3 == 1), "fact_rides", "load-1")
    same_rows(loaded.read("fact_rides"), tables.rides)


def test_large_dates_keep_several_files(spark, tables, loaded):
    size = loaded.files("fact_rides").agg(F.sum("bytes")).first()[0]
    report = upkeep.compact_facts(loaded, ("fact_rides",), size // 200).collect()
    assert all(r.files_after <= r.files_before for r in report)
    same_rows(loaded.read("fact_rides"), tables.rides)


def test_reconciliation_refreshes_stale_dates_once(spark, tables, loaded):
    assert upkeep.stale_marts(loaded).isEmpty()
    late = tables.rides.filter("ride_date = '2024-02-10' and market_id = 1").limit(2)
    loaded.write_load(late, "fact_rides", "late")
    loaded.write_load(tables.maintenance.filter("event_date = '2024-03-02'"), "fact_maintenance", "again")
    found = {(r.mart_name, r.mart_date, r.market_id): r for r in upkeep.reconcile_marts(loaded).collect()}
    row = found["daily_zone_kpi", dt.date(2024, 2, 10), 1]
    assert row.fact_count == row.saved_count + late.count()
    assert {k[1] for k in found} <= {dt.date(2024, 2, 10), dt.date(2024, 3, 2)}
    assert upkeep.reconcile_marts(loaded).isEmpty()
    same_rows(loaded.read("mv_daily_zone_kpi"), M.daily_zone_kpi(loaded.read("fact_rides")))


def test_stream_joins_dates_that_other_loads_wrote(spark, tables):
    root = scratch()
    wh = Warehouse(spark, f"{root}/wh")
    early = F.col("ingested_at") < F.lit("2024-02-15").cast("timestamp")
    wh.write_load(tables.rides.filter(early), "fact_rides", "batch")
    tables.rides.filter(~early).coalesce(1).write.parquet(f"{root}/in/late")
    out = stream_marts.stream_daily_zone_kpi(spark, f"{root}/in/*", wh.root)
    touched = tables.rides.filter(~early).select("ride_date").distinct()
    same_rows(out, M.daily_zone_kpi(tables.rides.join(touched, "ride_date", "left_semi")))


def test_nightly_export_totals_and_files(spark, sf0001, tables):
    out = scratch()
    for _ in range(2):
        report = nightly.catalog_nightly_export(spark, sf0001, out, "2024-03-28").collect()
    totals = {(r["query"], r["column_name"]): (r["row_count"], r["control_total"]) for r in report}
    assert {q for q, _ in totals} == set(nightly.BUSINESS_QUERIES)
    days = tables.rides.filter("ride_date between '2024-02-27' and '2024-03-28'")
    riders = days.groupBy("market_id", "ride_date").agg(F.count_distinct("user_id").alias("n"))
    n, total = riders.agg(F.count("*"), F.sum("n")).first()
    assert totals["daily_active_users", "daily_active_users"] == (n, float(total))
    for query in nightly.BUSINESS_QUERIES:
        files = glob.glob(f"{out}/run_date=2024-03-28/{query}/*.csv")
        rows = next(n for (q, _), (n, _t) in totals.items() if q == query)
        assert len(files) == 1
        assert sum(1 for _ in open(files[0], encoding="utf-8")) == rows + 1


def _rides_in_three_loads(tables):
    day = F.dayofmonth(utc_date("ingested_at"))
    return [(f"load-{i}", {"rides": tables.rides.filter(day % 3 == i)}) for i in range(3)]


@pytest.mark.parametrize("in_order", [True, False])
def test_full_loads_leave_few_files_per_date(spark, in_order):
    """Rows stored by date need no shuffle; others are brought together by date first."""
    date = F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 100 if in_order else F.col("id") % 40).cast("int"))
    rows = spark.range(0, 4000, 1, 20).select(
        F.col("id").cast("string").alias("event_id"), date.alias("event_date"), F.lit(1).alias("market_id")
    )
    names = [f.name for f in TABLES["fact_maintenance"][0].fields]
    rows = rows.select("*", *[F.lit(None).alias(n) for n in names if n not in rows.columns])
    wh = Warehouse(spark, scratch())
    wh.replace_in_order(rows, "fact_maintenance")
    same_rows(wh.read("fact_maintenance").select("event_id", "event_date"), rows.select("event_id", "event_date"))
    assert wh.files("fact_maintenance").count() <= 4 * 40
