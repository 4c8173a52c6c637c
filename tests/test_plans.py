"""Physical-plan properties: filters reach the Parquet scan, only needed
columns are read, no Python UDF and no cartesian product in any query."""

from __future__ import annotations

import pytest

from fleetpulse.plans import catalog
from fleetpulse.sources.tables import FleetTables
from fleetpulse.sources.warehouse import Warehouse

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(catalog.CATALOG))
def test_no_python_udf_or_cartesian_product(spark, sf001, name):
    plan = plan_text(catalog.CATALOG[name](spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_date_range_is_pushed_into_the_ride_scan(spark, sf001):
    plan = plan_text(catalog.revenue_per_scooter(spark, sf001))
    assert "GreaterThanOrEqual(ride_date,2024-02-01)" in plan
    assert "LessThanOrEqual(ride_date,2024-02-29)" in plan
    assert "ReadSchema: struct<scooter_id:string,market_id:int,fare_usd:decimal(18,4),ride_date:date>" in plan


def test_target_day_reaches_both_fact_scans(spark, sf001):
    plan = plan_text(catalog.rebalancing_priorities(spark, sf001))
    assert "EqualTo(snapshot_date,2024-03-13)" in plan
    assert "EqualTo(ride_date,2024-03-13)" in plan


def test_warehouse_date_filter_prunes_partitions(spark, sf0001, tmp_path):
    t = FleetTables.load(spark, sf0001)
    wh = Warehouse(spark, str(tmp_path))
    wh.replace(t.rides, "fact_rides")
    from pyspark.sql import functions as F

    df = wh.read("fact_rides").filter(F.col("ride_date") == F.lit("2024-02-01").cast("date"))
    plan = plan_text(df)
    assert "PartitionFilters: [isnotnull(ride_date" in plan and "(ride_date" in plan
    assert df.count() == t.rides.filter(F.col("ride_date") == F.lit("2024-02-01").cast("date")).count()
