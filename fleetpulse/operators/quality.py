"""Data-quality checks over the loaded facts.

Each check is one aggregate per table, so the whole report reads every fact
once. The duplicate check is an exact distinct count of ``ride_id``: a
partial aggregate per task, a shuffle by id and a final count.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACT_TABLES = ("rides", "scooter_status", "maintenance")


def _bad_fare():
    return F.col("fare_usd").isNull() | (F.col("fare_usd") == 0)


def dq_duplicate_rides(rides: DataFrame) -> DataFrame:
    """Surplus ride rows: rows minus distinct ``ride_id`` (an id seen three
    times adds 2)."""
    return rides.agg(
        (F.count(F.lit(1)) - F.count_distinct("ride_id")).cast("bigint").alias("duplicate_rides")
    )


def dq_null_or_zero_fares(rides: DataFrame) -> DataFrame:
    """Ride rows whose USD fare is null or 0; negative fares are refunds and pass."""
    return rides.agg(F.count_if(_bad_fare()).cast("bigint").alias("null_or_zero_fares"))


def dq_empty_tables(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of each fact, flagging empty ones."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.col("row_count").cast("bigint").alias("row_count"),
            (F.col("row_count") == 0).alias("is_empty"),
        )
        for name, df in facts.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class DataQualityError(RuntimeError):
    """Raised by strict runs when a quality check fails."""


def dq_report(facts: Mapping[str, DataFrame]) -> DataFrame:
    """Five checks as ``check, table_name, value, passed``.

    ``facts`` maps ``rides``, ``scooter_status`` and ``maintenance`` to their
    DataFrames. Rides are read once for all three of their checks.
    """
    rides = facts["rides"].agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("ride_id").alias("_ids"),
        F.count_if(_bad_fare()).alias("_bad"),
    )
    ride_checks = rides.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("duplicate_rides").alias("check"),
                    F.lit("rides").alias("table_name"),
                    (F.col("_rows") - F.col("_ids")).cast("bigint").alias("value"),
                ),
                F.struct(
                    F.lit("null_or_zero_fares").alias("check"),
                    F.lit("rides").alias("table_name"),
                    F.col("_bad").cast("bigint").alias("value"),
                ),
                F.struct(
                    F.lit("row_count").alias("check"),
                    F.lit("rides").alias("table_name"),
                    F.col("_rows").cast("bigint").alias("value"),
                ),
            )
        )
    )
    out = ride_checks
    for name in ("scooter_status", "maintenance"):
        out = out.unionByName(
            facts[name].agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(
                F.lit("row_count").alias("check"), F.lit(name).alias("table_name"), "value"
            )
        )
    passed = F.when(F.col("check") == "row_count", F.col("value") > 0).otherwise(
        F.col("value") == 0
    )
    return out.select("check", "table_name", "value", passed.alias("passed"))


def failed_checks(report_rows) -> list[str]:
    """Names of failed checks from collected report rows (five at most)."""
    return [f"{r['check']}({r['table_name']})={r['value']}" for r in report_rows if not r["passed"]]
