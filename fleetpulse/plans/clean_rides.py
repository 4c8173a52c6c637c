"""Publish the rides that pass the data-quality checks and quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators.planning import judge_rides
from fleetpulse.session import fresh_dir
from fleetpulse.sources.tables import FleetTables


def publish_clean_rides(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``clean_rides`` and ``quarantined_rides`` and return the clean table.

    Quarantined rows keep all their columns and get a ``reason``. A rerun into the same
    folder replaces both tables. Without ``out_dir`` a fresh folder of the shared
    scratch folder is used.
    """
    out = (out_dir or fresh_dir(spark, "clean-rides")).rstrip("/")
    judged = judge_rides(FleetTables.load(spark, source_dir).rides)
    clean = judged.filter(F.col("reason").isNull()).drop("reason")
    clean.write.mode("overwrite").parquet(f"{out}/clean_rides")
    judged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantined_rides")
    return spark.read.schema(clean.schema).parquet(f"{out}/clean_rides")
