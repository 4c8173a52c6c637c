"""The fleet tables as one bundle, with the daily marts derived lazily.

``FleetTables.load(spark, folder)`` reads ``<folder>/<name>.parquet`` for the
eight input tables and builds the marts from the facts on demand.
``FleetTables.from_warehouse(wh)`` reads the tables and the saved marts of a
warehouse, so queries on marts do not scan facts. A mart can also be passed in.
"""

from __future__ import annotations

from functools import cached_property
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.schemas import SOURCE_SCHEMAS

if TYPE_CHECKING:
    from fleetpulse.sources.warehouse import Warehouse


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select a table's declared columns by name and cast them to their types."""
    schema = SOURCE_SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_source_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one input table from ``<folder>/<table>.parquet`` in its declared shape.

    The declared schema is given to the reader, so nothing is inferred and
    no file footer is read before the query runs.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return conform(spark.read.schema(SOURCE_SCHEMAS[table]).parquet(path), table)


MART_NAMES = ("daily_zone_kpi", "fleet_idle_hours", "market_daily_summary")


class FleetTables:
    """The input tables of one fleet, plus marts derived from them on demand.

    Tables are read lazily on first use, so a query that needs two tables
    plans two scans. DataFrames can also be passed in directly.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None,
                 **frames: DataFrame) -> None:
        unknown = set(frames) - set(SOURCE_SCHEMAS) - set(MART_NAMES)
        if unknown:
            raise TypeError(f"unknown tables {sorted(unknown)}")
        self._spark, self._folder, self._frames = spark, folder, dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FleetTables:
        return cls(spark, folder)

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> FleetTables:
        """The tables that a warehouse holds, its saved marts included."""
        from fleetpulse.sources.warehouse import DIMENSION_OF_SOURCE, FACT_OF_SOURCE

        names = {**DIMENSION_OF_SOURCE, **FACT_OF_SOURCE, **{m: f"mv_{m}" for m in MART_NAMES}}
        return cls(wh.spark, **{k: wh.read(v) for k, v in names.items() if wh.exists(v)})

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._spark is None or self._folder is None:
                raise KeyError(f"table {name} was not given")
            self._frames[name] = read_source_table(self._spark, self._folder, name)
        return self._frames[name]

    markets = property(lambda self: self.table("markets"))
    usd_rates = property(lambda self: self.table("usd_rates"))
    zones = property(lambda self: self.table("zones"))
    scooters = property(lambda self: self.table("scooters"))
    riders = property(lambda self: self.table("riders"))
    rides = property(lambda self: self.table("rides"))
    scooter_status = property(lambda self: self.table("scooter_status"))
    maintenance = property(lambda self: self.table("maintenance"))

    # Marts: as given, or over all rows of the facts. Imported lazily to keep modules acyclic.
    @cached_property
    def daily_zone_kpi(self) -> DataFrame:
        if "daily_zone_kpi" in self._frames:
            return self._frames["daily_zone_kpi"]
        from fleetpulse.operators.marts import daily_zone_kpi

        return daily_zone_kpi(self.rides)

    @cached_property
    def fleet_idle_hours(self) -> DataFrame:
        if "fleet_idle_hours" in self._frames:
            return self._frames["fleet_idle_hours"]
        from fleetpulse.operators.marts import fleet_idle_hours

        return fleet_idle_hours(self.scooter_status)

    @cached_property
    def market_daily_summary(self) -> DataFrame:
        if "market_daily_summary" in self._frames:
            return self._frames["market_daily_summary"]
        from fleetpulse.operators.marts import market_daily_summary

        return market_daily_summary(self.rides, self.maintenance)

    @cached_property
    def rebalancing_score(self) -> DataFrame:
        from fleetpulse.operators.marts import rebalancing_score

        return rebalancing_score(self.fleet_idle_hours, self.daily_zone_kpi, self.zones, self.markets)
