"""The warehouse: Parquet tables under a root folder, read as of one version.

Every write goes to a folder of its own, ``<table>/write=<id>``, with one
sub-folder per date for facts and marts. A version names the folders that make
up each table. Adding the next version switches readers to the new folders all
at once, so a job that stops half-way leaves every table as it was, and a
version can be published under a name and returned to later.

Facts keep the ``load_id`` of every row. Writing a load again replaces exactly
the rows it delivered before, also after small files were merged.

Folders that no version needs are not deleted here; ``unused_folders`` lists them.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.session import path_exists
from fleetpulse.sources import schemas as S
from fleetpulse.sources.versions import VersionFiles

FULL_LOAD_ID = "full"
# A full load is written without a shuffle while it leaves no more files than this.
_FILES_PER_DATE, _DATES_PER_TASK = 4, 16

# name -> (schema, partition column or None)
TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "dim_market": (S.MARKETS, None),
    "dim_zone": (S.ZONES, None),
    "dim_scooter": (S.SCOOTERS, None),
    "dim_user": (S.RIDERS, None),
    "stg_rides": (S.RIDES, None),
    "stg_scooter_status": (S.SCOOTER_STATUS, None),
    "stg_maintenance": (S.MAINTENANCE, None),
    "fact_rides": (S.RIDES, "ride_date"),
    "fact_scooter_status": (S.SCOOTER_STATUS, "snapshot_date"),
    "fact_maintenance": (S.MAINTENANCE, "event_date"),
    "mv_daily_zone_kpi": (S.DAILY_ZONE_KPI, "kpi_date"),
    "mv_fleet_idle_hours": (S.FLEET_IDLE_HOURS, "snapshot_date"),
    "mv_market_daily_summary": (S.MARKET_DAILY_SUMMARY, "summary_date"),
    "anomaly_log": (S.ANOMALY_LOG, None),
    "anomaly_history": (S.ANOMALY_HISTORY, None),
    "ride_day_ids": (S.RIDE_DAY_IDS, "ride_date"),
    "ride_day_sums": (S.RIDE_DAY_SUMS, "ride_date"),
    "status_day_sums": (S.STATUS_DAY_SUMS, "snapshot_date"),
}

FACT_OF_SOURCE = {"rides": "fact_rides", "scooter_status": "fact_scooter_status",
                  "maintenance": "fact_maintenance"}
STAGING_OF_SOURCE = {"rides": "stg_rides", "scooter_status": "stg_scooter_status",
                     "maintenance": "stg_maintenance"}
DIMENSION_OF_SOURCE = {"markets": "dim_market", "zones": "dim_zone", "scooters": "dim_scooter",
                       "riders": "dim_user"}
MARTS = ("mv_daily_zone_kpi", "mv_fleet_idle_hours", "mv_market_daily_summary")
# The running results that a stream into a fact keeps. Other writes to the fact drop
# them for the dates they touch; the stream rebuilds those when it needs them.
RUNNING_RESULTS = {"fact_rides": ("ride_day_ids", "ride_day_sums"),
                   "fact_scooter_status": ("status_day_sums",)}

# A version is {"tables": {name: {write: {"days", "n_days", "loads"}}}, "marks",
# "releases", "release"}. Changes are functions that edit such a document.
Change = Callable[[dict], None]
_EMPTY = {"tables": {}, "marks": {}, "releases": {}, "release": None}


def _is_fact(name: str) -> bool:
    return name.startswith("fact_")


def _copy(version: dict) -> dict:
    tables = {t: {w: {**e} for w, e in writes.items()} for t, writes in version["tables"].items()}
    return {**version, "tables": tables, "marks": {**version["marks"]}, "releases": {**version["releases"]}}


def _without_days(
    writes: dict, days: Collection[str] | None, only: Collection[str] | None = None
) -> None:
    """Stop using the folders of some days (None: all), of all writes or of ``only`` some."""
    gone = None if days is None else set(days)
    for write in list(writes if only is None else only):
        left = [] if gone is None else [d for d in writes[write]["days"] if d not in gone]
        writes[write] = {**writes[write], "days": left}
        if not left:
            del writes[write]


def _forget_running_results(version: dict, fact: str, days: Collection[str] | None) -> None:
    for table in RUNNING_RESULTS.get(fact, ()):
        _without_days(version["tables"].get(table, {}), days)


class StaleDraft(RuntimeError):
    """The facts that a draft goes on from were changed by others."""


def _facts_of(version: dict) -> dict:
    return {t: writes for t, writes in version["tables"].items() if _is_fact(t)}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, pinned: dict | None = None) -> None:
        self.spark, self.root = spark, root
        self._files = VersionFiles(spark, f"{root.rstrip('/')}/_versions")
        self._pinned = pinned  # a fixed version, for reading only
        self._number, self._version = 0, _EMPTY
        self._pending: list[Change] | None = None
        self._lock = threading.RLock()

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    # ------------------------------------------------------------ versions

    def version(self) -> dict:
        """What the tables consist of now, changes of an open ``all_at_once`` included."""
        if self._pinned is not None:
            return self._pinned
        with self._lock:
            if self._pending is None:
                self._refresh()
            return self._version

    def _refresh(self) -> None:
        number = self._files.latest(self._number)
        if number != self._number:
            self._number, self._version = number, self._files.read(number)

    def change(self, *changes: Change) -> None:
        """Apply changes to the current version: at once, or when ``all_at_once`` ends."""
        if self._pinned is not None:
            raise RuntimeError("a snapshot of the warehouse cannot be written to")
        with self._lock:
            if self._pending is not None:
                self._pending += changes
                self._version = _copy(self._version)
                for change in changes:
                    change(self._version)
                return
            while True:
                self._refresh()
                version = _copy(self._version)
                for change in changes:
                    change(version)
                if self._files.add(self._number + 1, version):
                    self._number, self._version = self._number + 1, version
                    return

    @contextmanager
    def all_at_once(self) -> Iterator[None]:
        """Readers see all writes of the block together, or none if it fails."""
        with self._lock:
            if self._pending is not None:
                raise RuntimeError("all_at_once is already open")
            self._refresh()
            self._pending = []
        try:
            yield
        except BaseException:
            self._pending, self._number, self._version = None, 0, _EMPTY
            raise
        changes, self._pending = self._pending, None
        self._number = 0  # the cached version holds uncommitted changes
        if changes:
            self.change(*changes)

    def draft(self) -> Warehouse:
        """A warehouse that goes on from here, also from the changes of a draft.

        Readers see nothing of its changes before ``take_over``.
        """
        draft = Warehouse(self.spark, self.root)
        draft._version, draft._pending = self.version(), []
        return draft

    def take_over(self, draft: Warehouse, start: dict) -> None:
        """Make all changes of a draft at once; ``start`` is the version it went on from.

        Fails, changing nothing, if the facts are no longer those of ``start``.
        """
        def check(version: dict) -> None:
            if _facts_of(version) != _facts_of(start):
                raise StaleDraft("the facts were changed since the draft was begun")

        self.change(check, *draft._pending)

    def snapshot(self, release: str | None = None) -> Warehouse:
        """A reader of one version: the current one, or that of a named release."""
        version = self.version()
        if release is not None:
            version = self._files.read(version["releases"][release])
        return Warehouse(self.spark, self.root, version)

    def publish(self, release: str) -> None:
        """Name the current version. A release of the same name is replaced."""
        number = self._files.latest()

        def add(version: dict) -> None:
            version["releases"][release], version["release"] = number, release

        self.change(add)

    def go_back(self, release: str) -> None:
        """Send readers to an earlier release; later ones can still be returned to."""
        old = self._files.read(self.version()["releases"][release])

        def restore(version: dict) -> None:
            version.update(tables=old["tables"], marks=old["marks"], release=release)

        self.change(restore)

    def unused_folders(self) -> list[str]:
        """Folders of writes that neither the current version nor a release holds."""
        versions = [self.version(), *map(self._files.read, self.version()["releases"].values())]
        used = {(t, w) for v in versions for t, writes in v["tables"].items() for w in writes}
        found = []
        for table in self.version()["tables"]:
            for folder in self._folders(self.path(table)):
                if (table, folder.removeprefix("write=")) not in used:
                    found.append(f"{self.path(table)}/{folder}")
        return found

    # ------------------------------------------------------------- reading

    def exists(self, name: str) -> bool:
        return name in self.version()["tables"]

    def days(self, name: str) -> list[dt.date]:
        """The dates for which a table holds rows."""
        writes = self.version()["tables"].get(name, {}).values()
        return sorted({dt.date.fromisoformat(d) for e in writes for d in e["days"] if d[:1].isdigit()})

    def read(self, name: str) -> DataFrame:
        """A table in its declared column order (without the load id)."""
        return self.stored(name).select(*[f.name for f in TABLES[name][0].fields])

    def read_dates(self, name: str, dates: Iterable[dt.date]) -> DataFrame:
        """Rows of some dates only; no other date's folder is listed or read."""
        return self.stored(name, dates).select(*[f.name for f in TABLES[name][0].fields])

    def read_or_empty(self, name: str) -> DataFrame:
        return self.read(name)

    def files(self, name: str) -> DataFrame:
        """``(day, file, bytes, row_count)`` of each data file of a dated table.

        Row counts come from the file footers; no column is read.
        """
        if not self.version()["tables"].get(name):
            return self.spark.createDataFrame([], "day date, file string, bytes long, row_count long")
        meta = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")]
        return (
            self._scan(name).select(F.col(TABLES[name][1]).alias("day"), *meta)
            .groupBy("day", "file", "bytes").agg(F.count(F.lit(1)).alias("row_count"))
        )

    def stored(
        self, name: str, dates: Iterable[dt.date] | None = None, writes: Collection[str] | None = None
    ) -> DataFrame:
        """As ``read``, with the ``load_id`` of facts; of some dates or writes only."""
        df = self._scan(name, dates, writes)
        names = [f.name for f in TABLES[name][0].fields]
        return df.select(*names, *["load_id"] * _is_fact(name))

    def _scan(
        self, name: str, dates: Iterable[dt.date] | None = None, writes: Collection[str] | None = None
    ) -> DataFrame:
        schema, part = TABLES[name]
        if _is_fact(name):
            schema = T.StructType(schema.fields + [T.StructField("load_id", T.StringType())])
        wanted = None if dates is None else {d.isoformat() for d in dates}
        paths = []
        for write, entry in self.version()["tables"].get(name, {}).items():
            if writes is not None and write not in writes:
                continue
            folder = f"{self.path(name)}/write={write}"
            days = [d for d in entry["days"] if wanted is None or d in wanted]
            whole = part is None or len(days) == entry["n_days"]
            paths += [folder] if whole else [f"{folder}/{part}={d}" for d in days]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        return reader.parquet(*paths)

    # ------------------------------------------------------------- writing

    def _folders(self, path: str) -> list[str]:
        if not path_exists(self.spark, path):
            return []
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in fs.listStatus(folder)]
        return sorted(n for n in names if "=" in n)

    def _store(self, df: DataFrame, name: str, loads: Collection[str] = ()) -> dict:
        """Write rows to a new folder; return its entry, not yet part of any version."""
        part = TABLES[name][1]
        write = uuid.uuid4().hex[:12]
        path = f"{self.path(name)}/write={write}"
        writer = df.write.option("compression", "zstd")  # a fifth smaller than Spark's default
        if part:
            writer.partitionBy(part).parquet(path)
            days = [f.split("=", 1)[1] for f in self._folders(path)]
        else:
            writer.parquet(path)
            days = [""]
        return {write: {"days": days, "n_days": len(days), "loads": sorted(loads)}} if days else {}

    def _declared(self, df: DataFrame, name: str, *extra: str) -> DataFrame:
        fields = TABLES[name][0].fields
        return df.select(*[F.col(f.name).cast(f.dataType) for f in fields], *extra)

    def create_if_missing(self, name: str) -> bool:
        """Create an empty table; True when it was created."""
        if self.exists(name):
            return False
        self.change(lambda version: version["tables"].setdefault(name, {}))
        return True

    def replace(self, df: DataFrame, name: str) -> None:
        """Replace a whole table (a full refresh)."""
        part = TABLES[name][1]
        out = self._declared(df, name)
        if _is_fact(name):
            out = _fact_layout(out, part).withColumn("load_id", F.lit(FULL_LOAD_ID))
        elif part:
            out = out.repartition(part).sortWithinPartitions(part, "market_id")
        self._swap_whole(self._store(out, name, [FULL_LOAD_ID]), name)

    def replace_in_order(self, df: DataFrame, name: str) -> None:
        """As ``replace`` for a fact whose rows are stored in the order of their arrival.

        Each task then holds few dates and writes them without a shuffle. Rows in any other
        order would leave many small files that way, so they are brought together first.
        """
        part = TABLES[name][1]
        held = df.select(F.spark_partition_id().alias("task"), part).distinct()
        files, tasks, dates = held.agg(
            F.count(F.lit(1)), F.count_distinct("task"), F.count_distinct(part)
        ).first()
        if files > max(_FILES_PER_DATE * dates, _DATES_PER_TASK * tasks):
            self.replace(df, name)
            return
        rows = self._declared(df, name).sortWithinPartitions(part, "market_id", "scooter_id")
        self._swap_whole(self._store(rows.withColumn("load_id", F.lit(FULL_LOAD_ID)), name, [FULL_LOAD_ID]), name)

    def _swap_whole(self, entry: dict, name: str) -> None:
        def swap(version: dict) -> None:
            version["tables"][name] = entry
            _forget_running_results(version, name, None)

        self.change(swap)

    def store_load(self, df: DataFrame, name: str, load_id: str) -> dict:
        """Write one incremental load to files that readers do not see yet.

        Given the result in place of rows, ``write_load`` makes them part of the fact. So
        several loads can be stored side by side and still be applied in order.
        """
        return self._store_loads(df.withColumn("load_id", F.lit(load_id)), name, [load_id])

    def _store_loads(self, df: DataFrame, name: str, load_ids: Collection[str]) -> dict:
        rows = self._declared(df, name, "load_id").sortWithinPartitions(TABLES[name][1], "market_id")
        return self._store(rows, name, load_ids)

    def write_load(self, df: DataFrame | dict, name: str, load_id: str) -> list[dt.date]:
        """Write one incremental load of a fact in place of what it delivered before.

        Returns the dates that either version of the load holds. The drop is written
        without a shuffle: each task writes the few dates it has (the arrival day and
        late rows), sorted by date and market.
        """
        stored = df if isinstance(df, dict) else self.store_load(df, name, load_id)
        return self.write_loads(stored, name, [load_id])

    def write_loads(self, df: DataFrame | dict, name: str, load_ids: Collection[str]) -> list[dt.date]:
        """As ``write_load`` for several loads, told apart by the column ``load_id``.

        ``load_ids`` names them all, so that one without rows left is emptied.
        """
        part = TABLES[name][1]
        ids = set(load_ids)
        current = self.version()["tables"].get(name, {})
        whole = [w for w, e in current.items() if ids.issuperset(e["loads"])]
        mixed = [w for w, e in current.items() if w not in whole and not ids.isdisjoint(e["loads"])]
        days = {d for w in whole for d in current[w]["days"]}
        new, emptied = {}, []
        if mixed:
            # Folders shared with other loads: rewrite the dates that hold rows of these.
            old = self.stored(name, writes=mixed)
            held = old.filter(F.col("load_id").isin(*ids)).select(part).distinct()
            emptied = [r[0] for r in held.collect()]  # one row per date
        if emptied:
            rest = self.stored(name, emptied, mixed).filter(~F.col("load_id").isin(*ids))
            loads = {i for w in mixed for i in current[w]["loads"]} - ids
            new |= self._store(_fact_layout(rest, part), name, loads)
        added = df if isinstance(df, dict) else self._store_loads(df, name, ids)
        days |= {d.isoformat() for d in emptied} | {d for e in added.values() for d in e["days"]}
        new |= added

        def swap(version: dict) -> None:
            writes = version["tables"].setdefault(name, {})
            for write in whole:
                writes.pop(write, None)
            _without_days(writes, [d.isoformat() for d in emptied], [w for w in mixed if w in writes])
            writes.update(new)
            _forget_running_results(version, name, days)

        self.change(swap)
        return sorted(dt.date.fromisoformat(d) for d in days if d[:1].isdigit())

    def overwrite_dates(self, df: DataFrame, name: str, dates: Iterable[dt.date] = ()) -> None:
        """Replace the dates in ``df``, and those in ``dates`` even if ``df`` has no row for them."""
        entry = self._store(self._declared(df, name).sortWithinPartitions(TABLES[name][1]), name)
        days = {d.isoformat() for d in dates} | {d for e in entry.values() for d in e["days"]}

        def swap(version: dict) -> None:
            writes = version["tables"].setdefault(name, {})
            _without_days(writes, days)
            writes.update(entry)

        self.change(swap)

    def append(self, df: DataFrame, name: str, load_id: str | None = None) -> DataFrame:
        """Add rows to a table; return them as stored."""
        seen = Observation()
        rows = self._declared(df, name).observe(seen, F.count(F.lit(1)).alias("rows"))
        if _is_fact(name):
            rows = rows.withColumn("load_id", F.lit(load_id))
        entry = self._store(rows, name, [load_id] if load_id else ())
        entry = entry if seen.get["rows"] else {}
        self.change(lambda version: version["tables"].setdefault(name, {}).update(entry))
        return self.stored(name, writes=entry)

    def merge_files(self, name: str, files: dict[dt.date, int]) -> None:
        """Rewrite each given date into at most so many files, without changing a row.

        Fails, leaving the table as it is, if one of the dates was replaced meanwhile.
        """
        part = TABLES[name][1]
        days = {d.isoformat() for d in files}
        old = {w: e for w, e in self.version()["tables"][name].items() if not days.isdisjoint(e["days"])}
        wanted = self.spark.createDataFrame(list(files.items()), f"{part} date, _files int")
        rows = self.stored(name, files, old)
        bucket = F.pmod(F.xxhash64(*rows.columns), F.col("_files"))
        spread = rows.join(F.broadcast(wanted), part).withColumn("_bucket", bucket)  # one row per date
        # Each file is written by one task; spare partitions keep most tasks to a single file.
        merged = spread.repartition(4 * sum(files.values()), part, "_bucket").drop("_files", "_bucket")
        loads = {i for e in old.values() for i in e["loads"]}
        entry = self._store(merged.sortWithinPartitions(part, "market_id"), name, loads)

        def swap(version: dict) -> None:
            writes = version["tables"][name]
            if any(w not in writes or not days.intersection(e["days"]) <= set(writes[w]["days"])
                   for w, e in old.items()):
                raise RuntimeError(f"{name} changed while its files were merged; run the merge again")
            _without_days(writes, days, old)
            writes.update(entry)

        self.change(swap)


def _fact_layout(df: DataFrame, date_col: str) -> DataFrame:
    """Bring the rows of a date together before writing, so that it has few files.

    Spark splits a date that is larger than a usual partition over several tasks,
    also when one market, zone or day holds a large part of the rows.
    """
    return df.hint("rebalance", date_col).sortWithinPartitions(date_col, "market_id", "scooter_id")
