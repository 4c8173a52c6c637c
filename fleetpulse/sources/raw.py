"""Raw daily files: locating, validating, reading and type coercion.

A raw folder holds one file (or one folder of part files) per table, named
``<table>.csv`` or ``<table>.parquet``. CSV files are read as text with their
header and bound to columns **by name**, never by position, so a file whose
columns come in another order (the status export puts ``lat, lon`` last)
still lands right. Types are then parsed; an unparsable date or timestamp
fails the load instead of silently becoming null.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.session import path_exists
from fleetpulse.sources.schemas import SOURCE_SCHEMAS, required_raw_columns
from fleetpulse.sources.tables import conform

log = logging.getLogger(__name__)

RAW_FACTS = ("rides", "scooter_status", "maintenance")
RAW_DIMENSIONS = ("zones", "scooters", "riders")
RAW_FORMATS = ("csv", "parquet")

# Text options shared by the CSV reader and writer: RFC 4180 quoting (a quote
# inside a field is doubled), UTF-8, white space kept, microsecond stamps.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}


# Tables with free text, whose fields can hold line breaks. Such files are read whole;
# all others are split among tasks.
FREE_TEXT_TABLES = ("maintenance",)


class RawFileError(ValueError):
    """A raw file is missing or lacks required columns."""


def _try_header(spark: SparkSession, path: str, fmt: str) -> list[str] | None:
    if not path_exists(spark, path):
        return None
    try:
        if fmt == "csv":
            reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
            return reader.csv(path).columns
        return spark.read.parquet(path).columns
    except AnalysisException:
        return None


def locate_raw_file(spark: SparkSession, raw_dir: str, table: str) -> tuple[str, str, list[str]] | None:
    """``(path, format, header columns)`` of a table's raw file, or None."""
    base = raw_dir.rstrip("/")
    for fmt in RAW_FORMATS:
        path = f"{base}/{table}.{fmt}"
        header = _try_header(spark, path, fmt)
        if header is not None:
            return path, fmt, header
    return None


def raw_file_report(spark: SparkSession, raw_dir: str, tables=RAW_FACTS) -> DataFrame:
    """One row per required raw file: ``table_name, present, missing_columns, ok``.

    Only headers are read (the first line of a CSV, the footer of Parquet).
    """
    rows = []
    for table in tables:
        found = locate_raw_file(spark, raw_dir, table)
        if found is None:
            rows.append((table, False, [], False))
            continue
        header = set(found[2])
        missing = sorted(c for c in required_raw_columns(table) if c not in header)
        rows.append((table, True, missing, not missing))
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("present", T.BooleanType(), False),
        T.StructField("missing_columns", T.ArrayType(T.StringType(), False), False),
        T.StructField("ok", T.BooleanType(), False),
    ])
    return spark.createDataFrame(rows, schema)


def validate_raw_files(spark: SparkSession, raw_dir: str, tables=RAW_FACTS) -> DataFrame:
    """Check the raw fact files before any load and return the report.

    Raises ``FileNotFoundError`` naming a missing file and ``RawFileError``
    (a ``ValueError``) naming the missing columns. Extra columns pass.
    """
    report = raw_file_report(spark, raw_dir, tables)
    problems = report.collect()  # one row per required file
    for row in problems:
        if not row["present"]:
            raise FileNotFoundError(f"raw file for {row['table_name']} not found in {raw_dir}")
    missing = {r["table_name"]: list(r["missing_columns"]) for r in problems if r["missing_columns"]}
    if missing:
        raise RawFileError(f"raw files lack required columns: {missing}")
    return report


def _checked(parsed: Column, raw: Column, what: str) -> Column:
    """Fail the job when a non-empty raw value does not parse."""
    return F.when(
        raw.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what}: "), raw)),
    ).otherwise(parsed)


def coerce_types(df: DataFrame, table: str) -> DataFrame:
    """Parse the text columns of a raw CSV into the table's declared types.

    Empty fields are nulls. A value that does not parse as its type fails
    the job with its text in the message.
    """
    schema = SOURCE_SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name not in present:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        raw = F.col(f"`{f.name}`")
        raw = F.when(F.length(raw) > 0, raw)
        dtype = f.dataType
        if isinstance(dtype, T.StringType):
            parsed = raw
        elif isinstance(dtype, T.TimestampType):
            parsed = _checked(F.try_to_timestamp(raw), raw, f"timestamp in {f.name}")
        elif isinstance(dtype, T.DateType):
            parsed = _checked(raw.try_cast("date"), raw, f"date in {f.name}")
        else:
            parsed = _checked(raw.try_cast(dtype), raw, f"{dtype.simpleString()} in {f.name}")
        cols.append(parsed.cast(dtype).alias(f.name))
    return df.select(*cols)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a raw CSV as text, bind columns by header name, then coerce types."""
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    text = reader.option("multiLine", table in FREE_TEXT_TABLES).csv(path)
    return coerce_types(text, table)


def read_raw_table(spark: SparkSession, raw_dir: str, table: str) -> DataFrame | None:
    """A table's raw file in its declared shape, or None when there is none."""
    found = locate_raw_file(spark, raw_dir, table)
    if found is None:
        return None
    path, fmt, _ = found
    if fmt == "csv":
        return read_raw_csv(spark, path, table)
    return conform(spark.read.parquet(path), table)


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table or result as CSV part files, each with a header line.

    Nulls become empty fields, text with separators, quotes or line breaks
    is quoted (quotes doubled), UTF-8 is kept and timestamps carry their
    microseconds, so every value reads back unchanged.
    """
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("quoteAll", "false")
    writer.csv(path)


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported CSV back with every column as a string.

    Text may hold line breaks. An empty field is null and ``""`` an empty text.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false")
    return reader.option("multiLine", "true").option("nullValue", "\u0001").csv(path)
