"""Continuous ingest of arriving records into the partitioned facts.

Records land as Parquet files in a landing folder. A file stream reads them
with the declared schema (never inferred) and the file sink writes them into
the fact folder partitioned by date. The sink's metadata log plus the
checkpoint make the landing exactly-once: a restarted query resumes from the
last committed offsets, and a batch delivered again after a failure is
recognised by its id and not written twice. Readers of the fact folder see
only committed files. Nothing is deduplicated: repeated input rows stay
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.sources.schemas import FACT_DATE_COLUMN, SOURCE_SCHEMAS


def landing_stream(
    spark: SparkSession, table: str, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``landing_dir``."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def start_ingest(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    fact_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start landing ``table`` records into ``fact_dir``, partitioned by date.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it runs continuously with the given trigger interval.
    """
    stream = landing_stream(spark, table, landing_dir, max_files_per_trigger)
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy(FACT_DATE_COLUMN[table])
        .outputMode("append")
        .queryName(f"ingest_{table}_{abs(hash(fact_dir)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start(fact_dir)


def ingest_available(
    spark: SparkSession,
    table: str,
    landing_dir: str,
    fact_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Land everything that has arrived so far and wait until it is committed."""
    query = start_ingest(
        spark, table, landing_dir, fact_dir, checkpoint_dir, max_files_per_trigger
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_fact(spark: SparkSession, table: str, fact_dir: str) -> DataFrame:
    """The landed fact in its declared column order (committed files only)."""
    schema = SOURCE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(fact_dir).select(*[f.name for f in schema.fields])
