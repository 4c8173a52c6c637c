"""fleetpulse: shared-scooter fleet analytics on Apache Spark.

The package loads ride, vehicle-status and repair records into a star schema,
builds daily zone and market marts, answers business questions over them,
flags anomalies against rolling baselines and produces the tables behind the
weekly reports. Every operator is a plain function from DataFrames to a
DataFrame, so Catalyst plans the whole job and no rows pass through the
Spark driver.

Sub-packages:

- ``functions``: column expressions shared by all operators (rounding, means,
  week starts, date arguments).
- ``sources``: table schemas, loading of the fleet tables, raw-file reading and
  validation, CSV export and the warehouse folder layout.
- ``operators``: marts, business queries, anomaly detectors, data-quality
  checks, report tables and row enrichment.
- ``plans``: the batch jobs built from the operators (daily ETL, detection runs,
  backfills, incremental refreshes, weekly reports) and the query catalogue.
- ``streaming``: Structured Streaming ingest and incremental marts.
"""

__version__ = "0.1.0"
