"""tunestack: validation, star-schema and analytics operators for daily music-track feeds on Spark.

The package is organised by role:

* ``functions`` – Column-level building blocks (text stripping, date and number parsing,
  surrogate keys, exact rounding).
* ``operators`` – generic ``DataFrame -> DataFrame`` operators (rule evaluation, quarantine,
  quality checks, dimensional lookups, ranking/share/period analytics, prefix sums,
  connected components, statistics, profiling).
* ``sources`` – readers and writers (table scans, CSV-from-lines parsing, CSV round trips,
  partitioned dead-letter/archive sinks, clustered writes, catalog publishing).
* ``plans`` – the track pipeline composed from the operators: schemas, the row rule set,
  typed view, dimensions, fact, marts, reports, incremental merges and the daily run.
* ``streaming`` – Structured Streaming ingestion of landed feed files.
* ``jobs`` – ready-to-run jobs taking ``(spark, tables_dir)`` and returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
