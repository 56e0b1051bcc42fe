"""sellstar: turn distributor sell-out reports into a clean star schema with Spark.

The package is organised by role:

* ``functions``  column expressions (tax ids, dates, quantities, keys, collation)
* ``sources``    readers and writers: table folders, CSV landing prefixes, JDBC,
                 and a versioned table store with atomic publication
* ``operators``  DataFrame -> DataFrame steps: cleansing, facts, dimensions,
                 registry enrichment, merges, reports and sketches
* ``plans``      whole runs built from the operators (the weekly refresh,
                 replaying load dates, resuming a stopped run)
* ``streaming``  the same ingest, cleansing and merge as Structured Streaming jobs
* ``jobs``       one function per named query, taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
