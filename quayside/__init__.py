"""Workforce analytics for a shift-based port labour pool, on Spark DataFrames.

The library computes monthly worker scorecards, shift demand and rotation
call lists, and keeps the attendance and payroll-indicator tables, all as
Spark jobs over Parquet tables.

Layout:

* ``quayside.sources``    typed readers and ingest checks for the pool's tables
* ``quayside.functions``  shared column expressions (report periods, percentages)
* ``quayside.operators``  DataFrame-to-DataFrame operators (scorecard, rotation, ...)
* ``quayside.sinks``      table writes: attendance table, run log, payroll columns
* ``quayside.plans``      runnable jobs over a folder of tables, ``job(spark, root)``
* ``quayside.streaming``  Structured Streaming versions of the incremental jobs
* ``quayside.session``    where jobs keep what they write (``spark.checkpoint.dir`` by default)

``python -m quayside <job> <folder>`` runs any job from the command line.
"""

__version__ = "0.1.0"
