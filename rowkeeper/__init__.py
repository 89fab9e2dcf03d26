"""rowkeeper: everyday maintenance jobs for tables and streams, on Spark.

Every job takes and returns DataFrames and is built from Spark's own
expressions, joins, aggregates and windows, so the work runs on the
executors and scales with the cluster:

* ``operators``  - reusable table operations (diff, apply, profile, search,
  mask, e-mail cleanup, definition analysis, numerals, graph closure ...)
* ``functions``  - column expressions shared by the operators (value text,
  patterns, numeral arithmetic, SQL text helpers)
* ``sources``    - reading tables and streams, writing versioned outputs
* ``streaming``  - Structured Streaming jobs (access log, change feed)
* ``plans``      - ready-made jobs over the maintenance tables, each a
  function ``(spark, folder) -> DataFrame``
"""
