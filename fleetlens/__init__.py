"""fleetlens: cloud fleet utilization and cost analytics on Spark.

The package turns instance inventories, raw monitoring samples, a price-list
file, network benchmark documents and service-limit check results into typed
tables and reports, using only Spark's DataFrame, SQL and Structured
Streaming APIs.

Layout:

* ``functions`` - column expressions (tag cleaning, region codes, rates, time).
* ``sources``   - readers, parsers and sinks for each raw input and dataset.
* ``operators`` - reusable DataFrame -> DataFrame steps (rollup, alignment,
  usage aggregates, offers, data-quality accounting).
* ``plans``     - end-to-end jobs; each takes ``(spark, root)`` where ``root``
  is the folder holding the input tables.
* ``streaming`` - incremental versions of the rollup and ingest jobs.
"""

__version__ = "0.1.0"
