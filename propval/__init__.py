"""propval: property-listing cleanup, enrichment and valuation on Apache Spark.

The library turns raw real-estate adverts into analysis-ready tables and price
estimates.  Every step is a ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst can push filters into the scans, prune
columns and fuse the steps into whole-stage generated code.

Sub-packages:

* ``sources``   -- declared schemas, readers and writers for the input tables.
* ``functions`` -- column expressions (text patterns, numeric rules, zone names,
  point-in-polygon tests).
* ``operators`` -- row-level cleanup, deduplication, joins, aggregates,
  imputation, spatial matching, neighbour search, profiling and models.
* ``plans``     -- end-to-end runs (house, apartment and segment valuation,
  location repair, zone price report).
* ``streaming`` -- continuous deduplication of arriving adverts.
* ``jobs``      -- named jobs ``job(spark, base_dir) -> DataFrame`` that read the
  tables under ``base_dir`` and run one analysis.
"""

__version__ = "0.1.0"
