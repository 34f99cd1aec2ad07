"""Bike-share trip analytics on Spark.

The package turns raw bike-share trip data into demand, pricing and fleet
unit-economics tables. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst can prune columns, push filters
into the scan and combine aggregates map-side before any shuffle.

Sub-packages:

* ``sources``   -- typed readers for the legacy trip extract, the monthly ride
  files and the what-if scenario table, plus table writers.
* ``functions`` -- column expressions: calendar parts, Russian labels, readable
  durations, rider profile labels, fares and rounding.
* ``operators`` -- cleaning, demand summaries, fleet segmentation, per-bike
  economics, fleet insights, modern-ride summaries, audits and sketches.
* ``plans``     -- end-to-end jobs that write their result tables.
* ``streaming`` -- Structured Streaming ingestion and running totals.
* ``jobs``      -- one ``(spark, data_dir) -> DataFrame`` entry per report.
"""

__version__ = "0.1.0"
