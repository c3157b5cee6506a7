"""clickstar: an online shop's clickstream files turned into a star schema, on Spark.

The library cleans raw event CSV, stages it in a lossless CSV dialect, lands it
with the landing types, and folds each landed batch into five dimensions and one
fact with insert-only merges.  Star tables are Parquet, partitioned by the load
that wrote them, so any past state can be read or restored.

Subpackages:

* ``sources``   -- CSV reading and writing, typed landing, export-file checks, tables
* ``functions`` -- column expressions (calendar parts, look-back, CSV fields)
* ``operators`` -- cleaning, keys, dimensions, lookups, merges, windows, reports
* ``plans``     -- load assignment, star loads, schedule replay, history, scheduled runs
* ``streaming`` -- file-stream cleaner, ingest and star load
* ``jobs``      -- ready-made jobs over a folder of source tables
"""

__all__ = ["schemas"]
