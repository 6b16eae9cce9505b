"""loadcast: time-series feature engineering, backtesting and forecasting of
metered electric load on Spark.

Every operator is a function from DataFrame(s) to a DataFrame, so jobs compose
as lazy Spark plans. Series are identified by key columns (``series_id`` in the
load tables) and ordered by a wall-clock ``TIMESTAMP_NTZ`` column, so nothing
depends on the session time zone.

Subpackages:

* ``sources``   -- reading the load tables, curating raw deliveries, CSV exports.
* ``functions`` -- column expressions: calendar fields, wall-clock arithmetic,
  tolerant date parsing.
* ``operators`` -- positions, lags, rolling windows, folds, profiling, metrics,
  per-series boosted trees.
* ``plans``     -- the end-to-end jobs, one function ``(spark, data_dir)`` each.
* ``streaming`` -- incremental ingestion and monitoring with Structured Streaming.
"""

__version__ = "0.1.0"
