"""Hourly demand analytics and forecasting on Spark.

The package turns raw, timestamped trip records into an hourly demand panel
(one row per load month, zone and clock hour), derives calendar, lag and
rolling features, backtests seasonal-naive, linear and random-forest
forecasters on a time-ordered holdout, and stores and compares their results.

Layout:

- ``functions``: column expressions (month keys, wall-clock time parsing and
  flooring, calendar fields, argument parsing).
- ``sources``: reading raw tables, resolving drifted column names, and the
  month-partitioned layer and result stores.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (hourly counts,
  gap filling, lag and rolling features, cutoffs, splits, error metrics,
  forecasters, run selection).
- ``plans``: the jobs a data team runs, each taking a ``SparkSession`` and the
  folder holding the input tables.
- ``streaming``: Structured Streaming versions of ingest and aggregation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
