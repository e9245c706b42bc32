"""Forecasts that add up: parts and total are moved as little as their past errors allow."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART, TOTAL = "zone", "city"


def reconciled(forecasts: DataFrame, by: Sequence[str] = ("month", "ts_hour")) -> DataFrame:
    """Add ``y_reconciled``: for each ``by`` the rows of ``level`` 'zone' sum to the row of ``level`` 'city'.

    Of all such values these have the least sum of squared changes, each
    divided by the series' ``variance``. That is a projection with a closed form:
    the gap between total and parts is shared out in proportion to the
    variances. Forecasts that already add up stay as they are, and so do those
    of series that were never wrong while others were.
    """
    total = F.col("level") == TOTAL
    signed = F.when(total, F.col("y_hat")).otherwise(-F.col("y_hat"))
    gaps = forecasts.groupBy(*by).agg(F.sum(signed).alias("_gap"), F.sum("variance").alias("_all"))
    share = F.coalesce(F.try_divide(F.col("variance"), F.col("_all")), F.lit(0.0)) * F.col("_gap")
    return forecasts.join(gaps, list(by)).withColumn("y_reconciled", F.col("y_hat") + F.when(total, -share).otherwise(share)).drop("_gap", "_all")
