"""Whether two models' errors really differ (Diebold-Mariano test)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAGS = 24  # errors up to a day apart may depend on each other
LIMIT = 1.96  # exceeded by chance in one of twenty cases


def error_difference(aligned: DataFrame) -> DataFrame:
    """Per month and zone: ``n, mean_diff, statistic, better`` from both models' errors in the same hours.

    ``mean_diff`` is how much larger the linear model's squared error is than
    the forest's. ``statistic`` sets it against its standard error, which allows
    for dependence between up to ``LAGS`` rows; it is NULL for series that are no
    longer than that and where the difference never changes.
    """
    loss = lambda y_hat: F.pow(F.col("y_true") - F.col(y_hat), 2)
    both = aligned.where("zone_id is not null and y_pred_lr is not null")
    zone = Window.partitionBy("month", "zone_id")
    d = both.select("month", "zone_id", "ts_hour", (loss("y_pred_lr") - loss("y_pred_rf")).alias("d"))
    centred = d.withColumn("c", F.col("d") - F.avg("d").over(zone))
    earlier = sum(F.lit(2 * (1 - k / (LAGS + 1))) * F.coalesce(F.lag("c", k).over(zone.orderBy("ts_hour")), F.lit(0.0)) for k in range(1, LAGS + 1))
    parts = centred.withColumn("v", F.col("c") * (F.col("c") + earlier))
    found = parts.groupBy("month", "zone_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("d").alias("mean_diff"), F.avg("v").alias("v"), (F.min("d") < F.max("d")).alias("varies")
    )
    statistic = F.when((F.col("n") > LAGS) & F.col("varies"), F.try_divide(F.col("mean_diff"), F.sqrt(F.col("v") / F.col("n"))))
    better = F.when(F.col("statistic") > LIMIT, "rf").when(F.col("statistic") < -LIMIT, "lr")
    return found.withColumn("statistic", statistic).select("month", "zone_id", "n", "mean_diff", "statistic", better.alias("better"))
