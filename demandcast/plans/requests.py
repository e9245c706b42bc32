"""Jobs over the log of requested job runs (arguments as users typed them)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.arguments import split_argument, zone_argument
from demandcast.functions.months import month_forms, underscore_month
from demandcast.sources.tables import read_table

# Targets that build features and so need the month's raw trips.
FEATURE_TARGETS = ("all", "etl", "baseline", "run-lr", "run-rf", "ml")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests")


def month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's month argument in underscore and dash forms (NULL means 2015_01)."""
    month_u, month_d = month_forms(F.col("month_arg"))
    return _requests(spark, data_dir).select("request_id", month_u.alias("month_u"), month_d.alias("month_d"))


def parse_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month, split and zone parameters of each request, with defaults and a validity flag."""
    month_u, _ = month_forms(F.col("month_arg"))
    split_q = split_argument(F.col("split_arg"))
    zone_id = zone_argument(F.col("zone_arg"))
    parsed = _requests(spark, data_dir).select(
        "request_id", "target", month_u.alias("month_u"), split_q.alias("split_q"), zone_id.alias("zone_id")
    )
    valid = (
        F.col("split_q").isNotNull()
        & F.col("zone_id").isNotNull()
        & (F.col("split_q") >= 0)
        & (F.col("split_q") <= 1)
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


def loaded_months(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = ("trips", "legacy_trips")) -> DataFrame:
    """Distinct load months (``YYYY_MM``) present in the raw trip tables."""
    parts = [read_table(spark, data_dir, t).select(underscore_month(F.col("load_month")).alias("month_u")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def months_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested months that feature-building targets need but no raw rows exist for."""
    month_u, _ = month_forms(F.col("month_arg"))
    wanted = _requests(spark, data_dir).where(F.col("target").isin(*FEATURE_TARGETS)).select(month_u.alias("month_u"))
    missing = wanted.join(loaded_months(spark, data_dir), "month_u", "left_anti")
    return missing.groupBy("month_u").agg(F.count(F.lit(1)).alias("n_requests"))
