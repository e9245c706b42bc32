"""Result store: append-only metrics and predictions of backtest runs.

Each run carries a ``run_id`` and ``run_ts``. Predictions are written first
and the metrics row last, so a metrics row marks a run as complete. Both
tables are partitioned so that one run owns its own folders: a retried write
of the same run replaces them instead of adding a second copy.

Format and options are parameters; Parquet is the default. Any file-based
source Spark can write partitioned works the same way.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from demandcast.sources.columns import require_columns

FILE_FORMATS = ("parquet", "orc", "json", "avro")
# The tables' schemas. Reads state them, so that a run named "007" isn't taken for a number.
METRICS = "run_id string, run_ts timestamp, month string, split_q double, rmse double, model string, used_rolling boolean"
PREDICTIONS = (
    "run_id string, run_ts timestamp, zone_id bigint, ts_hour timestamp_ntz, y double, y_hat double, month string, split_q double, model string"
)
IMPORTANCES = "run_id string, run_ts timestamp, month string, position int, feature string, importance double"
FORECASTS = "run_id string, run_ts timestamp, zone_id bigint, ts_hour timestamp_ntz, y_hat double, model string"

LEADERBOARD = "run_id string, run_ts timestamp, month string, model string, rmse double"


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


METRICS_COLUMNS, PREDICTION_COLUMNS, IMPORTANCE_COLUMNS, FORECAST_COLUMNS, LEADERBOARD_COLUMNS = map(
    _names, (METRICS, PREDICTIONS, IMPORTANCES, FORECASTS, LEADERBOARD)
)


class ResultStore:
    """Metrics and predictions tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        if fmt not in FILE_FORMATS:
            raise ValueError(f"results are stored as files ({', '.join(FILE_FORMATS)}), not as {fmt!r}")
        self.fmt = fmt
        self.options = dict(options or {})

    def _write(self, df: DataFrame, name: str, partition_by: list[str]) -> None:
        (
            df.write.format(self.fmt)
            .options(**self.options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(f"{self.root}/{name}")
        )

    def _read(self, name: str, schema: str) -> DataFrame | None:
        try:
            df = self.spark.read.format(self.fmt).options(**self.options).schema(schema).load(f"{self.root}/{name}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return df.select(*_names(schema))

    def append_predictions(self, predictions: DataFrame) -> None:
        """Add a run's test predictions (columns as ``PREDICTION_COLUMNS``)."""
        require_columns(predictions, PREDICTION_COLUMNS, "predictions")
        self._write(predictions.select(*PREDICTION_COLUMNS), "predictions", ["model", "month", "run_id"])

    def append_metrics(self, metrics: DataFrame) -> None:
        """Add a run's metrics rows (columns as ``METRICS_COLUMNS``)."""
        require_columns(metrics, METRICS_COLUMNS, "metrics")
        self._write(metrics.select(*METRICS_COLUMNS), "metrics", ["model", "month", "run_id"])

    def append_importances(self, importances: DataFrame) -> None:
        """Add the feature importances of a forest run (columns as ``IMPORTANCE_COLUMNS``)."""
        require_columns(importances, IMPORTANCE_COLUMNS, "importances")
        self._write(importances.select(*IMPORTANCE_COLUMNS), "importances", ["month", "run_id"])

    def append_forecasts(self, forecasts: DataFrame) -> None:
        """Add a run's forecasts of hours that have no counts yet (columns as ``FORECAST_COLUMNS``)."""
        require_columns(forecasts, FORECAST_COLUMNS, "forecasts")
        self._write(forecasts.select(*FORECAST_COLUMNS), "forecasts", ["model", "run_id"])

    def append_leaderboard(self, latest: DataFrame) -> None:
        """Add the standing of all models at the time of one report (columns as ``LEADERBOARD_COLUMNS``)."""
        require_columns(latest, LEADERBOARD_COLUMNS, "leaderboard")
        self._write(latest.select(*LEADERBOARD_COLUMNS), "leaderboard", ["run_id"])

    def leaderboard(self) -> DataFrame | None:
        return self._read("leaderboard", LEADERBOARD)

    def forecasts(self) -> DataFrame | None:
        return self._read("forecasts", FORECASTS)

    def importances(self) -> DataFrame | None:
        return self._read("importances", IMPORTANCES)

    def predictions(self) -> DataFrame | None:
        return self._read("predictions", PREDICTIONS)

    def metrics(self) -> DataFrame | None:
        return self._read("metrics", METRICS)
