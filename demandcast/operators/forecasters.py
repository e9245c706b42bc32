"""Forecasters: seasonal naive, least squares and random forest.

Scoring is one step ahead: a test row's features use actual earlier values.
Nothing is forecast past the data and no prediction is clipped.

Least squares is fitted for many groups (months, or growing windows of
months) in one pass: each group's normal equations ``X'X b = X'y`` are
summed by a partially aggregated ``groupBy``, so the data is read once and
only a (p+1)^2 summary per group leaves the executors. The tiny systems are
solved with NumPy inside ``mapInPandas`` and the coefficients joined back to
score rows with plain column arithmetic.

The forest uses MLlib's distributed ``RandomForestRegressor``, one model per
month, since a forest has no mergeable summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Random forest settings: 200 trees of depth at most 12, at least 2 rows per
# child node, 80% row subsample per tree, a third of the features per split,
# seed 42; MLlib defaults otherwise (32 bins, variance impurity, bootstrap).
FOREST_PARAMS = {
    "numTrees": 200,
    "maxDepth": 12,
    "minInstancesPerNode": 2,
    "subsamplingRate": 0.8,
    "featureSubsetStrategy": "onethird",
    "seed": 42,
}
# Execution settings that do not change the model: keep each row's node id
# cached between levels instead of re-walking the trees, and give the split
# search more memory per pass so fewer passes over the data are needed.
FOREST_EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10}


def naive_forecast(
    fact: DataFrame,
    season: int = 24,
    partition_by: Sequence[str] = ("month", "zone_id"),
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """``y`` and ``y_hat`` = the count ``season`` rows earlier in the series.

    Rows without such an earlier row are dropped.
    """
    order = [F.col("ts_hour").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]
    w = Window.partitionBy(*partition_by).orderBy(*order)
    return (
        fact.withColumn("y_hat", F.lag("pickups", season).over(w).cast("double"))
        .withColumn("y", F.col("pickups").cast("double"))
        .where(F.col("y_hat").isNotNull())
    )


# ---------------------------------------------------------------- least squares


def _terms(features: Sequence[str]) -> list[str]:
    return ["intercept"] + list(features)


def normal_equations(rows: DataFrame, features: Sequence[str], group: Sequence[str], label: str = "label") -> DataFrame:
    """Per group: ``n``, the upper triangle of ``X'X`` (``xtx_<i>_<j>``) and ``X'y`` (``xty_<i>``)."""
    xs: list[Column] = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    p = len(xs)
    y = F.col(label).cast("double")
    sums = [F.sum(xs[i] * xs[j]).alias(f"xtx_{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(xs[i] * y).alias(f"xty_{i}") for i in range(p)]
    return rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), *sums)


def _stat_columns(stats: DataFrame) -> list[str]:
    return [c for c in stats.columns if c.startswith("xtx_") or c.startswith("xty_")]


def accumulate_equations(stats: DataFrame, order: str) -> DataFrame:
    """Running sums of the normal equations over groups in ``order`` (growing windows).

    The input has one small row per group (a month), so a running sum over it
    is cheap even though it runs in a single task.
    """
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = ["n"] + _stat_columns(stats)
    return stats.select(order, *[F.sum(c).over(w).alias(c) for c in sums])


def solve_equations(stats: DataFrame, p: int) -> DataFrame:
    """Least-squares coefficients (intercept first) for each row of normal equations.

    Collinear features have no unique solution; the minimum-norm one is
    returned, which still gives the least-squares predictions on the
    training rows.
    """
    stat_cols = _stat_columns(stats)
    upper = [f"xtx_{i}_{j}" for i in range(p) for j in range(i, p)]
    cross = [f"xty_{i}" for i in range(p)]
    keys = [f for f in stats.schema.fields if f.name not in stat_cols]
    packed = stats.select(
        *[f.name for f in keys],
        F.array(*[F.col(c) for c in upper]).alias("xtx"),
        F.array(*[F.col(c) for c in cross]).alias("xty"),
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys) + ", coefficients array<double>"

    # Self-contained so it ships to the Python workers by value.
    def solve_batches(batches):
        import numpy as np

        iu = np.triu_indices(p)
        for pdf in batches:
            out = []
            for xtx, xty in zip(pdf["xtx"], pdf["xty"]):
                a = np.zeros((p, p))
                a[iu] = np.asarray(xtx, dtype=float)
                a = a + np.triu(a, 1).T
                b = np.asarray(xty, dtype=float)
                # Scale to a unit diagonal before solving: same solution, far
                # better conditioned when feature magnitudes differ.
                d = np.sqrt(np.diag(a))
                d[d == 0] = 1.0
                sol, *_ = np.linalg.lstsq(a / np.outer(d, d), b / d, rcond=None)
                out.append((sol / d).tolist())
            yield pdf.drop(columns=["xtx", "xty"]).assign(coefficients=out)

    return packed.mapInPandas(solve_batches, schema)


def fit_linear(train: DataFrame, features: Sequence[str], group: Sequence[str] = ("month",), label: str = "label") -> DataFrame:
    """One least-squares model per group: ``*group, n, coefficients``."""
    stats = normal_equations(train, features, group, label)
    return solve_equations(stats, len(features) + 1)


def linear_prediction(features: Sequence[str], coefficients: str = "coefficients") -> Column:
    """``b0 + sum(b_i * x_i)`` from a coefficients array column."""
    c = F.col(coefficients)
    expr = c[0]
    for i, f in enumerate(features, start=1):
        expr = expr + c[i] * F.col(f).cast("double")
    return expr


def predict_linear(rows: DataFrame, models: DataFrame, features: Sequence[str], on: Sequence[str] = ("month",)) -> DataFrame:
    """Score rows with their group's coefficients; adds ``y_hat``."""
    coef = models.select(*on, "coefficients")
    return (
        rows.join(coef, list(on), "inner")
        .withColumn("y_hat", linear_prediction(features))
        .drop("coefficients")
    )


def coefficient_rows(models: DataFrame, features: Sequence[str], group: Sequence[str] = ("month",)) -> DataFrame:
    """One row per group and term: ``*group, term, coefficient``."""
    terms = F.array(*[F.lit(t) for t in _terms(features)])
    return models.select(
        *group, F.explode(F.arrays_zip(terms.alias("term"), F.col("coefficients").alias("coefficient"))).alias("z")
    ).select(*group, "z.term", "z.coefficient")


# ---------------------------------------------------------------- random forest


def fit_forest(train: DataFrame, features: Sequence[str], label: str = "label", **params):
    """Fit an MLlib random forest pipeline (assembler + forest) on ``train``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    settings = {**FOREST_PARAMS, **FOREST_EXECUTION}
    settings.update(params)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    forest = RandomForestRegressor(featuresCol="_features", labelCol=label, predictionCol="y_hat", **settings)
    return Pipeline(stages=[assembler, forest]).fit(train)


def forest_importances(model, features: Sequence[str]) -> list[tuple[int, str, float]]:
    """(position, feature, normalised importance) in feature order."""
    forest = model.stages[-1]
    values = forest.featureImportances.toArray()
    return [(i + 1, f, float(values[i])) for i, f in enumerate(features)]
