"""Time-ordered train/test split.

The cutoff of a group (a month) is the k-th smallest ``ts_hour`` over the
group's rows of all zones, with ``k = max(1, ceil(q * n))`` computed in double
precision and ties counted as separate rows; rows at or before the cutoff
train, the rest test. This is the value an exact quantile with zero error
returns.

The exact cutoff never sorts the rows themselves: rows are first counted per
(group, hour), which leaves at most one row per hour of the group, and only
that small table is ordered for the running sum. The cutoff table has one row
per group and split, so joining it back is cheap; adaptive execution
broadcasts it once its real size is known and keeps a shuffle join beyond the
broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.timestamps import hour_index


def _split_values(q: float | Sequence[float]) -> list[float]:
    return [float(q)] if isinstance(q, (int, float)) else [float(v) for v in q]


def rank_position(q: Column, n: Column) -> Column:
    """``max(1, ceil(q * n))`` in double precision."""
    return F.greatest(F.lit(1).cast("bigint"), F.ceil(q.cast("double") * n.cast("double")))


def time_cutoffs(
    rows: DataFrame,
    q: float | Sequence[float] = 0.8,
    group: Sequence[str] = ("month",),
    ts: str = "ts_hour",
) -> DataFrame:
    """Exact cutoff per group and split quantile.

    Returns ``*group, split_q, n, cutoff, n_train``; ties at the cutoff all
    train, so ``n_train`` may exceed the rank.
    """
    group = list(group)
    counts = rows.groupBy(*group, ts).agg(F.count(F.lit(1)).alias("_c"))
    qs = _split_values(q)
    counts = counts.withColumn("split_q", F.explode(F.array(*[F.lit(v) for v in qs])))
    keys = group + ["split_q"]
    running = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {"_cum": F.sum("_c").over(running), "n": F.sum("_c").over(whole)}
    )
    reached = ranked.where(F.col("_cum") >= rank_position(F.col("split_q"), F.col("n")))
    return reached.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.min(ts).alias("cutoff"),
        F.min_by("_cum", ts).alias("n_train"),
    )


def approx_time_cutoffs(
    rows: DataFrame,
    q: float = 0.8,
    group: Sequence[str] = ("month",),
    ts: str = "ts_hour",
    accuracy: int = 10_000,
) -> DataFrame:
    """Cutoff per group from a quantile sketch, for inputs too large to rank.

    ``percentile_approx`` keeps a mergeable summary per task, so the cost is
    one pass with partial aggregation. Its rank error is at most
    ``n / accuracy``; the returned hour is one present in the data. ``n`` is
    exact.
    """
    group = list(group)
    idx = rows.select(*group, hour_index(F.col(ts)).alias("_h"))
    est = idx.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_h", float(q), accuracy).alias("_cut_h"),
    )
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return est.select(
        *group,
        F.lit(float(q)).alias("split_q"),
        "n",
        F.timestamp_add("HOUR", F.col("_cut_h"), epoch).alias("cutoff"),
    )


def temporal_split(
    rows: DataFrame,
    cutoffs: DataFrame,
    group: Sequence[str] = ("month",),
    ts: str = "ts_hour",
) -> DataFrame:
    """Attach ``split_q`` and ``is_train`` (``ts <= cutoff``) from the group's cutoff.

    With several split quantiles in ``cutoffs`` each row appears once per
    quantile.
    """
    cut = cutoffs.select(*group, "split_q", "cutoff")
    return rows.join(cut, list(group), "inner").withColumn(
        "is_train", F.col(ts) <= F.col("cutoff")
    )
