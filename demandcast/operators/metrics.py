"""Error metrics as aggregate expressions (partial aggregation friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_error(y: str = "y", y_hat: str = "y_hat") -> Column:
    return F.pow(F.col(y) - F.col(y_hat), 2)


def rmse(y: str = "y", y_hat: str = "y_hat", where: Column | None = None) -> Column:
    """Root mean squared error over the group's rows (only ``where`` rows if given).

    NULL when no row counts.
    """
    err = squared_error(y, y_hat)
    if where is not None:
        err = F.when(where, err)
    return F.sqrt(F.avg(err))


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0, never NULL)."""
    return F.count(F.when(cond, F.lit(1)))


def round_metric(c: Column, digits: int = 2) -> Column:
    """Round for display, halves to the even digit."""
    return F.bround(c, digits)
