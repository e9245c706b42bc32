"""A stored feature table that stays right while counts of single hours change.

The table has the columns of the lag layer and is kept by month and by slice of
the zones. A changed hour touches its own row and up to 168 later rows of its
zone's month, so only the slices holding such zones are worked out again; all
other slices, and all other months, stay as they are on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.demand import KEY
from demandcast.operators.features import lag_features
from demandcast.session import stored
from demandcast.sources.layers import LayerStore

LIVE_FEATURES = "live_features"
SLICES = 32  # of a month's zones: the unit in which features are rewritten
PARTS = ("month", "slice")


def zone_slice(zone: Column) -> Column:
    """The slice a zone's rows are kept in; rows without a zone have one too."""
    return F.pmod(F.xxhash64(zone), F.lit(SLICES)).cast("int")


def same_key(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all ``columns``, where NULL equals NULL."""
    equal = F.lit(True)
    for c in columns:
        equal = equal & left[c].eqNullSafe(right[c])
    return equal


def put_counts(store: LayerStore, counts: DataFrame) -> list[str]:
    """Set the pickups of the hours in ``counts`` and bring all features up to date.

    ``counts`` holds the whole count of each (month, zone, hour), once. Hours it
    lacks keep theirs. Returns the parts rewritten, as ``month/slice``: none if
    every count is stored already, so the same call again changes nothing.
    """
    fresh = counts.select(*KEY, "pickups", zone_slice(F.col("zone_id")).alias("slice"))
    before = store.read(LIVE_FEATURES)
    if before is not None:
        before = before.select(*KEY, "pickups", "slice")
        fresh = fresh.join(before, same_key(fresh, before, [*PARTS, "zone_id", "ts_hour", "pickups"]), "left_anti")
    fresh = stored(fresh, "changed-counts")
    part = F.concat_ws("/", *PARTS)
    parts = sorted(r[0] for r in fresh.select(part).distinct().collect())
    if not parts:
        return []
    series = fresh
    if before is not None:
        # A condition on the folders' columns only: the scan skips all other parts.
        touched = before.where(part.isin(parts))
        series = touched.join(fresh, same_key(touched, fresh, KEY), "left_anti").unionByName(fresh)
    store.overwrite_months(lag_features(series).hint("rebalance", *map(F.col, PARTS)), LIVE_FEATURES, PARTS)
    return parts


def changed_rows(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks or has with other values, and which of both (``change``)."""
    if before is None:
        return after.withColumn("change", F.lit("new"))
    old = before.select(*after.columns, F.lit(True).alias("_had"))
    found = after.join(old, same_key(after, old, KEY), "left")
    change = F.when(old["_had"].isNull(), "new").when(~same_key(after, old, after.columns), "changed")
    return found.select(*[after[c] for c in after.columns], change.alias("change")).where("change IS NOT NULL")
