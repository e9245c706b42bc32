"""Feature build: raw trips -> silver -> fact -> gold -> gold_lag.

Layers live in a :class:`LayerStore`, partitioned by the load month, and
every write replaces only the months it carries. Raw files keep their own
layout; the pickup time and zone are found by alias, and text times are
parsed. A stray pickup stays in the month of the file it came in.

Jobs taking ``store_dir=None`` write to a new folder below the session's
shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from demandcast.functions.months import dash_month, normalise_month, underscore_month
from demandcast.functions.timestamps import parse_text_time
from demandcast.operators.demand import hourly_demand
from demandcast.operators.features import lag_features, with_calendar
from demandcast.operators.quality import REASONS, quality_counts, reconcile_counts, reject_reason
from demandcast.session import new_workspace
from demandcast.sources.columns import (
    TIME_ALIASES,
    ZONE_ALIASES,
    first_field,
    pickup_time,
    pickups_source,
    resolve_columns,
)
from demandcast.sources.layers import (
    FACT,
    GOLD,
    GOLD_LAG,
    LEGACY_SILVER,
    QUARANTINE,
    SILVER,
    LayerStore,
    scan_month,
)
from demandcast.sources.tables import read_table

FACT_COLUMNS = ["month", "zone_id", "ts_hour", "pickups"]
GOLD_COLUMNS = FACT_COLUMNS + ["hour", "dow", "is_weekend"]
GOLD_LAG_COLUMNS = GOLD_COLUMNS + ["lag1", "lag24", "lag168", "roll24_mean", "roll168_mean"]
DEFAULT_MONTH = "2016_01"


def _store(spark: SparkSession, store_dir: str | None) -> LayerStore:
    return LayerStore(spark, store_dir or new_workspace(spark, "layers"))


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows of a month side by side, so that a small layer is written as few files."""
    return rows.hint("rebalance", F.col("month"))


def with_month(raw: DataFrame) -> DataFrame:
    """Raw rows, all columns unchanged, plus ``month`` = load month as ``YYYY_MM``."""
    return raw.withColumn("month", underscore_month(F.col("load_month")))


# ---------------------------------------------------------------- single month


def ingest(store: LayerStore, raw: DataFrame, month: str, skip_present: bool = False) -> bool:
    """Copy the raw rows of ``month`` into silver unchanged, tagged with the month.

    Replaces only that month, so a rerun after a stop leaves exactly one copy.
    Returns False when ``skip_present`` and silver already holds the month.
    Raises FileNotFoundError when the month has no raw rows.
    """
    m = normalise_month(month)
    if skip_present and store.has_month(SILVER, m):
        return False
    rows = raw.where(F.col("load_month") == dash_month(m))
    if rows.isEmpty():
        raise FileNotFoundError(f"no raw rows for month {m}")
    store.overwrite_months(rows.withColumn("month", F.lit(m)), SILVER)
    return True


def build_fact(store: LayerStore, month: str) -> DataFrame:
    """Hourly fact of one silver month; replaces that month of the fact layer."""
    m = normalise_month(month)
    silver = scan_month(store, SILVER, m)
    fact = hourly_demand(pickups_source(silver, month=F.col("month")))
    store.overwrite_months(_by_month(fact), FACT)
    return store.read(FACT, [m]).select(*FACT_COLUMNS)


def build_gold(store: LayerStore, month: str) -> DataFrame:
    """Calendar layer of one fact month; replaces that month of the gold layer."""
    m = normalise_month(month)
    store.overwrite_months(_by_month(with_calendar(scan_month(store, FACT, m))), GOLD)
    return store.read(GOLD, [m]).select(*GOLD_COLUMNS)


def build_gold_lag(store: LayerStore, month: str) -> DataFrame:
    """Calendar, lag and rolling features of one fact month (history within the month)."""
    m = normalise_month(month)
    store.overwrite_months(_by_month(lag_features(scan_month(store, FACT, m))), GOLD_LAG)
    return store.read(GOLD_LAG, [m]).select(*GOLD_LAG_COLUMNS)


def _trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips")


def ingest_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, store_dir: str | None = None) -> DataFrame:
    """Copy one month's raw trips into silver unchanged; returns the stored month."""
    store = _store(spark, store_dir)
    raw = _trips(spark, data_dir)
    ingest(store, raw, month)
    return store.read(SILVER, [normalise_month(month)]).select(*raw.columns, "month")


def build_hourly_fact(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, store_dir: str | None = None) -> DataFrame:
    """Pickups per zone and clock hour of one silver month, stored as the fact layer."""
    store = _store(spark, store_dir)
    ingest(store, _trips(spark, data_dir), month, skip_present=True)
    return build_fact(store, month)


def build_calendar_layer(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, store_dir: str | None = None) -> DataFrame:
    """One month's hourly fact with hour, day of week and weekend flag, stored as gold."""
    store = _store(spark, store_dir)
    ingest(store, _trips(spark, data_dir), month, skip_present=True)
    build_fact(store, month)
    return build_gold(store, month)


def build_lag_layer(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, store_dir: str | None = None) -> DataFrame:
    """One month's hourly fact with calendar, lag and rolling features, stored as gold_lag."""
    store = _store(spark, store_dir)
    ingest(store, _trips(spark, data_dir), month, skip_present=True)
    build_fact(store, month)
    return build_gold_lag(store, month)


def run_etl_month(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH, store_dir: str | None = None) -> DataFrame:
    """The whole feature build of one month; a raw load already in silver is skipped.

    Every step replaces only its month, so a rerun after a stop ends in the
    same layers.
    """
    store = _store(spark, store_dir)
    ingest(store, _trips(spark, data_dir), month, skip_present=True)
    build_fact(store, month)
    build_gold(store, month)
    return build_gold_lag(store, month)


# ---------------------------------------------------------------- all months


def etl_all_months(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Silver, fact, gold and gold_lag of every load month of both trip layouts in one job.

    The older layout's rows go to a silver layer of their own; for the fact,
    its text times are parsed and its zone widened to bigint. Each layer is
    written partitioned by month, and the next one reads it from there.
    """
    store = _store(spark, store_dir)
    pickups = []
    for layer, raw in ((SILVER, _trips(spark, data_dir)), (LEGACY_SILVER, _legacy(spark, data_dir))):
        ingest_all(store, raw, layer)
        silver = store.read(layer)
        if silver is not None:
            pickups.append(pickups_source(silver, month=F.col("month"), zone_type="bigint"))
    if not pickups:
        raise FileNotFoundError(f"no trips under {data_dir}")
    store.overwrite_months(_by_month(hourly_demand(reduce(DataFrame.unionByName, pickups))), FACT)
    fact = store.read(FACT).select(*FACT_COLUMNS)
    store.overwrite_months(_by_month(with_calendar(fact)), GOLD)
    store.overwrite_months(_by_month(lag_features(fact)), GOLD_LAG)
    return store.read(GOLD_LAG).select(*GOLD_LAG_COLUMNS)


def ingest_all(store: LayerStore, raw: DataFrame, layer: str = SILVER) -> None:
    """Copy every load month of the raw rows into silver unchanged, tagged with its month."""
    store.overwrite_months(with_month(raw), layer)


def ingest_new(store: LayerStore, raw: DataFrame, requested: Iterable[str]) -> list[str]:
    """Load into silver the requested months not there yet; returns the months loaded.

    Months already in silver are never rewritten. New months are written by
    replacing their own partitions, so a rerun after a stop does not load a
    month twice.
    """
    spark = raw.sparkSession
    wanted = spark.createDataFrame([(normalise_month(m),) for m in requested], "month string").distinct()
    present = store.months(SILVER)
    new = [r["month"] for r in wanted.join(present, "month", "left_anti").collect()]
    if not new:
        return []
    # Filtered by the stored column, so that the scan skips all other files.
    rows = raw.where(F.col("load_month").isin([*new, *map(dash_month, new)]))
    return store.overwrite_months(with_month(rows), SILVER)


# ---------------------------------------------------------------- quality


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trips with a zone and a pickup time inside the file's month, plus ``month``."""
    raw = with_month(_trips(spark, data_dir))
    reason = reject_reason(F.col("PULocationID"), F.col("tpep_pickup_datetime"), F.col("month"))
    return raw.where(reason.isNull())


def label_trips(raw: DataFrame) -> DataFrame:
    """Raw trips plus ``month`` and the ``reason`` a clean load would reject them (NULL if clean)."""
    time_col, zone_col, is_text = resolve_columns(raw)
    tagged = with_month(raw)
    pickup = pickup_time(raw, time_col, is_text)
    return tagged.withColumn("reason", reject_reason(F.col(zone_col), pickup, F.col("month")))


def quarantine_bad_trips(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Clean rows to silver, rejected rows with their reason to the quarantine layer.

    Returns every row with its reason (NULL for clean rows), read back from
    the two layers.
    """
    store = _store(spark, store_dir)
    raw = _trips(spark, data_dir)
    labelled = label_trips(raw)
    months = [r["month"] for r in labelled.select("month").distinct().collect()]
    store.overwrite_months(labelled.where(F.col("reason").isNull()).drop("reason"), SILVER, also=months)
    store.overwrite_months(labelled.where(F.col("reason").isNotNull()), QUARANTINE, also=months)
    cols = [*raw.columns, "month"]
    clean = store.read(SILVER).select(*cols, F.lit(None).cast("string").alias("reason"))
    bad = store.read(QUARANTINE)
    return clean if bad is None else clean.unionByName(bad.select(*cols, "reason"))


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load month: all rows, rows a clean load rejects by reason, and clean rows."""
    counts = quality_counts(label_trips(_trips(spark, data_dir)))
    return counts.select(
        "month", "n_rows", *[F.col(f"n_{r}").alias(f"n_{r}") for r in REASONS], "n_clean"
    )


def reconcile_layers(raw: DataFrame, silver: DataFrame) -> DataFrame:
    """Per month: raw and silver row counts and whether they are equal."""
    return reconcile_counts(with_month(raw), silver)


# ---------------------------------------------------------------- older layout


def _legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "legacy_trips")


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older layout's text pickup and drop-off times, parsed (NULL when invalid)."""
    return _legacy(spark, data_dir).select(
        "pickup_datetime",
        "dropoff_datetime",
        parse_text_time(F.col("pickup_datetime")).alias("pickup_ts"),
        parse_text_time(F.col("dropoff_datetime")).alias("dropoff_ts"),
    )


def build_fact_legacy(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Hourly fact of the older-layout month: renamed columns resolved, text times parsed."""
    store = _store(spark, store_dir)
    legacy = _legacy(spark, data_dir)
    # One type per layer: the fact holds wide zone ids, the result has the input's type.
    months = store.overwrite_months(_by_month(hourly_demand(pickups_source(legacy, zone_type="bigint"))), FACT)
    zone = legacy.schema[resolve_columns(legacy)[1]].dataType
    return store.read(FACT, months).select(*FACT_COLUMNS).withColumn("zone_id", F.col("zone_id").cast(zone))


def legacy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the older layout: rows, NULL and unparsable time texts, NULL zones."""
    raw = with_month(_legacy(spark, data_dir))
    text = F.col("pickup_datetime")
    parsed = parse_text_time(text)
    return raw.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(text.isNull(), F.lit(1))).alias("n_time_null_input"),
        F.count(F.when(text.isNotNull() & parsed.isNull(), F.lit(1))).alias("n_time_unparsed"),
        F.count(F.when(F.col("pu_location_id").isNull(), F.lit(1))).alias("n_zone_null"),
    )


def resolve_source_columns(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ("trips", "legacy_trips")
) -> DataFrame:
    """Per raw table: the columns used as pickup time and zone, and whether the time is text.

    A table lacking either alias gets NULL here; the jobs that read it reject
    it with a clear error.
    """
    rows = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        time, zone = first_field(df, TIME_ALIASES), first_field(df, ZONE_ALIASES)
        is_text = time and isinstance(time.dataType, StringType)
        rows.append((name, time and time.name, zone and zone.name, is_text))
    return spark.createDataFrame(rows, "source string, time_column string, zone_column string, time_is_text boolean")


# ---------------------------------------------------------------- incremental merge

FACT_BATCHES = "fact_batches"


def merge_fact_batch(store: LayerStore, pickups: DataFrame, batch_id: str) -> list[str]:
    """Merge a delivered batch into the hourly fact; returns the months it touched.

    The fact is kept as per-batch counts partitioned by (month, batch): a
    batch only ever rewrites its own partitions, so merging it again leaves
    the fact unchanged and no other month or batch is read or rewritten. The
    partitions present are the record of merged batches.
    """
    return merge_counts(store, hourly_demand(pickups), batch_id)


def merge_counts(store: LayerStore, counts: DataFrame, batch_id: str) -> list[str]:
    """``merge_fact_batch`` for a batch that is already counted by month, zone and hour."""
    batch = counts.withColumn("batch_id", F.lit(batch_id))
    return store.overwrite_months(_by_month(batch), FACT_BATCHES, partition_by=("month", "batch_id"))


def merged_fact(store: LayerStore, months: Iterable[str] | None = None) -> DataFrame:
    """The hourly fact: counts of all merged batches summed per month, zone and hour."""
    batches = store.read(FACT_BATCHES, months)
    if batches is None:
        raise FileNotFoundError(f"no fact batches under {store.root}")
    return batches.groupBy("month", "zone_id", "ts_hour").agg(F.sum("pickups").alias("pickups"))


def merged_batches(store: LayerStore) -> DataFrame:
    """Batches merged so far, with the months each touched."""
    batches = store.read(FACT_BATCHES)
    if batches is None:
        return store.spark.createDataFrame([], "batch_id string, months array<string>")
    return batches.groupBy("batch_id").agg(F.sort_array(F.collect_set("month")).alias("months"))


def legacy_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of the older layout with the zone widened to bigint."""
    return pickups_source(_legacy(spark, data_dir), zone_type="bigint")


def trip_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups of the current layout."""
    return pickups_source(_trips(spark, data_dir))
