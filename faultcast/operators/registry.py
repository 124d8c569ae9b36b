"""The first-seen registry: insert-only state per device.

A device enters the registry once, with its earliest day in the batch that
first shows it; existing entries never change, even when a later batch holds
an earlier day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultcast.spec import DISK, PanelSpec


def first_seen(valid: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """First and last reading day and number of distinct days, per key."""
    return valid.groupBy(*spec.key).agg(
        F.min(spec.day).alias("first_day"),
        F.max(spec.day).alias("last_day"),
        F.count_distinct(spec.day).alias("n_days"),
    )


def find_unregistered(valid: DataFrame, registry: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Keys that report telemetry but have no registry row (all key parts compared exactly)."""
    firsts = valid.groupBy(*spec.key).agg(F.min(spec.day).alias("first_day"))
    return firsts.join(registry.select(*spec.key), list(spec.key), "left_anti")


def registered_after_first_reading(valid: DataFrame, registry: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Registry rows whose first-seen day is later than the key's earliest reading."""
    firsts = valid.groupBy(*spec.key).agg(F.min(spec.day).alias("first_day"))
    return (
        registry.select(*spec.key, "dt_first")
        .join(firsts, list(spec.key), "inner")
        .where(F.col("dt_first") > F.col("first_day"))
        .withColumn("lag_days", F.datediff("dt_first", "first_day"))
    )


def new_entities_over_span(valid: DataFrame, registry: DataFrame, start: _dt.date, end: _dt.date,
                           lookback: int = 4, spec: PanelSpec = DISK) -> DataFrame:
    """Registry rows added by processing file days ``start`` .. ``end`` in order.

    The batch of file day f is the rows delivered in files f - lookback .. f.
    Replaying the days one by one is equivalent to one aggregation: a key first
    appears in the batch of f* = min over its rows of max(file_day, start), and
    its ``dt_first`` is its earliest day among the rows of that batch, which
    are exactly its rows with max(file_day, start) = f*.  ``min`` of the struct
    (f*, day) gives both at once.  A hash pre-aggregation to the earliest day
    per key and file day comes first, so a device with many readings a day
    reaches the shuffle as one row per file.
    Output: key, dt_first, registered_on.
    """
    lo = start - _dt.timedelta(days=lookback)
    first_batch = F.greatest(F.col(spec.file_day), F.lit(start))
    per_file = (
        valid.where(F.col(spec.file_day).between(F.lit(lo), F.lit(end)))
        .groupBy(*spec.key, spec.file_day)
        .agg(F.min(spec.day).alias(spec.day))
    )
    firsts = (
        per_file.groupBy(*spec.key)
        .agg(F.min(F.struct(first_batch.alias("f"), F.col(spec.day).alias("d"))).alias("_m"))
        .select(*spec.key, F.col("_m.d").alias("dt_first"), F.col("_m.f").alias("registered_on"))
    )
    return firsts.join(registry.select(*spec.key), list(spec.key), "left_anti")


def registry_after(registry: DataFrame, added: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """The whole registry: original rows (registered_on null) followed by the added ones."""
    base = registry.select(*spec.key, "dt_first", F.lit(None).cast("date").alias("registered_on"))
    return base.unionByName(added.select(*spec.key, "dt_first", "registered_on"))


def new_per_day(spark: SparkSession, added: DataFrame, start: _dt.date, end: _dt.date) -> DataFrame:
    """New keys per run day over the whole span (days without new keys included) and the running total.

    The day spine is generated by Spark (``sequence``), and the running total
    is a window over the per-day counts, one row per day, never per key.
    """
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("run_day"))
    counts = added.groupBy(F.col("registered_on").alias("run_day")).agg(F.count(F.lit(1)).alias("new_disks"))
    daily = spine.join(counts, "run_day", "left").withColumn("new_disks", F.coalesce("new_disks", F.lit(0)).cast("bigint"))
    running = F.sum("new_disks").over(Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("total_new", running.cast("bigint"))


def repaired_registry(valid: DataFrame, registry: DataFrame, hours: str = "smart_9raw", spec: PanelSpec = DISK) -> DataFrame:
    """The registry with lost devices added and first days that readings disprove moved back.

    A reading proves use on its day and, with power-on ``hours``, that many full days earlier.  ``change`` says
    what happened to a device: added, moved or kept.
    """
    running = F.when(F.col(hours) >= 0, F.floor(F.col(hours) / 24).cast("int"))  # null or negative hours prove the day alone
    proven = valid.groupBy(*spec.key).agg(F.min(F.date_sub(spec.day, F.coalesce(running, F.lit(0)))).alias("_proven"))
    before = registry.select(*spec.key, F.col("dt_first").alias("dt_before"), F.lit(True).alias("_known"))
    both = proven.join(before, list(spec.key), "full").withColumn("dt_first", F.least("dt_before", "_proven"))
    change = F.when(F.col("_known").isNull(), "added").when(F.col("dt_first") < F.col("dt_before"), "moved").otherwise("kept")
    return both.select(*spec.key, "dt_first", "dt_before", change.alias("change"))
