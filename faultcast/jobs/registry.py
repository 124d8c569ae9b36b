"""Jobs over the first-seen registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.jobs import common
from faultcast.operators.registry import (
    find_unregistered,
    first_seen,
    new_entities_over_span,
    new_per_day,
    registered_after_first_reading,
    repaired_registry,
)
from faultcast.session import input_tag, run_dir
from faultcast.spec import DISK, SCHEDULE


def first_seen_per_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last reading day, and distinct reading days, of every disk."""
    return first_seen(common.valid(spark, tables_dir), DISK)


def find_unregistered_disks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disks that report telemetry but have no registry row."""
    return find_unregistered(common.valid(spark, tables_dir), common.registry(spark, tables_dir), DISK)


def registry_after_first_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows dated after the disk's earliest reading."""
    out = registered_after_first_reading(common.valid(spark, tables_dir), common.registry(spark, tables_dir), DISK)
    return out.select(*DISK.key, "dt_first", "first_day", "lag_days")


def added_over_scoring_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return new_entities_over_span(common.valid(spark, tables_dir), common.registry(spark, tables_dir),
                                  SCHEDULE.score_start, SCHEDULE.score_end, SCHEDULE.lookback_days, DISK)


def new_disks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New registry rows per scoring day and their running total."""
    return new_per_day(spark, added_over_scoring_span(spark, tables_dir), SCHEDULE.score_start, SCHEDULE.score_end)


def repair_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the disks that the registry lost and correct first-seen days that readings disprove; stored as a new table."""
    store = run_dir(spark, input_tag(tables_dir), "repaired-registry")
    repaired_registry(common.valid(spark, tables_dir), common.registry(spark, tables_dir), spec=DISK).write.parquet(store)
    return spark.read.parquet(store)
