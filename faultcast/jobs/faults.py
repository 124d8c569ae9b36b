"""Jobs over fault records and the labels they give to disk-days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.jobs import common
from faultcast.operators.faults import (
    attach_fault,
    attach_fault_tags as attach_fault_tags_op,
    earliest_fault_per_entity,
    fault_tag_groups as fault_tag_groups_op,
    first_fault_per_entity,
)
from faultcast.operators.labels import drop_after_fault, label_days
from faultcast.spec import DISK


def first_fault_per_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first fault record of each disk in file order."""
    return first_fault_per_entity(common.faults(spark, tables_dir), DISK)


def earliest_fault_per_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest fault day of each disk, with its number of fault records."""
    return earliest_fault_per_entity(common.faults(spark, tables_dir), DISK)


def fault_tag_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault kinds per serial, model and fault day, joined in file order."""
    return fault_tag_groups_op(common.faults(spark, tables_dir), DISK)


def attach_fault_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tag group of a disk's serial and model attached to each clean reading."""
    clean = common.clean(spark, tables_dir).select(*DISK.key, DISK.day)
    groups = fault_tag_groups_op(common.faults(spark, tables_dir), DISK)
    return attach_fault_tags_op(clean, groups).select(*DISK.key, DISK.day, "fault_time_1", "tag")


def labelled_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = common.clean(spark, tables_dir)
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK)
    return label_days(attach_fault(clean, first, DISK), DISK)


def label_disk_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean reading with its fault day, distance to it and 30-day label."""
    return labelled_clean(spark, tables_dir).select(*DISK.key, DISK.day, "fault_time", "days_to_fault", "label")


def drop_post_fault_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings up to and including the fault day."""
    kept = drop_after_fault(labelled_clean(spark, tables_dir), DISK)
    return kept.select(*DISK.key, DISK.day, "fault_time")


def last_seen_of_faulted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last reporting day of each faulted disk and how long after its fault that was."""
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK).select(*DISK.key, "fault_time")
    last = common.valid(spark, tables_dir).groupBy(*DISK.key).agg(F.max(DISK.day).alias("dt_last"))
    return (
        last.join(first, list(DISK.key), "inner")
        .withColumn("days_after_fault", F.datediff("dt_last", "fault_time"))
        .select(*DISK.key, "dt_last", "fault_time", "days_after_fault")
    )
