"""Labelling device-days by their distance to a fault, and training-set filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.functions.columns import period_of
from faultcast.spec import DISK, PanelSpec


def label_days(readings_with_fault: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Add ``days_to_fault`` (fault day minus day) and ``label`` (1 when 0..horizon, else 0).

    No fault gives ``days_to_fault`` null and label 0, never null.
    """
    dist = F.datediff(F.col("fault_time"), F.col(spec.day))
    return readings_with_fault.withColumn("days_to_fault", dist).withColumn(
        "label", F.when(F.col("days_to_fault").between(0, spec.horizon), 1).otherwise(0).cast("int")
    )


def drop_after_fault(labelled: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """Remove readings taken after the fault; the fault day itself and fault-free devices stay."""
    return labelled.where(F.col("fault_time").isNull() | (F.col(spec.day) <= F.col("fault_time")))


def keep_positives_in(labelled: DataFrame, positive_only_periods, period_col: str = "period") -> DataFrame:
    """In the listed periods keep only label-1 rows; other periods pass whole."""
    periods = sorted(set(positive_only_periods))
    if not periods:
        return labelled
    return labelled.where(~F.col(period_col).isin(periods) | (F.col("label") == 1))


def with_period(df: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    return df.withColumn("period", period_of(F.col(spec.day)))


def class_balance(labelled: DataFrame, spec: PanelSpec = DISK, by: str = "period") -> DataFrame:
    """Rows and distinct devices per group and label value."""
    return labelled.groupBy(by, "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(*[F.col(c) for c in spec.key]).alias("n_disks"),
    )


def downsample_negatives(df: DataFrame, fraction: float, spec: PanelSpec = DISK, seed: int = 0) -> DataFrame:
    """Keep every positive row and a repeatable ``fraction`` of the negatives.

    The choice hashes key and day, so it is the same on every run, in every
    window and under any partitioning (unlike ``sample``, which depends on
    partition layout).
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in spec.key], F.col(spec.day))
    u = (F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0))
    return df.where((F.col("label") == 1) | (u < F.lit(fraction)))
