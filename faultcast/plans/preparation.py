"""Raw telemetry months to labelled months, stored once per month.

Plan: scan -> validate -> daily grain (one partial aggregation) -> join the
one fault per device (small side; Spark broadcasts it when its measured size
allows, otherwise shuffles) -> label -> drop post-fault rows -> write
partitioned by month.  The big table is shuffled once, for the daily grain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from faultcast.operators.faults import attach_fault, first_fault_per_entity
from faultcast.operators.labels import drop_after_fault, label_days
from faultcast.sources import fs
from faultcast.sources.telemetry import clean_readings, delivered_in, scan_periods, valid_rows
from faultcast.spec import DISK, PanelSpec


def labelled_rows(raw: DataFrame, faults: DataFrame, periods, spec: PanelSpec = DISK) -> DataFrame:
    """All clean readings of the periods, labelled, post-fault rows included."""
    valid = scan_periods(valid_rows(delivered_in(raw, periods, spec), spec), periods, spec)
    clean = clean_readings(valid, spec)
    labelled = label_days(attach_fault(clean, first_fault_per_entity(faults, spec), spec), spec)
    return labelled.withColumn("period", F.date_format(F.col(spec.day), "yyyyMM"))


def labelled_columns(spec: PanelSpec = DISK) -> list[str]:
    return [*spec.key, spec.day, *spec.metrics, "fault_time", "label", "period"]


def label_months(raw: DataFrame, faults: DataFrame, periods, spec: PanelSpec = DISK) -> DataFrame:
    """Labelled months: clean readings of the periods that are not post-fault rows."""
    return drop_after_fault(labelled_rows(raw, faults, periods, spec), spec).select(*labelled_columns(spec))


@dataclass
class StoreReport:
    """Outcome of one materialization run."""

    requested: list[str]
    written: list[str]
    rows_before_drop: int
    rows_kept: int


def stored_periods(spark: SparkSession, store: str) -> list[str]:
    return fs.partition_values(spark, store, "period")


def materialize_missing_periods(spark: SparkSession, raw: DataFrame, faults: DataFrame, store: str,
                                periods, spec: PanelSpec = DISK) -> StoreReport:
    """Label and store only the requested periods that the store lacks.

    Existence is checked, not freshness: a stored month is never rewritten.
    Missing months are written in one job with dynamic partition overwrite, so
    a rerun after a failure replaces only the months it is writing.  Row
    counts before and after dropping post-fault rows are gathered with
    ``observe`` during that same job.
    """
    requested = sorted(set(periods))
    have = set(stored_periods(spark, store))
    missing = [p for p in requested if p not in have]
    if not missing:
        return StoreReport(requested, [], 0, 0)
    before, after = Observation("labelled_before_drop"), Observation("labelled_kept")
    rows = labelled_rows(raw, faults, missing, spec).observe(before, F.count(F.lit(1)).alias("n"))
    kept = drop_after_fault(rows, spec).select(*labelled_columns(spec)).observe(after, F.count(F.lit(1)).alias("n"))
    # every task writes its own files into the months it holds; no month is funnelled into one task
    (
        kept.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(store)
    )
    return StoreReport(requested, missing, int(before.get["n"]), int(after.get["n"]))


def read_store(spark: SparkSession, store: str, periods=None) -> DataFrame:
    """Read stored labelled months; the period filter prunes partitions."""
    # partition discovery would type yyyyMM as a number; the period is text
    df = spark.read.parquet(store).withColumn("period", F.col("period").cast("string"))
    if periods is not None:
        df = df.where(F.col("period").isin(sorted(set(periods))))
    return df


def stage_row_counts(validated: DataFrame, faults: DataFrame, spec: PanelSpec = DISK,
                     parsed_day: str = "day") -> DataFrame:
    """Rows per month through preparation: valid, clean, kept, positive; invalid rows in a null period.

    Each stage is pre-aggregated to one row per month before the union, so the
    final report is a tiny aggregation.
    """
    valid = validated.where(F.col(parsed_day).isNotNull()).drop(spec.raw_day).withColumnRenamed(parsed_day, spec.day)
    period = F.date_format(F.col(spec.day), "yyyyMM")
    v = valid.groupBy(period.alias("period")).agg(F.count(F.lit(1)).alias("rows_valid"))
    clean = label_days(attach_fault(clean_readings(valid, spec), first_fault_per_entity(faults, spec), spec), spec)
    kept_flag = F.col("fault_time").isNull() | (F.col(spec.day) <= F.col("fault_time"))
    c = clean.groupBy(period.alias("period")).agg(
        F.count(F.lit(1)).alias("rows_clean"),
        F.count_if(kept_flag).alias("rows_kept"),
        F.count_if(kept_flag & (F.col("label") == 1)).alias("rows_positive"),
    )
    per_month = v.join(c, "period", "full").select(
        "period",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
          for n in ("rows_valid", "rows_clean", "rows_kept", "rows_positive")],
    )
    invalid = validated.where(F.col(parsed_day).isNull()).agg(F.count(F.lit(1)).alias("rows_valid")).select(
        F.lit(None).cast("string").alias("period"),
        F.col("rows_valid").cast("bigint"),
        *[F.lit(0).cast("bigint").alias(n) for n in ("rows_clean", "rows_kept", "rows_positive")],
    ).where(F.col("rows_valid") > 0)
    return per_month.unionByName(invalid)
