"""Jobs over delivered telemetry: validation, the daily grain, scans and preparation reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.jobs import common
from faultcast.operators.labels import class_balance, keep_positives_in
from faultcast.operators.quality import (
    approx_entities_per_day,
    distinct_rows as distinct_rows_op,
    fleet_daily_health as fleet_daily_health_op,
    grain_conflicts as grain_conflicts_op,
    late_reading_counts as late_reading_counts_op,
    prune_report,
)
from faultcast.plans.preparation import label_months, materialize_missing_periods, read_store
from faultcast.plans.preparation import stage_row_counts as stage_row_counts_op
from faultcast.sources.telemetry import delivered_in, metric_like_columns, scan_periods, scan_trailing_days, valid_rows
from faultcast.session import input_tag, run_dir, work_dir
from faultcast.sources.sinks import read_validated, split_valid_and_quarantine
from faultcast.spec import DISK, SCHEDULE


def validate_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered row with its parsed day and a reason when the day is malformed.

    Valid rows are written to the clean table and malformed ones, with their
    reason, to the quarantine table (two partitions of one write under the
    input's work folder); the counts are gathered during that write and
    printed.  The returned rows are the two tables read back.
    """
    out = run_dir(spark, input_tag(tables_dir), "validated-split")
    counts = split_valid_and_quarantine(common.validated(spark, tables_dir), out)
    print(f"valid rows: {counts['valid']}, quarantined rows: {counts['bad']}")
    return read_validated(spark, out)


def dedupe_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily grain: one reading per disk and day, the latest one."""
    clean = common.clean(spark, tables_dir)
    return clean.select(*DISK.key, DISK.day, *DISK.metrics, DISK.order_col, DISK.file_day)


def distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered telemetry without exact copies."""
    return distinct_rows_op(common.telemetry(spark, tables_dir))


def grain_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days delivered more than once, and whether the copies disagree."""
    return grain_conflicts_op(common.valid(spark, tables_dir), DISK)


def scan_months(spark: SparkSession, tables_dir: str, months=("202105", "202106")) -> DataFrame:
    """Valid rows of the requested months, repeats kept."""
    rows = scan_periods(valid_rows(delivered_in(common.telemetry(spark, tables_dir), months), DISK), months, DISK)
    return rows.select(*DISK.key, DISK.day, DISK.order_col, "period")


def trailing_window_rows(spark: SparkSession, tables_dir: str, day: _dt.date = _dt.date(2021, 7, 15)) -> DataFrame:
    """Valid rows delivered in the five daily files ending on ``day``."""
    rows = scan_trailing_days(common.valid(spark, tables_dir), day, SCHEDULE.lookback_days, DISK)
    return rows.select(*DISK.key, DISK.day, DISK.file_day, DISK.order_col)


def late_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per daily file: rows, malformed rows, late rows, largest delay and disks."""
    return late_reading_counts_op(common.validated(spark, tables_dir), DISK)


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per month through validation, the daily grain and the post-fault drop."""
    return stage_row_counts_op(common.validated(spark, tables_dir), common.faults(spark, tables_dir), DISK)


def prune_uninformative_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns that are all null or single-valued over the valid rows."""
    valid = common.valid(spark, tables_dir)
    return prune_report(spark, valid, metric_like_columns(valid))


def approx_disks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct disks and exact rows per reading day."""
    return approx_entities_per_day(common.valid(spark, tables_dir), DISK)


def labelled_store(spark: SparkSession, tables_dir: str) -> str:
    """The month store of an input; the suffix changes whenever labelling changes."""
    version = common.input_version(spark, tables_dir, (common.TELEMETRY, common.FAULTS))
    return work_dir(spark, input_tag(tables_dir), f"labelled-v1-{version}")


def label_telemetry_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled months March to June: fault attached, 30-day label, post-fault rows dropped.

    Months are stored partitioned by period; only months not stored yet are
    labelled and written, a stored month is never rewritten, and the row
    counts before and after dropping post-fault rows are printed.
    """
    store = labelled_store(spark, tables_dir)
    report = materialize_missing_periods(spark, common.telemetry(spark, tables_dir), common.faults(spark, tables_dir),
                                         store, SCHEDULE.label_months, DISK)
    print(f"labelled months written: {report.written}; rows before/after post-fault drop: "
          f"{report.rows_before_drop}/{report.rows_kept}")
    return read_store(spark, store, SCHEDULE.label_months)


def labelled_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and disks per labelled month and label."""
    return class_balance(label_telemetry_months(spark, tables_dir), DISK)


def positive_only_months(spark: SparkSession, tables_dir: str, months=("202104", "202105", "202106"),
                         positive_only=("202104",)) -> DataFrame:
    """Training rows where the positive-only months keep just their label-1 rows."""
    labelled = label_months(common.telemetry(spark, tables_dir), common.faults(spark, tables_dir), months, DISK)
    out = keep_positives_in(labelled, positive_only)
    return out.select(*DISK.key, DISK.day, F.col("label"), "period")


def materialize_missing_months(spark: SparkSession, tables_dir: str, store: str,
                               months=SCHEDULE.label_months) -> DataFrame:
    """Store the requested labelled months that ``store`` lacks; report every stored period.

    Months already stored are left exactly as they are; a second run writes nothing.
    """
    report = materialize_missing_periods(spark, common.telemetry(spark, tables_dir), common.faults(spark, tables_dir),
                                         store, months, DISK)
    counts = read_store(spark, store).groupBy("period").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.withColumn("written", F.col("period").isin(report.written or [""]))


def fleet_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet monitoring per day and model: disks reporting, temperature, and disks with reallocated sectors."""
    return fleet_daily_health_op(common.clean(spark, tables_dir), DISK)
