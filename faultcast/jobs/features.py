"""Jobs that derive per disk-day features, and the training feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.functions.columns import entity_id, serial_int
from faultcast.jobs import common
from faultcast.operators.faults import attach_fault, first_fault_per_entity
from faultcast.operators.features import (
    add_calendar_features,
    attach_age,
    calendar_flags as calendar_flags_op,
    calendar_lag_values as calendar_lag_values_op,
    count_positive_metrics as count_positive_metrics_op,
    log_raw_metrics as log_raw_metrics_op,
    metric_slopes as metric_slopes_op,
    raw_normalized_ratios,
)
from faultcast.operators.labels import downsample_negatives as downsample_op
from faultcast.operators.labels import drop_after_fault, label_days
from faultcast.plans.boundary import drop_tomek_links as drop_tomek_links_op
from faultcast.plans.ensemble import category_index, fit_categories
from faultcast.plans.preparation import label_months
from faultcast.plans.training import assemble_feature_vector as assemble_op
from faultcast.plans.training import build_training_features as build_training_features_op
from faultcast.plans.training import window_summary
from faultcast.spec import DISK, DISK_DUAL_ATTRIBUTES, SCHEDULE


def log_raw_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw counters of each clean reading as ln(1 + x)."""
    out = log_raw_metrics_op(common.clean(spark, tables_dir), DISK)
    return out.select(*DISK.key, DISK.day, *DISK.raw_metrics)


def metric_slopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-day calendar trend of every metric, per disk and day."""
    return metric_slopes_op(common.clean(spark, tables_dir), DISK)


def calendar_lag_values(spark: SparkSession, tables_dir: str, col: str = "smart_194raw") -> DataFrame:
    """Temperature exactly one, two and three calendar days earlier."""
    return calendar_lag_values_op(common.clean(spark, tables_dir), col, DISK)


def disk_age_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age in days of each disk on each reading day, from the registry."""
    aged = attach_age(common.clean(spark, tables_dir).select(*DISK.key, DISK.day), common.registry(spark, tables_dir), DISK)
    return aged.select(*DISK.key, DISK.day, "dt_first", "days")


def _clean_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.clean(spark, tables_dir).select(DISK.day).distinct()


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Season and holiday distances of each reading day."""
    out = add_calendar_features(_clean_days(spark, tables_dir), common.calendar(spark, tables_dir), DISK)
    return out.select(DISK.day, "month", "days_to_next_holiday", "days_to_last_holiday", "day_position")


def calendar_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday flag and weekday of each reading day."""
    return calendar_flags_op(_clean_days(spark, tables_dir), common.calendar(spark, tables_dir), DISK)


def entity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display id and integer serial of every disk in the telemetry."""
    keys = common.valid(spark, tables_dir).select(*DISK.key).distinct()
    return keys.select(*DISK.key, entity_id(*DISK.key).alias("unique_disk_id"),
                       serial_int(F.col("serial_number")).alias("serial_int"))


def raw_normalized_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw over normalized value of the attributes reported both ways."""
    return raw_normalized_ratios(common.clean(spark, tables_dir), DISK_DUAL_ATTRIBUTES, DISK)


def count_positive_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of metrics above zero on each clean reading."""
    return count_positive_metrics_op(common.clean(spark, tables_dir), DISK)


def sort_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean panel ordered by model, serial text and day."""
    clean = common.clean(spark, tables_dir).select(*DISK.key, DISK.day)
    return clean.orderBy("model", "serial_number", DISK.day)


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    months = sorted({month for window in SCHEDULE.windows for month in window})
    labelled = label_months(common.telemetry(spark, tables_dir), common.faults(spark, tables_dir), months, DISK)
    return build_training_features_op(spark, labelled, common.registry(spark, tables_dir),
                                      common.calendar(spark, tables_dir), SCHEDULE.windows, DISK)


def build_training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature matrix of both training windows, each featurized from its own rows."""
    return training_features(spark, tables_dir)


def training_window_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, positives, disks, complete-trend rows and unregistered rows per window."""
    return window_summary(training_features(spark, tables_dir), DISK)


def assemble_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered model inputs of each training row as one array, nulls made explicit."""
    return assemble_op(training_features(spark, tables_dir), DISK)


def downsample_negatives(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """Window 0 with every positive and a repeatable tenth of the negatives."""
    w0 = training_features(spark, tables_dir).where(F.col("window_id") == 0)
    return downsample_op(w0, fraction, DISK).select("window_id", *DISK.key, DISK.day, "label")


def failure_trend_by_label(spark: SparkSession, tables_dir: str, metric: str = "smart_5raw") -> DataFrame:
    """Do disks close to failure trend differently from healthy ones?  Per model and label."""
    with_slope = metric_slopes_op(common.clean(spark, tables_dir), DISK).select(*DISK.key, DISK.day, f"{metric}_slope")
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK)
    labelled = drop_after_fault(label_days(attach_fault(with_slope, first, DISK), DISK), DISK)
    rows = attach_age(labelled, common.registry(spark, tables_dir), DISK)
    s = F.col(f"{metric}_slope")
    return rows.groupBy("model", "label").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(s).alias("n_slopes"),
        F.avg(s).alias("mean_slope"),
        F.sum("days").cast("bigint").alias("sum_days"),
    )


def model_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model as a category index fitted on window 0; unseen models share the next index."""
    seen = fit_categories(training_features(spark, tables_dir).where(F.col("window_id") == 0), "model")
    models = common.valid(spark, tables_dir).select("model").distinct()
    return models.select(
        "model",
        category_index(F.col("model"), seen).alias("model_index"),
        F.col("model").isin(seen).alias("seen") if seen else F.lit(False).alias("seen"),
    )


def drop_tomek_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training window without the healthy rows that are mutual nearest neighbours of a failing row in it."""
    rows = training_features(spark, tables_dir)
    numeric = [c for c in DISK.model_inputs if c != DISK.category_col]
    kept = drop_tomek_links_op(spark, rows, numeric, [*DISK.key, DISK.day], within=["window_id"])
    return kept.select("window_id", *DISK.key, DISK.day, "label")
