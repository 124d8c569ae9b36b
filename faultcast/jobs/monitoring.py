"""Jobs that watch a running fleet and its models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.jobs import common
from faultcast.jobs.faults import labelled_clean
from faultcast.jobs.features import training_features
from faultcast.jobs.models import featurize_scoring_span
from faultcast.jobs.scores import vote_alerts_from_scores
from faultcast.operators.faults import first_fault_per_entity
from faultcast.operators.labels import drop_after_fault
from faultcast.plans import monitoring
from faultcast.plans.scoring import batch_features
from faultcast.sources.telemetry import clean_readings, delivered_between, delivered_in, scan_periods, valid_rows
from faultcast.spec import DISK, SCHEDULE


def _scoring_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    span = delivered_between(common.telemetry(spark, tables_dir), SCHEDULE.score_start, SCHEDULE.score_end)
    return clean_readings(valid_rows(span), DISK)


def metric_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Has the fleet changed since training?  Every metric in the latest training window against the scoring span."""
    months = SCHEDULE.windows[-1]
    training = scan_periods(valid_rows(delivered_in(common.telemetry(spark, tables_dir), months)), months).drop("period")
    readings = clean_readings(training, DISK).unionByName(_scoring_readings(spark, tables_dir))
    return monitoring.metric_drift(readings, F.col(DISK.day) < F.lit(SCHEDULE.score_start), DISK)


def screen_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which model inputs tell failing disks from healthy ones?  Every input judged alone, per training window."""
    names = [c for c in DISK.model_inputs if c != DISK.category_col]
    return monitoring.feature_signal(training_features(spark, tables_dir), names)


def failure_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annualized failure rate per disk model and year of service, to plan replacements."""
    rows = drop_after_fault(labelled_clean(spark, tables_dir), DISK)
    return monitoring.failure_rate_by_age(rows, common.registry(spark, tables_dir), SCHEDULE.score_end, DISK)


def explain_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why was a disk alerted?  The metrics on which it stands out from disks of its model on that day."""
    return monitoring.explain_alerts(vote_alerts_from_scores(spark, tables_dir), common.clean(spark, tables_dir), spec=DISK)


def warning_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many days before a fault does each metric begin to warn?"""
    faults = common.faults(spark, tables_dir)
    return monitoring.warning_horizon(common.clean(spark, tables_dir), first_fault_per_entity(faults, DISK), faults, spec=DISK)


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Do the models see the same features in daily scoring as in hindsight?  What late files cost, feature by feature."""
    scored = batch_features(common.valid(spark, tables_dir), common.registry(spark, tables_dir), common.calendar(spark, tables_dir),
                            SCHEDULE.score_start, SCHEDULE.score_end, SCHEDULE.lookback_days, DISK)
    return monitoring.feature_skew(featurize_scoring_span(spark, tables_dir), scored, [*DISK.metrics, *DISK.slope_cols], DISK)
