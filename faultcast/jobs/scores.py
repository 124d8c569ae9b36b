"""Jobs over stored per-model scores: thresholds, votes, alert files and score quality."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.jobs import common
from faultcast.operators.faults import attach_fault, first_fault_per_entity
from faultcast.operators.labels import drop_after_fault, label_days
from faultcast.operators.voting import (
    apply_thresholds as apply_thresholds_op,
    distinct_scores,
    keep_scoring_day as keep_scoring_day_op,
    single_model_alerts as single_model_alerts_op,
    vote_alerts,
    vote_histogram as vote_histogram_op,
)
from faultcast.plans.evaluation import calibration_bins, exact_auc, hit_rate, judge_alert_rules, lead_times, long_scores, rate_thresholds
from faultcast.plans.evaluation import score_quantiles as score_quantiles_op
from faultcast.session import input_tag, run_dir
from faultcast.sources.side_tables import thresholds_of
from faultcast.sources.sinks import read_alert_file, write_alert_file as write_alert_file_op
from faultcast.spec import DISK, SCHEDULE


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_scores(common.scores(spark, tables_dir))


def _thresholds(spark: SparkSession, tables_dir: str) -> dict[int, float]:
    return thresholds_of(common.manifest(spark, tables_dir))


def apply_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-model flags and their sum for every stored disk-day."""
    return apply_thresholds_op(_scores(spark, tables_dir), _thresholds(spark, tables_dir), DISK)


def vote_alerts_from_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days where a strict majority of the models flag."""
    return vote_alerts(_scores(spark, tables_dir), _thresholds(spark, tables_dir), DISK)


def single_model_alerts(spark: SparkSession, tables_dir: str, model_idx: int = 0) -> DataFrame:
    """Alerts of model 0 alone against its threshold."""
    t = _thresholds(spark, tables_dir)[model_idx]
    return single_model_alerts_op(_scores(spark, tables_dir), model_idx, t, DISK)


def vote_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk-days per scoring day and vote count."""
    return vote_histogram_op(apply_thresholds(spark, tables_dir), DISK)


def keep_scoring_day(spark: SparkSession, tables_dir: str, day: _dt.date = _dt.date(2021, 7, 20)) -> DataFrame:
    """The scoring day's rows of a batch of scores."""
    return keep_scoring_day_op(_scores(spark, tables_dir), day, DISK).select(*DISK.key, DISK.day, "p_0")


def count_alerted_disks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct alerted disks and alert rows."""
    alerts = vote_alerts_from_scores(spark, tables_dir)
    return alerts.agg(
        F.count_distinct(*[F.col(c) for c in DISK.key]).alias("n_disks"),
        F.count(F.lit(1)).alias("n_alerts"),
    )


def write_alert_file(spark: SparkSession, tables_dir: str, compression: str | None = None) -> DataFrame:
    """Write the voted alerts as a headerless CSV file set and read it back."""
    out = run_dir(spark, input_tag(tables_dir), "alert_file")
    write_alert_file_op(vote_alerts_from_scores(spark, tables_dir), out, DISK, compression=compression)
    return read_alert_file(spark, out)


def _labelled_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK)
    return drop_after_fault(label_days(attach_fault(_scores(spark, tables_dir), first, DISK), DISK), DISK)


def evaluate_score_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC of each model's stored scores against the 30-day fault labels."""
    ids = sorted(_thresholds(spark, tables_dir))
    long = long_scores(_labelled_scores(spark, tables_dir), ids, DISK, keep=("label",))
    return exact_auc(spark, long, ids)


def alert_rate_threshold(spark: SparkSession, tables_dir: str, rate: float = 0.005) -> DataFrame:
    """Per-model thresholds that flag about half a percent of the scored disk-days."""
    ids = sorted(_thresholds(spark, tables_dir))
    return rate_thresholds(long_scores(_scores(spark, tables_dir), ids, DISK), rate)


def score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate score quantiles per model."""
    ids = sorted(_thresholds(spark, tables_dir))
    return score_quantiles_op(long_scores(_scores(spark, tables_dir), ids, DISK))


def alert_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many alerted disks failed within 30 days, and how many faulted disks were caught."""
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK)
    return hit_rate(vote_alerts_from_scores(spark, tables_dir), first, _scores(spark, tables_dir),
                    SCHEDULE.score_start, SCHEDULE.score_end, DISK.horizon, DISK)


def choose_alert_rule(spark: SparkSession, tables_dir: str, factors: tuple[float, ...] = (0.25, 0.5, 1.0, 2.0, 4.0)) -> DataFrame:
    """How strict should alerting be?  Every number of agreeing models, at looser and stricter thresholds."""
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK)
    return judge_alert_rules(_scores(spark, tables_dir), _thresholds(spark, tables_dir), first, factors,
                             SCHEDULE.score_start, SCHEDULE.score_end, DISK.horizon, DISK)


def alert_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early alerts come: per caught faulty disk, its first alert within 30 days before the fault."""
    first = first_fault_per_entity(common.faults(spark, tables_dir), DISK)
    return lead_times(vote_alerts_from_scores(spark, tables_dir), first, DISK.horizon, DISK)


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reliability of stored scores: per model and score decile, the observed rate of the 30-day label."""
    ids = sorted(_thresholds(spark, tables_dir))
    return calibration_bins(long_scores(_labelled_scores(spark, tables_dir), ids, DISK, keep=("label",)))
