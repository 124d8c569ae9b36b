"""Thresholds and majority voting over per-model scores.

Each model flags a device-day when its score reaches the model's threshold
(equality flags, a null score never does).  A device-day alerts when the
number of flags is a strict majority of the models; a tie gives no alert.
All of it is column arithmetic on one row: no shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.spec import DISK, PanelSpec


def score_col(n: int) -> str:
    return f"p_{n}"


def flag_expr(score: Column, threshold: float) -> Column:
    return F.when(score >= F.lit(float(threshold)), 1).otherwise(0).cast("int")


def apply_thresholds(scores: DataFrame, thresholds: dict[int, float], spec: PanelSpec = DISK,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """``detected_n`` per model and ``voting``, their sum."""
    idx = sorted(thresholds)
    flags = {f"detected_{n}": flag_expr(F.col(score_col(n)), thresholds[n]) for n in idx}
    total = None
    for n in idx:
        c = F.col(f"detected_{n}")
        total = c if total is None else total + c
    out = scores.select(*spec.key, spec.day, *keep, *[v.alias(k) for k, v in flags.items()])
    return out.withColumn("voting", total.cast("int"))


def majority(voting: Column, n_models: int) -> Column:
    """Strictly more than half of the models."""
    return voting * 2 > F.lit(n_models)


def vote_alerts(scores: DataFrame, thresholds: dict[int, float], spec: PanelSpec = DISK) -> DataFrame:
    """Key, day and ``voting`` of the device-days whose flags are a strict majority."""
    flagged = apply_thresholds(scores, thresholds, spec)
    return flagged.where(majority(F.col("voting"), len(thresholds))).select(*spec.key, spec.day, "voting")


def single_model_alerts(scores: DataFrame, model_idx: int, threshold: float, spec: PanelSpec = DISK) -> DataFrame:
    """Alerts of one model alone: its score reaches its threshold (a vote of 1 of 1)."""
    s = F.col(score_col(model_idx))
    return scores.where(s.isNotNull() & (s >= F.lit(float(threshold)))).select(*spec.key, spec.day, score_col(model_idx))


def vote_histogram(flagged: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    return flagged.groupBy(spec.day, "voting").agg(F.count(F.lit(1)).alias("n_rows"))


def keep_scoring_day(df: DataFrame, day: _dt.date, spec: PanelSpec = DISK) -> DataFrame:
    """Keep the scoring day's rows of a multi-day batch; the earlier days served as history."""
    return df.where(F.col(spec.day) == F.lit(day))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Stored scores with exact repeats removed (repeated rows count once)."""
    return scores.dropDuplicates()
