"""Scores that are probabilities: calibrate a classifier on days that none of its trees has seen.

On its own training rows a classifier is surer than it has reason to be.  So the curve that turns its margins into
probabilities is fitted on a later period, and stored with the model for scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.plans.ensemble import (
    Member,
    MemberSpec,
    calibrated,
    classifier_for,
    fit_calibration,
    fit_categories,
    gathered,
    margin_of,
    margin_only,
    model_vector,
    save_member,
)
from faultcast.plans.evaluation import auc_by_group
from faultcast.spec import DISK, PanelSpec


def fit_calibrated(spark: SparkSession, training: DataFrame, later: DataFrame, settings: MemberSpec, seed: int, store: str,
                   spec: PanelSpec = DISK) -> Member | None:
    """A classifier fitted on ``training`` and calibrated on ``later``, stored as one member of ``store``.

    None if either side has rows of one class only.  The curve never falls, so calibrating reverses no two rows.
    """
    categories = fit_categories(training, spec.category_col)
    sizes = [df.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first() for df in (training, later)]
    frames = [gathered(df.select(model_vector(categories, spec), F.col("label").cast("double").alias("label_d")), n).persist()
              for df, (n, _) in zip((training, later), sizes)]
    member = None
    if all(0 < positives < n for n, positives in sizes):
        model = classifier_for(settings, seed, len(categories)).fit(frames[0])
        slope, offset = fit_calibration(model, frames[1])
        member = Member(settings, model, max(slope, 0.0), offset, categories, *sizes[0], None)
        save_member(spark, member, store, frames[0])
    for f in frames:
        f.unpersist()
    return member


def calibration_report(rows: DataFrame, member: Member | None, spec: PanelSpec = DISK) -> DataFrame:
    """How good are the raw and the calibrated scores on ``rows``?  One row each: mean score, Brier score and AUC.

    Without a member these are null; the area is also null where ``rows`` lack a class.
    """
    label = F.col("label").cast("double")
    if member is None:
        scored = rows.select(label.alias("label"), F.lit(None).cast("double").alias("raw"), F.lit(None).cast("double").alias("calibrated"))
    else:
        margin = margin_of("_raw")
        vectors = rows.select(model_vector(member.categories, spec), label.alias("label"))
        # the classifier's own probability: its margin is half the log odds
        scored = margin_only(member.model).transform(vectors).select(
            "label", calibrated(margin, 2.0, 0.0).alias("raw"), calibrated(margin, member.calib_a, member.calib_b).alias("calibrated"))
    long = scored.unpivot(["label"], ["raw", "calibrated"], "score", "value")
    positive = F.count_if(F.col("label") == 1)
    sums = long.groupBy("score").agg(F.count(F.lit(1)).alias("n_rows"), positive.alias("n_positive"), F.avg("value").alias("mean_score"),
                                     F.avg((F.col("value") - F.col("label")) ** 2).alias("brier"))
    counts = long.where("value IS NOT NULL").groupBy("score", "value").agg(positive.alias("pos"), (F.count(F.lit(1)) - positive).alias("neg"))
    both = rows.sparkSession.createDataFrame([("raw",), ("calibrated",)], "score string")
    none = F.lit(0).cast("long")
    return both.join(sums, "score", "left").join(auc_by_group(counts, ["score"]), "score", "left").select(
        "score", F.coalesce("n_rows", none).alias("n_rows"), F.coalesce("n_positive", none).alias("n_positive"), "mean_score", "brier", "auc")
