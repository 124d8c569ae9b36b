"""Training windows and the feature matrix.

Each training window is featurized from its own rows only, so a window that
starts on the 1st has null trends on its first three days even when the
previous month exists in another window.  Rows are copied into every window
whose periods contain them (a small broadcast table of window ids and
periods), and ``window_id`` joins the key in the window partitioning: the
windows are computed side by side in one pass, not one job per window.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultcast.operators.features import build_features, feature_columns
from faultcast.spec import DISK, PanelSpec

# Below every valid feature value, so that trees can split missing values off.
MISSING_SENTINEL = -sys.float_info.max


def window_table(spark: SparkSession, windows) -> DataFrame:
    """(window_id, period) pairs of the training windows."""
    rows = [(i, p) for i, periods in enumerate(windows) for p in periods]
    return spark.createDataFrame(rows, "window_id int, period string")


def training_windows(spark: SparkSession, labelled: DataFrame, windows) -> DataFrame:
    """Labelled rows copied once into each window that holds their period."""
    return labelled.join(F.broadcast(window_table(spark, windows)), "period", "inner")


def build_training_features(spark: SparkSession, labelled: DataFrame, registry: DataFrame, calendar: Column,
                            windows, spec: PanelSpec = DISK, further: tuple[str, ...] = ()) -> DataFrame:
    """window_id, key, day, label, the features and ``further`` columns as they are; one row per window and labelled row."""
    rows = training_windows(spark, labelled, windows)
    feats = build_features(rows, registry, calendar, spec, partition_cols=("window_id",))
    return feats.select("window_id", *spec.key, spec.day, "label", *feature_columns(spec), *further)


def feature_array(spec: PanelSpec = DISK, sentinel: float = MISSING_SENTINEL) -> Column:
    """The model inputs as one ordered ``array<double>``; nulls become the sentinel."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(sentinel)) for c in spec.model_inputs])


def assemble_feature_vector(features: DataFrame, spec: PanelSpec = DISK) -> DataFrame:
    """window_id, key, day, label and ``features``, the ordered model inputs with explicit missing values."""
    return features.select("window_id", *spec.key, spec.day, "label", feature_array(spec).alias("features"))


def window_summary(features: DataFrame, spec: PanelSpec = DISK, slope_col: str = "smart_9raw_slope") -> DataFrame:
    """Rows, positives, devices, rows with a complete trend and unregistered rows per window."""
    return features.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
        F.count_distinct(*[F.col(c) for c in spec.key]).alias("n_disks"),
        F.count_if(F.col(slope_col).isNotNull()).alias("n_full_slope"),
        F.count_if(F.col("days").isNull()).alias("n_unregistered"),
    )
