"""Reports on a running fleet: drift since training, signal of single features, failure rates and reasons for alerts."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultcast.functions.columns import log1p_or_null
from faultcast.plans.evaluation import auc_by_group, in_ranges_before, in_value_ranges
from faultcast.plans.scoring import spread
from faultcast.spec import DISK, PanelSpec


def long_values(df: DataFrame, keep: list[str], columns: dict[str, Column], name: str) -> DataFrame:
    """One row per input row and column: ``keep``, the column's name as ``name`` and its ``value`` (null included)."""
    cells = F.array(*[F.struct(F.lit(c).alias(name), v.cast("double").alias("value")) for c, v in columns.items()])
    return df.select(*keep, F.explode(cells).alias("_cell")).select(*keep, f"_cell.{name}", "_cell.value")


def metric_drift(readings: DataFrame, in_training: Column, spec: PanelSpec = DISK) -> DataFrame:
    """Compare each metric's values in two periods, per device model.

    ``distance`` is the largest gap between the two cumulative distributions (Kolmogorov-Smirnov), 0 to 1; null if a
    period has no value.  Raw counters at -1 or below count as missing.
    """
    group = [*spec.key[:2], "metric"]
    cells = long_values(readings.withColumn("_training", in_training), [*spec.key[:2], "_training"], present_values(spec), "metric")
    counts = cells.groupBy(*group, "value").agg(F.count_if("_training").alias("train_rows"), F.count_if(~F.col("_training")).alias("score_rows"))
    counts = counts.withColumns({c: F.when(F.col("value").isNotNull(), F.col(f"{c}_rows")).otherwise(0) for c in ("train", "score")})
    # the gap between the two shares, times both totals: whole numbers, so equal distributions are exactly 0 apart
    gap = lambda train, score: F.col(train) * F.col("score_all") - F.col(score) * F.col("train_all")
    sums, totals = ["train", "score"], ["train_all", "score_all", "train_rows_all", "score_rows_all"]
    parts = in_value_ranges(counts, group, [*sums, "train_rows", "score_rows"]).groupBy("_group", "_range", *totals).agg(
        F.min(gap("train_upto", "score_upto")).alias("low"), F.max(gap("train_upto", "score_upto")).alias("high"), *[F.sum(c).alias(c) for c in sums])
    parts = parts.withColumns({f"{c}_before": in_ranges_before(c) for c in sums}).withColumn("before", gap("train_before", "score_before"))
    widest = F.max(F.greatest(F.abs(F.col("before") + F.col("low")), F.abs(F.col("before") + F.col("high"))))
    return parts.groupBy("_group", *totals).agg(widest.alias("widest")).select(
        "_group.*", *[F.col(f"{c}_rows_all").alias(f"{c}_rows") for c in sums],
        *[F.try_divide(F.col(f"{c}_rows_all") - F.col(f"{c}_all"), f"{c}_rows_all").alias(f"{c}_missing") for c in sums],
        F.try_divide("widest", F.col("train_all").cast("double") * F.col("score_all")).alias("distance"))


def feature_signal(features: DataFrame, names: list[str], by: str = "window_id", label: str = "label") -> DataFrame:
    """How well does each feature alone rank failing rows above healthy ones?  Exact AUC, ties counting one half.

    Values are compared after rounding to 9 decimals; nulls are left out.
    """
    cells = long_values(features, [by, label], {c: F.round(F.col(c).cast("double"), 9) for c in names}, "feature")
    known = F.col("value").isNotNull()
    counts = cells.groupBy(by, "feature", "value").agg(
        F.count_if(known & (F.col(label) == 1)).alias("pos"), F.count_if(known & (F.col(label) == 0)).alias("neg"))
    return auc_by_group(counts, [by, "feature"]).select(by, "feature", (F.col("pos") + F.col("neg")).alias("n_values"), F.col("pos").alias("n_positive"), "auc")


def present_values(spec: PanelSpec = DISK) -> dict[str, Column]:
    """Every metric, null where it is missing: raw counters at -1 or below stand for no value."""
    return {m: F.when(F.col(m) > -1, F.col(m)) if m in spec.raw_metrics else F.col(m) for m in spec.metrics}


def warning_horizon(readings: DataFrame, first_faults: DataFrame, any_fault: DataFrame, most: int = 60, spec: PanelSpec = DISK) -> DataFrame:
    """How well does each metric tell failing devices from healthy ones, by the days left before the fault?

    For each device model, metric and distance from 0 to ``most`` days: the chance that a failing reading is higher than
    one of a device without any fault record, ties counting half.
    """
    key, group = list(spec.key), [*spec.key[:2], "metric"]
    known = readings.join(first_faults.select(*key, "fault_time"), key, "left").join(
        any_fault.select(*key).distinct().withColumn("_recorded", F.lit(True)), key, "left")
    # -1 marks healthy readings; those too far from the fault, or after it, count on neither side
    ahead = F.when(F.col("_recorded").isNull(), -1).when(F.datediff("fault_time", spec.day).between(0, most), F.datediff("fault_time", spec.day))
    cells = long_values(known.withColumn("days_before", ahead), [*spec.key[:2], "days_before"], present_values(spec), "metric")
    # what counts on neither side keeps its model and metric in the report, as one row without a value
    counted = F.col("value").isNotNull() & F.col("days_before").isNotNull()
    cells = cells.select(*group, *[F.when(counted, F.col(c)).alias(c) for c in ("value", "days_before")])
    counts = cells.groupBy(*group, "value", "days_before").agg(F.count("value").alias("n"))
    counts = counts.withColumn("healthy", F.when(F.col("days_before") == -1, F.col("n")).otherwise(0))
    won = F.sum(F.col("n") * (F.col("healthy_upto") - F.col("healthy_at") / 2))
    parts = in_value_ranges(counts, group, ["healthy"]).groupBy("_group", "_range", "days_before").agg(
        F.sum("n").alias("n"), F.sum("healthy").alias("healthy"), won.alias("won"), F.max("healthy_all").alias("n_healthy"))
    days = parts.withColumn("before", in_ranges_before("healthy")).groupBy("_group", "days_before").agg(
        F.sum("n").alias("n"), F.sum(F.col("won") + F.col("n") * F.col("before")).alias("won"), F.max("n_healthy").alias("n_healthy"))
    failing = F.when(F.col("days_before") >= 0, F.struct("days_before", F.struct("n", "won")))
    found = days.groupBy("_group").agg(F.max("n_healthy").alias("n_healthy"), F.map_from_entries(F.collect_list(failing)).alias("_by_day"))
    out = found.select("_group.*", "n_healthy", "_by_day", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("days_before"))
    out = out.withColumn("_day", F.try_element_at("_by_day", "days_before"))
    return out.select(*group, "days_before", F.coalesce("_day.n", F.lit(0).cast("long")).alias("n_failing"), "n_healthy",
                      F.try_divide("_day.won", F.col("_day.n").cast("double") * F.col("n_healthy")).alias("auc"))


def feature_skew(hindsight: DataFrame, scored: DataFrame, names: Sequence[str], spec: PanelSpec = DISK) -> DataFrame:
    """How do features as scored on their day differ from the same ones in hindsight?  One row per feature.

    Both tables have one row per device and day.  n_lost: null only as scored, n_gone: null only in hindsight,
    n_changed: further apart than rounding, by at most max_change.
    """
    key = [*spec.key, spec.day]
    then = scored.select(*key, F.lit(True).alias("_scored"), *[F.col(c).alias(f"_{c}") for c in names])
    # the join sorts rows with all features from both sides
    both = spread(hindsight.select(*key, *names), 4, key).join(spread(then, 4, key), key, "left")
    was = F.col("_scored").isNotNull()

    def compared(c: str) -> Column:
        now, old = F.col(c), F.col(f"_{c}")
        gap = F.abs(now - old)
        return F.struct(
            F.lit(c).alias("feature"), F.count(F.lit(1)).alias("n_hindsight"), F.count_if(was).alias("n_scored"),
            F.count_if(was & old.isNull() & now.isNotNull()).alias("n_lost"), F.count_if(was & old.isNotNull() & now.isNull()).alias("n_gone"),
            F.count_if(gap > 1e-9).alias("n_changed"), F.coalesce(F.max(F.when(gap > 1e-9, gap)), F.lit(0.0)).alias("max_change"))

    return both.agg(F.array(*map(compared, names)).alias("_all")).select(F.inline("_all"))


def failure_rate_by_age(rows: DataFrame, registry: DataFrame, until: _dt.date, spec: PanelSpec = DISK) -> DataFrame:
    """Faults per device and year, by device model and year of service.

    ``rows`` are labelled readings without those after a fault.  A device's fault counts in the year of its last
    reading.  Unregistered devices form a group with a null year.
    """
    key, model = list(spec.key), list(spec.key[:2])
    aged = rows.join(registry, key, "left").withColumn("service_year", F.floor(F.datediff(spec.day, "dt_first") / 365).cast("int"))
    years = aged.groupBy(*key, "service_year").agg(F.count(F.lit(1)).alias("days"), F.max(spec.day).alias("last"), F.max("fault_time").alias("fault_time"))
    ends_here = F.col("last") == F.max("last").over(Window.partitionBy(*key))  # a few years for each device
    years = years.withColumn("failed", ends_here & (F.col("fault_time") <= F.lit(until)))
    return years.groupBy(*model, "service_year").agg(
        F.sum("days").alias("disk_days"), F.count(F.lit(1)).alias("n_disks"), F.count_if("failed").alias("n_faults"),
    ).withColumn("annual_rate", 365 * F.col("n_faults") / F.col("disk_days"))


def explain_alerts(alerts: DataFrame, readings: DataFrame, least: float = 3.0, spec: PanelSpec = DISK) -> DataFrame:
    """The metrics on which an alerted device stands out from devices of its model on that day.

    One row for each metric at least ``least`` standard deviations from the mean; an alert without one keeps a row of
    nulls.  Raw counters are compared as ln(1 + x).
    """
    peers = [*spec.key[:2], spec.day]
    values = readings.select(*spec.key, spec.day, *[(log1p_or_null(F.col(m)) if m in spec.raw_metrics else F.col(m)).alias(m) for m in spec.metrics])
    stats = values.groupBy(*peers).agg(*[
        F.struct(F.avg(m).alias("mean"), F.when(F.min(m) < F.max(m), F.stddev_pop(m)).alias("spread")).alias(f"_{m}") for m in spec.metrics])
    found = alerts.join(values, [*spec.key, spec.day], "left").join(stats, peers, "left")
    reasons = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.col(f"_{m}.mean").alias("peer_mean"),
                                 F.try_divide(F.col(m) - F.col(f"_{m}.mean"), F.col(f"_{m}.spread")).alias("deviation")) for m in spec.metrics])
    telling = F.filter(reasons, lambda r: F.abs(r["deviation"]) >= least - 1e-9)
    return found.select(*spec.key, spec.day, "voting", F.explode_outer(telling).alias("_why")).select(*spec.key, spec.day, "voting", "_why.*")
