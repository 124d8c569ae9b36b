"""Fleet reports against brute force on the sf0.01 tables, and files refused for a missing column."""

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultcast.jobs import faults, features, monitoring, scores
from faultcast.plans.delivery import read_delivered
from faultcast.plans.monitoring import feature_skew
from faultcast.spec import DISK, SCHEDULE
from tests.conftest import data_dir


def test_drift_is_the_largest_gap_of_the_distributions(spark):
    got = {(r.manufacturer, r.model, r.metric): r for r in monitoring.metric_drift(spark, data_dir("sf0.01")).collect()}
    clean = faults.labelled_clean(spark, data_dir("sf0.01")).where(F.col("dt").between("2021-05-01", "2021-08-11")).toPandas()
    assert len(got) == 24 * len(clean.groupby(["manufacturer", "model"]))
    early = np.array([d < SCHEDULE.score_start for d in clean.dt])
    for (maker, model, metric), r in got.items():
        own = ((clean.manufacturer == maker) & (clean.model == model)).to_numpy()
        x = clean[metric].astype(float).to_numpy()
        known = ~np.isnan(x) & ((x > -1) | (metric not in DISK.raw_metrics))
        a, b = np.sort(x[own & early & known]), np.sort(x[own & ~early & known])
        assert (r.train_rows, r.score_rows) == ((own & early).sum(), (own & ~early).sum())
        if len(a) and len(b):
            both = np.concatenate([a, b])
            gap = np.abs(np.searchsorted(a, both, "right") / len(a) - np.searchsorted(b, both, "right") / len(b)).max()
            assert r.distance == pytest.approx(gap)
        else:
            assert r.distance is None


def test_signal_counts_pairs(spark):
    got = {(r.window_id, r.feature): r for r in monitoring.screen_features(spark, data_dir("sf0.01")).collect()}
    assert len(got) == 104
    rows = features.training_features(spark, data_dir("sf0.01")).toPandas()
    for (window, name), r in got.items():
        own = rows[(rows.window_id == window) & rows[name].notna()]
        x, y = own[name].astype(float).round(9).to_numpy(), own.label.to_numpy()
        assert (r.n_values, r.n_positive) == (len(x), y.sum())
        if 0 < y.sum() < len(y):
            healthy = np.sort(x[y == 0])
            won = (np.searchsorted(healthy, x[y == 1], "left") + np.searchsorted(healthy, x[y == 1], "right")).sum() / 2
            assert r.auc == pytest.approx(won / y.sum() / (len(y) - y.sum()), abs=1e-6)
        else:
            assert r.auc is None


def test_failure_rates_add_up(spark):
    tables = data_dir("sf0.01")
    got = monitoring.failure_rate_by_age(spark, tables).toPandas()
    kept = faults.drop_post_fault_rows(spark, tables)
    assert got.disk_days.sum() == kept.count() and not got.duplicated(["manufacturer", "model", "service_year"]).any()
    assert got.n_faults.sum() == kept.where(F.col("fault_time") <= F.lit(SCHEDULE.score_end)).select(*DISK.key).distinct().count()


def test_every_alert_is_explained(spark):
    tables = data_dir("sf0.01")
    got = monitoring.explain_alerts(spark, tables).toPandas()
    alerts = scores.vote_alerts_from_scores(spark, tables).toPandas()
    key = [*DISK.key, "dt"]
    assert set(map(tuple, got[key].to_numpy())) == set(map(tuple, alerts[key].to_numpy())) and not got.duplicated([*key, "metric"]).any()
    assert (got.deviation.dropna().abs() >= 3 - 1e-9).all()


def test_file_without_a_needed_column_is_refused(spark):
    # made-up file for the test
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "short.csv")
    with open(path, "w") as f:
        f.write('b,a\n"x, ""y""\n z ",1\n\\N,2\n"",3\n')
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    assert [tuple(r) for r in read_delivered(spark, [path], schema).rows.drop("source_file").collect()] == [(1, 'x, "y"\n z '), (2, None), (3, "")]
    refused = read_delivered(spark, [path], schema.add("c", "string"))
    assert [*refused.refused.values()] == [["c"]] and refused.rows.count() == 0


def test_skew_is_nothing_when_all_files_are_in_time(spark):
    """Made-up delivery for the test: readings moved to the file of their own day; then one of them comes a day late."""
    key = [*DISK.key, DISK.day]
    day = dt.date(2021, 7, 10)
    rows = spark.createDataFrame([("A", 1, "disk_1", day - dt.timedelta(days=n), 5.0 + n * n) for n in range(5)] + [("A", 1, "disk_2", day, None)],
                                 "manufacturer string, model int, serial_number string, dt date, heat double")
    same = {tuple(r)[1:] for r in feature_skew(rows, rows, ["heat"]).collect()}
    assert same == {(6, 6, 0, 0, 0, 0.0)}
    scored = rows.where(F.col("dt") > day - dt.timedelta(days=4)).withColumn(
        "heat", F.when(F.col("serial_number") == "disk_2", 1.0).when(F.col("dt") == day, None).otherwise(F.col("heat") + F.datediff(F.lit(day), "dt") - 1))
    (got,) = feature_skew(rows, scored.select(*key, "heat"), ["heat"]).collect()
    assert tuple(got) == ("heat", 6, 5, 1, 1, 2, 2.0)
