"""Queries without an exact SQL answer, checked against brute force within their stated error."""

import math

import numpy as np
import pandas as pd

from faultcast.jobs import features, preparation, scores
from tests.compare import duck
from tests.conftest import data_dir

SF = "sf0.01"


def _score_frame(tables):
    return duck(tables).execute("SELECT DISTINCT * FROM disk_scores").df()


def test_rate_thresholds_lie_between_exact_quantiles(spark):
    tables = data_dir(SF)
    got = {r.model_idx: r for r in scores.alert_rate_threshold(spark, tables).collect()}
    frame = _score_frame(tables)
    assert sorted(got) == list(range(14))
    for n in range(14):
        v = np.sort(frame[f"p_{n}"].dropna().to_numpy())
        lo, hi = v[math.ceil(0.994 * len(v)) - 1], v[math.ceil(0.996 * len(v)) - 1]
        t = got[n].threshold
        assert lo <= t <= hi
        assert abs(got[n].flagged_share - float(np.mean(v >= t))) < 1e-12


def test_score_quantiles_are_stored_scores_within_rank_error(spark):
    tables = data_dir(SF)
    frame = _score_frame(tables)
    for r in scores.score_quantiles(spark, tables).collect():
        v = np.sort(frame[f"p_{r.model_idx}"].dropna().to_numpy())
        assert r.n_rows == len(v)
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99), (0.999, r.q999)):
            assert got in set(v)
            exact_rank = math.ceil(q * len(v))
            ranks = np.nonzero(v == got)[0] + 1
            assert min(abs(ranks - exact_rank)) <= 0.001 * len(v) + 1


def test_approx_disks_per_day_within_error(spark):
    tables = data_dir(SF)
    got = {r.dt: (r.n_disks, r.n_rows) for r in preparation.approx_disks_per_day(spark, tables).collect()}
    exact = duck(tables).execute("""
        SELECT try_strptime(dt, '%Y%m%d')::DATE AS d, count(DISTINCT (manufacturer, model, serial_number)) AS k,
               count(*) AS n
        FROM disk_smart_log WHERE regexp_full_match(dt, '[0-9]{8}') AND try_strptime(dt, '%Y%m%d') IS NOT NULL
        GROUP BY 1""").fetchall()
    assert len(exact) == len(got)
    for d, k, n in exact:
        est, rows = got[d]
        assert rows == n
        assert abs(est - k) <= (5 if k <= 100 else 0.05 * k)


def test_downsampling_share_and_positives(spark):
    tables = data_dir(SF)
    full = features.build_training_features(spark, tables).where("window_id = 0").select(
        "manufacturer", "model", "serial_number", "dt", "label").toPandas()
    kept = features.downsample_negatives(spark, tables).toPandas()
    neg = int((full.label == 0).sum())
    kept_neg = int((kept.label == 0).sum())
    tol = 0.01 if neg >= 10_000 else 3 * math.sqrt(0.09 / neg)
    assert abs(kept_neg / neg - 0.1) <= tol
    assert int((kept.label == 1).sum()) == int((full.label == 1).sum())
    again = features.downsample_negatives(spark, tables).toPandas()
    key = ["manufacturer", "model", "serial_number", "dt"]
    pd.testing.assert_frame_equal(kept.sort_values(key).reset_index(drop=True),
                                  again.sort_values(key).reset_index(drop=True))
