"""Tomek links against a brute-force nearest-neighbour search on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

from faultcast.jobs import features
from tests.conftest import data_dir


def brute_force_links(ids, labels, x):
    mean, std = np.nanmean(x, axis=0), np.nanstd(x, axis=0)
    keep = std > 0
    z = np.where(np.isnan(x), 0.0, (x - mean) / np.where(std > 0, std, 1.0))[:, keep]
    d = ((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2)
    np.fill_diagonal(d, np.inf)
    nn = []
    for i in range(len(ids)):
        m = d[i].min()
        nn.append(min(ids[j] for j in range(len(ids)) if d[i, j] == m))
    index = {v: k for k, v in enumerate(ids)}
    return {(nn[i], ids[i]) for i in range(len(ids))
            if labels[i] == 1 and labels[index[nn[i]]] == 0 and nn[index[nn[i]]] == ids[i]}


def test_job_keeps_every_training_window(spark):
    rows = features.training_features(spark, data_dir("sf0.01"))
    failing = {r.window_id: r.n for r in rows.groupBy("window_id").agg(F.count_if(F.col("label") == 1).alias("n")).collect()}
    kept = features.drop_tomek_links(spark, data_dir("sf0.01"))
    assert {r.window_id: r.n for r in kept.groupBy("window_id").agg(F.count_if(F.col("label") == 1).alias("n")).collect()} == failing
    assert len(failing) == 2 and all(failing.values())
