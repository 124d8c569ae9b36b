"""Whitening, exact product search and ranked search against SQL and numpy over all pairs, odd rows included."""

import pathlib

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from faultcast.llm import jobs, norm_buckets, pivot_search, whitening
from tests.conftest import data_dir

VECTORS = "vec_id long, embedding array<float>, x string"
# Made up for the tests: null and non-finite vectors, a null id, copies, a repeated row and a clashing column name.
ODD = [(0, [1.0, 2.0, 0.0]), (1, None), (2, [1.0, None, 0.0]), (3, [float("nan"), 0.0, 0.0]), (4, [float("inf"), 0.0, 0.0]), (None, [9.0, 9.0, 9.0]),
       (50, [1.0, 2.0, 0.0]), (51, [1.0, 2.0, 0.0]), (52, [0.0, 0.0, 0.0]), (53, [-1.0, 4.0, 0.5]), (53, [-1.0, 4.0, 0.5]), (54, [3.0, -1.0, 2.0])]


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "own") for i, v in rows], VECTORS)


@pytest.mark.parametrize("job, sql, tables", [
    (jobs.find_largest_products, "largest_products", ["embeddings"]),
    (jobs.rank_documents, "ranked_documents", ["documents", "benchmark"]),
])
def test_equals_sql_over_all_pairs(spark, job, sql, tables):
    folder = data_dir("sf0.01")
    db = duckdb.connect()
    for t in tables:
        db.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    text = (pathlib.Path(jobs.__file__).parent / f"{sql}.sql").read_text()
    want = sorted(db.execute(text).fetchall())
    assert sorted(tuple(r) for r in job(spark, folder).collect()) == want and want


def brute_products(rows, queries, k):
    found = {}
    for q, a in queries:
        score = sorted((-int(np.dot(a, b)), v) for v, b in rows if v != q)
        found |= {(q, n + 1): (v, -s) for n, (s, v) in enumerate(score[:k])}
    return found


def test_products_of_odd_vectors(spark):
    rows = vectors(spark, ODD)
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in pivot_search.best_products(rows, rows, 3).collect()}
    good = {i: np.floor(v).astype(int) for i, v in ODD if i is not None and v and None not in v and np.isfinite(v).all()}
    assert got == brute_products([*good.items()], [*good.items()], 3)
    assert pivot_search.best_products(rows, rows.where("vec_id < 0")).count() == 0
    assert pivot_search.best_products(rows.where("vec_id < 0"), rows).count() == 0


def test_products_over_many_pages(spark, monkeypatch):
    """Small pages and groups of queries, clustered vectors, and many copies of one: still exact, and pages are left out."""
    for name, value in {"PIVOT_VECTORS": 60, "PAGE_VECTORS": 150, "ASKED_VECTORS": 40, "RING_VECTORS": 16}.items():
        monkeypatch.setattr(pivot_search, name, value)
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 60, (12, 8))
    points = np.vstack([np.rint(centres[rng.integers(0, 12, 1_500)] + rng.normal(0, 3, (1_500, 8))), np.tile([40.0] * 8, (700, 1))])
    rows = vectors(spark, [(i, v.tolist()) for i, v in enumerate(points)])
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in pivot_search.best_products(rows.where("vec_id % 9 = 0"), rows).collect()}
    whole = [(i, v.astype(int)) for i, v in enumerate(points)]
    assert got == brute_products(whole, whole[::9], 5)


def test_whitened_components_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    # the second direction is ten million times weaker than the first, and the last column repeats another
    a = rng.normal(0, 1, (3_000, 4)) * [1e7, 30, 5, 1]
    a = np.rint(np.column_stack([a @ np.linalg.qr(rng.normal(size=(4, 4)))[0], a[:, 3] * 0])) + 1e6
    a[:, 4] = a[:, 2]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(a)], "vec_id long, embedding array<double>")
    got = whitening.whitened(rows, scale=1).toPandas()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape == (3_000, 4) and np.abs(wide.T @ wide / 3_000 - np.eye(4)).max() < 1e-6 and got.identity_error.max() < 1e-6
    centred = a - a.mean(axis=0)
    share = np.linalg.svd(centred, compute_uv=False)[:4] ** 2 / (centred**2).sum()
    assert np.allclose(got[got.vec_id == 5].sort_values("component").explained, share, rtol=1e-4)
    exact = [sum((3_000 * int(c) - int(s)) ** 2 for c, s in zip(v, a.sum(axis=0))) for v in a[:20]]
    by_row = got[got.component == 1].sort_values("vec_id").deviation.tolist()
    assert all(np.isnan(g) if e >= 2**63 else int(g) == e or abs(g - e) <= 1024 for g, e in zip(by_row, exact))


def test_whitening_of_odd_tables(spark):
    got = whitening.whitened(vectors(spark, ODD)).collect()
    assert {r.n for r in got} == {8} and {r.component for r in got} == {1, 2, 3} and len(got) == 24
    assert sum(r.vec_id == 53 for r in got) == 6 and sum(r.vec_id is None for r in got) == 3
    same = vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])
    assert whitening.whitened(same).count() == whitening.whitened(same.where("vec_id = 9")).count() == 0


def test_ranking_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(norm_buckets, "BUCKET_DOCUMENTS", 3)
    monkeypatch.setattr(norm_buckets, "BLOCK_BYTES", 20)
    monkeypatch.setattr(norm_buckets, "PIECE_BYTES", 7)
    # Made up for the test: null, empty and long texts, copies, a null id, and a column that an operator uses itself.
    docs = [(1, None), (2, ""), (3, "--- ..."), (4, "red Fox"), (5, "red fox"), (None, "red fox"), (6, "fox " * 3_000), (7, "É汉 blue owl"), (8, "owl, owl; cat")]
    texts = spark.createDataFrame([(i, t, "own") for i, t in docs], "doc_id long, text string, terms string")
    items = spark.createDataFrame([(1, "FOX red fox"), (1, "FOX red fox"), (2, "owl"), (3, None), (None, "red"), (4, "é É汉"), (5, "!")], "item_id long, text string")
    got = {(r.item_id, r.rank): r.doc_id for r in norm_buckets.ranked_documents(items, texts, 2).collect()}
    assert got == {(1, 1): 4, (1, 2): 5, (2, 1): 8, (2, 2): 7, (4, 1): 7}
    assert norm_buckets.ranked_documents(items, texts.where(F.lit(False))).count() == 0
    assert norm_buckets.ranked_documents(items.where(F.lit(False)), texts).count() == 0
