"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids of a bounded sample divide the vectors into lists.  A vector near a boundary goes into several lists,
so a search that misses one list still meets it in another.  Where a vector belongs is found by a search over a
graph of the centroids, which every worker holds in memory.  Long lists are cut into parts of bounded size, so a
crowded region is shared out between tasks.

How many lists a query must read depends on how the vectors lie, and grows with the table.  So it is measured: some
queries are answered against all vectors, and every query reads as many lists as those needed for ``RECALL``, but
no fewer than ``LEAST_SEARCHED``.

Equal vectors are stored once with their smallest ids, which are the only ones that can be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.llm.texts import run_folder, stored

SAMPLE = 20_000
LIST_VECTORS = 200
MOST_LISTS = 4_096
COPIES = 4
STORE_RATIO = 1.15
LEAST_SEARCHED = 48
RECALL = 0.98
TRIED_QUERIES = 256
PART_VECTORS = 20_000
BLOCK_VECTORS = 2_000
SEED = 5


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


class CentroidGraph:
    """Balanced centroids of a sample, each linked to its nearest others; ``search`` walks the links."""

    def __init__(self, sample: np.ndarray, lists: int, links: int = 24, rounds: int = 12):
        rng = np.random.default_rng(SEED)
        self.centroids = sample[rng.choice(len(sample), lists, replace=False)]
        crowding = np.zeros(lists)
        for _ in range(rounds):
            own = self._nearest(sample, crowding)
            size = np.bincount(own, minlength=lists)
            # a list over its share looks farther away in the next round, one under it nearer
            crowding += 0.02 * np.clip(size * lists / len(sample) - 1, -1, 3)
            total = np.zeros_like(self.centroids)
            np.add.at(total, own, sample)
            filled = np.linalg.norm(total, axis=1) > 1e-9
            self.centroids[filled] = unit(total[filled])
        like = self.centroids @ self.centroids.T
        np.fill_diagonal(like, -2)
        near = np.argsort(-like, axis=1)[:, : min(links, lists - 1)]
        # a few random links keep far regions reachable
        self.links = np.hstack([near, rng.integers(0, lists, (lists, 4))])
        self.entries = rng.choice(lists, min(lists, 32), replace=False)

    def _nearest(self, vectors: np.ndarray, crowding: np.ndarray) -> np.ndarray:
        return np.concatenate([(vectors[i : i + 2048] @ self.centroids.T - crowding).argmax(axis=1) for i in range(0, len(vectors), 2048)])

    def search(self, vectors: np.ndarray, most: int, ratio: float, width: int = 64, steps: int = 12) -> list[np.ndarray]:
        """Lists near each vector, the nearest first: at most ``most``, none over ``ratio`` times as far as the nearest."""
        rows = np.arange(len(vectors))[:, None]
        like = np.full((len(vectors), len(self.centroids)), -2.0, np.float32)  # -2: not looked at
        done = np.zeros(like.shape, bool)
        like[:, self.entries] = vectors @ self.centroids[self.entries].T
        for _ in range(steps):
            best = np.argpartition(-np.where(done, -3, like), min(8, like.shape[1] - 1), axis=1)[:, :8]
            done[rows, best] = True
            reached = self.links[best].reshape(len(vectors), -1)
            like[rows, reached] = np.einsum("nd,nkd->nk", vectors, self.centroids[reached])
        found = np.argsort(-like, axis=1)[:, : min(most, width)]
        far = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(like, found, 1), 0))
        near = (far <= ratio * np.maximum(far[:, :1], 1e-6)) & (far < 2.4)
        return [f[k] for f, k in zip(found, near)]

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All lists for each vector, the nearest first, by comparing it with every centroid."""
        return np.argsort(-(vectors @ self.centroids.T), axis=1, kind="stable")


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(vec_id, v) of the vectors that have a direction: not null or zero, all components finite."""
    v = F.col(f"`{embedding}`").cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), v.alias("v")).where(fine & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull())


def _best(sent: DataFrame, held: DataFrame, k: int) -> DataFrame:
    """(query, vec_id, score, n): the ``k`` + 1 nearest of the vectors held where a query was sent, itself included."""

    def met(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(asked) and len(held):
            own = np.array(held.column("v").to_pylist(), float)
            own_norm, ids, names = np.linalg.norm(own, axis=1), held.column("ids").to_pylist(), asked.column("query").to_numpy()
            first = np.array([i[0] for i in ids])
            for i in range(0, len(asked), 256):
                q = np.array(asked.column("v").slice(i, 256).to_pylist(), float)
                score = (q @ own.T) / (np.linalg.norm(q, axis=1)[:, None] * own_norm)
                for row, name in zip(score, names[i : i + 256]):
                    best = np.lexsort((first, -row))[: k + 1] if len(row) <= 4 * k else (c := np.flatnonzero(row >= np.partition(row, -k - 1)[-k - 1]))[np.lexsort((first[c], -row[c]))][: k + 1]
                    out += [(name, vec, row[j]) for j in best for vec in ids[j]]
        q, v, s = zip(*out) if out else ((), (), ())
        return pa.table({"query": pa.array(q, pa.int64()), "vec_id": pa.array(v, pa.int64()), "score": pa.array(s, pa.float64())})

    found = sent.groupBy("list", "part").cogroup(held.groupBy("list", "part")).applyInArrow(met, "query long, vec_id long, score double")
    # a vector may have been met in several lists; its score is the same but for the last bit
    found = found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)


def _best_of_all(asked: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Like ``_best``, against all points: every block of queries meets every block of points."""
    blocks, parts = (max(1, -(-df.count() // BLOCK_VECTORS)) for df in (asked, points))
    place = lambda n: F.pmod(F.xxhash64("v"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sent = asked.select("query", "v", place(blocks).alias("list"), every(parts).alias("part"))
    return _best(sent, points.select("ids", "v", place(parts).alias("part"), every(blocks).alias("list")), k)


def _lists_needed(graph: CentroidGraph, wanted: DataFrame, points: DataFrame, placed: DataFrame, k: int) -> int:
    """How many lists a query must read so that ``RECALL`` of the true neighbours of some queries are met."""
    tried = wanted.orderBy(F.xxhash64("v", F.lit(SEED)), "query").limit(TRIED_QUERIES).toArrow()
    if not len(tried):
        return 1
    asked = wanted.sparkSession.createDataFrame(tried, wanted.schema)
    true = _best_of_all(asked, points, k).where("vec_id <> query").select("query", "vec_id")
    at = placed.select(F.explode("ids").alias("vec_id"), "list").join(F.broadcast(true), "vec_id")
    order = graph.ranked(unit(np.array(tried.column("v").to_pylist(), float)).astype(np.float32))
    rank = dict(zip(tried.column("query").to_pylist(), np.argsort(order, axis=1)))
    met = at.groupBy("query", "vec_id").agg(F.collect_list("list").alias("lists")).collect()
    needed = np.sort([rank[r.query][r.lists].min() + 1 for r in met])
    return int(needed[int(np.ceil(RECALL * len(needed))) - 1]) if len(needed) else 1


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, *, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine: query_id, rank (from 1), vec_id, score.

    A vector is not its own neighbour; equal scores go by smaller vec_id.  Vectors must have one length.  The
    index is fitted on at most ``SAMPLE`` vectors and holds all of them.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "vectors")
    first_ids = Window.partitionBy("v").orderBy("vec_id")
    ranked = usable(vectors, vec_id, embedding).withColumn("n", F.row_number().over(first_ids)).where(F.col("n") <= k + 1)
    points = stored(ranked.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), folder, "points")
    asked = usable(queries, vec_id, embedding).select(F.col("vec_id").alias("query_id"), "v")
    wanted = stored(asked.groupBy("v").agg(F.min("query_id").alias("query")), folder, "queries")
    sample = np.array(points.orderBy(F.xxhash64("v"), "v").select("v").limit(SAMPLE).toArrow().column("v").to_pylist(), float)
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample):
        return empty
    n = points.count()
    graph = CentroidGraph(unit(sample).astype(np.float32), int(min(MOST_LISTS, max(1, n // LIST_VECTORS), len(sample))))

    def listed(near):
        @F.pandas_udf("array<int>")
        def lists(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                found = []
                for i in range(0, len(batch), 512):
                    found += near(unit(np.array(batch[i : i + 512].tolist(), float)).astype(np.float32))
                yield pd.Series([f.tolist() for f in found])

        return F.explode(lists("v")).alias("list")

    placed = stored(points.select("ids", "v", listed(lambda v: graph.search(v, COPIES, STORE_RATIO))), folder, "lists")
    parts = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / PART_VECTORS).cast("int").alias("parts"))
    held = placed.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("v"), F.col("parts")).cast("int")).drop("parts")
    most = max(LEAST_SEARCHED, _lists_needed(graph, wanted, points, placed, k))
    # a query goes to every part of its lists; many queries of one list are answered in blocks
    sent = wanted.select("query", "v", listed(lambda v: [*graph.ranked(v)[:, :most]])).join(F.broadcast(parts), "list")
    sent = sent.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    found = stored(_best(sent, held, k), folder, "found")
    # the lists near a query may hold too few vectors: such queries are answered against all of them
    full = found.groupBy("query").count().where(F.col("count") > k).select("query")
    short = stored(wanted.join(full, "query", "left_anti"), folder, "short")
    if not short.isEmpty():
        found = found.join(full, "query", "left_semi").unionByName(_best_of_all(short, points, k))
    # every query with the same vector gets the same neighbours, less itself
    same = asked.join(wanted, "v").select("query_id", "query")
    own = Window.partitionBy("query_id").orderBy("n")
    answers = same.join(found, "query").where("vec_id <> query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")
