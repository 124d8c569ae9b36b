"""Exact search for the largest inner products, over an index of distances to pivots.

One more component gives all vectors the same length; then the largest inner product is the smallest distance.  Every
vector is keyed by its nearest pivot and its distance from it, and the table is cut along this key into pages of bounded
size, however many vectors crowd around one pivot.  A page is a few annuli: vectors of one pivot within a range of
distances.

By the triangle inequality a vector is at least as far from a query as their distances to a pivot differ.  So a query
first reads the page where it would lie itself.  Its k-th best find there limits which annuli can hold better ones, and
only those are read afterwards, each until this bound ends the search.  The result is exact; how many pages are left out
depends on how much the vectors cluster.

Equal vectors are stored once with their smallest ids, which are the only ones that can be among the best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.llm.texts import run_folder, stored
from faultcast.llm.vectors import grid_vectors, longest, matrix

SAMPLE = 20_000
PIVOT_VECTORS = 1_000
MOST_PIVOTS = 512
PAGE_VECTORS = 10_000
MOST_PAGES = 65_536
ASKED_VECTORS = 5_000
RING_VECTORS = 256

#: Distances are rounded; this share of the vectors' common length is more than all rounding together.
SLACK = 1e-6


@dataclass(frozen=True)
class Pivots:
    """Pivots on the sphere of radius ``reach`` that all lengthened vectors lie on."""

    at: np.ndarray
    reach: float

    def distances(self, x: np.ndarray, lengthened: bool = True) -> np.ndarray:
        """From every row to every pivot; queries keep 0 as their further component."""
        square = (x.astype(float) ** 2).sum(axis=1)
        more = np.sqrt(np.maximum(self.reach**2 - square, 0)) if lengthened else np.zeros(len(x))
        product = x @ self.at[:, :-1].T + more[:, None] * self.at[:, -1]
        return np.sqrt(np.maximum((square + more**2)[:, None] + (self.at**2).sum(axis=1) - 2 * product, 0))


def chosen_pivots(sample: np.ndarray, reach: float, pivots: int, rounds: int = 6) -> Pivots:
    """Centres of groups of sampled vectors."""
    more = np.sqrt(np.maximum(reach**2 - (sample.astype(float) ** 2).sum(axis=1), 0))
    points = np.column_stack([sample, more])
    found = Pivots(points[np.random.default_rng(7).choice(len(points), pivots, replace=False)], reach)
    for _ in range(rounds):
        own = found.distances(sample).argmin(axis=1)
        total, size = np.zeros_like(found.at), np.bincount(own, minlength=pivots)
        np.add.at(total, own, points)
        found = Pivots(np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], found.at), reach)
    return found


def products(asked: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows: in doubles, which are faster, where they hold every sum exactly."""
    most = float(np.abs(asked).max(initial=0)) * float(np.abs(held).max(initial=0)) * asked.shape[1]
    return (asked.astype(float) @ held.T.astype(float)).astype(np.int64) if most < 2.0**53 else asked @ held.T


def paged(vectors: DataFrame, pivots: Pivots, width: int, pages: int, lengthened: bool) -> DataFrame:
    """The rows with ``pivot``, ``distance`` and ``page``, in pages of about equal size along pivot and distance."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = pivots.distances(matrix(batch.column("x"), width), lengthened)
            pivot = away.argmin(axis=1)
            columns = [*batch.columns, pa.array(pivot, pa.int32()), pa.array(away[np.arange(len(away)), pivot])]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "pivot", "distance"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    rows = vectors.mapInArrow(keyed, f"{fields}, pivot int, distance double")
    return rows.repartitionByRange(pages, "pivot", "distance", F.xxhash64("x")).withColumn("page", F.spark_partition_id())


class Best:
    """The best ``k`` finds of every query so far."""

    def __init__(self, queries: int, k: int):
        self.score = np.full((queries, k), -np.iinfo(np.int64).max)
        self.row = np.full((queries, k), -1)

    def add(self, queries: np.ndarray, score: np.ndarray, rows: np.ndarray, first_id: np.ndarray) -> None:
        """Offer ``rows`` to ``queries``; of equal scores the smaller id is better."""
        score = np.hstack([self.score[queries], score])
        rows = np.hstack([self.row[queries], np.broadcast_to(rows, (len(queries), len(rows)))])
        order = np.lexsort((np.where(rows < 0, np.iinfo(np.int64).max, first_id[rows]), -score))[:, : self.row.shape[1]]
        self.score[queries], self.row[queries] = np.take_along_axis(score, order, 1), np.take_along_axis(rows, order, 1)


def search_page(asked: pa.Table, page: pa.Table, pivots: Pivots, k: int, width: int) -> pa.Table:
    """(query, vec_id, score): at least every vector of the page that is among the ``k`` best of a query.

    The page is read ring by ring.  A query leaves out the rings whose distances to their pivot differ from its own by
    more than the distance at which it already has ``k`` vectors.
    """
    page = page.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    x, q = matrix(page.column("x"), width), matrix(asked.column("x"), width)
    ids, names = page.column("ids").to_pylist(), asked.column("query").to_numpy()
    first_id = np.array([i[0] for i in ids], np.int64)
    pivot, distance = page.column("pivot").to_numpy(), page.column("distance").to_numpy()
    away, slack = pivots.distances(q, lengthened=False), SLACK * pivots.reach
    square = (q.astype(float) ** 2).sum(axis=1) + pivots.reach**2
    least = asked.column("least").to_numpy(zero_copy_only=False).astype(float)
    starts = np.union1d(np.flatnonzero(np.diff(pivot, prepend=-1)), np.arange(0, len(x), RING_VECTORS))
    rings = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(x)])]
    gap = np.column_stack([np.maximum(np.maximum(distance[r.start] - away[:, pivot[r.start]], away[:, pivot[r.start]] - distance[r.stop - 1]), 0) for r in rings])
    best = Best(len(q), k)
    for n in gap.mean(axis=0).argsort():
        known = np.fmax(least, np.where(best.row[:, -1] >= 0, best.score[:, -1], -np.inf))
        near = np.flatnonzero((np.maximum(gap[:, n] - slack, 0)) ** 2 <= np.where(np.isfinite(known), square - 2 * known, np.inf))
        score = products(q[near], x[rings[n]])
        better = score.max(axis=1) >= known[near]
        if better.any():
            best.add(near[better], score[better], np.arange(rings[n].start, rings[n].stop), first_id)
    found = [(names[i], vec, best.score[i, j]) for i, j in np.argwhere(best.row >= 0) for vec in ids[best.row[i, j]]]
    query, vec, score = zip(*found) if found else ((), (), ())
    return pa.table({"query": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()), "score": pa.array(score, pa.int64())})


def best_products(queries: DataFrame, vectors: DataFrame, k: int = 5, *, vec_id: str = "vec_id", embedding: str = "embedding",
                  scale: int = 1) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank (from 1), vec_id, score.

    Components are turned into floor(scale * component) first, and scores are exact integers, which must fit 64 bits.
    Equal scores go by smaller vec_id, and no vector answers a query of its own id.  Vectors that are null, hold null or
    non-finite components or have no id take no part.  An id given with several vectors keeps the smallest of them,
    compared component by component; a short vector counts as filled with zeros.
    """
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "products")

    def one_each(rows: DataFrame) -> DataFrame:
        return grid_vectors(rows, vec_id, embedding, scale).where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min("x").alias("x"))

    first_ids = Window.partitionBy("x").orderBy("vec_id")
    ranked = one_each(vectors).withColumn("n", F.row_number().over(first_ids)).where(F.col("n") <= k + 1)
    points = stored(ranked.groupBy("x").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), folder, "points")
    asked = stored(one_each(queries).select(F.col("vec_id").alias("query_id"), "x"), folder, "asked")
    wanted = asked.groupBy("x").agg(F.min("query_id").alias("query"))
    n, n_asked, width = points.count(), asked.count(), max(longest(points), longest(asked))
    if not n or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    square = F.aggregate("x", F.lit(0.0), lambda a, c: a + c.cast("double") * c)
    reach = max(1.0, points.select(F.max(square)).first()[0] ** 0.5)
    sample = matrix(points.orderBy(F.xxhash64("x"), "x").select("x").limit(SAMPLE).toArrow().column("x"), width)
    pivots = chosen_pivots(sample, reach, min(MOST_PIVOTS, len(sample), 1 + n // PIVOT_VECTORS))
    size = max(PAGE_VECTORS, n // MOST_PAGES)
    index = stored(paged(points, pivots, width, -(-n // size), True), folder, "index")
    # queries that lie close together share a group, as they need the same pages
    grouped = paged(wanted, pivots, width, -(-n_asked // ASKED_VECTORS), False).withColumnRenamed("page", "slice")
    grouped = stored(grouped.select("query", "x", "slice"), folder, "queries")
    annuli = index.groupBy("page", "pivot").agg(F.min("distance").alias("near"), F.max("distance").alias("far")).toArrow()
    page, pivot, near, far = (annuli.column(c).to_numpy() for c in ("page", "pivot", "near", "far"))
    pages, page = np.unique(page, return_inverse=True)

    def sent(known: DataFrame, first: bool) -> DataFrame:
        """Each query with its page of smallest distance, or with all others that its bound doesn't rule out."""

        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, (1 << 22) // len(pivot))
            for whole in batches:
                for i in range(0, whole.num_rows, step):
                    batch = whole.slice(i, step)
                    x = matrix(batch.column("x"), width)
                    away = pivots.distances(x, lengthened=False)[:, pivot]
                    gap = np.full((len(x), len(pages)), np.inf)
                    np.minimum.at(gap.T, page, np.maximum(np.maximum(near - away, away - far), 0).T)
                    own = gap.argmin(axis=1)
                    if first:
                        of, to = np.arange(len(x)), own
                    else:
                        least = batch.column("least").to_numpy(zero_copy_only=False).astype(float)
                        bound = (x.astype(float) ** 2).sum(axis=1) + reach**2 - 2 * least
                        open_ = np.maximum(gap - SLACK * reach, 0) ** 2 <= np.where(np.isnan(bound), np.inf, bound)[:, None]
                        open_[np.arange(len(x)), own] = False
                        of, to = np.nonzero(open_)
                    rows = batch.take(pa.array(of))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(pages[to], pa.int32())], [*rows.schema.names, "page"])

        return known.select("query", "x", "slice", "least").mapInArrow(chosen, "query long, x array<long>, slice int, least long, page int")

    def met(known: DataFrame, first: bool) -> DataFrame:
        queries_at = stored(sent(known, first), folder, f"sent-{first}")
        needed = queries_at.select("page", "slice").distinct().toDF("page", "slice")  # new column identities for the cogroup
        held = index.join(needed, "page").select("page", "slice", "x", "ids", "pivot", "distance")

        def search(asked: pa.Table, held: pa.Table) -> pa.Table:
            return search_page(asked, held, pivots, k + 1, width)

        found = queries_at.groupBy("page", "slice").cogroup(held.groupBy("page", "slice")).applyInArrow(search, "query long, vec_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)

    begun = stored(met(grouped.withColumn("least", F.lit(None).cast("long")), True), folder, "begun")
    bound = begun.where(F.col("n") == k + 1).select("query", F.col("score").alias("least"))
    found = begun.unionByName(met(grouped.join(bound, "query", "left"), False)).drop("n")
    # all ids with the same vector get the same answers, less themselves
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = asked.join(wanted, "x").select("query_id", "query").join(found, "query").where("vec_id <> query_id")
    return answers.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
