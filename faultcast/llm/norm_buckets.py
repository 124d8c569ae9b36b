"""Ranked search of all documents for many questions, over documents sorted by the length of their impact vectors.

A document's score for a question is the inner product of two sparse vectors: how often the question holds a term, and
the term's impact in the document, which grows with its rarity and its share of the document (BM25 in integers).

Documents are ordered by the length of their impact vectors and read in buckets.  By the Cauchy-Schwarz inequality no
document scores more than the two lengths multiplied, so a question is done with all buckets too short for its current
``k``-th best score.  Inside a bucket its heaviest terms are added up first; what the other terms could still add is
bounded by the lengths that remain, which rules out most documents.  The rest are scored exactly, in integers.

Only terms that some question holds are kept of a document.  Questions are taken in blocks of bounded size, which every
task can hold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultcast.llm.texts import as_bytes, run_folder, slices, stored

BLOCK_BYTES = 8 << 20
PIECE_BYTES = 1 << 20
BUCKET_DOCUMENTS = 4_096
PART_DOCUMENTS = 16_384
FOCUS_TERMS = 8

#: A-Z to a-z, and every other ASCII character but digits and letters to a space.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

RANKED = "item_id long, rank int, doc_id long, score long"


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    text, start = text or b"", 0
    while start < len(text):
        end = start + PIECE_BYTES
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


@dataclass(frozen=True)
class Corpus:
    """Weights of a block's terms, and the counts that set a document's share: documents with terms, and all their terms."""

    weight: np.ndarray
    documents: int
    occurrences: int

    def impacts(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """How much each occurrence count weighs in a document of ``length`` terms."""
        m = 100 - 75 + (75 * length * self.documents) // self.occurrences
        return (1_000_000_000 * count) // (1000 * count + 8 * m)


@dataclass(frozen=True)
class Questions:
    """Questions as rows of term numbers with their counts, the heaviest first."""

    ids: list[int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]

    def weighed(self, weight: np.ndarray) -> Questions:
        order = [np.argsort(-c * np.sqrt(weight[t]), kind="stable") for t, c in zip(self.terms, self.counts)]
        return Questions(self.ids, [t[o] for t, o in zip(self.terms, order)], [c[o] for c, o in zip(self.counts, order)])


class Bucket:
    """Documents of about one vector length, with their terms both by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weight: np.ndarray):
        self.ids, self.length = batch.column("doc_id").to_numpy(), batch.column("length").to_numpy()
        self.term, self.impact = (batch.column(c).flatten().to_numpy() for c in ("terms", "impacts"))
        self.start = np.concatenate([[0], np.cumsum(batch.column("terms").value_lengths().to_numpy())])
        order = np.argsort(self.term, kind="stable")
        self.document, self.by_term = np.repeat(np.arange(len(self.ids)), np.diff(self.start))[order], self.impact[order]
        self.first = np.searchsorted(self.term[order], np.arange(len(weight) + 1))
        self.weight = weight

    def survivors(self, terms: np.ndarray, counts: np.ndarray, least: int) -> np.ndarray:
        """Documents that may score ``least``: the heaviest terms' part, plus what the remaining lengths allow."""
        part, square = np.zeros(len(self.ids)), np.zeros(len(self.ids))
        own = counts * np.sqrt(self.weight[terms])
        left = np.sqrt(np.maximum(np.cumsum((own**2)[::-1])[::-1], 0))
        alive = np.flatnonzero(left[0] * self.length >= least * (1 - 1e-9)) if len(terms) else np.zeros(0, int)
        for n in range(0, len(terms), FOCUS_TERMS):
            if len(alive) * 16 <= len(self.ids):
                break
            for t, c in zip(terms[n : n + FOCUS_TERMS], counts[n : n + FOCUS_TERMS]):
                held = slice(self.first[t], self.first[t + 1])
                part[self.document[held]] += c * self.weight[t] * self.by_term[held]
                square[self.document[held]] += self.weight[t] * self.by_term[held].astype(float) ** 2
            rest = left[n + FOCUS_TERMS] if n + FOCUS_TERMS < len(terms) else 0.0
            most = part[alive] + rest * np.sqrt(np.maximum(self.length[alive] ** 2 * (1 + 1e-9) - square[alive], 0))
            alive = alive[most >= least * (1 - 1e-9)]
        return alive

    def scores(self, documents: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Exact scores; ``gain`` is what one unit of impact of each term adds."""
        sizes = self.start[documents + 1] - self.start[documents]
        at = np.arange(sizes.sum()) + np.repeat(self.start[documents] - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
        total = np.concatenate([[0], np.cumsum(gain[self.term[at]] * self.impact[at])])
        return total[np.cumsum(sizes)] - total[np.cumsum(sizes) - sizes]


def best_of(batches: Iterator[pa.RecordBatch], questions: Questions, weight: np.ndarray, k: int, least: dict[int, int]) -> pa.RecordBatch:
    """Each question's ``k`` best documents of the buckets, given longest first; none below the score in ``least``."""
    best = {n: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for n in range(len(questions.ids))}
    gain = np.zeros(len(weight), np.int64)
    for batch in batches:
        for i in range(0, batch.num_rows, BUCKET_DOCUMENTS):
            bucket = Bucket(batch.slice(i, BUCKET_DOCUMENTS), weight)
            for n, (ids, scores) in best.items():
                terms, counts = questions.terms[n], questions.counts[n]
                found = bucket.survivors(terms, counts, max(1, least.get(questions.ids[n], 1), scores[-1] if len(scores) == k else 1))
                if len(found):
                    gain[terms] = counts * weight[terms]
                    ids, scores = np.append(ids, bucket.ids[found]), np.append(scores, bucket.scores(found, gain))
                    gain[terms] = 0
                    order = np.lexsort((ids, -scores))[:k]
                    order = order[scores[order] > 0]
                    best[n] = ids[order], scores[order]
    of = np.repeat(np.array(questions.ids, np.int64), [len(ids) for ids, _ in best.values()])
    ids, scores = (np.concatenate([np.zeros(0, np.int64), *(b[c] for b in best.values())]) for c in (0, 1))
    return pa.record_batch({"item_id": of, "doc_id": ids, "score": scores})


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _rank_block(block: DataFrame, texts: DataFrame, k: int, folder: str) -> DataFrame:
    """The ranking for one block of questions, which passes through the driver as the block's size is bounded."""
    counted: dict[int, Counter] = {}
    for row in block.toLocalIterator():
        for piece in terms(row.text):
            counted.setdefault(row.item_id, Counter()).update(piece)
    number = {t: n for n, t in enumerate(sorted(set().union(*counted.values())))}

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, held, lengths = [], [], []
            for text in batch.column("text"):
                own, length = Counter(), 0
                for piece in terms(text.as_py()):
                    own.update(filter(number.__contains__, piece))
                    length += len(piece)
                known = sorted((number[t], c) for t, c in own.items())
                found.append([t for t, _ in known])
                held.append([c for _, c in known])
                lengths.append(length)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(lengths, pa.int64()),
                                   "terms": pa.array(found, pa.list_(pa.int32())), "counts": pa.array(held, pa.list_(pa.int64()))})

    docs = stored(texts.mapInArrow(counts, "doc_id long, n long, terms array<int>, counts array<long>"), folder, "counts")
    n, total = docs.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held_by = {r.term: r["count"] for r in docs.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(number))], np.int64)
    corpus = Corpus(weight, n, max(total, 1))
    questions = Questions(list(counted), [np.array([number[t] for t in c], int) for c in counted.values()],
                          [np.array([*c.values()], np.int64) for c in counted.values()]).weighed(weight)

    def impacts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, sizes = batch.column("terms"), batch.column("terms").value_lengths().to_numpy()
            impact = corpus.impacts(batch.column("counts").flatten().to_numpy(), np.repeat(batch.column("n").to_numpy(), sizes))
            squares = corpus.weight[terms.flatten().to_numpy()] * impact.astype(float) ** 2
            offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "length": np.sqrt(np.add.reduceat(squares, offsets[:-1])),
                                   "terms": pa.ListArray.from_arrays(offsets, terms.flatten()), "impacts": pa.ListArray.from_arrays(offsets, pa.array(impact))})

    rows = docs.where("doc_id IS NOT NULL AND size(terms) > 0").select("doc_id", "n", "terms", "counts")
    vectors = rows.mapInArrow(impacts, "doc_id long, length double, terms array<int>, impacts array<long>")
    by_length = vectors.repartitionByRange(1 + n // PART_DOCUMENTS, F.desc("length"), "doc_id").sortWithinPartitions(F.desc("length"), "doc_id")
    by_length = stored(by_length, folder, "vectors")

    def search(least: dict[int, int]):
        return lambda batches: iter([best_of(batches, questions, weight, k, least)])

    found = "item_id long, doc_id long, score long"
    # the longest vectors set scores that all others have to reach
    first = by_length.orderBy(F.desc("length"), "doc_id").limit(BUCKET_DOCUMENTS).coalesce(1).mapInArrow(search({}), found)
    least = {r.item_id: r.score for r in _ranked(first, k).where(F.col("rank") == k).collect()}
    return stored(_ranked(by_length.mapInArrow(search(least), found), k), folder, "ranked")


def ranked_documents(items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score; only scores above 0.

    Equal scores go by smaller doc_id.  Texts that are null or hold no term are no documents; rows without an id count
    in the statistics but can't be found, and repeated rows are documents of their own.  An item's repeated rows count
    once, and its different texts count together; items without an id or without terms get no rows.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "ranking")
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), as_bytes("text").alias("text")).where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes("text").alias("text"))
    size = asked.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = spark.createDataFrame([], RANKED)
    for n in range(blocks if size else 0):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n)
        found = found.unionByName(_rank_block(block, texts, k, f"{folder}/block-{n}"))
    return found
