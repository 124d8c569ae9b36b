"""Probability of whole texts under a unigram language model that sums over all ways to spell a word.

The pieces come from a public tokenizer's vocabulary.  A word's spellings form a lattice; a forward pass in
log space adds up the probability of every path, and expectation-maximization over all distinct training
words weighs the pieces.  A word seen in training is also one piece of its own, discounted in favour of the
spellings, so frequent words are cheap and new ones are judged by how they are built.
"""

from __future__ import annotations

from collections import Counter, deque
from collections.abc import Iterator
from itertools import repeat
from math import exp, inf, log

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.llm.texts import as_bytes, run_folder, slices, stored, words

DISCOUNT = 0.75
ROUNDS = 2
#: Words kept at hand by every task: so many at most, none over so many bytes.
FREQUENT_WORDS = 200_000
FREQUENT_BYTES = 64
#: Words over so many bytes are spelled on their own, a stretch at a time.
LONG_WORD = 512
STRETCH = 1 << 14
BASE = np.uint64(1_000_003)


def vocabulary(path: str) -> list[bytes]:
    """Pieces of a SentencePiece file in its own order: lower case, a leading space where they start a word, and every byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    named = (model.id_to_piece(i).replace("▁", " ") for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    pieces = (p.encode().lower() for p in named)
    plain = [p for p in pieces if b" " not in p[1:]]
    return list(dict.fromkeys([*plain, b" ", *(bytes([b]) for b in range(256) if b not in b" \t\n\x0b\x0c\r")]))


class Lattice:
    """All spellings of words as sums over pieces; ``log_p`` are the pieces' weights, ``end`` that of a word's end."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray | None = None, end: float = -1.0):
        self.starts = np.array([p[:1] == b" " for p in pieces])
        rank = -np.log(np.arange(len(pieces)) + 10.0)  # the vocabulary lists its pieces by use
        self.pieces, self.end = pieces, end
        self.log_p = rank - np.log(np.exp(rank).sum()) if log_p is None else log_p
        lengths = np.array([len(p) for p in pieces])
        self.longest = int(lengths.max())
        self.tables = []
        for n in range(1, self.longest + 1):
            ids = np.flatnonzero(lengths == n)
            hashes = np.array([self._hash(pieces[i]) for i in ids], np.uint64)
            order = np.argsort(hashes)
            self.tables.append((hashes[order], ids[order]))

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(BASE) + byte + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def arcs(self, text: np.ndarray) -> np.ndarray:
        """Number of the piece that starts at each byte and has each length, or -1."""
        found = np.full((len(text), self.longest), -1, np.int32)
        at, value = np.arange(len(text)), np.zeros(len(text), np.uint64)
        for n, (hashes, ids) in enumerate(self.tables):
            if n:  # a piece ends with its word
                inside = np.append(text, np.uint64(32))[at + n] != 32
                at, value = at[inside], value[inside]
            value = value * BASE + text[at + n] + np.uint64(1)
            if len(hashes):
                near = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
                hit = hashes[near] == value
                found[at[hit], n] = ids[near[hit]]
        return found

    def _stretch(self, text: bytes, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(at, k, piece) of the pieces that start within ``STRETCH`` bytes from ``start``, by where they start; ``k`` is one less than their length."""
        arcs = self.arcs(np.frombuffer(text[start : start + STRETCH + self.longest], np.uint8).astype(np.uint64))[:STRETCH]
        at, k = np.nonzero(arcs >= 0)
        return at, k, arcs[at, k]

    def _spell_long(self, word: bytes, expected: bool) -> tuple[float, np.ndarray | None]:
        """``spell`` for one word of any length: a few numbers a byte, and plain arithmetic for one byte after the other.

        Chances are kept relative to ``scale``, which moves before they become too small for a float.
        """
        text = b" " + word
        starts = range(0, len(text), STRETCH)
        backward, scale = np.zeros(len(text) + 1), 0.0
        ahead = deque([1.0] + [0.0] * (self.longest - 1), self.longest)
        for start in reversed(starts):
            at, k, piece = self._stretch(text, start)
            size = min(STRETCH, len(text) - start)
            bounds, k, p = np.searchsorted(at, np.arange(size + 1)).tolist(), k.tolist(), np.exp(self.log_p[piece]).tolist()
            for t in range(size - 1, -1, -1):
                value = sum([p[j] * ahead[k[j]] for j in range(bounds[t], bounds[t + 1])])
                if 0 < value < 1e-200:
                    ahead, scale, value = deque([a / value for a in ahead], self.longest), scale + log(value), 1.0
                ahead.appendleft(value)
                backward[start + t] = log(value) + scale if value else -inf
        total = backward[0]
        if not expected:
            return total + self.end, None
        counts, scale = np.zeros(len(self.pieces)), 0.0
        due = deque([1.0] + [0.0] * self.longest)
        for start in starts:
            at, k, piece = self._stretch(text, start)
            size = min(STRETCH, len(text) - start)
            forward = np.full(size, -inf)
            bounds, steps, p = np.searchsorted(at, np.arange(size + 1)).tolist(), k.tolist(), np.exp(self.log_p[piece]).tolist()
            for t in range(size):
                value = due.popleft()
                if 0 < value < 1e-200:
                    due, scale, value = deque([d / value for d in due]), scale + log(value), 1.0
                if value:
                    forward[t] = log(value) + scale
                due.append(0.0)
                for j in range(bounds[t], bounds[t + 1]):
                    due[steps[j]] += value * p[j]
            counts += np.bincount(piece, np.exp(forward[at] + self.log_p[piece] + backward[start + at + k + 1] - total), len(self.pieces))
        return total + self.end, counts

    def spell(self, batch: list[bytes], expected: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log probability of each word and, if asked for, how often each piece is expected in them all."""
        long = np.array([len(w) > LONG_WORD for w in batch], bool)
        if not long.any():
            return self._spell_short(batch, expected)
        out, counts = np.empty(len(batch)), np.zeros(len(self.pieces))
        for i in np.flatnonzero(long):
            out[i], own = self._spell_long(batch[i], expected)
            counts += own if expected else 0
        if not long.all():
            out[~long], own = self._spell_short([w for w, l in zip(batch, long) if not l], expected)
            counts += own if expected else 0
        return out, counts if expected else None

    def _spell_short(self, batch: list[bytes], expected: bool) -> tuple[np.ndarray, np.ndarray | None]:
        """``spell`` for words that advance together, a byte at a time."""
        size = np.array([len(w) + 1 for w in batch])
        order = np.argsort(-size, kind="stable")
        size = size[order]
        text = np.frombuffer(b" " + b" ".join([batch[i] for i in order]), np.uint8).astype(np.uint64)
        first = np.cumsum(size) - size
        arcs = self.arcs(text)
        weight = np.append(self.log_p, -np.inf)[arcs]  # -1 takes the last
        running = np.searchsorted(-size, -np.arange(1, size.max() + 1), side="right")
        node = first + np.arange(len(size))  # a word has one node more than bytes
        forward = np.full(len(text) + len(size), -np.inf)
        forward[node] = 0
        for step, n in enumerate(running, 1):
            forward[node[:n] + step] = self._sum([forward[node[:n] + step - k] + weight[first[:n] + step - k, k - 1] for k in range(1, min(step, self.longest) + 1)])
        total = forward[node + size]
        out = np.empty(len(size))
        out[order] = total + self.end
        if not expected:
            return out, None
        backward = np.full_like(forward, -np.inf)
        backward[node + size] = 0
        for step, n in enumerate(running, 1):
            at = size[:n] - step
            backward[node[:n] + at] = self._sum([weight[first[:n] + at, k - 1] + backward[node[:n] + at + k] for k in range(1, min(step, self.longest) + 1)])
        word = np.repeat(np.arange(len(size)), size)
        at, k = np.nonzero(arcs >= 0)
        inside = at + k < (first + size)[word[at]]
        at, k = at[inside], k[inside]
        share = np.exp(forward[at + word[at]] + weight[at, k] + backward[at + word[at] + k + 1] - total[word[at]])
        return out, np.bincount(arcs[at, k], share, len(self.pieces))

    @staticmethod
    def _sum(terms: list[np.ndarray]) -> np.ndarray:
        terms = np.array(terms)
        top = terms.max(axis=0)
        return top + np.log(np.exp(terms - top).sum(axis=0))

    def weighed(self, counts: np.ndarray, n_words: int) -> Lattice:
        """The lattice with pieces weighed by ``counts``: those that start a word among each other, the rest with the end."""
        counts = counts + np.where([len(p) == 1 for p in self.pieces], 0.5, 1e-3)
        rest = counts[~self.starts].sum() + n_words + 1
        return Lattice(self.pieces, np.log(counts) - np.log(np.where(self.starts, counts[self.starts].sum(), rest)), float(np.log((n_words + 1) / rest)))


def word_counts(docs: DataFrame, learned: Column, text: str = "text") -> DataFrame:
    """(word, seen, found): how often each word occurs in the documents to learn from, and in all."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            seen, found = Counter(), Counter()
            for body, learn in zip(batch.column("text").to_pylist(), batch.column("learn").to_pylist()):
                (seen if learn else found).update(words(body))
            found.update(seen)
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array([seen[w] for w in found], pa.int64()), pa.array(list(found.values()), pa.int64())], names=["word", "seen", "found"])

    parts = docs.select(as_bytes(f"`{text}`").alias("text"), F.coalesce(learned, F.lit(False)).alias("learn")).mapInArrow(counted, "word binary, seen long, found long")
    return parts.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("found").alias("found"))


def fit_pieces(counts: DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> Lattice:
    """Weigh the pieces by expectation-maximization over every distinct word seen in training, once each."""
    lattice = Lattice(pieces)
    learned = counts.where("seen > 0").select("word")
    n_words = learned.count()
    for _ in range(rounds if n_words else 0):

        def expected(batches: Iterator[pa.RecordBatch], lattice: Lattice = lattice) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(lattice.pieces))
            for batch in batches:
                for part in slices([batch], "word", 1 << 18):
                    total += lattice.spell(part.column("word").to_pylist(), expected=True)[1]
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["piece", "n"])

        found = learned.mapInArrow(expected, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n")).toArrow()
        total = np.zeros(len(pieces))  # one number for each piece, however many words
        total[found.column("piece").to_numpy()] = found.column("n").to_numpy()
        lattice = lattice.weighed(total, n_words)
    return lattice


def text_probabilities(docs: DataFrame, learned: Column, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Score every whole text, learning from the rows where ``learned`` holds.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score.  A text's tokens are its words and one end.
    ``base_score`` is the log10 probability under add-one word counts, ``score`` under the lattice model.  Null
    texts count as empty.  Every row is scored on its own, repeated ids too.

    Frequent words are looked up in a table of bounded size; all others meet their counts in a join.
    """
    folder = run_folder(docs.sparkSession, "language-model")
    counts = stored(word_counts(docs, learned, text), folder, "counts")
    lattice = fit_pieces(counts, vocabulary(vocabulary_file))
    ends = docs.where(learned).count()
    total, distinct = counts.where("seen > 0").agg(F.coalesce(F.sum("seen"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + ends, distinct + bool(ends)
    spare = DISCOUNT * distinct / total if total else 1.0
    floor = np.log10(total + distinct + 1.0)

    def own(seen: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 of a token's probability: its own discounted count plus what it gets by spelling."""
        whole = np.maximum(seen - DISCOUNT, 0) / max(total, 1)
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(whole), np.log(spare) + spelled) / np.log(10)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices([batch], "word", 1 << 18):
                seen = part.column("seen").to_numpy()
                score = own(seen, lattice.spell(part.column("word").to_pylist())[0])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.log10(seen + 1.0) - floor), pa.array(score)], names=[*part.schema.names, "base", "score"])

    scored = stored(counts.mapInArrow(weighed, "word binary, seen long, found long, base double, score double"), folder, "words")
    top = scored.where(F.length("word") <= FREQUENT_BYTES).orderBy(F.desc("found"), "word").limit(FREQUENT_WORDS).toArrow()
    frequent = [top.column("word").to_pylist(), *(top.column(c).to_numpy() for c in ("seen", "base", "score"))]
    end = (int(ends > 0), float(np.log10(ends + 1.0) - floor), float(own(np.array([ends]), np.array([-np.inf]))[0]) if ends else 0.0)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {w: i for i, w in enumerate(frequent[0])}
        known, base, score = np.append(frequent[1] > 0, False), np.append(frequent[2], 0.0), np.append(frequent[3], 0.0)
        row = TaskContext.get().partitionId() << 36  # a row's number is the same when its task runs again
        for batch in slices(batches, "text"):
            out, rare = [], []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found, row = words(body), row + 1
                at = np.fromiter(map(place.get, found, repeat(-1)), np.int64, len(found))
                out.append((row, doc_id, len(found) + 1, int(known[at].sum()) + end[0], float(base[at].sum()) + end[1], float(score[at].sum()) + end[2], None, 1))
                rare += [(row, None, 0, 0, 0.0, 0.0, w, n) for w, n in Counter(found[i] for i in np.flatnonzero(at < 0)).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, *rare), kinds)], names=names)

    names = ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "word", "times"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int64()]
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), as_bytes(f"`{text}`").alias("text"))
    parts = stored(source.mapInArrow(summed, "row long, doc_id long, n_tokens long, n_known long, base_score double, score double, word binary, times long"), folder, "parts")
    rare = parts.where("word IS NOT NULL").select("row", "word", "times").join(scored.withColumnRenamed("score", "own"), "word").select(
        "row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), F.when(F.col("seen") > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("base") * F.col("times")).alias("base_score"), (F.col("own") * F.col("times")).alias("score"))
    every = parts.where("word IS NULL").select(*rare.columns).union(rare)
    sums = [F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")]
    return every.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sums).select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
