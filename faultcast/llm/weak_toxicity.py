"""Toxicity by weak supervision: many noisy voters, a label model over them, and a linear classifier.

A voter is one word or one word beginning that toxic training documents use far more often than others; it
votes "toxic" where it occurs.  The label model estimates from the votes alone how often each voter is right,
and how far voters repeat each other, and so gives every document of a sample a chance of being toxic.  A
linear classifier over words and word beginnings learns from those chances and scores the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.texts import calibrated, labelled_sample, run_folder, slices, stored

MOST_LABELLED = 20_000
LEAST_RATIO = 25.0
BEGINNINGS = (3, 4, 5, 6)
WORD = re.compile(r"[^\W\d_]+")
CACHED_WORDS = 200_000


def patterns_of(word: str) -> list[str]:
    """A word's patterns: itself (ended by a space) and its beginnings."""
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)]


def text_words(text: bytes | None) -> set[str]:
    return set(WORD.findall(text.decode("utf-8", "replace").lower())) if text else set()


def sample_words(sample: DataFrame) -> DataFrame:
    """(label, n, words): the distinct words of each document of a labelled sample."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = pa.array([sorted(text_words(t)) for t in batch.column("text").to_pylist()], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("n"), words], names=["label", "n", "words"])

    return sample.mapInArrow(found, "label int, n long, words array<string>")


def pattern_counts(sample: DataFrame) -> DataFrame:
    """(pattern, toxic, clean): in how many documents of each label a pattern occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(i, 500) for batch in batches for i in range(0, len(batch), 500)):  # few documents at a time: their patterns are many
            seen = (Counter(), Counter())
            for words, label in zip(part.column("words"), part.column("label").to_pylist()):
                seen[label].update({p for w in words.as_py() for p in patterns_of(w)})
            every = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *(pa.array([seen[k][p] for p in every], pa.int64()) for k in (1, 0))], names=["pattern", "toxic", "clean"])

    return sample.mapInArrow(counted, "pattern string, toxic long, clean long").groupBy("pattern").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling_patterns(sample: DataFrame) -> list[str]:
    """The patterns found mostly in toxic documents, the surest first (likelihood ratio against chance).

    Chance alone almost never reaches ``LEAST_RATIO``, even with millions of words to try.
    """
    toxic, clean = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(1 - F.col("label")), F.lit(0))).first()
    if not toxic or not clean:
        return []
    every = F.col("toxic") + F.col("clean")
    part = lambda n, share: F.when(n > 0, n * F.log(n / (every * F.lit(share)))).otherwise(0.0)
    ratio = 2 * (part(F.col("toxic"), toxic / (toxic + clean)) + part(F.col("clean"), clean / (toxic + clean)))
    found = pattern_counts(sample).where("toxic > clean").withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
    return distinct_patterns([r.pattern for r in found.orderBy(F.desc("ratio"), "pattern").collect()])


def distinct_patterns(patterns: list[str]) -> list[str]:
    """Leave out patterns that only narrow down or widen one before them, as "idiot" does "idio"."""
    kept: dict[str, None] = {}
    begun: set[str] = set()  # all beginnings of those kept
    for p in patterns:
        own = [p[:n] for n in range(1, len(p) + 1)]
        if p not in begun and not any(o in kept for o in own):
            kept[p] = None
            begun.update(own)
    return list(kept)


class LabelModel:
    """Chances of two hidden classes from votes, fitted without labels by expectation-maximization.

    ``right[j]`` are voter j's chances to vote in class 0 and 1.  A voter that abstains says nothing, since
    most know one language only; that all abstain does, with the chances ``silent``.  A voter that goes along with a surer one more
    than the classes explain counts for the rest only, so copies add no certainty.
    """

    def __init__(self, votes: np.ndarray, prior: float, rounds: int = 25):
        any_vote = votes.any(axis=1)
        chance = np.where(any_vote, 0.9, prior / 10)
        self.share = np.ones(votes.shape[1])
        for step in range(rounds):
            weight = np.column_stack([1 - chance, chance])
            # a voter was chosen for being mostly right: that counts like as many votes again
            said = votes.T @ weight + np.outer(votes.sum(axis=0), [0.0, 1.0]) + [0.05, 0.5]
            self.right = np.minimum(said / (weight.sum(axis=0) + 5.0), 0.99)
            self.silent = (weight[~any_vote].sum(axis=0) + 0.5) / (weight.sum(axis=0) + 1)
            self.prior = float(np.clip(chance.mean(), 1e-3, 0.5))
            if step == rounds // 2:
                self.share = self._shares(votes, chance)
            chance = self.chance(votes)

    def _shares(self, votes: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """What each voter adds to the surer ones before it: 1 less its highest correlation with them, given the class."""
        toxic = chance > 0.5
        if toxic.sum() < 10:
            return self.share
        centred = votes[toxic] - votes[toxic].mean(axis=0)
        spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
        together = (centred.T @ centred) / np.outer(spread, spread)
        return 1 - np.clip(np.tril(together, -1).max(axis=1), 0, 1)

    def chance(self, votes: np.ndarray) -> np.ndarray:
        odds = np.log(self.prior / (1 - self.prior)) + votes @ ((np.log(self.right[:, 1]) - np.log(self.right[:, 0])) * self.share)
        odds += ~votes.any(axis=1) * (np.log(self.silent[1]) - np.log(self.silent[0]))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


@dataclass
class ToxicityModel:
    """Linear classifier over patterns; ``curve`` turns its raw score into the chance of label 1."""

    patterns: dict[str, int]
    weights: np.ndarray
    curve: tuple[float, float]
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def found(self, text: bytes | None) -> list[int]:
        """Numbers of the patterns in a text."""
        return self.among(text_words(text))

    def among(self, words: set[str]) -> list[int]:
        """Numbers of the patterns in a set of words."""
        known = self.known
        if len(known) > CACHED_WORDS:
            known.clear()
        for word in words.difference(known):
            known[word] = tuple(self.patterns[p] for p in patterns_of(word) if p in self.patterns)
        return list({i for w in words for i in known[w]})

    def raw(self, texts: Iterable[bytes | None]) -> np.ndarray:
        return np.array([self.weights[-1] + self.weights[self.found(t)].sum() for t in texts])

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * self.raw(texts) + self.curve[1], -30, 30)))


def fit_toxicity(patterns: list[str], found: list[list[int]], labels: np.ndarray, steps: int = 150) -> ToxicityModel:
    """Fit on the numbers of the patterns ``found`` in each document of a sample: label the sample by the voters, train the classifier on that, and set its scale by the given labels.

    Without patterns (no documents, or one class alone) every score is the share of label 1.
    """
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.001, 0.999))
    model = ToxicityModel({p: i for i, p in enumerate(patterns)}, np.zeros(len(patterns) + 1), (0.0, float(np.log(share / (1 - share)))))
    if not patterns:
        return model
    x = np.zeros((len(found), len(patterns) + 1), np.float32)
    x[:, -1] = 1
    for row, own in enumerate(found):
        x[row, own] = 1
    chance = LabelModel(x[:, :-1], share).chance(x[:, :-1])
    target = chance.astype(np.float32)
    m, v = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    w = np.zeros(x.shape[1], np.float32)
    for step in range(1, steps + 1):
        slope = (target - 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))) @ x / len(x) - 1e-4 * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w += 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    model.weights = w.astype(float)
    model.curve = calibrated(x @ model.weights, labels)
    return model


def toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = MOST_LABELLED) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents; ``labels`` holds (doc_id, label) of those to learn from."""
    sample = stored(sample_words(labelled_sample(docs, labels, label, most)), run_folder(docs.sparkSession, "toxicity"), "words")
    patterns = telling_patterns(sample)
    model = ToxicityModel({p: i for i, p in enumerate(patterns)}, np.zeros(0), (0.0, 0.0))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([model.among(set(w.as_py())) for w in batch.column("words")], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("n"), found], names=["label", "n", "found"])

    rows = sample.mapInArrow(voted, "label int, n long, found array<int>").orderBy("n", "found").limit(most // 2).toArrow()
    return fit_toxicity(patterns, rows.column("found").to_pylist(), rows.column("label").to_numpy().astype(float))
