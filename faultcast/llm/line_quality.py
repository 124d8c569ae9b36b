"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  What it looks like, what its neighbours look like and how often good and bad
lines follow each other give the chance of each line being good (forward-backward); the mean over a
document's lines, weighted by their length, is its quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.texts import as_bytes, calibrated, labelled_sample, run_folder, slices, stored

#: A model is fitted on at most so many documents, on so many lines in a row of each, and on so many lines in all.
MOST_LABELLED = 8_000
STRETCH_LINES = 1_000
MOST_LINES = 500_000

PIECE_BYTES = 1 << 20
#: The chains of fewer texts than this are followed one by one.
FEW_TEXTS = 16
NEWLINE = 10
_BYTES = np.arange(256)
#: Kinds of bytes whose share of a line is a feature; the last is every byte of a letter outside ASCII.
KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": np.isin(_BYTES, [9, 11, 12, 13, 32]),
    "stop": np.isin(_BYTES, list(b".,;:'\"()-")),
    "other": (_BYTES >= 128),
}
KNOTS = 6


@dataclass
class Lines:
    """Lines of many texts: a row of features each, their lengths, and where each text's lines start."""

    features: np.ndarray
    length: np.ndarray
    starts: np.ndarray  # one more than texts


def pieces(text: bytes) -> Iterator[bytes]:
    """A text cut at line ends into pieces of about ``PIECE_BYTES``."""
    start = 0
    while (end := text.find(b"\n", start + PIECE_BYTES)) >= 0:
        yield text[start:end]
        start = end + 1
    yield text[start:]


def line_features(texts: list[bytes | None], before: set[bytes] | None = None) -> Lines:
    """Features of every line; an empty text is one empty line.

    ``before`` holds the lines seen earlier, when the only text is a piece of a longer one; its own are added.
    """
    texts = [t or b"" for t in texts]
    whole = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    ends = np.flatnonzero(whole == NEWLINE)
    begins = np.concatenate([[0], ends[:-1] + 1])
    length = ends - begins
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = np.concatenate([[0], np.searchsorted(ends, text_ends) + 1])
    size = np.maximum(length, 1)
    columns = [np.log1p(length)]
    for kind in KINDS.values():
        columns.append(np.add.reduceat(kind[whole], begins, dtype=np.int64) / size)
    words, fresh, repeated = [], [], []
    for text in texts:
        seen: set[bytes] = set() if before is None else before
        for line in text.split(b"\n"):
            found = line.split()
            words.append(len(found))
            fresh.append(len(set(found)))
            repeated.append(line in seen and len(found) > 0)
            seen.add(line)
    words = np.maximum(words, 1)
    columns += [np.array(fresh) / words, size / words, np.array(repeated, float)]
    return Lines(np.column_stack(columns).astype(np.float32), length, starts)


def with_neighbours(lines: Lines) -> np.ndarray:
    """Each line's features beside those of the lines before and after it in the same text (0 beyond its ends)."""
    f = lines.features
    before, after = np.zeros_like(f), np.zeros_like(f)
    before[1:], after[:-1] = f[:-1], f[1:]
    before[lines.starts[:-1]] = 0
    after[lines.starts[1:] - 1] = 0
    return np.hstack([f, before, after])


def chain_marginals(score: np.ndarray, change: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of label 1 for every line, and the expected number of each pair of neighbouring labels.

    ``score`` is a line's own evidence for label 1 against 0, ``change`` (2 x 2) the log weight of each pair.
    All texts advance together, a line at a time.
    """
    counts = np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    own = np.column_stack([np.zeros(len(score)), score])
    forward, backward = own.copy(), np.zeros_like(own)
    first, last = starts[:-1][order], starts[1:][order] - 1
    for step, n in enumerate(running[1:], 1):
        at = first[:n] + step
        forward[at] += np.logaddexp(forward[at - 1, :1] + change[0], forward[at - 1, 1:] + change[1])
        at = last[:n] - step
        after = backward[at + 1] + own[at + 1]
        backward[at] = np.logaddexp(after[:, :1] + change[:, 0], after[:, 1:] + change[:, 1])
    both = forward + backward
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(score), bool)
    inner[starts[1:] - 1] = False
    at = np.flatnonzero(inner)
    pairs = np.exp(forward[at, :, None] + change + (own + backward)[at + 1, None, :] - total[at, None, None]).sum(axis=0)
    return np.exp(both[:, 1] - total), pairs


def running_odds(score: np.ndarray, change: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Log odds of label 1 for every line, given its own evidence and that of the lines before it in its text."""
    odds, counts = score.astype(float), np.diff(starts)
    order = np.argsort(-counts, kind="stable")
    first = starts[:-1][order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    step = 1
    while step < len(running) and running[step] >= FEW_TEXTS:
        at = first[: running[step]] + step
        before = odds[at - 1]
        odds[at] += np.logaddexp(change[0, 1], change[1, 1] + before) - np.logaddexp(change[0, 0], change[1, 0] + before)
        step += 1
    (a, b), (c, d) = np.exp(change).tolist()
    for n in order[: running[step] if step < len(running) else 0]:
        last = odds[starts[n] + step - 1]
        for i in range(starts[n] + step, starts[n + 1], 1 << 16):
            part = odds[i : min(i + (1 << 16), starts[n + 1])]
            own = part.tolist()
            for k, s in enumerate(own):
                e = exp(min(last, 600.0))
                own[k] = last = s + log((b + d * e) / (a + c * e))
            part[:] = own
    return odds


def chance_of_good(score: np.ndarray, change: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The marginals of ``chain_marginals`` in memory that is a few numbers a line, for texts of any length."""
    back = running_odds(score[::-1], change.T, len(score) - starts[::-1])[::-1]
    return 1 / (1 + np.exp(-np.clip(running_odds(score, change, starts) + back - score, -600, 600)))


@dataclass
class QualityModel:
    """Weights of the random field, and the curve from a document's share of good lines to its score."""

    knots: np.ndarray
    weights: np.ndarray
    change: np.ndarray
    curve: tuple[float, float] = (1.0, 0.0)

    def expand(self, features: np.ndarray) -> np.ndarray:
        """A piecewise-constant code of every feature: 1 for each knot it exceeds, so any shape can be weighed."""
        return np.hstack([np.ones((len(features), 1), np.float32), *((features[:, [i]] > self.knots[i]).astype(np.float32) for i in range(len(self.knots)))])

    def said(self, features: np.ndarray) -> np.ndarray:
        """What each line's features say about the line itself, the next one and the one before it: a row for each."""
        width = len(self.knots) // 3
        steps = np.cumsum(self.weights[1:].reshape(-1, KNOTS), axis=1)  # weight of a feature by the number of knots it exceeds
        out = np.zeros((3, len(features)))
        for i, knots in enumerate(self.knots):
            out[i // width] += np.append(0.0, steps[i])[np.searchsorted(knots, features[:, i % width])]
        return out

    def evidence(self, said: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each line's evidence for being good, from what it and its neighbours say; beyond a text's ends all features are 0."""
        beyond = self.said(np.zeros((1, max(1, len(self.knots) // 3)), np.float32))[:, 0]
        before, after = np.roll(said[1], 1), np.roll(said[2], -1)
        before[starts[:-1]], after[starts[1:] - 1] = beyond[1], beyond[2]
        return self.weights[0] + said[0] + before + after

    def raw(self, said: np.ndarray, length: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted share of good lines, per text."""
        weight = length + 1.0
        good = chance_of_good(self.evidence(said, starts), self.change, starts) * weight
        good = np.add.reduceat(good, starts[:-1]) / np.add.reduceat(weight, starts[:-1])
        good = np.clip(good, 1e-4, 1 - 1e-4)
        return np.log(good / (1 - good))

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        if len(texts) == 1:  # maybe a very long one: keep only what its lines say, piece by piece
            seen: set[bytes] = set()
            parts = [(self.said(p.features), p.length) for p in (line_features([piece], seen) for piece in pieces(texts[0] or b""))]
            said, length = (np.concatenate(c, axis=-1) for c in zip(*parts))
            starts = np.array([0, len(length)])
        else:
            lines = line_features(texts)
            said, length, starts = self.said(lines.features), lines.length, lines.starts
        slope, offset = self.curve
        return 1 / (1 + np.exp(-(slope * self.raw(said, length, starts) + offset)))


def _climb(model: QualityModel, x: np.ndarray, lines: Lines, target: np.ndarray, steps: int) -> None:
    """Raise the likelihood of the line labels ``target`` by Adam steps on weights and label changes."""
    inner = np.ones(len(target), bool)
    inner[lines.starts[1:] - 1] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (target[at].astype(int), target[at + 1].astype(int)), 1)
    m, v = np.zeros(len(model.weights) + 4), np.zeros(len(model.weights) + 4)
    for step in range(1, steps + 1):
        good, pairs = chain_marginals(x @ model.weights.astype(np.float32), model.change, lines.starts)
        slope = np.concatenate([(target - good).astype(np.float32) @ x / len(target) - 1e-4 * model.weights, ((seen - pairs) / len(target) - 1e-3 * model.change).ravel()])
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.08 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        model.weights += move[:-4]
        model.change += move[-4:].reshape(2, 2)


def fit_quality(lines: Lines, labels: np.ndarray, steps: int = 60) -> QualityModel:
    """Fit on the lines of documents marked 1 (good) or 0.  With no documents, or one class alone, every score is that class's share.

    Documents are marked, not lines: first each line takes its document's mark; then the lines of bad
    documents that look good take mark 1 and the field is fitted again.
    """
    if len(set(labels.tolist())) < 2:
        share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
        return QualityModel(np.zeros((0, KNOTS)), np.zeros(1), np.zeros((2, 2)), (0.0, float(np.log(share / (1 - share)))))
    features = with_neighbours(lines)
    knots = np.quantile(features, np.linspace(0.02, 0.98, KNOTS), axis=0).T.astype(np.float32)
    model = QualityModel(knots, np.zeros(1 + knots.size), np.zeros((2, 2)))
    x = model.expand(features)
    target = np.repeat(labels, np.diff(lines.starts)).astype(float)
    _climb(model, x, lines, target, steps)
    alone = 1 / (1 + np.exp(-(x @ model.weights)))
    _climb(model, x, lines, np.where(alone > 0.9, 1.0, target), steps // 2)
    model.curve = calibrated(model.raw(model.said(lines.features), lines.length, lines.starts), labels)
    return model


def quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = MOST_LABELLED) -> QualityModel:
    """Fit on a bounded sample of labelled documents; ``labels`` holds (doc_id, label) of those to learn from.

    Long documents take part with ``STRETCH_LINES`` lines in a row from anywhere in them, described as parts of the whole.
    Only these descriptions reach the driver, of ``MOST_LINES`` lines at most.
    """
    sample = stored(labelled_sample(docs, labels, label, most).mapInArrow(_stretches, "label int, n long, lines int, length binary, features binary"),
                    run_folder(docs.sparkSession, "quality"), "lines")
    sizes = sample.groupBy("n").agg(F.sum("lines").alias("lines")).orderBy("n").toArrow()  # two numbers for each document of the sample
    fits = np.flatnonzero(np.cumsum(sizes.column("lines").to_numpy()) <= MOST_LINES)
    rows = sample.where(F.col("n") <= (sizes.column("n")[int(fits[-1])].as_py() if len(fits) else 0)).orderBy("n", "lines", "features").toArrow()
    length, features = (np.frombuffer(b"".join(rows.column(c).to_pylist()), t) for c, t in (("length", np.int64), ("features", np.float32)))
    starts = np.cumsum([0, *rows.column("lines").to_pylist()])
    return fit_quality(Lines(features.reshape(len(length), -1) if len(length) else np.zeros((0, 1), np.float32), length, starts), rows.column("label").to_numpy().astype(float))


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Describe a stretch of lines of each labelled text; where it starts follows from the document's number."""
    for batch in slices(batches, "text"):
        rows = []
        for text, label, n in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "n"))):
            start = n % max(1, text.count(b"\n") + 2 - STRETCH_LINES)
            seen: set[bytes] = set()
            at, length, features = 0, [], []
            for part in (line_features([piece], seen) for piece in pieces(text)):
                own = slice(max(0, start - at), max(0, start + STRETCH_LINES - at))
                length.append(part.length[own])
                features.append(part.features[own])
                at += len(part.length)
            length = np.concatenate(length)
            rows.append((label, n, len(length), length.astype(np.int64).tobytes(), np.concatenate(features).tobytes()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                                         names=["label", "n", "lines", "length", "features"])


def scored_texts(docs: DataFrame, model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every document, from its whole text; null texts count as empty ones.

    ``model.score`` takes a list of UTF-8 texts.  All other columns stay as they are; an older ``score`` goes.
    """
    kept = docs.drop("score")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    body = "_text"
    while body in docs.columns:
        body += "_"
    kept = kept.withColumn(body, as_bytes(f"`{text}`"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, body):
            score = pa.array(np.asarray(model.score(batch.column(body).to_pylist()), float))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], score], names=[*batch.schema.names[:-1], "score"])

    return kept.mapInArrow(scored, ", ".join([*fields, "score double"]))
