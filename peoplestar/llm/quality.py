"""Quality scores from a factorisation machine over words and text structure."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labelled import fold, labelled_sample
from .words import SPACED, find_words, slices, text_buffers, with_text_result

WORD_SLOTS = 1 << 16
BINS = 12

_UPPER, _DIGIT, _MARK, _LINE = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = _DIGIT[48:58] = True
_MARK[[b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"-"]] = True
_LINE[10] = True


def document_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slots, their documents' bounds, and structure statistics of each document.

    The statistics are: log size, mean word length, shares of capitals, digits,
    marks and line ends, share of distinct words, and share of words that repeat the
    one before. A document without words has zeros there.
    """
    words = find_words(data, offsets, SPACED)
    count = np.diff(words.first)
    n_docs = len(count)
    size = np.diff(offsets)
    some = np.maximum(size, 1)

    def share(kind: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(kind[data], dtype=np.int64))[offsets]) / some

    of = np.repeat(np.arange(n_docs), count)
    slots = (words.hashes >> np.uint64(48)).astype(np.int64)
    repeats = np.zeros(n_docs)
    distinct = np.zeros(n_docs)
    if len(slots):
        same = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1]))
        repeats = np.bincount(of, same, n_docs)
        pairs = np.sort(of * WORD_SLOTS + slots)
        new = np.append(True, pairs[1:] != pairs[:-1])
        distinct = np.bincount(pairs[new] // WORD_SLOTS, minlength=n_docs)
    words_or_one = np.maximum(count, 1)
    letters = np.bincount(of, words.ends - words.starts, n_docs)
    # a long text repeats words more; the root makes documents of different length comparable
    stats = np.column_stack([
        np.log1p(size), letters / words_or_one, share(_UPPER), share(_DIGIT), share(_MARK), share(_LINE),
        distinct / words_or_one**0.8, repeats / words_or_one])
    return slots, words.first, stats


@dataclass
class FactorisationMachine:
    """Weights and factors of word slots and binned statistics.

    A document's words have the value 1 / number of words each, its bins the value 1.
    """

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def bins(self, stats: np.ndarray) -> np.ndarray:
        """The feature of each statistic's bin."""
        found = np.column_stack([np.searchsorted(e, x, side="right") for e, x in zip(self.edges, stats.T, strict=True)])
        return WORD_SLOTS + found + BINS * np.arange(stats.shape[1])

    def sums(self, slots: np.ndarray, first: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, ...]:
        """Linear part, factor sums and sums of squared terms of each document."""
        value = 1 / np.maximum(np.diff(first), 1)
        bins = self.bins(stats)

        def total(table: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(table[slots]))[first])

        linear = total(self.weights) * value + self.weights[bins].sum(1)
        square = (self.factors**2).sum(1)
        factor = np.column_stack([total(f) for f in self.factors.T]) * value[:, None]
        return linear, factor + self.factors[bins].sum(1), total(square) * value**2 + square[bins].sum(1)

    def score(self, slots: np.ndarray, first: np.ndarray, stats: np.ndarray) -> np.ndarray:
        """Probability of label 1, in time linear in the number of words.

        The sum over all pairs of features is half of the squared sum less the sum
        of squares.
        """
        linear, factor, squares = self.sums(slots, first, stats)
        raw = self.bias + linear + 0.5 * ((factor**2).sum(1) - squares)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, weight: np.ndarray, factors: int = 4,
        epochs: int = 12, rate: float = 0.05, seed: int = 0) -> FactorisationMachine:
    """Fit by mini-batches with AdaGrad steps. ``docs`` holds each one's slots and statistics."""
    rng = np.random.default_rng(seed)
    stats = np.array([s for _, s in docs])
    edges = np.quantile(stats, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    size = WORD_SLOTS + BINS * stats.shape[1]
    start = rng.normal(0, 0.05, (size, factors))
    model = FactorisationMachine(edges, 0.0, np.zeros(size), start)
    seen_w, seen_f, seen_b = np.full(size, 1e-4), np.full((size, factors), 1e-4), 1e-4
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(docs)), max(1, len(docs) // 128)):
            slots = np.concatenate([docs[i][0] for i in batch])
            count = np.array([len(docs[i][0]) for i in batch])
            first = np.append(0, np.cumsum(count))
            linear, factor, squares = model.sums(slots, first, stats[batch])
            raw = model.bias + linear + 0.5 * ((factor**2).sum(1) - squares)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) * weight[batch] / len(batch)
            ids = np.concatenate([slots, model.bins(stats[batch]).ravel()])
            of = np.concatenate([np.repeat(np.arange(len(batch)), count), np.repeat(np.arange(len(batch)), stats.shape[1])])
            value = np.concatenate([np.repeat(1 / np.maximum(count, 1), count), np.ones(len(ids) - len(slots))])
            used, place = np.unique(ids, return_inverse=True)
            push = error[of] * value
            g = np.bincount(place, push) + 1e-5 * model.weights[used]
            seen_w[used] += g**2
            model.weights[used] -= rate * g / np.sqrt(seen_w[used])
            own = np.bincount(place, push * value)
            for k in range(factors):
                g = np.bincount(place, push * factor[of, k]) - own * model.factors[used, k] + 1e-5 * model.factors[used, k]
                seen_f[used, k] += g**2
                model.factors[used, k] -= rate * g / np.sqrt(seen_f[used, k])
            seen_b += error.sum() ** 2
            model.bias -= rate * error.sum() / np.sqrt(seen_b)
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 4000) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents of each class.

    Features are made in Spark tasks; the driver gets those of the bounded sample
    only. Classes weigh as often as the labels name them. Without labels, or with
    labels of one class, every score is the share of label 1 (0.5 without any).
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            slots, first, stats = document_features(*text_buffers(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.ListArray.from_arrays(first.astype(np.int32), pa.array(slots.astype(np.int32))),
                 pa.array(stats.tolist(), pa.list_(pa.float64()))], ["doc_id", "label", "slots", "stats"])

    shares = {r["label"]: r["count"] for r in labels.groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    sample = labelled_sample(docs, labels, label, rows)
    kind = sample.schema["doc_id"].dataType.simpleString()
    found = sample.mapInArrow(features, f"doc_id {kind}, label int, slots array<int>, stats array<double>").toPandas()
    found = found.sort_values("doc_id", kind="stable")
    y = found["label"].to_numpy(float)
    if len(set(y)) < 2:
        share = float(y[0]) if len(y) else 0.5
        odds = np.log((share + 0.01) / (1.01 - share))
        return FactorisationMachine(np.zeros((8, BINS - 1)), odds, np.zeros(WORD_SLOTS + 8 * BINS), np.zeros((WORD_SLOTS + 8 * BINS, 1)))
    weight = np.where(y == 1, shares[1] / y.sum(), shares[0] / (1 - y).sum())
    return fit([(np.array(s, np.int64), np.array(x)) for s, x in zip(found["slots"], found["stats"], strict=True)], y, weight / weight.mean())


def score_quality(docs: DataFrame, model: FactorisationMachine, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``score`` and ``predicted`` for each row of ``docs``; a null text counts as empty.

    A kept column named ``score`` or ``predicted`` gives way to the new one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def of_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return shared.value.score(*document_features(data, offsets))

    scored = with_text_result(docs, of_texts, T.DoubleType(), "score", [c for c in keep if c != "predicted"], text_col)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
