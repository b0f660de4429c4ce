"""Toxicity from two Kneser-Ney word models, one of toxic and one of ordinary texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .labelled import fit_logistic, fold, labelled_sample
from .words import ALPHANUMERIC, find_words, hash_stems, slices, text_buffers, with_text_result

#: Words in the passages whose likelihoods are compared.
PASSAGE = 3


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of keys in a sorted table; its length stands for those that are missing."""
    at = np.searchsorted(table, keys)
    return np.where(np.append(table, 0)[at] == keys, at, len(table)) if len(table) else np.zeros(len(keys), np.int64)


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of toxic to ordinary text, and their calibration.

    ``word_ratio`` belongs to the words that a class has often enough to have a
    probability of their own, ``stem_ratio`` to all other words by their stem and,
    last, to those of other stems, whose shared probability cancels out.
    ``context_ratio`` compares the back-off weights after a word, ``pair_ratio`` the
    word pairs with a probability of their own.
    """

    words: np.ndarray
    word_ratio: np.ndarray
    stems: np.ndarray
    stem_ratio: np.ndarray
    context_ratio: np.ndarray
    pairs: np.ndarray
    pair_ratio: np.ndarray
    calibration: np.ndarray

    def evidence(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per document: the largest passage mean, the next one apart from it, the text's mean, log length.

        All but the last are means of log-likelihood ratios per word, so that texts
        of any length compare.
        """
        found = find_words(data, offsets, ALPHANUMERIC)
        count = np.diff(found.first)
        out = np.zeros((len(count), 4))
        if not len(found.hashes):
            return out
        place = _find(self.words, found.hashes)
        ratio = self.stem_ratio[_find(self.stems, hash_stems(data, found))]
        listed = place < len(self.words)
        ratio[listed] = self.word_ratio[place[listed]]
        opens = np.zeros(len(place), bool)
        opens[found.first[:-1][count > 0]] = True
        before = np.where(opens, len(self.words), np.append(0, place[:-1]))
        ratio += self.context_ratio[before]
        known = np.flatnonzero(listed & (before < len(self.words)))
        pair = _find(self.pairs, before[known] * (len(self.words) + 1) + place[known])
        hit = pair < len(self.pairs)
        ratio[known[hit]] = self.pair_ratio[pair[hit]]
        sums = np.append(0, np.cumsum(ratio))
        filled = np.flatnonzero(count)
        a, b = found.first[:-1][filled], found.first[1:][filled]
        end = np.repeat(b, count[filled])
        at = np.arange(len(ratio))
        passage = (sums[np.minimum(at + PASSAGE, end)] - sums[at]) / PASSAGE
        best = np.maximum.reduceat(passage, a)
        top = np.flatnonzero(passage == np.repeat(best, count[filled]))
        first_top = top[np.searchsorted(top, a)]
        apart = np.abs(at - np.repeat(first_top, count[filled])) >= PASSAGE
        second = np.maximum.reduceat(np.where(apart, passage, 0), a)
        out[filled] = np.column_stack([best, second, (sums[b] - sums[a]) / (b - a), np.log(b - a)])
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic."""
        x = self.evidence(data, offsets)
        return 1 / (1 + np.exp(-np.clip(x @ self.calibration[:-1] + self.calibration[-1], -30, 30)))


def _pair_counts(sample: DataFrame) -> DataFrame:
    """``label, before, word, stem, n``: how many different words each class has before a word pair.

    Counting what stands before, not occurrences, keeps passages that are copied
    over many documents from looking like common expressions. 0 stands for no word.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_buffers(batch.column("text"))
            found = find_words(data, offsets, ALPHANUMERIC)
            at = np.arange(len(found.hashes)) - np.repeat(found.first[:-1], np.diff(found.first))
            before, earlier = (np.where(at >= k, np.roll(found.hashes, k), np.uint64(0)) for k in (1, 2))
            of = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            label = batch.column("label").to_numpy().astype(np.int32)[of]
            columns = [earlier, before, found.hashes, hash_stems(data, found)]
            yield pa.RecordBatch.from_arrays([pa.array(label), *(pa.array(x.view(np.int64)) for x in columns)],
                                             ["label", "earlier", "before", "word", "stem"])

    return (sample.mapInArrow(count, "label int, earlier long, before long, word long, stem long").distinct()
            .groupBy("label", "before", "word", "stem").agg(F.count("earlier").alias("n")))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 3000,
                         discount: float = 3.0) -> ToxicityModel:
    """Count word pairs of at most ``rows`` labelled documents of each class and compare the classes.

    Each class estimates a word after another, a word, and a word's stem, in turn:
    the count less a discount, over the total, plus the mass so freed times the next
    estimate. The last estimate is shared: the number of words that a stem follows,
    over both classes. All counts are of different words that stand before. The
    discount is above one, so that what a class has once or twice rests on the shared
    counts alone. A quarter of the sample is kept from the counts to turn likelihood ratios into
    probabilities. Without both classes every score is near 0.
    """
    totals = {r["label"]: r["count"] for r in labels.groupBy(F.col(label).cast("int").alias("label")).count().collect()}
    sample = labelled_sample(docs, labels, label, rows)
    counts = _pair_counts(sample.where("part > 0")).persist()
    d = F.lit(discount)
    names = ("0_n", "1_n")
    by_word = counts.groupBy("word", "stem").agg(*[F.count_if(F.col("label") == k).alias(f"{k}_n") for k in (0, 1)])
    by_stem = by_word.groupBy("stem").agg(*[F.sum(c).alias(c) for c in names])

    def totals_of(table: DataFrame) -> dict[str, float]:
        return table.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in names], *[
            F.coalesce(F.sum(F.least(F.col(f"{k}_n"), d)), F.lit(0.0)).alias(f"{k}_freed") for k in (0, 1)]).first().asDict()

    words_total = totals_of(by_word)
    if not words_total["0_n"] or not words_total["1_n"]:
        counts.unpersist()
        none, one = np.zeros(0, np.uint64), np.zeros(1)
        return ToxicityModel(none, np.zeros(0), none, one, one, np.zeros(0, np.int64), np.zeros(0), np.array([0, 0, 0, 0, -5.0]))
    stems_total = totals_of(by_stem)
    share = totals[1] / (totals[0] + totals[1])
    # Listed are words, stems and pairs that a class has more often than the discount:
    # at most as many as the sample has words, divided by the discount.
    often = (F.col("0_n") > d) | (F.col("1_n") > d)
    after = (counts.where("before != 0").groupBy(F.col("before").alias("word")).pivot("label", [0, 1])
             .agg(F.sum("n").alias("after"), F.sum(F.greatest(F.col("n") - d, F.lit(0.0))).alias("kept")).fillna(0))
    words = by_word.where(often).join(after, "word", "left").fillna(0).toPandas()
    stems = by_stem.where(often).toPandas()
    pairs = (counts.where("before != 0").groupBy("before", "word").pivot("label", [0, 1]).agg(F.sum("n")).fillna(0)
             .where((F.col("0") > d) | (F.col("1") > d)).toPandas())
    counts.unpersist()

    def keyed(table, name):
        key = table[name].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(key)
        return key[order], {c: table[c].to_numpy(float)[order] for c in table if c not in ("word", "stem")}, order

    def shared(x: dict) -> np.ndarray:
        return share * x["1_n"] / words_total["1_n"] + (1 - share) * x["0_n"] / words_total["0_n"]

    stem_key, s, _ = keyed(stems, "stem")
    word_key, w, order = keyed(words, "word")
    of_stem = _find(stem_key, words["stem"].to_numpy(np.int64).view(np.uint64)[order])
    stem_p, p, weight, freed = [], [], [], []
    for k in ("0", "1"):
        n = words_total[f"{k}_n"]
        freed.append((words_total[f"{k}_freed"] / n, stems_total[f"{k}_freed"] / n))
        stem_p.append(np.maximum(s[f"{k}_n"] - discount, 0) / n + freed[-1][1] * shared(s))
        p.append(np.maximum(w[f"{k}_n"] - discount, 0) / n
                 + freed[-1][0] * stem_p[-1][of_stem] * shared(w) / shared(s)[of_stem])
        weight.append(np.where(w[f"{k}_after"] > 0, 1 - w[f"{k}_kept"] / np.maximum(w[f"{k}_after"], 1), 1.0))
    ratio = lambda x: np.log(np.maximum(x[1], 1e-12)) - np.log(np.maximum(x[0], 1e-12))
    rest = ratio([f[0] for f in freed])
    stem_ratio = np.append(ratio(stem_p), ratio([f[1] for f in freed])) + rest
    context_ratio = np.append(ratio([np.maximum(x, 1e-3) for x in weight]), 0.0)
    before = _find(word_key, pairs["before"].to_numpy(np.int64).view(np.uint64))
    word = _find(word_key, pairs["word"].to_numpy(np.int64).view(np.uint64))
    listed = (before < len(word_key)) & (word < len(word_key))
    pairs, before, word = pairs[listed], before[listed], word[listed]
    pair_p = [np.maximum(pairs[k].to_numpy(float) - discount, 0) / np.maximum(w[f"{k}_after"][before], 1)
              + weight[int(k)][before] * p[int(k)][word] for k in ("0", "1")]
    pair_key = before * (len(word_key) + 1) + word
    order = np.argsort(pair_key)
    model = ToxicityModel(word_key, ratio(p), stem_key, stem_ratio, context_ratio, pair_key[order], ratio(pair_p)[order], np.zeros(5))

    held = with_text_result(sample.where("part = 0"), model.evidence, T.ArrayType(T.DoubleType()), "found", ["label"]).toPandas()
    y = held["label"].to_numpy(float)
    if len(set(y)) < 2:
        model.calibration = np.array([2.0, 0, 0, 0, -4.0])
        return model
    balance = np.where(y == 1, share / y.sum(), (1 - share) / (1 - y).sum()) * len(y)
    model.calibration = fit_logistic(np.array(held["found"].tolist()), y, balance, ridge=0.1)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """The columns ``keep``, ``score`` and ``predicted`` for each row of ``docs``; a null text counts as empty.

    A kept column named ``score`` or ``predicted`` gives way to the new one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = with_text_result(docs, lambda *text: shared.value.score(*text), T.DoubleType(), "score",
                              [c for c in keep if c != "predicted"], text_col)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    scored = score_toxicity(docs, train_toxicity_model(docs, labels))
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")
