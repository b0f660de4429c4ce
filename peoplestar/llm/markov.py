"""A hidden Markov language model, trained and scored on whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .labelled import fold
from .words import Words, find_words, hash_stems, slices, text_buffers
from .work import stored

#: Words with at least this share of all tokens, and this count, have emission probabilities
#: of their own. There can be no more than a million of them.
LISTED_SHARE, LISTED_COUNT = 1 / (1 << 20), 5
#: All other words emit a class, drawn from their first two characters, and then the word.
CLASSES = 256
#: Stands for the end of a text among the hashes of words.
END = np.uint64(1)
SLICE = 2 << 20
#: Tokens of texts that are trained on side by side, and whose state probabilities are held at a time.
TOKENS = 500_000
#: Symbols whose expected counts travel together.
BLOCK = 1024


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of each text's words and its end, and the texts' bounds."""
    data, offsets = text_buffers(batch.column("text"))
    words: Words = find_words(data, offsets)
    first = words.first + np.arange(len(words.first))
    ends = first[1:] - 1
    hashes = np.full(first[-1], END)
    group = np.zeros(first[-1], np.int16)
    inside = np.ones(first[-1], bool)
    inside[ends] = False
    hashes[inside] = words.hashes
    group[inside] = (hash_stems(data, words, 2) % np.uint64(CLASSES)).astype(np.int16)
    return hashes, group, first


def count_words(docs: DataFrame, most: int = 500_000) -> DataFrame:
    """``word, class, n`` over the texts of ``docs``; tasks add up their own words first, ``most`` at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def merged() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            words, groups, n = (np.concatenate(x) for x in zip(*found, strict=True))
            distinct, at, place = np.unique(words, return_index=True, return_inverse=True)
            return distinct, groups[at], np.bincount(place, n)

        def rows() -> pa.RecordBatch:
            words, groups, n = merged()
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(groups.astype(np.int32)), pa.array(n.astype(np.int64))],
                                              ["word", "class", "n"])

        for batch in slices(batches, size=SLICE):
            hashes, group, _ = _tokens(batch)
            distinct, at, n = np.unique(hashes, return_index=True, return_counts=True)
            found.append((distinct, group[at], n))
            if sum(len(x[0]) for x in found) > 4 * most:
                found = [merged()]
                if len(found[0][0]) > most:
                    yield rows()
                    found = []
        if found:
            yield rows()

    return docs.select("text").mapInArrow(count, "word long, class int, n long").groupBy("word").agg(
        F.first("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Listed words with their counts, and the totals of the classes of all others."""

    words: np.ndarray
    counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        # the top bits of a hash lead to its place among the sorted words
        bits = max(1, int(len(self.words)).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.begin = np.searchsorted(self.words, np.arange(1 << bits, dtype=np.uint64) << self.shift)
        self.longest = int(np.diff(np.append(self.begin, len(self.words))).max())

    def symbols(self, hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of each token, its word's place or that of its class, and whether it is listed."""
        at = self.begin[hashes >> self.shift]
        symbol = len(self.words) + group.astype(np.int64)
        listed = np.zeros(len(hashes), bool)
        padded = np.append(self.words, np.zeros(self.longest, np.uint64))
        for k in range(self.longest):
            hit = padded[at + k] == hashes
            listed |= hit
            symbol[hit] = at[hit] + k
        return symbol, listed


class Lattice:
    """Texts laid out by position, so that one step moves all texts on by a token."""

    def __init__(self, symbols: np.ndarray, first: np.ndarray) -> None:
        length = np.diff(first)
        order = np.argsort(-length, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        at = np.arange(len(symbols)) - np.repeat(first[:-1], length)
        active = np.cumsum(np.bincount(length, minlength=1)[::-1])[::-1][1:]
        self.steps = np.append(0, np.cumsum(active))
        self.place = self.steps[at] + np.repeat(rank, length)
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.place] = symbols

    def blocks(self) -> list[tuple[int, int]]:
        """Ranges of steps with about ``TOKENS`` tokens each. Only very long texts need more than one."""
        bounds = [0]
        while bounds[-1] < len(self.steps) - 1:
            end = int(np.searchsorted(self.steps, self.steps[bounds[-1]] + TOKENS, side="right")) - 1
            bounds.append(max(end, bounds[-1] + 1))
        return list(pairwise(bounds))


@dataclass
class HiddenMarkovModel:
    """``start`` and ``moves`` between states, and ``emits[symbol, state]``."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def forward(self, grid: Lattice, block: tuple[int, int],
                now: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """State probabilities after each token of a block, each token's probability given those before, and its emissions.

        ``now`` holds the state probabilities that the block before leads to; the last result is the same for the next one.
        All have a row for each state, so that a step works on long rows.
        """
        steps = grid.steps[block[0] : block[1] + 1]
        emitted = np.take(np.ascontiguousarray(self.emits.T), grid.symbols[steps[0] : steps[-1]], axis=1)
        states = np.empty_like(emitted)
        scale = np.empty(emitted.shape[1])
        steps, onward = (steps - steps[0]).tolist(), np.ascontiguousarray(self.moves.T)
        if now is None:
            now = np.broadcast_to(self.start[:, None], (len(self.start), steps[1]))
        for a, b in pairwise(steps):
            own = now[:, : b - a] * emitted[:, a:b]
            own /= np.sum(own, axis=0, out=scale[a:b])
            states[:, a:b] = own
            now = onward @ own
        return states, scale, emitted, now

    def chances(self, grid: Lattice) -> np.ndarray:
        """Each token's probability given all those before it in its text."""
        now, found = None, [np.empty(0)]
        for block in grid.blocks():
            _, scale, _, now = self.forward(grid, block, now)
            found.append(scale)
        return np.concatenate(found)

    def expected(self, grid: Lattice) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected counts of starts, moves and emissions given the texts, and their log-likelihood.

        Of very long texts only the state probabilities between blocks are kept, and
        each block's own are worked out again on the way back.
        """
        blocks, entering = grid.blocks(), [None]
        for block in blocks[:-1]:
            entering.append(self.forward(grid, block, entering[-1])[-1])
        n = len(self.start)
        starts, moves, emits, likelihood = np.zeros(n), np.zeros((n, n)), np.zeros((n, len(self.emits))), 0.0
        ahead = np.empty((n, 0))
        for block, now in zip(reversed(blocks), reversed(entering), strict=True):
            states, scale, weighted, _ = self.forward(grid, block, now)
            weighted /= scale
            begin = grid.steps[block[0]]
            steps = (grid.steps[block[0] : block[1] + 1] - begin).tolist()
            # from the last step back: ``ahead`` holds the next step's emissions and all that follows them
            for a, b in reversed(list(pairwise(steps))):
                going_on = states[:, a : a + ahead.shape[1]]
                moves += going_on @ ahead.T
                going_on *= (later := self.moves @ ahead)
                ahead = weighted[:, a:b].copy()
                ahead[:, : later.shape[1]] *= later
            symbols = grid.symbols[begin : begin + len(scale)]
            for s in range(n):
                emits[s] += np.bincount(symbols, states[s], len(self.emits))
            starts = states[:, : steps[1]].sum(1)
            likelihood += float(np.log(scale).sum())
        return starts, self.moves * moves, emits.T, likelihood

    def moved(self, step: HiddenMarkovModel, push: float) -> HiddenMarkovModel:
        """This model moved ``push`` times as far as to ``step``, on the scale of logarithms."""
        start, moves, emits = (a * (b / a) ** push for a, b in ((self.start, step.start), (self.moves, step.moves), (self.emits, step.emits)))
        return HiddenMarkovModel(start / start.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, overall: np.ndarray) -> HiddenMarkovModel:
        """Probabilities from expected counts; each state's emissions lean on the overall shares a little."""
        emits = emits + 0.01 * emits.sum(0) * overall[:, None] + 1e-9
        return cls((start + 1) / (start + 1).sum(), (moves + 1) / (moves + 1).sum(1, keepdims=True), emits / emits.sum(0))


def _starting_model(texts: pa.Table, vocabulary: Vocabulary, overall: np.ndarray, states: int, rounds: int) -> HiddenMarkovModel:
    """Fit a first model to a few texts, each put into one random state to begin with."""
    rng = np.random.default_rng(0)
    grids, guess = [], np.zeros((len(overall), states))
    for batch in slices(iter(texts.to_batches()), size=SLICE):
        hashes, group, first = _tokens(batch)
        symbols, _ = vocabulary.symbols(hashes, group)
        state = np.repeat(rng.integers(0, states, len(first) - 1), np.diff(first))
        np.add.at(guess, (symbols, state), 1)
        grids.append(Lattice(symbols, first))
    model = HiddenMarkovModel.from_counts(np.ones(states), 1 + 200 * np.eye(states), guess, overall)
    for _ in range(rounds if grids else 0):
        parts = [model.expected(grid) for grid in grids]
        model = HiddenMarkovModel.from_counts(*(sum(p[i] for p in parts) for i in range(3)), overall)
    return model


def train_markov_model(docs: DataFrame, states: int = 6, tolerance: float = 1e-5, first_texts: int = 600,
                       first_rounds: int = 15) -> tuple[Vocabulary, HiddenMarkovModel, DataFrame]:
    """Train on all texts of ``docs``; returns the vocabulary, the model and the counts of all words.

    Texts are turned into symbols once. Each pass runs Baum-Welch's forward and backward
    recursions over every text, adds up expected counts within tasks and then across them. As
    plain steps get short towards the end, the model moves further along each step, ever more so
    while that raises the summed log-likelihood; where it doesn't, the plain step is taken
    instead. Passes go on until one raises the log-likelihood by no more than the share ``tolerance``.
    The model to start from is fitted to ``first_texts`` texts only, taken by a hash of their id;
    the passes replace all its probabilities. The driver holds the listed words, at most a million.
    """
    counts = stored(count_words(docs), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = (F.col("n") >= F.lit(max(tokens * LISTED_SHARE, LISTED_COUNT))) | (F.col("word") == int(END))
    listed = counts.where(often).select("word", "n").toArrow().to_pandas()
    rest = {r["class"]: r for r in counts.where(~often).groupBy("class")
            .agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    words = listed["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    vocabulary = Vocabulary(words[order], listed["n"].to_numpy(np.int64)[order],
                            np.array([rest[c]["n"] if c in rest else 0 for c in range(CLASSES)], float),
                            np.array([rest[c]["words"] if c in rest else 0 for c in range(CLASSES)], float), tokens, distinct)
    overall = np.append(vocabulary.counts, vocabulary.class_tokens + 0.1)
    overall = overall / overall.sum()
    # only ids are sorted; then their texts are fetched
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(first_texts)
    first = docs.join(F.broadcast(chosen.distinct()), "doc_id").select("text").limit(first_texts).toArrow()
    model = _starting_model(first, vocabulary, overall, states, first_rounds)
    encoded = _encoded(docs, vocabulary)
    before, push, plain = -np.inf, 1.0, model
    while tokens:
        step, likelihood = _baum_welch(encoded, model, overall)
        if likelihood < before:
            model, push = plain, 1.0
            continue
        done = likelihood - before <= tolerance * abs(likelihood)
        before, plain = likelihood, step
        if done:
            break
        model = model.moved(step, push)
        push = min(1.3 * push, 1.9)
    return vocabulary, plain, counts


def _encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The symbols of each text. Texts of about equal length stand together, as they are trained on side by side."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            hashes, group, first = _tokens(batch)
            symbols = pa.array(shared.value.symbols(hashes, group)[0].astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), symbols)], ["symbols"])

    return stored(docs.select("text").mapInArrow(encode, "symbols array<int>").sortWithinPartitions(F.size("symbols")), "symbols")


_COUNTS = "block int, counts binary"


def _packed(blocks: Iterable[int], counts: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), pa.array([c.tobytes() for c in counts], pa.binary())], ["block", "counts"])


def _expected_counts(encoded: DataFrame, shared: Broadcast[HiddenMarkovModel]) -> DataFrame:
    """Each task's expected counts over its texts, in ``block, counts``.

    Block -1 holds those of starts and moves, and the log-likelihood; the others hold
    the emissions of ``BLOCK`` symbols each. A task's emissions are few enough for
    single precision, which halves what is shuffled in each pass.
    """
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        total = None
        for batch in batches:
            first = np.append(0, np.cumsum(batch.column("symbols").value_lengths().to_numpy()))
            symbols = batch.column("symbols").flatten().to_numpy()
            at = 0
            while at < batch.num_rows:
                to = max(int(np.searchsorted(first, first[at] + TOKENS, side="right")) - 1, at + 1)
                part = model.expected(Lattice(symbols[first[at] : first[to]], first[at : to + 1] - first[at]))
                total = part if total is None else tuple(a + b for a, b in zip(total, part, strict=True))
                at = to
        if total is not None:
            start, moves, emits, likelihood = total
            yield _packed([-1], [np.concatenate([start, moves.ravel(), [likelihood]])])
            blocks = [emits[at : at + BLOCK].astype(np.float32) for at in range(0, len(emits), BLOCK)]
            yield _packed(range(len(blocks)), blocks)

    return encoded.mapInArrow(expect, _COUNTS)


def _baum_welch(encoded: DataFrame, model: HiddenMarkovModel, overall: np.ndarray) -> tuple[HiddenMarkovModel, float]:
    """The model after one pass over all texts, and their log-likelihood under the one before."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts = np.frombuffer(counts, np.float64 if block < 0 else np.float32).astype(np.float64)
                found[block] = found[block] + counts if block in found else counts
        yield _packed(list(found), list(found.values()))

    shared = encoded.sparkSession.sparkContext.broadcast(model)
    added = _expected_counts(encoded, shared).repartition("block").mapInArrow(add, _COUNTS).toArrow()
    shared.destroy()
    found = {block: np.frombuffer(counts) for block, counts in zip(*(added.column(c).to_pylist() for c in ("block", "counts")), strict=True)}
    special, states = found.pop(-1), len(model.start)
    emits = np.concatenate([found[block] for block in sorted(found)]).reshape(-1, states)
    return HiddenMarkovModel.from_counts(special[:states], special[states:-1].reshape(states, states), emits, overall), float(special[-1])


def score_texts(docs: DataFrame, vocabulary: Vocabulary, model: HiddenMarkovModel, counts: DataFrame) -> DataFrame:
    """The log10 probability of each text under the model, and under single-word shares.

    The scaled forward recursion runs over the whole text; the factors that keep it in
    range are the tokens' probabilities given all tokens before. Words that are not
    listed get their class's probability times ``(c + 0.1) / (C + 0.1 (V + 1))`` with the
    counts of the word and its class, for which they are joined to the counts of all words.

    Returns the columns of ``docs`` but ``text``, and ``n_tokens, n_known, base_score,
    score``. A null text counts as empty: its end is its only token.
    """
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    names = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model = shared.value
        within = np.log10(vocabulary.class_tokens + 0.1 * (vocabulary.class_words + 1))
        logs = np.append(np.log10(vocabulary.counts + 0.1), np.full(CLASSES, -1.0))
        for batch in slices(batches, size=SLICE):
            hashes, group, first = _tokens(batch)
            symbols, listed = vocabulary.symbols(hashes, group)
            grid = Lattice(symbols, first)
            chance = np.log10(model.chances(grid))[grid.place]
            # an unlisted word is scored as unseen, log10(0.1), until its count is joined
            chance[~listed] -= 1 + within[group[~listed]]
            sums = [np.add.reduceat(x, first[:-1]) for x in (chance, logs[symbols], listed.astype(np.int64))]
            of = np.repeat(np.arange(batch.num_rows), np.diff(first))[~listed]
            words = hashes[~listed].view(np.int64)
            bounds = np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32)
            columns = [pa.array(np.diff(first)), pa.array(sums[2]), pa.array(sums[1]), pa.array(sums[0]),
                       pa.ListArray.from_arrays(pa.array(bounds), pa.array(words))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns],
                                             [*names, "n_tokens", "n_listed", "listed_score", "chain_score", "others"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    scored = stored(docs.select(*names, "text").mapInArrow(
        score, f"{kept}, n_tokens long, n_listed long, listed_score double, chain_score double, others array<long>")
        .withColumn("_row", F.monotonically_increasing_id()), "scores")
    # log10(c + 0.1) less the log10(0.1) that is in the scores already
    gain = F.log10(F.col("n") + 0.1) + 1
    known = (scored.select("_row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word")
             .groupBy("_row").agg(F.count("*").alias("more"), F.sum(gain).alias("gain")))
    base = float(np.log10(vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)))
    more, gain = F.coalesce("more", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.join(known, "_row", "left").select(
        *names, "n_tokens", (F.col("n_listed") + more).alias("n_known"),
        (F.col("listed_score") + gain - F.col("n_tokens") * base).alias("base_score"),
        (F.col("chain_score") + gain).alias("score"))


def held_out() -> Column:
    return fold("doc_id", 10) == 0


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model learned from nine tenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    vocabulary, model, counts = train_markov_model(docs.where(~held_out()))
    return score_texts(docs, vocabulary, model, counts).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")
