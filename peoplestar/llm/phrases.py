"""Collocations of two and three words, mined from stripes: counters of what follows a prefix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import _LOWER, find_words, mix, slices, text_buffers
from .work import stored

#: Text that is counted at once, and distinct prefixes with a next word that a task holds.
SLICE, HELD = 1 << 20, 2_000_000
#: Shares that held counters are dealt to by prefix. They are merged and handed over one by one, so that only one is sorted at a time.
SHARES = 32
#: Stripes that a task hands over at once.
ROWS = 1 << 14
#: A prefix with this share of all words is common; its stripes are dealt to as many tasks as ``PARTS``.
COMMON, PARTS = 1 / 1000, 64
#: Bits of a segment of the filter of frequent pairs, and segments, at most: 32 MB in all.
SEGMENT, SEGMENTS = 1 << 16, 1 << 12
#: Stands for the end of a piece in a stripe.
END = 0

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORDS = ~_BREAKS
_WORDS[[0x20, 0x09]] = False

_STRIPE = "first long, second long, part int, next array<long>, n array<long>, total long, lang string, word string"


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mix(a * np.uint64(3) + b)


def _bit(a: np.ndarray, b: np.ndarray, segments: int) -> np.ndarray:
    """The place of a pair of words in a filter."""
    within = _pair(a, b) >> np.uint64(65 - SEGMENT.bit_length())
    return (((a ^ b) & np.uint64(segments - 1)) * np.uint64(SEGMENT) + within).astype(np.int64)


def _added(rows: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up the last column over rows with equal first one. Empties ``rows``, so that no column is held twice."""
    columns = [list(c) for c in zip(*rows, strict=True)]
    rows.clear()

    def whole(c: int) -> np.ndarray:
        parts, columns[c] = columns[c], []
        return np.concatenate(parts)

    key = whole(0)
    order = np.argsort(key, kind="stable")
    key = key[order]
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    key, at = key[begin], order[begin]
    others = [whole(c)[at] for c in range(1, len(columns) - 1)]
    n = whole(-1)[order]
    return key, *others, np.add.reduceat(n, begin) if len(begin) else n


class _Counters:
    """How often each word follows each prefix: columns ``first, second, next, n`` in shares by prefix."""

    def __init__(self) -> None:
        self.shares: list[list[tuple[np.ndarray, ...]]] = [[] for _ in range(SHARES)]
        self.size = 0

    def add(self, *columns: np.ndarray) -> None:
        share = (_pair(*columns[:2]) % np.uint64(SHARES)).astype(np.uint8)
        order = np.argsort(share, kind="stable")
        bounds = np.searchsorted(share[order], np.arange(SHARES + 1)).tolist()
        for held, a, b in zip(self.shares, bounds, bounds[1:], strict=False):
            if b > a:
                held.append(tuple(c[order[a:b]] for c in columns))
        self.size += len(order)

    def merge(self) -> None:
        """Add up equal entries."""
        self.size = 0
        for held in self.shares:
            if held:
                held[:] = [merged := self._merged(held)]
                self.size += len(merged[0])

    def taken(self) -> Iterator[tuple[np.ndarray, ...]]:
        """The merged entries of each share, which is empty afterwards."""
        self.size = 0
        for held in self.shares:
            if held:
                yield self._merged(held)

    @staticmethod
    def _merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        """Entries added up. Empties ``held``."""
        keyed = [(mix(_pair(c[0], c[1]) + c[2]), *c) for c in held]
        held.clear()
        return _added(keyed)[1:]


class _Spellings:
    """The language and spelling of each word, by its hash."""

    def __init__(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.lang: list[pa.Array] = []
        self.word: list[pa.Array] = []

    def unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the words are not held yet."""
        return ~np.isin(hashes, self.hashes, assume_unique=True)

    def add(self, hashes: np.ndarray, lang: pa.Array, word: pa.Array) -> None:
        places = len(self.hashes) + np.arange(len(hashes))
        order = np.argsort(hashes := np.concatenate([self.hashes, hashes]))
        self.hashes, self.places = hashes[order], np.concatenate([self.places, places])[order]
        self.lang.append(lang)
        self.word.append(word)

    def of(self, hashes: np.ndarray) -> tuple[pa.Array, pa.Array]:
        at = pa.array(self.places[np.searchsorted(self.hashes, hashes)])
        self.lang[:], self.word[:] = [pa.concat_arrays(self.lang)], [pa.concat_arrays(self.word)]
        return self.lang[0].take(at), self.word[0].take(at)


def _stripes(docs: DataFrame, common: np.ndarray, frequent: np.ndarray | None = None) -> DataFrame:
    """Stripes of ``docs``, with ``lang, text``; each task merges its own before they are shuffled.

    A stripe lists what follows its prefix, with counts: another word or the end of the
    piece. Prefixes are single words or, with a filter of ``frequent`` pairs, two words;
    only runs of three words whose both pairs pass the filter then count. Words are told
    apart by language. Stripes of ``common`` prefixes are split by the next word.
    """
    shared = docs.sparkSession.sparkContext.broadcast((common, frequent))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, frequent = shared.value
        held = _Counters()
        spelled = _Spellings()

        def rows(first: np.ndarray, second: np.ndarray, following: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
            prefix = _pair(first, second)
            part = np.where(np.isin(prefix, common), following % np.uint64(PARTS), np.uint64(0)).astype(np.int32)
            order = np.lexsort((part, prefix))
            prefix, part, following, n = prefix[order], part[order], following[order], n[order]
            begin = np.flatnonzero(np.append(True, (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])))
            first, second, part = first[order[begin]], second[order[begin]], part[begin]
            bounds = pa.array(np.append(begin, len(order)).astype(np.int32))
            lang, word = spelled.of(first) if frequent is None else (pa.nulls(len(first), pa.string()),) * 2
            found = pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64)), pa.array(second.view(np.int64)), pa.array(part),
                 pa.ListArray.from_arrays(bounds, pa.array(following.view(np.int64))), pa.ListArray.from_arrays(bounds, pa.array(n)),
                 pa.array(np.add.reduceat(n, begin)), lang, word],
                ["first", "second", "part", "next", "n", "total", "lang", "word"])
            # Spark holds a whole batch beside the task
            yield from (found.slice(at, ROWS) for at in range(0, found.num_rows, ROWS))

        for batch in slices(batches, size=SLICE):
            data, offsets = text_buffers(batch.column("text"))
            words = find_words(data, offsets, _WORDS)
            if not len(words.hashes):
                continue
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))
            word = mix(words.hashes + batch.column("tongue").to_numpy().view(np.uint64)[doc])
            piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), words.starts) + doc
            following = np.where(np.append(piece[1:] == piece[:-1], False), np.append(word[1:], np.uint64(END)), np.uint64(END))
            if frequent is None:
                first, second, then = word, np.zeros_like(word), following
            else:
                passes = following != END
                passes[passes] = np.unpackbits(frequent[(at := _bit(word[passes], following[passes], len(frequent) * 8 // SEGMENT)) >> 3][:, None], axis=1)[
                    np.arange(len(at)), at & 7].astype(bool)
                run = np.flatnonzero(passes[:-1] & passes[1:])
                first, second, then = word[run], word[run + 1], word[run + 2]
            if not len(first):
                continue
            key = mix(_pair(first, second) + then)
            part = _added([(key, np.arange(len(key)), np.ones(len(key), np.int64))])
            held.add(first[part[1]], second[part[1]], then[part[1]], part[2])
            if frequent is None:
                names, at = np.unique(first[part[1]], return_index=True)
                new = spelled.unknown(names)
                lower, place = _LOWER[data].tobytes(), part[1][at[new]]
                word = [lower[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[place].tolist(), words.ends[place].tolist(), strict=True)]
                spelled.add(names[new], batch.column("lang").take(pa.array(doc[place])), pa.array(word, pa.string()))
            if held.size > HELD:
                held.merge()
                if held.size > HELD // 2:
                    for share in held.taken():
                        yield from rows(*share)
                    spelled = _Spellings()
        for share in held.taken():
            yield from rows(*share)

    return docs.select("lang", "text", F.xxhash64("lang").alias("tongue")).mapInArrow(count, _STRIPE)


def _merged(stripes: DataFrame, least: int) -> DataFrame:
    """``first, second, next, n``: stripes of equal prefixes merged, leaving out rare next words.

    All stripes of a prefix go to one task, or to as many as it has parts, and are added up there.
    """
    prefix = ["first", "second", "part"]
    entries = stripes.repartition(*prefix).select(*prefix, F.explode(F.arrays_zip("next", "n")).alias("e"))
    return (entries.select(*prefix, F.col("e.next").alias("next"), F.col("e.n").alias("n"))
            .groupBy(*prefix, "next").agg(F.sum("n").alias("n"))
            .where((F.col("n") >= least) & (F.col("next") != END)).select("first", "second", "next", "n"))


def _common(prefixes: DataFrame, words: int) -> np.ndarray:
    """Prefixes that have at least the share ``COMMON`` of all words; there can't be more than 1 / COMMON."""
    found = prefixes.where(F.col("n") >= max(words * COMMON, 1)).select("first", "second").toArrow()
    return _pair(*(found.column(c).to_numpy().view(np.uint64) for c in ("first", "second")))


def _filter(pairs: DataFrame) -> np.ndarray:
    """A bit for each pair ``first, next``; other pairs may share it. Each task makes whole segments."""
    count = pairs.count()
    segments = min(1 << max(8 * count // SEGMENT, 1).bit_length(), SEGMENTS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            place = _bit(*(batch.column(c).to_numpy().view(np.uint64) for c in ("first", "next")), segments)
            for segment in np.unique(place // SEGMENT).tolist():
                made.setdefault(segment, np.zeros(SEGMENT, bool))[place[place // SEGMENT == segment] % SEGMENT] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(made), pa.int64()), pa.array([np.packbits(m).tobytes() for m in made.values()], pa.binary())],
                                         ["segment", "bits"])

    segment = F.col("first").bitwiseXOR(F.col("next")).bitwiseAND(F.lit(segments - 1))
    found = pairs.select("first", "next").repartition(segment).mapInArrow(fill, "segment long, bits binary")
    out = np.zeros((segments, SEGMENT // 8), np.uint8)
    for r in found.toLocalIterator():
        out[r["segment"]] |= np.frombuffer(r["bits"], np.uint8)
    return out.ravel()


def mine_phrases(docs: DataFrame, least: int = 10, top: int = 2000, covered: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words in each language whose words belong together.

    Texts, with A-Z in lower case, are cut into pieces at ``.,;:!?`` and line breaks, and pieces
    into words at blanks and tabs. A phrase counts with ``least`` occurrences or more. Cut
    in two, it scores a million times its count squared over the product of both parts'
    counts, rounded down; its weakest cut holds, at a tie the first. A phrase within a
    longer one that has ``covered`` percent of its count or more is left out.

    Stripes of single words give the counts of words (a stripe's total) and of pairs. Stripes of two words
    give those of three, counted only where both pairs are frequent. What a pair's
    stripe has at most, and what leads to it at most, tells which pairs are covered.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the counts of the phrase, of both parts and of all
    words of the language. Equal scores rank by count, then by the phrase's UTF-8 bytes.
    A null language is ``und``; null and empty texts have no words.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    none = np.zeros(0, np.uint64)
    sample = _stripes(docs.sample(0.01, seed=0), none).groupBy("first", "second").agg(F.sum("total").alias("n"))
    sample = stored(sample, "phrases")
    common = _common(sample, sample.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])

    stripes = stored(_stripes(docs, common), "stripes")
    words = stored(stripes.groupBy("first").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("total").alias("n")), "phrases")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    pairs = stored(_merged(stripes, least).select("first", "next", "n"), "phrases")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = _common(pairs.select("first", F.col("next").alias("second"), "n"), total)
    triples = stored(_merged(_stripes(docs, common, _filter(pairs)), least), "phrases")

    def counts(table: DataFrame, name: str, *keys: str) -> DataFrame:
        """A table of counts under new names: its keys, and ``n`` as ``name``."""
        return table.select(*(F.col(c).alias(k) for c, k in zip(("first", "next"), keys, strict=False)), F.col("n").alias(name))

    longer = triples.select("first", F.col("second").alias("next"), "n").unionAll(triples.select(F.col("second").alias("first"), "next", "n"))
    longest = longer.groupBy("first", "next").agg(F.max("n").alias("longest"))
    open_pairs = pairs.join(longest, ["first", "next"], "left").where(F.coalesce(100 * F.col("longest") < covered * F.col("n"), F.lit(True)))
    both = (open_pairs.select(F.col("first").alias("x"), F.lit(None).cast("long").alias("y"), F.col("next").alias("z"), F.col("n").alias("a"),
                              F.lit(None).cast("long").alias("xy"), F.lit(None).cast("long").alias("yz"))
            .unionAll(triples.select(F.col("first").alias("x"), F.col("second").alias("y"), F.col("next").alias("z"), F.col("n").alias("a"))
                      .join(counts(pairs, "xy", "x", "y"), ["x", "y"]).join(counts(pairs, "yz", "y", "z"), ["y", "z"])
                      .select("x", "y", "z", "a", "xy", "yz")))

    def spelled(key: str) -> DataFrame:
        return words.select(F.col("first").alias(key), F.col("word").alias(f"word_{key}"), F.col("n").alias(f"n_{key}"),
                            *([F.col("lang")] if key == "x" else []))

    found = both.join(spelled("x"), "x").join(spelled("z"), "z").join(spelled("y").drop("n_y"), "y", "left")

    def cut(left: str, right: str) -> F.Column:
        # whole numbers of up to 38 digits; div rounds down
        a = F.col("a").cast("decimal(15,0)")
        top_, under = F.lit(1_000_000).cast("decimal(7,0)") * (a * a), F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")
        return F.struct(F.call_function("div", top_, under).alias("score"), F.col(left).alias("l"), F.col(right).alias("r"))

    one, other = cut("n_x", "yz"), cut("xy", "n_z")
    weakest = F.when(F.col("y").isNull(), cut("n_x", "n_z")).when(one["score"] <= other["score"], one).otherwise(other)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    scored = found.select("lang", F.concat_ws(" ", "word_x", "word_y", "word_z").alias("phrase"), "a", weakest.alias("cut")).select(
        "lang", "phrase", "a", "cut.*")
    best = scored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of the documents."""
    return mine_phrases(spark.read.parquet(f"{sf_dir}/documents.parquet"))
