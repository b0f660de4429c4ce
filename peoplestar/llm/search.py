"""Ranked lexical search over bit-sliced Bloom signatures of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, find_words, mix, slices, text_buffers
from .work import stored

#: Documents that share a row of the index, at most.
BLOCK_ROWS = 512
#: Bits set for each entry of a signature, and signature bits for each entry, at least.
HASHES, BITS = 4, 8
#: A term has an entry for each of these numbers of occurrences that it reaches in a document.
LEVELS = (1, 2, 4, 8)
#: Text that is signed together; more text fills blocks of equally long documents better.
SLICE = 8 << 20
#: Search items whose terms are broadcast together, and their text.
ITEM_ROWS, ITEM_BYTES = 1024, 4 << 20


def _positions(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits of each term at a level, one row for each hash."""
    spread = mix(terms + np.uint64(level + 1))
    low, step = spread & np.uint64(0xFFFFFFFF), (spread >> np.uint64(32)) | np.uint64(1)
    return np.stack([(low + np.uint64(k) * step) & np.uint64(width - 1) for k in range(HASHES)]).astype(np.int64)


def _term_counts(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each document: the document's place, the term and its occurrences."""
    doc = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    _, at, count = np.unique(mix(words.hashes + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                             return_index=True, return_counts=True)
    return doc[at], words.hashes[at], count


def sign_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The index: ``ids, lengths, width, slices`` for blocks of documents of about equal size.

    Each document has a Bloom signature of its terms, with further entries for terms that
    occur at least 2, 4 and 8 times. Bit ``i`` of all signatures of a block stands together,
    as slice ``i``, so a search reads only the slices of its terms. Larger documents get
    wider signatures, so that no document looks as if it held every term. Documents
    without terms, or without an id, can't be found and aren't in the index.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            words = find_words(*text_buffers(batch.column("text")), ALPHANUMERIC)
            doc, term, count = _term_counts(words)
            entries = [(doc[count >= least], term[count >= least], level) for level, least in enumerate(LEVELS)]
            size = sum(np.bincount(d, minlength=batch.num_rows) for d, _, _ in entries)
            wide = np.exp2(np.ceil(np.log2(np.maximum(size * BITS, 64)))).astype(np.int64)
            ids, length = batch.column("doc_id").to_numpy(), np.diff(words.first)
            block, place, rows = np.full(batch.num_rows, -1), np.zeros(batch.num_rows, np.int64), []
            for width in np.unique(wide[size > 0]).tolist():
                own = np.flatnonzero((wide == width) & (size > 0))
                most = int(max(8, min(BLOCK_ROWS, (1 << 25) // width)))
                for at in range(0, len(own), most):
                    part = own[at : at + most]
                    block[part], place[part] = len(rows), np.arange(len(part))
                    rows.append((width, part))
            order = [np.argsort(block[d], kind="stable") for d, _, _ in entries]
            bounds = [np.searchsorted(block[d][o], np.arange(len(rows) + 1)) for (d, _, _), o in zip(entries, order, strict=True)]
            for b, (width, part) in enumerate(rows):
                bits = np.zeros((width, len(part)), bool)
                for (d, t, level), o, to in zip(entries, order, bounds, strict=True):
                    own = o[to[b] : to[b + 1]]
                    bits[_positions(t[own], level, width), place[d[own]]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[part]]), pa.array([length[part]]), pa.array([width], pa.int32()),
                     pa.array([np.packbits(bits, axis=1).tobytes()], pa.binary())], ["ids", "lengths", "width", "slices"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    return texts.mapInArrow(sign, "ids array<long>, lengths array<long>, width int, slices binary")


@dataclass
class Items:
    """Search items: ``uses[i, t]`` is how often item ``i`` has term ``t``; terms are sorted hashes."""

    ids: pa.Array
    terms: np.ndarray
    uses: np.ndarray
    weights: np.ndarray
    documents: int
    tokens: int

    @classmethod
    def read(cls, items: pa.Table) -> Items:
        table = items.combine_chunks()
        text = table.column("text")
        words = find_words(*text_buffers(text.chunk(0) if text.num_chunks else pa.array([], pa.string())), ALPHANUMERIC)
        terms, at = np.unique(words.hashes, return_inverse=True)
        uses = np.zeros((table.num_rows, len(terms)), np.int64)
        np.add.at(uses, (np.repeat(np.arange(table.num_rows), np.diff(words.first)), at), 1)
        return cls(table.column("item_id"), terms, uses, np.zeros(len(terms), np.int64), 0, 0)

    def share(self, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What terms that occur ``count`` times in documents of so many terms add for each unit of weight."""
        m = 25 + 75 * length * self.documents // max(self.tokens, 1)
        return 1_000_000_000 * count // np.maximum(1000 * count + 8 * m, 1)

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hashes that are search terms, and their places among the terms."""
        if not len(self.terms):
            return np.zeros(len(hashes), bool), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = self.terms[at] == hashes
        return known, at[known]


def _count_documents(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """In how many documents each term occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(Items(None, terms, None, None, 0, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        total = np.zeros(len(items.terms), np.int64)
        for batch in slices(batches):
            words = find_words(*text_buffers(batch.column("text")), ALPHANUMERIC)
            known, at = items.places(words.hashes)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[known]
            total += np.bincount(np.unique(doc * len(total) + at) % max(len(total), 1), minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms), np.int64)
    out[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return out


def _bounded(index: DataFrame, items: Items, k: int, least: np.ndarray | None = None, last: np.ndarray | None = None) -> DataFrame:
    """``item, doc_id, bound``: documents by the most that their signatures let them score.

    Without ``least``, each task gives its ``k`` highest bounds of each item. With it, all
    documents whose bound is at least the item's; at equality, only up to the id ``last``.
    """
    shared = index.sparkSession.sparkContext.broadcast((items, least, last))

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, least, last = shared.value
        # sums of whole numbers below 2**53 are exact; only endless items go beyond, and their bounds get some slack
        weighted = (items.uses * items.weights).astype(float)
        if weighted.sum(1).max(initial=0) * 1e6 >= 2**53:
            weighted *= 1 + 1e-9
        spots: dict[int, list[np.ndarray]] = {}
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, length = (batch.column(c)[row].values.to_numpy() for c in ("ids", "lengths"))
                width = batch.column("width")[row].as_py()
                data = np.frombuffer(batch.column("slices")[row].as_buffer(), np.uint8).reshape(width, -1)
                if width not in spots:
                    spots[width] = [_positions(items.terms, level, width) for level in range(len(LEVELS))]
                # an entry for 4 occurrences counts only beside those for 2 and 1
                held = np.bitwise_and.reduce(data[spots[width][0]], axis=0)
                some = np.flatnonzero(held.any(axis=1))
                held = held[some]
                most = [items.share(np.full(len(ids), n - 1), length) for n in LEVELS[1:]] + [items.share(length, length)]
                worth = np.unpackbits(held, axis=1, count=len(ids)) * most[0].astype(float)
                for level in range(1, len(LEVELS)):
                    held = held & np.bitwise_and.reduce(data[spots[width][level][:, some]], axis=0)
                    also = np.flatnonzero(held.any(axis=1))
                    worth[also] += np.unpackbits(held[also], axis=1, count=len(ids)) * (most[level] - most[level - 1]).astype(float)
                bounds = weighted[:, some] @ worth
                if least is None:
                    top = np.argpartition(-bounds, k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(bounds), 1))
                    item, doc = np.repeat(np.arange(len(bounds)), top.shape[1]), top.ravel()
                else:
                    item, doc = np.nonzero(bounds >= least[:, None])
                exact = bounds[item, doc]
                keep = exact > 0
                if least is not None:
                    keep &= (exact > least[item]) | (ids[doc] <= last[item])
                item, doc, exact = item[keep], doc[keep], exact[keep]
                if least is not None:
                    yield _rows(item, ids[doc], exact)
                    continue
                best = tuple(np.concatenate(x) for x in zip(best, (item, ids[doc], exact), strict=True))
                if len(best[0]) > 64 * k * len(bounds):
                    best = _first(*best, k)
        if least is None:
            yield _rows(*_first(*best, k))

    return index.mapInArrow(bound, "item int, doc_id long, bound double")


def _rows(item: np.ndarray, doc: np.ndarray, bound: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc), pa.array(bound)], ["item", "doc_id", "bound"])


def _first(item: np.ndarray, doc: np.ndarray, bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` highest bounds of each item."""
    order = np.lexsort((doc, -bound, item))
    item, doc, bound = item[order], doc[order], bound[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < k
    return item[keep], doc[keep], bound[keep]


def _scored(docs: DataFrame, pairs: DataFrame, items: Items) -> DataFrame:
    """``item, doc_id, score``: the exact scores of pairs ``item, doc_id``, from the documents' texts."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        used, first = np.nonzero(items.uses)[1], np.append(0, np.cumsum((items.uses > 0).sum(1)))
        worth = (items.uses * items.weights)[items.uses > 0]
        for batch in slices(batches):
            words = find_words(*text_buffers(batch.column("text")), ALPHANUMERIC)
            known, at = items.places(words.hashes)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[known]
            cells, count = np.unique(doc * len(items.terms) + at, return_counts=True)
            length = np.diff(words.first)
            asked = batch.column("items")
            of = np.repeat(np.arange(batch.num_rows), asked.value_lengths().to_numpy())
            item = asked.flatten().to_numpy()
            for a in range(0, len(item), 1 << 14):
                some, row = item[a : a + (1 << 14)], of[a : a + (1 << 14)]
                size = first[some + 1] - first[some]
                pair = np.repeat(np.arange(len(some)), size)
                place = np.arange(len(pair)) + np.repeat(first[some] - np.cumsum(size) + size, size)
                cell = row[pair] * len(items.terms) + used[place]
                hit = np.searchsorted(cells, cell)
                hit[hit == len(cells)] = 0
                found = cells[hit] == cell if len(cells) else np.zeros(len(cell), bool)
                pair, place, n = pair[found], place[found], count[hit[found]]
                total = np.zeros(len(some), np.int64)
                np.add.at(total, pair, worth[place] * items.share(n, length[row[pair]]))
                yield pa.RecordBatch.from_arrays([pa.array(some), batch.column("doc_id").take(pa.array(row)), pa.array(total)],
                                                 ["item", "doc_id", "score"])

    asked = pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))
    return (docs.join(asked, "doc_id").select("doc_id", "text", "items")
            .mapInArrow(score, "item int, doc_id long, score long").where("score > 0"))


def _best(scored: DataFrame, by: str, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc(by), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text``, ``index`` is made from them by :func:`sign_documents`, and
    ``items`` has ``item_id, text``. Terms are runs of ASCII letters and digits and of
    all other characters beyond ASCII, with A-Z in lower case. A document's score adds
    up, for each term of the item, repeats included, the term's weight times a share that
    rises with its occurrences and falls with the document's length.

    Signatures may show a term that isn't there, but never miss one, so they give the most
    that a document can score. The documents with the highest such bounds are scored
    first. Every document whose bound reaches the ``k``-th best of these scores is then
    scored on its text; all others provably rank below. Thus the result is exact.

    Equal scores rank by id. Null and empty texts have no terms: as documents they are never
    found, as items they find nothing. Texts that share an item id form one item. Rows
    that share a document id count as documents of their own, and the best one is given.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    documents, tokens = index.select(F.explode("lengths").alias("n")).agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    asked = stored(items.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text")), "items")
    rows, size = asked.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = max(rows // ITEM_ROWS, size // ITEM_BYTES) + 1
    found = None
    for part in range(parts):
        some = Items.read(asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow())
        some.documents, some.tokens = documents, tokens
        holding = _count_documents(docs, some.terms)
        some.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        names = asked.sparkSession.createDataFrame(
            pa.table({"item": pa.array(np.arange(len(some.ids)), pa.int32()), "item_id": some.ids}))
        first = _best(_scored(docs, _best(_bounded(index, some, k), "bound", 2 * k), some).distinct(), "score", k)
        least, last = np.zeros(len(some.ids), np.int64), np.full(len(some.ids), np.iinfo(np.int64).max)
        for r in first.where(F.col("rank") == k).collect():
            least[r["item"]], last[r["item"]] = r["score"], r["doc_id"]
        likely = stored(_bounded(index, some, k, least, last).select("item", "doc_id"), "search")
        scored = _scored(docs, likely, some).groupBy("item", "doc_id").agg(F.max("score").alias("score"))
        best = _best(scored, "score", k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        found = best if found is None else found.unionAll(best)
    return found


def search_benchmark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    index = stored(sign_documents(docs), "signatures")
    return search(docs, index, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
