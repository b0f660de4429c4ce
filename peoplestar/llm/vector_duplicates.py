"""Near-duplicate vectors by an inverted multi-index: a grid of two codebooks."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .work import stored

#: Vectors of a label that a cell of the grid holds on average, and words of a codebook at most.
CELL_ROWS, CODEBOOK = 512, 1024
#: Vectors that are compared at once, on either side; fuller cells are compared part by part.
PART_ROWS = 4096
#: Vectors to which codebooks are fitted.
SAMPLE_ROWS = 20_000


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = flat.reshape(len(column), -1)
    # scaled first, so that the squares of very large or small numbers stay in range
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(1, keepdims=True))


class Grid:
    """Independent codebooks for the two halves of vectors; a cell is a pair of their words.

    Cells are visited in order of their distance, the sum of both halves' squared distances to
    their words, until a vector at the cosine ``least`` has been met with the chance ``recall``.
    ``reach``, the distance beyond the nearest cell's at which that holds, is measured on
    the sample, with neighbours in random directions.
    """

    def __init__(self, sample: np.ndarray, words: int, least: float, recall: float) -> None:
        rng = np.random.default_rng(0)
        half = sample.shape[1] // 2
        self.parts = [slice(0, half), slice(half, None)]
        self.books = [self._fit(sample[:, part], words, rng) for part in self.parts]
        aside = rng.normal(size=sample.shape)
        aside -= (aside * sample).sum(1, keepdims=True) * sample
        aside /= np.maximum(np.sqrt((aside**2).sum(1, keepdims=True)), 1e-300)
        first, second = self.distances(sample)
        i, j = self.cells(least * sample + sqrt(max(1 - least**2, 0)) * aside)
        row = np.arange(len(sample))
        beyond = first[row, i] + second[row, j] - first.min(1) - second.min(1)
        self.reach = float(np.quantile(beyond, recall)) + 1e-9

    @staticmethod
    def _fit(rows: np.ndarray, words: int, rng: np.random.Generator) -> np.ndarray:
        """Lloyd's k-means."""
        book = rows[rng.choice(len(rows), min(words, len(rows)), replace=False)]
        for _ in range(10):
            near = ((book**2).sum(1) - 2 * rows @ book.T).argmin(1)
            count = np.bincount(near, minlength=len(book))
            sums = np.zeros_like(book)
            np.add.at(sums, near, rows)
            book = np.where(count[:, None] > 0, sums / np.maximum(count, 1)[:, None], book)
        return book

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to its words, less the half's own square."""
        return [(book**2).sum(1) - 2 * vectors[:, part] @ book.T for part, book in zip(self.parts, self.books, strict=True)]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, second = self.distances(vectors)
        return first.argmin(1), second.argmin(1)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The row of each visit and the cell visited.

        Both halves' words are sorted by distance. Going down the first list, ever
        shorter runs of the second one stay within reach.
        """
        first, second = self.distances(vectors)
        near, close = np.argsort(first, axis=1), np.argsort(second, axis=1)
        first, second = np.take_along_axis(first, near, 1), np.take_along_axis(second, close, 1)
        rows, cells = [], []
        for step in range(first.shape[1]):
            left = second[:, 0] + self.reach - (first[:, step] - first[:, 0])
            within = second <= left[:, None]
            if not within.any():
                break
            row, at = np.nonzero(within)
            rows.append(row)
            cells.append(near[row, step] * len(self.books[1]) + close[row, at])
        return np.concatenate(rows), np.concatenate(cells)


def _linked(visitors: pa.Table, members: pa.Table, least: float) -> pa.Table:
    """Links between visitors and the members of a cell.

    For each visitor, how many vectors it is linked with; and for all that have links, one
    vector of their group. Links themselves are not listed, as copies have very many.
    """
    key, weight = members.column("key").to_numpy(), members.column("copies").to_numpy()
    x = _matrix(members.column("vector").combine_chunks())
    group = np.arange(len(key))
    out_key, out_links, out_other = [], [], []
    for at in range(0, visitors.num_rows, 1024):
        some = visitors.slice(at, 1024)
        name = some.column("key").to_numpy()
        near = _matrix(some.column("vector").combine_chunks()) @ x.T >= least
        near &= name[:, None] != key
        links = near @ weight
        for i in np.flatnonzero(links):
            met = np.flatnonzero(near[i])
            groups = np.unique(group[met])
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            out_key.append(name[i])
            out_links.append(links[i])
            out_other.append(met[0])
    other = np.array(out_other, np.int64)
    joined = np.flatnonzero(group != np.arange(len(key)))
    return pa.table({"key": np.concatenate([np.array(out_key, np.int64), key[joined]]),
                     "links": np.concatenate([np.array(out_links, np.int64), np.zeros(len(joined), np.int64)]),
                     "other": np.concatenate([key[other], key[group[joined]]])})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, recall: float = 0.999, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Group vectors of the same label whose cosine is ``least`` or more.

    Every vector is filed in its cell of the grid, and visits the nearest cells of its label
    until it has met the share ``recall`` of neighbours that are just near enough; nearer ones
    are missed less often. Whoever meets is compared exactly, in double precision. Codebooks are
    fitted to at most ``SAMPLE_ROWS`` vectors and grow with the table, so that cells stay
    about equally full and a vector visits an ever smaller share of them. Equal vectors
    are filed once. Full cells are compared in parts of bounded size, all with all.

    Returns one row per input row: ``vec_id, n_links``, the number of other vectors linked
    directly, ``component_id``, the least id that links lead to, and ``kept``, whether that is its
    own. Vectors without a label, null, zero, of another length than most, or with null or
    non-finite components stand alone. Ids are integers; rows that share an id count apart.
    """
    v = F.col(vector_col)
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"), v.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    length = rows.where(sound & F.col("label").isNotNull()).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if length is None:
        return alone
    usable = F.coalesce(sound & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("vector") == length["n"]), F.lit(False))
    keyed = rows.withColumn("key", F.when(usable, F.xxhash64("label", "vector")))
    distinct = stored(keyed.where("key is not null").groupBy("key").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")), "vectors")

    sizes = distinct.groupBy("label").agg(F.count("*").alias("n"))
    squares, count = sizes.agg(F.sum(F.col("n").cast("double") ** 2), F.sum("n")).first()
    if not count:
        return alone
    # the mean size of a vector's label says how full a cell gets
    words = min(ceil(sqrt(squares / count / CELL_ROWS)), CODEBOOK)
    sample = distinct.select("vector").where(F.pmod("key", F.lit(count // SAMPLE_ROWS + 1)) == 0).limit(2 * SAMPLE_ROWS).toArrow()
    if not sample.num_rows:
        sample = distinct.select("vector").limit(SAMPLE_ROWS).toArrow()
    grid = Grid(_matrix(sample.column("vector").combine_chunks()), words, least, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                i, j = grid.cells(_matrix(batch.column("vector")))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(i * len(grid.books[1]) + j)], [*batch.schema.names, "cell"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                row, cell = grid.visits(_matrix(part.column("vector")))
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(row)) for c in part.columns), pa.array(cell)],
                                                 [*part.schema.names, "cell"])

    own = distinct.select("label", "key", "copies", "vector")
    kind = own.schema["vector"].dataType.simpleString()
    filed = stored(own.mapInArrow(file, f"label string, key long, copies long, vector {kind}, cell long"), "cells")
    parts = stored(filed.groupBy("label", "cell").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts")), "cells")
    members = filed.join(parts, ["label", "cell"]).withColumn("part", F.pmod("key", F.col("parts")).cast("int"))
    visitors = (own.select("label", "key", "vector").mapInArrow(visit, f"label string, key long, vector {kind}, cell long")
                .join(parts, ["label", "cell"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    group = ["label", "cell", "part"]
    met = stored(visitors.select(*group, "key", "vector").groupBy(group)
                 .cogroup(members.select(*(F.col(c).alias(c) for c in (*group, "key", "copies", "vector"))).groupBy(group))
                 .applyInArrow(lambda a, b: _linked(a, b, least) if a.num_rows and b.num_rows else
                               pa.table({c: pa.array([], pa.int64()) for c in ("key", "links", "other")}),
                               "key long, links long, other long"), "links")

    names = distinct.select("key", "least")
    edges = (met.select("key", "other").distinct().join(names.withColumnRenamed("least", "a"), "key")
             .join(names.select(F.col("key").alias("other"), F.col("least").alias("b")), "other").select("a", "b"))
    groups = connected_components(edges).withColumnRenamed("node", "least")
    links = met.groupBy("key").agg(F.sum("links").alias("links"))
    found = (distinct.select("key", "least", "copies").join(links, "key", "left").join(groups, "least", "left")
             .select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "least").alias("component")))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings of the same label with a cosine of 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
