"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .work import stored

#: Vectors that are compared with a set of queries at once. Each query gets its best ones from each cell.
CELL_ROWS = 65536
#: Queries that visit a cell at once.
QUERY_ROWS = 16384
#: Queries on which the number of probes is measured.
TRIALS = 200


class StableHashes:
    """Hash tables of ``floor((a x + b) / width)`` with normally distributed ``a``.

    To make the largest inner product the least distance, vectors get one more
    component that brings all to the largest norm; queries have 0 there.
    """

    def __init__(self, dimensions: int, norm: float, tables: int, hashes: int, width: float, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.norm, self.tables, self.hashes = norm, tables, hashes
        self.directions = rng.normal(size=(dimensions + 1, tables * hashes)) / (width * norm)
        self.shift = rng.uniform(size=tables * hashes)
        self.codes = rng.integers(1, 1 << 62, hashes) | 1
        self.steps = np.array(list(product((-1, 0, 1), repeat=hashes)))

    def _places(self, vectors: np.ndarray, last: np.ndarray) -> np.ndarray:
        return (np.column_stack([vectors, last]) @ self.directions + self.shift).reshape(len(vectors), self.tables, self.hashes)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        rest = np.sqrt(np.maximum(self.norm**2 - (vectors**2).sum(1), 0))
        return self._codes(np.floor(self._places(vectors, rest)).astype(np.int64))

    def _codes(self, cells: np.ndarray) -> np.ndarray:
        # the table's number keeps buckets of different tables apart
        return (cells * self.codes).sum(-1) * 64 + np.arange(self.tables)

    def probes(self, queries: np.ndarray, count: int) -> np.ndarray:
        """The buckets in which a near vector is likeliest, in each table, best first.

        A bucket's score is the squared distance from the query's place to it, over the
        hashes that are perturbed; the chance of success falls with that score.
        """
        place = self._places(queries, np.zeros(len(queries)))
        cell = np.floor(place)
        inside = place - cell
        cost = np.stack([inside**2, np.zeros_like(inside), (1 - inside) ** 2], axis=-1)
        total = sum(cost[:, :, h, self.steps[:, h] + 1] for h in range(self.hashes))
        best = np.argsort(total, axis=-1, kind="stable")[:, :, :count]
        found = cell.astype(np.int64)[:, :, None, :] + self.steps[best]
        return ((found * self.codes).sum(-1) * 64 + np.arange(self.tables)[:, None]).reshape(len(queries), -1)


def _probes_needed(distinct: DataFrame, questions: DataFrame, index: StableHashes, k: int, recall: float) -> int:
    """How many buckets of each table hold the share ``recall`` of true neighbours, for a few queries compared with all vectors."""
    trials = questions.orderBy(F.xxhash64("key")).limit(TRIALS).toArrow().combine_chunks()
    if not trials.num_rows:
        return 1
    asked, own = _matrix(trials.column("vector").chunk(0)), trials.column("key").to_numpy()

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = asked @ _matrix(batch.column("vector")).T
                near[own[:, None] == batch.column("key").to_numpy()] = -np.inf
                top = np.argpartition(-near, min(k, near.shape[1]) - 1, axis=1)[:, :k]
                trial = np.repeat(np.arange(len(asked)), top.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(trial), pa.array(near[trial, top.ravel()]), batch.column("vector").take(pa.array(top.ravel()))],
                                                 ["trial", "score", "vector"])

    order = Window.partitionBy("trial").orderBy(F.desc("score"))
    found = (distinct.select("key", "vector").mapInArrow(best, "trial long, score double, vector array<double>")
             .where(F.col("score") > float("-inf")).withColumn("at", F.row_number().over(order)).where(F.col("at") <= k)
             .select("trial", "vector").toArrow().combine_chunks())
    most = len(index.steps)
    if not found.num_rows:
        return most
    probed = index.probes(asked, most).reshape(len(asked), index.tables, most)[found.column("trial").to_numpy()]
    hit = probed == index.buckets(_matrix(found.column("vector").chunk(0)))[:, :, None]
    place = np.where(hit.any(2), hit.argmax(2), most).min(1)
    return int(min(np.quantile(place, recall, method="higher") + 1, most))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, tables: int = 4, hashes: int = 5,
                       width: float = 1.5, recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Find for each query the ``k`` vectors of the largest inner product, itself left out.

    ``vectors`` and ``queries`` have an id and an array of numbers; a query leaves out
    the vector of its own id. All vectors are indexed. Equal vectors are hashed and
    compared once, so copies cost nothing. Buckets are dealt to cells of about
    ``CELL_ROWS`` vectors, and large buckets to several; a query goes to the cells that
    hold its probed buckets, where exact inner products rank the candidates. Queries are
    dealt to blocks of about ``QUERY_ROWS``, and each block has its own copy of the cells, so
    that neither side of a comparison grows with the tables.

    ``width`` is relative to the largest norm. As many buckets are probed as a trial on a few
    queries needs to find the share ``recall`` of their true neighbours: few where neighbours stand out, many where
    they barely do. A query that still has fewer than ``k`` answers is compared with all vectors. Vectors that are null, zero, of another length
    than most, or hold null or non-finite components take no part.

    Returns ``query_id, rank, vec_id, score``: nearest first, ties to the smaller id.
    """
    def usable(df: DataFrame) -> DataFrame:
        v = F.col(vector_col).cast("array<double>")
        sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.select(F.col(id_col).cast("long").alias("id"), v.alias("vector"))
                .where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
                .withColumn("key", F.xxhash64("vector")))

    empty = "query_id long, rank int, vec_id long, score double"
    known = usable(vectors)
    length = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return vectors.sparkSession.createDataFrame([], empty)
    dimensions = length["n"]
    known = known.where(F.size("vector") == dimensions)
    asked = usable(queries).where(F.size("vector") == dimensions).select(F.col("id").alias("query_id"), "key", "vector")

    # of equal vectors, only the k + 1 smallest ids can be among the k nearest
    members = (known.select("key", "id").withColumn("_at", F.row_number().over(Window.partitionBy("key").orderBy("id")))
               .where(F.col("_at") <= k + 1).drop("_at"))
    distinct = stored(known.groupBy("key").agg(F.min("id").alias("least"), F.first("vector").alias("vector")), "vectors")
    norm, count = distinct.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))), F.count("*")).first()
    index = StableHashes(dimensions, norm, tables, hashes, width)
    cells = count // CELL_ROWS + 1

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = index.buckets(_matrix(batch.column("vector")))
                row = pa.array(np.repeat(np.arange(batch.num_rows), tables))
                yield pa.RecordBatch.from_arrays([*(c.take(row) for c in batch.columns), pa.array(found.ravel())],
                                                 [*batch.schema.names, "bucket"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = index.probes(_matrix(part.column("vector")), probes)
                row = pa.array(np.repeat(np.arange(part.num_rows), found.shape[1]))
                yield pa.RecordBatch.from_arrays([part.column("key").take(row), pa.array(found.ravel())], ["query", "bucket"])

    postings = distinct.mapInArrow(place, "key long, least long, vector array<double>, bucket long")
    sizes = postings.groupBy("bucket").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("parts"))
    part = F.pmod("key", F.col("parts"))
    cell = F.pmod(F.xxhash64("bucket", "part"), F.lit(cells * tables)).alias("cell")
    filed = (postings.join(sizes, "bucket").withColumn("part", part.cast("int"))
             .select(cell, "bucket", "key", "least", "vector"))
    questions = stored(asked.groupBy("key").agg(F.first("vector").alias("vector")), "vectors")
    probes = _probes_needed(distinct, questions, index, k, recall)

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 3 + (np.zeros(0),)]
        if left.num_rows and right.num_rows:
            left, right = left.combine_chunks(), right.combine_chunks()
            x = _matrix(left.column("vector").chunk(0))
            key, least = (left.column(c).to_numpy() for c in ("key", "least"))
            names, bucket = np.unique(left.column("bucket").to_numpy(), return_inverse=True)
            for at in range(0, right.num_rows, 64):
                some = right.slice(at, 64).combine_chunks()
                q = _matrix(some.column("vector").chunk(0))
                visited = some.column("buckets").chunk(0)
                sizes_ = visited.value_lengths().fill_null(0).to_numpy()
                asked_for = np.repeat(visited.is_null().to_numpy(zero_copy_only=False)[:, None], len(names), axis=1)
                asked_for[np.repeat(np.arange(len(q)), sizes_), np.searchsorted(names, visited.flatten().to_numpy())] = True
                near = np.where(asked_for[:, bucket], q @ x.T, -np.inf)
                most = min(tables * (k + 1), len(x))
                top = np.argpartition(-near, most - 1, axis=1)[:, :most] if most < len(x) else np.tile(np.arange(len(x)), (len(q), 1))
                row = np.repeat(np.arange(len(q)), top.shape[1])
                top = top.ravel()
                real = near[row, top] > -np.inf
                row, top = row[real], top[real]
                score = (q[row] * x[top]).sum(1)
                order = np.lexsort((least[top], -score, row))
                row, top, score = row[order], top[order], score[order]
                # a vector may stand in several buckets of a cell
                _, once = np.unique(row * len(x) + np.unique(key, return_inverse=True)[1][top], return_index=True)
                once.sort()
                row, top, score = row[once], top[once], score[once]
                rank = np.arange(len(row)) - np.searchsorted(row, row)
                best = rank <= k
                out.append((some.column("query").to_numpy()[row[best]], key[top[best]], least[top[best]], score[best]))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query", "key", "least", "score"), zip(*out, strict=True), strict=True)})

    def answered(questions: DataFrame, visits: DataFrame) -> DataFrame:
        """The nearest vectors in the cells that questions visit; only those in ``buckets``, unless that is null."""
        blocks = questions.count() // QUERY_ROWS + 1
        placed = (visits.join(questions.withColumnRenamed("key", "query"), "query")
                  .withColumn("block", F.pmod("query", F.lit(blocks)).cast("int")))
        copies = filed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = (copies.groupBy("cell", "block").cogroup(placed.groupBy("cell", "block"))
                 .applyInArrow(compare, "query long, key long, least long, score double")
                 .groupBy("query", "key", "least").agg(F.max("score").alias("score")))
        by_query = Window.partitionBy("query").orderBy(F.desc("score"), "least")
        nearest = found.withColumn("_at", F.row_number().over(by_query)).where(F.col("_at") <= k + 1).drop("_at", "least")
        answers = (asked.select("query_id", F.col("key").alias("query")).join(nearest, "query").join(members, "key")
                   .where(F.col("id") != F.col("query_id")))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return stored(answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                      .select("query_id", "rank", F.col("id").alias("vec_id"), "score"), "neighbours")

    probed = (questions.mapInArrow(probe, "query long, bucket long").join(sizes, "bucket")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(cell, "query", "bucket").groupBy("cell", "query").agg(F.collect_set("bucket").alias("buckets")))
    first = answered(questions, probed)
    full = min(k, known.count() - 1)
    short = stored(asked.select("query_id", "key").join(first.where(F.col("rank") == full).select("query_id"), "query_id", "left_anti"), "neighbours")
    if full < 1 or short.isEmpty():
        return first
    rest = questions.join(short.select("key").distinct(), "key")
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells * tables - 1).cast("long"))).alias("cell")
    second = answered(rest, rest.select(everywhere, F.col("key").alias("query"), F.lit(None).cast("array<long>").alias("buckets")))
    return first.join(short, "query_id", "left_anti").unionByName(second.join(short.select("query_id"), "query_id", "left_semi"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of each whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
