"""Near-duplicate documents by an inverted join on the coordinates of MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .words import find_words, mix, shingles, slices, text_buffers
from .work import stored

COORDINATES = 64
#: Texts on each side that are compared at once.
BLOCK = 256
_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def _signatures(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row per non-empty set: for each coordinate, a hash of it and of the set's least value under it."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(starts), COORDINATES), np.uint64)
    for k, factor in enumerate(_FACTORS):
        out[:, k] = np.minimum.reduceat(sets * factor, starts) if len(starts) else 0
    return mix(out + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)


def _described(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, signature``; ``set_key`` is equal for equal shingle sets, and null for empty ones."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets, bounds = shingles(find_words(*text_buffers(batch.column("text"))), words)
            count = np.diff(bounds)
            some = count > 0
            keys = np.zeros(len(count), np.uint64)
            if some.any():
                keys[some] = mix(np.add.reduceat(mix(sets), bounds[:-1][some]) + count[some].astype(np.uint64))
            rows = np.append(0, np.cumsum(some) * COORDINATES).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count), pa.array(keys.view(np.int64), mask=~some),
                 pa.ListArray.from_arrays(pa.array(rows), pa.array(_signatures(sets, bounds).ravel()))],
                ["doc_id", "n_shingles", "set_key", "signature"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, set_key long, signature array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, threshold: int) -> DataFrame:
    """Those of the pairs ``a, b`` whose full shingle sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text_a"):
            (x, at), (y, to) = (shingles(find_words(*text_buffers(batch.column(c))), words) for c in ("text_a", "text_b"))
            near = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                one, other = x[at[i] : at[i + 1]], y[to[i] : to[i + 1]]
                both = len(np.intersect1d(one, other, assume_unique=True))
                near[i] = both > 0 and 100 * both >= threshold * (len(one) + len(other) - both)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    a, b = (texts.select(F.col("doc_id").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _sets(column: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """The shingle set of each text of a column."""
    found = []
    for batch in slices(iter(pa.table({"text": column}).to_batches())):
        sets, bounds = shingles(find_words(*text_buffers(batch.column("text"))), words)
        found += np.split(sets, bounds[1:-1])
    return found


def _links_across(members: DataFrame, texts: DataFrame, words: int, threshold: int) -> DataFrame:
    """Links ``a, b`` between different components whose nodes meet in posting lists.

    ``members`` has ``node, component`` and the ``least`` node of a list. Nodes that lists
    lead to each other form a family. In each family, the largest component stands back
    and all other nodes are compared with whoever is not of their own component, block
    by block on the full sets. A block gives one link from a node to each component.
    """
    family = connected_components(members.select(F.col("node").alias("a"), F.col("least").alias("b")))
    placed = stored(members.select("node", "component").distinct().join(family.withColumnRenamed("component", "family"), "node"), "families")
    sizes = placed.groupBy("family", "component").agg(F.count("*").alias("n")).groupBy("family").agg(
        F.max_by("component", F.struct("n", "component")).alias("main"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"))
    dealt = (placed.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
             .join(texts.withColumnRenamed("doc_id", "node"), "node"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    others = dealt.where("component != main").withColumn("left", F.col("block")).withColumn("right", every)
    all_nodes = dealt.withColumn("right", F.col("block")).withColumn("left", every)
    # new names keep the two sides of the grouping apart, which come from one table
    columns = [F.col(c).alias(c) for c in ("family", "left", "right", "node", "component", "text")]

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if left.num_rows and right.num_rows:
            sets = _sets(right.column("text"), words)
            flat = np.concatenate(sets)
            size = np.array([len(x) for x in sets])
            order = np.argsort(flat, kind="stable")
            flat, owner = flat[order], np.repeat(np.arange(len(sets)), size)[order]
            nodes, component = (right.column(c).to_numpy() for c in ("node", "component"))
            for own, node, group in zip(_sets(left.column("text"), words), left.column("node").to_pylist(),
                                        left.column("component").to_pylist(), strict=True):
                low, high = np.searchsorted(flat, own), np.searchsorted(flat, own, side="right")
                count = high - low
                at = np.arange(count.sum()) + np.repeat(low - np.cumsum(count) + count, count)
                both = np.bincount(owner[at], minlength=len(sets))
                near = np.flatnonzero((component != group) & (both > 0) & (100 * both >= threshold * (len(own) + size - both)))
                links += [(node, int(nodes[near[i]])) for i in np.unique(component[near], return_index=True)[1]]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    key = ["family", "left", "right"]
    return (others.select(*columns).groupBy(key).cogroup(all_nodes.select(*columns).groupBy(key))
            .applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, words: int = 5, threshold: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``threshold`` percent or more.

    Equal sets are one node. Every node is posted under each coordinate-value pair of
    its signature. Two nodes above the match threshold share at least that many
    postings, so they also meet in the prefix of each: the postings left when the most
    frequent ones, one less than the threshold, are skipped. Common passages thus
    never bring unlike documents together, and nodes with too few shared postings drop
    out at once.

    Within a posting list, each node is first compared with one hub only, another in
    each list; that joins large groups without comparing all their pairs. Only where a
    list then still holds several groups are these compared, in blocks. Each link is
    confirmed on the full sets of both texts.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``. The
    component is the least id that links lead to; the document of that id is kept.
    Documents without words stand alone. Ids are integers and should be distinct: rows
    that share an id share its component. The match threshold lies five standard
    deviations below the expected number of matches at the similarity threshold.
    """
    share = threshold / 100
    matches = max(1, floor(COORDINATES * share - 5 * sqrt(COORDINATES * share * (1 - share))))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = stored(_described(texts, words), "signatures")
    nodes = described.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("node"))
    signed = (described.join(nodes.where("node is not null"), ["set_key"]).where("doc_id = node")
              .select("node", "signature").dropDuplicates(["node"]))

    postings = signed.select("node", F.explode("signature").alias("post"))
    shared = postings.groupBy("post").agg(F.count("*").alias("length")).where("length > 1")
    listed = F.array_sort(F.collect_list(F.struct("length", "post")))
    prefix = (postings.join(shared, "post").groupBy("node").agg(listed.alias("posts")).where(F.size("posts") >= matches)
              .select("node", F.explode(F.slice("posts", F.lit(1), F.size("posts") - (matches - 1))).alias("p"))
              .select("node", F.col("p.post").alias("post")))
    prefix = stored(prefix, "prefixes")
    involved = stored(texts.join(prefix.select(F.col("node").alias("doc_id")).distinct(), "doc_id"), "candidates")
    signed = stored(signed.join(prefix.select("node").distinct(), "node"), "candidates")

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        a, b = (signed.select(F.col("node").alias(c), F.col("signature").alias(f"signature_{c}")) for c in "ab")
        collisions = F.size(F.array_intersect("signature_a", "signature_b"))
        near = pairs.join(a, "a").join(b, "b").where(collisions >= matches).select("a", "b")
        return _confirmed(near, involved, words, threshold)

    hubs = prefix.groupBy("post").agg(F.min_by("node", F.xxhash64("post", "node")).alias("b"), F.count("*").alias("n")).where("n > 1")
    links = stored(linked(prefix.join(hubs, "post").select(F.col("node").alias("a"), "b")), "links")

    grouped = prefix.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    lists = (grouped.groupBy("post").agg(F.min("node").alias("least"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high"))
    open_lists = stored(grouped.join(lists, "post").select("node", "component", "least").distinct(), "groups")
    more = stored(_links_across(open_lists, involved, words, threshold), "links")
    groups = connected_components(links.unionAll(more)).withColumnRenamed("node", "_node")

    found = nodes.join(groups, F.col("node") == F.col("_node"), "left").select("set_key", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return (described.select("doc_id", "n_shingles", "set_key").join(found, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, threshold=85)
