"""Keyed de-duplication and latest-version merges.

Merges are single aggregations keyed by the record id, so Spark reduces
repeats map-side before the shuffle and no key's rows are ever gathered in
one place: a hot key contributes one partial row per task. Removing the few
repeats of a large table works the other way round, see :func:`drop_copies`.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import business_key

#: Rows that a task looks through for repeats.
PIECE_ROWS = 250_000


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for a table whose equal keys mark identical rows.

    Taking the smallest whole row keeps the result deterministic even if two
    rows with one key differed.
    """
    others = [c for c in df.columns if c != key]
    return (
        df.groupBy(key)
        .agg(F.min(F.struct(*others)).alias("_row"))
        .select(key, "_row.*")
        .select(*df.columns)
    )


def drop_copies(df: DataFrame) -> DataFrame:
    """Remove exact repeats, for tables whose equal record ids are promised to be copies.

    With that promise one row per id is the same as one row per distinct
    row, which Spark computes with a hash aggregation on the whole row (no sort).

    Nearly all rows differ, so a task that looked for repeats in what it reads would
    hold all of that: a compact file has many millions of rows. Rows are thus dealt out
    first, into pieces whose number follows the table's. There are no more pieces than
    Spark writes without sorting them in memory (``spark.shuffle.sort.bypassMergeThreshold``).
    """
    return df.repartition(pieces(df), *df.columns).distinct()


def pieces(df: DataFrame, rows: int | None = None) -> int:
    """How many pieces of ``PIECE_ROWS`` a table is dealt into; its ``rows`` are counted unless given."""
    most = int(df.sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(max(ceil((df.count() if rows is None else rows) / PIECE_ROWS), 1), most)


def dealt_out(df: DataFrame) -> DataFrame:
    """A table as it is read, or dealt out by its first column if a few tasks would read most of it.

    One task reads a compact file, and the rows that a filter leaves may all lie in one. Where the
    tasks already have fair shares, moving every row would only cost time.
    """
    shares = [r["n"] for r in df.groupBy(F.spark_partition_id().alias("task")).agg(F.count(F.lit(1)).alias("n")).collect()]
    n = pieces(df, sum(shares))
    at_once = min(n, df.sparkSession.sparkContext.defaultParallelism)
    uneven = at_once > 1 and max(shares) * at_once >= 2 * sum(shares)
    return df.repartition(n, df.columns[0]) if uneven else df


def latest_by_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per trimmed ``key``: the row with the greatest ``version``.

    Ties on ``version`` are broken by the rest of the row, so merging the same
    rows again, or in any batch split, yields the same table (the merge is
    associative, commutative and idempotent). ``key`` is stored trimmed.
    """
    others = [c for c in df.columns if c not in (key, version)]
    keyed = df.withColumn(key, business_key(key))
    return (
        keyed.groupBy(key)
        .agg(F.max(F.struct(version, *others)).alias("_row"))
        .select(key, "_row.*")
        .select(*df.columns)
    )
