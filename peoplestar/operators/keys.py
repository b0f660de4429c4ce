"""Stable surrogate keys.

A surrogate key here is the 1-based position of a row in a total order of
natural keys, offset by the largest key already issued. It equals
``row_number() OVER (ORDER BY ...)`` but never moves all rows into one task:
rows are range-partitioned on the order, written to the shared work folder
with their places, and shifted by the sizes of the partitions before them.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplestar.session import stored

_PLACE = "__key_place"


def sequential_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str,
    start: int | Column = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + position of the row in ``order_by`` (1-based).

    ``order_by`` must be unique per row, which makes the numbering a pure
    function of the rows. The result reads a stored table, so a lost task never
    renumbers anything, and Spark knows its real size when it plans joins.
    """
    spread = [*order_by] if partitions is None else [partitions, *order_by]
    placed = stored(
        df.repartitionByRange(*spread).sortWithinPartitions(*order_by)
        .withColumn(_PLACE, F.monotonically_increasing_id()),
        "numbered",
    )
    # The place holds the partition in its upper bits. One size per partition is collected.
    partition = F.shiftright(_PLACE, 33).cast("int")
    sizes = {r.p: r.n for r in placed.groupBy(partition.alias("p")).agg(F.count("*").alias("n")).collect()}
    before = [0, *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=0)))]
    within = F.col(_PLACE) - F.shiftleft(partition.cast("long"), 33)
    base = start if isinstance(start, Column) else F.lit(start)
    position = F.get(F.lit(before), partition) + within + 1
    return placed.withColumn(id_col, (base + position).cast("long")).drop(_PLACE)


def next_key_start(existing: DataFrame, key_col: str) -> Column:
    """Largest key already issued in ``existing`` (0 when empty), as a scalar column."""
    return existing.agg(F.coalesce(F.max(key_col), F.lit(0)).cast("long")).scalar()
