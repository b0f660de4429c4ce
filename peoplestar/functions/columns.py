"""Generic column helpers: business keys, date keys and null-aware arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def business_key(c: Column | str) -> Column:
    """Text key as the warehouse compares it: case-sensitive, trailing spaces removed.

    Leading spaces are significant. ``rtrim`` only strips the space character,
    which is exactly the padding the source systems add.
    """
    return F.rtrim(_col(c))


def null_as_empty(c: Column | str) -> Column:
    """Trimmed text with NULL read as the empty string (change detection)."""
    return F.coalesce(business_key(c), F.lit(""))


def date_key(c: Column | str) -> Column:
    """``yyyyMMdd`` integer surrogate of a date, as used by the calendar."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as double; NULL for a NULL side or a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def blank_aware_diff(a: Column | str, b: Column | str) -> Column:
    """``a - b`` where a missing side counts as 0, and NULL only when both are missing."""
    a, b = _col(a), _col(b)
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) - F.coalesce(b, F.lit(0))
    )
