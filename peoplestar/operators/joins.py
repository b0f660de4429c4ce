"""Dimension lookups by text key.

The joins carry no hints. Dimensions are stored tables, so Spark knows their
real sizes: it broadcasts small ones, which leaves the facts where they are,
and shuffles for large ones, splitting the partitions of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, fact_key: str, dim_id: str, dim_sk: str) -> DataFrame:
    """Inner-join ``df`` to ``dim`` on ``fact_key = dim_id``, adding ``dim_sk``."""
    d = dim.select(F.col(dim_id).alias(f"_{dim_id}"), dim_sk)
    return df.join(d, F.col(fact_key) == F.col(f"_{dim_id}"), "inner").drop(f"_{dim_id}")
