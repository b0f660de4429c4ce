"""Validation of employee extract loads into accepted (staging) and rejected rows.

A load is the set of extract rows sharing one ``load_date``. Rows are compared
after removing trailing spaces from every text column, so rows that differ only
by padding are exact repeats and count once. An employee id that appears with
two different rows in one load is ambiguous: all its rows are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from peoplestar.functions import business_key
from peoplestar.sources.schemas import EMPLOYEE_EXTRACT

MAX_DEPARTMENT_LENGTH = 20

# Rejection reasons, in the order they are reported.
REJECT_REASONS = (
    "missing_id",
    "missing_department",
    "department_too_long",
    "missing_grade",
    "duplicate_id",
)

REJECTED = StructType([EMPLOYEE_EXTRACT["load_date"], EMPLOYEE_EXTRACT["employee_id"], StructField("reason", StringType())])


@dataclass(frozen=True)
class ValidatedExtract:
    accepted: DataFrame
    rejected: DataFrame


def _row_flags() -> dict[str, Column]:
    """Per-row rejection tests, keyed by reason (NULL-safe: never NULL)."""
    key = business_key("employee_id")
    dept = business_key("department")
    return {
        "missing_id": key.isNull() | (key == ""),
        "missing_department": F.col("department").isNull(),
        "department_too_long": F.coalesce(F.length(dept) > MAX_DEPARTMENT_LENGTH, F.lit(False)),
        "missing_grade": F.col("job_grade").isNull(),
    }


def validate_extract(extract: DataFrame) -> ValidatedExtract:
    """Split extract rows into accepted rows and rejected ``(load_date, employee_id, reason)``.

    Accepted rows keep their stored values, with ``employee_id`` trimmed; there
    is exactly one per ``(load_date, employee_id)``. The work is one
    shuffle by employee and an aggregation keyed by load and employee: each
    reason is an OR over the key's rows, and a key is ambiguous when its
    smallest and largest trimmed rows differ.
    """
    cols = extract.columns
    text_cols = {f.name for f in extract.schema.fields if isinstance(f.dataType, StringType)}
    normalised = F.struct(*[
        (business_key(c) if c in text_cols else F.col(c)).alias(c) for c in cols
    ])
    flags = _row_flags()
    # Partitioned by employee alone; each row travels once, and what is derived from it follows.
    spread = extract.withColumn("_key", business_key("employee_id")).repartition("_key")
    rows = spread.select(
        "load_date",
        "_key",
        normalised.alias("_norm"),
        F.struct(*cols).alias("_row"),
        *[cond.alias(reason) for reason, cond in flags.items()],
    )
    per_key = rows.groupBy("load_date", "_key").agg(
        *[F.bool_or(reason).alias(reason) for reason in flags],
        (F.min("_norm") != F.max("_norm")).alias("duplicate_id"),
        F.min("_row").alias("_row"),
    )
    any_reason = F.greatest(*[F.col(r) for r in REJECT_REASONS])
    rejected = (
        per_key.where(any_reason)
        .select(
            "load_date",
            F.col("_key").alias("employee_id"),
            F.explode(F.array(*[F.when(F.col(r), F.lit(r)) for r in REJECT_REASONS]))
            .alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )
    accepted = (
        per_key.where(~any_reason)
        .select("_key", "_row.*")
        .withColumn("employee_id", F.col("_key"))
        .select(*cols)
    )
    return ValidatedExtract(accepted=accepted, rejected=rejected)


def latest_load(accepted: DataFrame) -> DataFrame:
    """Accepted rows of the most recent load (the employee master)."""
    last = accepted.agg(F.max("load_date")).scalar()
    return accepted.where(F.col("load_date") == last)
