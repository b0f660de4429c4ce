"""Insert-only department and job-grade dimensions, and employee enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import (
    age_band,
    age_in_years,
    attrition_category,
    attrition_category_sort,
    business_key,
)
from peoplestar.operators.keys import next_key_start, sequential_ids
from peoplestar.sources.schemas import DIM_DEPARTMENT, DIM_JOB_GRADE


def _first_seen(accepted: DataFrame, key: str) -> DataFrame:
    return (
        accepted.select(business_key(key).alias("_id"), "load_date")
        .where(F.col("_id").isNotNull())
        .groupBy("_id")
        .agg(F.min("load_date").alias("_first_load"))
    )


def _append_new(existing: DataFrame | None, new: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Insert-only: keep existing rows and keys; number unseen ids after them."""
    if existing is not None:
        new = new.join(existing.select(F.col(id_col).alias("_id")), "_id", "left_anti")
        start = next_key_start(existing, key_col)
    else:
        start = 0
    return sequential_ids(new, ["_first_load", "_id"], key_col, start=start)


def load_dim_department(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per trimmed department, keyed by first load then id (code-point order).

    Case variants are separate departments. ``division`` and ``cost_center``
    are not supplied by the extracts and stay NULL. Existing keys never change.
    """
    numbered = _append_new(existing, _first_seen(accepted, "department"),
                           "department_id", "department_sk")
    new_rows = numbered.select(
        "department_sk",
        F.col("_id").alias("department_id"),
        F.col("_id").alias("department_name"),
        F.lit(None).cast("string").alias("division"),
        F.lit(None).cast("string").alias("cost_center"),
    )
    out = new_rows if existing is None else existing.unionByName(new_rows)
    return out.select(*DIM_DEPARTMENT.fieldNames())


def grade_level(grade_id: str = "job_grade_id"):
    """Grade number: the code without any upper-case ``G``, read as an integer.

    An empty remainder (a bare ``G``) is level 0; anything that is not an
    integer is NULL.
    """
    rest = F.replace(F.col(grade_id), F.lit("G"), F.lit(""))
    return F.when(rest == "", F.lit(0)).otherwise(rest.try_cast("int")).cast("int")


def load_dim_job_grade(accepted: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per trimmed job grade with its level and salary band.

    The band is the min and max base salary over the rows of the first load
    that shows the grade (leavers included) and is never revised later.
    """
    per_load = (
        accepted.select(business_key("job_grade").alias("_id"), "load_date", "base_salary_usd")
        .where(F.col("_id").isNotNull())
        .groupBy("_id", "load_date")
        .agg(F.min("base_salary_usd").alias("_min"), F.max("base_salary_usd").alias("_max"))
    )
    bands = per_load.groupBy("_id").agg(
        F.min("load_date").alias("_first_load"),
        F.min_by("_min", "load_date").alias("salary_band_min"),
        F.min_by("_max", "load_date").alias("salary_band_max"),
    )
    numbered = _append_new(existing, bands, "job_grade_id", "job_grade_sk")
    new_rows = numbered.select(
        "job_grade_sk",
        F.col("_id").alias("job_grade_id"),
        F.col("_id").alias("grade_name"),
        "salary_band_min",
        "salary_band_max",
    ).withColumn("grade_level", grade_level())
    out = new_rows if existing is None else existing.unionByName(new_rows)
    return out.select(*DIM_JOB_GRADE.fieldNames())


def enrich_employee_versions(
    history: DataFrame, master: DataFrame, as_of: dt.date
) -> DataFrame:
    """Demographic and exit attributes for every version of the history.

    Every version of an employee present in ``master`` (the latest accepted
    load) takes that row's values, NULLs included; other versions get NULL.
    Attrition category, its stage order and the age band on ``as_of`` are
    derived from them. Returns ``employee_sk`` plus the nine added columns.
    """
    attrs = master.select(
        F.col("employee_id").alias("_eid"),
        "gender",
        "ethnicity",
        "date_of_birth",
        "exit_reason",
        "attrition_risk_score",
        F.col("base_salary_usd").alias("base_salary"),
    )
    joined = history.select("employee_sk", "employee_id").join(
        attrs, F.col("employee_id") == F.col("_eid"), "left"
    )
    category = attrition_category("exit_reason")
    return joined.select(
        "employee_sk",
        "gender",
        "ethnicity",
        "date_of_birth",
        "exit_reason",
        "attrition_risk_score",
        "base_salary",
        category.alias("attrition_category"),
        attrition_category_sort(category).alias("attrition_category_sort"),
        age_band(age_in_years("date_of_birth", F.lit(as_of))).alias("age_band"),
    )
