"""The two reporting views over the headcount snapshot.

Views sum stored snapshot rows (duplicates from change days included); the
measures in :mod:`peoplestar.plans.measures` count distinct versions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.plans.star import Star


def _flag_count(flag: str) -> F.Column:
    return F.count(F.when(F.col(flag), F.lit(1)))


def _snapshot_star(star: Star, with_grade: bool) -> DataFrame:
    # The calendar has a fixed, bounded size (one row per day of its range).
    dates = F.broadcast(star.dim_date.select(
        "date_sk",
        F.col("full_date").alias("snapshot_date"),
        "year",
        "month",
        "month_name",
        "fiscal_year",
        "fiscal_quarter",
    ))
    f = star.fact_headcount_snapshot.join(dates, "date_sk").join(
        star.department_names(), "department_sk"
    )
    if with_grade:
        f = f.join(star.grade_names(), "job_grade_sk")
    return f


def headcount_summary(star: Star) -> DataFrame:
    """Roster, active headcount, hires, leavers and mean tenure per month-end, department and grade."""
    f = _snapshot_star(star, with_grade=True)
    return f.groupBy(
        "snapshot_date", "year", "month", "month_name", "fiscal_year", "fiscal_quarter",
        "department_name", "grade_name",
    ).agg(
        F.count(F.lit(1)).alias("employees_on_roster"),
        _flag_count("is_active").alias("active_headcount"),
        _flag_count("is_new_hire").alias("new_hires"),
        _flag_count("is_termination").alias("terminations"),
        (F.sum("tenure_days").cast("double") / F.count("tenure_days") / 365.0)
        .alias("avg_tenure_years"),
    )


def attrition_summary(star: Star) -> DataFrame:
    """Active headcount, terminations and attrition rate (percent) per month-end and department."""
    f = _snapshot_star(star, with_grade=False)
    agg = f.groupBy("snapshot_date", "year", "month", "month_name", "department_name").agg(
        _flag_count("is_active").alias("active_headcount"),
        _flag_count("is_termination").alias("terminations"),
    )
    return agg.withColumn(
        "attrition_rate_pct",
        F.try_divide(F.col("terminations").cast("double"), F.col("active_headcount").cast("double"))
        * 100.0,
    )


def publish_views(spark: SparkSession, star: Star, database: str | None = None) -> list[str]:
    """Register the two reporting views; returns their names."""
    prefix = f"{database}." if database else ""
    views = {"vw_headcount_summary": headcount_summary(star),
             "vw_attrition_summary": attrition_summary(star)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return [prefix + name for name in views]
