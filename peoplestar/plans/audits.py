"""Load checks: reconciliation, declared keys, history invariants and record validation.

The warehouse declares its keys but never enforces them, and its inner joins
drop rows silently. These jobs make both visible.
"""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplestar.functions import business_key, ratio
from peoplestar.operators.calendar import CALENDAR_END, CALENDAR_START
from peoplestar.operators.scd2 import (
    BACKDATED_START,
    OPEN_END,
    in_force_on,
    staged_versions,
    tracked_signature,
)
from peoplestar.plans.star import Star


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# Reconciliation ---------------------------------------------------------------

def _reconcile_row(name: str, source: DataFrame, date_col: str, fact: DataFrame, star: Star,
                   grades: DataFrame | None = None) -> DataFrame:
    """Row counts of one source and its fact; each of them is read once.

    An employee's few versions are put together before the source meets them. So each
    source row stays one row that knows its number of matches, and only totals are
    added up: no task has to hold the source's keys, which are nearly as many as its rows.
    """
    rows, matches = source, F.lit(1)
    dims = [(star.dim_department, "department", "department_id")]
    if grades is not None:
        dims.append((grades, "job_grade", "job_grade_id"))
    for dim, col, dim_id in dims:
        known = dim.groupBy(F.col(dim_id).alias(f"_{dim_id}")).agg(F.count(F.lit(1)).alias(f"_n_{dim_id}"))
        rows = rows.join(known, business_key(col) == F.col(f"_{dim_id}"), "left")
        matches = matches * F.coalesce(f"_n_{dim_id}", F.lit(0))
    versions = star.employee_history.groupBy(F.col("employee_id").alias("_eid")).agg(
        F.collect_list(F.struct("effective_start_date", "effective_end_date")).alias("_versions"))
    in_force = F.filter("_versions", lambda v: in_force_on(
        date_col, v["effective_start_date"], v["effective_end_date"], star.options.bounds))
    matches = matches * F.when(F.col("_versions").isNull(), 0).otherwise(F.size(in_force))
    counted = rows.join(versions, business_key("employee_id") == F.col("_eid"), "left").select(matches.alias("_matches"))

    return counted.agg(
        F.lit(name).alias("source"),
        F.count(F.lit(1)).alias("source_rows"),
        fact.agg(F.count(F.lit(1))).scalar().alias("fact_rows"),
        F.count_if(F.col("_matches") == 0).alias("unmatched_rows"),
        F.count_if(F.col("_matches") >= 2).alias("multi_matched_rows"),
    ).withColumn("difference", F.col("fact_rows") - F.col("source_rows"))


def reconcile_fact_counts(star: Star) -> DataFrame:
    """Source rows against fact rows for payroll and attendance, with unmatched and multi-matched rows.

    Joins hash the employee versions, which are few beside the records. Sorting both sides
    instead, as Spark does where it can't broadcast the versions, holds a task's records in memory.
    """
    star = copy(star)
    star.employee_history = star.employee_history.hint("shuffle_hash")
    pay = _reconcile_row("payroll", star.raw.payroll_records, "pay_date", star.fact_payroll_monthly, star,
                         star.dim_job_grade)
    return pay.unionByName(
        _reconcile_row("attendance", star.raw.attendance_records, "work_date", star.fact_attendance_daily, star))


def expected_snapshot_count(star: Star) -> DataFrame:
    """Employee-months the snapshot should hold, recomputed without the snapshot's joins.

    A master row hired before the first snapshot month counts every month;
    one hired later counts the month-ends from its hire month on.
    """
    first = star.options.snapshot_first_month
    months = star.options.snapshot_months
    hire = F.col("hire_date")
    idx = (F.year(hire) - first.year) * 12 + (F.month(hire) - first.month)
    n = F.greatest(F.lit(0), F.least(F.lit(months), F.lit(months) - F.greatest(idx, F.lit(0))))
    eligible = star.master.where(hire.isNotNull()).agg(F.sum(n).cast("long").alias("eligible_months"))
    snap = star.fact_headcount_snapshot.agg(F.count(F.lit(1))).scalar()
    return eligible.select(
        F.coalesce("eligible_months", F.lit(0)).cast("long").alias("eligible_months"),
        snap.cast("long").alias("snapshot_rows"),
    ).withColumn("difference", F.col("snapshot_rows") - F.col("eligible_months"))


# Declared keys ----------------------------------------------------------------

PRIMARY_KEYS = {
    "dim_date": "date_sk",
    "dim_department": "department_sk",
    "dim_job_grade": "job_grade_sk",
    "dim_employee": "employee_sk",
}

FOREIGN_KEYS = {
    "fact_payroll_monthly": {
        "employee_sk": "dim_employee", "department_sk": "dim_department",
        "date_sk": "dim_date", "job_grade_sk": "dim_job_grade",
    },
    "fact_attendance_daily": {
        "employee_sk": "dim_employee", "department_sk": "dim_department", "date_sk": "dim_date",
    },
    "fact_headcount_snapshot": {
        "employee_sk": "dim_employee", "department_sk": "dim_department",
        "date_sk": "dim_date", "job_grade_sk": "dim_job_grade",
    },
}


def _dimension(star: Star, name: str) -> DataFrame:
    return star.employee_history if name == "dim_employee" else getattr(star, name)


def primary_key_audit(star: Star) -> DataFrame:
    """Duplicate and NULL values of the four dimension keys (empty when all hold)."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        counts = _dimension(star, table).groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"))
        frames.append(
            counts.where(F.col(key).isNull() | (F.col("occurrences") > 1)).select(
                F.lit(table).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "occurrences",
            )
        )
    return _union(frames)


def foreign_key_audit(star: Star) -> DataFrame:
    """Orphan rows and values of the eleven fact-to-dimension keys, zeros included.

    Each fact is read once. Its rows are counted per key value first, so that only
    distinct values meet the dimensions.
    """
    values, known = [], []
    for fact, keys in FOREIGN_KEYS.items():
        columns = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("_value")) for c in keys])
        values.append(getattr(star, fact).select(F.lit(fact).alias("fact_table"), F.inline(columns)))
    for column, dimension in {c: d for keys in FOREIGN_KEYS.values() for c, d in keys.items()}.items():
        known.append(_dimension(star, dimension).select(
            F.lit(column).alias("key_column"), F.col(column).cast("long").alias("_value")).distinct())
    counts = _union(values).groupBy("fact_table", "key_column", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    orphans = counts.join(_union(known), ["key_column", "_value"], "left_anti").groupBy("fact_table", "key_column").agg(
        F.sum("_rows").alias("orphan_rows"), F.count("_value").alias("orphan_values"))
    declared = F.array(*[F.struct(F.lit(fact).alias("fact_table"), F.lit(c).alias("key_column"))
                         for fact, keys in FOREIGN_KEYS.items() for c in keys])
    every_key = star.dim_date.sparkSession.range(1).select(F.inline(declared))
    return every_key.join(orphans, ["fact_table", "key_column"], "left").na.fill(0)


# History invariants -------------------------------------------------------------

def history_integrity_audit(history: DataFrame) -> DataFrame:
    """(employee_id, problem) pairs breaking the history's invariants; empty when it holds."""
    w = Window.partitionBy("employee_id").orderBy("effective_start_date", "employee_sk")
    prev_end = F.lag("effective_end_date").over(w)
    start = F.col("effective_start_date")
    per_version = history.select(
        "employee_id",
        F.array(
            F.when(start > prev_end, F.lit("gap")),
            F.when(start < prev_end, F.lit("overlap")),
            F.when((F.col("effective_end_date") == F.lit(OPEN_END)) & ~F.col("is_current"),
                   F.lit("open_end_not_current")),
        ).alias("_p"),
    )
    version_problems = per_version.select("employee_id", F.explode("_p").alias("problem"))
    per_emp = history.groupBy("employee_id").agg(
        F.count(F.when(F.col("is_current"), F.lit(1))).alias("_cur"),
        F.min("effective_start_date").alias("_first"),
    )
    emp_problems = per_emp.select(
        "employee_id",
        F.explode(F.array(
            F.when(F.col("_cur") == 0, F.lit("no_current")),
            F.when(F.col("_cur") > 1, F.lit("many_current")),
            F.when(F.col("_first") != F.lit(BACKDATED_START), F.lit("first_not_backdated")),
        )).alias("problem"),
    )
    return version_problems.unionByName(emp_problems).where(F.col("problem").isNotNull()).distinct()


def staged_changes(accepted: DataFrame) -> DataFrame:
    """Each accepted (employee, load) with whether it is new or changes the current version."""
    staged = staged_versions(accepted)
    w = Window.partitionBy("employee_id").orderBy("_load")
    prev = F.lag(tracked_signature()).over(w)
    return staged.select(
        "employee_id",
        F.col("_load").alias("load_date"),
        prev.isNull().alias("is_new"),
        (prev.isNotNull() & (prev != tracked_signature())).alias("is_changed"),
    )


def scd2_load_audit(star: Star) -> DataFrame:
    """Per load: new, changed, unchanged and absent employees, and versions after it."""
    per_load = staged_changes(star.accepted).groupBy("load_date").agg(
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new_employees"),
        F.count(F.when(F.col("is_changed"), F.lit(1))).alias("changed_employees"),
        F.count(F.lit(1)).alias("_staged"),
    )
    # One row per load: cumulative counts over the (few) loads are cheap.
    upto = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    known_before = F.coalesce(F.sum("new_employees").over(before), F.lit(0))
    return per_load.select(
        "load_date",
        F.col("new_employees").cast("long").alias("new_employees"),
        F.col("changed_employees").cast("long").alias("changed_employees"),
        (F.col("_staged") - F.col("new_employees") - F.col("changed_employees"))
        .cast("long").alias("unchanged_employees"),
        (known_before - (F.col("_staged") - F.col("new_employees"))).cast("long")
        .alias("absent_employees"),
        F.sum(F.col("new_employees") + F.col("changed_employees")).over(upto).cast("long")
        .alias("versions_after"),
    )


# Record validation ----------------------------------------------------------------

def _known_ids(extracts: DataFrame) -> DataFrame:
    return (
        extracts.select(business_key("employee_id").alias("_known_id"))
        .where(F.col("_known_id").isNotNull()).distinct()
        .withColumn("_known", F.lit(True))
    )


def _with_known(df: DataFrame, extracts: DataFrame) -> DataFrame:
    ids = _known_ids(extracts)
    return df.join(ids, business_key("employee_id") == F.col("_known_id"), "left")


def _explode_reasons(df: DataFrame, keys: list[str], reasons: list[Column]) -> DataFrame:
    return (
        df.select(*keys, F.explode(F.array(*reasons)).alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def payroll_validation(
    payroll: DataFrame,
    extracts: DataFrame,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Failing payroll rows as distinct (payroll_id, load_date, reason)."""
    df = _with_known(payroll, extracts)
    amounts = ["monthly_salary_usd", "overtime_pay_usd", "deductions_usd", "net_pay_usd"]
    all_present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in amounts])
    expected_net = F.col("monthly_salary_usd") + F.col("overtime_pay_usd") - F.col("deductions_usd")
    period_ok = F.coalesce(F.col("pay_period") == F.date_format("pay_date", "yyyy-MM"), F.lit(False))
    reasons = [
        F.when(F.col("_known").isNull(), F.lit("unknown_employee")),
        F.when(F.col("overtime_hours").isNull() | F.col("overtime_pay_usd").isNull(),
               F.lit("missing_overtime")),
        F.when(all_present & (F.col("net_pay_usd") != expected_net), F.lit("net_mismatch")),
        F.when(~period_ok, F.lit("bad_period")),
        F.when((F.col("pay_date") > F.lit(calendar_end)) | (F.col("pay_date") < F.lit(calendar_start)),
               F.lit("date_outside_calendar")),
        F.when(F.col("job_grade").isNull(), F.lit("missing_grade")),
    ]
    return _explode_reasons(df, ["payroll_id", "load_date"], reasons)


ATTENDANCE_CODES = ["P", "WFH", "L", "H", "A"]
MAX_DAILY_HOURS = 24


def attendance_validation(attendance: DataFrame, extracts: DataFrame) -> DataFrame:
    """Failing attendance rows as distinct (attendance_id, reason)."""
    df = _with_known(attendance, extracts)
    code = business_key("attendance_code")
    hours = F.col("hours_worked")
    weekday_ok = F.coalesce(F.col("day_of_week") == F.date_format("work_date", "EEEE"), F.lit(False))
    reasons = [
        F.when(code.isNull() | ~code.isin(*ATTENDANCE_CODES), F.lit("bad_code")),
        F.when(hours.isNull() | (hours < 0) | (hours > MAX_DAILY_HOURS), F.lit("bad_hours")),
        F.when(F.dayofweek("work_date").isin(1, 7), F.lit("weekend")),
        F.when(~weekday_ok, F.lit("weekday_mismatch")),
        F.when(F.col("_known").isNull(), F.lit("unknown_employee")),
    ]
    return _explode_reasons(df, ["attendance_id"], reasons)


def late_arrival_report(payroll: DataFrame, attendance: DataFrame, lag_days: int = 7) -> DataFrame:
    """Rows loaded more than ``lag_days`` after their business date, by source and month."""
    def shaped(df: DataFrame, name: str, business_date: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("source"),
            F.year(business_date).alias("year"),
            F.month(business_date).alias("month"),
            F.datediff("load_date", business_date).alias("_lag"),
        )

    rows = shaped(payroll, "payroll", "pay_date").unionByName(
        shaped(attendance, "attendance", "work_date")
    )
    agg = rows.groupBy("source", "year", "month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col("_lag") > lag_days, F.lit(1))).alias("late_rows"),
        F.max("_lag").alias("max_lag_days"),
    )
    return agg.withColumn("late_share", ratio("late_rows", "total_rows"))
