"""Fact loads: monthly payroll, daily attendance and month-end headcount snapshots.

Every fact row is resolved to the employee version in force on its business
date (:func:`~peoplestar.operators.scd2.asof_join`) and to the department and
grade dimensions by trimmed text key. Rows without a match are dropped, as the
warehouse's inner joins do; :mod:`peoplestar.plans.audits` reports them. How
large dimensions may be is left to Spark (see :mod:`peoplestar.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import business_key, date_key
from peoplestar.operators.joins import lookup
from peoplestar.operators.scd2 import asof_join, in_force_on
from peoplestar.sources.schemas import FACT_ATTENDANCE, FACT_HEADCOUNT, FACT_PAYROLL, MONEY


def payroll_fact(
    payroll: DataFrame,
    history: DataFrame,
    departments: DataFrame,
    grades: DataFrame,
    bounds: str = "closed",
) -> DataFrame:
    """Resolve every payroll record (repeats and corrections included) into the fact.

    ``gross_pay`` is base pay plus overtime, NULL when overtime is NULL;
    ``bonus`` is not supplied by payroll and stays NULL.
    """
    rows = payroll.select(
        business_key("employee_id").alias("_eid"),
        "pay_date",
        business_key("department").alias("_dept"),
        business_key("job_grade").alias("_grade"),
        "monthly_salary_usd",
        "overtime_pay_usd",
        "deductions_usd",
        "net_pay_usd",
    )
    resolved = asof_join(rows, history, "_eid", "pay_date", bounds)
    resolved = lookup(resolved, departments, "_dept", "department_id", "department_sk")
    resolved = lookup(resolved, grades, "_grade", "job_grade_id", "job_grade_sk")
    return payroll_fact_rows(resolved)


def payroll_fact_rows(resolved: DataFrame, *more: str) -> DataFrame:
    """Payroll records with their three dimension keys, in the fact's columns, and ``more`` columns as they are."""
    return resolved.select(
        "employee_sk",
        "department_sk",
        date_key("pay_date").alias("date_sk"),
        "job_grade_sk",
        F.col("monthly_salary_usd").alias("base_pay"),
        F.lit(None).cast(MONEY).alias("bonus"),
        F.col("overtime_pay_usd").alias("overtime_pay"),
        F.col("deductions_usd").alias("deductions"),
        (F.col("monthly_salary_usd") + F.col("overtime_pay_usd")).cast(MONEY).alias("gross_pay"),
        F.col("net_pay_usd").alias("net_pay"),
        *more,
    ).select(*FACT_PAYROLL.fieldNames(), *more)


def attendance_fact(
    attendance: DataFrame,
    history: DataFrame,
    departments: DataFrame,
    bounds: str = "closed",
) -> DataFrame:
    """Resolve every attendance record into the daily fact.

    ``is_absent`` is true only for the code ``A`` (trailing spaces ignored);
    ``leave_type`` is ``On Leave`` for the code ``L``; lateness is not
    recorded by the source, so ``is_late`` is always false.
    """
    rows = attendance.select(
        business_key("employee_id").alias("_eid"),
        "work_date",
        business_key("department").alias("_dept"),
        "hours_worked",
        "attendance_code",
    )
    resolved = asof_join(rows, history, "_eid", "work_date", bounds)
    return attendance_fact_rows(lookup(resolved, departments, "_dept", "department_id", "department_sk"))


def attendance_fact_rows(resolved: DataFrame, *more: str) -> DataFrame:
    """Attendance records with their two dimension keys, in the fact's columns, and ``more`` columns as they are."""
    code = business_key("attendance_code")
    return resolved.select(
        "employee_sk",
        "department_sk",
        date_key("work_date").alias("date_sk"),
        "hours_worked",
        F.coalesce(code == "A", F.lit(False)).alias("is_absent"),
        F.lit(False).alias("is_late"),
        F.when(code == "L", F.lit("On Leave")).alias("leave_type"),
        *more,
    ).select(*FACT_ATTENDANCE.fieldNames(), *more)


def match_records(
    records: DataFrame,
    date_col: str,
    history: DataFrame,
    departments: DataFrame,
    grades: DataFrame | None = None,
    bounds: str = "closed",
) -> DataFrame:
    """Every record with its dimension keys; those that give no fact row stay, without ``employee_sk``.

    A record has one row for each employee version that it matches. Departments and
    grades are looked up first, so that a record lacking one of them matches no
    version and has a single row.
    """
    dims = [(departments, "department", "department_id", "department_sk")]
    if grades is not None:
        dims.append((grades, "job_grade", "job_grade_id", "job_grade_sk"))
    rows, known = records, F.lit(True)
    for dim, col, dim_id, dim_sk in dims:
        ids = dim.select(F.col(dim_id).alias(f"_{dim_id}"), dim_sk)
        rows = rows.join(ids, business_key(col) == F.col(f"_{dim_id}"), "left").drop(f"_{dim_id}")
        known = known & F.col(dim_sk).isNotNull()
    versions = history.select(F.col("employee_id").alias("_eid"), "employee_sk", "effective_start_date", "effective_end_date")
    in_force = known & in_force_on(date_col, "effective_start_date", "effective_end_date", bounds)
    return rows.join(versions, (business_key("employee_id") == F.col("_eid")) & in_force, "left").drop(
        "_eid", "effective_start_date", "effective_end_date")


def eligible_employee_months(master: DataFrame, month_ends: DataFrame) -> DataFrame:
    """Master rows paired with each snapshot date on or after the hire date.

    ``month_ends`` is a handful of dates (one per reported month), so it is
    broadcast and the pairing is a nested-loop join over that tiny side.
    """
    m = master.where(F.col("hire_date").isNotNull())
    return m.join(F.broadcast(month_ends), F.col("hire_date") <= F.col("snapshot_date"))


def headcount_snapshot_fact(
    master: DataFrame,
    history: DataFrame,
    departments: DataFrame,
    grades: DataFrame,
    month_ends: DataFrame,
    bounds: str = "closed",
) -> DataFrame:
    """One row per master employee per snapshot date on or after hire.

    Department and grade come from the master's current values, even for
    past months. Leavers stay in later months as inactive rows.
    """
    s = F.col("snapshot_date")
    term = F.col("termination_date")
    hire = F.col("hire_date")

    def same_month(d):
        return (F.year(d) == F.year(s)) & (F.month(d) == F.month(s))

    rows = eligible_employee_months(master, month_ends).select(
        business_key("employee_id").alias("_eid"),
        s,
        business_key("department").alias("_dept"),
        business_key("job_grade").alias("_grade"),
        (term.isNull() | (term > s)).alias("is_active"),
        same_month(hire).alias("is_new_hire"),
        F.coalesce(same_month(term), F.lit(False)).alias("is_termination"),
        F.datediff(s, hire).alias("tenure_days"),
    )
    resolved = asof_join(rows, history, "_eid", "snapshot_date", bounds)
    resolved = lookup(resolved, departments, "_dept", "department_id", "department_sk")
    resolved = lookup(resolved, grades, "_grade", "job_grade_id", "job_grade_sk")
    return resolved.select(
        "employee_sk",
        "department_sk",
        date_key("snapshot_date").alias("date_sk"),
        "job_grade_sk",
        "is_active",
        "is_new_hire",
        "is_termination",
        "tenure_days",
    ).select(*FACT_HEADCOUNT.fieldNames())
