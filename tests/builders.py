"""Small hand-built input rows for tests. All names and ids are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from peoplestar.sources.schemas import (
    ATTENDANCE_RECORD,
    EMPLOYEE_EXTRACT,
    PAYROLL_RECORD,
)

D = dt.date


def _rows(schema, rows: list[dict]) -> list[tuple]:
    names = schema.fieldNames()
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return [tuple(r.get(n) for n in names) for r in rows]


def extract_row(emp: str, load: dt.date, **kw) -> dict:
    base = {
        "employee_id": emp,
        "first_name": "Ann",
        "last_name": "Example",
        "department": "Risk",
        "job_grade": "G4",
        "region": "Europe",
        "manager_id": "EMP000000009",
        "hire_date": D(2020, 1, 1),
        "status": "Active",
        "base_salary_usd": Decimal("50000.00"),
        "load_date": load,
    }
    base.update(kw)
    return base


def extracts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows(EMPLOYEE_EXTRACT, rows), EMPLOYEE_EXTRACT)


def payroll_row(pid: str, emp: str, pay_date: dt.date, load: dt.date, **kw) -> dict:
    base = {
        "payroll_id": pid,
        "employee_id": emp,
        "pay_period": pay_date.strftime("%Y-%m"),
        "pay_date": pay_date,
        "department": "Risk",
        "region": "Europe",
        "job_grade": "G4",
        "monthly_salary_usd": Decimal("1000.00"),
        "overtime_hours": Decimal("1.00"),
        "overtime_pay_usd": Decimal("50.00"),
        "deductions_usd": Decimal("100.00"),
        "net_pay_usd": Decimal("950.00"),
        "payroll_status": "Paid",
        "load_date": load,
    }
    base.update(kw)
    return base


def payroll(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows(PAYROLL_RECORD, rows), PAYROLL_RECORD)


def attendance_row(aid: str, emp: str, day: dt.date, load: dt.date, **kw) -> dict:
    base = {
        "attendance_id": aid,
        "employee_id": emp,
        "work_date": day,
        "day_of_week": day.strftime("%A"),
        "month_name": day.strftime("%B"),
        "attendance_code": "P",
        "hours_worked": Decimal("8.00"),
        "department": "Risk",
        "region": "Europe",
        "load_date": load,
    }
    base.update(kw)
    return base


def attendance(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_rows(ATTENDANCE_RECORD, rows), ATTENDANCE_RECORD)
