"""Hand-worked cases of changes between extracts, pay and attendance checks, like-for-like pay and erasure. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from builders import attendance, attendance_row, extract_row, extracts, payroll, payroll_row
from peoplestar.plans.changes import change_log, record_changes
from peoplestar.plans.employment import missing_attendance_days, payroll_employment_check
from peoplestar.plans.pay_gap import like_for_like_pay_gap
from peoplestar.plans.star import Star
from peoplestar.sources.raw import RawTables
from peoplestar.sources.schemas import HOLIDAY

D = dt.date
LOAD = D(2024, 4, 15)


def star(spark, employees=(), pay=(), days=(), holidays=()) -> Star:
    return Star(spark, RawTables(extracts(spark, list(employees)), payroll(spark, list(pay)), attendance(spark, list(days)),
                                 spark.createDataFrame(list(holidays), HOLIDAY)))


def test_changes_are_logged_once(spark, scratch):
    rows = [extract_row("E1", D(2024, 1, 1), bonus_pct=Decimal("0.05"), email=""),
            extract_row("E1 ", D(2024, 2, 1), bonus_pct=Decimal("0.05"), email=None, first_name="Ann  "),
            extract_row("E1", D(2024, 4, 1), bonus_pct=None, hire_date=D(2020, 1, 2), first_name="ann"), extract_row("E2", D(2024, 4, 1))]
    accepted = star(spark, rows).accepted
    expected = {("E1", D(2024, 2, 1), "email", D(2024, 1, 1), "", None), ("E1", D(2024, 4, 1), "first_name", D(2024, 2, 1), "Ann", "ann"),
                ("E1", D(2024, 4, 1), "bonus_pct", D(2024, 2, 1), "0.0500", None),
                ("E1", D(2024, 4, 1), "hire_date", D(2024, 2, 1), "2020-01-01", "2020-01-02")}
    assert sorted(map(str, map(tuple, record_changes(change_log(spark, scratch), accepted).collect()))) == sorted(map(str, expected))
    assert record_changes(change_log(spark, scratch), accepted).count() == 4
    assert record_changes(change_log(spark, os.path.join(scratch, "none")), accepted.limit(0)).count() == 0


def test_pay_without_work_and_work_without_pay(spark):
    people = [extract_row("new", LOAD, hire_date=D(2024, 3, 31)), extract_row("left", D(2024, 1, 1), termination_date=D(2024, 2, 1)),
              extract_row("undated", LOAD, hire_date=None)]
    pay = [payroll_row("P1", "new ", D(2024, 2, 29), LOAD), payroll_row("P2", "new", D(2024, 2, 1), LOAD, net_pay_usd=None),
           payroll_row("P3", "left", D(2024, 3, 1), LOAD, net_pay_usd=None), payroll_row("P4", "stranger", D(2024, 1, 31), LOAD),
           payroll_row("P5", "left", D(2024, 1, 31), D(2024, 1, 31)), payroll_row("P5", "left", D(2024, 1, 31), LOAD)]
    got = {tuple(r) for r in payroll_employment_check(star(spark, people, pay)).collect()}
    # April isn't over when the latest extract is taken
    assert got == {("new", D(2024, 2, 29), "before_hire", 2, Decimal("950.00")), ("new", D(2024, 3, 31), "no_pay", 0, None),
                   ("left", D(2024, 3, 31), "after_leaving", 1, None), ("left", D(2024, 2, 29), "no_pay", 0, None),
                   ("stranger", D(2024, 1, 31), "unknown_employee", 1, Decimal("950.00"))}
    assert payroll_employment_check(star(spark, people)).count() == 0


def test_missing_days_follow_employment_weekends_and_own_holidays(spark):
    people = [extract_row("us", LOAD, country="United States ", hire_date=D(2024, 1, 30), termination_date=D(2024, 2, 5)),
              extract_row("uk", LOAD, country="United Kingdom", hire_date=D(2024, 2, 1)), extract_row("undated", LOAD, hire_date=None),
              extract_row("gone", LOAD, termination_date=D(2024, 1, 28))]
    # the table runs from Monday 29 January to Tuesday 6 February
    days = [attendance_row(f"T{i}", e, d, d) for i, (e, d) in enumerate([
        ("us", D(2024, 1, 31)), ("us ", D(2024, 1, 31)), ("us", D(2024, 2, 2)), ("us", D(2024, 2, 3)), ("uk", D(2024, 2, 1)), ("uk", D(2024, 2, 2)),
        ("uk", D(2024, 2, 5)), ("uk", D(2024, 2, 6)), ("x", D(2024, 1, 29))])]
    got = {tuple(r) for r in missing_attendance_days(star(spark, people, days=days, holidays=[(D(2024, 2, 1), True, False, "Day")])).collect()}
    assert got == {("us", D(2024, 1, 31), 2, 1, 1, D(2024, 1, 30)), ("us", D(2024, 2, 29), 2, 1, 1, D(2024, 2, 5)),
                   ("uk", D(2024, 2, 29), 4, 4, 0, None)}
    assert missing_attendance_days(star(spark, people)).count() == 0


def test_expected_pay_equals_a_regression_over_all_people(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        department, region = ["Risk", "Risk ", "Tax", "IT"][i % 4], [None, "Asia", ""][rng.integers(3)]
        # everybody in IT sits in one region that nobody else has
        rows.append(extract_row(f"E{i}", LOAD, department=department, region="Moon" if department == "IT" else region, job_grade=f"G{rng.integers(4)}",
                                gender=["F", "M", None][rng.integers(3)], years_of_service=Decimal(int(rng.integers(300))) / 10,
                                base_salary_usd=Decimal(int(rng.integers(30_000, 90_000)))))
    ignored = [extract_row("left", LOAD, termination_date=LOAD, years_of_service=Decimal(1)), extract_row("unknown", LOAD),
               extract_row("unpaid", LOAD, base_salary_usd=Decimal(0), years_of_service=Decimal(1))]
    keys = [((r["department"].rstrip(), r["gender"]), r["job_grade"], r["region"]) for r in rows]
    design = np.column_stack([[float(r["years_of_service"]) for r in rows]] + [
        [float(value == level) for value in column]
        for column in ([k[0][0] for k in keys], [k[1] for k in keys], [k[2] for k in keys]) for level in set(column)])
    pay = np.array([float(r["base_salary_usd"]) for r in rows])
    fitted = design @ np.linalg.lstsq(design, pay)[0]
    got = {(r.department_id, r.gender): tuple(r)[2:] for r in like_for_like_pay_gap(extracts(spark, rows + ignored)).collect()}
    assert set(got) == {k[0] for k in keys}
    for group, values in got.items():
        own = np.array([k[0] == group for k in keys])
        assert values == pytest.approx((own.sum(), pay[own].mean(), fitted[own].mean(), pay[own].mean() / fitted[own].mean()), rel=1e-9)
    assert like_for_like_pay_gap(extracts(spark, ignored)).count() == 0


def _texts(folder: str) -> bytes:
    """All bytes of the files below a folder; Parquet is written without compression in this test."""
    return b"".join(open(os.path.join(at, f), "rb").read() for at, _, files in os.walk(folder) for f in files)
