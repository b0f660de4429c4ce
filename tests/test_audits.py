"""Each audit reports exactly the faults planted in small tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import D, attendance, attendance_row, extract_row, extracts, payroll, payroll_row
from peoplestar.operators.scd2 import BACKDATED_START, OPEN_END
from peoplestar.plans import audits, measures
from peoplestar.plans.star import Star, StarOptions
from peoplestar.sources.raw import RawTables
from peoplestar.sources.schemas import HOLIDAY

L1, L2 = D(2024, 1, 15), D(2024, 6, 30)


def star_of(spark, people: list[dict], pay: list[dict] = (), days: list[dict] = (), **options) -> Star:
    raw = RawTables(employee_extracts=extracts(spark, people), payroll_records=payroll(spark, list(pay)),
                    attendance_records=attendance(spark, list(days)), holiday_list=spark.createDataFrame([], HOLIDAY))
    return Star(spark, raw, StarOptions(**options))


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


PEOPLE = [
    extract_row("EMP1", L1),
    extract_row("EMP1", L2, department="Legal"),       # changes on L2, so two versions hold that day
    extract_row("EMP2", L2),
]


@pytest.mark.parametrize("bounds, twice", [("closed", 2), ("half_open", 0)])
def test_reconciliation_counts_lost_and_doubled_rows(spark, bounds, twice):
    pay = [
        payroll_row("PAY1", "EMP1", L2, L2),
        payroll_row("PAY1", "EMP1 ", L2, L2),                      # a repeat counts as a row of its own
        payroll_row("PAY2", "EMP2", L1, L1),
        payroll_row("PAY3", "EMP9", L1, L1),                       # nobody's
        payroll_row("PAY4", "EMP2", L1, L1, job_grade=None),
        payroll_row("PAY5", "EMP2", L1, L1, department="Unknown"),
    ]
    days = [attendance_row("ATT1", "EMP1", L1, L1), attendance_row("ATT2", None, L1, L1)]
    star = star_of(spark, PEOPLE, pay, days, bounds=bounds)
    assert rows(audits.reconcile_fact_counts(star)) == [
        ("attendance", 2, 1, 1, 0, -1), ("payroll", 6, 3 + twice, 3, twice, twice - 3)]


def test_reconciliation_of_empty_sources(spark):
    assert rows(audits.reconcile_fact_counts(star_of(spark, PEOPLE))) == [
        ("attendance", 0, 0, 0, 0, 0), ("payroll", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("bounds", ["closed", "half_open"])
def test_reconciliation_holds_no_keys_of_source_rows(spark, small_dir, bounds):
    report = audits.reconcile_fact_counts(Star.from_dir(spark, small_dir, bounds=bounds))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate(keys=[" in plan and not re.search(r"Aggregate\(keys=\[[^\]]*(pay|work)_date", plan)


def test_reconciliation_hashes_versions_instead_of_sorting_records(spark, small_dir):
    plan = audits.reconcile_fact_counts(Star.from_dir(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # two for each source: its fact, and the matches of its records
    assert plan.count("ShuffledHashJoin") == 4 and "SortMergeJoin" not in plan


def test_large_tables_are_read_once_per_count(spark, small_dir):
    def reads(report, table: str) -> int:
        return report(Star.from_dir(spark, small_dir))._jdf.queryExecution().executedPlan().toString().count(f"{table}.parquet")

    assert reads(audits.reconcile_fact_counts, "payroll_records") == 2
    assert reads(audits.reconcile_fact_counts, "attendance_records") == 2
    assert reads(measures.avg_salary_by_grade, "payroll_records") == 1
    assert reads(measures.salary_variance_vs_band, "payroll_records") == 1


def test_expected_snapshot_rows_show_people_the_snapshot_lost(spark):
    people = [
        extract_row("EMP1", L2, hire_date=D(2020, 1, 1)),          # 12 month-ends
        extract_row("EMP2", L2, hire_date=D(2024, 11, 30)),        # 2: the hire date is a month-end itself
        extract_row("EMP3", L2, hire_date=D(2025, 1, 1)),          # none
        extract_row("EMP4", L2, hire_date=None),
    ]
    star = star_of(spark, people)
    assert rows(audits.expected_snapshot_count(star)) == [(14, 14, 0)]
    star.fact_headcount_snapshot = star.fact_headcount_snapshot.where("date_sk <> 20241231")
    assert rows(audits.expected_snapshot_count(star)) == [(14, 12, -2)]


def test_primary_keys_that_repeat_or_are_missing(spark):
    star = star_of(spark, PEOPLE)
    assert rows(audits.primary_key_audit(star)) == []
    star.dim_date = star.dim_date.unionByName(star.dim_date.where("date_sk = 20240229"))
    nameless = star.dim_department.limit(1).withColumn("department_sk", F.lit(None).cast("int"))
    star.dim_department = star.dim_department.unionByName(nameless)
    assert rows(audits.primary_key_audit(star)) == [("dim_date", "20240229", 2), ("dim_department", None, 1)]


def test_foreign_keys_without_a_dimension_row(spark):
    far = D(2031, 1, 31)
    pay = [payroll_row("PAY1", "EMP2", L1, L1)] + [payroll_row(f"PAY{i}", "EMP2", far, far) for i in (2, 3)]
    star = star_of(spark, PEOPLE, pay, [attendance_row("ATT1", "EMP1", L1, L1)])
    keyless = star.fact_attendance_daily.withColumn("department_sk", F.lit(None).cast("int"))
    star.fact_attendance_daily = star.fact_attendance_daily.unionByName(keyless)
    found = rows(audits.foreign_key_audit(star))
    assert len(found) == 11
    assert [r for r in found if r[2] or r[3]] == [
        ("fact_attendance_daily", "department_sk", 1, 0), ("fact_payroll_monthly", "date_sk", 2, 1)]


def test_every_broken_history_rule_is_named(spark):
    first, end, later = BACKDATED_START, L1, L2
    versions = [
        ("right", 1, first, end, False), ("right", 2, end, OPEN_END, True),
        ("gap", 3, first, end, False), ("gap", 4, later, OPEN_END, True),
        ("overlap", 5, first, later, False), ("overlap", 6, end, OPEN_END, True),
        ("ended", 7, first, end, False),
        ("twice", 8, first, end, True), ("twice", 9, end, OPEN_END, True),
        ("open", 10, first, OPEN_END, False),
        ("late", 11, end, OPEN_END, True),
    ]
    history = spark.createDataFrame(
        versions, "employee_id string, employee_sk int, effective_start_date date, effective_end_date date, is_current boolean")
    assert rows(audits.history_integrity_audit(history)) == [
        ("ended", "no_current"), ("gap", "gap"), ("late", "first_not_backdated"), ("open", "no_current"),
        ("open", "open_end_not_current"), ("overlap", "overlap"), ("twice", "many_current")]


def test_load_audit_counts_new_changed_and_absent_people(spark):
    people = PEOPLE + [extract_row("EMP3", L1), extract_row("EMP4", L1), extract_row("EMP4", L2)]
    assert rows(audits.scd2_load_audit(star_of(spark, people))) == [(L1, 3, 0, 0, 0, 3), (L2, 1, 1, 1, 1, 5)]


def test_every_fault_of_a_payroll_record_is_named(spark):
    far = D(2031, 1, 31)
    pay = [
        payroll_row("right", "EMP1", L1, L1),
        payroll_row("nobody", "EMP9", L1, L1),
        payroll_row("overtime", "EMP1", L1, L1, overtime_pay_usd=None),
        payroll_row("net", "EMP1", L1, L1, net_pay_usd=Decimal("951.00")),
        payroll_row("period", "EMP1", L1, L1, pay_period="202401"),
        payroll_row("date", "EMP1", far, far),
        payroll_row("grade", "EMP1", L1, L1, job_grade=None),
    ]
    found = {(r.payroll_id, r.reason)
             for r in audits.payroll_validation(payroll(spark, pay), extracts(spark, PEOPLE)).collect()}
    assert found == {("nobody", "unknown_employee"), ("overtime", "missing_overtime"), ("net", "net_mismatch"),
                     ("period", "bad_period"), ("date", "date_outside_calendar"), ("grade", "missing_grade")}


def test_every_fault_of_an_attendance_record_is_named(spark):
    saturday = L1 + dt.timedelta(days=5)
    days = [
        attendance_row("right", "EMP1", L1, L1),
        attendance_row("code", "EMP1", L1, L1, attendance_code="a"),
        attendance_row("hours", "EMP1", L1, L1, hours_worked=Decimal("24.01")),
        attendance_row("weekend", "EMP1", saturday, saturday),
        attendance_row("name", "EMP1", L1, L1, day_of_week="Mon"),
        attendance_row("nobody", None, L1, L1),
    ]
    found = {(r.attendance_id, r.reason)
             for r in audits.attendance_validation(attendance(spark, days), extracts(spark, PEOPLE)).collect()}
    assert found == {("code", "bad_code"), ("hours", "bad_hours"), ("weekend", "weekend"), ("name", "weekday_mismatch"),
                     ("nobody", "unknown_employee")}
