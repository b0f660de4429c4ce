"""Hand-worked cases of the reports on people and of comparisons over time. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import attendance, attendance_row, extract_row, extracts, payroll, payroll_row
from peoplestar.plans import people, semantic
from peoplestar.plans.measures import measure_time_comparison
from peoplestar.plans.star import Star
from peoplestar.sources.raw import RawTables
from peoplestar.sources.schemas import HOLIDAY

D = dt.date
LOAD = D(2023, 12, 1)


def star(spark, employees=(), pay=(), days=()) -> Star:
    return Star(spark, RawTables(extracts(spark, list(employees)), payroll(spark, list(pay)), attendance(spark, list(days)),
                                 spark.createDataFrame([], HOLIDAY)))


def lines(spark, managers: dict) -> dict:
    master = extracts(spark, [extract_row(e, LOAD, manager_id=m) for e, m in managers.items()])
    return {r.employee_id: tuple(r)[1:] for r in people.reporting_lines(master).collect()}


def test_lines_with_circles_strangers_and_oneself(spark):
    got = lines(spark, {"a": None, "b": "a ", "c": "b", "d": "b", "own": "own", "lost": "nobody", "x": "y", "y": "x", "under": "x"})
    assert got == {"a": (None, False, 0, "a", 3), "b": ("a", False, 1, "a", 2), "c": ("b", False, 2, "a", 0), "d": ("b", False, 2, "a", 0),
                   "own": (None, False, 0, "own", 0), "lost": (None, False, 0, "lost", 0),
                   "x": ("y", True, None, None, None), "y": ("x", True, None, None, None), "under": ("x", True, None, None, None)}


def test_a_line_of_a_thousand_levels_takes_ten_rounds(spark, monkeypatch):
    rounds = []
    stored = people.stored
    monkeypatch.setattr(people, "stored", lambda *a: rounds.append(1) or stored(*a))
    got = lines(spark, {f"e{i}": f"e{i - 1}" if i else None for i in range(1000)})
    assert got["e999"] == ("e998", False, 999, "e0", 0) and got["e0"][-1] == 999
    assert len(rounds) == 11


def test_spells_run_over_weekends_and_end_at_presence(spark):
    codes = {D(2024, 7, 4): "A", D(2024, 7, 5): "A ", D(2024, 7, 8): "A", D(2024, 7, 9): "P", D(2024, 7, 10): "A", D(2024, 7, 11): "a", D(2024, 7, 12): None}
    rows = [attendance_row(f"T{d}", "E1 ", d, d, attendance_code=c) for d, c in codes.items()]
    rows += [rows[0], attendance_row("T", "E1", D(2024, 7, 10), D(2024, 7, 10), attendance_code="H"), attendance_row("U", "E2", LOAD, LOAD)]
    # on 10 July there is also a half day, so that date isn't absent
    assert [tuple(r) for r in people.absence_spells(attendance(spark, rows)).collect()] == [("E1", 3, 1, 3, D(2024, 7, 8), 3)]


def test_months_with_only_pay_or_only_attendance_stay(spark):
    day = D(2024, 3, 4)
    pay = [payroll_row("P1", "E1", D(2024, 2, 29), D(2024, 3, 1)), payroll_row("P1", "E1", D(2024, 2, 29), D(2024, 4, 1), net_pay_usd=Decimal("7.00")),
           payroll_row("P2", "stranger", D(2024, 2, 25), D(2024, 3, 1), overtime_pay_usd=None)]
    days = [attendance_row("T1", "E1", day, day), attendance_row("T1", "E1", day, day), attendance_row("T2", "E1", day, day, attendance_code="A")]
    got = {(r.employee_id, r.month_end.month): r for r in people.employee_month_mart(star(spark, [extract_row("E1", LOAD)], pay, days)).collect()}
    assert set(got) == {("E1", 2), ("E1", 3), ("stranger", 2)}
    assert got["E1", 2].net_pay == 7 and got["E1", 2].pay_records == 1 and got["E1", 2].attendance_days == 0 and got["E1", 2].hours_worked is None
    assert got["E1", 3].attendance_days == 1 and got["E1", 3].absent_days == 0 and got["E1", 3].hours_worked == 16 and got["E1", 3].base_pay is None
    assert got["stranger", 2].overtime_pay is None and got["stranger", 2].department_id is None


def test_headcount_by_each_attribute(spark):
    rows = [extract_row("E1", LOAD, gender="Female "), extract_row("E2", LOAD, gender=None, region="Asia"),
            extract_row("E3", LOAD, gender="", termination_date=D(2024, 12, 5))]
    got = {(r.dimension, r.value): tuple(r)[3:] for r in
           people.headcount_by_dimension(star(spark, rows)).where("snapshot_date = '2024-12-31'").collect()}
    assert got["gender", "Female"] == (1, None, None) and got["gender", None] == (1, None, None) and got["gender", ""] == (None, 1, None)
    assert got["location", "Europe"] == (1, 1, 1.0) and got["location", "Asia"] == (1, None, None)
    assert got["grade", "G4"] == (2, 1, 0.5) and got["age_band", None] == (2, 1, 0.5)


def test_retention_counts_only_years_that_people_could_reach(spark):
    load = D(2024, 2, 28)
    rows = [extract_row("leap", load, hire_date=D(2020, 2, 29), termination_date=D(2021, 2, 28)), extract_row("stays", load, hire_date=D(2020, 2, 28)),
            extract_row("late", load, hire_date=D(2023, 6, 1)), extract_row("ahead", load, hire_date=D(2024, 3, 1)), extract_row("none", load, hire_date=None)]
    got = {tuple(r)[:2]: tuple(r)[2:4] for r in people.hire_cohort_retention(extracts(spark, rows)).collect()}
    # the leap-day anniversary of 2024 is the 29th, a day after the extract
    assert got == {(2020, 0): (2, 2), (2020, 1): (2, 1), (2020, 2): (2, 1), (2020, 3): (2, 1), (2020, 4): (1, 1), (2023, 0): (1, 1)}


@pytest.fixture(scope="module")
def leavers(spark) -> Star:
    """Three people; one leaves in March and one in November 2024. Pay in December 2023, 2024 and January 2025."""
    rows = [extract_row("E1", LOAD), extract_row("E2", LOAD, termination_date=D(2024, 3, 10)), extract_row("E3", LOAD, termination_date=D(2024, 11, 10))]
    pay = [payroll_row(f"P{i}", "E1", d, d, monthly_salary_usd=Decimal(s), overtime_pay_usd=Decimal(0))
           for i, (d, s) in enumerate([(D(2023, 12, 31), 100), (D(2024, 12, 31), 150), (D(2025, 1, 31), 60)])]
    return star(spark, rows, pay)


def test_all_measures_against_last_month_and_last_year(leavers):
    got = {(r.measure, r.month_end): tuple(r)[3:] for r in measure_time_comparison(leavers).collect()}
    assert got["terminations", D(2024, 4, 30)] == (None, 1, -1, -1, None, None, None)
    assert got["total_payroll_cost", D(2024, 12, 31)] == (150, None, 150, None, 100, 50, 0.5)
    assert got["total_payroll_cost", D(2025, 1, 31)] == (60, 150, -90, -0.6, None, 60, None)
    # from November 2024 to February 2025 both leavers are in the window; in March 2025 the first one drops out
    assert [got["rolling_terminations", d][0] for d in (D(2024, 10, 31), D(2024, 11, 30), D(2025, 2, 28), D(2025, 3, 31))] == [1, 2, 2, 1]
    assert got["ytd_terminations", D(2025, 1, 31)][:2] == (None, 2)
    assert got["rolling_avg_headcount", D(2024, 3, 31)][0] == pytest.approx((3 + 3 + 2) / 3)
    assert got["rolling_terminations", D(2025, 11, 30)][4] == 2


def test_general_comparisons_of_rolling_measures_and_years(leavers):
    def values(df) -> dict:
        return {r.period: r[-1] for r in df.collect()}

    rolling = values(semantic.current_period(semantic.rolling_terminations, leavers))
    assert rolling[D(2024, 10, 1)] == 1 and rolling[D(2025, 3, 1)] == 1
    assert values(semantic.prior_month(semantic.rolling_terminations, leavers))[D(2025, 3, 1)] == 2
    assert values(semantic.prior_year(semantic.rolling_terminations, leavers))[D(2025, 12, 1)] == 2
    cost = semantic.total_payroll_cost
    assert values(semantic.prior_year(cost, leavers, grain="year")) == {D(2023, 1, 1): None, D(2024, 1, 1): 100, D(2025, 1, 1): 150, D(2026, 1, 1): 60}
    # the month before a year is its last December, not the year before
    assert values(semantic.mom_change(cost, leavers, grain="year"))[D(2025, 1, 1)] == 60 - 150
    for measure in (semantic.attrition_count, semantic.pay_equity_gap):
        with pytest.raises(ValueError, match="no date"):
            semantic.current_period(measure, leavers)
