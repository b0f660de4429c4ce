"""The sliceable measures agree with the fixed-shape jobs and with hand-worked cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import D, extract_row, extracts, payroll, payroll_row
from peoplestar.plans import measures, semantic
from peoplestar.plans.star import Star
from peoplestar.sources.raw import RawTables
from peoplestar.sources.schemas import ATTENDANCE_RECORD, HOLIDAY


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))


def _assert_same(left, right, keys, cols):
    lrows = {tuple(r[k] for k in keys): r for r in left.collect()}
    rrows = {tuple(r[k] for k in keys): r for r in right.collect()}
    assert lrows.keys() == rrows.keys()
    for k, r in lrows.items():
        for c in cols:
            assert _close(r[c], rrows[k][c]), (k, c, r[c], rrows[k][c])


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return Star.from_dir(spark, small_dir)


def test_headcount_table_matches_headcount_measures(star):
    generic = semantic.headcount_table(star, ["department_name", "date"]).withColumnRenamed(
        "date", "snapshot_date")
    fixed = measures.headcount_measures(star)
    _assert_same(generic, fixed, ["department_name", "snapshot_date"],
                 ["active_headcount", "new_hires", "terminations", "avg_tenure_years",
                  "avg_tenure_days", "net_headcount_change", "attrition_rate"])


def test_rolling_table_matches_rolling_measures(star):
    _assert_same(semantic.rolling_table(star), measures.rolling_attrition_measures(star),
                 ["month_end"], ["rolling_avg_headcount", "rolling_terminations",
                                 "rolling_attrition_rate", "ytd_terminations"])


def test_payroll_table_matches_payroll_measures(star):
    generic = semantic.payroll_table(star, ["department_name", "period_month"])
    fixed = measures.payroll_measures(star).withColumn(
        "period_month", F.make_date("pay_year", "pay_month", F.lit(1)))
    _assert_same(generic, fixed, ["department_name", "period_month"],
                 semantic.PAYROLL_MEASURES)


def test_month_over_month_matches_headcount_mom(star):
    generic = semantic.period_comparison(
        semantic.active_headcount, star, ["department_name"], lag="month"
    ).withColumn("month_end", F.last_day("period"))
    fixed = measures.headcount_mom(star)
    _assert_same(generic.withColumnRenamed("change", "mom_change"), fixed,
                 ["department_name", "month_end"], ["current_value", "mom_change"])


def test_pay_equity_gap_matches_department_job(star):
    _assert_same(semantic.pay_equity_gap(star, ["department_id", "gender"]),
                 measures.pay_equity_gap(star), ["department_id", "gender"], ["pay_equity_gap"])


def _tiny_star(spark, employees, pay):
    empty_att = spark.createDataFrame([], ATTENDANCE_RECORD)
    holidays = spark.createDataFrame([], HOLIDAY)
    return Star(spark, RawTables(extracts(spark, employees), payroll(spark, pay), empty_att, holidays))


def test_avg_salary_by_grade_denominators(spark):
    load = D(2024, 1, 15)
    # Made-up employees: two G1 paid 100 each and one G2 paid 400 in one month.
    employees = [extract_row("E1", load, job_grade="G1"), extract_row("E2", load, job_grade="G1"),
                 extract_row("E3", load, job_grade="G2")]
    pay_date, pay_load = D(2024, 2, 29), D(2024, 3, 1)
    zero = Decimal("0.00")
    pay = [payroll_row(f"P{i}", e, pay_date, pay_load, job_grade=g, monthly_salary_usd=Decimal(v),
                       overtime_pay_usd=zero)
           for i, (e, g, v) in enumerate([("E1", "G1", "100.00"), ("E2", "G1", "100.00"),
                                          ("E3", "G2", "400.00")])]
    star = _tiny_star(spark, employees, pay)
    by_grade = {r.grade_name: r.avg_salary_by_grade
                for r in semantic.avg_salary_by_grade(star, ["grade_name"]).collect()}
    assert by_grade == {"G1": 100.0, "G2": 400.0}
    assert semantic.avg_salary_by_grade(star).first()[0] == 100.0
    assert semantic.avg_salary_by_grade(star, per_grade_denominator=True).first()[0] == 250.0
    assert semantic.avg_payroll_per_employee(star).first()[0] == 200.0


def test_band_midpoint_covers_grades_nobody_was_paid_in(spark):
    load = D(2024, 1, 15)
    # Made-up employees: G1 has a band around 100, G2 around 300; only E1 is paid.
    employees = [extract_row("E1", load, job_grade="G1", base_salary_usd=Decimal("100.00")),
                 extract_row("E2", load, job_grade="G2", base_salary_usd=Decimal("300.00"))]
    pay = [payroll_row("P1", "E1", D(2024, 2, 29), D(2024, 3, 1), job_grade="G1",
                       monthly_salary_usd=Decimal("100.00"), overtime_pay_usd=Decimal("0.00"))]
    star = _tiny_star(spark, employees, pay)
    assert _close(semantic.salary_variance_vs_band(star).first()[0], -0.5)
    by_department = semantic.salary_variance_vs_band(star, ["department_name"]).collect()
    assert [round(r.salary_variance_vs_band, 9) for r in by_department] == [-0.5]
    by_grade = {r.grade_name: r.salary_variance_vs_band
                for r in semantic.salary_variance_vs_band(star, ["grade_name"]).collect()}
    assert by_grade == {"G1": 0.0}
    assert semantic.salary_variance_vs_band(star, grades=F.col("grade_name") == "G1").first()[0] == 0.0


def test_signed_headcount_is_negative_only_where_men_are_selected(spark):
    load = D(2023, 12, 1)
    # Made-up employees: one department of men only, one mixed.
    rows = [extract_row("M1", load, gender="Male", department="Depot"),
            extract_row("M2", load, gender="Male", department="Risk"),
            extract_row("F1", load, gender="Female", department="Risk")]
    star, last = _tiny_star(spark, rows, []), F.col("date_sk") == 20241231
    by = lambda *keys, **more: {tuple(r)[:-1]: r[-1] for r in semantic.headcount_signed(star, keys, last, **more).collect()}
    assert by("department_name") == {("Depot",): 1, ("Risk",): 2}
    assert by("gender") == {("Male",): -2, ("Female",): 1}
    assert by("department_name", gender="Male") == {("Depot",): -1, ("Risk",): -1}


def test_pay_equity_gap_mean_of_means(spark):
    load = D(2024, 1, 15)
    # Made-up employees: three men paid 100 and one woman paid 60.
    rows = [extract_row(f"M{i}", load, gender="Male", base_salary_usd=Decimal("100.00"))
            for i in range(3)]
    rows.append(extract_row("F1", load, gender="Female", base_salary_usd=Decimal("60.00")))
    star = _tiny_star(spark, rows, [])
    by_gender = {r.gender: r.pay_equity_gap for r in semantic.pay_equity_gap(star).collect()}
    assert _close(by_gender["Male"], 1 / 9) and _close(by_gender["Female"], -1 / 3)
    assert _close(semantic.pay_equity_gap(star, by=()).first()[0], -1 / 9)


def test_kpi_summary_total_is_recomputed(star):
    from peoplestar.plans.reports import kpi_summary

    out = kpi_summary(star, ["department_name"], ["active_headcount"],
                      where=F.col("date_sk") == 20241231)
    total = out.where("is_total").first().active_headcount
    groups = [r.active_headcount for r in out.where("NOT is_total").collect()]
    distinct = semantic.active_headcount(star, [], F.col("date_sk") == 20241231).first()[0]
    assert total == distinct and total <= sum(g or 0 for g in groups)


def test_drill_through_returns_detail_rows(star):
    from peoplestar.plans.reports import drill_through

    rows = drill_through(star, "snapshot", F.col("is_termination") & (F.col("gender") == "Male"))
    assert rows.count() == star.fact_headcount_snapshot.join(
        star.employee_enrichment, "employee_sk").where("is_termination AND gender = 'Male'").count()
