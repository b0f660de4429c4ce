"""Business rules on small hand-built rows, and bounds of the approximate reports."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import D, attendance, attendance_row, extract_row, extracts
from conftest import data_root
from peoplestar.functions import age_band, age_in_years
from peoplestar.operators.calendar import month_end_spine
from peoplestar.operators.dedup import latest_by_key
from peoplestar.operators.dimensions import load_dim_department, load_dim_job_grade
from peoplestar.operators.facts import attendance_fact, headcount_snapshot_fact
from peoplestar.operators.scd2 import build_history
from peoplestar.operators.staging import validate_extract
from peoplestar.plans.measures import compare_periods
from peoplestar.plans.reports import approx_attendance_headcount, salary_quantiles_by_grade
from peoplestar.sources.raw import read_raw_tables

L1, L2 = D(2024, 1, 15), D(2024, 6, 30)


def test_validation_reasons_and_repeats(spark):
    rows = [
        extract_row("EMP1", L1),
        extract_row("EMP1", L1),                      # exact repeat: one row
        extract_row("EMP2", L1),
        extract_row("EMP2 ", L1, email=None),         # same after trimming: still one row
        extract_row("EMP3", L1, department="Risk"),
        extract_row("EMP3", L1, department="Legal"),  # ambiguous within the load
        extract_row("EMP4", L1, department=None, job_grade=None),
        extract_row("EMP5", L1, department="A department name that is too long"),
        extract_row("  ", L1),
    ]
    v = validate_extract(extracts(spark, rows))
    rejected = sorted((r.employee_id, r.reason) for r in v.rejected.collect())
    assert rejected == [
        ("", "missing_id"),
        ("EMP3", "duplicate_id"),
        ("EMP4", "missing_department"),
        ("EMP4", "missing_grade"),
        ("EMP5", "department_too_long"),
    ]
    assert sorted(r.employee_id for r in v.accepted.collect()) == ["EMP1", "EMP2"]


def test_grade_levels_and_frozen_bands(spark):
    rows = [
        extract_row("EMP1", L1, job_grade="G4", base_salary_usd=Decimal("100.00")),
        extract_row("EMP2", L1, job_grade="MGR"),
        extract_row("EMP3", L1, job_grade="G"),
        extract_row("EMP4", L1, job_grade="g4"),
        extract_row("EMP5", L2, job_grade="G4", base_salary_usd=Decimal("900.00")),
    ]
    g = load_dim_job_grade(validate_extract(extracts(spark, rows)).accepted)
    got = {r.job_grade_id: (r.grade_level, r.salary_band_max) for r in g.collect()}
    assert got["G4"] == (4, Decimal("100.00"))
    assert got["MGR"][0] is None and got["g4"][0] is None and got["G"][0] == 0


def test_department_keys_are_insert_only(spark):
    first = validate_extract(extracts(spark, [extract_row("EMP1", L1, department="Risk")])).accepted
    dim1 = load_dim_department(first).checkpoint()
    later = validate_extract(extracts(spark, [
        extract_row("EMP1", L2, department="Legal"), extract_row("EMP2", L2, department="Risk"),
    ])).accepted
    dim2 = load_dim_department(later, existing=dim1)
    assert sorted((r.department_sk, r.department_id) for r in dim2.collect()) == [
        (1, "Risk"), (2, "Legal")
    ]


def test_age_band_rules(spark):
    df = spark.createDataFrame(
        [(D(2000, 2, 29),), (D(2000, 3, 1),), (D(1960, 2, 28),), (None,)], "dob date"
    )
    out = df.select(age_band(age_in_years("dob", F.lit(D(2025, 2, 28)))).alias("b")).collect()
    assert [r.b for r in out] == ["25-34", "<25", "65+", None]


def test_attendance_flags(spark):
    rows = [extract_row("EMP1", L1)]
    accepted = validate_extract(extracts(spark, rows)).accepted
    h, depts = build_history(accepted), load_dim_department(accepted)
    att = attendance(spark, [
        attendance_row("A1", "EMP1", D(2024, 3, 4), D(2024, 3, 5), attendance_code="A"),
        attendance_row("A2", "EMP1", D(2024, 3, 5), D(2024, 3, 6), attendance_code="L"),
        attendance_row("A3", "EMP1", D(2024, 3, 6), D(2024, 3, 7), attendance_code=None),
        attendance_row("A4", "EMP1", D(2024, 3, 7), D(2024, 3, 8), attendance_code="a"),
        attendance_row("A5", "EMP1 ", D(2024, 3, 8), D(2024, 3, 9), attendance_code="A "),
    ])
    got = sorted((r.date_sk, r.is_absent, r.leave_type, r.is_late)
                 for r in attendance_fact(att, h, depts).collect())
    assert got == [
        (20240304, True, None, False), (20240305, False, "On Leave", False),
        (20240306, False, None, False), (20240307, False, None, False),
        (20240308, True, None, False),
    ]


def test_snapshot_flags_for_short_stay_and_month_end_leaver(spark):
    rows = [
        extract_row("EMP1", L2, hire_date=D(2024, 3, 10), termination_date=D(2024, 3, 20)),
        extract_row("EMP2", L2, hire_date=D(2020, 1, 1), termination_date=D(2024, 5, 31)),
        extract_row("EMP3", L2, hire_date=D(2024, 12, 31)),
        extract_row("EMP4", L2, hire_date=D(2025, 1, 1)),
    ]
    accepted = validate_extract(extracts(spark, rows)).accepted
    h = build_history(accepted)
    snap = headcount_snapshot_fact(
        accepted, h, load_dim_department(accepted), load_dim_job_grade(accepted),
        month_end_spine(spark, D(2024, 1, 1), 12),
    ).join(h.select("employee_sk", "employee_id"), "employee_sk")
    rows = {(r.employee_id, r.date_sk): r for r in snap.collect()}
    assert sum(1 for k in rows if k[0] == "EMP1") == 10
    march = rows[("EMP1", 20240331)]
    assert (march.is_active, march.is_new_hire, march.is_termination, march.tenure_days) == (
        False, True, True, 21)
    assert rows[("EMP2", 20240430)].is_active
    may = rows[("EMP2", 20240531)]
    assert (may.is_active, may.is_termination) == (False, True)
    assert rows[("EMP3", 20241231)].tenure_days == 0
    assert not any(k[0] == "EMP4" for k in rows)


def test_month_over_month_with_a_missing_month(spark):
    values = spark.createDataFrame(
        [("X", D(2024, 1, 31), 10), ("X", D(2024, 2, 29), 12), ("X", D(2024, 4, 30), 9)],
        "k string, m date, v bigint",
    )

    def shift(c, forward):
        return F.last_day(F.add_months(c, 1 if forward else -1))

    out = compare_periods(values, ["k"], "m", "v", shift, "prior", "chg", "pct", "long")
    got = {r.m: (r.chg, r.pct) for r in out.collect()}
    assert got[D(2024, 1, 31)] == (10, None)
    assert got[D(2024, 2, 29)][0] == 2 and abs(got[D(2024, 2, 29)][1] - 0.2) < 1e-12
    assert got[D(2024, 3, 31)] == (-12, -1.0)
    assert got[D(2024, 4, 30)] == (9, None)
    assert got[D(2024, 5, 31)] == (-9, -1.0)


def test_latest_by_key_is_independent_of_batch_split(spark):
    raw = read_raw_tables(spark, str(data_root() / "sf0.001")).payroll_records
    whole = latest_by_key(raw, "payroll_id", "load_date")
    a, b, c = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    merged = latest_by_key(
        latest_by_key(a, "payroll_id", "load_date").unionByName(
            latest_by_key(b.unionByName(c).unionByName(b), "payroll_id", "load_date")),
        "payroll_id", "load_date",
    )
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, whole.collect()))


def test_approximate_distinct_employees_within_bounds(spark):
    raw = read_raw_tables(spark, str(data_root() / "sf0.01")).attendance_records
    approx = approx_attendance_headcount(raw)
    exact = raw.groupBy(
        F.rtrim("department").alias("department"), F.year("work_date").alias("year"),
        F.month("work_date").alias("month"),
    ).agg(F.count_distinct(F.rtrim("employee_id")).alias("exact"), F.count(F.lit(1)).alias("n"))
    j = approx.join(exact, [approx.department.eqNullSafe(exact.department),
                            approx.year == exact.year, approx.month == exact.month])
    rows = j.select("distinct_employees", "exact", "rows", "n").collect()
    assert rows and len(rows) == exact.count()
    for r in rows:
        assert r.rows == r.n
        if r.exact < 100:
            assert r.distinct_employees == r.exact
        else:
            assert abs(r.distinct_employees - r.exact) <= 0.05 * r.exact


def test_salary_quartiles_rank_error(spark):
    star_raw = read_raw_tables(spark, str(data_root() / "sf0.01"))
    master = validate_extract(star_raw.employee_extracts).accepted
    last = master.agg(F.max("load_date")).first()[0]
    master = master.where(F.col("load_date") == last)
    q = {r.job_grade: r for r in salary_quantiles_by_grade(master).collect()}
    active = master.where("status = 'Active' AND base_salary_usd IS NOT NULL").select(
        F.rtrim("job_grade").alias("g"), "base_salary_usd").collect()
    by_grade: dict = {}
    for r in active:
        by_grade.setdefault(r.g, []).append(r.base_salary_usd)
    for g, sal in by_grade.items():
        sal.sort()
        n = len(sal)
        assert q[g].employees == n
        for p, v in ((0.25, q[g].p25), (0.5, q[g].p50), (0.75, q[g].p75)):
            assert v in sal
            lo = sal.index(v) + 1
            hi = n - sal[::-1].index(v)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_dates_are_plain_dates(spark):
    assert isinstance(month_end_spine(spark, D(2024, 1, 1), 1).first()[0], dt.date)
