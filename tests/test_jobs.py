"""Whole jobs: plan shape, star refresh resume, and the attrition model's held-out quality."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from conftest import data_root
from peoplestar import jobs
from peoplestar.operators.staging import validate_extract
from peoplestar.plans import model
from peoplestar.plans.refresh import STAR_TABLES, refresh_star
from peoplestar.plans.star import Star
from peoplestar.sources.raw import read_raw_tables

BATCH_JOBS = [
    "validate_employee_extract", "load_dim_department", "load_dim_job_grade", "scd2_employee_history",
    "enrich_dim_employee", "build_dim_date", "load_fact_payroll", "load_fact_attendance",
    "load_fact_headcount_snapshot", "headcount_summary", "attrition_summary", "headcount_measures",
    "rolling_attrition_measures", "payroll_measures", "avg_salary_by_grade", "salary_variance_vs_band",
    "pay_equity_gap", "payroll_cost_yoy", "headcount_mom", "rolling_attrition_mom", "pay_equity_flags",
    "department_payroll_share", "kpi_summary_totals", "attrition_by_age_band", "headcount_flow_by_month",
    "reconcile_fact_counts", "expected_snapshot_count", "foreign_key_audit", "scd2_load_audit",
    "payroll_validation", "attendance_validation", "approx_attendance_headcount",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_have_no_python_evaluation_or_cartesian_products(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.load_fact_payroll(spark, small_dir))
    payroll_scans = [line for line in plan.splitlines() if "payroll_records" in line]
    assert payroll_scans
    for line in payroll_scans:
        assert "cost_center" not in line and "source_system" not in line and "payroll_status" not in line


def test_refresh_resumes_from_logged_tables_and_is_reproducible(spark, small_dir, scratch):
    first_root = os.path.join(scratch, "first")
    counts = {r.table_name: r.row_count for r in refresh_star(spark, small_dir, first_root, "t_first").collect()}
    assert set(counts) == set(STAR_TABLES)
    star = Star.from_dir(spark, small_dir)
    assert counts["fact_payroll_monthly"] == star.fact_payroll_monthly.count()
    assert counts["dim_employee"] == star.employee_history.count()

    # A second build whose log says the calendar, staging and dimensions are done
    # (as after a stop) reuses them and completes the rest identically.
    log = spark.read.parquet(os.path.join(first_root, "_completed"))
    resumed_root = os.path.join(scratch, "resumed")
    log.where("table_name IN ('dim_date', 'staging_employee_extract', 'dim_department')") \
        .write.partitionBy("inputs").parquet(os.path.join(resumed_root, "_completed"))
    resumed = {r.table_name: r.row_count
               for r in refresh_star(spark, small_dir, resumed_root, "t_resumed").collect()}
    assert resumed == counts
    for name in ("dim_employee", "fact_payroll_monthly", "fact_headcount_snapshot"):
        a = spark.table(f"t_first.{name}")
        b = spark.table(f"t_resumed.{name}")
        assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert spark.table("t_resumed.vw_attrition_summary").count() > 0


def test_refresh_takes_clean_and_new_extracts_on_the_same_root(spark, small_dir, scratch):
    source, root = os.path.join(scratch, "source"), os.path.join(scratch, "root")
    raw = read_raw_tables(spark, small_dir)
    for name in ("payroll_records", "attendance_records", "holiday_list"):
        getattr(raw, name).write.parquet(os.path.join(source, f"{name}.parquet"))
    clean = validate_extract(raw.employee_extracts).accepted.select(raw.employee_extracts.columns)
    loads = sorted(r.load_date for r in clean.select("load_date").distinct().collect())
    extracts = os.path.join(source, "employee_extracts.parquet")
    for load in loads[:2]:      # no row is rejected, and the second call finds one more extract
        clean.where(F.col("load_date") == load).write.mode("append").parquet(extracts)
        refresh_star(spark, source, root, "t_monthly").collect()
        expected = Star.from_dir(spark, source).employee_history
        assert spark.table("t_monthly.dim_employee").count() == expected.count()
        assert spark.table("t_monthly.dim_employee").agg(F.max("effective_start_date")).first() \
            == expected.agg(F.max("effective_start_date")).first()


def test_attrition_model_beats_chance_on_held_out_rows(spark):
    star = Star.from_dir(spark, str(data_root() / "sf0.1"))
    train_load = model.latest_trainable_load(star.accepted)
    assert model.held_out_auc(star.accepted, star.master, train_load) > 0.55


def test_fact_loads_agree_with_and_without_broadcast(spark, small_dir):
    names = ("fact_payroll_monthly", "fact_attendance_daily", "fact_headcount_snapshot")

    def rows() -> dict[str, list]:
        star = Star.from_dir(spark, small_dir)
        return {name: sorted(map(tuple, getattr(star, name).collect()), key=repr) for name in names}

    broadcast = rows()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        assert rows() == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
