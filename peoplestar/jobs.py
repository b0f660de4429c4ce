"""Named jobs: each takes ``(spark, source_dir)`` and returns its result DataFrame.

``source_dir`` is a folder holding the raw extracts (``employee_extracts``,
``payroll_records``, ``attendance_records`` and ``holiday_list``, each a
Parquet file or folder). Every job reads whole tables and leaves the work to
Spark; the driver only ever sees a few scalars (a maximum key, a row count).

Jobs that persist results (staging, dimensions, facts, views) have
write-side counterparts in :mod:`peoplestar.plans.refresh` and
:mod:`peoplestar.streaming`; the functions here return what those jobs store.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.operators.dedup import drop_copies, latest_by_key
from peoplestar.plans import (
    audits,
    changes,
    employment,
    enrichment,
    erasure,
    incremental,
    measures,
    model,
    pay_gap,
    people,
    refresh,
    reports,
    semantic,
    summaries,
)
from peoplestar.plans.star import Star
from peoplestar.session import checkpoint_root, new_work_dir
from peoplestar.sources.raw import read_raw_tables, table_path
from peoplestar.streaming import attendance as attendance_stream
from peoplestar.streaming import history as history_stream
from peoplestar.streaming import payroll as payroll_stream


def _star(spark: SparkSession, source_dir: str, **options) -> Star:
    return Star.from_dir(spark, source_dir, **options)


# Staging and dimensions -------------------------------------------------------

def validate_employee_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected extract rows with their reasons (the quarantine table)."""
    return _star(spark, source_dir).rejected


def load_dim_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert-only department dimension from the accepted extract loads."""
    return _star(spark, source_dir).dim_department


def load_dim_job_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert-only job grade dimension with level and frozen salary band."""
    return _star(spark, source_dir).dim_job_grade


def scd2_employee_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 employee history after applying every extract load in order."""
    return _star(spark, source_dir).employee_history


def enrich_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demographic, exit and derived attributes for every employee version, added to the stored dimension."""
    star = _star(spark, source_dir)
    store = enrichment.store_history(spark, new_work_dir(spark, "employees"), star.employee_history)
    enrichment.enrich_stored_employees(store, star.master, star.options.as_of)
    return store.read("dim_employee").select("employee_sk", *enrichment.ADDED.fieldNames())


def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day calendar 2015-2030 with date parts and merged holiday flags."""
    return _star(spark, source_dir).dim_date


def calendar_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day and holiday counts of the calendar, as the calendar load's check."""
    return reports.calendar_totals(_star(spark, source_dir).dim_date)


def first_holidays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 15 earliest holidays of the calendar."""
    return reports.first_holidays(_star(spark, source_dir).dim_date)


def calendar_workdays_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar, weekend, holiday and working days per month and country."""
    return reports.calendar_workdays_by_month(_star(spark, source_dir).dim_date)


# Facts ------------------------------------------------------------------------

def load_fact_payroll(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll fact resolved with closed employee validity intervals."""
    return _star(spark, source_dir).fact_payroll_monthly


def load_fact_payroll_half_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll fact resolved with half-open intervals (at most one version per record)."""
    return _star(spark, source_dir).fact_payroll(bounds="half_open")


def load_fact_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily attendance fact."""
    return _star(spark, source_dir).fact_attendance_daily


def load_fact_headcount_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end headcount snapshot of 2024 from the latest employee master."""
    return _star(spark, source_dir).fact_headcount_snapshot


# Views and measures ------------------------------------------------------------

def headcount_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting view: roster and flag counts per month-end, department and grade."""
    return summaries.headcount_summary(_star(spark, source_dir))


def attrition_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reporting view: active headcount, leavers and attrition % per month-end and department."""
    return summaries.attrition_summary(_star(spark, source_dir))


def headcount_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount measures per department and month-end."""
    return measures.headcount_measures(_star(spark, source_dir))


def rolling_attrition_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling 12-month headcount, terminations and attrition, and YTD terminations."""
    return measures.rolling_attrition_measures(_star(spark, source_dir))


def payroll_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll cost measures per department and pay month."""
    return measures.payroll_measures(_star(spark, source_dir))


def avg_salary_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll per paid employee by grade and year, with the all-grades row."""
    return measures.avg_salary_by_grade(_star(spark, source_dir))


def salary_variance_vs_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly payroll per employee against each grade's band midpoint."""
    return measures.salary_variance_vs_band(_star(spark, source_dir))


def pay_equity_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gender pay gap against the department mean."""
    return measures.pay_equity_gap(_star(spark, source_dir))


def payroll_cost_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payroll cost per department against the same month a year earlier."""
    return measures.payroll_cost_yoy(_star(spark, source_dir))


def headcount_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active headcount per department against the previous month-end."""
    return measures.headcount_mom(_star(spark, source_dir))


def rolling_attrition_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling attrition rate against the previous month-end."""
    return measures.rolling_attrition_mom(_star(spark, source_dir))


# Reports --------------------------------------------------------------------------

def attrition_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee versions per attrition category, in stage order."""
    return reports.attrition_funnel(_star(spark, source_dir))


def exit_reason_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee versions per exit reason."""
    return reports.exit_reason_breakdown(_star(spark, source_dir))


def population_pyramid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active headcount by age band and gender at the end of 2024."""
    return reports.population_pyramid(_star(spark, source_dir))


def region_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations ranked by active headcount at the end of 2024."""
    return reports.region_ranking(_star(spark, source_dir))


def risk_scatter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk score, salary and mean snapshot tenure per employee version."""
    return reports.risk_scatter(_star(spark, source_dir))


def pay_equity_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genders whose company-wide pay gap reaches five percent either way."""
    return reports.pay_equity_flags(_star(spark, source_dir))


def department_payroll_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """2024 payroll cost per department and its share of the total."""
    return reports.department_payroll_share(_star(spark, source_dir))


def tenure_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active employees at the end of 2024 by whole years of tenure."""
    return reports.tenure_histogram(_star(spark, source_dir))


def leaver_drill_through(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows behind the 2024 terminations."""
    return reports.leaver_drill_through(_star(spark, source_dir))


def kpi_summary_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount KPIs per department at the end of 2024, with a recomputed total row."""
    return reports.kpi_summary_totals(_star(spark, source_dir))


def attrition_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """2024 leavers and attrition rate per age band."""
    return reports.attrition_by_age_band(_star(spark, source_dir))


def headcount_flow_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening, hires, leavers and closing headcount per department and month-end."""
    return reports.headcount_flow_by_month(_star(spark, source_dir))


def absence_rate_by_department_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absence and leave rates per department and month."""
    return reports.absence_rate_by_department_month(_star(spark, source_dir))


def grade_band_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frozen grade bands against the latest extract's salaries."""
    return reports.grade_band_drift(_star(spark, source_dir))


def overtime_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overtime pay and its share of payroll per location and pay month."""
    return reports.overtime_by_region_month(_star(spark, source_dir))


def salary_quantiles_by_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate salary quartiles of active employees per grade."""
    return reports.salary_quantiles_by_grade(_star(spark, source_dir).master)


def risk_score_vs_attrition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaver share per attrition-risk-score band."""
    star = _star(spark, source_dir)
    return reports.risk_score_vs_attrition(star.accepted, star.master, dt.date(2024, 6, 30))


def manager_span_of_control(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current direct reports per manager."""
    return reports.manager_span_of_control(_star(spark, source_dir).employee_history)


def tenure_at_exit_by_reason(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leavers and mean tenure at exit per exit reason."""
    return reports.tenure_at_exit_by_reason(_star(spark, source_dir).master)


def employee_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee attributes in force on 2024-12-31."""
    return reports.employee_point_in_time(
        _star(spark, source_dir).employee_history, dt.date(2024, 12, 31)
    )


def department_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department moves per transfer date and from-to pair."""
    return reports.department_transfers(_star(spark, source_dir).employee_history)


def approx_attendance_headcount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct employees in attendance per department and month."""
    return reports.approx_attendance_headcount(read_raw_tables(spark, source_dir).attendance_records)


# Audits -----------------------------------------------------------------------------

def reconcile_fact_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows against fact rows, with unmatched and multiply matched rows."""
    return audits.reconcile_fact_counts(_star(spark, source_dir))


def expected_snapshot_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Independent recount of the employee-months the snapshot should hold."""
    return audits.expected_snapshot_count(_star(spark, source_dir))


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate or NULL dimension keys."""
    return audits.primary_key_audit(_star(spark, source_dir))


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan fact keys for each of the eleven declared foreign keys."""
    return audits.foreign_key_audit(_star(spark, source_dir))


def history_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employees whose history breaks an invariant."""
    return audits.history_integrity_audit(_star(spark, source_dir).employee_history)


def scd2_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed, unchanged and absent employees per extract load."""
    return audits.scd2_load_audit(_star(spark, source_dir))


def payroll_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll rows failing their rules, with reasons."""
    raw = read_raw_tables(spark, source_dir)
    return audits.payroll_validation(raw.payroll_records, raw.employee_extracts)


def attendance_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance rows failing their rules, with reasons."""
    raw = read_raw_tables(spark, source_dir)
    return audits.attendance_validation(raw.attendance_records, raw.employee_extracts)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows loaded more than a week after their business date, by source and month."""
    raw = read_raw_tables(spark, source_dir)
    return audits.late_arrival_report(raw.payroll_records, raw.attendance_records, lag_days=7)


# Record maintenance -------------------------------------------------------------------

def payroll_upsert_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest version of each payroll record."""
    return latest_by_key(read_raw_tables(spark, source_dir).payroll_records, "payroll_id", "load_date")


def attendance_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attendance records with repeats removed (equal attendance ids are copies)."""
    return drop_copies(read_raw_tables(spark, source_dir).attendance_records)


# Streams ------------------------------------------------------------------------------
# Each job below runs its stream once over the extract (``availableNow``) into a
# fresh folder under the shared checkpoint root and returns the resulting table.

def payroll_stream_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payroll fact appended by the payroll stream after the whole extract has streamed."""
    star = _star(spark, source_dir)
    work = new_work_dir(spark, "payroll_stream_load")
    dims = payroll_stream.PayrollDimensions(
        star.employee_history, star.dim_department, star.dim_job_grade
    )
    payroll_stream.start_payroll_fact_stream(
        spark, table_path(source_dir, "payroll_records"), dims,
        os.path.join(work, "fact"), os.path.join(work, "_checkpoint"),
    )
    return payroll_stream.read_payroll_fact(spark, os.path.join(work, "fact"))


def payroll_stream_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest payroll record versions kept by the upsert stream."""
    work = new_work_dir(spark, "payroll_stream_upsert")
    payroll_stream.start_payroll_upsert_stream(
        spark, table_path(source_dir, "payroll_records"),
        os.path.join(work, "table"), os.path.join(work, "_checkpoint"),
    )
    return payroll_stream.read_latest_payroll(spark, os.path.join(work, "table"))


def attendance_stream_absence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily absence counts per department maintained by the attendance stream."""
    work = new_work_dir(spark, "attendance_stream_absence")
    attendance_stream.start_absence_stream(
        spark, table_path(source_dir, "attendance_records"),
        os.path.join(work, "results"), os.path.join(work, "_checkpoint"),
    )
    return attendance_stream.read_absence_results(spark, os.path.join(work, "results"))


def employee_history_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee history kept by the extract stream, one load at a time."""
    work = new_work_dir(spark, "employee_history_stream")
    history_stream.start_history_stream(
        spark, table_path(source_dir, "employee_extracts"),
        os.path.join(work, "store"), os.path.join(work, "_checkpoint"),
    )
    return history_stream.read_history(spark, os.path.join(work, "store"))


# Whole-star refresh -------------------------------------------------------------------

def hr_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish the whole star; row count per star table.

    The folder is the same on each call, so a call after a stop resumes the build.
    """
    root = os.path.join(checkpoint_root(spark), "peoplestar", "hr_star_refresh")
    return refresh.refresh_star(spark, source_dir, root, database="hr_gold")


def incremental_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a stored star extract by extract; each table's row count after each cycle."""
    root = new_work_dir(spark, "incremental_star")
    return incremental.refresh_incrementally(spark, read_raw_tables(spark, source_dir), root).cycle_counts()


def retry_unmatched_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a stored star extract by extract, trying records without a match again; how many waited and were loaded."""
    root = new_work_dir(spark, "incremental_star")
    return incremental.refresh_incrementally(spark, read_raw_tables(spark, source_dir), root, retry=True).retry_counts()


# Attrition risk model -----------------------------------------------------------------

def attrition_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twelve-month leave probability for every active employee of the latest extract."""
    star = _star(spark, source_dir)
    return model.attrition_risk_scores(star.accepted, star.master)


# Sliced measures ------------------------------------------------------------------------

def payroll_cost_mom(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payroll cost per department against the previous calendar month."""
    star = _star(spark, source_dir)
    out = semantic.period_comparison(
        semantic.total_payroll_cost, star, ["department_name"], lag="month"
    )
    return out.select(
        "department_name",
        F.year("period").alias("pay_year"),
        F.month("period").alias("pay_month"),
        "current_value",
        F.col("prior_value").alias("prior_month"),
        F.col("change").cast("decimal(23,2)").alias("mom_change"),
        F.col("change_pct").alias("mom_change_pct"),
    )


def headcount_by_gender_grade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active headcount, leavers and attrition rate by gender and grade at the end of 2024."""
    star = _star(spark, source_dir)
    return semantic.headcount_table(
        star, ["gender", "grade_name"], where=F.col("date_sk") == 20241231,
        measures=["active_headcount", "terminations", "attrition_rate"],
    )


def attendance_hours_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hours, absence rate and holiday days per department and ISO week."""
    return reports.attendance_hours_by_week(_star(spark, source_dir))


def reconcile_fact_counts_half_open(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source/fact reconciliation with half-open validity intervals (no change-day doubles)."""
    return audits.reconcile_fact_counts(_star(spark, source_dir, bounds="half_open"))


def measure_time_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every measure per department and month against the previous month and the previous year."""
    return measures.measure_time_comparison(_star(spark, source_dir))


# People ---------------------------------------------------------------------------------

def reporting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level, head of line and number of people below for every employed person."""
    return people.reporting_lines(_star(spark, source_dir).master)


def absence_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Absence spells and Bradford factor per employee."""
    return people.absence_spells(read_raw_tables(spark, source_dir).attendance_records)


def employee_month_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pay, attendance and job attributes per employee and month."""
    return people.employee_month_mart(_star(spark, source_dir))


def headcount_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount, leavers and attrition rate per month-end, by each employee attribute."""
    return people.headcount_by_dimension(_star(spark, source_dir))


def hire_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each hiring year's people still employed after each year."""
    return people.hire_cohort_retention(_star(spark, source_dir).master)


def employee_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee field that changed between extracts, from the stored log."""
    return changes.record_changes(changes.change_log(spark, new_work_dir(spark, "change_log")), _star(spark, source_dir).accepted)


def payroll_employment_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months with pay to people who weren't employed, or without pay to people who were."""
    return employment.payroll_employment_check(_star(spark, source_dir))


def missing_attendance_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Working days without an attendance record, per employee and month."""
    return employment.missing_attendance_days(_star(spark, source_dir))


def like_for_like_pay_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each gender's pay per department against what comparable colleagues earn."""
    return pay_gap.like_for_like_pay_gap(_star(spark, source_dir).master)


def erase_leaver_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The employee history after people who left before July 2022 were erased from all tables."""
    root = new_work_dir(spark, "erased")
    return erasure.erased_history(erasure.erase_leavers(spark, read_raw_tables(spark, source_dir), dt.date(2022, 7, 1), root))
