"""Report datasets: the tables behind dashboard visuals, and operational extracts.

Every report is an aggregate over the star or the raw extracts. Where a
report needs a grand total it is read from the same rows as a scalar
subquery or a rollup, never by adding up rounded group values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplestar.functions import business_key, ratio
from peoplestar.plans import semantic
from peoplestar.plans.measures import pay_equity_gap
from peoplestar.plans.star import Star

YEAR_END_2024 = dt.date(2024, 12, 31)


def _nonzero(c: Column) -> Column:
    return F.nullif(c, F.lit(0)).cast("long")


def _snapshot_on(star: Star, day: dt.date) -> DataFrame:
    sk = day.year * 10000 + day.month * 100 + day.day
    return star.fact_headcount_snapshot.where(F.col("date_sk") == sk)


# Calendar ---------------------------------------------------------------------

def calendar_totals(dim_date: DataFrame) -> DataFrame:
    """Days, holidays, US holidays and UK holidays in the calendar."""
    def flag(c: str) -> Column:
        return F.count(F.when(F.col(c), F.lit(1))).cast("long")

    return dim_date.agg(
        F.count(F.lit(1)).cast("long").alias("total_days"),
        flag("is_holiday").alias("holidays"),
        flag("is_holiday_us").alias("us_holidays"),
        flag("is_holiday_uk").alias("uk_holidays"),
    )


def first_holidays(dim_date: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` earliest holidays (a top-n report: the limit is the feature)."""
    return (
        dim_date.where("is_holiday")
        .orderBy("full_date")
        .limit(n)
        .select("full_date", "day_of_week", "is_weekend", "is_holiday_us", "is_holiday_uk",
                "holiday_name")
    )


def calendar_workdays_by_month(dim_date: DataFrame) -> DataFrame:
    """Calendar, weekend, holiday and working days per month, for each country."""
    def days(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1))).cast("long")

    wk, us, uk = F.col("is_weekend"), F.col("is_holiday_us"), F.col("is_holiday_uk")
    return dim_date.groupBy("year", "month").agg(
        F.count(F.lit(1)).cast("long").alias("days"),
        days(wk).alias("weekend_days"),
        days(us).alias("us_holidays"),
        days(uk).alias("uk_holidays"),
        days(~wk & ~us).alias("working_days_us"),
        days(~wk & ~uk).alias("working_days_uk"),
    )


# Attrition ----------------------------------------------------------------------

def attrition_funnel(star: Star) -> DataFrame:
    """Employee versions per attrition category in stage order, blank categories removed."""
    e = star.employee_enrichment.where(F.col("attrition_category").isNotNull())
    return (
        e.groupBy("attrition_category", "attrition_category_sort")
        .agg(F.count_distinct("employee_sk").alias("attrition_count"))
        .orderBy("attrition_category_sort")
    )


def exit_reason_breakdown(star: Star) -> DataFrame:
    """Employee versions per exit reason as stored, blank reasons removed."""
    e = star.employee_enrichment.where(F.col("exit_reason").isNotNull())
    return e.groupBy("exit_reason").agg(F.count_distinct("employee_sk").alias("attrition_count"))


def population_pyramid(star: Star, day: dt.date = YEAR_END_2024) -> DataFrame:
    """Active headcount by age band and gender on ``day``, negated for men."""
    s = _snapshot_on(star, day).where("is_active").select("employee_sk")
    e = star.enrichment_columns("age_band", "gender")
    agg = s.join(e, "employee_sk").groupBy("age_band", "gender").agg(
        F.count_distinct("employee_sk").alias("headcount")
    )
    return agg.withColumn(
        "headcount_signed",
        F.when(F.col("gender") == "Male", -F.col("headcount")).otherwise(F.col("headcount")),
    )


def region_ranking(star: Star, day: dt.date = YEAR_END_2024) -> DataFrame:
    """Locations ranked by active headcount on ``day`` (ties broken by location, NULL last)."""
    s = _snapshot_on(star, day).where("is_active").select("employee_sk")
    h = star.history_columns("location")
    agg = s.join(h, "employee_sk").groupBy("location").agg(
        F.count_distinct("employee_sk").alias("active_headcount")
    )
    # Ranks the aggregated rows: one per location.
    return rank_by(agg, "active_headcount", "location")


def risk_scatter(star: Star) -> DataFrame:
    """Risk score, base salary and mean snapshot tenure per employee version."""
    tenure = star.fact_headcount_snapshot.groupBy("employee_sk").agg(
        F.avg(F.col("tenure_days").cast("double")).alias("avg_tenure_days")
    )
    e = star.enrichment_columns("attrition_risk_score", "base_salary")
    return e.join(tenure, "employee_sk", "left")


def flag_threshold(df: DataFrame, col: str, limit: float = 0.05, name: str = "flagged") -> DataFrame:
    """Flag a ratio at or beyond ``limit`` in either direction; NULL is not flagged."""
    return df.withColumn(name, F.coalesce(F.abs(F.col(col)) >= limit, F.lit(False)))


def pay_equity_flags(star: Star, limit: float = 0.05) -> DataFrame:
    """Company-wide pay equity gap per gender, flagged at or beyond ``limit`` either way."""
    gaps = pay_equity_gap(star, by=()).select("gender", "pay_equity_gap")
    return flag_threshold(gaps, "pay_equity_gap", limit)


def percent_of_total(df: DataFrame, value: str, name: str = "share") -> DataFrame:
    """Each row's share of the column total (for additive values only)."""
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, ratio(F.col(value), total))


def department_payroll_share(star: Star, year: int = 2024) -> DataFrame:
    """Each department's payroll cost in ``year`` and its share of the company total."""
    f = star.fact_payroll_monthly.where(
        F.col("date_sk").between(year * 10000 + 101, year * 10000 + 1231)
    )
    agg = f.join(star.department_names(), "department_sk") \
        .groupBy("department_name").agg(
            F.sum("gross_pay").cast("decimal(22,2)").alias("payroll_cost")
        )
    return percent_of_total(agg, "payroll_cost")


def histogram(df: DataFrame, col: Column, bin_name: str, count_name: str = "rows") -> DataFrame:
    """Row counts per bin."""
    return df.groupBy(col.alias(bin_name)).agg(F.count(F.lit(1)).alias(count_name))


def tenure_histogram(star: Star, day: dt.date = YEAR_END_2024) -> DataFrame:
    """Active snapshot rows on ``day`` by whole years of tenure."""
    s = _snapshot_on(star, day).where("is_active")
    return histogram(s, F.floor(F.col("tenure_days") / 365).cast("int"), "tenure_bin")


def leaver_drill_through(star: Star) -> DataFrame:
    """Detail rows behind the snapshot's terminations."""
    s = star.fact_headcount_snapshot.where("is_termination")
    d = star.department_names()
    h = star.history_columns("employee_id")
    e = star.enrichment_columns("exit_reason", "attrition_category")
    j = s.join(d, "department_sk").join(h, "employee_sk").join(e, "employee_sk")
    return j.select(
        "employee_id",
        "department_name",
        F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("snapshot_date"),
        "exit_reason",
        "attrition_category",
        "tenure_days",
    )


def kpi_summary_totals(star: Star, day: dt.date = YEAR_END_2024) -> DataFrame:
    """Active headcount, leavers and attrition per department on ``day``, plus a recomputed total.

    The total row is a second grouping level of the same rollup, so it counts
    distinct versions over all rows rather than adding department counts.
    """
    s = _snapshot_on(star, day).join(
        star.department_names(), "department_sk"
    )
    per_emp = s.groupBy("department_name", "employee_sk").agg(
        F.bool_or("is_active").alias("_a"), F.bool_or("is_termination").alias("_t")
    )
    # Versions can sit in two departments, so totals re-reduce per employee.
    by_dept = per_emp.groupBy("department_name").agg(
        _nonzero(F.count(F.when(F.col("_a"), F.lit(1)))).alias("active_headcount"),
        _nonzero(F.count(F.when(F.col("_t"), F.lit(1)))).alias("terminations"),
    ).withColumn("is_total", F.lit(False))
    overall = per_emp.groupBy("employee_sk").agg(
        F.bool_or("_a").alias("_a"), F.bool_or("_t").alias("_t")
    ).agg(
        _nonzero(F.count(F.when(F.col("_a"), F.lit(1)))).alias("active_headcount"),
        _nonzero(F.count(F.when(F.col("_t"), F.lit(1)))).alias("terminations"),
    ).select(
        F.lit(None).cast("string").alias("department_name"), "active_headcount", "terminations",
        F.lit(True).alias("is_total"),
    )
    out = by_dept.unionByName(overall)
    return out.select(
        "department_name", "is_total", "active_headcount", "terminations",
        ratio("terminations", "active_headcount").alias("attrition_rate"),
    )


def attrition_by_age_band(star: Star) -> DataFrame:
    """Snapshot leavers, mean monthly active headcount and attrition rate per age band."""
    s = star.fact_headcount_snapshot.join(
        star.enrichment_columns("age_band"), "employee_sk"
    )
    terms = s.where("is_termination").groupBy("age_band").agg(
        _nonzero(F.count_distinct("employee_sk")).alias("terminations")
    )
    per_date = s.where("is_active").groupBy("age_band", "date_sk").agg(
        F.count_distinct("employee_sk").alias("_active")
    )
    avg_active = per_date.groupBy("age_band").agg(
        F.avg(F.col("_active").cast("double")).alias("avg_active_headcount")
    )
    bands = s.select("age_band").distinct()
    t = terms.withColumnRenamed("age_band", "_tb")
    a = avg_active.withColumnRenamed("age_band", "_ab")
    j = (
        bands.join(t, F.col("age_band").eqNullSafe(F.col("_tb")), "left")
        .join(a, F.col("age_band").eqNullSafe(F.col("_ab")), "left")
    )
    return j.select(
        "age_band", "terminations", "avg_active_headcount",
        ratio("terminations", "avg_active_headcount").alias("attrition_rate"),
    )


def headcount_flow_by_month(star: Star) -> DataFrame:
    """Opening, hires, leavers and closing active headcount per department and month-end."""
    s = star.snapshot_with_dates()
    per_emp = s.groupBy("department_name", "snapshot_date", "employee_sk").agg(
        F.bool_or("is_active").alias("_a"),
        F.bool_or("is_new_hire").alias("_h"),
        F.bool_or("is_termination").alias("_t"),
    )
    monthly = per_emp.groupBy("department_name", "snapshot_date").agg(
        F.count(F.when(F.col("_a"), F.lit(1))).alias("closing"),
        F.count(F.when(F.col("_h"), F.lit(1))).alias("hires"),
        F.count(F.when(F.col("_t"), F.lit(1))).alias("leavers"),
    )
    prev = monthly.select(
        F.col("department_name").alias("_pd"),
        F.last_day(F.add_months("snapshot_date", 1)).alias("_pm"),
        F.col("closing").alias("opening"),
    )
    first = star.options.snapshot_first_month
    j = monthly.join(
        prev,
        monthly["department_name"].eqNullSafe(prev["_pd"]) & (monthly["snapshot_date"] == prev["_pm"]),
        "left",
    )
    opening = F.when(F.trunc("snapshot_date", "month") == F.lit(first), F.lit(None)).otherwise(
        F.col("opening")
    )
    return j.select(
        "department_name",
        F.col("snapshot_date").alias("month_end"),
        opening.cast("long").alias("opening"),
        F.col("hires").cast("long").alias("hires"),
        F.col("leavers").cast("long").alias("leavers"),
        F.col("closing").cast("long").alias("closing"),
    )


# Attendance -------------------------------------------------------------------

def absence_rate_by_department_month(star: Star) -> DataFrame:
    """Attendance rows, absences, leave, hours and absence rate per department and month."""
    f = star.fact_attendance_daily.join(
        star.department_names(), "department_sk"
    ).withColumns({
        "year": (F.col("date_sk") / 10000).cast("int"),
        "month": ((F.col("date_sk") / 100).cast("int") % 100).cast("int"),
    })
    agg = f.groupBy("department_name", "year", "month").agg(
        F.count(F.lit(1)).alias("attendance_rows"),
        F.count(F.when(F.col("is_absent"), F.lit(1))).alias("absent_rows"),
        F.count(F.when(F.col("leave_type") == "On Leave", F.lit(1))).alias("leave_rows"),
        F.sum("hours_worked").cast("decimal(15,2)").alias("hours_worked"),
    )
    return agg.withColumn("absence_rate", ratio("absent_rows", "attendance_rows"))


def approx_attendance_headcount(attendance: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct employees per department and month, with exact row counts.

    Uses mergeable HLL sketches (``hll_sketch_agg``). With ``lg_config_k=16``
    the relative standard error is about 0.4%, so estimates stay well inside
    5%; below a few thousand distinct values the sketch keeps its exact
    coupon list, so small groups are counted exactly.
    """
    rows = attendance.select(
        business_key("department").alias("department"),
        F.year("work_date").alias("year"),
        F.month("work_date").alias("month"),
        business_key("employee_id").alias("_eid"),
    )
    return rows.groupBy("department", "year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_eid", lg_config_k)).alias("distinct_employees"),
        F.count(F.lit(1)).alias("rows"),
    )


# Pay ------------------------------------------------------------------------------

def salary_quantiles_by_grade(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate base-salary quartiles of active employees per grade.

    ``percentile_approx`` returns salaries present in the group, with rank
    error about 1/``accuracy`` of the group size (0.01% by default).
    """
    rows = master.where(
        F.col("base_salary_usd").isNotNull() & (F.col("status") == "Active")
    ).select(business_key("job_grade").alias("job_grade"), "base_salary_usd")
    q = F.percentile_approx("base_salary_usd", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("job_grade").agg(F.count(F.lit(1)).alias("employees"), q.alias("_q"))
    return agg.select(
        "job_grade",
        "employees",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
    )


def grade_band_drift(star: Star) -> DataFrame:
    """Each grade's frozen salary band against the salaries of the latest extract."""
    latest = star.master.select(
        business_key("job_grade").alias("_gid"), "base_salary_usd"
    )
    g = star.dim_job_grade.select(
        "job_grade_id", F.col("salary_band_min").alias("band_min"),
        F.col("salary_band_max").alias("band_max"),
    )
    sal = F.col("base_salary_usd")
    seen = latest.join(g, F.col("_gid") == F.col("job_grade_id")).groupBy("_gid").agg(
        F.min(sal).alias("latest_min"),
        F.max(sal).alias("latest_max"),
        F.count(F.when((sal < F.col("band_min")) | (sal > F.col("band_max")), F.lit(1)))
        .alias("outside_band"),
    )
    # Grades that nobody holds now stay in the report.
    return g.join(seen, F.col("job_grade_id") == F.col("_gid"), "left").select(
        "job_grade_id", "band_min", "band_max", "latest_min", "latest_max",
        F.coalesce("outside_band", F.lit(0)).alias("outside_band"),
    )


def overtime_by_region_month(star: Star) -> DataFrame:
    """Overtime pay and its share of payroll cost per employee location and pay month."""
    f = star.fact_payroll_monthly.join(
        star.history_columns("location"), "employee_sk"
    ).withColumns({
        "pay_year": (F.col("date_sk") / 10000).cast("int"),
        "pay_month": ((F.col("date_sk") / 100).cast("int") % 100).cast("int"),
    })
    agg = f.groupBy("location", "pay_year", "pay_month").agg(
        F.sum("overtime_pay").cast("decimal(22,2)").alias("overtime_pay"),
        F.sum("gross_pay").cast("decimal(22,2)").alias("payroll_cost"),
    )
    return agg.withColumn("overtime_share", ratio("overtime_pay", "payroll_cost"))


# People -------------------------------------------------------------------------

def risk_score_vs_attrition(
    accepted: DataFrame, master: DataFrame, baseline_load: dt.date = dt.date(2024, 6, 30)
) -> DataFrame:
    """Share of employees active at ``baseline_load`` who later left, per risk-score band."""
    base = accepted.where(
        (F.col("load_date") == F.lit(baseline_load)) & (F.col("status") == "Active")
    ).select("employee_id", "attrition_risk_score")
    later = master.select(
        F.col("employee_id").alias("_eid"), F.col("termination_date").alias("_term")
    )
    score = F.col("attrition_risk_score")
    band = (
        F.when(score.isNull(), F.lit(None))
        .when((score < 0) | (score > 100), F.lit(-1))
        .when(score == 100, F.lit(90))
        .otherwise(F.floor(score / 10) * 10)
        .cast("int")
    )
    j = base.join(later, base["employee_id"] == later["_eid"], "left")
    agg = j.groupBy(band.alias("score_band")).agg(
        F.count(F.lit(1)).alias("employees"),
        F.count(F.when(F.col("_term") > F.lit(baseline_load), F.lit(1))).alias("leavers"),
    )
    return agg.withColumn("leaver_share", ratio("leavers", "employees"))


def manager_span_of_control(history: DataFrame) -> DataFrame:
    """Current direct reports per manager, and whether the manager is a current employee."""
    cur = history.where("is_current")
    reports = cur.where(F.col("manager_id").isNotNull()).groupBy("manager_id").agg(
        F.count(F.lit(1)).alias("direct_reports")
    )
    known = cur.select(F.col("employee_id").alias("_mid")).distinct().withColumn("_k", F.lit(True))
    j = reports.join(known, reports["manager_id"] == known["_mid"], "left")
    return j.select(
        "manager_id", "direct_reports", F.coalesce("_k", F.lit(False)).alias("manager_known")
    )


def tenure_at_exit_by_reason(master: DataFrame) -> DataFrame:
    """Leavers and their mean tenure at exit per exit reason (as stored)."""
    leavers = master.where(
        F.col("hire_date").isNotNull() & (F.col("termination_date") >= F.col("hire_date"))
    )
    return leavers.groupBy("exit_reason").agg(
        F.count(F.lit(1)).alias("leavers"),
        F.avg(F.datediff("termination_date", "hire_date").cast("double")).alias("avg_tenure_days"),
    )


def employee_point_in_time(history: DataFrame, as_of: dt.date = YEAR_END_2024) -> DataFrame:
    """Attributes in force on ``as_of`` (half-open intervals), one row per employee."""
    d = F.lit(as_of)
    return history.where(
        (F.col("effective_start_date") <= d) & (d < F.col("effective_end_date"))
    ).select("employee_id", "employee_sk", "department_id", "job_grade_id", "manager_id",
             "location")


def department_transfers(history: DataFrame) -> DataFrame:
    """Moves between departments per transfer date and from-to pair."""
    w = Window.partitionBy("employee_id").orderBy("employee_sk")
    prev = F.lag("department_id").over(w)
    has_prev = F.lag("employee_sk").over(w).isNotNull()
    moves = history.select(
        F.col("effective_start_date").alias("transfer_date"),
        prev.alias("from_department"),
        F.col("department_id").alias("to_department"),
        (has_prev & ~prev.eqNullSafe(F.col("department_id"))).alias("_moved"),
    ).where("_moved")
    return moves.groupBy("transfer_date", "from_department", "to_department").agg(
        F.count(F.lit(1)).alias("transfers")
    )


# Generic report helpers --------------------------------------------------------------

def rank_by(df: DataFrame, value: str, key: str, name: str = "rank") -> DataFrame:
    """Rank the rows of an aggregated result by ``value`` descending, then ``key`` (NULL last).

    Meant for already aggregated rows (one per ``key``); ranks are never shared.
    """
    order = Window.orderBy(F.desc(value), F.asc_nulls_last(key))
    return df.withColumn(name, F.row_number().over(order).cast("int"))


def drill_through(star: Star, fact: str, where: Column) -> DataFrame:
    """Detail rows of ``fact`` behind a selection ``where`` over its dimension attributes.

    ``fact`` is ``"snapshot"`` or ``"payroll"``; ``where`` may use any column of
    the corresponding model in :mod:`peoplestar.plans.semantic`.
    """
    models = {"snapshot": semantic.snapshot_model, "payroll": semantic.payroll_model}
    return models[fact](star).where(where)


def kpi_summary(star: Star, by: list[str], measures: list[str], where: Column | None = None
                ) -> DataFrame:
    """Headcount measures per ``by`` group plus a total row recomputed over all rows.

    The total is a separate aggregation of the same rows (never a sum of the
    group values), marked by ``is_total``.
    """
    groups = semantic.headcount_table(star, by, where, measures).withColumn("is_total", F.lit(False))
    total = semantic.headcount_table(star, [], where, measures).select(
        *[F.lit(None).cast(groups.schema[c].dataType).alias(c) for c in by], *measures
    ).withColumn("is_total", F.lit(True))
    return groups.unionByName(total).select(*by, "is_total", *measures)


def attendance_hours_by_week(star: Star) -> DataFrame:
    """Hours worked, rows and absence rate per department and ISO week (Monday start).

    Each week also carries its US and UK holiday days from the calendar, so
    short weeks can be told apart from absence.
    """
    # The calendar has a fixed size; it is broadcast to the fact.
    days = F.broadcast(star.dim_date.select(
        "date_sk", F.to_date(F.date_trunc("week", "full_date")).alias("week_start"), "week_number"
    ))
    f = star.fact_attendance_daily.join(days, "date_sk").join(star.department_names(), "department_sk")
    agg = f.groupBy("department_name", "week_start", "week_number").agg(
        F.count(F.lit(1)).alias("attendance_rows"),
        F.count(F.when(F.col("is_absent"), F.lit(1))).alias("absent_rows"),
        F.sum("hours_worked").cast("decimal(15,2)").alias("hours_worked"),
    )
    weeks = star.dim_date.groupBy(F.to_date(F.date_trunc("week", "full_date")).alias("week_start")).agg(
        F.count(F.when(F.col("is_holiday_us"), F.lit(1))).alias("us_holiday_days"),
        F.count(F.when(F.col("is_holiday_uk"), F.lit(1))).alias("uk_holiday_days"),
    )
    out = agg.join(F.broadcast(weeks), "week_start", "left")
    return out.select(
        "department_name", "week_start", F.col("week_number").alias("iso_week"),
        "attendance_rows", "absent_rows", "hours_worked",
        ratio("absent_rows", "attendance_rows").alias("absence_rate"),
        "us_holiday_days", "uk_holiday_days",
    )
