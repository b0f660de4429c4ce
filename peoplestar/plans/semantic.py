"""Sliceable measures: every report measure as ``name(star, by=(), where=None)``.

A visual's grouping becomes ``by`` (column names of the measure's model) and
its slicers become ``where`` (a Column predicate over the same model). The
models are the facts joined to every dimension attribute:

* snapshot model: ``fact_headcount_snapshot`` with calendar, department,
  grade and employee attributes (gender, age band, location, ...);
* payroll model: ``fact_payroll_monthly`` with the same dimensions;
* employee model: the employee dimension alone (for attrition counts and pay
  equity).

Both fact models carry ``period_month`` and ``period_year`` (first day of the
fact date's month and year) so any measure can be compared across periods
with :func:`period_comparison` and the seven time functions built on it.

Measures count distinct employee versions and return NULL for an empty
count. Filters on dates choose output periods; put them on the result
rather than in ``where`` for rolling measures, whose windows read earlier
dates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import blank_aware_diff, ratio
from peoplestar.plans.measures import compare_periods, rolling_measures
from peoplestar.plans.star import Star

EMPLOYEE_ATTRIBUTES = [
    "employee_id", "first_name", "last_name", "manager_id", "location", "is_current", "gender",
    "ethnicity", "age_band", "exit_reason", "attrition_category", "attrition_category_sort",
    "attrition_risk_score", "base_salary",
]


def _dims(star: Star, fact: DataFrame) -> DataFrame:
    # The calendar has a fixed size; the other dimensions are left to adaptive execution.
    dates = F.broadcast(star.dim_date.select(
        "date_sk", F.col("full_date").alias("date"), "year", "quarter", "month", "month_name",
        "fiscal_year", "fiscal_quarter", "week_number", "is_holiday",
    ))
    dept = star.dim_department.select(
        "department_sk", "department_id", "department_name", "division",
        F.col("cost_center").alias("department_cost_center"),
    )
    emp = star.dim_employee.select("employee_sk", *EMPLOYEE_ATTRIBUTES)
    fact_date = F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
    out = (
        fact.withColumns({
            "period_month": F.trunc(fact_date, "month"),
            "period_year": F.trunc(fact_date, "year"),
            "fact_date": fact_date,
        })
        .join(dates, "date_sk", "left")
        .join(dept, "department_sk", "left")
        .join(emp, "employee_sk", "left")
    )
    if "job_grade_sk" in fact.columns:
        grade = star.dim_job_grade.select(
            "job_grade_sk", "job_grade_id", "grade_name", "grade_level",
            "salary_band_min", "salary_band_max",
        )
        out = out.join(grade, "job_grade_sk", "left")
    return out


def snapshot_model(star: Star) -> DataFrame:
    return _dims(star, star.fact_headcount_snapshot)


def payroll_model(star: Star) -> DataFrame:
    return _dims(star, star.fact_payroll_monthly)


def employee_model(star: Star) -> DataFrame:
    return star.dim_employee


def _where(df: DataFrame, where: Column | None) -> DataFrame:
    return df if where is None else df.where(where)


def _nonzero(c: Column) -> Column:
    return F.nullif(c, F.lit(0)).cast("long")


# Headcount family ---------------------------------------------------------------

HEADCOUNT_MEASURES = [
    "active_headcount", "new_hires", "terminations", "avg_tenure_years", "avg_tenure_days",
    "net_headcount_change", "attrition_rate", "headcount_signed",
]


def headcount_table(star: Star, by: Sequence[str] = (), where: Column | None = None,
                    measures: Sequence[str] = tuple(HEADCOUNT_MEASURES),
                    gender: str | None = None) -> DataFrame:
    """Several headcount measures in one pass over the snapshot.

    ``gender`` selects one gender. ``headcount_signed`` is negative where men are
    selected, by that or by grouping by ``gender``; a group that merely happens to
    hold only men stays positive.
    """
    by = list(by)
    m = _where(snapshot_model(star), where)
    if gender is not None:
        m = m.where(F.col("gender") == gender)
    men = F.coalesce(F.col("gender") == "Male", F.lit(False)) if "gender" in by else F.lit(gender == "Male")
    active = F.col("is_active")
    per_emp = m.groupBy(*by, "employee_sk").agg(
        F.bool_or(active).alias("_a"),
        F.bool_or(active & F.col("is_new_hire")).alias("_h"),
        F.bool_or(F.col("is_termination")).alias("_t"),
        F.sum(F.when(active, F.col("tenure_days").cast("long"))).alias("_at"),
        F.count(F.when(active, F.lit(1))).alias("_an"),
        F.sum(F.col("tenure_days").cast("long")).alias("_tt"),
        F.count(F.lit(1)).alias("_tn"),
    )

    def flag(c: str) -> Column:
        return _nonzero(F.count(F.when(F.col(c), F.lit(1))))

    agg = per_emp.groupBy(*by).agg(
        flag("_a").alias("active_headcount"),
        flag("_h").alias("new_hires"),
        flag("_t").alias("terminations"),
        (ratio(F.sum("_at"), F.sum("_an")) / 365.0).alias("avg_tenure_years"),
        ratio(F.sum("_tt"), F.sum("_tn")).alias("avg_tenure_days"),
    )
    full = agg.select(
        *by, "active_headcount", "new_hires", "terminations", "avg_tenure_years",
        "avg_tenure_days",
        blank_aware_diff("new_hires", "terminations").cast("long").alias("net_headcount_change"),
        ratio("terminations", "active_headcount").alias("attrition_rate"),
        F.when(men, -F.col("active_headcount"))
        .otherwise(F.col("active_headcount")).alias("headcount_signed"),
    )
    return full.select(*by, *measures)


def _single(name: str) -> Callable:
    def measure(star: Star, by: Sequence[str] = (), where: Column | None = None,
                gender: str | None = None) -> DataFrame:
        return headcount_table(star, by, where, [name], gender)

    measure.__name__ = name
    measure.__doc__ = f"The ``{name}`` headcount measure grouped by ``by``."
    return measure


active_headcount = _single("active_headcount")
new_hires = _single("new_hires")
terminations = _single("terminations")
avg_tenure_years = _single("avg_tenure_years")
avg_tenure_days = _single("avg_tenure_days")
net_headcount_change = _single("net_headcount_change")
attrition_rate = _single("attrition_rate")
headcount_signed = _single("headcount_signed")


def rolling_table(star: Star, by: Sequence[str] = (), where: Column | None = None, later_months: bool = False) -> DataFrame:
    """Rolling 12-month average headcount, terminations, attrition rate and YTD terminations.

    One row per ``by`` group and month-end of the snapshot. The window of a
    month-end A covers snapshot dates from A shifted back 11 calendar months
    to A. With ``later_months``, months after the last snapshot whose window
    still reaches it have rows too.
    """
    m = _where(snapshot_model(star), where).withColumn("snapshot_date", F.col("fact_date"))
    out = rolling_measures(m, list(by))
    last = star.month_ends.agg(F.max("snapshot_date")).scalar()
    return out if later_months else out.where(F.col("month_end") <= last)


def _rolling(name: str) -> Callable:
    def measure(star: Star, by: Sequence[str] = (), where: Column | None = None, later_months: bool = False) -> DataFrame:
        return rolling_table(star, by, where, later_months).select(*by, "month_end", name)

    measure.rolling = True
    measure.__name__ = name
    measure.__doc__ = f"The ``{name}`` measure per ``by`` group and month-end."
    return measure


rolling_avg_headcount = _rolling("rolling_avg_headcount")
rolling_terminations = _rolling("rolling_terminations")
rolling_attrition_rate = _rolling("rolling_attrition_rate")
ytd_terminations = _rolling("ytd_terminations")


def attrition_count(star: Star, by: Sequence[str] = ("attrition_category",),
                    where: Column | None = None) -> DataFrame:
    """Distinct employee versions of the employee dimension per ``by`` group."""
    e = _where(employee_model(star), where)
    return e.groupBy(*by).agg(F.count_distinct("employee_sk").alias("attrition_count"))


# Payroll family ----------------------------------------------------------------------

PAYROLL_MEASURES = [
    "total_payroll_cost", "total_net_pay", "total_overtime_pay", "total_deductions",
    "avg_payroll_per_employee", "overtime_share",
]


def payroll_table(star: Star, by: Sequence[str] = (), where: Column | None = None,
                  measures: Sequence[str] = tuple(PAYROLL_MEASURES)) -> DataFrame:
    """Several payroll measures in one pass over the payroll fact."""
    by = list(by)
    m = _where(payroll_model(star), where)
    per_emp = m.groupBy(*by, "employee_sk").agg(
        F.sum("gross_pay").alias("_g"), F.sum("net_pay").alias("_n"),
        F.sum("overtime_pay").alias("_o"), F.sum("deductions").alias("_d"),
    )
    agg = per_emp.groupBy(*by).agg(
        F.sum("_g").cast("decimal(22,2)").alias("total_payroll_cost"),
        F.sum("_n").cast("decimal(22,2)").alias("total_net_pay"),
        F.sum("_o").cast("decimal(22,2)").alias("total_overtime_pay"),
        F.sum("_d").cast("decimal(22,2)").alias("total_deductions"),
        F.count(F.lit(1)).alias("_paid"),
    )
    full = agg.withColumns({
        "avg_payroll_per_employee": ratio("total_payroll_cost", "_paid"),
        "overtime_share": ratio("total_overtime_pay", "total_payroll_cost"),
    })
    return full.select(*by, *measures)


def _payroll_single(name: str) -> Callable:
    def measure(star: Star, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
        return payroll_table(star, by, where, [name])

    measure.__name__ = name
    measure.__doc__ = f"The ``{name}`` payroll measure grouped by ``by``."
    return measure


total_payroll_cost = _payroll_single("total_payroll_cost")
total_net_pay = _payroll_single("total_net_pay")
total_overtime_pay = _payroll_single("total_overtime_pay")
total_deductions = _payroll_single("total_deductions")
avg_payroll_per_employee = _payroll_single("avg_payroll_per_employee")
overtime_share = _payroll_single("overtime_share")


def avg_salary_by_grade(star: Star, by: Sequence[str] = (), where: Column | None = None,
                        per_grade_denominator: bool = False) -> DataFrame:
    """Mean over the group's grades of grade payroll per paid employee.

    By default each grade's payroll is divided by the paid employees of the
    whole group, as the report measure does; ``per_grade_denominator=True``
    divides by the grade's own paid employees instead. Both agree when
    ``grade_name`` is in ``by``.
    """
    by = list(by)
    m = _where(payroll_model(star), where)
    grade_key = [] if "grade_name" in by else ["grade_name"]
    per_emp = m.groupBy(*by, *grade_key, "employee_sk").agg(F.sum("gross_pay").alias("_g"))
    per_grade = per_emp.groupBy(*by, *grade_key).agg(
        F.sum("_g").alias("_g"), F.count(F.lit(1)).alias("_e")
    )
    if per_grade_denominator or not grade_key:
        return per_grade.groupBy(*by).agg(F.avg(ratio("_g", "_e")).alias("avg_salary_by_grade"))
    group_emps = m.groupBy(*by).agg(F.count_distinct("employee_sk").alias("_ge"))
    keys = [F.col(k).eqNullSafe(F.col(f"_e_{k}")) for k in by]
    ge = group_emps.select(*[F.col(k).alias(f"_e_{k}") for k in by], "_ge")
    joined = per_grade.join(ge, keys) if by else per_grade.withColumn("_ge", ge.select("_ge").scalar())
    return joined.groupBy(*by).agg(F.avg(ratio("_g", "_ge")).alias("avg_salary_by_grade"))


def salary_variance_vs_band(star: Star, by: Sequence[str] = (), where: Column | None = None,
                            grades: Column | None = None) -> DataFrame:
    """(avg_salary_by_grade - band midpoint) / midpoint.

    The midpoint is the mean over all selected grades, whether or not anyone in the
    group was paid in them. Grades are selected by ``grades``, a condition on the grade
    dimension, and by grade attributes in ``by``; other grouping leaves it unchanged.
    """
    by = list(by)
    selected = _where(star.dim_job_grade, grades)
    if grades is not None:
        names = F.col("grade_name").isin([r.grade_name for r in selected.select("grade_name").distinct().collect()])
        where = names if where is None else where & names
    avg = avg_salary_by_grade(star, by, where)
    own = [c for c in by if c in selected.columns]
    middle = F.avg((F.col("salary_band_min") + F.col("salary_band_max")).cast("double") / 2.0)
    mid = selected.groupBy(*[F.col(c).alias(f"_m_{c}") for c in own]).agg(middle.alias("_midpoint"))
    if own:
        j = avg.join(mid, [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in own], "left")
    else:
        j = avg.withColumn("_midpoint", mid.select("_midpoint").scalar())
    change = blank_aware_diff("avg_salary_by_grade", "_midpoint")
    return j.select(*by, F.try_divide(change, F.nullif(F.col("_midpoint"), F.lit(0.0)))
                    .alias("salary_variance_vs_band"))


def pay_equity_gap(star: Star, by: Sequence[str] = ("gender",), where: Column | None = None
                   ) -> DataFrame:
    """(mean of per-gender mean base salary - overall mean) / overall mean per group.

    The overall mean drops only the gender grouping. With ``gender`` in
    ``by`` each row compares one gender with its group's mean.
    """
    by = list(by)
    rest = [c for c in by if c != "gender"]
    e = _where(employee_model(star), where)
    per_gender = e.groupBy(*rest, "gender").agg(
        F.sum("base_salary").alias("_s"), F.count("base_salary").alias("_n")
    )
    base = per_gender.groupBy(*rest).agg(
        F.sum("_s").alias("_bs"), F.sum("_n").alias("_bn"),
        F.avg(ratio("_s", "_n")).alias("_mean_of_means"),
    )
    overall = ratio("_bs", "_bn")
    if "gender" in by:
        value = ratio("_s", "_n")
        left = per_gender
    else:
        value = F.col("_mean_of_means")
        left = None
    if left is not None and rest:
        k = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in rest]
        j = left.join(base.select(*[F.col(c).alias(f"_b_{c}") for c in rest], "_bs", "_bn"), k)
    elif left is not None:
        j = left.withColumns({"_bs": base.select("_bs").scalar(), "_bn": base.select("_bn").scalar()})
    else:
        j = base
    gap = F.try_divide(value - overall, F.nullif(overall, F.lit(0.0)))
    return j.select(*by, gap.alias("pay_equity_gap"))


# Time comparisons ----------------------------------------------------------------------

def _per_period(measure: Callable, star: Star, by: list[str], where: Column | None, grain: str) -> DataFrame:
    """``by, period`` and the measure, where ``period`` is the first day of the month or year."""
    if measure in (attrition_count, pay_equity_gap):
        raise ValueError(f"{measure.__name__} has no date to compare periods by")
    if not getattr(measure, "rolling", False):
        return measure(star, [*by, f"period_{grain}"], where).withColumnRenamed(f"period_{grain}", "period")
    # A rolling measure's value in a period is the one at its last month-end.
    values = measure(star, by, where, later_months=True)
    if grain == "year":
        values = values.where(F.month("month_end") == 12)
    return values.select(*by, F.trunc("month_end", grain).alias("period"), measure.__name__)


def period_comparison(measure: Callable, star: Star, by: Sequence[str] = (),
                      where: Column | None = None, grain: str = "month",
                      lag: str = "year") -> DataFrame:
    """A measure per period next to its value one ``lag`` (``year`` or ``month``) earlier.

    Columns: ``by``, ``period`` (first day of the ``grain`` period),
    ``current_value``, ``prior_value``, ``change`` (a missing side counts as
    0, NULL only if both are missing) and ``change_pct`` (NULL for a missing
    or zero prior value). Missing periods are not skipped over. The month
    before a year is the December before it. Measures of the employee table have no
    date and are refused.
    """
    by = list(by)
    values = _per_period(measure, star, by, where, grain)
    months = 12 if lag == "year" else 1
    prior = None
    if grain == "year" and lag == "month":
        monthly = _per_period(measure, star, by, where, "month")
        prior = monthly.where(F.month("period") == 12).withColumn("period", F.trunc("period", "year"))
        months = 12

    def shift(c: Column, forward: bool) -> Column:
        return F.add_months(c, months if forward else -months)

    return compare_periods(values, by, "period", values.columns[-1], shift, "prior_value", "change", "change_pct", prior=prior)


def current_period(measure, star, by=(), where=None, grain="month") -> DataFrame:
    """The measure itself per period."""
    return _per_period(measure, star, list(by), where, grain)


def prior_year(measure, star, by=(), where=None, grain="month") -> DataFrame:
    return period_comparison(measure, star, by, where, grain, "year").select(
        *by, "period", F.col("prior_value").alias("prior_year"))


def yoy_change(measure, star, by=(), where=None, grain="month") -> DataFrame:
    return period_comparison(measure, star, by, where, grain, "year").select(
        *by, "period", F.col("change").alias("yoy_change"))


def yoy_change_pct(measure, star, by=(), where=None, grain="month") -> DataFrame:
    return period_comparison(measure, star, by, where, grain, "year").select(
        *by, "period", F.col("change_pct").alias("yoy_change_pct"))


def prior_month(measure, star, by=(), where=None, grain="month") -> DataFrame:
    return period_comparison(measure, star, by, where, grain, "month").select(
        *by, "period", F.col("prior_value").alias("prior_month"))


def mom_change(measure, star, by=(), where=None, grain="month") -> DataFrame:
    return period_comparison(measure, star, by, where, grain, "month").select(
        *by, "period", F.col("change").alias("mom_change"))


def mom_change_pct(measure, star, by=(), where=None, grain="month") -> DataFrame:
    return period_comparison(measure, star, by, where, grain, "month").select(
        *by, "period", F.col("change_pct").alias("mom_change_pct"))
