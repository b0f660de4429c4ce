"""Report measures over the star: headcount, attrition, payroll and pay equity.

Measures count distinct employee *versions* (``employee_sk``), as the BI model
does, and return NULL for an empty distinct count. Distinct counts are computed
in two levels: first one row per (group, employee_sk) with flags OR-ed
together, then plain counts. That keeps map-side partial aggregation and avoids
expanding rows once per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peoplestar.functions import blank_aware_diff, ratio
from peoplestar.operators.calendar import CALENDAR_END, CALENDAR_START
from peoplestar.plans.star import Star
from peoplestar.session import stored


def _nonzero(c: Column) -> Column:
    return F.nullif(c, F.lit(0)).cast("long")


def _date_of(date_sk: str = "date_sk") -> Column:
    return F.to_date(F.col(date_sk).cast("string"), "yyyyMMdd")


def _count_flag(name: str) -> Column:
    return F.count(F.when(F.col(name), F.lit(1)))


# Headcount ------------------------------------------------------------------

def headcount_measures(star: Star) -> DataFrame:
    """Active headcount, hires, leavers, tenure, net change and attrition per department and month-end."""
    return headcount_of(star.snapshot_with_dates())


def headcount_of(f: DataFrame) -> DataFrame:
    """The headcount measures of snapshot rows that have ``department_name`` and ``snapshot_date``."""
    keys = ["department_name", "snapshot_date"]
    active = F.col("is_active")
    per_emp = f.groupBy(*keys, "employee_sk").agg(
        F.bool_or(active).alias("_a"),
        F.bool_or(active & F.col("is_new_hire")).alias("_h"),
        F.bool_or(F.col("is_termination")).alias("_t"),
        F.sum(F.when(active, F.col("tenure_days").cast("long"))).alias("_act_tenure"),
        F.count(F.when(active, F.lit(1))).alias("_act_rows"),
        F.sum(F.col("tenure_days").cast("long")).alias("_tenure"),
        F.count(F.lit(1)).alias("_rows"),
    )
    agg = per_emp.groupBy(*keys).agg(
        _nonzero(_count_flag("_a")).alias("active_headcount"),
        _nonzero(_count_flag("_h")).alias("new_hires"),
        _nonzero(_count_flag("_t")).alias("terminations"),
        (ratio(F.sum("_act_tenure"), F.sum("_act_rows")) / 365.0).alias("avg_tenure_years"),
        ratio(F.sum("_tenure"), F.sum("_rows")).alias("avg_tenure_days"),
    )
    return agg.select(
        *keys,
        "active_headcount",
        "new_hires",
        "terminations",
        "avg_tenure_years",
        "avg_tenure_days",
        blank_aware_diff("new_hires", "terminations").cast("long").alias("net_headcount_change"),
        ratio("terminations", "active_headcount").alias("attrition_rate"),
    )


def _period_bridge(star: Star) -> DataFrame:
    """(month_end, snapshot date in its rolling window, in its year-to-date) pairs.

    The window of a month-end A runs from A shifted back 11 calendar months
    (day clamped to the month's length) to A. Both sides are the reported
    month-ends, so the bridge has at most months x months rows.
    """
    anchors = star.month_ends.select(F.col("snapshot_date").alias("month_end"))
    dates = star.month_ends.select(F.col("snapshot_date").alias("d"))
    a, d = F.col("month_end"), F.col("d")
    return anchors.join(F.broadcast(dates), (d <= a) & (d >= F.add_months(a, -11))).select(
        "month_end",
        F.col("d").alias("snapshot_date"),
        (d >= F.trunc(a, "year")).alias("in_ytd"),
    )


def rolling_attrition_measures(star: Star) -> DataFrame:
    """Rolling 12-month average headcount, terminations and attrition rate, and YTD terminations."""
    f = star.fact_headcount_snapshot.withColumn("snapshot_date", _date_of())
    # Distinct active versions per snapshot date: one row per month-end.
    per_date = (
        f.where("is_active").groupBy("snapshot_date")
        .agg(F.count_distinct("employee_sk").alias("_active"))
    )
    bridge = F.broadcast(_period_bridge(star))
    avg_hc = per_date.join(bridge, "snapshot_date").groupBy("month_end").agg(
        F.avg(F.col("_active").cast("double")).alias("rolling_avg_headcount")
    )
    # Leavers: distinct versions per (snapshot date), then fanned out to windows.
    leavers = f.where("is_termination").select("snapshot_date", "employee_sk").distinct()
    term = leavers.join(bridge, "snapshot_date").groupBy("month_end").agg(
        _nonzero(F.count_distinct("employee_sk")).alias("rolling_terminations"),
        _nonzero(F.count_distinct(F.when(F.col("in_ytd"), F.col("employee_sk"))))
        .alias("ytd_terminations"),
    )
    months = star.month_ends.select(F.col("snapshot_date").alias("month_end"))
    out = months.join(avg_hc, "month_end", "left").join(term, "month_end", "left")
    return out.select(
        "month_end",
        "rolling_avg_headcount",
        "rolling_terminations",
        ratio("rolling_terminations", "rolling_avg_headcount").alias("rolling_attrition_rate"),
        "ytd_terminations",
    )


def rolling_measures(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rolling and year-to-date measures per ``by`` group, for every month whose window holds snapshot rows.

    ``rows`` are snapshot rows with ``snapshot_date``, a month-end. A month's window is
    itself and the eleven before it. Each month's active and leaving versions are kept as
    bitmaps of their keys, so a version that several months of a window share is counted
    once by merging their bitmaps, and the rows are read and shuffled only once.
    """
    sk, date = F.col("employee_sk"), F.col("snapshot_date")

    def versions(flag: str) -> Column:
        return F.bitmap_construct_agg(F.when(F.col(flag), F.bitmap_bit_position(sk)))

    monthly = rows.groupBy(*by, date, F.bitmap_bucket_number(sk).alias("_bucket")).agg(
        F.bitmap_count(versions("is_active")).alias("_active"), versions("is_termination").alias("_left"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(11)))
    windows = monthly.withColumn("_ahead", ahead).withColumn("month_end", F.last_day(F.add_months(date, F.col("_ahead"))))
    same_year = F.year("month_end") == F.year(date)
    merged = windows.groupBy(*by, "month_end", "_bucket").agg(
        F.sum("_active").alias("_active"),
        F.bit_or(F.when(F.col("_active") > 0, F.expr("shiftleft(1, _ahead)"))).alias("_months"),
        F.bitmap_count(F.bitmap_or_agg("_left")).alias("_rolling"),
        F.bitmap_count(F.bitmap_or_agg(F.when(same_year, F.col("_left")))).alias("_ytd"))
    totals = merged.groupBy(*by, "month_end").agg(
        ratio(F.sum("_active"), F.bit_count(F.bit_or("_months"))).alias("rolling_avg_headcount"),
        _nonzero(F.sum("_rolling")).alias("rolling_terminations"), _nonzero(F.sum("_ytd")).alias("ytd_terminations"))
    return totals.select(*by, "month_end", "rolling_avg_headcount", "rolling_terminations",
                         ratio("rolling_terminations", "rolling_avg_headcount").alias("rolling_attrition_rate"), "ytd_terminations")


# Payroll --------------------------------------------------------------------

def _payroll_with_dates(star: Star) -> DataFrame:
    return star.fact_payroll_monthly.withColumns({
        "pay_year": (F.col("date_sk") / 10000).cast("int"),
        "pay_month": ((F.col("date_sk") / 100).cast("int") % 100).cast("int"),
    })


def payroll_measures(star: Star) -> DataFrame:
    """Payroll cost, net pay, overtime, deductions, paid employees and ratios per department and month."""
    f = _payroll_with_dates(star).join(
        star.department_names(), "department_sk"
    )
    keys = ["department_name", "pay_year", "pay_month"]
    per_emp = f.groupBy(*keys, "employee_sk").agg(
        F.sum("gross_pay").alias("_gross"),
        F.sum("net_pay").alias("_net"),
        F.sum("overtime_pay").alias("_ot"),
        F.sum("deductions").alias("_ded"),
    )
    agg = per_emp.groupBy(*keys).agg(
        F.sum("_gross").cast("decimal(22,2)").alias("total_payroll_cost"),
        F.sum("_net").cast("decimal(22,2)").alias("total_net_pay"),
        F.sum("_ot").cast("decimal(22,2)").alias("total_overtime_pay"),
        F.sum("_ded").cast("decimal(22,2)").alias("total_deductions"),
        F.count(F.lit(1)).alias("paid_employees"),
    )
    return agg.withColumns({
        "avg_payroll_per_employee": ratio("total_payroll_cost", "paid_employees"),
        "overtime_share": ratio("total_overtime_pay", "total_payroll_cost"),
    })


def _salaries_by_year(star: Star) -> DataFrame:
    """One row per pay year: ``grades``, each with its payroll per paid employee, and ``overall``, that of all grades.

    Payroll is read and aggregated once, per year, grade and employee. An employee paid in
    several grades counts once in the year, in the first of them.
    """
    f = _payroll_with_dates(star).join(star.grade_names(), "job_grade_sk")
    paid = f.groupBy("pay_year", "employee_sk", "grade_name").agg(F.sum("gross_pay").alias("_gross"))
    place = F.row_number().over(Window.partitionBy("pay_year", "employee_sk").orderBy("grade_name"))
    by_grade = paid.withColumn("_place", place).groupBy("pay_year", "grade_name").agg(
        F.sum("_gross").alias("_gross"), F.count(F.lit(1)).alias("_employees"),
        F.count(F.when(F.col("_place") == 1, F.lit(1))).alias("_new_employees"))
    return by_grade.groupBy("pay_year").agg(
        F.collect_list(F.struct("grade_name", ratio("_gross", "_employees").alias("avg_salary"))).alias("grades"),
        F.try_divide(ratio(F.sum("_gross"), F.sum("_new_employees")), F.count("_gross").cast("double")).alias("overall"))


def avg_salary_by_grade(star: Star) -> DataFrame:
    """Payroll per paid employee by grade and year, plus the all-grades value per year.

    The all-grades value divides the year's payroll per paid employee by the
    number of grades that had pay that year, as the report measure does.
    """
    def row(grade: Column, is_total: bool, salary: Column) -> Column:
        return F.struct(grade.alias("grade_name"), F.lit(is_total).alias("is_total"), salary.alias("avg_salary"))

    grades = F.transform("grades", lambda g: row(g["grade_name"], False, g["avg_salary"]))
    total = F.array(row(F.lit(None).cast("string"), True, F.col("overall")))
    return _salaries_by_year(star).select("pay_year", F.inline(F.concat(grades, total)))


def salary_variance_vs_band(star: Star) -> DataFrame:
    """Each grade's yearly payroll per employee against its frozen band midpoint.

    One row per grade of the dimension and pay year of the fact. A grade
    without pay that year counts as 0, so it reads -100%.
    """
    midpoint = (F.col("salary_band_min") + F.col("salary_band_max")).cast("double") / 2.0
    # Scalar subquery: the grade dimension holds a handful of rows.
    bands = star.dim_job_grade.agg(F.collect_list(F.struct("grade_name", midpoint.alias("midpoint")))).scalar()
    joined = _salaries_by_year(star).select("pay_year", "grades", F.inline(bands)).withColumn(
        "avg_salary", F.get(F.filter("grades", lambda g: g["grade_name"] == F.col("grade_name")), F.lit(0))["avg_salary"])
    return joined.select(
        "pay_year",
        "grade_name",
        "avg_salary",
        "midpoint",
        F.try_divide(F.coalesce(F.col("avg_salary"), F.lit(0.0)) - F.col("midpoint"),
                     F.nullif(F.col("midpoint"), F.lit(0.0))).alias("variance_pct"),
    )


def _salary_means(dim_employee: DataFrame, keys: list[str]) -> DataFrame:
    return dim_employee.groupBy(*keys).agg(
        F.sum("base_salary").alias("_sum"), F.count("base_salary").alias("_n")
    )


def pay_equity_gap(star: Star, by: tuple[str, ...] = ("department_id",)) -> DataFrame:
    """Each gender's mean base salary against the all-gender mean of its group.

    Every version counts once, leavers included; NULL gender is its own
    group. The baseline is re-aggregated from the per-gender sums, so it is
    the exact all-gender mean, not a mean of means.
    """
    keys = list(by)
    per_gender = _salary_means(star.dim_employee, keys + ["gender"])
    baseline = per_gender.groupBy(*keys).agg(
        F.sum("_sum").alias("_bsum"), F.sum("_n").alias("_bn")
    )
    if keys:
        base = baseline.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_bsum", "_bn")
        cond = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
        joined = per_gender.join(base, cond).drop(*[f"_b_{k}" for k in keys])
    else:
        # Company-wide: the baseline is one row, read as two scalar subqueries.
        joined = per_gender.withColumns({
            "_bsum": baseline.select("_bsum").scalar(),
            "_bn": baseline.select("_bn").scalar(),
        })
    group_mean = ratio("_sum", "_n")
    base_mean = ratio("_bsum", "_bn")
    return joined.select(
        *keys,
        "gender",
        group_mean.alias("group_mean"),
        base_mean.alias("department_mean" if keys else "company_mean"),
        F.try_divide(group_mean - base_mean, F.nullif(base_mean, F.lit(0.0))).alias(
            "pay_equity_gap"
        ),
    )


# Time comparisons -------------------------------------------------------------

def compare_periods(
    values: DataFrame,
    keys: list[str],
    period: str,
    value: str,
    shift,
    prior_name: str,
    change_name: str,
    pct_name: str,
    change_type: str | None = None,
    prior: DataFrame | None = None,
) -> DataFrame:
    """Compare a value with the same keys one period earlier, or with those in ``prior``.

    ``shift`` maps a period column to the period it is compared with. Rows
    exist where the current or the prior value is non-NULL; a missing period
    is not skipped over. The change counts a missing side as 0 and is NULL
    only when both are missing; the percentage is NULL for a missing or zero
    prior value. The self-join is a full outer equi-join on the keys.
    """
    cur = values.where(F.col(value).isNotNull()).select(
        *keys, period, F.col(value).alias("current_value")
    )
    nxt = (values if prior is None else prior).where(F.col(value).isNotNull()).select(
        *[F.col(k).alias(f"_p_{k}") for k in keys],
        shift(F.col(period), forward=True).alias(f"_p_{period}"),
        F.col(value).alias(prior_name),
    )
    cond = [cur[k].eqNullSafe(nxt[f"_p_{k}"]) for k in keys] + [cur[period] == nxt[f"_p_{period}"]]
    j = cur.join(nxt, cond, "full_outer")
    change = blank_aware_diff("current_value", prior_name)
    if change_type:
        change = change.cast(change_type)
    return j.select(
        *[F.coalesce(F.col(k), F.col(f"_p_{k}")).alias(k) for k in keys],
        F.coalesce(F.col(period), F.col(f"_p_{period}")).alias(period),
        "current_value",
        prior_name,
        change.alias(change_name),
        F.try_divide(change.cast("double"), F.nullif(F.col(prior_name), F.lit(0)).cast("double"))
        .alias(pct_name),
    )


def _month_end_shift(c: Column, forward: bool) -> Column:
    return F.last_day(F.add_months(c, 1 if forward else -1))


def headcount_mom(star: Star) -> DataFrame:
    """Active headcount per department against the previous calendar month-end."""
    hm = headcount_measures(star).select(
        "department_name", F.col("snapshot_date").alias("month_end"), "active_headcount"
    )
    return compare_periods(
        hm, ["department_name"], "month_end", "active_headcount", _month_end_shift,
        "prior_month", "mom_change", "mom_change_pct", "long",
    )


def rolling_attrition_mom(star: Star) -> DataFrame:
    """Rolling 12-month attrition rate against the previous month-end."""
    r = rolling_attrition_measures(star).select("month_end", "rolling_attrition_rate")
    return compare_periods(
        r, [], "month_end", "rolling_attrition_rate", _month_end_shift,
        "prior_month", "mom_change", "mom_change_pct", "double",
    )


def payroll_cost_yoy(star: Star) -> DataFrame:
    """Monthly payroll cost per department against the same month a year earlier."""
    pm = payroll_measures(star).select(
        "department_name", "pay_year", "pay_month", "total_payroll_cost"
    ).withColumn("_period", F.make_date("pay_year", "pay_month", F.lit(1)))

    def year_shift(c: Column, forward: bool) -> Column:
        return F.add_months(c, 12 if forward else -12)

    out = compare_periods(
        pm, ["department_name"], "_period", "total_payroll_cost", year_shift,
        "prior_year", "yoy_change", "yoy_change_pct", "decimal(23,2)",
    )
    return out.select(
        "department_name",
        F.year("_period").alias("pay_year"),
        F.month("_period").alias("pay_month"),
        "current_value",
        "prior_year",
        "yoy_change",
        "yoy_change_pct",
    )


def compare_months(values: DataFrame, keys: list[str], month: str = "month_end", value: str = "current_value") -> DataFrame:
    """Each monthly value next to the same keys' in the month before and in the same month a year earlier.

    ``month`` holds last days of months; missing months aren't skipped over. Each value
    is sent to the three months in which it counts, so one shuffle brings them together.
    """
    late = F.explode(F.array(F.lit(0), F.lit(1), F.lit(12)))
    sent = values.where(F.col(value).isNotNull()).select(*keys, month, F.col(value).alias("_value"), late.alias("_late"))
    placed = sent.withColumn(month, F.last_day(F.add_months(month, F.col("_late"))))
    names = {0: "current_value", 1: "prior_month", 12: "prior_year"}
    met = placed.groupBy(*keys, month).agg(*[F.max(F.when(F.col("_late") == k, F.col("_value"))).alias(n) for k, n in names.items()])

    def change(name: str, prior: str) -> list[Column]:
        moved = blank_aware_diff("current_value", prior)
        return [moved.alias(name), F.try_divide(moved, F.nullif(F.col(prior), F.lit(0))).alias(f"{name}_pct")]

    return met.select(*keys, month, "current_value", "prior_month", *change("mom_change", "prior_month"),
                      "prior_year", *change("yoy_change", "prior_year"))


def measure_time_comparison(star: Star) -> DataFrame:
    """Every headcount, attrition and payroll measure per department and month, against last month and last year.

    All measures stand in one long table, so they are compared at once. Only months of the calendar count.
    """
    def long(table: DataFrame, month_end: Column, leave_out: tuple[str, ...]) -> DataFrame:
        names = [c for c in table.columns if c not in leave_out]
        wide = table.select("department_name", month_end.alias("month_end"), *[F.col(c).cast("double").alias(c) for c in names])
        return wide.unpivot(["department_name", "month_end"], names, "measure", "current_value")

    snapshot = stored(star.snapshot_with_dates(), "snapshot")
    headcount = headcount_of(snapshot)
    rolling = rolling_measures(snapshot, ["department_name"])
    payroll = payroll_measures(star)
    pay_month = F.last_day(F.make_date("pay_year", "pay_month", F.lit(1)))
    values = (long(headcount, F.last_day("snapshot_date"), ("department_name", "snapshot_date"))
              .unionAll(long(rolling, F.col("month_end"), ("department_name", "month_end")))
              .unionAll(long(payroll, pay_month, ("department_name", "pay_year", "pay_month", "paid_employees"))))
    known = F.col("month_end").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END))
    out = compare_months(values.where(known), ["measure", "department_name"]).where(known)
    return out.select("measure", "department_name", "month_end", "current_value", "prior_month", "mom_change", "mom_change_pct",
                      "prior_year", "yoy_change", "yoy_change_pct")
