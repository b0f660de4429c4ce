"""Checks of pay and attendance against the time for which people were employed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peoplestar.functions import business_key
from peoplestar.operators.dedup import latest_by_key
from peoplestar.plans.star import Star
from peoplestar.session import stored


def _by_month(people: DataFrame, first: Column, last: Column) -> DataFrame:
    """Each row once per month from that of ``first`` to that of ``last``, with its ``month_end``."""
    start, end = F.trunc(first, "month"), F.trunc(last, "month")
    months = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 month")))
    return people.select("*", F.explode(months).alias("_month")).withColumn("month_end", F.last_day("_month")).drop("_month")


def payroll_employment_check(star: Star) -> DataFrame:
    """Months in which somebody was paid without being employed, or employed without being paid.

    Missing pay is looked for from the first month with any pay to the last one that
    the extracts cover in full. Pay is reduced to months before people are joined to it.
    """
    records = latest_by_key(star.raw.payroll_records.select("payroll_id", "load_date", "employee_id", "pay_date", "net_pay_usd"),
                            "payroll_id", "load_date")
    paid = stored(records.groupBy(business_key("employee_id").alias("employee_id"), F.last_day("pay_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("pay_records"), F.sum("net_pay_usd").alias("net_pay")), "paid_months")
    people = star.latest_rows.select("employee_id", "hire_date", "termination_date", F.lit(True).alias("_known"))
    problem = F.when(F.col("_known").isNull(), "unknown_employee").when(F.col("hire_date") > F.col("month_end"), "before_hire").when(
        F.col("termination_date") < F.trunc("month_end", "month"), "after_leaving")
    unexpected = paid.join(people, "employee_id", "left").select("employee_id", "month_end", problem.alias("problem"), "pay_records", "net_pay")

    first = paid.agg(F.min("month_end")).scalar()
    next_day = F.date_add(star.raw.employee_extracts.agg(F.max("load_date")).scalar(), 1)
    last = F.date_sub(F.trunc(next_day, "month"), 1)
    employed = _by_month(people.where(F.col("hire_date").isNotNull() & first.isNotNull()),
                         F.greatest("hire_date", first), F.least("termination_date", last))
    unpaid = employed.join(paid, ["employee_id", "month_end"], "left_anti").select(
        "employee_id", "month_end", F.lit("no_pay").alias("problem"), F.lit(0).cast("long").alias("pay_records"),
        F.lit(None).cast(paid.schema["net_pay"].dataType).alias("net_pay"))
    return unexpected.where("problem is not null").unionByName(unpaid)


def _day_bit(date: Column | str) -> Column:
    """A number in which only the bit of the date's day of the month is set, the first day being the lowest bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.day(date) - 1)


def missing_attendance_days(star: Star) -> DataFrame:
    """Working days per employee and month, and how many of them have no attendance record.

    A month's days are the bits of one number, so that each employee has a row per
    month rather than one per day, and missing days come from a comparison of two numbers.
    Days count from the first to the last work date of the whole table.
    """
    recorded = stored(star.raw.attendance_records.groupBy(
        business_key("employee_id").alias("employee_id"), F.last_day("work_date").alias("month_end")).agg(
        F.bit_or(_day_bit("work_date")).alias("_recorded"), F.min("work_date").alias("_first"), F.max("work_date").alias("_last")), "recorded_days")
    first, last = recorded.agg(F.min("_first")).scalar(), recorded.agg(F.max("_last")).scalar()
    weekdays = star.dim_date.where(F.col("full_date").between(first, last) & ~F.col("is_weekend"))
    # One row per month of the calendar.
    months = weekdays.groupBy(F.last_day("full_date").alias("month_end")).agg(
        F.bit_or(_day_bit("full_date")).alias("_any"),
        *[F.bit_or(F.when(~F.col(f"is_holiday_{c}"), _day_bit("full_date"))).alias(f"_{c}") for c in ("us", "uk")])

    people = _by_month(star.latest_rows.where("hire_date is not null").select(
        "employee_id", "hire_date", "termination_date", business_key("country").alias("_country")),
        F.greatest("hire_date", first), F.least("termination_date", last))
    working = F.when(F.col("_country") == "United States", F.col("_us")).when(F.col("_country") == "United Kingdom", F.col("_uk")).otherwise(F.col("_any"))
    before_hire = F.when(F.col("hire_date") > F.trunc("month_end", "month"), _day_bit("hire_date") - 1).otherwise(0)
    until_exit = F.when(F.col("termination_date") < F.col("month_end"), _day_bit("termination_date") * 2 - 1).otherwise(-1)
    expected = working.bitwiseAND(F.bitwise_not(before_hire)).bitwiseAND(until_exit)
    days = people.join(F.broadcast(months), "month_end").withColumn("_expected", expected).where("_expected != 0").join(
        recorded, ["employee_id", "month_end"], "left").withColumn(
        "_missing", F.col("_expected").bitwiseAND(F.bitwise_not(F.coalesce("_recorded", F.lit(0)))))
    # The bits below the lowest one that is set.
    days_before = F.bit_count(F.col("_missing").bitwiseAND(-F.col("_missing")) - 1)
    n_expected, n_missing = F.bit_count("_expected").cast("long"), F.bit_count("_missing").cast("long")
    return days.select(
        "employee_id", "month_end", n_expected.alias("expected_days"), (n_expected - n_missing).alias("recorded_days"),
        n_missing.alias("missing_days"),
        F.when(F.col("_missing") != 0, F.date_add(F.trunc("month_end", "month"), days_before)).alias("first_missing"))
