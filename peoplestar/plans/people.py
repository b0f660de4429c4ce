"""Reports on people: reporting lines, absences, months of work, headcount by attribute and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peoplestar.functions import age_in_years, business_key, ratio
from peoplestar.operators.dedup import drop_copies, latest_by_key
from peoplestar.operators.scd2 import in_force_on
from peoplestar.plans.star import Star
from peoplestar.session import stored


def reporting_lines(master: DataFrame) -> DataFrame:
    """Each employed person's level, the head of their line and how many people are below them.

    ``master`` holds one accepted row per person. Everyone starts with a pointer to their
    manager, and each round doubles the distance: the pointer moves to where the person
    it points to points. So a line of a thousand levels takes ten rounds. Counts of people
    below grow along the same pointers. Lines that end are done once their pointers run out. When a
    round ends no further line, those left go round in circles.
    """
    employed = F.col("termination_date").isNull() | (F.col("termination_date") > F.col("load_date"))
    people = master.where(employed).select("employee_id", business_key("manager_id").alias("manager_id"))
    managers = people.select(F.col("employee_id").alias("manager_id"), F.lit(True).alias("_known"))
    named = people.join(managers, "manager_id", "left").select(
        "employee_id", F.when(F.col("_known") & (F.col("manager_id") != F.col("employee_id")), F.col("manager_id")).alias("manager_id"))
    lines = stored(named.select(
        "employee_id", "manager_id", F.col("manager_id").alias("up"), F.when(F.col("manager_id").isNull(), 0).otherwise(1).alias("level"),
        F.coalesce("manager_id", "employee_id").alias("top"), F.lit(1).cast("long").alias("people")), "lines")
    left, before = lines.where("up is not null").count(), None
    while left and left != before:
        ahead = lines.select(F.col("employee_id").alias("up"), F.col("up").alias("_up"), F.col("level").alias("_level"), F.col("top").alias("_top"))
        below = lines.where("up is not null").groupBy(F.col("up").alias("employee_id")).agg(F.sum("people").alias("_people"))
        lines = stored(lines.join(ahead, "up", "left").join(below, "employee_id", "left").select(
            "employee_id", "manager_id", F.col("_up").alias("up"), (F.col("level") + F.coalesce("_level", F.lit(0))).alias("level"),
            F.coalesce("_top", "top").alias("top"), (F.col("people") + F.coalesce("_people", F.lit(0))).alias("people")), "lines")
        before, left = left, lines.where("up is not null").count()
    ends = F.col("up").isNull()
    return lines.select("employee_id", "manager_id", (~ends).alias("in_loop"), F.when(ends, F.col("level")).alias("level"),
                        F.when(ends, F.col("top")).alias("top_employee_id"), F.when(ends, F.col("people") - 1).alias("total_reports"))


def _worked_days(attendance: DataFrame, *totals: F.Column) -> DataFrame:
    """One row per employee and work date; ``absent`` if every record of the date has the code ``A``."""
    absent = F.coalesce(business_key("attendance_code") == "A", F.lit(False))
    return attendance.groupBy(business_key("employee_id").alias("employee_id"), "work_date").agg(F.bool_and(absent).alias("absent"), *totals)


def absence_spells(attendance: DataFrame) -> DataFrame:
    """Each employee's absences, their spells and the Bradford factor: spells squared times days.

    A spell goes on until a recorded date that isn't absent. Dates without a record, such as
    weekends, don't end it. Records are reduced to days before they are brought together by employee.
    """
    days = _worked_days(attendance)
    present = F.sum(F.when(F.col("absent"), 0).otherwise(1)).over(Window.partitionBy("employee_id").orderBy("work_date"))
    spells = days.withColumn("_spell", present).where("absent").groupBy("employee_id", "_spell").agg(
        F.count(F.lit(1)).alias("_days"), F.max("work_date").alias("_last"))
    per_employee = spells.groupBy("employee_id").agg(
        F.sum("_days").alias("absent_days"), F.count(F.lit(1)).alias("spells"),
        F.max("_days").alias("longest_spell_days"), F.max("_last").alias("last_absence"))
    return per_employee.withColumn("bradford_factor", F.col("spells") * F.col("spells") * F.col("absent_days"))


def employee_month_mart(star: Star) -> DataFrame:
    """Pay, attendance and job attributes per employee and month, stored as a table.

    Only the latest version of a pay record counts, and each attendance record once. Both are
    reduced to months first and then laid together, so months with only one of them stay.
    """
    pay = latest_by_key(star.raw.payroll_records.select(
        "payroll_id", "load_date", "employee_id", "pay_date", "monthly_salary_usd", "overtime_pay_usd", "deductions_usd", "net_pay_usd"),
        "payroll_id", "load_date")
    money = {"base_pay": "monthly_salary_usd", "overtime_pay": "overtime_pay_usd", "deductions": "deductions_usd", "net_pay": "net_pay_usd"}
    paid = pay.groupBy(business_key("employee_id").alias("employee_id"), F.last_day("pay_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("pay_records"), *[F.sum(source).alias(name) for name, source in money.items()])
    records = drop_copies(star.raw.attendance_records.select("attendance_id", "employee_id", "work_date", "attendance_code", "hours_worked"))
    days = _worked_days(records, F.sum("hours_worked").alias("hours"))
    worked = days.groupBy("employee_id", F.last_day("work_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("attendance_days"), F.count_if("absent").alias("absent_days"), F.sum("hours").alias("hours_worked"))
    counts = ["pay_records", "attendance_days", "absent_days"]
    months = paid.unionByName(worked, allowMissingColumns=True).groupBy("employee_id", "month_end").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts], *[F.max(c).alias(c) for c in (*money, "hours_worked")])
    versions = star.employee_history.select(
        F.col("employee_id").alias("_eid"), "department_id", "job_grade_id", business_key("location").alias("location"),
        "effective_start_date", "effective_end_date")
    at_end = in_force_on("month_end", "effective_start_date", "effective_end_date", "half_open")
    return stored(months.join(versions, (F.col("employee_id") == F.col("_eid")) & at_end, "left").select(
        "employee_id", "month_end", "department_id", "job_grade_id", "location", "pay_records", *money,
        "attendance_days", "absent_days", F.col("hours_worked").cast("decimal(15,2)").alias("hours_worked")), "employee_months")


def headcount_by_dimension(star: Star) -> DataFrame:
    """Active headcount, leavers and attrition rate per month-end and value of each employee attribute.

    Every snapshot row is read once and counts towards all five attributes. Versions are counted through bitmaps
    of their keys, which tasks merge before anything is shuffled.
    """
    people = star.dim_employee.select("employee_sk", "gender", "ethnicity", "age_band", "location")
    rows = star.fact_headcount_snapshot.join(people, "employee_sk", "left").join(star.grade_names(), "job_grade_sk", "left")
    names = {"gender": "gender", "ethnicity": "ethnicity", "age_band": "age_band", "location": "location", "grade": "grade_name"}
    sliced = rows.select("date_sk", "employee_sk", "is_active", "is_termination", F.inline(F.array(*[
        F.struct(F.lit(name).alias("dimension"), business_key(column).alias("value")) for name, column in names.items()])))

    def versions(flag: str) -> F.Column:
        return F.bitmap_count(F.bitmap_construct_agg(F.when(F.col(flag), F.bitmap_bit_position("employee_sk"))))

    keys = ["date_sk", "dimension", "value"]
    counted = sliced.groupBy(*keys, F.bitmap_bucket_number("employee_sk").alias("_bucket")).agg(
        versions("is_active").alias("_active"), versions("is_termination").alias("_left"))
    totals = counted.groupBy(*keys).agg(F.nullif(F.sum("_active"), F.lit(0)).alias("active_headcount"),
                                        F.nullif(F.sum("_left"), F.lit(0)).alias("terminations"))
    return totals.select(F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("snapshot_date"), "dimension", "value",
                         "active_headcount", "terminations", ratio("terminations", "active_headcount").alias("attrition_rate"))


def hire_cohort_retention(master: DataFrame) -> DataFrame:
    """What share of each hiring year's people were still employed on their anniversaries.

    Only anniversaries up to the extract's date count, for leavers too, so that recent hires distort no rate.
    29 February falls on 28 February in other years.
    """
    reached = F.explode(F.sequence(F.lit(0), age_in_years("hire_date", "load_date")))
    years = master.where(F.col("hire_date") <= F.col("load_date")).select("hire_date", "termination_date", reached.alias("years_since_hire"))
    stayed = F.col("termination_date").isNull() | (F.col("termination_date") > F.add_months("hire_date", F.col("years_since_hire") * 12))
    counts = years.groupBy(F.year("hire_date").alias("hire_year"), "years_since_hire").agg(
        F.count(F.lit(1)).alias("employees"), F.count_if(stayed).alias("retained"))
    return counts.withColumn("retention_rate", ratio("retained", "employees"))
