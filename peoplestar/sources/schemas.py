"""Declared schemas of the raw HR extracts and of the star tables.

Raw extracts are always read with these schemas, never inferred, so a file whose
column types disagree fails the read instead of loading silently.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


EMPLOYEE_EXTRACT = _schema(
    ("employee_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("phone", StringType()),
    ("gender", StringType()),
    ("ethnicity", StringType()),
    ("date_of_birth", DateType()),
    ("hire_date", DateType()),
    ("termination_date", DateType()),
    ("exit_reason", StringType()),
    ("status", StringType()),
    ("employment_type", StringType()),
    ("department", StringType()),
    ("job_grade", StringType()),
    ("job_title", StringType()),
    ("region", StringType()),
    ("country", StringType()),
    ("cost_center", StringType()),
    ("manager_id", StringType()),
    ("base_salary_usd", MONEY),
    ("bonus_amount_usd", MONEY),
    ("bonus_pct", DecimalType(6, 4)),
    ("total_comp_usd", MONEY),
    ("years_of_service", DecimalType(5, 1)),
    ("attrition_risk_score", IntegerType()),
    ("source_system", StringType()),
    ("load_date", DateType()),
)

PAYROLL_RECORD = _schema(
    ("payroll_id", StringType()),
    ("employee_id", StringType()),
    ("pay_period", StringType()),
    ("pay_date", DateType()),
    ("department", StringType()),
    ("region", StringType()),
    ("job_grade", StringType()),
    ("monthly_salary_usd", MONEY),
    ("overtime_hours", DecimalType(6, 2)),
    ("overtime_pay_usd", MONEY),
    ("deductions_usd", MONEY),
    ("net_pay_usd", MONEY),
    ("payroll_status", StringType()),
    ("cost_center", StringType()),
    ("source_system", StringType()),
    ("load_date", DateType()),
)

ATTENDANCE_RECORD = _schema(
    ("attendance_id", StringType()),
    ("employee_id", StringType()),
    ("work_date", DateType()),
    ("day_of_week", StringType()),
    ("month_name", StringType()),
    ("attendance_code", StringType()),
    ("attendance_desc", StringType()),
    ("hours_worked", DecimalType(5, 2)),
    ("department", StringType()),
    ("region", StringType()),
    ("source_system", StringType()),
    ("load_date", DateType()),
)

HOLIDAY = _schema(
    ("holiday_date", DateType()),
    ("is_holiday_us", BooleanType()),
    ("is_holiday_uk", BooleanType()),
    ("holiday_name", StringType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "employee_extracts": EMPLOYEE_EXTRACT,
    "payroll_records": PAYROLL_RECORD,
    "attendance_records": ATTENDANCE_RECORD,
    "holiday_list": HOLIDAY,
}

# Star tables ------------------------------------------------------------------

DIM_DATE = _schema(
    ("date_sk", IntegerType()),
    ("full_date", DateType()),
    ("year", IntegerType()),
    ("quarter", IntegerType()),
    ("month", IntegerType()),
    ("month_name", StringType()),
    ("day_of_week", StringType()),
    ("is_weekend", BooleanType()),
    ("fiscal_year", IntegerType()),
    ("fiscal_quarter", IntegerType()),
    ("week_number", IntegerType()),
    ("is_holiday", BooleanType()),
    ("is_holiday_us", BooleanType()),
    ("is_holiday_uk", BooleanType()),
    ("holiday_name", StringType()),
)

DIM_DEPARTMENT = _schema(
    ("department_sk", LongType()),
    ("department_id", StringType()),
    ("department_name", StringType()),
    ("division", StringType()),
    ("cost_center", StringType()),
)

DIM_JOB_GRADE = _schema(
    ("job_grade_sk", LongType()),
    ("job_grade_id", StringType()),
    ("grade_name", StringType()),
    ("grade_level", IntegerType()),
    ("salary_band_min", MONEY),
    ("salary_band_max", MONEY),
)

EMPLOYEE_HISTORY = _schema(
    ("employee_sk", LongType()),
    ("employee_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("department_id", StringType()),
    ("job_grade_id", StringType()),
    ("manager_id", StringType()),
    ("location", StringType()),
    ("effective_start_date", DateType()),
    ("effective_end_date", DateType()),
    ("is_current", BooleanType()),
)

EMPLOYEE_ENRICHMENT = _schema(
    ("employee_sk", LongType()),
    ("gender", StringType()),
    ("ethnicity", StringType()),
    ("date_of_birth", DateType()),
    ("exit_reason", StringType()),
    ("attrition_risk_score", IntegerType()),
    ("base_salary", MONEY),
    ("attrition_category", StringType()),
    ("attrition_category_sort", IntegerType()),
    ("age_band", StringType()),
)

FACT_PAYROLL = _schema(
    ("employee_sk", LongType()),
    ("department_sk", LongType()),
    ("date_sk", IntegerType()),
    ("job_grade_sk", LongType()),
    ("base_pay", MONEY),
    ("bonus", MONEY),
    ("overtime_pay", MONEY),
    ("deductions", MONEY),
    ("gross_pay", MONEY),
    ("net_pay", MONEY),
)

FACT_ATTENDANCE = _schema(
    ("employee_sk", LongType()),
    ("department_sk", LongType()),
    ("date_sk", IntegerType()),
    ("hours_worked", DecimalType(5, 2)),
    ("is_absent", BooleanType()),
    ("is_late", BooleanType()),
    ("leave_type", StringType()),
)

FACT_HEADCOUNT = _schema(
    ("employee_sk", LongType()),
    ("department_sk", LongType()),
    ("date_sk", IntegerType()),
    ("job_grade_sk", LongType()),
    ("is_active", BooleanType()),
    ("is_new_hire", BooleanType()),
    ("is_termination", BooleanType()),
    ("tenure_days", IntegerType()),
)
