"""Rebuild the whole star from the raw extracts and publish it.

Order: calendar; extract validation (staging and quarantine); department and
grade dimensions; employee history and enrichment; payroll, attendance and
snapshot facts; key audits; table registration, views and statistics.

Each table is written to a fresh folder ``<root>/<table>/run=<id>`` and, once
the write has committed, recorded in a completion log below
``<root>/_completed``. There is one log for each state of the input files and
options: a rerun on the same inputs reuses every logged table and continues with
the first unfinished one, and new or changed extracts start a new build. Later
tables are always computed from the stored earlier ones, so a resumed build
equals an uninterrupted one. Keys are deterministic, so a rerun with the same
inputs gives the same tables.
Nothing is ever deleted: a folder left by an interrupted write is simply not
referenced.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peoplestar.operators.calendar import build_dim_date, date_spine, month_end_spine
from peoplestar.operators.dimensions import (
    enrich_employee_versions,
    load_dim_department,
    load_dim_job_grade,
)
from peoplestar.operators.facts import attendance_fact, headcount_snapshot_fact, payroll_fact
from peoplestar.operators.scd2 import build_history
from peoplestar.operators.staging import latest_load, validate_extract
from peoplestar.plans import audits
from peoplestar.plans.star import StarOptions
from peoplestar.sources.raw import RawTables, read_raw_tables, table_path
from peoplestar.sources.schemas import (
    DIM_DATE,
    DIM_DEPARTMENT,
    DIM_JOB_GRADE,
    EMPLOYEE_ENRICHMENT,
    EMPLOYEE_HISTORY,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
)
from peoplestar.sources.tables import conform, refresh_statistics
from peoplestar.streaming.common import is_directory

# Declared NOT NULL columns and text length limits of the star tables.
REQUIRED = {
    "dim_date": ["date_sk", "full_date"],
    "dim_department": ["department_sk", "department_id"],
    "dim_job_grade": ["job_grade_sk", "job_grade_id"],
    "dim_employee": ["employee_sk", "employee_id", "effective_start_date", "effective_end_date",
                     "is_current"],
    "fact_payroll_monthly": ["employee_sk", "department_sk", "date_sk", "job_grade_sk"],
    "fact_attendance_daily": ["employee_sk", "department_sk", "date_sk"],
    "fact_headcount_snapshot": ["employee_sk", "department_sk", "date_sk", "job_grade_sk"],
}
MAX_LENGTHS = {
    "dim_department": {"department_id": 20, "department_name": 100},
    "dim_job_grade": {"job_grade_id": 20, "grade_name": 50},
    "dim_employee": {"employee_id": 20, "department_id": 20, "job_grade_id": 20, "manager_id": 20},
}
SCHEMAS = {
    "dim_date": DIM_DATE,
    "dim_department": DIM_DEPARTMENT,
    "dim_job_grade": DIM_JOB_GRADE,
    "dim_employee": StructType(
        EMPLOYEE_HISTORY.fields + [f for f in EMPLOYEE_ENRICHMENT.fields if f.name != "employee_sk"]
    ),
    "fact_payroll_monthly": FACT_PAYROLL,
    "fact_attendance_daily": FACT_ATTENDANCE,
    "fact_headcount_snapshot": FACT_HEADCOUNT,
}

# Raise this when a change of the rules alters stored tables, so that the next refresh builds them anew.
RULES_VERSION = 1

STAR_TABLES = [
    "dim_date",
    "dim_department",
    "dim_job_grade",
    "dim_employee",
    "fact_payroll_monthly",
    "fact_attendance_daily",
    "fact_headcount_snapshot",
]

HEADCOUNT_VIEW = """
CREATE OR REPLACE VIEW {db}.vw_headcount_summary AS
SELECT d.full_date AS snapshot_date, d.year, d.month, d.month_name, d.fiscal_year, d.fiscal_quarter,
       dd.department_name, g.grade_name,
       COUNT(*) AS employees_on_roster,
       COUNT(CASE WHEN f.is_active THEN 1 END) AS active_headcount,
       COUNT(CASE WHEN f.is_new_hire THEN 1 END) AS new_hires,
       COUNT(CASE WHEN f.is_termination THEN 1 END) AS terminations,
       CAST(SUM(f.tenure_days) AS DOUBLE) / COUNT(f.tenure_days) / 365.0 AS avg_tenure_years
FROM {db}.fact_headcount_snapshot f
JOIN {db}.dim_date d ON f.date_sk = d.date_sk
JOIN {db}.dim_department dd ON f.department_sk = dd.department_sk
JOIN {db}.dim_job_grade g ON f.job_grade_sk = g.job_grade_sk
GROUP BY d.full_date, d.year, d.month, d.month_name, d.fiscal_year, d.fiscal_quarter,
         dd.department_name, g.grade_name
"""

ATTRITION_VIEW = """
CREATE OR REPLACE VIEW {db}.vw_attrition_summary AS
SELECT d.full_date AS snapshot_date, d.year, d.month, d.month_name, dd.department_name,
       COUNT(CASE WHEN f.is_active THEN 1 END) AS active_headcount,
       COUNT(CASE WHEN f.is_termination THEN 1 END) AS terminations,
       try_divide(CAST(COUNT(CASE WHEN f.is_termination THEN 1 END) AS DOUBLE),
                  CAST(COUNT(CASE WHEN f.is_active THEN 1 END) AS DOUBLE)) * 100.0
           AS attrition_rate_pct
FROM {db}.fact_headcount_snapshot f
JOIN {db}.dim_date d ON f.date_sk = d.date_sk
JOIN {db}.dim_department dd ON f.department_sk = dd.department_sk
GROUP BY d.full_date, d.year, d.month, d.month_name, dd.department_name
"""


class StarBuild:
    """One (possibly resumed) build of the star under ``root``."""

    def __init__(self, spark: SparkSession, raw: RawTables, root: str,
                 options: StarOptions | None = None, inputs: str = "default"):
        self.spark = spark
        self.raw = raw
        self.root = root
        self.options = options or StarOptions()
        self.run_id = uuid.uuid4().hex
        self.log_path = os.path.join(root, "_completed", f"inputs={inputs}")

    # Completion log ---------------------------------------------------------
    def completed(self) -> dict[str, str]:
        """Table name -> folder of its committed write (one row per table)."""
        if not is_directory(self.spark, self.log_path):
            return {}
        rows = self.spark.read.schema("table_name string, location string").parquet(
            self.log_path
        ).collect()
        return {r.table_name: r.location for r in rows}

    def stored(self, name: str, build: Callable[[], DataFrame],
               partition_by: str | None = None) -> DataFrame:
        """The stored table ``name``, writing it first unless a previous run finished it."""
        done = self.completed()
        # An empty partitioned table has no file to take a schema from.
        schema = SCHEMAS.get(name) or build().schema
        if name not in done:
            location = os.path.join(self.root, name, f"run={self.run_id}")
            df = build()
            if name in SCHEMAS:
                # Typed like the declared table: the write fails on a NULL key or overlong text.
                df = conform(df, SCHEMAS[name], REQUIRED[name], MAX_LENGTHS.get(name))
            writer = df.write.mode("errorifexists")
            if partition_by:
                writer = writer.partitionBy(partition_by)
            writer.parquet(location)
            self.spark.createDataFrame([(name, location)], "table_name string, location string") \
                .write.mode("append").parquet(self.log_path)
            done[name] = location
        return self.spark.read.schema(schema).parquet(done[name])

    # Build ----------------------------------------------------------------------
    def run(self) -> dict[str, DataFrame]:
        o = self.options
        tables: dict[str, DataFrame] = {}
        tables["dim_date"] = self.stored(
            "dim_date", lambda: build_dim_date(date_spine(self.spark), self.raw.holiday_list)
        )
        checked = validate_extract(self.raw.employee_extracts)
        accepted = self.stored("staging_employee_extract", lambda: checked.accepted, "load_date")
        self.stored("quarantine_employee_extract", lambda: checked.rejected, "load_date")
        master = latest_load(accepted)
        tables["dim_department"] = self.stored("dim_department", lambda: load_dim_department(accepted))
        tables["dim_job_grade"] = self.stored("dim_job_grade", lambda: load_dim_job_grade(accepted))

        def employee_dimension() -> DataFrame:
            history = build_history(accepted)
            enriched = enrich_employee_versions(history, master, o.as_of)
            return history.join(enriched, "employee_sk", "left")

        tables["dim_employee"] = self.stored("dim_employee", employee_dimension)
        history = tables["dim_employee"].select(*EMPLOYEE_HISTORY.fieldNames())
        depts, grades = tables["dim_department"], tables["dim_job_grade"]
        tables["fact_payroll_monthly"] = self.stored(
            "fact_payroll_monthly",
            lambda: payroll_fact(self.raw.payroll_records, history, depts, grades, o.bounds),
        )
        tables["fact_attendance_daily"] = self.stored(
            "fact_attendance_daily",
            lambda: attendance_fact(self.raw.attendance_records, history, depts, o.bounds),
        )
        month_ends = month_end_spine(self.spark, o.snapshot_first_month, o.snapshot_months)
        tables["fact_headcount_snapshot"] = self.stored(
            "fact_headcount_snapshot",
            lambda: headcount_snapshot_fact(master, history, depts, grades, month_ends, o.bounds),
        )
        return tables

    def audit(self, tables: dict[str, DataFrame]) -> None:
        """Store the primary- and foreign-key audits of the built tables."""
        view = _StoredStar(tables)
        self.stored("audit_primary_keys", lambda: audits.primary_key_audit(view))
        self.stored("audit_foreign_keys", lambda: audits.foreign_key_audit(view))


class _StoredStar:
    """Stored star tables in the shape the audits expect."""

    def __init__(self, tables: dict[str, DataFrame]):
        self.dim_date = tables["dim_date"]
        self.dim_department = tables["dim_department"]
        self.dim_job_grade = tables["dim_job_grade"]
        self.employee_history = tables["dim_employee"].select(*EMPLOYEE_HISTORY.fieldNames())
        self.fact_payroll_monthly = tables["fact_payroll_monthly"]
        self.fact_attendance_daily = tables["fact_attendance_daily"]
        self.fact_headcount_snapshot = tables["fact_headcount_snapshot"]


def publish(spark: SparkSession, tables: dict[str, DataFrame], database: str,
            locations: dict[str, str]) -> None:
    """Register the tables and the two reporting views in ``database`` and compute statistics."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in STAR_TABLES:
        table = f"{database}.{name}"
        if spark.catalog.tableExists(table):
            # Readers see the old table or the new one, never a missing one.
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{locations[name]}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=locations[name], source="parquet", schema=tables[name].schema)
    refresh_statistics(spark, [f"{database}.{name}" for name in STAR_TABLES])
    spark.sql(HEADCOUNT_VIEW.format(db=database))
    spark.sql(ATTRITION_VIEW.format(db=database))


def input_state(spark: SparkSession, source_dir: str, options: StarOptions) -> str:
    """A name for the raw tables' files (path, size, time), the options and the version of the rules."""
    paths = [table_path(source_dir, table) for table in RawTables.__dataclass_fields__]
    # Only the files' metadata is read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = files.agg(F.count("path"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "state-" + hashlib.sha256(repr((tuple(state), options, RULES_VERSION)).encode()).hexdigest()[:16]


def refresh_star(spark: SparkSession, source_dir: str, root: str,
                 database: str = "hr_gold", options: StarOptions | None = None) -> DataFrame:
    """Build (or resume building) the star under ``root``, publish it, and return row counts."""
    options = options or StarOptions()
    build = StarBuild(spark, read_raw_tables(spark, source_dir), root, options,
                      input_state(spark, source_dir, options))
    tables = build.run()
    build.audit(tables)
    publish(spark, tables, database, build.completed())
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in STAR_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
