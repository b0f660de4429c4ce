"""The HR star schema built from the raw extracts.

:class:`Star` holds the raw extracts and derives every star table on first
use, so a report touching only the snapshot never builds the payroll fact.
Accepted extract rows and dimensions are written to the shared work folder when
they are first touched, so each is built once and Spark knows its real size;
facts and reports are lazy.

Build order: calendar; extract validation; department and grade dimensions;
type-2 employee history; enrichment; facts.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.operators.calendar import build_dim_date, date_spine, month_end_spine
from peoplestar.operators.dedup import latest_by_key
from peoplestar.operators.dimensions import (
    enrich_employee_versions,
    load_dim_department,
    load_dim_job_grade,
)
from peoplestar.operators.facts import attendance_fact, headcount_snapshot_fact, payroll_fact
from peoplestar.operators.scd2 import build_history
from peoplestar.operators.staging import latest_load, validate_extract
from peoplestar.session import stored
from peoplestar.sources.raw import RawTables, read_raw_tables

SNAPSHOT_FIRST_MONTH = dt.date(2024, 1, 1)
SNAPSHOT_MONTHS = 12
ENRICHMENT_AS_OF = dt.date(2025, 6, 30)


@dataclass
class StarOptions:
    """Parameters of a star build."""

    snapshot_first_month: dt.date = SNAPSHOT_FIRST_MONTH
    snapshot_months: int = SNAPSHOT_MONTHS
    as_of: dt.date = ENRICHMENT_AS_OF
    bounds: str = "closed"


@dataclass
class Star:
    """Raw extracts plus every derived star table, built on demand."""

    spark: SparkSession
    raw: RawTables
    options: StarOptions = field(default_factory=StarOptions)

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, **options) -> "Star":
        return cls(spark, read_raw_tables(spark, source_dir), StarOptions(**options))

    # Staging --------------------------------------------------------------
    @cached_property
    def _validated(self):
        return validate_extract(self.raw.employee_extracts)

    @cached_property
    def accepted(self) -> DataFrame:
        """Accepted extract rows, stored so that the dimensions do not validate the extracts again."""
        return stored(self._validated.accepted, "accepted")

    @property
    def rejected(self) -> DataFrame:
        return self._validated.rejected

    @cached_property
    def master(self) -> DataFrame:
        """Accepted rows of the latest extract load."""
        return latest_load(self.accepted)

    @property
    def latest_rows(self) -> DataFrame:
        """Everyone's accepted row of the latest load that has one, people missing from later loads included."""
        return latest_by_key(self.accepted, "employee_id", "load_date")

    # Dimensions -----------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return build_dim_date(date_spine(self.spark), self.raw.holiday_list)

    @cached_property
    def dim_department(self) -> DataFrame:
        return load_dim_department(self.accepted)

    @cached_property
    def dim_job_grade(self) -> DataFrame:
        return load_dim_job_grade(self.accepted)

    @cached_property
    def employee_history(self) -> DataFrame:
        return build_history(self.accepted)

    @cached_property
    def dim_employee(self) -> DataFrame:
        """History plus the enrichment columns: the full employee dimension."""
        enriched = enrich_employee_versions(self.employee_history, self.master, self.options.as_of)
        return stored(self.employee_history.join(enriched, "employee_sk", "left"), "employees")

    @property
    def employee_enrichment(self) -> DataFrame:
        """``employee_sk`` and the columns that enrichment added."""
        own = set(self.employee_history.columns) - {"employee_sk"}
        return self.dim_employee.select([c for c in self.dim_employee.columns if c not in own])

    def department_names(self) -> DataFrame:
        """``department_sk, department_name`` to join to a fact."""
        return self.dim_department.select("department_sk", "department_name")

    def grade_names(self) -> DataFrame:
        """``job_grade_sk, grade_name`` to join to a fact."""
        return self.dim_job_grade.select("job_grade_sk", "grade_name")

    def history_columns(self, *cols: str) -> DataFrame:
        """``employee_sk`` plus history columns to join to a fact."""
        return self.employee_history.select("employee_sk", *cols)

    def enrichment_columns(self, *cols: str) -> DataFrame:
        """``employee_sk`` plus enrichment columns to join to a fact."""
        return self.employee_enrichment.select("employee_sk", *cols)

    @cached_property
    def month_ends(self) -> DataFrame:
        return month_end_spine(
            self.spark, self.options.snapshot_first_month, self.options.snapshot_months
        )

    # Facts ----------------------------------------------------------------
    def fact_payroll(self, bounds: str | None = None) -> DataFrame:
        return payroll_fact(
            self.raw.payroll_records,
            self.employee_history,
            self.dim_department,
            self.dim_job_grade,
            bounds or self.options.bounds,
        )

    @cached_property
    def fact_payroll_monthly(self) -> DataFrame:
        return self.fact_payroll()

    @cached_property
    def fact_attendance_daily(self) -> DataFrame:
        return attendance_fact(
            self.raw.attendance_records,
            self.employee_history,
            self.dim_department,
            self.options.bounds,
        )

    @cached_property
    def fact_headcount_snapshot(self) -> DataFrame:
        return headcount_snapshot_fact(
            self.master,
            self.employee_history,
            self.dim_department,
            self.dim_job_grade,
            self.month_ends,
            self.options.bounds,
        )

    # Convenience joins ----------------------------------------------------
    def snapshot_with_dates(self) -> DataFrame:
        """Snapshot rows with their month-end date and department name."""
        f = self.fact_headcount_snapshot
        return f.join(self.department_names(), "department_sk").withColumn(
            "snapshot_date", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd")
        )

    def tables(self) -> dict[str, DataFrame]:
        """The seven star tables by name."""
        return {
            "dim_date": self.dim_date,
            "dim_department": self.dim_department,
            "dim_job_grade": self.dim_job_grade,
            "dim_employee": self.dim_employee,
            "fact_payroll_monthly": self.fact_payroll_monthly,
            "fact_attendance_daily": self.fact_attendance_daily,
            "fact_headcount_snapshot": self.fact_headcount_snapshot,
        }
