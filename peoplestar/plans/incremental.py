"""Bring a stored star up to date one employee extract at a time.

Each load date of the extracts starts a cycle. Its steps, in order: the extract's
accepted rows replace that load's staging and its rejected ones go to quarantine,
and the pay and attendance records that arrived since are staged; new departments
and grades are added, and the employee history moves on; the staged records are
matched and appended to the facts, those without a match go to quarantine, and the
headcount snapshot is replaced. Keys and salary bands that exist never change.

Tables are stored in parts (:class:`~peoplestar.sources.parts.PartStore`), one per
cycle, and a step whose part is stored is done. After a stop, a run goes on with the
first step that isn't, from the stored results of those before it. So no row is
lost or loaded twice, and repeating a cycle changes nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peoplestar.operators.calendar import month_end_spine
from peoplestar.operators.dedup import dealt_out
from peoplestar.operators.dimensions import load_dim_department, load_dim_job_grade
from peoplestar.operators.facts import (
    attendance_fact_rows,
    headcount_snapshot_fact,
    match_records,
    payroll_fact_rows,
)
from peoplestar.operators.scd2 import apply_load
from peoplestar.operators.staging import REJECTED, validate_extract
from peoplestar.plans.star import StarOptions
from peoplestar.session import stored
from peoplestar.sources.parts import Part, PartStore
from peoplestar.sources.raw import RawTables
from peoplestar.sources.schemas import (
    ATTENDANCE_RECORD,
    DIM_DEPARTMENT,
    DIM_JOB_GRADE,
    EMPLOYEE_EXTRACT,
    EMPLOYEE_HISTORY,
    FACT_ATTENDANCE,
    FACT_HEADCOUNT,
    FACT_PAYROLL,
    PAYROLL_RECORD,
)

CYCLE_COUNTS = "cycle_date date, table_name string, source_rows bigint, unmatched_rows bigint, row_count bigint"
RETRY_COUNTS = ("cycle_date date, source string, retried_rows bigint, loaded_rows bigint, appended_rows bigint, "
                "new_waiting_rows bigint, waiting_rows bigint")

#: Source -> its raw table, business date and fact.
SOURCES = {
    "payroll": ("payroll_records", "pay_date", "fact_payroll_monthly"),
    "attendance": ("attendance_records", "work_date", "fact_attendance_daily"),
}
TABLES = {
    "staging_employee_extract": EMPLOYEE_EXTRACT,
    "quarantine_employee_extract": REJECTED,
    "dim_department": DIM_DEPARTMENT,
    "dim_job_grade": DIM_JOB_GRADE,
    "dim_employee_ended": EMPLOYEE_HISTORY,
    "dim_employee_current": EMPLOYEE_HISTORY,
    "staging_payroll": PAYROLL_RECORD,
    "staging_attendance": ATTENDANCE_RECORD,
    "quarantine_payroll": PAYROLL_RECORD,
    "quarantine_attendance": ATTENDANCE_RECORD,
    "fact_payroll_monthly": FACT_PAYROLL,
    "fact_attendance_daily": FACT_ATTENDANCE,
    "fact_headcount_snapshot": FACT_HEADCOUNT,
}


def together(*steps: Callable) -> list:
    """Run independent steps at the same time, so that small ones don't leave the cluster idle."""
    if not steps:
        return []
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


class IncrementalStar:
    """The star stored below ``root``.

    With ``retry``, records without a match wait, and every later cycle tries them
    again. Otherwise they stay in quarantine. A star keeps the choice it began with.
    """

    def __init__(self, spark: SparkSession, root: str, options: StarOptions | None = None, retry: bool = False):
        self.spark = spark
        self.options = options or StarOptions()
        self.retry = retry
        self.store = PartStore(spark, root, TABLES)

    # Tables -----------------------------------------------------------------------
    def _latest(self, table: str, before: str | None = None) -> DataFrame:
        """The last part of a table, or the last one before a cycle."""
        known = [p for p in self.store.parts(table) if before is None or p < before]
        return self.store.read(table, known[-1:])

    def employee_history(self) -> DataFrame:
        return self.store.read("dim_employee_ended").unionByName(self._latest("dim_employee_current"))

    def tables(self) -> dict[str, DataFrame]:
        """The star tables after the last cycle, by name."""
        return {name: self.store.read(name) for name in ("dim_department", "dim_job_grade", "fact_payroll_monthly", "fact_attendance_daily")} | {
            "dim_employee": self.employee_history(), "fact_headcount_snapshot": self._latest("fact_headcount_snapshot")}

    # Cycles -----------------------------------------------------------------------
    def run(self, raw: RawTables) -> list[str]:
        """Run every cycle that isn't complete, in date order, and name all cycles so far.

        A cycle takes the records loaded from its date up to the next extract's; the
        first one also takes all earlier ones.
        """
        loads = sorted(r.load_date for r in raw.employee_extracts.select("load_date").distinct().collect())
        for i, load in enumerate(loads):
            if load.isoformat() not in self.store.parts("fact_headcount_snapshot"):
                self._cycle(raw, load, None if i == 0 else load, loads[i + 1] if i + 1 < len(loads) else None)
        return list(self.store.parts("fact_headcount_snapshot"))

    def _cycle(self, raw: RawTables, load: dt.date, start: dt.date | None, end: dt.date | None) -> None:
        cycle, store = load.isoformat(), self.store

        def arrived(records: DataFrame) -> DataFrame:
            since = F.lit(True) if start is None else F.col("load_date") >= F.lit(start)
            return dealt_out(records.where(since if end is None else since & (F.col("load_date") < F.lit(end))))

        todo = [s for s in SOURCES if cycle not in store.parts(SOURCES[s][2])]
        staging = [lambda s=s: store.write(f"staging_{s}", cycle, arrived(getattr(raw, SOURCES[s][0]))) for s in todo]
        if cycle not in store.parts("staging_employee_extract"):
            checked = validate_extract(raw.employee_extracts.where(F.col("load_date") == F.lit(load)))
            staging += [lambda: store.write("staging_employee_extract", cycle, checked.accepted),
                        lambda: store.write("quarantine_employee_extract", cycle, checked.rejected)]
        if staging:
            store.commit(*together(*staging))
        if cycle not in store.parts("dim_employee_current"):
            accepted = store.read("staging_employee_extract", [cycle])
            department, grade, versions = together(lambda: self._extend("dim_department", load_dim_department, cycle, accepted),
                                                   lambda: self._extend("dim_job_grade", load_dim_job_grade, cycle, accepted),
                                                   lambda: self._move_history(cycle, load, accepted))
            store.commit(department, grade, *versions)
        snapshot, *loaded = together(lambda: self._snapshot(cycle), *[lambda s=s: self._load_facts(cycle, s) for s in todo])
        # Facts, quarantine, the emptied staging and the snapshot become visible at once.
        store.commit(snapshot, *[part for parts in loaded for part in parts], *[Part(f"staging_{s}", cycle) for s in todo])

    def _extend(self, table: str, load_dimension: Callable, cycle: str, accepted: DataFrame) -> Part:
        """The rows that an extract adds to an insert-only dimension."""
        known = self.store.read(table, [p for p in self.store.parts(table) if p < cycle])
        key = known.columns[0]
        return self.store.write(table, cycle, load_dimension(accepted, known).join(known.select(key), key, "left_anti"))

    def _move_history(self, cycle: str, load: dt.date, accepted: DataFrame) -> list[Part]:
        """The versions that an extract ends, which are final, and all current ones, which replace those before."""
        # Everyone known has a current version, so ended ones aren't needed to apply a load.
        after = stored(apply_load(self._latest("dim_employee_current", cycle), accepted, load), "versions")
        return together(lambda: self.store.write("dim_employee_ended", cycle, after.where(~F.col("is_current"))),
                        lambda: self.store.write("dim_employee_current", cycle, after.where("is_current")))

    def _load_facts(self, cycle: str, source: str) -> list[Part]:
        """The fact rows of the staged records that match, and the records that don't."""
        _, date, fact = SOURCES[source]
        staged = self.store.read(f"staging_{source}", [cycle])
        records = staged.withColumn("_waited", F.lit(False))
        if self.retry:
            records = records.unionByName(self._latest(f"quarantine_{source}", cycle).withColumn("_waited", F.lit(True)))
        grades = self.store.read("dim_job_grade") if source == "payroll" else None
        matched = match_records(records, date, self.employee_history(), self.store.read("dim_department"), grades, self.options.bounds)
        found = F.col("employee_sk").isNotNull()
        # Nearly all records match, and their facts need few of their columns. Only the others are kept whole.
        matched = matched.withColumns({"_record": F.when(~found, F.struct(*staged.columns))} | {c: F.when(found, F.col(c)) for c in staged.columns})
        to_fact = payroll_fact_rows if source == "payroll" else attendance_fact_rows
        matched = stored(to_fact(matched, "_waited", "_record"), "matched")
        n = {(r["_waited"], r["found"]): r["n"] for r in
             matched.groupBy("_waited", found.alias("found")).agg(F.count(F.lit(1)).alias("n")).collect()}
        return together(lambda: self.store.write(f"quarantine_{source}", cycle, matched.where(~found).select("_record.*")),
                        lambda: self.store.write(fact, cycle, matched.where(found), source=staged.count(),
                                                 unmatched=n.get((False, False), 0), still=n.get((True, False), 0), appended=n.get((True, True), 0)))

    def _snapshot(self, cycle: str) -> Part:
        """The headcount snapshot from the latest extract that has accepted rows."""
        for load in reversed([p for p in self.store.parts("staging_employee_extract") if p <= cycle]):
            master = self.store.read("staging_employee_extract", [load])
            if not master.isEmpty():
                break
        months = month_end_spine(self.spark, self.options.snapshot_first_month, self.options.snapshot_months)
        return self.store.write("fact_headcount_snapshot", cycle, headcount_snapshot_fact(
            master, self.employee_history(), self.store.read("dim_department"), self.store.read("dim_job_grade"), months, self.options.bounds))

    # Reports ----------------------------------------------------------------------
    def cycle_counts(self) -> DataFrame:
        """Each table's rows after each cycle; for facts also the cycle's records and those without a match."""
        added = ["dim_department", "dim_job_grade", "dim_employee_ended", "fact_payroll_monthly", "fact_attendance_daily"]
        n = self.store.row_counts(*added, "dim_employee_current", "fact_headcount_snapshot")
        rows, total = [], dict.fromkeys(added, 0)
        for cycle in self.store.parts("fact_headcount_snapshot"):
            total = {table: before + n[table, cycle] for table, before in total.items()}
            after = total | {"dim_employee": total["dim_employee_ended"] + n["dim_employee_current", cycle],
                             "fact_headcount_snapshot": n["fact_headcount_snapshot", cycle]}
            del after["dim_employee_ended"]
            for table, count in after.items():
                counts = self.store.parts(table)[cycle].counts if table in added else {}
                rows.append((dt.date.fromisoformat(cycle), table, counts.get("source"), counts.get("unmatched"), count))
        return self.spark.createDataFrame(rows, CYCLE_COUNTS)

    def retry_counts(self) -> DataFrame:
        """How many records waited at each cycle, how many of them were loaded, and how many wait after it."""
        rows = []
        for source, (_, _, fact) in SOURCES.items():
            waiting = 0
            for cycle, part in self.store.parts(fact).items():
                c = part.counts
                left = c["still"] + c["unmatched"]
                rows.append((dt.date.fromisoformat(cycle), source, waiting, waiting - c["still"], c["appended"], c["unmatched"], left))
                waiting = left
        return self.spark.createDataFrame(rows, RETRY_COUNTS)


def refresh_incrementally(spark: SparkSession, raw: RawTables, root: str, options: StarOptions | None = None,
                          retry: bool = False) -> IncrementalStar:
    """Run all cycles that the stored star below ``root`` lacks, and return it."""
    star = IncrementalStar(spark, root, options, retry)
    star.run(raw)
    return star
