"""Stored parts, CSV staging and the star that grows extract by extract."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from builders import attendance, attendance_row, extract_row, extracts, payroll, payroll_row
from peoplestar.operators import dedup
from peoplestar.plans import incremental
from peoplestar.plans.incremental import IncrementalStar, refresh_incrementally
from peoplestar.plans.star import Star
from peoplestar.session import stored
from peoplestar.sources.raw import RawTables, read_staging_csv, stage_files, staged_tables, staging_store
from peoplestar.sources.schemas import HOLIDAY

D = dt.date
FIRST, SECOND = D(2024, 1, 15), D(2024, 7, 1)


@pytest.fixture(scope="module")
def raw(spark) -> RawTables:
    """Two made-up extracts. B joins with the second one, and A moves to a new department."""
    return RawTables(
        extracts(spark, [extract_row("A", FIRST), extract_row("C", FIRST, department=None), extract_row("A", SECOND, department="Ops"),
                         extract_row("B", SECOND, hire_date=D(2024, 6, 1), job_grade="G5", base_salary_usd=Decimal("70000.00"))]),
        payroll(spark, [payroll_row("P0", "A", D(2023, 12, 31), D(2024, 1, 1)),
                        payroll_row("P1", "A", D(2024, 2, 29), D(2024, 3, 1)), payroll_row("P1", "A", D(2024, 2, 29), D(2024, 3, 1)),
                        payroll_row("P2", "B", D(2024, 6, 30), D(2024, 6, 30)),
                        payroll_row("P3", "A", SECOND, SECOND, department="Ops"), payroll_row("P4", "X", SECOND, SECOND)]),
        attendance(spark, [attendance_row("T1", "B", D(2024, 6, 28), D(2024, 6, 29)), attendance_row("T2", "B", D(2024, 7, 2), D(2024, 7, 3))]),
        spark.createDataFrame([], HOLIDAY))


def counts(star: IncrementalStar) -> dict:
    return {(str(r.cycle_date), r.table_name): (r.source_rows, r.unmatched_rows, r.row_count) for r in star.cycle_counts().collect()}


def contents(star: IncrementalStar) -> dict:
    return {name: sorted(map(str, t.collect())) for name, t in star.tables().items()}


def test_each_cycle_adds_its_own_rows(spark, raw, scratch):
    star = refresh_incrementally(spark, raw, scratch)
    assert counts(star) == {
        ("2024-01-15", "dim_department"): (None, None, 1), ("2024-01-15", "dim_job_grade"): (None, None, 1),
        ("2024-01-15", "dim_employee"): (None, None, 1),
        # B isn't known yet; the repeated record counts twice
        ("2024-01-15", "fact_payroll_monthly"): (4, 1, 3), ("2024-01-15", "fact_attendance_daily"): (1, 1, 0),
        ("2024-01-15", "fact_headcount_snapshot"): (None, None, 12),
        ("2024-07-01", "dim_department"): (None, None, 2), ("2024-07-01", "dim_job_grade"): (None, None, 2),
        ("2024-07-01", "dim_employee"): (None, None, 3),
        # on the day of the change, A's record matches both versions
        ("2024-07-01", "fact_payroll_monthly"): (2, 1, 5), ("2024-07-01", "fact_attendance_daily"): (1, 0, 1),
        ("2024-07-01", "fact_headcount_snapshot"): (None, None, 19)}
    whole = Star(spark, raw).tables()
    for name in ("dim_department", "dim_job_grade", "fact_headcount_snapshot"):
        assert contents(star)[name] == sorted(map(str, whole[name].collect()))
    assert contents(star)["dim_employee"] == sorted(map(str, Star(spark, raw).employee_history.collect()))
    aside = star.store.read("quarantine_payroll").select("payroll_id").collect()
    assert sorted(r.payroll_id for r in aside) == ["P2", "P4"]
    assert star.store.read("staging_payroll").count() == 0

    before = contents(star), counts(star)
    again = refresh_incrementally(spark, raw, scratch)
    assert (contents(again), counts(again)) == before


@pytest.mark.parametrize("retry, rows", [(False, 5), (True, 6)])
def test_records_of_a_compact_file_are_staged_by_many_tasks(spark, raw, scratch, monkeypatch, retry, rows):
    monkeypatch.setattr(dedup, "PIECE_ROWS", 1)
    compact = RawTables(raw.employee_extracts, raw.payroll_records.coalesce(1), raw.attendance_records.coalesce(1), raw.holiday_list)
    star = refresh_incrementally(spark, compact, scratch, retry=retry)
    assert max(len(list(part.glob("*.parquet"))) for part in Path(scratch, "staging_payroll").iterdir()) > 1
    assert star.store.read("fact_payroll_monthly").count() == rows


@pytest.mark.parametrize("tasks, moved", [(1, True), (4, False)])
def test_records_are_only_moved_if_few_tasks_read_most_of_them(spark, monkeypatch, capsys, tasks, moved):
    monkeypatch.setattr(dedup, "PIECE_ROWS", 10)
    rows = dedup.dealt_out(spark.range(0, 40, 1, tasks))
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
    rows.explain()
    assert ("Exchange" in capsys.readouterr().out) == moved


def test_only_records_without_a_match_are_kept_whole_between_steps(spark, raw, scratch, monkeypatch):
    kept = []

    def keeping(df, purpose):
        kept.append((purpose, stored(df, purpose)))
        return kept[-1][1]

    monkeypatch.setattr(incremental, "stored", keeping)
    refresh_incrementally(spark, raw, scratch, retry=True)
    matched = [t for purpose, t in kept if purpose == "matched"]
    assert len(matched) == 4
    for table in matched:
        assert not {"payroll_id", "attendance_id", "employee_id"} & set(table.columns)
        assert table.where(F.col("_record").isNull() != F.col("employee_sk").isNotNull()).isEmpty()


def test_waiting_records_are_loaded_once_their_employee_is_known(spark, raw, scratch):
    star = refresh_incrementally(spark, raw, scratch, retry=True)
    assert {(str(r.cycle_date), r.source): tuple(r)[2:] for r in star.retry_counts().collect()} == {
        ("2024-01-15", "payroll"): (0, 0, 0, 1, 1), ("2024-01-15", "attendance"): (0, 0, 0, 1, 1),
        # P2's grade and employee are known now; X never is
        ("2024-07-01", "payroll"): (1, 1, 1, 1, 1), ("2024-07-01", "attendance"): (1, 1, 1, 0, 0)}
    assert star.tables()["fact_attendance_daily"].count() == 2


HEADER = "date,us,uk,name\n"


def holidays(path: Path, text: str) -> None:
    path.write_text(text, encoding="utf-8", newline="")


def test_csv_fields_keep_every_character(spark, tmp_path):
    # made-up holidays with everything that a field may hold
    names = ["a, b", 'say ""hi""', "back\\slash\\", "two\nlines\r\nthree", " é  ü ", "", "plain"]
    holidays(tmp_path / "h.csv", HEADER + "".join(f'2024-01-0{i + 1},true,,"{n}"\n' for i, n in enumerate(names)))
    store = staging_store(spark, str(tmp_path / "staging"))
    stage_files(store, "holiday_list", str(tmp_path / "*.csv"))
    rows = staged_tables(store).holiday_list.orderBy("holiday_date").collect()
    assert [r.holiday_name for r in rows] == ["a, b", 'say "hi"', *names[2:5], None, "plain"]
    assert rows[0].holiday_date == D(2024, 1, 1) and rows[0].is_holiday_us and rows[0].is_holiday_uk is None


def test_many_tasks_share_a_large_file(spark, tmp_path):
    # made-up holidays; only the second file has a line break in a field
    names = {"plain": ["a, b", 'say ""hi""'] * 500, "broken": ["two\nlines", "one"] * 500}
    for file, of_file in names.items():
        holidays(tmp_path / f"{file} 1.csv", HEADER + "".join(f'2024-01-01,true,,"{n}"\n' for n in of_file))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        rows = read_staging_csv(spark, str(tmp_path / "*.csv"), HOLIDAY, "file")
        tasks = {r.file.rsplit("/")[-1]: r.n for r in rows.select("file", F.spark_partition_id().alias("task")).distinct().groupBy("file").agg(F.count("task").alias("n")).collect()}
        found = sorted(r.holiday_name for r in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks["plain%201.csv"] > 3 and tasks["broken%201.csv"] == 1
    assert found == sorted(["a, b", 'say "hi"', "two\nlines", "one"] * 500)


def test_loading_a_file_again_replaces_its_rows(spark, tmp_path):
    store = staging_store(spark, str(tmp_path / "staging"))
    holidays(tmp_path / "a 1.csv", HEADER + "2024-01-01,true,true,A\n2024-01-02,true,true,B\n")
    holidays(tmp_path / "b.csv", HEADER + "2024-01-03,true,true,C\n")
    stage_files(store, "holiday_list", str(tmp_path / "*.csv"))
    holidays(tmp_path / "a 1.csv", "other,names,in,header\n2024-01-01,true,true,Z\n")
    stage_files(store, "holiday_list", str(tmp_path / "a*.csv"))
    again = staging_store(spark, str(tmp_path / "staging"))
    assert sorted(r.holiday_name for r in again.read("holiday_list").collect()) == ["C", "Z"]
    holidays(tmp_path / "b.csv", HEADER)
    stage_files(again, "holiday_list", str(tmp_path / "b.csv"))
    assert [r.holiday_name for r in again.read("holiday_list").collect()] == ["Z"]
    assert set(again.row_counts("holiday_list").values()) == {0, 1}


@pytest.mark.parametrize("line", ["2024-01-01,true,true", "2024-01-01,true,true,A,more", "no date,true,true,A", "2024-01-01,maybe,true,A"])
def test_lines_that_do_not_fit_fail_and_change_nothing(spark, tmp_path, line):
    store = staging_store(spark, str(tmp_path / "staging"))
    holidays(tmp_path / "h.csv", HEADER + "2024-01-01,true,true,A\n")
    stage_files(store, "holiday_list", str(tmp_path / "h.csv"))
    holidays(tmp_path / "h.csv", HEADER + line + "\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        stage_files(store, "holiday_list", str(tmp_path / "h.csv"))
    assert store.read("holiday_list").where(F.col("holiday_name") == "A").count() == 1
