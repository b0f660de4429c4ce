"""Streams survive restarts: the final tables equal the batch jobs over all landed rows."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from builders import D, attendance, attendance_row, extract_row, extracts, payroll, payroll_row
from conftest import data_root
from peoplestar.operators.dedup import latest_by_key
from peoplestar.operators.dimensions import load_dim_department, load_dim_job_grade
from peoplestar.operators.facts import payroll_fact
from peoplestar.operators.scd2 import build_history
from peoplestar.operators.staging import validate_extract
from peoplestar.streaming import attendance as attendance_stream
from peoplestar.streaming import history as history_stream
from peoplestar.streaming import payroll as payroll_stream


def land(df, landing: str, name: str) -> None:
    """Drop ``df`` into the landing folder as one Parquet file."""
    staging = os.path.join(os.path.dirname(landing), "_staging", name)
    df.coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    os.makedirs(landing, exist_ok=True)
    shutil.copy(part, os.path.join(landing, f"{name}.parquet"))


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _payroll_batches(spark):
    first = payroll(spark, [
        payroll_row("PAY1", "EMP1", D(2024, 1, 31), D(2024, 2, 1)),
        payroll_row("PAY2", "EMP2", D(2024, 1, 31), D(2024, 2, 1)),
    ])
    second = payroll(spark, [
        # A re-sent row and a correction of PAY1 with a later load date.
        payroll_row("PAY2", "EMP2", D(2024, 1, 31), D(2024, 2, 1)),
        payroll_row("PAY1 ", "EMP1", D(2024, 1, 31), D(2024, 3, 1), payroll_status="Adjusted",
                    deductions_usd=None),
    ])
    third = payroll(spark, [
        # An older copy arriving last must not replace the correction.
        payroll_row("PAY1", "EMP1", D(2024, 1, 31), D(2024, 2, 1)),
        payroll_row("PAY3", "EMP1", D(2024, 2, 29), D(2024, 3, 2)),
    ])
    return [first, second, third]


def test_payroll_upsert_stream_restarts_without_loss_or_reversal(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, x) for x in ("landing", "table", "ckpt"))
    batches = _payroll_batches(spark)
    land(batches[0], landing, "b0")
    land(batches[1], landing, "b1")
    payroll_stream.start_payroll_upsert_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    land(batches[2], landing, "b2")
    payroll_stream.start_payroll_upsert_stream(spark, landing, table, ckpt, max_files_per_trigger=1)
    # A restart with nothing new changes nothing.
    payroll_stream.start_payroll_upsert_stream(spark, landing, table, ckpt)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    got = payroll_stream.read_latest_payroll(spark, table)
    assert _sorted(got) == _sorted(latest_by_key(everything, "payroll_id", "load_date"))
    assert got.where("payroll_id = 'PAY1'").first().payroll_status == "Adjusted"


def test_payroll_fact_stream_appends_each_row_once(spark, scratch):
    landing, fact, ckpt = (os.path.join(scratch, x) for x in ("landing", "fact", "ckpt"))
    accepted = validate_extract(extracts(spark, [
        extract_row("EMP1", D(2023, 12, 1)), extract_row("EMP2", D(2023, 12, 1)),
    ])).accepted
    dims = payroll_stream.PayrollDimensions(
        build_history(accepted).checkpoint(),
        load_dim_department(accepted).checkpoint(),
        load_dim_job_grade(accepted).checkpoint(),
    )
    batches = _payroll_batches(spark)
    land(batches[0], landing, "b0")
    payroll_stream.start_payroll_fact_stream(spark, landing, dims, fact, ckpt)
    land(batches[1], landing, "b1")
    land(batches[2], landing, "b2")
    payroll_stream.start_payroll_fact_stream(spark, landing, dims, fact, ckpt, max_files_per_trigger=1)
    payroll_stream.start_payroll_fact_stream(spark, landing, dims, fact, ckpt)
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    expected = payroll_fact(everything, dims.employee_history, dims.departments, dims.grades)
    got = payroll_stream.read_payroll_fact(spark, fact)
    assert got.count() == 6
    assert _sorted(got) == _sorted(expected)


def test_attendance_stream_counts_each_record_once_including_late_rows(spark, scratch):
    landing, results, ckpt = (os.path.join(scratch, x) for x in ("landing", "results", "ckpt"))
    day = D(2024, 7, 1)
    first = attendance(spark, [
        attendance_row("A1", "EMP1", day, D(2024, 7, 2), attendance_code="A"),
        attendance_row("A2", "EMP2", day, D(2024, 7, 2), attendance_code="P"),
        attendance_row("A2", "EMP2", day, D(2024, 7, 2), attendance_code="P"),
    ])
    second = attendance(spark, [
        attendance_row("A3", "EMP3", day, D(2024, 9, 20), attendance_code="L", department="Risk "),
        attendance_row("A4", "EMP1", D(2024, 9, 19), D(2024, 9, 20), attendance_code="WFH"),
    ])
    land(first, landing, "b0")
    attendance_stream.start_absence_stream(spark, landing, results, ckpt)
    land(second, landing, "b1")
    attendance_stream.start_absence_stream(spark, landing, results, ckpt)
    got = {(r.department, r.work_date): (r.records, r.absent, r.on_leave, r.present)
           for r in attendance_stream.read_absence_results(spark, results).collect()}
    assert got == {("Risk", day): (3, 1, 1, 1), ("Risk", D(2024, 9, 19)): (1, 0, 0, 1)}


def test_history_stream_applies_each_load_once_across_restarts(spark, scratch):
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "employee_extracts.parquet"))
    loads = sorted(r.load_date for r in raw.select("load_date").distinct().collect())
    for i, load in enumerate(loads[:2]):
        land(raw.where(F.col("load_date") == load), landing, f"load{i}")
    history_stream.start_history_stream(spark, landing, store, ckpt, max_files_per_trigger=1)
    for i, load in enumerate(loads[2:], start=2):
        land(raw.where(F.col("load_date") == load), landing, f"load{i}")
    history_stream.start_history_stream(spark, landing, store, ckpt)
    history_stream.start_history_stream(spark, landing, store, ckpt)
    expected = build_history(validate_extract(raw).accepted)
    assert _sorted(history_stream.read_history(spark, store)) == _sorted(expected)
    assert history_stream.HistoryStore(spark, store).applied_loads() == loads


def test_attendance_stream_keeps_records_older_than_those_seen(spark, scratch):
    landing, results, ckpt = (os.path.join(scratch, x) for x in ("landing", "results", "ckpt"))
    day = D(2024, 7, 1)
    newer = attendance(spark, [attendance_row("A2", "EMP2", day, D(2024, 9, 2), attendance_code="A")])
    older = attendance(spark, [attendance_row("A1", "EMP1", day, D(2024, 7, 2), attendance_code="P")])
    again = newer.unionByName(attendance(spark, [attendance_row("A3", "EMP3", day, D(2024, 12, 1), attendance_code="L")]))
    for i, rows in enumerate([newer, older, again]):
        land(rows, landing, f"b{i}")
        attendance_stream.start_absence_stream(spark, landing, results, ckpt)
    got = [(r.records, r.absent, r.on_leave, r.present)
           for r in attendance_stream.read_absence_results(spark, results).collect()]
    assert got == [(3, 1, 1, 1)]


def test_history_stream_takes_files_in_any_order_and_loads_in_several_files(spark, scratch):
    landing, store, ckpt = (os.path.join(scratch, x) for x in ("landing", "store", "ckpt"))
    raw = spark.read.parquet(str(data_root() / "sf0.001" / "employee_extracts.parquet"))
    loads = sorted(r.load_date for r in raw.select("load_date").distinct().collect())[:3]
    half = F.crc32(F.rtrim("employee_id")) % 2
    parts = [(loads[1], 0), (loads[0], 1), (loads[2], 0), (loads[1], 1), (loads[0], 0), (loads[2], 1)]
    for i, (load, side) in enumerate(parts):
        land(raw.where((F.col("load_date") == load) & (half == side)), landing, f"part{i}")
        if i in (2, 5):   # a stop in the middle of all three loads
            history_stream.start_history_stream(spark, landing, store, ckpt, max_files_per_trigger=1)
    expected = build_history(validate_extract(raw.where(F.col("load_date").isin(loads))).accepted)
    assert _sorted(history_stream.read_history(spark, store)) == _sorted(expected)
