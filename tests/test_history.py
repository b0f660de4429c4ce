"""Type-2 history, as-of joins and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from builders import D, extract_row, extracts, payroll, payroll_row
from conftest import data_root
from peoplestar.operators.keys import sequential_ids
from peoplestar.operators.scd2 import apply_load, asof_join, build_history
from peoplestar.operators.staging import validate_extract
from peoplestar.plans.audits import history_integrity_audit
from peoplestar.plans.enrichment import enrich_stored_employees, store_history

L1, L2, L3 = D(2024, 1, 15), D(2024, 6, 30), D(2025, 1, 15)


def _versions(history):
    return sorted(
        (r.employee_id, r.effective_start_date, r.effective_end_date, r.is_current, r.department_id)
        for r in history.collect()
    )


def test_department_change_splits_versions_on_load_date(spark):
    rows = [
        extract_row("EMP1", L1, department="Risk"),
        extract_row("EMP1", L2, department="Legal"),
    ]
    h = build_history(validate_extract(extracts(spark, rows)).accepted)
    assert _versions(h) == [
        ("EMP1", D(1900, 1, 1), L2, False, "Risk"),
        ("EMP1", L2, D(9999, 12, 31), True, "Legal"),
    ]


def test_no_new_version_for_null_vs_empty_padding_names_or_absence(spark):
    rows = [
        extract_row("EMP1", L1, manager_id=None, department="Risk"),
        extract_row("EMP2", L1),
        # Manager '' equals NULL, trailing space is ignored, a name change is not tracked.
        extract_row("EMP1", L2, manager_id="", department="Risk ", first_name="Anna"),
        # EMP2 is absent from L2 and stays current.
        extract_row("EMP1", L3, manager_id="", department="Risk"),
    ]
    h = build_history(validate_extract(extracts(spark, rows)).accepted)
    got = {r.employee_id: r for r in h.collect()}
    assert h.count() == 2
    assert got["EMP1"].is_current and got["EMP1"].first_name == "Ann"
    assert got["EMP2"].is_current and got["EMP2"].effective_end_date == D(9999, 12, 31)


def test_case_change_is_a_new_version(spark):
    rows = [extract_row("EMP1", L1, department="Risk"), extract_row("EMP1", L2, department="risk")]
    h = build_history(validate_extract(extracts(spark, rows)).accepted)
    assert h.count() == 2


def test_keys_follow_creating_load_then_employee(spark):
    rows = [
        extract_row("EMP2", L1), extract_row("EMP1", L1),
        extract_row("EMP3", L2), extract_row("EMP1", L2, job_grade="G5"),
    ]
    h = build_history(validate_extract(extracts(spark, rows)).accepted)
    got = sorted((r.employee_sk, r.employee_id, r.job_grade_id) for r in h.collect())
    assert got == [(1, "EMP1", "G4"), (2, "EMP2", "G4"), (3, "EMP1", "G5"), (4, "EMP3", "G4")]


def test_asof_closed_and_half_open_bounds_on_change_day(spark):
    rows = [extract_row("EMP1", L1, department="Risk"), extract_row("EMP1", L2, department="Legal")]
    h = build_history(validate_extract(extracts(spark, rows)).accepted)
    facts = payroll(spark, [
        payroll_row("P1", "EMP1", D(2024, 6, 29), D(2024, 7, 1)),
        payroll_row("P2", "EMP1", D(2024, 6, 30), D(2024, 7, 1)),
        payroll_row("P3", "EMP1", D(2024, 7, 1), D(2024, 7, 2)),
    ])

    def counts(bounds):
        j = asof_join(facts, h, "employee_id", "pay_date", bounds)
        return {r.payroll_id: r["count"] for r in j.groupBy("payroll_id").count().collect()}

    assert counts("closed") == {"P1": 1, "P2": 2, "P3": 1}
    assert counts("half_open") == {"P1": 1, "P2": 1, "P3": 1}


def _apply_in_order(spark, accepted):
    loads = sorted(r.load_date for r in accepted.select("load_date").distinct().collect())
    history = None
    for load in loads:
        history = apply_load(history, accepted.where(F.col("load_date") == load), load)
        history = history.checkpoint()
    return history, loads


def test_incremental_loads_equal_whole_history_build(spark):
    source = data_root() / "sf0.001"
    raw = spark.read.parquet(str(source / "employee_extracts.parquet"))
    accepted = validate_extract(raw).accepted
    incremental, loads = _apply_in_order(spark, accepted)
    whole = build_history(accepted)
    assert sorted(map(tuple, incremental.collect())) == sorted(map(tuple, whole.collect()))
    # Re-applying the last load changes nothing.
    again = apply_load(incremental, accepted.where(F.col("load_date") == loads[-1]), loads[-1])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, whole.collect()))


def test_history_invariants_hold_on_dirty_extracts(spark):
    odd = data_root() / "odd"
    if not odd.is_dir():
        odd = data_root().parent / "odd"
    raw = spark.read.parquet(str(odd / "employee_extracts.parquet"))
    h = build_history(validate_extract(raw).accepted)
    assert history_integrity_audit(h).count() == 0
    assert h.groupBy("employee_sk").count().where("count > 1").count() == 0


def test_sequential_ids_equal_global_row_number_for_any_partitioning(spark):
    df = spark.range(0, 500).select(
        (F.col("id") % 7).alias("a"), F.sha2(F.col("id").cast("string"), 256).alias("b")
    )
    expected = {
        (r.a, r.b): r.rn for r in df.withColumn(
            "rn", F.row_number().over(Window.orderBy("a", "b"))
        ).collect()
    }
    for parts in (1, 3, 16):
        got = sequential_ids(df.repartition(5), ["a", "b"], "sk", start=10, partitions=parts)
        assert {(r.a, r.b): r.sk - 10 for r in got.collect()} == expected


def test_salted_asof_join_equals_plain_join_with_a_hot_employee(spark):
    # A made-up hot employee holding most fact rows, plus ordinary ones.
    rows = [extract_row("HOT", L1, department="Risk"), extract_row("HOT", L2, department="Legal"),
            extract_row("EMP1", L1), extract_row("EMP2", L2)]
    h = build_history(validate_extract(extracts(spark, rows)).accepted)
    pays = [payroll_row(f"H{i}", "HOT", D(2024, 1 + i % 12, 20), D(2025, 1, 1)) for i in range(300)]
    pays += [payroll_row("H-change-day", "HOT", L2, D(2025, 1, 1)),
             payroll_row("E1", "EMP1", D(2024, 3, 1), D(2024, 3, 2)),
             payroll_row("E2", "EMP2", D(2024, 8, 1), D(2024, 8, 2))]
    facts = payroll(spark, pays)
    plain = asof_join(facts, h, "employee_id", "pay_date")
    salted = asof_join(facts, h, "employee_id", "pay_date", salt_buckets=8)
    key = ["payroll_id", "employee_sk"]
    assert sorted(map(tuple, salted.select(key).collect())) == \
        sorted(map(tuple, plain.select(key).collect()))
    assert salted.count() == 304


def test_enrichment_of_an_empty_history(spark, scratch):
    accepted = validate_extract(extracts(spark, [])).accepted
    store = store_history(spark, scratch, build_history(accepted))
    assert enrich_stored_employees(store, accepted, L1) == [] and store.read("dim_employee").count() == 0
