"""Payroll streams: fact loading and latest-version upserts as payroll files arrive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from peoplestar.operators.dedup import latest_by_key
from peoplestar.operators.facts import payroll_fact
from peoplestar.sources.schemas import FACT_PAYROLL, PAYROLL_RECORD
from peoplestar.streaming.common import (
    BATCH_COLUMN,
    read_batches,
    read_file_stream,
    run_to_completion,
    write_batch,
)


@dataclass(frozen=True)
class PayrollDimensions:
    """The dimensions a payroll record is resolved against."""

    employee_history: DataFrame
    departments: DataFrame
    grades: DataFrame


def start_payroll_fact_stream(
    spark: SparkSession,
    landing: str,
    dims: PayrollDimensions,
    fact_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    bounds: str = "closed",
):
    """Resolve arriving payroll files into fact rows and append them to ``fact_root``.

    Each micro-batch is stored write-once and read through a commit log
    (:class:`~peoplestar.streaming.common.BatchTable`), so a batch re-run after
    a failure is never counted twice; stream progress lives in
    ``checkpoint``, so a restart continues with the first unprocessed file.
    """
    records = read_file_stream(spark, landing, PAYROLL_RECORD, max_files_per_trigger)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        facts = payroll_fact(batch, dims.employee_history, dims.departments, dims.grades, bounds)
        write_batch(spark, facts, fact_root, batch_id)

    return run_to_completion(records.writeStream.foreachBatch(load_batch), checkpoint, available_now)


def read_payroll_fact(spark: SparkSession, fact_root: str) -> DataFrame:
    """The payroll fact appended by :func:`start_payroll_fact_stream`."""
    return read_batches(spark, fact_root, FACT_PAYROLL).drop(BATCH_COLUMN)


def start_payroll_upsert_stream(
    spark: SparkSession,
    landing: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Keep the latest version of every payroll record as payroll files arrive.

    Each micro-batch is reduced to its latest row per payroll id and stored
    write-once in its own folder (merge on read). Taking the latest row is
    associative, commutative and idempotent, so the table read by
    :func:`read_latest_payroll` is the same whatever the batch boundaries,
    replays and restarts.
    """
    records = read_file_stream(spark, landing, PAYROLL_RECORD, max_files_per_trigger)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, latest_by_key(batch, "payroll_id", "load_date"), table_root, batch_id)

    return run_to_completion(records.writeStream.foreachBatch(upsert_batch), checkpoint, available_now)


def read_latest_payroll(spark: SparkSession, table_root: str) -> DataFrame:
    """Latest version of each payroll record across all upserted batches."""
    rows = read_batches(spark, table_root, PAYROLL_RECORD).drop(BATCH_COLUMN)
    return latest_by_key(rows, "payroll_id", "load_date")


def compact_latest_payroll(spark: SparkSession, table_root: str, target: str) -> None:
    """Write the merged latest-version table to a new folder ``target`` (one copy for readers)."""
    read_latest_payroll(spark, table_root).write.mode("errorifexists").parquet(target)
