"""Type-2 employee history maintained as extract loads arrive.

Arriving rows are staged by micro-batch. A load is applied once it is complete:
when rows of a later load arrive, or when a run has read all files that were
there. It is validated first (rejected rows go to a quarantine table), then
applied with :func:`~peoplestar.operators.scd2.apply_load` to the history that
the load before it left.

The history after each load is kept, in a folder of its own that is written
once, and a small log says which rows it includes. When more rows of an applied
load arrive, or a load that belongs before it, that load and those after it are
applied again from the history before them. The result is the same whatever the
order of the files, and however often the stream stops.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from peoplestar.operators.scd2 import apply_load
from peoplestar.operators.staging import validate_extract
from peoplestar.sources.schemas import EMPLOYEE_EXTRACT, EMPLOYEE_HISTORY
from peoplestar.streaming.common import (
    BATCH_COLUMN,
    BatchTable,
    is_directory,
    read_file_stream,
    run_to_completion,
)


LOG_SCHEMA = "load_date date, sequence bigint, staged_batch bigint, history string, quarantine string"
REJECT_SCHEMA = "load_date date, employee_id string, reason string"


class HistoryStore:
    """Staged extract rows, the history after each load, and the log of applied loads.

    The log's latest row for a load, by ``sequence``, says where its history and
    rejected rows are and up to which micro-batch its staged rows are in it.
    Folders of an interrupted attempt are never referenced, and nothing is
    overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = os.path.join(root, "applied_loads")
        self.staged = BatchTable(spark, os.path.join(root, "staged"))

    def _entries(self) -> dict[dt.date, Row]:
        """The latest log row of each applied load."""
        if not is_directory(self.spark, self.log):
            return {}
        rows = self.spark.read.schema(LOG_SCHEMA).parquet(self.log).groupBy("load_date").agg(
            F.max(F.struct("sequence", "staged_batch", "history", "quarantine")).alias("e")
        ).collect()
        return {r.load_date: r.e for r in rows}

    def applied_loads(self) -> list[dt.date]:
        """Load dates already applied, oldest first."""
        return sorted(self._entries())

    def current(self) -> DataFrame | None:
        """The history after the last applied load, or None before the first."""
        entries = self._entries()
        return self._history(entries[max(entries)]) if entries else None

    def _history(self, entry: Row) -> DataFrame:
        return self.spark.read.schema(EMPLOYEE_HISTORY).parquet(entry.history)

    def quarantine(self) -> DataFrame:
        """Rejected rows of every applied load."""
        folders = [e.quarantine for e in self._entries().values()]
        if not folders:
            return self.spark.createDataFrame([], REJECT_SCHEMA)
        return self.spark.read.schema(REJECT_SCHEMA).parquet(*folders)

    def _attempt(self, kind: str, load_date: dt.date) -> str:
        return os.path.join(self.root, kind, f"load={load_date.isoformat()}",
                            f"attempt={uuid.uuid4().hex}")

    def apply_complete_loads(self, newest_too: bool) -> None:
        """Apply, in date order, every load whose staged rows are not all in the history yet.

        The newest load is left for later unless ``newest_too``, as more of its
        rows may be on the way.
        """
        rows = self.staged.read(EMPLOYEE_EXTRACT)
        # One row per load date.
        staged = {r.load_date: r.batch for r in
                  rows.groupBy("load_date").agg(F.max(BATCH_COLUMN).alias("batch")).collect()}
        entries = self._entries()
        sequence = max((e.sequence for e in entries.values()), default=0)
        before: Row | None = None
        for load_date in sorted(staged):
            entry = entries.get(load_date)
            outdated = (entry is None or entry.staged_batch < staged[load_date]
                        or (before is not None and entry.sequence < before.sequence))
            if outdated:
                if load_date == max(staged) and not newest_too:
                    break
                sequence += 1
                load = rows.where(F.col("load_date") == F.lit(load_date)).drop(BATCH_COLUMN)
                entry = self._apply(load, load_date, before, sequence, staged[load_date])
            before = entry

    def _apply(self, load: DataFrame, load_date: dt.date, before: Row | None, sequence: int, batch: int) -> Row:
        """Validate one load, store its rejects, apply it and log it."""
        checked = validate_extract(load)
        quarantine = self._attempt("quarantine", load_date)
        checked.rejected.write.mode("errorifexists").parquet(quarantine)
        history = self._attempt("history", load_date)
        apply_load(self._history(before) if before else None, checked.accepted, load_date) \
            .write.mode("errorifexists").parquet(history)
        entry = Row(load_date=load_date, sequence=sequence, staged_batch=batch, history=history, quarantine=quarantine)
        self.spark.createDataFrame([entry], LOG_SCHEMA).write.mode("append").parquet(self.log)
        return entry


def start_history_stream(
    spark: SparkSession,
    landing: str,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Apply arriving extract loads to the history stored under ``store_root``.

    With ``available_now`` the newest load is applied when all files are read;
    a stream that keeps running applies it when rows of the next load arrive.
    """
    store = HistoryStore(spark, store_root)
    extracts = read_file_stream(spark, landing, EMPLOYEE_EXTRACT, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        store.staged.write(batch, batch_id)
        store.apply_complete_loads(newest_too=False)

    query = run_to_completion(extracts.writeStream.foreachBatch(apply_batch), checkpoint, available_now)
    if available_now:
        store.apply_complete_loads(newest_too=True)
    return query


def read_history(spark: SparkSession, store_root: str) -> DataFrame:
    """The stored history after the last applied load."""
    current = HistoryStore(spark, store_root).current()
    if current is None:
        return spark.createDataFrame([], EMPLOYEE_HISTORY)
    return current
