"""Daily absence counts per department, maintained from the attendance feed.

Each micro-batch stores the few columns that the counts need, in order of work date, and
then recounts the work dates it touched over everything stored for them. So a
record counts once however often, late or out of order it arrives, and nothing
has to be remembered for a limited time only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peoplestar.functions import business_key
from peoplestar.sources.schemas import ATTENDANCE_RECORD
from peoplestar.streaming.common import (
    BATCH_COLUMN,
    BatchTable,
    read_batches,
    read_file_stream,
    run_to_completion,
)

ABSENCE_SCHEMA = "department string, work_date date, records bigint, absent bigint, " \
                 "on_leave bigint, present bigint"


RECORD_SCHEMA = "attendance_id string, department string, attendance_code string, work_date date"


def absence_counts(records: DataFrame) -> DataFrame:
    """Daily counts per trimmed department, each ``attendance_id`` counted once."""
    code = business_key("attendance_code")
    unique = records.dropDuplicates(["attendance_id"])
    return unique.groupBy(
        business_key("department").alias("department"), F.col("work_date")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(code == "A", F.lit(1))).alias("absent"),
        F.count(F.when(code == "L", F.lit(1))).alias("on_leave"),
        F.count(F.when(code.isin("P", "WFH"), F.lit(1))).alias("present"),
    )


def start_absence_stream(
    spark: SparkSession,
    landing: str,
    results_root: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Update the absence results table as attendance files arrive.

    Records and results are stored write-once under the batch's id, and one
    attempt per batch is read, so a restart neither loses nor double counts
    records. A batch reads the stored records of its own work dates only.
    """
    records = BatchTable(spark, os.path.join(results_root, "records"))
    results = BatchTable(spark, os.path.join(results_root, "counts"))
    schema = StructType.fromDDL(RECORD_SCHEMA)

    def store(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select(*schema.fieldNames()).persist()
        try:
            # One value per calendar day at most.
            days = [r.work_date for r in slim.select("work_date").distinct().collect()]
            # Sorted files let the read below skip all row groups of other days.
            records.write(slim.sortWithinPartitions("work_date"), batch_id)
        finally:
            slim.unpersist()
        touched = records.read(schema).where(F.col("work_date").isin(days)) if days else slim
        results.write(absence_counts(touched), batch_id)

    stream = read_file_stream(spark, landing, ATTENDANCE_RECORD, max_files_per_trigger)
    return run_to_completion(stream.writeStream.foreachBatch(store), checkpoint, available_now)


def read_absence_results(spark: SparkSession, results_root: str) -> DataFrame:
    """Current totals: for each (department, day) the row of the latest batch that updated it."""
    rows = read_batches(spark, os.path.join(results_root, "counts"), StructType.fromDDL(ABSENCE_SCHEMA))
    latest = rows.groupBy("department", "work_date").agg(
        F.max(F.struct(BATCH_COLUMN, "records", "absent", "on_leave", "present")).alias("_r")
    )
    return latest.select(
        "department", "work_date", "_r.records", "_r.absent", "_r.on_leave", "_r.present"
    )
