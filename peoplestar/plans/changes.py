"""A log of every employee field that changed from one extract to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from peoplestar.functions import business_key
from peoplestar.sources.parts import PartStore

CHANGE_LOG = StructType([
    StructField("employee_id", StringType()), StructField("load_date", DateType()), StructField("field", StringType()),
    StructField("previous_load", DateType()), StructField("old_value", StringType()), StructField("new_value", StringType())])


def employee_changes(accepted: DataFrame) -> DataFrame:
    """One row per field whose value differs from the employee's accepted row before, as text without trailing spaces.

    NULL equals NULL only. An employee's first row gives no changes. The rows are shuffled once, by employee.
    """
    fields = [c for c in accepted.columns if c not in ("employee_id", "load_date")]
    in_order = Window.partitionBy("employee_id").orderBy("load_date")
    rows = accepted.select("employee_id", "load_date", F.struct(*[business_key(F.col(c).cast("string")).alias(c) for c in fields]).alias("_new"))
    pairs = rows.select("employee_id", "load_date", "_new", F.lag("load_date").over(in_order).alias("previous_load"), F.lag("_new").over(in_order).alias("_old"))
    values = F.array(*[F.struct(F.lit(c).alias("field"), F.col("_old")[c].alias("old_value"), F.col("_new")[c].alias("new_value")) for c in fields])
    changed = F.filter(values, lambda v: ~v["old_value"].eqNullSafe(v["new_value"]))
    return pairs.where("previous_load is not null").select("employee_id", "load_date", "previous_load", F.inline(changed)).select(*CHANGE_LOG.fieldNames())


def change_log(spark: SparkSession, root: str) -> PartStore:
    """The stored log below ``root``; each load's changes are a part."""
    return PartStore(spark, root, {"employee_changes": CHANGE_LOG})


def record_changes(log: PartStore, accepted: DataFrame) -> DataFrame:
    """Store the changes of all loads of ``accepted`` and return the whole log.

    A load that was recorded before has its changes replaced, so it adds no rows.
    """
    loads = sorted(str(r.load_date) for r in accepted.select("load_date").distinct().collect())
    if loads:
        log.commit(*log.write_each("employee_changes", loads, employee_changes(accepted), F.col("load_date").cast("string")))
    return log.read("employee_changes")
