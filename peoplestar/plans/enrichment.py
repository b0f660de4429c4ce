"""The stored employee dimension, and its attributes that follow the latest extract.

The history comes first. Its enrichment columns are added later and start as NULL, which
needs no file to be rewritten. Each new extract then changes them for some people only,
so that only the parts of the table that hold these people are written anew.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peoplestar.operators.dimensions import enrich_employee_versions
from peoplestar.sources.parts import PartStore
from peoplestar.sources.schemas import EMPLOYEE_ENRICHMENT, EMPLOYEE_HISTORY

ADDED = StructType([f for f in EMPLOYEE_ENRICHMENT.fields if f.name != "employee_sk"])
#: Employee versions in a part. Keys are numbered by age, so people who left long ago share parts that rarely change.
PART_ROWS = 1_000_000


def store_history(spark: SparkSession, root: str, history: DataFrame, part_rows: int = PART_ROWS) -> PartStore:
    """Write an employee history as the table ``dim_employee`` below ``root``."""
    store = PartStore(spark, root, {"dim_employee": EMPLOYEE_HISTORY})
    number = F.floor(F.col("employee_sk") / part_rows).cast("string")
    last = history.agg(F.max("employee_sk")).first()[0]
    if last is not None:
        names = [str(n) for n in range(last // part_rows + 1)]
        store.commit(*store.write_each("dim_employee", names, history, number))
    return store


def enrich_stored_employees(store: PartStore, master: DataFrame, as_of: dt.date) -> list[str]:
    """Give the stored versions the attributes of ``master``, the latest extract, and name the parts that changed.

    Versions of people who are not in ``master`` get NULLs. Enriching again with the same
    extract changes nothing.
    """
    store.add_columns("dim_employee", ADDED)
    values = enrich_employee_versions(store.read("dim_employee"), master, as_of)
    return store.update("dim_employee", values, "employee_sk", ADDED.fieldNames())
