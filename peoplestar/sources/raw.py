"""Reading the raw HR extracts.

Each extract is a Parquet dataset, or CSV files that are first loaded into stored
staging tables. Both are read with their declared schema, never with inferred types,
and a malformed file fails the job.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peoplestar.sources.parts import PartStore
from peoplestar.sources.schemas import RAW_SCHEMAS

# Paths of one file differ in how many slashes follow the scheme.
_SLASHES = re.compile("/+")


def table_path(source_dir: str, name: str) -> str:
    """Location of one extract below ``source_dir`` (a ``.parquet`` file or folder)."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read one Parquet extract with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_staging_csv(spark: SparkSession, path: str | list[str], schema: StructType, file_column: str | None = None) -> DataFrame:
    """Read comma-separated files with a header line.

    Columns bind by position to ``schema``, whatever the header calls them. Fields may
    be quoted and then hold commas, line breaks and doubled quotes; backslashes and
    blanks are ordinary characters. Empty fields are NULL. A line that has another
    number of fields, or a value that isn't of its column's type, fails the read.
    ``file_column`` names a further column for the path of each row's file.

    Many tasks share a large file, unless a field in it holds a line break: only a reader
    that comes from the file's start can tell such a break from the end of a row. A first
    look at the lines finds these files. A field that is still open at the end of its line
    leaves an odd number of quotes there. Lines of blanks alone also need the full reader, which refuses them.
    """
    line, file = F.col("value"), F.col("_metadata.file_path")
    open_ended = (F.regexp_count(line, F.lit('"')) % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")
    whole = [r.file_path for r in spark.read.text(path).where(open_ended).select(file).distinct().collect()]

    def read(multi_line: bool) -> DataFrame:
        rows = spark.read.schema(schema).options(
            header=True, mode="FAILFAST", enforceSchema=True, multiLine=multi_line, quote='"', escape='"', dateFormat="yyyy-MM-dd").csv(path)
        if whole:
            rows = rows.where(file.isin(whole) if multi_line else ~file.isin(whole))
        return rows.select(*schema.fieldNames(), *([file.alias(file_column)] if file_column else []))

    return read(False).unionAll(read(True)) if whole else read(False)


@dataclass(frozen=True)
class RawTables:
    """The four raw extracts as lazy DataFrames."""

    employee_extracts: DataFrame
    payroll_records: DataFrame
    attendance_records: DataFrame
    holiday_list: DataFrame


def read_raw_tables(spark: SparkSession, source_dir: str) -> RawTables:
    """Read the four HR extracts found in ``source_dir``."""
    frames = {
        name: read_extract(spark, table_path(source_dir, name), schema)
        for name, schema in RAW_SCHEMAS.items()
    }
    return RawTables(**frames)


def staging_store(spark: SparkSession, root: str) -> PartStore:
    """The stored staging tables of the raw extracts; each file that was loaded is a part."""
    return PartStore(spark, root, RAW_SCHEMAS)


def stage_files(store: PartStore, table: str, path: str) -> None:
    """Load all CSV files at ``path`` into a staging table. Files loaded before have their rows replaced."""
    files = read_staging_csv(store.spark, path, RAW_SCHEMAS[table], "_file")
    names = sorted(_SLASHES.sub("/", f) for f in files.inputFiles())
    name = F.regexp_replace("_file", _SLASHES.pattern, "/")
    store.commit(*store.write_each(table, names, files, name))


def staged_tables(store: PartStore) -> RawTables:
    """The staging tables, to build the star from."""
    return RawTables(**{table: store.read(table) for table in RAW_SCHEMAS})
