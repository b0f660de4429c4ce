"""Tables written during a job, in the folder that all machines share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_work_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so later steps start from it.

    The files outlive lost executors and cut the plan's lineage. Like checkpoints,
    they stay until the shared folder is cleared.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
