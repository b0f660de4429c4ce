"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. Adaptive execution re-plans joins at run
# time (broadcast only when the measured side is small, split skewed partitions).
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (de-duplication, daily counts) kept off-heap and spilled to disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession, overrides: dict[str, str] | None = None) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` (plus ``overrides``) to a session's SQL settings."""
    for key, value in {**RECOMMENDED_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach; a
    job never falls back to a machine-local folder there. In local mode, when
    the setting is absent, a fresh temporary folder is used instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a per-application folder; use its parent.
        return os.path.dirname(current.rstrip("/"))
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="peoplestar-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set: the jobs need a shared folder for "
        "checkpoints and intermediate tables"
    )


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, "peoplestar", purpose, uuid.uuid4().hex)


# Folders that ``stored`` made in the current ``removed_afterwards`` block.
_private: ContextVar[list[str] | None] = ContextVar("private", default=None)


@contextmanager
def removed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes within the block when it ends, also after an error.

    For work on data that must not stay anywhere. Results that are still needed have to be written before the end.
    """
    folders: list[str] = []
    token = _private.set(folders)
    try:
        yield
    finally:
        _private.reset(token)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint root and read it back.

    Later steps start from its files, which outlive lost executors. They stay
    until the shared folder is cleared, unless :func:`removed_afterwards` says otherwise.
    """
    path = new_work_dir(df.sparkSession, purpose)
    if (folders := _private.get()) is not None:
        folders.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
