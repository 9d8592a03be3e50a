"""Shared storage for intermediate results: the folder that `spark.checkpoint.dir` names."""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rotorwatch.sources import files

CHECKPOINT_CONF_KEY = "spark.checkpoint.dir"
LOCAL_DIR_ENV_VAR = "ROTORWATCH_LOCAL_DIR"


def get_shared_root(spark: SparkSession) -> str:
    """Return the root directory shared by all executors.

    If none is configured, create a temporary directory that is deleted on application exit. It is
    placed under the warehouse directory or, in local mode, under `ROTORWATCH_LOCAL_DIR` if set.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_CONF_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    parent = spark.conf.get("spark.sql.warehouse.dir")
    if is_local_mode(spark):
        parent = os.environ.get(LOCAL_DIR_ENV_VAR, parent)
    elif parent.startswith("file:"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF_KEY} to a folder that all executors share"
        )
    root = f"{parent.rstrip('/')}/rotorwatch-{sc.applicationId}"
    files.create_temp_dir(spark, root)
    return root


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(
    rows: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new Parquet table, by default under the shared root, and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    table has size statistics and supports column pruning.
    """
    path = path or generate_scratch_path(rows.sparkSession, "intermediate")
    rows.write.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path under the shared root and delete its contents on exit."""
    path = generate_scratch_path(spark, "scratch")
    try:
        yield path
    finally:
        files.delete_owned_dir(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple writes and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
