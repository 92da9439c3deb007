"""Scratch storage that is shared by all executors and survives executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedweir import sql, storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@functools.cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return the per-process temporary directory, which Python removes at exit."""
    return tempfile.TemporaryDirectory(prefix="feedweir-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared scratch folder, which must be configured except in local mode."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_dir().name


class Workspace:
    """A unique folder and database that isolate one run from all others."""

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._name = f"feedweir_{label}_{uuid.uuid4().hex[:12]}"
        self._folder = storage.absolute_path(
            spark, f"{get_shared_folder(spark)}/{self._name}"
        )

    def path(self, name: str) -> str:
        """Return a path inside the run's folder."""
        return f"{self._folder}/{name}"

    def table(self, name: str) -> str:
        """Return a table name qualified by the run's database, which is created on first use."""
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql.quote_identifier(self._name)} "
            f"LOCATION {sql.quote_literal(self.path('database'))}"
        )
        return f"{self._name}.{name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size
    statistics, so later joins broadcast the table only if small and can otherwise split skewed
    partitions.
    """
    spark = rows.sparkSession
    path = Workspace(spark, "step").path("rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Like `materialize`, but write at most two files per core, not one per shuffle partition.

    Use this for tables much smaller than the input that the partition count was sized for.
    """
    return materialize(
        rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist on exit; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
