"""Batch and streaming readers for Parquet files and folders with an explicit schema."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from feedweir import sql, storage
from feedweir.schemas import Schema
from feedweir.tables.batches import BATCH_COLUMN

_BATCH_BYTES_PER_CORE = 512 << 20


def batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return source options that limit each micro-batch to a few input splits per core.

    A backlog is then checkpointed every few minutes, and per-batch resource usage stays bounded.
    """
    return {
        "maxBytesPerTrigger": str(
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
        )
    }


def rows_per_batch(spark: SparkSession, row_bytes: int) -> int:
    """Estimate how many rows of `row_bytes` bytes fit within the `batch_limit_options` limit."""
    return spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE // row_bytes


def _maybe_repartition(df: DataFrame, num_partitions: int | None) -> DataFrame:
    return df if num_partitions is None else df.repartition(num_partitions)


def read_parquet(
    spark: SparkSession, path: str, schema: Schema, num_partitions: int | None = None
) -> DataFrame:
    """Read the Parquet data at `path`, optionally repartitioning it into `num_partitions`."""
    return _maybe_repartition(
        spark.read.schema(sql.ddl(schema)).parquet(path).select(*schema), num_partitions
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: Schema,
    num_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files at `path`."""
    if storage.is_file(spark, path):
        # The file source requires a directory or glob, so express a single file as a glob.
        folder, filename = posixpath.split(path)
        path = posixpath.join(folder, "{" + filename + "}")
    # Declaring the batch column keeps the schema stable when an empty folder gets its first batch.
    reader = spark.readStream.schema(sql.ddl({**schema, BATCH_COLUMN: "string"}))
    return _maybe_repartition(
        reader.options(**(options or {})).parquet(path).select(*schema), num_partitions
    )
