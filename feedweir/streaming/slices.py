"""Replay an unordered backlog as ordered, bounded batches.

A file source can only split an archive at file boundaries, and any file may contain late data. The
stream therefore reads all pending files at once and range-partitions their rows into slices on
shared storage. Each slice runs as its own batch, and a restart resumes at the first incomplete one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir import storage
from feedweir.streaming.runs import BatchHandler
from feedweir.workspace import materialize

_SLICE_COLUMN = "slice_no"


def _write_slices(
    backlog_df: DataFrame, order_by: Sequence[str], slice_rows: int, folder: str
) -> None:
    materialized_df = materialize(backlog_df)
    parallelism = materialized_df.sparkSession.sparkContext.defaultParallelism
    num_slices = max(1, math.ceil(materialized_df.count() / slice_rows))
    partitioned_df = materialized_df.repartitionByRange(
        num_slices * parallelism, *order_by
    )
    sliced_df = partitioned_df.withColumn(
        _SLICE_COLUMN, F.floor(F.spark_partition_id() / parallelism)
    )
    sliced_df.write.partitionBy(_SLICE_COLUMN).parquet(folder)


def build_job_name(job: str, slice_rows: int | None) -> str:
    """Name sliced jobs separately: slice and batch IDs differ, so they can't share a checkpoint."""
    return job if slice_rows is None else f"{job} in slices"


def make_sliced_handler(
    handler: BatchHandler,
    checkpoint: str,
    order_by: Sequence[str],
    slice_rows: int | None,
) -> BatchHandler:
    """Wrap `handler` to process batches in slices of about `slice_rows` rows, in `order_by` order.

    Slice IDs count up from 0 across all batches. As with micro-batches, only the last slice can be
    replayed. If `slice_rows` is None, the source is assumed to be bounded and ordered already.
    """
    if slice_rows is None:
        return handler
    root = f"{checkpoint}/slices"

    def process_backlog(backlog_df: DataFrame, batch_id: int) -> None:
        spark = backlog_df.sparkSession
        folder = f"{root}/{batch_id}"
        first_slice_id = (
            storage.read_text(spark, f"{root}/{batch_id - 1}/next") if batch_id else "0"
        )
        if first_slice_id is None:
            raise ValueError(f"the checkpoint {checkpoint} was begun without slices")
        storage.write_once(
            spark,
            f"{folder}/rows",
            lambda staging_path: _write_slices(
                backlog_df, order_by, slice_rows, staging_path
            ),
        )
        partitions = [
            name
            for name in storage.list_names(spark, f"{folder}/rows")
            if _SLICE_COLUMN in name
        ]
        partitions.sort(key=lambda name: int(name.partition("=")[2]))
        slice_paths = [f"{folder}/rows/{name}" for name in partitions] or [
            f"{folder}/rows"
        ]
        for slice_id, path in enumerate(slice_paths, int(first_slice_id)):
            if not storage.exists(spark, f"{folder}/done/{slice_id}"):
                handler(spark.read.schema(backlog_df.schema).parquet(path), slice_id)
                storage.make_folder(spark, f"{folder}/done/{slice_id}")
        storage.write_text(
            spark, f"{folder}/next", str(int(first_slice_id) + len(slice_paths))
        )

    return process_backlog
