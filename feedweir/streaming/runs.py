"""Streaming query setup: triggers, and validation that a checkpoint matches its output."""

import json
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedweir import storage

BatchHandler = Callable[[DataFrame, int], None]

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


class DestinationMismatchError(ValueError):
    """The output directory and checkpoint don't match; starting would lose or duplicate rows."""


def configure_trigger(
    writer: DataStreamWriter, checkpoint: str, every_seconds: float | None = None
) -> DataStreamWriter:
    """Set the checkpoint and a trigger interval of `every_seconds`, or `availableNow` if None."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(every_seconds * 1000)} milliseconds")


def get_checkpoint_id(spark: SparkSession, checkpoint: str) -> str:
    """Return the checkpoint's stable ID, generating one if the checkpoint is new or was deleted."""
    storage.write_text(spark, f"{checkpoint}/token", uuid.uuid4().hex)
    return storage.read_text(spark, f"{checkpoint}/token")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for queries started in this context.

    Settings already configured on the session take precedence.
    """
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class Destination:
    """The output directory, checkpoint location and trigger interval of a streaming query.

    If `every_seconds` is set, the query runs until stopped. Otherwise it processes the available
    data and stops, which suits scheduled jobs and produces fewer, larger files.
    """

    folder: str
    checkpoint: str
    every_seconds: float | None = None

    @classmethod
    def below(cls, root: str, every_seconds: float | None = None) -> Self:
        """Return a destination with output in `<root>/data` and checkpoint `<root>/checkpoint`."""
        return cls(f"{root}/data", f"{root}/checkpoint", every_seconds)

    def state(self, name: str) -> str:
        """Return the path of an internal state table, stored as part of the checkpoint."""
        return f"{self.checkpoint}/tables/{name}"

    def claim(self, spark: SparkSession, job_name: str) -> None:
        """Bind the output directory, checkpoint and `job_name` together, raising on a mismatch.

        Batch IDs restart at zero with a new checkpoint, and Spark skips IDs already committed to
        the output directory, so a mismatched pair silently loses rows.
        """
        if storage.paths_overlap(spark, self.folder, self.checkpoint):
            raise DestinationMismatchError(
                f"the folder {self.folder} and its checkpoint must be apart"
            )
        job_path = f"{self.checkpoint}/job.json"
        owner_path = f"{self.folder}/_owner"
        job_metadata = json.dumps(
            {"job": job_name, "folder": storage.to_url(spark, self.folder)}
        )
        saved_metadata = storage.read_text(spark, job_path)
        if saved_metadata not in (None, job_metadata):
            raise DestinationMismatchError(
                f"the checkpoint {self.checkpoint} belongs to {saved_metadata}"
            )

        owner_id = storage.read_text(spark, owner_path)
        if owner_id is None:
            names = storage.list_names(spark, self.folder)
            has_conflict = not all(name.startswith(("_", ".")) for name in names)
        else:
            has_conflict = owner_id != storage.read_text(
                spark, f"{self.checkpoint}/token"
            )
        if has_conflict:
            raise DestinationMismatchError(
                f"{self.folder} holds the output of another checkpoint"
            )
        if owner_id is None and storage.list_names(spark, f"{self.checkpoint}/commits"):
            raise DestinationMismatchError(
                f"{self.checkpoint} has made progress, but its output is gone"
            )

        storage.write_text(spark, job_path, job_metadata)
        storage.write_text(spark, owner_path, get_checkpoint_id(spark, self.checkpoint))

    def writer(self, stream: DataFrame, job_name: str) -> DataStreamWriter:
        """Claim the destination and return a writer for `stream` with checkpoint and trigger set."""
        self.claim(stream.sparkSession, f"{job_name}({', '.join(stream.columns)})")
        return configure_trigger(
            stream.writeStream, self.checkpoint, self.every_seconds
        )

    def each_batch(
        self, stream: DataFrame, job_name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Start `stream`, passing each micro-batch and its batch ID to `handler`."""
        return self.writer(stream, job_name).foreachBatch(handler).start()
