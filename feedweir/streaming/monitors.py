"""Streaming topic monitors: ingest rate, sessions, late messages and cross-topic duplicates.

Messages can arrive days late and must all be counted, so none of these queries uses a watermark.
Where a hot key could overload one task, state is kept in a `VersionedTable` instead of Spark's
per-key state store, and each micro-batch runs the same skew-resistant operator as a batch report.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators.ordered import last_per_key
from feedweir.operators.resends import (
    count_matches,
    merge_sessions,
    to_initial_sessions,
    fingerprint_messages,
    neighbouring_time_buckets,
    with_time_bucket,
)
from feedweir.operators.topic_audit import ingest_rate, find_late_messages
from feedweir.schemas import MESSAGE_ID_COLUMNS, PARTITION_KEYS
from feedweir.streaming.offsets import require_offset_order, require_offsets
from feedweir.streaming.runs import Destination, state_on_disk
from feedweir.streaming.slices import make_sliced_handler, build_job_name
from feedweir.tables.batches import VersionedTable, append_batch
from feedweir.workspace import cached


def ingest_rate_table(path: str) -> VersionedTable:
    """Return the table of window counts maintained by `monitor_ingest_rate`.

    Counts only increase, so the row with the highest count is the current one for each window.
    """
    return VersionedTable(
        path, lambda df: last_per_key(df, ["topic", "window_start"], ["messages"])
    )


def monitor_ingest_rate(
    messages: DataFrame, destination: Destination, window: str = "5 minutes"
) -> StreamingQuery:
    """Track message volume per topic and window. Late messages update their event-time window."""
    table = ingest_rate_table(destination.folder)

    def process_batch(updated_windows: DataFrame, batch_id: int) -> None:
        if not table.upsert(updated_windows, batch_id):
            # Spark commits state only if the batch is evaluated, so force evaluation on a replay.
            updated_windows.write.save(format="noop", mode="append")

    windows = ingest_rate(messages, window)
    writer = destination.writer(windows, f"ingest rate per {window}").outputMode(
        "update"
    )
    with state_on_disk(messages.sparkSession):
        return writer.foreachBatch(process_batch).start()


def sessions_table(path: str, gap_seconds: int = 300) -> VersionedTable:
    """Return the table maintained by `track_sessions`, which includes open sessions."""
    return VersionedTable(
        path, functools.partial(merge_sessions, gap_seconds=gap_seconds)
    )


def track_sessions(
    messages: DataFrame, destination: Destination, gap_seconds: int = 300
) -> StreamingQuery:
    """Incrementally sessionize messages by key. A late message may merge two sessions."""
    sessions = sessions_table(destination.folder, gap_seconds)
    return destination.each_batch(
        to_initial_sessions(messages),
        f"sessions with gap {gap_seconds}",
        sessions.upsert,
    )


def _partition_high_watermarks(clocks: DataFrame) -> DataFrame:
    return clocks.groupBy(*PARTITION_KEYS).agg(
        F.max("msg_offset").alias("msg_offset"), F.max("sent_at").alias("sent_at")
    )


def flag_late_messages(
    messages: DataFrame,
    destination: Destination,
    allowed_seconds: int = 600,
    slice_rows: int | None = None,
) -> StreamingQuery:
    """Append messages more than `allowed_seconds` older than a preceding one in their partition.

    Previous batches are summarized in one row per partition: its maximum offset and event time.
    For an archive that isn't in offset order, set `slice_rows` to replay each backlog in slices
    (see `make_sliced_handler`).
    """
    state_table = VersionedTable(destination.state("heads"), _partition_high_watermarks)

    def process_batch(clocks: DataFrame, batch_id: int) -> None:
        high_watermarks = state_table.read(clocks.sparkSession, before=batch_id)
        with cached(clocks):
            combined = clocks
            if high_watermarks is not None:
                require_offset_order(high_watermarks, clocks)
                combined = clocks.unionByName(high_watermarks)
            append_batch(
                find_late_messages(combined, allowed_seconds),
                destination.folder,
                batch_id,
            )
            state_table.upsert(clocks, batch_id)

    stream = require_offsets(messages).select(*MESSAGE_ID_COLUMNS, "sent_at")
    handler = make_sliced_handler(
        process_batch, destination.checkpoint, MESSAGE_ID_COLUMNS, slice_rows
    )
    return destination.each_batch(
        stream, build_job_name("late messages", slice_rows), handler
    )


def _merge_match_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*MESSAGE_ID_COLUMNS).agg(
        F.max("matches").alias("matches"),
        F.min("first_match_at").alias("first_match_at"),
    )


def matches_table(path: str) -> VersionedTable:
    """Return the table of match counts maintained by `match_topics`.

    Counts only increase, so the highest count is the current one for each message.
    """
    return VersionedTable(path, _merge_match_counts)


def match_topics(
    probes: DataFrame,
    candidates: DataFrame,
    destination: Destination,
    tolerance_seconds: int = 600,
) -> StreamingQuery:
    """For each message in `probes`, count identical `candidates` sent within `tolerance_seconds`.

    A stream-stream join would produce every pair, and would emit an unmatched message only after
    the watermark passed it. Here it is emitted immediately and updated if a match arrives late.
    Previous messages are stored sorted by time, so a batch reads only the time buckets it needs.
    """
    state_table = VersionedTable(destination.state("sightings"), sorted_by="slot")
    matches = matches_table(destination.folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            combined, buckets = batch, neighbouring_time_buckets(batch)
            previous = state_table.look_up(buckets, before=batch_id)
            if previous is not None:
                combined = batch.unionByName(
                    previous.join(buckets, ["digest", "slot"], "left_semi")
                )
            matches.upsert(count_matches(combined, tolerance_seconds), batch_id)
            state_table.upsert(batch, batch_id)

    fingerprints = fingerprint_messages(probes, is_probe=True).unionByName(
        fingerprint_messages(candidates, is_probe=False)
    )
    stream = with_time_bucket(require_offsets(fingerprints), tolerance_seconds)
    return destination.each_batch(
        stream, f"matches within {tolerance_seconds}", process_batch
    )
