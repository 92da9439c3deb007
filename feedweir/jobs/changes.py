"""A change data capture producer that publishes only the changes between a feed's polls."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir.jobs.producers import get_fields_by_kind, report_rejected
from feedweir.functions.messages import message_key
from feedweir.operators.ordered import last_per_key
from feedweir.operators.polls import filter_by_feeds, filter_usable
from feedweir.operators.snapshots import build_poll_snapshots, snapshot_changes
from feedweir.schemas import POLL_ORDER
from feedweir.sources.feeds import Feeds
from feedweir.sources.topics import Topic
from feedweir.streaming.runs import get_checkpoint_id
from feedweir.tables.batches import VersionedTable
from feedweir.workspace import materialize


def _get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    return last_per_key(snapshots, ["feed_id"], POLL_ORDER)


def _flag_stale_polls(snapshots: DataFrame, previous: DataFrame) -> DataFrame:
    """Set `problem` on polls that are not newer than their feed's previous snapshot."""
    high_water_marks = previous.select(
        "feed_id", F.struct(*POLL_ORDER).alias("reached")
    )
    stale_reason = F.when(
        F.struct(*POLL_ORDER) <= F.col("reached"), "older than a published poll"
    )
    joined = snapshots.join(high_water_marks, "feed_id", "left")
    return joined.withColumn("problem", F.coalesce("problem", stale_reason)).drop(
        "reached"
    )


def _changes_to_messages(changes: DataFrame) -> DataFrame:
    """Build messages so that one task sends a record's changes in poll order, latest last."""
    ordered = changes.repartition("feed_id", "id").sortWithinPartitions(*POLL_ORDER)
    return ordered.select(message_key(F.col("id")).alias("msg_key"), "msg_value")


def publish_changes(
    spark: SparkSession,
    feeds: Feeds,
    topics: Mapping[str, Topic],
    report: str,
    checkpoint: str,
    pause_seconds: float = 10,
    max_polls: int | None = None,
) -> StreamingQuery:
    """Publish inserts, updates and tombstones (null values) to the topic for each record kind.

    Each feed's latest snapshot is stored in the checkpoint. A poll that failed, lacks a field or
    arrives out of order deletes nothing, and is recorded in the `report` folder.
    """
    fields = get_fields_by_kind(topics)
    checkpoint_id = get_checkpoint_id(spark, checkpoint)

    def publish_batch(polls: DataFrame, batch_id: int) -> None:
        for kind, topic in topics.items():
            delivery_id = f"{checkpoint_id}-{batch_id}-{kind}"
            state_table = VersionedTable(
                f"{checkpoint}/tables/{kind}",
                _get_latest_snapshots,
                sorted_by="feed_id",
            )
            kind_polls = filter_by_feeds(
                polls, feeds.feeds.filter(F.col("record_kind") == kind)
            )
            snapshots = build_poll_snapshots(
                kind_polls, sorted(fields[kind]), encoded=True
            )
            previous = state_table.look_up(snapshots, before=batch_id)
            if previous is not None:
                previous = materialize(previous)
                snapshots = _flag_stale_polls(snapshots, previous)
            topic.publish(
                _changes_to_messages(
                    snapshot_changes(filter_usable(snapshots), previous)
                ),
                delivery_id,
            )
            report_rejected(snapshots, report, delivery_id)
            state_table.upsert(filter_usable(snapshots), batch_id)

    return feeds.in_order().keep_polling(
        spark, publish_batch, checkpoint, pause_seconds, max_polls
    )
