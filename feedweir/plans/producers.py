"""Plans that run producers on a dataset's recorded polls and read back the published messages."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir.jobs import changes, producers
from feedweir.operators.records import decode_payloads
from feedweir.schemas import HISTORY_FIELDS
from feedweir.sources.dataset import Dataset
from feedweir.sources.topics import FolderTopic
from feedweir.tables.batches import read_batches
from feedweir.workspace import Workspace


class _ProducerRun:
    """An empty topic, a report directory and a checkpoint location for one producer run."""

    def __init__(self, spark: SparkSession, name: str):
        workspace = Workspace(spark, name)
        self._spark = spark
        self.topic = FolderTopic.create(spark, workspace.path("topic"), name)
        self.report = workspace.path("report")
        self.checkpoint = workspace.path("checkpoint")

    def published(self) -> DataFrame:
        return decode_payloads(self.topic.read(self._spark)).select(
            "msg_key", "msg_value"
        )


def _replay_feeds(
    spark: SparkSession,
    data_dir: str,
    record_kind: str,
    producer: Callable[..., StreamingQuery],
) -> DataFrame:
    run = _ProducerRun(spark, record_kind)
    feeds = Dataset(spark, data_dir).recorded_feeds(record_kind)
    producer(spark, feeds, run.topic, run.report, run.checkpoint).awaitTermination()
    return run.published()


def patient_feed_to_topic_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each patient feed once and publish its records keyed by ID, excluding the label."""
    run = _ProducerRun(spark, "patient")
    feeds = Dataset(spark, data_dir).recorded_feeds("patient")
    producers.feed_to_topic_once(spark, feeds, run.topic, run.report)
    return run.published()


def patient_feed_to_topic_ten_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll each patient feed ten times, publishing all of its records on every poll."""
    return _replay_feeds(spark, data_dir, "patient", producers.patient_trial_to_topic)


def patient_feed_to_topic_endless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every recorded poll of the patient feeds, with the ID field first."""
    return _replay_feeds(spark, data_dir, "patient", producers.patient_feed_to_topic)


def feed_poll_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main producer and preview ten records per poll, before and after field selection."""
    run = _ProducerRun(spark, "patient")
    feeds = Dataset(spark, data_dir).recorded_feeds("patient")
    preview_dir = Workspace(spark, "previews").path("records")
    producers.patient_feed_to_topic(
        spark, feeds, run.topic, run.report, run.checkpoint, previews=preview_dir
    ).awaitTermination()
    return read_batches(spark, preview_dir).drop("feed_id", "poll_no")


def feed_changes_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only inserts, updates and tombstones between polls, to one topic per record kind."""
    run = _ProducerRun(spark, "changes")
    feeds = Dataset(spark, data_dir).recorded_feeds()
    topics = {
        kind: FolderTopic(run.topic.path, kind) for kind in producers.FIELDS_BY_KIND
    }
    changes.publish_changes(
        spark, feeds, topics, run.report, run.checkpoint
    ).awaitTermination()
    published = decode_payloads(FolderTopic(run.topic.path).read(spark))
    return published.select(F.col("topic").alias("record_kind"), "msg_key", "msg_value")


def employee_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every recorded poll of the employee feeds."""
    return _replay_feeds(spark, data_dir, "employee", producers.employee_feed_to_topic)


def feed_field_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the free-text `response` of every record in an envelope, without a key."""
    run = _ProducerRun(spark, "responses")
    polls = Dataset(spark, data_dir).table("feed_polls", parsed=True)
    producers.publish_field(polls, "response", run.topic, run.report)
    return run.published()


def feed_relay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each fetched response body unchanged as a single message without a key."""
    run = _ProducerRun(spark, "bodies")
    producers.relay_raw(
        Dataset(spark, data_dir).table("feed_polls"), run.topic, run.report
    )
    return run.published()


def table_backfill_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a topic from the patient registry as keyed JSON messages, including the label."""
    run = _ProducerRun(spark, "register")
    producers.publish_keyed(
        Dataset(spark, data_dir).table("patients"), HISTORY_FIELDS, run.topic
    )
    return run.published()
