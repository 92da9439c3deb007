"""Producers that publish records from feeds and tables to a topic.

A poll that failed or lacks a field never stops a producer. It is logged and recorded in the
`report` folder, and the other feeds are still processed.
"""

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir.operators.polls import (
    encode_polls,
    parse_json_records,
    filter_by_feeds,
    preview_polls,
    select_rejected,
    relay_polls,
    filter_usable,
)
from feedweir.operators.records import encode_json, parse_json_strings, select_fields
from feedweir.schemas import (
    EMPLOYEE_FIELDS,
    ID,
    PATIENT_FIELDS,
    PATIENT_FIELDS_ID_FIRST,
    Schema,
)
from feedweir.sources.feeds import Feeds
from feedweir.sources.topics import Topic
from feedweir.streaming.runs import get_checkpoint_id
from feedweir.tables.batches import append_batch
from feedweir.workspace import cached, materialize

log = logging.getLogger(__name__)

FIELDS_BY_KIND = {"patient": PATIENT_FIELDS_ID_FIRST, "employee": EMPLOYEE_FIELDS}


def get_fields_by_kind(kinds: Collection[str]) -> dict[str, Sequence[str]]:
    """Return the fields to publish for each record kind. Raise `ValueError` on an unknown kind."""
    unknown = set(kinds) - set(FIELDS_BY_KIND)
    if unknown:
        raise ValueError(
            f"no fields are known for records of kind {', '.join(sorted(unknown))}"
        )
    return {kind: FIELDS_BY_KIND[kind] for kind in kinds}


def report_rejected(results: DataFrame, report: str, delivery_id: str) -> None:
    """Append polls that have a `problem` to the `report` folder, once per `delivery_id`."""
    rejected = append_batch(
        select_rejected(results).hint("rebalance"), report, delivery_id
    )
    count = rejected.count()
    if count:
        log.warning("unusable polls: %d, listed in %s", count, report)


def _publish_and_report(
    results: DataFrame, topic: Topic, report: str, delivery_id: str | None = None
) -> None:
    """Publish valid messages and report rejected polls. This reads `results` twice."""
    delivery_id = delivery_id or uuid.uuid4().hex
    topic.publish(filter_usable(results), delivery_id)
    report_rejected(results, report, delivery_id)


def publish_polls(
    polls: DataFrame,
    topic: Topic,
    report: str,
    fields: Sequence[str] = PATIENT_FIELDS,
    key: str | None = ID,
) -> DataFrame:
    """Publish `fields` of every record in `polls` and return the messages.

    Messages are materialized first, so each body is parsed once and nothing is cached in memory.
    """
    results = materialize(encode_polls(polls, fields, key))
    _publish_and_report(results, topic, report)
    return filter_usable(results)


def feed_to_topic_once(
    spark: SparkSession,
    feeds: Feeds,
    topic: Topic,
    report: str,
    fields: Sequence[str] = PATIENT_FIELDS,
    show_rows: int = 10,
) -> None:
    """Poll each feed once, publish `fields` of every record keyed by ID, and print a preview."""
    messages = publish_polls(feeds.poll_once(spark), topic, report, fields)
    if show_rows:
        parse_json_strings(messages, fields).show(show_rows)


def feed_to_topic(
    spark: SparkSession,
    feeds: Feeds,
    topic: Topic,
    report: str,
    checkpoint: str,
    fields: Sequence[str],
    pause_seconds: float,
    max_polls: int | None = None,
    previews: str | None = None,
) -> StreamingQuery:
    """Poll until stopped, or `max_polls` times, publishing `fields` of every record keyed by ID.

    Every poll republishes all of its records. A restart from the same checkpoint resumes at the
    first unpublished poll. If a `previews` folder is given, the first ten records of every poll are
    appended to it in raw and projected form, and those of each batch's first poll are printed.
    """
    checkpoint_id = get_checkpoint_id(spark, checkpoint)

    def publish_batch(polls: DataFrame, batch_id: int) -> None:
        delivery_id = f"{checkpoint_id}-{batch_id}"
        if previews:
            append_batch(preview_polls(polls, fields), previews, delivery_id).show(
                truncate=200
            )
        with cached(encode_polls(polls, fields, key=ID)) as results:
            _publish_and_report(results, topic, report, delivery_id)

    return feeds.keep_polling(
        spark, publish_batch, checkpoint, pause_seconds, max_polls
    )


def patient_feed_to_topic(
    spark: SparkSession,
    feeds: Feeds,
    topic: Topic,
    report: str,
    checkpoint: str,
    pause_seconds: float = 10,
    previews: str | None = None,
) -> StreamingQuery:
    """Run the main producer until stopped, publishing patient records ID first, with no label."""
    fields = PATIENT_FIELDS_ID_FIRST
    return feed_to_topic(
        spark,
        feeds,
        topic,
        report,
        checkpoint,
        fields,
        pause_seconds,
        previews=previews,
    )


def patient_trial_to_topic(
    spark: SparkSession,
    feeds: Feeds,
    topic: Topic,
    report: str,
    checkpoint: str,
    pause_seconds: float = 60,
    max_polls: int = 10,
) -> StreamingQuery:
    """Publish patient records in alphabetical field order for a trial run of `max_polls` polls."""
    return feed_to_topic(
        spark,
        feeds,
        topic,
        report,
        checkpoint,
        PATIENT_FIELDS,
        pause_seconds,
        max_polls,
    )


def employee_feed_to_topic(
    spark: SparkSession,
    feeds: Feeds,
    topic: Topic,
    report: str,
    checkpoint: str,
    pause_seconds: float = 10,
) -> StreamingQuery:
    """Publish employee records until stopped."""
    return feed_to_topic(
        spark, feeds, topic, report, checkpoint, EMPLOYEE_FIELDS, pause_seconds
    )


def deliver_feeds(
    spark: SparkSession,
    feeds: Feeds,
    topics: Mapping[str, Topic],
    report: str,
    checkpoint: str,
    pause_seconds: float = 10,
    max_polls: int | None = None,
) -> StreamingQuery:
    """Poll patient and employee feeds in one stream and route them to topics by `record_kind`."""
    fields = get_fields_by_kind(topics)
    checkpoint_id = get_checkpoint_id(spark, checkpoint)

    def publish_batch(polls: DataFrame, batch_id: int) -> None:
        for kind, topic in topics.items():
            kind_polls = filter_by_feeds(
                polls, feeds.feeds.filter(F.col("record_kind") == kind)
            )
            with cached(encode_polls(kind_polls, fields[kind], key=ID)) as results:
                _publish_and_report(
                    results, topic, report, f"{checkpoint_id}-{batch_id}-{kind}"
                )

    return feeds.keep_polling(
        spark, publish_batch, checkpoint, pause_seconds, max_polls
    )


def publish_field(polls: DataFrame, field: str, topic: Topic, report: str) -> None:
    """Publish one field of every record in a JSON envelope, without a key."""
    publish_polls(polls, topic, report, [field], key=None)


def relay_raw(polls: DataFrame, topic: Topic, report: str) -> None:
    """Forward each response body, unparsed, as one message without a key."""
    _publish_and_report(relay_polls(polls), topic, report)


def publish_keyed(
    df: DataFrame, fields: Sequence[str], topic: Topic, key: str = ID
) -> None:
    """Publish `fields` of every row in `df`, keyed by `key`. A missing field raises an error."""
    topic.publish(encode_json(select_fields(df, fields), key))


def publish_values(df: DataFrame, fields: Sequence[str], topic: Topic) -> None:
    """Like `publish_keyed`, but the messages have no key."""
    topic.publish(encode_json(select_fields(df, fields)))


def store_records(
    polls: DataFrame, schema: Schema, folder: str, report: str
) -> DataFrame:
    """Parse the records in `polls` with `schema`, append them to `folder` and return them.

    A rejected poll is written as one row with only its identifying columns and `problem`, so the
    report can be built without reparsing or caching the bodies.
    """
    delivery_id = uuid.uuid4().hex
    results = append_batch(parse_json_records(polls, schema), folder, delivery_id)
    report_rejected(results, report, delivery_id)
    return filter_usable(results)
