"""Deduplication, sessionization and cross-topic matching of messages resent by polling."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweir.functions.messages import content_digest, seconds_interval, time_bucket
from feedweir.schemas import MESSAGE_ID_COLUMNS

_SESSION_KEY = ("topic", "msg_key")
# Event roles for matching. Each value is both a sort tiebreaker and the sign of the time shift.
_OPENING, _CANDIDATE, _CLOSING = -1, 0, 1


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, key and value. Streaming state holds digests, not payloads.

    Spark shuffles every row of a stream to deduplicate it. Each task therefore first deduplicates
    its own Arrow batches, so a message that makes up a third of a topic doesn't cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    contents = messages.select("topic", "msg_key", "msg_value")
    locally_deduped = contents.mapInArrow(
        deduplicate_batches, contents.schema
    ).withColumn("digest", content_digest())
    return locally_deduped.dropDuplicates(["topic", "digest"]).drop("digest")


def to_initial_sessions(messages: DataFrame) -> DataFrame:
    """Convert each keyed message to a single-message session for `merge_sessions`."""
    return messages.filter(F.col("msg_key").isNotNull()).select(
        *_SESSION_KEY,
        F.col("sent_at").alias("first_at"),
        F.col("sent_at").alias("last_at"),
        F.lit(1).cast("bigint").alias("messages"),
    )


def merge_sessions(spans: DataFrame, gap_seconds: int = 300) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap_seconds` apart.

    Spans that start in the same `gap_seconds` time bucket always merge, so they are aggregated
    before the shuffle. Even for a hot key, the window then processes at most one row per bucket.
    """
    session_aggs = (
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    )
    buckets = spans.groupBy(
        *_SESSION_KEY, time_bucket(F.col("first_at"), gap_seconds)
    ).agg(*session_aggs)
    window = Window.partitionBy(*_SESSION_KEY).orderBy("first_at")
    previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = buckets.withColumn(
        "after_gap", F.col("first_at") - previous_end > seconds_interval(gap_seconds)
    )
    numbered = flagged.withColumn("session", F.count_if("after_gap").over(window))
    return numbered.groupBy(*_SESSION_KEY, "session").agg(*session_aggs).drop("session")


def fingerprint_messages(messages: DataFrame, is_probe: bool) -> DataFrame:
    """Return each message's ID columns, timestamp and `digest` (null if key or value is null)."""
    has_key_and_value = F.col("msg_key").isNotNull() & F.col("msg_value").isNotNull()
    digest = F.when(has_key_and_value, content_digest()).alias("digest")
    return messages.select(
        *MESSAGE_ID_COLUMNS, "sent_at", digest, F.lit(is_probe).alias("is_probe")
    )


def with_time_bucket(
    fingerprints: DataFrame, tolerance_seconds: int = 600
) -> DataFrame:
    """Add `slot`, a time bucket as wide as a probe's match range (twice the tolerance)."""
    return fingerprints.withColumn(
        "slot", time_bucket(F.col("sent_at"), 2 * tolerance_seconds)
    )


def neighbouring_time_buckets(new_fingerprints: DataFrame) -> DataFrame:
    """Return the distinct `digest, slot` pairs of each new fingerprint's own and adjacent buckets.

    These cover the fingerprints it can match and any others that contribute to their match counts.
    """
    bucket = F.col("slot")
    neighbours = F.explode(F.sequence(bucket - 1, bucket + 1)).alias("slot")
    return (
        new_fingerprints.dropna(subset="digest").select("digest", neighbours).distinct()
    )


def _count_matches_by_timestamp(
    fingerprints: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Compute `matches` and `first_match_at` for each probe digest and timestamp with a match.

    This avoids a pairwise range join. Time buckets are as wide as a probe's match range, so the
    range covers the tail of one bucket and the head of the next. Each probe emits an event at both
    ends of its range, and running aggregates in the two buckets give the count and earliest time.
    """

    def build_events(*roles: int) -> Column:
        timestamps = (
            F.col("sent_at") + seconds_interval(tolerance_seconds * role)
            for role in roles
        )
        return F.arrays_zip(
            F.array(*timestamps).alias("moment"), F.lit(list(roles)).alias("role")
        )

    counts = (
        fingerprints.dropna(subset="digest")
        .groupBy("digest", "sent_at", "is_probe")
        .count()
    )
    events = F.when(F.col("is_probe"), build_events(_OPENING, _CLOSING)).otherwise(
        build_events(_CANDIDATE)
    )
    timeline = counts.select("*", F.inline(events))
    role = F.col("role")

    bucket_window = Window.partitionBy(
        "digest", time_bucket(F.col("moment"), 2 * tolerance_seconds)
    )
    running = bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    head = running.orderBy("moment", "role")
    tail = running.orderBy(F.desc("moment"), F.desc("role"))

    def aggregate_in_range(agg_expr: Column) -> Column:
        return F.when(role == _OPENING, agg_expr.over(tail)).when(
            role == _CLOSING, agg_expr.over(head)
        )

    partial_aggs = timeline.select(
        "digest",
        "sent_at",
        aggregate_in_range(F.sum(F.when(role == _CANDIDATE, F.col("count")))).alias(
            "matches"
        ),
        aggregate_in_range(F.min(F.when(role == _CANDIDATE, F.col("moment")))).alias(
            "first_match_at"
        ),
    )
    return (
        partial_aggs.dropna(subset="matches")
        .groupBy("digest", "sent_at")
        .agg(
            F.sum("matches").alias("matches"),
            F.min("first_match_at").alias("first_match_at"),
        )
    )


def count_matches(fingerprints: DataFrame, tolerance_seconds: int = 600) -> DataFrame:
    """For each probe, count the non-probes with the same digest sent within `tolerance_seconds`."""
    # Spark splits a skewed join only if neither side comes straight from an aggregation.
    matches = _count_matches_by_timestamp(fingerprints, tolerance_seconds).hint(
        "rebalance"
    )
    probes = fingerprints.filter("is_probe").join(
        matches, ["digest", "sent_at"], "left"
    )
    return probes.select(*MESSAGE_ID_COLUMNS, "matches", "first_match_at").fillna(
        {"matches": 0}
    )
