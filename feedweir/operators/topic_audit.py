"""Topic audits: offset gaps, partition load, consumer lag, late messages and field profiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.json_values import field_names, object_texts
from feedweir.functions.messages import decode_payload, seconds_interval
from feedweir.functions.text import parse_number
from feedweir.operators.ordered import BlockedWindow, offset_block
from feedweir.operators.records import message_json
from feedweir.schemas import MESSAGE_ID_COLUMNS, PARTITION_KEYS
from feedweir.workspace import materialize

_WORD_BITS = 6
_WORD_SIZE = 1 << _WORD_BITS


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find each range of missing offsets between two existing offsets in a partition.

    Offsets are packed into 64-bit bitmaps before the shuffle. Only the first and last offsets of
    each run of set bits are unpacked, because no others can border a gap.
    """
    offset_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod("msg_offset", F.lit(_WORD_SIZE)).cast("int"),
    )
    bitmaps = messages.groupBy(
        *PARTITION_KEYS, F.shiftright("msg_offset", _WORD_BITS).alias("word")
    ).agg(F.bit_or(offset_mask).alias("present"))
    bitmap = F.col("present")
    run_starts = bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1)))
    run_ends = bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    boundaries = (
        bitmaps.withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1)))
        )
        .filter(F.bit_get(run_starts.bitwiseOR(run_ends), "place") == 1)
        .select(
            *PARTITION_KEYS,
            (F.shiftleft("word", _WORD_BITS) + F.col("place")).alias("msg_offset"),
            (F.bit_get(run_starts, "place") == 1).alias("opens_run"),
        )
    )
    with_previous = BlockedWindow.by_offset(PARTITION_KEYS).with_neighbours(
        boundaries, "msg_offset"
    )
    gap_start = F.col("previous.msg_offset") + 1
    gap_end = F.col("msg_offset") - 1
    return with_previous.filter(
        F.col("opens_run") & (gap_start < F.col("msg_offset"))
    ).select(
        *PARTITION_KEYS,
        gap_start.alias("gap_start"),
        gap_end.alias("gap_end"),
        (gap_end - gap_start + 1).alias("missing_count"),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Report each partition's volume, distinct key count, resend count and most frequent key."""
    payload_stats = messages.groupBy(
        *PARTITION_KEYS, "msg_key", F.unhex(F.sha2("msg_value", 256))
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
    )
    key_stats = payload_stats.groupBy(*PARTITION_KEYS, "msg_key").agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("*").alias("payloads"),
    )
    has_key = F.col("msg_key").isNotNull()
    top_key = F.min(F.when(has_key, F.struct(-F.col("messages"), "msg_key")))
    return key_stats.groupBy(*PARTITION_KEYS).agg(
        F.sum("messages").alias("messages"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count("msg_key").alias("distinct_keys"),
        F.sum(F.col("messages") - F.col("payloads")).alias("resends"),
        decode_payload(top_key["msg_key"]).alias("top_key"),
        F.max(F.when(has_key, F.col("messages")).otherwise(0)).alias(
            "top_key_messages"
        ),
    )


def committed_offsets(offsets: DataFrame) -> DataFrame:
    """Return each consumer's `next_offset` per partition from its last committed batch, if any."""
    committed_batch_no = F.when(F.col("committed_at").isNotNull(), F.col("batch_no"))
    return offsets.groupBy("consumer", *PARTITION_KEYS).agg(
        F.max_by("next_offset", committed_batch_no).alias("next_offset")
    )


def consumer_lag(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each consumer's unread messages in each partition of its topics.

    Committed offsets are compared with pre-aggregated offset blocks. Individual messages are needed
    only for the one block per partition that contains the consumer's position.
    """
    with_block = messages.select(
        *MESSAGE_ID_COLUMNS, "sent_at", offset_block().alias("block")
    )
    block_stats = materialize(
        with_block.groupBy(*PARTITION_KEYS, "block").agg(
            F.count("*").alias("pending"), F.min("sent_at").alias("sent_at")
        )
    )
    subscriptions = offsets.select("consumer", "topic").distinct()
    positions = materialize(
        subscriptions.join(
            block_stats.select(*PARTITION_KEYS).distinct(), "topic"
        ).join(committed_offsets(offsets), ["consumer", *PARTITION_KEYS], "left")
    )
    start_offset = F.col("next_offset")
    start_block = offset_block("next_offset")
    pending_blocks = positions.join(block_stats, list(PARTITION_KEYS)).filter(
        start_offset.isNull() | (F.col("block") > start_block)
    )
    pending_in_start_block = (
        with_block.join(
            positions.withColumn("block", start_block), [*PARTITION_KEYS, "block"]
        )
        .filter(F.col("msg_offset") >= start_offset)
        .withColumn("pending", F.lit(1))
    )
    partial_counts = positions.unionByName(
        pending_blocks, allowMissingColumns=True
    ).unionByName(pending_in_start_block, allowMissingColumns=True)
    return partial_counts.groupBy("consumer", *PARTITION_KEYS, "next_offset").agg(
        F.zeroifnull(F.sum("pending")).alias("pending"),
        F.min("sent_at").alias("oldest_pending_at"),
    )


def find_late_messages(
    messages: DataFrame, allowed_lateness_seconds: int = 600
) -> DataFrame:
    """Find messages that arrived more than `allowed_lateness_seconds` late.

    Lateness is measured against the latest `sent_at` at earlier offsets in the same partition.
    """
    timestamps = messages.select(*MESSAGE_ID_COLUMNS, "sent_at")
    partition_window = BlockedWindow.by_offset(PARTITION_KEYS)
    with_running_max = partition_window.with_max_before(
        timestamps, F.col("sent_at"), "newest_before"
    )
    delay = F.col("newest_before") - F.col("sent_at")
    late_messages = with_running_max.filter(
        delay > seconds_interval(allowed_lateness_seconds)
    )
    return late_messages.withColumn(
        "late_seconds", F.call_function("div", delay, seconds_interval(1))
    )


def ingest_rate(messages: DataFrame, window: str = "5 minutes") -> DataFrame:
    """Report volume and unreadable and keyless message counts per topic and `sent_at` window."""
    flagged = messages.withColumn("unreadable", field_names(message_json()).isNull())
    window_stats = flagged.groupBy(
        "topic", F.window("sent_at", window).alias("window_start")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if("unreadable").alias("unreadable"),
        F.count_if(F.col("msg_key").isNull()).alias("keyless"),
        F.sum(F.zeroifnull(F.octet_length("msg_value"))).alias("value_bytes"),
    )
    return window_stats.withColumn("window_start", F.col("window_start.start"))


def profile_fields(messages: DataFrame, declared_fields: Sequence[str]) -> DataFrame:
    """Profile the values of every field seen on each topic, including undeclared fields."""
    fields = F.explode(object_texts(message_json())).alias("field_name", "text")
    value_counts = (
        messages.select("topic", fields).groupBy("topic", "field_name", "text").count()
    )

    def count_non_null(value: Column) -> Column:
        return F.sum(F.when(value.isNotNull(), F.col("count")).otherwise(0))

    return value_counts.groupBy("topic", "field_name").agg(
        F.col("field_name").isin(*declared_fields).alias("declared"),
        F.sum("count").alias("named_count"),
        count_non_null(F.col("text")).alias("text_count"),
        count_non_null(parse_number(F.col("text"))).alias("number_count"),
        F.count("text").alias("distinct_texts"),
        F.max(F.length("text")).alias("max_length"),
    )


def find_multi_partition_keys(messages: DataFrame) -> DataFrame:
    """Find keys whose messages span multiple partitions and therefore have no ordering guarantee.

    `stray_messages` counts messages outside the key's main partition, which is the one holding the
    most messages for that key. Ties go to the lowest partition number.
    """
    key_counts = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy(*PARTITION_KEYS, "msg_key")
        .count()
    )
    by_count_desc = F.struct(-F.col("count"), "partition_no")
    key_stats = key_counts.groupBy("topic", "msg_key").agg(
        F.count("*").alias("partitions"),
        F.min_by("partition_no", by_count_desc).alias("main_partition_no"),
        F.sum("count").alias("messages"),
        (F.sum("count") - F.max("count")).alias("stray_messages"),
    )
    return key_stats.filter(F.col("partitions") > 1).withColumn(
        "msg_key", decode_payload(F.col("msg_key"))
    )


def consumer_progress(offsets: DataFrame) -> DataFrame:
    """Report when each consumer last advanced in each partition, and its batch activity since.

    Lag alone can't distinguish a slow consumer from one that repeatedly fails on the same message
    or was rewound. `idle_batches` counts batches that recommitted the highest offset.
    """
    # Uncommitted batches get a null offset, so they form a separate group.
    committed_offset = F.when(
        F.col("committed_at").isNotNull(), F.col("next_offset")
    ).alias("offset")
    offset_stats = offsets.groupBy("consumer", *PARTITION_KEYS, committed_offset).agg(
        F.count("*").alias("batches"),
        F.max("batch_no").alias("last_batch_no"),
        F.min("committed_at").alias("reached_at"),
    )
    uncommitted_count = F.when(F.col("offset").isNull(), F.col("batches"))
    last_committed_batch = F.when(F.col("offset").isNotNull(), F.col("last_batch_no"))
    return offset_stats.groupBy("consumer", *PARTITION_KEYS).agg(
        F.max("offset").alias("furthest_offset"),
        F.max_by("reached_at", "offset").alias("reached_at"),
        F.zeroifnull(F.max_by("batches", "offset") - 1).alias("idle_batches"),
        F.zeroifnull(F.max(uncommitted_count)).alias("unfinished_batches"),
        (~F.max_by("offset", last_committed_batch).eqNullSafe(F.max("offset"))).alias(
            "rewound"
        ),
    )
