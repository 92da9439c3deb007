"""Message delivery latency per consumer, from send time to offset commit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.operators.ordered import BlockedWindow, assign_range_blocks, offset_block
from feedweir.schemas import PARTITION_KEYS
from feedweir.workspace import materialize

_CONSUMER_PARTITION_KEYS = ("consumer", *PARTITION_KEYS)
_DAILY_GROUP_KEYS = ("consumer", "topic", "sent_day")


def _compute_delays(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each message's `delay` in seconds per consumer of its topic; null if undelivered.

    To avoid a range join, messages and commits are unioned and scanned in descending offset order.
    The earliest batch seen so far is the one that delivered the current message.
    """
    subscriptions = materialize(offsets.select("consumer", "topic").distinct())
    sent = messages.join(subscriptions, "topic").select(
        *_CONSUMER_PARTITION_KEYS, F.bitwise_not("msg_offset").alias("depth"), "sent_at"
    )
    commits = offsets.dropna(subset="committed_at").select(
        *_CONSUMER_PARTITION_KEYS,
        F.bitwise_not("next_offset").alias("depth"),
        "batch_no",
        "committed_at"
    )
    # `next_offset` is exclusive. A message's null `batch_no` sorts it before commits at its offset.
    window = BlockedWindow(
        _CONSUMER_PARTITION_KEYS, ["depth", "batch_no"], offset_block("depth")
    )
    commit_priority = F.struct(
        F.bitwise_not("batch_no").alias("earliness"), "committed_at"
    )
    events = sent.unionByName(commits, allowMissingColumns=True)
    with_delivery = window.with_max_before(events, commit_priority, "delivery")
    delay = (F.col("delivery.committed_at") - F.col("sent_at")).cast("decimal(18,6)")
    return with_delivery.filter(F.col("batch_no").isNull()).select(
        "consumer",
        "topic",
        F.to_date("sent_at").alias("sent_day"),
        delay.alias("delay"),
    )


def delivery_latency(offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Report sent and delivered counts and latency percentiles per consumer, topic and send date.

    A message is delivered by the first batch to commit past its offset, regardless of later
    rewinds. Exact percentiles are computed from cumulative counts, so no task holds a full day.
    """
    delay_counts = materialize(
        _compute_delays(offsets, messages).groupBy(*_DAILY_GROUP_KEYS, "delay").count()
    )
    delay_window = BlockedWindow(_DAILY_GROUP_KEYS, ["delay"], F.col("block"))
    delivered_count = F.when(F.col("delay").isNotNull(), F.col("count")).otherwise(0)
    blocks = assign_range_blocks(delay_counts, [*_DAILY_GROUP_KEYS, "delay"])
    ranked = delay_window.with_sum_before(
        blocks, delivered_count, "faster", total="all"
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = 100 * (
            F.col("faster") + delivered_count
        ) >= percent * F.col("all")
        return F.min(F.when(reaches_percentile, F.col("delay"))).cast("double")

    return ranked.groupBy(*_DAILY_GROUP_KEYS).agg(
        F.sum("count").alias("messages"),
        F.sum(delivered_count).alias("delivered"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        percentile(100).alias("max_seconds"),
    )
