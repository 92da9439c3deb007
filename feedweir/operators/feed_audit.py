"""Feed audits based on poll history: outages, polling cadence and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.json_values import array_texts
from feedweir.operators.ordered import BlockedWindow
from feedweir.operators.polls import fetch_error, inferred_fields, parse_polls
from feedweir.schemas import POLL_ID_COLUMNS, POLL_ORDER
from feedweir.workspace import materialize

_POLL_BLOCK_BITS = 10


def poll_order_window() -> BlockedWindow:
    """Return an ordered window over each feed's polls, blocked by poll number and then by retry."""
    poll_block = F.shiftright("poll_no", _POLL_BLOCK_BITS)
    retry_block = F.struct("poll_no", F.shiftright("poll_id", _POLL_BLOCK_BITS))
    return BlockedWindow(["feed_id"], POLL_ORDER, poll_block, retry_block)


def feed_health(feeds: DataFrame, polls: DataFrame) -> DataFrame:
    """Report each feed's successful poll count and longest run of consecutive failures."""
    is_success = F.col("problem").isNull()
    outcomes = parse_polls(polls, parse=array_texts, convert=F.size).select(
        *POLL_ID_COLUMNS,
        is_success.cast("bigint").alias("good"),
        F.col("content").alias("records"),
        F.when(is_success, F.col("fetched_at")).alias("good_at"),
    )
    # Gaps and islands: an outage and the poll that ends it have the same count of prior successes.
    numbered = poll_order_window().with_sum_before(
        materialize(outcomes), F.col("good"), "stretch"
    )
    runs = numbered.groupBy("feed_id", "stretch").agg(
        F.count("*").alias("polls"),
        F.sum("good").alias("good"),
        F.sum("records").alias("records"),
        F.max("good_at").alias("good_at"),
    )
    health = runs.groupBy("feed_id").agg(
        F.sum("polls").alias("polls"),
        F.sum("good").alias("good_polls"),
        F.sum("records").alias("record_count"),
        F.max(F.col("polls") - F.col("good")).alias("longest_outage"),
        F.max("good_at").alias("last_good_at"),
    )
    return feeds.select("feed_id").join(health, "feed_id", "left").fillna(0)


def schema_drift(polls: DataFrame) -> DataFrame:
    """Detect fields added, removed or retyped between a feed's successful, non-empty polls."""

    def infer_schema(records: Column) -> Column:
        return F.when(F.size(records) > 0, inferred_fields(records))

    parsed = parse_polls(polls, convert=infer_schema).dropna(subset="content")
    schemas = parsed.select(*POLL_ID_COLUMNS, F.col("content").alias("fields"))
    with_previous = poll_order_window().with_neighbours(schemas, "fields")
    field_names = F.array_union("previous.fields.field_name", "fields.field_name")
    changed = with_previous.filter(F.col("fields") != F.col("previous.fields")).select(
        "feed_id",
        "poll_id",
        F.map_from_entries("previous.fields").alias("old"),
        F.map_from_entries("fields").alias("new"),
        F.explode(field_names).alias("field_name"),
    )
    field_types = changed.select(
        "feed_id",
        "poll_id",
        "field_name",
        F.col("old")[F.col("field_name")].alias("old_type"),
        F.col("new")[F.col("field_name")].alias("new_type"),
    )
    return field_types.filter(~F.col("old_type").eqNullSafe(F.col("new_type")))


def poll_cadence(feeds: DataFrame, polls: DataFrame) -> DataFrame:
    """Compare each feed's actual and configured poll intervals, and count unchanged responses.

    A poll is `overdue` if it came more than twice `pause_seconds` after the previous one, and
    `unchanged` if both returned the same body. A mostly unchanged feed can be polled less often.
    """
    digest = F.when(fetch_error().isNull(), F.unhex(F.sha2("body", 256)))
    schedules = feeds.select("feed_id", "pause_seconds")
    responses = polls.select(*POLL_ID_COLUMNS, "fetched_at", digest.alias("digest"))
    with_schedule = responses.join(schedules, "feed_id")
    with_previous = poll_order_window().with_neighbours(
        with_schedule, "fetched_at", "digest"
    )
    interval = (F.col("fetched_at") - F.col("previous.fetched_at")).cast(
        "decimal(20,6)"
    )
    cadence_stats = with_previous.groupBy("feed_id").agg(
        F.count("*").alias("polls"),
        F.count_if(interval > 2 * F.col("pause_seconds")).alias("overdue_polls"),
        F.count_if(F.col("digest") == F.col("previous.digest")).alias(
            "unchanged_polls"
        ),
        F.avg(interval.cast("double")).alias("mean_pause_seconds"),
        F.max(interval.cast("double")).alias("longest_pause_seconds"),
    )
    count_cols = ["polls", "overdue_polls", "unchanged_polls"]
    return schedules.join(cadence_stats, "feed_id", "left").fillna(0, count_cols)
