"""Approximate aggregations over whole topics, using fixed-size sketches built per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.functions.messages import decode_payload
from feedweir.operators.cohorts import unpivot_plausible_measures
from feedweir.operators.readings import readings
from feedweir.schemas import MEASURES

# 2^14 registers give a standard error of 0.8%.
_HLL_REGISTER_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# With this many counters, the error in a key's count is under 0.1% of all messages.
_MAX_TRACKED_KEYS = 4096


def daily_patient_sketches(messages: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HLL sketch of patient IDs per topic and day."""
    return (
        readings(messages, fields=())
        .groupBy("topic", F.col("sent_at").cast("date").alias("sent_day"))
        .agg(
            F.count("*").alias("readings"),
            F.hll_sketch_agg("id", _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate each topic's distinct patients per day and over `all` days from the sketches."""
    periods = sketches.withColumn(
        "period", F.explode(F.array(F.col("sent_day").cast("string"), F.lit("all")))
    )
    return periods.groupBy("topic", "period").agg(
        F.sum("readings").alias("readings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate"),
    )


def estimate_measure_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate percentiles of each topic's plausible measures."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        unpivot_plausible_measures(readings(messages, MEASURES), ["topic"])
        .groupBy("topic", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, _RANK_ACCURACY).alias("estimate"),
        )
    )
    estimates = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")
    )
    return summaries.select("topic", "measure", "value_count", estimates).select(
        "topic", "measure", "pct", "value_count", "estimate"
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every key that accounts for at least `min_share` of its topic's keyed messages.

    Counts are approximate, so less frequent keys may appear, but none below half of `min_share`.
    """
    threshold = 0.75 * min_share
    max_reported = int(1 / threshold) + 1
    max_tracked = max(_MAX_TRACKED_KEYS, 30 * max_reported)
    top_k = F.call_function(
        "approx_top_k", F.hex("msg_key"), F.lit(max_reported), F.lit(max_tracked)
    )
    topics = (
        messages.filter(F.col("msg_key").isNotNull())
        .groupBy("topic")
        .agg(F.count("*").alias("keyed_messages"), top_k.alias("top"))
    )
    candidates = topics.select("topic", "keyed_messages", F.inline("top"))
    return candidates.filter(
        F.col("count") >= threshold * F.col("keyed_messages")
    ).select(
        "topic",
        decode_payload(F.unhex("item")).alias("msg_key"),
        F.col("count").alias("message_estimate"),
        "keyed_messages",
    )
