"""Ad hoc batch reports on a dataset's patient topics."""

from pyspark.sql import DataFrame, SparkSession

from feedweir.jobs.loads import store_version
from feedweir.operators import sketches, topic_audit
from feedweir.operators.latency import delivery_latency
from feedweir.schemas import PATIENT_FIELDS
from feedweir.sources.dataset import Dataset
from feedweir.workspace import Workspace


def _read_patient_messages(
    spark: SparkSession, data_dir: str, parsed: bool = False
) -> DataFrame:
    return Dataset(spark, data_dir).table("patient_messages", parsed)


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields observed on each topic, including those that consumers ignore."""
    return topic_audit.profile_fields(
        _read_patient_messages(spark, data_dir, parsed=True), PATIENT_FIELDS
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in each partition, which indicate lost messages."""
    return topic_audit.find_offset_gaps(_read_patient_messages(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load that keys put on each partition and how much comes from repeated polls."""
    return topic_audit.partition_load(_read_patient_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer's lag per topic partition."""
    return topic_audit.consumer_lag(
        Dataset(spark, data_dir).table("consumer_offsets"),
        _read_patient_messages(spark, data_dir),
    )


def consumer_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute send-to-commit latency per consumer and day."""
    offsets = Dataset(spark, data_dir).table("consumer_offsets")
    return delivery_latency(offsets, _read_patient_messages(spark, data_dir))


def consumer_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each consumer last advanced in each partition, to tell stalled from slow ones."""
    return topic_audit.consumer_progress(
        Dataset(spark, data_dir).table("consumer_offsets")
    )


def topic_split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple partitions of a topic and so have no ordering guarantee."""
    return topic_audit.find_multi_partition_keys(
        _read_patient_messages(spark, data_dir)
    )


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct patients per topic, by day and overall, from stored daily sketches."""
    daily_sketches = sketches.daily_patient_sketches(
        _read_patient_messages(spark, data_dir, parsed=True)
    )
    return sketches.estimate_distinct_patients(
        store_version(daily_sketches, Workspace(spark, "sketches").path("daily"))
    )


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure across all messages in each topic."""
    return sketches.estimate_measure_quantiles(
        _read_patient_messages(spark, data_dir, parsed=True)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that account for at least 1% of a topic's messages, with estimated counts."""
    return sketches.find_hot_keys(_read_patient_messages(spark, data_dir))
