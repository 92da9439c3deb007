"""Offset validation for streams. Broker topics always pass; directory-backed topics may not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.schemas import PARTITION_KEYS


def require_offsets(messages: DataFrame) -> DataFrame:
    """Return `messages` with a check that fails the query on a null offset.

    Messages that never passed through a broker have no offset.
    """
    offset_error = F.raise_error(
        "this stream needs messages with a partition and an offset"
    )
    return messages.withColumn("msg_offset", F.coalesce("msg_offset", offset_error))


def require_offset_order(previous: DataFrame, batch: DataFrame) -> None:
    """Raise if `batch` has an offset at or below its partition's maximum in `previous`.

    Processing batches out of offset order would produce incorrect results.
    """
    max_offsets = previous.groupBy(*PARTITION_KEYS).agg(
        F.max("msg_offset").alias("reached")
    )
    min_offsets = batch.groupBy(*PARTITION_KEYS).agg(
        F.min("msg_offset").alias("resumed")
    )
    violation = (
        max_offsets.join(min_offsets, list(PARTITION_KEYS))
        .filter("resumed <= reached")
        .first()
    )
    if violation:
        raise ValueError(
            f"offset {violation.resumed} of {violation.topic}, partition {violation.partition_no}, "
            f"arrived after offset {violation.reached}; rebuild the output from the topic's start"
        )
