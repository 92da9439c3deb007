"""Patient-level operators across the history, feeds, topics and landed files."""

import functools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.json_values import array_texts
from feedweir.functions.measures import valid_flag_or_null, null_if_implausible
from feedweir.functions.text import exact_integer, parse_integer
from feedweir.operators.ordered import BlockedWindow, last_per_key
from feedweir.operators.polls import parse_polls
from feedweir.operators.readings import (
    parse_history_records,
    latest_per_patient,
    readings,
)
from feedweir.operators.source_files import records_by_name
from feedweir.schemas import (
    ID,
    LABEL,
    MEASURES,
    PATIENT_FIELDS,
    string_schema,
    column_names,
)
from feedweir.tables.catalog import TextFormat, parse_lines

# Offsets order messages only within a partition, so patients are tracked per partition.
PATIENT_PARTITION_KEYS = ("topic", "partition_no", "id")


def merge_history_and_live(history_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each patient's latest live measures, filling nulls from their last history line."""
    measures = column_names(MEASURES)
    records = parse_history_records(history_lines).select(
        "id", "file_id", "line_no", "diabetes", *measures
    )
    records_with_id = records.dropna(subset="id")
    history = last_per_key(records_with_id, ["id"], ["file_id", "line_no"]).alias(
        "history"
    )
    live = latest_per_patient(readings(messages, MEASURES)).alias("live")
    origin = F.when(F.col("sent_at").isNull(), "history").when(
        F.col("file_id").isNull(), "live"
    )
    return history.join(live, "id", "full").select(
        "id",
        origin.otherwise("both").alias("origin"),
        *(
            F.coalesce(f"live.{name}", f"history.{name}").alias(name)
            for name in measures
        ),
        F.col("diabetes").try_cast("int").alias("diabetes"),
        F.col("sent_at").alias("last_sent_at"),
    )


def history_summary(history_lines: DataFrame) -> DataFrame:
    """Aggregate the history by patient ID into a line count, diabetes label and mean HbA1c."""
    summary = (
        parse_history_records(history_lines)
        .groupBy("id")
        .agg(
            F.count("*").alias("history_count"),
            F.max(valid_flag_or_null(LABEL)).cast("int").alias("known_diabetes"),
            F.avg(null_if_implausible("HbA1c_Level")).alias("history_hba1c"),
        )
    )
    return summary.dropna(subset="id")


def enrich_with_history(messages: DataFrame, summary: DataFrame) -> DataFrame:
    """Left-join each reading's HbA1c to the patient's `history_summary` row."""
    current = readings(messages, ["HbA1c_Level"]).drop("sent_at")
    return current.join(summary, "id", "left").select(
        *current.columns,
        F.zeroifnull("history_count").alias("history_count"),
        "known_diabetes",
        "history_hba1c",
    )


def glucose_levels(messages: DataFrame) -> DataFrame:
    """Return the readings that have a plausible blood glucose level."""
    levels = readings(messages, ["BloodGlucose_Level"]).drop("sent_at")
    return levels.filter(null_if_implausible("BloodGlucose_Level").isNotNull())


def glucose_alerts(
    levels: DataFrame, threshold: float = 200, prior_levels: DataFrame | None = None
) -> DataFrame:
    """Return the `glucose_levels` that reach `threshold` from a previous level below it, or none.

    `prior_levels` are already processed: they supply previous levels but raise no alerts.
    """
    all_levels = levels.withColumn("is_new", F.lit(True))
    if prior_levels is not None:
        all_levels = all_levels.unionByName(
            prior_levels.withColumn("is_new", F.lit(False))
        )
    patient_window = BlockedWindow.by_offset(PATIENT_PARTITION_KEYS)
    linked = patient_window.with_neighbours(all_levels, "bloodglucose_level")
    previous = F.col("previous.bloodglucose_level")
    was_below = previous.isNull() | (previous < threshold)
    crosses_threshold = was_below & (F.col("bloodglucose_level") >= threshold)
    return linked.filter(F.col("is_new") & crosses_threshold).select(
        *levels.columns, previous.alias("previous_level")
    )


def _count_by_stage(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per `id`, with one count column per stage, in a single aggregation."""
    tagged = (
        df.select("id", F.lit(stage).alias("stage")) for stage, df in stages.items()
    )
    counts = (F.count_if(F.col("stage") == stage).alias(stage) for stage in stages)
    return (
        functools.reduce(DataFrame.union, tagged)
        .groupBy("id")
        .agg(*counts)
        .dropna(subset="id")
    )


def reconcile_ids(
    files: DataFrame, polls: DataFrame, messages: DataFrame, landed_lines: DataFrame
) -> DataFrame:
    """Count each patient ID's occurrences in the source files, polls, topics and landed files."""

    def extract_ids(records: Column) -> Column:
        return F.transform(records, lambda record: record[ID])

    parsed = parse_polls(polls, parse=array_texts, convert=extract_ids)
    feed_records = parsed.select(F.explode("content").alias("id"))
    file_records = records_by_name(files, [ID])
    landed_schema = string_schema(PATIENT_FIELDS) | {ID: "bigint"}
    return _count_by_stage(
        {
            "file_records": file_records.withColumn("id", parse_integer(F.col("id"))),
            "feed_records": feed_records.withColumn("id", exact_integer(F.col("id"))),
            "messages": readings(messages, fields=()),
            "landed_lines": parse_lines(
                landed_lines, landed_schema, TextFormat.CSV_LINES
            ),
        }
    )
