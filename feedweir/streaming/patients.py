"""Streaming jobs for patient data: current records, cohorts, alerts, enrichment and risk scores."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feedweir.models.risk import RISK_FIELDS, RiskModel
from feedweir.operators.cohorts import (
    cohort_contributions,
    cohort_members,
    cohort_totals,
)
from feedweir.operators.ordered import last_per_key
from feedweir.operators.patients import (
    PATIENT_PARTITION_KEYS,
    enrich_with_history,
    glucose_alerts,
    glucose_levels,
    history_summary,
)
from feedweir.operators.readings import latest_per_patient, readings
from feedweir.schemas import MESSAGE_ID_COLUMNS
from feedweir.streaming.offsets import require_offset_order, require_offsets
from feedweir.streaming.runs import Destination
from feedweir.streaming.sinks import stream_to_parquet
from feedweir.streaming.slices import make_sliced_handler, build_job_name
from feedweir.tables.batches import VersionedTable, append_batch
from feedweir.workspace import cached, materialize


def current_patients_table(path: str) -> VersionedTable:
    """Return the table maintained by `upsert_current_patients`: the latest reading per patient."""
    return VersionedTable(path, latest_per_patient)


def upsert_current_patients(
    messages: DataFrame, destination: Destination
) -> StreamingQuery:
    """Upsert readings by patient ID. A reading never overwrites one with a later event time."""
    table = current_patients_table(destination.folder)
    stream = readings(require_offsets(messages))
    return destination.each_batch(stream, "current patients", table.upsert)


def cohort_table(path: str) -> VersionedTable:
    """Return the dashboard table maintained by `summarise_cohorts`, with one version per batch."""
    return VersionedTable(path)


def summarise_cohorts(messages: DataFrame, destination: Destination) -> StreamingQuery:
    """Maintain each cohort's size and mean measurements, reassigning patients as records change.

    Totals are updated incrementally: for each patient in a batch, the previous contribution is
    retracted and the current one added. Patients who aren't in the batch are not re-aggregated.
    """
    state_table = VersionedTable(
        destination.state("members"), latest_per_patient, sorted_by="id"
    )
    summary_table = cohort_table(destination.folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with cached(cohort_members(batch)) as updates:
            existing = state_table.look_up(updates, before=batch_id)
            if existing is None:
                contributions = cohort_contributions(updates, 1)
            else:
                additions = cohort_contributions(
                    latest_per_patient(updates.unionByName(existing)), 1
                )
                previous = summary_table.read(spark, before=batch_id).select(
                    *additions.columns
                )
                contributions = previous.union(additions).union(
                    cohort_contributions(existing, -1)
                )
            summary_table.replace(cohort_totals(contributions), batch_id)
            state_table.upsert(updates, batch_id)

    return destination.each_batch(
        require_offsets(messages), "cohort summary", process_batch
    )


def raise_glucose_alerts(
    messages: DataFrame,
    destination: Destination,
    threshold: float = 200,
    slice_rows: int | None = None,
) -> StreamingQuery:
    """Append an alert when a patient's glucose becomes high, suppressing repeats while it stays so.

    For an archive that isn't in offset order, set `slice_rows` to replay each backlog in slices
    (see `make_sliced_handler`).
    """
    state_table = VersionedTable(
        destination.state("levels"),
        lambda df: last_per_key(df, PATIENT_PARTITION_KEYS, ["msg_offset"]),
        sorted_by="id",
    )

    def process_batch(levels: DataFrame, batch_id: int) -> None:
        with cached(levels):
            previous = state_table.look_up(levels, before=batch_id)
            if previous is not None:
                require_offset_order(previous, levels)
            append_batch(
                glucose_alerts(levels, threshold, previous),
                destination.folder,
                batch_id,
            )
            state_table.upsert(levels, batch_id)

    stream = glucose_levels(require_offsets(messages))
    handler = make_sliced_handler(
        process_batch, destination.checkpoint, MESSAGE_ID_COLUMNS, slice_rows
    )
    return destination.each_batch(
        stream, build_job_name("glucose alerts", slice_rows), handler
    )


def enrich_readings(
    messages: DataFrame, history_lines: DataFrame, destination: Destination
) -> StreamingQuery:
    """Enrich each reading with the patient's history as of query start, and write it to Parquet.

    The history is aggregated and materialized once, so batches don't parse it again and Spark can
    choose between a broadcast join and a shuffle join based on its actual size.
    """
    summary = materialize(history_summary(history_lines))
    return stream_to_parquet(
        enrich_with_history(messages, summary), destination, "history lookup"
    )


def score_readings(
    messages: DataFrame, model_path: str, destination: Destination
) -> StreamingQuery:
    """Write a diabetes risk score for each reading, using the model saved at `model_path`."""
    model = RiskModel.load(messages.sparkSession, model_path)
    scores = model.score(readings(messages, RISK_FIELDS)).select(
        *MESSAGE_ID_COLUMNS, "id", "risk"
    )
    return stream_to_parquet(scores, destination, "risk scores")
