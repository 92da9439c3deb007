"""Routing, monitoring and patient streams, run to completion over a dataset's archived topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir.functions.messages import decode_payload
from feedweir.models.risk import RiskModel
from feedweir.operators.cohorts import COHORT_KEYS
from feedweir.operators.readings import VALID_VERDICT, parse_history_records
from feedweir.operators.records import decode_payloads
from feedweir.schemas import MEASURES, MESSAGE_ID_COLUMNS, PATIENT_FLAGS, column_names
from feedweir.sources.dataset import LIVE_TOPIC, TRIAL_TOPIC, Dataset
from feedweir.sources.parquet import rows_per_batch
from feedweir.sources.topics import FolderTopic
from feedweir.streaming import monitors, patients, routing
from feedweir.streaming.runs import Destination
from feedweir.streaming.sinks import read_parquet_sink
from feedweir.tables.batches import read_batches
from feedweir.workspace import Workspace

_TYPICAL_MESSAGE_BYTES = 256


def _patient_stream(
    spark: SparkSession, data_dir: str, topic: str | None = None, **needs: bool
) -> DataFrame:
    return Dataset(spark, data_dir).patient_topic(topic, **needs).stream(spark)


def _output(spark: SparkSession, name: str) -> Destination:
    return Destination.below(Workspace(spark, "stream").path(name))


def mixed_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the shared topic by payload shape so each consumer gets messages it can parse."""
    output = _output(spark, "shapes")
    messages = Dataset(spark, data_dir).employee_topic().stream(spark)
    routing.route_by_shape(messages, output).awaitTermination()
    return decode_payloads(read_parquet_sink(spark, output.folder)).select(
        *MESSAGE_ID_COLUMNS, "shape", "msg_key", "msg_value"
    )


def relayed_bodies_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract patient records from feed response bodies relayed to the shared topic."""
    output = _output(spark, "records")
    messages = Dataset(spark, data_dir).employee_topic().stream(spark)
    routing.unpack_relayed_bodies(messages, output).awaitTermination()
    return read_parquet_sink(spark, output.folder)


def patient_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate patient messages and return each verdict, with the raw value if invalid."""
    output = _output(spark, "checked")
    messages = _patient_stream(spark, data_dir)
    routing.quarantine_invalid(messages, output).awaitTermination()
    valid_df = routing.read_clean(spark, output.folder).select(
        *MESSAGE_ID_COLUMNS, F.lit(VALID_VERDICT).alias("verdict")
    )
    quarantined_df = routing.read_quarantine(spark, output.folder).select(
        *MESSAGE_ID_COLUMNS,
        "verdict",
        decode_payload(F.col("raw_value")).alias("raw_value"),
    )
    return quarantined_df.unionByName(valid_df, allowMissingColumns=True)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages that fail strict validation and republish those that can be repaired."""
    validation_output = _output(spark, "checked")
    replay_output = _output(spark, "outcomes")
    messages = _patient_stream(spark, data_dir)
    routing.quarantine_invalid(
        messages, validation_output, strict=True
    ).awaitTermination()
    topic = FolderTopic.create(
        spark, Workspace(spark, "replay").path("topic"), "patients_mended"
    )
    routing.replay_quarantine(
        spark, validation_output.folder, topic, replay_output
    ).awaitTermination()
    return decode_payloads(routing.read_replay_attempts(spark, replay_output.folder))


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate messages that were resent by repeated polls."""
    output = _output(spark, "first_sightings")
    messages = _patient_stream(spark, data_dir, parsed=False)
    routing.drop_resends(messages, output).awaitTermination()
    return decode_payloads(read_parquet_sink(spark, output.folder))


def stream_ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's volume and unparseable messages in five-minute windows."""
    output = _output(spark, "rates")
    messages = _patient_stream(spark, data_dir)
    monitors.monitor_ingest_rate(messages, output).awaitTermination()
    return monitors.ingest_rate_table(output.folder).read(spark)


def stream_publish_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's polling activity with a five-minute inactivity gap."""
    output = _output(spark, "sessions")
    messages = _patient_stream(spark, data_dir, parsed=False)
    monitors.track_sessions(messages, output).awaitTermination()
    return (
        monitors.sessions_table(output.folder)
        .read(spark)
        .withColumn("msg_key", decode_payload(F.col("msg_key")))
    )


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages more than ten minutes behind newer ones, to help size watermark delays."""
    output = _output(spark, "late")
    messages = _patient_stream(spark, data_dir, parsed=False, in_order=True)
    slice_rows = rows_per_batch(spark, _TYPICAL_MESSAGE_BYTES)
    monitors.flag_late_messages(
        messages, output, slice_rows=slice_rows
    ).awaitTermination()
    return read_batches(spark, output.folder)


def stream_topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each trial message's matches on the live topic within ten minutes."""
    output = _output(spark, "matches")
    trial_stream, live_stream = (
        _patient_stream(spark, data_dir, topic, parsed=False)
        for topic in (TRIAL_TOPIC, LIVE_TOPIC)
    )
    monitors.match_topics(trial_stream, live_stream, output).awaitTermination()
    return monitors.matches_table(output.folder).read(spark).drop("topic")


def patient_current_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all patient topics into a table of the latest record for each patient."""
    output = _output(spark, "current")
    messages = _patient_stream(spark, data_dir)
    patients.upsert_current_patients(messages, output).awaitTermination()
    return (
        patients.current_patients_table(output.folder)
        .read(spark)
        .select(
            "id",
            "sent_at",
            "name",
            "gender",
            "smoking_history",
            *column_names((*MEASURES, *PATIENT_FLAGS)),
        )
    )


def stream_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the live topic's current patients by gender and HbA1c band for a dashboard."""
    output = _output(spark, "cohorts")
    messages = _patient_stream(spark, data_dir, LIVE_TOPIC)
    patients.summarise_cohorts(messages, output).awaitTermination()
    return (
        patients.cohort_table(output.folder)
        .read(spark)
        .select(*COHORT_KEYS, "patient_count", "mean_bmi", "mean_glucose")
    )


def stream_glucose_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a patient's blood glucose on the live topic rises to 200 or more."""
    output = _output(spark, "alerts")
    messages = _patient_stream(spark, data_dir, LIVE_TOPIC, in_order=True)
    slice_rows = rows_per_batch(spark, _TYPICAL_MESSAGE_BYTES)
    patients.raise_glucose_alerts(
        messages, output, slice_rows=slice_rows
    ).awaitTermination()
    return read_batches(spark, output.folder).drop("topic")


def stream_history_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each live reading with the patient's labelled history."""
    output = _output(spark, "enriched")
    history = Dataset(spark, data_dir).table("history_lines")
    messages = _patient_stream(spark, data_dir, LIVE_TOPIC)
    patients.enrich_readings(messages, history, output).awaitTermination()
    return read_parquet_sink(spark, output.folder).drop("topic")


def stream_diabetes_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a diabetes risk model on the labelled history and score incoming live readings."""
    workspace = Workspace(spark, "scoring")
    model_path = workspace.path("model.json")
    output = Destination.below(workspace.path("scores"))
    history = parse_history_records(Dataset(spark, data_dir).table("history_lines"))
    RiskModel.train(history).save(spark, model_path)
    messages = _patient_stream(spark, data_dir, LIVE_TOPIC)
    patients.score_readings(messages, model_path, output).awaitTermination()
    return read_parquet_sink(spark, output.folder).drop("topic")
