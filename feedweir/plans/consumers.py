"""Plans that run consumers on a dataset's archived topics and read back the landed output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir.jobs import consumers, flows
from feedweir.jobs.consumers import Consumer
from feedweir.operators.records import decode_payloads, lower_case_columns
from feedweir.schemas import PATIENT_FIELDS, string_schema
from feedweir.sources.dataset import LIVE_TOPIC, TRIAL_TOPIC, Dataset
from feedweir.sources.topics import FolderTopic
from feedweir.streaming.runs import Destination
from feedweir.streaming.sinks import await_with_table_refresh, read_parquet_sink
from feedweir.tables.catalog import read_lines, read_table, read_typed
from feedweir.workspace import Workspace


def _load_patient_table(
    spark: SparkSession, data_dir: str, topic_name: str, consumer: Consumer
) -> DataFrame:
    workspace = Workspace(spark, "landing")
    topic = Dataset(spark, data_dir).patient_topic(topic_name)
    destination = Destination.below(workspace.path("patients"))
    return consumers.topic_to_csv_table(
        spark, topic, destination, consumer, workspace.table("patients")
    )


def patient_topic_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the live topic as CSV files and query them through an all-string external table."""
    return _load_patient_table(spark, data_dir, LIVE_TOPIC, consumers.PATIENT_TEXT)


def patient_topic_to_float_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trial topic as CSV files and query them through a table with float measures."""
    return _load_patient_table(spark, data_dir, TRIAL_TOPIC, consumers.PATIENT_FLOAT)


def patient_topic_to_int_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the live topic in a table with age, BMI and HbA1c truncated to integers."""
    return _load_patient_table(spark, data_dir, LIVE_TOPIC, consumers.PATIENT_INT)


def patient_topic_to_csv_id_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the live topic with the ID first and return the raw lines that external readers see."""
    topic = Dataset(spark, data_dir).patient_topic(LIVE_TOPIC)
    destination = Destination.below(Workspace(spark, "landing").path("patients"))
    consumer = consumers.PATIENT_TEXT_ID_FIRST
    consumers.topic_to_csv(
        spark, topic, destination, consumer, show_rows=10
    ).awaitTermination()
    return read_lines(spark, destination.folder)


def employee_topic_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the shared employee topic as CSV files; non-employee messages keep at most their ID."""
    topic = Dataset(spark, data_dir).employee_topic()
    consumer = consumers.EMPLOYEE_TEXT
    destination = Destination.below(Workspace(spark, "landing").path("employees"))
    consumers.topic_to_csv(spark, topic, destination, consumer).awaitTermination()
    return read_typed(spark, destination.folder, consumer.table_schema)


def employee_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the shared employee topic directly into a catalog table."""
    workspace = Workspace(spark, "landing")
    topic = Dataset(spark, data_dir).employee_topic()
    table = workspace.table("employees")
    destination = Destination.below(workspace.path("employees"))
    await_with_table_refresh(
        spark,
        consumers.topic_to_table(
            spark, topic, destination, consumers.EMPLOYEE_TEXT, table
        ),
        table,
    )
    return read_table(spark, table)


def topic_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the text and integer consumers concurrently and union their outputs as strings."""
    workspace = Workspace(spark, "fan_out")
    configs = {"csv_text": consumers.PATIENT_TEXT, "csv_int": consumers.PATIENT_INT}
    destinations = {name: Destination.below(workspace.path(name)) for name in configs}
    topic = Dataset(spark, data_dir).patient_topic(LIVE_TOPIC)
    for query in consumers.fan_out(
        spark, topic, [(configs[name], destinations[name]) for name in configs]
    ):
        query.awaitTermination()
    text_output, int_output = (
        read_typed(spark, destination.folder, string_schema(PATIENT_FIELDS)).select(
            F.lit(name).alias("consumer"), "*"
        )
        for name, destination in destinations.items()
    )
    return text_output.union(int_output)


def topic_resume_from_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the `csv_text` consumer on the live topic from its last committed offsets."""
    dataset = Dataset(spark, data_dir)
    topic = dataset.patient_topic(LIVE_TOPIC, parsed=False)
    offsets = dataset.table("consumer_offsets")
    destination = Destination.below(Workspace(spark, "catch_up").path("messages"))
    options = {"auto.offset.reset": "earliest"}
    consumers.catch_up(
        spark, topic, destination, offsets, "csv_text", options
    ).awaitTermination()
    messages = decode_payloads(read_parquet_sink(spark, destination.folder))
    return messages.select("partition_no", "msg_offset", "msg_key", "msg_value")


def stream_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview any ten parsed messages from the live topic to check its schema before landing it."""
    topic = Dataset(spark, data_dir).patient_topic(LIVE_TOPIC, parsed=False)
    return lower_case_columns(consumers.preview_topic(spark, topic, PATIENT_FIELDS))


def landing_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the trial topic, then replay it in full to rebuild the table with a new `Site` field."""
    workspace = Workspace(spark, "rebuild")
    topic = Dataset(spark, data_dir).patient_topic(TRIAL_TOPIC)
    table = workspace.table("patients")
    for fields in (PATIENT_FIELDS, (*PATIENT_FIELDS, "Site")):
        consumers.rebuild_table(
            spark, topic, workspace.path("builds"), Consumer.of_texts(fields), table
        )
    return read_table(spark, table)


def csv_to_int_table_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full patient pipeline: CSV files, feeds, topic, landed files and integer table."""
    workspace = Workspace(spark, "flow")
    files = Dataset(spark, data_dir).table("patient_files", parsed=True)
    topic = FolderTopic.create(spark, workspace.path("topic"), "patients")
    return flows.csv_to_int_table(
        files, topic, workspace.path("flow"), workspace.table("patients")
    )


def employee_feed_to_table_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full employee pipeline: polled feeds, dedicated topic and catalog table."""
    workspace = Workspace(spark, "flow")
    feeds = Dataset(spark, data_dir).recorded_feeds("employee")
    topic = FolderTopic.create(spark, workspace.path("topic"), "employees")
    return flows.employee_feed_to_table(
        spark, feeds, topic, workspace.path("flow"), workspace.table("employees")
    )
