"""An archive of every pipeline stage, stored as a folder with one `<name>.parquet` per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir.operators.polls import filter_by_feeds
from feedweir.schemas import (
    MESSAGE_SCHEMA,
    PATIENT_FEED_SCHEMA,
    POLL_SCHEMA,
    SOURCE_HEADER,
)
from feedweir.sources.feeds import RecordedFeeds
from feedweir.sources.parquet import batch_limit_options, read_parquet
from feedweir.sources.topics import FolderTopic

LIVE_TOPIC = "patients_live"
TRIAL_TOPIC = "patients_trial"

# Number of partitions to use for parsing, for datasets with fewer input splits than cores.
PARSE_TASKS_SETTING = "spark.feedweir.parseTasks"

_LINES_SCHEMA = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}

TABLE_SCHEMAS = {
    "feeds": {
        "feed_id": "bigint",
        "url": "string",
        "record_kind": "string",
        "pause_seconds": "int",
    },
    "feed_polls": POLL_SCHEMA,
    "patient_messages": MESSAGE_SCHEMA,
    "employee_messages": MESSAGE_SCHEMA,
    "consumer_offsets": {
        "batch_no": "bigint",
        "consumer": "string",
        "topic": "string",
        "partition_no": "bigint",
        "next_offset": "bigint",
        "committed_at": "timestamp_ntz",
    },
    "patient_files": {"file_id": "bigint", "file_path": "string", "csv_text": "string"},
    "history_lines": _LINES_SCHEMA,
    "landing_lines": _LINES_SCHEMA,
    "landing_commits": {
        "file_id": "bigint",
        "batch_no": "bigint",
        "committed_at": "timestamp_ntz",
    },
    "patients": {field.lower(): PATIENT_FEED_SCHEMA[field] for field in SOURCE_HEADER},
    "employees": {
        "id": "bigint",
        "dob": "string",
        "dept": "string",
        "email": "string",
        "gender": "string",
        "jobtitle": "string",
        "name": "string",
        "salary": "bigint",
    },
}


@dataclass(frozen=True)
class Dataset:
    """Provides access to an archive's tables and to the topics and feeds that replay them."""

    spark: SparkSession
    folder: str

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _tasks(self, parsed: bool = True) -> int | None:
        num_tasks = self.spark.conf.get(PARSE_TASKS_SETTING, None)
        return int(num_tasks) if num_tasks and parsed else None

    def table(self, name: str, parsed: bool = False) -> DataFrame:
        """Read a table. Set `parsed` if its rows will be parsed, to apply `PARSE_TASKS_SETTING`."""
        return read_parquet(
            self.spark, self._path(name), TABLE_SCHEMAS[name], self._tasks(parsed)
        )

    def patient_messages(self, topic: str) -> DataFrame:
        """Read the messages of one patient topic, ready for parsing."""
        return self.table("patient_messages", parsed=True).filter(
            F.col("topic") == topic
        )

    def patient_topic(
        self, name: str | None = None, parsed: bool = True, in_order: bool = False
    ) -> FolderTopic:
        """Return the named patient topic, or all patient topics combined if `name` is None.

        Archived files are unordered. With `in_order`, the stream reads all pending files in one
        micro-batch so that it can be split into slices in offset order.
        """
        options = {} if in_order else batch_limit_options(self.spark)
        path = self._path("patient_messages")
        return FolderTopic(path, name, self._tasks(parsed), options=options)

    def employee_topic(self) -> FolderTopic:
        """Return the topic that the employee producer shares with other producers."""
        options = batch_limit_options(self.spark)
        return FolderTopic(
            self._path("employee_messages"), tasks=self._tasks(), options=options
        )

    def feeds(self, record_kind: str) -> DataFrame:
        """Return the feeds that serve `record_kind` records."""
        return self.table("feeds").filter(F.col("record_kind") == record_kind)

    def polls(self, record_kind: str) -> DataFrame:
        """Return all recorded polls of the feeds that serve `record_kind` records."""
        return filter_by_feeds(
            self.table("feed_polls", parsed=True), self.feeds(record_kind)
        )

    def recorded_feeds(self, record_kind: str | None = None) -> RecordedFeeds:
        """Return feeds that replay recorded responses, optionally filtered by `record_kind`."""
        feeds = self.feeds(record_kind) if record_kind else self.table("feeds")
        return RecordedFeeds(feeds, self._path("feed_polls"), self._tasks())
