"""End-to-end pipelines that connect a producer to a consumer through a topic.

Apart from the topic, all of a pipeline's output is written under its `root` folder.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from feedweir.jobs import consumers, producers
from feedweir.operators.source_files import build_feed_bodies
from feedweir.sources.feeds import Feeds, LiveFeeds
from feedweir.sources.topics import Topic
from feedweir.sources.web import FetchOptions, serve_bodies
from feedweir.streaming.runs import Destination
from feedweir.tables.catalog import refresh_table, read_table


def serve_files_as_feeds(files: DataFrame, site_dir: str) -> DataFrame:
    """Write each CSV file's JSON body to `site_dir` and return the feeds, keyed by `file_id`."""
    return serve_bodies(
        build_feed_bodies(files).withColumnRenamed("file_id", "feed_id"), site_dir
    )


def csv_to_int_table(
    files: DataFrame, topic: Topic, root: str, table: str
) -> DataFrame:
    """Serve each CSV file as a feed, poll it once, and load a table with integer measures.

    A file that lacks a patient field is skipped and listed in `<root>/report` under its `file_id`.
    """
    spark = files.sparkSession
    served_feeds = serve_files_as_feeds(files, f"{root}/site")
    feeds = LiveFeeds(served_feeds, f"{root}/polls", FetchOptions(allow_files=True))
    # The bodies are already stored in the site folder, so there is no need to archive them.
    producers.publish_polls(feeds.fetch(), topic, f"{root}/report")
    destination = Destination.below(f"{root}/consumer")
    return consumers.topic_to_csv_table(
        spark, topic, destination, consumers.PATIENT_INT, table
    )


def employee_feed_to_table(
    spark: SparkSession,
    feeds: Feeds,
    topic: Topic,
    root: str,
    table: str,
    pause_seconds: float = 10,
    land_every_seconds: float = 0,
) -> DataFrame:
    """Run the employee producer and consumer concurrently, each with its own checkpoint.

    When the producer ends, the consumer drains the topic and the table is returned. If either
    query fails, the other is stopped too.
    """
    destination = Destination.below(f"{root}/consumer", land_every_seconds)
    with ExitStack() as cleanup:
        consumer = consumers.topic_to_table(
            spark, topic, destination, consumers.EMPLOYEE_TEXT, table
        )
        cleanup.callback(consumer.stop)
        producer = producers.employee_feed_to_topic(
            spark,
            feeds,
            topic,
            f"{root}/report",
            f"{root}/producer/checkpoint",
            pause_seconds,
        )
        cleanup.callback(producer.stop)
        while consumer.isActive and not producer.awaitTermination(1):
            continue
        consumer.processAllAvailable()
    refresh_table(spark, table)
    return read_table(spark, table)
