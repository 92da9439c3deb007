"""Feed sources that poll live endpoints or replay recorded responses.

Both return polls with the `POLL_SCHEMA` columns, so producers can use them interchangeably.
"""

import dataclasses
import math
import threading
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedweir import storage
from feedweir.operators.ordered import first_per_key
from feedweir.operators.polls import filter_by_feeds
from feedweir.schemas import POLL_ID_COLUMNS, POLL_ORDER, POLL_SCHEMA
from feedweir.sources.parquet import (
    batch_limit_options,
    read_parquet,
    rows_per_batch,
    stream_parquet,
)
from feedweir.sources.web import FetchOptions, fetch_feeds
from feedweir.streaming.runs import BatchHandler, get_checkpoint_id, configure_trigger
from feedweir.streaming.slices import make_sliced_handler
from feedweir.tables.batches import append_batch
from feedweir.workspace import materialize

_COMMIT_CHECK_SECONDS = 0.05
_TYPICAL_BODY_BYTES = 16 << 10


@dataclass(frozen=True)
class Feeds(ABC):
    """Base class for a set of feeds, one per row of `feeds`, polled once or repeatedly."""

    feeds: DataFrame

    @abstractmethod
    def poll_once(self, spark: SparkSession) -> DataFrame:
        """Poll each feed once."""

    @abstractmethod
    def keep_polling(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        checkpoint: str,
        pause_seconds: float,
        max_polls: int | None = None,
    ) -> StreamingQuery:
        """Pass each new batch of polls to `handler`, resuming from `checkpoint`.

        `max_polls` limits the poll cycles since the checkpoint was created, including failed ones.
        """

    def in_order(self) -> Self:
        """Return a version of this source that preserves poll order across batches."""
        return self


@dataclass(frozen=True)
class RecordedFeeds(Feeds):
    """Replays the responses of `feeds` recorded at `path`, with no delay between polls.

    Large recordings are replayed in bounded batches; `tasks` repartitions small ones.
    If `slice_rows` is set, each batch is a slice of that many polls, in poll order.
    """

    path: str
    tasks: int | None = None
    slice_rows: int | None = None

    def in_order(self) -> Self:
        slice_rows = self.slice_rows or rows_per_batch(
            self.feeds.sparkSession, _TYPICAL_BODY_BYTES
        )
        return dataclasses.replace(self, slice_rows=slice_rows)

    def poll_once(self, spark: SparkSession) -> DataFrame:
        polls = read_parquet(spark, self.path, POLL_SCHEMA)
        poll_keys = filter_by_feeds(polls.select(*POLL_ID_COLUMNS), self.feeds)
        first_poll_keys = materialize(first_per_key(poll_keys, ["feed_id"], POLL_ORDER))
        return polls.join(first_poll_keys, list(POLL_ID_COLUMNS), "left_semi")

    def keep_polling(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        checkpoint: str,
        pause_seconds: float,
        max_polls: int | None = None,
    ) -> StreamingQuery:
        options = {} if self.slice_rows else batch_limit_options(spark)
        recorded_polls = stream_parquet(
            spark, self.path, POLL_SCHEMA, self.tasks, options
        )
        handler = make_sliced_handler(
            handler, checkpoint, POLL_ID_COLUMNS, self.slice_rows
        )
        polls = filter_by_feeds(recorded_polls, self.feeds)
        if max_polls is not None:
            polls = polls.filter(F.col("poll_no") <= max_polls)
        return configure_trigger(
            polls.writeStream.foreachBatch(handler), checkpoint
        ).start()


class _PollCycleTracker:
    """Assigns consecutive poll cycle numbers to micro-batches, starting at 1, across restarts.

    A batch can start after the last cycle but before the query stops. It is marked as idle in the
    checkpoint so that a later run with a higher limit resumes without skipping a cycle number.
    """

    def __init__(self, spark: SparkSession, checkpoint: str, max_cycles: int | None):
        self._spark = spark
        self._folder = f"{checkpoint}/idle"
        self._limit = math.inf if max_cycles is None else max_cycles
        self._idle = {
            int(name)
            for name in storage.list_names(spark, self._folder)
            if name.isdigit()
        }
        self._final_batch: int | None = None
        self._ending = threading.Event()

    def take(self, batch_id: int) -> int | None:
        """Return the batch's poll cycle number, or None if the batch must not poll."""
        cycle = batch_id + 1 - sum(idle_id < batch_id for idle_id in self._idle)
        if cycle > self._limit:
            storage.make_folder(self._spark, f"{self._folder}/{batch_id}")
            self._idle.add(batch_id)
        is_idle = batch_id in self._idle
        cycle_count = cycle - 1 if is_idle else cycle
        if cycle_count >= self._limit and not self._ending.is_set():
            self._final_batch = batch_id
            self._ending.set()
        return None if is_idle else cycle

    def stop_when_used_up(self, query: StreamingQuery) -> None:
        """Stop the query once its last cycle commits; it can't be stopped from inside a batch."""
        while query.isActive:
            if self._ending.wait(timeout=1):
                progress = query.lastProgress
                if progress and progress.batchId >= self._final_batch:
                    query.stop()
                time.sleep(_COMMIT_CHECK_SECONDS)


class PollScheduler:
    """Schedules feeds by wall-clock time so that slow poll cycles don't cause schedule drift.

    Each feed has fixed intervals of `pause_seconds`, measured from the first cycle, and is polled
    on the first cycle in each interval. Cycle timestamps are stored in the checkpoint, so a
    replayed cycle selects the same feeds.
    """

    def __init__(
        self, checkpoint: str, clock: Callable[[], float], trigger_seconds: float
    ):
        self._folder = f"{checkpoint}/clock"
        self._clock = clock
        self._turn_millis = max(int(trigger_seconds * 1000), 1)

    def due(self, feeds: DataFrame, turn: int) -> DataFrame:
        """Return the feeds due in poll cycle `turn`, with their interval number as `poll_no`."""
        spark = feeds.sparkSession
        now_ms = int(self._clock() * 1000)
        # Spark triggers on multiples of the trigger interval; round down to ignore small delays.
        storage.write_text(
            spark, f"{self._folder}/{turn}", str(now_ms - now_ms % self._turn_millis)
        )
        first_ms, previous_ms, current_ms = (
            int(storage.read_text(spark, f"{self._folder}/{cycle}"))
            for cycle in (1, max(turn - 1, 1), turn)
        )
        interval_ms = F.greatest(
            (F.col("pause_seconds") * 1000.0).cast("bigint"), F.lit(1)
        )
        current_interval, previous_interval = (
            F.call_function("div", F.lit(time_ms - first_ms), interval_ms)
            for time_ms in (current_ms, previous_ms)
        )
        is_due = F.lit(turn == 1) | (current_interval > previous_interval)
        return feeds.filter(is_due).withColumn("poll_no", current_interval + 1)


@dataclass(frozen=True)
class LiveFeeds(Feeds):
    """Fetches live feeds (`feed_id`, `url`) on the executors.

    Past responses can't be fetched again, so each response is written to `archive` before it is
    processed, and replayed batches use the stored responses. With `own_schedule`, each feed is
    polled once per its own `pause_seconds` interval, as measured by `clock`.
    """

    archive: str
    options: FetchOptions = FetchOptions()
    own_schedule: bool = False
    clock: Callable[[], float] = time.time

    def fetch(self, turn: int = 1, scheduler: PollScheduler | None = None) -> DataFrame:
        """Return one poll cycle's responses without archiving them. Every action refetches them."""
        cycle_col = F.lit(turn).cast("bigint")
        due_feeds = self.feeds.withColumns({"poll_no": cycle_col, "poll_id": cycle_col})
        if scheduler is not None:
            due_feeds = scheduler.due(due_feeds, turn)
        responses = fetch_feeds(due_feeds.select(*POLL_ID_COLUMNS, "url"), self.options)
        return responses.select(*POLL_SCHEMA, "error")

    def poll_once(self, spark: SparkSession) -> DataFrame:
        return append_batch(self.fetch(), self.archive, uuid.uuid4().hex)

    def keep_polling(
        self,
        spark: SparkSession,
        handler: BatchHandler,
        checkpoint: str,
        pause_seconds: float,
        max_polls: int | None = None,
    ) -> StreamingQuery:
        scheduler = (
            PollScheduler(checkpoint, self.clock, pause_seconds)
            if self.own_schedule
            else None
        )
        cycle_tracker = _PollCycleTracker(spark, checkpoint, max_polls)
        checkpoint_id = get_checkpoint_id(spark, checkpoint)

        def run_poll_cycle(_tick: DataFrame, batch_id: int) -> None:
            cycle = cycle_tracker.take(batch_id)
            if cycle is not None:
                responses = self.fetch(cycle, scheduler)
                handler(
                    append_batch(responses, self.archive, f"{checkpoint_id}-{cycle}"),
                    batch_id,
                )

        ticks = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        query = configure_trigger(
            ticks.writeStream.foreachBatch(run_poll_cycle), checkpoint, pause_seconds
        ).start()
        if max_polls is not None:
            threading.Thread(
                target=cycle_tracker.stop_when_used_up, args=(query,), daemon=True
            ).start()
        return query


def http_poll(
    spark: SparkSession,
    feeds: LiveFeeds,
    checkpoint: str,
    pause_seconds: float,
    max_polls: int | None = None,
) -> StreamingQuery:
    """Poll `feeds` and archive the responses without further processing."""
    return feeds.keep_polling(
        spark, lambda polls, batch_id: None, checkpoint, pause_seconds, max_polls
    )
