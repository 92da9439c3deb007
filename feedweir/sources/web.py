"""Executor-side I/O for fetching feed bodies by URL and publishing them as static files."""

import functools
import http.client
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from feedweir import storage
from feedweir.workspace import materialize

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shard served bodies across subdirectories, because file systems limit entries per directory.
_SHARD_COUNT = 1000
_WEB_SCHEMES = ("http", "https")
_RESPONSE_DDL = "fetched_at timestamp_ntz, http_status int, body string, error string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class FetchOptions:
    """Request options for fetching feeds.

    URLs come from input data, so only HTTP(S) is allowed by default. If `allow_files` is set,
    a `file:`, `hdfs:` or object store URL returns that file's content with status 200.
    """

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30
    requests_per_task: int = 16
    allow_files: bool = False


def open_file_system(url: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve `url` to a PyArrow file system and path, for use on executors."""
    return pyarrow.fs.FileSystem.from_uri(url.replace("s3a://", "s3://", 1))


def _download(url: str, options: FetchOptions) -> tuple[int, str]:
    if urllib.parse.urlsplit(url).scheme in _WEB_SCHEMES:
        request = urllib.request.Request(url)
        for name, value in options.headers.items():
            # Headers may carry credentials, which must not follow a redirect to another host.
            request.add_unredirected_header(name, value)
        with urllib.request.urlopen(
            request, timeout=options.timeout_seconds
        ) as response:
            charset = response.headers.get_content_charset("utf-8")
            return response.status, response.read().decode(charset, errors="replace")
    if not options.allow_files:
        raise ValueError("not a web address")
    file_system, path = open_file_system(url)
    with file_system.open_input_stream(path) as stream:
        return http.HTTPStatus.OK.value, stream.read().decode(errors="replace")


def fetch(url: str, options: FetchOptions) -> dict:
    """Fetch one feed. Failures are recorded in `error`, not raised, so other feeds can continue."""
    status = body = error = None
    try:
        status, body = _download(url, options)
    except urllib.error.HTTPError as http_error:
        status, error = http_error.code, str(http_error)
        http_error.close()
    except (OSError, ValueError, LookupError, http.client.HTTPException) as exc:
        error = f"{type(exc).__name__}: {exc}"
    fetched_at = datetime.now(UTC).replace(tzinfo=None)
    return {
        "fetched_at": fetched_at,
        "http_status": status,
        "body": body,
        "error": error,
    }


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], options: FetchOptions
) -> Iterator[pa.RecordBatch]:
    """Fetch URLs concurrently in small chunks to limit how many bodies a task holds in memory."""
    chunk_size = options.requests_per_task
    with ThreadPoolExecutor(chunk_size) as pool:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk_size):
                feeds = batch.slice(start, chunk_size)
                results = pool.map(
                    lambda url: fetch(url, options), feeds["url"].to_pylist()
                )
                responses = pa.RecordBatch.from_pylist(
                    list(results), schema=_RESPONSE_ARROW_SCHEMA
                )
                column_names = feeds.column_names + responses.column_names
                yield pa.record_batch(
                    feeds.columns + responses.columns, names=column_names
                )


def fetch_feeds(feeds: DataFrame, options: FetchOptions = FetchOptions()) -> DataFrame:
    """Fetch the `url` of each row of `feeds`, and add `fetched_at, http_status, body, error`.

    Every action on the result repeats the requests, so materialize it before reusing it.
    """
    num_partitions = feeds.sparkSession.sparkContext.defaultParallelism
    fetch_partition = functools.partial(_fetch_batches, options=options)
    return feeds.repartition(num_partitions).mapInArrow(
        fetch_partition, f"{feeds.schema.toDDL()}, {_RESPONSE_DDL}"
    )


def _write_batches(
    batches: Iterator[pa.RecordBatch], site_url: str
) -> Iterator[pa.RecordBatch]:
    file_system, site_dir = open_file_system(site_url)
    for batch in batches:
        feed_ids = batch["feed_id"].to_pylist()
        for shard in {feed_id % _SHARD_COUNT for feed_id in feed_ids}:
            file_system.create_dir(f"{site_dir}/{shard}")
        paths = [f"{feed_id % _SHARD_COUNT}/{feed_id}.json" for feed_id in feed_ids]
        for path, body in zip(paths, batch["body"]):
            # Write then rename, so task retries and concurrent polls never see a partial file.
            temp_path = f"{site_dir}/_draft-{uuid.uuid4().hex}"
            with file_system.open_output_stream(temp_path) as stream:
                stream.write(body.as_buffer())
            file_system.move(temp_path, f"{site_dir}/{path}")
        urls = pa.array([f"{site_url}/{path}" for path in paths], pa.string())
        yield pa.record_batch({"feed_id": batch["feed_id"], "url": urls})


def serve_bodies(bodies: DataFrame, site_dir: str) -> DataFrame:
    """Write each `body` to a file under `site_dir`, and return each feed's `feed_id` and `url`.

    Any static web server can serve the directory, and producers can poll it directly.
    """
    spark = bodies.sparkSession
    storage.make_folder(spark, site_dir)
    write_partition = functools.partial(
        _write_batches, site_url=storage.to_url(spark, site_dir)
    )
    return materialize(
        bodies.select("feed_id", "body").mapInArrow(
            write_partition, "feed_id bigint, url string"
        )
    )
