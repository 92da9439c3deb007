"""Read and write folders of source CSV files, each with a header row.

Spark's CSV reader infers one line separator per file and rewrites line endings inside quotes, so
it misreads manually edited or concatenated files. Spark is therefore only used to list the files
and distribute them across tasks. Each task streams its files through Python's CSV reader in bounded
batches, regardless of file size. Files ending in `.gz`, `.bz2` or `.zst` are decompressed; other
archive formats are rejected.
"""

import csv
import functools
import io
import itertools
import re
import sys
import urllib.parse
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir import sql
from feedweir.functions.delimited import LINE_OPTIONS
from feedweir.schemas import string_schema
from feedweir.sources.parquet import batch_limit_options
from feedweir.sources.web import open_file_system

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SOURCE_FILE = "_source_file"

_BATCH_CHARACTERS = 4 << 20
_TASKS_PER_CORE = 4
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
# Magic bytes of gzip, bzip2, Zstandard, LZ4, xz and zip, and suffixes of Hadoop codecs with none.
_ARCHIVE_MAGIC_BYTES = re.compile(
    rb"\x1f\x8b|BZh[1-9]1AY&SY|\x28\xb5\x2f\xfd|\x04\x22\x4d\x18|\xfd7zXZ\x00|PK\x03\x04"
)
_HEADERLESS_ARCHIVE_SUFFIXES = (".deflate", ".snappy")
# Decoding never produces a lone surrogate, so it is a safe placeholder for a carriage return.
_CR_PLACEHOLDER = "\ud800"
_BARE_CR_PATTERN = re.compile(r"\r(?!\n)")

# Maps a file's header to the index of each requested column, or None for a missing column.
ColumnLocator = Callable[[list[str]], Sequence[int | None]]


def _target_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * _TASKS_PER_CORE


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap the number of file listing tasks, unless the session already configures it.

    By default Spark starts one task per path, and each task's overhead sent to the driver far
    exceeds its result. The setting is not restored, because a running stream reads it from this
    session on every micro-batch.
    """
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(_LISTING_TASKS_SETTING, _target_parallelism(spark))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `path` of every file under `folder`."""
    _limit_listing_parallelism(spark)
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True).select(
        "path"
    )


def watch_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `path` of existing and newly arriving files under `folder`.

    Micro-batches are bounded in bytes, so a few tasks per core suffice regardless of file count.
    """
    _limit_listing_parallelism(spark)
    reader = spark.readStream.options(
        recursiveFileLookup=True, **batch_limit_options(spark)
    )
    # Moved files keep their modification time, so raise maxFileAge to avoid skipping them.
    files = reader.option("maxFileAge", "36500d").load(
        folder, "binaryFile", _LISTING_SCHEMA
    )
    return files.select("path").coalesce(_target_parallelism(spark))


def rebalance_files(files: DataFrame) -> DataFrame:
    """Repartition a `watch_files` batch, whose first task would otherwise get all large files."""
    return files.repartition(_target_parallelism(files.sparkSession))


def _iter_paths(batches: Iterable[pa.RecordBatch]) -> Iterator[str]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _open_text(path: str) -> io.TextIOWrapper:
    file_system, location = open_file_system(urllib.parse.quote(path, safe=":/@"))
    stream = io.BufferedReader(
        file_system.open_input_stream(location, compression="detect")
    )
    if _ARCHIVE_MAGIC_BYTES.match(stream.peek()) or path.endswith(
        _HEADERLESS_ARCHIVE_SUFFIXES
    ):
        stream.close()
        raise ValueError(
            f"{path} is compressed; only .gz, .bz2 and .zst files can be read"
        )
    return io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline="\n")


def _iter_record_batches(path: str) -> Iterator[list[list[str]]]:
    """Yield a file's header as its own batch, followed by batches of data records."""
    csv.field_size_limit(2**31 - 1)
    chars_read, has_bare_cr = 0, False

    def iter_escaped_lines(text_file: Iterable[str]) -> Iterator[str]:
        nonlocal chars_read, has_bare_cr
        for line in text_file:
            chars_read += len(line)
            # Only LF and CRLF end a line. Escape bare CRs, which csv.reader also treats as endings.
            if "\r" in line and _BARE_CR_PATTERN.search(line):
                line, has_bare_cr = _BARE_CR_PATTERN.sub(_CR_PLACEHOLDER, line), True
            yield line

    with _open_text(path) as text_file:
        batch, flush_threshold = [], 0
        for record in filter(None, csv.reader(iter_escaped_lines(text_file))):
            if has_bare_cr:
                record, has_bare_cr = [
                    cell.replace(_CR_PLACEHOLDER, "\r") for cell in record
                ], False
            batch.append(record)
            if chars_read >= flush_threshold:
                yield batch
                batch, flush_threshold = [], chars_read + _BATCH_CHARACTERS
        if batch:
            yield batch


def _iter_cell_batches(
    listing: Iterator[pa.RecordBatch], columns: Sequence[str], locate: ColumnLocator
) -> Iterator[pa.RecordBatch]:
    for path in _iter_paths(listing):
        batches = _iter_record_batches(path)
        positions = locate(next(batches, [[]])[0])
        for records in batches:
            cells_by_position = dict(enumerate(itertools.zip_longest(*records)))
            arrays = [pa.repeat(path, len(records))]
            for position in positions:
                cells = pa.array(
                    cells_by_position.get(position) or [None] * len(records),
                    pa.string(),
                )
                arrays.append(pc.if_else(pc.equal(cells, ""), None, cells))
            yield pa.record_batch(arrays, names=[SOURCE_FILE, *columns])


def _read_cells(
    files: DataFrame, columns: Sequence[str], locate: ColumnLocator
) -> DataFrame:
    read_partition = functools.partial(
        _iter_cell_batches, columns=columns, locate=locate
    )
    return files.mapInArrow(
        read_partition, sql.ddl(string_schema([SOURCE_FILE, *columns]))
    )


def read_cells_by_position(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read each record's leading cells as `columns`, plus `SOURCE_FILE`. Empty cells are null."""
    return _read_cells(files, columns, lambda header: range(len(columns)))


def read_cells_by_name(
    files: DataFrame, columns: Sequence[str], any_case: bool = False
) -> DataFrame:
    """Like `read_cells_by_position`, but resolve `columns` by name in each file's header."""
    normalize_name = str.lower if any_case else str

    def locate_columns(header: list[str]) -> list[int | None]:
        positions = {
            normalize_name(name): position
            for position, name in reversed(list(enumerate(header)))
        }
        return [positions.get(normalize_name(name)) for name in columns]

    return _read_cells(files, columns, locate_columns)


def read_header_names(files: DataFrame, max_columns: int = 10_000) -> list[str]:
    """Return the distinct lowercase header names, sorted by minimum position and then by name.

    Raises ValueError if there are more than `max_columns`, which usually means the files have no
    headers.
    """

    def read_headers(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in _iter_paths(listing):
            for header_batch in itertools.islice(_iter_record_batches(path), 1):
                yield pa.record_batch(
                    {"header": [[name.lower() for name in header_batch[0]]]}
                )

    names = files.mapInArrow(read_headers, "header array<string>").select(
        F.posexplode("header")
    )
    positions = (
        names.filter(F.col("col") != "")
        .groupBy("col")
        .agg(F.min("pos"))
        .take(max_columns + 1)
    )
    if len(positions) > max_columns:
        raise ValueError(f"the headers name over {max_columns} columns")
    return [name for name, _ in sorted(positions, key=lambda row: row[::-1])]


def scan_csv(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read all records as strings, by position if `columns` is given, otherwise by header name."""
    files = list_files(spark, folder)
    if columns is None:
        return read_cells_by_name(files, read_header_names(files), any_case=True).drop(
            SOURCE_FILE
        )
    return read_cells_by_position(files, columns).drop(SOURCE_FILE)


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read whole files as `file_id, file_path, csv_text`, for jobs that build one body per file."""

    def read_contents(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in _iter_paths(listing):
            with _open_text(path) as text_file:
                yield pa.record_batch(
                    {"file_path": [path], "csv_text": [text_file.read()]}
                )

    files = list_files(spark, folder).mapInArrow(
        read_contents, "file_path string, csv_text string"
    )
    return files.select(F.xxhash64("file_path").alias("file_id"), "*")


def write_files(files: DataFrame, folder: str) -> None:
    """Write each archived `csv_text` to its own file in a new folder, with a trailing newline."""
    files.select("csv_text").write.options(maxRecordsPerFile=1, **LINE_OPTIONS).text(
        folder
    )
