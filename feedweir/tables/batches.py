"""Idempotent micro-batch writes to Parquet folders.

Spark replays the last micro-batch after a crash. Each batch is therefore written atomically, and
only once, to a subfolder named after it.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweir import storage
from feedweir.tables.key_ranges import build_key_range_filter

BATCH_COLUMN = "batch"

_PART_NAME = re.compile(r"(\d+)-(\d+)")

Transform = Callable[[DataFrame], DataFrame]


def write_if_absent(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` unless already written, and return the stored rows."""
    spark = rows.sparkSession
    storage.write_once(spark, path, rows.write.parquet)
    return spark.read.schema(rows.schema).parquet(path)


def append_batch(rows: DataFrame, folder: str, batch_id: int | str) -> DataFrame:
    """Write a batch partition to `folder` unless it exists, and return the stored rows."""
    return write_if_absent(rows, f"{folder}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read all batches in `folder`, dropping the batch partition column."""
    return spark.read.parquet(folder).drop(BATCH_COLUMN)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table with versioned overwrites and upserts that retains its history.

    `merge` reduces any mix of new and already merged rows to the table's state, for example the
    latest row per key. Data is stored in parts, each named for the version range it covers, which
    are merged on read. An upsert writes only its own rows, so its cost scales with the batch size.
    Whenever `fan_in` parts with the same version span accumulate they are compacted into one, which
    keeps both the part count and the write amplification logarithmic.

    To support `look_up`, set `sorted_by` to an integer column whose values `merge` keeps separate.
    """

    folder: str
    merge: Transform = _identity
    fan_in: int = 4
    sorted_by: str | None = None

    def _parts(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return the first and last version of each stored part, in write order."""
        matches = (
            _PART_NAME.fullmatch(name)
            for name in storage.list_names(spark, self.folder)
        )
        return sorted(
            ((int(match[1]), int(match[2])) for match in matches if match),
            key=lambda part: part[1],
        )

    def _current_parts(
        self, spark: SparkSession, before: int | None = None
    ) -> list[tuple[int, int]]:
        active_parts = []
        for first, last in self._parts(spark):
            if before is None or last < before:
                active_parts = [part for part in active_parts if part[0] < first] + [
                    (first, last)
                ]
        return active_parts

    def _path(self, part: tuple[int, int]) -> str:
        return f"{self.folder}/{part[0]:010d}-{part[1]:010d}"

    def version_folder(self, version: int) -> str:
        """Return the path that `replace` writes `version` to."""
        return self._path((0, version))

    def foreign_names(self, spark: SparkSession) -> list[str]:
        """List the non-hidden entries in the folder that are not table parts."""
        names = storage.list_names(spark, self.folder)
        return [
            name
            for name in names
            if name[0] not in "._" and not _PART_NAME.fullmatch(name)
        ]

    def next_version(self, spark: SparkSession) -> int:
        """Return the latest stored version plus one, or 0 for a new table."""
        return max((last + 1 for _, last in self._parts(spark)), default=0)

    def read(
        self,
        spark: SparkSession,
        before: int | None = None,
        narrow: Transform = _identity,
    ) -> DataFrame | None:
        """Read the latest snapshot, or the one `before` a version; return None if there is none.

        `narrow` filters to the required keys before the merge.
        """
        parts = self._current_parts(spark, before)
        if not parts:
            return None
        rows = narrow(spark.read.parquet(*map(self._path, parts)))
        return rows if len(parts) == 1 else self.merge(rows)

    def look_up(
        self, lookup_df: DataFrame, before: int | None = None
    ) -> DataFrame | None:
        """Like `read`, but only return rows whose `sorted_by` key appears in `lookup_df`.

        For a small or tightly clustered key set, only a few pages of a large table are scanned.
        """

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            pruned_df = rows.filter(build_key_range_filter(lookup_df, self.sorted_by))
            keys_df = lookup_df.select(self.sorted_by).distinct()
            return pruned_df.join(keys_df, self.sorted_by, "left_semi")

        return self.read(lookup_df.sparkSession, before, filter_by_keys)

    def replace(self, rows: DataFrame, version: int) -> DataFrame:
        """Replace the table's contents with `rows` and return the stored rows."""
        return write_if_absent(rows, self.version_folder(version))

    def upsert(self, rows: DataFrame, version: int) -> bool:
        """Merge `rows` into the table. Replaying a version is a no-op and returns False."""
        spark = rows.sparkSession
        if version < self.next_version(spark):
            return False
        span = 1
        while (version + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        first = version + 1 - span
        paths_to_compact = [
            self._path(part) for part in self._current_parts(spark) if part[0] >= first
        ]
        if paths_to_compact:
            rows = rows.unionByName(spark.read.parquet(*paths_to_compact))
        merged_df = self.merge(rows)
        if self.sorted_by:
            # The secondary sort on a row hash lets a skewed key span multiple files.
            merged_df = merged_df.orderBy(
                self.sorted_by, F.xxhash64(*merged_df.columns)
            )
        write_if_absent(merged_df, self._path((first, version)))
        return True

    def superseded(self, spark: SparkSession) -> list[str]:
        """List part paths that neither readers nor a batch replay need, for a retention job."""
        previous_parts = self._current_parts(spark, before=self.next_version(spark) - 1)
        retained_parts = {*previous_parts, *self._current_parts(spark)}
        return [
            self._path(part)
            for part in self._parts(spark)
            if part not in retained_parts
        ]
