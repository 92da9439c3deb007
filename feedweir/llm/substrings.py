"""Deduplicate repeated passages using Rabin-Karp hashes of all sliding word windows.

A corpus has about one window per word, so shuffling one row per window would move several times the
corpus size. Windows are packed into parcels instead, at about ten bytes per window:

1. Each slice of documents hashes its windows and deduplicates them locally. Even a passage shared
   by a third of the corpus therefore has its hashes shuffled only once per slice.
2. A second, independent hash partitions the remaining windows into buckets of bounded size, each
   checked for duplicates by one task.
3. The start positions of repeated windows are partitioned by document and merged into maximal
   intervals.

Two windows are considered equal if both hashes match. A bucket holds about 2**20 windows regardless
of corpus size, so the collision probability per window is about 2**-44 at any scale.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.llm.expressions import (
    unused_column_name,
    total_text_bytes,
    with_struct_fields,
)
from feedweir.llm.joins import add_lookup_column
from feedweir.llm.parcels import (
    PARCELS_SCHEMA,
    ShuffleRouter,
    Windows,
    concat_windows,
    unpack_windows,
)
from feedweir.llm.words import Words, concat_ranges, rolling_hashes, split_words
from feedweir.llm.workers import (
    map_batches,
    get_shuffle_partitions,
    slice_batches,
    iter_text_slices,
)
from feedweir.workspace import materialize

# Use larger slices than the default so that each parcel holds more windows.
_SLICE_BYTES = 4 << 20
_ROUTING_BASE = 0xC2B2AE3D27D4EB4F
_INTERVALS_SCHEMA = (
    "doc_id long, removed array<struct<first_word: long, end_word: long>>"
)


@dataclass(frozen=True)
class CountingConfig:
    """Bucket size and maximum shuffle fan-out per task. Neither setting affects the results."""

    text_bytes_per_bucket: int = 8 << 20
    fan_out: int = 8192


def _first_and_repeat_masks(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for each hash's first occurrence and its repeats, one per distinct position."""
    doc_ids, starts, hashes = windows
    order = np.argsort(hashes)
    same_hash = np.diff(hashes[order]) == 0
    dup_idx = order[np.append(same_hash, False) | np.insert(same_hash, 0, False)]
    dup_idx = dup_idx[np.lexsort((starts[dup_idx], doc_ids[dup_idx], hashes[dup_idx]))]
    prev_idx = np.roll(dup_idx, 1)
    is_first = np.ones(len(hashes), bool)
    is_repeat = np.zeros(len(hashes), bool)
    is_first[dup_idx[1:]] = hashes[dup_idx[1:]] != hashes[prev_idx[1:]]
    is_new_position = (doc_ids[dup_idx] != doc_ids[prev_idx]) | (
        starts[dup_idx] != starts[prev_idx]
    )
    is_repeat[dup_idx] = is_new_position & ~is_first[dup_idx]
    return is_first, is_repeat


def _route_by_document(repeats: Windows, routes: ShuffleRouter) -> pa.RecordBatch:
    return routes.pack(
        repeats.places(), repeats.doc_ids.view(np.uint64) * _ROUTING_BASE
    )


def _partition_windows(
    batches: Iterator[pa.RecordBatch], window: int, routes: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        counts = np.maximum(words.counts - window + 1, 0)
        if not counts.any():
            continue
        word_hashes = words.hashes()
        starts = concat_ranges(counts)
        offsets = np.repeat(words.bounds[:-1], counts) + starts
        hashes = rolling_hashes(word_hashes, offsets, offsets + window)
        windows = Windows(np.repeat(batch["doc_id"].to_numpy(), counts), starts, hashes)
        is_first, is_repeat = _first_and_repeat_masks(windows)
        keys = rolling_hashes(
            word_hashes, offsets[is_first], offsets[is_first] + window, _ROUTING_BASE
        )
        yield routes.pack(windows.take(is_first), keys)
        yield _route_by_document(windows.take(is_repeat), routes)


def _find_repeats_in_bucket(
    batches: Iterator[pa.RecordBatch], routes: ShuffleRouter
) -> Iterator[pa.RecordBatch]:
    """Find a bucket's repeated windows. Those without hashes are known repeats and pass through."""
    candidates, repeats = [], []
    for windows in unpack_windows(batches):
        (repeats if windows.hashes is None else candidates).append(windows)
    if candidates:
        windows = concat_windows(candidates)
        candidates.clear()
        _, is_repeat = _first_and_repeat_masks(windows)
        repeats.append(windows.take(is_repeat).places())
    if repeats:
        yield _route_by_document(concat_windows(repeats), routes)


def _merge_repeats(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    if parts := list(unpack_windows(batches)):
        repeats = concat_windows(parts)
        doc_ids, starts, _ = repeats.take(np.lexsort((repeats.starts, repeats.doc_ids)))
        is_new_doc = np.append(True, doc_ids[1:] != doc_ids[:-1])
        is_new_interval = is_new_doc | (np.diff(starts, prepend=0) > window)
        intervals = pa.StructArray.from_arrays(
            [starts[is_new_interval], starts[np.roll(is_new_interval, -1)] + window],
            ["first_word", "end_word"],
        )
        offsets = np.append(
            np.flatnonzero(is_new_doc[is_new_interval]), len(intervals)
        ).astype(np.int32)
        removed = pa.ListArray.from_arrays(offsets, intervals)
        yield pa.record_batch({"doc_id": doc_ids[is_new_doc], "removed": removed})


def find_repeated_intervals(
    docs: DataFrame, window: int = 20, counting: CountingConfig = CountingConfig()
) -> DataFrame:
    """Return `doc_id, removed`: the maximal word intervals covered by previously seen windows."""
    texts = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    n_buckets = math.ceil(total_text_bytes(texts) / counting.text_bytes_per_bucket)
    routes = ShuffleRouter(
        max(n_buckets, get_shuffle_partitions(docs.sparkSession)), counting.fan_out
    )
    partition_windows = functools.partial(
        _partition_windows, window=window, routes=routes
    )
    find_repeats = functools.partial(_find_repeats_in_bucket, routes=routes)
    merge_repeats = functools.partial(_merge_repeats, window=window)
    # Sort so that a retried task produces the same slices regardless of input row order.
    windows = map_batches(
        texts.sortWithinPartitions("doc_id", "text"), partition_windows, PARCELS_SCHEMA
    )
    repeats = map_batches(routes.deliver(windows), find_repeats, PARCELS_SCHEMA)
    return map_batches(routes.deliver(repeats), merge_repeats, _INTERVALS_SCHEMA)


def _remove_intervals(words: Words, text_idx: int, intervals: list[dict]) -> str:
    """Remove the given word intervals from one text, along with their trailing whitespace."""
    text_end = words.origins[text_idx + 1] - 1
    word_offsets = np.append(
        words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]], text_end
    )
    cut_offsets = word_offsets.take(
        [bound for interval in intervals for bound in interval.values()], mode="clip"
    )
    bounds = [words.origins[text_idx], *cut_offsets, text_end]
    segments = (words.data[start:end] for start, end in zip(bounds[0::2], bounds[1::2]))
    return b"".join(segments).decode(errors="replace")


def _strip_repeated_text(text: Column, removed_intervals: Column) -> Column:
    """Return a struct of `n_words` and the remaining text, `rest` (null if nothing is removed)."""

    @F.arrow_udf("n_words long, rest string")
    def strip_intervals(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        word_counts, remaining_texts = [], []
        for rows in iter_text_slices(texts):
            words = split_words(texts[rows])
            word_counts += words.counts.tolist()
            for i, doc_intervals in enumerate(intervals[rows].to_pylist()):
                remaining_texts.append(
                    _remove_intervals(words, i, doc_intervals)
                    if doc_intervals
                    else None
                )
        columns = pa.array(word_counts, pa.int64()), pa.array(
            remaining_texts, pa.string()
        )
        return pa.StructArray.from_arrays(columns, ["n_words", "rest"])

    return strip_intervals(text, removed_intervals)


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, counting: CountingConfig = CountingConfig()
) -> DataFrame:
    """Remove repeats from `text` and add `n_words`, `n_removed` and the `removed` word intervals.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed if it
    is covered by a window of `window` words that also occurs earlier, either under a smaller
    `doc_id` or at an earlier position in the same text. Windows are matched against the original
    input, not the text remaining after removal.

    Null, empty and short texts are unchanged, and long texts are not truncated. Rows with a null id
    cannot be ordered, so they are unchanged and do not affect other rows. Rows that share an id are
    treated as copies of one document and have the same word positions removed. Empty input produces
    empty output.
    """
    intervals_col = unused_column_name(docs, "intervals")
    stripped_col = unused_column_name(docs, "cut")
    repeats = materialize(find_repeated_intervals(docs, window, counting))
    text = F.col("text").cast("string")
    stripped = F.col(stripped_col)
    with_intervals = add_lookup_column(docs, F.col("doc_id"), repeats, intervals_col)

    def add_interval_length(acc: Column, interval: Column) -> Column:
        length = F.least(interval.end_word, stripped.n_words) - interval.first_word
        return acc + F.greatest(length, F.lit(0))

    removed = F.coalesce(intervals_col, F.array())
    result = F.struct(
        F.coalesce(stripped.rest, text).alias("text"),
        stripped.n_words.alias("n_words"),
        F.aggregate(removed, F.lit(0).cast("long"), add_interval_length).alias(
            "n_removed"
        ),
        removed.alias("removed"),
    )
    deduplicated = with_intervals.withColumn(
        stripped_col, _strip_repeated_text(text, F.col(intervals_col))
    )
    return with_struct_fields(deduplicated, result).drop(intervals_col, stripped_col)
