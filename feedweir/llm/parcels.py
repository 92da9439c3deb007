"""Shuffle the word windows of a corpus as packed binary columns instead of one row per window.

A parcel is a single row holding all windows that one slice of documents sends to one bucket. With
more buckets than `fan_out`, parcels would degrade to one window each, so the shuffle runs in two
stages: each relay task collects the windows for a few adjacent buckets and repacks them. A lane is
the index of a window's destination bucket within that group.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedweir.llm.words import sizes_to_offsets, concat_ranges
from feedweir.llm.workers import map_batches

PARCELS_SCHEMA = "task int, lanes binary, doc_ids binary, starts binary, hashes binary"

_VARINT_LIMITS = np.array([1 << bits for bits in range(7, 64, 7)], np.uint64)


class Windows(NamedTuple):
    """Columnar batch of word windows: document ids, start positions and optional hashes."""

    doc_ids: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray | None = None

    def take(self, rows: np.ndarray) -> "Windows":
        """Select windows by boolean mask or row indices."""
        return Windows(*(column[rows] for column in self if column is not None))

    def places(self) -> "Windows":
        """Return the window positions without their hashes."""
        return Windows(self.doc_ids, self.starts)


def concat_windows(parts: Iterable[Windows]) -> Windows:
    """Concatenate one or more batches of windows. Either all or none must have hashes."""
    return Windows(
        *(np.concatenate(column) for column in zip(*parts) if column[0] is not None)
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _binary_to_numpy(column: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def encode_deltas(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Delta-encode each segment of `values` between consecutive `bounds` as zigzag varints."""
    deltas = np.diff(values, prepend=0)
    deltas[bounds[:-1]] = values[bounds[:-1]]
    zigzag = ((deltas << 1) ^ (deltas >> 63)).view(np.uint64)
    sizes = np.searchsorted(_VARINT_LIMITS, zigzag, "right") + 1
    data = (
        np.repeat(zigzag, sizes) >> (7 * concat_ranges(sizes)).view(np.uint64)
    ).astype(np.uint8) | 0x80
    offsets = sizes_to_offsets(sizes)
    data[offsets[1:] - 1] &= 0x7F
    return _to_binary_array(data, offsets[bounds])


def decode_deltas(column: pa.Array) -> np.ndarray:
    """Decode the segments produced by `encode_deltas` into one flat array."""
    data = _binary_to_numpy(column, np.uint8)
    sizes = np.diff(np.flatnonzero(data < 0x80), prepend=-1)
    offsets = sizes_to_offsets(sizes)
    payloads = (data & 0x7F).astype(np.uint64) << (7 * concat_ranges(sizes)).view(
        np.uint64
    )
    zigzag = np.add.reduceat(payloads, offsets[:-1])
    prefix_sums = sizes_to_offsets(
        (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    )
    bounds = np.searchsorted(
        offsets, sizes_to_offsets(pc.binary_length(column).to_numpy())
    )
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))


def _pack_windows(
    windows: Windows, task_ids: np.ndarray, lanes: np.ndarray | None
) -> pa.RecordBatch:
    # Downcast so that NumPy can use its linear-time radix sort for narrow integers.
    order = np.argsort(
        task_ids.astype(np.min_scalar_type(task_ids.max(initial=0))), kind="stable"
    )
    task_ids = task_ids[order]
    windows = windows.take(order)
    bounds = np.append(np.flatnonzero(np.diff(task_ids, prepend=-1)), len(task_ids))
    nulls = pa.nulls(len(bounds) - 1, pa.binary())
    return pa.record_batch(
        {
            "task": task_ids[bounds[:-1]].astype(np.int32),
            "lanes": nulls if lanes is None else encode_deltas(lanes[order], bounds),
            "doc_ids": encode_deltas(windows.doc_ids, bounds),
            "starts": encode_deltas(windows.starts, bounds),
            "hashes": (
                nulls
                if windows.hashes is None
                else _to_binary_array(windows.hashes, 8 * bounds)
            ),
        }
    )


def _split_by_hash_presence(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split each batch into parcels with and without hashes, skipping empty results."""
    for batch in batches:
        masks = batch["hashes"].is_valid(), batch["hashes"].is_null()
        yield from (parcels for parcels in map(batch.filter, masks) if parcels.num_rows)


def _open(parcels: pa.RecordBatch) -> Windows:
    hashes = (
        None
        if parcels["hashes"].null_count
        else _binary_to_numpy(parcels["hashes"], np.uint64)
    )
    return Windows(
        decode_deltas(parcels["doc_ids"]), decode_deltas(parcels["starts"]), hashes
    )


def unpack_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[Windows]:
    """Decode the parcels received by a task into windows."""
    return map(_open, _split_by_hash_presence(batches))


class ShuffleRouter:
    """Routes windows to at least `min_buckets` buckets, using at most `fan_out` relays per task."""

    def __init__(self, min_buckets: int, fan_out: int):
        self._lanes = math.ceil(min_buckets / fan_out)
        self._buckets = math.ceil(min_buckets / self._lanes) * self._lanes

    def pack(self, windows: Windows, keys: np.ndarray) -> pa.RecordBatch:
        """Pack windows into `PARCELS_SCHEMA` rows, bucketed by the 64-bit hashes in `keys`."""
        buckets = ((keys >> 32) % self._buckets).view(np.int64)
        if self._lanes == 1:
            return _pack_windows(windows, buckets, None)
        lanes = buckets % self._lanes
        relay_offset = int(keys.sum() >> 32) % self._lanes
        return _pack_windows(windows, buckets - lanes + relay_offset, lanes)

    def _relay(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parcels in _split_by_hash_presence(batches):
            lanes = decode_deltas(parcels["lanes"])
            first_bucket = parcels["task"][0].as_py() // self._lanes * self._lanes
            yield _pack_windows(_open(parcels), first_bucket + lanes, None)

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Shuffle the rows produced by `pack` into one partition per bucket."""
        if self._lanes > 1:
            relay_input = parcels.repartitionById(self._buckets, "task")
            parcels = map_batches(relay_input, self._relay, PARCELS_SCHEMA)
        return parcels.repartitionById(self._buckets, "task")
