"""Pack document chunks into training sequences using first-fit decreasing bin packing.

Each group is packed independently in a single task. Groups are random samples of the corpus, so
each has short chunks to fill the gaps left by its long ones, regardless of input order.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.llm.tokens import (
    PackingLayout,
    Vocabulary,
    chunk_documents,
    sort_longest_first,
)
from feedweir.llm.workers import ship_package

_SEQUENCE_BITS = 32


class TournamentTree:
    """Tracks each bin's remaining capacity; an internal node holds the maximum of its children."""

    def __init__(self, n_bins: int, capacity: int):
        self._leaves = 1 << max(n_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._leaves)

    def take(self, size: int) -> tuple[int, int]:
        """Allocate `size` in the first bin that fits; return its index and previous free space."""
        free_space, node = self._room, 1
        if size > free_space[node]:
            raise ValueError(f"no bin has room for a piece of {size}")
        while node < self._leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        allocation = node - self._leaves, free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return allocation


def first_fit(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the first bin that fits; return bin indices and offsets."""
    tree = TournamentTree(len(sizes), capacity)
    bins, free_space = (
        np.array([tree.take(size) for size in sizes], np.int64).reshape(-1, 2).T
    )
    return bins, capacity - free_space


def place_pieces(
    chunks: DataFrame, layout: PackingLayout = PackingLayout()
) -> DataFrame:
    """Assign each chunk from `chunk_documents` a `sequence_id` and `offset`, and drop `group`.

    Only `group` and `length` are required, so callers that only need the packing plan can omit the
    token ids to minimise the shuffle. Chunks in a sequence are contiguous from offset 0. Sequence
    ids are unique but not consecutive.
    """

    def pack_group(group: pa.Table) -> pa.Table:
        sorted_chunks = sort_longest_first(group)
        bins, offsets = first_fit(
            sorted_chunks["length"].to_pylist(), layout.sequence_length
        )
        sequence_ids = (sorted_chunks["group"][0].as_py() << _SEQUENCE_BITS) + bins
        packed_chunks = sorted_chunks.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed_chunks.append_column("offset", pa.array(offsets)).take(
            np.lexsort((offsets, bins))
        )

    ship_package(chunks.sparkSession)
    chunks = chunks.drop("sequence_id", "offset")
    schema = f"{chunks.drop('group').schema.toDDL()}, sequence_id long, offset long"
    return chunks.groupBy("group").applyInArrow(pack_group, schema)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, layout: PackingLayout = PackingLayout()
) -> DataFrame:
    """Chunk documents and pack the chunks into sequences.

    Returns one row per chunk: `doc_id, start, length, doc_tokens, ids, sequence_id, offset`.
    `ids` are little-endian unsigned 32-bit integers. Chunks of equal length are packed in order of
    id and start. See `chunk_documents` for the handling of nulls, long texts and duplicate rows.
    """
    return place_pieces(chunk_documents(docs, vocabulary, layout), layout)


def assemble_sequences(
    packed_chunks: DataFrame, layout: PackingLayout = PackingLayout(), pad_id: int = 0
) -> DataFrame:
    """Concatenate `pack_documents` chunks into `sequence_id, n_tokens, doc_ids` and padded `ids`."""
    pad_bytes = np.array([pad_id], "<u4").tobytes()
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        ),
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    byte_length = F.lit(layout.sequence_length * len(pad_bytes))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.call_function("rpad", token_ids, byte_length, F.lit(pad_bytes)).alias("ids"),
    )
