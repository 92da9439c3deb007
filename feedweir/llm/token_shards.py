"""Binary training shards: token id matrices packed with best-fit decreasing.

The method is that of Ding et al., "Fewer Truncations Improve Language Modeling" (2024). A shard is
a `.npz` file readable by `numpy.load`. With S sequences of length L and P pieces (document chunks),
it contains:

    input_ids      S x L   token ids, right-padded
    position_ids   S x L   positions, reset to 0 at the start of each piece; 0 in the padding
    row_pieces     S + 1   row r holds the pieces from row_pieces[r] up to row_pieces[r + 1]
    cu_seqlens     P + 1   cumulative piece lengths, without padding, for variable-length attention
    doc_ids        P       document id of each piece, valid where `has_doc_id` is true
    doc_starts     P       token offset of each piece within its document
"""

import functools
import io
import uuid
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedweir import storage
from feedweir.llm.tokens import (
    PackingLayout,
    Vocabulary,
    chunk_documents,
    sort_longest_first,
)
from feedweir.llm.words import sizes_to_offsets
from feedweir.llm.workers import map_batches
from feedweir.sources.web import open_file_system

_SHARDS_PER_FOLDER = 4096
_MANIFEST_SCHEMA = (
    "shard long, url string, n_sequences long, n_pieces long, n_tokens long"
)
_SEQUENCES_SCHEMA = (
    "shard long, row long, n_tokens long, doc_ids array<long>, doc_starts array<long>, "
    "cu_seqlens array<long>, ids_crc32 long, positions_crc32 long"
)
_SEQUENCES_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "row", "n_tokens"), pa.int64())
    | dict.fromkeys(("doc_ids", "doc_starts", "cu_seqlens"), pa.list_(pa.int64()))
    | dict.fromkeys(("ids_crc32", "positions_crc32"), pa.int64())
)


class CapacityTree:
    """Segment tree that indexes open bins by remaining capacity for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _update(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._largest[node] = remaining if self._bins[remaining] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )

    def add(self, bin_id: int, remaining: int) -> None:
        """Index a bin by its remaining capacity."""
        self._bins[remaining].append(bin_id)
        self._update(remaining)

    def pop_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for `size` and return its id and remaining capacity, or None."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= size else 2 * node + 1
        remaining = node - self._leaves
        bin_id = self._bins[remaining].pop()
        self._update(remaining)
        return bin_id, remaining


def best_fit(sizes: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order and return their bins and offsets. Sizes must be from 1 to `capacity`."""
    tree = CapacityTree(capacity)
    n_bins = 0
    placements = []
    for size in sizes:
        bin_id, remaining = tree.pop_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        tree.add(bin_id, remaining - size)
        placements.append((bin_id, capacity - remaining))
    bins, offsets = np.array(placements, np.int64).reshape(-1, 2).T
    return bins, offsets


def _build_shard_arrays(
    pieces: pa.Table, sequence_length: int, id_type: str, pad_id: int
) -> dict[str, np.ndarray]:
    pieces = sort_longest_first(pieces)
    rows, offsets = best_fit(pieces["length"].to_pylist(), sequence_length)
    input_ids = np.full((rows.max() + 1, sequence_length), pad_id, id_type)
    position_ids = np.zeros(input_ids.shape, np.min_scalar_type(sequence_length - 1))
    for row, offset, piece in zip(rows.tolist(), offsets.tolist(), pieces["ids"]):
        ids = np.frombuffer(piece.as_buffer(), id_type)
        input_ids[row, offset : offset + len(ids)] = ids
        position_ids[row, offset : offset + len(ids)] = np.arange(len(ids))
    order = np.lexsort((offsets, rows))
    return {
        "input_ids": input_ids,
        "position_ids": position_ids,
        "row_pieces": sizes_to_offsets(np.bincount(rows)),
        "cu_seqlens": sizes_to_offsets(pieces["length"].to_numpy()[order]),
        "doc_ids": pieces["doc_id"].fill_null(0).to_numpy()[order],
        "has_doc_id": pieces["doc_id"].is_valid().to_numpy()[order],
        "doc_starts": pieces["start"].to_numpy()[order],
    }


def _save_shard(url: str, arrays: dict[str, np.ndarray]) -> None:
    file_system, path = open_file_system(url)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    # Write to a temp file and rename, so readers never see a partial shard. Retries are idempotent.
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for name, array in arrays.items():
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.save(member, array, allow_pickle=False)
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(buffer.getbuffer())
    file_system.move(temp_path, path)


def load_shard(url: str) -> dict[str, np.ndarray]:
    """Load a shard's arrays, keyed by name."""
    file_system, path = open_file_system(url)
    with file_system.open_input_stream(path) as stream:
        return dict(np.load(io.BytesIO(stream.read())))


def write_token_shards(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str,
    layout: PackingLayout = PackingLayout(),
    pad_id: int = 0,
) -> DataFrame:
    """Write one shard per packing group to a new `output_dir` and return the manifest.

    The manifest (`shard, url, n_sequences, n_pieces, n_tokens`) is also stored as the Parquet table
    `manifest`. It is committed last, so its presence marks the output as complete. Token ids are
    stored in 16 bits if the vocabulary allows.

    No tokens are dropped: a text longer than a sequence is split, and a null or empty text is
    encoded as just the end id. Rows with null or duplicate document ids are written like any other,
    and pieces of equal length are packed in id order. Other columns are ignored. Empty input
    produces an empty manifest.
    """
    spark = docs.sparkSession
    if storage.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    root_url = storage.to_url(spark, output_dir)
    id_type = vocabulary.narrowest_id_type()

    def write_shard(pieces: pa.Table) -> pa.Table:
        shard = pieces["group"][0].as_py()
        url = f"{root_url}/{shard // _SHARDS_PER_FOLDER:04d}/shard-{shard:08d}.npz"
        arrays = _build_shard_arrays(pieces, layout.sequence_length, id_type, pad_id)
        _save_shard(url, arrays)
        entry = {
            "shard": shard,
            "url": url,
            "n_sequences": len(arrays["input_ids"]),
            "n_pieces": pieces.num_rows,
            "n_tokens": int(arrays["cu_seqlens"][-1]),
        }
        return pa.Table.from_pylist([entry])

    pieces = chunk_documents(docs, vocabulary, layout, id_type)
    pieces.groupBy("group").applyInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def _describe_row(shard: int, arrays: dict[str, np.ndarray], row: int) -> dict:
    start, end = arrays["row_pieces"][row : row + 2]
    cu_seqlens = (
        arrays["cu_seqlens"][start : end + 1] - arrays["cu_seqlens"][start]
    ).tolist()
    doc_ids = zip(
        arrays["doc_ids"][start:end].tolist(), arrays["has_doc_id"][start:end]
    )
    return {
        "shard": shard,
        "row": row,
        "n_tokens": cu_seqlens[-1],
        "doc_ids": [doc_id if has_doc_id else None for doc_id, has_doc_id in doc_ids],
        "doc_starts": arrays["doc_starts"][start:end].tolist(),
        "cu_seqlens": cu_seqlens,
        "ids_crc32": zlib.crc32(arrays["input_ids"][row]),
        "positions_crc32": zlib.crc32(arrays["position_ids"][row]),
    }


def _describe_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            arrays = load_shard(entry["url"])
            describe = functools.partial(_describe_row, entry["shard"], arrays)
            rows = list(map(describe, range(len(arrays["input_ids"]))))
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCES_ARROW_SCHEMA)


def index_shards(manifest: DataFrame) -> DataFrame:
    """Return one row per stored sequence, with piece metadata and token and position checksums."""
    n_partitions = manifest.sparkSession.sparkContext.defaultParallelism
    shards = manifest.select("shard", "url").repartition(n_partitions)
    return map_batches(shards, _describe_shards, _SEQUENCES_SCHEMA)
