"""Sets of word shingles: their MinHash sketches, and exact comparisons of whole sets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from feedweir.llm.words import (
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    split_words,
)
from feedweir.llm.workers import slice_batches, iter_text_slices

# A tree's path is eight MinHash values of 16 bits: four in its `root` and four in its `tail`.
ROOT_DEPTH = TAIL_DEPTH = 4
DIGIT_BITS = 16

SKETCHES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, roots array<long>, tails array<long>"
)

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class Similarity:
    """Two texts are linked if `min_percent` of the union of their shingle sets is in both.

    A set holds the distinct runs of `shingle_words` words, with A to Z lower-cased; a shorter text
    is one shingle. `miss_chance` bounds the chance that a pair just at the threshold shares a root
    in none of the trees. Closer pairs are missed far less often.
    """

    min_percent: int = 80
    shingle_words: int = 5
    miss_chance: float = 1e-6
    seed: int = 0

    @property
    def trees(self) -> int:
        """How many signature orders it takes to keep to the `miss_chance`."""
        apart = 1 - (self.min_percent / 100) ** ROOT_DEPTH
        return math.ceil(math.log(self.miss_chance, apart)) if apart else 1

    def links(self, shared, size, other_size):
        """Whether sets of these sizes with `shared` shingles are linked; also for columns."""
        return 100 * shared >= self.min_percent * (size + other_size - shared)


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, as sorted 64-bit hashes."""
    for rows in iter_text_slices(texts):
        words = split_words(texts[rows], lower=True)
        widths = np.minimum(words.counts, width)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = np.repeat(words.bounds[:-1], counts) + concat_ranges(counts)
        hashes = rolling_hashes(
            words.hashes(), starts, starts + np.repeat(widths, counts)
        )
        for shingles in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            shingles.sort()
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    keys = (shingles >> 32).astype(np.uint32)
    least = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for first in range(0, len(keys), _SHINGLES_PER_STEP):
        permuted = np.multiply.outer(
            multipliers, keys[first : first + _SHINGLES_PER_STEP]
        )
        np.minimum(least, permuted.min(axis=1), out=least)
    return least


def sketch_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """From `doc_id, text` to `SKETCHES`; `digest` identifies the whole set."""
    shape = (similarity.trees, ROOT_DEPTH + TAIL_DEPTH)
    draws = (
        xxhash.xxh32_intdigest(str(n), similarity.seed) | 1
        for n in range(math.prod(shape))
    )
    multipliers = np.fromiter(draws, np.uint32)
    for batch in slice_batches(batches):
        sets = list(compute_shingle_sets(batch["text"], similarity.shingle_words))
        minima = np.array(
            [_compute_minhashes(shingles, multipliers) for shingles in sets]
        )
        digits = (minima ^ (minima >> DIGIT_BITS)).astype(np.uint16)
        roots, tails = digits.view(np.int64).reshape(-1, 2).T
        offsets = np.arange(0, len(roots) + 1, similarity.trees, np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                "roots": pa.ListArray.from_arrays(offsets, roots),
                "tails": pa.ListArray.from_arrays(offsets, tails),
            }
        )


def _are_similar(one: np.ndarray, other: np.ndarray, similarity: Similarity) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared > 0 and similarity.links(shared, len(one), len(other))


def confirm_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """From `doc_id, text, other_id, other_text`, the pairs of ids that are linked."""
    for batch in slice_batches(batches):
        ours = compute_shingle_sets(batch["text"], similarity.shingle_words)
        theirs = compute_shingle_sets(batch["other_text"], similarity.shingle_words)
        linked = [
            _are_similar(one, other, similarity) for one, other in zip(ours, theirs)
        ]
        yield batch.select(["doc_id", "other_id"]).filter(pa.array(linked, pa.bool_()))


def list_batches(
    batches: Iterator[pa.RecordBatch], similarity: Similarity
) -> Iterator[pa.RecordBatch]:
    """Replace `text` by the array of its `shingles`."""
    for batch in slice_batches(batches):
        sets = compute_shingle_sets(batch["text"], similarity.shingle_words)
        listed = pa.array(
            [shingles.view(np.int64) for shingles in sets], pa.list_(pa.int64())
        )
        yield batch.drop_columns("text").append_column("shingles", listed)


def find_links_in_block(block: pa.Table, similarity: Similarity) -> pa.Table:
    """Compare the rows marked `is_query` with all others; return enough links to join components.

    Components that a link has joined are not linked again, so there are fewer links than rows.
    """
    members, queries = (
        block.filter(block["is_query"].to_numpy() == side) for side in (False, True)
    )
    links = []
    if members.num_rows:
        sets = list(
            compute_shingle_sets(
                members["text"].combine_chunks(), similarity.shingle_words
            )
        )
        sizes = np.fromiter(map(len, sets), np.int64)
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        shingles = shingles[order]
        owners = np.repeat(np.arange(len(sets)), sizes)[order]
        labels = np.concatenate(
            [members["component"].to_numpy(), queries["component"].to_numpy()]
        )
        wanted = compute_shingle_sets(
            queries["text"].combine_chunks(), similarity.shingle_words
        )
        for row, query in enumerate(wanted, len(sets)):
            firsts = np.searchsorted(shingles, query)
            counts = np.searchsorted(shingles, query, "right") - firsts
            postings = owners[np.repeat(firsts, counts) + concat_ranges(counts)]
            shared = np.bincount(postings, minlength=len(sets))
            linked = similarity.links(shared, sizes, len(query)) & (shared > 0)
            if others := set(labels[: len(sets)][linked].tolist()) - {labels[row]}:
                links += [
                    {"doc_id": labels[row], "other_id": other} for other in others
                ]
                labels[np.isin(labels, list(others))] = labels[row]
    return pa.Table.from_pylist(
        links, pa.schema({"doc_id": pa.int64(), "other_id": pa.int64()})
    )
