"""Vectorised word splitting and rolling hashes for batches of text, using flat numpy arrays."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Must be odd to be invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table that flags the bytes matching `pattern`."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


NOT_BLANK = byte_class(rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class Words:
    """Word offsets into a shared byte buffer. Word `w` is `data[starts[w]:ends[w]]`.

    Text `t` begins at byte `origins[t]` and has the words from `bounds[t]` up to `bounds[t + 1]`.
    """

    data: bytes
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def values(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(self.data)],
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        encoded = self.values().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return word_hashes[encoded.indices.to_numpy()]


def split_words(
    texts: pa.Array, word_bytes: bytes = NOT_BLANK, lower: bool = False
) -> Words:
    """Split texts into runs of `word_bytes`. Nulls have no words; `lower` only affects ASCII."""
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(
        texts.fill_null(empty), empty, pa.scalar(" ", texts.type)
    )
    text_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    data = padded.buffers()[2][: text_offsets[-1]].to_pybytes()
    is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
    edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.searchsorted(starts, text_offsets)
    return Words(data.lower() if lower else data, text_offsets, starts, ends, bounds)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending with the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(size)` for each size in `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def rolling_hashes(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = HASH_BASE
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each `tokens[start:end]` in O(1) per slice."""
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 1 << 64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * inverse_powers, out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * powers[starts]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]
