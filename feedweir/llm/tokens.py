"""Tokenize documents, split them into pieces that fit a sequence, and hash those into groups."""

import collections
import functools
import itertools
import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedweir.llm.expressions import total_text_bytes
from feedweir.llm.words import split_words
from feedweir.llm.workers import map_batches, slice_batches

_REMEMBERED_WORDS = 400_000
_WORDS_PER_CALL = 4096
_TEXTS_PER_CALL = 32
# Uncached words are joined into one text for encoding, delimited by a standalone control character.
_WORD_SEPARATOR = b" \x01 "
_WORDS_PER_TEXT = 128
# Latin-1 letters followed by optional ASCII punctuation.
_PLAIN_WORD = re.compile(
    rb"((?:[A-Za-z]++|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])++)([!-/:-@]*+)"
)

PIECES_SCHEMA = (
    "group long, doc_id long, start long, length long, doc_tokens long, ids binary"
)
_PIECES_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(("group", "doc_id", "start", "length", "doc_tokens"), pa.int64())
    | {"ids": pa.binary()}
)


@dataclass(frozen=True)
class Vocabulary:
    """A JSON tokenizer definition for the `tokenizers` library, and the end-of-document token id.

    Set `by_word` only for a tokenizer that lowercases, drops whitespace, and never merges across
    whitespace or from letters into punctuation. Each worker then encodes a word once and caches
    the result, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Self:
        """Read a tokenizer file. Executors are sent its content and don't need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer with truncation and padding disabled."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def narrowest_id_type(self) -> str:
        """Return the smallest little-endian dtype, 16 or 32 bits, that fits every token id."""
        max_id = max(self.end_id, *self.tokenizer().get_vocab().values())
        return "<u2" if max_id < 1 << 16 else "<u4"


def _split_trailing_punctuation(word: bytes) -> tuple[bytes, bytes]:
    """Split into a lowercase stem and punctuation, so `Word,` and `word.` share a cache entry.

    Together, the two parts encode to the same token ids as the original word.
    """
    match = _PLAIN_WORD.fullmatch(word)
    return (match[1].lower(), match[2]) if match else (word, b"")


class _Encoder:
    """Text encoder, broadcast so that each worker reuses its word cache across tasks."""

    def __init__(self, vocabulary: Vocabulary, id_type: str):
        self._vocabulary = vocabulary
        self._known: dict[bytes, bytes] = {}
        self.id_type = np.dtype(id_type)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._vocabulary.tokenizer()

    def _tokenize(self, texts: list[bytes]) -> Iterator[bytes]:
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = [
                raw.decode(errors="replace")
                for raw in texts[start : start + _TEXTS_PER_CALL]
            ]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self.id_type).tobytes()

    def _tokenize_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Like `_tokenize`, but concatenate words to amortise the tokenizer's per-text overhead."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        texts = [
            _WORD_SEPARATOR.join([*words[start : start + _WORDS_PER_TEXT], b""])
            for start in starts
        ]
        separator, *encoded = self._tokenize([_WORD_SEPARATOR, *texts])
        joined = separator + b"".join(encoded)
        itemsize = self.id_type.itemsize
        ids = np.frombuffer(joined, self.id_type)
        separator_offsets = (np.flatnonzero(ids == ids[:1]) * itemsize).tolist()
        if len(separator) != itemsize or len(separator_offsets) != len(words) + 1:
            return self._tokenize(words)
        return (
            joined[start + itemsize : end]
            for start, end in itertools.pairwise(separator_offsets)
        )

    def _learn(self, words: Iterable[bytes]) -> None:
        if len(self._known) > _REMEMBERED_WORDS:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            self._known = dict(
                itertools.islice(self._known.items(), _REMEMBERED_WORDS // 2)
            )
        uncached = [word for word in dict.fromkeys(words) if word not in self._known]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            batch = uncached[start : start + _WORDS_PER_CALL]
            self._known.update(zip(batch, self._tokenize_words(batch)))

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_words(texts)
        encoded = words.values().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, distinct_words))
        cache_misses = [
            index for index, cached_ids in enumerate(ids) if cached_ids is None
        ]
        parts = [
            part
            for index in cache_misses
            for part in _split_trailing_punctuation(distinct_words[index])
        ]
        self._learn(parts)
        for index, stem, suffix in zip(cache_misses, parts[0::2], parts[1::2]):
            ids[index] = self._known[stem] + self._known[suffix]
        ids_by_word = pa.array(ids, pa.large_binary()).take(encoded.indices)
        ids_by_text = pa.LargeListArray.from_arrays(words.bounds, ids_by_word)
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Return each text's token ids plus the end id as raw bytes, treating null as empty."""
        end_bytes = np.array([self._vocabulary.end_id], self.id_type).tobytes()
        if self._vocabulary.by_word:
            return (ids + end_bytes for ids in self._by_word(texts))
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return (ids + end_bytes for ids in self._tokenize(raw_texts))


@dataclass(frozen=True)
class PackingLayout:
    """The sequence length, and how pieces are partitioned into independently packed groups.

    Each group covers about `text_bytes_per_group` of text, which bounds task memory. Larger groups
    pack slightly more efficiently. Changing `seed` changes the group assignment.
    """

    sequence_length: int = 2048
    text_bytes_per_group: int = 8 << 20
    seed: int = 0


def _chunk_batches(
    batches: Iterator[pa.RecordBatch],
    shared: Broadcast,
    layout: PackingLayout,
    n_groups: int,
) -> Iterator[pa.RecordBatch]:
    encoder: _Encoder = shared.value
    itemsize = encoder.id_type.itemsize
    occurrences = collections.Counter()
    for batch in slice_batches(batches):
        pieces = []
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            # Salting by occurrence spreads duplicates across groups, independent of input order.
            row_key = (doc_id, xxhash.xxh3_64_intdigest(ids))
            occurrences[row_key] += 1
            doc_tokens = len(ids) // itemsize
            for start in range(0, doc_tokens, layout.sequence_length):
                piece = ids[
                    start * itemsize : (start + layout.sequence_length) * itemsize
                ]
                piece_hash = xxhash.xxh3_64_intdigest(
                    repr((row_key, occurrences[row_key], start)), layout.seed
                )
                length = len(piece) // itemsize
                pieces.append(
                    (piece_hash % n_groups, doc_id, start, length, doc_tokens, piece)
                )
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_ARROW_SCHEMA)


def chunk_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    layout: PackingLayout = PackingLayout(),
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize and chunk documents, returning one `PIECES_SCHEMA` row per piece.

    `ids` holds the piece's token ids as raw `id_type` bytes. Each document ends with the end id.
    Only documents longer than a sequence are split, into full sequences and a remainder, so every
    token belongs to exactly one piece. A null or empty text is encoded as just the end id. Each row
    is a separate document, even if its `doc_id` is null or duplicated. Other columns are ignored,
    and empty input produces no pieces.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chunk_partition = functools.partial(
        _chunk_batches,
        shared=docs.sparkSession.sparkContext.broadcast(_Encoder(vocabulary, id_type)),
        layout=layout,
        n_groups=max(
            1, math.ceil(total_text_bytes(texts) / layout.text_bytes_per_group)
        ),
    )
    return map_batches(texts, chunk_partition, PIECES_SCHEMA)


def sort_longest_first(pieces: pa.Table) -> pa.Table:
    """Sort pieces by descending length. Other columns break ties to keep packing deterministic."""
    tiebreakers = [
        (name, "ascending") for name in pieces.column_names if name != "length"
    ]
    return pieces.sort_by([("length", "descending"), *tiebreakers])
