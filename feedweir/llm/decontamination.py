"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Benchmark items and documents share one normalisation: A to Z are lowercased, and any ASCII
character other than a letter or digit is a word separator. The automaton indexes every n-gram of
every item, so a document is scanned once regardless of the item count. Documents are not shuffled.
"""

import collections
import math
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.llm.expressions import unused_column_name, with_struct_fields
from feedweir.llm.words import (
    Words,
    byte_class,
    merge_intervals,
    sizes_to_offsets,
    split_words,
)
from feedweir.llm.workers import ship_package, iter_text_slices
from feedweir.workspace import materialize

_WORD_BYTES = byte_class(rb"[0-9A-Za-z\x80-\xFF]")
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_MATCHES_SCHEMA = (
    "n_words long, item_ids array<string>, "
    "spans array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_MATCHES_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct(dict.fromkeys(_SPAN_FIELDS, pa.int64()))),
    }
)


def _normalise_texts(words: Words) -> Iterator[str]:
    """Yield each text's words joined and padded with spaces, decoded as one character per byte."""
    words_by_text = pa.LargeListArray.from_arrays(words.bounds, words.values())
    for joined in pc.binary_join(
        words_by_text, pa.scalar(b" ", pa.large_binary())
    ).to_pylist():
        yield f" {joined.decode('latin-1')} "


def _build_automaton(items: pa.Table, window: int) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-padded n-gram to its word count and item IDs."""
    item_ids_by_ngram = collections.defaultdict(set)
    for batch in items.to_batches():
        words = split_words(batch["text"], _WORD_BYTES, lower=True)
        for item_id, text in zip(batch["item_id"].to_pylist(), _normalise_texts(words)):
            if item_words := [word for word in text.split(" ") if word]:
                for start in range(max(1, len(item_words) - window + 1)):
                    item_ids_by_ngram[" ".join(item_words[start : start + window])].add(
                        item_id
                    )
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(
            f" {ngram} ", (ngram.count(" ") + 1, frozenset(item_ids - {None}))
        )
    automaton.make_automaton()
    return automaton


def _hits_to_spans(
    words: Words, text_index: int, hits: Iterable[tuple[int, int]]
) -> list[dict]:
    """Merge matched word ranges and map them to code point offsets in the original text."""
    starts, ends = merge_intervals(*map(np.array, zip(*hits)))
    text_offset = words.origins[text_index]
    first_word = words.bounds[text_index]
    text_bytes = np.frombuffer(words.data, np.uint8)[
        text_offset : words.origins[text_index + 1]
    ]
    char_offsets = sizes_to_offsets((text_bytes & 0xC0) != 0x80)
    columns = (
        starts,
        ends,
        char_offsets[words.starts[first_word + starts] - text_offset],
        char_offsets[words.ends[first_word + ends - 1] - text_offset],
    )
    return [dict(zip(_SPAN_FIELDS, span)) for span in np.column_stack(columns).tolist()]


def _scan_texts(
    automaton: ahocorasick.Automaton, texts: pa.Array, previous_results: list
) -> Iterator[dict]:
    """Yield each text's matches, merged with the results of previous passes."""
    words = split_words(texts, _WORD_BYTES, lower=True)
    space_offsets = sizes_to_offsets(words.ends - words.starts + 1)
    for text_index, (normalised, previous) in enumerate(
        zip(_normalise_texts(words), previous_results)
    ):
        first_word, end_word = words.bounds[text_index : text_index + 2].tolist()
        item_ids = set(previous["item_ids"]) if previous else set()
        hits = (
            [(span["first_word"], span["end_word"]) for span in previous["spans"]]
            if previous
            else []
        )
        if len(automaton) and (matches := list(automaton.iter(normalised))):
            end_offsets, payloads = zip(*matches)
            ends = (
                np.searchsorted(
                    space_offsets, space_offsets[first_word] + np.array(end_offsets)
                )
                - first_word
            )
            hits += [
                (end - length, end) for end, (length, _) in zip(ends.tolist(), payloads)
            ]
            item_ids.update(*{matched_ids for _, matched_ids in payloads})
        spans = _hits_to_spans(words, text_index, hits) if hits else []
        yield {
            "n_words": end_word - first_word,
            "item_ids": sorted(item_ids),
            "spans": spans,
        }


def _find_benchmark_matches(
    items: DataFrame, window: int, previous_matches: Column
) -> Column:
    automaton = items.sparkSession.sparkContext.broadcast(
        _build_automaton(items.toArrow(), window)
    )

    @F.arrow_udf(_MATCHES_SCHEMA)
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        results = []
        for row_slice in iter_text_slices(texts):
            results += _scan_texts(
                automaton.value,
                texts[row_slice],
                previous_results[row_slice].to_pylist(),
            )
        return pa.array(results, _MATCHES_ARROW_TYPE)

    return scan(F.col("text").cast("string"), previous_matches)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = 10,
    benchmark_bytes_per_pass: int = 1 << 20,
) -> DataFrame:
    """Add `n_words, n_hit, contaminated`, the matched `item_ids` and the `spans` they cover.

    An n-gram is `window` consecutive words from one of an item's `text_columns`, or the whole text
    if it is shorter. `n_hit` counts the words inside any matched n-gram. `spans` are the maximal
    runs of those words, as end-exclusive word indices and code point offsets in the original text.
    `item_ids` are distinct and sorted as strings.

    An automaton uses up to 500 times the size of its texts in each Python worker. A benchmark
    larger than `benchmark_bytes_per_pass` is therefore sharded across several automata. Each shard
    takes one pass over the documents, and the result is the same.

    Rows are processed independently, so null and duplicate IDs don't matter. A null or empty text
    has no words, and long texts are not truncated. An item without words matches nothing; one with
    a null ID matches but is omitted from `item_ids`. An empty benchmark flags no documents.
    """
    ship_package(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*text_columns).cast("array<string>")).alias("text"),
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / benchmark_bytes_per_pass)

    temp_column = unused_column_name(docs, "findings")
    matches = F.col(temp_column)
    scanned = docs.withColumn(
        temp_column, F.lit(None).cast(f"struct<{_MATCHES_SCHEMA}>")
    )
    for shard_id in range(num_shards):
        shard = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        scanned = materialize(scanned) if shard_id else scanned
        scanned = scanned.withColumn(
            temp_column, _find_benchmark_matches(shard, window, matches)
        )

    n_hit = F.aggregate(
        matches.spans,
        F.lit(0).cast("long"),
        lambda n, span: n + span.end_word - span.first_word,
    )
    result = F.struct(
        matches.n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        (F.size(matches.spans) > 0).alias("contaminated"),
        matches.item_ids.alias("item_ids"),
        matches.spans.alias("spans"),
    )
    return with_struct_fields(scanned, result).drop(temp_column)
