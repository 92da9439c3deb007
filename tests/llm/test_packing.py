"""Test tokenization, both bin packers against brute force, and sequence and shard round trips."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedweir.llm import tokens
from feedweir.llm.packing import assemble_sequences, first_fit, pack_documents
from feedweir.llm.plans import load_word_vocabulary
from feedweir.llm.token_shards import (
    best_fit,
    index_shards,
    load_shard,
    write_token_shards,
)
from feedweir.llm.tokens import PackingLayout, Vocabulary, chunk_documents
from tests.helpers import collect_column, collect_tuples
from tests.llm.brute_force import tokenize_docs
from tests.llm.corpora import make_documents_df, generate_text

SMALL_LAYOUT = PackingLayout(sequence_length=64, text_bytes_per_group=2000)
TEXTS = [
    None,
    "",
    "ka " * 63,
    "ka " * 64,
    generate_text("long", 900),
    *(generate_text(n, n) for n in range(40)),
]
SIZES = st.lists(st.integers(1, 20), max_size=60).map(
    lambda sizes: sorted(sizes, reverse=True)
)


def pack_brute_force(sizes, select_bin):
    """Return each item's (bin, offset), using `select_bin` to pick among the bins with room."""
    loads, placements = [], []
    for size in sizes:
        candidates = [
            bin_index for bin_index, load in enumerate(loads) if load + size <= 20
        ]
        if not candidates:
            loads.append(0)
        bin_index = select_bin(candidates, loads) if candidates else len(loads) - 1
        placements.append((bin_index, loads[bin_index]))
        loads[bin_index] += size
    return placements


@given(SIZES)
def test_first_fit_matches_brute_force(sizes):
    assert list(zip(*first_fit(sizes, 20))) == pack_brute_force(
        sizes, lambda candidates, _: candidates[0]
    )


@given(SIZES)
def test_best_fit_matches_brute_force(sizes):
    bins, offsets = best_fit(sizes, 20)
    expected = pack_brute_force(
        sizes, lambda candidates, loads: max(candidates, key=loads.__getitem__)
    )
    assert offsets.tolist() == [offset for _, offset in expected]
    loads = Counter()
    for bin_index, offset, size in zip(bins, offsets, sizes):
        assert loads[bin_index] == offset
        loads[bin_index] += size


def test_first_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="no bin"):
        first_fit([21], 20)


@pytest.fixture(scope="module")
def encoders():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_REMEMBERED_WORDS", 50)
        uncached_vocabulary = Vocabulary(load_word_vocabulary().definition, end_id=1)
        yield [
            tokens._Encoder(vocabulary, "<u2")
            for vocabulary in (load_word_vocabulary(), uncached_vocabulary)
        ]


FRAGMENTS = [
    *" \n\t\x01\u00a0\u030c\u0338.,!'<=7JÉß×İΣ字",
    "Word",
    "'S",
    "ll",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_cached_word_encoding_matches_full_text_encoding(encoders, texts):
    cached_ids, full_text_ids = (
        list(encoder.encode(pa.array(texts))) for encoder in encoders
    )
    assert cached_ids == full_text_ids


def expected_ids():
    return tokenize_docs(
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(TEXTS)]
    )


def test_sequences_round_trip_regardless_of_partitioning(spark):
    colliding_columns = dict.fromkeys(["group", "length", "ids"], F.lit("x"))
    docs = make_documents_df(spark, TEXTS).withColumns(colliding_columns)
    packed_df = pack_documents(docs, load_word_vocabulary(), SMALL_LAYOUT)
    chunks = packed_df.orderBy("doc_id", "start").collect()
    assert (
        collect_tuples(
            pack_documents(docs.repartition(3), load_word_vocabulary(), SMALL_LAYOUT)
        )
        == chunks
    )

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, SMALL_LAYOUT, 9).collect()
    }
    ids_by_doc = {doc_id: [] for doc_id in range(len(TEXTS))}
    for chunk in chunks:
        sequence = sequences[chunk.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [9] * (64 - sequence.n_tokens)
        ids_by_doc[chunk.doc_id] += ids[chunk.offset : chunk.offset + chunk.length]
    assert ids_by_doc == expected_ids()


def test_duplicate_rows_are_preserved_and_balanced_across_groups(spark):
    docs = make_documents_df(
        spark, [(None, "ka lo mi ne"), (1, "ka lo mi ne")] * 1000
    ).coalesce(1)
    counts = collect_column(
        chunk_documents(docs, load_word_vocabulary(), SMALL_LAYOUT)
        .groupBy("group")
        .count(),
        "count",
    )
    assert sum(counts) == 2000 and len(counts) == 12 and max(counts) < 250


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary.from_file(path, end_id=70_000)
    text = "Two  spaces\nand 🌿"
    [chunk] = chunk_documents(make_documents_df(spark, [text]), vocabulary).collect()
    *ids, end_id = np.frombuffer(chunk.ids, vocabulary.narrowest_id_type()).tolist()
    assert (ids, end_id) == (vocabulary.tokenizer().encode(text).ids, 70_000)


def test_shards_round_trip_all_documents(spark, tmp_path):
    rows = [*enumerate(TEXTS), (None, "ka"), (None, "ka")]
    docs = make_documents_df(spark, rows).withColumn("start", F.lit("x"))
    output_dir = str(tmp_path / "a sët")
    manifest = write_token_shards(
        docs, load_word_vocabulary(), output_dir, SMALL_LAYOUT, pad_id=9
    )

    chunks = []
    for url in collect_column(manifest, "url"):
        shard = load_shard(url)
        assert (
            shard["input_ids"].dtype == np.uint16 and shard["input_ids"].shape[1] == 64
        )
        token_mask = (
            np.arange(64) < np.diff(shard["cu_seqlens"][shard["row_pieces"]])[:, None]
        )
        assert (shard["input_ids"][~token_mask] == 9).all()
        ids, positions = (
            np.split(shard[name][token_mask], shard["cu_seqlens"][1:-1])
            for name in ("input_ids", "position_ids")
        )
        assert all(
            chunk_positions.tolist() == list(range(len(chunk_positions)))
            for chunk_positions in positions
        )
        doc_ids = np.where(shard["has_doc_id"], shard["doc_ids"], -1).tolist()
        chunks += zip(
            doc_ids,
            shard["doc_starts"].tolist(),
            (token_ids.tolist() for token_ids in ids),
        )

    ids_by_doc = {}
    for doc_id, _, ids in sorted(chunks):
        ids_by_doc[doc_id] = ids_by_doc.get(doc_id, []) + ids
    assert ids_by_doc == expected_ids() | {
        -1: tokenize_docs([{"doc_id": 0, "text": "ka"}])[0] * 2
    }
    assert sum(collect_column(index_shards(manifest), "n_tokens")) == sum(
        map(len, ids_by_doc.values())
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, load_word_vocabulary(), output_dir)
