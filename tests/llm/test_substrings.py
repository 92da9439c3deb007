"""Test substring deduplication: output text, and the encoding and size of shuffled data."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedweir.llm import parcels, substrings
from feedweir.llm.substrings import CountingConfig
from tests.llm.corpora import make_documents_df, generate_text


@pytest.mark.parametrize(
    ("partitions", "counting"),
    [(1, CountingConfig()), (5, CountingConfig(5, fan_out=4))],
)
def test_removes_later_occurrences_and_preserves_remaining_whitespace(
    spark, partitions, counting
):
    rows = [
        (2**63 - 1, "x\ta b c d\n\ny  b c d"),
        (-(2**63), "a b c d"),
        (5, "ü ü ü ü ü z"),
        (6, "a b\nA b c."),
        (7, None),
    ]
    docs = make_documents_df(spark, rows).repartition(partitions)
    deduplicated_df = substrings.remove_repeated_passages(docs, 3, counting).orderBy(
        "doc_id"
    )
    assert [
        (row.text, list(map(tuple, row.removed))) for row in deduplicated_df.collect()
    ] == [
        ("a b c d", []),
        ("ü z", [(1, 5)]),
        ("a b\nA b c.", []),
        (None, []),
        ("x\ty  ", [(1, 5), (6, 9)]),
    ]


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1), min_size=2))
def test_delta_encoding_round_trips(runs):
    bounds = np.cumsum([0, *map(len, runs)])
    encoded = parcels.encode_deltas(np.array(sum(runs, []), np.int64), bounds)
    assert parcels.decode_deltas(encoded[1:]).tolist() == sum(runs[1:], [])


def route_texts(texts, routes):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    candidate_batch, _ = substrings._partition_windows(iter([batch]), 20, routes)
    return candidate_batch


def test_shared_passage_hashes_are_shuffled_once():
    shuffle_batch = route_texts(
        [generate_text("shared", 50)] * 500, parcels.ShuffleRouter(16, fan_out=16)
    )
    assert sum(map(len, shuffle_batch["hashes"].to_pylist())) == 8 * 31


def test_shuffle_overhead_is_bounded_with_a_million_buckets():
    shuffle_batch = route_texts(
        [generate_text(seed, 500) for seed in range(200)],
        parcels.ShuffleRouter(10**6, fan_out=1000),
    )
    assert shuffle_batch.num_rows == 1000 and shuffle_batch.nbytes < 14 * 200 * 481
