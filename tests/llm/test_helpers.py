"""Tests for word splitting, rolling hashes, array scans and filtered joins."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedweir.llm import joins, workers
from feedweir.llm.expressions import prefix_scan, sorted_contains
from feedweir.llm.words import merge_intervals, rolling_hashes, split_words
from tests.helpers import collect_tuples


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aB \t\n\x0b\x00ü🌿\u00a0"), min_size=2))
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(texts, pa.string())[1:])
    decoded_words = [word.decode() for word in words.values().to_pylist()]
    words_by_text = [
        decoded_words[start:end] for start, end in itertools.pairwise(words.bounds)
    ]
    assert words_by_text == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts[1:]
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from("abc"), min_size=3, max_size=60))
def test_rolling_hashes_match_iff_ngrams_are_equal(letters):
    starts = np.arange(len(letters) - 2)
    token_hashes = split_words(pa.array([" ".join(letters)])).hashes()
    ngram_hashes = rolling_hashes(token_hashes, starts, starts + 3).tolist()
    ngrams = [tuple(letters[start : start + 3]) for start in starts]
    assert (
        len(set(ngram_hashes))
        == len(set(ngrams))
        == len(set(zip(ngram_hashes, ngrams)))
    )


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 9))))
def test_merged_intervals_are_maximal(intervals):
    starts, lengths = np.array(intervals, int).reshape(-1, 2).T
    covered = {
        start + offset for start, length in intervals for offset in range(length)
    }
    runs = re.finditer("x+", "".join("x" if i in covered else " " for i in range(50)))
    assert list(zip(*merge_intervals(starts, starts + lengths))) == [
        run.span() for run in runs
    ]


def test_text_slices_cover_all_rows_and_limit_batch_size():
    texts = pa.array(["aaaa", None, "bbbbbbb", "c" * 50, "", "d"])
    assert list(workers.iter_text_slices(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
    ]
    assert not list(workers.iter_text_slices(texts[:0]))


def test_prefix_scan_computes_cumulative_sums_for_any_length(spark):
    arrays = [list(range(3, 3 + length)) for length in range(19)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    sums_df = df.select(prefix_scan(F.col("values"), lambda left, right: left + right))
    assert [row[0] for row in sums_df.collect()] == [
        list(itertools.accumulate(v)) for v in arrays
    ]


@pytest.mark.parametrize("filter_words", [1, 1 << 20])
def test_filtered_joins_match_regular_joins_even_with_saturated_filter(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", filter_words)
    df = spark.range(2000).select(
        F.nullif(F.col("id") % 900, F.lit(3)).cast("int").alias("key")
    )
    lookup_df = spark.range(0, 1200, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    assert collect_tuples(joins.inner_join(df, lookup_df, "key")) == collect_tuples(
        df.join(lookup_df, "key")
    )
    enriched_df = joins.add_lookup_column(df, F.col("key"), lookup_df, "value")
    assert collect_tuples(enriched_df) == collect_tuples(
        df.join(lookup_df, "key", "left")
    )


def test_binary_search_matches_python_membership(spark):
    rows = [
        (list(range(0, 2 * size, 2)), value)
        for size in range(18)
        for value in (None, *range(-1, 2 * size + 1))
    ]
    df = spark.createDataFrame([*rows, (None, 0)], "ordered array<int>, value int")
    results = df.withColumn(
        "found", sorted_contains(F.col("ordered"), F.col("value"))
    ).collect()
    assert [row.found for row in results] == [
        row.value in (row.ordered or []) for row in results
    ]
