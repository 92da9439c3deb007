"""Tests for near-duplicate detection: dense clusters, threshold cases, and null or duplicate IDs."""

import functools
import random
from types import SimpleNamespace

import pyarrow as pa
from pyspark.sql import functions as F

from feedweir.llm import lsh_forest, shingles
from feedweir.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from feedweir.llm.shingles import Similarity
from feedweir.llm.workers import map_batches
from tests.helpers import assert_same_rows, collect_column, capture_plan_metrics
from tests.llm.brute_force import near_duplicates
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text


def numbered_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_dense_clusters_match_brute_force_groups(spark):
    base_text = generate_text("base", 140, 999)
    boilerplate = generate_text("notice", 100, 999)
    revisions = [generate_text("draft", 200, 999)]
    for i in range(40):
        revisions.append(replace_random_words(revisions[-1], f"revision{i}", 3))
    texts = [
        *(replace_random_words(base_text, i, 1 + i % 4) for i in range(250)),
        *(f"{boilerplate} {generate_text(i, 8 + i % 30)}" for i in range(120)),
        *revisions,
        # 79, 80 and 100 shingles: the last two just meet the threshold, connecting all three.
        *map(numbered_words, (83, 84, 104)),
        *(numbered_words(count).replace("w", "v") for count in (83, 104)),
    ]
    random.Random(0).shuffle(texts)
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), leaf_size=4, block_shingles=4000
    )
    assert_same_rows(
        groups_df, near_duplicates(SimpleNamespace(table=lambda _: rows), percent=80)
    )


def test_large_group_has_bounded_leaf_size_and_candidate_count(spark):
    base_text = generate_text("base", 400, 999)
    similarity = Similarity()
    docs_df = make_documents_df(
        spark, [*(replace_random_words(base_text, i, 1) for i in range(599)), base_text]
    )
    sketch_fn = functools.partial(shingles.sketch_batches, similarity=similarity)
    forest_df = lsh_forest.build_forest(
        map_batches(docs_df, sketch_fn, shingles.SKETCHES_SCHEMA), leaf_size=16
    )
    assert max(collect_column(forest_df.groupBy("leaf").count(), "count")) <= 48
    assert (
        lsh_forest.find_neighbour_candidates(forest_df, similarity).count()
        < 600 * similarity.trees
    )
    assert (
        len(
            set(
                collect_column(
                    lsh_forest.find_pivot_candidates(forest_df, similarity), "other_id"
                )
            )
        )
        == 1
    )


def test_large_group_traverses_each_distinct_path_once(spark, monkeypatch):
    sketches_df = spark.range(500).select(
        F.col("id").alias("doc_id"),
        F.lit(100).alias("n_shingles"),
        F.array(F.lit(7).cast("long")).alias("roots"),
        F.array(F.col("id") % 2).alias("tails"),
    )
    generated_row_counts = capture_plan_metrics(
        monkeypatch, "Generate", "numOutputRows"
    )
    forest_df = lsh_forest.build_forest(sketches_df, leaf_size=16)
    assert max(generated_row_counts) == 500
    # The two paths share the root and the next three values, then diverge at the last value.
    assert collect_column(forest_df, "company") == [4 * 500 + 250] * 500
    assert max(collect_column(forest_df.groupBy("leaf").count(), "count")) <= 48


def test_block_connects_components_with_fewer_edges_than_rows():
    texts = [
        replace_random_words(generate_text("base", 400, 999), i, 1) for i in range(20)
    ] + [generate_text(1, 400)]
    rows = [
        {"component": i, "text": text, "is_query": is_query}
        for i, text in enumerate(texts)
        for is_query in (False, True)
    ]
    edges = shingles.find_links_in_block(
        pa.Table.from_pylist(rows), Similarity()
    ).to_pydict()
    assert len(edges["doc_id"]) == 19 and {*edges["doc_id"], *edges["other_id"]} == set(
        range(20)
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2, 200)
    rows = [
        *[
            (5, text),
            (5, text),
            (6, replace_random_words(text, 1, 1)),
            (6, other_text),
            (7, other_text),
        ],
        *[(None, text), (None, text), (1, None), (2, None), (3, " "), (4, " ")],
    ]
    conflicting_columns = dict.fromkeys(["kept", "_kept_0", "root"], F.lit("x"))
    docs_df = make_documents_df(spark, rows).withColumns(conflicting_columns)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_column(deduplicated_df, "doc_id") == [None, None, 1, 2, 3, 4, 5]


def test_tie_break_for_equal_id_and_text_is_independent_of_row_order(spark):
    rows = [
        (doc_id, generate_text(doc_id, 50), source, {"tag": source})
        for doc_id, sources in enumerate(["abc", "cba", "bac"])
        for source in sources
    ]
    schema = "doc_id long, text string, source string, `meta.data` map<string, string>"
    deduplicated_df = drop_near_duplicates(spark.createDataFrame(rows, schema))
    assert collect_column(deduplicated_df, "source") == ["a", "a", "a"]
