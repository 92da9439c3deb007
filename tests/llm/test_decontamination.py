"""Tests for locating benchmark contamination, regardless of the number of automata used."""

import pytest

from feedweir.llm.decontamination import find_contamination
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import make_documents_df

BENCHMARK_SCHEMA = {"item_id": "string", "question": "string", "answer": "string"}
# The questions and the person's name are synthetic test data.
BENCHMARK = [
    ("a", "Who rowed the blue boat home?", "Åsa Lind"),
    ("a", "Who rowed the blue boat home?", None),
    ("b", "the blue boat sank", ""),
    (None, "a nameless item", None),
]
TEXTS = [
    "🌿🌿: WHO rowed -- the\nblue boat sank. It was «x» Åsa  Lind!",
    "who rowed the",
    "A nameless item",
]


@pytest.mark.parametrize("bytes_per_pass", [1000, 40])
def test_span_offsets_refer_to_original_text(spark, bytes_per_pass):
    result_df = find_contamination(
        make_documents_df(spark, TEXTS),
        make_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        ("question", "answer"),
        window=4,
        benchmark_bytes_per_pass=bytes_per_pass,
    ).orderBy("doc_id")
    assert [
        (
            row.item_ids,
            row.n_hit,
            [row.text[span.start : span.end] for span in row.spans],
        )
        for row in result_df.collect()
    ] == [
        (["a", "b"], 8, ["WHO rowed -- the\nblue boat sank", "Åsa  Lind"]),
        ([], 0, []),
        ([], 3, ["A nameless item"]),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, TEXTS),
        make_df(spark, [], BENCHMARK_SCHEMA),
        ["question"],
    )
    assert collect_tuples(result_df, "contaminated") == [(False,)] * 3


def test_texts_are_scanned_once_and_not_shuffled(spark, capsys):
    result_df = find_contamination(
        make_documents_df(spark, TEXTS),
        make_df(spark, BENCHMARK, BENCHMARK_SCHEMA),
        ["answer"],
    )
    result_df.filter("contaminated").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
