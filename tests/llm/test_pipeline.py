"""Test all five pipeline stages end to end: what each removes, and that clean documents pass."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedweir.workspace import materialize
from tests.helpers import make_df
from tests.llm.brute_force import assert_packed
from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    BENCHMARK_QUESTION,
    TABLE_SCHEMAS,
    replace_random_words,
    generate_text,
    add_caps_and_exclamations,
    write_corpus,
)

NOTICE = "Copyright {} by the made-up company, with all rights reserved"
CLEAN_DOCS = {doc_id: generate_text(doc_id, 200 + 40 * doc_id) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    100: None,
    101: "",
    **{
        102 + n: add_caps_and_exclamations(generate_text(f"junk{n}", 900))
        for n in range(8)
    },
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[20], 201: replace_random_words(CLEAN_DOCS[21], 1, 3)}
CONTAMINATED_DOCS = {300: f"{generate_text('leak', 300)}\n{BENCHMARK_QUESTION}"}
NULL_ID_DOCS = {None: generate_text("nameless", 20_000)}
COLLIDING_COLUMNS = [
    "kept",
    "row",
    "n_words",
    "n_dropped",
    "contaminated",
    "spans",
    "score",
    "length",
]


def with_notice(doc_id, text):
    return f"{text}\n{NOTICE.format(2000 + doc_id)}" if doc_id in range(10) else text


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    labels = [(doc_id, 1) for doc_id in range(0, 60, 2)]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        {"labels": labels, "benchmark": BENCHMARK_ITEMS},
    )
    texts = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | NULL_ID_DOCS
        ).items(),
        (30, CLEAN_DOCS[30]),
    ]
    rows = [
        (doc_id, text, None, text and len(text) or 0)
        for doc_id, base_text in texts
        for text in [with_notice(doc_id, base_text)]
    ]
    docs = make_df(spark, rows, TABLE_SCHEMAS["documents"]).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("x"))
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        results.append(docs.toArrow().to_pylist())
    return results


def get_sorted_doc_ids(rows):
    return sorted((row["doc_id"] for row in rows), key=str)


def test_each_stage_drops_expected_documents(outputs):
    retained_ids = [*CLEAN_DOCS, None]
    assert (
        get_sorted_doc_ids(outputs[0])
        == get_sorted_doc_ids(outputs[1])
        == sorted([*retained_ids, *CONTAMINATED_DOCS, *DUPLICATE_DOCS, 30], key=str)
    )
    assert get_sorted_doc_ids(outputs[2]) == sorted(
        [*retained_ids, *CONTAMINATED_DOCS], key=str
    )
    assert get_sorted_doc_ids(outputs[3]) == sorted(retained_ids, key=str)


def test_keeps_only_first_notice_and_preserves_other_columns(outputs):
    expected_texts = CLEAN_DOCS | NULL_ID_DOCS | {0: with_notice(0, CLEAN_DOCS[0])}
    for row in outputs[3]:
        text = expected_texts[row["doc_id"]]
        expected_fields = {
            "doc_id": row["doc_id"],
            "text": text,
            "source": None,
            "n_chars": len(text),
        }
        assert list(row.items()) == list(
            (expected_fields | dict.fromkeys(COLLIDING_COLUMNS, "x")).items()
        )


def test_retained_documents_are_fully_packed(outputs):
    assert assert_packed(outputs[4], outputs[3]) < 0.1


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).isEmpty()
