"""Test every row-preserving operator with null IDs, duplicate IDs and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from feedweir.llm import main_text, quality, url_rules
from feedweir.llm.decontamination import find_contamination
from feedweir.llm.line_templates import drop_template_lines
from feedweir.llm.sanitisation import sanitise
from feedweir.llm.substrings import remove_repeated_passages
from tests.helpers import make_df
from tests.llm.corpora import (
    BENCHMARK_ITEMS,
    BENCHMARK_QUESTION,
    TABLE_SCHEMAS,
    make_documents_df,
    generate_text,
)

COLLIDING_COLUMNS = [
    *(
        "_record_0",
        "_word_0",
        "_BITS_0",
        "_key_0",
        "_findings_0",
        "_intervals_0",
        "_cut_0",
    ),
    *(
        "_line_keys_0",
        "_risky_0",
        "_mined_0",
        "count",
        "line",
        "leaf",
        "tokens",
        "term",
        "a.b",
    ),
]
# The email address is synthetic.
TEXT = f"{generate_text(1, 45)}\n{BENCHMARK_QUESTION} made.up@mail.example"
ROWS = [(1, TEXT), (1, TEXT), (None, TEXT), (None, None), (2, None), (3, ""), (4, TEXT)]


def _judge_quality(docs):
    return quality.evaluate_quality(docs, quality.fit_quality_model(docs, docs))


def _judge_urls(pages):
    labelled_df = url_rules.label_by_host_words(pages, ["casino"])
    return url_rules.classify_urls(pages, url_rules.mine_block_rules(labelled_df))


def _extract_main_text(pages):
    model = main_text.train_extractor(main_text.label_by_markup(pages))
    return main_text.extract_main_text(pages, model)


def _find_contamination(docs):
    return find_contamination(
        docs, make_df(docs.sparkSession, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    )


def _count_spans(docs):
    return sanitise(docs).withColumn("spans", F.size("spans"))


# Case name -> (operator, a column it adds, expected value of that column for each row).
CASES = {
    "lines": (drop_template_lines, "n_lines", [4, 4, 4, 0, 0, 0, 4]),
    "urls": (_judge_urls, "verdict", [*["block"] * 3, *["allow"] * 2, *["block"] * 2]),
    "personal data": (_count_spans, "spans", [1, 1, 1, 0, 0, 0, 1]),
    "contamination": (_find_contamination, "n_hit", [16, 16, 16, 0, 0, 0, 16]),
    "passages": (remove_repeated_passages, "n_removed", [0, 0, 0, 0, 0, 0, 61]),
    "quality": (_judge_quality, "kept", [True, True, True, False, False, False, True]),
    "articles": (_extract_main_text, "n_chars", [*[len(TEXT)] * 3, 0, 0, 0, len(TEXT)]),
}


@pytest.fixture(scope="module")
def outcomes(spark):
    def run_operator(operator, output_column):
        docs = make_documents_df(spark, ROWS).coalesce(1)
        extra_columns = {
            name: F.lit("theirs") for name in (*COLLIDING_COLUMNS, output_column)
        } | {
            "place": F.monotonically_increasing_id(),
            "url": F.concat(
                F.lit("https://casino.example/"), F.length("text").cast("string")
            ),
            "html": F.concat(F.lit("<article>"), "text"),
        }
        input_df = spark.createDataFrame(docs.withColumns(extra_columns).toArrow())
        return sorted(
            operator(input_df).toArrow().to_pylist(), key=lambda row: row["place"]
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_operator, *case[:2]) for name, case in CASES.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_operator_preserves_rows_and_passthrough_columns(outcomes, name):
    _, output_column, expected = CASES[name]
    rows = outcomes[name].result()
    assert [row["doc_id"] for row in rows] == [doc_id for doc_id, _ in ROWS]
    assert [row[output_column] for row in rows] == expected
    assert {row[column] for row in rows for column in COLLIDING_COLUMNS} == {"theirs"}
