"""Test likelihood-ratio quality scoring against its formula and on unlabelled documents."""

import itertools
import math
from collections import Counter

import pytest

from feedweir.llm.quality import (
    QualityModel,
    QualityRules,
    fit_quality_model,
    evaluate_quality,
    select_trusted_documents,
)
from tests.helpers import make_df, collect_tuples
from tests.llm.corpora import (
    TABLE_SCHEMAS,
    make_documents_df,
    generate_text,
    add_caps_and_exclamations,
)


def grams(text):
    words = text.split()
    return [*words, *zip(words, words[1:])]


def test_score_is_mean_ngram_log_ratio(spark):
    raw_texts = ["a b a b c", "a b x", "x x x x y", "z"]
    trusted_texts = ["a b a b c", "a b a"]
    raw_counts, trusted_counts = (
        Counter(sum(map(grams, texts), [])) for texts in (raw_texts, trusted_texts)
    )
    trusted_fraction = trusted_counts.total() / raw_counts.total()

    def compute_expected_score(text):
        ratios = [
            (trusted_counts[ngram] + 2) / (trusted_fraction * raw_counts[ngram] + 2)
            for ngram in grams(text)
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    model = fit_quality_model(
        make_documents_df(spark, raw_texts),
        make_documents_df(spark, trusted_texts),
        smoothing=2,
    )
    scored_df = evaluate_quality(
        make_documents_df(spark, raw_texts),
        model,
        QualityRules(min_words=2, min_score=0),
    )
    assert collect_tuples(scored_df, "doc_id", "score", "kept") == [
        (doc_id, pytest.approx(compute_expected_score(text), abs=1e-3), doc_id == 0)
        for doc_id, text in enumerate(raw_texts)
    ]


def test_keeps_unlabelled_prose_and_rejects_low_quality_text(spark):
    clean_texts = [generate_text(seed, 300) for seed in range(200)]
    noisy_texts = [add_caps_and_exclamations(text) for text in clean_texts[:12]] + [
        text.replace(" ", " | ") for text in clean_texts[:12]
    ]
    raw_df = make_documents_df(spark, clean_texts + noisy_texts)
    scored_df = evaluate_quality(
        raw_df, fit_quality_model(raw_df, make_documents_df(spark, clean_texts[:80]))
    )
    assert collect_tuples(scored_df, "doc_id", "kept") == [
        (doc_id, doc_id < 200) for doc_id in range(224)
    ]


def test_only_base_rules_apply_without_trusted_documents(spark):
    raw_df = make_documents_df(
        spark,
        [
            add_caps_and_exclamations(generate_text(1, 50)),
            generate_text(2, 19),
            "ka lo " * 30,
        ],
    )
    scored_df = evaluate_quality(raw_df, fit_quality_model(raw_df, raw_df.limit(0)))
    assert collect_tuples(scored_df, "doc_id", "score", "kept") == [
        (0, 0, True),
        (1, 0, False),
        (2, 0, False),
    ]


def test_counts_repeats_of_at_least_eight_words_including_overlaps(spark):
    def count_repeated_words(words):
        windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
        starts = [
            start for start, window in enumerate(windows) if windows.count(window) > 1
        ]
        return len({start + offset for start in starts for offset in range(8)})

    periodic_sequences = [
        [f"w{position % period}" for position in range(length)]
        for period, length in itertools.product(range(1, 12), range(24))
    ]
    docs = make_documents_df(spark, [" ".join(words) for words in periodic_sequences])
    scored_df = evaluate_quality(docs, QualityModel([0]))
    expected = list(enumerate(map(count_repeated_words, periodic_sequences)))
    assert collect_tuples(scored_df, "doc_id", "n_repeat_words") == expected


@pytest.mark.parametrize("max_broadcast_ids", [0, 10])
def test_selects_each_positively_labelled_document_once(spark, max_broadcast_ids):
    labels_df = make_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (2, None), (None, 1), (9, 1)],
        TABLE_SCHEMAS["labels"],
    )
    trusted_df = select_trusted_documents(
        make_documents_df(spark, list("abcd")), labels_df, max_broadcast_ids
    )
    assert collect_tuples(trusted_df) == [(0, "a")]
