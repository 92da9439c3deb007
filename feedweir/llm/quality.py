"""Judging documents by how much they read like trusted ones, with built-in functions only.

Words and pairs of words are hashed into buckets, as in Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). The trusted texts and the raw corpus each give a
multinomial over the buckets. A document's score is its log-likelihood ratio between the two, per
n-gram, and a fixed threshold replaces the resampling.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.llm.expressions import with_struct_fields, split_on_whitespace
from feedweir.llm.joins import inner_join
from feedweir.workspace import materialize

# Weights are whole thousandths of a nat, so that a score doesn't depend on the order of a sum.
_WEIGHT_UNITS = 1000
_REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet to be kept.

    `min_score` is in nats per n-gram. Text like the trusted scores 0 or a little more, so the
    default rejects what is on average a tenth less likely there than in the corpus at large.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_score: float = -0.1


@dataclass(frozen=True)
class QualityModel:
    """The log ratio of each bucket's probabilities, trusted over raw, in thousandths."""

    weights: Sequence[int]

    def score(self, unigrams: Column, bigrams: Column) -> Column:
        """The mean log ratio of a document's hashed n-grams; null if it has none."""
        # The optimiser folds this into one array constant.
        weights = F.split(F.lit(",".join(map(str, self.weights))), ",").cast(
            "array<long>"
        )
        log_ratio = F.aggregate(
            F.concat(unigrams, bigrams),
            F.lit(0).cast("long"),
            lambda total, gram: total
            + F.get(weights, _hash_bucket(gram, len(self.weights))),
        )
        return F.try_divide(
            log_ratio / _WEIGHT_UNITS, F.size(unigrams) + F.size(bigrams)
        )


def _hash_bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(gram, F.lit(buckets).cast("long")).cast("int")


def _hash_unigrams(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _hash_doubled_windows(windows: Column, width: int) -> Column:
    """From the hashes of all windows of `width` words, those of the windows twice as wide."""
    count = F.greatest(F.size(windows) - width, F.lit(0))
    return F.zip_with(
        F.slice(windows, 1, count),
        F.slice(windows, width + 1, count),
        lambda left, right: F.xxhash64(left, right),
    )


def _explode_ngrams(docs: DataFrame) -> DataFrame:
    """One `gram` per word and pair of words, hashed as `_unigrams` and `_doubled` do.

    Array lambdas are interpreted, whereas these generators stay in generated code.
    """
    words = F.col("word")
    pairs = F.arrays_zip(words, F.slice(words, 2, F.size(words)).alias("following"))
    placed = docs.select(split_on_whitespace(F.col("text")).alias("word")).select(
        F.inline(pairs)
    )
    unigram = F.xxhash64("word")
    bigram = F.when(
        F.isnotnull("following"), F.xxhash64(unigram, F.xxhash64("following"))
    )
    return placed.select(F.stack(F.lit(2), unigram, bigram).alias("gram")).dropna()


def _count_ngrams_by_bucket(docs: DataFrame, buckets: int) -> list[int]:
    """Each task counts its own n-grams, and no more than `buckets` rows come back."""
    counts = dict(
        _explode_ngrams(docs)
        .groupBy(_hash_bucket(F.col("gram"), buckets))
        .count()
        .collect()
    )
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_broadcast_ids: int = 2_000_000
) -> DataFrame:
    """The texts of all documents that have a label with `quality` 1.

    Up to `max_broadcast_ids` of their ids are sent to the texts; with more, these texts shuffle.
    """
    texts = docs.select("doc_id", "text")
    good = materialize(labels.filter(F.col("quality") == 1).select("doc_id").distinct())
    if good.count() <= max_broadcast_ids:
        return texts.join(F.broadcast(good), "doc_id", "left_semi")
    return inner_join(texts, good, "doc_id")


def fit_quality_model(
    raw: DataFrame, trusted: DataFrame, buckets: int = 1 << 16, smoothing: float = 10.0
) -> QualityModel:
    """Count every n-gram of every `text` of both tables.

    A bucket's weight compares its trusted count with what the raw corpus predicts, after adding
    `smoothing` to both. Thin evidence thus gives a weight near 0, and no trusted text gives 0.
    """
    raw_counts = _count_ngrams_by_bucket(raw, buckets)
    trusted_counts = _count_ngrams_by_bucket(trusted, buckets)
    share = sum(trusted_counts) / max(sum(raw_counts), 1)
    return QualityModel(
        [
            round(
                _WEIGHT_UNITS
                * math.log((seen + smoothing) / (share * overall + smoothing))
            )
            for seen, overall in zip(trusted_counts, raw_counts)
        ]
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(lines, lambda worded: F.size(worded) - F.size(F.array_distinct(worded)))


def _find_repeated_positions(windows: Column) -> Column:
    """The sorted positions of the hashes that occur more than once."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda window, at: (window.key == F.get(ordered, at - 1).key)
            | (window.key == F.get(ordered, at + 1).key),
        ).start

    placed = F.transform(
        windows, lambda key, at: F.struct(key.alias("key"), at.alias("start"))
    )
    return F.sort_array(let(F.sort_array(placed), beside_an_equal))


def _count_repeated_words(bigrams: Column) -> Column:
    """How many words lie in a window of eight that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        own_words = F.transform(
            starts,
            lambda start, at: F.least(
                F.get(starts, at + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(own_words, F.lit(0), lambda total, words: total + words)

    def count(fours: Column) -> Column:
        # A repeated window repeats its five runs of four words, which spares most texts the sort.
        repeats = F.size(fours) - F.size(F.array_distinct(fours))
        return F.when(repeats < 5, 0).otherwise(
            let(_find_repeated_positions(_hash_doubled_windows(fours, 4)), covered)
        )

    return let(_hash_doubled_windows(bigrams, 2), count)


def _compute_metrics(text: Column, model: QualityModel) -> Column:
    def measure(words: Column, unigrams: Column, bigrams: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(bigrams),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            model.score(unigrams, bigrams).alias("score"),
        )

    return let(
        split_on_whitespace(text),
        lambda words: let(
            _hash_unigrams(words),
            lambda unigrams: let(
                _hash_doubled_windows(unigrams, 1),
                lambda bigrams: measure(words, unigrams, bigrams),
            ),
        ),
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the measures of each whole text, its `score`, `base_failed` and `kept`.

    The measures are `n_words`, `word_chars`, `n_symbols` (any of `#*$%&|<>`), `n_dup_lines` (lines
    with a word that equal an earlier one) and `n_repeat_words`. `base_failed` says that the text is
    too short or too repetitive; `kept` that it is neither and scores at least the minimum.

    Every row is judged alone, so null and repeated ids don't matter. A null or blank text has
    measures of 0 and no score, and is not kept. No rows give no rows.
    """

    def verdict(measures: Column) -> Column:
        failed = (measures.n_words < rules.min_words) | (
            100 * measures.n_repeat_words > rules.max_repeat_percent * measures.n_words
        )
        likely = F.coalesce(measures.score >= rules.min_score, F.lit(False))
        return measures.withField("base_failed", failed).withField(
            "kept", ~failed & likely
        )

    return with_struct_fields(
        docs, let(_compute_metrics(F.coalesce("text", F.lit("")), model), verdict)
    )
