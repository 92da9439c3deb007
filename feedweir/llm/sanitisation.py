"""Removing personal data and the terms that give it away, with built-in functions only.

Blanking an address is of little use if the name beside it stays. Following Sánchez and Batet,
"C-sanitized: a privacy model for document redaction and sanitization" (2016), the disclosure of an
entity c by a term t is the share of c's information that t carries, over all distinct texts:

    PMI(c; t) / IC(c)  =  log(p(c, t) / (p(c) p(t))) / -log p(c)

It is 1 if the term never appears without the entity, and 0 if the two are independent.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.llm.expressions import (
    prefix_scan,
    sorted_contains,
    unused_column_name,
    with_struct_fields,
)
from feedweir.llm.identifiers import (
    IDENTIFIERS,
    EntityKind,
    find_matches,
    find_mentions,
)
from feedweir.llm.joins import add_lookup_column, inner_join
from feedweir.workspace import materialize

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class RedactionPolicy:
    """Entity kinds to protect and disclosure thresholds for related terms.

    A term co-occurs with an entity if it appears anywhere in a text that mentions the entity. They
    must co-occur in at least `min_contexts` distinct texts, so that coincidences and exact
    duplicates of one page are not enough. A term with a disclosure of at least `generalise_from` is
    replaced by its class (`[name]`, `[number]` or `[word]`). At `remove_from` or above it is
    replaced by `[redacted]`, which also hides the class.
    """

    kinds: Sequence[EntityKind] = IDENTIFIERS
    min_contexts: int = 3
    generalise_from: float = 0.8
    remove_from: float = 0.95


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _find_all_mentions(policy: RedactionPolicy) -> Column:
    return F.concat(*(find_mentions(F.col("text"), kind) for kind in policy.kinds))


def _explode_entities(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return `row_key, text_key, entity` for each distinct entity mentioned in each row."""
    entities = F.transform(
        _find_all_mentions(policy),
        lambda mention: F.xxhash64(mention.kind, F.lower(mention.value)),
    )
    keyed = docs.select(
        _row_key().alias("row_key"), F.xxhash64("text").alias("text_key"), "text"
    )
    return keyed.withColumn("entity", F.explode(F.array_distinct(entities))).drop(
        "text"
    )


def _group_cooccurring_entities(
    doc_entities: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return `circle, with_entity, text_key` for entities found in at least `min_contexts` texts.

    Entities that occur in exactly the same texts are disclosed by the same terms. They share one
    group key, `circle`, to avoid joining every word of a directory page with every address on it.
    """
    entity_texts = materialize(doc_entities.select("entity", "text_key").distinct())
    digest = F.struct(F.bit_xor("text_key"), F.bit_xor(F.xxhash64("text_key")))
    entities = entity_texts.groupBy("entity").agg(
        F.count("*").alias("with_entity"), F.xxhash64(digest).alias("circle")
    )
    groups = entities.filter(F.col("with_entity") >= policy.min_contexts)
    groups = groups.groupBy("circle", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return materialize(entity_texts.join(materialize(groups), "entity").drop("entity"))


def _deduplicate_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return distinct `text_key, text` rows and their count. Only duplicated texts are shuffled."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    key_counts = materialize(texts.groupBy("text_key").count())
    duplicate_keys = key_counts.filter(F.col("count") > 1)
    unique = add_lookup_column(
        texts, F.col("text_key"), duplicate_keys, "copies"
    ).filter(F.isnull("copies"))
    deduplicated = inner_join(
        texts, duplicate_keys.select("text_key"), "text_key"
    ).distinct()
    return unique.drop("copies").unionByName(deduplicated), key_counts.count()


def _find_disclosing_terms(
    docs: DataFrame, entity_groups: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return `circle, term, disclosure` for terms at or above the `generalise_from` threshold."""
    texts, n_texts = _deduplicate_texts(docs)
    term = F.explode(F.array_distinct(_extract_terms(F.col("text")))).alias("term")
    doc_freqs = texts.select(term).groupBy("term").agg(F.count("*").alias("with_term"))
    doc_freqs = materialize(doc_freqs.filter(F.col("with_term") >= policy.min_contexts))

    # A term whose document frequency exceeds this bound cannot reach the threshold, even if it
    # occurs in all of the entity's texts. Add 1 to allow for rounding error.
    information_content = F.log(F.lit(n_texts) / F.col("with_entity"))
    max_freq = (
        F.col("with_entity") * F.exp((1 - policy.generalise_from) * information_content)
        + 1
    )
    max_freqs = materialize(
        entity_groups.groupBy("text_key").agg(F.max(max_freq).alias("ceiling"))
    )
    candidates = inner_join(texts, max_freqs, "text_key").select(
        "text_key", "ceiling", term
    )
    candidates = candidates.join(doc_freqs, "term").filter(
        F.col("with_term") <= F.col("ceiling")
    )
    pairs = candidates.join(entity_groups, "text_key").filter(
        F.col("with_term") <= max_freq
    )
    cooccurrences = pairs.groupBy("circle", "with_entity", "term", "with_term").agg(
        F.count("*").alias("with_both")
    )
    cooccurrences = cooccurrences.filter(F.col("with_both") >= policy.min_contexts)

    conditional_surprisal = F.log(F.col("with_term") / F.col("with_both"))
    disclosure = (1 - F.try_divide(conditional_surprisal, information_content)).alias(
        "disclosure"
    )
    scored_terms = cooccurrences.select("circle", "term", disclosure)
    return materialize(
        scored_terms.filter(F.col("disclosure") >= policy.generalise_from)
    )


def _build_span(kind: Column, match: Column, label: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        match.start.alias("start"),
        match.end.alias("end"),
        F.concat(F.lit("["), label, F.lit("]")).alias("replacement"),
    )


def _find_term_spans(text: Column, risky_terms: Column, mentions: Column) -> Column:
    """Return the spans of `risky_terms`, excluding those fully covered by entity mentions."""

    def build_term_span(match: Column) -> Column:
        label = (
            F.when(
                sorted_contains(risky_terms.removed, F.lower(match.value)), "redacted"
            )
            .when(match.value.rlike(r"\p{N}"), "number")
            .when(match.value.rlike(r"^\p{Lu}"), "name")
            .otherwise("word")
        )
        return _build_span(F.lit(TERM_KIND), match, label)

    def find_uncovered_spans(covered: Column) -> Column:
        def needs_redaction(match: Column) -> Column:
            return sorted_contains(risky_terms.terms, F.lower(match.value)) & F.exists(
                get_positions(match),
                lambda position: ~sorted_contains(covered, position),
            )

        return F.transform(
            F.filter(find_matches(text, _TERM_PATTERN), needs_redaction),
            build_term_span,
        )

    def get_positions(match: Column) -> Column:
        return F.slice(F.sequence(match.start, match.end), 1, match.end - match.start)

    covered = F.sort_array(F.flatten(F.transform(mentions, get_positions)))
    return F.when(
        risky_terms.isNotNull(), let(covered, find_uncovered_spans)
    ).otherwise(F.array())


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text`, skipping spans fully contained in an earlier one."""

    def rebuild_text(context: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.concat_ws("", F.slice(context.chars, start + 1, length))

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(context.reach, i - 1))
            return F.when(
                span.end > prev_end,
                F.concat(slice_text(prev_end, span.start), span.replacement),
            )

        tail = slice_text(F.element_at(context.reach, -1), F.size(context.chars))
        return F.concat_ws("", F.transform(context.spans, build_segment), tail)

    def build_context(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans.end, F.greatest).alias("reach")
        return F.struct(
            sorted_spans.alias("spans"), max_ends, F.split(text, "").alias("chars")
        )

    keyed = F.transform(
        spans, lambda span: F.struct(span.start, -span.end, span.alias("span"))
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        let(let(F.sort_array(keyed).span, build_context), rebuild_text)
    )


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace personal data in `text`, and add the `spans` of `kind, start, end, replacement`.

    Spans count code points of the original text. The mentions of protected entities come first, by
    kind and start. Spans of kind `term` follow: wherever a document that mentions an entity has a
    term that discloses it. A document that mentions none is left alone.

    Null and empty texts stay as they are and have no spans; long ones are read whole. Every row is
    returned, also with a null id. Rows with equal texts are one piece of evidence, whatever their
    ids, and get the same result. No rows give no rows.
    """
    doc_entities = materialize(_explode_entities(docs, policy))
    entity_groups = _group_cooccurring_entities(doc_entities, policy)
    disclosures = _find_disclosing_terms(docs, entity_groups, policy)
    redacted_term = F.when(F.col("disclosure") >= policy.remove_from, F.col("term"))
    # A directory page has about as many risky terms as words, so sort them for fast lookup.
    risky_terms = F.struct(
        F.sort_array(F.collect_set("term")).alias("terms"),
        F.sort_array(F.collect_set(redacted_term)).alias("removed"),
    )
    text_terms = entity_groups.join(disclosures, "circle")
    terms_by_text = materialize(
        text_terms.groupBy("text_key").agg(risky_terms.alias("risky"))
    )
    row_keys = doc_entities.select("row_key", "text_key").distinct()
    terms_by_row = materialize(
        row_keys.join(terms_by_text, "text_key").select("row_key", "risky")
    )

    terms_col = unused_column_name(docs, "risky")
    text = F.col("text")
    spans_expr = let(
        F.transform(
            _find_all_mentions(policy),
            lambda match: _build_span(match.kind, match, match.kind),
        ),
        lambda mentions: F.concat(
            mentions, _find_term_spans(text, F.col(terms_col), mentions)
        ),
    )
    result = let(
        spans_expr,
        lambda spans: F.struct(
            _replace_spans(text, spans).alias("text"), spans.alias("spans")
        ),
    )
    return with_struct_fields(
        add_lookup_column(docs, _row_key(), terms_by_row, terms_col), result
    ).drop(terms_col)
