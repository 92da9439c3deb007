"""Boilerplate line removal by template mining, using only built-in Spark functions.

The parse tree follows He et al., "Drain: An Online Log Parsing Approach with Fixed Depth Tree"
(2017): a line is routed to a leaf by its token count and leading tokens, and tokens containing a
digit are masked up front. Within a leaf, aggregate counts replace online merging, so the result is
order-independent: a token is constant if enough of the leaf's lines have it at the same position.

This finds each leaf's dominant templates. The remaining lines are clustered using absolute counts
only, so a template is found regardless of its share of the leaf.

As a corpus grows, more unrelated prose lands in the same leaf. Lines are therefore shuffled as hash
keys, the text of each distinct line is fetched once, and a small leaf is counted in one task without
shuffling its tokens. A large leaf is never sent to a single task: every step on it is either a count
with map-side aggregation or a join of materialized tables in which Spark handles skewed keys.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweir.functions.binding import evaluate_once, let
from feedweir.llm.expressions import (
    unused_column_name,
    with_struct_fields,
    split_on_whitespace,
)
from feedweir.llm.joins import add_lookup_column, inner_join, inner_join_deduplicated
from feedweir.workspace import materialize, materialize_compacted

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateTree:
    """Settings for generalising lines into templates and detecting recurring templates.

    A template is recurring if it appears in `min_documents` distinct texts; exact duplicates count
    once. A token is constant if at least that many of the leaf's lines, and a `min_share` fraction
    of them, have it at the same position. A line is generalised only if at least a `similarity`
    fraction of its non-leading tokens are constant.

    Lines left without a recurring template are clustered regardless of `min_share`: two lines are
    grouped if a `similarity` fraction of their non-leading tokens match and occur in `min_documents`
    lines. Any other line is its own template, with digit tokens masked if it also contains a word.

    A leaf is small if its distinct lines have at most `task_tokens` tokens in total. This limits
    the work per task and doesn't affect the result.
    """

    leading_tokens: int = 2
    min_documents: int = 5
    min_share: float = 0.2
    similarity: float = 0.5
    task_tokens: int = 1 << 18


def _mask_token(token: Column) -> Column:
    return F.when(token.rlike("[0-9]"), WILDCARD).otherwise(token)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return `doc_id, text_key, line_no, line, line_key` for every non-blank line."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    numbered_lines = F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    lines = texts.select("doc_id", "text_key", numbered_lines)
    return lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "line_key", F.xxhash64("line")
    )


def _filter_frequent_leaves(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep lines in leaves of `min_documents` or more lines; replace `line` with `leaf, length`."""

    def compute_leaf(tokens: Column) -> Column:
        length = F.size(tokens)
        prefix = F.transform(F.slice(tokens, 1, tree.leading_tokens), _mask_token)
        return F.struct(
            F.xxhash64(length, prefix).alias("leaf"), length.alias("length")
        )

    with_leaf = materialize(
        with_struct_fields(
            lines, let(split_on_whitespace(F.col("line")), compute_leaf)
        ).drop("line")
    )
    frequent_leaves = (
        with_leaf.groupBy("leaf").count().filter(F.col("count") >= tree.min_documents)
    )
    return materialize_compacted(
        inner_join(
            with_leaf, materialize_compacted(frequent_leaves.select("leaf")), "leaf"
        )
    )


def _deduplicate_lines(
    lines: DataFrame, candidates: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return `line_key, line, leaf, length, texts, in_large_leaf` per distinct candidate line."""
    text_count = F.count_distinct("text_key").alias("texts")
    line_counts = materialize_compacted(
        candidates.groupBy("leaf", "length", "line_key").agg(text_count)
    )
    leaves = line_counts.groupBy("leaf").agg(
        (F.sum("length") > tree.task_tokens).alias("large")
    )
    flagged = add_lookup_column(
        line_counts,
        F.col("leaf"),
        materialize_compacted(leaves.filter("large")),
        "in_large_leaf",
    )
    flagged = flagged.fillna(False, "in_large_leaf")
    return materialize_compacted(
        inner_join_deduplicated(lines.select("line_key", "line"), flagged, "line_key")
    )


def _line_shape(tokens: Column) -> Column:
    """Return the line with digit tokens masked. Wordless lines are numeric data and stay unmasked."""
    masked = F.transform(tokens, _mask_token)
    has_word = F.exists(tokens, lambda token: _mask_token(token).rlike(r"\p{L}"))
    return F.array_join(F.when(has_word, masked).otherwise(tokens), " ")


def _has_enough_constants(
    constants: Column, length: Column, tree: TemplateTree
) -> Column:
    """Check that the non-leading `constants` meet the similarity threshold for `length` tokens."""
    suffix_length = length - tree.leading_tokens
    return (suffix_length > 0) & (F.size(constants) >= tree.similarity * suffix_length)


def _build_template(tokens: Column, min_share: float, tree: TemplateTree) -> Column:
    """Build a template from ordered `token, support` structs; null if too few are constant."""
    # All lines in a leaf share their first token, so its support equals the leaf size.
    min_support = F.greatest(F.lit(tree.min_documents), min_share * tokens[0].support)

    def is_constant(field: Column) -> Column:
        return (F.zeroifnull(field.support) >= min_support) & (
            _mask_token(field.token) != WILDCARD
        )

    suffix = F.slice(tokens, tree.leading_tokens + 1, F.size(tokens))
    is_similar = _has_enough_constants(
        F.filter(suffix, is_constant), F.size(tokens), tree
    )
    template_tokens = F.transform(
        tokens,
        lambda field: F.when(is_constant(field), field.token).otherwise(WILDCARD),
    )
    return F.when(is_similar, F.array_join(template_tokens, " "))


def _find_frequent_positions(
    distinct_lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return `line_key, frequent` for lines with enough frequent tokens to form a template.

    `frequent` is an array of `place, support` structs.
    """
    group_cols = ["leaf", "line_key", "length"]
    is_frequent = F.col("support") >= tree.min_documents

    def explode_fields(lines: DataFrame) -> DataFrame:
        tokens = F.posexplode(split_on_whitespace(F.col("line"))).alias(
            "place", "token"
        )
        field_hash = F.xxhash64("leaf", "place", _mask_token(F.col("token")))
        return lines.select(*group_cols, "texts", tokens).withColumn(
            "field", field_hash
        )

    def aggregate_by_line(df: DataFrame) -> DataFrame:
        positions = F.collect_list(F.struct("place", "support")).alias("frequent")
        return df.groupBy(*group_cols).agg(positions)

    small_leaf_fields = explode_fields(
        distinct_lines.filter(~F.col("in_large_leaf")).repartition("leaf")
    )
    small_leaf_fields = small_leaf_fields.withColumn(
        "support", F.sum("texts").over(Window.partitionBy("field", "leaf"))
    )
    large_leaf_fields = explode_fields(distinct_lines.filter("in_large_leaf"))
    support_counts = large_leaf_fields.groupBy("field").agg(
        F.sum("texts").alias("support")
    )
    large_leaf_fields = inner_join(
        large_leaf_fields,
        materialize_compacted(support_counts.filter(is_frequent)),
        "field",
    )

    lines = aggregate_by_line(small_leaf_fields.filter(is_frequent)).union(
        aggregate_by_line(large_leaf_fields)
    )
    suffix = F.filter("frequent", lambda field: field.place >= tree.leading_tokens)
    return lines.filter(_has_enough_constants(suffix, F.col("length"), tree)).select(
        "line_key", "frequent"
    )


def _assign_shapes(distinct_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Compute each line's `shape_key`, plus its `shape` and `dominant` template if `may_cluster`."""
    frequent = F.coalesce(
        "frequent", F.array().cast("array<struct<place: int, support: long>>")
    )
    infrequent = F.transform(
        F.array_except(F.sequence(F.lit(0), F.col("length") - 1), frequent.place),
        lambda position: F.struct(
            position.alias("place"), F.lit(0).cast("long").alias("support")
        ),
    )
    positions = F.when(
        F.size(frequent) > 0, F.sort_array(F.concat(frequent, infrequent))
    ).otherwise(infrequent)
    tokens = F.arrays_zip(
        split_on_whitespace(F.col("line")).alias("token"),
        positions.support.alias("support"),
    )
    frequent_by_line = materialize_compacted(
        _find_frequent_positions(distinct_lines, tree)
    )
    parsed = evaluate_once(
        add_lookup_column(
            distinct_lines, F.col("line_key"), frequent_by_line, "frequent"
        ),
        tokens=tokens,
    )
    parsed = evaluate_once(
        parsed,
        shape=_line_shape(F.col("tokens.token")),
        may_cluster=_build_template(F.col("tokens"), 0.0, tree).isNotNull(),
    )
    may_cluster = F.col("may_cluster")
    return parsed.select(
        "leaf",
        "in_large_leaf",
        "line_key",
        "texts",
        F.when(
            may_cluster, _build_template(F.col("tokens"), tree.min_share, tree)
        ).alias("dominant"),
        "may_cluster",
        F.xxhash64("shape").alias("shape_key"),
        F.when(may_cluster, F.col("shape")).alias("shape"),
    )


def _with_frequent_fields(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Keep shapes with enough `fields` frequent in their cluster, listed longest phrase first."""
    group_cols = ["cluster", "shape_key", "texts", "length", "in_large_leaf"]

    def explode_fields(df: DataFrame) -> DataFrame:
        return df.select(*group_cols, F.explode("fields").alias("field"))

    def compute_support(df: DataFrame) -> DataFrame:
        support_counts = df.groupBy("cluster", "field").agg(
            F.sum("texts").alias("support"), F.bit_xor("shape_key").alias("holders")
        )
        support_counts = support_counts.filter(F.col("support") >= tree.min_documents)
        # A phrase is a set of fields that occur in exactly the same lines.
        phrases = support_counts.groupBy("cluster", "holders", "support").agg(
            F.collect_list("field").alias("fields"), F.count("*").alias("phrase")
        )
        return phrases.select(
            "cluster", "phrase", "support", F.explode("fields").alias("field")
        )

    def aggregate_by_shape(df: DataFrame) -> DataFrame:
        ranked_fields = F.sort_array(
            F.collect_list(F.struct("phrase", "support", "field")), asc=False
        )
        weight = F.sum("support").alias("weight")
        return df.groupBy(*group_cols).agg(ranked_fields.field.alias("fields"), weight)

    field_window = Window.partitionBy("field", "cluster")
    phrase_window = Window.partitionBy("shape_key", "holders", "support", "cluster")
    small_leaf_fields = explode_fields(
        shapes.filter(~F.col("in_large_leaf")).repartition("cluster")
    ).select(
        "*",
        F.sum("texts").over(field_window).alias("support"),
        F.bit_xor("shape_key").over(field_window).alias("holders"),
    )
    small_leaf_fields = small_leaf_fields.filter(F.col("support") >= tree.min_documents)
    small_leaf_fields = small_leaf_fields.withColumn(
        "phrase", F.count("*").over(phrase_window)
    )
    large_leaf_fields = explode_fields(shapes.filter("in_large_leaf"))
    large_leaf_fields = large_leaf_fields.join(
        materialize_compacted(compute_support(large_leaf_fields)), ["cluster", "field"]
    )

    aggregated = aggregate_by_shape(small_leaf_fields).union(
        aggregate_by_shape(large_leaf_fields)
    )
    return materialize_compacted(
        aggregated.filter(_has_enough_constants(F.col("fields"), F.col("length"), tree))
    )


def _split_clusters(shapes: DataFrame, tree: TemplateTree) -> Iterator[DataFrame]:
    """Split clusters iteratively, yielding one `shape_key, cluster` DataFrame per level.

    A cluster keeps the lines similar to its representative line, if there are enough of them. Every
    other line is reassigned by its longest phrase that the representative lacks. Phrases take
    priority over more frequent single tokens, which may be values shared by several templates.
    """
    while not (shapes := _with_frequent_fields(shapes, tree)).isEmpty():
        representative = F.max_by("fields", F.struct("weight", "shape_key")).alias(
            "typical"
        )
        compared = shapes.join(
            materialize_compacted(shapes.groupBy("cluster").agg(representative)),
            "cluster",
        )
        is_similar = _has_enough_constants(
            F.array_intersect("fields", "typical"), F.col("length"), tree
        )
        split_field = F.get(F.array_except("fields", "typical"), 0)
        compared = compared.withColumns({"alike": is_similar, "turn": split_field})
        compared = materialize_compacted(compared.drop("typical"))
        cluster_sizes = (
            compared.filter("alike")
            .groupBy("cluster")
            .agg(F.sum("texts").alias("members"))
        )
        compared = compared.join(
            materialize_compacted(cluster_sizes), "cluster", "left"
        )
        is_assigned = F.col("alike") & (F.zeroifnull("members") >= tree.min_documents)
        yield compared.filter(is_assigned).select("shape_key", "cluster")

        to_reassign = compared.filter(~is_assigned & F.col("turn").isNotNull())
        shapes = materialize_compacted(
            to_reassign.withColumn("cluster", F.xxhash64("cluster", "turn"))
        )


def _cluster_shapes(shapes: DataFrame, tree: TemplateTree) -> DataFrame:
    """Cluster the distinct `shapes` and return `shape_key, cluster`, omitting unassigned shapes."""

    def hash_field(token: Column, position: Column) -> Column:
        is_eligible = (position >= tree.leading_tokens) & (
            _mask_token(token) != WILDCARD
        )
        return F.when(is_eligible, F.xxhash64(position, token))

    tokens = F.split("shape", " ")
    fields = F.array_compact(F.transform(tokens, hash_field))
    unassigned = shapes.withColumns({"length": F.size(tokens), "fields": fields}).drop(
        "shape"
    )
    unassigned = materialize_compacted(unassigned).withColumn("cluster", F.col("leaf"))
    assignments = unassigned.select("shape_key", "cluster").limit(0)
    # Clustered lines may have sent others down the wrong split, so retry their leaf without them.
    while levels := list(_split_clusters(unassigned, tree)):
        new_assignments = materialize_compacted(
            functools.reduce(DataFrame.union, levels)
        )
        if new_assignments.isEmpty():
            break
        assignments = assignments.union(new_assignments)
        changed_leaves = (
            unassigned.join(new_assignments, "shape_key", "left_semi")
            .select("leaf")
            .distinct()
        )
        unassigned = unassigned.join(
            materialize_compacted(changed_leaves), "leaf", "left_semi"
        )
        unassigned = materialize_compacted(
            unassigned.join(new_assignments, "shape_key", "left_anti")
        )
    return assignments


def _build_cluster_templates(members: DataFrame) -> DataFrame:
    """Return `cluster, common`: each cluster's template, with wildcards where its shapes differ."""
    fields = members.select(
        "cluster", F.posexplode(F.split("shape", " ")).alias("place", "token")
    )
    common_token = F.when(F.min("token") == F.max("token"), F.min("token")).otherwise(
        WILDCARD
    )
    positions = fields.groupBy("cluster", "place").agg(common_token.alias("token"))
    tokens = F.sort_array(F.collect_list(F.struct("place", "token"))).token
    return positions.groupBy("cluster").agg(F.array_join(tokens, " ").alias("common"))


def _assign_templates(
    lines: DataFrame, distinct_lines: DataFrame, tree: TemplateTree
) -> tuple[DataFrame, DataFrame]:
    """Return `line_key, template_key` per distinct line, and a `template_key, template` lookup."""
    line_shapes = materialize_compacted(_assign_shapes(distinct_lines, tree))
    line_shapes = line_shapes.withColumn("dominant_key", F.xxhash64("dominant"))
    with_dominant = line_shapes.filter(F.col("dominant").isNotNull())
    occurrences = lines.join(
        with_dominant.select("line_key", "dominant_key"), "line_key"
    )
    doc_counts = occurrences.groupBy("dominant_key").agg(
        F.count_distinct("text_key").alias("n_documents")
    )
    recurring = materialize_compacted(
        doc_counts.filter(F.col("n_documents") >= tree.min_documents)
    )
    matched = with_dominant.join(recurring, "dominant_key", "left_semi")
    unmatched = line_shapes.filter(F.col("dominant").isNull()).unionByName(
        with_dominant.join(recurring, "dominant_key", "left_anti")
    )

    shapes = unmatched.filter("may_cluster").groupBy(
        "leaf", "in_large_leaf", "shape_key", "shape"
    )
    shapes = shapes.agg(F.sum("texts").alias("texts"))
    clusters = _cluster_shapes(shapes, tree)
    unmatched = unmatched.join(clusters, "shape_key", "left")
    unmatched = unmatched.withColumn("template_key", F.coalesce("cluster", "shape_key"))
    assignments = unmatched.select("line_key", "template_key")
    assignments = assignments.union(matched.select("line_key", "dominant_key"))
    cluster_templates = _build_cluster_templates(
        shapes.join(clusters, "shape_key")
    ).toDF("template_key", "template")
    line_templates = distinct_lines.select(
        _line_shape(split_on_whitespace(F.col("line"))).alias("template")
    )
    line_templates = line_templates.union(matched.select("dominant"))
    return (
        assignments,
        cluster_templates.union(
            line_templates.select(F.xxhash64("template"), "template")
        ).distinct(),
    )


def _mine_templates(docs: DataFrame, tree: TemplateTree) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of candidate templates, and a `template_key, template` lookup."""
    lines = _explode_lines(docs)
    candidates = _filter_frequent_leaves(lines, tree)
    assignments, templates = _assign_templates(
        candidates, _deduplicate_lines(lines, candidates, tree), tree
    )
    occurrences = candidates.join(
        materialize_compacted(assignments), "line_key"
    ).select("doc_id", "text_key", "line_no", "template_key")
    return materialize_compacted(occurrences), templates


def _filter_recurring(occurrences: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return `template_key, n_documents, first_text` for each recurring template."""
    texts = occurrences.groupBy("template_key", "text_key").agg(
        F.min("doc_id").alias("doc_id")
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_key")
    doc_counts = texts.groupBy("template_key").agg(
        F.count("*").alias("n_documents"),
        F.min_by("text_key", sort_key).alias("first_text"),
    )
    return doc_counts.filter(F.col("n_documents") >= tree.min_documents)


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return `template, n_documents` as a preview of what `drop_template_lines` would remove."""
    occurrences, templates = _mine_templates(docs, tree)
    return templates.join(_filter_recurring(occurrences, tree), "template_key").select(
        "template", "n_documents"
    )


def drop_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines matching recurring templates from `text`, and add `n_lines` and `n_dropped`.

    With `keep_first`, each template is kept in the text with the lowest `doc_id` that contains it,
    so a heavily duplicated article isn't lost entirely. Null ids sort last, and a hash breaks ties.

    Lines are split on `\\n` and never truncated. Blank lines are preserved, as are null and empty
    texts, which have zero lines. Rows with identical texts get identical results and count as one
    document regardless of id. Every row is returned, even if all of its text is removed. Empty
    input produces empty output.
    """
    occurrences, _ = _mine_templates(docs, tree)
    lines_to_drop = occurrences.join(
        materialize_compacted(_filter_recurring(occurrences, tree)), "template_key"
    )
    if keep_first:
        lines_to_drop = lines_to_drop.filter(F.col("text_key") != F.col("first_text"))
    dropped_by_row = lines_to_drop.groupBy(
        F.xxhash64("doc_id", "text_key").alias("row_key")
    )
    dropped_by_row = materialize_compacted(
        dropped_by_row.agg(F.collect_set("line_no").alias("dropped"))
    )

    dropped_col = unused_column_name(docs, "dropped")
    text = F.col("text")
    dropped_indices = F.col(dropped_col)

    def rebuild_text(lines: Column) -> Column:
        # A set difference is linear in the line count, whereas a search per line would be quadratic.
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), dropped_indices
        )
        kept_lines = F.transform(kept_indices, lambda line_no: F.get(lines, line_no))
        return F.struct(
            F.when(dropped_indices.isNull(), text)
            .otherwise(F.array_join(kept_lines, "\n"))
            .alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.zeroifnull(F.array_size(dropped_indices)).cast("long").alias("n_dropped"),
        )

    lines = F.when(text != "", F.split(text, "\n")).otherwise(
        F.array().cast("array<string>")
    )
    annotated = add_lookup_column(
        docs, F.xxhash64("doc_id", F.xxhash64(text)), dropped_by_row, dropped_col
    )
    return with_struct_fields(annotated, let(lines, rebuild_text)).drop(dropped_col)
