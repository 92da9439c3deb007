"""Near-duplicate detection: candidates from an LSH forest are verified on full shingle sets.

The resulting groups match an all-pairs comparison within each region of the forest, without
generating all of those pairs:

1. Documents with identical shingle sets are linked by digest, and only one is added to the forest.
2. Each document is compared with the pivot of its regions.
3. Neighbours in sort order are compared, unless both are already linked to the same pivot.
4. In regions that still span several groups, shingle counts prune the documents that overlap too
   little with other groups. The rest are matched against the region, block by block.
"""

import functools

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweir.llm import lsh_forest, shingles
from feedweir.llm.expressions import unused_column_name
from feedweir.llm.joins import add_lookup_column, inner_join
from feedweir.llm.shingles import Similarity
from feedweir.llm.workers import map_batches
from feedweir.operators.components import connected_components
from feedweir.operators.ordered import first_per_key, with_group_min
from feedweir.workspace import materialize

_LINKS_SCHEMA = "doc_id long, other_id long"


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    # Pivots can skew `other_id`. Joining on it last makes its partition large enough to be split.
    pairs_with_text = pairs.join(texts, "doc_id").join(
        texts.toDF("other_id", "other_text"), "other_id"
    )
    verify_fn = functools.partial(shingles.confirm_batches, similarity=similarity)
    return materialize(map_batches(pairs_with_text, verify_fn, _LINKS_SCHEMA))


def _with_label(
    df: DataFrame, labels: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Add `label_col` by looking up `key_col` in the two-column `labels`, defaulting to the key."""
    return df.join(labels.toDF(key_col, label_col), key_col, "left").withColumn(
        label_col, F.coalesce(label_col, key_col)
    )


def _filter_unlinked_pairs(pairs: DataFrame, pivot_links: DataFrame) -> DataFrame:
    with_pivots = _with_label(
        _with_label(pairs, pivot_links, "doc_id", "pivot"),
        pivot_links,
        "other_id",
        "other_pivot",
    )
    return with_pivots.filter(F.col("pivot") != F.col("other_pivot")).select(
        "doc_id", "other_id"
    )


def _filter_multi_component_regions(members: DataFrame) -> DataFrame:
    """Keep members of regions with multiple components, adding the region's `smallest` set size."""
    regions = members.groupBy("root").agg(
        F.min("n_shingles").alias("smallest"),
        (F.min("component") != F.max("component")).alias("mixed"),
    )
    return members.join(materialize(regions.filter("mixed").drop("mixed")), "root")


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep members that share enough shingles with other components to be a possible match."""
    shingle_sets = map_batches(
        texts,
        functools.partial(shingles.list_batches, similarity=similarity),
        "doc_id long, component long, shingles array<long>",
    )
    doc_shingles = shingle_sets.select(
        "doc_id", "component", F.explode("shingles").alias("shingle")
    )
    shingle_flags = doc_shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("common")
    )
    shared_shingles = materialize(shingle_flags.filter("common").select("shingle"))
    overlap_counts = materialize(
        inner_join(doc_shingles, shared_shingles, "shingle").groupBy("doc_id").count()
    )
    max_overlap = F.least("count", "n_shingles")
    can_match = similarity.links(
        max_overlap, F.col("n_shingles"), F.greatest(max_overlap, "smallest")
    )
    return (
        members.join(overlap_counts, "doc_id")
        .filter(can_match)
        .drop("count", "smallest")
    )


def _blocks(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each region's members and queries into blocks, replicated per block pair.

    Queries are the members outside the region's largest component.
    """
    component_stats = members.groupBy("root", "component").agg(
        F.sum("n_shingles").alias("weight"),
        F.bit_xor(F.xxhash64("doc_id")).alias("roster"),
    )
    regions = component_stats.groupBy("root").agg(
        F.bit_xor("roster").alias("roster"),
        F.max_by("component", F.struct("weight", "component")).alias("main"),
        F.ceil(F.sum("weight") / block_shingles).alias("member_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "query_blocks"
        ),
    )
    # Deduplicate regions, since the same documents often form a region in several trees.
    regions = first_per_key(
        regions.filter(F.col("query_blocks") > 0), ["roster"], ["root"]
    )
    region_members = members.join(materialize(regions), "root")

    def assign_blocks(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.select(
            "root",
            "doc_id",
            F.lit(side == "query").alias("is_query"),
            F.pmod(F.xxhash64("doc_id"), F.col(f"{side}_blocks")).alias(
                f"{side}_block"
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    queries = region_members.filter(F.col("component") != F.col("main"))
    return assign_blocks(region_members, "member", "query").unionByName(
        assign_blocks(queries, "query", "member")
    )


def _find_remaining_links(
    forest: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    block_shingles: int,
) -> DataFrame:
    """Find links between components that share a region.

    Two-document regions are skipped because they have already been compared.
    """
    members = forest.filter(F.col("region_size") > 2).select(
        "root", "doc_id", "n_shingles"
    )
    members = materialize(_with_label(members, components, "doc_id", "component"))
    members = materialize(_filter_multi_component_regions(members))
    unresolved_docs = materialize(members.select("doc_id", "component").distinct())
    texts = materialize(
        inner_join(texts, unresolved_docs, "doc_id").select(
            "doc_id", "component", "text"
        )
    )
    blocks = _blocks(
        materialize(_filter_by_shingle_overlap(members, texts, similarity)),
        block_shingles,
    )

    def find_links(block: pa.Table) -> pa.Table:
        return shingles.find_links_in_block(block, similarity)

    block_pairs = blocks.join(texts, "doc_id").groupBy(
        "root", "member_block", "query_block"
    )
    return materialize(block_pairs.applyInArrow(find_links, _LINKS_SCHEMA))


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    leaf_size: int = 32,
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Group near-duplicates and return `doc_id, n_shingles, component_id, kept` for each row.

    `component_id` is the lowest id in the connected component, and the document with that id is
    kept. `leaf_size` and `block_shingles` limit the work per task and don't affect the result.

    Null and blank texts have an empty shingle set and no links; long texts are shingled in full.
    Rows with a null id also have no links and are kept with a null component. Rows with the same id
    belong to the same component. Other columns are ignored. Empty input produces empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketch_fn = functools.partial(shingles.sketch_batches, similarity=similarity)
    sketches = materialize(map_batches(docs, sketch_fn, shingles.SKETCHES_SCHEMA))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_links = with_group_min(
        valid_sketches.select("doc_id", "digest"), "digest", "doc_id", "other_id"
    )
    unique_sketches = materialize(first_per_key(valid_sketches, ["digest"], ["doc_id"]))

    forest = lsh_forest.build_forest(unique_sketches, leaf_size)
    candidate_ids = materialize(forest.select("doc_id").distinct())
    texts = materialize(inner_join(docs, candidate_ids, "doc_id").distinct())
    pivot_candidates = materialize(lsh_forest.find_pivot_candidates(forest, similarity))
    pivot_links = _verify_candidate_pairs(pivot_candidates, texts, similarity)
    neighbour_candidates = _filter_unlinked_pairs(
        lsh_forest.find_neighbour_candidates(forest, similarity), pivot_links
    )
    neighbour_links = _verify_candidate_pairs(neighbour_candidates, texts, similarity)
    components = connected_components(
        exact_links.drop("digest").union(pivot_links).union(neighbour_links)
    )

    remaining_links = _find_remaining_links(
        forest, components, texts, similarity, block_shingles
    )
    if not remaining_links.isEmpty():
        components = connected_components(components.union(remaining_links))
    shingle_counts = sketches.select("doc_id", "n_shingles")
    groups = _with_label(shingle_counts, components, "doc_id", "component_id")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` keeps, with all their columns.

    If several rows share a kept id, the one whose text sorts last is retained. The other columns
    break ties, so the result is deterministic across task retries.
    """
    by_id = (
        find_near_duplicate_groups(docs, similarity)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
    )
    keep_flags = by_id.agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    keep_flags = materialize(
        keep_flags.filter(~F.col("kept") | (F.col("rows") > 1)).drop("rows")
    )

    kept_col = unused_column_name(docs, "kept")
    rank_col = unused_column_name(docs, "rank")
    flagged = add_lookup_column(docs, F.col("doc_id"), keep_flags, kept_col)
    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    id_window = Window.partitionBy("doc_id").orderBy(F.desc("text"), tiebreaker)
    ranked_duplicates = flagged.filter(F.col(kept_col)).withColumn(
        rank_col, F.row_number().over(id_window)
    )
    deduplicated = ranked_duplicates.filter(F.col(rank_col) == 1).drop(rank_col)
    return flagged.filter(F.col(kept_col).isNull()).union(deduplicated).drop(kept_col)
