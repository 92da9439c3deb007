"""Candidate pair generation with a DataFrame-based LSH forest over MinHash signatures.

Based on Bawa et al., "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005). Each tree sorts
the documents by its own path of MinHash values. Documents that share the first four values, the
`root`, form a region. A sparse region is a single leaf; a dense one is split on further values until
its leaves are small. Adjacent documents in a sorted leaf have the longest common prefixes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweir.llm.joins import inner_join
from feedweir.llm.shingles import DIGIT_BITS, TAIL_DEPTH, Similarity
from feedweir.workspace import materialize_compacted

_MEMBER_COLUMNS = ("root", "tail", "doc_id", "n_shingles", "region_size")


def _find_leaf_nodes(dense_members: DataFrame, leaf_size: int) -> DataFrame:
    """Return the leaf `node` and density score (`company`) of each distinct path.

    The leaf is the shallowest node with at most `leaf_size` members, or else the deepest node.
    Near-duplicates usually share a path, so a large group has far fewer paths than members.
    """
    paths = dense_members.groupBy("root", "tail", "region_size").agg(
        F.count("*").alias("members")
    )
    prefixes = [
        F.xxhash64(
            "root", F.lit(depth), F.shiftrightunsigned("tail", 64 - DIGIT_BITS * depth)
        )
        for depth in range(1, TAIL_DEPTH + 1)
    ]
    path_nodes = F.posexplode(F.array(*prefixes)).alias("depth", "node")
    nodes = materialize_compacted(paths).select("*", path_nodes)
    node_sizes = materialize_compacted(
        nodes.groupBy("node").agg(F.sum("members").alias("node_size"))
    )
    is_leaf_candidate = (F.col("node_size") <= leaf_size) | (
        F.col("depth") == TAIL_DEPTH - 1
    )
    depth = F.when(is_leaf_candidate, F.col("depth"))
    return (
        nodes.join(node_sizes, "node")
        .groupBy("root", "tail", "region_size")
        .agg(
            *(F.min_by(name, depth).alias(name) for name in ("node", "node_size")),
            (F.col("region_size") + F.sum("node_size")).alias("company"),
        )
        .drop("region_size")
    )


def _assign_leaves(dense_members: DataFrame, leaf_size: int) -> DataFrame:
    """Assign each member to its leaf node, salting oversized nodes of identical paths."""
    with_node = dense_members.join(
        materialize_compacted(_find_leaf_nodes(dense_members, leaf_size)),
        ["root", "tail"],
    )
    salt = F.pmod(F.xxhash64("root", "doc_id"), F.ceil(F.col("node_size") / leaf_size))
    return with_node.select(
        *_MEMBER_COLUMNS, F.xxhash64("node", salt).alias("leaf"), "company"
    )


def build_forest(sketches: DataFrame, leaf_size: int) -> DataFrame:
    """Materialize one row per tree and document, excluding single-document regions.

    Each row has the document's `leaf` and its density score, `company`: the number of paths that
    share each of its prefixes, summed over the prefixes.
    """
    paths = F.arrays_zip(F.col("roots").alias("root"), F.col("tails").alias("tail"))
    entries = sketches.select("doc_id", "n_shingles", F.inline(paths))
    regions = entries.groupBy("root").agg(F.count("*").alias("region_size"))
    regions = materialize_compacted(regions.filter(F.col("region_size") > 1))
    members = materialize_compacted(
        inner_join(entries, regions, "root").select(*_MEMBER_COLUMNS)
    )

    is_sparse = F.col("region_size") <= leaf_size
    sparse_members = members.filter(is_sparse).withColumns(
        {"leaf": F.col("root"), "company": F.col("region_size")}
    )
    return sparse_members.unionByName(
        materialize_compacted(_assign_leaves(members.filter(~is_sparse), leaf_size))
    )


def _filter_pairs_by_size(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return `doc_id, other_id` for pairs whose set sizes can meet the similarity threshold.

    The second document of each pair is read from the struct column `other`.
    """
    sizes = F.col("n_shingles"), F.col("other.n_shingles")
    can_match = similarity.links(F.least(*sizes), *sizes)
    return pairs.filter(can_match & (F.col("doc_id") != F.col("other.doc_id"))).select(
        "doc_id", F.col("other.doc_id").alias("other_id")
    )


def find_pivot_candidates(forest: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each document with its pivot: the highest-density document that shares a root with it.

    In a large group of near-duplicates the pivot is the original text, so most of the group is
    resolved with one comparison per document.
    """
    rank_key = F.struct(
        F.sum("company"), F.bitwise_not("doc_id"), "doc_id", "n_shingles"
    )
    ranked = forest.groupBy("doc_id", "n_shingles").agg(
        rank_key.alias("standing"), F.collect_list("root").alias("roots")
    )
    members = materialize_compacted(
        ranked.select(
            "doc_id", "n_shingles", "standing", F.explode("roots").alias("root")
        )
    )
    pivots = materialize_compacted(
        members.groupBy("root").agg(F.max("standing").alias("other"))
    )
    pivots_by_doc = members.join(pivots, "root").groupBy("doc_id", "n_shingles")
    return _filter_pairs_by_size(
        pivots_by_doc.agg(F.max("other").alias("other")), similarity
    )


def find_neighbour_candidates(forest: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct candidate pairs that are adjacent in any leaf's sort order."""
    leaf_window = Window.partitionBy("leaf").orderBy("tail", "doc_id")
    adjacent_pairs = forest.withColumn(
        "other", F.lag(F.struct("doc_id", "n_shingles")).over(leaf_window)
    )
    id_cols = ("doc_id", "other_id")
    return (
        _filter_pairs_by_size(adjacent_pairs, similarity)
        .select(
            F.greatest(*id_cols).alias("doc_id"), F.least(*id_cols).alias("other_id")
        )
        .distinct()
    )
