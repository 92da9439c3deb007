"""Connected components using the alternating large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweir.operators.ordered import with_group_min
from feedweir.workspace import materialize


def _explode_edges(edges: DataFrame, *col_pairs: tuple[str, str]) -> DataFrame:
    """Explode each edge into one `node, root` row per pair of column names."""
    rows = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("root"))
        for src, dst in col_pairs
    )
    return edges.select(F.inline(F.array(*rows)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = _explode_edges(edges, ("node", "root"), ("root", "node")).toDF(
        "centre", "neighbour"
    )
    with_min = with_group_min(neighbours, "centre", "neighbour", "least")
    larger_neighbours = with_min.filter(F.col("neighbour") > F.col("centre"))
    return larger_neighbours.select(
        F.col("neighbour").alias("node"), F.least("least", "centre").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    with_min = with_group_min(edges, "node", "root", "least")
    return _explode_edges(with_min, ("node", "least"), ("root", "least"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _explode_edges(edges, ("node", "root"), ("root", "node")).groupBy(
        "node"
    )
    degrees = edges_by_node.agg(
        F.count("*").alias("links"), F.min("root").alias("least")
    )
    return degrees.filter(
        (F.col("links") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def _materialize_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("root")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the minimum node in its component.

    Root nodes themselves are omitted.
    """
    current_edges = _materialize_edges(
        edges.select(
            F.greatest(*edges.columns).alias("node"),
            F.least(*edges.columns).alias("root"),
        )
    )
    while not _has_converged(current_edges):
        current_edges = _materialize_edges(
            _small_star(_materialize_edges(_large_star(current_edges)))
        )
    return current_edges
