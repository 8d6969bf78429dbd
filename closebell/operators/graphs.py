"""Graph algorithms for ticker links, with iteration counts logarithmic in the chain length.

Each iteration is materialized to shared scratch storage, which truncates the query plan and
limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import join_lookup
from closebell.sources.scratch import materialize_counting


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to its terminal node by following its single ``target`` link.

    Returns ``node``, the final ``target``, the number of ``hops`` and ``ends``, which is false if
    the chain enters a cycle. Uses pointer jumping, so each iteration doubles the distance covered.
    If an iteration resolves no chain, the remaining ones are cyclic: any longer terminating chain
    would contain a node closer to its end that this iteration would have resolved.
    """

    def extend_chains(unresolved: DataFrame, all_chains: DataFrame) -> DataFrame:
        successors = all_chains.selectExpr(
            "node AS target", "struct(target, hops, ends) AS next"
        )
        return join_lookup(unresolved, successors, ["target"], "left").select(
            "node",
            F.coalesce("next.target", "target").alias("target"),
            (F.col("hops") + F.zeroifnull("next.hops")).alias("hops"),
            F.coalesce("next.ends", F.lit(True)).alias("ends"),
        )

    unresolved = links.selectExpr("node", "target", "1L AS hops", "false AS ends")
    resolved = unresolved.limit(0)
    previous_count = None
    while True:
        extended = extend_chains(unresolved, unresolved.unionByName(resolved))
        extended, unresolved_count = materialize_counting(
            extended, "chains", ~F.col("ends")
        )
        if unresolved_count in (0, previous_count):
            return resolved.unionByName(extended)
        resolved = resolved.unionByName(extended.filter("ends"))
        unresolved, previous_count = extended.filter(~F.col("ends")), unresolved_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes in ``edges`` (``low`` < ``high``) with their component's smallest node.

    Returns ``node`` and ``root`` for every non-root node. Each iteration links every node to its
    smallest neighbour, resolves those links, and contracts each tree to its root, until no edges
    remain between trees.
    """
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root")).limit(
        0
    )
    edges, edge_count = materialize_counting(edges, "edges")
    while edge_count:
        min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("target")
        )
        root_mapping = resolve_link_chains(min_neighbours).select(
            "node", F.col("target").alias("root")
        )
        roots = _relabel(roots, "root", root_mapping).unionByName(root_mapping)
        contracted = _relabel(
            _relabel(edges, "low", root_mapping), "high", root_mapping
        )
        remaining_edges = contracted.filter(F.col("low") != F.col("high")).select(
            F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high")
        )
        edges, edge_count = materialize_counting(remaining_edges.distinct(), "edges")
    return roots


def _relabel(rows: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root from ``root_mapping``, if it has one."""
    lookup = root_mapping.select(
        F.col("node").alias(column), F.col("root").alias("_moved_to")
    )
    joined = join_lookup(rows, lookup, [column], "left")
    return joined.withColumn(column, F.coalesce("_moved_to", column)).drop("_moved_to")
