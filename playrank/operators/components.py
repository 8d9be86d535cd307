"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from playrank.operators.skew import adaptive_skew_join
from playrank.sources.scratch import LoopState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` that has an edge (``a``, ``b``) to another node.

    A component is identified by one of its nodes. Each iteration merges nearby nodes and keeps the edges between the
    merged nodes, until no edges remain. This shrinks any graph by a constant factor, so a chain takes O(log n)
    iterations and a star of any size takes one.
    """
    state, mappings = LoopState(), []
    edges = state.advance(_normalize_edges(edges))
    while not edges.isEmpty():
        mapping = materialize(_find_merge_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                adaptive_skew_join(edges, mapping.toDF(endpoint, "merged"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges = state.advance(_normalize_edges(edges))
    if not mappings:
        return edges.toDF("node", "component")
    return (
        mappings[0]
        if len(mappings) == 1
        else materialize(reduce(_compose_mappings, reversed(mappings)))
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.where(col("a") != col("b"))
    return without_self_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour, taking a second hop if that reaches an even lower hash."""
    symmetric_edges = edges.toDF("node", "other").unionByName(
        edges.toDF("other", "node")
    )
    hops = symmetric_edges.groupBy("node").agg(
        F.min(struct(xxhash64(lit(seed), "other"), "other")).alias("first")
    )
    paths = adaptive_skew_join(
        hops.withColumn("via", col("first.other")), hops.toDF("via", "second"), ["via"]
    )
    return paths.select("node", least("first", "second")["other"].alias("component"))


def _compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings, applying ``earlier`` and then ``later``."""
    joined = adaptive_skew_join(
        earlier.toDF("node", "merged"),
        later.toDF("merged", "component"),
        ["merged"],
        "left",
    )
    return joined.select("node", coalesce("component", "merged").alias("component"))
