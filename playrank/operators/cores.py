"""K-core decomposition of the user-item graph.

The k-core is the largest subgraph in which every user has at least k items and every item at least k users. It is found
by iterative peeling, for all k at once. Each user and item is a node with a ``level``, the largest k whose core it may
still belong to, and a ``support_<k>`` for every k, its number of neighbours at level k or above. A node is demoted when
its level drops below ``told``, the level it last propagated to its neighbours. In each iteration only demoted nodes
send updates, so only their edges are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from playrank.operators.components import connected_components
from playrank.operators.skew import adaptive_skew_join, estimate_size_bytes
from playrank.settings import BROADCAST_BYTES
from playrank.sources.scratch import LoopState, materialize

# After this many iterations, peeling is probably following a long chain, so demote the whole chain at once.
CASCADE_INTERVAL = 8
USER, ITEM = "u", "i"


def k_core_sizes(pairs: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Count the users, items and pairs in the k-core of distinct ``pairs``, for each k in ``k_values``."""
    user = concat(lit(USER), col("user_id").cast("string"))
    item = concat(lit(ITEM), "item_id")
    edges = materialize(pairs.select(user.alias("a"), item.alias("b")))
    symmetric_edges = edges.union(edges.select("b", "a")).toDF("node", "neighbour")

    state, iteration = LoopState(), 0
    nodes = state.advance(
        _aggregate_node_levels(
            symmetric_edges.selectExpr(
                "node", str(max(k_values)), *["1L"] * len(k_values)
            ),
            k_values,
        )
    )
    while demoted_bytes := estimate_size_bytes(demoted := _get_demoted_nodes(nodes)):
        iteration += 1
        if iteration % (CASCADE_INTERVAL + 1) == 0:
            nodes = state.advance(_cascade_demotions(nodes, edges, k_values))
            continue
        can_broadcast = demoted_bytes <= BROADCAST_BYTES.of(pairs.sparkSession)
        messages = adaptive_skew_join(
            symmetric_edges, broadcast(demoted) if can_broadcast else demoted, ["node"]
        )
        deltas = messages.selectExpr(
            "neighbour",
            "NULL",
            *(f"if(level < {k} AND {k} <= told, -1, 0)" for k in k_values),
        )
        nodes = state.advance(
            _aggregate_node_levels(nodes.drop("told").union(deltas), k_values)
        )
    return _aggregate_core_sizes(nodes, k_values)


def _aggregate_node_levels(updates: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Aggregate rows of (node, last propagated level or null, one support delta per k) and compute each node's level."""
    support_columns = [f"support_{k}" for k in k_values]
    by_node = updates.toDF("node", "told", *support_columns).groupBy("node")
    sums = by_node.agg(
        F.max("told").alias("told"),
        *(expr(f"sum({name}) AS {name}") for name in support_columns),
    )
    levels_sql = ", ".join(
        f"if(told >= {k} AND support_{k} >= {k}, {k}, 0)" for k in k_values
    )
    return sums.selectExpr(
        "node", f"greatest(0, {levels_sql}) AS level", *support_columns, "told"
    )


def _get_demoted_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.where("level < told").select("node", "level", "told")


def _cascade_demotions(
    nodes: DataFrame, edges: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Demote entire chains of nodes in one pass.

    A node with exactly the support its level requires is demoted if any supporting neighbour is. A connected component
    of such nodes at the same level is therefore demoted as soon as it touches a demoted node, regardless of its size.
    """
    support = coalesce(*(when(col("told") == k, col(f"support_{k}")) for k in k_values))
    critical_nodes = nodes.where((col("told") > 1) & (support <= col("told"))).select(
        "node", "told"
    )
    critical_edges = adaptive_skew_join(
        adaptive_skew_join(edges, critical_nodes.toDF("a", "told"), ["a"]),
        critical_nodes.toDF("b", "told"),
        ["b", "told"],
    )
    components = connected_components(critical_edges)
    demoted_components = (
        components.join(_get_demoted_nodes(nodes), "node")
        .select("component")
        .distinct()
    )
    flagged_nodes = nodes.join(
        adaptive_skew_join(components, demoted_components, ["component"]),
        "node",
        "left",
    )
    level_cap = when(col("component").isNotNull(), col("told") - 1)
    return flagged_nodes.withColumn("level", least("level", level_cap)).drop(
        "component"
    )


def _aggregate_core_sizes(nodes: DataFrame, k_values: Sequence[int]) -> DataFrame:
    is_user = col("node").startswith(USER)

    def build_core_stats(k: int) -> Column:
        in_core = col("level") >= k
        return struct(
            lit(k).alias("min_support"),
            count_if(in_core & is_user).alias("users"),
            count_if(in_core & ~is_user).alias("item_count"),
            coalesce(F.sum(when(in_core & is_user, col(f"support_{k}"))), lit(0)).alias(
                "pairs"
            ),
        )

    return nodes.agg(array(*map(build_core_stats, k_values)).alias("cores")).select(
        inline("cores")
    )
