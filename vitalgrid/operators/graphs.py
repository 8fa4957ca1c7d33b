"""Graph algorithms as iterative joins. The iteration count is logarithmic in the path length."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.sources.workspace import iterate_until, materialize


def resolve_chains(edges_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Follow `edges_df` (node, successor) from each node until it reaches `targets_df` (node).

    Returns node, goal and steps for the targets and every node that reaches one. Uses pointer
    jumping: each iteration advances a node to its successor's current successor. Stops when an
    iteration resolves no new nodes, since only dead ends and cycles can remain.
    """
    target_flags_df = targets_df.selectExpr("node AS successor", "true AS arrived")
    active_df = materialize(
        edges_df.join(targets_df, "node", "left_anti")
        .join(target_flags_df, "successor", "left")
        .selectExpr(
            "node", "successor", "1L AS steps", "arrived IS NOT NULL AS arrived"
        )
    )
    resolved_df = targets_df.selectExpr(
        "node", "node AS successor", "0L AS steps", "true AS arrived"
    )
    while not active_df.filter("arrived").isEmpty():
        next_hop_df = resolved_df.unionByName(active_df).toDF(
            "successor", "further", "more_steps", "arrives"
        )
        resolved_df = resolved_df.unionByName(active_df.filter("arrived"))
        active_df = materialize(
            active_df.filter("NOT arrived")
            .join(next_hop_df, "successor")
            .selectExpr("node", "further", "steps + more_steps", "arrives")
            .toDF(*resolved_df.columns)
        )
    return resolved_df.selectExpr("node", "successor AS goal", "steps")


def connected_components(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Map each node to the smallest node in its component, separately for each value of `keys`.

    `edges_df` has the key columns, node and other. The result has the key columns, node and root,
    and omits the roots themselves. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    oriented_df = edges_df.filter("node != other").selectExpr(
        *keys,
        "greatest(node, other) AS high",
        "least(node, other) AS low",
        "true AS moved"
    )
    stars_df = iterate_until(
        _deduplicate_with_min_neighbor(oriented_df, keys),
        step=lambda df: _small_star(_large_star(df, keys), keys),
        is_done=lambda df: df.filter("moved").isEmpty(),
    )
    return stars_df.selectExpr(*keys, "high AS node", "low AS root")


def _large_star(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if it is smaller.

    Both join sides are plain scans, so adaptive query execution can split the skewed partitions
    of high-degree nodes.
    """
    min_neighbors_df = edges_df.filter("low = lowest").selectExpr(
        *keys, "high AS low", "lowest AS below"
    )
    return edges_df.join(min_neighbors_df, [*keys, "low"], "left").selectExpr(
        *keys,
        "high",
        "coalesce(below, low) AS low",
        "below IS NOT NULL OR low > lowest AS moved"
    )


def _small_star(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Connect each node and all its smaller neighbors to its minimum neighbor."""
    rewired_df = _deduplicate_with_min_neighbor(edges_df, keys).selectExpr(
        *keys, "if(low = lowest, high, low) AS high", "lowest AS low", "moved"
    )
    return _deduplicate_with_min_neighbor(rewired_df, keys)


def _deduplicate_with_min_neighbor(edges_df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate edges and add the minimum neighbor of each edge's higher endpoint.

    Contraction creates many duplicate edges between high-degree nodes, so they are removed before
    the window shuffles all of a node's edges to one partition.
    """
    deduplicated_df = edges_df.groupBy(*keys, "high", "low").agg(
        F.bool_or("moved").alias("moved")
    )
    return deduplicated_df.withColumn(
        "lowest", F.min("low").over(Window.partitionBy(*keys, "high"))
    )
