"""Deterministic k-means whose results do not depend on partitioning.

MLlib samples its initial centers per partition and may return fewer clusters than requested.
This implementation starts from a given cluster assignment and sums coordinates as decimals, so
the result is independent of summation order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array

Centers = list[list[float]]

MAX_ITERATIONS = 300

# Convergence threshold: the maximum fraction of points that would be reassigned to another cluster.
REASSIGNMENT_TOLERANCE = 0.01


def squared_distance(center: Column) -> Column:
    squared_diffs = F.zip_with("point", center, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def refine_clusters(
    points_df: DataFrame, start: Column, k: int, dimensions: int
) -> DataFrame:
    """Run Lloyd's algorithm from assignment `start`; add cluster and squared distance to its center.

    `points_df` must be materialized, with a unique id and an array column point. Clusters are
    numbered from 1 by minimum id. There are `k` clusters, or one per distinct point if that is fewer.
    """
    mean_exprs = [
        f"avg(CAST(point[{axis}] AS DECIMAL(28, 18)))" for axis in range(dimensions)
    ]
    center = F.expr(f"CAST(array({', '.join(mean_exprs)}) AS ARRAY<DOUBLE>) AS center")

    def collect_cluster_stats(assignment: Column, previous: Column) -> list:
        reassigned_count = F.count_if(F.col("cluster") != F.col("previous")).alias(
            "moved"
        )
        grouped = points_df.withColumns(
            {"cluster": assignment, "previous": previous}
        ).groupBy("cluster")
        aggregates = (
            center,
            F.min("id").alias("first_id"),
            F.count("*").alias("size"),
            reassigned_count,
        )
        return sorted(grouped.agg(*aggregates).collect())

    assignment, stats = start, collect_cluster_stats(start, start)
    for iteration in range(MAX_ITERATIONS if stats else 0):
        centers = _reseed_empty_clusters(points_df, [row.center for row in stats], k)
        next_stats = collect_cluster_stats(_nearest_center(centers), assignment)
        reassignment_rate = sum(row.moved for row in next_stats) / sum(
            row.size for row in next_stats
        )
        same_cluster_count = len(next_stats) == len(stats) == len(centers)
        if (
            iteration
            and same_cluster_count
            and reassignment_rate <= REASSIGNMENT_TOLERANCE
        ):
            break
        if iteration == MAX_ITERATIONS - 1:
            raise RuntimeError(
                f"the clusters have not settled after {MAX_ITERATIONS} iterations"
            )
        assignment, stats = _nearest_center(centers), next_stats

    sorted_stats = sorted(stats, key=lambda row: row.first_id)
    cluster_id = F.array_position(
        literal_array([row.cluster for row in sorted_stats], "bigint"), assignment
    )
    assigned_center = F.get(
        _centers_literal([row.center for row in sorted_stats]), F.col("cluster") - 1
    )
    clustered_df = points_df.withColumn("cluster", cluster_id.cast("int"))
    return clustered_df.withColumn("distance", squared_distance(assigned_center))


def _centers_literal(centers: Centers) -> Column:
    return literal_array(centers, "array<double>")


def _squared_distances(centers: Centers) -> Column:
    return F.transform(_centers_literal(centers), squared_distance)


def _nearest_center(centers: Centers) -> Column:
    """Return the zero-based index of the nearest center, breaking ties by lowest index."""
    indexed_distances = F.transform(
        _squared_distances(centers),
        lambda distance, index: F.struct(distance, index.alias("index")),
    )
    return F.array_min(indexed_distances)["index"]


def _reseed_empty_clusters(points_df: DataFrame, centers: Centers, k: int) -> Centers:
    """Reseed empty clusters with the points farthest from any center, while distinct points remain."""
    while len(centers) < k:
        candidates_df = points_df.withColumn(
            "gap", F.array_min(_squared_distances(centers))
        ).filter("gap > 1e-24")
        farthest = candidates_df.orderBy(F.desc("gap"), "id").first()
        if farthest is None:
            break
        centers = [*centers, farthest.point]
    return centers
