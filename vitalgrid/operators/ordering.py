"""Running totals, pairing by rank and percentiles within groups of any size.

A window function processes each group in a single task. To avoid skew, large groups are first split
into range buckets on the sort key. The window runs per bucket, and bucket totals supply the offsets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import literal_array, named, sums
from vitalgrid.operators.joins import lookup_join
from vitalgrid.sources.workspace import materialize

SLICE_ROWS = 100_000
MAX_SPLITS_PER_PASS = 4096
PERCENTILE_ACCURACY = 10_000


def with_running_totals(
    rows: DataFrame, keys: list[str], order: str, value_cols: Sequence[str]
) -> DataFrame:
    """For each value column, add its inclusive running total running_COL and group total group_COL.

    `order` must be a numeric column with few ties per group; neither it nor the keys may be null.
    `rows` is scanned more than once, so it should be materialized.
    """
    bucketed_df, bucket_cols, bucket_totals_df = _bucket_large_groups(
        rows, keys, order, value_cols
    )
    bucket_window = Window.partitionBy(*keys, *bucket_cols)
    running_window = bucket_window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {name: F.sum(name).over(running_window) for name in value_cols}
    group_totals = {name: F.sum(name).over(bucket_window) for name in value_cols}
    if bucket_cols:
        offsets_df = _compute_bucket_offsets(
            bucket_totals_df, keys, bucket_cols, value_cols
        )
        bucketed_df = lookup_join(
            bucketed_df, offsets_df, [*keys, *bucket_cols], "left"
        )
        for name in value_cols:
            running_totals[name] += F.coalesce(f"_before_{name}", F.lit(0))
            group_totals[name] = F.coalesce(f"_whole_{name}", group_totals[name])
    return bucketed_df.select(
        *rows.columns,
        *(running_totals[name].alias(f"running_{name}") for name in value_cols),
        *(group_totals[name].alias(f"group_{name}") for name in value_cols),
    )


def pair_by_rank(rows: DataFrame, keys: list[str]) -> DataFrame:
    """In each group, pair the k-th smallest id on the left with the k-th smallest on the right.

    `rows` must be materialized, with the key columns, id and is_left. The result has the keys, left_id
    and right_id (one is null if unmatched), and each side's row count as group_left and group_right.
    """
    sides_df = rows.selectExpr(
        *keys, "id", "int(is_left) AS `left`", "int(NOT is_left) AS `right`"
    )
    ranked_df = with_running_totals(sides_df, keys, "id", ["left", "right"])
    is_left = F.col("left") == 1
    rank = F.when(is_left, F.col("running_left")).otherwise(F.col("running_right"))
    id_aggregates = named(
        left_id=F.max(F.when(is_left, F.col("id"))),
        right_id=F.max(F.when(~is_left, F.col("id"))),
    )
    pairs_df = ranked_df.groupBy(
        *keys, "group_left", "group_right", rank.alias("rank")
    ).agg(*id_aggregates)
    return pairs_df.drop("rank")


def approx_percentiles(
    rows: DataFrame, keys: list[str], value: str, percents: Sequence[int], size: str
) -> DataFrame:
    """Return the approximate percentile of `value` and exact group `size` per group and percent.

    The relative rank error is at most 1 / `PERCENTILE_ACCURACY`; only sketches are shuffled.
    """
    fractions = [percent / 100 for percent in percents]
    percentiles_df = rows.groupBy(keys).agg(
        F.count("*").alias(size),
        F.percentile_approx(value, fractions, PERCENTILE_ACCURACY).alias(value),
    )
    percentile_map = F.map_from_arrays(literal_array(percents, "int"), value)
    exploded_df = percentiles_df.select(
        *keys, size, F.explode(percentile_map).alias("percent", value)
    )
    return exploded_df.select(*keys, "percent", size, value)


def _bucket_large_groups(
    rows: DataFrame, keys: list[str], order: str, value_cols: Sequence[str]
) -> tuple[DataFrame, list[str], DataFrame]:
    """Recursively split large groups into equal-width buckets until no bucket is oversized.

    Returns the rows with one bucket column per level (0 where no split was needed), the names of
    those columns, and the per-bucket totals of `value_cols` for the large groups.
    """
    sort_key = F.col(order).cast("double")
    stats = {"_rows": F.count("*"), "_low": F.min(sort_key), "_high": F.max(sort_key)}
    is_large = f"_rows > {SLICE_ROWS} AND _low < _high"
    num_buckets = F.least(
        F.ceil(2 * F.col("_rows") / SLICE_ROWS), F.lit(MAX_SPLITS_PER_PASS)
    )
    bucket_id = F.coalesce(
        F.width_bucket(sort_key, "_low", "_high", num_buckets), F.lit(0)
    )

    bucket_cols = []
    stats_df = materialize(rows.groupBy(keys).agg(*named(**stats)).filter(is_large))
    while not (oversized_df := stats_df.filter(is_large).drop(*value_cols)).isEmpty():
        joined_df = lookup_join(rows, oversized_df, [*keys, *bucket_cols], "left")
        bucket_cols.append(f"_slice{len(bucket_cols)}")
        rows = joined_df.withColumn(bucket_cols[-1], bucket_id).drop(*stats)
        by_bucket = rows.filter(F.col(bucket_cols[0]) > 0).groupBy(*keys, *bucket_cols)
        stats_df = materialize(by_bucket.agg(*named(**stats), *sums(*value_cols)))
    return rows, bucket_cols, stats_df


def _compute_bucket_offsets(
    bucket_totals_df: DataFrame,
    keys: list[str],
    slices: list[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """For each bucket of a large group, compute the sum of preceding buckets and the group total."""
    group_window = Window.partitionBy(keys)
    preceding_window = group_window.orderBy(slices).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return bucket_totals_df.select(
        *keys,
        *slices,
        *(
            F.sum(name).over(preceding_window).alias(f"_before_{name}")
            for name in value_cols
        ),
        *(
            F.sum(name).over(group_window).alias(f"_whole_{name}")
            for name in value_cols
        ),
    )
