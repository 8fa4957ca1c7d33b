"""K-means clustering of counties by opioid death rate trajectory."""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.operators.kmeans import refine_clusters
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

_BIN_WIDTH = 0.005


def county_trajectory_clusters(
    spark: SparkSession, data: Data, clusters: int = 4, years: int = 10
) -> DataFrame:
    """Cluster counties with full coverage in the latest `years` years by annual log(1 + rate).

    K-means is initialized with quantile groups of mean level, so the fit is never worse than that
    initial assignment.
    """
    study = Study(spark, data)
    recent_years = study.years[-years:]
    log_rates_df = (
        study.in_years(recent_years)
        .covered_rates()
        .withColumn("level", F.log1p("rate"))
    )
    trajectory = F.array(
        *(F.expr(f"max(level) FILTER (WHERE year = {year})") for year in recent_years)
    )
    counties_df = materialize(
        log_rates_df.groupBy(F.col("fips").alias("id"))
        .agg(
            trajectory.cast("array<double>").alias("point"), F.count("*").alias("years")
        )
        .filter(F.col("years") == len(recent_years))
        .selectExpr("*", "aggregate(point, 0D, (a, b) -> a + b) / years AS mean_level")
    )
    clustered_df = refine_clusters(
        counties_df,
        _assign_level_groups(counties_df, clusters),
        clusters,
        len(recent_years),
    )
    return clustered_df.selectExpr("id AS fips", "mean_level", "cluster", "distance")


def _assign_level_groups(counties_df: DataFrame, num_groups: int) -> Column:
    """Return each county's approximate quantile group, based on a histogram of mean_level.

    Levels are on a log scale, so even the widest range of rates yields only a few thousand bins.
    """
    level_bin = F.floor(F.col("mean_level") / _BIN_WIDTH)
    histogram = sorted(counties_df.groupBy(level_bin).count().collect())
    cumulative_counts = list(accumulate(count for _, count in histogram))
    group_id = F.lit(0)
    for group in range(1, num_groups if histogram else 0):
        cutoff_bin, _ = histogram[
            bisect_left(cumulative_counts, cumulative_counts[-1] * group / num_groups)
        ]
        group_id += (level_bin > cutoff_bin).cast("int")
    return group_id
