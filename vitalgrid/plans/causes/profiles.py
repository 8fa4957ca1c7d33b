"""Approximate counts of cause combinations. Sketches avoid shuffling the long tail of rare ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import cause_profile
from vitalgrid.functions.columns import sums
from vitalgrid.functions.keys import STATE_YEAR_KEYS, state_code
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

ALL_YEARS = -1

# With 2^14 registers, a distinct count has a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# A frequent-items sketch of this size overcounts by at most 0.022% of all rows.
MAX_TRACKED_PROFILES = 10_000
MERGE_GROUPS = 256


def approx_distinct_cause_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct cause combinations per state and year, with totals keyed -1.

    A low ratio of combinations to deaths suggests that certificates lack detail. Totals are unions
    of the state-year HyperLogLog sketches, so the deaths are scanned only once.
    """
    profile_hash = F.xxhash64(cause_profile(F.col("contributing")))
    sketches = (
        Study(spark, data)
        .deaths()
        .select(state_code(), "year", profile_hash.alias("profile"))
        .groupBy(STATE_YEAR_KEYS)
        .agg(
            F.count("*").alias("deaths"),
            F.hll_sketch_agg("profile", HLL_REGISTER_BITS).alias("sketch"),
        )
    )
    profiles = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("profiles")
    return (
        sketches.cube(*STATE_YEAR_KEYS)
        .agg(*sums("deaths"), profiles)
        .fillna(ALL_YEARS, STATE_YEAR_KEYS)
    )


def approx_frequent_cause_profiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate counts for cause combinations frequent enough to suggest boilerplate wording.

    Every profile covering at least 1 in 500 deaths is reported, and none below 1 in 1,000.
    """
    profile = cause_profile(F.col("contributing"))
    profiles = Study(spark, data).deaths().select(profile.alias("item"))

    # Merge sketches in two stages so that no single task has to fetch every partition's sketch.
    # The second stage groups by a constant because an ungrouped merge fails on an empty partition.
    sketches = profiles.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.count("*").alias("deaths"),
        F.expr(f"approx_top_k_accumulate(item, {MAX_TRACKED_PROFILES}) AS sketch"),
    )
    merged = sketches.groupBy(F.lit("all")).agg(
        F.sum("deaths").alias("total_deaths"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_PROFILES}) AS sketch"),
    )
    estimates = merged.selectExpr(
        "inline(approx_top_k_estimate(sketch, 1000)) AS (profile, estimated_deaths)",
        "total_deaths",
    )
    return estimates.filter("estimated_deaths * 600 >= total_deaths")
