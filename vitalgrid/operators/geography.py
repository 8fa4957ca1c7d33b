"""County-period spines that output tables must cover, and county adjacency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS, MONTHS
from vitalgrid.operators.joins import cross_join_values, lookup_join


def county_years(counties_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per county and year."""
    return cross_join_values(counties_df, "year", years)


def build_month_spine(yearly_df: DataFrame) -> DataFrame:
    """Expand each county-year to one row per month, repartitioning before the row count grows."""
    return cross_join_values(yearly_df.repartition(*COUNTY_YEAR_KEYS), "month", MONTHS)


def restrict_to_spine(counts_df: DataFrame, spine_df: DataFrame) -> DataFrame:
    """Keep only the rows of `counts_df` whose county-month is in the spine."""
    return counts_df.join(spine_df, COUNTY_MONTH_KEYS, "left_semi")


def attach_state(counties_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Add state_fips and state_abbr by exact match on state name, or nulls if there is no match.

    States are deduplicated by name, keeping the lowest abbreviation, so the join cannot fan out.
    """
    state_lookup_df = states_df.groupBy(F.col("state_name").alias("state")).agg(
        F.min_by("state_fips", "state_abbr").alias("state_fips"),
        F.min("state_abbr").alias("state_abbr"),
    )
    return lookup_join(counties_df, state_lookup_df, ["state"], "left")


def build_neighbor_pairs(borders_df: DataFrame, counties_df: DataFrame) -> DataFrame:
    """Return adjacent pairs of counties in `counties_df`, once per direction, without self-pairs."""
    bidirectional_sql = (
        "stack(2, fips, neighbor_fips, neighbor_fips, fips) AS (fips, neighbor)"
    )
    pairs_df = (
        borders_df.filter("fips != neighbor_fips")
        .selectExpr(bidirectional_sql)
        .distinct()
    )
    for key in ("neighbor", "fips"):
        pairs_df = lookup_join(
            pairs_df, counties_df.select(F.col("fips").alias(key)), [key], "left_semi"
        )
    return pairs_df
