"""Group counties into successor counties, hotspot clusters and reporting regions."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID, OVERDOSE
from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS, state_code
from vitalgrid.functions.rates import fraction_exceeds, per_100k
from vitalgrid.functions.recodes import recode
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.geography import build_month_spine
from vitalgrid.operators.graphs import connected_components, resolve_chains
from vitalgrid.operators.joins import with_group_totals, with_yearly_totals
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.operators.screens import validate_and_geocode
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize


def harmonize_county_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per recorded FIPS code and year, and map each code to its current county.

    The panels drop deaths under retired codes. This shows how many can be recovered, and where.
    """
    study = Study(spark, data)
    counts_df = count_deaths(
        validate_and_geocode(study.records(OVERDOSE, OPIOID), study.states),
        COUNTY_YEAR_KEYS,
    )
    status = recode(
        [("steps = 0", "listed"), ("steps > 0", "recovered")], default="unresolved"
    )
    return counts_df.join(_resolve_county_codes(study), "fips", "left").select(
        F.col("fips").alias("recorded_fips"),
        "year",
        "deaths",
        *named(
            status=status,
            current_fips=F.col("goal"),
            changes=F.col("steps").cast("int"),
        ),
    )


def harmonized_county_month_series(spark: SparkSession, data: Data) -> DataFrame:
    """Count each county's monthly opioid deaths, including those recorded under its former codes.

    Otherwise, a renumbered county would appear to have had no deaths before the change.
    """
    study = Study(spark, data)
    counts_df = count_deaths(
        validate_and_geocode(study.records(OVERDOSE, OPIOID), study.states),
        COUNTY_MONTH_KEYS,
    )
    remapped_df = (
        counts_df.join(_resolve_county_codes(study), "fips")
        .groupBy(F.col("goal").alias("fips"), "year", "month")
        .agg(
            F.sum("deaths").alias("opioid_death"),
            F.expr("sum(deaths) FILTER (WHERE steps > 0) AS recovered"),
        )
    )
    return assemble_panel(
        build_month_spine(study.county_years().select(COUNTY_YEAR_KEYS)), remapped_df
    )


def _resolve_county_codes(study: Study) -> DataFrame:
    """Map each resolvable FIPS code to its current county (`goal`) and number of changes (`steps`)."""
    edges_df = study.read("county_changes").selectExpr(
        "old_fips AS node", "new_fips AS successor"
    )
    resolved_df = resolve_chains(edges_df, study.counties.selectExpr("fips AS node"))
    return resolved_df.withColumnRenamed("node", "fips")


def hotspot_clusters(spark: SparkSession, data: Data, min_deaths: int = 3) -> DataFrame:
    """Group each year's counties with an above-average opioid rate into contiguous clusters."""
    study = Study(spark, data)
    rates_df = study.covered_rates().select(*COUNTY_YEAR_KEYS, "deaths", "population")
    with_totals_df = with_yearly_totals(
        rates_df, all_deaths=F.sum("deaths"), everyone=F.sum("population")
    )
    is_above_average = fraction_exceeds(
        ("deaths", "population"), ("all_deaths", "everyone")
    )
    hotspots_df = materialize(
        with_totals_df.where(is_above_average & (F.col("deaths") >= min_deaths))
    )

    edges_df = (
        hotspots_df.join(study.neighbors.where("fips < neighbor"), "fips")
        .selectExpr("year", "fips AS node", "neighbor AS other")
        .join(
            hotspots_df.selectExpr("year", "fips AS other"),
            ["year", "other"],
            "left_semi",
        )
    )
    components_df = connected_components(edges_df, ["year"]).withColumnRenamed(
        "node", "fips"
    )
    members_df = hotspots_df.join(components_df, COUNTY_YEAR_KEYS, "left").withColumn(
        "cluster_fips", F.coalesce("root", "fips")
    )
    clusters_df = with_group_totals(
        members_df,
        ["year", "cluster_fips"],
        cluster_counties=F.count("*"),
        cluster_deaths=F.sum("deaths"),
        residents=F.sum("population"),
    )
    return clusters_df.select(
        "year",
        "fips",
        "deaths",
        "cluster_fips",
        "cluster_counties",
        "cluster_deaths",
        per_100k("cluster_deaths", "residents").alias("cluster_rate"),
    )


def publishable_regions(
    spark: SparkSession, data: Data, min_deaths: int = 10
) -> DataFrame:
    """Assign each county to the nearest one with at least `min_deaths` opioid deaths in the latest year.

    Regions never cross state lines, and FIPS codes allow at most 1,000 counties per state, so each
    state is searched in a single task regardless of its longest path.
    """
    study = Study(spark, data)
    counts_df = count_deaths(study.in_years(study.years[-1:]).opioid_deaths(), ["fips"])
    counties_df = assemble_panel(
        study.counties.select("fips"), counts_df, keys=["fips"]
    )
    flagged_df = counties_df.withColumn("is_anchor", F.col("deaths") >= min_deaths)
    borders_df = study.neighbors.where(state_code() == state_code("neighbor"))
    county_groups, border_groups = (
        df.select("*", state_code()).groupBy("state_code")
        for df in (flagged_df, borders_df)
    )
    assigned_df = county_groups.cogroup(border_groups).applyInPandas(
        _assign_nearest_anchors,
        "fips bigint, deaths bigint, anchor_fips bigint, hops int",
    )
    region_window = Window.partitionBy(F.coalesce("anchor_fips", "fips"))
    has_anchor = F.col("anchor_fips").isNotNull()
    return assigned_df.withColumns(
        {
            "region_counties": F.when(has_anchor, F.count("*").over(region_window)),
            "region_deaths": F.when(has_anchor, F.sum("deaths").over(region_window)),
        }
    )


def _assign_nearest_anchors(
    counties: pd.DataFrame, borders: pd.DataFrame
) -> pd.DataFrame:
    """Run a multi-source BFS from one state's anchors, breaking ties by lowest anchor FIPS code."""
    counties = counties.sort_values("fips", ignore_index=True)
    source, target = (
        counties["fips"].searchsorted(borders[col]) for col in ("fips", "neighbor")
    )
    unvisited = len(counties)
    anchor_idx = np.where(counties["is_anchor"], counties.index, unvisited)
    hops = np.zeros(len(counties), dtype=int)
    while (
        frontier := (anchor_idx[source] != unvisited)
        & (anchor_idx[target] == unvisited)
    ).any():
        np.minimum.at(anchor_idx, target[frontier], anchor_idx[source[frontier]])
        hops[target[frontier]] = hops[source[frontier]] + 1
    return counties[["fips", "deaths"]].assign(
        anchor_fips=counties["fips"].astype("Int64").reindex(anchor_idx).array,
        hops=pd.Series(hops, dtype="Int32").where(anchor_idx != unvisited),
    )
