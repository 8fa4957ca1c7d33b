"""Space-time scan statistic for detecting outbreaks of opioid deaths."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.keys import (
    COUNTY_YEAR_KEYS,
    MONTHS,
    month_number,
    state_code,
    month_number_to_yearmonth,
)
from vitalgrid.operators.graphs import connected_components
from vitalgrid.operators.joins import with_group_totals
from vitalgrid.operators.panel import count_by_month, yearly_total
from vitalgrid.plans.spatial.baseline import fit_expected_deaths, find_outlier_period
from vitalgrid.plans.spatial.zones import Cluster, ScanConfig, find_clusters
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize

# Each state's centers are split into blocks whose neighborhood sizes sum to about this value.
NEIGHBORS_PER_BLOCK = 2048

CANDIDATE_KEYS = ["zone", "first", "last"]
_BLOCK_KEYS = ["center_state", "block"]
_CLUSTERS_SCHEMA = "members array<long>, first int, last int, observed long, expected double, score double"


def space_time_cluster_scan(
    spark: SparkSession,
    data: Data,
    significance: float = 0.05,
    nearby_steps: int = 4,
    min_relative_risk: float = 1.5,
) -> DataFrame:
    """Detect clusters of adjacent counties and consecutive months with excess opioid deaths.

    A county's neighborhood is every county within `nearby_steps` hops in the adjacency graph, with
    no size limit. Candidate zones are the counties within each radius (0, 1, 2, ... hops) of a
    center, greedily grown connected zones of any shape, and whole states. Each zone is evaluated
    over every window of consecutive months.

    Expected deaths account for each county's population, baseline level and linear trend, and for
    its state's seasonality and smooth trend. The model is refitted with detected clusters excluded
    so that an outbreak does not inflate its own baseline. An excess counts only if its relative
    risk exceeds `min_relative_risk`.

    The score is the Poisson log-likelihood ratio, minus log(n(n + 1)) for a window of n months and
    a per-county penalty for grown zones. These penalties correct for multiple testing over windows
    and zones. p_value is exp(-score) times the number of county, radius and month combinations: a
    union bound over the whole search that treats expected deaths as known and needs no simulation.

    Returns the highest-scoring clusters that share no county-month, with one row per cluster and
    county and cluster-level statistics on each row. Clusters that are adjacent in any month share
    an outbreak_id, so an outbreak can have any size and shape. Years with no opioid deaths are
    excluded.
    """
    study = Study(spark, data)
    residents = F.coalesce("population", F.lit(0.0)).alias("residents")
    spine = study.filled_population().select(*COUNTY_YEAR_KEYS, residents)
    yearly_counts = materialize(
        count_by_month(study.opioid_deaths(), spine, COUNTY_YEAR_KEYS)
    )
    years = sorted(
        yearly_counts.where(yearly_total() > 0).agg(F.collect_set("year")).first()[0]
    )
    months = np.array([month_number(year, month) for year in years for month in MONTHS])
    num_tests = max(study.counties.count() * (nearby_steps + 1) * len(months), 1)
    config = ScanConfig(months, math.log(num_tests / significance), min_relative_risk)

    neighbors = materialize(study.neighbors)
    neighborhoods = _build_neighborhoods(study.counties, neighbors, nearby_steps)
    series = _build_county_series(yearly_counts.where(F.col("year").isin(years))).join(
        neighborhoods, "fips"
    )
    baseline_schema = f"{series.schema.toDDL()}, expected array<double>"
    num_states = max(study.state_codes.count(), 1)
    by_state = series.repartition(num_states, "state_code").groupBy("state_code")
    counties = materialize(
        by_state.applyInPandas(
            lambda pdf: _fit_state_baseline(config, pdf), baseline_schema
        )
    )

    num_partitions = max(num_states, spark.sparkContext.defaultParallelism)
    by_block = (
        _assign_blocks(counties)
        .repartition(num_partitions, *_BLOCK_KEYS)
        .groupBy(_BLOCK_KEYS)
    )
    candidates = by_block.applyInPandas(
        lambda pdf: _scan_block(config, pdf), _CLUSTERS_SCHEMA
    )
    clusters = _summarize_clusters(
        _select_disjoint_clusters(_explode_cluster_cells(candidates)), neighbors
    )
    return clusters.withColumn("p_value", num_tests * F.exp(-F.col("score")))


def _build_county_series(yearly_counts: DataFrame) -> DataFrame:
    """Collect each county's monthly deaths and yearly population into chronological arrays."""
    years = F.sort_array(
        F.collect_list(F.struct("year", "by_month", "residents"))
    ).alias("years")
    deaths = F.flatten("years.by_month").alias("deaths")
    return (
        yearly_counts.groupBy("fips")
        .agg(years)
        .select("fips", state_code(), deaths, "years.residents")
    )


def _build_neighborhoods(
    counties: DataFrame, neighbors: DataFrame, max_hops: int
) -> DataFrame:
    """Return each county's neighborhood within `max_hops` hops.

    `nearby` lists the counties by distance, starting with the county itself. `steps` holds their
    hop counts, and `neighbors` holds the directly adjacent counties.
    """
    border_edges = neighbors.selectExpr(
        "fips AS center", "neighbor AS fips", "1 AS steps"
    )
    edges = materialize(border_edges.union(counties.selectExpr("fips", "fips", "0")))
    reachable = edges.where(F.col("steps") <= max_hops)
    next_hops = edges.toDF("fips", "next", "more")
    for _ in range(max_hops - 1):
        paths = reachable.join(next_hops, "fips").groupBy(
            "center", F.col("next").alias("fips")
        )
        reachable = paths.agg(F.expr("min(steps + more) AS steps"))
    sorted_by_distance = F.sort_array(F.collect_list(F.struct("steps", "fips"))).alias(
        "around"
    )
    return (
        reachable.groupBy("center")
        .agg(sorted_by_distance)
        .selectExpr(
            "center AS fips",
            "around.fips AS nearby",
            "around.steps AS steps",
            "filter(around, other -> other.steps = 1).fips AS neighbors",
        )
    )


def _fit_state_baseline(config: ScanConfig, counties: pd.DataFrame) -> pd.DataFrame:
    """Add `expected` for one state, refitting without clustered cells until no new ones are found.

    FIPS codes limit a state to 1,000 counties. Missing populations are imputed with the median.
    """
    counties = counties.set_index("fips").sort_index()
    deaths = np.stack(counties["deaths"].to_list())
    residents = np.stack(counties["residents"].to_list()).repeat(len(MONTHS), axis=1)
    residents[residents == 0] = (
        np.median(residents[residents > 0]) if residents.any() else 1
    )
    outlier_months = find_outlier_period(
        deaths.sum(axis=0), residents.sum(axis=0), config.months
    )
    excluded = np.tile(outlier_months, (len(deaths), 1))
    clustered = np.zeros(deaths.shape, bool)
    fips_codes = counties.index.to_list()
    while True:
        counties["expected"] = list(
            fit_expected_deaths(deaths, residents, config.months, ~excluded)
        )
        selected = np.zeros(deaths.shape, bool)
        for cluster in find_clusters(counties, fips_codes, fips_codes, config):
            in_window = (cluster.first <= config.months) & (
                config.months <= cluster.last
            )
            cells = np.ix_(counties.index.isin(cluster.members), in_window)
            selected[cells] |= not selected[cells].any()
        clustered = clustered | selected
        if (clustered == excluded).all():
            return counties.reset_index()
        excluded = clustered


def _assign_blocks(counties: DataFrame) -> DataFrame:
    """Assign centers to blocks, returning one row per block and county in their neighborhoods.

    Block 0 of each state also includes every county in that state.
    """
    cumulative_size = F.sum(F.size("nearby")).over(
        Window.partitionBy("state_code").orderBy("fips")
    )
    centers = counties.withColumn(
        "block", F.floor((cumulative_size - F.size("nearby")) / NEIGHBORS_PER_BLOCK)
    )
    pairs = centers.selectExpr(
        "state_code AS center_state",
        "block",
        "fips AS center",
        "explode(nearby) AS fips",
    ).union(counties.selectExpr("state_code", "0", "null", "fips"))
    block_members = pairs.groupBy(*_BLOCK_KEYS, "fips").agg(
        F.expr("any(center <=> fips) AS is_center")
    )
    center_only_columns = {
        name: F.when(F.col("is_center"), F.col(name)) for name in ("nearby", "steps")
    }
    return block_members.join(counties, "fips").withColumns(center_only_columns)


def _scan_block(config: ScanConfig, counties: pd.DataFrame) -> pd.DataFrame:
    """Find clusters around one block's centers. The input includes nearby out-of-state counties."""
    counties = counties.set_index("fips").sort_index()
    centers = counties.index[counties["is_center"]].to_list()
    in_state_zone = (counties["block"] == 0) & (
        counties["state_code"] == counties["center_state"]
    )
    clusters = find_clusters(
        counties, centers, counties.index[in_state_zone].to_list(), config
    )
    return pd.DataFrame(clusters, columns=Cluster._fields)


def _explode_cluster_cells(clusters: DataFrame) -> DataFrame:
    """Deduplicate clusters, keeping the best score, and explode to one row per county and month."""
    best = F.max(F.struct("score", "observed", "expected")).alias("best")
    deduplicated = materialize(clusters.groupBy("members", "first", "last").agg(best))
    return deduplicated.selectExpr(
        "sha1(array_join(members, ' ')) AS zone",
        "first",
        "last",
        "best.*",
        "explode(members) AS fips",
    ).withColumn("month", F.explode(F.sequence("first", "last")))


def _select_disjoint_clusters(cells: DataFrame) -> DataFrame:
    """Greedily select non-overlapping candidates in descending score order.

    Each iteration selects every candidate that ranks highest in all of its cells.
    """
    cell_keys = ["fips", "month"]
    rank_key = F.struct(F.round("score", 9), *CANDIDATE_KEYS)
    selected = cells.limit(0)
    while not cells.isEmpty():
        outranked = with_group_totals(cells, cell_keys, best=F.max(rank_key)).where(
            F.col("best") != rank_key
        )
        top_ranked = _drop_overlapping_candidates(cells, outranked)
        selected = selected.unionByName(top_ranked)
        cells = _drop_overlapping_candidates(
            cells, cells.join(top_ranked.select(cell_keys), cell_keys, "left_semi")
        )
    return selected


def _drop_overlapping_candidates(cells: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Drop all cells of every candidate that appears in `conflicts`."""
    return materialize(
        cells.join(
            conflicts.select(CANDIDATE_KEYS).distinct(), CANDIDATE_KEYS, "left_anti"
        )
    )


def _summarize_clusters(cells: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Return one row per cluster and county, using the cluster's smallest panel key as its ID."""
    min_panel_key = F.min("fips") * 1_000_000 + month_number_to_yearmonth(
        F.min("month")
    )
    county_count = F.expr("count_if(month = first)")
    cells = materialize(
        with_group_totals(
            cells, CANDIDATE_KEYS, cluster_id=min_panel_key, counties=county_count
        )
    )
    source_cells = cells.selectExpr("fips", "month", "cluster_id AS node")
    neighbor_cells = source_cells.toDF("neighbor", "month", "other")
    edges = source_cells.join(neighbors, "fips").join(
        neighbor_cells, ["neighbor", "month"]
    )
    outbreaks = connected_components(edges, []).withColumnRenamed("node", "cluster_id")
    members = cells.where("month = first").join(outbreaks, "cluster_id", "left")
    return members.select(
        F.coalesce("root", "cluster_id").alias("outbreak_id"),
        "cluster_id",
        "fips",
        "counties",
        *(
            month_number_to_yearmonth(F.col(bound)).alias(f"{bound}_yearmonth")
            for bound in ("first", "last")
        ),
        "observed",
        "expected",
        F.expr("observed / expected AS relative_risk"),
        "score",
    )
