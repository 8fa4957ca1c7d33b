"""Test the operators that handle skewed keys and long graph paths against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise, zip_longest

import pytest
from pyspark.sql import functions as F

from tests.building import (
    COUNTIES,
    STATES,
    make_county_rows,
    line,
    place,
    write_tables,
    make_death_line_rows,
)
from tests.comparing import assert_same_table, run_sql
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.operators import joins, ordering
from vitalgrid.operators.geography import attach_state
from vitalgrid.operators.graphs import connected_components, resolve_chains
from vitalgrid.operators.kmeans import refine_clusters
from vitalgrid.operators.population import attach_population
from vitalgrid.plans.definitions import load_sql_definitions
from vitalgrid.plans.extracts.tabulations import custom_recode_crosstab
from vitalgrid.plans.provisional.certificates import link_certificates_to_records
from vitalgrid.plans.quality.losses import quarantine_dropped_records
from vitalgrid.plans.rates.areas import death_concentration
from vitalgrid.plans.spatial.regions import publishable_regions
from vitalgrid.sources.schemas import SCHEMAS


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(joins, "SMALL_FILE_BYTES", -1)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def tiny_slices(monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 5)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_uses_salting_when_too_large_to_broadcast(
    spark, no_broadcasts, how
):
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 = 0, 1, nullif(id % 10, 7)) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    joined_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in joined_df._jdf.queryExecution().optimizedPlan().toString()
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_lookup_join_salts_only_hot_keys_for_large_lookup(
    spark, no_broadcasts, set_option
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 7500) AS key"
    )
    lookup_df = spark.range(7500).selectExpr("id AS key", "id * 10 AS value")
    joined_df = joins.lookup_join(df, lookup_df, ["key"])
    rows = joined_df.selectExpr("key", "spark_partition_id()").collect()
    partitions_per_key = Counter(key for key, _ in set(rows))
    assert (
        len(rows) == 60_000
        and partitions_per_key.pop(0) >= 4
        and set(partitions_per_key.values()) == {1}
    )


def test_running_totals_handle_skewed_group_with_outlier_ids(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 20)
    groups = {
        "hot": [-(2**63), *range(400), 2**63 - 2, 2**63 - 1],
        "cold": [3, 8],
        "lone": [5],
    }
    rows = [(key, id_, id_ % 7) for key, ids in groups.items() for id_ in ids]
    df = create_literal_df(spark, rows[::-1], "key string, id bigint, n int")
    expected = [
        (key, id_, id_ % 7, running_total, sum(i % 7 for i in ids))
        for key, ids in groups.items()
        for id_, running_total in zip(ids, accumulate(i % 7 for i in ids), strict=True)
    ]
    totals_df = ordering.with_running_totals(df, ["key"], "id", ["n"])
    assert sorted(totals_df.collect()) == sorted(expected)

    bucketed_df, bucket_cols, _ = ordering._bucket_large_groups(
        df, ["key"], "id", ["n"]
    )
    assert (
        bucketed_df.groupBy("key", *bucket_cols).count().agg(F.max("count")).first()[0]
        <= 20
    )


def test_pair_by_rank_pairs_rows_in_id_order(spark, tiny_slices):
    ids_by_key = {
        "a": (range(0, 90, 3), range(0, 40, 2)),
        "b": ([7], [9, 8, 7]),
        "c": ([1], []),
    }
    rows = [
        (key, i, ids is sides[0])
        for key, sides in ids_by_key.items()
        for ids in sides
        for i in ids
    ]
    pairs_df = ordering.pair_by_rank(
        create_literal_df(spark, rows, "key string, id int, is_left boolean"), ["key"]
    )
    assert Counter(pairs_df.collect()) == Counter(
        (key, len(left), len(right), *pair)
        for key, (left, right) in ids_by_key.items()
        for pair in zip_longest(sorted(left), sorted(right))
    )


@pytest.mark.parametrize(
    "job",
    [death_concentration, link_certificates_to_records, quarantine_dropped_records],
)
def test_large_data_code_paths_match_reference_sql(
    spark, awkward, tiny_slices, no_broadcasts, job
):
    assert_same_table(
        job(spark, awkward), run_sql(awkward, load_sql_definitions()[job.__name__])
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = random.Random(1).sample(range(1000, 2000), 150)
    graphs = {
        ("a", min(path)): list(pairwise(path)),
        ("a", 1): [(99, leaf) for leaf in range(1, 60)] + [(5, 5), (99, 1)],
        ("b", 2): list(pairwise([9, 2, 7, 4, 1000, 9])),
    }
    edges = [(key, *edge) for (key, _), graph in graphs.items() for edge in graph]
    actual_df = connected_components(
        create_literal_df(spark, edges, "key string, node int, other int"), ["key"]
    )
    expected = {
        (key, n, root)
        for (key, root), graph in graphs.items()
        for edge in graph
        for n in edge
    }
    assert sorted(actual_df.collect()) == sorted(
        row for row in expected if row[1] != row[2]
    )


def test_resolve_chains_handles_long_chains_cycles_and_dead_ends(spark):
    rng = random.Random(2)
    successors = dict(pairwise(range(1000, 1071))) | {
        n: rng.randrange(120) for n in range(100)
    }
    targets = {1070, 1003, 3, 110}
    expected = []
    for start in {*successors, *targets}:
        node, steps = start, 0
        while node not in targets and node in successors and steps <= len(successors):
            node, steps = successors[node], steps + 1
        expected += [(start, node, steps)] * (node in targets)
    edges_df = create_literal_df(spark, successors.items(), "node int, successor int")
    actual_df = resolve_chains(
        edges_df, create_literal_df(spark, zip(targets), "node int")
    )
    assert sorted(actual_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([[1.1, 2.0]] * 5, 1),
        ([[0.0, 1.0], [1.0, 0.0], [0.0, 1.0], [0.3, 0.7]], 3),
        ([[0.0, 0.0]] * 30 + [[0.0, 9.0], [9.0, 0.0], [4.0, 5.0], [4.0, 5.1]], 4),
    ],
)
def test_kmeans_fills_empty_clusters_up_to_distinct_point_count(
    spark, points, clusters
):
    points_df = create_literal_df(
        spark, enumerate(points), "id int, point array<double>"
    )
    rows_by_cluster = defaultdict(list)
    for row in sorted(refine_clusters(points_df, F.lit(0), 4, 2).collect()):
        rows_by_cluster[row.cluster].append(row)
    assert list(rows_by_cluster) == list(range(1, clusters + 1))
    assert all(row.distance < 0.01 for rows in rows_by_cluster.values() for row in rows)


def test_duplicate_state_name_does_not_duplicate_counties(spark):
    states_df = create_literal_df(
        spark, [("XA", "Alabama", 77), *STATES], SCHEMAS["states"]
    )
    joined_df = attach_state(
        create_literal_df(spark, COUNTIES, SCHEMAS["counties"]), states_df
    )
    assert sorted(joined_df.select("fips", "state_fips").collect()) == [
        (1001, 1),
        (1003, 1),
        (56045, 56),
    ]


def test_attach_population_accepts_default_for_unmatched_rows(spark):
    panel_df = create_literal_df(
        spark, [(1001, 2005, "Alabama")], "fips int, year int, state string"
    )
    wrong_state_df = panel_df.selectExpr(
        "fips", "year", "'Wyoming' AS state", "9L AS poptot"
    )
    assert attach_population(panel_df, wrong_state_df).first().poptot is None
    assert attach_population(panel_df, wrong_state_df, missing=0).first().poptot == 0


def test_custom_recode_rules_with_default_cover_all_deaths(spark, awkward):
    rules = [
        ("age > 50", "ancient"),
        (F.col("sex") == "F", "Mrs. X"),
        ("fips = 1001", "Mrs. X"),
    ]
    crosstab_df = custom_recode_crosstab(spark, awkward, rules, default="the rest")
    assert crosstab_df.columns[3:] == ["opioid_death", "ancient", "Mrs. X", "the rest"]
    assert all(
        row[3] == row[5] + row[6] and row[4] == 0 for row in crosstab_df.collect()
    )


def test_publishable_regions_handle_longest_possible_path_within_state(spark, tmp_path):
    county_path = list(range(1000, 2000))
    deaths = [line(**place(fips)) for fips in (1000, 1998, 56001) for _ in range(10)]
    data = write_tables(
        tmp_path,
        death_lines=make_death_line_rows({2018: deaths}),
        counties=make_county_rows(*county_path, 56001, 56002),
        county_borders=[*pairwise(county_path), (1499, 56001), (1000, 56002)],
    )
    regions = {row.fips: row[2:] for row in publishable_regions(spark, data).collect()}
    assert regions[1499] == (1000, 499, 500, 10)
    assert regions[1500] == (1998, 498, 500, 10)
    assert regions[56002] == (None, None, None, None)
