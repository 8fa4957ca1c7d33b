"""Tests for the space-time cluster scan and risk model, using deaths simulated from known risks."""

import math
from itertools import combinations, combinations_with_replacement, pairwise, product

import numpy as np
import pytest

from tests.building import (
    make_county_rows,
    line,
    place,
    write_tables,
    make_death_line_rows,
)
from tests.comparing import query_rows
from vitalgrid.plans.spatial.risk import space_time_risk_model
from vitalgrid.plans.spatial.scan import space_time_cluster_scan
from vitalgrid.plans.spatial.zones import (
    ScanConfig,
    find_excess_windows,
    grow_connected_zones,
)

# A chain of 40 adjacent counties, split evenly between two states.
COUNTY_CHAIN = [*range(1001, 1021), *range(56001, 56021)]
YEARS = range(2011, 2016)
MONTHS = list(product(YEARS, range(1, 13)))
COUNTY_POPULATION = 100_000


def write_poisson_study(folder, means: np.ndarray, seed: int = 3) -> str:
    """Write a study with county-month death counts drawn from a Poisson with the given means."""
    return write_study_from_counts(
        folder, np.random.default_rng(seed).poisson(means), list(pairwise(COUNTY_CHAIN))
    )


def write_study_from_counts(
    folder, counts: np.ndarray, borders: list[tuple[int, int]], fips_codes=COUNTY_CHAIN
) -> str:
    lines = {year: [] for year in YEARS}
    for (fips, (year, month)), count in zip(
        product(fips_codes, MONTHS), counts.ravel(), strict=True
    ):
        lines[year] += [line(month=month, **place(fips))] * count
    return write_tables(
        folder,
        death_lines=make_death_line_rows(lines),
        counties=make_county_rows(*fips_codes),
        county_borders=borders,
        county_population=[
            (place(f)["state"], f, y, COUNTY_POPULATION)
            for f, y in product(fips_codes[1:], YEARS)
        ],
        population_strata=[
            (f, y, "M", "white", [0, 0, 0, 0, COUNTY_POPULATION])
            for f, y in product(fips_codes, YEARS)
        ],
    )


def make_baseline_means() -> np.ndarray:
    """Return outbreak-free means with a shared upward trend and one county at a constant 10x."""
    means = np.outer(np.ones(len(COUNTY_CHAIN)), np.linspace(1, 3, len(MONTHS)))
    means[5] *= 10
    return means


def test_scan_ignores_baseline_levels_and_trends(spark, tmp_path):
    means = make_baseline_means()
    means[20:] *= np.repeat([1, 1.5, 2, 3, 4], 12)
    assert (
        space_time_cluster_scan(spark, write_poisson_study(tmp_path, means)).collect()
        == []
    )


def test_scan_detects_cross_state_outbreak(spark, tmp_path):
    means = make_baseline_means()
    means[17:23, 22:27] *= 10
    means[30, [4, 50]] = 30
    clusters = space_time_cluster_scan(
        spark, write_poisson_study(tmp_path, means)
    ).collect()
    outbreaks = {}
    for row in clusters:
        key = (row.outbreak_id, row.first_yearmonth, row.last_yearmonth)
        outbreaks[key] = sorted([*outbreaks.get(key, []), row.fips])
    assert outbreaks == {
        (1018201211, 201211, 201303): COUNTY_CHAIN[17:23],
        (56011201105, 201105, 201105): [56011],
        (56011201503, 201503, 201503): [56011],
    }
    assert all(row.p_value <= 0.05 and row.relative_risk > 2 for row in clusters)


@pytest.mark.parametrize("start", [18, 24, 48])
def test_statewide_outbreak_is_not_absorbed_into_baseline(spark, tmp_path, start):
    yearmonths = tuple(
        100 * year + month for year, month in (MONTHS[start], MONTHS[start + 11])
    )
    means = make_baseline_means()
    means[20:, start : start + 12] *= 5
    clusters = space_time_cluster_scan(
        spark, write_poisson_study(tmp_path, means)
    ).collect()
    assert sorted(row.fips for row in clusters) == COUNTY_CHAIN[20:]
    assert {(row.first_yearmonth, row.last_yearmonth) for row in clusters} == {
        yearmonths
    }
    assert clusters[0].relative_risk == pytest.approx(5, rel=0.2)


def test_scan_detects_chain_of_individually_insignificant_counties(spark, tmp_path):
    grid = np.reshape(COUNTY_CHAIN, (5, 8))
    borders = [
        pair
        for grid_line in [*grid.tolist(), *grid.T.tolist()]
        for pair in pairwise(grid_line)
    ]
    counts = np.full((len(COUNTY_CHAIN), len(MONTHS)), 2)
    chain = [9, 10, 18, 19]
    counts[chain, 30:36] = 5
    data = write_study_from_counts(tmp_path, counts, borders)
    assert space_time_cluster_scan(spark, data, nearby_steps=0).collect() == []
    clusters = space_time_cluster_scan(spark, data).collect()
    assert sorted((row.fips, row.counties) for row in clusters) == [
        (COUNTY_CHAIN[i], 4) for i in chain
    ]


def test_hub_county_does_not_mask_chain_or_statewide_clusters(spark, tmp_path):
    fips_codes = list(range(1001, 1081))
    borders = [
        *pairwise(fips_codes),
        *((fips_codes[0], fips) for fips in fips_codes[2:]),
    ]
    counts = np.full((len(fips_codes), len(MONTHS)), 2)
    counts[72:76, 30:36] = 5
    counts[:, 10] = 6
    clusters = space_time_cluster_scan(
        spark, write_study_from_counts(tmp_path, counts, borders, fips_codes)
    ).collect()
    actual = sorted((row.counties, row.fips) for row in clusters)
    assert actual == [(4, fips) for fips in fips_codes[72:76]] + [
        (80, fips) for fips in fips_codes
    ]


@pytest.mark.parametrize("seed", range(10))
def test_zone_growth_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    row_idx, col_idx = np.divmod(np.arange(9), 3)
    adjacency = abs(row_idx[:, None] - row_idx) + abs(col_idx[:, None] - col_idx) == 1
    deaths = rng.poisson(np.where(np.isin(range(9), [0, 1, 4, 5, 8]), 40, 10))[:, None]

    def score(zone):
        subgraph = adjacency[np.ix_(zone, zone)] | np.eye(len(zone), dtype=bool)
        observed = deaths[list(zone)].sum()
        expected = 10 * len(zone)
        penalty = (len(zone) - 1) * (1 + math.log(24 / 9 - 1)) + math.log(2)
        is_connected = np.linalg.matrix_power(subgraph, 9).all()
        return is_connected * (
            observed * math.log(observed / expected) - observed + expected - penalty
        )

    zones = [
        (0, *others) for size in range(9) for others in combinations(range(1, 9), size)
    ]
    (actual,) = grow_connected_zones(
        deaths, np.full((9, 1), 10.0), adjacency, ScanConfig(np.arange(1), 0)
    )
    assert actual[-1] == pytest.approx(max(map(score, zones)))


def test_clusters_match_source_counts_and_do_not_overlap(spark, sample):
    deaths = {
        (r["fips"], r["yearmonth"]): r["deaths"]
        for r in query_rows(sample, "FROM monthly")
    }
    clusters = space_time_cluster_scan(spark, sample).collect()
    assert clusters
    months = {month for _, month in deaths}
    for row in {row.cluster_id: row for row in clusters}.values():
        counties = [
            other.fips for other in clusters if other.cluster_id == row.cluster_id
        ]
        window = [
            month
            for month in months
            if row.first_yearmonth <= month <= row.last_yearmonth
        ]
        assert row.counties == len(counties)
        assert row.observed == sum(
            deaths.pop(cell) for cell in product(counties, window)
        )


@pytest.mark.parametrize("seed", range(20))
def test_best_window_matches_brute_force_search(seed):
    rng = np.random.default_rng(seed)
    months = np.array([*range(12), *range(24, 48)])
    expected = rng.uniform(0.1, 3, len(months))
    deaths = rng.poisson(expected * rng.choice([1, 1, 3], len(months)))

    def score(first, last):
        observed = deaths[first : last + 1].sum()
        baseline = expected[first : last + 1].sum()
        is_contiguous = months[last] - months[first] == last - first
        if not is_contiguous or observed <= baseline:
            return 0
        length = last - first + 1
        return (
            observed * math.log(observed / baseline)
            - observed
            + baseline
            - math.log(length * (length + 1))
        )

    best_score = max(
        score(*window)
        for window in combinations_with_replacement(range(len(months)), 2)
    )
    assert next(find_excess_windows(deaths, expected, ScanConfig(months, 0.1)))[
        -1
    ] == pytest.approx(best_score)


def test_smoothed_risks_are_accurate_and_intervals_are_calibrated(spark, tmp_path):
    space, time = np.meshgrid(
        np.arange(len(COUNTY_CHAIN)), np.arange(len(MONTHS)), indexing="ij"
    )
    true_risk = 3 * np.exp(0.7 * np.sin(space / 4 + time / 30))
    risks_df = space_time_risk_model(spark, write_poisson_study(tmp_path, true_risk))
    pdf = (
        risks_df.orderBy("fips", "year", "month")
        .toArrow()
        .to_pandas()
        .assign(truth=true_risk.ravel())
    )

    def mse(estimate):
        return ((estimate - pdf.truth) ** 2).mean()

    assert mse(pdf.risk) < 0.2 * min(mse(pdf.deaths), mse(pdf.expected))
    assert 0.9 <= pdf.truth.between(pdf.risk_low, pdf.risk_high).mean() <= 0.995
    assert pdf.expected.sum() == pytest.approx(pdf.deaths.sum())


def test_risk_model_includes_counties_without_strata_or_neighbors(spark, awkward):
    pdf = space_time_risk_model(spark, awkward).toArrow().to_pandas()
    assert len(pdf) == len(query_rows(awkward, "FROM grid"))
    assert (
        pdf.deaths.sum()
        == query_rows(awkward, "SELECT sum(deaths) AS n FROM strata")[0]["n"]
    )
    assert (pdf.risk_low >= 0).all() and pdf.risk.between(
        pdf.risk_low, pdf.risk_high
    ).all()
