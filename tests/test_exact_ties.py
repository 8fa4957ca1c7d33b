"""Tests for perfect fits and exact ties, where floating-point error must not affect results."""

from itertools import product

import pytest

from tests.building import line, place, write_tables, make_death_line_rows
from vitalgrid.plans.causes.patterns import frequent_cause_sets
from vitalgrid.plans.rates.areas import death_concentration
from vitalgrid.plans.rates.county_rates import (
    empirical_bayes_county_rates,
    top_counties_by_rate,
)
from vitalgrid.plans.spatial.neighbors import spatial_autocorrelation
from vitalgrid.plans.spatial.regions import hotspot_clusters
from vitalgrid.plans.trends.county_trends import county_rate_trends
from vitalgrid.plans.trends.state_trends import state_trend_breaks
from vitalgrid.plans.trends.trajectories import county_trajectory_clusters

YEARS = (2016, 2017, 2018)
COUNTY_SCALE_FACTORS = {1001: 1, 1003: 3, 56045: 7}


@pytest.fixture(scope="module")
def level(tmp_path_factory) -> str:
    """Write a dataset in which counties of different sizes share one constant monthly rate.

    The rate is not exactly representable in floating point.
    """
    annual_lines = [
        line(month=m, **place(f))
        for f in COUNTY_SCALE_FACTORS
        for m in range(1, 13)
        for _ in range(COUNTY_SCALE_FACTORS[f])
    ]
    population = [
        (place(f)["state"], f, y, 9973 * COUNTY_SCALE_FACTORS[f])
        for f, y in product(COUNTY_SCALE_FACTORS, YEARS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("level"),
        death_lines=make_death_line_rows(dict.fromkeys(YEARS, annual_lines)),
        county_population=population,
        county_borders=[(1001, 1003), (1003, 56045)],
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (county_rate_trends, ["slope", "r_squared"], {(0, None)}),
        (death_concentration, ["gini", "counties_for_half"], {(0, 1)}),
        (spatial_autocorrelation, ["pairs", "morans_i"], {(2, None)}),
        (empirical_bayes_county_rates, ["weight"], {(0,)}),
        (hotspot_clusters, ["fips"], set()),
        (county_trajectory_clusters, ["cluster", "distance"], {(1, 0)}),
        (
            top_counties_by_rate,
            ["position", "fips"],
            {(1, 1003), (2, 1001), (1, 56045)},
        ),
        (
            state_trend_breaks,
            ["break_yearmonth", "slope_after", "squared_error"],
            {(201701, 0, 0)},
        ),
    ],
)
def test_uniform_rates_give_exact_results(spark, level, job, columns, expected):
    assert set(job(spark, level).select(columns).collect()) == expected


def test_finds_piecewise_linear_breakpoint_with_zero_error(spark, tmp_path):
    lines = {year: [] for year in YEARS}
    for index, (year, month) in enumerate(product(YEARS, range(1, 13))):
        lines[year] += [line(month=month)] * (20 - index + 4 * max(0, index - 17))
    result_df = state_trend_breaks(
        spark, write_tables(tmp_path, death_lines=make_death_line_rows(lines))
    )
    assert result_df.drop("deaths").collect() == [
        (1, 201706, pytest.approx(-1), pytest.approx(3), 0)
    ]


def test_itemset_at_exactly_min_support_is_frequent(spark, tmp_path):
    blocks = ["A10 B20"] * 11 + ["C30"] * 10 + ["    "] * 1079
    lines = make_death_line_rows({2018: [line(contributing=block) for block in blocks]})
    result_df = frequent_cause_sets(spark, write_tables(tmp_path, death_lines=lines))
    assert sorted(row.codes for row in result_df.collect()) == ["A10", "A10 B20", "B20"]
