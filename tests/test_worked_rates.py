"""Test rates, shares and trends for three counties against hand-computed results."""

import pytest

from tests.building import line, write_tables, make_death_line_rows
from vitalgrid.catalog import get_batch_jobs

ONE_YEAR_EXPECTED = {
    "death_concentration": [(2005, 3, 9, 2 / 3, 1)],
    "spatial_autocorrelation": [(2005, 3, 2, -0.75)],
    "neighbor_pooled_rates": [
        (1001, 2005, 2, 3, 9, 50_000, 18, 60),
        (1003, 2005, 1, 2, 9, 20_000, 45, 30),
        (56045, 2005, 1, 2, 6, 40_000, 15, 0),
    ],
    "hotspot_clusters": [
        (2005, 1001, 6, 1001, 2, 9, 45),
        (2005, 1003, 3, 1001, 2, 9, 45),
    ],
    "empirical_bayes_county_rates": [
        (1001, 2005, 6, 60, 13 / 18, 48.333),
        (1003, 2005, 3, 30, 13 / 18, 26.667),
        (56045, 2005, 0, 0, 39 / 44, 2.045),
    ],
    "years_of_life_lost": [(1, 2005, 9, 405, 450, 0.9), (56, 2005, 0, 0, 0, None)],
    "opioid_benzo_overlap": [
        (1001, 2005, 4, 0, 2, 0, 1 / 3),
        (1003, 2005, 3, 0, 0, 0, 0),
        (56045, 2005, 0, 0, 0, 0, None),
    ],
    "standardized_mortality_ratios": [
        (1001, 2005, 6, 1, 6),
        (1003, 2005, 3, 2, 1.5),
        (56045, 2005, 0, 6, 0),
    ],
    "race_sex_rate_ratios": [
        (1, 2005, "M", "black", 3, 2000, 150, 0.25),
        (1, 2005, "M", "white", 6, 1000, 600, 1),
        (56, 2005, "M", "white", 0, 6000, 0, None),
    ],
}
THREE_YEAR_EXPECTED = {
    "county_rate_trends": [
        (1001, 3, 3, 2.5, 12.5 / 14),
        (1003, 1, 0, None, None),
        (56045, 0, None, None, None),
    ],
    "fill_population_gaps": [
        (1001, 2005, 100_000, "given", 1, 1),
        (1001, 2006, 100_000, "given", 2, 2),
        (1001, 2007, 100_000, "given", 6, 6),
        (1003, 2005, 2000, "interpolated", 0, 0),
        (1003, 2006, 3000, "given", 0, 0),
        (1003, 2007, 3000, "nearest", 0, 0),
        *((56045, year, None, "missing", 0, None) for year in (2005, 2006, 2007)),
    ],
}


@pytest.fixture(scope="module")
def one_year(tmp_path_factory) -> str:
    """Write a study with county rates of 60, 30 and 0, and an overall rate of 18.

    The first county borders the other two.
    """
    first_county_lines = (
        [line()] * 4 + [line(contributing="T401 T424")] * 2 + [line(underlying="I219")]
    )
    populations = [("AL", 1001, 10_000), ("AL", 1003, 10_000), ("WY", 56045, 30_000)]
    males_aged_30 = [
        (1001, "white", 1000),
        (1003, "black", 2000),
        (56045, "white", 6000),
    ]
    strata = [
        (fips, 2005, "M", race, [0, 0, 0, 0, count])
        for fips, race, count in males_aged_30
    ]
    return write_tables(
        tmp_path_factory.mktemp("one_year"),
        death_lines=make_death_line_rows(
            {2005: first_county_lines + [line(county=3, race=2)] * 3}
        ),
        county_population=[
            (state, fips, 2005, population) for state, fips, population in populations
        ],
        population_strata=strata,
        county_borders=[
            (1001, 1003),
            (1003, 1001),
            (56045, 1001),
            (1003, 1003),
            (1003, 9999),
        ],
    )


@pytest.fixture(scope="module")
def three_years(tmp_path_factory) -> str:
    """Write a study with yearly rates of 1, 2 and 6 in the first county.

    Population data is incomplete for the second county and missing for the third.
    """
    complete_population = [("AL", 1001, year, 100_000) for year in (2005, 2006, 2007)]
    incomplete_population = [
        ("AL", 1003, 2004, 1000),
        ("AL", 1003, 2005, 0),
        ("AL", 1003, 2006, 3000),
    ]
    return write_tables(
        tmp_path_factory.mktemp("three_years"),
        death_lines=make_death_line_rows(
            {2005: [line()], 2006: [line()] * 2, 2007: [line()] * 6}
        ),
        county_population=complete_population + incomplete_population,
    )


def assert_rows(df, expected):
    assert sorted(map(tuple, df.collect())) == [
        pytest.approx(r, abs=1e-3) for r in expected
    ]


@pytest.mark.parametrize("job", ONE_YEAR_EXPECTED)
def test_one_year_results_match_expected(spark, one_year, job):
    assert_rows(get_batch_jobs()[job](spark, one_year), ONE_YEAR_EXPECTED[job])


@pytest.mark.parametrize("job", THREE_YEAR_EXPECTED)
def test_three_year_results_match_expected(spark, three_years, job):
    assert_rows(get_batch_jobs()[job](spark, three_years), THREE_YEAR_EXPECTED[job])


def test_rolling_totals_require_full_twelve_month_window(spark, three_years):
    totals_df = get_batch_jobs()["rolling_twelve_month_deaths"](spark, three_years)
    expected = [
        (1001, 2005, 1, 1, 1, None, None, None),
        (1001, 2006, 1, 2, 2, 2, None, None),
        (1001, 2007, 1, 6, 6, 6, 2, 2),
    ]
    assert_rows(totals_df.filter("fips = 1001 AND month = 1"), expected)
