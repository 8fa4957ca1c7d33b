"""Check that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tests.comparing import query_rows
from vitalgrid.plans.causes import profiles
from vitalgrid.plans.provisional.reporting import approx_reporting_delay_percentiles
from vitalgrid.plans.rates.areas import approx_county_rate_quantiles


@pytest.fixture(params=["large_sample", "awkward"])
def data(request) -> str:
    """Return each dataset. Only the large sample has more profiles than sketches store exactly."""
    return request.getfixturevalue(request.param)


def test_distinct_profiles(spark, data):
    exact = query_rows(
        data,
        """SELECT coalesce(state_code, -1), coalesce(year, -1), count(*), count(DISTINCT mentions)
        FROM deaths GROUP BY CUBE (state_code, year) ORDER BY ALL""",
    )
    actual = sorted(profiles.approx_distinct_cause_profiles(spark, data).collect())
    for row, (*keys, distinct) in zip(actual, (r.values() for r in exact), strict=True):
        assert list(row[:3]) == keys
        assert abs(row.profiles - distinct) <= max(0.05 * distinct, 3)


def test_frequent_profiles(spark, data):
    counts = query_rows(data, "SELECT mentions, count(*) AS n FROM deaths GROUP BY ALL")
    exact = {" ".join(row["mentions"]): row["n"] for row in counts}
    total = sum(exact.values())
    actual = profiles.approx_frequent_cause_profiles(spark, data).collect()
    assert {row.profile for row in actual} >= {
        name for name, n in exact.items() if n >= total / 500
    }
    for profile, estimate, total_deaths in actual:
        assert total_deaths == total
        assert abs(estimate - exact[profile]) <= total / 1000 <= exact[profile]


def assert_quantiles_within_rank_error(actual, groups, percentiles):
    values = {
        tuple(keys): sorted_values
        for *keys, sorted_values in (r.values() for r in groups)
    }
    assert sorted(row[:-2] for row in actual) == sorted(
        (*k, p) for k in values for p in percentiles
    )
    for *keys, percentile, size, value in actual:
        sorted_values = values[tuple(keys)]
        assert size == len(sorted_values) and value in sorted_values
        target_rank = size * percentile / 100
        tolerance = size / 200 + 1
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert min_rank - tolerance <= target_rank <= max_rank + tolerance


def test_county_rate_quantiles(spark, data):
    groups = query_rows(
        data, "SELECT year, list(rate ORDER BY rate) FROM covered GROUP BY ALL"
    )
    actual = approx_county_rate_quantiles(spark, data).collect()
    assert_quantiles_within_rank_error(actual, groups, (10, 25, 50, 75, 90, 99))


def test_reporting_delay_percentiles(spark, data):
    groups = query_rows(
        data,
        """SELECT state_code, is_overdose, list_sort(list(received_at::DATE - died_at::DATE))
        FROM provisional_deaths WHERE received_at::DATE >= died_at::DATE GROUP BY ALL""",
    )
    actual = approx_reporting_delay_percentiles(spark, data).collect()
    assert_quantiles_within_rank_error(actual, groups, (50, 90, 99))
