"""Test jobs on small inputs against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tests.building import line, write_table, write_tables, make_death_line_rows
from vitalgrid.plans.provisional.certificates import certificate_reclassifications
from vitalgrid.plans.provisional.reporting import provisional_counts_as_of
from vitalgrid.plans.quality.audits import drug_specificity_by_state
from vitalgrid.plans.rates.county_rates import county_year_rates
from vitalgrid.plans.rates.standardized import age_adjusted_rates
from vitalgrid.plans.spatial.regions import harmonized_county_month_series
from vitalgrid.plans.trends.county_trends import county_spike_alerts
from vitalgrid.streaming.feed import stream_overdose_bursts
from vitalgrid.streaming.inbox import watch_table

HEART_DISEASE_RECORD = line(underlying="I219", contributing="    ")
NEW_YEAR = datetime(2018, 1, 1)


def notices(*entries: tuple[int, int, str | None]) -> list[tuple]:
    """Build notice rows from (certificate ID, month received, record line) tuples.

    Later entries get higher revisions. An entry without a line produces a void notice.
    """
    return [
        (
            seq,
            certificate_id,
            seq,
            "amend" if text else "void",
            NEW_YEAR,
            received_at,
            text,
        )
        for seq, (certificate_id, month, text) in enumerate(entries)
        for received_at in [datetime(2018, month, 15)]
    ]


def test_county_rates_and_confidence_intervals(spark, tmp_path):
    lines = make_death_line_rows(
        {2005: [line()] * 4 + [line(state="WY", county=45)] * 20}
    )
    population = [
        ("AL", 1001, 2005, 50_000),
        ("AL", 1003, 2005, 100_000),
        ("AL", 56045, 2005, 9),
    ]
    data = write_tables(tmp_path, death_lines=lines, county_population=population)
    expected = [
        (1001, 2005, 4, 50_000, 8.0, 2.152, 20.482, True),
        (1003, 2005, 0, 100_000, 0.0, 0.0, 3.668, True),
        (56045, 2005, 20, None, None, None, None, False),
    ]
    rows = sorted(map(tuple, county_year_rates(spark, data).collect()))
    assert rows == [pytest.approx(row, abs=1e-3) for row in expected]


def test_equal_age_specific_rates_give_equal_adjusted_rates(spark, tmp_path):
    """Both states have rates of 100 and 300 in two age bands, each half of the total population."""
    alabama = [line(age=1)] * 3 + [line(age=2)] * 3
    wyoming = [line(age=age, state="WY", county=45) for age in [1] + [2] * 9]
    strata = [
        (1001, 2005, "M", "white", [3000, 1000]),
        (56045, 2005, "M", "white", [1000, 3000]),
    ]
    lines = make_death_line_rows({2005: [*alabama, *wyoming, line(age=3)]})
    data = write_tables(tmp_path, death_lines=lines, population_strata=strata * 2)
    expected = [
        (1, 2005, 6, 4000, 150, 200, 91.287),
        (56, 2005, 10, 4000, 250, 200, 70.711),
    ]
    rows = sorted(map(tuple, age_adjusted_rates(spark, data).collect()))
    assert rows == [pytest.approx(row, abs=1e-3) for row in expected]


def test_spike_alert_requires_two_year_baseline_and_three_deaths(spark, tmp_path):
    lines = {
        2005: [line()] * 5,
        2006: [HEART_DISEASE_RECORD],
        2007: [line()] * 3 + [line(county=3)] * 2,
    }
    alerts_df = county_spike_alerts(
        spark, write_tables(tmp_path, death_lines=make_death_line_rows(lines))
    )
    assert alerts_df.collect() == [(1001, 2007, 1, 3, 5, 0.25, 5.5)]


def test_provisional_counts_reflect_amendments_and_voids(spark, tmp_path):
    notice_rows = notices(
        (1, 1, HEART_DISEASE_RECORD),
        (2, 1, line()),
        (1, 2, line()),
        (3, 2, HEART_DISEASE_RECORD),
        (2, 4, None),
    )
    counts_df = provisional_counts_as_of(
        spark, write_tables(tmp_path, death_notices=notice_rows * 2)
    )
    assert sorted(counts_df.collect()) == [
        (201801, 0, 2, 1),
        (201801, 1, 3, 2),
        (201801, 2, 3, 2),
        (201801, 3, 2, 1),
    ]


def test_reclassifications_compare_first_and_latest_notice(spark, tmp_path):
    pending = line(underlying="   ")
    initial_entries = (
        (1, 1, pending),
        (2, 1, pending),
        (3, 1, line()),
        (4, 1, HEART_DISEASE_RECORD),
    )
    notice_rows = notices(
        *initial_entries, (1, 2, line()), (2, 2, line(county=3)), (3, 2, None)
    )
    changes_df = certificate_reclassifications(
        spark, write_tables(tmp_path, death_notices=notice_rows)
    )
    assert sorted(changes_df.collect()) == [
        ("opioid", "void", 1, 0),
        ("other_cause", "other_cause", 1, 0),
        ("pending", "opioid", 2, 1),
    ]


def test_late_arriving_death_merges_two_bursts(spark, no_deaths, tmp_path):
    def ingest_and_collect_bursts(*hours: int) -> list[tuple]:
        notice_rows = [
            (h, h, 1, "report", NEW_YEAR + timedelta(hours=h), NEW_YEAR, line())
            for h in hours
        ]
        write_table(
            tmp_path / "inbox" / f"{hours[0]}.parquet", "death_notices", notice_rows
        )
        stream = watch_table(spark, "death_notices", str(tmp_path / "inbox"))
        return sorted(
            stream_overdose_bursts(stream, no_deaths, str(tmp_path / "out")).collect()
        )

    assert ingest_and_collect_bursts(0, 24, 168, 170, 243) == [
        (1001, date(2018, 1, 1), date(2018, 1, 2), 86_400, 2),
        (1001, date(2018, 1, 8), date(2018, 1, 8), 7_200, 2),
    ]
    assert ingest_and_collect_bursts(96, 24) == [
        (1001, date(2018, 1, 1), date(2018, 1, 8), 612_000, 5)
    ]


def test_retired_fips_codes_map_to_current_county(spark, tmp_path):
    lines = make_death_line_rows(
        {2005: [line(county=county) for county in (1, 101, 102, 102, 201)]}
    )
    changes = [(1101, 1102), (1102, 1001), (1201, 1202)]
    data = write_tables(tmp_path, death_lines=lines, county_changes=changes)
    rows = harmonized_county_month_series(spark, data).collect()
    assert len(rows) == 36 and [row for row in rows if row.opioid_death] == [
        (1001, 2005, 1, 4, 3)
    ]


def test_years_are_comparable_when_drug_specificity_is_high(spark, tmp_path):
    unspecified = line(contributing="T509")
    lines = {
        2005: [line(), unspecified],
        2006: [*[line()] * 4, unspecified],
        2007: [*[line()] * 9, unspecified],
    }
    data = write_tables(tmp_path, death_lines=make_death_line_rows(lines))
    assert sorted(
        drug_specificity_by_state(spark, data).filter("state_code = 1").collect()
    ) == [
        (1, 2005, 2, 1, 0.5, None, False),
        (1, 2006, 5, 4, 0.8, 0.5, False),
        (1, 2007, 10, 9, 0.9, 0.8, True),
    ]
