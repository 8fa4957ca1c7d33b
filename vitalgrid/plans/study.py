"""Derived tables shared by most jobs."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID, OVERDOSE
from vitalgrid.functions.columns import any_of, create_literal_df, named
from vitalgrid.functions.fields import is_record_file, year_from_filename
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS, state_code
from vitalgrid.functions.rates import per_100k
from vitalgrid.functions.recodes import AGE_BANDS, recode_race_group
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.geography import county_years, build_neighbor_pairs
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.notices import (
    PRECEDENCE_COLUMNS,
    get_latest_notices,
    decode_notices,
)
from vitalgrid.operators.panel import (
    assemble_panel,
    count_by_month,
    count_per_code,
    explode_months,
)
from vitalgrid.operators.population import (
    STRATUM_KEYS,
    attach_population,
    explode_strata,
    interpolate_population,
    filter_known_groups,
    population_by_state,
)
from vitalgrid.operators.records import filter_record_lines, select_cohort
from vitalgrid.operators.screens import label_failures, filter_valid_deaths
from vitalgrid.sources.tables import Tables
from vitalgrid.sources.text_files import scan_records

_NUM_NAME_GROUPS = 16


class Study(Tables):
    """A study's input tables and the records, deaths and counts derived from them."""

    @cached_property
    def years(self) -> list[int]:
        """The years of all record files, parsed from file names regardless of file contents."""
        return sorted({row.year for row in self._name_ranges})

    @cached_property
    def _name_ranges(self) -> list[Row]:
        """The min and max record file name per year and hash bucket of the file name prefix."""
        file_name = F.col("file_name")
        year = F.when(is_record_file(file_name), year_from_filename(file_name)).alias(
            "year"
        )
        prefix_bucket = F.pmod(
            F.xxhash64(F.substring(file_name, 1, 4)), F.lit(_NUM_NAME_GROUPS)
        )
        agg_exprs = named(
            first=F.min(file_name), last=F.max(file_name), files=F.count("*")
        )
        ranges = (
            self.deliveries.select(file_name)
            .distinct()
            .groupBy(year, prefix_bucket)
            .agg(*agg_exprs)
        )
        return [row for row in ranges.collect() if row.year is not None]

    @cached_property
    def population(self) -> DataFrame:
        return population_by_state(self.states, self.read("county_population"))

    @cached_property
    def population_groups(self) -> DataFrame:
        """Population by age (`by_age`) per known county, data year, sex and race group."""
        strata = self.read("population_strata").filter(F.col("year").isin(self.years))
        return filter_known_groups(strata.join(self.counties, "fips", "left_semi"))

    @cached_property
    def neighbors(self) -> DataFrame:
        return build_neighbor_pairs(self.read("county_borders"), self.counties)

    @cached_property
    def state_codes(self) -> DataFrame:
        return self.counties.select(state_code()).distinct()

    def records(self, *code_lists: str) -> DataFrame:
        """Return decoded records that match all the named code lists, before validation."""
        return filter_record_lines(
            select_cohort(self.lines, *(self.codebook[name] for name in code_lists))
        )

    def screened_records(self, *code_lists: str) -> DataFrame:
        """Return `records` labeled with their validation failure reason, if any."""
        return label_failures(self.records(*code_lists), self.states, self.counties)

    def deaths(self, *code_lists: str) -> DataFrame:
        """Return records that match all the named code lists and pass validation."""
        return filter_valid_deaths(
            self.records(*code_lists), self.states, self.counties
        )

    def opioid_deaths(self) -> DataFrame:
        return self.deaths(OVERDOSE, OPIOID)

    def data_years(self) -> DataFrame:
        return create_literal_df(self.spark, zip(self.years), "year int")

    def county_years(self) -> DataFrame:
        """Return one row per county and data year."""
        return county_years(self.counties.select("fips", "county", "state"), self.years)

    def state_years(self) -> DataFrame:
        """Return one row per state and data year, for states with at least one county."""
        return cross_join_values(self.state_codes, "year", self.years)

    def populated_county_years(self) -> DataFrame:
        """Return `county_years` with raw `poptot` and `population` (null unless positive)."""
        population = self.population.select(*COUNTY_YEAR_KEYS, "state", "poptot")
        joined = attach_population(self.county_years(), population)
        return joined.withColumn("population", F.expr("if(poptot > 0, poptot, NULL)"))

    def filled_population(self) -> DataFrame:
        """Return the population of every county-year, interpolating missing values."""
        known_population = self.population.filter("poptot > 0").join(
            self.counties, ["fips", "state"], "semi"
        )
        return interpolate_population(self.county_years(), known_population)

    def yearly_rates(self) -> DataFrame:
        """Return `populated_county_years` with opioid deaths and, where defined, rates per 100k."""
        counts = count_deaths(self.opioid_deaths(), COUNTY_YEAR_KEYS)
        yearly_panel = assemble_panel(
            self.populated_county_years(), counts, keys=COUNTY_YEAR_KEYS
        )
        return yearly_panel.withColumn("rate", per_100k("deaths", "population"))

    def covered_rates(self) -> DataFrame:
        """Return `yearly_rates` for county-years with a positive population."""
        return self.yearly_rates().filter("poptot > 0")

    def monthly_deaths(self) -> DataFrame:
        """Count opioid deaths in every county-month, partitioned by county for window functions."""
        spine = self.county_years().select(COUNTY_YEAR_KEYS)
        yearly_counts = count_by_month(self.opioid_deaths(), spine, COUNTY_YEAR_KEYS)
        return explode_months(yearly_counts.repartition("fips"))

    def grouped_opioid_deaths(self) -> DataFrame:
        """Return opioid deaths with the `race_group` join key for `population_groups`."""
        race_group = recode_race_group(F.col("race"), F.col("hispanic"))
        return self.opioid_deaths().withColumn("race_group", race_group)

    def strata_deaths(self) -> DataFrame:
        """Return the population and opioid death count of every populated stratum."""
        deaths_by_age = count_per_code("age", len(AGE_BANDS)).alias("deaths")
        counts = self.grouped_opioid_deaths().groupBy(STRATUM_KEYS).agg(deaths_by_age)
        strata = explode_strata(
            self.population_groups.join(counts, STRATUM_KEYS, "left")
        )
        return strata.withColumn("deaths", F.expr("coalesce(deaths[age - 1], 0)"))

    def described_notices(self) -> DataFrame:
        return decode_notices(self.notices, self.states, self.counties)

    def provisional_deaths(self, **extra_columns: Column) -> DataFrame:
        """Return certificates whose latest notice reports a death, with their county-month keys.

        `extra_columns` are computed per notice before deduplication to avoid shuffling raw lines.
        """
        columns = [
            "certificate_id",
            *PRECEDENCE_COLUMNS,
            "reports",
            *COUNTY_MONTH_KEYS,
            *named(**extra_columns),
        ]
        latest_notices = get_latest_notices(self.described_notices().select(columns))
        return latest_notices.filter("reports").drop("reports", *PRECEDENCE_COLUMNS)

    def with_lines(self, lines: DataFrame) -> "Study":
        """Return a copy of this study that uses `lines`, such as a single delivery or a stream."""
        study = Study(self.spark, self.locations)
        study.lines, study.codebook = lines, self.codebook
        return study

    def in_years(self, years: list[int]) -> "Study":
        """Return a copy of this study restricted to the given data years.

        The file name range filter is logically redundant, but lets Parquet skip other years
        through predicate pushdown.
        """
        file_name = F.col("file_name")
        ranges = [row for row in self._name_ranges if row.year in years]
        if folder := self.raw_path("death_lines"):
            available_years = [row.year for row in ranges]
            gzipped = self.locations.gzipped
            lines = scan_records(
                self.spark, folder, "*.txt", available_years, gzipped=gzipped
            )
        else:
            in_range = any_of(
                [file_name.between(row.first, row.last) for row in ranges]
            )
            lines = self.lines.filter(
                in_range & year_from_filename(file_name).isin(years)
            )
        study = self.with_lines(lines)
        study._name_ranges = ranges
        return study
