"""Stages from counts to published series: building the spine, joining onto it and writing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import BENZO, OPIOID, OVERDOSE
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    COUNTY_YEAR_KEYS,
    make_panel_key,
    make_yearmonth,
)
from vitalgrid.functions.rates import death_rate
from vitalgrid.operators import panel
from vitalgrid.operators.archive import RACE_COUNT_COLUMNS, parse_archive_rows
from vitalgrid.operators.crosstabs import by_education, count_deaths, crosstab
from vitalgrid.operators.geography import (
    attach_state,
    build_month_spine,
    restrict_to_spine,
)
from vitalgrid.operators.population import attach_population, population_by_state
from vitalgrid.operators.screens import (
    crosswalk_state,
    filter_numeric_county,
    filter_numeric_fields,
)
from vitalgrid.plans.panels.county_month import COMBINED_FILE
from vitalgrid.plans.study import Study
from vitalgrid.sources import stored
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import resolve_output_folder


def county_month_grid(spark: SparkSession, data: Data) -> DataFrame:
    """Build the spine with one row per county and month of the data years."""
    return build_month_spine(Study(spark, data).county_years())


def county_states(spark: SparkSession, data: Data) -> DataFrame:
    """Join state codes to each county by state name; the codes are null for unmatched names."""
    study = Study(spark, data)
    with_state = attach_state(study.counties, study.states)
    return with_state.select("fips", "county", "state", "state_fips", "state_abbr")


def panel_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Return the panel key under which each opioid death is counted."""
    panel_key = make_panel_key(*map(F.col, COUNTY_MONTH_KEYS)).alias("fips_bymonth")
    return Study(spark, data).opioid_deaths().select("line_id", panel_key)


def national_months(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per yearmonth across all counties."""
    yearmonth = make_yearmonth(F.col("year"), F.col("month")).alias("yearmonth")
    return count_deaths(Study(spark, data).opioid_deaths(), [yearmonth], "opioid_death")


def counts_on_grid(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid records by reported county-month, then drop counts outside the spine."""
    study = Study(spark, data)
    well_formed = filter_numeric_county(
        filter_numeric_fields(study.records(OVERDOSE, OPIOID))
    )
    counts = count_deaths(
        crosswalk_state(well_formed, study.states), COUNTY_MONTH_KEYS, "opioid_death"
    )
    return restrict_to_spine(counts, build_month_spine(study.county_years()))


def yearly_counts_with_zeros(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths for every county-year, filling missing counts with 0."""
    study = Study(spark, data)
    counts = count_deaths(study.opioid_deaths(), COUNTY_YEAR_KEYS, "opioid_death")
    joined = (
        study.county_years()
        .select(COUNTY_YEAR_KEYS)
        .join(counts, COUNTY_YEAR_KEYS, "left")
    )
    return panel.fill_null_counts(joined, ["opioid_death"])


def opioid_benzo_series(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid and benzodiazepine deaths for every county-month in the spine."""
    study = Study(spark, data)
    agg_exprs = (
        F.count_if(study.codebook[drug].matches()).alias(f"{drug}_death")
        for drug in (OPIOID, BENZO)
    )
    counts = study.deaths(OVERDOSE).groupBy(COUNTY_MONTH_KEYS).agg(*agg_exprs)
    return panel.assemble_panel(build_month_spine(study.county_years()), counts)


def state_population_rows(spark: SparkSession, data: Data) -> DataFrame:
    """Left join population rows to the state table, keeping one null row per unmatched state."""
    study = Study(spark, data)
    return population_by_state(
        study.states, study.read("county_population"), keep_empty_states=True
    )


def populated_series(spark: SparkSession, data: Data) -> DataFrame:
    """Return opioid deaths for every county-month, with the county's population for that year."""
    study = Study(spark, data)
    spine = attach_population(study.county_years(), study.population)
    counts = panel.count_by_month(study.opioid_deaths(), spine, COUNTY_YEAR_KEYS)
    return panel.explode_months(counts).select(*COUNTY_MONTH_KEYS, "deaths", "poptot")


def rate_series(spark: SparkSession, data: Data) -> DataFrame:
    """Compute opioid deaths per capita for every county-month."""
    rate = death_rate("deaths", "poptot").alias("death_rate")
    return populated_series(spark, data).select(*COUNTY_MONTH_KEYS, rate)


def opioid_series(spark: SparkSession, data: Data) -> DataFrame:
    """Return opioid deaths for every county-month, using the published panel column names."""
    monthly_counts = Study(spark, data).monthly_deaths()
    return panel.conform_columns(
        monthly_counts, [*COUNTY_MONTH_KEYS, "opioid_death"], {"deaths": "opioid_death"}
    )


def sorted_series(spark: SparkSession, data: Data) -> DataFrame:
    """Return the opioid series in the sort order of the combined file."""
    return panel.sort_panel(opioid_series(spark, data))


def appended_series(spark: SparkSession, data: Data) -> DataFrame:
    """Union archived counts by race with computed counts by education, without deduplicating."""
    study = Study(spark, data)
    columns = ["opioid_death", *RACE_COUNT_COLUMNS]
    archived = parse_archive_rows(study.read("archive_lines"), columns).select(
        *COUNTY_MONTH_KEYS, *columns
    )
    computed = crosstab(
        study.opioid_deaths(), COUNTY_MONTH_KEYS, by_education(), total="opioid_death"
    )
    return panel.union_panels(archived, computed)


def series_from_yearly_files(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the opioid series as one CSV output per year and read it back."""
    series = opioid_series(spark, data)
    folder = resolve_output_folder(spark, out_dir)
    stored.write_yearly_panels(series, folder)
    return stored.read_yearly_panels(spark, folder, series.schema)


def yearly_file_totals(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the opioid series by year and return the row count and total deaths per folder."""
    folder = F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1).alias(
        "folder"
    )
    by_folder = series_from_yearly_files(spark, data, out_dir).groupBy(folder, "year")
    return by_folder.agg(
        F.count("*").alias("cells"), F.sum("opioid_death").alias("opioid_death")
    )


def series_from_combined_file(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the opioid series as a single sorted CSV file and read it back."""
    series = sorted_series(spark, data)
    path = f"{resolve_output_folder(spark, out_dir)}/{COMBINED_FILE}"
    stored.write_panel_csv(series, path)
    return stored.read_panel_csv(spark, path, series.schema)
