"""Load archived CSV panels for years whose source records are no longer available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.keys import COUNTY_MONTH_KEYS
from vitalgrid.functions.rates import death_rate
from vitalgrid.operators.archive import (
    parse_archive_cells,
    parse_archive_rows,
    list_extra_columns,
)
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.panel import sort_panel
from vitalgrid.operators.population import attach_population
from vitalgrid.plans.panels.county_month import COMBINED_FILE
from vitalgrid.plans.study import Study
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.stored import (
    read_partitioned_table,
    store_by_year,
    write_panel_csv,
)
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder


def append_archived_panels(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Union yearly CSV panels with differing schemas into one typed table and one sorted file."""
    study = Study(spark, data)
    combined_path = _get_combined_path(study, out_dir)
    rows = materialize(parse_archive_rows(study.read("archive_lines")))
    write_panel_csv(sort_panel(rows, "file_name", "line_no"), combined_path)
    return rows


def combine_panel_files_all_columns(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Union yearly CSV panels of any drug and schema, keeping every column found in any header.

    Values remain strings, and differently named columns are never merged. The combined CSV has
    fips, year and month, followed by all other columns in order. The result lists the names and
    values of each row's non-empty columns.
    """
    study = Study(spark, data)
    lines = study.read("archive_lines")
    combined_path = _get_combined_path(study, out_dir)
    names = list_extra_columns(lines)
    rows = materialize(parse_archive_cells(lines))
    sorted_rows = sort_panel(rows, "file_name", "line_no")
    mapped = sorted_rows.withColumn("row", F.map_from_arrays("column_names", "cells"))
    cells = (
        F.col("row")[name].alias(f"cell_{index}") for index, name in enumerate(names)
    )
    write_panel_csv(
        mapped.select(*COUNTY_MONTH_KEYS, *cells),
        combined_path,
        header=[*COUNTY_MONTH_KEYS, *names],
    )
    return rows


def _get_combined_path(study: Study, out_dir: str | None) -> str:
    combined_path = (
        SharedPath(study.spark, resolve_output_folder(study.spark, out_dir))
        / COMBINED_FILE
    )
    archive_dir = study.raw_path("archive_lines")
    if archive_dir and combined_path.is_within(SharedPath(study.spark, archive_dir)):
        raise ValueError(
            f"{combined_path} lies in the archive, where a rerun would take it for input"
        )
    return str(combined_path)


def extend_archive_with_new_years(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Build one opioid series from archived and newly counted years, with population and rate."""
    study = Study(spark, data)
    path = resolve_output_folder(spark, out_dir)
    store_archived_series(study, path)
    series = upsert_counted_years(study, path)
    with_state = lookup_join(series, study.counties.select("fips", "state"), ["fips"])
    rate = death_rate("opioid_death", "poptot").alias("death_rate")
    return attach_population(with_state, study.population).select(
        *series.columns, "poptot", rate
    )


def store_archived_series(study: Study, path: str) -> DataFrame:
    """Store archived totals for known counties, deduplicated to the last row per county-month.

    Years that an earlier run computed from source records are not overwritten.
    """
    stored = read_partitioned_table(study.spark, path, "source string, year int")
    counted_years = (
        stored.filter("source = 'records'").agg(F.collect_set("year")).first()[0]
    )
    rows = parse_archive_rows(study.read("archive_lines"), ["opioid_death"])
    rows = rows.filter(~F.col("year").isin(counted_years))
    last_count = F.max_by("opioid_death", F.struct("file_name", "line_no")).alias(
        "deaths"
    )
    counts = (
        rows.groupBy(COUNTY_MONTH_KEYS)
        .agg(last_count)
        .join(study.counties, "fips", "left_semi")
    )
    return _store_series(counts, "archive", path)


def upsert_counted_years(study: Study, path: str) -> DataFrame:
    """Insert or overwrite the partition for each data year and return the full series."""
    return _store_series(study.monthly_deaths(), "records", path)


def _store_series(counts: DataFrame, source: str, path: str) -> DataFrame:
    series = counts.select(
        *COUNTY_MONTH_KEYS,
        F.lit(source).alias("source"),
        F.expr("deaths AS opioid_death"),
    )
    return store_by_year(series.hint("rebalance", "year"), path)
