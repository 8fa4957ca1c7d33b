"""Incrementally refresh a stored panel without recomputing years that are already up to date."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.columns import create_literal_df
from vitalgrid.functions.fields import is_record_file, year_from_filename
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS
from vitalgrid.operators.geography import build_month_spine
from vitalgrid.operators.joins import lookup_join
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.stored import read_partitioned_table, store_by_year
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder

YEARS_PER_BATCH = 8

_REFRESHED_PANEL_SCHEMA = """
    fips bigint, year int, month int, first_deaths bigint, opioid_death bigint,
    first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz, entries bigint
"""
_RESUMABLE_PANEL_SCHEMA = "fips bigint, year int, month int, opioid_death bigint"


def late_file_year_refresh(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Refresh the stored opioid panel, rebuilding only the years with late-arriving files.

    An empty table is initialized from each year's first delivery. Each row has the initial count,
    the current count and a flag for whether its year has since been replaced.
    """
    study = Study(spark, data)
    path = resolve_output_folder(spark, out_dir)
    deliveries = materialize(get_delivery_times(study.deliveries))
    if not SharedPath(spark, path).names():
        initial_deliveries = deliveries.withColumn(
            "last_loaded_at", F.col("first_loaded_at")
        )
        _store_deliveries(study, initial_deliveries, path)
    stored = (
        read_partitioned_table(spark, path, _REFRESHED_PANEL_SCHEMA)
        .select(deliveries.columns)
        .distinct()
    )
    stale = deliveries.join(stored, deliveries.columns, "left_anti")
    stale_years = [row.year for row in stale.select("year").collect()]
    if stale_years:
        _store_deliveries(study.in_years(stale_years), deliveries, path)
    is_replaced = F.expr("(last_loaded_at > first_loaded_at) IS TRUE AS replaced")
    panel = read_partitioned_table(spark, path, _REFRESHED_PANEL_SCHEMA)
    return panel.select(*COUNTY_MONTH_KEYS, "first_deaths", "opioid_death", is_replaced)


def get_delivery_times(files: DataFrame) -> DataFrame:
    """Return the first and last load time and the number of entries for each year.

    The entry count detects late-arriving files that carry an older timestamp.
    """
    file_name = F.col("file_name")
    loaded_files = files.filter(
        is_record_file(file_name) & F.col("loaded_at").isNotNull()
    )
    return loaded_files.groupBy(year_from_filename(file_name).alias("year")).agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count("*").alias("entries"),
    )


def _store_deliveries(study: Study, deliveries: DataFrame, path: str) -> None:
    """Overwrite the study's year partitions with counts as of each year's last_loaded_at."""
    deaths = lookup_join(study.opioid_deaths(), deliveries, ["year"])
    counts = (
        deaths.filter("loaded_at <= last_loaded_at")
        .groupBy(COUNTY_MONTH_KEYS)
        .agg(
            F.expr("count_if(loaded_at = first_loaded_at) AS first_deaths"),
            F.count("*").alias("opioid_death"),
        )
    )
    yearly = lookup_join(
        study.county_years().select(COUNTY_YEAR_KEYS), deliveries, ["year"], "left"
    )
    store_by_year(
        assemble_panel(build_month_spine(yearly), counts).hint("rebalance", "year"),
        path,
    )


def resume_yearly_panels(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    years_per_step: int = YEARS_PER_BATCH,
) -> DataFrame:
    """Store the opioid panel by year, resuming from where an earlier run stopped.

    Returns one row per year with the run that completed it and statistics from the stored panel.
    """
    study = Study(spark, data)
    panels = ResumablePanels(spark, resolve_output_folder(spark, out_dir))
    panels.complete(study, years_per_step)
    return panels.summary()


class ResumablePanels:
    """Yearly panel outputs, checkpointed with one completion marker per year.

    Markers are written after the data. Any data in a year without a marker is overwritten.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self._spark = spark
        root = SharedPath(spark, out_dir)
        self.cells_path = str(root / "cells")
        self._runs = root / "runs"
        self._markers = root / "finished"

    def finished_runs(self) -> dict[int, int]:
        """Map each completed year to the ID of the run that completed it."""
        years = self._markers.names()
        return {int(year): int((self._markers / year).read_text()) for year in years}

    def complete(self, study: Study, years_per_step: int = YEARS_PER_BATCH) -> None:
        """Build the study's pending years in batches. An interruption loses at most one batch."""
        run_id = str(len(self._runs.names()) + 1)
        (self._runs / run_id).write_text("")
        pending_years = sorted(set(study.years) - set(map(int, self._markers.names())))
        for years in batched(pending_years, years_per_step):
            counts = study.in_years(list(years)).monthly_deaths()
            panel = counts.withColumnRenamed("deaths", "opioid_death").hint(
                "rebalance", "year"
            )
            store_by_year(panel, self.cells_path)
            for year in years:
                (self._markers / str(year)).publish_text(run_id)

    def summary(self) -> DataFrame:
        runs_by_year = self.finished_runs()
        years = create_literal_df(
            self._spark, runs_by_year.items(), "year int, finished_in_run int"
        )
        stats = (
            read_partitioned_table(
                self._spark, self.cells_path, _RESUMABLE_PANEL_SCHEMA
            )
            .groupBy("year")
            .agg(
                F.count("*").alias("panel_rows"),
                F.expr("count_if(opioid_death > 0) AS nonzero_rows"),
                F.sum("opioid_death").alias("opioid_death"),
            )
        )
        return assemble_panel(years, stats, keys=["year"])
