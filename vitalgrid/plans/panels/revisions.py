"""Report how late-arriving files and amended code lists change the published panels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OVERDOSE, Codebook, CodeList, matching_list_names
from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS
from vitalgrid.operators.geography import build_month_spine
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.operators.records import filter_record_lines, select_cohort
from vitalgrid.operators.screens import filter_valid_deaths
from vitalgrid.plans.panels.upkeep import get_delivery_times
from vitalgrid.plans.study import Study
from vitalgrid.sources.stored import replace_table
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder

_CLASS_CELL_KEYS = ["drug_class", *COUNTY_MONTH_KEYS]


def panel_revision_report(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Report changes from late files and code list amendments per drug class and county-month.

    The published panel counts each year's first delivery using the current code lists. The rebuilt
    panel counts all deliveries using the amended lists. Both are stored with the report, where

        revised_deaths = published_deaths + late_deaths + gained_deaths - lost_deaths
    """
    study, out_dir = Study(spark, data), resolve_output_folder(spark, out_dir)
    old_codebook = study.codebook
    new_codebook = study.amended_codebook()
    counts = materialize(_count_old_and_new(study, old_codebook, new_codebook))

    def store_panel(
        codebook: Codebook, count_column: str, table_name: str
    ) -> DataFrame:
        class_names = [drug_class.name for drug_class in codebook.drug_classes]
        spine = build_month_spine(study.county_years().select(COUNTY_YEAR_KEYS))
        class_spine = cross_join_values(spine, "drug_class", class_names, "string")
        panel = assemble_panel(
            class_spine,
            counts.select(*_CLASS_CELL_KEYS, count_column),
            keys=_CLASS_CELL_KEYS,
        )
        return replace_table(panel, f"{out_dir}/{table_name}").filter(
            F.col(count_column) > 0
        )

    published = store_panel(old_codebook, "published_deaths", "published")
    rebuilt = store_panel(new_codebook, "revised_deaths", "rebuilt")
    delta_columns = ["late_deaths", "gained_deaths", "lost_deaths"]
    affected = counts.filter(F.greatest(*delta_columns) > 0).select(
        *_CLASS_CELL_KEYS, *delta_columns
    )
    report = assemble_panel(affected, published, rebuilt, keys=_CLASS_CELL_KEYS)
    columns = [*_CLASS_CELL_KEYS, "published_deaths", *delta_columns, "revised_deaths"]
    return replace_table(report.select(columns), f"{out_dir}/report")


def _count_old_and_new(study: Study, old: Codebook, new: Codebook) -> DataFrame:
    """Compute all five report counts per drug class and county-month in a single scan."""

    def classify(codebook: Codebook) -> Column:
        class_names = matching_list_names(codebook.drug_classes)
        return F.when(codebook.is_overdose(), class_names).otherwise(F.array())

    all_overdose_codes = CodeList.union(OVERDOSE, [old[OVERDOSE], new[OVERDOSE]])
    records = filter_record_lines(select_cohort(study.lines, all_overdose_codes))
    deaths = filter_valid_deaths(records, study.states, study.counties)
    # Years have four digits, so a table with one row per year is always small enough to broadcast.
    joined = deaths.join(F.broadcast(get_delivery_times(study.deliveries)), "year")
    is_late = F.col("loaded_at") > F.col("first_loaded_at")
    return (
        joined.select(
            *COUNTY_MONTH_KEYS,
            *named(is_late=is_late, old=classify(old), new=classify(new)),
        )
        .withColumn("drug_class", F.explode(F.array_union("old", "new")))
        .withColumn("in_old", F.expr("array_contains(old, drug_class)"))
        .withColumn("in_new", F.expr("array_contains(new, drug_class)"))
        .groupBy(_CLASS_CELL_KEYS)
        .agg(
            F.expr("count_if(in_old AND NOT is_late) AS published_deaths"),
            F.expr("count_if(in_old AND is_late) AS late_deaths"),
            F.expr("count_if(in_new AND NOT in_old) AS gained_deaths"),
            F.expr("count_if(in_old AND NOT in_new) AS lost_deaths"),
            F.expr("count_if(in_new) AS revised_deaths"),
        )
    )
