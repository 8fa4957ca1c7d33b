"""Attrition reports and a quarantine output, so that no record is silently dropped from a panel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OVERDOSE, CodeList
from vitalgrid.functions.columns import named
from vitalgrid.functions.fields import is_blank, is_record_file, year_from_filename
from vitalgrid.operators.joins import cross_join_values
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.operators.records import slice_fields
from vitalgrid.operators.screens import VALIDATION_CHECKS
from vitalgrid.plans.study import Study
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.stored import store_by_year
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import resolve_output_folder

# Output columns for the records remaining after each check, in VALIDATION_CHECKS order.
ATTRITION_STAGES = (
    "numeric_codes",
    "known_state",
    "numeric_county",
    "known_county",
    "counted",
)


def cause_match_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count underlying, contributing and joint cause matches per file and drug class.

    Counts are taken before any validation check is applied.
    """
    study = Study(spark, data)
    file_name = F.col("file_name")
    lines = slice_fields(
        study.with_empty_files(study.lines).filter(is_record_file(file_name))
    )
    flags = named(
        is_record=~is_blank(F.col("line")), is_overdose=study.codebook.is_overdose()
    )
    class_counts = _count_by_drug_class(
        lines, [file_name, *flags], study.codebook.drug_classes, F.lit(True)
    )
    is_record, is_overdose, in_class = map(
        F.col, ("is_record", "is_overdose", "in_class")
    )
    return class_counts.groupBy(
        file_name, "drug_class", year_from_filename(file_name).alias("year")
    ).agg(
        _sum_counts_where(is_record).alias("records"),
        _sum_counts_where(is_record & is_overdose).alias("n_underlying"),
        _sum_counts_where(is_record & in_class).alias("n_contributing"),
        _sum_counts_where(is_record & is_overdose & in_class).alias("n_both"),
    )


def cohort_attrition_by_year(spark: SparkSession, data: Data) -> DataFrame:
    """Count records left after each cause filter and validation check, per year and drug class."""
    study = Study(spark, data)
    records = study.screened_records().withColumn(
        "is_overdose", study.codebook.is_overdose()
    )
    is_overdose = F.col("is_overdose")
    drug_classes = study.codebook.drug_classes
    class_counts = _count_by_drug_class(
        records, ["year", "reason", is_overdose], drug_classes, is_overdose
    )

    is_retained = F.col("in_class")
    stages = {
        "records": F.sum("n"),
        "overdose": _sum_counts_where(is_overdose),
        "cohort": _sum_counts_where(is_retained),
    }
    for check, stage in zip(VALIDATION_CHECKS, ATTRITION_STAGES, strict=True):
        is_retained &= ~F.col("reason").eqNullSafe(check)
        stages[stage] = _sum_counts_where(is_retained)
    keys = ["year", "drug_class"]
    spine = cross_join_values(
        study.data_years(),
        "drug_class",
        [drug_class.name for drug_class in drug_classes],
        "string",
    )
    counts = assemble_panel(
        spine, class_counts.groupBy(keys).agg(*named(**stages)), keys=keys
    )
    return counts.selectExpr("*", "try_divide(cohort - counted, cohort) AS lost_share")


def quarantine_dropped_records(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Quarantine overdose records that fail validation, with their rejection reason and raw line.

    Each run writes to a new numbered folder, so records fixed since an earlier run do not remain
    in the output.
    """
    run_folder = SharedPath(
        spark, resolve_output_folder(spark, out_dir)
    ).next_numbered()
    rejected = (
        Study(spark, data).screened_records(OVERDOSE).filter("reason IS NOT NULL")
    )
    quarantine = rejected.select("line_id", "file_name", "year", "reason", "line")
    return store_by_year(quarantine.hint("rebalance", "year"), str(run_folder))


def _count_by_drug_class(
    records: DataFrame,
    keys: list,
    drug_classes: Sequence[CodeList],
    is_eligible: Column,
) -> DataFrame:
    """Return partial record counts `n` by `keys`, `drug_class` and `in_class`, for callers to sum.

    Records are pre-aggregated by the set of classes they match, so only the small aggregate is
    exploded per class. Records that fail `is_eligible` skip code matching and belong to no class.
    """
    flags = {
        f"_in{index}": is_eligible & drug_class.matches()
        for index, drug_class in enumerate(drug_classes)
    }
    counts = records.groupBy(*keys, *named(**flags)).agg(F.count("*").alias("n"))
    pairs = [
        F.struct(F.lit(drug_class.name), flag)
        for drug_class, flag in zip(drug_classes, flags, strict=True)
    ]
    pair_type = "struct<drug_class: string, in_class: boolean>"
    memberships = F.array(*(pair.cast(pair_type) for pair in pairs)).cast(
        f"array<{pair_type}>"
    )
    return counts.select("*", F.inline(memberships))


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
