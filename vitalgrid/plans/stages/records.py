"""Intermediate outputs of each step from raw lines to validated death records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.causes import BENZO, OPIOID, OVERDOSE
from vitalgrid.functions.fields import FIELDS, LAYOUT, flag_missing_education
from vitalgrid.operators import screens
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.records import cast_codes, filter_record_lines, slice_fields
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data


def records_per_file(spark: SparkSession, data: Data) -> DataFrame:
    """Count records per source file, with the year parsed from the file name."""
    return count_deaths(
        filter_record_lines(Study(spark, data).lines), ["file_name", "year"], "records"
    )


def decoded_records(spark: SparkSession, data: Data) -> DataFrame:
    """Return the typed fields and source file name of every record."""
    return Study(spark, data).records().select("line_id", "file_name", *FIELDS)


def numeric_readings(spark: SparkSession, data: Data) -> DataFrame:
    """Return the raw text and parsed value of each record's numeric fields."""
    numeric_fields = [field.name for field in LAYOUT if field.numeric]
    raw_columns = {f"{name}_text": F.col(name) for name in numeric_fields}
    fields = slice_fields(filter_record_lines(Study(spark, data).lines)).withColumns(
        raw_columns
    )
    return cast_codes(fields).select("line_id", *raw_columns, *numeric_fields)


def underlying_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Count records per underlying cause and flag the causes classified as overdoses."""
    study = Study(spark, data)
    is_overdose = study.codebook[OVERDOSE].match_underlying(F.col("underlying"))
    cause_counts = count_deaths(study.records(), ["underlying"], "records")
    return cause_counts.withColumn("is_overdose", is_overdose)


def contributing_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Flag opioid and benzodiazepine contributing causes, regardless of the underlying cause."""
    study = Study(spark, data)
    contributing = F.col("contributing")
    flags = (
        study.codebook[drug].match_contributing(contributing).alias(drug)
        for drug in (OPIOID, BENZO)
    )
    return study.records().select("line_id", *flags)


def yearly_match_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count records per year that match the overdose code list and, separately, the opioid list."""
    study = Study(spark, data)
    return (
        study.records()
        .groupBy("year")
        .agg(
            F.count_if(study.codebook[OVERDOSE].matches()).alias("n_underlying"),
            F.count_if(study.codebook[OPIOID].matches()).alias("n_contributing"),
        )
    )


def opioid_cohort(spark: SparkSession, data: Data) -> DataFrame:
    """Return records that match both the overdose and opioid code lists, before validation."""
    cohort = Study(spark, data).records(OVERDOSE, OPIOID)
    return cohort.select("line_id", "year", "underlying", "contributing")


def cohort_with_numeric_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Return opioid records with numeric Hispanic origin, race, month and age codes."""
    cohort = screens.filter_numeric_fields(Study(spark, data).records(OVERDOSE, OPIOID))
    return cohort.select("line_id", *screens.REQUIRED_CODES)


def cohort_with_numeric_county(spark: SparkSession, data: Data) -> DataFrame:
    """Return opioid records with a numeric county code."""
    cohort = screens.filter_numeric_county(Study(spark, data).records(OVERDOSE, OPIOID))
    return cohort.select("line_id", "state_abbr", "county_fips")


def cohort_in_listed_states(spark: SparkSession, data: Data) -> DataFrame:
    """Return opioid records that match the state table, with the state FIPS code."""
    study = Study(spark, data)
    cohort = screens.crosswalk_state(study.records(OVERDOSE, OPIOID), study.states)
    return cohort.select("line_id", "state_abbr", "state_fips")


def cohort_county_codes(spark: SparkSession, data: Data) -> DataFrame:
    """Return each well-formed opioid record's full FIPS code, even if not in the county table."""
    study = Study(spark, data)
    cohort = screens.validate_and_geocode(study.records(OVERDOSE, OPIOID), study.states)
    return cohort.select("line_id", "state_fips", "county_fips", "fips")


def education_flags(spark: SparkSession, data: Data) -> DataFrame:
    """Return each opioid death's two education fields, flagging rows where neither is usable."""
    is_missing = flag_missing_education(F.col("edu89"), F.col("edu03")).alias(
        "missing_education"
    )
    return (
        Study(spark, data)
        .opioid_deaths()
        .select("line_id", "edu89", "edu03", is_missing)
    )
