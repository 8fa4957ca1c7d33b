"""Recode frequency tables: each code found in the records, with its label and record count."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions import recodes
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.screens import filter_numeric_fields
from vitalgrid.plans.extracts.tabulations import RISK_GROUPS
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data


def hispanic_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Show which origin codes are classified as Hispanic."""
    return _build_label_table(Study(spark, data), recodes.recode_hispanic, "hispanic")


def race_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each race code to its label, regardless of ethnicity."""
    return _build_label_table(Study(spark, data), recodes.recode_race, "race")


def exclusive_race_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each race and origin code pair to a race label, treating Hispanic origin separately."""
    return _build_label_table(
        Study(spark, data), recodes.recode_race_exclusive, "race", "hispanic"
    )


def month_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each month code to its name."""
    return _build_label_table(Study(spark, data), recodes.recode_month_name, "month")


def age_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each age code to its age band."""
    return _build_label_table(Study(spark, data), recodes.recode_age, "age")


def sex_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each sex code to its label."""
    return _build_label_table(Study(spark, data), recodes.recode_sex, "sex")


def race_sex_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each combination of race, origin and sex codes to a combined label."""
    return _build_label_table(
        Study(spark, data), recodes.recode_race_sex, "race", "hispanic", "sex"
    )


def exclusive_race_sex_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map race, origin and sex codes to a combined label, with a category for other races."""
    return _build_label_table(
        Study(spark, data), recodes.recode_race_sex_exclusive, "race", "hispanic", "sex"
    )


def education_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each pair of education codes to an education level."""
    return _build_label_table(
        Study(spark, data), recodes.recode_education, "edu89", "edu03"
    )


def risk_group_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Map each combination of sex, age and education to a risk group, applying rules in order."""
    education = recodes.recode_education(F.col("edu89"), F.col("edu03")).alias(
        "education"
    )
    counts = _count_records_by_fields(Study(spark, data), ["sex", "age", education])
    return counts.withColumn("label", recodes.recode(RISK_GROUPS))


def _build_label_table(
    study: Study, recode_fn: Callable[..., Column], *fields: str
) -> DataFrame:
    return _count_records_by_fields(study, list(fields)).withColumn(
        "label", recode_fn(*map(F.col, fields))
    )


def _count_records_by_fields(study: Study, fields: list) -> DataFrame:
    return count_deaths(filter_numeric_fields(study.records()), fields, "records")
