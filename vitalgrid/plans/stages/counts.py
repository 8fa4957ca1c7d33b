"""Individual panel aggregations, limited to county-months with at least one opioid death."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.keys import COUNTY_MONTH_KEYS, COUNTY_YEAR_KEYS
from vitalgrid.functions.recodes import MONTH_NAMES, recode_month_name
from vitalgrid.operators import crosstabs
from vitalgrid.operators.crosstabs import Breakdown, count_deaths, crosstab
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data


def opioid_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per county-month."""
    return count_deaths(
        Study(spark, data).opioid_deaths(), COUNTY_MONTH_KEYS, "opioid_death"
    )


def opioid_deaths_by_month_name(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per county-year, pivoted to one column per month."""
    month_breakdown = Breakdown(recode_month_name(F.col("month")), MONTH_NAMES)
    return crosstab(
        Study(spark, data).opioid_deaths(), COUNTY_YEAR_KEYS, month_breakdown
    )


def opioid_deaths_by_origin(spark: SparkSession, data: Data) -> DataFrame:
    """Count Hispanic opioid deaths per county-month."""
    return crosstab(
        Study(spark, data).opioid_deaths(), COUNTY_MONTH_KEYS, crosstabs.by_hispanic()
    )


def opioid_deaths_by_race(
    spark: SparkSession, data: Data, exclusive: bool = False
) -> DataFrame:
    """Count opioid deaths per county-month by race."""
    return crosstab(
        Study(spark, data).opioid_deaths(),
        COUNTY_MONTH_KEYS,
        crosstabs.by_race(exclusive),
    )


def opioid_deaths_by_age(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per county-month by age band."""
    return crosstab(
        Study(spark, data).opioid_deaths(), COUNTY_MONTH_KEYS, crosstabs.by_age()
    )


def opioid_deaths_by_sex(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per county-month by sex."""
    return crosstab(
        Study(spark, data).opioid_deaths(), COUNTY_MONTH_KEYS, crosstabs.by_sex()
    )


def opioid_deaths_by_race_sex(
    spark: SparkSession, data: Data, exclusive: bool = False
) -> DataFrame:
    """Count opioid deaths per county-month by race group and sex."""
    return crosstab(
        Study(spark, data).opioid_deaths(),
        COUNTY_MONTH_KEYS,
        crosstabs.by_race_sex(exclusive),
    )


def opioid_deaths_by_education(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths per county-month by education level."""
    return crosstab(
        Study(spark, data).opioid_deaths(), COUNTY_MONTH_KEYS, crosstabs.by_education()
    )
