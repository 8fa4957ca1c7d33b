"""Opioid death counts by dimensions that the standard panels do not cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions import recodes
from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.keys import COUNTY_MONTH_KEYS
from vitalgrid.operators.crosstabs import by_rules, count_deaths, crosstab
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

RISK_GROUPS = (
    ("age BETWEEN 1 AND 3", "child"),
    ("sex = 'F' AND age BETWEEN 4 AND 6", "woman_15_44"),
    ("age BETWEEN 9 AND 11", "senior"),
    ("education IN ('edu_8th', 'edu_high')", "no_college"),
)


def custom_recode_crosstab(
    spark: SparkSession,
    data: Data,
    rules: Sequence[recodes.Rule] = RISK_GROUPS,
    default: str | None = None,
) -> DataFrame:
    """Count opioid deaths per county-month, with one column for each group defined by `rules`.

    Each death gets the label of the first matching (condition, label) rule, or `default` if none
    match. Conditions may reference the decoded fields, fips, year and the recoded education column.
    """
    education = recodes.recode_education(F.col("edu89"), F.col("edu03"))
    deaths = Study(spark, data).opioid_deaths().withColumn("education", education)
    return crosstab(
        deaths, COUNTY_MONTH_KEYS, by_rules(rules, default), total="opioid_death"
    )


def demographic_cube(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths by year, sex, race group, age and education, with subtotals as 'all'.

    Deaths are pre-aggregated at the finest grain so the cube does not expand each record 32 times.
    """
    dimensions = {
        "year": F.lpad(F.col("year").cast("string"), 4, "0"),
        "sex": recodes.recode_sex(F.col("sex")),
        "race_group": recodes.recode_race_group(F.col("race"), F.col("hispanic")),
        "age": recodes.fill_missing_label(recodes.recode_age(F.col("age"))),
        "education": recodes.fill_missing_label(
            recodes.recode_education(F.col("edu89"), F.col("edu03"))
        ),
    }
    recoded = Study(spark, data).opioid_deaths().select(named(**dimensions))
    base_counts = count_deaths(recoded, list(dimensions))
    return base_counts.cube(*dimensions).agg(*sums("deaths")).fillna("all")
