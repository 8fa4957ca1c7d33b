"""Overdose death counts by the drugs involved."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import (
    BENZO,
    OPIOID,
    OVERDOSE,
    involved_codes,
    matching_list_names,
)
from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.keys import COUNTY_YEAR_KEYS, STATE_YEAR_KEYS, state_code
from vitalgrid.functions.recodes import recode_sex
from vitalgrid.operators.crosstabs import by_rules, count_deaths, crosstab
from vitalgrid.operators.joins import cross_join_values, with_group_totals
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data

_OVERLAP_RULES = (
    ("opioid AND NOT benzo", "opioid_only"),
    ("benzo AND NOT opioid", "benzo_only"),
    ("opioid AND benzo", "both_drugs"),
)


def opioid_benzo_overlap(spark: SparkSession, data: Data) -> DataFrame:
    """Count overdoses per county-year involving opioids, benzodiazepines, both or neither.

    Deaths involving both appear in the opioid and the benzodiazepine panel, so summing those
    panels would double count them.
    """
    study = Study(spark, data)
    flags = {drug: study.codebook[drug].matches() for drug in (OPIOID, BENZO)}
    deaths = study.deaths(OVERDOSE).withColumns(flags)
    counts = crosstab(
        deaths, COUNTY_YEAR_KEYS, by_rules(_OVERLAP_RULES, default="neither_drug")
    )
    yearly = assemble_panel(
        study.county_years().select(COUNTY_YEAR_KEYS), counts, keys=COUNTY_YEAR_KEYS
    )
    return yearly.selectExpr(
        "*", "try_divide(both_drugs, opioid_only + both_drugs) AS benzo_share_of_opioid"
    )


def drug_class_combinations(spark: SparkSession, data: Data) -> DataFrame:
    """Count overdoses per year by the exact set of drug classes involved, such as benzo+opioid."""
    study = Study(spark, data)
    combination = F.array_join(matching_list_names(study.codebook.drug_classes), "+")
    counts = count_deaths(
        study.deaths(OVERDOSE), ["year", combination.alias("combination")]
    )
    return with_group_totals(counts, ["year"], total=F.sum("deaths")).selectExpr(
        *counts.columns, "deaths / total AS share"
    )


def opioid_code_trends(spark: SparkSession, data: Data) -> DataFrame:
    """Count deaths per state, year and opioid ICD code, with the year-over-year change."""
    study = Study(spark, data)
    opioids = study.codebook[OPIOID]
    keys = [state_code(), "year", involved_codes(opioids).alias("involved")]
    observed = count_deaths(study.opioid_deaths(), keys, "n")
    code_set_counts = study.state_years().join(observed, STATE_YEAR_KEYS, "left")
    counts = (
        cross_join_values(code_set_counts, "icdcode", opioids.codes, "string")
        .selectExpr("*", "if(array_contains(involved, icdcode), n, 0) AS deaths")
        .groupBy(*STATE_YEAR_KEYS, "icdcode")
        .agg(
            *sums("deaths"),
            F.expr("sum(if(size(involved) = 1, deaths, 0)) AS sole_deaths"),
            F.expr("sum(deaths) / sum(n) AS share"),
        )
    )
    prev_year_window = (
        Window.partitionBy("state_code", "icdcode").orderBy("year").rangeBetween(-1, -1)
    )
    return counts.withColumn(
        "change", F.col("deaths") - F.sum("deaths").over(prev_year_window)
    )


def overdose_intent_shares(spark: SparkSession, data: Data) -> DataFrame:
    """Compute overdose counts and shares by intent (e.g. accident) per year, drug class and sex."""
    study = Study(spark, data)
    dimensions = named(
        sex=recode_sex(F.col("sex")),
        classes=matching_list_names(study.codebook.drug_classes),
        intents=matching_list_names(study.codebook.intents),
    )
    base_counts = count_deaths(study.deaths(OVERDOSE), ["year", *dimensions])
    keys = ["year", "drug_class", "sex"]
    per_intent = base_counts.withColumn("drug_class", F.explode("classes")).selectExpr(
        "*",
        "posexplode(if(size(intents) > 0, intents, array('none'))) AS (nth, intent)",
    )

    # Count a death with multiple intents only once in the denominator, under its first intent.
    counts = per_intent.groupBy(*keys, "intent").agg(
        *sums("deaths"), F.expr("sum(deaths) FILTER (WHERE nth = 0) AS counted_here")
    )
    share = F.col("deaths") / F.sum("counted_here").over(Window.partitionBy(keys))
    return counts.select(*keys, "intent", "deaths", share.alias("share"))
