"""County-year release table with small counts and unreliable rates suppressed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalgrid.functions.keys import COUNTY_YEAR_KEYS
from vitalgrid.functions.rates import MIN_RELIABLE_DEATHS, per_100k
from vitalgrid.operators.crosstabs import by_sex, crosstab
from vitalgrid.operators.panel import assemble_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.stored import write_panel_csv
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize, resolve_output_folder

# Counts from 1 to this threshold could identify individuals. Zero is safe to publish.
MAX_SUPPRESSED_COUNT = 9

RELEASE_FILE = "release.csv"


def suppressed_release_table(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish county-year opioid deaths by sex as CSV, leaving suppressed cells empty.

    If any sex category has a small count, all three are suppressed to prevent recovery by subtraction.

    Never publish this together with `complementary_suppression`. This table discloses some totals
    that are suppressed there, which would allow its small counts to be recovered.
    """
    study = Study(spark, data)
    sex_breakdown = by_sex()
    counts = crosstab(
        study.opioid_deaths(), COUNTY_YEAR_KEYS, sex_breakdown, total="deaths"
    )
    deaths = F.col("deaths")
    is_suppressed = has_small_count("deaths")
    can_publish_by_sex = ~has_small_count(*sex_breakdown.categories)
    release = assemble_panel(
        study.populated_county_years(), counts, keys=COUNTY_YEAR_KEYS
    ).select(
        *COUNTY_YEAR_KEYS,
        is_suppressed.alias("suppressed"),
        F.when(~is_suppressed, deaths).alias("opioid_death"),
        *(
            F.when(can_publish_by_sex, F.col(sex)).alias(sex)
            for sex in sex_breakdown.categories
        ),
        F.when(deaths >= MIN_RELIABLE_DEATHS, per_100k("deaths", "population")).alias(
            "rate"
        ),
    )
    return publish_release(
        release, COUNTY_YEAR_KEYS, ["opioid_death", *sex_breakdown.categories], out_dir
    )


def has_small_count(*count_columns: str) -> Column:
    return F.expr(
        " OR ".join(
            f"`{name}` BETWEEN 1 AND {MAX_SUPPRESSED_COUNT}" for name in count_columns
        )
    )


def publish_release(
    release: DataFrame, keys: list[str], count_columns: list[str], out_dir: str | None
) -> DataFrame:
    """Validate that `count_columns` contain no small counts, then write the release as CSV.

    The release is materialized first so that the rows written are exactly the rows validated. The
    error does not identify the offending cell, as logs are not confidential.
    """
    materialized = materialize(release)
    if not materialized.filter(has_small_count(*count_columns)).isEmpty():
        raise ValueError(
            f"the release still shows a count from 1 to {MAX_SUPPRESSED_COUNT}"
        )
    folder = resolve_output_folder(release.sparkSession, out_dir)
    write_panel_csv(materialized.orderBy(keys), f"{folder}/{RELEASE_FILE}")
    return materialized
