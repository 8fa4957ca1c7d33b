"""Case-control matching and stratified sampling of deaths, independent of input row order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OPIOID, OVERDOSE
from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import STATE_YEAR_KEYS, state_code
from vitalgrid.functions.recodes import recode_sex
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.ordering import pair_by_rank
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize


def matched_controls(spark: SparkSession, data: Data) -> DataFrame:
    """Match each opioid death to a non-overdose control with the same county, year, sex and age.

    Matching is without replacement. If a group has too few controls, its last cases are unmatched.
    """
    study = Study(spark, data)
    match_keys = ["fips", "year", "sex", "age"]
    is_overdose = study.codebook.is_overdose()
    eligible_df = study.deaths().filter(~is_overdose | study.codebook[OPIOID].matches())
    pairing_cols = named(
        sex=recode_sex(F.col("sex")), id=F.col("line_id"), is_left=is_overdose
    )
    pairs_df = pair_by_rank(
        materialize(eligible_df.select("fips", "year", "age", *pairing_cols)),
        match_keys,
    )
    return pairs_df.filter("left_id IS NOT NULL").selectExpr(
        "left_id AS line_id",
        *match_keys,
        "group_left AS group_cases",
        "group_right AS group_controls",
        "right_id AS control_line_id",
    )


def stratified_review_sample(
    spark: SparkSession, data: Data, size: int = 25, seed: int = 0
) -> DataFrame:
    """Sample overdose deaths for case review, stratified by state and year, with sampling weights.

    Deaths are ranked by a seeded hash of their id. Each task shuffles only its top `size` rows per
    stratum, so large states do not cause skew.
    """
    overdoses_df = Study(spark, data).deaths(OVERDOSE)
    deaths_df = materialize(overdoses_df.select(state_code(), "year", "line_id"))
    sample_window = Window.partitionBy(STATE_YEAR_KEYS).orderBy(
        F.xxhash64(F.lit(seed), "line_id"), "line_id"
    )
    sample_df = deaths_df.withColumn(
        "draw_no", F.row_number().over(sample_window)
    ).filter(f"draw_no <= {size}")
    weight = F.col("group_size") / F.least("group_size", F.lit(size))
    return sample_df.join(
        count_deaths(deaths_df, STATE_YEAR_KEYS, "group_size"), STATE_YEAR_KEYS
    ).select(
        *STATE_YEAR_KEYS, "draw_no", "line_id", "group_size", weight.alias("weight")
    )
