"""Data quality audits of education and drug coding, lookup tables and archived panels."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalgrid.functions.causes import OVERDOSE
from vitalgrid.functions.columns import named, sums
from vitalgrid.functions.fields import (
    FIELDS,
    flag_missing_education,
    is_blank,
    is_numeric,
)
from vitalgrid.functions.keys import (
    COUNTY_MONTH_KEYS,
    COUNTY_YEAR_KEYS,
    MONTHS,
    STATE_YEAR_KEYS,
    state_code,
)
from vitalgrid.functions.rates import ZERO_TOLERANCE
from vitalgrid.functions.recodes import recode_education
from vitalgrid.operators import archive
from vitalgrid.operators.crosstabs import count_deaths
from vitalgrid.operators.geography import attach_state
from vitalgrid.operators.panel import assemble_panel, fill_null_counts
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Data
from vitalgrid.sources.workspace import materialize


def missing_education_by_state(spark: SparkSession, data: Data) -> DataFrame:
    """Count opioid deaths by education coding scheme, including missing, per state and year."""
    edu89 = F.col("edu89")
    edu03 = F.col("edu03")
    blank = F.lit("")
    has_edu89, has_edu03 = (
        is_numeric(F.col(name), FIELDS[name].length) for name in ("edu89", "edu03")
    )
    is_conflicting = recode_education(edu89, blank) != recode_education(blank, edu03)
    count_exprs = named(
        deaths=F.count("*"),
        only_edu89=F.count_if(has_edu89 & ~has_edu03),
        only_edu03=F.count_if(has_edu03 & ~has_edu89),
        both_schemes=F.count_if(has_edu89 & has_edu03),
        missing=F.count_if(flag_missing_education(edu89, edu03)),
        unlabelled=F.count_if(recode_education(edu89, edu03).isNull()),
        conflicting=F.count_if(is_conflicting),
    )
    state_counts = (
        Study(spark, data)
        .opioid_deaths()
        .groupBy(state_code(), "year")
        .agg(*count_exprs)
    )
    return state_counts.selectExpr("*", "missing / deaths AS missing_share")


def drug_specificity_by_state(
    spark: SparkSession, data: Data, min_share: float = 0.8, max_change: float = 0.1
) -> DataFrame:
    """Compute the share of overdose certificates that name a drug, per state and year.

    More specific certification alone raises opioid counts. A state-year is comparable to the
    previous year if both shares reach `min_share` and they differ by at most `max_change`.
    """
    study = Study(spark, data)
    has_named_drug = study.codebook.named_drugs.matches()
    count_exprs = named(
        overdose_deaths=F.count("*"), naming_a_drug=F.count_if(has_named_drug)
    )
    state_counts = (
        study.deaths(OVERDOSE).groupBy(state_code(), "year").agg(*count_exprs)
    )
    share = F.try_divide("naming_a_drug", "overdose_deaths")
    previous_year_window = (
        Window.partitionBy("state_code").orderBy("year").rangeBetween(-1, -1)
    )
    previous_share = F.max(share).over(previous_year_window)
    is_stable = F.abs(share - previous_share) <= max_change + ZERO_TOLERANCE
    is_comparable = (
        (share >= min_share) & (previous_share >= min_share) & is_stable
    ).eqNullSafe(True)
    return assemble_panel(
        study.state_years(), state_counts, keys=STATE_YEAR_KEYS
    ).withColumns(
        {"share": share, "previous_share": previous_share, "comparable": is_comparable}
    )


def state_population_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Sum county populations per listed state and year. States with no rows get a null year."""
    study = Study(spark, data)
    totals = (
        study.read("county_population")
        .distinct()
        .groupBy("state_abbr", "year")
        .agg(
            F.count("*").alias("county_rows"),
            F.expr("count_if(poptot IS NULL) AS rows_without_figure"),
            *sums("poptot"),
        )
    )
    count_columns = ["county_rows", "rows_without_figure"]
    states = fill_null_counts(
        study.states.join(totals, "state_abbr", "left"), count_columns
    )
    return states.select(
        "state_abbr", "year", "state_name", "state_fips", *count_columns, "poptot"
    )


def lookup_table_audit(spark: SparkSession, data: Data) -> DataFrame:
    """List each defect in the county and population lookups with its affected opioid death count."""
    study = Study(spark, data)
    population = study.read("county_population").withColumnRenamed(
        "state_abbr", "filed_under"
    )
    population_rows = population.groupBy(
        *COUNTY_YEAR_KEYS, "filed_under", "poptot"
    ).agg(F.count("*").alias("copies"))
    joined = attach_state(study.county_years(), study.states).join(
        population_rows, COUNTY_YEAR_KEYS, "left"
    )

    has_state = F.col("state_abbr").isNotNull()
    has_population_row = F.col("copies").isNotNull()
    checks = {
        "no_county_name": is_blank(F.col("county")),
        "unknown_state_name": ~has_state,
        "state_code_mismatch": F.col("state_fips") != state_code(),
        "no_population_row": ~has_population_row,
        "repeated_population_row": F.col("copies") > 1,
        "wrong_population_state": has_population_row
        & has_state
        & ~F.equal_null("filed_under", "state_abbr"),
        "unusable_population": has_population_row
        & F.expr("poptot IS NULL OR poptot <= 0"),
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    defects = joined.select(
        *COUNTY_YEAR_KEYS, F.explode(failed_checks).alias("problem")
    )
    death_counts = count_deaths(
        study.opioid_deaths(), COUNTY_YEAR_KEYS, "opioid_deaths"
    )
    return assemble_panel(defects, death_counts, keys=COUNTY_YEAR_KEYS)


def archived_panel_checks(spark: SparkSession, data: Data) -> DataFrame:
    """Count malformed lines, duplicate or missing keys and inconsistent totals per archived file."""
    study = Study(spark, data)
    checks = _build_archive_checks()
    lines = archive.parse_archive(study.read("archive_lines"))
    count_exprs = (
        F.count_if(condition).alias(name) for name, condition in checks.items()
    )
    cells = materialize(
        lines.groupBy("file_name", *COUNTY_MONTH_KEYS).agg(*count_exprs)
    )

    present_cells = (
        cells.join(study.counties, "fips", "left_semi")
        .select(COUNTY_MONTH_KEYS)
        .distinct()
    )
    present_by_year = present_cells.groupBy("year").agg(F.count("*").alias("present"))
    expected_per_year = len(MONTHS) * study.counties.agg(F.count("*")).scalar()
    file_years = cells.groupBy("file_name", "year").agg(
        F.count("fips").alias("keys"), *sums(*checks)
    )
    missing_count = F.when(
        F.col("year").isNotNull(), expected_per_year - F.col("present")
    ).otherwise(0)
    return (
        assemble_panel(file_years, present_by_year, keys=["year"])
        .groupBy("file_name")
        .agg(
            *sums("good_rows", "bad_lines"),
            F.expr("sum(good_rows - keys) AS repeated_keys"),
            F.sum(missing_count).alias("missing_cells"),
            *sums("no_total", "race_excess", "age_excess", "sex_mismatch"),
        )
    )


def _build_archive_checks() -> dict[str, Column]:
    def sum_columns(names: list[str]) -> Column:
        return sum(F.coalesce(name, F.lit(0)) for name in names)

    is_row = F.col("is_row")
    total = F.col("opioid_death")
    has_all_sexes = F.expr("has_female AND has_male AND has_na")
    return {
        "good_rows": is_row,
        "bad_lines": ~is_row & (F.col("line_no") > 1) & ~is_blank(F.col("line")),
        "no_total": is_row & total.isNull(),
        "race_excess": sum_columns(archive.RACE_COUNT_COLUMNS) > total,
        "age_excess": archive.sum_age_columns() > total,
        "sex_mismatch": has_all_sexes
        & (sum_columns(archive.SEX_COUNT_COLUMNS) != total),
    }
