"""Population denominators per county and year, in total and by sex, race group and age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalgrid.functions.columns import named
from vitalgrid.functions.keys import COUNTY_YEAR_KEYS
from vitalgrid.functions.recodes import AGE_BANDS, RACE_GROUPS, SEX_LABELS, recode

STRATUM_KEYS = ["fips", "year", "sex", "race_group"]


def population_by_state(
    states_df: DataFrame, population_df: DataFrame, keep_empty_states: bool = False
) -> DataFrame:
    """Return deduplicated population rows for the listed states, with the state name as state.

    Extra columns in `population_df` pass through, except those that the states table provides.
    """
    state_names_df = states_df.selectExpr("state_abbr", "state_name AS state")
    deduplicated_df = population_df.drop("state", "state_name", "state_fips").distinct()
    return state_names_df.join(
        deduplicated_df, "state_abbr", "left" if keep_empty_states else "inner"
    )


def attach_population(
    panel_df: DataFrame, population_df: DataFrame, missing: int | None = None
) -> DataFrame:
    """Add poptot from the output of `population_by_state`, filling nulls with `missing` if given.

    The join key includes state as well as county and year, to exclude population rows recorded
    under the wrong state.
    """
    join_keys = [*COUNTY_YEAR_KEYS, "state"]
    non_key_cols = [name for name in panel_df.columns if name not in join_keys]
    joined_df = panel_df.join(
        population_df.drop("state_abbr", *non_key_cols), join_keys, "left"
    )
    return joined_df if missing is None else joined_df.fillna(missing, "poptot")


def interpolate_population(spine_df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return population and source for each county-year in `spine_df`, from poptot in `known_df`.

    Values are linearly interpolated between known years. Outside that range, the nearest is used.
    """
    series_df = spine_df.selectExpr(*COUNTY_YEAR_KEYS, "true AS wanted").join(
        known_df.select(*COUNTY_YEAR_KEYS, "poptot"), COUNTY_YEAR_KEYS, "full"
    )
    known_point = F.expr(
        "if(poptot IS NOT NULL, struct(year, double(poptot) AS figure), NULL)"
    )
    county_window = Window.partitionBy("fips").orderBy("year")
    bounds_df = series_df.withColumns(
        {
            "earlier": F.max(known_point).over(
                county_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "later": F.min(known_point).over(
                county_window.rowsBetween(0, Window.unboundedFollowing)
            ),
        }
    )
    fraction_sql = "try_divide(year - earlier.year, later.year - earlier.year)"
    interpolation_sql = (
        f"earlier.figure + (later.figure - earlier.figure) * {fraction_sql}"
    )
    source = recode(
        [
            ("poptot IS NOT NULL", "given"),
            ("earlier IS NOT NULL AND later IS NOT NULL", "interpolated"),
            ("earlier IS NOT NULL OR later IS NOT NULL", "nearest"),
        ],
        default="missing",
    )
    population = F.expr(f"coalesce({interpolation_sql}, earlier.figure, later.figure)")
    return bounds_df.filter("wanted").select(
        *COUNTY_YEAR_KEYS, *named(population=population, source=source)
    )


def filter_known_groups(strata_df: DataFrame) -> DataFrame:
    """Keep population_strata rows with a known sex and race group, deduplicated by stratum key."""
    valid_df = strata_df.filter(
        F.col("sex").isin(*SEX_LABELS) & F.col("race_group").isin(*RACE_GROUPS)
    )
    return valid_df.dropDuplicates(STRATUM_KEYS)


def explode_strata(groups_df: DataFrame) -> DataFrame:
    """Explode by_age into one row per populated age band, with age and persons columns.

    Each input row yields up to eleven rows, so apply joins first where possible.
    """
    age_bands = F.posexplode(F.slice("by_age", 1, len(AGE_BANDS))).alias(
        "age", "persons"
    )
    strata_df = groups_df.select("*", age_bands).filter("persons > 0").drop("by_age")
    return strata_df.withColumn("age", F.col("age") + 1)
