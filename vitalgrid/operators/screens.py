"""Validation checks that a record must pass to be counted as a death in a county and month."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.keys import make_fips
from vitalgrid.functions.recodes import recode
from vitalgrid.operators.joins import lookup_join

# The failure reason for each validation check, in the order the checks are applied.
VALIDATION_CHECKS = (
    "bad_code",
    "unknown_state",
    "bad_county",
    "unknown_county",
    "bad_month",
)

# A record is invalid unless these fields are numeric. Education and sex are not validated.
REQUIRED_CODES = ("hispanic", "race", "month", "age")

_VALID_MONTH = "month BETWEEN 1 AND 12"


def filter_numeric_fields(
    records: DataFrame, fields: Sequence[str] = REQUIRED_CODES
) -> DataFrame:
    """Keep decoded records whose `fields` are all numeric. Ranges are not checked."""
    return records.filter(_all_numeric(fields))


def filter_numeric_county(records: DataFrame) -> DataFrame:
    """Keep decoded records whose county code is numeric."""
    return filter_numeric_fields(records, ["county_fips"])


def crosswalk_state(
    records: DataFrame, states: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add state_fips and the national county code fips. An inner join drops unknown states."""
    joined = lookup_join(
        records, states.select("state_abbr", "state_fips"), ["state_abbr"], how
    )
    return joined.withColumn(
        "fips", make_fips(F.col("state_fips"), F.col("county_fips"))
    )


def validate_and_geocode(records: DataFrame, states: DataFrame) -> DataFrame:
    """Apply every validation check except the county lookup, and add state_fips and fips."""
    return crosswalk_state(
        filter_numeric_county(filter_numeric_fields(records)).filter(_VALID_MONTH),
        states,
    )


def filter_valid_deaths(
    records: DataFrame, states: DataFrame, counties: DataFrame
) -> DataFrame:
    """Keep the decoded records that pass all validation checks, with fips added."""
    geocoded = validate_and_geocode(records, states)
    return lookup_join(geocoded, counties.select("fips"), ["fips"], "left_semi")


def label_failures(
    records: DataFrame, states: DataFrame, counties: DataFrame
) -> DataFrame:
    """Return all decoded records with fips and reason (the first failed check, or null if valid)."""
    county_lookup = counties.selectExpr("fips", "true AS _listed")
    geocoded = lookup_join(
        crosswalk_state(records, states, "left"), county_lookup, ["fips"], "left"
    )
    failures = (
        ~_all_numeric(REQUIRED_CODES),
        "state_fips IS NULL",
        "county_fips IS NULL",
        "_listed IS NULL",
        f"NOT {_VALID_MONTH}",
    )
    return geocoded.withColumn(
        "reason", recode(zip(failures, VALIDATION_CHECKS, strict=True))
    ).drop("_listed")


def _all_numeric(fields: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in fields))
