"""Geographic and time-period keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A county code has three digits, which also bounds the number of counties in a state.
STATE_FIPS_MULTIPLIER = 1000

MONTHS = range(1, 13)

COUNTY_YEAR_KEYS = ["fips", "year"]
COUNTY_MONTH_KEYS = ["fips", "year", "month"]
STATE_YEAR_KEYS = ["state_code", "year"]


def make_fips(state_fips: Column, county_fips: Column) -> Column:
    """Build the full county FIPS code, e.g. 1001 for county 001 in state 1."""
    return state_fips.cast("long") * STATE_FIPS_MULTIPLIER + county_fips


def state_code(fips_col: str = "fips") -> Column:
    """Extract the state code from a full county FIPS code, aliased as `state_code`."""
    return F.floor(F.col(fips_col) / STATE_FIPS_MULTIPLIER).alias("state_code")


def make_yearmonth(year: Column, month: Column) -> Column:
    """Build a YYYYMM integer, e.g. 200501 for January 2005."""
    return year * 100 + month


def make_panel_key(fips: Column, year: Column, month: Column) -> Column:
    """Build a county-month key, e.g. 1001200501 for county 1001 in January 2005."""
    return fips.cast("long") * 1_000_000 + make_yearmonth(year, month)


def month_number(year: Column, month: Column) -> Column:
    """Return the months since January of year 0, so differences are in calendar months."""
    return year * 12 + month - 1


def timestamp_to_month_number(timestamp_col: str) -> Column:
    return month_number(F.year(timestamp_col), F.month(timestamp_col))


def month_number_to_yearmonth(month_num: Column) -> Column:
    """Convert a `month_number` to a YYYYMM integer."""
    return make_yearmonth(F.floor(month_num / 12), month_num % 12 + 1).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between TIMESTAMP_NTZ values, unaffected by session time zone DST."""
    return (end - start).cast("long")
