"""Rates, confidence limits and rate comparisons. A null or zero denominator gives null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100_000
Z_95 = 1.96

# Rates based on fewer deaths than this are too unstable to report.
MIN_RELIABLE_DEATHS = 20

# Fitted values this close to zero are floating-point noise.
ZERO_TOLERANCE = 1e-9


def death_rate(deaths: Column | str, population: Column | str) -> Column:
    """Return crude deaths per resident, without scaling, annualization or age adjustment."""
    return F.try_divide(deaths, population)


def per_100k(deaths_col: str, population_col: str) -> Column:
    """Return deaths per 100,000. Dividing last ensures equal fractions give identical rates."""
    return F.try_divide(F.col(deaths_col) * float(PER_100K), population_col)


def gamma_quantile(shape: Column, z: float) -> Column:
    """Return the Wilson-Hilferty approximation of the gamma quantile at z-score `z`."""
    variance = F.try_divide(F.lit(1.0), shape * 9)
    return shape * F.pow(1 - variance + z * F.sqrt(variance), 3)


def poisson_limits(deaths: Column) -> tuple[Column, Column]:
    """Return Byar's 95% confidence limits for the Poisson mean of an observed count."""
    lower = F.when(deaths > 0, gamma_quantile(deaths, -Z_95)).otherwise(0.0)
    return lower, gamma_quantile(deaths + 1, Z_95)


def fraction_exceeds(left: tuple[str, str], right: tuple[str, str]) -> Column:
    """Test `left > right` exactly for (numerator, positive denominator) integer column pairs."""
    a, b, c, d = (F.col(name).cast("decimal(19,0)") for name in (*left, *right))
    return a * d > c * b


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for fractions of 64-bit counts, which could tie as doubles.

    The key is the quotient to 54 decimal places, computed by long division in groups of 18 digits.
    Distinct fractions of 64-bit counts always differ within the first 38 places.
    """
    dividend = f"CAST(`{numerator}` AS DECIMAL(19, 0))"
    digit_groups = []
    for _ in range(4):
        digit_groups.append(f"{dividend} div `{denominator}`")
        dividend = f"(({dividend} % `{denominator}`) * {10**18})"
    return F.expr(f"array({', '.join(digit_groups)})")


def snap_to_zero(value: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly zero."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)
