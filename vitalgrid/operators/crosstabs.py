"""Pivot death counts into one column per category, with all breakdowns in a single aggregation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions import recodes


class Breakdown(NamedTuple):
    """A label expression and the categories to output as columns, even if absent from the data."""

    label: Column
    categories: Sequence[str]


def to_column_name(category: str) -> str:
    """Convert a category to its count column name, e.g. age_1-4 to age_1_4."""
    return category.replace("-", "_")


def crosstab(
    deaths_df: DataFrame,
    keys: list[str],
    *breakdowns: Breakdown,
    total: str | None = None,
) -> DataFrame:
    """Count deaths per group and category, adding an overall count named `total` if given."""
    labels = {
        f"_label{index}": breakdown.label for index, breakdown in enumerate(breakdowns)
    }
    count_exprs = [F.count("*").alias(total)] if total else []
    for label, breakdown in zip(map(F.col, labels), breakdowns, strict=True):
        count_exprs += [
            F.count_if(label == name).alias(to_column_name(name))
            for name in breakdown.categories
        ]
    return deaths_df.withColumns(labels).groupBy(keys).agg(*count_exprs)


def count_deaths(deaths_df: DataFrame, keys: list, name: str = "deaths") -> DataFrame:
    return deaths_df.groupBy(keys).agg(F.count("*").alias(name))


def by_rules(rules: Sequence[recodes.Rule], default: str | None = None) -> Breakdown:
    """Build a breakdown from custom recode rules, evaluated in order."""
    labels = [label for _, label in rules] + ([] if default is None else [default])
    return Breakdown(recodes.recode(rules, default), list(dict.fromkeys(labels)))


def by_hispanic() -> Breakdown:
    return Breakdown(recodes.recode_hispanic(F.col("hispanic")), ["hispanic"])


def by_race(exclusive: bool = False) -> Breakdown:
    """Break down by race. If `exclusive`, exclude Hispanic deaths and assign the rest one race each."""
    if exclusive:
        label = recodes.recode_race_exclusive(F.col("race"), F.col("hispanic"))
        return Breakdown(label, ["asian", "black", "other", "white"])
    return Breakdown(recodes.recode_race(F.col("race")), ["asian", "black", "white"])


def by_sex() -> Breakdown:
    return Breakdown(
        recodes.recode_sex(F.col("sex")), ["female", "male", recodes.UNKNOWN_SEX]
    )


def by_race_sex(exclusive: bool = False) -> Breakdown:
    """Break down by race group and sex. If `exclusive`, also include columns for other races."""
    recode = recodes.recode_race_sex_exclusive if exclusive else recodes.recode_race_sex
    race_groups = ["asian", "black", "hisp", *(["other"] if exclusive else []), "white"]
    return Breakdown(
        recode(F.col("race"), F.col("hispanic"), F.col("sex")),
        [f"{group}_{sex}" for group in race_groups for sex in ("female", "male")],
    )


def by_age(unknown_label: str = recodes.UNKNOWN_AGE) -> Breakdown:
    label = recodes.recode_age(F.col("age"), unknown_label)
    return Breakdown(label, [*recodes.AGE_BANDS, unknown_label])


def by_education() -> Breakdown:
    label = recodes.recode_education(F.col("edu89"), F.col("edu03"))
    return Breakdown(label, list(recodes.EDUCATION_LEVELS))
