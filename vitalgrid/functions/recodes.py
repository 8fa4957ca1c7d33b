"""Map coded demographic fields to labels. Rules are evaluated in order; the first match wins."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Column | str, str]

# Labels for the codes in the race, sex, month and age fields.
RACE_LABELS = {1: "white", 2: "black", 4: "asian"}
RACE_GROUPS = ("hispanic", "white", "black", "asian", "other")
SEX_LABELS = {"F": "female", "M": "male"}
UNKNOWN_SEX = "na"
MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)
AGE_BANDS = (
    "age_under1",
    "age_1-4",
    "age_5-14",
    "age_15-24",
    "age_25-34",
    "age_35-44",
    "age_45-54",
    "age_55-64",
    "age_65-74",
    "age_75-84",
    "age_85andover",
)
UNKNOWN_AGE = "age_unk"

# Origin codes from 0 through this value are Hispanic.
LAST_HISPANIC_CODE = 5

# Education level -> (codes on the 1989 certificate, codes on the 2003 certificate).
EDUCATION_LEVELS = {
    "edu_8th": (["00", "01", "02", "03", "04", "05", "06", "07", "08"], ["1"]),
    "edu_high": (["09", "10", "11", "12"], ["2", "3"]),
    "edu_college": (["13", "14", "15", "16"], ["4", "5", "6"]),
    "edu_grad": (["17"], ["7", "8"]),
    "edu_unk": (["99"], ["9"]),
}


def recode(rules: Iterable[Rule], default: str | None = None) -> Column:
    """Return the label of the first matching (condition, label) rule. Conditions may be SQL."""
    case_expr = None
    for condition, label in rules:
        pred = F.expr(condition) if isinstance(condition, str) else condition
        case_expr = (
            F.when(pred, label) if case_expr is None else case_expr.when(pred, label)
        )
    if case_expr is None:
        return F.lit(default).cast("string")
    return case_expr if default is None else case_expr.otherwise(default)


def is_hispanic(hispanic: Column) -> Column:
    return hispanic <= LAST_HISPANIC_CODE


def recode_hispanic(hispanic: Column) -> Column:
    return recode([(is_hispanic(hispanic), "hispanic")])


def recode_race(race: Column) -> Column:
    """Recode race as white, black or asian, regardless of ethnicity."""
    return _label_codes(race, RACE_LABELS)


def recode_race_exclusive(race: Column, hispanic: Column) -> Column:
    """Recode race as white, black, asian or other, for non-Hispanic records only."""
    return F.when(~is_hispanic(hispanic), _label_codes(race, RACE_LABELS, "other"))


def recode_race_group(race: Column, hispanic: Column) -> Column:
    """Recode into five mutually exclusive groups: hispanic, white, black, asian and other."""
    return recode_hispanic(hispanic).otherwise(_label_codes(race, RACE_LABELS, "other"))


def recode_month_name(month: Column) -> Column:
    return _label_codes(month, dict(enumerate(MONTH_NAMES, start=1)))


def recode_age(age: Column, unknown_label: str = UNKNOWN_AGE) -> Column:
    return _label_codes(age, dict(enumerate((*AGE_BANDS, unknown_label), start=1)))


def recode_sex(sex: Column) -> Column:
    return _label_codes(sex, SEX_LABELS, UNKNOWN_SEX)


def recode_race_sex(race: Column, hispanic: Column, sex: Column) -> Column:
    """Build labels like white_male. Hispanic origin overrides race; other races map to null."""
    return _race_sex_label(recode_race(race), hispanic, sex)


def recode_race_sex_exclusive(race: Column, hispanic: Column, sex: Column) -> Column:
    """Like `recode_race_sex`, but map the remaining races to other_female and other_male."""
    return _race_sex_label(_label_codes(race, RACE_LABELS, "other"), hispanic, sex)


def recode_education(edu89: Column, edu03: Column) -> Column:
    """Map both education fields to one scale. If they conflict, use the level listed first."""
    return recode(
        (edu89.isin(codes89) | edu03.isin(codes03), level)
        for level, (codes89, codes03) in EDUCATION_LEVELS.items()
    )


def fill_missing_label(label: Column) -> Column:
    """Replace a null label with 'none', for tables that report it as a category."""
    return F.coalesce(label, F.lit("none"))


def _label_codes(code: Column, labels: Mapping, default: str | None = None) -> Column:
    return recode(((code == value, label) for value, label in labels.items()), default)


def _race_sex_label(race_label: Column, hispanic: Column, sex: Column) -> Column:
    group = F.when(is_hispanic(hispanic), "hisp").otherwise(race_label)
    return F.concat(group, F.lit("_"), _label_codes(sex, SEX_LABELS))
