"""The fixed-width layout of a death record and the naming convention for record files."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Field(NamedTuple):
    """A field in a fixed-width line. `start` is a 1-based character position."""

    name: str
    start: int
    length: int
    numeric: bool = False

    def cut(self, line: Column) -> Column:
        return F.substring(line, self.start, self.length)


# Positions of the fields in a multiple-cause-of-death record.
LAYOUT = (
    Field("state_abbr", 33, 2),
    Field("county_fips", 35, 3, numeric=True),
    Field("edu89", 61, 2),
    Field("edu03", 63, 1),
    Field("month", 65, 2, numeric=True),
    Field("sex", 69, 1),
    Field("age", 79, 2, numeric=True),
    Field("underlying", 146, 4),
    Field("contributing", 150, 294),
    Field("race", 450, 1, numeric=True),
    Field("hispanic", 488, 1, numeric=True),
)
FIELDS = {field.name: field for field in LAYOUT}

MIN_LINE_LENGTH = max(field.start + field.length - 1 for field in LAYOUT)
FULL_LINE_LENGTH = 490


def is_blank(text: Column) -> Column:
    """Return true for null, empty or all-space text. Tabs and other whitespace are not blank."""
    return text.isNull() | (F.rtrim(text) == "")


def is_numeric(text: Column, length: int) -> Column:
    """Return true for exactly `length` ASCII digits. A cast would also accept ' 5' and '-1'."""
    return text.rlike(rf"\A[0-9]{{{length}}}\z")


def is_record_file(file_name: Column) -> Column:
    """True for names like mort2005.txt: four digits at characters 5-8, ending in .txt."""
    return file_name.endswith(".txt") & is_numeric(_year_digits(file_name), 4)


def year_from_filename(file_name: Column) -> Column:
    """Extract the data year from a file name, since the records have no year field."""
    return _year_digits(file_name).try_cast("int")


def flag_missing_education(edu89: Column, edu03: Column) -> Column:
    """Return true if neither education field is numeric. Flagged deaths are still counted."""
    return ~(
        is_numeric(edu89, FIELDS["edu89"].length)
        | is_numeric(edu03, FIELDS["edu03"].length)
    )


def line_digest(line: Column) -> Column:
    """Return the line's SHA-256, so duplicate detection shuffles 32 bytes instead of 490."""
    return F.unhex(F.sha2(line, 256))


def _year_digits(file_name: Column) -> Column:
    return F.substring(file_name, 5, 4)
