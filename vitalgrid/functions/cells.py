"""Strict CSV line parsing for files with differing headers and possibly malformed lines.

Spark's CSV reader maps every file in a read to a single header by position and silently repairs
malformed quoting. Neither is wanted for stored panels, so they are parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# A cell is either fully quoted, with inner quotes doubled, or contains no quotes. Possessive
# quantifiers keep matching linear in time and avoid a stack overflow on long lines.
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted cells, or return null if its quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    unquoted = F.transform(
        F.regexp_extract_all(terminated, F.lit(f"({_CELL}),"), 1), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_CELL},)++\z"), unquoted
    )


def parse_count(cell: Column) -> Column:
    """Parse a count formatted like 3, 03 or 3.0. Return null for any other format."""
    digits = F.substring_index(cell, ".", 1)
    return F.when(cell.rlike(r"\A[0-9]{1,15}(?:\.0)?\z"), digits.try_cast("long"))


def _unquote(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
