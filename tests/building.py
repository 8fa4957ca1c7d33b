"""Builders for small input tables. All people, places and figures in the tests are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")

COLUMNS = {
    "death_lines": {
        "line_id": _LONG,
        "file_name": _TEXT,
        "loaded_at": _TIME,
        "line": _TEXT,
    },
    "cause_lists": {"list_name": _TEXT, "cause_field": _TEXT, "icdcode": _TEXT},
    "cause_list_changes": {
        "change_id": _LONG,
        "list_name": _TEXT,
        "cause_field": _TEXT,
        "icdcode": _TEXT,
        "action": _TEXT,
    },
    "states": {"state_abbr": _TEXT, "state_name": _TEXT, "state_fips": _LONG},
    "counties": {"fips": _LONG, "county": _TEXT, "state": _TEXT},
    "county_population": {
        "state_abbr": _TEXT,
        "fips": _LONG,
        "year": _INT,
        "poptot": _LONG,
    },
    "population_strata": {
        "fips": _LONG,
        "year": _INT,
        "sex": _TEXT,
        "race_group": _TEXT,
        "by_age": pa.list_(_LONG),
    },
    "county_borders": {"fips": _LONG, "neighbor_fips": _LONG},
    "county_changes": {"old_fips": _LONG, "new_fips": _LONG},
    "death_notices": {
        "notice_id": _LONG,
        "certificate_id": _LONG,
        "revision": _INT,
        "kind": _TEXT,
        "died_at": _TIME,
        "received_at": _TIME,
        "line": _TEXT,
    },
    "archive_lines": {"file_name": _TEXT, "line_no": _LONG, "line": _TEXT},
}

CAUSE_LISTS = [
    *(
        ("overdose", "underlying", code)
        for code in "X40 X42 X44 X61 X64 X85 Y12".split()
    ),
    *(
        ("opioid", "contributing", code)
        for code in "T400 T401 T402 T403 T404 T406".split()
    ),
    ("benzo", "contributing", "T424"),
    ("unspecified", "contributing", "T509"),
]
STATES = [("AL", "Alabama", 1), ("WY", "Wyoming", 56)]
COUNTIES = [
    (1001, "County A", "Alabama"),
    (1003, "County B", "Alabama"),
    (56045, "County C", "Wyoming"),
]
LOADED_AT = datetime(2020, 1, 1)

# Field name -> (zero-based offset, default value). The defaults describe a typical opioid death.
_DEFAULT_FIELDS = {
    "state": (32, "AL"),
    "county": (34, "001"),
    "edu89": (60, "12"),
    "edu03": (62, " "),
    "month": (64, "01"),
    "sex": (68, "M"),
    "age": (78, "05"),
    "underlying": (145, "X42"),
    "contributing": (149, "T401"),
    "race": (449, "1"),
    "hispanic": (487, "6"),
}


def line(**fields: str | int) -> str:
    """Build a 490-character opioid death record with `fields` overridden. Ints are zero-padded."""
    characters = [" "] * 490
    for name, (offset, default) in _DEFAULT_FIELDS.items():
        value = fields.pop(name, default)
        text = value if isinstance(value, str) else str(value).zfill(len(default))
        characters[offset : offset + len(text)] = text
    assert not fields, fields
    return "".join(characters)


def place(fips: int) -> dict:
    """Return the state and county fields for a county FIPS code in one of `STATES`."""
    abbreviation = next(
        abbr for abbr, _, state_fips in STATES if state_fips == fips // 1000
    )
    return {"state": abbreviation, "county": fips % 1000}


def make_county_rows(*fips_codes: int) -> list[tuple]:
    state_names = {state_fips: name for _, name, state_fips in STATES}
    return [(fips, f"County {fips}", state_names[fips // 1000]) for fips in fips_codes]


def make_death_line_rows(lines_by_year: dict[int, list[str | None]]) -> list[tuple]:
    """Build rows for the death_lines table, with one source file per year."""
    file_lines = [
        (f"mort{year}.txt", text)
        for year, lines in lines_by_year.items()
        for text in lines
    ]
    return [
        (line_id, name, LOADED_AT, text)
        for line_id, (name, text) in enumerate(file_lines, start=1)
    ]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = COLUMNS[name]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables. Omitted tables are empty, except the three default lookup tables."""
    rows_by_table = {
        "cause_lists": CAUSE_LISTS,
        "states": STATES,
        "counties": COUNTIES,
    } | tables
    for name in COLUMNS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.pop(name, []))
    assert not rows_by_table, rows_by_table.keys()
    return str(data_dir)
