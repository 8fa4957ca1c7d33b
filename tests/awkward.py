"""A small dataset of edge cases and malformed input. All corrupt text is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import pairwise, product

from tests.building import CAUSE_LISTS, STATES, line

# The dataset also has a gap after 2008, a year with only blank lines and a year with no overdoses.
HIGH_VOLUME_YEARS = (2005, 2006, 2007, 2008, 2010, 2011, 2012)

_STATES = [*STATES, ("É😀", "Far Away", 777), ("NO", "No Counties", 9)]
_COUNTIES = [
    (1001, 'Old "Town", City of', "Alabama"),
    (1003, None, "Alabama"),
    (1005, "", "Alabama"),
    (1007, "  ", "ALABAMA"),
    (1009, " Doña\\Ana ", None),
    (1011, "#Two\nlines", "Wyoming"),
    (1013, "NULL", "Alabama"),
    (56000, "First", "Wyoming"),
    (56045, "Busy", "Wyoming"),
    (56999, "Last", "Wyoming"),
    (777001, "Remote", "Far Away"),
    (88001, "Stateless", "Nowhere"),
]
_CAUSE_LISTS = [
    *CAUSE_LISTS,
    *CAUSE_LISTS[:9],
    ("overdose", "contributing", "Z999"),
    ("opioid", "underlying", "X85"),
    ("opioid", "contributing", None),
    ("benzo", "Contributing", "T401"),
    ("empty", "contributing", ""),
    ("a/b=ç 100%", "contributing", "T5."),
    ("a/b=ç 100%", "contributing", "T5(\\'"),
    ("007", "contributing", "T40"),
    ("007", "contributing", "T404"),
    ("intent_accident", "underlying", "X4"),
    ("intent_either", "underlying", "X42"),
    ("intent_either", "underlying", "X6"),
    ("intentXnot", "underlying", "Y12"),
]
_CAUSE_LIST_CHANGES = [
    ("opioid", "contributing", "T405", "add"),
    ("opioid", "contributing", "T402", "remove"),
    ("opioid", "contributing", "T402", None),
    ("opioid", "contributing", "T401", "remove"),
    ("opioid", "contributing", "T401", "add"),
    ("opioid", "contributing", "T404", "REMOVE"),
    ("opioid", "contributing", "", "add"),
    ("opioid", "elsewhere", "I10", "add"),
    ("overdose", "underlying", "X44", "remove"),
    ("overdose", "underlying", "I", "add"),
    ("benzo", "contributing", "T424", "remove"),
    ("benzo", "underlying", "X42", "add"),
    ("heart", "contributing", "I10", "add"),
    ("heart", "contributing", None, "add"),
]
_STATE_COUNTY_CODES = [
    *[("AL", "001")] * 6,
    *[("WY", "045")] * 5,
    *(
        ("AL", code)
        for code in ("003", "005", "007", "009", "011", "101", "201", "301")
    ),
    ("WY", "000"),
    ("WY", "999"),
    ("É😀", "001"),
]
_CAUSE_CODES = "T401 T401 T402 T404 T405 T424 T509 T40 T4011 t401 T5. T50 T5(\\' I10 I109 F19".split()
_INVALID_FIELD_OVERRIDES = [
    {"state": "ZZ"},
    {"state": "al"},
    {"county": "0A1"},
    {"county": " 01"},
    {"county": "101", "month": "13"},
    {"month": "00"},
    {"month": "13"},
    {"month": "+1"},
    {"age": " 5"},
    {"age": "0٥"},
    {"age": "5\n"},
    {"age": "00"},
    {"race": "１"},
    {"hispanic": " "},
    {"sex": "m"},
    {"underlying": "😀X42"},
    {"underlying": "  X4", "contributing": "2 T401"},
    {"underlying": "I10", "contributing": "Z999 I109I10T401"},
    {"contributing": " " * 291 + "T401"},
    {"contributing": "é" * 290 + "T401"},
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    death_lines = _generate_death_lines(rng)
    return {
        "death_lines": death_lines,
        "cause_lists": _CAUSE_LISTS,
        "cause_list_changes": [
            (change_id, *change) for change_id, change in enumerate(_CAUSE_LIST_CHANGES)
        ][::-1],
        "states": _STATES,
        "counties": _COUNTIES,
        "county_population": _generate_population(rng),
        "population_strata": _generate_strata(rng),
        "county_borders": [
            *pairwise([1001, 1003, 1005, 1007, 1009, 56045, 56000, 56999, 56045]),
            *[
                (1003, 1001),
                (1001, 1003),
                (1001, 1001),
                (1001, None),
                (1011, 4242),
                (1001, 56045),
            ],
        ],
        "county_changes": [
            *pairwise([1101, *range(1102, 1111), 1003, 1005]),
            *pairwise([1201, 1202, 1203, 1204, 1202]),
            (1301, 1302),
        ],
        "death_notices": _generate_notices(rng, death_lines),
        "archive_lines": _generate_archive(),
    }


def _generate_record(rng: random.Random) -> str | None:
    state, county = rng.choice(_STATE_COUNTY_CODES)
    fields = {
        "state": state,
        "county": county,
        "month": rng.randint(1, 12),
        "sex": rng.choice("MMMFFU"),
        "age": rng.randint(2, 13),
        "race": rng.choice("1112340"),
        "hispanic": rng.choice("05666789"),
        "edu89": rng.choice(
            ["  ", "  ", "00", "08", "09", "12", "16", "17", "18", "99", " 9"]
        ),
        "edu03": rng.choice("    0123456789"),
        "underlying": rng.choice(
            ["X42", "X42", "X420", " X44", "X61", "X85", "Y12", "I10", "x42"]
        ),
        "contributing": rng.choice(["", " ", " 11"]).join(
            rng.choices(_CAUSE_CODES, k=rng.randrange(6))
        ),
    }
    if rng.random() < 0.15:
        fields |= rng.choice(_INVALID_FIELD_OVERRIDES)
    text = line(**fields)
    corrupt_variants = [
        None,
        "",
        "   ",
        "\t",
        text[:487],
        text[:488],
        text[:147],
        text * 2,
        f" {text}",
        f"é{text[1:]}",
    ]
    return rng.choice(corrupt_variants) if rng.random() < 0.08 else text


def _generate_death_lines(rng: random.Random) -> list[tuple]:
    files = {
        f"mort{year}.txt": [_generate_record(rng) for _ in range(260)]
        for year in HIGH_VOLUME_YEARS
    }
    files["mort2005.txt"] += [line()] * 12
    files["😀ate2005 +more%20.txt"] = [
        line(),
        line() + " ",
        *files["mort2005.txt"][:30],
    ]
    files["late2007.txt"] = [None]
    files["mort2003.txt"] = ["", None, "  "]
    files["mort2004.txt"] = [line(underlying="I10")]
    for invalid_name in (
        "mort2009.csv",
        "mort2009.TXT",
        "old_mort2009.txt",
        "mort٢٠٠٩.txt",
        "a.txt",
    ):
        files[invalid_name] = [line()]
    rows = [
        (name, datetime(2020, 1, 1) + timedelta(microseconds=index), text)
        for index, (name, lines) in enumerate(files.items())
        for text in lines
    ]
    line_ids = rng.sample(range(-(10**17), 10**17), len(rows))
    return [(line_id, *row) for line_id, row in zip(line_ids, rows, strict=True)]


def _generate_population(rng: random.Random) -> list[tuple]:
    abbreviations = {name: abbr for abbr, name, _ in _STATES}
    rows = [("AL", 4242, 2005, 10), ("PR", 72001, 2005, 10)]
    for (fips, _, state), year in product(_COUNTIES, range(2001, 2015)):
        abbr, population = abbreviations.get(state, "AL"), rng.choice(
            [9999, 10000, 50000, 250000, 777]
        )
        if fips in (1003, 1011) and rng.random() < 0.6:
            abbr, population = rng.choice(
                [(None, 5), ("NO", 5), (abbr, None), (abbr, 0), (abbr, -4)]
            )
        if fips != 56999 or 2005 < year < 2011:
            rows += [(abbr, fips, year, population)] * rng.choice([1, 1, 1, 2])
    return rows


def _generate_strata(rng: random.Random) -> list[tuple]:
    race_groups = ("hispanic", "white", "black", "asian", "other", "unheard of")
    rows = []
    for key in product(
        (1001, 1003, 1009, 56045, 56000, 4242), range(2004, 2013), "MFU", race_groups
    ):
        num_age_bands = rng.choice([11, 11, 11, 7, 13])
        populations = [
            rng.choice([None, 0, -1, *range(500, 520)]) for _ in range(num_age_bands)
        ]
        by_age = None if rng.random() < 0.05 else populations
        rows += [(*key, by_age)] * rng.choice([0, 1, 1, 1, 2])
    return rows


def _generate_notices(rng: random.Random, death_lines: list[tuple]) -> list[tuple]:
    final_records = [
        text
        for _, name, _, text in death_lines
        if name in ("mort2011.txt", "mort2012.txt")
    ]
    rows = []
    for certificate_id in rng.sample(range(-(2**22), 2**22), 400):
        death_time = datetime(2011, 1, 1, 2, 30) + timedelta(
            days=3 * rng.randrange(270)
        )
        for _ in range(rng.choice([1, 1, 2, 4])):
            kind = rng.choice(["report", "report", "amend", "amend", "void", "other"])
            text = rng.choice(final_records)
            text = rng.choice([text, text, text and text[:489], line()])
            delay = timedelta(
                days=rng.choice([-40, 0, 3, 28, 90, 400]), microseconds=rng.randrange(2)
            )
            died_at = rng.choice(
                [*[death_time] * 8, None, death_time + timedelta(microseconds=1)]
            )
            notice = (
                len(rows),
                certificate_id,
                rng.randint(1, 3),
                kind,
                died_at,
                death_time + delay,
                text,
            )
            if death_time + delay < datetime(2013, 6, 1):
                rows += [notice] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return rows


def _generate_archive() -> list[tuple]:
    files = {
        "a.csv": [
            "\ufefffips,county,state,year,month,opioid_death,white,"
            "age_1-4,age_1_4,age_notstated,age_unk",
            '1001,"Old ""Town"", City of",Alabama,2001,01,3.0,4,1,3,0,0',
            '1001,"",,2001,1,"7",x,,,2,3',
            "1003,B,Alabama,2001,2,,1,1,1,1,1",
            "4242,Unlisted,Alabama,2001,3,1,1,0,0,0,0",
            "1001,Replaced,Alabama,2005,1,99,0,0,0,0,0",
            "1001,Numbers,Alabama,2002.0,12.0,999999999999999,1000000000000000,-1,1.5, 1,1.00",
            '1001,Bad "quote,Alabama,2001,4,1,0,0,0,0,0',
            '1001,"Bad" quote,Alabama,2001,4,1,0,0,0,0,0',
            "1001,Short,Alabama,2001,5,1",
            "1001,Long,Alabama,2001,5,1,0,0,0,0,0,",
            "1001,Month,Alabama,2001,13,1,0,0,0,0,0",
            "1001,Year,Alabama,99999999999,1,1,0,0,0,0,0",
            "fips,county,state,year,month,opioid_death,white,age_1-4,age_1_4,age_notstated,age_unk",
            "",
            "  ",
            None,
        ],
        "b.csv": [
            ',"month",year,fips,fips,na,male,female,opioid_death,age_other,age_other',
            "0,1,2001,1001,5,0,1,1,,0,0",
            "1,2,2001,1003,5,0,1,1,3,4,0",
            "2,3,2001,1003,5,,2,junk,2,0,9",
        ],
        "no_total.csv": ["fips,year,month,male", "56045,2002,6,1"],
        "bad_header.csv": ['fips,ye"ar,month', "1001,2001,1"],
        "only_header.csv": ["fips,year,month"],
    }
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return [
        *rows,
        ("headless.csv", 2, "1001,2001,1"),
        ("no_total.csv", 0, "1001,2001,1,1"),
    ]
