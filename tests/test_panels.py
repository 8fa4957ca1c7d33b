"""Test the four standard panels on sixteen records with hand-computed expected results."""

import codecs
import csv
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.building import CAUSE_LISTS, line, write_tables, make_death_line_rows
from tests.comparing import read_csv_parts, read_data_files
from vitalgrid.cli import main
from vitalgrid.plans.panels import county_month
from vitalgrid.plans.panels.county_month import PanelSpec, build_panel
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Locations

NO_EDUCATION = {"edu89": "  ", "edu03": " "}
RECORDS = {
    2005: [
        line(),
        line(contributing="T402 T424", hispanic=1, sex="F", age=6, edu89="  ", edu03=6),
        line(
            underlying="Y12",
            contributing="T404 T406",
            race=3,
            age=12,
            edu89=17,
            edu03=1,
        ),
        line(county=3, month=2, contributing="T424", race=3, sex="F", age=7, edu89=99),
        line(underlying="I219"),
        line(contributing="T405"),
        line(race=" "),
        line(age=" 5"),
        line(state="PR"),
        line(county="0A1"),
        line(county=999),
        line(month=13),
        line()[:460],
    ],
    2018: [
        line(state="WY", county=45, month=12, race=4, sex="U", age=13, **NO_EDUCATION),
        line(
            county=3,
            month=6,
            underlying="X400",
            race=2,
            hispanic=0,
            age=4,
            edu89="  ",
            edu03=8,
        ),
        line(month=3, underlying="X64", sex="F", age=11, edu89="  ", edu03=9),
    ],
}
POPULATION = [
    ("AL", 1001, 2005, 50000),
    ("AL", 1003, 2005, 100000),
    ("WY", 56045, 2005, 8000),
    ("AL", 1001, 2018, 0),
    ("WY", 56045, 2018, 10000),
    ("AL", 1001, 2000, 40000),
    ("PR", 72001, 2005, 20000),
]

# Expected non-zero counts, encoded by repeating each column name once per death.
EXPECTED = {
    "opioid_county_month_panel": {
        1001200501: "opioid_death " * 3
        + "white white hispanic age_25_34 age_35_44 age_notstated",
        1001201803: "opioid_death white age_85andover",
        1003201806: "opioid_death black hispanic age_15_24",
        56045201812: "opioid_death asian",
    },
    "opioid_population_rate_panel": {
        1001200501: "opioid_death " * 3
        + "white white hispanic female male male hisp_female "
        "white_male age_25_34 age_35_44 age_unk edu_8th edu_high edu_college",
        1001201803: "opioid_death white female white_female age_85andover edu_unk",
        1003201806: "opioid_death black hispanic male hisp_male age_15_24 edu_grad",
        56045201812: "opioid_death asian na",
    },
    "benzo_population_panel": {
        1001200501: "benzo_death white hispanic female hisp_female age_35_44 edu_college",
        1003200502: "benzo_death female age_45_54 edu_unk",
    },
    "benzo_race_exclusive_panel": {
        1001200501: "benzo_death hispanic female hisp_female age_35_44 edu_college",
        1003200502: "benzo_death other female other_female age_45_54 edu_unk",
    },
}
NON_COUNT_COLUMNS = {
    *("fips", "county", "state", "year", "month", "fips_bymonth", "yearmonth"),
    *("state_fips", "state_abbr", "poptot", "death_rate"),
}


@pytest.fixture(scope="module")
def golden(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("golden")
    return write_tables(
        data_dir,
        death_lines=make_death_line_rows(RECORDS),
        county_population=POPULATION,
    )


@pytest.fixture
def raw(tmp_path) -> Path:
    """Write the golden dataset as raw text files with BOMs, CRLF and reordered columns."""
    (tmp_path / "records").mkdir()
    files = {
        "records/mort2005.txt": [*RECORDS[2005][:2], "", *RECORDS[2005][4:]],
        "records/supp2005 late+1.txt": RECORDS[2005][2:4],
        "records/mort2018.txt": RECORDS[2018],
        "records/mort2018.TXT": [line()],
        "records/mort2016.csv": [line()],
        "records/unreadable.gz": ["not compressed at all"],
        "counties.csv": [
            '\ufeff"state",fips,county',
            'Alabama,01001,"County, ""A"""',
            "Wyoming,56045,Doña C",
            "Alabama,1003,County B",
            "Delaware,10001,County D",
            ",,",
        ],
        "population.csv": [
            "\ufeffpoptot,year,fips,state_abbr,vintage",
            *(
                f"{poptot},{year},{fips},{abbr},v2"
                for abbr, fips, year, poptot in POPULATION
            ),
        ],
        "heroin.csv": ["\ufefficdcode,description", "T401,Heroin"],
        "none.csv": ["icdcode,description", ",To follow"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    return tmp_path


def locations(raw_dir: Path, **code_lists: str) -> Locations:
    paths = {
        "death_lines": "records",
        "counties": "counties.csv",
        "county_population": "population.csv",
    }
    return Locations(
        tables={table: str(raw_dir / name) for table, name in paths.items()},
        code_lists={name: str(raw_dir / file) for name, file in code_lists.items()},
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_deaths_are_counted_in_expected_columns(spark, golden, name):
    rows = getattr(county_month, name)(spark, golden).collect()
    cols_by_key = {
        row.fips_bymonth: [
            c
            for c, n in row.asDict().items()
            if c not in NON_COUNT_COLUMNS
            for _ in range(n)
        ]
        for row in rows
    }
    assert len(cols_by_key) == len(rows) == 3 * 2 * 12
    assert {
        key: " ".join(cols) for key, cols in cols_by_key.items() if cols
    } == EXPECTED[name]


def test_cli_writes_csv_panel_from_raw_files(spark, raw):
    output_dir = raw / "out"
    argv = [
        *(
            "opioid_population_rate_panel",
            "--out",
            str(output_dir),
            "--records",
            f"{raw}/records",
        ),
        *("--counties", f"{raw}/counties.csv", "--population", f"{raw}/population.csv"),
    ]
    main(argv)
    content = read_csv_parts(output_dir / "combined.csv")
    assert content.startswith(
        codecs.BOM_UTF8 + b"fips,county,state,year,month,fips_bymonth,"
    )
    assert content.count(codecs.BOM_UTF8) == content.count(b"fips_bymonth") == 1

    rows = {
        int(r["fips_bymonth"]): r for r in csv.DictReader(content.decode().splitlines())
    }
    assert list(rows) == sorted(rows) and len(rows) == 4 * 2 * 12
    first = rows[1001200501]
    assert (first["county"], first["opioid_death"], first["vintage"]) == (
        'County, "A"',
        "3",
        "v2",
    )
    assert float(first["death_rate"]) == 3 / 50000
    assert (rows[1001201803]["poptot"], rows[1001201803]["death_rate"]) == ("0", "")
    assert (rows[1003201806]["poptot"], rows[1003201806]["state_abbr"]) == ("", "AL")
    yearly_contents = read_data_files(output_dir / "yearly").values()
    assert all(text.startswith(b"fips,county,state,year,") for text in yearly_contents)

    main(argv)
    assert read_csv_parts(output_dir / "combined.csv") == content
    assert {path.name for path in output_dir.glob("[!.]*")} == {
        "combined.csv",
        "yearly",
        "_replaced",
    }


def test_single_year_run_overwrites_only_that_partition(spark, golden, tmp_path):
    output_dir = tmp_path / "out"
    county_month.opioid_county_month_panel(spark, golden, str(output_dir))
    files_2005 = read_data_files(output_dir / "yearly" / "panel_year=2005")
    corrected = write_tables(
        tmp_path / "in", death_lines=make_death_line_rows({2018: [line()] * 5})
    )

    panel_df = county_month.opioid_county_month_panel(spark, corrected, str(output_dir))
    assert dict(panel_df.groupBy("year").sum("opioid_death").collect()) == {
        2005: 3,
        2018: 5,
    }
    assert (
        files_2005
        and read_data_files(output_dir / "yearly" / "panel_year=2005") == files_2005
    )


def test_publish_panel_rejects_schema_mismatch_between_years(spark, golden, tmp_path):
    county_month.benzo_population_panel(spark, golden, str(tmp_path))
    before = read_csv_parts(tmp_path / "combined.csv")
    same_width_df = build_panel(
        Study(spark, golden).in_years([2018]), PanelSpec("opioid")
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        county_month.publish_panel(same_width_df, str(tmp_path))
    assert read_csv_parts(tmp_path / "combined.csv") == before


def test_build_panel_accepts_custom_code_list(spark, raw):
    panel_df = build_panel(
        Study(spark, locations(raw, heroin="heroin.csv")), PanelSpec("heroin")
    )
    nonzero_df = panel_df.filter("heroin_death > 0").select(
        "fips_bymonth", "heroin_death"
    )
    assert dict(nonzero_df.collect()) == {
        1001200501: 1,
        1001201803: 1,
        1003201806: 1,
        56045201812: 1,
    }


def test_cli_builds_custom_code_list_panels_for_both_race_schemes(spark, raw):
    argv = [
        *(
            "detailed_panels_on_request",
            "--out",
            f"{raw}/out",
            "--records",
            f"{raw}/records",
        ),
        *("--counties", f"{raw}/counties.csv", "--population", f"{raw}/population.csv"),
        *("--codes", f"heroin={raw}/heroin.csv"),
        *(
            "--requests",
            '[["heroin", "inclusive"], ["heroin", "exclusive"], ["tea", "inclusive"]]',
        ),
    ]
    main(argv)
    assert [path.name for path in (raw / "out").iterdir()] == ["heroin"]
    for scheme in ("inclusive", "exclusive"):
        content = read_csv_parts(
            raw / "out" / "heroin" / scheme / "combined.csv"
        ).decode("utf-8-sig")
        rows = list(csv.DictReader(content.splitlines()))
        assert sum(int(row["heroin_death"]) for row in rows) == 4
        assert ("other_male" in rows[0]) == (scheme == "exclusive")


def test_input_tables_can_be_passed_as_dataframes(spark, golden):
    lines_df = spark.read.parquet(f"{golden}/death_lines.parquet").filter(
        "file_name = 'mort2018.txt'"
    )
    counties_df = spark.sql("SELECT 'Wyoming' AS state, 56045 AS fips, 'C' AS county")
    study = Study(
        spark, Locations(tables={"death_lines": lines_df, "counties": counties_df})
    )
    panel_df = build_panel(study, county_month.OPIOID_COUNTS).orderBy("month")
    assert [row.opioid_death for row in panel_df.collect()] == [0] * 11 + [1]


def test_empty_code_list_raises(spark, raw, tmp_path):
    with pytest.raises(ValueError, match="'benzo' is empty"):
        county_month.benzo_population_panel(spark, locations(raw, benzo="none.csv"))
    no_overdose = write_tables(
        tmp_path / "in", cause_lists=[e for e in CAUSE_LISTS if e[0] != "overdose"]
    )
    with pytest.raises(ValueError, match="'overdose' is empty"):
        county_month.opioid_county_month_panel(spark, no_overdose)


def test_drug_class_panels_overwrite_only_affected_partition(spark, golden, tmp_path):
    output_dir = tmp_path / "out"
    county_month.drug_class_panels(spark, golden, str(output_dir))
    before = read_data_files(output_dir)
    only_benzo = write_tables(
        tmp_path / "in",
        death_lines=make_death_line_rows({2018: [line(contributing="T424")]}),
        cause_lists=[
            entry for entry in CAUSE_LISTS if entry[0] in ("overdose", "benzo")
        ],
    )
    county_month.drug_class_panels(spark, only_benzo, str(output_dir))
    overwritten = {
        path.parent for path in before.keys() - read_data_files(output_dir).keys()
    }
    assert overwritten == {output_dir / "drug_class=benzo" / "year=2018"}


def test_empty_input_file_yields_zero_counts_for_its_year(spark, raw):
    (raw / "records" / "mort2007.txt").touch()
    panel_df = build_panel(Study(spark, locations(raw)), county_month.OPIOID_COUNTS)
    assert dict(panel_df.groupBy("year").sum("opioid_death").collect()) == {
        2005: 3,
        2007: 0,
        2018: 3,
    }
