"""Check that stored panels are extended, refreshed and resumed without rewriting current data."""

import codecs
import os
from datetime import datetime

import pytest

from tests.building import line, write_tables, make_death_line_rows
from tests.comparing import read_csv_parts, read_data_files
from vitalgrid.plans.panels import archive, upkeep
from vitalgrid.plans.panels.revisions import panel_revision_report
from vitalgrid.plans.quality.losses import quarantine_dropped_records
from vitalgrid.plans.study import Study
from vitalgrid.sources.tables import Locations


def test_late_file_rebuilds_only_its_year_partition(spark, tmp_path):
    out = tmp_path / "out"
    initial_rows = make_death_line_rows({2005: [line()], 2006: [line()]})
    upkeep.late_file_year_refresh(
        spark, write_tables(tmp_path / "a", death_lines=initial_rows), str(out)
    )
    files_before = read_data_files(out)

    late_row = (9, "supp2006.txt", datetime(2021, 1, 1), line())
    data = write_tables(tmp_path / "b", death_lines=[*initial_rows, late_row])
    panel_df = upkeep.late_file_year_refresh(spark, data, str(out))
    assert sorted(panel_df.filter("opioid_death > 0").collect()) == [
        (1001, 2005, 1, 1, 1, False),
        (1001, 2006, 1, 1, 2, True),
    ]
    files_after = read_data_files(out)
    assert {path.parent.name for path in files_before.keys() ^ files_after.keys()} == {
        "year=2006"
    }

    upkeep.late_file_year_refresh(spark, data, str(out))
    assert read_data_files(out) == files_after

    backdated_row = (10, "more2006.txt", datetime(2020, 6, 1), line())
    data = write_tables(
        tmp_path / "c", death_lines=[*initial_rows, late_row, backdated_row]
    )
    panel_df = upkeep.late_file_year_refresh(spark, data, str(out))
    assert panel_df.filter("opioid_death > 1").collect() == [
        (1001, 2006, 1, 1, 3, True)
    ]


def test_late_raw_files_are_detected_by_modification_time(spark, tmp_path):
    (tmp_path / "records").mkdir()
    files = {"mort2005.txt": line(), "supp2005.txt": line(), "mort2006.txt": ""}
    for day, (name, text) in enumerate(files.items(), start=1):
        (tmp_path / "records" / name).write_text(text)
        os.utime(tmp_path / "records" / name, (day * 86400,) * 2)
    data = Locations(write_tables(tmp_path), {"death_lines": str(tmp_path / "records")})
    panel_df = upkeep.late_file_year_refresh(spark, data)
    assert sorted(panel_df.filter("fips = 1001 AND month = 1").collect()) == [
        (1001, 2005, 1, 1, 2, True),
        (1001, 2006, 1, 0, 0, False),
    ]


def test_restart_reprocesses_only_incomplete_years(spark, tmp_path, monkeypatch):
    out = tmp_path / "out"
    lines = make_death_line_rows(
        {2005: [line()], 2006: [line(), line(month=9)], 2007: [""]}
    )
    data = write_tables(tmp_path / "in", death_lines=lines)
    original_store_by_year = upkeep.store_by_year
    calls = []

    def fail_during_second_year(panel, path):
        calls.append(path)
        if len(calls) == 1:
            return original_store_by_year(panel, path)
        original_store_by_year(panel.filter("month <= 6"), path)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(upkeep, "store_by_year", fail_during_second_year)
        upkeep.resume_yearly_panels(spark, data, str(out), years_per_step=1)
    completed_files = read_data_files(out / "cells" / "year=2005")
    assert completed_files and read_data_files(out / "cells" / "year=2006")

    summary_df = upkeep.resume_yearly_panels(spark, data, str(out))
    assert sorted(summary_df.collect()) == [
        (2005, 1, 36, 1, 1),
        (2006, 2, 36, 2, 2),
        (2007, 2, 36, 0, 0),
    ]
    assert read_data_files(out / "cells" / "year=2005") == completed_files


def test_corrected_record_is_removed_from_quarantine(spark, tmp_path):
    for month, reasons in ((13, ["bad_month"]), (12, [])):
        lines = make_death_line_rows({2005: [line(month=month)]})
        data = write_tables(tmp_path / str(month), death_lines=lines)
        rejected_df = quarantine_dropped_records(spark, data, str(tmp_path / "out"))
        assert [row.reason for row in rejected_df.collect()] == reasons


def test_upsert_counted_years_is_idempotent(spark, awkward, tmp_path):
    study = Study(spark, awkward)
    archived_df = archive.store_archived_series(study, str(tmp_path))
    assert archived_df.filter("year = 2005").collect() == [
        (1001, 2005, 1, "archive", 99)
    ]
    merged_rows = set(archive.upsert_counted_years(study, str(tmp_path)).collect())
    assert {row.source for row in merged_rows if row.year == 2005} == {"records"}
    rerun_rows = archive.upsert_counted_years(study, str(tmp_path)).collect()
    assert set(rerun_rows) == merged_rows and len(rerun_rows) == len(merged_rows)


def test_archived_csv_files_are_unioned_by_column_name(spark, tmp_path):
    folder = tmp_path / "old panels"
    (folder / "more").mkdir(parents=True)
    (folder / "y 2001.csv").write_bytes(
        "\ufefffips,year,month,opioid_death\r\n10001,2001,1,3.0\r\n\r\n1003,2001,10,4".encode()
    )
    (folder / "more" / "y 2001.csv").write_text(
        ",month,year,fips,age_1-4\n0,02,2001,1003,1\n"
    )
    (folder / "notes.txt").write_text("fips,year,month\n1,2001,1\n")
    data = Locations(tables={"archive_lines": str(folder)})

    archive.append_archived_panels(spark, data, str(tmp_path / "out"))
    content = read_csv_parts(tmp_path / "out" / "combined.csv")
    assert content.startswith(codecs.BOM_UTF8 + b"file_name,line_no,fips,")
    assert [text.rstrip(",") for text in content.decode().splitlines()[1:]] == [
        "more/y 2001.csv,2,1003,,,2001,2,,,,,,,,,,1",
        "y 2001.csv,4,1003,,,2001,10,4",
        "y 2001.csv,2,10001,,,2001,1,3",
    ]
    with pytest.raises(ValueError, match="lies in the archive"):
        archive.append_archived_panels(spark, data, str(folder / "out"))


def test_combining_panel_files_keeps_all_columns_for_any_drug(spark, tmp_path):
    (folder := tmp_path / "old").mkdir()
    (folder / "a.csv").write_text(
        ",fips,year,month,benzo_death,0,A.b\n7,1003,2001,02,3.0,n/a,x\n"
    )
    (folder / "b.csv").write_text(
        'month,year,fips,a.b,benzo_death\n1,2002,1001,"p,q",\n'
    )
    (folder / "c.csv").write_text("fips,year,month,unused\n")
    data = Locations(tables={"archive_lines": str(folder)})
    for _ in range(2):
        combined_df = archive.combine_panel_files_all_columns(
            spark, data, str(tmp_path / "out")
        )
    assert sorted(combined_df.collect()) == [
        ("a.csv", 2, 1003, 2001, 2, ["0", "A.b", "benzo_death"], ["n/a", "x", "3.0"]),
        ("b.csv", 2, 1001, 2002, 1, ["a.b"], ["p,q"]),
    ]
    assert read_csv_parts(tmp_path / "out" / "combined.csv").decode().splitlines() == [
        "\ufefffips,year,month,0,A.b,a.b,benzo_death,unused",
        '1001,2002,1,,,"p,q",,',
        "1003,2001,2,n/a,x,,3.0,",
    ]


def test_extending_archive_preserves_previously_upserted_years(spark, tmp_path):
    archive_csv_lines = [
        "fips,year,month,opioid_death",
        "1001,2002,1,5",
        "1001,2003,1,6",
    ]
    for year in (2003, 2018):
        data = write_tables(
            tmp_path / str(year),
            death_lines=make_death_line_rows({year: [line()]}),
            archive_lines=[
                ("a.csv", *entry) for entry in enumerate(archive_csv_lines, 1)
            ],
        )
        series_df = archive.extend_archive_with_new_years(
            spark, data, str(tmp_path / "out")
        )
    assert sorted(
        row[1:5] for row in series_df.filter("opioid_death > 0").collect()
    ) == [
        (2002, 1, "archive", 5),
        (2003, 1, "records", 1),
        (2018, 1, "records", 1),
    ]


def test_revisions_are_attributed_to_late_files_and_cause_list_changes(spark, tmp_path):
    initial_lines = [
        line(),
        line(contributing="T402"),
        line(contributing="T405"),
        line(month=2),
    ]
    late_row = (9, "supp2005.txt", datetime(2021, 1, 1), line(contributing="T402"))
    edits = [("T402", "remove"), ("T405", "add"), ("T401", "remove"), ("T401", "add")]
    data = write_tables(
        tmp_path / "in",
        death_lines=[*make_death_line_rows({2005: initial_lines}), late_row],
        cause_list_changes=[
            (n, "opioid", "contributing", *edit) for n, edit in enumerate(edits)
        ],
    )
    report_df = panel_revision_report(spark, data, str(tmp_path))
    assert report_df.collect() == [("opioid", 1001, 2005, 1, 2, 1, 1, 2, 2)]
    published_df = spark.read.parquet(str(tmp_path / "published"))
    assert published_df.selectExpr("count(*)", "sum(published_deaths)").first() == (
        3 * 3 * 12,
        3,
    )
