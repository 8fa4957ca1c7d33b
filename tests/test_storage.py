"""Tests for file I/O, lookup tables, the shared checkpoint directory and versioned tables."""

import gzip
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.building import line, write_tables
from tests.comparing import read_csv_parts
from vitalgrid.functions.columns import create_literal_df
from vitalgrid.plans.provisional.certificates import (
    CertificateTable,
    upsert_current_certificates,
)
from vitalgrid.plans.quality.deliveries import record_file_inventory
from vitalgrid.plans.quality.losses import cause_match_counts
from vitalgrid.plans.study import Study
from vitalgrid.sources import lookups, tables
from vitalgrid.sources.schemas import SCHEMAS
from vitalgrid.sources.stored import export_panel_csv, read_panel_csv, write_panel_csv
from vitalgrid.sources.text_files import scan_numbered_lines, scan_records
from vitalgrid.sources.versioned import (
    VersionedTable,
    latest,
    read_versioned,
    list_superseded_folders,
)
from vitalgrid.sources.workspace import (
    apply_materialized_steps,
    materialize,
    materialized,
    get_shared_folder,
)

KEY_VALUE_SCHEMA = "key int, value string"
LAST_VALUE = latest(["value"])


@pytest.fixture
def small_splits(set_option):
    set_option("spark.sql.files.maxPartitionBytes", 1000)


def write_raw_study(folder: Path, **files: str) -> tables.Locations:
    (folder / "records").mkdir(parents=True)
    for name, text in files.items():
        (folder / "records" / f"{name}.txt").write_text(text)
    return tables.Locations(
        write_tables(folder), {"death_lines": str(folder / "records")}
    )


def test_line_numbers_are_preserved_across_file_splits(spark, small_splits, tmp_path):
    for name in ("a.csv", "b%41.csv"):
        (tmp_path / name).write_text("".join(f"{name} {n}\n" for n in range(1, 1001)))
    rows = scan_numbered_lines(spark, str(tmp_path)).collect()
    assert len(rows) == 2000
    assert all(row.line == f"{row.file_name} {row.line_no}" for row in rows)
    records = scan_records(spark, str(tmp_path)).collect()
    assert len({row.line_id for row in records}) == 2000
    assert all(row.line.startswith(row.file_name) for row in records)


def test_gzipped_files_are_read_only_when_enabled(spark, tmp_path):
    def collect_lines(df) -> list[tuple]:
        return sorted(df.select("line_id", "file_name", "line").collect())

    data = write_raw_study(tmp_path, mort2005="a\n")
    (tmp_path / "records/mort2010.txt.gz").write_bytes(gzip.compress(b"b\n\n"))
    plain_rows = [(2005_00001_000000001, "mort2005.txt", "a")]
    gzip_rows = [
        (2010_00001_000000001 + n, "mort2010.txt", text)
        for n, text in enumerate(["b", ""])
    ]
    assert collect_lines(Study(spark, data).lines) == plain_rows
    study = Study(spark, replace(data, gzipped=True))
    assert collect_lines(study.lines) == plain_rows + gzip_rows
    assert collect_lines(study.in_years([2010]).lines) == gzip_rows
    assert list(study.years) == [2005, 2010]


def test_quality_checks_report_empty_files(spark, tmp_path):
    data = write_raw_study(tmp_path, mort2010=f"{line()}\n\n", mort2011="")
    assert sorted(record_file_inventory(spark, data).collect()) == [
        ("mort2010.txt", True, 2010, 2, 1, 0, 0, 0, 490, 490),
        ("mort2011.txt", True, 2011, 0, 0, 0, 0, 0, None, None),
    ]
    assert sorted(cause_match_counts(spark, data).filter("year = 2011").collect()) == [
        ("mort2011.txt", name, 2011, 0, 0, 0, 0)
        for name in ("benzo", "opioid", "unspecified")
    ]


def test_large_csv_files_are_read_in_multiple_partitions(spark, small_splits, tmp_path):
    rows = "".join(f"AL,{fips},2005,10\n" for fips in range(1000))
    (tmp_path / "population.csv").write_text(f"state_abbr,fips,year,poptot\n{rows}")
    population_df = lookups.read_population(spark, str(tmp_path / "population.csv"))
    write_panel_csv(population_df.coalesce(1), str(tmp_path / "all.csv"))
    for df in (
        population_df,
        read_panel_csv(spark, str(tmp_path / "all.csv"), population_df.schema),
    ):
        assert df.rdd.getNumPartitions() > 4 and df.count() == 1000


def test_multiline_fields_require_multi_line_option(spark, tmp_path):
    path = tmp_path / "counties.csv"
    path.write_text('fips,county,state\n1001,"Two\nlines",Alabama\n')
    assert (
        lookups.read_counties(spark, str(path), multi_line=True).first().county
        == "Two\nlines"
    )
    with pytest.raises(ValueError, match="spans lines"):
        lookups.read_counties(spark, str(path))


def test_lookup_rejects_missing_columns_and_conflicting_rows(spark, tmp_path):
    path = tmp_path / "counties.csv"
    path.write_text("fips,county,state\n1001,A,Alabama\n1001,A,Alabama\n")
    assert lookups.read_counties(spark, str(path)).collect() == [(1001, "A", "Alabama")]
    with pytest.raises(ValueError, match="no column state_abbr, year, poptot"):
        lookups.read_population(spark, str(path))
    path.write_text("fips,county,state\n1001,A,Alabama\n1001.0,B,Alabama\n")
    with pytest.raises(ValueError, match="differing rows for {'fips': 1001}"):
        lookups.read_counties(spark, str(path))


def test_codebook_enforces_max_list_entries(spark, awkward, monkeypatch):
    expected = list(tables.Tables(spark, awkward).codebook)
    monkeypatch.setattr(tables, "MAX_LIST_ENTRIES", 30)
    assert list(tables.Tables(spark, awkward).codebook) == expected
    monkeypatch.setattr(tables, "MAX_LIST_ENTRIES", 10)
    with pytest.raises(ValueError, match="more than 10"):
        list(tables.Tables(spark, awkward).codebook)


def test_export_concatenates_part_files_in_order(spark, tmp_path):
    df = spark.range(0, 60, numPartitions=24).filter("id NOT BETWEEN 0 AND 9")
    write_panel_csv(df, str(tmp_path / "all.csv"), bom=False)
    export_panel_csv(spark, str(tmp_path / "all.csv"), str(tmp_path / "one.csv"))
    assert (tmp_path / "one.csv").read_text().split() == [
        "id",
        *map(str, range(10, 60)),
    ]
    assert read_csv_parts(tmp_path / "all.csv") == (tmp_path / "one.csv").read_bytes()
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "all.csv",
        "one.csv",
    ]


def test_csv_is_overwritten_only_on_successful_write(spark, tmp_path):
    path = tmp_path / "all.csv"
    write_panel_csv(spark.range(0, 60, numPartitions=12), str(path))
    write_panel_csv(spark.range(2), str(path))
    with pytest.raises(PySparkException, match="disk full"):
        write_panel_csv(
            spark.sql("SELECT string(raise_error('disk full')) AS id"), str(path)
        )
    assert read_csv_parts(path).decode() == "\ufeffid\n0\n1\n"


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        'say "b"',
        "c,d",
        "e\\",
        "f\ng",
        "#h",
        "ñ😀",
        "i\rj",
        "k\r\n",
        "\t",
    ]
    df = create_literal_df(spark, enumerate(values), KEY_VALUE_SCHEMA)
    write_panel_csv(df, str(tmp_path / "all.csv"))
    reloaded_df = read_panel_csv(
        spark, str(tmp_path / "all.csv"), df.schema, multi_line=True
    )
    assert reloaded_df.collect() == df.collect()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        Path.from_uri(f).is_relative_to(checkpoint_dir)
        for f in materialize(spark.range(3)).inputFiles()
    )
    with materialized(spark.range(3), spark) as df:
        files = [Path.from_uri(uri) for uri in df.inputFiles()]
    assert files and not any(path.exists() for path in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_merge_is_idempotent_and_preserves_existing_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, LAST_VALUE)
    table.merge(
        create_literal_df(spark, [(1, "a"), (2, "b"), (-15, "c")], KEY_VALUE_SCHEMA), 0
    )
    files_before = set(table.read().inputFiles())
    table.merge(create_literal_df(spark, [(2, "B")], KEY_VALUE_SCHEMA), 1)
    table.merge(create_literal_df(spark, [(2, "again")], KEY_VALUE_SCHEMA), 1)
    assert sorted(table.read().collect()) == [(-15, "c"), (1, "a"), (2, "B")]
    with pytest.raises(ValueError, match="ahead of batch 0"):
        table.merge(create_literal_df(spark, [(2, "restarted")], KEY_VALUE_SCHEMA), 0)

    assert files_before < set(read_versioned(spark, str(tmp_path)).inputFiles())


def test_storage_stays_bounded_over_many_batches(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, LAST_VALUE)
    table.merge(
        spark.range(50_000).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    base_files = set(table.read().inputFiles())
    folder_counts = []
    for batch in range(20):
        table.merge(
            create_literal_df(spark, [(batch % 2, str(batch))], KEY_VALUE_SCHEMA)
        )
        folder_counts.append(len(list((tmp_path / "data").iterdir())))
    assert sorted(table.read().filter("key < 2").collect()) == [(0, "18"), (1, "19")]
    active_folders = {
        str(Path.from_uri(uri).parent) for uri in table.read().inputFiles()
    }
    assert base_files < set(table.read().inputFiles()) and max(folder_counts) <= 7
    assert sorted(
        [*active_folders, *list_superseded_folders(spark, str(tmp_path))]
    ) == sorted(map(str, (tmp_path / "data").iterdir()))


def test_concurrent_writer_cannot_overwrite_committed_merge(spark, tmp_path):
    first, second = (
        VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, LAST_VALUE)
        for _ in range(2)
    )
    first.merge(create_literal_df(spark, [(1, "first")], KEY_VALUE_SCHEMA))
    with pytest.raises(Py4JJavaError, match="FileAlreadyExists"):
        second.merge(create_literal_df(spark, [(1, "second")], KEY_VALUE_SCHEMA))
    assert read_versioned(spark, str(tmp_path)).collect() == [(1, "first")]


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, LAST_VALUE)
    df = create_literal_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    table.merge(df)
    with pytest.raises(PySparkException, match="disk full"):
        table.merge(df.withColumn("value", F.raise_error("disk full")))
    assert table.read().collect() == [(1, "a")]


def test_void_is_superseded_only_by_newer_notices(spark, tmp_path):
    def make_notice_df(notice_id: int, revision: int, kind: str):
        received_at = datetime(2018, 1, notice_id).isoformat()
        row = (notice_id, 77, revision, kind, None, received_at, kind)
        return create_literal_df(spark, [row], SCHEMAS["death_notices"])

    table = CertificateTable(spark, str(tmp_path))
    table.apply(make_notice_df(1, 2, "void"))
    table.apply(make_notice_df(2, 1, "report"))
    assert table.read().collect() == []
    for _ in range(2):
        table.apply(make_notice_df(3, 2, "amend"))
        assert table.read().collect() == [(77, 3, 2, None, "amend")]


def test_each_upsert_batch_reads_only_its_own_notices(spark, awkward, monkeypatch):
    rows_read = []

    def count_input_rows(_, notices_df):
        rows_read.append(spark.read.parquet(*notices_df.inputFiles()).count())

    monkeypatch.setattr(CertificateTable, "apply", count_input_rows)
    upsert_current_certificates(spark, awkward, batches=4)
    assert (
        len(rows_read) == 4
        and sum(rows_read) == tables.Tables(spark, awkward).notices.count()
    )


def test_materialized_steps_retain_only_final_result(spark):
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    result_df = apply_materialized_steps(
        spark.range(3), [lambda df: df.selectExpr("2 * id AS id")] * 3
    )
    assert sorted(result_df.collect()) == [(0,), (8,), (16,)]
    assert len(set(shared_folder.iterdir()) - paths_before) == 1
