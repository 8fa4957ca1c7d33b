"""Check that streaming jobs match their SQL definitions regardless of input order or restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import build_edge_case_tables
from tests.building import line, write_table
from tests.comparing import assert_same_table, run_sql
from vitalgrid.catalog import parameters, get_streaming_jobs
from vitalgrid.cli import main
from vitalgrid.plans.definitions import load_sql_definitions
from vitalgrid.sources.files import SharedPath
from vitalgrid.streaming.inbox import watch_table

JOBS = get_streaming_jobs()


class StreamFeeder:
    """Writes the edge-case rows to a job's input directory, shuffled and split into three files."""

    def __init__(self, spark, name, data, folder):
        self.spark = spark
        self.name = name
        self.data = data
        self.folder = folder
        self.table = (
            "death_lines" if parameters(JOBS[name])[0] == "lines" else "death_notices"
        )
        self.rows = build_edge_case_tables()[self.table]
        random.Random(name).shuffle(self.rows)
        (folder / "inbox").mkdir()

    def deliver(self, *parts):
        for part in parts:
            write_table(
                self.folder / "inbox" / f"{part}.parquet",
                self.table,
                self.rows[part::3],
            )

    def run(self):
        stream = watch_table(
            self.spark, self.table, str(self.folder / "inbox"), files_per_batch=1
        )
        return JOBS[self.name](stream, self.data, str(self.folder / "out"))

    def assert_complete(self):
        assert_same_table(
            self.run(), run_sql(self.data, load_sql_definitions()[self.name])
        )


@pytest.mark.parametrize("name", JOBS)
def test_replaying_uncommitted_batch_is_idempotent(spark, awkward, tmp_path, name):
    feeder = StreamFeeder(spark, name, awkward, tmp_path)
    assert feeder.run().collect() == []
    feeder.deliver(0, 1)
    feeder.run()
    for commit_file in ("1", ".1.crc"):
        (tmp_path / "out" / "checkpoint" / "commits" / commit_file).unlink()
    feeder.deliver(2)
    feeder.assert_complete()


def test_failure_between_counts_and_ledger_commits_loses_no_data(
    spark, awkward, tmp_path, monkeypatch
):
    feeder = StreamFeeder(spark, "stream_provisional_counts", awkward, tmp_path)
    feeder.deliver(0, 1, 2)
    original_publish_text = SharedPath.publish_text

    def fail_on_second_ledger_commit(path, text):
        if "/ledger/" in str(path) and '"batch_id": 1' in text:
            raise InterruptedError
        original_publish_text(path, text)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(SharedPath, "publish_text", fail_on_second_ledger_commit)
        feeder.run()
    feeder.assert_complete()


def test_cli_ingests_text_files(spark, no_deaths, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "mort2005 a.txt").write_text(
        f"{line()}\n\n{line(month=13)}\n"
    )
    path_args = [
        "--data",
        no_deaths,
        "--inbox",
        f"{tmp_path}/inbox",
        "--out",
        f"{tmp_path}/out",
    ]
    main(["stream_ingest_with_quarantine", "--text", *path_args])
    (tmp_path / "inbox" / "late2005[1].txt").write_text(line())
    main(["stream_ingest_with_quarantine", "--text", *path_args])
    records_df = spark.read.parquet(f"{tmp_path}/out/records").orderBy("line_id")
    assert records_df.select(
        "store", "year", "file_name", "fips", "reason", "line"
    ).collect() == [
        ("deaths", 2005, "mort2005 a.txt", 1001, None, None),
        ("quarantine", 2005, "mort2005 a.txt", None, "bad_month", line(month=13)),
        ("deaths", 2005, "late2005[1].txt", 1001, None, None),
    ]
    expected_ids = [2005_00001_000000001, 2005_00001_000000003, 2005_00002_000000001]
    assert [row.line_id for row in records_df.collect()] == expected_ids
