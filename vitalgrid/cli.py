"""Command-line entry point: `python -m vitalgrid JOB --data FOLDER --out FOLDER`."""

import argparse
import inspect
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from vitalgrid.catalog import (
    Job,
    get_batch_jobs,
    parameters,
    get_streaming_jobs,
    summary,
)
from vitalgrid.session import build_session
from vitalgrid.sources.files import SharedPath
from vitalgrid.sources.stored import export_panel_csv, write_panel_csv
from vitalgrid.sources.tables import Locations
from vitalgrid.streaming.inbox import watch_record_files, watch_table

# Table name -> (flag that overrides its path, help text). Every table also accepts Parquet.
_TABLE_OPTIONS = {
    "death_lines": ("--records", "folder of yearly fixed-width .txt files"),
    "states": ("--states", "CSV with state_abbr, state_name and state_fips"),
    "counties": ("--counties", "CSV with fips, county and state"),
    "county_population": ("--population", "CSV with state_abbr, fips, year and poptot"),
    "cause_lists": ("--cause-lists", "CSV with list_name, cause_field and icdcode"),
    "cause_list_changes": ("--list-changes", "the same, with change_id and action"),
    "county_borders": ("--borders", "CSV with fips and neighbor_fips"),
    "county_changes": ("--changes", "CSV with old_fips and new_fips"),
    "archive_lines": ("--archive", "folder of county-month CSV files"),
    "population_strata": (
        "--strata",
        "Parquet table of residents by sex, race group and age",
    ),
    "death_notices": ("--notices", "Parquet table of the provisional feed"),
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    if "parts" in options:
        export_panel_csv(build_session(), options["parts"], options["file"])
        return
    job = options["job"]
    output_path = options["out_dir"]
    tables = {name: options[name] for name in _TABLE_OPTIONS if options[name]}
    locations = Locations(
        options["data"], tables, dict(options["codes"]), options["multi_line"]
    )
    job_kwargs = {name: options[name] for name in parameters(job)[2:]}

    spark = build_session()
    source = _read_input_stream(spark, job, options) if "inbox" in options else spark
    result_df = job(source, locations, **job_kwargs)
    if output_path is None or "out_dir" in job_kwargs:
        result_df.show(truncate=40)
    elif SharedPath(spark, output_path).exists():
        raise FileExistsError(output_path)
    elif output_path.endswith(".csv"):
        write_panel_csv(result_df, output_path)
    else:
        result_df.write.parquet(output_path)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "vitalgrid", description="Mortality surveillance on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    streaming_jobs = get_streaming_jobs()
    for name, job in (get_batch_jobs() | streaming_jobs).items():
        subparser = subparsers.add_parser(
            name, help=summary(job).replace("%", "%%"), description=inspect.getdoc(job)
        )
        subparser.set_defaults(job=job)
        _add_input_options(subparser)
        _add_job_options(subparser, job)
        if name in streaming_jobs:
            _add_inbox_options(subparser, job)
    export = subparsers.add_parser(
        "export_csv", help="Copy the parts of a CSV into one new file."
    )
    export.add_argument("parts", metavar="FOLDER", help="a CSV that a job has written")
    export.add_argument("file", metavar="FILE")
    return parser


def _add_input_options(parser: argparse.ArgumentParser) -> None:
    inputs = parser.add_argument_group(
        "inputs", "A path ending in .parquet is read as Parquet."
    )
    inputs.add_argument(
        "--data", metavar="FOLDER", help="folder with the tables not named below"
    )
    for table, (flag, help_text) in _TABLE_OPTIONS.items():
        inputs.add_argument(flag, dest=table, metavar="PATH", help=help_text)
    inputs.add_argument(
        "--codes",
        action="append",
        default=[],
        type=_parse_name_and_path,
        metavar="LIST=PATH",
        help="CSV with icdcode, for the list overdose, opioid, benzo or any other; repeatable",
    )
    inputs.add_argument(
        "--multi-line", action="store_true", help="CSV cells may span lines"
    )


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add an option for each job-specific parameter. Non-string values are parsed as JSON."""
    needs_out = "out_dir" in parameters(job)
    out_help = (
        "folder for the job's outputs"
        if needs_out
        else "a new Parquet or NAME.csv folder"
    )
    parser.add_argument(
        "--out", dest="out_dir", metavar="PATH", required=needs_out, help=out_help
    )
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if parameter.name == "out_dir":
            continue
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=str if parameter.annotation in (str, str | None) else json.loads,
            required=required,
            default=parameter.default,
            help=None if required else "default: %(default)s",
        )


def _add_inbox_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--inbox", metavar="FOLDER", required=True, help="where files arrive"
    )
    parser.add_argument("--files-per-batch", type=int, metavar="N")
    if parameters(job)[0] == "lines":
        parser.add_argument(
            "--text", action="store_true", help="the files are .txt, not Parquet"
        )


def _read_input_stream(spark: SparkSession, job: Job, options: dict) -> DataFrame:
    if options.get("text"):
        polling = options["files_per_batch"], options["poll_seconds"]
        return watch_record_files(
            spark, options["inbox"], f"{options['out_dir']}/loaded", *polling
        )
    table = "death_lines" if parameters(job)[0] == "lines" else "death_notices"
    return watch_table(spark, table, options["inbox"], options["files_per_batch"])


def _parse_name_and_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise argparse.ArgumentTypeError(f"expected LIST=PATH, not '{text}'")
    return name, path
