"""Command-line entry point: `python -m vitalgrid.llm JOB CORPUS_FOLDER OUT_FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from vitalgrid.catalog import summary
from vitalgrid.llm import jobs
from vitalgrid.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.texts_without_repeated_lines,
    jobs.texts_without_repeated_passages,
    jobs.near_duplicate_groups,
    jobs.document_fingerprints,
    jobs.personal_data_report,
    jobs.toxicity_scores,
    jobs.language_model_scores,
    jobs.mixing_rates,
    jobs.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "vitalgrid.llm", description="Training data on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        help_kwargs = {"help": summary(job), "description": inspect.getdoc(job)}
        subparser = subparsers.add_parser(job.__name__, **help_kwargs)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "corpus", help="folder with documents.parquet and labels.parquet"
        )
        subparser.add_argument("out", help="a new Parquet folder")
    options = parser.parse_args(argv)
    options.job(build_session(), options.corpus).write.parquet(options.out)


if __name__ == "__main__":
    main()
