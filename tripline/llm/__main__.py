"""Run a corpus operator over a data folder, and print or store its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tripline.llm import queries
from tripline.session import build_session

JOBS = (
    queries.quality_verdicts,
    queries.exact_copies,
    queries.near_copies,
    queries.repeated_passages,
    queries.source_mix,
    queries.token_ids,
    queries.document_licenses,
    queries.document_secrets,
    queries.page_texts,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tripline.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "data_dir", help="the folder that holds the documents, labels and pages"
        )
        job_parser.add_argument(
            "--local",
            type=int,
            metavar="CORES",
            help="run here instead of on a cluster",
        )
        job_parser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        job_parser.add_argument(
            "--show", type=int, default=20, help="or else print this many rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the job."""
    args = _build_parser().parse_args(argv)
    df = args.job(build_session(args.local), args.data_dir)
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=100)


if __name__ == "__main__":
    main()
