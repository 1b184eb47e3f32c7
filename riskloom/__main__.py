"""Command line: ``python -m riskloom list`` or ``python -m riskloom JOB --data DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from riskloom.jobs import get_all_jobs
from riskloom.session import build_session


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return text


def _get_job_options(job: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the session and data directory, skipping keyword-only ones, which take objects."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter
        for parameter in parameters
        if parameter.kind is not parameter.KEYWORD_ONLY
    ]


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    subparsers.add_parser("list", help="show all jobs")
    for name, job in jobs.items():
        job_parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        job_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        job_parser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
        job_parser.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for option in _get_job_options(job):
            is_string = option.annotation in ("str", "str | None")
            job_parser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=str if is_string else _parse_json_or_text,
                default=option.default,
                required=option.default is option.empty,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    args = _build_parser(jobs).parse_args(argv)
    if args.job == "list":
        for name, job in jobs.items():
            print(f"{name:32}{_get_job_summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    job = jobs[args.job]
    spark = build_session(f"riskloom {args.job}", args.master)
    result_df = job(
        spark,
        args.data,
        **{option.name: getattr(args, option.name) for option in _get_job_options(job)},
    )
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(100, truncate=False)


if __name__ == "__main__":
    main()
