"""Command-line interface: ``python -m modelframe JOB --data FOLDER``."""

import argparse
import difflib
import inspect
import json
import pkgutil
from collections.abc import Sequence
from typing import Any

from modelframe.jobs.listing import all_jobs
from modelframe.session import build_session
from modelframe.sources.files import HadoopDirectory


def main(arguments: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(
        prog="modelframe", description="Run one job on Spark."
    )
    parser.add_argument("job", nargs="?", metavar="JOB", help="omit to list the jobs")
    parser.add_argument(
        "--data", help="folder of NAME.parquet tables, or catalog:DATABASE"
    )
    parser.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="an option of the job: text, JSON, or @module:name for an object such as a model",
    )
    args = parser.parse_args(arguments)
    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        (closest,) = difflib.get_close_matches(args.job, jobs, n=1, cutoff=0)
        parser.error(f"there is no job {args.job}; did you mean {closest}?")
    job, options = jobs[args.job], dict(args.set)
    valid_options = list(inspect.signature(job).parameters)[2:]
    if args.data is None:
        parser.error("--data is required")
    if unknown := options.keys() - valid_options:
        parser.error(
            f"{args.job} has no option {min(unknown)}; its options are {valid_options}"
        )

    spark = build_session(args.master)
    if args.output and HadoopDirectory(spark, args.output).exists("."):
        parser.error(f"{args.output} already exists")
    result = job(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _parse_option(assignment: str) -> tuple[str, Any]:
    name, separator, value = assignment.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {assignment!r}")
    if value.startswith("@"):
        try:
            return name, pkgutil.resolve_name(value[1:])
        except (ImportError, AttributeError) as exc:
            raise argparse.ArgumentTypeError(
                f"cannot import {value[1:]}: {exc}"
            ) from exc
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
