"""CLI entry point: ``python -m eventlake JOB --data DIR --out DIR``, or via ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from eventlake.jobs import get_all_jobs, summary
from eventlake.sources.lake import Lake
from eventlake.streaming.runner import LIVE, TriggerConfig


def main(argv: Sequence[str] | None = None) -> None:
    jobs = get_all_jobs()
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        print("\n".join(f"{name:30} {summary(job)}" for name, job in jobs.items()))
        return
    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; run without arguments for a list")
    if args.data is None:
        parser.error("--data is required")
    if args.save and args.out is None:
        parser.error("--save needs --out")

    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    options = dict(args.set)
    if args.live or args.files_per_batch or args.more_to_come:
        publish_interval = timedelta(seconds=args.publish_every)
        options["pace"] = TriggerConfig(
            args.live, args.files_per_batch, args.more_to_come, publish_interval
        )
    if unknown_options := sorted(set(options) - set(job_params)):
        parser.error(f"{args.job} does not take: {', '.join(unknown_options)}")
    if "out_dir" in job_params:
        options["out_dir"] = args.out

    logging.basicConfig(level=logging.WARNING)
    builder = SparkSession.builder.appName(f"eventlake {args.job}").config(
        "spark.ui.enabled", "false"
    )
    result_df = job(builder.getOrCreate(), args.data, **options)
    if args.save:
        lake = Lake(result_df.sparkSession, args.data, args.out)
        result_df = lake.publish(f"reports/{args.job}", result_df)
    if args.show:
        result_df.show(args.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eventlake", description="Run a job, or list all jobs."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument(
        "--data", help="folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--out", help="folder for tables and checkpoints; use it again to resume"
    )
    parser.add_argument(
        "--save", action="store_true", help="store the result under <out>/reports"
    )
    parser.add_argument(
        "--live",
        nargs="?",
        const=LIVE.interval,
        metavar="INTERVAL",
        help="keep a streaming job running, with a batch every INTERVAL (default: %(const)s)",
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most input files in one micro-batch"
    )
    parser.add_argument(
        "--more-to-come",
        action="store_true",
        help="hold back alerts that later events could change",
    )
    parser.add_argument(
        "--publish-every",
        type=float,
        default=LIVE.publish_every.total_seconds(),
        metavar="SECONDS",
        help="how often a running stream publishes its current rows (default: %(default)s)",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="NAME=VALUE",
        help="a job's parameter",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


if __name__ == "__main__":
    main()
