"""Command-line interface: ``python -m slipwatch.llm JOB --source FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from slipwatch.llm.queries import JOBS
from slipwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    args.job(spark, args.source).write.parquet(args.output)


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder of the corpus tables")
    common.add_argument("--output", required=True, help="new folder for the result")
    common.add_argument(
        "--conf", action="append", default=[], help="Spark setting, as KEY=VALUE"
    )

    parser = argparse.ArgumentParser(
        "slipwatch.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparsers.add_parser(
            job.__name__, parents=[common], help=job.__doc__
        ).set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
