"""Command-line interface: ``slipwatch JOB --source FOLDER`` and ``slipwatch follow STREAM ...``."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from slipwatch.functions.clock import DAY
from slipwatch.jobs import Job, all_jobs
from slipwatch.operators.arrivals import ROW_KEYS
from slipwatch.plans.ingest import read_staged_sources
from slipwatch.session import build_session, build_stateful_session
from slipwatch.sources.catalog import Binding, Sources
from slipwatch.sources.layouts import EVENTS
from slipwatch.sources.outputs import Outputs
from slipwatch.streaming import access, alerts, cancellations, detection, intervals
from slipwatch.streaming.feeds import (
    run_available_now,
    read_feed,
    read_site_feed,
    with_arrival_time,
)
from slipwatch.study import STANDARD, Period, Study

STREAMS = (
    "matches",
    "alerts",
    "cancellations",
    "retractions",
    "intervals",
    "extract",
    "hours",
)


def minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split("..")))


# Parser function and argparse metavar for each job parameter type.
_FORMATS = {
    int: (int, "N"),
    float: (float, "X"),
    str: (str, "TEXT"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM"),
    timedelta: (minutes, "MINUTES"),
    Period: (period, "START..END"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(dict(setting.split("=", 1) for setting in args.conf))
    site_config = json.loads(args.site.read_text(encoding="utf-8")) if args.site else {}
    sources = _sources(spark, args, site_config.get("tables", {}))
    study = _build_study(site_config.get("study", {}))
    if args.command == "follow":
        _run_stream(sources, _apply_period_args(study, args), args)
    else:
        _run_job(args.job, sources, study, args)


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="folder of the source tables")
    common.add_argument(
        "--staged", action="store_true", help="--source is a target of ingestion"
    )
    common.add_argument(
        "--site", type=Path, help="JSON file of the site's names and settings"
    )
    common.add_argument(
        "--conf", action="append", default=[], help="Spark setting, as KEY=VALUE"
    )

    parser = argparse.ArgumentParser(
        "slipwatch", description="Find wrong-patient orders."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        help_text = inspect.getdoc(job).replace("%", "%%")
        command = subparsers.add_parser(
            name,
            parents=[common],
            help=help_text.splitlines()[0],
            description=inspect.getdoc(job),
        )
        command.add_argument(
            "--output", help="new folder for the result, instead of showing it"
        )
        command.set_defaults(job=job)
        _add_job_options(command, job)

    follow = subparsers.add_parser(
        "follow", parents=[common], help="Run a stream on live feeds."
    )
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--feeds", required=True, help="has a landing folder per streamed table"
    )
    follow.add_argument(
        "--target", required=True, help="folder of the tables and checkpoints"
    )
    follow.add_argument(
        "--every", type=int, metavar="SECONDS", help="go on instead of stopping"
    )
    follow.add_argument(
        "--lateness",
        type=minutes,
        metavar="MINUTES",
        default=DAY,
        help="how long alerts wait",
    )
    _add_period_options(follow)
    return parser


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: p
        for name, p in parameters.items()
        if name not in ("spark", "source", "study")
    }


def _uses_study_period(job: Job) -> bool:
    parameters = inspect.signature(job).parameters
    return "study" in parameters and "start" not in parameters


def _add_period_options(command: argparse.ArgumentParser) -> None:
    parse, metavar = _FORMATS[date]
    for name, desc in (
        ("start", "first day to search"),
        ("end", "first day not to search"),
    ):
        default = getattr(STANDARD.period, name)
        command.add_argument(
            f"--{name}",
            type=parse,
            metavar=metavar,
            default=default,
            help=f"{desc} ({default})",
        )


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    if _uses_study_period(job):
        _add_period_options(command)
    hints = get_type_hints(job)
    for name, parameter in _get_job_parameters(job).items():
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        if hint is bool:
            command.add_argument(flag, action="store_true")
            continue
        value_type = (get_args(hint) or [hint])[0]
        parse, metavar = _FORMATS[value_type]
        nargs = "+" if get_origin(hint) is Sequence else None
        default = parameter.default
        # Default dates only apply to the standard study period, so require explicit values.
        required = default is not None and value_type in (date, datetime, Period)
        command.add_argument(
            flag,
            type=parse,
            metavar=metavar,
            nargs=nargs,
            default=default,
            required=required,
        )


def _sources(spark: SparkSession, args: argparse.Namespace, tables: dict) -> Sources:
    if args.staged:
        return read_staged_sources(spark, args.source)
    bindings = {name: Binding(**binding) for name, binding in tables.items()}
    return Sources(spark, args.source, bindings, checked=True)


def _build_study(settings: dict) -> Study:
    """Build a study from site settings. Durations are objects such as ``{"days": 14}``."""
    converters = {list: tuple, dict: lambda duration: timedelta(**duration)}
    overrides = {
        name: converters[type(value)](value) if type(value) in converters else value
        for name, value in settings.items()
    }
    return replace(STANDARD, **overrides)


def _apply_period_args(study: Study, args: argparse.Namespace) -> Study:
    return study.over(Period(args.start, args.end))


def _run_job(
    job: Job, sources: Sources, study: Study, args: argparse.Namespace
) -> None:
    options = {name: getattr(args, name) for name in _get_job_parameters(job)}
    if "study" in inspect.signature(job).parameters:
        options["study"] = (
            _apply_period_args(study, args) if _uses_study_period(job) else study
        )
    result_df = job(sources.spark, sources, **options)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(100, truncate=40)


def _run_stream(sources: Sources, study: Study, args: argparse.Namespace) -> None:
    outputs = Outputs(sources.spark, args.target)
    spark = (
        build_stateful_session(sources.spark)
        if args.stream == "alerts"
        else sources.spark
    )

    def read_stream(name: str) -> DataFrame:
        return read_site_feed(spark, f"{args.feeds}/{name}", sources, name)

    def read_order_streams() -> tuple[DataFrame, DataFrame]:
        return read_stream("order_log"), read_stream("order_edits")

    match args.stream:
        case "matches":
            writer = detection.maintain_matches(
                *read_order_streams(), sources, outputs, study
            )
        case "alerts":
            streams = {name: with_arrival_time(read_stream(name)) for name in ROW_KEYS}
            facts = alerts.build_alert_facts(streams, study)
            writer = alerts.raise_alerts(facts, sources, outputs, study, args.lateness)
        case "cancellations":
            writer = cancellations.maintain_cancellations(
                read_stream("order_edits"), outputs, study
            )
        case "retractions":
            writer = cancellations.report_quick_retractions(
                *read_order_streams(), outputs, study
            )
        case "intervals":
            events = read_feed(spark, f"{args.feeds}/events", EVENTS)
            writer = intervals.maintain_intervals(events, outputs)
        case "extract":
            if not outputs.intervals.exists():
                raise SystemExit(
                    f"{args.target} has no intervals; run merge_intervals first"
                )
            writer = access.maintain_extract(
                read_stream("access_log"), outputs.intervals.read(), outputs
            )
        case "hours":
            writer = access.maintain_hourly_access(read_stream("access_log"), outputs)

    if args.every:
        writer.trigger(
            processingTime=f"{args.every} seconds"
        ).start().awaitTermination()
    else:
        run_available_now(writer)
