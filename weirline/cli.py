"""Command-line interface: ``python -m weirline <domain> <command> --option value ...``.

Each command wraps a job or report function. Its parameters become options and its docstring becomes the help text.
"""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weirline import plans
from weirline.ml.models import TreeLimits
from weirline.plans.apartments import changes, raw_zone, warehouse
from weirline.plans.clicks import enrichment, offers
from weirline.plans.coverage import aggregates, capture, dashboard
from weirline.plans.flights import lakehouse, loads
from weirline.plans.music import ingest, kpis, live, tracks
from weirline.plans.quality import intake, logs, tables
from weirline.plans.rentals import metrics
from weirline.plans.retail import exports
from weirline.plans.shop import lake, summaries, undeclared, validation
from weirline.plans.subscribers import revenue
from weirline.plans.trips import fares, items, lookups, records, tracking
from weirline.session import build_session
from weirline.sources.database import Database, Source
from weirline.sources.scratch import scratch_scope
from weirline.streaming.runs import Pace, await_all

JOBS = [
    raw_zone.extract_by_day,
    raw_zone.extract_table,
    raw_zone.load_raw_table,
    warehouse.load_warehouse,
    warehouse.table_sizes,
    warehouse.refresh_apartments,
    changes.listing_changes,
    enrichment.start_enrichment,
    enrichment.start_event_load,
    offers.start_offers,
    aggregates.start_coverage,
    aggregates.stored_windows,
    capture.start_capture,
    capture.captured_records,
    dashboard.dashboard,
    loads.bulk_load,
    loads.extract_day,
    loads.merge_into_lake,
    loads.find_flights,
    lakehouse.load_lakehouse,
    lakehouse.flight_side_facts,
    ingest.ingest_listens,
    kpis.publish_kpis,
    tracks.publish_top_tracks,
    tracks.load_track_report,
    tracks.run_track_workflow,
    live.start_song_metrics,
    logs.count_log_files,
    tables.inspect_csv,
    intake.load_csv_files,
    metrics.publish_rental_metrics,
    exports.convert_export,
    validation.promote_valid_files,
    summaries.publish_summaries,
    summaries.read_summary,
    lake.load_lake_table,
    undeclared.load_undeclared_table,
    undeclared.stored_cells,
    revenue.train_revenue_model,
    revenue.score_revenue,
    records.start_decoding,
    tracking.start_latest_starts,
    tracking.start_trip_tracking,
    fares.start_fare_changes,
    lookups.store_trips,
    lookups.look_up_trips,
    items.start_trip_items,
    items.trip_items,
]
# Exit code for a job that published nothing because its inputs were missing or invalid.
EXIT_NOT_READY = 3


def discover_reports() -> list[Callable]:
    """Find the public functions in ``weirline.plans`` whose first parameters are ``spark`` and ``data_dir``."""
    reports = []
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                reports.append(function)
    return reports


def _get_cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters after the Spark session, excluding mappings, which only Python callers can pass."""
    _, *parameters = inspect.signature(function).parameters.values()
    return [
        parameter
        for parameter in parameters
        if get_origin(parameter.annotation) is not Mapping
    ]


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_get_argparse_kwargs(type_args[0])}
    if origin is UnionType:
        return _get_argparse_kwargs(str if str in type_args else type_args[0])
    return {
        "type": (
            annotation.fromisoformat if annotation in (date, datetime) else annotation
        )
    }


def _add_command(subparsers, function: Callable) -> None:
    help_text = inspect.getdoc(function).replace("``", "'")
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"),
        help=help_text.splitlines()[0],
        description=help_text,
    )
    parser.set_defaults(function=function)
    for parameter in _get_cli_parameters(function):
        if parameter.annotation is Pace:
            parser.add_argument(
                "--live",
                action="store_true",
                help="keep running when the backlog is done",
            )
            parser.add_argument(
                "--interval",
                default=Pace.interval,
                help="time between the batches of a live run",
            )
            parser.add_argument("--files-per-batch", type=int)
            parser.add_argument(
                "--state-partitions",
                type=int,
                help="fixed at a checkpoint's first start",
            )
            continue
        if parameter.annotation is TreeLimits:
            for name, default in asdict(parameter.default).items():
                parser.add_argument(
                    f"--{name.replace('_', '-')}", type=int, default=default
                )
            continue
        option_kwargs = (
            {"required": True}
            if parameter.default is parameter.empty
            else {"default": parameter.default}
        )
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **option_kwargs,
            **_get_argparse_kwargs(parameter.annotation),
        )
        if parameter.annotation is Source:
            parser.add_argument(
                "--jdbc-options",
                type=Path,
                help="JSON file of options for a jdbc: source",
            )
    if inspect.signature(function).return_annotation is DataFrame:
        parser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def build_parser(commands: Sequence[Callable] = ()) -> argparse.ArgumentParser:
    """Build a parser with ``commands`` grouped by domain, defaulting to all jobs and reports."""
    functions_by_package = defaultdict(list)
    for function in commands or [*JOBS, *discover_reports()]:
        functions_by_package[inspect.getmodule(function).__package__].append(function)
    parser = argparse.ArgumentParser(
        prog="weirline", description="Batch, incremental and streaming jobs on Spark."
    )
    domain_subparsers = parser.add_subparsers(required=True, metavar="domain")
    for package, functions in functions_by_package.items():
        help_text = importlib.import_module(package).__doc__
        domain_parser = domain_subparsers.add_parser(
            package.rpartition(".")[2], help=help_text, description=help_text
        )
        command_subparsers = domain_parser.add_subparsers(
            required=True, metavar="command"
        )
        for function in functions:
            _add_command(command_subparsers, function)
    return parser


def _convert_argument(parameter: inspect.Parameter, given: argparse.Namespace) -> Any:
    if parameter.annotation is Pace:
        return Pace(
            given.live, given.interval, given.files_per_batch, given.state_partitions
        )
    if parameter.annotation is TreeLimits:
        return TreeLimits(given.depth, given.leaf_rows, given.bins)
    value = getattr(given, parameter.name)
    if parameter.annotation is Source and value.startswith("jdbc:"):
        return Database(
            value,
            json.loads(given.jdbc_options.read_text()) if given.jdbc_options else {},
        )
    return value


@scratch_scope()
def run(spark: SparkSession, given: argparse.Namespace) -> int:
    """Run a parsed command to completion and return the exit code."""
    result = given.function(
        spark,
        **{
            parameter.name: _convert_argument(parameter, given)
            for parameter in _get_cli_parameters(given.function)
        },
    )
    match result:
        case DataFrame() if given.save:
            result.write.parquet(given.save)
        case DataFrame():
            result.show(40, truncate=False)
        case StreamingQuery():
            await_all([result])
        case [StreamingQuery(), *_]:
            await_all(result)
    return EXIT_NOT_READY if result is False else 0


def main(argv: Sequence[str] | None = None, commands: Sequence[Callable] = ()) -> int:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("weirline").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(f"weirline {args.function.__name__}", spark_conf) as spark:
        return run(spark, args)
