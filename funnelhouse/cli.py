"""Command-line interface: run a job, print or save a report, or process a stream's backlog."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.kpis import queries as kpi_queries
from funnelhouse.kpis.dashboard import KPIS
from funnelhouse.onboarding import queries as onboarding_queries
from funnelhouse.plans import (
    analytics,
    dashboard,
    first_start,
    load,
    merges,
    nightly,
    onboarding_reports,
    remap,
    restatement,
    transform,
    usage_tables,
)
from funnelhouse.session import build_session
from funnelhouse.sources.csv_files import csv_writer, read_typed_csv
from funnelhouse.sources.store import Store
from funnelhouse.streaming import active_users, events, milestones
from funnelhouse.streaming.arrivals import read_file_stream
from funnelhouse.warehouse import queries as warehouse_queries
from funnelhouse.warehouse.rates import UPDATE_SCHEMA
from funnelhouse.warehouse.spellings import ALIAS_SCHEMA

Command = Callable[..., DataFrame]

JOBS = (
    first_start.create_missing_inputs,
    nightly.nightly_warehouse_run,
    nightly.incremental_warehouse_run,
    load.load_extracts,
    load.extract_rejects,
    load.stage_account_extract,
    transform.refresh_transform_layer,
    analytics.refresh_analytics_layer,
    usage_tables.daily_user_usage,
    usage_tables.weekly_account_usage,
    usage_tables.two_signal_activation,
    merges.merge_deal_snapshot,
    merges.roll_currency_rates,
    restatement.extend_event_mapping,
    remap.remap_unknown_keys,
    dashboard.dashboard_extracts,
    onboarding_reports.funnel_study,
    onboarding_reports.drop_off_report,
    onboarding_reports.table_audit,
    onboarding_reports.export_and_reload,
)
REPORT_GROUPS = {
    "warehouse": warehouse_queries,
    "kpis": kpi_queries,
    "onboarding": onboarding_queries,
}

# Maps each stream to the source table whose files land in its input directory.
STREAMS = {
    events.ingest_events: "stage_product_events",
    events.dedupe_events: "stage_product_events",
    active_users.weekly_active_users: "stage_product_events",
    active_users.rolling_active_users: "stage_product_events",
    milestones.account_milestones: "stage_product_events",
    milestones.onboarding_outcomes: "kyc_events",
}

CSV_OPTIONS = {"updates": UPDATE_SCHEMA, "aliases": ALIAS_SCHEMA}

# Each command exposes the options that match its function's parameter names.
OPTIONS = {
    "output": {"required": True, "help": "the location of the stored tables"},
    "as_of": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the reporting instant",
    },
    "loaded_at": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the load's time",
    },
    "delivery": {
        "help": "a folder with CSV files under FEED/, instead of the table extract_lines"
    },
    "incremental": {
        "action": argparse.BooleanOptionalAction,
        "help": "only append new events",
    },
    **{
        name: {"required": True, "help": f"a CSV file with {', '.join(schema)}"}
        for name, schema in CSV_OPTIONS.items()
    },
    "days": {"type": int, "help": "the length of the window after signup"},
    "test_from": {
        "type": date.fromisoformat,
        "help": "the first signup day not trained on",
    },
    "state_partitions": {
        "type": int,
        "help": "how many parts the state has, from the first start",
    },
}
_ROWS_OPTION = {"type": int, "default": 20, "help": "how many result rows to print"}


def _discover_reports(module: ModuleType) -> list[Command]:
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def _get_option_names(command: Command) -> list[str]:
    return [name for name in inspect.signature(command).parameters if name in OPTIONS]


def _get_provided_options(args: argparse.Namespace) -> dict:
    values = {name: getattr(args, name) for name in _get_option_names(args.command)}
    return {name: value for name, value in values.items() if value is not None}


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _get_provided_options(args)
    for name in options.keys() & CSV_OPTIONS.keys():
        options[name] = read_typed_csv(spark, options[name], CSV_OPTIONS[name])
    args.command(spark, args.input, **options).show(args.rows, truncate=40)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    source = args.input
    if args.published is not None:
        source = nightly.published_tables(spark, args.input, args.published)
    report = args.command(spark, source, **_get_provided_options(args))
    if args.save is None:
        report.show(args.rows, truncate=40)
    elif args.save.endswith(".csv"):
        csv_writer(report).save(args.save)
    else:
        report.write.parquet(args.save)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    stream = read_file_stream(
        spark, args.input, STREAMS[args.command], args.files_per_delivery
    )
    result = args.command(
        stream, Store(spark, args.output), **_get_provided_options(args)
    )
    result.show(args.rows, truncate=40)


def _run_dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    result = dashboard.query_stored_kpi(
        spark, args.published, args.kpi, args.by, args.where
    )
    result.orderBy(*result.columns).show(args.rows, truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with subcommand groups for jobs, streams and each report type."""
    parser = argparse.ArgumentParser(prog="funnelhouse", description=__doc__)
    groups = parser.add_subparsers(required=True, metavar="GROUP")

    def add_group(
        group: str, help_text: str, commands: Sequence[Command], run: Callable
    ) -> None:
        subparsers = groups.add_parser(group, help=help_text).add_subparsers(
            required=True, metavar="NAME"
        )
        for command in commands:
            description = inspect.getdoc(command)
            summary = description.partition("\n")[0]
            subparser = subparsers.add_parser(
                command.__name__, help=summary, description=description
            )
            subparser.set_defaults(command=command, run=run)
            _add_arguments(subparser, command, run)

    add_group("job", "run a job that stores its results", JOBS, _run_job)
    add_group(
        "stream", "process newly arrived files, then stop", list(STREAMS), _run_stream
    )
    for group, module in REPORT_GROUPS.items():
        add_group(
            group,
            f"compute one of the {group} reports",
            _discover_reports(module),
            _run_report,
        )

    kpi_parser = groups.add_parser(
        "dashboard", help="answer a KPI from the stored extracts"
    )
    kpi_parser.set_defaults(run=_run_dashboard)
    kpi_parser.add_argument(
        "kpi", choices=KPIS, metavar="KPI", help="one of: %(choices)s"
    )
    kpi_parser.add_argument(
        "--published", required=True, help="the output of dashboard_extracts"
    )
    kpi_parser.add_argument(
        "--by", nargs="+", default=(), help="the slicers to break it down by"
    )
    kpi_parser.add_argument(
        "--where", default="true", help="a Spark SQL condition on the slicers"
    )
    kpi_parser.add_argument("--rows", **_ROWS_OPTION)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Command, run: Callable
) -> None:
    if run is _run_stream:
        parser.add_argument("--input", required=True, help="the inbox of Parquet files")
        parser.add_argument("--output", **OPTIONS["output"])
        parser.add_argument(
            "--files-per-delivery", type=int, help="files to process at a time"
        )
    else:
        parser.add_argument("--input", required=True, help="the folder of input tables")
    if run is _run_report:
        parser.add_argument(
            "--published", help="the nightly run's output, to include its loads"
        )
        parser.add_argument(
            "--save", help="a new folder: CSV if it ends in .csv, else Parquet"
        )
    for name in _get_option_names(command):
        parser.add_argument("--" + name.replace("_", "-"), **OPTIONS[name])
    parser.add_argument("--rows", **_ROWS_OPTION)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
