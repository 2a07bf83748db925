"""Command-line interface. Run ``python -m odograph --help`` to list the commands."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from odograph.incremental.summaries import DailySummaryStore
from odograph.plans.catalog import all_jobs
from odograph.rules import DEFAULT_RULES, Rules
from odograph.schemas import PING
from odograph.scratch import temporary_scratch
from odograph.session import start_session
from odograph.sources.csv_files import write_csv
from odograph.sources.database import Database
from odograph.sources.deliveries import read_delivery
from odograph.sources.inputs import Inputs
from odograph.sources.tables import read_parquet, replace_table
from odograph.streaming import alerts, dashboards, tables
from odograph.streaming.job import read_telemetry_stream
from odograph.warehouse import control_totals, full_refresh, stage_report_path

_WRITERS = {"parquet": replace_table, "csv": write_csv}
_STREAMS = {
    "clean_telemetry": tables.CleanTelemetryStream,
    "daily_summary": tables.DailySummaryStream,
    "trip_progress": tables.TripProgressStream,
    "overspeed_alerts": alerts.OverspeedAlerts,
    "gps_jump_alerts": alerts.GpsJumpAlerts,
    "idling_alerts": alerts.IdlingAlerts,
    "fleet_activity": dashboards.FleetActivity,
    "latest_position": dashboards.LatestPositions,
    "quality_monitor": dashboards.QualityMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then clean up its scratch tables."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, job in all_jobs().items():
            print(f"{name}: {inspect.getdoc(job)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("odograph").setLevel(logging.INFO)
    spark = start_session(options.master)
    with temporary_scratch(spark):
        options.action(
            Inputs(spark, options.input, options.csv_input, options.delimiter), options
        )


def _refresh(inputs: Inputs, options: argparse.Namespace) -> None:
    """Rebuild the warehouse and publish it as Parquet, as CSV and optionally to a database."""
    url = options.jdbc_url
    database = Database(inputs.spark, url, **options.jdbc_settings) if url else None
    published = full_refresh(inputs, options.output, options.rules, database)
    report = read_parquet(inputs.spark, stage_report_path(options.output))
    report.orderBy("stage", "measure").show(truncate=False)
    control_totals(published).show(truncate=False)


def _run(inputs: Inputs, options: argparse.Namespace) -> None:
    """Run a ready-made job and write its result to OUTPUT/results/JOB."""
    job = all_jobs()[options.job]
    accepts_output = "output" in inspect.signature(job).parameters
    result = job(
        inputs.spark,
        inputs.folder,
        **({"output": options.output} if accepts_output else {}),
    )
    _WRITERS[options.format](result, f"{options.output}/results/{options.job}")


def _load(inputs: Inputs, options: argparse.Namespace) -> None:
    """Merge a batch of new pings into the clean pings and the daily summary in OUTPUT."""
    store = DailySummaryStore(options.output, inputs.vehicles, options.rules)
    store.load(options.batch, read_delivery(inputs.spark, options.arrivals, PING))
    store.pings.ledger.changes(options.batch).select(
        *store.pings.ledger.schema.names
    ).show()


def _backfill(inputs: Inputs, options: argparse.Namespace) -> None:
    """Rebuild a range of dates of the daily summary in OUTPUT under the given rules."""
    store = DailySummaryStore(options.output, inputs.vehicles)
    store.backfill(options.first, options.last, options.rules)


def _stream(inputs: Inputs, options: argparse.Namespace) -> None:
    """Stream pings from Parquet files as they land in a folder, updating tables in OUTPUT."""
    job = _STREAMS[options.job](options.output, inputs, options.rules)
    job.start(
        read_telemetry_stream(inputs.spark, options.inbox), options.every
    ).awaitTermination()


def _json_file_type(target_type: type) -> Callable[[str], object]:
    """Return an argparse type that builds ``target_type`` from a JSON file of keyword arguments."""

    def load_json(path: str) -> object:
        try:
            return target_type(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (OSError, TypeError, ValueError) as exc:
            raise argparse.ArgumentTypeError(str(exc)) from exc

    return load_json


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="odograph", description="Fleet telemetry on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made jobs.")

    def add_command(
        name: str, action: Callable, configurable: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("input", help="folder of the input tables")
        subparser.add_argument("output", help="folder to write to")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        if configurable:
            subparser.add_argument(
                "--csv-input", help="folder of the CSV files, if not INPUT"
            )
            subparser.add_argument(
                "--delimiter", help="field separator of the CSV files"
            )
            subparser.add_argument(
                "--rules",
                type=_json_file_type(Rules),
                help="JSON file of rule settings",
            )
        subparser.set_defaults(
            action=action, csv_input=None, delimiter=",", rules=DEFAULT_RULES
        )
        return subparser

    refresh = add_command("refresh", _refresh)
    refresh.add_argument("--jdbc-url", help="database to load as well")
    refresh.add_argument(
        "--jdbc-settings",
        type=_json_file_type(dict),
        default={},
        help="JSON file with further fields of Database, such as the login under 'options'",
    )

    run = add_command("run", _run, configurable=False)
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name shown by 'list'"
    )
    run.add_argument("--format", choices=_WRITERS, default="parquet")

    load = add_command("load", _load)
    load.add_argument("arrivals", help="Parquet file or folder of raw pings")
    load.add_argument("batch", help="a name for the batch; each name is loaded once")

    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "first", type=date.fromisoformat, help="first date, as yyyy-mm-dd"
    )
    backfill.add_argument("last", type=date.fromisoformat, help="last date, inclusive")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("inbox", help="folder in which the files of pings arrive")
    stream.add_argument(
        "--every", help="keep running, e.g. '1 minute'; default: catch up and stop"
    )
    return parser
