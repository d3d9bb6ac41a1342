"""Sync a film catalogue's search documents with its relational tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import signal
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from cinefold.jobs import JOBS
from cinefold.plans.cycle import PollingSync
from cinefold.plans.extracts import diff_extract_folders
from cinefold.session import build_session
from cinefold.settings import SyncSettings
from cinefold.sources.database import Database, land_catalogue
from cinefold.streaming.feeds import TriggerSettings
from cinefold.streaming.service import SyncService


class UsageError(Exception):
    """Raised when the arguments parse successfully but are incompatible."""


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cinefold").setLevel(logging.INFO)
    parser = _parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))


def _sync(arguments: argparse.Namespace) -> None:
    """Run one sync cycle from the saved cursors; the first cycle is a full load."""
    PollingSync(_session(), arguments.settings).run_cycle()


def _serve(arguments: argparse.Namespace) -> None:
    """Poll until SIGINT or SIGTERM, then finish the current cycle and exit."""
    service = SyncService(PollingSync(_session(), arguments.settings))
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: service.stop())
    service.run(arguments.polls)


def _catch_up(arguments: argparse.Namespace) -> None:
    """Process a large backlog in yearly slices, committing each separately."""
    PollingSync(_session(), arguments.settings).catch_up_by_year()


def _extract(arguments: argparse.Namespace) -> None:
    """Copy the five tables from the database to a folder that other jobs can read."""
    if not isinstance(arguments.settings.source, Database):
        raise UsageError("extract needs settings whose source is a database")
    land_catalogue(_session(), arguments.settings.source, arguments.landing)


def _diff(arguments: argparse.Namespace) -> None:
    """Derive change tables from two full extracts, including deletes and link changes."""
    changes = diff_extract_folders(
        _session(), arguments.earlier, arguments.later, arguments.output
    )
    changes.groupBy("source_table", "op").count().orderBy("source_table", "op").show()


def _deliver(arguments: argparse.Namespace) -> None:
    """Send pending index table changes to the search engine."""
    if arguments.settings.sender is None:
        raise UsageError("deliver needs settings with a sender")
    sync = PollingSync(_session(), arguments.settings)
    print(f"Sent {sync.deliver_index(arguments.all)} actions.")


def _compact(arguments: argparse.Namespace) -> None:
    """Compact the index table and list superseded folders. Do not run during a sync."""
    sync = PollingSync(_session(), arguments.settings)
    sync.outbox.compact_index()
    for table in (sync.index.table, sync.cursors.table, sync.outbox.table):
        for folder in table.superseded_folders():
            print(folder)


def _jobs(_arguments: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name:28}{_docstring_summary(job)}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job on a source folder, and show its result or write it as Parquet."""
    job = JOBS[arguments.job]
    trigger = TriggerSettings(arguments.files_per_batch, arguments.every)
    cli_options = {
        name: getattr(arguments, name) for name in ("work", "to", "page_size")
    }
    cli_options["pace"] = trigger if trigger != TriggerSettings() else None
    options = {name: value for name, value in cli_options.items() if value is not None}
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise UsageError(
            f"{arguments.job} takes no {' or '.join(sorted(unsupported))} option"
        )
    result = job(_session(), arguments.source, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, with_settings: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(handler),
            description=_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        if with_settings:
            subparser.add_argument(
                "settings", type=_settings, help="a JSON file of sync settings"
            )
        return subparser

    add_command("sync", _sync)
    add_command("serve", _serve).add_argument(
        "--polls", type=int, help="stop after this many polls"
    )
    add_command("catch-up", _catch_up)
    add_command("extract", _extract).add_argument(
        "landing", help="the folder for the copies"
    )
    diff = add_command("diff", _diff, with_settings=False)
    diff.add_argument("earlier", help="the folder of the earlier extract")
    diff.add_argument("later", help="the folder of the later extract")
    diff.add_argument("output", help="the folder for the change tables")
    add_command("deliver", _deliver).add_argument(
        "--all", action="store_true", help="send everything"
    )
    add_command("compact", _compact)
    add_command("jobs", _jobs, with_settings=False)
    run = add_command("run", _run, with_settings=False)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name that the jobs command lists"
    )
    run.add_argument("source", help="the folder of input tables")
    run.add_argument("--work", help="the folder of the job's durable tables")
    run.add_argument("--output", help="a new folder for the result")
    run.add_argument(
        "--page-size", type=int, help="hold film lists in pages of this length"
    )
    run.add_argument(
        "--to", type=datetime.fromisoformat, help="the time to roll back to"
    )
    run.add_argument(
        "--every", type=_seconds, help="keep a stream running, at this many seconds"
    )
    run.add_argument(
        "--files-per-batch", type=int, help="the most files a stream takes at once"
    )
    return parser


def _settings(path: str) -> SyncSettings:
    try:
        return SyncSettings.from_mapping(
            json.loads(Path(path).read_text(encoding="utf-8"))
        )
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session("cinefold")


def _docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
