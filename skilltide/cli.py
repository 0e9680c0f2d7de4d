"""Run the jobs from a shell or a scheduler: ``python -m skilltide <job> ...``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skilltide.builtin_rules import default_rules
from skilltide.dataset import SCHEMAS, Dataset
from skilltide.feeds import FEEDS, Feed, get_feed_by_name
from skilltide.plans.report import Report
from skilltide.plans.warehouse import Warehouse
from skilltide.queries import discover_queries
from skilltide.rules import Rulebook
from skilltide.session import build_session
from skilltide.sources.landing import LandingZone
from skilltide.streaming.demand import DemandTracker
from skilltide.streaming.monitors import OverlapMonitor, VolumeMonitor
from skilltide.streaming.postings import ExpiryTracker, PostingTracker

Counts = dict[str, int] | None
Job = Callable[[SparkSession, argparse.Namespace], Counts]

_MAX_DISPLAY_ROWS = 50
_TRACKERS = {
    "postings": PostingTracker,
    "demand": DemandTracker,
    "expiry": ExpiryTracker,
    "volume": VolumeMonitor,
    "overlap": OverlapMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and print any row counts it returns as a single line of JSON."""
    options = _build_parser().parse_args(argv)
    if options.job is None:
        for name, query in discover_queries().items():
            print(f"{name}: {_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skilltide").setLevel(logging.INFO)
    counts = options.job(build_session(options.master), options)
    if counts is not None:
        print(json.dumps(counts))


def _land(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Write records from saved responses to the landing zone."""
    responses = spark.read.schema(SCHEMAS["feed_responses"]).parquet(options.responses)
    return LandingZone(spark, options.landing).land(responses)


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse from existing Bronze tables, which are read in place."""
    history = Dataset(spark, options.history)
    for feed in FEEDS:
        Warehouse(spark, options.warehouse).bronze(feed).adopt(
            history.bronze_path(feed)
        )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Append the newly landed files to Bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    try:
        feeds = (
            None
            if options.feed is None
            else [get_feed_by_name(options.feed, warehouse.feeds)]
        )
    except ValueError as exc:
        raise SystemExit(str(exc)) from exc
    return _published(
        warehouse, warehouse.ingest(LandingZone(spark, options.landing), feeds)
    )


def _silver(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Rebuild Silver from all of Bronze."""
    warehouse = Warehouse(spark, options.warehouse)
    return _published(warehouse, warehouse.rebuild_silver(_load_rules(spark, options)))


def _gold(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Rebuild Gold from Silver."""
    warehouse = Warehouse(spark, options.warehouse)
    return _published(warehouse, warehouse.gold.rebuild(warehouse.silver))


def _refresh(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Ingest, then rebuild Silver and Gold."""
    landing = LandingZone(spark, options.landing)
    return Warehouse(spark, options.warehouse).refresh(
        landing, _load_rules(spark, options)
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Ingest, then incrementally merge the new rows into Silver and Gold."""
    landing = LandingZone(spark, options.landing)
    return Warehouse(spark, options.warehouse).update(
        landing, _load_rules(spark, options)
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Apply changed rules to existing Silver data and update Gold."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.silver.backfill(_load_rules(spark, options))
    return warehouse.update_gold()


def _onboard(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Add a job board from its field mapping and process its landed files through all layers."""
    landing = LandingZone(spark, options.landing)
    return Warehouse(spark, options.warehouse).onboard(options.mapping, landing)


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> Counts:
    """Quarantine rows from bad source files and repair Silver and Gold."""
    files = spark.read.csv(options.files, "source string, _source_file string")
    changes = Warehouse(spark, options.warehouse).withdraw(files)
    return dict(changes.groupBy("change").count().collect())


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register all tables in the catalog, where later jobs keep them up to date."""
    Warehouse(spark, options.warehouse).publish(options.prefix)


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the dashboard's panels and summary metrics as JSON Lines."""
    Report.of(Warehouse(spark, options.warehouse)).publish(options.site)


def _track(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a streaming tracker from Bronze and output its table."""
    warehouse = Warehouse(spark, options.warehouse)
    tracker_args = [_load_rules(spark, options)] if options.tracker == "demand" else []
    tracker_dir = f"{warehouse.folder}/trackers/{options.tracker}"
    tracker = _TRACKERS[options.tracker](spark, tracker_dir, *tracker_args)
    tracker.catch_up(warehouse.stream_sightings())
    _show_or_write(tracker.read(), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL against the nine warehouse tables."""
    Warehouse(spark, options.warehouse).create_views()
    _show_or_write(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a warehouse or a folder of input tables."""
    _show_or_write(discover_queries()[options.name](spark, options.data), options)


def _published(warehouse: Warehouse, counts: Counts) -> Counts:
    warehouse.republish()
    return counts


def _load_rules(spark: SparkSession, options: argparse.Namespace) -> Rulebook:
    if options.rules is not None:
        return Dataset(spark, options.rules).rules
    silver = Warehouse(spark, options.warehouse).silver
    return silver.rules if silver.revision else default_rules()


def _show_or_write(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)
    else:
        df.write.parquet(options.output)


def _summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--responses": {"required": True, "help": "Parquet table of saved responses"},
        "--history": {
            "required": True,
            "help": "folder of a table bronze_<feed>.parquet per feed",
        },
        "--landing": {"required": True, "help": "folder of the landing zone"},
        "--warehouse": {
            "required": True,
            "help": "folder of the Bronze, Silver and Gold layers",
        },
        "--feed": {"help": "name of one feed; default: every feed"},
        "--mapping": {
            "required": True,
            "type": Feed.from_json,
            "help": "a Feed as a JSON object",
        },
        "--files": {
            "required": True,
            "help": "CSV file with a feed and a _source_file per line",
        },
        "--prefix": {
            "default": "",
            "help": "put before the namespaces bronze, silver and gold",
        },
        "--rules": {
            "help": "folder of rule tables; default: the last used, or the built-in"
        },
        "--site": {
            "required": True,
            "help": "folder that the dashboard loads its data from",
        },
        "--data": {
            "required": True,
            "help": "a warehouse, or a folder of input tables",
        },
        "--output": {
            "help": "new folder for the whole result; default: show the first rows"
        },
        "tracker": {"choices": _TRACKERS},
        "statement": {"help": "a SELECT that names tables such as domain_summary"},
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "see the job 'list'",
        },
    }
    jobs: dict[str, tuple[Job, list[str]]] = {
        "land": (_land, ["--responses", "--landing"]),
        "adopt": (_adopt, ["--history", "--warehouse"]),
        "ingest": (_ingest, ["--landing", "--warehouse", "--feed"]),
        "silver": (_silver, ["--warehouse", "--rules"]),
        "gold": (_gold, ["--warehouse"]),
        "refresh": (_refresh, ["--landing", "--warehouse", "--rules"]),
        "update": (_update, ["--landing", "--warehouse", "--rules"]),
        "backfill": (_backfill, ["--warehouse", "--rules"]),
        "onboard": (_onboard, ["--mapping", "--landing", "--warehouse"]),
        "withdraw": (_withdraw, ["--files", "--warehouse"]),
        "publish": (_publish, ["--warehouse", "--prefix"]),
        "report": (_report, ["--warehouse", "--site"]),
        "track": (_track, ["tracker", "--warehouse", "--rules", "--output"]),
        "sql": (_sql, ["statement", "--warehouse", "--output"]),
        "query": (_query, ["name", "--data", "--output"]),
    }
    parser = argparse.ArgumentParser(
        prog="skilltide", description="Job-posting analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; default: the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(title="jobs", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for name, (job, arg_names) in jobs.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=_summary(job)
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
