"""The command line that a scheduler calls. It exits with 1 if a check or a source failed."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import functions as F

from quotemill.feed import RAW_SCHEMA, STAGED_SCHEMA
from quotemill.functions.times import utc_now
from quotemill.models.catalog import STAGING
from quotemill.operators.incremental import DEFAULT_WATERMARK
from quotemill.plans import restaging, upkeep
from quotemill.plans.build import ModelRunner
from quotemill.plans.daily import DailyJob, refresh
from quotemill.plans.lineage import store_lineage
from quotemill.plans.reports import REPORTS, run_report
from quotemill.quality.checks import CheckReport, check_warehouse
from quotemill.session import build_session
from quotemill.settings import Settings
from quotemill.sources.configured import load_sources, sources_from_settings
from quotemill.storage.scratch import workspace
from quotemill.storage.warehouse import Warehouse
from quotemill.streaming import activity, ingest, sessions
from quotemill.streaming.runner import Streams, await_all, stream_table

CUSTOMER_CHANGES = "reports.customer_detail_changes"

_MAX_DISPLAY_ROWS = 100
_RESTAGING_STRATEGIES = {
    "replace": restaging.replace_by_load,
    "backfill": restaging.backfill,
    "merge": restaging.merge_corrections,
    "strict": restaging.stage_whole_loads,
}
# Each streaming job, and the schema of the rows that it follows.
_STREAMING_JOBS = {
    "staged_quotes": (ingest.stage_distinct, RAW_SCHEMA),
    "customers": (ingest.track_customers, RAW_SCHEMA),
    "repeated_quotes": (ingest.watch_repeats, RAW_SCHEMA),
    "hourly_volumes": (activity.count_hourly, STAGED_SCHEMA),
    "pass_payouts": (activity.match_payouts, STAGED_SCHEMA),
    "stalled_applications": (activity.list_stalled, STAGED_SCHEMA),
    "quote_sessions": (sessions.track_sessions, STAGED_SCHEMA),
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    settings = Settings.read(arguments.settings)
    warehouse = Warehouse(build_session(), settings.warehouse)
    with workspace(warehouse.spark):
        return 0 if arguments.command(warehouse, settings, arguments) else 1


def daily(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Finish any interrupted run, load the new files, update every model and run the checks."""
    sources = [] if arguments.inbound else sources_from_settings(settings.sources)
    invalid = [source.source_name for source in sources if not source.is_valid()]
    if invalid:
        print(f"These sources are invalid and are not loaded: {', '.join(invalid)}.")
    rules = settings.rules(warehouse.spark)
    job = DailyJob(
        warehouse, arguments.inbound or sources, rules, settings.all_models()
    )
    if arguments.by_day:
        return all(map(_verdict, job.catch_up()[-1:])) and not invalid
    if checks := job.run(arguments.load_time, arguments.reload):
        return _verdict(checks) and not invalid
    print(f"No source has loaded {settings.raw_table} yet, so no model was built.")
    return False


def load(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Append the files of every configured source to its target table."""
    outcomes = load_sources(
        warehouse, sources_from_settings(settings.sources), arguments.load_time
    )
    outcomes.show(_MAX_DISPLAY_ROWS, truncate=False)
    return outcomes.where(F.col("outcome") != "loaded").isEmpty()


def run(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Update the selected models, or all of them, from the tables that they read."""
    build = ModelRunner(
        warehouse, settings.all_models(), arguments.full_refresh, arguments.floor
    )
    for name in arguments.select:
        build.run(name)
    if not arguments.select:
        build.run_layers()
    return True


def rebuild(warehouse: Warehouse, settings: Settings, _: Namespace) -> bool:
    """Make a full refresh of every model from the raw table, and run the checks."""
    return _verdict(
        refresh(warehouse, settings.rules(warehouse.spark), settings.all_models())
    )


def restage(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Bring the raw loads into staging by another rule than the daily increment."""
    _RESTAGING_STRATEGIES[arguments.method](
        warehouse, warehouse.read(settings.raw_table)
    )
    return True


def advance(warehouse: Warehouse, settings: Settings, _: Namespace) -> bool:
    """Take new raw loads through to the customer report, and store the rows that changed."""
    changes = upkeep.refresh_customer_report_incrementally(
        warehouse, settings.all_models()
    )
    warehouse.store(CUSTOMER_CHANGES, changes)
    return True


def check(warehouse: Warehouse, settings: Settings, _: Namespace) -> bool:
    """Run the data checks on the stored models and store the report."""
    rules = settings.rules(warehouse.spark)
    return _verdict(check_warehouse(warehouse, rules, settings.all_models()))


def report(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Run reports, audits and fitted models, and store each as the table reports.NAME."""
    rules = settings.rules(warehouse.spark)
    for name in arguments.names:
        run_report(warehouse, name, arguments.day, rules, settings.raw_table)
    return True


def trace(warehouse: Warehouse, _: Settings, arguments: Namespace) -> bool:
    """Store where daily runs by day drop or replace each delivered line, and count the fates."""
    store_lineage(warehouse, arguments.inbound).groupBy("fate").count().orderBy(
        "fate"
    ).show()
    return True


def status(warehouse: Warehouse, settings: Settings, _: Namespace) -> bool:
    """List every table with its version and its rows, and each model with what it is built from."""
    inputs = {model.table: model.inputs for model in settings.all_models().values()}
    for name in warehouse.table_names():
        table = warehouse.table(name)
        lineage = f", from {', '.join(inputs[name])}" if name in inputs else ""
        print(
            f"{name}: version {table.version().number}, {table.read().count():,} rows{lineage}"
        )
    return True


def sql(warehouse: Warehouse, _: Settings, arguments: Namespace) -> bool:
    """Show the first rows of a Spark SQL query, in which layer.table is the view layer_table."""
    warehouse.create_views()
    warehouse.spark.sql(arguments.query).show(arguments.rows, truncate=False)
    return True


def watch(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Append each CSV file that arrives in a folder to the raw table, as a stream."""
    streams = Streams(warehouse, arguments.every, settings.state_partitions)
    await_all(ingest.load_files(streams, arguments.inbound, settings.raw_table))
    return True


def follow(warehouse: Warehouse, settings: Settings, arguments: Namespace) -> bool:
    """Keep the table live.NAME current from the Parquet files of rows that arrive in a folder."""
    job, schema = _STREAMING_JOBS[arguments.name]
    if job is ingest.track_customers:
        job = partial(job, stored=warehouse.read(STAGING))
    rows = stream_table(warehouse.spark, arguments.arrivals, schema)
    await_all(job(Streams(warehouse, arguments.every, settings.state_partitions), rows))
    return True


def compact(warehouse: Warehouse, settings: Settings, _: Namespace) -> bool:
    """Store the raw table's distinct records, with when and how often each came."""
    upkeep.compact_raw(warehouse, warehouse.read(settings.raw_table))
    return True


def repack(warehouse: Warehouse, _: Settings, arguments: Namespace) -> bool:
    """Merge the many small files that appends and streams leave in a table, keeping its rows."""
    for name in arguments.tables:
        warehouse.table(name).repack()
    return True


def unused(warehouse: Warehouse, *_) -> bool:
    """List the paths that no table needs any more, while no job is writing. It deletes nothing."""
    for name in warehouse.table_names():
        for path in warehouse.table(name).unused_paths():
            print(path)
    return True


def _verdict(checks: CheckReport) -> bool:
    passed = checks.passed()
    if not passed:
        checks.problems().orderBy("rule_id").show(_MAX_DISPLAY_ROWS, truncate=False)
    print("All checks passed." if passed else "Some checks did not pass.")
    return passed


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("quotemill", description=__doc__)
    parser.add_argument(
        "--settings", required=True, help="the TOML file of the environment"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command) -> ArgumentParser:
        summary = command.__doc__
        options = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        options.set_defaults(command=command)
        return options

    load_time = {
        "type": datetime.fromisoformat,
        "default": utc_now(),
        "help": "the load_timestamp of the new rows (default: now, in UTC)",
    }
    every = {
        "help": "keep looking at this interval, such as '1 minute' (default: look once)"
    }

    options = add(daily)
    options.add_argument(
        "inbound", nargs="?", help="the feed's folder (default: all sources)"
    )
    options.add_argument("--load-time", **load_time)
    modes = options.add_mutually_exclusive_group()
    modes.add_argument(
        "--reload", action="store_true", help="also take files loaded before"
    )
    modes.add_argument(
        "--by-day", action="store_true", help="make one run per day of receipt"
    )

    add(load).add_argument("--load-time", **load_time)

    options = add(run)
    options.add_argument("--select", nargs="+", default=[], metavar="MODEL")
    options.add_argument(
        "--full-refresh", action="store_true", help="discard the stored rows"
    )
    options.add_argument(
        "--floor",
        action="store_const",
        const=DEFAULT_WATERMARK,
        help="let emptied tables fill again",
    )

    add(rebuild)
    add(restage).add_argument("method", choices=_RESTAGING_STRATEGIES)
    add(advance)
    add(check)

    options = add(report)
    options.add_argument(
        "names", nargs="+", choices=REPORTS, metavar="NAME", help="%(choices)s"
    )
    options.add_argument(
        "--day", type=date.fromisoformat, help="the report date (default: today)"
    )

    add(trace).add_argument("inbound", help="the folder that senders deliver to")
    add(status)

    options = add(sql)
    options.add_argument("query")
    options.add_argument("--rows", type=int, default=_MAX_DISPLAY_ROWS)

    options = add(watch)
    options.add_argument("inbound", help="the folder that senders deliver to")
    options.add_argument("--every", **every)

    options = add(follow)
    options.add_argument(
        "name", choices=_STREAMING_JOBS, metavar="NAME", help="%(choices)s"
    )
    options.add_argument(
        "arrivals", help="a folder of raw rows (first three) or staged rows"
    )
    options.add_argument("--every", **every)

    add(compact)
    add(repack).add_argument("tables", nargs="+", metavar="LAYER.TABLE")
    add(unused)
    return parser
