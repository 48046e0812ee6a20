"""Fault injection and rerun drills that test the daily job's crash recovery and idempotency."""

from collections import Counter
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.catalog import MODELS
from quotemill.operators.compare import count_changes
from quotemill.operators.reshape import union_all
from quotemill.parallel import run_in_parallel
from quotemill.plans.daily import JOB_NAME, RUN_FILES_TABLE, DailyJob
from quotemill.sources.configured import Source
from quotemill.sources.loader import RAW_TABLE
from quotemill.storage.table import Table, Version, WriteEvent
from quotemill.storage.warehouse import Warehouse


class _Interrupted(Exception):
    pass


def run_with_interruption(
    warehouse: Warehouse, inbound: str, rules: DataFrame, table: str, phase: str
) -> bool:
    """Start a new daily job and interrupt it when a write to ``table`` reaches ``phase``.

    Interrupting at 'written' leaves that write's files uncommitted, as a crash would. Returns
    whether the interruption was triggered.
    """

    def inject_failure(event: WriteEvent) -> None:
        if (event.table, event.phase) == (table, phase):
            raise _Interrupted

    try:
        DailyJob(
            Warehouse(warehouse.spark, warehouse.root, inject_failure), inbound, rules
        ).catch_up()
    except _Interrupted:
        return True
    return False


def stop_after_one_source(
    warehouse: Warehouse, sources: Sequence[Source], rules: DataFrame, day: date
) -> None:
    """Start the run for ``day``, let the first source that writes finish, and interrupt the rest."""
    write_steps = []

    def inject_failure(event: WriteEvent) -> None:
        if event.table != RUN_FILES_TABLE:
            write_steps.append(event.step)
            if event.step != write_steps[0] or event.step.job == JOB_NAME:
                raise _Interrupted

    with suppress(_Interrupted):
        DailyJob(
            Warehouse(warehouse.spark, warehouse.root, inject_failure), sources, rules
        ).run_for(day)


def run_twice(
    warehouse: Warehouse, inbound: str, rules: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Process the same files at two load times and count the rows added and removed per table."""
    job = DailyJob(warehouse, inbound, rules)
    table_names = {"raw": RAW_TABLE} | {
        name: model.table for name, model in MODELS.items()
    }
    tables = {name: warehouse.table(table) for name, table in table_names.items()}

    def run_and_get_versions(load_time: datetime) -> dict[str, Version]:
        job.run(load_time, reload=True)
        return {name: table.version() for name, table in tables.items()}

    def compare_versions(name: str) -> DataFrame:
        changes = count_version_changes(
            tables[name], old_versions[name], new_versions[name]
        )
        return changes.select(F.lit(name).alias("table_name"), "*")

    old_versions, new_versions = map(run_and_get_versions, load_times)
    return union_all(
        run_in_parallel(
            warehouse.spark, [partial(compare_versions, name) for name in tables]
        )
    )


def count_version_changes(
    table: Table, old_version: Version, new_version: Version
) -> DataFrame:
    """Run ``count_changes`` on two versions. Files are immutable, so shared paths are unchanged."""
    old_paths = Counter(old_version.paths)
    new_paths = Counter(new_version.paths)

    def read(version: Version, paths: Counter) -> DataFrame:
        return table.read(version._replace(paths=list(paths.elements())))

    return count_changes(
        read(old_version, old_paths - new_paths),
        read(new_version, new_paths - old_paths),
        read(new_version, old_paths & new_paths),
    )
