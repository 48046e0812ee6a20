"""Load each configured source into its target table."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.reshape import create_local_dataframe
from quotemill.parallel import run_in_parallel
from quotemill.sources.any_csv import load_typed
from quotemill.sources.delivery import Delivery, read_delivery
from quotemill.sources.landing import Landing
from quotemill.sources.layouts import STANDARD_CSV, ANY_COLUMNS, BY_FORMAT, Layout
from quotemill.sources.loader import Loader, with_load_timestamp
from quotemill.storage.files import FileSystem
from quotemill.storage.scratch import materialize
from quotemill.storage.table import WriteStep
from quotemill.storage.warehouse import NAME_PART, Warehouse

ANY_CSV = "any_csv"
LOAD_REPORTS_TABLE = "control.source_loads"

_LAYOUTS = {None: STANDARD_CSV, ANY_CSV: ANY_COLUMNS, **BY_FORMAT}
_REPORT_SCHEMA = (
    "source_name string, target_schema string, target_table string, outcome string,"
    " files_loaded bigint, rows_loaded bigint, target_rows bigint"
)


class Source(NamedTuple):
    """An input folder or single file, and its target table.

    Without a ``file_format``, files must use the standard feed layout. With 'csv', 'tsv' or
    'jsonl', feed columns are matched by name. Use 'any_csv' for data other than the feed.
    """

    source_name: str
    folder: str | None
    target_schema: str | None
    target_table: str | None
    file_format: str | None = None

    @property
    def target(self) -> str:
        return f"{self.target_schema}.{self.target_table}"

    @property
    def layout(self) -> Layout:
        return _LAYOUTS[self.file_format]

    def step(self, run: WriteStep) -> WriteStep:
        """Return a source-specific write step for the run, since sources may share a target."""
        return WriteStep(f"{run.job}.{self.source_name}", run.number)

    def is_valid(self) -> bool:
        name_parts = (self.target_schema, self.target_table)
        return (
            self.folder is not None
            and all(re.fullmatch(NAME_PART, part or "") for part in name_parts)
            and self.file_format in _LAYOUTS
        )


class _LoadResult(NamedTuple):
    outcome: str
    files_loaded: int = 0
    rows_loaded: int = 0
    target_rows: int | None = None


def sources_from_settings(settings: Mapping[str, Mapping[str, str]]) -> list[Source]:
    """Sources from ``{name: {setting: value}}``. A missing or unknown setting is an error."""
    sources = []
    for name, source_settings in settings.items():
        try:
            sources.append(Source(name, **source_settings))
        except TypeError as error:
            raise ValueError(
                f"source {name} needs the settings {Source._fields[1:4]}"
            ) from error
    return sources


def sources_from_table(table: DataFrame) -> Iterator[Source]:
    """Build a source from each row of a configuration table."""
    return (Source(**row.asDict()) for row in table.toLocalIterator())


def load_sources(
    warehouse: Warehouse, sources: Iterable[Source], load_time: datetime | None = None
) -> DataFrame:
    """Append each source's files to its target and report 'loaded', 'no_files' or 'invalid'.

    Nothing is written for a source that is invalid or has no accepted file. A load is complete
    once its report is written; until then, a retry skips data that was already appended.
    """
    sources, reports_table = list(sources), warehouse.table(LOAD_REPORTS_TABLE)
    run = WriteStep("load", reports_table.version().steps.get("load", 0) + 1)
    counts = run_per_source(
        warehouse, sources, partial(_load_folder, warehouse, load_time, run)
    )
    targets = list(
        {source.target for source, (file_count, _) in counts.items() if file_count}
    )
    row_counts = run_in_parallel(
        warehouse.spark, [warehouse.read(target).count for target in targets]
    )
    target_row_counts = dict(zip(targets, row_counts))

    def get_result(source: Source) -> _LoadResult:
        if source not in counts:
            return _LoadResult("invalid")
        if not counts[source][0]:
            return _LoadResult("no_files")
        return _LoadResult("loaded", *counts[source], target_row_counts[source.target])

    rows = [
        (s.source_name, s.target_schema, s.target_table, *get_result(s))
        for s in sources
    ]
    report_df = create_local_dataframe(warehouse.spark, rows, _REPORT_SCHEMA)
    if targets:
        reports_table.append(
            report_df.withColumn("load_no", F.lit(run.number)).coalesce(1), run
        )
    return report_df


def run_per_source[Result](
    warehouse: Warehouse, sources: Iterable[Source], job: Callable[[Source], Result]
) -> dict[Source, Result]:
    """Run a job for each valid source, in parallel across targets and sequentially within each."""
    sources_by_target = defaultdict(list)
    for source in filter(Source.is_valid, sources):
        sources_by_target[source.target].append(source)

    def run_sequentially(group: list[Source]) -> list[tuple[Source, Result]]:
        return [(source, job(source)) for source in group]

    results = run_in_parallel(
        warehouse.spark,
        [partial(run_sequentially, group) for group in sources_by_target.values()],
    )
    return dict(result for target_results in results for result in target_results)


def load_delivery(
    warehouse: Warehouse, source: Source, delivery: Delivery, run: WriteStep
) -> Delivery:
    """Append a delivery to the source's target table. Idempotent within a run."""
    loader = Loader(warehouse, source.target)
    step = source.step(run)
    if source.file_format == ANY_CSV:
        return load_typed(loader, delivery, step)
    return loader.load(delivery, step, add_columns=source.file_format is not None)


def _load_folder(
    warehouse: Warehouse, load_time: datetime | None, run: WriteStep, source: Source
) -> tuple[int, int]:
    """Load the source if it has an accepted file; return the accepted file and record counts."""
    if not FileSystem(warehouse.spark, source.folder).exists(source.folder):
        return 0, 0
    landing = Landing(warehouse.spark, source.folder)
    delivery = read_delivery(
        landing,
        materialize(with_load_timestamp(landing.files(), load_time)),
        source.layout,
    )
    if not delivery.has_accepted_file():
        return 0, 0
    stored_delivery = load_delivery(warehouse, source, delivery, run)
    return (
        stored_delivery.account()
        .agg(F.count_if("accepted"), F.sum("rows_loaded"))
        .first()
    )
