"""The daily job: ingest new files, update every model and run the data quality checks."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.catalog import MODELS, Model
from quotemill.operators.reshape import create_local_dataframe, union_all
from quotemill.parallel import run_in_parallel
from quotemill.plans.build import ModelRunner
from quotemill.quality.checks import CHECK_REPORTS_TABLE, CheckReport, check_warehouse
from quotemill.sources.configured import Source, load_delivery, run_per_source
from quotemill.sources.delivery import read_delivery
from quotemill.sources.inbox import Inbox
from quotemill.sources.landing import Landing, delivery_days
from quotemill.sources.loader import Loader, with_load_timestamp
from quotemill.storage.files import FileSystem
from quotemill.storage.scratch import materialize
from quotemill.storage.table import WriteStep
from quotemill.storage.warehouse import Warehouse

JOB_NAME = "daily"
RUN_FILES_TABLE = "control.daily_run_files"

_RUN_FILES_SCHEMA = (
    "file_id bigint, file_path string, received_at timestamp_ntz, file_size bigint,"
    " source_name string"
)


class _SourceListing(NamedTuple):
    """Pending files across all sources, plus each source's landing zone and closed folders."""

    waiting: DataFrame
    landings: dict[str, Landing]
    closed: dict[str, list[str]]


class DailyJob:
    """Loads delivered files into raw, builds the three model layers and runs the checks.

    ``sources`` is either a single folder of CSV files for the raw table that staging reads, or a
    collection of configured sources. With configured sources, invalid ones are skipped, each target
    table is created with its first accepted file, and models and checks do not run until staging's
    raw table exists.

    A run first persists its file manifest, and every table commits the run number together with its
    rows, per source. The next call can therefore resume a run interrupted at any point without
    applying a step twice. An error aborts the remaining steps; failed checks neither abort the run
    nor roll anything back.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: str | Iterable[Source],
        rules: DataFrame,
        models: Mapping[str, Model] = MODELS,
    ):
        self._warehouse = warehouse
        self._rules = rules
        self._models = models
        self._run_files = warehouse.table(RUN_FILES_TABLE)
        self._raw = warehouse.table(*models["stg_loans"].inputs)
        self._is_one_folder = isinstance(sources, str)
        if self._is_one_folder:
            sources = [Source("inbound", sources, *self._raw.name.split(".", 1))]
        self._sources = list(filter(Source.is_valid, sources))

    def run(self, load_time: datetime, reload: bool = False) -> CheckReport | None:
        """Process all pending files in one run, or every file if ``reload`` is set."""
        self.resume()
        listing = self._look(reload)
        return self._begin(listing, with_load_timestamp(listing.waiting, load_time))

    def run_for(self, day: date) -> CheckReport | None:
        """Process pending files received up to ``day`` in one run, with arrival time as load time."""
        self.resume()
        listing = self._look()
        return self._begin(
            listing,
            with_load_timestamp(listing.waiting).where(F.to_date("received_at") <= day),
        )

    def catch_up(self, before: date = date.max) -> list[CheckReport]:
        """Backfill pending files in one run per day, oldest first, with arrival time as load time."""
        resumed_report = self.resume()
        listing = self._look()
        pending_files = materialize(with_load_timestamp(listing.waiting))
        reports = [
            self._begin(listing, pending_files.where(F.to_date("received_at") == day))
            for day in delivery_days(pending_files)
            if day < before
        ]
        return list(filter(None, [resumed_report, *reports]))

    def resume(self) -> CheckReport | None:
        """Finish the last run, if it was interrupted."""
        step = self._last_step()
        if not step.number or self._warehouse.table(CHECK_REPORTS_TABLE).has_taken(
            step
        ):
            return None
        return self._finish({}, step)

    def _look(self, reload: bool = False) -> _SourceListing:
        spark = self._warehouse.spark
        manifest_version = self._run_files.version()

        def open_inbox(source: Source) -> Inbox | None:
            name, folder, *_ = source
            if not (self._is_one_folder or FileSystem(spark, folder).exists(folder)):
                return None
            if reload or not manifest_version.number:
                return Inbox(spark, folder, taken=None)
            processed_files = self._run_files.read(manifest_version).where(
                F.col("source_name") == name
            )
            return Inbox(
                spark, folder, processed_files, manifest_version.note.get(name, ())
            )

        inboxes = run_in_parallel(
            spark, [partial(open_inbox, source) for source in self._sources]
        )
        pending_dfs = [create_local_dataframe(spark, [], _RUN_FILES_SCHEMA)]
        landings = {}
        closed_folders = {}
        for (name, *_), inbox in zip(self._sources, inboxes):
            if inbox is None:
                continue
            pending_dfs.append(inbox.waiting.withColumn("source_name", F.lit(name)))
            landings[name], closed_folders[name] = inbox.landing, inbox.closed
        return _SourceListing(
            union_all(pending_dfs), landings, manifest_version.note | closed_folders
        )

    def _begin(self, listing: _SourceListing, files: DataFrame) -> CheckReport | None:
        step = WriteStep(JOB_NAME, self._last_step().number + 1)
        self._run_files.append(
            files.withColumn("run_no", F.lit(step.number)), step, listing.closed
        )
        return self._finish(listing.landings, step)

    def _finish(
        self, landings: Mapping[str, Landing], step: WriteStep
    ) -> CheckReport | None:
        run_per_source(
            self._warehouse, self._sources, partial(self._load, landings, step)
        )
        if not self._raw.exists():
            return None
        ModelRunner(self._warehouse, self._models, step=step).run_layers()
        return check_warehouse(self._warehouse, self._rules, self._models, step)

    def _load(
        self, landings: Mapping[str, Landing], run_step: WriteStep, source: Source
    ) -> None:
        name = source.source_name
        loader = Loader(self._warehouse, source.target)
        is_in_batch = (F.col("run_no") == run_step.number) & (
            F.col("source_name") == name
        )
        files = self._run_files.read().where(is_in_batch)
        if loader.has_loaded(source.step(run_step)) or (
            not self._is_one_folder and files.isEmpty()
        ):
            return
        closed_folders = self._run_files.version().note.get(name, ())
        landing = landings.get(name) or Landing(
            self._warehouse.spark, source.folder, closed=closed_folders
        )
        delivery = read_delivery(landing, files, source.layout)
        if self._is_one_folder or loader.raw.exists() or delivery.has_accepted_file():
            load_delivery(self._warehouse, source, delivery, run_step)
        else:
            loader.account_for(delivery, source.step(run_step))

    def _last_step(self) -> WriteStep:
        return WriteStep(JOB_NAME, self._run_files.version().steps.get(JOB_NAME, 0))


def refresh(
    warehouse: Warehouse, rules: DataFrame, models: Mapping[str, Model] = MODELS
) -> CheckReport:
    """Rebuild every model from the raw table, overwriting earlier results, then run the checks."""
    ModelRunner(warehouse, models, full_refresh=True).run_layers()
    return check_warehouse(warehouse, rules, models)
