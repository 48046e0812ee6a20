"""Build warehouse models, either individually by name or layer by layer."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quotemill.models.catalog import (
    LAYERS,
    MODELS,
    STAGING,
    UNREADABLE_ROWS,
    Model,
    get_layer_models,
)
from quotemill.models.staging import repartition_small_load, unreadable_rows
from quotemill.operators.incremental import IncrementalSource, IncrementalStrategy
from quotemill.parallel import run_in_parallel
from quotemill.storage.table import WriteStep, Table, Version
from quotemill.storage.warehouse import Warehouse

# Key in a version's ``note`` metadata that holds an upper bound for each timestamp column.
_MAX_TIMESTAMPS_KEY = "latest"

type _Times = dict[str, str | None]


@dataclass(frozen=True)
class ModelRunner:
    """Runs models against a warehouse.

    A missing table gets a full build; an existing table, even an empty one, is loaded
    incrementally. ``full_refresh`` forces a full build. ``floor`` is the fallback watermark for a
    truncated table, which would otherwise stay empty. If ``step`` is set, tables that have already
    committed it are skipped.

    Each write records the version of the first input it read and the table's maximum timestamps.
    This lets the next incremental run get its watermark without a scan and skip files that hold
    only older rows. Spark cannot skip those files using a ``timestamp_ntz`` filter.
    """

    warehouse: Warehouse
    models: Mapping[str, Model] = field(default_factory=lambda: MODELS)
    full_refresh: bool = False
    floor: datetime | None = None
    step: WriteStep | None = None

    def run_layers(self, layers: Sequence[str] = LAYERS) -> None:
        """Run each layer's models in parallel. An error aborts the remaining layers."""
        for layer in layers:
            jobs = [
                partial(self.run, model.name)
                for model in get_layer_models(layer, self.models)
            ]
            run_in_parallel(self.warehouse.spark, jobs)

    def run(self, name: str) -> DataFrame:
        """Run one model from its stored inputs, without running upstream or downstream models."""
        model = self._model(name)
        source = self.warehouse.table(model.inputs[0])
        jobs = [partial(self._follow, model, source)]
        if model.table == STAGING:
            jobs.append(partial(self._quarantine, source))
        run_in_parallel(self.warehouse.spark, jobs)
        return self.warehouse.read(model.table)

    def run_on(self, name: str, *inputs: DataFrame) -> DataFrame:
        """Run one model from inputs that are not in the warehouse."""
        model = self._model(name)
        self._write(
            model,
            IncrementalSource(inputs[0]),
            inputs[1:],
            self._latest_times(model),
            {},
        )
        return self.warehouse.read(model.table)

    def _model(self, name: str) -> Model:
        """Resolve the model for this run, dropping its incremental strategy for a full build."""
        if name not in self.models:
            raise ValueError(
                f"unknown model {name!r}; choose from {', '.join(self.models)}"
            )
        model = self.models[name]
        if self.full_refresh or not self.warehouse.table(model.table).exists():
            return replace(model, increment=None)
        if self.floor and model.increment:
            return replace(model, increment=replace(model.increment, floor=self.floor))
        return model

    def _latest_times(self, model: Model) -> _Times:
        """Return the maximum timestamps of the existing rows, or an empty dict for a full build.

        Uses the version metadata, falling back to a table scan if another job wrote last.
        """
        if not model.increment:
            return {}
        table = self.warehouse.table(model.table)
        max_timestamps = table.version().note.get(_MAX_TIMESTAMPS_KEY, {})
        if model.increment.column in max_timestamps:
            return max_timestamps
        df = table.read()
        return df.agg(*_max_timestamp_aggregates(model.increment, df)).first().asDict()

    def _follow(self, model: Model, source: Table) -> None:
        target = self.warehouse.table(model.table)
        if target.has_taken(self.step):
            return
        unprocessed = current = source.version()
        max_timestamps = self._latest_times(model)
        last_consumed = _get_last_consumed_version(source, target)
        if (
            model.is_row_by_row
            and last_consumed
            and max_timestamps
            and max_timestamps[model.increment.column]
        ):
            # Rows read by the previous run cannot be newer than the watermark it recorded.
            unprocessed = current.written_since(last_consumed)
        df = (
            repartition_small_load(source.read(unprocessed))
            if model.table == STAGING
            else source.read(unprocessed)
        )
        other_inputs = [self.warehouse.read(name) for name in model.inputs[1:]]
        versioned_source = _VersionedSource(df, source, current)
        self._write(
            model,
            versioned_source,
            other_inputs,
            max_timestamps,
            {source.name: current.number},
        )

    def _write(
        self,
        model: Model,
        source: IncrementalSource,
        other_inputs: Sequence[DataFrame],
        max_timestamps: _Times,
        note: dict,
    ) -> None:
        target = self.warehouse.table(model.table)
        strategy = self.models[model.name].increment
        if model.increment:
            df = model.batch(
                source, *other_inputs, mark=max_timestamps[strategy.column]
            )
            write = partial(target.upsert, keys=[model.key])
        else:
            df = model.build(source.rows, *other_inputs)
            write = target.overwrite
        if strategy:
            observation = Observation()
            df = df.observe(observation, *_max_timestamp_aggregates(strategy, df))
            note = partial(_with_max_timestamps, note, max_timestamps, observation)
        write(df, step=self.step, note=note)

    def _quarantine(self, raw_table: Table) -> None:
        quarantine = self.warehouse.table(UNREADABLE_ROWS)
        current = raw_table.version()
        last_consumed = _get_last_consumed_version(raw_table, quarantine)
        if last_consumed and current.extends(last_consumed) and not self.full_refresh:
            write = quarantine.append
            unprocessed = current.written_since(last_consumed)
        else:
            write, unprocessed = quarantine.overwrite, current
        write(
            unreadable_rows(raw_table.read(unprocessed)),
            self.step,
            {raw_table.name: current.number},
        )


@dataclass(frozen=True)
class _VersionedSource(IncrementalSource):
    """An incremental source that uses version history to skip files holding only older rows."""

    table: Table
    version: Version

    def reaching(self, column: str, start_time: str | None) -> DataFrame:
        for version_number in range(self.version.number if start_time else 0, 0, -1):
            earlier_version = self.table.version(version_number)
            if (
                earlier_version.note.get(_MAX_TIMESTAMPS_KEY, {}).get(column)
                or start_time
            ) < start_time:
                return self.table.read(self.version.written_since(earlier_version))
        return self.rows


def _max_timestamp_aggregates(
    strategy: IncrementalStrategy, df: DataFrame
) -> list[Column]:
    """Build max aggregates for the watermark column and every ``timestamp_ntz`` column.

    Results are cast to strings, which sort chronologically and avoid time zone conversion.
    """
    timestamp_columns = [
        name for name, sql_type in df.dtypes if sql_type == "timestamp_ntz"
    ]
    columns = dict.fromkeys([strategy.column, *timestamp_columns])
    return [F.max(name).cast("string").alias(name) for name in columns]


def _with_max_timestamps(note: dict, kept: _Times, written: Observation) -> dict:
    candidates = {
        name: filter(None, [timestamp, kept.get(name)])
        for name, timestamp in written.get.items()
    }
    return note | {
        _MAX_TIMESTAMPS_KEY: {
            name: max(values, default=None) for name, values in candidates.items()
        }
    }


def _get_last_consumed_version(source: Table, target: Table) -> Version | None:
    """Return the ``source`` version used for the target's last write, if ``ModelRunner`` wrote it."""
    version_number = target.version().note.get(source.name)
    return source.version(version_number) if version_number else None
