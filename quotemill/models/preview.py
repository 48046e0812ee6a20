"""Preview the next incremental run without modifying any table.

Existing quotes are not copied. They are read in place, and only the requested columns are scanned.
"""

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.models.catalog import MODELS, Model, get_layer_models
from quotemill.models.staging import repartition_small_load
from quotemill.operators.incremental import IncrementalSource, apply_upsert
from quotemill.operators.joins import lookup, semi_join
from quotemill.parallel import run_in_parallel
from quotemill.storage.scratch import materialize

_STAGING_MODEL = MODELS["stg_loans"]


class TableChange(NamedTuple):
    """A table ``before`` and ``after`` upserting a ``batch``."""

    before: DataFrame
    batch: DataFrame
    after: DataFrame


def next_staging(
    stored: DataFrame, raw: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return the key and ``columns`` of the staging table ``stored`` after loading ``raw``."""
    columns = list(dict.fromkeys([_STAGING_MODEL.key, *columns]))
    batch = materialize(
        _next_batch(_STAGING_MODEL, stored, repartition_small_load(raw)).select(
            *columns
        )
    )
    return apply_upsert(stored.select(*columns), batch, [_STAGING_MODEL.key])


def next_run(stored: DataFrame, raw: DataFrame) -> dict[str, TableChange]:
    """Preview how ``raw`` changes the staging table ``stored`` and downstream structured tables."""
    staging_change = _compute_change(
        _STAGING_MODEL, stored, repartition_small_load(raw)
    )

    def preview_model(model: Model) -> tuple[str, TableChange]:
        target = (
            model.build(stored)
            if model.is_row_by_row
            else materialize(model.build(stored))
        )
        return model.name, _compute_change(model, target, staging_change.after)

    jobs = [partial(preview_model, model) for model in get_layer_models("structured")]
    return {
        _STAGING_MODEL.name: staging_change,
        **dict(run_in_parallel(stored.sparkSession, jobs)),
    }


def _next_batch(model: Model, target: DataFrame, source: DataFrame) -> DataFrame:
    return model.batch(IncrementalSource(source), mark=model.increment.mark(target))


def _compute_change(model: Model, target: DataFrame, source: DataFrame) -> TableChange:
    """Compute the next upsert. Few keys match, so materializing them makes later reads cheaper."""
    keys = [model.key]
    batch = materialize(_next_batch(model, target, source))
    matched_keys = materialize(semi_join(target, batch, keys).select(*keys).distinct())
    return TableChange(
        target,
        batch,
        lookup(target, matched_keys, keys, "left_anti").unionByName(batch),
    )
