"""Alternatives to the daily incremental staging load, which skips late rows and corrections."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feed import STAGED_COLUMNS, STAGED_FIELDS
from quotemill.functions.conditions import filled
from quotemill.functions.ordering import latest
from quotemill.functions.times import time_literal
from quotemill.models.catalog import STAGING, UNREADABLE_ROWS
from quotemill.models.staging import stage, unreadable_rows
from quotemill.operators.incremental import high_water_mark
from quotemill.operators.joins import lookup, semi_join
from quotemill.operators.keyed import last_batch_per_key
from quotemill.operators.ordered import max_preceding, range_partition_and_sort
from quotemill.parallel import Result, run_in_parallel
from quotemill.storage.scratch import materialize
from quotemill.storage.warehouse import Warehouse

LOAD_VERDICTS_TABLE = "quality.load_verdicts"

_QUOTE_KEY = ["quote_ref"]
_LOAD_COLUMN = "load_timestamp"


def replace_by_load(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert all loads into staging in load order, regardless of event time.

    Each incoming quote keeps only the rows from its latest load, so one upsert covers all loads.
    """

    def upsert() -> None:
        batch_df = last_batch_per_key(materialize(stage(raw)), _QUOTE_KEY, _LOAD_COLUMN)
        warehouse.table(STAGING).upsert(batch_df, _QUOTE_KEY)

    _run_with_quarantine(warehouse, raw, upsert)


def backfill(warehouse: Warehouse, raw: DataFrame) -> None:
    """Backfill staging in one upsert, as if the incremental model had run after every load.

    The watermark never decreases, so each load's watermark is the maximum event time across the
    stored table and all earlier loads.
    """
    staging = warehouse.table(STAGING)
    event_time = F.col("event_timestamp")
    prior_watermark = F.col("earlier_mark")

    def upsert() -> None:
        stored_watermark = high_water_mark(staging.read(), "event_timestamp")
        candidates_df = materialize(
            stage(raw).where(event_time > time_literal(stored_watermark))
        )
        sorted_loads = range_partition_and_sort(
            candidates_df.groupBy(_LOAD_COLUMN).agg(F.max(event_time).alias("newest")),
            [],
            [_LOAD_COLUMN],
        )
        watermarks_df = sorted_loads.scan(
            earlier_mark=max_preceding(F.col("newest"))
        ).rows()
        is_accepted = prior_watermark.isNull() | (event_time > prior_watermark)
        accepted_df = (
            lookup(candidates_df, watermarks_df, [_LOAD_COLUMN])
            .where(is_accepted)
            .select(*STAGED_COLUMNS)
        )
        staging.upsert(
            last_batch_per_key(accepted_df, _QUOTE_KEY, _LOAD_COLUMN), _QUOTE_KEY
        )

    _run_with_quarantine(warehouse, raw, upsert)


def merge_corrections(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Merge raw into staging, keep only the last loaded row per quote and return the changes.

    The result has the new values of each inserted or updated quote, its ``change_kind`` and, for
    updates, the ``changed_fields``. A quote that is redelivered unchanged keeps its stored row.
    """
    staging = warehouse.table(STAGING)

    def merge() -> DataFrame:
        conflicting_df = staging.rows_with(
            materialize(_find_conflicting_quote_keys(staging.read(), raw))
        )
        merged_df = materialize(
            _compute_merge_rows(conflicting_df.select(*STAGED_COLUMNS), stage(raw))
        )
        staging.upsert(merged_df.select(*STAGED_COLUMNS), _QUOTE_KEY)
        return merged_df.where(filled("change_kind"))

    return _run_with_quarantine(warehouse, raw, merge)


def stage_whole_loads(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Stage only loads with no parse errors, so staging never contains a partial load.

    Returns the validation result of each load, with one invalid field and value for rejected
    loads. Restaging a load replaces its existing rows.
    """
    errors_df = (
        unreadable_rows(raw)
        .groupBy(_LOAD_COLUMN)
        .agg(
            F.count("*").alias("bad_rows"), F.min(F.get("problems", 0)).alias("offence")
        )
    )
    outcome = F.when(F.col("bad_rows") > 0, "refused").otherwise("staged")
    validation_df = warehouse.store(
        LOAD_VERDICTS_TABLE,
        raw.groupBy(_LOAD_COLUMN)
        .agg(F.count("quote_ref").alias("keyed_rows"))
        .join(errors_df, _LOAD_COLUMN, "left")
        .fillna({"bad_rows": 0})
        .select(
            _LOAD_COLUMN,
            "keyed_rows",
            "bad_rows",
            outcome.alias("outcome"),
            "offence.*",
        ),
    )
    accepted_df = semi_join(
        stage(raw), validation_df.where(F.col("outcome") == "staged"), [_LOAD_COLUMN]
    )
    warehouse.table(STAGING).upsert(accepted_df, [_LOAD_COLUMN])
    return validation_df


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    flagged_stored_df = stored.withColumn("is_stored", F.lit(True))
    return flagged_stored_df.unionByName(incoming.withColumn("is_stored", F.lit(False)))


def _find_conflicting_quote_keys(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the stored quote keys that are duplicated in ``stored`` or also appear in ``raw``."""
    return (
        _union_stored_and_incoming(stored.select(*_QUOTE_KEY), raw.select(*_QUOTE_KEY))
        .groupBy(*_QUOTE_KEY)
        .agg((F.bool_or("is_stored") & (F.count("*") > 1)).alias("is_contested"))
        .where("is_contested")
        .select(*_QUOTE_KEY)
    )


def _compute_merge_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the row to upsert for each new, changed or duplicated quote in a single shuffle.

    ``change_kind`` is null for a stored quote that is only deduplicated.
    """
    order_columns = dict.fromkeys([_LOAD_COLUMN, "event_timestamp", *STAGED_FIELDS])
    order_columns = [name for name in order_columns if name not in _QUOTE_KEY]
    is_stored = F.col("is_stored")
    has_stored_row = filled("before")
    changed_field_exprs = (
        F.when(~F.equal_null(f"before.{name}", f"after.{name}"), name)
        for name in STAGED_FIELDS
        if name not in _QUOTE_KEY
    )
    is_unchanged = F.equal_null(
        *(F.col(side).dropFields(_LOAD_COLUMN) for side in ("before", "after"))
    )
    change_kind = F.when(~has_stored_row, "insert").when(
        filled("after") & ~is_unchanged, "update"
    )
    changed_fields = F.when(
        F.col("change_kind") == "update", F.concat_ws(",", *changed_field_exprs)
    )
    merged_row = F.when(filled("change_kind"), F.col("after")).otherwise(
        F.col("before")
    )
    return (
        _union_stored_and_incoming(stored, incoming)
        .groupBy(*_QUOTE_KEY)
        .agg(
            latest(*order_columns, where=is_stored).alias("before"),
            latest(*order_columns, where=~is_stored).alias("after"),
            F.count_if(is_stored).alias("stored_rows"),
        )
        .withColumn("change_kind", change_kind)
        .where(filled("change_kind") | (F.col("stored_rows") > 1))
        .withColumns({"kept": merged_row, "changed_fields": changed_fields})
        .select(*_QUOTE_KEY, "kept.*", "change_kind", "changed_fields")
        .select(*STAGED_COLUMNS, "change_kind", "changed_fields")
    )


def _run_with_quarantine(
    warehouse: Warehouse, raw: DataFrame, job: Callable[[], Result]
) -> Result:
    """Run ``job`` in parallel with an upsert of malformed rows into quarantine, keyed by load."""

    def quarantine() -> None:
        warehouse.table(UNREADABLE_ROWS).upsert(unreadable_rows(raw), [_LOAD_COLUMN])

    return run_in_parallel(warehouse.spark, [job, quarantine])[0]
