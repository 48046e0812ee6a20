"""Test which rows incremental runs include and exclude, using a few synthetic quotes."""

from dataclasses import replace
from datetime import datetime

import pytest

from quotemill.feed import RAW_SCHEMA
from quotemill.models.catalog import (
    APPLICATIONS,
    CUSTOMERS,
    MODELS,
    QUOTES,
    STAGING,
    UNREADABLE_ROWS,
    sql_model,
)
from quotemill.operators.incremental import DEFAULT_WATERMARK
from quotemill.plans import restaging
from quotemill.plans.build import ModelRunner
from quotemill.sources.loader import RAW_TABLE
from quotemill.storage.table import MissingTableError
from tests.made_up import create_arrow_table
from tests.support import assert_same_rows


def make_quote(ref: str, hour: int | None, **overrides: str | None) -> dict:
    event_time = None if hour is None else f"01/01/2025 {hour:02}:00"
    return {
        "quote_ref": ref,
        "customer_ref": "C1",
        "income": "1",
        "event_time": event_time,
    } | overrides


def load(warehouse, day: int, *quotes: dict):
    rows = [record | {"load_timestamp": datetime(2025, 1, day, 6)} for record in quotes]
    raw_df = warehouse.spark.createDataFrame(
        create_arrow_table(rows, RAW_SCHEMA), RAW_SCHEMA
    ).coalesce(1)
    warehouse.table(RAW_TABLE).append(raw_df)
    return raw_df


def run(warehouse, *model_names: str, **options) -> None:
    for name in model_names:
        ModelRunner(warehouse, **options).run(name)


def read_incomes(warehouse, table: str = STAGING, key: str = "quote_ref"):
    return warehouse.read(table).select(key, "income")


def test_staging_loads_only_events_after_watermark(warehouse):
    load(warehouse, 2, make_quote("kept", 9), make_quote("moved", 10))
    run(warehouse, "stg_loans")
    excluded = make_quote("late", 8), make_quote("tie", 10), make_quote("untimed", None)
    load(
        warehouse,
        3,
        *excluded,
        make_quote("kept", 9, income="2"),
        make_quote("moved", 11, income="2"),
    )
    run(warehouse, "stg_loans", "stg_loans")
    assert_same_rows(read_incomes(warehouse), [("kept", 1), ("moved", 2)])


def test_each_unparseable_row_is_quarantined_once(warehouse):
    load(
        warehouse,
        2,
        make_quote("a", 9),
        make_quote("b", 9, income="12.7"),
        {"income": "spacer"},
    )
    run(warehouse, "stg_loans")
    load(warehouse, 3, make_quote("c", 8, income="Null"))
    run(warehouse, "stg_loans", "stg_loans")
    expected = [("b", "12.7"), ("c", "Null")]
    assert_same_rows(read_incomes(warehouse, UNREADABLE_ROWS), expected)
    run(warehouse, "stg_loans", full_refresh=True)
    assert_same_rows(read_incomes(warehouse, UNREADABLE_ROWS), expected)


def test_truncated_table_reloads_only_with_default_watermark(warehouse):
    load(warehouse, 2, make_quote("a", 9))
    run(warehouse, "stg_loans")
    warehouse.table(STAGING).clear(warehouse.read(STAGING).schema)
    run(warehouse, "stg_loans")
    assert_same_rows(read_incomes(warehouse), [])
    run(warehouse, "stg_loans", floor=DEFAULT_WATERMARK)
    assert_same_rows(read_incomes(warehouse), [("a", 1)])


def test_incremental_run_reads_only_loads_since_last_run(warehouse):
    inputs, staging_model = [], MODELS["stg_loans"]

    def spy_build(raw_df):
        inputs.append(raw_df.select("quote_ref"))
        return staging_model.build(raw_df)

    load(warehouse, 2, make_quote("a", 9))
    run(warehouse, "stg_loans")
    load(warehouse, 3, make_quote("b", 10))
    load(warehouse, 4, make_quote("c", 11))
    run(
        warehouse,
        "stg_loans",
        models={"stg_loans": replace(staging_model, build=spy_build)},
    )
    assert_same_rows(*inputs, [("b",), ("c",)])


def test_application_row_is_retained_when_application_ref_becomes_null(warehouse):
    models = ("stg_loans", "fact_quote", "dim_applications")
    load(warehouse, 2, make_quote("a", 9, application_ref="A1"))
    run(warehouse, *models)
    load(warehouse, 3, make_quote("a", 10, application_ref="Null", customer_ref="C2"))
    run(warehouse, *models)
    assert_same_rows(warehouse.read(QUOTES).select("customer_ref"), [("C2",)])
    assert_same_rows(warehouse.read(APPLICATIONS).select("application_ref"), [("A1",)])


def test_load_at_watermark_updates_customers_but_not_quotes(warehouse):
    models = ("stg_loans", "fact_quote", "dim_customer")
    load(warehouse, 2, make_quote("a", 9), make_quote("b", 9, customer_ref=None))
    run(warehouse, *models)
    load(warehouse, 2, make_quote("c", 10, income="2"))
    run(warehouse, *models)
    assert_same_rows(warehouse.read(QUOTES).select("quote_ref"), [("a",), ("b",)])
    customers_df = read_incomes(warehouse, CUSTOMERS, "customer_ref")
    assert_same_rows(customers_df, [("C1", 2), (None, 1), (None, 1)])


def test_unknown_model_or_missing_input_raises(warehouse):
    with pytest.raises(ValueError, match="unknown model"):
        run(warehouse, "dim_broker")
    with pytest.raises(MissingTableError, match=STAGING):
        run(warehouse, "fact_quote")
    assert warehouse.table_names() == []


@pytest.mark.parametrize(
    "table, inputs",
    [("raw.x", [RAW_TABLE]), ("structured.x", [QUOTES]), ("staging.x", [])],
)
def test_sql_model_requires_inputs_from_upstream_layers(table, inputs):
    with pytest.raises(ValueError, match="layers"):
        sql_model(table, inputs, "SELECT 1 AS one", "one")


def test_batched_backfill_filters_later_loads_by_future_dated_watermark(warehouse):
    load(warehouse, 2, make_quote("a", 1))
    run(warehouse, "stg_loans")
    restaging.backfill(warehouse, load(warehouse, 3, make_quote("b", 5)))
    future_dated_df = load(warehouse, 4, make_quote("c", 4), make_quote("d", 20))
    next_load_df = load(
        warehouse, 5, make_quote("e", 20), make_quote("b", 21, income="2")
    )
    restaging.backfill(warehouse, future_dated_df.union(next_load_df))
    assert_same_rows(read_incomes(warehouse), [("a", 1), ("b", 2), ("d", 1)])


def test_rejected_load_reports_invalid_field_and_value(warehouse):
    valid_df = load(warehouse, 2, make_quote("a", 1), {"income": "spacer"})
    invalid_df = load(
        warehouse, 3, make_quote("b", 2), make_quote("c", 3, bills_check="maybe")
    )
    restaging.stage_whole_loads(warehouse, valid_df)
    outcomes_df = restaging.stage_whole_loads(warehouse, valid_df.union(invalid_df))
    expected = [("staged", None, None), ("refused", "bills_check", "maybe")]
    assert_same_rows(outcomes_df.select("outcome", "field_name", "raw_value"), expected)
    assert_same_rows(read_incomes(warehouse), [("a", 1)])
