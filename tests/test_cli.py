"""Test the CLI against a warehouse loaded with a synthetic customer scenario."""

import inspect
from pathlib import Path

import pytest

from quotemill.cli import CUSTOMER_CHANGES, main
from quotemill.models.catalog import STAGING
from quotemill.plans.lineage import LINEAGE_TABLE
from quotemill.plans.reports import REPORTS
from quotemill.plans.upkeep import COMPACTED_RAW_TABLE
from quotemill.settings import Settings
from quotemill.sources.configured import sources_from_settings
from quotemill.sources.loader import RAW_TABLE
from quotemill.streaming.activity import PASS_PAYOUTS_TABLE
from tests.made_up import SCENARIO_RECORDS, format_csv
from tests.support import assert_same_rows

SETTINGS = """
warehouse = "{warehouse}"
brands = ["Cobalt"]

[sources.extract]
folder = "{inbound}"
target_schema = "raw"
target_table = "quotes_daily"

[[models]]
table = "presentation.top_ups"
inputs = ["structured.fact_quote"]
sql = "SELECT quote_ref, load_timestamp FROM {{fact_quote}} WHERE loan_type = 'TopUp'"
key = "quote_ref"
incremental_by = "load_timestamp"
"""


@pytest.fixture
def quotemill(warehouse, inbound, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(SETTINGS.format(warehouse=warehouse.root, inbound=inbound))
    return lambda *args: main(["--settings", str(settings_path), *map(str, args)])


def test_daily_runs_and_reports(quotemill, warehouse, inbound, capsys):
    (inbound / "first.csv").write_text(format_csv(SCENARIO_RECORDS[:7]))
    assert quotemill("daily", inbound) == 0
    (inbound / "second.csv").write_text(format_csv(SCENARIO_RECORDS[7:]))
    assert quotemill("daily", inbound, "--by-day") == 0
    top_ups_df = warehouse.read("presentation.top_ups").select("quote_ref")
    assert_same_rows(top_ups_df, [("Q06",), ("Q07",)])

    reports = (
        "customers_as_of",
        "check_relationships",
        "check_unique_failures",
        "load_freshness",
    )
    assert quotemill("report", *reports, "--day", "2999-01-01") == 0
    loans_df = warehouse.read("reports.customers_as_of").select(
        "customer_ref", "disbursed_loans"
    )
    assert_same_rows(loans_df, [("C1", 3), ("C2", 0)])

    capsys.readouterr()
    quotemill(
        "sql", "SELECT max(cobalt_first_loan_ref) FROM presentation_customer_detail"
    )
    assert "L3" in capsys.readouterr().out
    quotemill("status")
    assert f"{STAGING}: version 2, 9 rows, from {RAW_TABLE}" in capsys.readouterr().out


def test_daily_loads_configured_sources_and_trace_records_lineage(
    quotemill, warehouse, inbound
):
    assert quotemill("daily") == 1
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS) + "\ncut,short")
    assert quotemill("daily") == quotemill("trace", inbound) == 0
    outcomes_df = warehouse.read(LINEAGE_TABLE).groupBy("fate").count()
    assert_same_rows(
        outcomes_df, [("staged", 9), ("keyless", 1), ("record_rejected", 1)]
    )
    assert warehouse.read(STAGING).count() == 9


def test_duplicate_load_fails_checks_until_staging_is_merged(
    quotemill, warehouse, inbound
):
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS))
    assert quotemill("load") == quotemill("load") == 0
    assert quotemill("rebuild") == 1

    quotemill("restage", "merge")
    downstream = ("fact_quote", "dim_applications", "application_agg", "top_ups")
    quotemill("run", "--full-refresh", "--select", *downstream)
    assert quotemill("check") == 0

    quotemill("repack", RAW_TABLE)
    assert len(warehouse.table(RAW_TABLE).version().paths) == 1
    quotemill("compact")
    assert_same_rows(
        warehouse.read(COMPACTED_RAW_TABLE).select("copies"),
        [(2,)] * len(SCENARIO_RECORDS),
    )


def test_new_loads_update_change_and_streaming_tables(
    quotemill, warehouse, inbound, tmp_path, capsys
):
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS[:6]))
    quotemill("load")
    quotemill("run")
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS[6:]))
    quotemill("watch", inbound)
    quotemill("advance")
    changes_df = warehouse.read(CUSTOMER_CHANGES).select("customer_ref", "change_kind")
    assert_same_rows(changes_df, [("C1", "update")])

    warehouse.read(STAGING).write.parquet(str(tmp_path / "staged"))
    quotemill("follow", "pass_payouts", tmp_path / "staged")
    matches_df = warehouse.read(PASS_PAYOUTS_TABLE).select(
        "pass_quote_ref", "payout_quote_ref"
    )
    assert_same_rows(matches_df, [("Q03", "Q04")])

    capsys.readouterr()
    quotemill("unused")
    unused_paths = tuple(capsys.readouterr().out.splitlines())
    versions = [warehouse.table(name).version() for name in warehouse.table_names()]
    assert unused_paths
    assert not any(
        path.startswith(unused_paths) for version in versions for path in version.paths
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_inputs_match_builder_signature(name):
    build, inputs = REPORTS[name]
    bound_args = inspect.signature(build).bind(*inputs).arguments
    params_by_input = {
        "staging": {"staged", "stored", "rows"},
        "structured": {"kept"},
        "day": {"start", "learn_before"},
        ("day",): {"report_dates"},
    }
    assert all(
        param in params_by_input.get(arg, {arg}) for param, arg in bound_args.items()
    )


def test_example_settings_are_valid():
    settings = Settings.read(
        str(Path(__file__).parents[1] / "examples" / "settings.toml")
    )
    assert all(source.is_valid() for source in sources_from_settings(settings.sources))
    assert "large_quotes" in settings.all_models()


def test_unknown_setting_raises(tmp_path):
    (tmp_path / "settings.toml").write_text('warehouse = "w"\nbrand = ["Amber"]')
    with pytest.raises(ValueError, match="unknown setting"):
        Settings.read(str(tmp_path / "settings.toml"))
