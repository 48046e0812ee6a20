"""Check physical plans for performance regressions that would only show up at scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from quotemill.analytics import loan_book
from quotemill.models.catalog import MODELS, derive_model
from quotemill.models.staging import stage
from quotemill.quality.checks import evaluate, build_initial_models, standard_rules
from quotemill.sources.archive import read_archived
from quotemill.sources.dataset import raw_quotes, read_table, stored_quotes
from quotemill.sources.delivery import read_delivery
from quotemill.sources.landing import Landing
from quotemill.sources.layouts import STANDARD_CSV
from quotemill.sources.loader import with_load_timestamp
from quotemill.storage.scratch import materialize
from tests.made_up import SCENARIO_RECORDS, format_csv
from tests.support import get_query_plan


@pytest.fixture
def stored(split_spark, datasets):
    return stored_quotes(split_spark, datasets["sample"])


def count_plan_nodes(table: DataFrame) -> Counter:
    """Execute the query and count the nodes of each type in its final adaptive plan."""
    table.collect()
    final_plan = get_query_plan(table).partition("== Initial Plan ==")[0]
    return Counter(re.findall(r"- (?:\* )?(\w+)", final_plan))


def test_staging_casts_each_field_once_without_shuffle(split_spark, datasets):
    plan = get_query_plan(stage(raw_quotes(split_spark, datasets["sample"])))
    assert "Exchange" not in plan
    assert plan.count("RLIKE") == 12
    assert "PushedFilters: [IsNotNull(quote_ref)]" in plan


def test_each_input_line_is_parsed_once(split_spark, datasets):
    archive_df = read_table(split_spark, datasets["sample"], "inbound_files")
    plan = get_query_plan(
        read_archived(archive_df, STANDARD_CSV).lines.select("record.*", "problem")
    )
    assert "Exchange" not in plan
    assert len(re.findall(r"split\(line#\d+, ,", plan)) == 1


def test_read_delivery_does_not_shuffle_file_contents(split_spark, inbound):
    (inbound / "extract.csv").write_text(format_csv(SCENARIO_RECORDS))
    landing = Landing(split_spark, str(inbound))
    plan = get_query_plan(
        read_delivery(landing, materialize(with_load_timestamp(landing.files()))).lines
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_application_report_joins_quotes_once(stored):
    node_counts = count_plan_nodes(derive_model("application_agg", stored))
    # The other join attaches each application's initial state to the rest of its data.
    assert (
        node_counts["Scan"],
        node_counts["SortMergeJoin"],
        node_counts["ReusedExchange"],
    ) == (2, 2, 1)
    assert node_counts["Exchange"] == 4


def test_quality_checks_share_scans_across_models(split_spark, stored):
    node_counts = count_plan_nodes(
        evaluate(standard_rules(split_spark), build_initial_models(stored))
    )
    assert (node_counts["Scan"], node_counts["Exchange"]) == (4, 6)


@pytest.mark.parametrize("name", MODELS)
def test_models_avoid_unscalable_operators_and_python_udfs(stored, name):
    plan = get_query_plan(derive_model(name, stored))
    assert not re.search(
        "Window|Cartesian|NestedLoop|Broadcast|SinglePartition|Python", plan
    )


def test_latest_quote_uses_partial_aggregation_and_single_shuffle(stored):
    plan = get_query_plan(derive_model("dim_customer", stored))
    assert plan.count("hashpartitioning") == 1
    assert "partial_max" in plan
    assert "loan_value" not in plan


def test_loan_filter_is_pushed_down_to_scan(stored):
    plan = get_query_plan(loan_book.lending_totals(stored))
    assert re.search(r"PushedFilters: .*EqualTo\(status,Disbursed\)", plan)
    assert "postcode" not in plan
