"""Test data quality checks and audits on edge cases that rarely occur in the sample data."""

from datetime import date, datetime

from quotemill.analytics import identity
from quotemill.analytics.sql import DUPLICATE_CUSTOMER_PAIRS
from quotemill.operators.reshape import create_local_dataframe
from quotemill.quality import checks, increments, integrity, raw_audit
from quotemill.sources.dataset import stored_quotes
from tests.support import assert_same_rows, connect_duckdb


def test_detects_serial_gaps_within_and_between_blocks(spark):
    serial_ranges = [
        range(-3, 4),
        range(65530, 65536),
        range(65537, 65540),
        range(131068, 131077),
        [131078],
    ]
    rows = [(serial, None) for serial_range in serial_ranges for serial in serial_range]
    staged_df = create_local_dataframe(
        spark, rows, "serial bigint, event_timestamp timestamp_ntz"
    )
    gaps_df = integrity.serial_gaps(staged_df, ["serial"]).select(
        "gap_start", "gap_end"
    )
    assert_same_rows(
        gaps_df, [(4, 65529), (65536, 65536), (65540, 131067), (131077, 131077)]
    )


def test_freshness_flags_resent_extracts_and_ignores_future_dated_events(spark):
    event_dates = {2: "01/01/2025", 3: "01/01/2025", 5: "31/12/2025", 6: "05/01/2025"}
    rows = [
        ("Q", f"{event_date} 12:00", datetime(2025, 1, load_day, 6))
        for load_day, event_date in event_dates.items()
    ]
    schema = "quote_ref string, event_time string, load_timestamp timestamp_ntz"
    freshness_df = raw_audit.daily_freshness(
        create_local_dataframe(spark, rows, schema)
    )
    findings = enumerate(["fresh", "stale", "missing", "stale", "fresh"], 2)
    expected = [(date(2025, 1, day), finding) for day, finding in findings]
    assert_same_rows(freshness_df.select("load_day", "finding"), expected)


def test_relationship_check_fails_for_orphaned_key(spark):
    quotes = [("Q1", "C1"), ("Q2", None)]
    tables = {
        "fact_quote": create_local_dataframe(
            spark, quotes, "quote_ref string, customer_ref string"
        ),
        "dim_applications": create_local_dataframe(
            spark, [("Q1",), ("Q9",), ("Q9",)], "quote_ref string"
        ),
        "dim_customer": create_local_dataframe(spark, [("C1",)], "customer_ref string"),
    }
    failed_df = increments.relationships(tables).where("outcome = 'FAIL'")
    expected = [("dim_applications", "quote_ref", "fact_quote", 2, 1, 2, "Q9", "FAIL")]
    assert_same_rows(failed_df, expected)


def test_report_fails_when_rule_references_missing_column(spark, warehouse):
    tables = {"quotes": create_local_dataframe(spark, [("Q1",)], "quote_ref string")}

    def passes_unique_checks(*columns: str) -> bool:
        rules = checks.declare_rules(spark, {"quotes": {"unique": columns}})
        return checks.store_report(warehouse, checks.evaluate(rules, tables)).passed()

    assert not passes_unique_checks("quote_ref", "no_such_column")
    assert passes_unique_checks("QUOTE_REF")


def test_duplicate_pairs_match_reference_when_contacts_are_split_across_tiles(
    spark, datasets
):
    staged_df = stored_quotes(spark, datasets["sample"])
    expected = (
        connect_duckdb(datasets["sample"])
        .sql(DUPLICATE_CUSTOMER_PAIRS)
        .to_arrow_table()
    )
    assert_same_rows(
        identity.likely_duplicates(staged_df, customers_per_tile=1), expected
    )
