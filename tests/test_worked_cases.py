"""Test report and audit edge cases on small synthetic inputs against hand-computed results."""

from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

import pytest

from quotemill.analytics import queries as analytics
from quotemill.feed import RAW_FIELDS
from quotemill.plans import queries as plans
from quotemill.quality import queries as quality
from quotemill.sources.dataset import SCHEMAS, table_path
from quotemill.storage.scratch import new_folder
from tests.made_up import create_arrow_table
from tests.support import assert_same_rows

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
END_OF_JANUARY = datetime(2024, 1, 31, 23, 59)
IN_FEBRUARY = datetime(2024, 2, 1)
IN_MARCH = datetime(2024, 3, 1)


def at(hours: float) -> datetime:
    return datetime(2024, 1, 1) + timedelta(hours=hours)


DEFAULT_VALUES = {
    "customer_ref": "C",
    "application_ref": "A",
    "brand": "Amber",
    "status": "Disbursed",
    "event_timestamp": at(0),
    "load_timestamp": at(0),
}


def rows_to_dicts(columns: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def rules(*definitions: tuple) -> dict[str, list[dict]]:
    """Build the ``check_rules`` table from (model, field, kind) tuples, with IDs starting at 0."""
    rule_rows = [(rule_id, *rule) for rule_id, rule in enumerate(definitions)]
    return {
        "check_rules": rows_to_dicts(
            "rule_id model_name field_name check_kind", rule_rows
        )
    }


@dataclass(frozen=True, eq=False)
class QueryCase:
    """A query with its input staging rows and expected result.

    Each input row sets ``columns``, overriding ``DEFAULT_VALUES``. ``other_tables`` supplies
    additional input tables, and ``compared`` lists the output columns to check.
    """

    query: object
    columns: str
    rows: list[tuple]
    expected: list[tuple]
    other_tables: dict[str, list[dict]] = field(default_factory=dict)
    compared: str = "*"

    def __call__(self, spark, _):
        input_rows = rows_to_dicts(self.columns, self.rows)
        staging_rows = [
            DEFAULT_VALUES | {"quote_ref": f"Q{index}"} | row
            for index, row in enumerate(input_rows)
        ]
        dataset = new_folder(spark, "dataset")
        for name, rows in {"stored_quotes": staging_rows, **self.other_tables}.items():
            df = spark.createDataFrame(
                create_arrow_table(rows, SCHEMAS[name]), SCHEMAS[name]
            )
            df.write.parquet(table_path(dataset, name))
        return self.query(spark, dataset).select(*self.compared.split())


# Quote counts for nine Mondays. The last is more than twice the median of the previous eight.
MONDAY_QUOTES = [1, 1, 1, 1, 2, 2, 2, 9, 4]
PROFILED_POSTCODES = [None, "Null", "null", "b", "b", "B", "B", "", "\U0001f600" * 5]

LINKED_LOANS = [
    ("L1", None, 100),
    ("L2", "L1", 20),
    ("L2", "L9", 30),
    ("L3", "L2", None),
    ("L4", "L2", 4),
    ("L5", "gone", 5),
    ("L6", "L6", 6),
    ("L7", "L8", 7),
    ("L8", "L7", 8),
    ("L9", "L8", 9),
]

CASES = [
    QueryCase(
        analytics.loan_series_roots,
        "loan_ref previous_loan_ref loan_value",
        LINKED_LOANS,
        [
            ("L1", None, "L1", 0, "complete"),
            ("L2", "L1", "L1", 1, "complete"),
            ("L3", "L2", "L1", 2, "complete"),
            ("L4", "L2", "L1", 2, "complete"),
            ("L5", "gone", "gone", 1, "dangling"),
            ("L6", "L6", None, None, "cycle"),
            ("L7", "L8", None, None, "cycle"),
            ("L8", "L7", None, None, "cycle"),
            ("L9", "L8", None, None, "cycle"),
        ],
    ),
    QueryCase(
        analytics.loan_series_summary,
        "loan_ref previous_loan_ref loan_value",
        LINKED_LOANS,
        [("L1", 4, 2, 2, 1, at(0), at(0), 124), ("gone", 1, 1, 1, 1, at(0), at(0), 5)],
    ),
    QueryCase(
        analytics.quote_velocity,
        "event_timestamp",
        [(at(0),), (at(24),), (at(24),), (at(47),), (at(720),), (None,)],
        [
            ("C", "Q0", at(0), 1, 1, None),
            ("C", "Q1", at(24), 2, 3, at(0)),
            ("C", "Q2", at(24), 2, 3, at(0)),
            ("C", "Q3", at(47), 3, 4, at(24)),
            ("C", "Q4", at(720), 1, 4, at(47)),
        ],
    ),
    QueryCase(
        analytics.concurrent_loans,
        "loan_ref event_timestamp loan_term loan_value",
        [
            ("L1", END_OF_JANUARY, 1, 100),
            ("L2", END_OF_JANUARY, 2, 20),
            ("L3", IN_FEBRUARY, None, 3),
            ("L4", IN_MARCH, 12, 4),
        ],
        [
            ("L1", "C", END_OF_JANUARY, 0, 0),
            ("L2", "C", END_OF_JANUARY, 0, 0),
            ("L3", "C", IN_FEBRUARY, 1, 20),
            ("L4", "C", IN_MARCH, 0, 0),
        ],
    ),
    QueryCase(
        analytics.affordability_bands,
        "status loan_value income",
        [
            ("Pass", 1, 4),
            ("Pass", 1, 2),
            ("Fail", 2, 4),
            ("Refer", 3, 1),
            ("Pass", 1, 0),
        ],
        [(1, 1, 0.25, 0.25, 1.0), (3, 2, 0.5, 0.5, 0.5), (8, 1, 3.0, 3.0, 0.0)],
    ),
    QueryCase(
        analytics.application_source_quote,
        "application_ref brand event_timestamp loan_value",
        [
            (None, "Amber", at(5), 30),
            (None, "Amber", at(5), 10),
            ("A1", "Amber", at(5), 0),
            ("A2", "Cobalt", at(5), 0),
            (None, "Cobalt", at(6), 40),
        ],
        [
            ("A1", "C", "Amber", at(5), "Q1", at(5), 10),
            ("A2", "C", "Cobalt", at(5), *[None] * 3),
        ],
    ),
    QueryCase(
        analytics.income_restatements,
        "status income",
        [("Fail", 10), ("Refer", 10), ("Pass", 11), ("Pass", 12)],
        [("A", at(0), "Q2", "Pass", 11, "Q1", "Refer", 10)],
    ),
    QueryCase(
        analytics.brand_switching,
        "loan_ref brand event_timestamp",
        [("L2", "Amber", at(0)), ("L10", "Amber", at(0)), ("L3", "Cobalt", at(36))],
        [("Amber", "Amber", 1, 1, 0.5, 0.0), ("Amber", "Cobalt", 1, 1, 0.5, 1.5)],
    ),
    QueryCase(
        analytics.time_to_disbursal,
        "application_ref status event_timestamp",
        [
            ("A1", "Disbursed", at(0)),
            ("A2", "Pass", at(-4)),
            ("A2", "Disbursed", at(6)),
            ("A2", "Disbursed", at(9)),
            ("A3", "Pass", at(0)),
        ],
        [("Amber", JANUARY, 2, 5.0, 9.0, 10.0)],
    ),
    QueryCase(
        analytics.status_transitions,
        "status event_timestamp",
        [("Refer", at(0)), ("Refer", at(0)), ("Pass", at(1.5)), (None, at(2))],
        [("Refer", "Refer", 1, 0.5, 0.0), ("Refer", "Pass", 1, 0.5, 90.0)],
    ),
    QueryCase(
        analytics.repeat_borrowing_cohorts,
        "customer_ref loan_ref event_timestamp",
        [
            ("once", "L1", at(0)),
            ("at once", "L2", at(0)),
            ("at once", "L3", at(0)),
            ("a minute later", "L4", END_OF_JANUARY),
            ("a minute later", "L5", IN_FEBRUARY),
        ],
        [
            (JANUARY, None, 1, 3, None),
            (JANUARY, 0, 1, 3, 1 / 3),
            (JANUARY, 1, 1, 3, 2 / 3),
        ],
    ),
    QueryCase(
        analytics.running_loans_by_month,
        "loan_ref event_timestamp loan_term loan_value",
        [
            ("L1", END_OF_JANUARY, 2, 100),
            ("L2", IN_FEBRUARY, 60, None),
            ("L3", IN_MARCH, 0, 3),
        ],
        [
            ("Amber", JANUARY, 1, 100, 1, 0),
            ("Amber", FEBRUARY, 2, 100, 1, 1),
            ("Amber", MARCH, 1, 0, 0, 0),
        ],
    ),
    QueryCase(
        analytics.customer_history,
        "event_timestamp income",
        [(at(0), 9), (at(0), 1), (at(1), None), (at(2), None), (at(3), 1)],
        [
            ("C", 1, 1, *[None] * 4, at(0), at(1)),
            ("C", 2, None, *[None] * 4, at(1), at(3)),
            ("C", 3, 1, *[None] * 4, at(3), None),
        ],
    ),
    QueryCase(
        analytics.customers_as_of,
        "load_timestamp income loan_ref",
        [(at(-1), 1, None), (at(0), 2, "L1")],
        [
            (JANUARY, "C", 1, *[None] * 4, 1, 0),
            (date(2025, 1, 1), "C", 2, *[None] * 4, 1, 1),
        ],
    ),
    QueryCase(
        analytics.duplicate_customer_pairs,
        "customer_ref postcode phone_number",
        [
            ("a", "zz1 1zz", "123-4567"),
            ("b", "ZZ11ZZ", "1234560"),
            ("c", "ZZ11ZZ", "1234500"),
            ("short", "ZZ11ZZ", "123456"),
            ("elsewhere", "ZZ2", "1234567"),
        ],
        [("a", "b", "ZZ11ZZ", 1), ("b", "c", "ZZ11ZZ", 1)],
    ),
    QueryCase(
        analytics.linked_customer_groups,
        "customer_ref phone_number",
        [
            ("b", "111 1111"),
            ("c", "1111111"),
            ("c", "2222222"),
            ("a", "2222222"),
            ("a", "0000000"),
            ("d", "0000000"),
        ],
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    ),
    QueryCase(
        analytics.top_borrowers_by_area,
        "customer_ref loan_ref postcode loan_value",
        [
            *((f"C{n:02}", f"L{n}", "zz1", 5) for n in range(11)),
            ("far", "L", "ZZZ1", None),
        ],
        [
            *(("ZZ", n + 1, f"C{n:02}", 1, 5, 55) for n in range(10)),
            ("unknown", 1, "far", 1, 0, 0),
        ],
    ),
    QueryCase(
        analytics.lending_rollup,
        "loan_ref event_timestamp loan_value loan_term",
        [("L1", at(0), 10, 12), ("L1", IN_MARCH, 20, 6), ("L2", IN_MARCH, -4, None)],
        [
            ("month", "Amber", None, JANUARY, 1, 1, 10, 6.0),
            ("month", "Amber", None, MARCH, 1, 1, -4, None),
            ("type", "Amber", None, None, 2, 1, 6, 6.0),
            ("brand", "Amber", None, None, 2, 1, 6, 6.0),
            ("total", None, None, None, 2, 1, 6, 6.0),
        ],
    ),
    QueryCase(
        analytics.application_outcomes,
        "status event_timestamp loan_ref",
        [
            ("Refer", at(0), None),
            ("Pass", at(1), None),
            ("Cancelled", at(1), "L"),
            ("Fail", None, None),
        ],
        [("A", "C", "Amber", "Cancelled", at(0), at(1), at(1), None, 4, 1, 1)],
    ),
    QueryCase(
        analytics.quote_funnel,
        "event_timestamp application_ref status",
        [
            (at(0), "A", "Pass"),
            (END_OF_JANUARY, "A", "Disbursed"),
            (IN_FEBRUARY, None, "Null"),
        ],
        [
            (JANUARY, "Amber", None, 2, 1, 1, 1, 0, 0.5, 0.0),
            (FEBRUARY, "Amber", None, 1, 1, 0, 0, 0, 0.0, None),
        ],
    ),
    QueryCase(
        analytics.decisions_by_check_result,
        "income_check status",
        [(False, "Fail"), (None, "Pass"), (None, "Refer"), (None, "Disbursed")],
        [
            ("Amber", False, None, None, 1, 0, 0, 1, 0.0, 1 / 3),
            ("Amber", None, None, None, 2, 1, 1, 0, 0.5, 2 / 3),
        ],
    ),
    QueryCase(
        quality.previous_loan_integrity,
        "customer_ref loan_ref previous_loan_ref loan_type status event_timestamp",
        [
            ("C", "L1", None, "New", "Disbursed", at(1)),
            ("C", "L2", None, "TopUp", "Cancelled", at(2)),
            ("C", None, "L2", "TopUp", "Pass", at(3)),
            ("C", None, "L9", "New", "Pass", at(3)),
            (None, None, "L1", "TopUp", "Pass", at(3)),
            ("C", None, "L1", "TopUp", "Pass", at(1)),
            ("C", None, "L1", "TopUp", "Pass", at(2)),
            ("C", None, "L1", "TopUp", "Pass", None),
        ],
        [
            ("Q1", "C", None, at(2), "no_reference"),
            ("Q2", "C", "L2", at(3), "not_disbursed"),
            ("Q3", "C", "L9", at(3), "unknown_loan"),
            ("Q4", None, "L1", at(3), "other_customer"),
            ("Q5", "C", "L1", at(1), "not_earlier"),
        ],
    ),
    QueryCase(
        quality.loan_type_audit,
        "loan_ref loan_type event_timestamp",
        [
            ("L1", "New", at(0)),
            ("L2", "TopUp", at(0)),
            ("L3", "New", at(1)),
            ("L4", None, at(2)),
        ],
        [("L2", "C", "TopUp", at(0), 0), ("L3", "C", "New", at(1), 2)],
    ),
    QueryCase(
        quality.check_id_gaps,
        "bills_check_id event_timestamp",
        [(8, at(0)), (9, at(1)), (9, at(2)), (11, at(4)), (11, at(3)), (100, None)],
        [
            ("bills_check_id", 10, 10, at(2), at(3)),
            ("bills_check_id", 12, 99, at(4), None),
        ],
    ),
    QueryCase(
        quality.shared_reference_conflicts,
        "customer_ref income_check_id bills_check_id",
        [("c", 1, 2), ("C", 2, None), (None, 1, None)],
        [
            ("application_ref", "A", 2, "C", "c"),
            ("income_check_id", "1", 2, "Q0", "Q2"),
        ],
    ),
    QueryCase(
        quality.unexpected_values,
        "brand loan_type",
        [("Amber", "top up"), ("Ambér", None), (None, "top up")],
        [
            ("loan_type", "top up", 2, at(0), at(0), "TopUp"),
            ("brand", "Ambér", 1, at(0), at(0), None),
        ],
    ),
    QueryCase(
        analytics.customer_brand_summary,
        "quote_ref brand application_ref loan_ref status event_timestamp",
        [
            ("Q1", "Amber", "A1", "L1", "Disbursed", None),
            ("Q1", "Amber", "A1", "L1", "Disbursed", None),
            ("Q2", "Amber", "A3", None, "Pass", at(1)),
            ("Q3", "Amber", "A2", "L3", "Cancelled", at(1)),
            ("Q3", "Amber", "A2", "L2", "Cancelled", at(1)),
            ("Q4", "amber", None, None, "Null", at(0)),
            ("Q5", None, "A4", "L4", "Disbursed", at(0)),
        ],
        [("C", "Amber", 3, 3, 1, "A3", "L2"), ("C", "amber", 1, 0, 0, None, None)],
    ),
    QueryCase(
        analytics.application_agg_true_series,
        "application_ref loan_ref previous_loan_ref status",
        [
            ("A1", "L1", None, "Disbursed"),
            ("A2", "L2", "L1", "Disbursed"),
            ("A3", None, "L2", "Fail"),
            ("A4", None, "gone", "Fail"),
            ("A5", "L5", "L5", "Disbursed"),
            ("A6", None, None, "Fail"),
        ],
        [
            ("A1", "L1"),
            ("A2", "L1"),
            ("A3", "L1"),
            ("A4", "gone"),
            ("A5", None),
            ("A6", None),
        ],
        compared="application_ref first_loan_ref_in_series",
    ),
    QueryCase(
        plans.application_agg,
        "quote_ref application_ref loan_ref previous_loan_ref event_timestamp",
        [
            ("Q1", "A1", None, "old", at(0)),
            ("Q2", "A1", None, None, at(1)),
            ("Q3", "A1", "L2", "L1", at(2)),
            ("Q4", "A2", "L4", "L3", None),
            ("Q5", "A2", "L5", "L4", at(3)),
            ("Q5", None, None, None, at(3)),
        ],
        [("Q2", None), ("Q3", None), ("Q4", "L4"), ("Q5", "L4"), ("Q5", "L4")],
        compared="quote_ref first_loan_ref_in_series",
    ),
    QueryCase(
        plans.customer_detail,
        "quote_ref customer_ref application_ref loan_ref loan_type status",
        [
            ("Q1", "C", "A2", "L9", "New", "Cancelled"),
            ("Q2", "C", "A1", "L1", "New", "Disbursed"),
            ("Q2", "C", "A1", "L1", "New", "Disbursed"),
            ("Q3", "D", None, None, "New", "Null"),
            ("Q4", None, "A4", "L4", "New", "Disbursed"),
        ],
        [
            ("C", 4, None, "L9", 2),
            ("D", None, None, None, None),
            (None, None, None, None, None),
        ],
        compared=(
            "customer_ref amber_total_new_loans amber_total_topup_loans amber_first_loan_ref "
            "amber_total_applications"
        ),
    ),
    QueryCase(
        quality.daily_volume_anomalies,
        "event_timestamp",
        [
            (at(168 * week),)
            for week, quote_count in enumerate(MONDAY_QUOTES)
            for _ in range(quote_count)
        ],
        [
            *((n, None, None) for n in MONDAY_QUOTES[:8]),
            *[(0, None, None)] * 48,
            (4, 1.5, "high"),
        ],
        compared="quotes usual_quotes finding",
    ),
    QueryCase(
        quality.check_suite,
        "quote_ref customer_ref application_ref",
        [("Q1", "C", "A"), ("Q1", "C", None), ("Q1", None, None), ("q1", None, "Null")],
        [(0, 1, "FAIL"), (1, 0, "PASS"), (2, 2, "FAIL"), (3, 1, "FAIL"), (4, 1, "FAIL")]
        + [(rule_id, None, "ERROR") for rule_id in (5, 6, 7)],
        rules(
            ("stg_loans", "QUOTE_REF", "unique"),
            ("dim_applications", "quote_ref", "unique"),
            ("fact_quote", "customer_ref", "not_null"),
            ("customer_detail", "customer_ref", "not_null"),
            ("application_agg", "quote_ref", "unique"),
            ("fact_quote", "postcode", "unique"),
            ("STG_LOANS", "quote_ref", "unique"),
            ("stg_loans", "quote_ref", None),
        ),
        compared="rule_id failures outcome",
    ),
    QueryCase(
        quality.check_unique_failures,
        "quote_ref income load_timestamp",
        [("Q1", None, at(0)), ("Q1", None, at(1)), ("Q1", 5, at(1)), ("Q1 ", 5, at(1))],
        [(0, "Q1", 3, 2)],
        rules(
            ("stg_loans", "Quote_Ref", "unique"),
            ("stg_loans", "loan_ref", "unique"),
            ("stg_loans", "income", "unique"),
            ("fact_quote", "quote_ref", "unique"),
        ),
    ),
    QueryCase(
        quality.check_not_null_failures,
        "quote_ref postcode income",
        [("Q1", None, None), ("Q1", None, 1), ("Q2", "", 1), ("Q3", "Null", 1)],
        [(0, "Q1"), (0, "Q1"), (1, "Q1")],
        rules(
            ("stg_loans", "postcode", "not_null"),
            ("stg_loans", "INCOME", "not_null"),
            ("stg_loans", "missing", "not_null"),
        ),
        compared="rule_id quote_ref",
    ),
    QueryCase(
        quality.load_audit,
        "",
        [],
        [(at(0), 6, 2, 1, 2, 0, 0, 1), (at(24), 4, 0, 0, 1, 1, 1, 1)],
        {
            "raw_quotes": rows_to_dicts(
                "load_timestamp quote_ref income",
                [
                    *[(at(0), None, None)] * 2,
                    (at(0), None, "1"),
                    *[(at(0), "Q1", None)] * 2,
                    (at(0), "Q2", "1"),
                    (at(24), "Q1", None),
                    (at(24), "Q2", "1"),
                    (at(24), "Q2", "01"),
                    (at(24), "Q3", "1"),
                ],
            )
        },
    ),
    QueryCase(
        quality.column_profile,
        "",
        [],
        [("postcode", 1, 1, 7, 5, 0, 5, "B", 2)]
        + [
            (name, 9, 0, 0, 0, None, None, None, None)
            for name in RAW_FIELDS
            if name != "postcode"
        ],
        {"raw_quotes": [{"postcode": postcode} for postcode in PROFILED_POSTCODES]},
    ),
    QueryCase(
        quality.watermark_losses,
        "quote_ref customer_ref application_ref brand status event_timestamp",
        [("Q1", None, None, None, None, at(1)), ("Q2", None, None, None, None, at(2))],
        [
            ("Q1", at(1), "late", True, 2, at(24)),
            ("Q3", at(2), "tie", False, 1, at(24)),
            ("Q4", None, "no_time", False, 1, at(24)),
        ],
        {
            "raw_quotes": rows_to_dicts(
                "quote_ref income event_time load_timestamp",
                [
                    ("Q1", "5", "01/01/2024 01:00", at(48)),
                    ("Q1", "5", "01/01/2024 01:00", at(24)),
                    ("Q2", None, "01/01/2024 02:00", at(24)),
                    ("Q3", None, "01/01/2024 02:00", at(24)),
                    ("Q4", None, None, at(24)),
                    ("Q5", None, "01/01/2024 02:01", at(24)),
                ],
            )
        },
    ),
]


@pytest.mark.parametrize("dataset", ["empty"])
@pytest.mark.parametrize("query", CASES, ids=lambda case: case.query.__name__)
def test_query_returns_expected_rows(result_of, query, dataset):
    assert_same_rows(result_of(query, dataset), query.expected)
