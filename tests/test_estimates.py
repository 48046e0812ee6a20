"""Test that each estimate is within its stated error bound of the exact, brute-force result."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotemill.estimates import known_quotes, queries, sketches
from quotemill.sources.dataset import stored_quotes
from tests.by_hand import read_table_rows
from tests.support import DATASETS, assert_same_rows, arrow_to_rows

parametrize_datasets = pytest.mark.parametrize("dataset", DATASETS)


def rows_with(dataset: str, *non_null_columns: str) -> list[dict]:
    rows = read_table_rows(dataset, "stored_quotes")
    return [
        row
        for row in rows
        if all(row[column] is not None for column in non_null_columns)
    ]


def is_within_tolerance(estimate: int, values: set) -> bool:
    exact = len(values - {None})
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_distinct_counts])
def test_distinct_counts(result_of, datasets, query, dataset):
    groups = defaultdict(list)
    for row in rows_with(datasets[dataset], "brand", "event_timestamp"):
        month = row["event_timestamp"].date().replace(day=1)
        for group in ((row["brand"], month), (row["brand"], None), (None, None)):
            groups[group].append(row)
    result = arrow_to_rows(result_of(query, dataset))
    assert Counter(row[:2] for row in result) == Counter(groups.keys())
    for brand, month, row_count, customer_count, application_count in result:
        rows = groups[brand, month]
        assert row_count == len(rows)
        assert is_within_tolerance(
            customer_count, {row["customer_ref"] for row in rows}
        )
        assert is_within_tolerance(
            application_count, {row["application_ref"] for row in rows}
        )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_rolling_customers])
def test_rolling_customers(result_of, datasets, query, dataset):
    active_customers = defaultdict(set)
    for row in rows_with(datasets[dataset], "customer_ref", "brand", "event_timestamp"):
        active_customers[row["brand"], row["event_timestamp"].date()].add(
            row["customer_ref"]
        )
    result = arrow_to_rows(result_of(query, dataset))
    assert Counter(row[:2] for row in result) == Counter(active_customers.keys())
    for brand, day, *estimates in result:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            daily_sets = (
                active_customers[brand, day - timedelta(lag)]
                for lag in range(window_days)
            )
            assert is_within_tolerance(estimate, set().union(*daily_sets))


def test_incremental_sketches_match_full_recompute(spark, warehouse, datasets):
    staged_df = stored_quotes(spark, datasets["awkward"])
    sketches.active_customers(warehouse, staged_df.where("quote_ref < 'Q3'"))
    incremental_df = sketches.active_customers(
        warehouse, staged_df.where("quote_ref >= 'Q2'")
    )
    recomputed_df = queries.approx_rolling_customers(spark, datasets["awkward"])
    assert_same_rows(incremental_df, recomputed_df.toArrow())


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_value_quantiles])
def test_value_quantiles(result_of, datasets, query, dataset):
    groups = defaultdict(list)
    for field in ("loan_value", "income"):
        for row in rows_with(datasets[dataset], field):
            groups[row["brand"], row["loan_type"], field].append(row[field])
    result = arrow_to_rows(result_of(query, dataset))
    expected_keys = [(*group, pct) for group in groups for pct in (1, 25, 50, 75, 99)]
    assert Counter(row[:4] for row in result) == Counter(expected_keys)
    for *group, pct, count, estimate in result:
        values = groups[tuple(group)]
        assert count == len(values) and estimate in values
        assert sum(value < estimate for value in values) <= (pct + 0.5) * count / 100
        assert sum(value <= estimate for value in values) >= (pct - 0.5) * count / 100


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_frequent_keys])
def test_frequent_keys(result_of, datasets, query, dataset):
    expected = []
    for field in ("customer_ref", "application_ref", "phone_number", "postcode"):
        counts = Counter(row[field] for row in rows_with(datasets[dataset], field))
        total = counts.total()
        expected += [
            (field, key, total, n) for key, n in counts.items() if 1000 * n >= total
        ]
    assert_same_rows(result_of(query, dataset), expected)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.approx_known_quotes])
def test_known_quotes(result_of, datasets, query, dataset):
    stored_refs = {row["quote_ref"] for row in rows_with(datasets[dataset])}
    raw_counts = Counter(
        row["quote_ref"] for row in read_table_rows(datasets[dataset], "raw_quotes")
    )
    del raw_counts[None]
    result = arrow_to_rows(result_of(query, dataset))
    assert sorted(row[:2] for row in result) == sorted(raw_counts.items())
    assert all(might_contain for ref, _, might_contain in result if ref in stored_refs)
    false_positive_flags = [
        might_contain for ref, _, might_contain in result if ref not in stored_refs
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_quote_bloom_filter_uses_under_four_bytes_per_row(spark, warehouse):
    staged_df = spark.range(300_000).select(
        F.format_string("Q%d", "id").alias("quote_ref")
    )
    bloom_table = warehouse.table(known_quotes.SUMMARY_TABLE)
    known_quotes.write_quote_bloom_filter(bloom_table, staged_df)
    files_df = (
        bloom_table.read()
        .select("_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    assert sum(size for _, size in arrow_to_rows(files_df)) < 4 * 300_000
