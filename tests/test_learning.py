"""Test fitted models against brute-force results, and against simple baselines on holdout data."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quotemill.feed import STAGED_SCHEMA
from quotemill.learning import (
    forecast,
    outliers,
    propensity,
    queries,
    regression,
    segments,
)
from quotemill.operators.reshape import create_local_dataframe
from quotemill.plans.sql import DIM_CUSTOMER
from quotemill.sources.dataset import stored_quotes
from tests.made_up import create_arrow_table
from tests.support import DATASETS, assert_same_rows, connect_duckdb, arrow_to_rows

parametrize_datasets = pytest.mark.parametrize("dataset", DATASETS)

TRAINING_CUTOFF = date(2024, 7, 1)
EXAMPLES_SQL = """
SELECT DISTINCT ON (application_ref) application_ref, event_timestamp AS opened_at,
    count(*) FILTER (status = 'Disbursed') OVER (PARTITION BY application_ref) > 0 AS disbursed,
    ifnull(list_sum([income_check, mortgage_check, bills_check]::int[]), 0) AS true_checks
FROM stored_quotes WHERE application_ref IS NOT NULL AND event_timestamp IS NOT NULL
ORDER BY event_timestamp, stored_quotes"""
DAILY_VOLUMES_SQL = """
SELECT brand, event_timestamp::date, count(DISTINCT quote_ref) FROM stored_quotes GROUP BY ALL"""


def create_staged_df(spark, rows: list[dict]):
    keyed_rows = [{"quote_ref": f"Q{i}"} | row for i, row in enumerate(rows)]
    return spark.createDataFrame(
        create_arrow_table(keyed_rows, STAGED_SCHEMA), STAGED_SCHEMA
    )


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.disbursal_propensity])
def test_propensity_scores_every_holdout_application(
    result_of, datasets, query, dataset
):
    holdout_sql = f"SELECT * EXCLUDE true_checks FROM ({EXAMPLES_SQL}) WHERE opened_at >= '{TRAINING_CUTOFF}'"
    result = result_of(query, dataset)
    expected = connect_duckdb(datasets[dataset]).sql(holdout_sql).to_arrow_table()
    assert_same_rows(result.drop_columns("probability"), expected)
    assert all(
        0 <= probability <= 1 for probability in result["probability"].to_pylist()
    )


def test_propensity_generalizes_to_holdout_applications(spark, warehouse, datasets):
    staged_df = stored_quotes(spark, datasets["sample"])
    scored = (
        propensity.learn_and_score(warehouse, staged_df, TRAINING_CUTOFF)
        .toArrow()
        .to_pandas()
    )
    examples = (
        connect_duckdb(datasets["sample"])
        .sql(EXAMPLES_SQL)
        .to_arrow_table()
        .to_pandas()
    )
    holdout = scored.merge(examples[["application_ref", "true_checks"]])
    training_base_rate = examples[
        examples.opened_at < str(TRAINING_CUTOFF)
    ].disbursed.mean()

    auc = area_under_roc(holdout.disbursed, holdout.probability)
    mse = ((holdout.probability - holdout.disbursed) ** 2).mean()
    assert (
        auc > area_under_roc(holdout.disbursed, holdout.true_checks.astype(int)) - 0.03
    )
    assert mse < ((training_base_rate - holdout.disbursed) ** 2).mean()
    metrics = warehouse.read(propensity.QUALITY_TABLE).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=1e-3)
    assert metrics.mean_squared_error == pytest.approx(mse)


def test_holdout_labels_do_not_leak_into_probabilities(spark, warehouse, datasets):
    def predict_probabilities(df):
        return propensity.learn_and_score(warehouse, df, date(2023, 6, 1)).drop(
            "disbursed"
        )

    staged_df = stored_quotes(spark, datasets["awkward"])
    expected = predict_probabilities(staged_df).toArrow()
    is_holdout = F.col("application_ref").isin(expected["application_ref"].to_pylist())
    relabeled_df = staged_df.withColumn(
        "status", F.when(is_holdout, "Fail").otherwise(F.col("status"))
    )
    assert expected.num_rows
    assert_same_rows(predict_probabilities(relabeled_df), expected)


def fit_least_squares(examples: pd.DataFrame, min_examples: int) -> list[tuple]:
    numeric_columns = ["income", "loan_term", "loan_value"]
    examples = (
        examples[["quote_ref", "brand", "loan_type", *numeric_columns]]
        .dropna()
        .drop_duplicates()
    )
    fits = []
    for group, rows in examples[examples[numeric_columns].min(axis=1) > 0].groupby(
        ["brand", "loan_type"]
    ):
        *features, target = np.log(rows[numeric_columns].to_numpy(float)).T
        design = np.column_stack([np.ones(len(rows)), *features])
        weights, _, rank, _ = np.linalg.lstsq(design, target, rcond=1e-9)
        fit = [
            *weights.tolist(),
            float(np.sqrt(np.mean((design @ weights - target) ** 2))),
        ]
        if len(rows) >= min_examples:
            fits.append((*group, len(rows), *(fit if rank == 3 else [None] * 4)))
    return fits


@pytest.mark.parametrize("dataset, fewest_examples", [("sample", 100), ("awkward", 4)])
def test_regression_equals_least_squares(spark, datasets, dataset, fewest_examples):
    staged_df = stored_quotes(spark, datasets[dataset])
    expected = fit_least_squares(staged_df.toArrow().to_pandas(), fewest_examples)
    assert expected
    assert_same_rows(regression.loan_value_fits(staged_df, fewest_examples), expected)


def test_regression_returns_null_weights_when_rank_deficient(spark):
    rows = [
        {
            "brand": brand,
            "loan_type": "New",
            "income": 7 * n,
            "loan_term": term,
            "loan_value": n,
        }
        for n in range(1, 101)
        for brand, term in (("one term", 12), ("term follows income", n * n))
    ]
    expected = [
        (brand, "New", 100, *[None] * 4)
        for brand in ("one term", "term follows income")
    ]
    assert_same_rows(
        regression.loan_value_fits(create_staged_df(spark, rows)), expected
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.customer_segments])
def test_valid_customers_get_one_segment_per_feature_vector(
    result_of, datasets, query, dataset
):
    valid_customers_sql = f"""SELECT customer_ref, income, mortgage, bills FROM {DIM_CUSTOMER}
        WHERE customer_ref IS NOT NULL AND income >= 0 AND mortgage >= 0 AND bills >= 0"""
    result = result_of(query, dataset)
    expected = (
        connect_duckdb(datasets[dataset]).sql(valid_customers_sql).to_arrow_table()
    )
    assert_same_rows(result.drop_columns("segment"), expected)
    assignments = {row[1:] for row in arrow_to_rows(result)}
    assert len(assignments) == len({row[:3] for row in assignments})
    assert {row[3] for row in assignments} <= set(range(5))


@pytest.mark.parametrize("query, dataset", [(queries.customer_segments, "sample")])
def test_segments_converge_with_lower_inertia_than_income_bands(
    result_of, query, dataset
):
    customers = (
        result_of(query, dataset).to_pandas().sort_values(["income", "customer_ref"])
    )
    log_amounts = np.log1p(customers[list(segments.AMOUNT_COLUMNS)].to_numpy(float))
    points = (log_amounts - log_amounts.mean(axis=0)) / log_amounts.std(axis=0)

    def compute_centroids(labels):
        return np.array(
            [points[labels == segment].mean(axis=0) for segment in range(5)]
        )

    def compute_inertia(labels):
        return ((points - compute_centroids(labels)[labels]) ** 2).sum()

    labels = customers.segment.to_numpy()
    nearest = (
        ((points[:, None] - compute_centroids(labels)) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert set(labels) == set(range(5))
    assert (nearest == labels).mean() >= 0.98
    assert compute_inertia(labels) < compute_inertia(
        np.arange(len(points)) * 5 // len(points)
    )


def test_stored_model_segments_new_customers_despite_constant_feature(spark, warehouse):
    schema = "customer_ref string, income int, mortgage int, bills int"
    train_df = create_local_dataframe(
        spark, [("low", 100, 0, 10), ("high", 100_000, 0, 900)], schema
    )
    new_df = create_local_dataframe(
        spark, [("lower", 90, 5, 10), ("higher", 200_000, 0, 800)], schema
    )
    model = warehouse.store(segments.MODEL_TABLE, segments.fit(train_df))
    assignments_df = segments.assign_segments(model, train_df.union(new_df)).select(
        "customer_ref", "segment"
    )
    assert_same_rows(
        assignments_df, [("low", 0), ("lower", 0), ("high", 1), ("higher", 1)]
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.quote_volume_forecast])
def test_forecast_covers_every_day_and_includes_actuals(
    result_of, datasets, query, dataset
):
    actual = {
        row[:2]: row[2]
        for row in connect_duckdb(datasets[dataset]).sql(DAILY_VOLUMES_SQL).fetchall()
    }
    days = [
        (brand, date(2024, 12, day))
        for brand in ("Amber", "Cobalt")
        for day in range(1, 29)
    ]
    result = result_of(query, dataset)
    assert_same_rows(
        result.drop_columns("forecast_quotes"), [(*d, actual.get(d, 0)) for d in days]
    )
    assert all(0 <= volume < np.inf for volume in result["forecast_quotes"].to_pylist())


def test_forecast_tracks_trend_and_ignores_campaigns_without_lookahead(spark):
    start = datetime(2024, 12, 1)

    def simulate_volume(day: int) -> int:
        is_weekend = day % 7 in (0, 6)
        is_campaign = day in (-10, -19)
        return round(
            (120 + day / 7) * (0.5 if is_weekend else 1) * (4 if is_campaign else 1)
        )

    def run_forecast(days: range) -> pd.DataFrame:
        quotes = [
            {"brand": "Amber", "event_timestamp": start + timedelta(day)}
            for day in days
        ]
        rows = [
            quote
            for day, quote in zip(days, quotes)
            for _ in range(simulate_volume(day))
        ]
        forecast_df = forecast.forecast_volumes(
            create_staged_df(spark, rows), start.date(), brands=["Amber"]
        )
        return forecast_df.orderBy("event_day").toArrow().to_pandas()

    result = run_forecast(range(-90, 28))
    assert (result.forecast_quotes - result.actual_quotes).abs().max() < 2
    assert (
        result.forecast_quotes.tolist()
        == run_forecast(range(-90, 0)).forecast_quotes.tolist()
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.unusual_applications])
def test_every_application_is_ranked_by_outlier_score(
    result_of, datasets, query, dataset
):
    result = result_of(query, dataset).sort_by("review_rank")
    applications_sql = "SELECT DISTINCT application_ref FROM stored_quotes WHERE application_ref IS NOT NULL"
    expected = connect_duckdb(datasets[dataset]).sql(applications_sql).to_arrow_table()
    assert_same_rows(result.select(["application_ref"]), expected)
    assert result["review_rank"].to_pylist() == list(range(1, result.num_rows + 1))
    assert result["score"].to_pylist() == sorted(
        result["score"].to_pylist(), reverse=True
    )


def test_injected_outliers_rank_highest_with_expected_reasons(spark):
    rng = Random(1)

    def make_application(ref: str, **overrides) -> dict:
        return {
            "application_ref": ref,
            "customer_ref": f"customer of {ref}",
            "income": rng.choice([25_000, 30_000, 35_000]),
            "loan_value": rng.choice([3000, 4000]),
            "postcode": "ZZ1 1ZZ",
            "event_timestamp": datetime(2024, 5, 1, rng.choice([10, 14])),
        } | overrides

    rows = [
        *(make_application(f"A{i}") for i in range(500)),
        make_application("huge", loan_value=900_000),
        make_application("night", event_timestamp=datetime(2024, 5, 1, 3)),
        make_application("moved"),
        make_application("moved", postcode="ZZ9 9ZZ"),
    ]
    ranked_df = outliers.rank_for_review(create_staged_df(spark, rows)).where(
        "review_rank <= 3"
    )
    reasons = dict(arrow_to_rows(ranked_df.select("application_ref", "reasons")))
    assert "large_loan" in reasons["huge"]
    assert reasons["night"].startswith("opened_at_quiet_hour")
    assert reasons["moved"].startswith("contact_changed_while_applying")
