"""Entry points that run each model on a dataset's stored quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quotemill.learning import forecast, outliers, propensity, regression, segments
from quotemill.sources.dataset import stored_quotes
from quotemill.storage.warehouse import Warehouse


def disbursal_propensity(
    spark: SparkSession, dataset: str, learn_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on applications opened before a date and predict disbursal probability for the rest."""
    staged = stored_quotes(spark, dataset)
    return propensity.learn_and_score(Warehouse.scratch(spark), staged, learn_before)


def loan_value_regression(spark: SparkSession, dataset: str) -> DataFrame:
    """Regress quoted loan value on income and term for each brand and loan type."""
    return regression.loan_value_fits(stored_quotes(spark, dataset))


def customer_segments(spark: SparkSession, dataset: str) -> DataFrame:
    """Cluster customers into five segments and store the model for assigning new customers."""
    return segments.segment_customers(
        Warehouse.scratch(spark), stored_quotes(spark, dataset)
    )


def quote_volume_forecast(
    spark: SparkSession, dataset: str, start: date = date(2024, 12, 1)
) -> DataFrame:
    """Forecast each brand's daily quote volume four weeks ahead, alongside the actuals."""
    return forecast.forecast_volumes(stored_quotes(spark, dataset), start)


def unusual_applications(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank all applications for review by how anomalous their amounts, details and timing are."""
    return outliers.rank_for_review(stored_quotes(spark, dataset))
