"""Logistic regression model of the probability that a new application is disbursed.

The fitted model is a small (feature, weight) table, so it is human-readable and can be applied by
any engine.
"""

import logging
import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import BRANDS, CHECK_RESULTS, DISBURSED, LOAN_TYPES, STAGED_COLUMNS
from quotemill.functions.conditions import any_of, filled, has_status
from quotemill.functions.ordering import earliest
from quotemill.functions.times import time_literal
from quotemill.operators.reshape import create_local_dataframe
from quotemill.storage.scratch import materialize
from quotemill.storage.warehouse import Warehouse

MODEL_TABLE = "learning.disbursal_weights"
QUALITY_TABLE = "learning.disbursal_quality"

_AMOUNT_COLUMNS = ("income", "mortgage", "bills", "loan_value", "loan_term")
_INPUT_COLUMNS = (*_AMOUNT_COLUMNS, "brand", "loan_type", *CHECK_RESULTS)
_ROC_THRESHOLDS = 10_000

_log = logging.getLogger(__name__)


def learn_and_score(
    warehouse: Warehouse, staged: DataFrame, learn_before: date
) -> DataFrame:
    """Train on applications opened before ``learn_before`` and score the rest.

    The model is stored and read back for scoring. Holdout metrics are stored and logged.
    """
    applications = materialize(examples(staged))
    is_training = F.col("opened_at") < time_literal(learn_before)
    model = warehouse.store(MODEL_TABLE, fit(applications.where(is_training)))
    scored = score(model, applications.where(~is_training))
    metrics = warehouse.store(QUALITY_TABLE, quality(scored))
    _log.info(
        "disbursal propensity on held-out applications: %s", metrics.first().asDict()
    )
    return scored.select("application_ref", "opened_at", "disbursed", "probability")


def examples(staged: DataFrame) -> DataFrame:
    """Build one example per application from its earliest row, with a ``disbursed`` label."""
    tiebreakers = [
        c for c in STAGED_COLUMNS if c not in ("application_ref", "event_timestamp")
    ]
    return (
        staged.where(filled("application_ref", "event_timestamp"))
        .groupBy("application_ref")
        .agg(
            earliest("event_timestamp", *tiebreakers).alias("opening"),
            (F.count_if(has_status(DISBURSED)) > 0).alias("disbursed"),
        )
        .select(
            "application_ref",
            F.col("opening.event_timestamp").alias("opened_at"),
            "disbursed",
            *(f"opening.{name}" for name in _INPUT_COLUMNS),
        )
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model weights, falling back to an intercept-only model if either class is missing.

    With so few features, iteratively reweighted least squares (IRLS) converges in a few passes.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if("disbursed")).first()
    weights = {"intercept": math.log((positives + 1) / (total - positives + 1))}
    if 0 < positives < total:
        features = _build_features()
        labelled = train_df.select(
            array_to_vector(F.array(*features.values())).alias("features"),
            F.col("disbursed").cast("double").alias("label"),
        )
        reg_param = max(1e-3, 10 / total)
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=reg_param, tol=1e-2
        )
        model = estimator.fit(labelled)
        weights = {
            "intercept": model.intercept,
            **dict(zip(features, model.coefficients)),
        }
    return create_local_dataframe(
        train_df.sparkSession, weights.items(), "feature string, weight double"
    )


def score(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``probability`` column predicted from the weights in ``model``."""
    terms = {"intercept": F.lit(1), **_build_features()}
    log_odds = sum(
        weight * terms[feature] for feature, weight in model.take(len(terms))
    )
    return df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))


def quality(scored: DataFrame) -> DataFrame:
    """Return one row of metrics, including mean squared error and ROC AUC (10,000 thresholds)."""
    label = F.col("disbursed").cast("double")
    probability = F.col("probability")
    bins = scored.groupBy(F.floor(probability * _ROC_THRESHOLDS).alias("bin")).agg(
        F.sum(label).alias("paid"),
        F.sum(1 - label).alias("unpaid"),
        F.sum((probability - label) ** 2).alias("squared_error"),
    )
    positives = F.col("paid")
    negatives = F.col("unpaid")
    total = F.sum(positives + negatives)
    num_pairs = F.sum(positives) * F.sum(negatives)
    return bins.withColumn(
        "beaten", F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    ).agg(
        F.zeroifnull(total).cast("bigint").alias("examples"),
        (F.sum(positives) / total).alias("disbursed_share"),
        (F.sum("squared_error") / total).alias("mean_squared_error"),
        F.try_divide(F.sum(positives * F.col("beaten")), num_pairs).alias(
            "area_under_roc"
        ),
    )


def _build_features() -> dict[str, Column]:
    """Build non-null feature expressions, encoding missing values through indicator features."""
    amounts = {name: F.greatest(name, F.lit(0)) for name in _AMOUNT_COLUMNS}
    failed_checks = {
        f"failed_{check}": F.col(check).eqNullSafe(False) for check in CHECK_RESULTS
    }
    features = {
        **{f"log_{name}": F.log1p(amount) for name, amount in amounts.items()},
        **{f"no_{name}": amount == 0 for name, amount in amounts.items()},
        **{f"brand_{brand}": F.col("brand").eqNullSafe(brand) for brand in BRANDS},
        **{
            f"type_{loan_type}": F.col("loan_type").eqNullSafe(loan_type)
            for loan_type in LOAN_TYPES
        },
        **{f"passed_{check}": F.col(check).eqNullSafe(True) for check in CHECK_RESULTS},
        **failed_checks,
        "failed_any_check": any_of(failed_checks.values()),
    }
    return {name: feature.cast("double") for name, feature in features.items()}
