"""K-means customer segmentation by income, mortgage and bills.

The features are the standardized ln(1 + x) of each amount. The fitted model is a table with one
row per segment: its ``centre``, and the ``means`` and ``deviations`` used for standardization.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.models import structured
from quotemill.operators.reshape import create_local_dataframe
from quotemill.storage.scratch import materialize
from quotemill.storage.warehouse import Warehouse

MODEL_TABLE = "learning.customer_segments"
AMOUNT_COLUMNS = ("income", "mortgage", "bills")

_MODEL_SCHEMA = (
    "segment int, centre array<double>, means array<double>, deviations array<double>"
)


def segment_customers(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Fit and store the model, then assign a ``segment`` to each customer with valid amounts."""
    valid_customers = materialize(filter_valid_customers(structured.customers(staged)))
    return assign_segments(
        warehouse.store(MODEL_TABLE, fit(valid_customers)), valid_customers
    )


def filter_valid_customers(customers: DataFrame) -> DataFrame:
    """Keep customers with a ``customer_ref`` and all three amounts present and non-negative."""
    is_valid = filled("customer_ref", *AMOUNT_COLUMNS) & (F.least(*AMOUNT_COLUMNS) >= 0)
    return customers.where(is_valid).select("customer_ref", *AMOUNT_COLUMNS)


def fit(customers: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Fit the k-means model, grouping customers with identical amounts into one weighted point."""
    log_amounts = [F.log1p(amount) for amount in AMOUNT_COLUMNS]
    stddev_exprs = (
        F.when(F.min(x) < F.max(x), F.stddev_pop(x)).otherwise(0) for x in log_amounts
    )
    means, stddevs = customers.agg(
        F.array(*map(F.avg, log_amounts)), F.array(*stddev_exprs)
    ).first()
    centroids = []
    if None not in means:
        features = array_to_vector(F.array(*_standardize_features(means, stddevs)))
        points = (
            customers.groupBy(*AMOUNT_COLUMNS).count().withColumn("features", features)
        )
        # The default solver fails if there are fewer distinct points than segments.
        estimator = KMeans(
            k=num_segments,
            weightCol="count",
            solver="row",
            maxIter=100,
            tol=2e-3,
            seed=seed,
        )
        centroids = sorted(
            centroid.tolist() for centroid in estimator.fit(points).clusterCenters()
        )
    rows = [
        (segment, centroid, means, stddevs)
        for segment, centroid in enumerate(centroids)
    ]
    return create_local_dataframe(customers.sparkSession, rows, _MODEL_SCHEMA)


def assign_segments(model: DataFrame, customers: DataFrame) -> DataFrame:
    """Assign each new or existing customer to the ``segment`` with the nearest centroid."""
    candidates = []
    for segment, centroid, means, stddevs in model.collect():
        distance = sum(
            (x - c) ** 2
            for x, c in zip(_standardize_features(means, stddevs), centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment).alias("segment"))
        )
    nearest = (
        F.array_min(F.array(*candidates))["segment"]
        if candidates
        else F.lit(None).cast("int")
    )
    return customers.withColumn("segment", nearest)


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (F.log1p(amount) - mean) / stddev if stddev else F.lit(0.0)
        for amount, mean, stddev in zip(AMOUNT_COLUMNS, means, stddevs)
    ]
