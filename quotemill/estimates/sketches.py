"""Approximate distinct counts, quantiles and frequent values of the staged quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.conditions import filled
from quotemill.functions.times import month_start
from quotemill.operators.joins import semi_join
from quotemill.storage.table import Table
from quotemill.storage.warehouse import Warehouse

DAILY_SKETCHES = "summaries.daily_customers"

# HyperLogLog with 2^14 registers: at most 16 kB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

_BRAND_DAY_KEYS = ["brand", "event_day"]


def distinct_counts(staged: DataFrame) -> DataFrame:
    """Estimate distinct customers and applications per brand and month, per brand and overall.

    The rollup merges the monthly sketches, so the input is scanned and sketched only once.
    """
    return (
        staged.where(filled("brand", "event_timestamp"))
        .groupBy("brand", month_start("event_timestamp").alias("event_month"))
        .agg(
            F.count("*").alias("row_count"),
            _sketch_agg("customer_ref").alias("customers"),
            _sketch_agg("application_ref").alias("applications"),
        )
        .rollup("brand", "event_month")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
            F.hll_sketch_estimate(F.hll_union_agg("applications")).alias(
                "applications"
            ),
        )
    )


def active_customers(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Merge the quotes into the stored daily sketches and return ``estimate_rolling_customers``."""
    table = warehouse.table(DAILY_SKETCHES)
    update_daily_sketches(table, staged)
    return estimate_rolling_customers(table.read())


def update_daily_sketches(table: Table, staged: DataFrame) -> None:
    """Merge quotes into the stored sketch for each brand and day. The merge is idempotent."""
    sketches = (
        staged.where(filled("customer_ref", "brand", "event_timestamp"))
        .groupBy(F.to_date("event_timestamp").alias("event_day"), "brand")
        .agg(_sketch_agg("customer_ref").alias("customers"))
    )
    if table.exists():
        combined_sketches = sketches.unionByName(
            semi_join(table.read(), sketches, _BRAND_DAY_KEYS)
        )
        sketches = combined_sketches.groupBy(*_BRAND_DAY_KEYS).agg(
            F.hll_union_agg("customers").alias("customers")
        )
    table.upsert(sketches, _BRAND_DAY_KEYS)


def estimate_rolling_customers(
    sketches: DataFrame, spans_in_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate rolling distinct customers per brand and day using only the daily sketches."""
    day_window = Window.partitionBy("brand").orderBy(F.unix_date("event_day"))

    def estimate_customers(days: int) -> Column:
        merged_sketch = F.hll_union_agg("customers").over(
            day_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"customers_{days}d")

    return sketches.select(*_BRAND_DAY_KEYS, *map(estimate_customers, spans_in_days))


def value_quantiles(
    staged: DataFrame,
    fields: Sequence[str] = ("loan_value", "income"),
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of each field per brand and loan type, without interpolation."""
    fractions = [percent / 100 for percent in percents]
    pct = F.get(F.lit(list(percents)), "position")
    return (
        staged.unpivot(["brand", "loan_type"], list(fields), "field_name", "value")
        .where(filled("value"))
        .groupBy("brand", "loan_type", "field_name")
        .agg(
            F.count("*").alias("value_count"),
            F.approx_percentile("value", fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", F.posexplode("estimates").alias("position", "estimate"))
        .select(
            "brand",
            "loan_type",
            "field_name",
            pct.alias("pct"),
            "value_count",
            "estimate",
        )
    )


def frequent_values(
    staged: DataFrame,
    fields: Sequence[str] = (
        "customer_ref",
        "application_ref",
        "phone_number",
        "postcode",
    ),
    share: float = 0.001,
) -> DataFrame:
    """Find the values that account for at least ``share`` of a field's non-null rows.

    The first pass keeps 2 / share counters per field, which guarantees no false negatives. The
    second counts only those candidates, so the long tail of rare values is never shuffled.
    """
    candidates = (
        staged.freqItems(list(fields), share / 2)
        .toDF(*fields)
        .unpivot([], list(fields), "field_name", "values")
        .select("field_name", F.explode("values").alias("key_value"))
        .withColumn("candidate", F.col("key_value"))
    )
    estimated_rows = F.col("estimated_rows")
    non_null_rows = F.col("filled_rows")
    return (
        staged.unpivot([], list(fields), "field_name", "key_value")
        .where(filled("key_value"))
        .join(F.broadcast(candidates), ["field_name", "key_value"], "left")
        .groupBy("field_name", F.col("candidate").alias("key_value"))
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "filled_rows", F.sum(estimated_rows).over(Window.partitionBy("field_name"))
        )
        .where(filled("key_value") & (estimated_rows / non_null_rows >= share))
        .select("field_name", "key_value", non_null_rows, estimated_rows)
    )


def _sketch_agg(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.when(filled(column), F.xxhash64(column)), _REGISTER_BITS)
