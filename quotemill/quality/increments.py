"""Audits that measure the known limitations of the incremental models, to show when to act."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.feed import STAGED_FIELDS
from quotemill.functions.conditions import filled
from quotemill.functions.times import time_literal
from quotemill.models.catalog import MODELS, Model
from quotemill.models.staging import stage
from quotemill.operators.compare import compare_row_counts
from quotemill.operators.incremental import high_water_mark
from quotemill.operators.joins import lookup, semi_join, anti_join
from quotemill.operators.reshape import union_all
from quotemill.storage.scratch import materialize

# (structured table, foreign key column, referenced table that must contain every key value).
RELATIONSHIPS = (
    ("dim_applications", "quote_ref", "fact_quote"),
    ("fact_quote", "customer_ref", "dim_customer"),
    ("dim_customer", "customer_ref", "fact_quote"),
)


def rows_behind_mark(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Find late rows and corrections in ``raw`` that staging's event-time watermark drops.

    Returns one row per quote and event time. Rows already in staging are not counted as lost.
    """
    event_time = F.col("event_timestamp")
    watermark = time_literal(high_water_mark(stored, "event_timestamp"))
    record = F.struct(*STAGED_FIELDS).alias("record")
    dropped_df = materialize(
        stage(raw).where(~(event_time > watermark).eqNullSafe(True))
    )
    existing_df = materialize(
        semi_join(stored, dropped_df, ["quote_ref"]).select("quote_ref", record)
    )
    lost_df = (
        anti_join(dropped_df.select("*", record), existing_df, ["quote_ref", "record"])
        .groupBy("quote_ref", event_time)
        .agg(
            F.count("*").alias("lost_rows"), F.min("load_timestamp").alias("first_load")
        )
    )
    reason = (
        F.when(event_time.isNull(), "no_time")
        .when(event_time == watermark, "tie")
        .otherwise("late")
    )
    return lookup(
        lost_df, existing_df.groupBy("quote_ref").count(), ["quote_ref"]
    ).select(
        "quote_ref",
        event_time,
        reason.alias("reason"),
        F.isnotnull("count").alias("known_quote"),
        "lost_rows",
        "first_load",
    )


def drift(kept: Mapping[str, DataFrame], staged: DataFrame) -> DataFrame:
    """Return the keys on which the incremental tables in ``kept`` differ from a full rebuild."""
    return union_all(
        _compute_model_drift(MODELS[name], df, staged) for name, df in kept.items()
    )


def relationships(kept: Mapping[str, DataFrame]) -> DataFrame:
    """Check referential integrity, returning orphan counts and PASS or FAIL per relationship.

    Each structured table has its own watermark, so the tables can get out of sync. The reports
    join them and would silently drop orphaned keys.
    """

    def check_relationship(model_name: str, key: str, related_model: str) -> DataFrame:
        key_counts_df = kept[model_name].where(filled(key)).groupBy(key).count()
        related_keys_df = (
            kept[related_model]
            .select(key)
            .distinct()
            .withColumn("is_known", F.lit(True))
        )
        is_orphan = F.isnull("is_known")
        return key_counts_df.join(related_keys_df, key, "left").agg(
            F.lit(model_name).alias("model_name"),
            F.lit(key).alias("field_name"),
            F.lit(related_model).alias("related_model"),
            F.count("*").alias("checked_keys"),
            F.count_if(is_orphan).alias("orphaned_keys"),
            F.zeroifnull(F.sum(F.when(is_orphan, F.col("count")))).alias(
                "orphaned_rows"
            ),
            F.min(F.when(is_orphan, F.col(key))).alias("example"),
            F.when(F.bool_or(is_orphan), "FAIL").otherwise("PASS").alias("outcome"),
        )

    return union_all(
        check_relationship(*relationship) for relationship in RELATIONSHIPS
    )


def _compute_model_drift(model: Model, kept: DataFrame, staged: DataFrame) -> DataFrame:
    incremental_rows = F.sum("left_copies")
    rebuilt_rows = F.sum("right_copies")
    finding = (
        F.when(incremental_rows == 0, "missing")
        .when(rebuilt_rows == 0, "stale")
        .when(F.bool_or(F.col("left_copies") != F.col("right_copies")), "different")
    )
    return (
        compare_row_counts(kept, model.build(staged))
        .groupBy(F.col(model.key).alias("key_value"))
        .agg(
            finding.alias("finding"),
            incremental_rows.alias("incremental_rows"),
            rebuilt_rows.alias("rebuilt_rows"),
        )
        .where(F.isnotnull("finding"))
        .select(F.lit(model.name).alias("model_name"), "*")
    )
