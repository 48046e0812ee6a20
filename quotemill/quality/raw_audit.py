"""Audits of the raw table: row counts per load, freshness and column profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.feed import NULL_MARKER, RAW_FIELDS
from quotemill.functions.casts import parse_day_first_timestamp
from quotemill.functions.conditions import filled
from quotemill.functions.text import null_if
from quotemill.functions.times import explode_date_range
from quotemill.operators.reshape import create_local_dataframe

_LOAD_COLUMN = "load_timestamp"


def audit_loads(raw: DataFrame) -> DataFrame:
    """Break each load down into empty rows, null-key rows, and new, resent and changed quotes.

    A quote is new or changed in exactly the loads in which one of its records first appears, so
    three aggregations are enough and loads need not be compared with each other.
    """

    def count_first_seen_quotes(keys: tuple[str, ...], alias: str) -> DataFrame:
        first_seen_df = (
            raw.where(filled("quote_ref"))
            .groupBy(*keys)
            .agg(F.min(_LOAD_COLUMN).alias(_LOAD_COLUMN))
        )
        return first_seen_df.groupBy(_LOAD_COLUMN).agg(
            F.count_distinct("quote_ref").alias(alias)
        )

    is_empty_row = F.coalesce(*RAW_FIELDS).isNull()
    quotes, new_quotes, new_or_changed = map(
        F.col, ("quotes", "new_quotes", "new_or_changed")
    )
    return (
        raw.groupBy(_LOAD_COLUMN)
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(is_empty_row).alias("empty_rows"),
            F.count_if(F.isnull("quote_ref") & ~is_empty_row).alias("keyless_rows"),
            F.count("quote_ref").alias("keyed_rows"),
            F.count_distinct("quote_ref").alias("quotes"),
        )
        .join(
            count_first_seen_quotes(("quote_ref",), "new_quotes"), _LOAD_COLUMN, "left"
        )
        .join(
            count_first_seen_quotes(RAW_FIELDS, "new_or_changed"), _LOAD_COLUMN, "left"
        )
        .fillna(0)
        .select(
            _LOAD_COLUMN,
            "total_rows",
            "empty_rows",
            "keyless_rows",
            new_quotes,
            (quotes - new_or_changed).alias("resent_quotes"),
            (new_or_changed - new_quotes).alias("changed_quotes"),
            (F.col("keyed_rows") - quotes).alias("surplus_rows"),
        )
    )


def daily_freshness(raw: DataFrame) -> DataFrame:
    """Classify each day from the first load to the last as 'fresh', 'stale' or 'missing'.

    A day is stale if its loads do not advance the latest event time, as when an upstream export
    has stopped and the old file is reloaded. Events dated after their load are counted as
    ``future_rows`` and ignored for freshness. The unpartitioned window sees only one row per day.
    """
    event_time = F.col("event_timestamp")
    latest_event = F.col("newest_event")
    keyed_event_time = F.when(
        filled("quote_ref"), parse_day_first_timestamp(F.col("event_time"))
    )
    daily_loads_df = (
        raw.withColumn("event_timestamp", keyed_event_time)
        .groupBy(F.to_date(_LOAD_COLUMN).alias("load_day"))
        .agg(
            F.count_distinct(_LOAD_COLUMN).alias("loads"),
            F.count("quote_ref").alias("keyed_rows"),
            F.count_if(event_time > F.col(_LOAD_COLUMN)).alias("future_rows"),
            F.max(F.when(event_time <= F.col(_LOAD_COLUMN), event_time)).alias(
                "newest_event"
            ),
        )
    )
    calendar_df = daily_loads_df.agg(
        explode_date_range(F.min("load_day"), F.max("load_day")).alias("load_day")
    )
    prior_days_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    finding = (
        F.when(F.isnull("loads"), "missing")
        .when(
            latest_event.isNull()
            | (latest_event <= F.max(latest_event).over(prior_days_window)),
            "stale",
        )
        .otherwise("fresh")
    )
    return (
        calendar_df.join(daily_loads_df, "load_day", "left")
        .withColumn("finding", finding)
        .fillna(0)
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each feed field: nulls, null markers, cardinality, value lengths and mode."""
    cells_df = raw.select(F.posexplode(F.array(*RAW_FIELDS)).alias("field_no", "text"))
    # Zero-count placeholders give every field an output row even if the table is empty.
    placeholders_df = create_local_dataframe(
        raw.sparkSession,
        [(field_no, None, 0) for field_no in range(len(RAW_FIELDS))],
        "field_no int, text string, count bigint",
    )
    frequencies_df = (
        cells_df.groupBy("field_no", "text").count().unionByName(placeholders_df)
    )

    text, count = F.col("text"), F.col("count")
    value = null_if(text, NULL_MARKER)
    mode = F.min(
        F.when(value.isNotNull(), F.struct(-count, value.alias("value"), count))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    profile_df = frequencies_df.groupBy("field_no").agg(
        F.get(F.lit(list(RAW_FIELDS)), "field_no").alias("field_name"),
        count_rows_where(text.isNull()).alias("null_rows"),
        count_rows_where(text == NULL_MARKER).alias("marker_rows"),
        count_rows_where(value.isNotNull()).alias("value_rows"),
        F.count(value).alias("distinct_values"),
        F.min(F.length(value)).alias("min_length"),
        F.max(F.length(value)).alias("max_length"),
        mode["value"].alias("top_value"),
        mode["count"].alias("top_rows"),
    )
    return profile_df.drop("field_no")
