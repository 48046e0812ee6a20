"""Daily quote volume forecasting per brand."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.analytics.volumes import count_daily_quotes
from quotemill.feed import BRANDS
from quotemill.functions.times import explode_date_range
from quotemill.operators.reshape import create_local_dataframe
from quotemill.storage.scratch import materialize

# Cap on the weekly trend, as a fraction of the level. Steeper trends are assumed to be transient.
_MAX_TREND = 0.015
# Weighted medians need integer weights, so weights decay from this value to a minimum of 1.
_LATEST_WEEK_WEIGHT = 10_000


def forecast_volumes(
    staged: DataFrame,
    start: date,
    weeks: int = 4,
    brands: Sequence[str] = BRANDS,
    level_half_life: float = 2,
    shape_half_life: float = 13,
) -> DataFrame:
    """Return forecast and actual daily volumes from ``start`` onward, trained on all earlier days.

    Each forecast is the weekday's seasonal factor times the weekly level, extrapolated along its
    trend. Historical weights decay exponentially, halving every ``level_half_life`` weeks for the
    level and every ``shape_half_life`` weeks for the factors and trend. Factors and weekly levels
    are medians, so campaign spikes do not inflate them. Brands with too little volume to estimate
    a level fall back to the weighted mean for the weekday.
    """
    quotes = F.col("quotes")
    week = F.col("week")
    level = F.col("level")

    def decay_weight(half_life: float) -> Column:
        return F.when(week < 0, F.pow(2, week / half_life))

    def weighted_median(value: Column, partition_col: str) -> Column:
        frequency = F.zeroifnull(
            F.floor(_LATEST_WEEK_WEIGHT * decay_weight(shape_half_life)) + 1
        )
        return F.percentile(value, 0.5, frequency).over(
            Window.partitionBy("brand", partition_col)
        )

    def weighted_mean(value: Column, half_life: float, *partition_cols: str) -> Column:
        weights = F.when(value.isNotNull(), decay_weight(half_life))
        window = Window.partitionBy("brand", *partition_cols)
        return F.try_divide(
            F.sum(weights * value).over(window), F.sum(weights).over(window)
        )

    def covariance_with_week(value: Column) -> Column:
        terms = (F.when(level > 0, term) for term in (value * week, value, week))
        mean_product, mean_value, mean_week = (
            weighted_mean(term, shape_half_life) for term in terms
        )
        return mean_product - mean_value * mean_week

    recent_level = F.col("recent_level")
    max_slope = _MAX_TREND * recent_level
    trend = F.greatest(-max_slope, F.least(max_slope, F.zeroifnull("slope")))
    projected_level = recent_level + trend * (week - F.col("recent_week"))
    forecast = F.when(recent_level > 0, F.col("factor") * projected_level)
    summary_stats = {
        "recent_level": weighted_mean(level, level_half_life),
        "recent_week": weighted_mean(week, level_half_life),
        "slope": F.try_divide(covariance_with_week(level), covariance_with_week(week)),
        "plain_mean": weighted_mean(quotes, level_half_life, "weekday"),
    }
    return (
        _build_daily_series(staged, start, weeks, brands)
        .withColumn("typical", weighted_median(quotes, "week"))
        .withColumn(
            "factor", weighted_median(F.try_divide(quotes, "typical"), "weekday")
        )
        .withColumn("level", weighted_median(F.try_divide(quotes, "factor"), "week"))
        .withColumns(summary_stats)
        .where(week >= 0)
        .select(
            "brand",
            "event_day",
            quotes.alias("actual_quotes"),
            F.greatest(F.coalesce(forecast, "plain_mean"), F.lit(0)).alias(
                "forecast_quotes"
            ),
        )
    )


def _build_daily_series(
    staged: DataFrame, start: date, weeks: int, brands: Sequence[str]
) -> DataFrame:
    """Build zero-filled daily counts per brand for its history (negative weeks) and the horizon."""
    volumes = materialize(count_daily_quotes(staged, brands))
    first_days = volumes.groupBy("brand").agg(F.min("event_day").alias("first_day"))
    brands_df = create_local_dataframe(
        staged.sparkSession, [(brand,) for brand in brands], "brand string"
    )
    bounds = F.least("first_day", F.lit(start)), F.lit(
        start + timedelta(weeks=weeks, days=-1)
    )
    date_spine = brands_df.join(first_days, "brand", "left").withColumn(
        "event_day", explode_date_range(*bounds)
    )
    offset = F.date_diff("event_day", F.lit(start))
    date_spine = date_spine.withColumns(
        {"week": F.floor(offset / 7), "weekday": F.pmod(offset, 7)}
    )
    # Repartition by brand so that all downstream windows share a single shuffle.
    return (
        date_spine.join(volumes, ["brand", "event_day"], "left")
        .fillna(0)
        .repartition("brand")
    )
