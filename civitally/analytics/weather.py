"""Weather enrichment, correlation and regression for complaints.

All types use the same set of days, so the weather moments are computed once. Each type is then
aggregated only over the days on which it occurs, since zero-count days add nothing to its sums.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from civitally.functions.clock import weekday
from civitally.functions.numbers import to_decimal, is_finite, squared, sum_columns
from civitally.models.marts import daily_counts
from civitally.operators.asof import asof_join
from civitally.storage.scratch import materialize

MAX_READING_AGE_MINUTES = 180

# Relative tolerance below which variation in daily means is treated as floating-point noise.
_EPSILON = 1e-12


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and average the finite temperature and rainfall values per day."""
    means = (
        avg(when(is_finite(col(name)), col(name))).alias(f"mean_{name}")
        for name in ("temperature_c", "rain_mm")
    )
    day = col("observed_at").cast("date").alias("complaint_day")
    return readings.dropDuplicates(["reading_id"]).groupBy(day).agg(*means)


def join_counts_with_weather(staged: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join daily complaint counts per type with that day's weather."""
    counts = daily_counts(staged)
    joined = counts.join(aggregate_daily_weather(readings), "complaint_day", "left")
    return joined.select(*counts.columns, "mean_temperature_c", "mean_rain_mm")


def with_latest_reading(complaints: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each complaint to the latest reading from any station, at most three hours old."""
    return asof_join(
        complaints,
        "created_date",
        readings,
        "observed_at",
        "reading_id",
        MAX_READING_AGE_MINUTES,
    )


@dataclass(frozen=True)
class _Moments:
    """Centred sums over the days that have weather data and at least one complaint of any type.

    ``products`` is the feature cross-product matrix. ``types`` has each type's ``total``, the sum
    of squared deviations of its daily counts (``variation``), and one column per feature holding
    the cross-product of that feature with the counts.
    """

    days: int
    means: np.ndarray
    products: np.ndarray
    types: DataFrame


def _compute_moments(
    staged: DataFrame, readings: DataFrame, features: Sequence[str]
) -> _Moments:
    counts = materialize(daily_counts(staged))
    weather = aggregate_daily_weather(readings).select(
        "complaint_day",
        col("mean_temperature_c").alias("temperature"),
        col("mean_rain_mm").alias("rain"),
        weekday("complaint_day").isin(0, 6).cast("double").alias("weekend"),
    )
    daily_features = weather.dropna().join(
        counts.select("complaint_day").distinct(), "complaint_day"
    )
    day_count, means, covariances = daily_features.agg(
        F.count("*"),
        array(*map(avg, features)),
        array(*(array(*(covar_pop(a, b) for b in features)) for a in features)),
    ).first()
    means, covariances = (
        np.nan_to_num(np.array(x, dtype=float)) for x in (means, covariances)
    )

    count = when(col(features[0]).isNotNull(), col("complaint_count")).otherwise(0)
    total = F.sum(count)
    scaled_variance = (
        F.sum(squared(to_decimal(count))) * day_count - squared(to_decimal(total))
    ).cast("double")
    cross_products = (
        coalesce(F.sum(count * (col(name) - float(mean))), lit(0.0)).alias(name)
        for name, mean in zip(features, means)
    )
    type_stats = (
        counts.join(daily_features, "complaint_day", "left")
        .groupBy("complaint_type")
        .agg(
            total.alias("total"),
            (scaled_variance / max(day_count, 1)).alias("variation"),
            *cross_products,
        )
    )
    return _Moments(day_count, means, covariances * day_count, type_stats)


def compute_weather_correlations(staged: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each type's daily count with temperature and with rain.

    The correlation is null where either series is constant.
    """
    features = ("temperature", "rain")
    moments = _compute_moments(staged, readings, features)

    def correlation(index: int, name: str) -> Column:
        sum_squares = float(moments.products[index, index])
        has_variance = bool(
            sum_squares > moments.days * (_EPSILON * moments.means[index]) ** 2
        )
        coefficient = try_divide(name, sqrt(col("variation") * sum_squares))
        return when(lit(has_variance), coefficient).alias(f"{name}_corr")

    return moments.types.select(
        "complaint_type",
        lit(moments.days).cast("bigint").alias("days"),
        *(correlation(index, name) for index, name in enumerate(features)),
    )


def estimate_weather_effects(
    staged: DataFrame, readings: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression of each type's daily count on temperature, rain and a weekend flag.

    All types share one design matrix, so one 3-by-3 inverse solves every regression.
    """
    features = ("temperature", "rain", "weekend")
    moments = _compute_moments(staged, readings, features)
    inverse = np.linalg.inv(moments.products + penalty * np.eye(len(features)))

    def dot(weights: np.ndarray, columns: Sequence[str]) -> Column:
        return sum_columns(
            col(name) * float(weight) for name, weight in zip(columns, weights)
        )

    effect_cols = [f"{name}_effect" for name in features]
    fitted = moments.types.filter(lit(moments.days > 0)).withColumns(
        {
            effect: dot(weights, features)
            for effect, weights in zip(effect_cols, inverse)
        }
    )
    explained_variation = sum_columns(
        col(effect) * (col(name) + col(effect) * penalty)
        for name, effect in zip(features, effect_cols)
    )
    squared_error = greatest(col("variation") - explained_variation, lit(0.0))
    return fitted.select(
        "complaint_type",
        lit(moments.days).cast("bigint").alias("days"),
        (col("total") / moments.days - dot(moments.means, effect_cols)).alias(
            "intercept"
        ),
        *effect_cols,
        sqrt(squared_error / moments.days).alias("rmse"),
    )
