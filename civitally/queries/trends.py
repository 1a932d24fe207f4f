"""Queries on complaint trends over time and their relationship to the weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civitally.analytics import forecast, patterns, sketches, volume, weather
from civitally.functions.clock import Days
from civitally.models.staging import stage
from civitally.queries import defaults
from civitally.schemas import KEY
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import KEYED_TABLE, PARTITIONED_TABLE


def _read_staged_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(read_dataset(spark, data_dir, KEYED_TABLE))


def _read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "weather_readings")


def daily_top_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent types for each day."""
    return volume.top_types_per_day(_read_staged_complaints(spark, data_dir))


def dashboard_counts(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Return current-day and seven-day counts and week-over-week change, per type and overall."""
    return volume.build_dashboard(
        stage(read_dataset(spark, data_dir, PARTITIONED_TABLE)), as_of
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each type's distribution by weekday and hour."""
    return volume.build_weekly_profile(_read_staged_complaints(spark, data_dir))


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, days: Days = defaults.MONITORED_DAYS
) -> DataFrame:
    """Detect spikes and drops in each type's daily volume relative to the previous four weeks."""
    return volume.detect_volume_anomalies(
        _read_staged_complaints(spark, data_dir), days
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, training: Days = defaults.TRAINING_DAYS
) -> DataFrame:
    """Return a four-week forecast of daily complaints per type, alongside the actual counts."""
    return forecast.forecast_volume(_read_staged_complaints(spark, data_dir), training)


def unusual_pattern_detection(
    spark: SparkSession, data_dir: str, as_of: date = defaults.AS_OF
) -> DataFrame:
    """Find last week's complaints with a historically unusual type, descriptor, hour or location."""
    return patterns.find_unusual_complaints(
        read_dataset(spark, data_dir, PARTITIONED_TABLE), as_of
    )


def approx_load_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of load lag in minutes for each type."""
    loaded_df = read_dataset(spark, data_dir, PARTITIONED_TABLE)
    return sketches.compute_load_lag_quantiles(stage(loaded_df, "load_date"))


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily counts per type with the day's mean temperature and rainfall."""
    return weather.join_counts_with_weather(
        _read_staged_complaints(spark, data_dir), _read_weather(spark, data_dir)
    )


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each type's volume with temperature and rainfall."""
    return weather.compute_weather_correlations(
        _read_staged_complaints(spark, data_dir), _read_weather(spark, data_dir)
    )


def weather_volume_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each type's change in daily volume per degree, per mm of rain and on weekends."""
    return weather.estimate_weather_effects(
        _read_staged_complaints(spark, data_dir), _read_weather(spark, data_dir)
    )


def weather_at_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather reading as of each complaint's creation time."""
    complaints_df = read_dataset(spark, data_dir, KEYED_TABLE)
    joined_df = weather.with_latest_reading(
        complaints_df, _read_weather(spark, data_dir).drop("station_id")
    )
    return joined_df.select(
        KEY, "reading_id", "observed_at", "temperature_c", "rain_mm"
    )
