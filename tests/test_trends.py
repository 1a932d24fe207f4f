"""Tests for volume anomalies, weather models, forecasts, quantiles and outlier detection."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
import pytest

from civitally.analytics import sketches, volume, weather
from civitally.analytics.forecast import forecast_volume
from civitally.analytics.patterns import find_unusual_complaints
from civitally.functions.clock import Days
from civitally.models.staging import stage
from civitally.sources.datasets import DATASETS, read_dataset
from tests.helpers import (
    NAN,
    NOON,
    assert_same_rows,
    complaint,
    complaints,
    loaded,
    collect_sorted_rows,
)

DAY = timedelta(days=1)


def make_staged_complaints(spark, **daily_counts):
    """Build staged complaints from per-type counts for consecutive days starting at ``NOON``."""
    rows = [
        complaint(
            1, NOON + day * DAY, None if complaint_type == "none" else complaint_type
        )
        for complaint_type, counts in daily_counts.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    return stage(complaints(spark, rows))


def make_weather_readings(spark, readings):
    rows = [
        (n, 1, NOON + day * DAY, *values) for n, (day, *values) in enumerate(readings)
    ]
    return spark.createDataFrame(rows, DATASETS["weather_readings"])


def test_anomalies_strictly_exceed_threshold_and_include_zero_count_days(spark):
    staged_df = make_staged_complaints(
        spark,
        at_limit=[5] * 28 + [8],
        surge=[5] * 28 + [9],
        none=[5] * 28,
        new=[0] * 28 + [4],
    )
    day = (NOON + 28 * DAY).date()

    assert_same_rows(
        volume.detect_volume_anomalies(staged_df, Days(day, day)),
        [
            ("surge", day, 9, 5.0, 4.0),
            (None, day, 0, 5.0, -5.0),
            ("new", day, 4, 0.0, 4.0),
        ],
    )


def test_weather_effects_match_ridge_regression_solution(spark):
    rng = random.Random(8)
    readings = [(day, rng.uniform(0, 30), rng.choice([0.0, 3.5])) for day in range(60)]
    counts = {
        "wasps": [1 + int(temperature / 3) for _, temperature, _ in readings] + [9, 0],
        "none": [rng.randrange(2) * int(rainfall) for *_, rainfall in readings],
        "unmeasured": [0] * 60 + [2],
    }
    excluded_readings = [(60, NAN, 1.0), (61, 20.0, 1.0)]

    models = weather.estimate_weather_effects(
        make_staged_complaints(spark, **counts),
        make_weather_readings(spark, readings + excluded_readings),
    ).collect()

    design_matrix = np.array(
        [(1, t, r, (NOON + day * DAY).weekday() > 4) for day, t, r in readings]
    )
    assert len(models) == 3
    for complaint_type, day_count, *fitted in models:
        observed = counts[complaint_type or "none"][:60]
        coefficients = np.linalg.lstsq(
            np.vstack([design_matrix, np.eye(4)[1:]]), observed + [0, 0, 0]
        )[0]
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - observed) ** 2))
        assert (day_count, *fitted) == pytest.approx(
            (60, *coefficients, rmse), abs=1e-9
        )


def test_correlation_is_null_for_constant_series(spark):
    # Floating-point means of one, two and three readings of 0.1 differ in their last digit.
    readings = [(day, 0.1, float(day)) for day in range(3) for _ in range(day + 1)]
    staged_df = make_staged_complaints(spark, steady=[2, 2, 2], rising=[0, 1, 2])

    assert_same_rows(
        weather.compute_weather_correlations(
            staged_df, make_weather_readings(spark, readings)
        ),
        [("steady", 3, None, None), ("rising", 3, None, 1.0)],
    )


@pytest.mark.parametrize(
    "last_day", [date(2024, 9, 30), date(2025, 1, 31), date(2025, 4, 30)]
)
@pytest.mark.parametrize(
    ("scale", "allowed"), [("sf0.001", 1.2), ("sf0.01", 1.2), ("sf0.1", 1.0)]
)
def test_forecast_error_is_within_tolerance_of_mean_baseline(
    spark, data_root, scale, allowed, last_day
):
    staged_df = stage(read_dataset(spark, str(data_root / scale), "complaints"))
    training_days = Days(date(2024, 1, 1), last_day)
    totals = dict(
        staged_df.where(training_days.has_time())
        .groupBy("complaint_type")
        .count()
        .collect()
    )

    forecast = forecast_volume(staged_df, training_days).collect()

    assert Counter(row.complaint_type for row in forecast) == dict.fromkeys(totals, 28)
    forecast_sse = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    baseline_sse = sum(
        (actual - totals[complaint_type] / len(training_days)) ** 2
        for complaint_type, _, actual, _ in forecast
    )
    assert forecast_sse < allowed * baseline_sse


def test_rows_outside_training_window_do_not_affect_predictions(spark):
    daily_counts = [20, 20, 20, 20, 20, 60, 60] * 6
    training_days = Days((NOON + 7 * DAY).date(), (NOON + 41 * DAY).date())

    baseline_df = forecast_volume(
        make_staged_complaints(spark, none=daily_counts), training_days
    )
    perturbed_df = forecast_volume(
        make_staged_complaints(
            spark, none=[300, *daily_counts[1:], 500], later=[0] * 43 + [5]
        ),
        training_days,
    )

    assert collect_sorted_rows(baseline_df.drop("actual_count")) == collect_sorted_rows(
        perturbed_df.drop("actual_count")
    )
    monday, *_, saturday = perturbed_df.orderBy("complaint_day").take(6)
    assert (monday.actual_count, saturday.actual_count) == (500, 0)
    assert saturday.predicted_count > 2 * monday.predicted_count > 0


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(9)
    load_date = date(2025, 3, 10)
    midnight = datetime(2025, 3, 10)
    lags = sorted(int(rng.expovariate(1 / 3000)) - 200 for _ in range(20_000))
    rows = [
        (complaint(1, midnight - timedelta(minutes=lag, seconds=59)), load_date)
        for lag in lags
    ]
    rng.shuffle(rows)
    rows += [(complaint(1, midnight + timedelta(microseconds=1), None), load_date)]

    results = sketches.compute_load_lag_quantiles(
        stage(loaded(spark, rows), "load_date")
    ).collect()

    stats_by_type = {row[0]: row[1:] for row in results}
    assert stats_by_type[None] == (1, -1, -1, -1)
    count, *quantiles = stats_by_type["noise"]
    assert count == len(lags)
    for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
        assert (
            estimate
            in lags[int(probability * count) - 50 : int(probability * count) + 50]
        )


def test_injected_outliers_are_flagged_with_correct_reason(spark):
    rng = random.Random(10)
    as_of = (NOON + 120 * DAY).date()
    profiles = {"Noise": ("Music", 22, 41.1), "Bins": ("Missed", 7, 41.3)}

    def make_row(key, day, complaint_type, descriptor, hour, latitude):
        created_at = (NOON + day * DAY).replace(hour=hour)
        return complaint(key, created_at, complaint_type, descriptor, latitude), as_of

    complaint_types = rng.choices(list(profiles), k=4000)
    rows = [
        make_row(key, rng.randrange(121), name, *profiles[name])
        for key, name in enumerate(complaint_types)
    ]
    rows += [
        make_row(-1, 118, "Noise", "Missed", 22, 41.1),
        make_row(-2, 119, "Bins", "Missed", 22, 41.3),
        make_row(-3, 120, "Bins", "Missed", 7, 41.1),
        make_row(-4, 114, "Meteor", "Music", 22, 41.1),
        make_row(None, 117, "Bins", "Missed", 7, None),
        make_row(-5, 117, " NOISE", "music", 22, 41.1),
        make_row(-6, 121, "Noise", "Missed", 7, 41.3),
    ] * 2

    flagged_df = find_unusual_complaints(loaded(spark, rows), as_of)

    assert collect_sorted_rows(
        flagged_df.select("unique_key", "reason")
    ) == collect_sorted_rows(
        [(-1, "descriptor"), (-2, "hour"), (-3, "place"), (-4, "type"), (None, "place")]
    )


def test_detects_injected_outliers_per_feature_in_real_complaints(spark, data_root):
    as_of = date(2025, 5, 30)
    source_df = read_dataset(spark, str(data_root / "sf0.1"), "complaints")
    valid_pdf = source_df.where("latitude BETWEEN 41 AND 41.4").dropna().toPandas()
    rng = random.Random(11)
    city_bounds = (41, 41.36), (-38.5, -38.02)
    cells = {
        *product(*(range(int(low * 128), int(high * 128)) for low, high in city_bounds))
    }
    empty_cells = sorted(
        cells - {*zip(valid_pdf.latitude * 128 // 1, valid_pdf.longitude * 128 // 1)}
    )
    # Synthetic outliers: another type's descriptor, the type's rarest hour, an empty grid cell.
    outliers = {"descriptor": [], "hour": [], "place": []}
    for complaint_type in valid_pdf.complaint_type.value_counts().index[:10]:
        type_pdf = valid_pdf[valid_pdf.complaint_type == complaint_type]
        other_descriptors = valid_pdf.descriptor[
            ~valid_pdf.descriptor.str.lower().isin(type_pdf.descriptor.str.lower())
        ]
        rarest_hour = type_pdf.created_date.dt.hour.value_counts().idxmin()
        for row in type_pdf.sample(10, random_state=0).itertuples():
            created_at = datetime(2025, 5, 28, row.created_date.hour)
            coords = row[-2:]
            empty_cell_center = ((edge + 0.5) / 128 for edge in rng.choice(empty_cells))
            outliers["descriptor"].append(
                (
                    created_at,
                    complaint_type,
                    rng.choice(other_descriptors.values),
                    *coords,
                )
            )
            outliers["hour"].append(
                (
                    created_at.replace(hour=rarest_hour),
                    complaint_type,
                    row.descriptor,
                    *coords,
                )
            )
            outliers["place"].append(
                (created_at, complaint_type, row.descriptor, *empty_cell_center)
            )
    outlier_rows = [(-n, *row) for n, row in enumerate(sum(outliers.values(), []), 1)]

    flagged_rows = find_unusual_complaints(
        source_df.unionByName(complaints(spark, outlier_rows)), as_of
    ).collect()

    for feature_index, feature in enumerate(outliers):
        detected = [
            row for row in flagged_rows if (-row.unique_key - 1) // 100 == feature_index
        ]
        assert sum(row[f"{feature}_rarity"] <= 0.01 for row in detected) >= 80, feature
    recent_count = source_df.where(Days.ending(as_of, 7).has_time()).count()
    assert sum(row.unique_key > 0 for row in flagged_rows) < 0.04 * recent_count


def test_flags_outliers_after_history_gap_and_all_rows_without_history(spark):
    historical_rows = [complaint(key, NOON - 300 * DAY) for key in range(200)]
    recent_rows = [complaint(-1), complaint(-2, descriptor="Missed")]

    def get_flag_reasons(rows):
        flagged_df = find_unusual_complaints(complaints(spark, rows), NOON.date())
        return collect_sorted_rows(flagged_df.select("unique_key", "reason"))

    assert get_flag_reasons(historical_rows + recent_rows) == [(-2, "descriptor")]
    assert get_flag_reasons(recent_rows) == [(-1, "no_history"), (-2, "no_history")]
