"""Anomaly detection for recent complaints by type, descriptor, hour and location.

Historical counts estimate the probability of each type and, given the type, of each descriptor,
hour and grid cell. For sparse types, hours back off to their time band and cells to their wider
area, and both are smoothed towards the distribution over all types. Each aspect is scored
separately by its *rarity*, an empirical p-value: the share of the type's historical complaints
with an equal or lower leave-one-out probability. Regardless of type, a normal complaint has a
rarity below ``s`` with probability at most about ``s``, so one threshold works for all aspects.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    floor,
    inline,
    least,
    lit,
    log2,
    lower,
    struct,
    trim,
    when,
)

from civitally.functions.clock import Days, start_of_day
from civitally.functions.geo import has_valid_location, grid_cell
from civitally.operators.joins import join_lookup
from civitally.schemas import FIELDS
from civitally.storage.scratch import materialize

ASPECTS = ("type", "descriptor", "hour", "place")
NO_HISTORY = "no_history"
HOURS_PER_BAND = 3
CELLS_PER_DEGREE, AREAS_PER_DEGREE = 128, 16

# Smoothing pseudocount: above this many complaints, a type's history outweighs the global prior.
PRIOR_COMPLAINTS = 20

_OBSERVATION_COLUMNS = ("aspect", "context", "group", "value")


def find_unusual_complaints(
    complaints: DataFrame,
    as_of: date,
    recent_days: int = 7,
    rarity_threshold: float = 0.01,
) -> DataFrame:
    """Return recent complaints with an aspect whose rarity is at most ``rarity_threshold``.

    Each row has its rarest aspect as ``reason``, that ``rarity``, and the rarity of each aspect.
    If there is too little history to reach the threshold, every recent complaint is returned with
    the reason ``no_history``, so an empty result always means there are no anomalies.
    """
    recent_period = Days.ending(as_of, recent_days)
    history = complaints.filter(
        F.col("created_date") < start_of_day(recent_period.first)
    )
    recent = materialize(
        complaints.filter(recent_period.has_time()).select(*FIELDS).distinct()
    )
    history_counts = materialize(_count_observations(history))
    history_size = (
        history_counts.filter("aspect = 'type'").agg(F.sum("count")).first()[0] or 0
    )

    rarity_cols = [f"{aspect}_rarity" for aspect in ASPECTS]
    rarity_structs = (
        struct(F.col(name).alias("rarity"), lit(aspect).alias("aspect"))
        for aspect, name in zip(ASPECTS, rarity_cols)
    )
    has_enough_history = rarity_threshold * (history_size + 1) >= 1
    reason = least(*rarity_structs)["aspect"] if has_enough_history else lit(NO_HISTORY)
    scored = _with_rarities(recent, history_counts, history_size).select(
        *FIELDS,
        reason.alias("reason"),
        least(*rarity_cols).alias("rarity"),
        *rarity_cols,
    )
    return (
        scored.filter(F.col("rarity") <= rarity_threshold)
        if has_enough_history
        else scored
    )


def _observation_columns() -> dict[str, dict[str, Column]]:
    """Return the ``value``, parent ``group`` and conditioning ``context`` columns per aspect."""

    def normalize_text(name: str) -> Column:
        return coalesce(lower(trim(name)), lit(""))

    def location_key(cells_per_degree: int) -> Column:
        cell = when(has_valid_location(), concat_ws(",", *grid_cell(cells_per_degree)))
        return cell.when(~has_valid_location(), "impossible").otherwise("missing")

    type_col = normalize_text("complaint_type")
    hour = F.hour("created_date")
    empty = lit("")
    band = floor(hour / HOURS_PER_BAND).cast("string")
    area = location_key(AREAS_PER_DEGREE)
    cell = location_key(CELLS_PER_DEGREE)
    return {
        "type": {"context": empty, "group": empty, "value": type_col},
        "descriptor": {
            "context": type_col,
            "group": empty,
            "value": normalize_text("descriptor"),
        },
        "hour": {"context": type_col, "group": band, "value": hour.cast("string")},
        "place": {"context": type_col, "group": area, "value": cell},
    }


def _count_observations(complaints: DataFrame) -> DataFrame:
    structs = (
        struct(
            lit(aspect).alias("aspect"),
            *(col.alias(name) for name, col in columns.items()),
        )
        for aspect, columns in _observation_columns().items()
    )
    return (
        complaints.select(inline(array(*structs)))
        .groupBy(*_OBSERVATION_COLUMNS)
        .count()
    )


def _with_probability(
    observations: DataFrame, history_counts: DataFrame, history_size: int
) -> DataFrame:
    """Add smoothed probabilities, using leave-one-out for historical rows (``weight`` > 0)."""
    grouping_keys = {
        "of_cell": _OBSERVATION_COLUMNS,
        "of_own_group": ("aspect", "context", "group"),
        "of_context": ("aspect", "context"),
        "of_value": ("aspect", "group", "value"),
        "of_group": ("aspect", "group"),
    }
    row_count = history_counts.count()
    for name, keys in grouping_keys.items():
        totals = history_counts.groupBy(*keys).agg(F.sum("count").alias(name))
        observations = join_lookup(
            observations, totals, keys, "left", max_rows=row_count
        )
    self_count = (F.col("weight") > 0).cast("int")
    adjusted_counts = {
        name: coalesce(name, lit(0)) - self_count for name in grouping_keys
    }

    def smoothed_ratio(count_col: str, total_col: str, prior: Column) -> Column:
        return (adjusted_counts[count_col] + prior * PRIOR_COMPLAINTS) / (
            adjusted_counts[total_col] + PRIOR_COMPLAINTS
        )

    group_prior = (adjusted_counts["of_group"] + 0.5) / (history_size - self_count + 1)
    value_prior = (adjusted_counts["of_value"] + 0.5) / (
        adjusted_counts["of_group"] + 1
    )
    probability = smoothed_ratio("of_own_group", "of_context", group_prior)
    probability *= smoothed_ratio("of_cell", "of_own_group", value_prior)
    return observations.select(
        *_OBSERVATION_COLUMNS, "weight", "of_context", probability.alias("chance")
    )


def _with_rarities(
    complaints: DataFrame, history_counts: DataFrame, history_size: int
) -> DataFrame:
    to_score = _count_observations(complaints).select(
        *_OBSERVATION_COLUMNS, lit(0).alias("weight")
    )
    combined = to_score.unionByName(history_counts.withColumnRenamed("count", "weight"))
    # Bin by rounded log probability to bound the window size regardless of value cardinality.
    log_prob_bin = F.round(log2("chance"), 3).alias("level")
    combined = materialize(
        _with_probability(combined, history_counts, history_size).select(
            "*", log_prob_bin
        )
    )
    bins = combined.groupBy("aspect", "context", "level").agg(
        F.sum("weight").alias("weight")
    )
    cumulative_count = F.sum("weight").over(
        Window.partitionBy("aspect", "context").orderBy("level")
    )
    bins = bins.select("aspect", "context", "level", cumulative_count.alias("rarer"))
    model = join_lookup(
        combined.filter("weight = 0"), bins, ["aspect", "context", "level"]
    )
    rarity = (F.col("rarer") + 1) / (coalesce("of_context", lit(0)) + 1)
    model = materialize(model.select(*_OBSERVATION_COLUMNS, rarity.alias("rarity")))

    model_row_count = model.count()
    for aspect, columns in _observation_columns().items():
        rarities = model.filter(F.col("aspect") == aspect).select(
            *columns, F.col("rarity").alias(f"{aspect}_rarity")
        )
        with_join_keys = complaints.withColumns(columns)
        complaints = join_lookup(
            with_join_keys, rarities, list(columns), max_rows=model_row_count
        ).drop(*columns)
    return complaints
