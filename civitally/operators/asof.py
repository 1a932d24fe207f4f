"""As-of join that matches each event to the latest reading at or before its timestamp."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, lead, sequence

from civitally.functions.clock import minutes, time_slot
from civitally.operators.frames import top_n_per_group
from civitally.operators.joins import join_lookup


def asof_join(
    events: DataFrame,
    event_time_col: str,
    readings: DataFrame,
    reading_time_col: str,
    tiebreak_col: str,
    max_age_minutes: int,
    slot_minutes: int = 60,
) -> DataFrame:
    """Left join each event to the latest reading that is at most ``max_age_minutes`` old.

    Readings with the same timestamp are deduplicated, keeping the lowest ``tiebreak_col``. They
    are then converted to non-overlapping validity intervals per time slot, so each event is
    compared only with readings in its own slot and matches at most one, without sorting the
    events. Reduce ``slot_minutes`` for high-frequency readings.
    """
    reading_ts = col(reading_time_col)
    event_ts = col(event_time_col)
    deduplicated = top_n_per_group(
        readings, [reading_time_col], [tiebreak_col], 1
    ).drop("rank")
    expires_at = reading_ts + minutes(max_age_minutes)
    slots = sequence(
        time_slot(reading_ts, slot_minutes), time_slot(expires_at, slot_minutes)
    )
    next_reading_ts = lead(reading_ts).over(
        Window.partitionBy("slot").orderBy(reading_ts)
    )
    is_last_in_slot = col("replaced_at").isNull()
    intervals = (
        deduplicated.select(
            "*", expires_at.alias("expires_at"), explode(slots).alias("slot")
        )
        .withColumn("replaced_at", next_reading_ts)
        .filter(
            is_last_in_slot
            | (time_slot(col("replaced_at"), slot_minutes) == col("slot"))
        )
    )
    is_valid = event_ts.between(reading_ts, col("expires_at")) & (
        is_last_in_slot | (event_ts < col("replaced_at"))
    )
    slotted_events = events.withColumn("slot", time_slot(event_ts, slot_minutes))
    joined = join_lookup(
        slotted_events, intervals, ["slot"], "left", condition=is_valid
    )
    return joined.drop("slot", "expires_at", "replaced_at")
