"""Join-based insert-if-absent: skip existing keys and keep the first arrival of each new key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, broadcast, col

from civitally.functions.numbers import any_of
from civitally.operators.frames import top_n_per_group
from civitally.operators.joins import fits_broadcast
from civitally.schemas import KEY


@dataclass(frozen=True)
class KeyStats:
    """Row count and minimum and maximum key of a batch."""

    rows: int
    lowest: int | None
    highest: int | None


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the earliest ``arrival`` per key. Each task drops its duplicates before the shuffle."""
    return top_n_per_group(df, [KEY], ["arrival"], 1).drop("rank")


def distinct_keys(df: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Return the distinct non-null keys of a table, to avoid skew when joining against them.

    Each boolean column in ``flags`` is true for a key if it is true in any of that key's rows.
    """
    keys = df.select(KEY, *flags).filter(col(KEY).isNotNull())
    if not flags:
        return keys.distinct()
    return keys.groupBy(KEY).agg(*(bool_or(flag).alias(flag) for flag in flags))


def get_new_rows(
    batch: DataFrame,
    target: DataFrame,
    stats: KeyStats | None = None,
    flags: Sequence[str] = (),
) -> DataFrame:
    """Return the first arrival of each key in ``batch`` that does not exist in ``target``.

    Only the key and flag columns of ``target`` are read. With ``stats``, row groups outside the
    batch's key range are skipped and a small batch's keys are broadcast, so a daily load avoids
    shuffling historical data. Otherwise deduplication and the join share one shuffle by key.

    ``target`` may be a union of tables, each with a boolean column in ``flags`` that marks its
    rows. A key is then new unless it exists in every table, and the flags in the result show
    which tables already contain it.
    """
    if stats is not None:
        target = target.filter(col(KEY).between(stats.lowest, stats.highest))
        if fits_broadcast(batch.sparkSession, stats.rows):
            matched = target.join(broadcast(batch.select(KEY)), KEY, "left_semi")
            existing = broadcast(distinct_keys(matched, flags))
            return deduplicate_by_key(_exclude_existing_keys(batch, existing, flags))
    return _exclude_existing_keys(
        deduplicate_by_key(batch), distinct_keys(target, flags), flags
    )


def _exclude_existing_keys(
    df: DataFrame, existing: DataFrame, flags: Sequence[str]
) -> DataFrame:
    if not flags:
        return df.join(existing, KEY, "left_anti")
    joined = df.join(existing, KEY, "left").fillna(False, list(flags))
    return joined.filter(any_of(~col(flag) for flag in flags))
