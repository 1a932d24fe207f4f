"""Fact-to-lookup joins that handle key skew by broadcasting or salting."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from civitally import settings
from civitally.functions.names import quoted
from civitally.storage.scratch import materialize

# Expected number of sampled rows for a key that is exactly at the hot-key threshold.
_SAMPLES_PER_SALT_BUCKET = 50
_NARROW_COLUMNS = 4
_MAX_SALT_BUCKETS = 50_000
# Any key less frequent than this many others accounts for under a millionth of the rows.
_MAX_SALTED_KEYS = 1_000_000
_UNHASHABLE = re.compile(r"\b(map<|variant\b)")
_FACT_PRESERVING_JOINS = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(spark: SparkSession, num_rows: int, num_cols: int = 1) -> bool:
    """Return whether the row count is within the broadcast limit. A wide row counts as several."""
    return num_rows * math.ceil(
        num_cols / _NARROW_COLUMNS
    ) <= settings.BROADCAST_ROWS.get(spark)


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is known to be small, and a salted join otherwise.

    ``max_rows`` is an upper bound on the lookup's size. If it is missing or exceeds the broadcast
    limit, the lookup is materialized and counted. ``condition`` is a join predicate applied in
    addition to key equality.
    """
    spark = facts.sparkSession
    num_cols = len(lookup.columns)
    if max_rows is None or not fits_broadcast(spark, max_rows, num_cols):
        lookup = materialize(lookup)
        max_rows = lookup.count()
    if fits_broadcast(spark, max_rows, num_cols):
        return _join(facts, broadcast(lookup), on, how, condition)
    return salted_join(facts, lookup, on, how, condition)


def semi_join(
    facts: DataFrame, keys: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Left semi join ``facts`` on all columns of ``keys``, which may contain duplicates."""
    if max_rows is None or not fits_broadcast(facts.sparkSession, max_rows):
        keys = keys.distinct()
    return join_lookup(facts, keys, keys.columns, "left_semi", max_rows)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    fact_keys: DataFrame | None = None,
    max_facts: int | None = None,
) -> DataFrame:
    """Run an equi-join, salting each hot key of ``facts`` in proportion to its frequency.

    Only lookup rows with hot keys are replicated. Hot keys are detected by sampling, which
    affects load balance but never the result. Pass ``fact_keys`` to sample a cheaper source with
    roughly the same keys as ``facts``. Sampling is skipped if ``max_facts``, an upper bound on
    the number of fact rows, shows that no key can be hot.
    """
    if how not in _FACT_PRESERVING_JOINS:
        raise ValueError(
            f"a salted join must be one of {', '.join(_FACT_PRESERVING_JOINS)}"
        )
    hot_keys = None
    if max_facts is None or max_facts > settings.HOT_KEY_ROWS.get(facts.sparkSession):
        hot_keys = _estimate_salt_buckets(facts if fact_keys is None else fact_keys, on)
    if hot_keys is None:
        return _join(facts, lookup, on, how, condition)

    def with_bucket_count(df: DataFrame) -> DataFrame:
        key_hash = xxhash64(
            *(col(name).cast(facts.schema[name].dataType) for name in on)
        )
        return df.withColumn("key_hash", key_hash).join(
            broadcast(hot_keys), "key_hash", "left"
        )

    # Hashing the row spreads a key confined to one input partition, and the partition ID spreads
    # exact duplicates. Unlike random salts, these stay the same when a task is retried.
    hash_cols = [
        quoted(name) for name, dtype in facts.dtypes if not _UNHASHABLE.search(dtype)
    ]
    buckets = coalesce("shares", lit(1))
    salt = when(
        buckets > 1, pmod(F.hash(spark_partition_id(), *hash_cols), buckets)
    ).otherwise(0)
    salted = with_bucket_count(facts).withColumn("salt", salt)
    replicated = with_bucket_count(lookup).withColumn(
        "salt", explode(sequence(lit(0), buckets - 1))
    )
    sides = (df.drop("key_hash", "shares") for df in (salted, replicated))
    return _join(*sides, [*on, "salt"], how, condition).drop("salt")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    condition: Column | None,
) -> DataFrame:
    if condition is None:
        return facts.join(lookup, list(on), how)
    renames = {name: f"lookup_{name}" for name in on}
    key_conditions = [
        col(name) == col(lookup_name) for name, lookup_name in renames.items()
    ]
    joined = facts.join(
        lookup.withColumnsRenamed(renames), [*key_conditions, condition], how
    )
    return joined.drop(*renames.values())


def _estimate_salt_buckets(facts: DataFrame, on: Sequence[str]) -> DataFrame | None:
    """Return each hot key's ``key_hash`` and bucket count (``shares``), or None if none is hot."""
    threshold = settings.HOT_KEY_ROWS.get(facts.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / threshold)
    sampled = (
        facts.select(*on)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*on).alias("key_hash"))
    )
    buckets = least(
        ceil(count("*") / (fraction * threshold)), lit(_MAX_SALT_BUCKETS)
    ).cast("int")
    hot_keys = materialize(sampled.agg(buckets.alias("shares")).filter("shares > 1"))
    num_hot_keys = hot_keys.count()
    if num_hot_keys > _MAX_SALTED_KEYS:
        return materialize(hot_keys.orderBy(desc("shares")).limit(_MAX_SALTED_KEYS))
    return hot_keys if num_hot_keys else None
