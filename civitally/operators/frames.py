"""General DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, row_number, struct, xxhash64

from civitally.functions.names import quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent predicate pushdown on them.

    Use this for expensive expressions that are filtered on downstream. Spark pushes a filter
    below a projection by inlining the projected expressions, so each would be evaluated several
    times per row. Wrapping them in a single-row generator prevents this.
    """
    aliases = [f"computed_{name}" for name in columns]
    generated = df.select("*", inline(array(struct(*columns.values()))).alias(*aliases))
    existing_exprs = {name: quoted(name) for name in df.columns}
    new_exprs = {name: f"computed_{name} AS {name}" for name in columns}
    return generated.selectExpr(*(existing_exprs | new_exprs).values())


def top_n_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group by ``order_by``, with a 1-based ``rank`` column.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most
    ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum sensitive to duplicates and nulls."""
    # xxhash64 skips null inputs, so the null mask is hashed as well.
    row_hash = xxhash64(*df.columns, *(col(name).isNull() for name in df.columns))
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    ).first()
    return count, int(checksum or 0)
