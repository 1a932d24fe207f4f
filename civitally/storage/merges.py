"""Idempotent merge strategies: insert-if-absent, upsert and incremental aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, min_by

from civitally import settings
from civitally.storage.tables import Table


def append_missing(table: Table, df: DataFrame, identity: Sequence[str]) -> None:
    """Append rows whose ``identity`` key is not already in the table, using null-safe equality."""
    if table.exists():
        join_conditions = [
            col(f"new.{name}").eqNullSafe(col(f"old.{name}")) for name in identity
        ]
        df = df.alias("new").join(
            table.read().alias("old"), join_conditions, "left_anti"
        )
    # New rows are rare, so rebalance to avoid writing a small file from every task that has one.
    table.append(df.hint("rebalance"))


def apply_changes(
    existing_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``changes_df`` plus the existing rows with no matching key, scanning each input once."""
    combined_df = existing_df.withColumn("age", lit(1)).unionByName(
        changes_df.withColumn("age", lit(0))
    )
    value_columns = [name for name in changes_df.columns if name not in keys]
    latest_df = combined_df.groupBy(*keys).agg(
        *(min_by(name, "age").alias(name) for name in value_columns)
    )
    return latest_df.select(*changes_df.columns)


def publish_rows(table: Table, df: DataFrame, load_names: Sequence[str] = ()) -> None:
    """Overwrite a frequently updated table, retaining the previous version for in-flight readers."""
    table.replace(df, load_names=load_names)
    table.drop_superseded(keep=1)


def upsert(table: Table, changes_df: DataFrame, keys: Sequence[str]) -> None:
    """Update existing keys and insert new ones. ``changes_df`` must have one full row per key."""
    publish_rows(
        table,
        apply_changes(table.read(), changes_df, keys) if table.exists() else changes_df,
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """A large merge-on-read table of per-key aggregates, updated without rewriting existing data.

    Each batch is appended as a load of partial aggregates, which ``read`` combines. Loads are
    periodically compacted into one. ``aggregates`` are SQL expressions that must be aliased to their
    input column and be valid when reapplied to their own output. Keys whose totals do not satisfy
    ``having`` are filtered out.
    """

    keys: tuple[str, ...]
    aggregates: tuple[str, ...]
    having: str = "TRUE"

    def sql(self, source_name: str) -> str:
        """Return the SQL for a view of the totals over the table named ``source_name``."""
        keys = ", ".join(self.keys)
        aggregates = ", ".join(self.aggregates)
        totals_sql = f"SELECT {keys}, {aggregates} FROM {source_name} GROUP BY {keys}"
        return f"SELECT * FROM ({totals_sql}) WHERE {self.having}"

    def read(self, table: Table) -> DataFrame:
        """Return one row of totals per key, filtered by ``having``."""
        return self.of(table.read()).filter(self.having)

    def of(self, increments_df: DataFrame) -> DataFrame:
        """Aggregate the increments by key."""
        return increments_df.groupBy(*self.keys).agg(*map(expr, self.aggregates))

    def merge(
        self,
        table: Table,
        batch_id: str,
        increments_df: DataFrame,
        only_latest_repeats: bool = False,
    ) -> bool:
        """Append a batch of increments and return True, or return False if it was already merged.

        The batch ID is committed atomically with its rows, so a crash cannot leave one without the
        other. A stream replays only its latest batch, so it can set ``only_latest_repeats`` to drop
        older batch IDs during compaction and keep the list bounded.
        """
        if batch_id in table.load_names:
            return False
        table.append(self.of(increments_df), batch_id)
        if table.load_count > settings.MAX_LOADS_BEFORE_COMPACTION.get(
            increments_df.sparkSession
        ):
            retained_batch_ids = [batch_id] if only_latest_repeats else table.load_names
            publish_rows(table, self.read(table), retained_batch_ids)
        return True
