"""Report and reclaim the storage used by superseded table versions.

A run deletes only the versions written through its own ``Warehouse`` instance. Versions from other
runs may still have active readers, so they are reported and left for the owner to clean up.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from civitally.session import run_concurrently
from civitally.storage.tables import Table
from civitally.storage.warehouse import Warehouse


def get_storage_usage(warehouse: Warehouse) -> DataFrame:
    """Return per-table counts of current rows, rows across all versions and superseded versions."""
    usage_rows = [
        (
            table.name,
            table.read().count(),
            table.rows_in_storage(),
            len(table.superseded()),
        )
        for table in filter(
            Table.exists, map(warehouse.table, warehouse.root.child_names())
        )
    ]
    schema = (
        "table_name string, row_count long, rows_stored long, replaced_versions long"
    )
    return warehouse.spark.createDataFrame(usage_rows, schema)


def vacuum_old_versions(
    warehouse: Warehouse, table_names: Sequence[str], keep: int = 0
) -> DataFrame:
    """Delete superseded table versions written by this run, retaining the latest ``keep``.

    Versions are deleted oldest first and the current one is never deleted, so an interruption
    leaves every table intact. Returns each table's ``row_count``, the ``rows_freed`` by this call
    and the ``rows_stored`` in its remaining versions.
    """
    if keep < 0:
        raise ValueError("keep must not be negative")

    def vacuum_table(table: Table) -> tuple[str, int, int, int]:
        rows_before = table.rows_in_storage()
        table.drop_superseded(keep)
        rows_after = table.rows_in_storage()
        return table.name, table.read().count(), rows_before - rows_after, rows_after

    jobs = (
        partial(vacuum_table, warehouse.table(name))
        for name in dict.fromkeys(table_names)
    )
    schema = "table_name string, row_count long, rows_freed long, rows_stored long"
    return warehouse.spark.createDataFrame(
        run_concurrently(warehouse.spark, *jobs), schema
    )
