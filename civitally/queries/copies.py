"""Scratch warehouses seeded with copies of the stored tables, for queries that write data."""

from functools import partial

from pyspark.sql import SparkSession

from civitally.functions.periods import DEFAULT_PARTITION_MODE
from civitally.session import run_concurrently
from civitally.sources.datasets import read_dataset
from civitally.storage.warehouse import PARTITIONED_TABLE, Warehouse


def create_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    partition_mode: str = DEFAULT_PARTITION_MODE
) -> Warehouse:
    """Copy ``tables`` to a new scratch warehouse. The partitioned table uses ``partition_mode``."""
    warehouse = Warehouse.scratch(spark)

    def copy_table(name: str) -> None:
        mode = partition_mode if name == PARTITIONED_TABLE else None
        warehouse.table(name).replace(read_dataset(spark, data_dir, name), mode)

    run_concurrently(spark, *(partial(copy_table, name) for name in tables))
    return warehouse
