"""Scratch space on shared storage, where intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from civitally.storage.paths import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Directories created in the innermost active ``scratch_scope``; None if no scope is active.
_SCOPE: ContextVar[list[SharedPath] | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def scratch_folder(spark: SparkSession) -> SharedPath:
    """Make a new folder under ``spark.checkpoint.dir``.

    It is removed when the enclosing ``scratch_scope`` ends, or else when the JVM exits.
    """
    scratch_dir = SharedPath(spark, _shared_root(spark)) / f"civitally-{uuid4().hex}"
    fs, path = scratch_dir.hadoop
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if (created_dirs := _SCOPE.get()) is not None:
        created_dirs.append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    Data that must outlive the block has to be written to a table or a directory created before it.
    """
    created_dirs: list[SharedPath] = []
    token = _SCOPE.set(created_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for scratch_dir in created_dirs:
            fs, path = scratch_dir.hadoop
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize(
    rows: DataFrame, scratch_dir: SharedPath | None = None, **options: str
) -> DataFrame:
    """Compute ``rows`` once, write them to scratch Parquet and read them back to truncate lineage.

    ``scratch_dir`` must be an unused ``scratch_folder`` and defaults to a new one. ``options`` are
    passed to the writer.
    """
    path = str((scratch_dir or scratch_folder(rows.sparkSession)) / "rows")
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
