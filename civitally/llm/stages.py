"""Run checkpointed pipeline stages, resuming an interrupted run after its last completed stage."""

import json
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from civitally.llm.blocks import materialize_wide_rows
from civitally.llm.queries import read_table
from civitally.storage.paths import SharedPath
from civitally.storage.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_PROVENANCE_FILE = "origin.json"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    work_dir: str,
) -> dict[str, DataFrame]:
    """Run stages in order on the ``documents`` table in ``data_dir`` and return outputs by name.

    Each stage's output is checkpointed atomically as Parquet in ``work_dir/NAME/rows``. An existing
    checkpoint is read instead of recomputed; one built from a different data directory or different
    upstream stages raises ``ValueError``. Changes to table contents or stage code are not detected
    and require a new ``work_dir``. An interrupted stage may leave a ``pending-*`` directory, which
    is never read.
    """
    if len(dict(stages)) < len(stages):
        raise ValueError("every stage needs a name of its own")
    work_path = SharedPath(spark, work_dir)
    source_path = SharedPath(spark, data_dir).qualified()
    docs, results = read_table(spark, data_dir), {}
    for name, stage in stages:
        checkpoint_dir = work_path / name
        provenance = {"data_dir": source_path, "after": list(results)}
        if not checkpoint_dir.exists():
            pending_dir = work_path / f"pending-{uuid4().hex}"
            with scratch_scope():
                materialize_wide_rows(stage(spark, docs, data_dir), pending_dir)
            (pending_dir / _PROVENANCE_FILE).write_text(json.dumps(provenance))
            pending_dir.rename_to(checkpoint_dir)
        elif _read_provenance(checkpoint_dir) != provenance:
            raise ValueError(
                f"{checkpoint_dir} was not made from this input; use a new work folder"
            )
        docs = results[name] = spark.read.parquet(str(checkpoint_dir / "rows"))
    return results


def _read_provenance(checkpoint_dir: SharedPath) -> dict | None:
    provenance_path = checkpoint_dir / _PROVENANCE_FILE
    return json.loads(provenance_path.read_text()) if provenance_path.exists() else None
