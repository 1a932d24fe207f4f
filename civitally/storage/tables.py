"""Plain Parquet tables with atomic appends and overwrites.

Every write goes to a staging directory and is committed by renaming it into place::

    complaints/v000002/_table.json
    complaints/v000002/load=base/period_start=2025-05-26/part-....parquet
    complaints/v000002/load=batch-7/period_start=2025-06-02/part-....parquet

The highest ``v`` directory is the current version, and ``spark.read.parquet`` can read it directly.
An append adds a ``load=`` directory and a rewrite adds a version, so an interrupted write always
leaves a consistent table. Concurrent writers are not supported.

Files contain helper columns that ``read`` hides by default. Spark cannot push TIMESTAMP_NTZ filters
down to Parquet, so each such column is stored with a derived date column. ``load_number``
identifies the write that added a row, and is preserved by compaction.
"""

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from civitally.functions.clock import Days, day_column_name
from civitally.functions.periods import validate_partition_mode, period_start
from civitally.storage.paths import SharedPath

PERIOD = "period_start"
LOAD_NUMBER = "load_number"

_METADATA_FILE = "_table.json"
_LOAD = "load"
_BASE, _UNNAMED = "base", "part-"
_VERSION = re.compile(r"v[0-9]+")
_LOAD_ID = re.compile(r"[A-Za-z][A-Za-z0-9_.-]*")
# A page is the smallest unit of Parquet data skipping.
_SMALL_PAGES = {"parquet.page.row.count.limit": "2048"}


class _Version:
    """A single table version: a directory of loads and its metadata file."""

    def __init__(self, path: SharedPath, description: dict[str, Any]):
        self.folder = path
        self.schema = StructType.fromJson(description["schema"])
        self.partition_mode = description["partition_mode"]
        self.properties = description["properties"]
        # Load history: this version's first load number, the load number of the last
        # overwrite, and the IDs of the loads that rewrites have merged since.
        self.first_load = description["first_load"]
        self.replaced_at = description["replaced_at"]
        self.merged_loads = description["merged_loads"]
        ts_cols = [
            f.name for f in self.schema if isinstance(f.dataType, TimestampNTZType)
        ]
        self.days = {day_column_name(ts_col): ts_col for ts_col in ts_cols}
        self._listed: dict[tuple[str, ...], DataFrame] = {}
        self._listing = Lock()

    @classmethod
    def open(cls, path: SharedPath) -> "_Version":
        metadata = json.loads((path / _METADATA_FILE).read_text())
        if "first_load" not in metadata:
            raise ValueError(
                f"{path} has no helper columns; copy its rows into a new table"
            )
        return cls(path, metadata)

    @classmethod
    def start(
        cls,
        path: SharedPath,
        schema: StructType,
        partition_mode: str | None,
        properties: Mapping[str, Any] | None,
        history: Mapping[str, Any],
    ) -> "_Version":
        reserved = {
            _LOAD,
            LOAD_NUMBER,
            *(day_column_name(name.lower()) for name in schema.names),
        }
        reserved |= set() if partition_mode is None else {PERIOD}
        if conflicts := sorted(reserved & {name.lower() for name in schema.names}):
            raise ValueError(
                f"the table itself uses the column names {conflicts}; rename them"
            )
        metadata = {
            "schema": schema.toNullable().jsonValue(),
            "partition_mode": (
                None
                if partition_mode is None
                else validate_partition_mode(partition_mode)
            ),
            "properties": dict(properties or {}),
            **history,
        }
        (path / _METADATA_FILE).write_text(json.dumps(metadata))
        return cls(path, metadata)

    def load_folder(self, load_id: str) -> SharedPath:
        if not _LOAD_ID.fullmatch(load_id):
            raise ValueError(f"load id {load_id!r} must match {_LOAD_ID.pattern}")
        return self.folder / f"{_LOAD}={load_id}"

    def loads(self) -> list[str]:
        prefix = f"{_LOAD}="
        return [
            n.removeprefix(prefix)
            for n in self.folder.child_names()
            if n.startswith(prefix)
        ]

    def write(
        self,
        rows: DataFrame,
        path: SharedPath,
        load_number: Column,
        sort_by_day: bool = False,
    ) -> None:
        actual_schema = rows.select(*self.schema.names).schema.simpleString()
        if actual_schema != self.schema.simpleString():
            raise TypeError(f"{actual_schema} is not {self.schema.simpleString()}")
        day_cols = (
            col(ts_col).cast("date").alias(day_col)
            for day_col, ts_col in self.days.items()
        )
        rows = rows.select(
            *self.schema.names, *day_cols, load_number.cast("long").alias(LOAD_NUMBER)
        )
        if self.partition_mode is None:
            rows = (
                rows.sortWithinPartitions(*self.days)
                if sort_by_day and self.days
                else rows
            )
            rows.write.options(**_SMALL_PAGES).parquet(str(path))
            return
        # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
        rows = rows.withColumn(
            PERIOD, period_start(col("load_date"), self.partition_mode)
        )
        rows = rows.hint("rebalance", PERIOD).sortWithinPartitions(
            PERIOD, "load_date", *self.days
        )
        rows.write.options(**_SMALL_PAGES).partitionBy(PERIOD).parquet(str(path))

    def read(self) -> DataFrame:
        # Loads are immutable, so the file listing is cached until the set of loads changes.
        loads = tuple(self.folder.child_names())
        with self._listing:
            if loads not in self._listed:
                self._listed = {loads: self.read_folder(self.folder)}
            return self._listed[loads]

    def read_folder(self, path: SharedPath) -> DataFrame:
        period_fields = [StructField(PERIOD, DateType())] if self.partition_mode else []
        helper_fields = [StructField(day_col, DateType()) for day_col in self.days]
        helper_fields.append(StructField(LOAD_NUMBER, LongType()))
        schema = StructType(
            [
                *self.schema,
                *helper_fields,
                *period_fields,
                StructField(_LOAD, StringType()),
            ]
        )
        return path.spark.read.schema(schema).parquet(str(path)).drop(_LOAD)

    def hide_helpers(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*self.days, LOAD_NUMBER)


class Table:
    """A Parquet table, optionally partitioned by the day, week or month of ``load_date``."""

    def __init__(
        self, path: SharedPath, on_change: Callable[["Table"], None] | None = None
    ):
        self.name = path.name
        self._folder = path
        self._on_change = on_change
        self._own_versions: list[SharedPath] = []
        self._opened: _Version | None = None

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return bool(self._versions())

    @property
    def location(self) -> str:
        """The Parquet directory of the current version."""
        return str(self._current().folder)

    @property
    def partition_mode(self) -> str | None:
        """The partition granularity: 'day', 'week' or 'month', or None if unpartitioned."""
        return self._current().partition_mode

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties committed with the last rewrite."""
        return dict(self._current().properties)

    @property
    def last_load(self) -> int:
        """The latest load number. Load numbers increase monotonically, even across rewrites."""
        if not self.exists():
            return 0
        version = self._current()
        return version.first_load + len(version.loads()) - 1

    @property
    def replaced_at(self) -> int:
        """The load number of the last overwrite. Rows have only been appended since."""
        return self._current().replaced_at

    @property
    def load_count(self) -> int:
        """The number of load directories in the current version."""
        return len(self._current().loads())

    @property
    def load_names(self) -> list[str]:
        """The IDs of all named loads, including those merged by a rewrite."""
        if not self.exists():
            return []
        version = self._current()
        load_ids = [
            n for n in version.loads() if n != _BASE and not n.startswith(_UNNAMED)
        ]
        return [*version.merged_loads, *load_ids]

    def read(self, with_helpers: bool = False) -> DataFrame:
        """Read a snapshot that excludes later writes. Partitioned tables add ``period_start``."""
        version = self._current()
        return version.read() if with_helpers else version.hide_helpers(version.read())

    def read_created(self, days: Days) -> DataFrame:
        """Read the rows created on ``days``, using predicate pushdown to skip other dates."""
        version = self._current()
        return version.hide_helpers(
            version.read().filter(days.has_day(day_column_name()))
        )

    def read_since(self, load_number: int) -> DataFrame:
        """Read the rows added after ``load_number``, using predicate pushdown to skip the rest."""
        version = self._current()
        return version.hide_helpers(
            version.read().filter(col(LOAD_NUMBER) > load_number)
        )

    def read_loaded(self, days: Days) -> DataFrame:
        """Read the rows loaded on ``days``, pruning partitions outside that range."""
        df = self.read().filter(days.has_day("load_date"))
        mode = self.partition_mode
        if mode is None:
            return df
        return df.filter(
            col(PERIOD).between(period_start(lit(days.first), mode), days.last)
        )

    def create_if_absent(
        self, schema: StructType, partition_mode: str | None = None
    ) -> None:
        """Create an empty table. An existing table keeps its schema and partition mode."""
        if not self.exists():
            with self._pending() as staging_dir:
                _Version.start(
                    staging_dir, schema, partition_mode, None, _build_history(1, 1)
                )
                self._promote(staging_dir)

    def append(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append ``rows`` atomically and return them as read back from the table.

        Passing ``load_id`` makes the append idempotent: if that load already exists, ``rows`` is
        not evaluated and the existing load is returned.
        """
        self.create_if_absent(rows.schema)
        version = self._current()
        target_dir = version.load_folder(load_id or f"{_UNNAMED}{uuid4().hex}")
        if not target_dir.exists():
            with self._pending() as staging_dir:
                version.write(
                    rows, staging_dir, lit(self.last_load + 1), sort_by_day=True
                )
                staging_dir.rename_to(target_dir)
        self._changed()
        return version.hide_helpers(version.read_folder(target_dir))

    def replace(
        self,
        rows: DataFrame,
        partition_mode: str | None = None,
        properties: Mapping[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        load_names: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may derive from it, and return the result.

        ``verify`` validates the staged rows before commit; if it raises, the table is unchanged.
        ``load_names`` lists the IDs of the loads covered by the new contents.
        """
        load_number = self.last_load + 1
        history = _build_history(load_number, load_number, load_names)
        metadata = rows.schema, partition_mode, properties, history
        return self._write_version(rows, lit(load_number), metadata, verify)

    def rearrange(
        self,
        rows: DataFrame,
        partition_mode: str | None,
        verify: Callable[[DataFrame], None],
        **extra_properties: Any,
    ) -> DataFrame:
        """Rewrite the table's own rows, with helper columns, in a new layout; see ``replace``.

        Load numbers, table properties and load IDs are preserved.
        """
        history = _build_history(self.last_load + 1, self.replaced_at, self.load_names)
        properties = self.properties | extra_properties
        metadata = self._current().schema, partition_mode, properties, history
        return self._write_version(rows, col(LOAD_NUMBER), metadata, verify)

    def rows_in_storage(self) -> int:
        """Count the rows stored across all versions, including partially deleted ones."""
        reader = self._folder.spark.read.schema(f"{LOAD_NUMBER} long")
        return reader.parquet(
            *map(str, self._versions()), recursiveFileLookup=True
        ).count()

    def superseded(self, keep: int = 0) -> list[str]:
        """List the paths of old versions that jobs no longer read, except the latest ``keep``."""
        return [str(path) for path in self._versions()[: -1 - keep]]

    def drop_superseded(self, keep: int = 0) -> None:
        """Delete old versions written by this instance, except the latest ``keep`` of them.

        Versions from other runs are left to the owner's retention policy; see ``superseded``.
        """
        while len(self._own_versions) > keep + 1:
            _delete(self._own_versions.pop(0))

    def _write_version(
        self,
        rows: DataFrame,
        load_number: Column,
        description: tuple,
        verify: Callable[[DataFrame], None] | None,
    ) -> DataFrame:
        with self._pending() as staging_dir:
            version = _Version.start(staging_dir, *description)
            version.write(rows, version.load_folder(_BASE), load_number)
            if verify:
                verify(version.hide_helpers(version.read()))
            self._promote(staging_dir)
        return self.read()

    def _versions(self) -> list[SharedPath]:
        names = filter(_VERSION.fullmatch, self._folder.child_names())
        return [
            self._folder / name
            for name in sorted(names, key=lambda name: int(name[1:]))
        ]

    def _current(self) -> _Version:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"there is no table at {self._folder}")
        if self._opened is None or self._opened.folder.name != versions[-1].name:
            self._opened = _Version.open(versions[-1])
        return self._opened

    @contextmanager
    def _pending(self) -> Iterator[SharedPath]:
        staging_dir = self._folder / f"pending-{uuid4().hex}"
        try:
            yield staging_dir
        except Exception:
            _delete(staging_dir)
            raise

    def _promote(self, staging_dir: SharedPath) -> None:
        next_version = (
            max((int(path.name[1:]) for path in self._versions()), default=0) + 1
        )
        target_dir = self._folder / f"v{next_version:06d}"
        staging_dir.rename_to(target_dir)
        self._own_versions.append(target_dir)
        self._changed()

    def _changed(self) -> None:
        if self._on_change:
            self._on_change(self)


def _build_history(
    first_load: int, replaced_at: int, merged_loads: Sequence[str] = ()
) -> dict[str, Any]:
    return {
        "first_load": first_load,
        "replaced_at": replaced_at,
        "merged_loads": [*merged_loads],
    }


def _delete(owned_dir: SharedPath) -> None:
    fs, path = owned_dir.hadoop
    fs.delete(path, True)
