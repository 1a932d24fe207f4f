"""Tests that vacuum deletes only table versions written and replaced by the same run."""

from pathlib import Path

import pytest

from civitally.cli import main
from civitally.plans import migration, retention
from civitally.schemas import TEXT_COMPLAINT
from civitally.storage.warehouse import Warehouse
from tests.helpers import (
    complaint,
    complaints,
    create_dataframe,
    collect_sorted_rows,
    text,
)


def write_mart_versions(warehouse, *row_counts):
    for row_count in row_counts:
        warehouse.table("mart").replace(
            complaints(warehouse.spark, map(complaint, range(row_count)))
        )


def test_vacuum_deletes_oldest_versions_first_and_is_idempotent(warehouse):
    write_mart_versions(warehouse, 1, 2, 4)

    for versions_to_keep, freed_rows, stored_rows in ((1, 1, 6), (0, 2, 4), (0, 0, 4)):
        report_df = retention.vacuum_old_versions(warehouse, ["mart"], versions_to_keep)
        assert collect_sorted_rows(report_df) == [("mart", 4, freed_rows, stored_rows)]
    with pytest.raises(ValueError):
        retention.vacuum_old_versions(warehouse, ["mart"], keep=-1)


def test_data_from_other_writers_is_preserved_and_reported(spark, warehouse, capsys):
    write_mart_versions(Warehouse(spark, str(warehouse.root), warehouse.views), 1)
    unrelated_file = Path(str(warehouse.root), "mart", "note.txt")
    unrelated_file.write_text("not a version")
    write_mart_versions(warehouse, 2, 4)

    assert collect_sorted_rows(retention.vacuum_old_versions(warehouse, ["mart"])) == [
        ("mart", 4, 2, 5)
    ]
    assert unrelated_file.exists()
    assert main(["storage", "--warehouse", str(warehouse.root)]) == 0
    assert "|mart|4|5|1|" in capsys.readouterr().out.replace(" ", "")


def test_vacuum_preserves_table_after_aborted_migration(spark, warehouse):
    table = warehouse.table("legacy")
    table.replace(create_dataframe(spark, [text(1), text(1)], TEXT_COMPLAINT))
    with pytest.raises(migration.MigrationAbortedError):
        migration.migrate(warehouse, table)

    assert collect_sorted_rows(
        retention.vacuum_old_versions(warehouse, ["legacy"])
    ) == [("legacy", 2, 0, 2)]
