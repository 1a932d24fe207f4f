"""End-to-end CLI tests, from the initial load through warehouse maintenance."""

from datetime import date

import pytest

from civitally.cli import main
from civitally.plans.backfill import REPORT_TABLE
from civitally.schemas import TEXT_COMPLAINT
from tests.helpers import api_pages, body, raw_records, collect_sorted_rows, text


@pytest.fixture
def run(spark, warehouse):
    def run_command(command: str) -> int:
        return main([*command.split(), "--warehouse", str(warehouse.root)])

    return run_command


def test_warehouse_load_and_maintenance_commands(
    spark, warehouse, run, tmp_path, capsys
):
    records_dir, pages_dir, landing_dir = (
        str(tmp_path / name) for name in ("records", "pages", "landed")
    )
    raw_records(spark, [text(1, "2024-08-01"), text(2, "2023-01-01")]).write.parquet(
        records_dir
    )
    api_pages(spark, [(5, 200, body(text(3))), (6, 503, "")]).write.parquet(pages_dir)
    raw_records(spark, [text(3), text(4)]).write.json(landing_dir)

    assert run(f"load --records {records_dir} --run-date 2025-05-04 --first-run") == 0
    assert (
        run(f"daily --pages {pages_dir} --run-date 2025-05-05 --load-date 2025-05-06")
        == 0
    )
    assert run(f"catch-up --pages {pages_dir} --start 2025-05-05 --end 2025-05-06") == 1
    assert (
        run(f"backfill --records {records_dir} --start 2023-01-01 --end 2023-01-02")
        == 0
    )
    assert run(f"stream keyed_load {landing_dir}") == 0
    for command in (
        "resume",
        "cluster",
        "repartition month",
        "build-models --select dim_*",
    ):
        assert run(command) == 0
    assert run("check") == 0
    assert run("merge-locations") == 0

    assert collect_sorted_rows(warehouse.keyed.read().select("unique_key")) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    periods = dict(
        warehouse.partitioned.read().select("unique_key", "period_start").collect()
    )
    assert (periods[2], periods[4]) == (date(2023, 1, 1), date(2025, 5, 1))
    capsys.readouterr()
    assert run("superseded") == 0
    assert f"{warehouse.root}/complaints/v000001" in capsys.readouterr().out.split()
    assert run("superseded --keep 1") == 0
    assert f"{warehouse.root}/complaints/v000001" not in capsys.readouterr().out.split()


def test_long_backfill_report_is_printed_and_saved_without_truncation(
    spark, warehouse, run, tmp_path, capsys
):
    records_dir = str(tmp_path / "records")
    raw_records(spark, [text(1, "2025-05-31")]).write.parquet(records_dir)

    assert (
        run(f"backfill --records {records_dir} --start 2024-01-01 --end 2025-05-31")
        == 0
    )

    report_df = warehouse.table(REPORT_TABLE).read()
    assert report_df.selectExpr("count(*)", "sum(keyed_inserted)").first() == (517, 1)
    assert capsys.readouterr().out.count("\n|202") == 517


def test_aborted_migration_returns_nonzero_exit_code(spark, warehouse, run, tmp_path):
    legacy_dir = str(tmp_path / "legacy")
    spark.createDataFrame([text(1), text("x")], TEXT_COMPLAINT).write.parquet(
        legacy_dir
    )

    assert run(f"import-table complaints {legacy_dir}") == 0
    assert run(f"import-table complaints {legacy_dir}") == 1
    assert run("migrate complaints") == 1
    assert run("migrate complaints --set-aside") == 0
    assert collect_sorted_rows(warehouse.keyed.read().select("unique_key")) == [(1,)]


def test_backfill_requires_start_and_end_dates(run):
    with pytest.raises(SystemExit):
        run("backfill --records anywhere --start 2025-01-01")


def test_query_writes_all_result_rows(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "top")

    assert (
        main(["query", "top_types", "--data-dir", data_dir, "--output", output_dir])
        == 0
    )
    assert spark.read.parquet(output_dir).count() == 50
