"""Atomically migrate an all-string complaints table to the typed, keyed schema."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_if, lit, when

from civitally.functions.labels import truncate_label, first_overlong_label
from civitally.models.reports import PASS_THROUGH_REPORTS, publish_reports
from civitally.operators.cleaning import is_unparsable, with_parsed_columns
from civitally.operators.joins import join_lookup
from civitally.schemas import COMPLAINT, FIELDS, KEY, LABELS
from civitally.storage.scratch import materialize
from civitally.storage.tables import Table
from civitally.storage.views import Views
from civitally.storage.warehouse import Warehouse

PASS_THROUGH_VIEW = "staging_as_written"
DUPLICATE_KEY_REASON = "repeated_key"

_PARSED_KEY = f"parsed_{KEY}"


class MigrationAbortedError(ValueError):
    """Raised when rows violate the typed schema. ``offences`` maps each reason to its row count."""

    def __init__(self, violation_counts: Mapping[str, int]):
        summary = ", ".join(
            f"{reason}: {count}" for reason, count in violation_counts.items() if count
        )
        super().__init__(
            f"the migration was aborted and the table is unchanged ({summary})"
        )
        self.offences = dict(violation_counts)


def _row_violation_conditions() -> dict[str, Column]:
    return {
        "null_key": col(KEY).isNull(),
        "bad_key": is_unparsable(KEY),
        "bad_created_date": is_unparsable("created_date"),
        "bad_latitude": is_unparsable("latitude"),
        "bad_longitude": is_unparsable("longitude"),
        "too_long": first_overlong_label().isNotNull(),
    }


def list_violation_reasons() -> list[str]:
    """Return every reason a row can fail migration."""
    return [*_row_violation_conditions(), DUPLICATE_KEY_REASON]


def get_quarantine_table(warehouse: Warehouse, table: Table) -> Table:
    """Return the table that stores invalid rows of ``table``, unchanged, with their ``reason``."""
    return warehouse.table(f"{table.name}_set_aside")


def publish_pass_through_views(views: Views, source: str) -> None:
    """Publish the pass-through staging view over ``source`` and its three report views."""
    staging_view = views.publish(PASS_THROUGH_VIEW, f"SELECT * FROM {source}")
    publish_reports(views, PASS_THROUGH_REPORTS, staging_view)


def migrate(
    warehouse: Warehouse, table: Table, set_aside: bool = False, keep: int = 0
) -> None:
    """Migrate ``table`` to the typed schema in place and recreate its views.

    Any invalid row raises ``MigrationAbortedError`` before anything changes, unless ``set_aside``
    is enabled to quarantine invalid rows first. If the table is already typed, only the views are
    recreated, so a run interrupted after the swap is safe to retry. Superseded versions written by
    this run are deleted, except for the latest ``keep``.
    """
    df = table.read()
    if mismatched_columns := set(df.columns) ^ set(FIELDS):
        raise ValueError(
            f"{table.name} must have exactly the six fields; see {sorted(mismatched_columns)}"
        )
    if dict(df.dtypes) != {
        field.name: field.dataType.simpleString() for field in COMPLAINT
    }:
        parsed_df = with_parsed_columns(df)
        if set_aside:
            parsed_df = _quarantine_invalid_rows(
                materialize(parsed_df), get_quarantine_table(warehouse, table)
            )
        _copy_with_validation(parsed_df, table)
    publish_pass_through_views(warehouse.views, warehouse.views.expose(table))
    table.drop_superseded(keep)


def _quarantine_invalid_rows(
    parsed_df: DataFrame, quarantine_table: Table
) -> DataFrame:
    """Quarantine invalid rows, including all rows that share a key, and return the valid rows."""
    grouped_by_key = parsed_df.filter(col(_PARSED_KEY).isNotNull()).groupBy(_PARSED_KEY)
    duplicate_keys_df = grouped_by_key.agg(F.count("*").alias("copies")).filter(
        col("copies") > 1
    )
    conditions = {
        **_row_violation_conditions(),
        DUPLICATE_KEY_REASON: col("copies").isNotNull(),
    }
    reason = concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
    validated_df = join_lookup(
        parsed_df, duplicate_keys_df, [_PARSED_KEY], "left"
    ).withColumn("reason", reason)
    quarantine_table.replace(
        validated_df.filter(col("reason") != "")
        .select(*FIELDS, "reason")
        .hint("rebalance")
    )
    return validated_df.filter(col("reason") == "")


def _count_violations(parsed_df: DataFrame) -> tuple[int, dict[str, int]]:
    """Return the total row count and violation counts by reason, using one scan and one shuffle."""
    conditions = _row_violation_conditions()
    key_counts_df = parsed_df.groupBy(_PARSED_KEY).agg(
        F.count("*").alias("rows"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    is_duplicate = col(_PARSED_KEY).isNotNull() & (col("rows") > 1)
    key_counts_df = key_counts_df.withColumn(
        DUPLICATE_KEY_REASON, when(is_duplicate, col("rows"))
    )
    sum_exprs = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("rows", *list_violation_reasons())
    )
    counts = key_counts_df.agg(*sum_exprs).first().asDict()
    return counts.pop("rows"), counts


def _copy_with_validation(parsed_df: DataFrame, table: Table) -> None:
    expected_count, violation_counts = _count_violations(parsed_df)
    if any(violation_counts.values()):
        raise MigrationAbortedError(violation_counts)

    def verify_row_count(written_df: DataFrame) -> None:
        if (actual_count := written_df.count()) != expected_count:
            raise RuntimeError(
                f"the new {table.name} has {actual_count} rows instead of {expected_count}"
            )

    typed_columns = (
        (truncate_label(name) if name in LABELS else col(f"parsed_{name}")).alias(name)
        for name in FIELDS
    )
    table.replace(parsed_df.select(*typed_columns), verify=verify_row_count)
