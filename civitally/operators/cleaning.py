"""Convert raw string records to typed rows that conform to the table schemas.

Every step is a narrow projection or filter, so it runs in the scan stage and supports streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from civitally.functions.clock import Days
from civitally.functions.labels import (
    truncate_label,
    is_over_length,
    first_overlong_label,
)
from civitally.functions.numbers import any_of
from civitally.functions.parsing import PARSERS, parse_time
from civitally.operators.frames import with_columns_no_pushdown
from civitally.schemas import FIELDS, KEY, LABELS


class MissingColumnsError(ValueError):
    """Raised when a non-empty batch is missing a required column."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"required columns are missing: {', '.join(missing)}")
        self.missing = list(missing)


def require_fields(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns and the six required fields.

    Raises ``MissingColumnsError`` if a required column is missing, since cleaning would otherwise
    silently drop every record. An empty batch returns no rows, regardless of its schema.
    """
    missing = [name for name in FIELDS if name not in df.columns]
    if missing:
        if df.isStreaming or not df.isEmpty():
            raise MissingColumnsError(missing)
        cols_to_add = [name for name in (*keep, *FIELDS) if name not in df.columns]
        df = df.withColumns({name: lit(None).cast("string") for name in cols_to_add})
    return df.select(*keep, *FIELDS)


def has_null_field() -> Column:
    """Return whether any required field is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in FIELDS))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any required field. Empty strings do not count as null."""
    return df.filter(~has_null_field())


def coerce_types(df: DataFrame, parsed: bool = False) -> DataFrame:
    """Parse the key, timestamp and coordinates in place, setting each invalid value to null.

    If ``parsed`` is true, reuse the values from ``with_parsed_columns``. The raw string columns
    are then optional.
    """
    if parsed:
        renames = {f"parsed_{name}": name for name in PARSERS}
        return df.drop(*PARSERS).withColumnsRenamed(renames)
    return with_columns_no_pushdown(
        df, {name: parse(name) for name, parse in PARSERS.items()}
    )


def with_parsed_columns(df: DataFrame) -> DataFrame:
    """Add ``parsed_<field>`` for the key, timestamp and coordinates, keeping the raw columns."""
    return with_columns_no_pushdown(
        df, {f"parsed_{name}": parse(name) for name, parse in PARSERS.items()}
    )


def is_unparsable(*fields: str) -> Column:
    """Return whether any of ``fields`` is non-null but failed to parse.

    Checks all parsed fields by default. Requires the columns from ``with_parsed_columns``.
    """
    failed = (
        f"({name} IS NOT NULL AND parsed_{name} IS NULL)" for name in fields or PARSERS
    )
    return expr(" OR ".join(failed))


def clean(
    df: DataFrame, keep: Sequence[str] = ("arrival",), parsed: bool = False
) -> DataFrame:
    """Return typed rows whose required fields are all non-null and parsable.

    The ``keep`` columns are passed through. Labels, duplicate keys and out-of-range coordinates
    are left for downstream loads and checks to handle. If ``parsed`` is true, reuse the values
    from ``with_parsed_columns`` instead of parsing again.
    """
    if parsed:
        return drop_incomplete(require_fields(coerce_types(df, parsed=True), keep))
    return drop_incomplete(coerce_types(drop_incomplete(require_fields(df, keep))))


def _may_be_created_in(days: Days) -> Column:
    # ISO strings sort chronologically, so this predicate allows data skipping on the raw column.
    # Values with leading spaces sort differently and must be included separately.
    raw_date = col("created_date")
    in_range = (raw_date >= days.first.isoformat()) & (
        raw_date < days.until.isoformat()
    )
    return in_range | raw_date.startswith(" ")


def filter_by_created_date(df: DataFrame, days: Days) -> DataFrame:
    """Return the raw records whose ``created_date`` parses and falls within ``days``."""
    candidates = df.filter(_may_be_created_in(days))
    timestamped = with_columns_no_pushdown(
        candidates, {"created_at": parse_time("created_date")}
    )
    return timestamped.filter(days.has_time("created_at")).drop("created_at")


def clean_days(df: DataFrame, days: Days) -> DataFrame:
    """Apply ``clean`` to complaints created on ``days``, prefiltering to avoid parsing the rest."""
    candidates = require_fields(df, ["arrival"]).filter(_may_be_created_in(days))
    return clean(candidates).filter(days.has_time())


def validate_label_lengths(df: DataFrame) -> DataFrame:
    """Check label lengths, adding ``outcome`` ('ok', 'cut', 'rejected') and ``refused_column``.

    Labels are truncated as they would be on write, or set to null for rejected rows.
    """
    is_valid = col("refused_column").isNull()
    outcome = (
        when(~is_valid, "rejected")
        .when(any_of(map(is_over_length, LABELS)), "cut")
        .otherwise("ok")
    )
    return df.withColumn("refused_column", first_overlong_label()).withColumns(
        {
            "outcome": outcome,
            **{label: when(is_valid, truncate_label(label)) for label in LABELS},
        }
    )


def with_reject_reason(df: DataFrame) -> DataFrame:
    """Add ``reject_reason`` to typed rows. It is null for rows that meet the table constraints.

    Labels are truncated in valid rows and left unchanged in rejected rows for inspection.
    """
    reason = when(col(KEY).isNull(), f"{KEY} is null").otherwise(
        concat(first_overlong_label(), lit(" is too long"))
    )
    is_valid = col("reject_reason").isNull()
    return df.withColumn("reject_reason", reason).withColumns(
        {
            label: when(is_valid, truncate_label(label)).otherwise(col(label))
            for label in LABELS
        }
    )


def filter_storable_rows(df: DataFrame) -> DataFrame:
    """Return the typed rows that meet the table constraints, with their labels truncated."""
    return (
        with_reject_reason(df)
        .filter(col("reject_reason").isNull())
        .drop("reject_reason")
    )
