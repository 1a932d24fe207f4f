"""Partition boundaries and names for daily, weekly and monthly partitioning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    lit,
    substring,
    translate,
    trunc,
)

PARTITION_MODES = ("day", "week", "month")
DEFAULT_PARTITION_MODE = "week"


def validate_partition_mode(mode: str) -> str:
    """Return ``mode``, or raise ``ValueError`` if it is not a supported partition mode."""
    if mode not in PARTITION_MODES:
        raise ValueError(
            f"partition mode {mode!r} is not one of {', '.join(PARTITION_MODES)}"
        )
    return mode


def period_start(day: Column, mode: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    return day if validate_partition_mode(mode) == "day" else trunc(day, mode)


def period_end(start_date: Column, mode: str) -> Column:
    """Return the exclusive end date of the period beginning on ``start_date``."""
    if validate_partition_mode(mode) == "month":
        return add_months(start_date, 1)
    return date_add(start_date, 7 if mode == "week" else 1)


def partition_name(table_name: str, start_date: Column, mode: str) -> Column:
    """Build a partition name such as ``complaints_week_20241230`` or ``complaints_month_202412``."""
    date_digits = translate(start_date.cast("string"), "-", "")
    suffix_length = 6 if validate_partition_mode(mode) == "month" else 8
    return concat(
        lit(f"{table_name}_{mode}_"), substring(date_digits, 1, suffix_length)
    )
