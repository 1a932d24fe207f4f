"""Data quality checks. A check finds violations in staged rows and passes when there are none."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    lower,
    struct,
    when,
)

from civitally.functions.geo import in_range
from civitally.functions.numbers import any_of
from civitally.models.staging import stage
from civitally.operators.frames import union_all
from civitally.schemas import KEY, POINT

# Columns that must be non-null in staged rows, and complaint types accepted without a warning.
NOT_NULL_COLUMNS = (
    "unique_key",
    "created_date",
    "complaint_type",
    "latitude",
    "longitude",
)
ACCEPTED_TYPES = ("Noise", "Illegal Parking", "Blocked Driveway")

_STORED_KEY = "stored_key"


@dataclass(frozen=True)
class RowCheck:
    """A check evaluated on each row independently. All row checks share a single scan."""

    name: str
    violated: Column
    severity: str = "error"


@dataclass(frozen=True)
class TypeCheck:
    """A check evaluated on each distinct complaint type, in the same scan as the row checks."""

    name: str
    violated: Column
    severity: str = "error"


@dataclass(frozen=True)
class TableCheck:
    """A check defined by a function that takes the staged DataFrame and returns its violations."""

    name: str
    violations: Callable[[DataFrame], DataFrame]
    severity: str = "error"


Check = RowCheck | TypeCheck | TableCheck


def stage_for_checks(complaints_df: DataFrame) -> DataFrame:
    """Stage complaints and keep the stored key, which is cheaper to shuffle than a string."""
    return stage(complaints_df, f"{KEY} AS {_STORED_KEY}")


def find_null_violations(
    staged: DataFrame, columns: Sequence[str] = NOT_NULL_COLUMNS
) -> DataFrame:
    """Return one row for each null value in ``columns``."""
    null_cols = array_compact(
        array(*(when(col(name).isNull(), name) for name in columns))
    )
    incomplete_df = staged.filter(any_of(col(name).isNull() for name in columns))
    return incomplete_df.select(
        explode(null_cols).alias("column_name"), KEY, "created_date"
    )


def repeated_keys(staged: DataFrame) -> DataFrame:
    """Return duplicate non-null keys with their counts. Expects ``stage_for_checks`` output."""
    by_key = staged.filter(col(_STORED_KEY).isNotNull()).groupBy(_STORED_KEY)
    duplicates_df = by_key.agg(F.count("*").alias("n_records")).filter(
        col("n_records") > 1
    )
    return duplicates_df.select(col(_STORED_KEY).cast("string").alias(KEY), "n_records")


def find_unaccepted_types(
    staged: DataFrame,
    accepted_types: Sequence[str] = ACCEPTED_TYPES,
    ignore_case: bool = False,
) -> DataFrame:
    """Return each non-null complaint type that is not in ``accepted_types``, with its count.

    Staged types are lowercase, so capitalised values only match when ``ignore_case`` is set.
    """
    complaint_type = col("complaint_type")
    unaccepted_df = staged.filter(~complaint_type.isin(*accepted_types))
    counts_df = unaccepted_df.groupBy(complaint_type).agg(
        F.count("*").alias("n_records")
    )
    matches_lowercase = lower(complaint_type).isin(
        *(value.lower() for value in accepted_types)
    )
    flagged_df = counts_df.withColumn("accepted_ignoring_case", matches_lowercase)
    return (
        flagged_df.filter(~col("accepted_ignoring_case")) if ignore_case else flagged_df
    )


def is_invalid_coordinate(column_name: str) -> Column:
    """Return whether ``latitude`` or ``longitude`` is null, NaN or out of range."""
    return col(column_name).isNull() | ~in_range(column_name)


def find_non_digit_keys(raw_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` keys that are not all digits, with the total invalid row count."""
    invalid_df = raw_df.filter(~col(KEY).rlike(r"\A[0-9]++\z"))
    key_counts_df = invalid_df.groupBy(KEY).agg(F.count("*").alias("n_records"))
    total = key_counts_df.agg(F.sum("n_records")).scalar()
    return key_counts_df.orderBy(KEY).limit(limit).withColumn("total_offending", total)


def standard_checks() -> list[Check]:
    """Return the nine checks applied on every run."""
    # The stored key is null whenever the staged one is, and needs no cast.
    required = {
        name: col(_STORED_KEY if name == KEY else name) for name in NOT_NULL_COLUMNS
    }
    return [
        *(
            RowCheck(f"not_null_{name}", column.isNull())
            for name, column in required.items()
        ),
        TableCheck("unique_key", repeated_keys),
        TypeCheck(
            "accepted_values", ~col("complaint_type").isin(*ACCEPTED_TYPES), "warn"
        ),
        *(RowCheck(f"{name}_range", is_invalid_coordinate(name)) for name in POINT),
    ]


def run_checks(staged: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run each check on each source and return its ``severity``, ``failures`` and ``status``."""

    def to_result(source: str, check: Check, failures: Column) -> Column:
        return struct(
            lit(source).alias("source"),
            lit(check.name).alias("check_name"),
            lit(check.severity).alias("severity"),
            failures.alias("failures"),
        )

    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    type_checks = [check for check in checks if isinstance(check, TypeCheck)]
    table_checks = [check for check in checks if isinstance(check, TableCheck)]
    result_dfs = []
    for source, df in staged.items():
        counts = {
            f"failures_{i}": count_if(check.violated)
            for i, check in enumerate(row_checks)
        }
        type_counts_df = df.groupBy("complaint_type").agg(
            F.count("*"), *(count.alias(name) for name, count in counts.items())
        )
        totals = (coalesce(F.sum(name), lit(0)) for name in counts)
        aggs = [
            to_result(source, check, total) for check, total in zip(row_checks, totals)
        ]
        aggs += [
            to_result(source, check, count_if(check.violated)) for check in type_checks
        ]
        # Add zero counts so that table checks with no violations still produce a result row.
        aggs += [to_result(source, check, lit(0)) for check in table_checks]
        result_dfs.append(
            type_counts_df.agg(array(*aggs).alias("all")).select(inline("all"))
        )
        for check in table_checks:
            failed_df = check.violations(df).select(
                to_result(source, check, lit(1)).alias("one")
            )
            result_dfs.append(failed_df.select("one.*"))
    status = (
        when(col("failures") == 0, "pass")
        .when(col("severity") == "warn", "warn")
        .otherwise("fail")
    )
    return (
        union_all(result_dfs)
        .groupBy("source", "check_name", "severity")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("status", status)
    )
