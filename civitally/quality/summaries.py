"""Summaries of warnings and failures per check run, built from log lines or stored results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    count_if,
    format_string,
    sort_array,
    split,
    struct,
    upper,
    when,
)


def as_log_lines(results_df: DataFrame) -> DataFrame:
    """Format check results as log lines, using source and check name as the sort key."""
    line = format_string(
        "check %s.%s %s %d rows", "source", "check_name", upper("status"), "failures"
    )
    return results_df.select(
        "run_ts",
        struct("source", "check_name").alias("line_no"),
        line.alias("line_text"),
    )


def summarise_runs(log_lines_df: DataFrame) -> DataFrame:
    """Count and collect the warning and failure lines per ``run_ts``, and flag the latest run.

    WARN and FAIL match as whole words only, so a totals line such as ``WARN=1`` is not counted.
    """
    words = split("line_text", " ")
    is_warning = array_contains(words, "WARN")
    is_failure = array_contains(words, "FAIL")
    issue_lines = collect_list(
        when(is_warning | is_failure, struct("line_no", "line_text"))
    )
    runs_df = log_lines_df.groupBy("run_ts").agg(
        count_if(is_warning).alias("warnings"),
        count_if(is_failure).alias("failures"),
        array_join(sort_array(issue_lines)["line_text"], "\n").alias("entries"),
    )
    latest_run_ts = log_lines_df.agg(F.max("run_ts")).scalar()
    return runs_df.withColumn("is_latest", col("run_ts") == latest_run_ts)
