"""Basic column profiling for any dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode

from civitally.functions.names import quoted


def _non_null_count_expr(column_name: str, data_type: str) -> str:
    column = quoted(column_name)
    if data_type in ("float", "double"):
        return f"count({column}) - count_if(isnan({column}))"
    return f"count({column})"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count in a single scan.

    NaN counts as missing in floating-point columns.
    """
    column_names, data_types = (lit(list(values)) for values in zip(*df.dtypes))
    counts_sql = ", ".join(_non_null_count_expr(*column) for column in df.dtypes)
    return (
        df.selectExpr("count(*) AS row_count", f"array({counts_sql}) AS counts")
        .select("row_count", posexplode("counts").alias("index", "non_null_count"))
        .select(
            get(column_names, "index").alias("column_name"),
            (col("index") + 1).alias("position"),
            get(data_types, "index").alias("data_type"),
            "row_count",
            "non_null_count",
        )
    )
