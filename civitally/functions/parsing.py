"""Strict parsing of keys, timestamps and coordinates. Malformed values become null.

Spark's casts accept far more than the source format allows ('1.5d', 'NaN', '2025-1-1', zone
offsets, control characters). A regex therefore validates the format first, and the cast then
rejects invalid values such as February 30, hour 25, two decimal points or 64-bit overflow.
The patterns never backtrack, so matching takes linear time even on very long malformed input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from civitally.functions.names import quoted

# In Java regexes, \d matches ASCII digits only.
_INTEGER_PATTERN = r"[+-]?+\d++"
_DECIMAL_PATTERN = r"[+-]?+\.?+\d[\d.eE+-]*+"
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?+)?+"


def _try_cast_sql(column: str, pattern: str, data_type: str) -> str:
    col_sql = quoted(column)
    return rf"try_cast(if({col_sql} RLIKE r'\A *+{pattern} *+\z', {col_sql}, NULL) AS {data_type})"


def parse_key(column: str) -> Column:
    """Parse a 64-bit integer from ASCII digits, allowing a sign and surrounding spaces."""
    return expr(_try_cast_sql(column, _INTEGER_PATTERN, "BIGINT"))


def parse_time(column: str) -> Column:
    """Parse an ISO date with an optional time of day as a ``TIMESTAMP_NTZ``."""
    return expr(_try_cast_sql(column, _TIMESTAMP_PATTERN, "TIMESTAMP_NTZ"))


def parse_coordinate(column: str) -> Column:
    """Parse a decimal number as a double. Values that overflow, such as '1e999', become null."""
    cast_sql = _try_cast_sql(column, _DECIMAL_PATTERN, "DOUBLE")
    return expr(f"nullif(nullif({cast_sql}, double('inf')), double('-inf'))")


PARSERS = {
    "unique_key": parse_key,
    "created_date": parse_time,
    "latitude": parse_coordinate,
    "longitude": parse_coordinate,
}
