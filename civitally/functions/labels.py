"""Length validation and truncation for the two label columns, in Unicode code points."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, length, rtrim, substring, when

from civitally.schemas import LABELS

MAX_LABEL_LENGTH = 100


def is_over_length(label: str) -> Column:
    """Check whether the untrimmed label exceeds the length limit. Null for a null label."""
    return length(label) > MAX_LABEL_LENGTH


def first_overlong_label() -> Column:
    """Return the name of the first label over the limit, ignoring trailing spaces, or null."""
    return coalesce(
        *(when(length(rtrim(label)) > MAX_LABEL_LENGTH, label) for label in LABELS)
    )


def truncate_label(label: str) -> Column:
    """Truncate a label for storage. Labels that pass validation lose only trailing spaces."""
    return substring(label, 1, MAX_LABEL_LENGTH)
