"""Decode the API's JSON responses into string-typed records and validate each daily batch.

A page is one HTTP response (``schemas.API_PAGE``). All pages of a ``run_date`` form one batch.
Records are decoded as maps because a struct cannot distinguish a missing field from a null one,
so a field removed upstream would silently cause every row to be dropped.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    min_by,
    posexplode_outer,
    regexp_replace,
    replace,
    reverse,
    sha1,
    size,
    when,
)

from civitally.functions.clock import Days
from civitally.operators.frames import with_columns_no_pushdown
from civitally.schemas import FIELDS
from civitally.storage.scratch import materialize

FIRST_ERROR_STATUS = 400

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # With the default limits, one very long value would make the whole page fail to parse.
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
# Prefilter for pages that may contain an unquoted number with a fraction or exponent. Requiring the
# closing delimiter avoids matching the seconds of a quoted timestamp, which nearly every page has.
_MAY_HAVE_FRACTION = r"[:,\[]\s*+-?[0-9]++[.eE][0-9eE+-]*+\s*+[,\]}]"
# Captures the text from the previous match up to the next unquoted number, then the number itself.
_NEXT_NUMBER = (
    r'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)

_log = logging.getLogger(__name__)


def _parse_page_records(pages_df: DataFrame) -> DataFrame:
    """Parse each page into ``objects`` (its records as maps), or record the error in ``failure``.

    Spark's parser would round decimal numbers to doubles. To preserve them, numbers in pages with
    ``has_fractions`` are wrapped in the ``mark`` marker and quoted; ``_strip_number_markers``
    reverses this. The marker is the hash of the body, so it cannot collide with the body's content.
    """
    helper_columns = {
        "mark": sha1("body"),
        "has_fractions": col("body").rlike(_MAY_HAVE_FRACTION),
    }
    pages_df = with_columns_no_pushdown(pages_df, helper_columns)
    replacement = concat(lit('$1"x'), "mark", lit("$2x"), "mark", lit('"'))
    body = when(
        col("has_fractions"), regexp_replace("body", lit(_NEXT_NUMBER), replacement)
    )
    # The parser also stops after the first JSON value, so it would accept trailing content.
    # Parsing [body, sentinel] forces it to consume the entire body.
    sentinel_suffix = concat(lit(',[{"'), "mark", lit('":""}]]'))
    wrapped_body = concat(lit("["), body.otherwise(col("body")), sentinel_suffix)
    pages_df = with_columns_no_pushdown(
        pages_df,
        {
            "framed": from_json(
                wrapped_body, "array<array<map<string,string>>>", _STRICT_JSON
            )
        },
    )
    objects = get("framed", 0)
    sentinel = get(get("framed", 1), 0)
    is_well_formed = (
        (size("framed") == 2)
        & array_contains(map_keys(sentinel), col("mark"))
        & forall(objects, lambda record: record.isNotNull())
    )
    is_http_error = col("http_status") >= FIRST_ERROR_STATUS
    failure = (
        when(is_http_error, concat(lit("HTTP status "), "http_status"))
        .when(is_well_formed, None)
        .otherwise("body is not a JSON array of objects")
    )
    return pages_df.withColumns(
        {"failure": failure, "objects": when(~is_http_error & is_well_formed, objects)}
    ).drop("framed", "body")


def _last_value(record: Column, field_name: Column) -> Column:
    """Return a field's value, using the last duplicate JSON key (a map lookup uses the first)."""
    position_from_end = array_position(reverse(map_keys(record)), field_name).cast(
        "int"
    )
    return get(map_values(record), size(record) - position_from_end)


def _strip_number_markers(value: Column) -> Column:
    """Remove the markers to restore the original text of each number, including nested ones."""
    marker = concat(lit("x"), "mark")
    quote = lit('"')
    stripped = value
    for delimiter in (concat(quote, marker), concat(marker, quote), marker):
        stripped = replace(stripped, delimiter)
    return when(col("has_fractions"), stripped).otherwise(value)


def decode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per record, or one row with a null ``position`` if a page has none.

    In addition to the page metadata and the six string fields, ``failure`` holds the page's error
    and ``has_<field>`` indicates whether the record contains the field, even with a null value.
    """
    records_df = _parse_page_records(pages_df).select(
        "page_id",
        "run_date",
        "fetched_at",
        "failure",
        "mark",
        "has_fractions",
        posexplode_outer("objects").alias("index", "record"),
    )
    return records_df.select(
        "page_id",
        (col("index") + 1).alias("position"),
        "run_date",
        "fetched_at",
        "failure",
        *(
            _strip_number_markers(_last_value(col("record"), lit(name))).alias(name)
            for name in FIELDS
        ),
        *(map_contains_key("record", name).alias(f"has_{name}") for name in FIELDS),
    )


def validate_batches(decoded_df: DataFrame) -> DataFrame:
    """Return the record count, ``status``, ``missing`` fields and fetch ``failure`` per run date.

    The status covers only readable pages: 'skipped' if there are no records, 'missing_columns' if a
    required field is absent from every record, otherwise 'ok'. ``failure`` describes the first
    unreadable page.
    """
    failed_page_id = when(col("failure").isNotNull(), col("page_id"))
    # Grouping by failure reason first keeps the large aggregation's buffers fixed-width,
    # so Spark can use hash aggregation.
    counts_by_reason_df = decoded_df.groupBy("run_date", "failure").agg(
        count("position").alias("records"),
        F.min(failed_page_id).alias("failed_page"),
        *(count_if(f"has_{name}").alias(name) for name in FIELDS),
    )
    failure_message = concat(lit("page "), "failed_page", lit(": "), "failure")
    batches_df = counts_by_reason_df.groupBy("run_date").agg(
        F.sum("records").alias("records"),
        concat_ws(",", *(when(F.sum(name) == 0, name) for name in FIELDS)).alias(
            "missing"
        ),
        min_by(failure_message, "failed_page").alias("failure"),
    )
    is_empty = col("records") == 0
    return batches_df.select(
        "run_date",
        "records",
        when(is_empty, "skipped")
        .when(col("missing") != "", "missing_columns")
        .otherwise("ok")
        .alias("status"),
        when(is_empty, "").otherwise(col("missing")).alias("missing"),
        "failure",
    )


def get_failed_pages(pages_df: DataFrame) -> DataFrame:
    """Return the pages that cause their run date to fail, each with its ``failure`` reason."""
    failed_pages_df = _parse_page_records(pages_df).filter(col("failure").isNotNull())
    return failed_pages_df.select("run_date", "page_id", "http_status", "failure")


def scan_pages(pages_df: DataFrame, days: Days) -> DataFrame:
    """Return the records for each run date in ``days`` that has no failed pages.

    A single failed page excludes its whole day, since the data would be incomplete. Each failed day
    is collected and logged with its reason; their number is bounded by the length of the date range.
    """
    decoded_df = materialize(decode_pages(pages_df.filter(days.has_day("run_date"))))
    failures_by_date = decoded_df.filter(col("failure").isNotNull()).groupBy("run_date")
    failed_dates = dict(failures_by_date.agg(min_by("failure", "page_id")).collect())
    for run_date, reason in sorted(failed_dates.items()):
        _log.warning("the fetch of %s failed: %s", run_date, reason)
    is_complete = ~col("run_date").isin(list(failed_dates))
    records_df = decoded_df.filter(col("position").isNotNull() & is_complete)
    return records_df.select("page_id", "position", "run_date", *FIELDS)


def profile_fields(pages_df: DataFrame) -> DataFrame:
    """Report how often and when each top-level field occurs in readable pages, to detect schema drift."""
    records_df = _parse_page_records(pages_df).select(
        "run_date", explode("objects").alias("record")
    )
    fields_df = records_df.withColumn(
        "field_name", explode(array_distinct(map_keys("record")))
    )
    is_null = _last_value(col("record"), col("field_name")).isNull()
    daily_counts_df = fields_df.groupBy("field_name", "run_date").agg(
        count("*").alias("records"), count_if(is_null).alias("null_records")
    )
    return daily_counts_df.groupBy("field_name").agg(
        F.sum("records").alias("records"),
        F.sum("null_records").alias("null_records"),
        count("*").alias("run_days"),
        F.min("run_date").alias("first_run_date"),
        F.max("run_date").alias("last_run_date"),
        col("field_name").isin(*FIELDS).alias("required"),
    )
