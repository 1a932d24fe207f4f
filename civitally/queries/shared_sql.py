"""Shared DuckDB SQL fragments for parsing, cleaning and staging."""

FIELDS = "unique_key, created_date, complaint_type, descriptor, latitude, longitude"
FIELD_NAMES = "['" + FIELDS.replace(", ", "', '") + "']"

HAS_VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
WEEK_START = "date_trunc('week', load_date)::DATE AS period_start"

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?)?"


def _parse_coordinate_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), '{_NUMBER}')
                     AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def parse_sql(raw_relation: str) -> str:
    """Return SQL that adds parsed ``key``, ``filed``, ``lat``, ``lon`` and validation flags."""
    return f"""(
    SELECT *,
        CASE WHEN regexp_full_match(trim(unique_key, ' '), '[+-]?[0-9]+')
             THEN try_cast(unique_key AS BIGINT) END AS key,
        CASE WHEN regexp_full_match(trim(created_date, ' '), '{_TIME}')
              AND trim(created_date, ' ') NOT LIKE '0000%'
             THEN try_cast(trim(created_date, ' ') AS TIMESTAMP) END AS filed,
        {_parse_coordinate_sql("latitude")} AS lat,
        {_parse_coordinate_sql("longitude")} AS lon,
        {FIELDS.replace(",", " IS NULL OR")} IS NULL AS incomplete,
        (unique_key IS NOT NULL AND key IS NULL) OR (created_date IS NOT NULL AND filed IS NULL)
            OR (latitude IS NOT NULL AND lat IS NULL) OR (longitude IS NOT NULL AND lon IS NULL)
            AS malformed,
        coalesce(length(rtrim(complaint_type, ' ')) > 100 OR length(rtrim(descriptor, ' ')) > 100,
                 false) AS overlong
    FROM {raw_relation})"""


def clean_sql(raw_relation: str, extra_columns: str) -> str:
    """Return SQL for complete, well-formed typed rows, with ``extra_columns`` and ``overlong``."""
    return f"""(
    SELECT {extra_columns}, key AS unique_key, filed AS created_date, complaint_type, descriptor,
           lat AS latitude, lon AS longitude, overlong
    FROM {parse_sql(raw_relation)} WHERE NOT incomplete AND NOT malformed)"""


def filter_storable_sql(clean_relation: str) -> str:
    """Return SQL that drops ``overlong`` rows and truncates text columns to 100 characters."""
    return f"""(
    SELECT * EXCLUDE (overlong)
        REPLACE (complaint_type[:100] AS complaint_type, descriptor[:100] AS descriptor)
    FROM {clean_relation} WHERE NOT overlong)"""


def deduplicate_sql(relation: str, condition: str = "true") -> str:
    """Return SQL that filters on ``condition`` and keeps the first row to arrive for each key."""
    return f"""(
    SELECT * FROM {relation} WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY arrival) = 1)"""


def is_new_key_sql(table: str) -> str:
    """Return a SQL predicate that is true when a row's key is not in ``table``."""
    return f"unique_key NOT IN (SELECT unique_key FROM {table} WHERE unique_key IS NOT NULL)"


def stage_sql(table: str) -> str:
    """Return SQL that applies the staging model to ``table``."""
    return f"""(
    SELECT * REPLACE (unique_key::VARCHAR AS unique_key, lower(complaint_type) AS complaint_type)
    FROM {table} WHERE created_date IS NOT NULL)"""


CLEAN = clean_sql("raw_records", "arrival, fetch_date")
STORABLE = filter_storable_sql(CLEAN)
STAGED = stage_sql("complaints")
STAGED_LOADS = stage_sql("partitioned_complaints")

PAGES = """(
    SELECT *,
        CASE WHEN json_valid(body) THEN body END::JSON AS document,
        json_extract(document, '$[*]') AS objects,
        coalesce(http_status < 400 AND json_type(document) = 'ARRAY'
                 AND len([o FOR o IN objects IF json_type(o) IS DISTINCT FROM 'OBJECT']) = 0,
                 false) AS readable
    FROM api_pages)"""

_TEXT_FIELDS = ", ".join(
    f"record ->> '$.{name}' AS {name}" for name in FIELDS.split(", ")
)

PAGE_RECORDS = f"""(
    SELECT page_id, position::INTEGER AS position, run_date, record, {_TEXT_FIELDS}
    FROM (SELECT page_id, run_date, unnest(objects) AS record,
                 generate_subscripts(objects, 1) AS position
          FROM {PAGES} WHERE readable))"""

BATCHES = f"""(
    SELECT run_date, fetched_whole, coalesce(records, 0) AS records,
           CASE WHEN records > 0 THEN coalesce(array_to_string(
               [name FOR name IN {FIELD_NAMES} IF NOT list_contains(names, name)], ','), '')
           ELSE '' END AS missing
    FROM (SELECT run_date, bool_and(readable) AS fetched_whole FROM {PAGES} GROUP BY run_date)
    LEFT JOIN (SELECT run_date, count(*) AS records, flatten(list(json_keys(record))) AS names
               FROM {PAGE_RECORDS} GROUP BY run_date) USING (run_date))"""
