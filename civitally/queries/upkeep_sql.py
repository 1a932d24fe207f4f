"""DuckDB SQL reference queries for ``upkeep``."""

from civitally.queries.shared_sql import FIELDS, STAGED, parse_sql

_LEGACY = f"""(
    SELECT *, count(key) OVER (PARTITION BY key) > 1 AS repeated
    FROM {parse_sql("legacy_complaints")})"""

SCHEMA_REBUILD = f"""
SELECT key AS unique_key, filed AS created_date, complaint_type[:100] AS complaint_type,
       descriptor[:100] AS descriptor, lat AS latitude, lon AS longitude
FROM {_LEGACY} WHERE key IS NOT NULL AND NOT (malformed OR overlong OR repeated)"""

SCHEMA_REBUILD_OFFENDERS = f"""
SELECT {FIELDS}, concat_ws(',',
    CASE WHEN unique_key IS NULL THEN 'null_key' WHEN key IS NULL THEN 'bad_key' END,
    CASE WHEN created_date IS NOT NULL AND filed IS NULL THEN 'bad_created_date' END,
    CASE WHEN latitude IS NOT NULL AND lat IS NULL THEN 'bad_latitude' END,
    CASE WHEN longitude IS NOT NULL AND lon IS NULL THEN 'bad_longitude' END,
    CASE WHEN overlong THEN 'too_long' END,
    CASE WHEN repeated THEN 'repeated_key' END) AS reason
FROM {_LEGACY} WHERE key IS NULL OR malformed OR overlong OR repeated"""

SCHEMA_REBUILD_ABORT = f"""
SELECT reason, offending_rows, max(offending_rows) OVER () = 0 AS migrated,
       (SELECT count(*) FROM legacy_complaints) AS rows_after
FROM (UNPIVOT (
    SELECT count(*) FILTER (unique_key IS NULL) AS null_key,
           count(unique_key) - count(key) AS bad_key,
           count(created_date) - count(filed) AS bad_created_date,
           count(latitude) - count(lat) AS bad_latitude,
           count(longitude) - count(lon) AS bad_longitude,
           count(*) FILTER (overlong) AS too_long,
           count(*) FILTER (repeated) AS repeated_key
    FROM {_LEGACY}) ON COLUMNS(*) INTO NAME reason VALUE offending_rows)"""

_MART_ROWS = {
    "dim_time": "count(*)",
    "dim_complaint_type": "count(DISTINCT [complaint_type])",
    "dim_location": "count(DISTINCT [latitude, longitude])",
}

FREE_REPLACED_TABLES = f"""
SELECT 'legacy_complaints' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM legacy_complaints) AS rows_freed, row_count AS rows_stored
FROM ({SCHEMA_REBUILD})""" + "".join(
    f"""
UNION ALL
SELECT '{mart}', {count_expr},
       {count_expr} FILTER (created_date < '2025-04-01') + {count_expr} FILTER (created_date < '2025-05-01'),
       {count_expr}
FROM {STAGED}""" for mart, count_expr in _MART_ROWS.items()
)

LAYOUT_CLUSTER = f"SELECT {FIELDS} FROM complaints"

PARTITION_MODE_CHANGE = f"""
SELECT {FIELDS}, load_date, date_trunc('month', load_date)::DATE AS period_start
FROM partitioned_complaints"""

PARTITION_BOUNDS = " UNION ALL ".join(
    f"""
SELECT '{mode}' AS mode, period_start, (period_start + INTERVAL 1 {mode})::DATE AS period_end,
       'complaints_{mode}_' || strftime(period_start, '{pattern}') AS partition_name, row_count
FROM (SELECT date_trunc('{mode}', load_date)::DATE AS period_start, count(*) AS row_count
      FROM partitioned_complaints GROUP BY ALL)"""
    for mode, pattern in (("day", "%Y%m%d"), ("week", "%Y%m%d"), ("month", "%Y%m"))
)
