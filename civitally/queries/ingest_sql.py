"""DuckDB SQL reference implementations of the queries in ``ingest``."""

from civitally.queries.shared_sql import (
    BATCHES,
    CLEAN,
    FIELD_NAMES,
    FIELDS,
    PAGE_RECORDS,
    PAGES,
    parse_sql,
)

_RAW = parse_sql("raw_records")

SOURCE_API_SCAN = f"""
SELECT page_id, position, run_date, {FIELDS} FROM {PAGE_RECORDS}
WHERE run_date >= DATE '2025-03-01' AND run_date < DATE '2025-07-01'
  AND run_date NOT IN (SELECT run_date FROM {PAGES} WHERE NOT readable)"""

SOURCE_FAILED_PAGES = f"""
SELECT run_date, page_id, http_status,
       CASE WHEN http_status >= 400 THEN 'HTTP status ' || http_status
            ELSE 'body is not a JSON array of objects' END AS failure
FROM {PAGES} WHERE NOT readable"""

SOURCE_JSON_DECODE = f"SELECT page_id, position, {FIELDS} FROM {PAGE_RECORDS}"

SOURCE_FIELD_CENSUS = f"""
SELECT field.key AS field_name, count(*) AS records,
       count(*) FILTER (field.type = 'NULL') AS null_records,
       count(DISTINCT run_date) AS run_days,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date,
       list_contains({FIELD_NAMES}, field.key) AS required
FROM {PAGE_RECORDS}, json_each(record) AS field GROUP BY field.key"""

SOURCE_WINDOW = f"""
SELECT arrival, fetch_date, {FIELDS} FROM {_RAW}
WHERE filed >= TIMESTAMP '2024-06-30' AND filed < TIMESTAMP '2025-07-01'"""

SOURCE_TABLE_SCAN = f"SELECT {FIELDS} FROM complaints"

SOURCE_PARQUET_PROFILE = " UNION ALL ".join(
    f"""
SELECT table_name, column_name, ordinal_position::INTEGER AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
            ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count, non_null_count
FROM information_schema.columns
JOIN (UNPIVOT (SELECT count(CASE WHEN typeof(COLUMNS(*)) <> 'DOUBLE'
                                   OR COLUMNS(*)::VARCHAR NOT LIKE '%nan' THEN COLUMNS(*) END)
               FROM {table})
      ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) USING (column_name)
WHERE table_name = '{table}'"""
    for table in (
        "raw_records",
        "legacy_complaints",
        "complaints",
        "partitioned_complaints",
    )
)

CLEAN_REQUIRED_COLUMNS = f"""
SELECT run_date, records,
       CASE WHEN records = 0 THEN 'skipped' WHEN missing <> '' THEN 'missing_columns'
            ELSE 'ok' END AS status,
       missing
FROM {BATCHES}"""

CLEAN_DROP_NULLS = f"SELECT arrival, {FIELDS} FROM {_RAW} WHERE NOT incomplete"

CLEAN_COERCE_TYPES = f"""
SELECT arrival, key AS unique_key, filed AS created_date, lat AS latitude, lon AS longitude
FROM {_RAW}"""

CLEAN_COMPLAINTS = f"SELECT arrival, {FIELDS} FROM {CLEAN}"

CLEAN_LENGTH_CONTRACT = f"""
SELECT arrival,
       CASE WHEN overlong THEN 'rejected'
            WHEN length(complaint_type) > 100 OR length(descriptor) > 100 THEN 'cut'
            ELSE 'ok' END AS outcome,
       CASE WHEN length(rtrim(complaint_type, ' ')) > 100 THEN 'complaint_type'
            WHEN overlong THEN 'descriptor' END AS refused_column,
       CASE WHEN NOT overlong THEN complaint_type[:100] END AS complaint_type,
       CASE WHEN NOT overlong THEN descriptor[:100] END AS descriptor
FROM {_RAW}"""

CLEAN_LOSS_REPORT = f"""
SELECT lower(complaint_type) AS complaint_type, count(*) AS total,
       count(*) FILTER (incomplete) AS missing_field,
       count(*) FILTER (NOT incomplete AND malformed) AS unparsable,
       count(*) FILTER (NOT incomplete AND NOT malformed AND overlong) AS too_long,
       count(*) FILTER (NOT incomplete AND NOT malformed AND NOT overlong) AS kept,
       (total - kept) / total AS lost_share
FROM {_RAW} GROUP BY 1"""

SINK_JSON_RECORDS = f"""
SELECT arrival, unique_key,
       epoch_ms(date_trunc('millisecond', created_date)) AS created_ms,
       date_trunc('millisecond', created_date) AS created_date, complaint_type, descriptor,
       coalesce(round(try_cast(latitude::VARCHAR AS DECIMAL(38, 20)), 10)::VARCHAR::DOUBLE,
                latitude) AS latitude,
       coalesce(round(try_cast(longitude::VARCHAR AS DECIMAL(38, 20)), 10)::VARCHAR::DOUBLE,
                longitude) AS longitude
FROM {CLEAN}"""
