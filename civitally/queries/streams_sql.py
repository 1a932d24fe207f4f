"""DuckDB SQL equivalents of the queries in ``streams``, after all input has been processed."""

from civitally.queries.models_sql import DIM_COMPLAINT_TYPE
from civitally.queries.shared_sql import (
    FIELDS,
    HAS_VALID_COORDINATES,
    STAGED,
    STAGED_LOADS,
    STORABLE,
    deduplicate_sql,
    parse_sql,
)

STREAM_CATCHUP_LOAD = f"SELECT {FIELDS} FROM {deduplicate_sql(STORABLE)}"

STREAM_DAILY_SUMMARY = f"""
SELECT lower(complaint_type) AS complaint_type, created_date::DATE AS complaint_day,
       count(*) AS complaint_count
FROM {deduplicate_sql(STORABLE)} GROUP BY 1, 2"""

STREAM_QUALITY_MONITOR = f"""
SELECT fetch_date, count(*) AS records,
       count(*) FILTER (incomplete) AS missing_field,
       count(*) FILTER (malformed) AS unparsable,
       count(*) FILTER (abs(lat) > 90 OR abs(lon) > 180) AS out_of_range,
       count(*) FILTER (filed::DATE < fetch_date - 1) AS late,
       count(*) FILTER (filed::DATE > fetch_date) AS future_dated
FROM {parse_sql("raw_records")} GROUP BY fetch_date"""

STREAM_WEEK_COUNTS = f"""
SELECT created_date::DATE + later::INTEGER AS as_of, complaint_type,
       count(*) FILTER (later = 0) AS today_count, count(*) AS week_count
FROM (SELECT *, unnest(range(7)) AS later FROM {STAGED_LOADS}) GROUP BY 1, 2"""

STREAM_TYPE_MART = DIM_COMPLAINT_TYPE

STREAM_LOCATION_BURSTS = f"""
WITH moments AS (
    SELECT latitude, longitude, created_date, count(*) AS n
    FROM {STAGED} WHERE {HAS_VALID_COORDINATES} GROUP BY ALL),
starts AS (
    SELECT latitude, longitude, created_date AS started_at FROM moments
    WINDOW in_order AS (PARTITION BY latitude, longitude ORDER BY created_date)
    QUALIFY coalesce(created_date > lag(created_date) OVER in_order + INTERVAL 60 MINUTE, true))
SELECT m.latitude, m.longitude, started_at, max(created_date) AS ended_at,
       sum(n)::BIGINT AS complaint_count
FROM moments AS m ASOF JOIN starts AS s
  ON m.latitude = s.latitude AND m.longitude = s.longitude AND created_date >= started_at
GROUP BY 1, 2, 3 HAVING complaint_count >= 3"""
