"""DuckDB SQL reference queries for the exact (non-approximate) queries in ``trends``."""

from civitally.queries.models_sql import SUMMARY_DAILY
from civitally.queries.shared_sql import STAGED, STAGED_LOADS

_DAILY_WEATHER = """(
    SELECT observed_at::DATE AS complaint_day,
           avg(temperature_c) FILTER (isfinite(temperature_c)) AS mean_temperature_c,
           avg(rain_mm) FILTER (isfinite(rain_mm)) AS mean_rain_mm
    FROM (SELECT DISTINCT * FROM weather_readings) GROUP BY 1)"""

DAILY_TOP_TYPES = f"""
SELECT complaint_day,
       (row_number() OVER (PARTITION BY complaint_day
                           ORDER BY complaint_count DESC, complaint_type NULLS LAST))::INTEGER
           AS rank,
       complaint_type, complaint_count,
       complaint_count / sum(complaint_count) OVER (PARTITION BY complaint_day) AS day_share
FROM ({SUMMARY_DAILY}) QUALIFY rank <= 3"""

DASHBOARD_COUNTS = f"""
SELECT grouping(complaint_type) = 1 AS is_total, complaint_type,
       count(*) FILTER (age = 0) AS today_count,
       count(*) FILTER (age < 7) AS week_count,
       count(*) FILTER (age BETWEEN 7 AND 13) AS previous_week_count,
       count(*) AS to_date_count,
       week_count / nullif(previous_week_count, 0) AS week_ratio
FROM (SELECT complaint_type, DATE '2025-05-30' - created_date::DATE AS age FROM {STAGED_LOADS})
WHERE age >= 0 GROUP BY ROLLUP (complaint_type)"""

WEEKDAY_HOUR_PROFILE = f"""
SELECT complaint_type, dayofweek(created_date)::INTEGER AS weekday,
       hour(created_date)::INTEGER AS hour, count(*) AS complaint_count,
       count(*) / sum(count(*)) OVER (PARTITION BY complaint_type) AS type_share
FROM {STAGED} GROUP BY 1, 2, 3"""

DAILY_VOLUME_ANOMALIES = f"""
WITH calendar AS (
    SELECT complaint_type,
           unnest(range(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 DAY))::DATE
               AS complaint_day
    FROM (SELECT DISTINCT complaint_type FROM {STAGED})),
filled AS (
    SELECT c.complaint_type, c.complaint_day, coalesce(complaint_count, 0) AS complaint_count
    FROM calendar AS c LEFT JOIN ({SUMMARY_DAILY}) AS s
      ON c.complaint_type IS NOT DISTINCT FROM s.complaint_type
     AND c.complaint_day = s.complaint_day),
scaled AS (
    SELECT *, sum(complaint_count) OVER earlier AS total,
           28 * complaint_count - total AS excess,
           greatest(28 * sum(complaint_count * complaint_count) OVER earlier - total * total,
                    28 * 28) AS spread
    FROM filled
    WINDOW earlier AS (PARTITION BY complaint_type ORDER BY complaint_day
                       ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT complaint_type, complaint_day, complaint_count, total / 28 AS baseline_mean,
       excess / sqrt(spread) AS score
FROM scaled WHERE complaint_day >= '2024-01-29' AND excess * excess > 9 * spread"""

WEATHER_DAILY_SUMMARY = f"""
SELECT complaint_type, complaint_day, complaint_count, mean_temperature_c, mean_rain_mm
FROM ({SUMMARY_DAILY}) LEFT JOIN {_DAILY_WEATHER} USING (complaint_day)"""

WEATHER_CORRELATION = f"""
WITH counts AS ({SUMMARY_DAILY}),
usable AS (
    FROM {_DAILY_WEATHER} WHERE mean_temperature_c IS NOT NULL AND mean_rain_mm IS NOT NULL
     AND complaint_day IN (SELECT complaint_day FROM counts)),
series AS (
    SELECT types.complaint_type, usable.*, coalesce(complaint_count, 0) AS n
    FROM (SELECT DISTINCT complaint_type FROM counts) AS types
    LEFT JOIN usable ON true
    LEFT JOIN counts ON counts.complaint_type IS NOT DISTINCT FROM types.complaint_type
                    AND counts.complaint_day = usable.complaint_day)
SELECT complaint_type, count(complaint_day) AS days,
       nullif(corr(n, mean_temperature_c), 'NaN') AS temperature_corr,
       nullif(corr(n, mean_rain_mm), 'NaN') AS rain_corr
FROM series GROUP BY complaint_type"""

WEATHER_AT_COMPLAINT = """
SELECT unique_key, reading_id, observed_at, temperature_c, rain_mm
FROM complaints LEFT JOIN weather_readings
  ON observed_at <= created_date AND observed_at >= created_date - INTERVAL 3 HOUR
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY observed_at DESC, reading_id) = 1"""
