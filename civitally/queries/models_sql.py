"""DuckDB SQL equivalents of the queries in ``models``."""

from civitally.queries.shared_sql import FIELDS, STAGED, STAGED_LOADS

_TIME_COLUMNS = """created_date, created_date::DATE AS complaint_date,
       hour(created_date)::INTEGER AS hour, dayofweek(created_date)::INTEGER AS weekday"""

STAGING_VIEW = f"SELECT {FIELDS} FROM {STAGED}"

DIM_TIME = f"SELECT {_TIME_COLUMNS} FROM {STAGED}"

DIM_COMPLAINT_TYPE = f"""
SELECT complaint_type, count(*) AS total_complaints,
       min(created_date) AS first_seen, max(created_date) AS last_seen
FROM {STAGED} GROUP BY ALL"""

DIM_LOCATION = f"SELECT latitude, longitude, count(*) AS complaint_count FROM {STAGED} GROUP BY ALL"

SUMMARY_DAILY = f"""
SELECT complaint_type, created_date::DATE AS complaint_day, count(*) AS complaint_count
FROM {STAGED} GROUP BY ALL"""

TREND_DAILY = f"""
SELECT created_date::DATE::TIMESTAMP AS day, complaint_type, count(*) AS total
FROM {STAGED} GROUP BY ALL ORDER BY day"""

TOP_TYPES = f"""
SELECT complaint_type, count(*) AS total FROM {STAGED}
GROUP BY ALL ORDER BY total DESC, complaint_type NULLS LAST LIMIT 50"""

SUMMARY_BY_TYPE = (
    "SELECT complaint_type, count(*) AS total FROM complaints GROUP BY ALL"
)

TREND_MONTHLY = """
SELECT date_trunc('month', created_date)::TIMESTAMP AS month, count(*) AS total
FROM complaints GROUP BY ALL"""

TOP_TYPE_DESCRIPTOR = """
SELECT complaint_type, descriptor, count(*) AS total FROM complaints
GROUP BY ALL ORDER BY total DESC, complaint_type NULLS LAST, descriptor NULLS LAST LIMIT 50"""

VIEW_SUMMARY = """
SELECT complaint_type, created_date::DATE AS complaint_day, count(*) AS complaint_count
FROM partitioned_complaints GROUP BY ALL"""

VIEW_LOCATION = "SELECT latitude, longitude, complaint_type FROM partitioned_complaints"

VIEW_RECENT = f"""
SELECT {FIELDS}, load_date FROM partitioned_complaints
WHERE created_date::DATE BETWEEN '2025-05-24' AND '2025-05-30'"""

TOP_TYPES_LOADED = """
SELECT complaint_type, count(*) AS count FROM partitioned_complaints
WHERE load_date BETWEEN '2025-05-01' AND '2025-05-31'
GROUP BY ALL ORDER BY count DESC, complaint_type NULLS LAST LIMIT 10"""

TOP_TYPES_IN_LOAD_RANGE = TOP_TYPES_LOADED


def _describe_models_sql(materialization: str, *models: tuple[str, str, str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{name}' AS model, '{materialization}' AS materialized, count(*) AS row_count,
       coalesce(sum({count_expr}), 0)::BIGINT AS complaint_total
FROM ({query})""" for name, query, count_expr in models)


MATERIALIZE_MARTS = _describe_models_sql(
    "table",
    ("dim_time", DIM_TIME, "1"),
    ("dim_time_incremental", DIM_TIME, "1"),
    ("dim_complaint_type", DIM_COMPLAINT_TYPE, "total_complaints"),
    ("dim_location", DIM_LOCATION, "complaint_count"),
)

_VIEWS = _describe_models_sql(
    "view",
    ("staging_view", STAGING_VIEW, "1"),
    ("summary_daily", SUMMARY_DAILY, "complaint_count"),
    ("trend_daily", TREND_DAILY, "total"),
    ("top_types", TOP_TYPES, "total"),
)

MODEL_BUILD = f"{MATERIALIZE_MARTS} UNION ALL {_VIEWS}"

MATERIALIZE_VIEWS = f"""
SELECT complaint_type, count(*) AS view_total,
       count(*) FILTER (created_date < '2025-05-01') AS mart_before_refresh,
       count(*) AS mart_after_refresh
FROM {STAGED} GROUP BY ALL"""

HIGH_WATER_FILTER = f"""
SELECT {FIELDS}, load_date FROM partitioned_complaints
WHERE created_date > ALL (SELECT max(created_date) FROM {STAGED_LOADS}
                          WHERE load_date <= '2025-03-31' GROUP BY load_date)"""

DIM_TIME_INCREMENTAL = f"""
WITH source AS {STAGED_LOADS},
first_run AS (SELECT created_date FROM source WHERE load_date <= '2024-12-31'),
second_run AS (
    FROM first_run UNION ALL
    SELECT created_date FROM source WHERE load_date <= '2025-03-31'
       AND coalesce(created_date > (SELECT max(created_date) FROM first_run), true)),
third_run AS (
    FROM second_run UNION ALL
    SELECT created_date FROM source
    WHERE coalesce(created_date > (SELECT max(created_date) FROM second_run), true))
SELECT {_TIME_COLUMNS} FROM third_run"""

DIM_LOCATION_MERGE = f"""
SELECT latitude, longitude, count(*) AS complaint_count, max(load_date) AS last_load_date
FROM {STAGED_LOADS} GROUP BY ALL"""

RECENT_VIEW_ROLLOVER = """
SELECT as_of, (SELECT count(*) FROM partitioned_complaints WHERE load_date = as_of) AS loaded,
       count(created_date) AS row_count,
       min(created_date) AS first_created, max(created_date) AS last_created
FROM (SELECT DATE '2025-05-29' + range::INTEGER AS as_of FROM range(10))
LEFT JOIN partitioned_complaints
       ON load_date <= as_of AND created_date::DATE BETWEEN as_of - 6 AND as_of
GROUP BY as_of"""
