"""DuckDB SQL reference implementations of the queries in ``loads``."""

from civitally.queries.shared_sql import (
    BATCHES,
    CLEAN,
    FIELDS,
    PAGE_RECORDS,
    STORABLE,
    WEEK_START,
    clean_sql,
    deduplicate_sql,
    is_new_key_sql,
    filter_storable_sql,
)

_NOT_KEYED = is_new_key_sql("complaints")
_NOT_PARTITIONED = is_new_key_sql("partitioned_complaints")

_RUNS = f"""
WITH runs AS (
    SELECT run_date, records,
           CASE WHEN NOT fetched_whole THEN 'fetch_failed' WHEN records = 0 THEN 'skipped'
                WHEN missing <> '' THEN 'missing_columns' ELSE 'loaded' END AS status
    FROM {BATCHES}),
fetched_records AS (
    SELECT *, row_number() OVER (ORDER BY run_date, page_id, position) AS arrival
    FROM {PAGE_RECORDS} WHERE run_date IN (SELECT run_date FROM runs WHERE status = 'loaded')),
clean AS {clean_sql("fetched_records", "arrival, run_date")},
accepted AS {filter_storable_sql("clean")}"""

DAILY_RUN = f"""{_RUNS}
SELECT lower(complaint_type) AS complaint_type, count(*) AS total_complaints,
       min(created_date) AS first_seen, max(created_date) AS last_seen,
       count(*) FILTER (is_added) AS added
FROM (SELECT {FIELDS}, false AS is_added FROM complaints
      UNION ALL
      SELECT {FIELDS}, true
      FROM {deduplicate_sql("accepted", "run_date = DATE '2025-05-31'")} WHERE {_NOT_KEYED})
WHERE created_date IS NOT NULL GROUP BY 1"""

DAILY_CATCHUP_RUNS = f"""{_RUNS},
offered AS {deduplicate_sql("accepted")},
outcomes AS (
    SELECT run_date,
           CASE WHEN arrival NOT IN (SELECT arrival FROM clean) THEN 'dropped'
                WHEN arrival NOT IN (SELECT arrival FROM accepted) THEN 'rejected'
                WHEN arrival IN (SELECT arrival FROM offered WHERE {_NOT_KEYED}) THEN 'inserted'
                ELSE 'duplicate' END AS outcome,
           arrival IN (SELECT arrival FROM offered WHERE {_NOT_PARTITIONED}) AS into_partitions
    FROM fetched_records)
SELECT run_date, status, count(outcome) AS fetched,
       count(*) FILTER (outcome = 'dropped') AS dropped,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'duplicate') AS duplicate,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (into_partitions) AS partitioned_inserted
FROM runs LEFT JOIN outcomes USING (run_date) GROUP BY run_date, status"""

FIRST_RUN_LOAD = f"""
SELECT {FIELDS}, DATE '2025-07-01' AS load_date, {WEEK_START}
FROM {deduplicate_sql(STORABLE, "created_date::DATE BETWEEN '2024-06-30' AND '2025-06-30'")}"""

BACKFILL_RANGE = f"""
SELECT day, count(unique_key) AS offered,
       count(unique_key) FILTER ({_NOT_KEYED}) AS keyed_inserted,
       count(unique_key) FILTER ({_NOT_PARTITIONED}) AS partitioned_inserted
FROM (SELECT range::DATE AS day FROM range(DATE '2024-01-01', DATE '2025-06-01', INTERVAL 1 DAY))
LEFT JOIN {deduplicate_sql(STORABLE, "created_date::DATE BETWEEN '2024-01-01' AND '2025-05-31'")}
       ON created_date::DATE = day
GROUP BY day"""

RESUME_STOPPED_LOAD = f"""
SELECT {FIELDS}, created_date::DATE AS load_date, {WEEK_START}
FROM complaints WHERE created_date IS NOT NULL AND {_NOT_PARTITIONED}"""

NEW_KEYS_ANTI_JOIN = (
    f"SELECT arrival, {FIELDS} FROM {deduplicate_sql(STORABLE, _NOT_KEYED)}"
)

LOAD_INSERT_IGNORE = f"""
SELECT {FIELDS} FROM complaints UNION ALL SELECT {FIELDS} FROM ({NEW_KEYS_ANTI_JOIN})"""

_READS = {
    "day": "created_date::DATE = DATE '2025-01-21'",
    "month": "date_trunc('month', created_date) = DATE '2025-05-01'",
    "night": "created_date >= '2025-05-31 18:00:00' AND created_date < '2025-06-01 06:00:00'",
    "type": "complaint_type = 'Blocked Driveway'",
    "type_week": """complaint_type = 'Noise'
                    AND created_date::DATE BETWEEN '2025-05-28' AND '2025-06-03'""",
}

TIME_RANGE_READS = f"WITH keyed AS ({LOAD_INSERT_IGNORE}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS read_name, {FIELDS} FROM keyed WHERE {condition}"
    for name, condition in _READS.items()
)

LOAD_PARTITIONED = f"""
SELECT *, {WEEK_START}
FROM (SELECT {FIELDS}, load_date FROM partitioned_complaints
      UNION ALL
      SELECT {FIELDS}, fetch_date FROM {deduplicate_sql(STORABLE, _NOT_PARTITIONED)})"""

LOAD_AUDIT = f"""
SELECT fetch_date AS load_date, count(*) AS total,
       count(*) FILTER (is_inserted) AS inserted,
       count(*) FILTER (NOT is_inserted AND NOT overlong) AS duplicate,
       count(*) FILTER (overlong) AS rejected
FROM (SELECT *, arrival IN (SELECT arrival FROM {deduplicate_sql(STORABLE, _NOT_PARTITIONED)})
                AS is_inserted
      FROM {CLEAN})
GROUP BY fetch_date"""

LOAD_REJECTS = f"""
SELECT arrival, {FIELDS},
       CASE WHEN length(rtrim(complaint_type, ' ')) > 100 THEN 'complaint_type is too long'
            ELSE 'descriptor is too long' END AS reject_reason
FROM {CLEAN} WHERE overlong"""
