"""DuckDB SQL equivalents of the queries in ``quality``."""

from civitally.queries.shared_sql import (
    FIELDS,
    STAGED,
    STAGED_LOADS,
    STORABLE,
    deduplicate_sql,
    is_new_key_sql,
    stage_sql,
)

_NOT_NULL = ("unique_key", "created_date", "complaint_type", "latitude", "longitude")
_COMPARED = ("created_date", "complaint_type", "descriptor", "latitude", "longitude")
_ACCEPTED = "('Noise', 'Illegal Parking', 'Blocked Driveway')"
_BAD_LATITUDE = "latitude IS NULL OR isnan(latitude) OR abs(latitude) > 90"
_BAD_LONGITUDE = "longitude IS NULL OR isnan(longitude) OR abs(longitude) > 180"

DQ_NOT_NULL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, unique_key, created_date FROM {STAGED_LOADS} WHERE {name} IS NULL"""
    for name in _NOT_NULL
)

DQ_UNIQUE = f"""
SELECT unique_key, count(*) AS n_records FROM {STAGED_LOADS}
WHERE unique_key IS NOT NULL GROUP BY ALL HAVING n_records > 1"""

DQ_ACCEPTED_VALUES = f"""
SELECT complaint_type, count(*) AS n_records,
       complaint_type IN {_ACCEPTED.lower()} AS accepted_ignoring_case
FROM {STAGED} WHERE complaint_type NOT IN {_ACCEPTED} GROUP BY complaint_type"""

DQ_LATITUDE_RANGE = f"SELECT {FIELDS} FROM {STAGED} WHERE {_BAD_LATITUDE}"

DQ_LONGITUDE_RANGE = f"SELECT {FIELDS} FROM {STAGED} WHERE {_BAD_LONGITUDE}"

DQ_KEY_CASTABLE = """
SELECT unique_key, count(*) AS n_records, (sum(count(*)) OVER ())::BIGINT AS total_offending
FROM legacy_complaints WHERE NOT regexp_full_match(unique_key, '[0-9]+')
GROUP BY unique_key ORDER BY unique_key LIMIT 10"""

_FAILURES = {
    **{f"not_null_{name}": f"count(*) FILTER ({name} IS NULL)" for name in _NOT_NULL},
    "unique_key": "count(DISTINCT unique_key) FILTER (copies > 1)",
    "accepted_values": f"count(DISTINCT complaint_type) FILTER (complaint_type NOT IN {_ACCEPTED})",
    "latitude_range": f"count(*) FILTER ({_BAD_LATITUDE})",
    "longitude_range": f"count(*) FILTER ({_BAD_LONGITUDE})",
}

_ALL_CHECK_RESULTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source, '{check_name}' AS check_name, {failure_count_expr} AS failures
FROM (SELECT *, count(*) OVER (PARTITION BY unique_key) AS copies FROM {stage_sql(table)})"""
    for table in ("complaints", "partitioned_complaints")
    for check_name, failure_count_expr in _FAILURES.items()
)

DQ_SUITE = f"""
SELECT TIMESTAMP '2025-06-01 01:00:00' AS run_ts, source, check_name,
       CASE check_name WHEN 'accepted_values' THEN 'warn' ELSE 'error' END AS severity, failures,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END
           AS status
FROM ({_ALL_CHECK_RESULTS})"""

DQ_SUMMARY = """
SELECT run_ts, count(*) FILTER (warns) AS warnings, count(*) FILTER (fails) AS failures,
       coalesce(string_agg(line_text, chr(10) ORDER BY line_no) FILTER (warns OR fails), '')
           AS entries,
       run_ts = max(run_ts) OVER () AS is_latest
FROM (SELECT *, contains(' ' || line_text || ' ', ' WARN ') AS warns,
             contains(' ' || line_text || ' ', ' FAIL ') AS fails
      FROM check_logs)
GROUP BY run_ts"""

DQ_SUITE_SUMMARY = f"""
SELECT run_ts, count(*) FILTER (status = 'warn') AS warnings,
       count(*) FILTER (status = 'fail') AS failures,
       coalesce(string_agg(printf('check %s.%s %s %d rows', source, check_name, upper(status),
                                  results.failures), chr(10) ORDER BY source, check_name)
                    FILTER (status <> 'pass'), '') AS entries,
       true AS is_latest
FROM ({DQ_SUITE}) AS results GROUP BY run_ts"""

_ANY_DIFFERENCE = " OR ".join(
    f"k.{name} IS DISTINCT FROM p.{name}" for name in _COMPARED
)

TABLE_RECONCILE = f"""
SELECT unique_key,
       CASE WHEN count(p.unique_key) = 0 THEN 'only_keyed'
            WHEN count(k.unique_key) = 0 THEN 'only_partitioned'
            WHEN bool_or({_ANY_DIFFERENCE}) THEN 'differs'
            WHEN count(*) > 1 THEN 'repeated' END AS status,
       count(p.unique_key) AS partitioned_rows
FROM complaints AS k FULL JOIN partitioned_complaints AS p USING (unique_key)
WHERE unique_key IS NOT NULL GROUP BY 1 HAVING status IS NOT NULL"""

_CHANGED = ", ".join(
    f"CASE WHEN r.{name} IS DISTINCT FROM k.{name} THEN '{name}' END"
    for name in _COMPARED
)

IGNORED_CHANGES = f"""
SELECT arrival, unique_key, concat_ws(',', {_CHANGED}) AS changed_columns
FROM {STORABLE} AS r JOIN complaints AS k USING (unique_key) WHERE changed_columns <> ''"""

BACKFILL_GAPS = f"""
WITH needy AS (
    SELECT created_date::DATE AS day, count(*) AS keys,
           count(*) FILTER ({is_new_key_sql("complaints")}) AS missing
    FROM {deduplicate_sql(STORABLE)} GROUP BY day HAVING missing * 10 > keys),
starts AS (SELECT day AS start_date FROM needy WHERE day - 1 NOT IN (SELECT day FROM needy))
SELECT start_date, max(day) AS end_date, count(*)::INTEGER AS days,
       sum(keys)::BIGINT AS source_keys, sum(missing)::BIGINT AS missing_keys
FROM needy ASOF JOIN starts ON day >= start_date GROUP BY start_date"""

HIGH_WATER_LOSSES = f"""
WITH timed AS {STAGED_LOADS},
loads AS (SELECT load_date, max(created_date) AS latest FROM timed GROUP BY load_date),
marks AS (
    SELECT load_date,
           (SELECT max(latest) FROM loads AS earlier WHERE earlier.load_date < loads.load_date)
               AS high_water
    FROM loads)
SELECT load_date, high_water, count(*) AS loaded,
       count(*) FILTER (coalesce(created_date > high_water, true)) AS appended,
       count(*) FILTER (created_date = high_water) AS lost_equal,
       count(*) FILTER (created_date < high_water) AS lost_late
FROM timed JOIN marks USING (load_date) GROUP BY load_date, high_water"""
