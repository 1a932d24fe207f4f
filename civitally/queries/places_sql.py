"""DuckDB SQL equivalents of the grid and district queries in ``places``."""

from civitally.queries.shared_sql import HAS_VALID_COORDINATES

HEATMAP_GRID = f"""
SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS complaint_count,
       first(complaint_type ORDER BY n DESC, complaint_type) FILTER (complaint_type IS NOT NULL)
           AS top_type
FROM (SELECT cells_per_degree, floor(latitude * cells_per_degree)::BIGINT AS cell_y,
             floor(longitude * cells_per_degree)::BIGINT AS cell_x,
             lower(complaint_type) AS complaint_type, count(*) AS n
      FROM (SELECT *, unnest([16, 64, 256, 1024]) AS cells_per_degree
            FROM complaints WHERE {HAS_VALID_COORDINATES})
      GROUP BY 1, 2, 3, 4)
GROUP BY 1, 2, 3"""

GRID_HOTSPOTS = """
WITH grid AS (
    SELECT cell_y, unnest(range(-9856, -9728)) AS cell_x
    FROM (SELECT unnest(range(10496, 10592)) AS cell_y)),
cells AS (
    SELECT cell_y, cell_x, count(unique_key) AS n
    FROM grid LEFT JOIN complaints
      ON floor(latitude * 256) = cell_y AND floor(longitude * 256) = cell_x
    GROUP BY ALL),
around AS (
    SELECT own.cell_y, own.cell_x, own.n AS complaint_count,
           sum(near.n)::BIGINT AS neighbourhood_count, count(*) AS w
    FROM cells AS own JOIN cells AS near
      ON near.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
     AND near.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
    GROUP BY 1, 2, 3)
SELECT * EXCLUDE (w),
       (neighbourhood_count - (SELECT avg(n) FROM cells) * w)
           / ((SELECT nullif(stddev_pop(n), 0) FROM cells) * sqrt((12288 * w - w * w) / 12287))
           AS z_score
FROM around WHERE z_score > 1.96"""

_DISTRICT_ASSIGNMENT_CTES = """
WITH rings AS (
    FROM districts WHERE len(boundary) >= 3 AND len(boundary)
        = len([v FOR v IN boundary IF isfinite(v.latitude) AND isfinite(v.longitude)])),
edges AS (
    SELECT district_id, a.latitude AS y1, a.longitude AS x1, b.latitude AS y2, b.longitude AS x2
    FROM (SELECT district_id, unnest(boundary) AS a, unnest(boundary[2:] || boundary[:1]) AS b
          FROM rings)),
inside AS (
    SELECT unique_key, district_id
    FROM complaints JOIN edges ON latitude >= least(y1, y2) AND latitude < greatest(y1, y2)
    WHERE isfinite(longitude) AND longitude > x1 + (latitude - y1) * (x2 - x1) / (y2 - y1)
    GROUP BY ALL HAVING count(*) & 1 = 1),
placed AS (
    FROM complaints
    JOIN (SELECT unique_key, min(district_id) AS district_id FROM inside GROUP BY unique_key)
         USING (unique_key)
    JOIN (SELECT district_id, district_name, population FROM districts) USING (district_id))"""

DISTRICT_ASSIGNMENT = f"""{_DISTRICT_ASSIGNMENT_CTES}
SELECT unique_key, district_id, district_name FROM complaints LEFT JOIN placed USING (unique_key)"""

DISTRICT_HOTSPOTS = f"""{_DISTRICT_ASSIGNMENT_CTES}
SELECT district_id, complaint_type, n AS complaint_count,
       CASE WHEN population > 0 THEN 1000 * n / population END AS per_1000_residents,
       (n / sum(n) OVER (PARTITION BY district_id))
           / (sum(n) OVER (PARTITION BY complaint_type) / sum(n) OVER ()) AS concentration
FROM (SELECT district_id, population, lower(complaint_type) AS complaint_type, count(*) AS n
      FROM placed GROUP BY 1, 2, 3)"""

DISTRICT_PEAK_HOURS = f"""{_DISTRICT_ASSIGNMENT_CTES}
SELECT district_id,
       (row_number() OVER (PARTITION BY district_id ORDER BY n DESC, weekday, hour))::INTEGER
           AS rank,
       weekday, hour, n AS complaint_count,
       n / sum(n) OVER (PARTITION BY district_id) AS district_share
FROM (SELECT district_id, dayofweek(created_date)::INTEGER AS weekday,
             hour(created_date)::INTEGER AS hour, count(*) AS n
      FROM placed WHERE created_date IS NOT NULL GROUP BY 1, 2, 3)
QUALIFY rank <= 5"""
