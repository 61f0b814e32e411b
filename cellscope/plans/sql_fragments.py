"""Shared SQL fragments for the plain-SQL statements of the queries.

Each query module keeps, beside its DataFrame code, a SQL statement that
states the same result in portable SQL (DuckDB dialect) directly over the
raw feeds registered as views under their names: ``net_events``,
``net_events_text``, ``cell_export``, ``cell_export_nr`` and
``lau_features``. The tests run those statements and compare. These
fragments rebuild the warehouse inputs in SQL for a landing day of
2024-10-01.
"""

# The binary feed's rows of the 2024-10-01 day folder.
RAW_DAY_CTE = """raw_day AS (
    SELECT * FROM net_events WHERE year = 2024 AND month = 10 AND day = 1
)"""

# Compressed events of that folder, normalised to text ids with a date.
COMP_CTE = RAW_DAY_CTE + """,
comp_groups AS (
    SELECT user_id, cell_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts
    FROM raw_day
    GROUP BY user_id, cell_id, CAST(timestamp AS DATE), hour(timestamp)
),
comp AS (
    SELECT lower(hex(user_id)) AS user_id, cell_id, first_ts AS timestamp, CAST(first_ts AS DATE) AS date
    FROM comp_groups
    UNION ALL
    SELECT lower(hex(user_id)), cell_id, last_ts, CAST(last_ts AS DATE) FROM comp_groups
)"""

# Every event of the 2024-10-01 folder from both feeds, normalised.
FULL_CTE = RAW_DAY_CTE + r""",
text_parsed AS (
    SELECT user_id, CAST(cell_id AS VARCHAR) AS cell_id,
           CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?')
                THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS ts
    FROM net_events_text
),
full_events AS (
    SELECT lower(hex(user_id)) AS user_id, cell_id, timestamp, CAST(timestamp AS DATE) AS date FROM raw_day
    UNION ALL
    SELECT user_id, cell_id, ts, CAST(ts AS DATE) FROM text_parsed
)"""

# Cell rows of both exports with their EPSG:3035 position. The numbers are
# the GRS80 / EPSG:3035 constants of cellscope.functions.projection:
# e^2, e, q_p, R_q, D, sin(beta_0), cos(beta_0).
CELLS_PROJECTED_CTE = """cells AS (
    SELECT cell_id, latitude, longitude, valid_date_end FROM cell_export
    UNION ALL
    SELECT cell_id, latitude, longitude, CAST(valid_date_end AS TIMESTAMP) FROM cell_export_nr
),
cells_p0 AS (
    SELECT *, sin(radians(latitude)) AS s, radians(longitude - 10.0) AS dl FROM cells
),
cells_p1 AS (
    SELECT *, asin(greatest(least(
        (0.9933056199770992 * (s / (1.0 - 0.006694380022900787 * s * s)
          - ln((1.0 - 0.08181919104281579 * s) / (1.0 + 0.08181919104281579 * s)) / 0.16363838208563158))
        / 1.9955310874809387, 1.0), -1.0)) AS beta
    FROM cells_p0
),
cells_p2 AS (
    SELECT *, 6371007.1808835175 * sqrt(2.0 / (1.0 + 0.7866706332158556 * sin(beta)
                                               + 0.6173729139148921 * cos(beta) * cos(dl))) AS b
    FROM cells_p1
),
cells_xy AS (
    SELECT cell_id, longitude, latitude, valid_date_end,
           4321000.0 + b * 1.0004253945280135 * cos(beta) * sin(dl) AS x,
           3210000.0 + (b / 1.0004253945280135)
                       * (0.6173729139148921 * sin(beta) - 0.7866706332158556 * cos(beta) * cos(dl)) AS y
    FROM cells_p2 WHERE longitude IS NOT NULL AND latitude IS NOT NULL
    UNION ALL
    SELECT cell_id, longitude, latitude, valid_date_end, NULL, NULL
    FROM cells WHERE longitude IS NULL OR latitude IS NULL
)"""

# Parsed areas of every country and their ring edges.
AREA_EDGES_CTE = """shapes AS (
    SELECT gisco_id, cntr_code, lau_name,
           CAST(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                     ELSE geometry.coordinates END AS DOUBLE[][][][]) AS parts
    FROM lau_features
),
part_rows AS (
    SELECT gisco_id, unnest(generate_series(1, len(parts))) AS p, parts FROM shapes
),
ring_rows AS (
    SELECT gisco_id, p, unnest(parts[p]) AS ring FROM part_rows
),
edges AS (
    SELECT gisco_id, p, ring[i][1] AS ax, ring[i][2] AS ay, ring[i + 1][1] AS bx, ring[i + 1][2] AS by
    FROM ring_rows, LATERAL (SELECT unnest(generate_series(1, len(ring) - 1)) AS i)
)"""

# Distinct projected positions strictly inside an area of any country
# (even-odd rule per part; points on an edge excluded).
INSIDE_CTE = CELLS_PROJECTED_CTE + ",\n" + AREA_EDGES_CTE + """,
positions AS (
    SELECT DISTINCT x, y FROM cells_xy WHERE x IS NOT NULL AND y IS NOT NULL
),
ray_tests AS (
    SELECT pt.x, pt.y, e.gisco_id, e.p,
           sum(CASE WHEN (e.ay > pt.y) <> (e.by > pt.y)
                     AND (((e.bx - e.ax) * (pt.y - e.ay) - (e.by - e.ay) * (pt.x - e.ax)) > 0) = (e.by > e.ay)
                    THEN 1 ELSE 0 END) AS crossings,
           bool_or(((e.bx - e.ax) * (pt.y - e.ay) - (e.by - e.ay) * (pt.x - e.ax)) = 0
                   AND pt.x BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)) AS on_edge
    FROM positions pt JOIN edges e ON pt.y BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)
    GROUP BY ALL
),
inside AS (
    SELECT DISTINCT x, y, gisco_id FROM ray_tests WHERE crossings % 2 = 1 AND NOT on_edge
),
cell_areas_all AS (
    SELECT c.cell_id, c.longitude, c.latitude, s.gisco_id, s.cntr_code, s.lau_name
    FROM cells_xy c JOIN inside i ON c.x = i.x AND c.y = i.y JOIN shapes s ON s.gisco_id = i.gisco_id
),
cell_lau AS (
    SELECT DISTINCT cell_id, gisco_id AS lau_id, lau_name FROM cell_areas_all WHERE cntr_code = 'EE'
),
ee_areas AS (
    SELECT gisco_id AS lau_id, lau_name FROM lau_features WHERE cntr_code = 'EE'
)"""

# Parsed boundary coordinates of every feature, both geometry types at one depth.
PARSED_FEATURES_CTE = """parsed AS (
    SELECT gisco_id, cntr_code, lau_name, pop_2021, area_km2, geometry.type AS geom_type,
           CAST(CASE WHEN geometry.type = 'Polygon' THEN '[' || geometry.coordinates || ']'
                     ELSE geometry.coordinates END AS DOUBLE[][][][]) AS parts
    FROM lau_features
)"""
