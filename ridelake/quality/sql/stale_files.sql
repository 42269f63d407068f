-- Each file's rows after the later loads, against its rows in the first load.
WITH landed AS (
    SELECT * FROM trips WHERE source_file NOT IN (SELECT source_file FROM trip_reloads)
    UNION ALL
    SELECT * EXCLUDE (loaded_at)
    FROM trip_reloads
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
),
differing AS (
    (SELECT * FROM landed EXCEPT ALL SELECT * FROM trips)
    UNION ALL
    (SELECT * FROM trips EXCEPT ALL SELECT * FROM landed)
),
counts AS (
    SELECT source_file, count(landed) AS landed_rows, count(stored) AS table_rows
    FROM (
        SELECT source_file, 1 AS landed, NULL AS stored FROM landed
        UNION ALL
        SELECT source_file, NULL, 1 FROM trips
    )
    GROUP BY source_file
)
SELECT *,
    CASE
        WHEN table_rows = 0 THEN 'missing'
        WHEN landed_rows = 0 THEN 'orphaned'
        WHEN source_file IN (SELECT source_file FROM differing) THEN 'stale'
        ELSE 'current'
    END AS status
FROM counts
