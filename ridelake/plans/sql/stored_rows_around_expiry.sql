-- The rows that landing zone and trip table store per date after three loads, and after expiring
-- first what the second load replaced and then what the third did.
WITH versions AS (
    SELECT source_file, started_at, TIMESTAMP '-infinity' AS loaded_at, 1 AS load_no FROM trips
    UNION ALL
    SELECT source_file, started_at, loaded_at,
        CASE WHEN loaded_at < DATE '2025-03-10' THEN 2 ELSE 3 END
    FROM trip_reloads
), landed AS (
    SELECT * FROM versions
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY load_no, source_file)
), marked AS (
    SELECT CAST(started_at AS DATE) AS started_at_date, load_no,
        load_no = max(load_no) FILTER (load_no <= 2) OVER (PARTITION BY source_file) AS in_second,
        load_no = max(load_no) OVER (PARTITION BY source_file) AS in_third
    FROM landed
), dates AS (
    SELECT started_at_date, count(*) AS n_landed,
        count(*) FILTER (load_no = 1) AS n_first,
        count(*) FILTER (in_second) AS n_second,
        count(*) FILTER (in_third) AS n_third,
        count(*) FILTER (in_second OR in_third) AS n_recent,
        CASE WHEN bool_or(load_no = 3 OR (in_second AND NOT in_third)) THEN n_third ELSE 0 END
            AS n_rewritten
    FROM marked GROUP BY started_at_date
)
SELECT 'landing_zone' AS store, started_at_date, n_landed AS rows_stored,
    n_recent AS rows_after_first, n_third AS rows_after_second
FROM dates
UNION ALL
SELECT 'trip_table', started_at_date, n_first + n_second + n_rewritten, n_second + n_rewritten, n_third
FROM dates
