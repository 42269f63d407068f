-- The daily report after all reissued files, computed from scratch.
WITH newest AS (
    SELECT * EXCLUDE (loaded_at) FROM trip_reloads
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY source_file)
), all_rows AS (
    SELECT *, true AS is_first_load, source_file NOT IN (SELECT source_file FROM newest) AS counts
    FROM trips
    UNION ALL
    SELECT *, false, true FROM newest
)
SELECT CAST(started_at AS DATE) AS started_at_date, member_casual,
    count(*) FILTER (counts) AS trips,
    avg(date_diff('microsecond', started_at, ended_at) / 60e6)
        FILTER (counts AND ended_at >= started_at) AS avg_min,
    count(*) FILTER (is_first_load) AS trips_before
FROM all_rows
GROUP BY started_at_date, member_casual
HAVING bool_or(counts)
