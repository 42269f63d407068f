-- Nulls, different values and ranges of each trip column.
WITH profiles AS (
    SELECT column_name, count(*) AS n_values, count(DISTINCT cell) AS n_distinct,
        CAST(max(length(cell)) AS INTEGER) AS max_length
    FROM trips UNPIVOT (cell FOR column_name IN (
        ride_id, rideable_type, start_station_name, start_station_id, end_station_name,
        end_station_id, member_casual))
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(*) AS n_values, count(DISTINCT cell) AS n_distinct,
        min(cell) AS min_time, max(cell) AS max_time
    FROM trips UNPIVOT (cell FOR column_name IN (started_at, ended_at))
    GROUP BY column_name
    UNION ALL BY NAME
    SELECT column_name, count(*) AS n_values, count(DISTINCT cell) AS n_distinct,
        min(cell) AS min_number, max(cell) AS max_number
    FROM trips UNPIVOT (cell FOR column_name IN (start_lat, start_lng, end_lat, end_lng))
    WHERE NOT isnan(cell)
    GROUP BY column_name
)
SELECT column_name, (SELECT count(*) FROM trips) AS n_rows,
    (SELECT count(*) FROM trips) - coalesce(n_values, 0) AS n_null,
    coalesce(n_distinct, 0) AS n_distinct, min_number, max_number, min_time, max_time, max_length
FROM (DESCRIBE SELECT * EXCLUDE (source_file) FROM trips)
LEFT JOIN profiles USING (column_name)
