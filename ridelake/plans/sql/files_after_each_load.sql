-- What the landing zone shows of each file after the first load, the early and the late reissues.
WITH versions AS (
    SELECT *, TIMESTAMP '-infinity' AS loaded_at, 1 AS first_load FROM trips
    UNION ALL
    SELECT *, CASE WHEN loaded_at < DATE '2025-03-10' THEN 2 ELSE 3 END FROM trip_reloads
), shown AS (
    SELECT * FROM (SELECT *, CAST(unnest(range(first_load, 4)) AS INTEGER) AS load_no FROM versions)
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY load_no, source_file)
)
SELECT load_no, source_file, count(*) AS n_rows, count(DISTINCT ride_id) AS distinct_rides,
    count(*) FILTER (member_casual = 'casual') AS casual_trips
FROM shown
GROUP BY ALL
