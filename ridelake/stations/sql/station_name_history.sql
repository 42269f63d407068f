-- The successive names of each start station, with validity dates.
WITH days AS (
    SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day,
        start_station_name AS station_name
    FROM trips
    WHERE station_id IS NOT NULL AND day IS NOT NULL AND station_name IS NOT NULL
    GROUP BY station_id, day, station_name
    QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY -count(*), station_name) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day)
        - row_number() OVER (PARTITION BY station_id, station_name ORDER BY day) AS run
    FROM days
)
SELECT station_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, station_name,
    min(day) AS valid_from, lead(min(day)) OVER in_order AS valid_to, count(*) AS active_days
FROM runs
GROUP BY station_id, station_name, run
WINDOW in_order AS (PARTITION BY station_id ORDER BY min(day))
