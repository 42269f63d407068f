-- Departures and arrivals per station in one-hour windows that start every half hour.
WITH events AS (
    SELECT start_station_id AS station_id, started_at AS seen_at, true AS is_start FROM trips
    UNION ALL
    SELECT end_station_id, ended_at, false FROM trips
), windowed AS (
    SELECT *, time_bucket(INTERVAL 30 MINUTE, seen_at) - to_minutes(unnest([0, 30])) AS window_start
    FROM events WHERE station_id IS NOT NULL AND seen_at IS NOT NULL
)
SELECT station_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) FILTER (is_start) AS departures, count(*) FILTER (NOT is_start) AS arrivals
FROM windowed
GROUP BY ALL
