-- The ten busiest start stations, once all trips have arrived.
SELECT
    CAST(row_number() OVER (
        ORDER BY count(*) DESC, start_station_id NULLS LAST, start_station_name
    ) AS INTEGER) AS station_rank,
    start_station_id, start_station_name, count(*) AS trips, max(started_at) AS last_start
FROM trips
WHERE start_station_name IS NOT NULL
GROUP BY start_station_id, start_station_name
QUALIFY station_rank <= 10
