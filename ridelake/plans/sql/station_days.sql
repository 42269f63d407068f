-- Trips and the first and last start per date and start station.
SELECT CAST(started_at AS DATE) AS started_at_date, start_station_id, count(*) AS trips,
    min(started_at) AS first_start, max(started_at) AS last_start
FROM trips
GROUP BY ALL
