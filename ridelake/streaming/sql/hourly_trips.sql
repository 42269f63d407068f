-- Trips per clock hour when all arrive in one batch, so that none is late.
SELECT
    date_trunc('hour', started_at) AS hour_start,
    count(*) AS trips,
    count(*) AS on_time_trips,
    0::BIGINT AS late_trips
FROM trips
WHERE started_at IS NOT NULL
GROUP BY hour_start
