-- Trips and mean ride time per day, rider type and bike type, once all trips have arrived.
SELECT CAST(started_at AS DATE) AS started_at_date, member_casual, rideable_type, count(*) AS trips,
    avg(date_diff('microsecond', started_at, ended_at) / 60e6) FILTER (ended_at >= started_at) AS avg_min
FROM trips
WHERE started_at IS NOT NULL
GROUP BY ALL
