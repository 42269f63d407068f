-- Trips and ride time per rider type and hour of the week.
SELECT member_casual,
    CAST(isodow(started_at) AS INTEGER) AS iso_weekday,
    CAST(hour(started_at) AS INTEGER) AS start_hour,
    count(*) AS trips,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY member_casual) AS pct,
    avg(date_diff('microsecond', started_at, ended_at) / 60e6) FILTER (ended_at >= started_at) AS avg_min
FROM trips
WHERE started_at IS NOT NULL
GROUP BY member_casual, iso_weekday, start_hour
