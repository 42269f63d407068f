-- Trips, share and mean ride time per rider type.
SELECT member_casual, count(*) AS trips, 100 * count(*) / sum(count(*)) OVER () AS pct,
    avg(date_diff('microsecond', started_at, ended_at) / 60e6) FILTER (ended_at >= started_at) AS avg_min
FROM trips
GROUP BY member_casual
